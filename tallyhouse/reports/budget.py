"""Budget variance reports by cost centre."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.measures import percent
from tallyhouse.gold.budget import BUDGET_VS_ACTUALS, aggregate_to_budget_grain
from tallyhouse.operators.frames import alias_columns
from tallyhouse.plans.warehouse import Warehouse


def _totals() -> list[Column]:
    budget = F.col("budget_amount_usd")
    actual = F.col("actual_amount_usd")
    return alias_columns(
        total_budget_usd=F.sum(budget),
        total_actual_usd=F.sum(actual),
        total_variance_usd=F.sum(actual - budget),
        utilization_pct=percent(F.sum(actual), F.sum(budget)),
    )


def overruns(comparison: DataFrame) -> DataFrame:
    """Aggregate over-budget lines by cost centre and fiscal year."""
    over_budget = comparison.filter(F.col("budget_status") == "OVER BUDGET")
    return over_budget.groupBy("cost_center", "cost_center_name", "fiscal_year").agg(
        *_totals()
    )


def underspend(comparison: DataFrame) -> DataFrame:
    """Aggregate budget-grain rows with utilisation below 80% or no actuals by cost centre and fiscal year.

    `movable_usd` is the unused budget, capped at the budgeted amount when actuals are a net credit.
    """
    is_under_budget = F.col("utilization_band").isin(
        "UNDER BUDGET", "SIGNIFICANTLY UNDER", "NO ACTUALS YET"
    )
    unused_budget = F.col("budget_amount_usd") - F.greatest(
        "actual_amount_usd", F.lit(0)
    )
    return (
        aggregate_to_budget_grain(comparison)
        .filter(is_under_budget)
        .groupBy("cost_center", "fiscal_year")
        .agg(
            F.max("cost_center_name").alias("cost_center_name"),
            *_totals(),
            F.sum(unused_budget).alias("movable_usd")
        )
    )


def budget_overruns(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Report budget overruns by cost centre and fiscal year."""
    return Warehouse(spark, source_dir, **options).report(overruns, BUDGET_VS_ACTUALS)


def budget_underspend(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Report underspend and the budget available for reallocation by cost centre and fiscal year."""
    return Warehouse(spark, source_dir, **options).report(underspend, BUDGET_VS_ACTUALS)
