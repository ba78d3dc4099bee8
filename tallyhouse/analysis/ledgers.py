"""Running stock and budget balances, and reconciliation of the stock snapshot against movements."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.labels import first_match
from tallyhouse.functions.measures import zero_if_null
from tallyhouse.functions.parsing import is_filled
from tallyhouse.operators.frames import alias_columns
from tallyhouse.plans.datasets import AS_OF
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.silver.finance import BUDGET, JOURNAL_ENTRIES
from tallyhouse.silver.inventory import INVENTORY
from tallyhouse.silver.movements import (
    MATERIAL_PLANT_KEY,
    MATERIAL_DOCUMENTS,
    quantity_issued,
    quantity_received,
)

_LEDGER_LINE_KEY = ["company_code", "fiscal_year", "document_number", "line_item"]
# Document numbers have ten digits, so a prefix of this length covers at most 10,000 documents.
_RANGE_DIGITS = 6


def _filter_with_material_and_plant(df: DataFrame) -> DataFrame:
    return df.filter(is_filled("material_number") & is_filled("plant"))


def reconcile_stock(inventory: DataFrame, movements: DataFrame) -> DataFrame:
    """Compare the snapshot quantity with the net movement quantity for each material and plant."""
    stock_qty = zero_if_null(F.sum("total_stock_qty"))
    net_qty = quantity_received() - quantity_issued()
    snapshot_totals = (
        _filter_with_material_and_plant(inventory)
        .groupBy(*MATERIAL_PLANT_KEY)
        .agg(stock_qty.alias("snapshot_qty"))
    )
    movement_totals = (
        _filter_with_material_and_plant(movements)
        .groupBy(*MATERIAL_PLANT_KEY)
        .agg(net_qty.alias("movement_qty"))
    )
    difference = zero_if_null("snapshot_qty") - zero_if_null("movement_qty")
    status_rules = [
        ("NO SNAPSHOT", F.col("snapshot_qty").isNull()),
        ("NO MOVEMENTS", F.col("movement_qty").isNull()),
        ("MATCHED", difference == 0),
    ]
    return snapshot_totals.join(
        movement_totals, MATERIAL_PLANT_KEY, "full"
    ).withColumns(
        {
            "difference_qty": difference,
            "reconciliation_status": first_match(status_rules, "DIFFERENT"),
        }
    )


def run_stock_ledger(movements: DataFrame, as_of: date) -> DataFrame:
    """Compute the closing stock per material, plant and movement date, and the days each balance was held.

    Movements are pre-aggregated by day, so even a high-volume material's window partition has one row per day.
    """
    changes_stock = F.col("movement_direction").isin("INBOUND", "OUTBOUND")
    daily_totals = (
        _filter_with_material_and_plant(movements)
        .filter(changes_stock & F.col("posting_date").isNotNull())
        .groupBy(*MATERIAL_PLANT_KEY, "posting_date")
        .agg(
            *alias_columns(
                received_qty=quantity_received(), issued_qty=quantity_issued()
            )
        )
    )
    stock_window = Window.partitionBy(*MATERIAL_PLANT_KEY).orderBy("posting_date")
    balances = daily_totals.withColumn(
        "closing_qty",
        F.sum(F.col("received_qty") - F.col("issued_qty")).over(stock_window),
    )
    next_change_date = F.coalesce(
        F.lead("posting_date").over(stock_window), F.lit(as_of)
    )
    return balances.withColumns(
        {
            "is_stockout": F.col("closing_qty") <= 0,
            "days_held": F.datediff(next_change_date, "posting_date"),
        }
    )


def burn_down_budget(journal: DataFrame, budget: DataFrame) -> DataFrame:
    """Return each cost posting with its cost centre's year-to-date total and budget for that calendar year.

    The ledger can be heavily skewed towards one cost centre, so postings are bucketed by day and document number
    range, and opening balances and budgets are computed on the bucket totals. The postings are shuffled only
    once, for both the join to their bucket and the running sum within it.
    """
    budget_key = ["cost_center", "year"]
    document_range = F.substring("document_number", 1, _RANGE_DIGITS).alias(
        "document_range"
    )
    postings = journal.filter(
        is_filled("cost_center") & F.col("posting_date").isNotNull()
    ).select(
        F.struct(
            "cost_center", "posting_date", "company_code", "fiscal_year", document_range
        ).alias("stretch"),
        "document_number",
        "line_item",
        zero_if_null("signed_amount_usd").alias("amount"),
    )
    annual_budgets = budget.groupBy(
        "cost_center", F.col("fiscal_year").alias("year")
    ).agg(F.sum("budget_amount_usd").alias("year_budget_usd"))
    bucket_totals = postings.groupBy("stretch").agg(F.sum("amount").alias("total"))
    bucket_totals = bucket_totals.select(
        "*", "stretch.cost_center", F.year("stretch.posting_date").alias("year")
    )
    opening_balance = F.sum("total").over(
        Window.partitionBy(*budget_key).orderBy("stretch")
    ) - F.col("total")
    buckets = (
        bucket_totals.withColumn("opening", opening_balance)
        .join(annual_budgets, budget_key, "left")
        .drop(*budget_key)
    )

    bucket_running_sum = F.sum("amount").over(
        Window.partitionBy("stretch").orderBy("document_number", "line_item")
    )
    ytd_postings = postings.join(buckets, "stretch").withColumn(
        "ytd_actual_usd", F.col("opening") + bucket_running_sum
    )
    return ytd_postings.select("*", "stretch.*").select(
        *_LEDGER_LINE_KEY,
        "cost_center",
        "posting_date",
        "ytd_actual_usd",
        "year_budget_usd",
        (F.col("ytd_actual_usd") > F.col("year_budget_usd")).alias("is_over_budget"),
    )


def stock_reconciliation(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Reconcile the stock snapshot with the stock derived from the movement history."""
    return Warehouse(spark, source_dir, **options).report(
        reconcile_stock, INVENTORY, MATERIAL_DOCUMENTS
    )


def daily_stock_ledger(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Report the daily running stock balance per material and plant, and the days each balance was held."""
    return Warehouse(spark, source_dir, **options).report(
        run_stock_ledger, MATERIAL_DOCUMENTS, AS_OF
    )


def budget_burn_down(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Report each cost centre's cumulative spend against its annual budget, showing which posting exceeded it."""
    return Warehouse(spark, source_dir, **options).report(
        burn_down_budget, JOURNAL_ENTRIES, BUDGET
    )
