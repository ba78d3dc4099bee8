"""Compare actual costs from the ledger with the budget."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.currency import to_usd_rounded
from tallyhouse.functions.labels import first_match
from tallyhouse.functions.measures import cents, mean, zero_if_null, percent, row_count
from tallyhouse.functions.parsing import is_filled, null_if_blank
from tallyhouse.operators.frames import alias_columns
from tallyhouse.operators.groups import with_first_occurrences
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.datasets import Table, View
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.silver.finance import BUDGET, JOURNAL_ENTRIES, USD_RATES

_BUDGET_KEY = ["cost_center", "gl_account", "fiscal_year", "fiscal_month"]

# Status thresholds, as fractions of the budget.
_OVER = Decimal("1.1")
_UNDER = Decimal("0.8")
_FAR_UNDER = Decimal("0.5")
# Values of `actual_data_source` with and without ledger postings.
_FROM_LEDGER = "SAP_ACDOCA"
_NO_ACTUALS = "NO_ACTUALS"


def net_period_actuals(journal: DataFrame, usd_rates: DataFrame) -> DataFrame:
    """Compute debits minus credits per cost centre, account, month, company and currency.

    Opening and closing periods (0 and 13 to 16) do not map to a month and are excluded.
    """
    cost_lines = journal.filter(
        is_filled("cost_center")
        & F.col("gl_account").isNotNull()
        & F.col("fiscal_year").rlike(r"\A[0-9]{4}\z")
        & F.col("fiscal_period").between(1, 12)
    ).select(
        "cost_center",
        "gl_account",
        "company_code",
        "signed_amount_transaction",
        "document_number",
        "vendor_id",
        *alias_columns(
            fiscal_year=F.col("fiscal_year").try_cast("int"),
            fiscal_month="fiscal_period",
        ),
        F.col("transaction_currency").alias("currency"),
    )
    group_columns = [*_BUDGET_KEY, "company_code", "currency"]
    flagged_lines = with_first_occurrences(
        cost_lines,
        group_columns,
        new_document="document_number",
        new_vendor=null_if_blank("vendor_id"),
    )
    period_totals = flagged_lines.groupBy(*group_columns).agg(
        *alias_columns(
            actual_amount_local=cents(F.sum("signed_amount_transaction")),
            posting_count=F.count("new_document"),
            distinct_vendors=F.count("new_vendor"),
        )
    )
    return period_totals.select(
        *_BUDGET_KEY,
        "company_code",
        "currency",
        "actual_amount_local",
        to_usd_rounded("actual_amount_local", F.upper("currency"), usd_rates).alias(
            "actual_amount_usd"
        ),
        "posting_count",
        "distinct_vendors",
    )


def _budget_status(actual: Column, budget: Column) -> Column:
    """Return the status that existing reports filter on. It labels 50% to 110% utilisation as significantly under."""
    rules = [
        ("OVER BUDGET", actual > budget * F.lit(_OVER)),
        ("SIGNIFICANTLY UNDER", actual > budget * F.lit(_FAR_UNDER)),
        ("NO ACTUALS YET", (actual == 0) & (budget > 0)),
    ]
    return first_match(rules, "ON TRACK")


def _utilization_band(actual: Column, budget: Column) -> Column:
    """Return the corrected status label, where on track means 80% to 110%. Null unless the budget is positive."""
    rules = [
        ("NO ACTUALS YET", actual == 0),
        ("SIGNIFICANTLY UNDER", actual < budget * F.lit(_FAR_UNDER)),
        ("UNDER BUDGET", actual < budget * F.lit(_UNDER)),
        ("OVER BUDGET", actual > budget * F.lit(_OVER)),
    ]
    return F.when(budget > 0, first_match(rules, "ON TRACK"))


_BUDGET_DETAIL_COLUMNS = {
    "gl_description": "gl_description",
    "fiscal_period_str": "fiscal_period",
    "plant": "plant",
    "company_code": "company_code",
    "budget_currency": "currency",
    "budget_amount_local": "budget_amount",
    "actual_amount_local": "actual_amount_local",
    "distinct_vendors": "distinct_vendors",
}


def build_budget_vs_actuals(budget: DataFrame, actuals: DataFrame) -> DataFrame:
    """Return one row per budget line, posting company and currency. Lines without actuals keep a single row."""
    postings = actuals.withColumnsRenamed(
        {"company_code": "actual_company_code", "currency": "actual_currency"}
    )
    budgeted = F.col("budget_amount_usd")
    actual = zero_if_null("actual_amount_usd")
    return lookup_join(budget, postings, _BUDGET_KEY).select(
        "record_id",
        "actual_company_code",
        "actual_currency",
        "cost_center",
        "cost_center_name",
        "gl_account",
        "fiscal_year",
        "fiscal_month",
        "budget_amount_usd",
        *alias_columns(
            actual_amount_usd=actual,
            posting_count=zero_if_null("posting_count"),
            variance_usd=actual - budgeted,
            variance_pct=percent(actual - budgeted, F.abs(budgeted)),
            utilization_pct=percent(actual, F.abs(budgeted)),
            budget_status=_budget_status(actual, budgeted),
            actual_data_source=F.nvl2(
                "actual_amount_usd", F.lit(_FROM_LEDGER), F.lit(_NO_ACTUALS)
            ),
            utilization_band=_utilization_band(actual, budgeted),
            **_BUDGET_DETAIL_COLUMNS,
        ),
    )


def aggregate_to_budget_grain(comparison: DataFrame) -> DataFrame:
    """Aggregate to one row per cost centre, account and month without double-counting budget or actuals.

    The mart repeats a line's budget for each company and currency, and a budget key's actuals for each of its lines.
    """
    budgeted = F.col("budget_amount_usd")
    actual = F.col("actual_amount_usd")
    line_totals = comparison.groupBy(
        *_BUDGET_KEY, "record_id", "cost_center_name", budgeted
    ).agg(
        *alias_columns(
            actual_amount_usd=F.sum(actual),
            was_posted=F.bool_or(F.col("actual_data_source") == _FROM_LEDGER),
        )
    )
    key_totals = line_totals.groupBy(*_BUDGET_KEY).agg(
        *alias_columns(budget_lines=row_count(), budget_amount_usd=F.sum(budgeted)),
        *(
            F.max(name).alias(name)
            for name in ("cost_center_name", "actual_amount_usd", "was_posted")
        ),
    )
    return key_totals.withColumns(
        {
            "budget_status": _budget_status(actual, budgeted),
            "utilization_band": _utilization_band(actual, budgeted),
            "actual_data_source": F.when(F.col("was_posted"), _FROM_LEDGER).otherwise(
                _NO_ACTUALS
            ),
        }
    )


def summarise_budget_vs_actuals(comparison: DataFrame) -> DataFrame:
    """Summarise budget, actuals and variance by status, actuals source and year. Status is computed per budget key."""
    budgeted = F.col("budget_amount_usd")
    actual = F.col("actual_amount_usd")
    return (
        aggregate_to_budget_grain(comparison)
        .groupBy("budget_status", "actual_data_source", "fiscal_year")
        .agg(
            *alias_columns(
                cost_centers=F.count_distinct("cost_center"),
                budget_lines=F.sum("budget_lines"),
                total_budget_usd=F.sum(budgeted),
                total_actual_usd=F.sum(actual),
                total_variance_usd=F.sum(actual - budgeted),
                avg_utilization_pct=mean(percent(actual, F.abs(budgeted))),
            )
        )
    )


PERIOD_ACTUALS = View(build=net_period_actuals, reads=(JOURNAL_ENTRIES, USD_RATES))
BUDGET_VS_ACTUALS = Table(
    layer="gold",
    name="budget_vs_actuals",
    build=build_budget_vs_actuals,
    reads=(BUDGET, PERIOD_ACTUALS),
    validate=summarise_budget_vs_actuals,
    stored_only=("utilization_band", *_BUDGET_DETAIL_COLUMNS),
)


def period_actuals(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Return actual cost per cost centre, account and month, in local currency and in USD."""
    return Warehouse(spark, source_dir, **options).result(PERIOD_ACTUALS)


def gold_budget_vs_actuals(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Rebuild the budget vs. actuals mart, with variance, utilisation and status for each budget line."""
    return Warehouse(spark, source_dir, **options).refresh(BUDGET_VS_ACTUALS)


def budget_status_summary(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Summarise budget, actuals and variance by budget status and year."""
    return Warehouse(spark, source_dir, **options).report(
        summarise_budget_vs_actuals, BUDGET_VS_ACTUALS
    )
