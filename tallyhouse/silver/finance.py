"""Silver-layer transformations for exchange rates, the budget and the general ledger."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.currency import (
    BASE_CURRENCY,
    RATE_COLUMNS,
    currency_code,
    to_usd_rounded,
)
from tallyhouse.functions.dates import truncate_to_month, year_and_month
from tallyhouse.functions.labels import decode
from tallyhouse.functions.measures import (
    count_distinct_non_empty,
    zero_if_null,
    row_count,
    sum_where,
)
from tallyhouse.functions.parsing import erp_date, iso_date, number, whole_number
from tallyhouse.operators.frames import alias_columns
from tallyhouse.plans.datasets import NumericFields, Table, View
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources import extracts
from tallyhouse.sources.feeds import BUDGET_FEED

# The ledger's debit and credit codes.
DEBIT, CREDIT = "S", "H"


def filter_valid_usd_rates(fx_rates: DataFrame) -> DataFrame:
    """Return the USD-based exchange rates that are positive and finite."""
    rate = F.col("exchange_rate")
    return fx_rates.filter(
        (F.col("base_currency") == BASE_CURRENCY) & (rate > 0) & (rate < math.inf)
    )


def warehouse_rates(fx_rates: DataFrame) -> DataFrame:
    """Return a single row with the maximum historical rate for each supported currency."""
    max_rates = {
        column: F.max(
            F.when(F.col("target_currency") == currency, F.col("exchange_rate"))
        )
        for currency, column in RATE_COLUMNS.items()
    }
    return filter_valid_usd_rates(fx_rates).agg(*alias_columns(**max_rates))


def conform_budget(records: DataFrame, usd_rates: DataFrame) -> DataFrame:
    """Return one row per budget line with a non-null cost centre and fiscal period.

    Deduplicates on `record_id` only, so separate lines for the same cost centre, account and period are all kept.
    """
    valid_lines = records.dropna(subset=["cost_center", "fiscal_period"])
    period_start = iso_date("concat(fiscal_period, '-01')")
    amount = number("budget_amount")
    return valid_lines.dropDuplicates(["record_id"]).select(
        "record_id",
        "cost_center",
        "cost_center_name",
        "gl_account",
        "gl_description",
        "fiscal_period",
        *year_and_month(period_start, "fiscal"),
        amount.alias("budget_amount"),
        "currency",
        to_usd_rounded(amount, F.upper("currency"), usd_rates).alias(
            "budget_amount_usd"
        ),
        "plant",
        "company_code",
    )


def summarise_budget(budget: DataFrame) -> DataFrame:
    """Aggregate cost centre counts, account counts and budget totals by fiscal month and currency."""
    return budget.groupBy("fiscal_year", "fiscal_month", "currency").agg(
        *alias_columns(
            cost_centers=F.count_distinct("cost_center"),
            gl_accounts=F.count_distinct("gl_account"),
            total_budget_local=F.sum("budget_amount"),
            total_budget_usd=F.sum("budget_amount_usd"),
        )
    )


def negate_if_credit(value: Column) -> Column:
    """Negate `value` when the raw ledger line's `debit_credit_code` indicates a credit."""
    return F.when(F.col("debit_credit_code") == CREDIT, -value).otherwise(value)


def conform_journal_entries(
    journal_entries: DataFrame, usd_rates: DataFrame
) -> DataFrame:
    """Return one row per ledger line, with signed amounts in the transaction currency and USD.

    A line that is neither debit nor credit keeps its transaction amount, but its signed USD amount is zero.
    """
    parsed_lines = extracts.LEDGER_LINE.current(journal_entries).withColumns(
        {
            "amount": number("amount"),
            "posting_date": erp_date("posting_date"),
            "currency": currency_code("transaction_currency"),
        }
    )
    converted_lines = parsed_lines.withColumn(
        "amount_usd", to_usd_rounded("amount", "currency", usd_rates)
    )
    amount_usd = F.col("amount_usd")
    return converted_lines.select(
        "company_code",
        "fiscal_year",
        *alias_columns(
            document_number="accounting_document", line_item="ledger_gl_line_item"
        ),
        "gl_account",
        "cost_center",
        *alias_columns(
            vendor_id="supplier_id",
            document_type="document_type",
            debit_credit="debit_credit_code",
            fiscal_period=whole_number("fiscal_period"),
            posting_date="posting_date",
            posting_month_date=truncate_to_month("posting_date"),
            transaction_currency="transaction_currency",
            amount_transaction_curr="amount",
            amount_usd=amount_usd,
            signed_amount_transaction=negate_if_credit(F.col("amount")),
            signed_amount_usd=decode(
                "debit_credit_code", {DEBIT: amount_usd, CREDIT: -amount_usd}, 0
            ),
            quantity=number("quantity"),
            po_number="purchase_order",
            po_item="purchase_order_item",
            document_date=erp_date("document_date"),
        ),
        "item_text",
        *year_and_month("posting_date", "posting"),
    )


def summarise_journal_entries(journal: DataFrame) -> DataFrame:
    """Return one row of control totals: lines, documents, cost objects, posting date range, debits and credits.

    Pre-aggregates by cost object so that Spark expands only the aggregated rows for the distinct counts.
    """
    debit_credit = F.col("debit_credit")
    group_cols = ("company_code", "cost_center", "gl_account", "fiscal_year")
    subtotals = journal.groupBy(*group_cols).agg(
        *alias_columns(
            lines=row_count(),
            earliest=F.min("posting_date"),
            latest=F.max("posting_date"),
            debits=sum_where(debit_credit == DEBIT, "amount_usd"),
            credits=sum_where(debit_credit == CREDIT, "amount_usd"),
        )
    )
    return subtotals.agg(
        *alias_columns(
            total_line_items=zero_if_null(F.sum("lines")),
            distinct_documents=journal.agg(
                F.count_distinct("document_number")
            ).scalar(),
            **{f"{name}s": count_distinct_non_empty(name) for name in group_cols},
            earliest_posting=F.min("earliest"),
            latest_posting=F.max("latest"),
            total_debits_usd=zero_if_null(F.sum("debits")),
            total_credits_usd=zero_if_null(F.sum("credits")),
        )
    )


USD_RATES = View(build=warehouse_rates, reads=(extracts.RAW_FX_RATES,))
BUDGET = Table(
    layer="silver",
    name="budget",
    build=conform_budget,
    reads=(BUDGET_FEED, USD_RATES),
    validate=summarise_budget,
    numbers=(NumericFields(BUDGET_FEED, ("budget_amount",)),),
    source_system="FLAT_FILE",
)
JOURNAL_ENTRIES = Table(
    layer="silver",
    name="journal_entries",
    build=conform_journal_entries,
    reads=(extracts.RAW_JOURNAL, USD_RATES),
    validate=summarise_journal_entries,
    numbers=(NumericFields(extracts.RAW_JOURNAL, ("amount", "quantity")),),
    source_system="ERP",
    partition_by=("posting_year",),
    stored_only=("document_date", "item_text", "posting_year", "posting_month"),
)


def fx_usd_rates(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Return the single row of USD rates used for currency conversion."""
    return Warehouse(spark, source_dir, **options).result(USD_RATES)


def silver_budget(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Rebuild the budget table from the CSV feed, adding the fiscal month and USD amount."""
    return Warehouse(spark, source_dir, **options).refresh(BUDGET)


def silver_journal_entries(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Rebuild the journal entries table, with amounts signed by debit or credit and converted to USD."""
    return Warehouse(spark, source_dir, **options).refresh(JOURNAL_ENTRIES)


def monthly_budget_summary(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Return budget totals by month and currency, for reconciliation with the finance team's source data."""
    return Warehouse(spark, source_dir, **options).report(summarise_budget, BUDGET)


def journal_control_totals(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Return ledger control totals, for reconciliation with the ERP after a load."""
    return Warehouse(spark, source_dir, **options).report(
        summarise_journal_entries, JOURNAL_ENTRIES
    )
