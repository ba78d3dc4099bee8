"""Reconcile purchase orders against goods receipts and invoices."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import truncate_to_month
from tallyhouse.functions.labels import first_match
from tallyhouse.functions.measures import (
    mean,
    percent,
    multiply_decimals,
    row_count,
    sum_where,
)
from tallyhouse.functions.parsing import is_filled, number
from tallyhouse.operators.frames import alias_columns
from tallyhouse.plans.datasets import AS_OF
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.silver.finance import CREDIT, DEBIT, JOURNAL_ENTRIES, negate_if_credit
from tallyhouse.silver.movements import (
    MATERIAL_DOCUMENTS,
    ORDER_RECEIPT,
    RECEIPT_REVERSAL,
    VENDOR_RETURN,
    has_movement_type,
)
from tallyhouse.silver.purchasing import ORDER_ITEM_KEY, PURCHASE_ORDERS
from tallyhouse.sources.extracts import LEDGER_LINE, RAW_JOURNAL

# Maximum relative deviation of the invoiced amount from quantity times price.
PRICE_TOLERANCE = Decimal("0.02")


def _po_item_movements(movements: DataFrame) -> DataFrame:
    """Return the goods movements for PO items. Reversals and returns have a negative `net_qty`."""
    is_receipt = has_movement_type(ORDER_RECEIPT)
    quantity = F.col("quantity")
    return movements.filter(
        has_movement_type(ORDER_RECEIPT, RECEIPT_REVERSAL, VENDOR_RETURN)
    ).select(
        *ORDER_ITEM_KEY,
        "posting_date",
        *alias_columns(
            is_receipt=is_receipt,
            net_qty=F.when(is_receipt, quantity).otherwise(-quantity),
        ),
    )


def received_quantities(movements: DataFrame) -> DataFrame:
    """Return the `received_qty` of each PO item, net of reversals and returns."""
    return (
        _po_item_movements(movements)
        .groupBy(*ORDER_ITEM_KEY)
        .agg(F.sum("net_qty").alias("received_qty"))
    )


def match_orders(
    orders: DataFrame, movements: DataFrame, journal_entries: DataFrame
) -> DataFrame:
    """Join each PO item to its net receipts and net invoices, reporting the first discrepancy in `match_status`."""
    invoices = (
        LEDGER_LINE.current(journal_entries)
        .groupBy(
            *alias_columns(po_number="purchase_order", po_item="purchase_order_item")
        )
        .agg(
            *alias_columns(
                invoice_lines=row_count(),
                invoiced_qty=F.sum(negate_if_credit(number("quantity"))),
                invoiced_amount=F.sum(negate_if_credit(number("amount"))),
            )
        )
    )
    po_items = (
        orders.select(*ORDER_ITEM_KEY, "vendor_id", "order_qty", "net_price")
        .join(received_quantities(movements), ORDER_ITEM_KEY, "left")
        .join(invoices, ORDER_ITEM_KEY, "left")
        .fillna(
            0,
            subset=["received_qty", "invoice_lines", "invoiced_qty", "invoiced_amount"],
        )
    )
    invoiced_qty = F.col("invoiced_qty")
    received_qty = F.col("received_qty")
    expected_amount = multiply_decimals(invoiced_qty, "net_price")
    status_rules = [
        ("NOT INVOICED", F.col("invoice_lines") == 0),
        ("OVERBILLED", invoiced_qty > received_qty),
        ("NO PRICE", F.col("net_price").isNull()),
        (
            "PRICE VARIANCE",
            F.abs(F.col("invoiced_amount") - expected_amount)
            > F.abs(expected_amount) * F.lit(PRICE_TOLERANCE),
        ),
        ("UNDERBILLED", invoiced_qty < received_qty),
    ]
    return po_items.withColumn("match_status", first_match(status_rules, "MATCHED"))


def find_repeated_invoices(journal: DataFrame) -> DataFrame:
    """Find duplicate charges, net of credits, keyed by PO item, currency, quantity and amount.

    Duplicates are counted rather than compared pairwise. They may be legitimate partial invoices, so the
    results need manual review; `three_way_match` shows whether goods receipts cover them.
    """
    charge_key = [
        *ORDER_ITEM_KEY,
        "transaction_currency",
        "quantity",
        F.col("amount_transaction_curr").alias("amount"),
    ]
    is_invoice = F.col("debit_credit") == DEBIT
    is_credit = F.col("debit_credit") == CREDIT
    invoice_date = F.when(is_invoice, F.col("posting_date"))
    duplicate_count = F.count_if(is_invoice) - F.count_if(is_credit) - 1
    po_postings = journal.filter(
        is_filled("po_number")
        & is_filled("po_item")
        & (F.col("amount_transaction_curr") > 0)
    )
    charges = po_postings.groupBy(*charge_key).agg(
        *alias_columns(
            invoice_lines=F.count_if(is_invoice),
            credit_lines=F.count_if(is_credit),
            surplus_lines=duplicate_count,
            first_invoiced=F.min(invoice_date),
            last_invoiced=F.max(invoice_date),
            at_risk_usd=duplicate_count * F.max("amount_usd"),
        )
    )
    return charges.filter(F.col("surplus_lines") > 0)


def measure_on_time_in_full(
    orders: DataFrame, movements: DataFrame, as_of: date
) -> DataFrame:
    """Compute OTIF per vendor and month: the percentage of due PO items received in full by the due date."""
    due_date = F.col("scheduled_delivery_date")
    posting_date = F.col("posting_date")
    due_items = orders.filter(
        is_filled("vendor_id") & (F.col("order_qty") > 0) & (due_date < as_of)
    )
    daily_receipts = (
        _po_item_movements(movements)
        .groupBy(*ORDER_ITEM_KEY, posting_date)
        .agg(
            *alias_columns(net_qty=F.sum("net_qty"), is_receipt=F.bool_or("is_receipt"))
        )
    )
    item_deliveries = (
        due_items.join(daily_receipts, ORDER_ITEM_KEY, "left")
        .groupBy(*ORDER_ITEM_KEY, "vendor_id", "order_qty", due_date)
        .agg(
            *alias_columns(
                qty_in_time=sum_where(posting_date <= due_date, "net_qty"),
                delay_days=F.datediff(
                    F.min(F.when(F.col("is_receipt"), posting_date)), due_date
                ),
            )
        )
    )
    otif_count = F.count_if(F.col("qty_in_time") >= F.col("order_qty"))
    return item_deliveries.groupBy(
        "vendor_id", truncate_to_month(due_date).alias("due_month")
    ).agg(
        *alias_columns(
            due_items=row_count(),
            otif_items=otif_count,
            never_received_items=F.count_if(F.col("delay_days").isNull()),
            otif_pct=percent(otif_count, row_count()),
            avg_delay_days=mean("delay_days"),
        )
    )


def three_way_match(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Match each PO item to its receipts and invoices to detect overbilling and price variances."""
    warehouse = Warehouse(spark, source_dir, **options)
    return warehouse.report(
        match_orders, PURCHASE_ORDERS, MATERIAL_DOCUMENTS, RAW_JOURNAL
    )


def duplicate_invoices(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Report PO items invoiced more than once for the same quantity and amount, with the amount at risk."""
    return Warehouse(spark, source_dir, **options).report(
        find_repeated_invoices, JOURNAL_ENTRIES
    )


def on_time_in_full(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Report delivery performance per vendor and month, using receipt dates instead of the ERP's received flag."""
    warehouse = Warehouse(spark, source_dir, **options)
    return warehouse.report(
        measure_on_time_in_full, PURCHASE_ORDERS, MATERIAL_DOCUMENTS, AS_OF
    )
