"""Silver table for purchase orders."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.labels import first_match
from tallyhouse.functions.measures import (
    zero_if_null,
    multiply_decimals,
    row_count,
    sum_where,
)
from tallyhouse.functions.parsing import erp_date, is_filled, number
from tallyhouse.operators.frames import alias_columns
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.datasets import AS_OF, NumericFields, Table
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources import extracts

ORDER_ITEM_KEY = ["po_number", "po_item"]


def ordered_value() -> Column:
    """Return quantity times net price for a raw order item, in the order's currency."""
    return multiply_decimals(number("order_quantity"), number("net_price_amount"))


def delivery_status_counts() -> list[Column]:
    """Return aggregate expressions for `completed_items`, `overdue_items` and `pending_items`."""
    return [
        F.count_if(F.col("delivery_status") == status).alias(f"{status.lower()}_items")
        for status in ("COMPLETED", "OVERDUE", "PENDING")
    ]


def _prepare_order_headers(po_headers: DataFrame) -> DataFrame:
    headers = extracts.PO_HEADER.current(po_headers).filter(
        F.col("supplier_id").isNotNull()
    )
    return headers.select(
        "company_code",
        "payment_terms",
        "incoterms",
        *alias_columns(
            po_number="purchase_order",
            po_type="purchase_order_type",
            vendor_id="supplier_id",
            purchasing_org="purchasing_organization",
            currency="document_currency",
            supplier_country="address_country",
            po_creation_date=erp_date("creation_date"),
            po_date=erp_date("purchase_order_date"),
        ),
    )


def _items(po_items: DataFrame) -> DataFrame:
    return extracts.PO_ITEM.current(po_items).select(
        "material_group",
        "plant",
        "storage_location",
        "order_unit",
        "item_text",
        *alias_columns(
            po_number="purchase_order",
            po_item="purchase_order_item",
            material_number="material",
            order_qty=number("order_quantity"),
            net_price=number("net_price_amount"),
            is_fully_received="is_completely_delivered",
            is_fully_invoiced="is_finally_invoiced",
        ),
    )


def _aggregate_schedule_lines(po_schedule_lines: DataFrame) -> DataFrame:
    lines = extracts.PO_SCHEDULE_LINE.current(po_schedule_lines)
    return lines.groupBy(
        *alias_columns(
            po_number="purchasing_document", po_item="purchasing_document_item"
        )
    ).agg(
        *alias_columns(
            scheduled_delivery_date=F.min(erp_date("delivery_date")),
            scheduled_qty=F.sum(number("order_quantity")),
            committed_qty=F.sum(number("committed_quantity")),
        )
    )


def conform_purchase_orders(
    po_headers: DataFrame,
    po_items: DataFrame,
    po_schedule_lines: DataFrame,
    as_of: date,
) -> DataFrame:
    """Return one row per order item with a non-null supplier, including its schedule and delivery status."""
    scheduled_items = _items(po_items).join(
        _aggregate_schedule_lines(po_schedule_lines), ORDER_ITEM_KEY, "left"
    )
    is_received = F.col("is_fully_received")
    due_date = F.col("scheduled_delivery_date")
    status_rules = [
        ("COMPLETED", is_received),
        ("UNKNOWN", is_received.isNull()),
        ("OVERDUE", due_date < as_of),
    ]
    return lookup_join(
        scheduled_items, _prepare_order_headers(po_headers), ["po_number"], "inner"
    ).select(
        *ORDER_ITEM_KEY,
        "vendor_id",
        "company_code",
        "purchasing_org",
        "currency",
        "payment_terms",
        "supplier_country",
        "po_creation_date",
        "po_date",
        "material_number",
        "material_group",
        "plant",
        "item_text",
        "order_qty",
        "net_price",
        multiply_decimals("order_qty", "net_price").alias("net_amount"),
        "is_fully_received",
        "is_fully_invoiced",
        "scheduled_delivery_date",
        "scheduled_qty",
        "committed_qty",
        F.datediff(due_date, "po_date").alias("po_to_scheduled_days"),
        first_match(status_rules, "PENDING").alias("delivery_status"),
        "po_type",
        "incoterms",
        "storage_location",
        "order_unit",
    )


def summarise_purchase_orders(orders: DataFrame) -> DataFrame:
    """Return one row of control totals: items, orders, vendors, date range, spend and items per status.

    `unfit_amounts` counts items whose quantity times price overflows the decimal type. Items are pre-aggregated
    so that Spark expands only the grouped rows for the distinct counts.
    """
    dimensions = {
        "vendors": "vendor_id",
        "material_groups": "material_group",
        "plants": "plant",
        "currencies": "currency",
    }
    is_overflow = F.expr(
        "net_amount IS NULL AND order_qty IS NOT NULL AND net_price IS NOT NULL"
    )
    subtotals = orders.groupBy(*dimensions.values()).agg(
        *alias_columns(
            items=row_count(),
            earliest=F.min("po_creation_date"),
            latest=F.max("po_creation_date"),
            amount=F.sum("net_amount"),
            unfit_amounts=F.count_if(is_overflow),
            fully_invoiced_items=F.count_if("is_fully_invoiced"),
        ),
        *delivery_status_counts(),
    )
    count_columns = (
        "fully_invoiced_items",
        "completed_items",
        "overdue_items",
        "pending_items",
        "unfit_amounts",
    )
    return subtotals.agg(
        *alias_columns(
            line_items=zero_if_null(F.sum("items")),
            orders=orders.agg(F.count_distinct("po_number")).scalar(),
            **{
                metric: F.count_distinct(column)
                for metric, column in dimensions.items()
            },
            blank_vendor_items=sum_where(~is_filled("vendor_id"), "items"),
            earliest_order=F.min("earliest"),
            latest_order=F.max("latest"),
            total_net_amount=F.sum("amount"),
            **{name: zero_if_null(F.sum(name)) for name in count_columns},
        )
    )


PURCHASE_ORDERS = Table(
    layer="silver",
    name="purchase_orders",
    build=conform_purchase_orders,
    reads=(
        extracts.RAW_PO_HEADERS,
        extracts.RAW_PO_ITEMS,
        extracts.RAW_PO_SCHEDULE_LINES,
        AS_OF,
    ),
    validate=summarise_purchase_orders,
    numbers=(
        NumericFields(extracts.RAW_PO_ITEMS, ("order_quantity", "net_price_amount")),
        NumericFields(
            extracts.RAW_PO_SCHEDULE_LINES, ("order_quantity", "committed_quantity")
        ),
    ),
    source_system="ERP",
    stored_only=("po_type", "incoterms", "storage_location", "order_unit"),
)


def silver_purchase_orders(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Rebuild the purchase orders table, with header fields, schedule and delivery status for each item."""
    return Warehouse(spark, source_dir, **options).refresh(PURCHASE_ORDERS)


def purchase_order_totals(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Return control totals for purchase order items, to reconcile with the ERP after a load."""
    return Warehouse(spark, source_dir, **options).report(
        summarise_purchase_orders, PURCHASE_ORDERS
    )
