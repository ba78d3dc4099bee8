"""Silver table for sales orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import truncate_to_month, year_and_month
from tallyhouse.functions.measures import mean, zero_if_null, percent_or_zero, row_count
from tallyhouse.functions.parsing import erp_date, is_filled, number
from tallyhouse.operators.frames import alias_columns, union_all
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.datasets import NumericFields, Table
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources import extracts

_ITEM_KEY = ["sales_order", "sales_order_item"]
_NUMERIC_COLUMNS = (
    "requested_quantity",
    "confirmed_quantity",
    "net_amount",
    "delivered_quantity",
)


def _prepare_order_headers(sales_records: DataFrame) -> DataFrame:
    return extracts.SALES_HEADER.current(sales_records).select(
        "sales_order",
        "customer_id",
        *alias_columns(
            sales_org="sales_organization",
            currency="transaction_currency",
            creation_date=erp_date("creation_date"),
            requested_delivery_date=erp_date("requested_delivery_date"),
        ),
    )


def _join_items_to_schedules(sales_records: DataFrame) -> DataFrame:
    items = extracts.SALES_ITEM.current(sales_records).select(
        *_ITEM_KEY,
        "material_group",
        "rejection_reason",
        *alias_columns(
            material_number="material",
            plant="original_plant",
            requested_qty=number("requested_quantity"),
            confirmed_qty=number("confirmed_quantity"),
            item_net_amount=number("net_amount"),
        ),
    )
    delivery_aggs = alias_columns(
        delivered_qty=F.sum(number("delivered_quantity")),
        first_confirmed_date=F.min(erp_date("confirmed_delivery_date")),
    )
    schedules = (
        extracts.SALES_SCHEDULE_LINE.current(sales_records)
        .groupBy(*_ITEM_KEY)
        .agg(*delivery_aggs)
    )
    return items.join(schedules, _ITEM_KEY, "left")


def conform_sales_orders(sales_records: DataFrame) -> DataFrame:
    """Return one row per sales order item, plus one row with null item columns per order without items.

    The two cases are built separately and unioned because Spark cannot split a skewed partition (a very large
    order) on the nullable side of an outer join.
    """
    headers = _prepare_order_headers(sales_records)
    order_items = lookup_join(
        _join_items_to_schedules(sales_records), headers, ["sales_order"], "inner"
    ).select(
        *_ITEM_KEY,
        "sales_org",
        "customer_id",
        "currency",
        "creation_date",
        "requested_delivery_date",
        "material_number",
        "material_group",
        "plant",
        "requested_qty",
        "confirmed_qty",
        "item_net_amount",
        "delivered_qty",
        *alias_columns(
            delivery_date_variance_days=F.datediff(
                "first_confirmed_date", "requested_delivery_date"
            ),
            is_active_order=~is_filled("rejection_reason"),
            open_demand_qty=F.col("requested_qty") - zero_if_null("confirmed_qty"),
            fulfillment_rate_pct=percent_or_zero("confirmed_qty", "requested_qty"),
        ),
        "rejection_reason",
    )
    orders_with_items = (
        extracts.SALES_ITEM.versions(sales_records).select("sales_order").distinct()
    )
    orders = union_all(
        [order_items, headers.join(orders_with_items, "sales_order", "left_anti")]
    )
    return orders.select(
        "*",
        *year_and_month("creation_date", "order"),
        truncate_to_month("creation_date").alias("order_month_date"),
    )


def summarise_sales_orders(sales: DataFrame) -> DataFrame:
    """Aggregate order counts, net amount and open demand by month and currency."""
    return sales.groupBy("order_year", "order_month", "currency").agg(
        *alias_columns(
            orders=F.count_distinct("sales_order"),
            line_items=row_count(),
            active_line_items=F.count_if("is_active_order"),
            total_net_amount=F.sum("item_net_amount"),
            avg_fulfillment_pct=mean("fulfillment_rate_pct"),
            total_open_demand=F.sum("open_demand_qty"),
        )
    )


SALES_ORDERS = Table(
    layer="silver",
    name="sales_orders",
    build=conform_sales_orders,
    reads=(extracts.RAW_SALES,),
    validate=summarise_sales_orders,
    numbers=(NumericFields(extracts.RAW_SALES, _NUMERIC_COLUMNS),),
    source_system="ERP",
    stored_only=("rejection_reason", "order_year", "order_month", "order_month_date"),
)


def silver_sales_orders(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Rebuild the sales orders table, with fulfilment rate and open quantity for each item."""
    return Warehouse(spark, source_dir, **options).refresh(SALES_ORDERS)


def monthly_sales_summary(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Return sales order counts, net amount and open demand by month and currency."""
    return Warehouse(spark, source_dir, **options).report(
        summarise_sales_orders, SALES_ORDERS
    )
