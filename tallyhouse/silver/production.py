"""Silver tables for production orders, production order items and planned orders."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import days_until, year_and_month
from tallyhouse.functions.labels import describe_code, first_match
from tallyhouse.functions.measures import mean, zero_if_null, percent_or_zero, row_count
from tallyhouse.functions.parsing import erp_date, is_marked, is_true, number
from tallyhouse.operators.frames import alias_columns
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.datasets import AS_OF, NumericFields, Table
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources import extracts

# Flag column for each order status. Flags are cumulative, so the most advanced status comes first.
_STATUS_FLAG_COLUMNS = {
    "CLOSED": "order_is_closed",
    "TECO": "order_is_technically_completed",
    "CONFIRMED": "order_is_confirmed",
    "DELIVERED": "order_is_delivered",
    "PARTIALLY DELIVERED": "order_is_partially_delivered",
    "RELEASED": "order_is_released",
    "CREATED": "order_is_created",
}
_FINISHED_STATUSES = ("CLOSED", "TECO")
# Descriptions of the ERP procurement category codes.
_PROCUREMENT_CATEGORIES = {
    "E": "In-house Production",
    "F": "External Procurement",
    "X": "Both",
}

_PLANNING_DETAIL_COLUMNS = (
    "planned_end_date",
    "goods_receipt_qty",
    "procurement_category",
    "is_firm",
    "is_convertible",
)


def conform_production_orders(plant_orders: DataFrame, as_of: date) -> DataFrame:
    """Return one row per non-deleted production order, with its status, completion and schedule."""
    is_deleted = is_marked("order_is_deleted") | is_marked(
        "order_is_marked_for_deletion"
    )
    status = first_match(
        ((name, is_marked(flag)) for name, flag in _STATUS_FLAG_COLUMNS.items()),
        "UNKNOWN",
    )
    orders = (
        extracts.PRODUCTION_ORDER.current(plant_orders)
        .filter(~is_deleted)
        .withColumns(
            {
                "total_quantity": number("total_quantity"),
                "confirmed_yield_qty": number("confirmed_yield_qty"),
                "creation_date": erp_date("creation_date"),
                "planned_start_date": erp_date("planned_start_date"),
                "planned_end_date": erp_date("planned_end_date"),
                "scheduled_end_date": erp_date("scheduled_end_date"),
                "order_status": status,
            }
        )
    )
    planned_end = F.col("planned_end_date")
    return orders.select(
        *alias_columns(
            production_order="manufacturing_order", material_number="material"
        ),
        "plant",
        "total_quantity",
        "confirmed_yield_qty",
        *alias_columns(
            completion_pct=percent_or_zero("confirmed_yield_qty", "total_quantity"),
            order_status="order_status",
            creation_date="creation_date",
            planned_end_date=planned_end,
            planned_duration_days=F.datediff(planned_end, "planned_start_date"),
            schedule_vs_plan_variance=F.datediff("scheduled_end_date", planned_end),
            days_until_planned_end=days_until(planned_end, as_of),
            is_overdue=is_true(planned_end < as_of)
            & ~F.col("order_status").isin(*_FINISHED_STATUSES),
        ),
        "planned_start_date",
        "scheduled_end_date",
        *year_and_month("creation_date", "creation"),
    )


def summarise_production_orders(orders: DataFrame) -> DataFrame:
    """Aggregate order counts, quantities and overdue counts by status and plant."""
    return orders.groupBy("order_status", "plant").agg(
        *alias_columns(
            orders=row_count(),
            materials=F.count_distinct("material_number"),
            total_planned_qty=F.sum("total_quantity"),
            total_confirmed_qty=F.sum("confirmed_yield_qty"),
            avg_completion_pct=mean("completion_pct"),
            overdue_orders=F.count_if("is_overdue"),
            avg_planned_duration_days=mean("planned_duration_days"),
        )
    )


def conform_production_items(
    plant_orders: DataFrame, production_orders: DataFrame
) -> DataFrame:
    """Return one row per item of a non-deleted production order, with yield and delay against the planned end."""
    items = extracts.PRODUCTION_ITEM.current(plant_orders).select(
        *alias_columns(
            production_order="manufacturing_order",
            order_item="manufacturing_order_item",
            planned_qty=number("total_quantity"),
            goods_receipt_qty=number("goods_receipt_qty"),
            actual_delivery_date=erp_date("actual_delivery_date"),
        )
    )
    delay_days = F.datediff("actual_delivery_date", "planned_end_date")
    return lookup_join(items, production_orders, ["production_order"], "inner").select(
        "production_order",
        "order_item",
        "material_number",
        "plant",
        "order_status",
        "planned_qty",
        "goods_receipt_qty",
        "actual_delivery_date",
        *alias_columns(
            yield_rate_pct=percent_or_zero("goods_receipt_qty", "planned_qty"),
            schedule_variance_days=delay_days,
            is_late=is_true(delay_days > 0),
        ),
    )


def conform_planned_orders(plant_orders: DataFrame, as_of: date) -> DataFrame:
    """Return one row per planned order and bill-of-materials item, with open quantity and days until start."""
    orders = extracts.PLANNED_ORDER.current(plant_orders).withColumns(
        {
            "total_quantity": number("total_quantity"),
            "goods_receipt_qty": number("goods_receipt_qty"),
            "planned_start_date": erp_date("planned_start_date"),
            "planned_end_date": erp_date("planned_end_date"),
        }
    )
    status_rules = [
        ("FIRM", F.col("is_firm")),
        ("CONVERTIBLE", F.col("is_convertible")),
    ]
    return orders.select(
        "planned_order",
        "bom_item",
        F.col("material").alias("material_number"),
        "plant",
        "fixed_supplier",
        "total_quantity",
        *alias_columns(
            open_quantity=F.col("total_quantity") - zero_if_null("goods_receipt_qty"),
            planning_status=first_match(status_rules, "PLANNED"),
            procurement_category_desc=describe_code(
                "procurement_category", _PROCUREMENT_CATEGORIES
            ),
            planned_start_date="planned_start_date",
            planned_duration_days=F.datediff("planned_end_date", "planned_start_date"),
            days_until_start=days_until("planned_start_date", as_of),
        ),
        *_PLANNING_DETAIL_COLUMNS,
        *year_and_month("planned_start_date", "planned"),
    )


def summarise_planned_orders(planned: DataFrame) -> DataFrame:
    """Return one row of control totals. `starting_within_week` includes orders whose start date has passed."""
    return planned.agg(
        *alias_columns(
            records=row_count(),
            materials=F.count_distinct("material_number"),
            plants=F.count_distinct("plant"),
            firm_orders=F.count_if("is_firm"),
            starting_within_week=F.count_if(F.col("days_until_start") <= 7),
            avg_quantity=mean("total_quantity"),
            avg_duration_days=mean("planned_duration_days"),
        )
    )


PRODUCTION_ORDERS = Table(
    layer="silver",
    name="production_orders",
    build=conform_production_orders,
    reads=(extracts.RAW_PLANT_ORDERS, AS_OF),
    validate=summarise_production_orders,
    numbers=(
        NumericFields(
            extracts.RAW_PLANT_ORDERS,
            ("total_quantity", "confirmed_yield_qty"),
            extracts.PRODUCTION_ORDER,
        ),
    ),
    source_system="ERP",
    stored_only=(
        "planned_start_date",
        "scheduled_end_date",
        "creation_year",
        "creation_month",
    ),
)
PRODUCTION_ITEMS = Table(
    layer="silver",
    name="production_items",
    build=conform_production_items,
    reads=(extracts.RAW_PLANT_ORDERS, PRODUCTION_ORDERS),
    numbers=(
        NumericFields(
            extracts.RAW_PLANT_ORDERS,
            ("total_quantity", "goods_receipt_qty"),
            extracts.PRODUCTION_ITEM,
        ),
    ),
    source_system="ERP",
)
PLANNED_ORDERS = Table(
    layer="silver",
    name="planned_orders",
    build=conform_planned_orders,
    reads=(extracts.RAW_PLANT_ORDERS, AS_OF),
    validate=summarise_planned_orders,
    numbers=(
        NumericFields(
            extracts.RAW_PLANT_ORDERS,
            ("total_quantity", "goods_receipt_qty"),
            extracts.PLANNED_ORDER,
        ),
    ),
    source_system="ERP",
    stored_only=(*_PLANNING_DETAIL_COLUMNS, "planned_year", "planned_month"),
)


def silver_production_orders(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Rebuild the production orders table, with status, completion, schedule variance and overdue flag."""
    return Warehouse(spark, source_dir, **options).refresh(PRODUCTION_ORDERS)


def silver_production_items(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Rebuild the production order items table, with yield rate and schedule variance."""
    return Warehouse(spark, source_dir, **options).refresh(PRODUCTION_ITEMS)


def silver_planned_orders(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Rebuild the planned orders table, with open quantity, planning status and days until start."""
    return Warehouse(spark, source_dir, **options).refresh(PLANNED_ORDERS)


def production_status_summary(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Return production order counts, quantities and overdue counts by status and plant."""
    return Warehouse(spark, source_dir, **options).report(
        summarise_production_orders, PRODUCTION_ORDERS
    )


def planned_order_totals(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Return control totals for planned orders."""
    return Warehouse(spark, source_dir, **options).report(
        summarise_planned_orders, PLANNED_ORDERS
    )
