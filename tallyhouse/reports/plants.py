"""Reports on plant production, demand, planning and maintenance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.labels import bucket_at_most
from tallyhouse.functions.measures import (
    count_distinct_non_empty,
    mean,
    multiply_decimals,
    row_count,
)
from tallyhouse.functions.parsing import is_filled
from tallyhouse.gold.manufacturing import MANUFACTURING_ANALYTICS, SUPPLY_GAP
from tallyhouse.operators.frames import alias_columns
from tallyhouse.operators.ranking import DEFAULT_TOP_N, top_n
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.silver.maintenance import (
    MAINTENANCE_COMPONENTS,
    MAINTENANCE_NOTIFICATIONS,
)
from tallyhouse.silver.production import PLANNED_ORDERS, PRODUCTION_ITEMS
from tallyhouse.silver.sales import SALES_ORDERS

_MART_KEY = ["material_number", "plant", "order_status"]
# Inclusive upper bound on a planned order's `days_until_start` for each urgency bucket.
_URGENCY_MAX_DAYS = {
    "OVERDUE": -1,
    "THIS WEEK": 7,
    "THIS MONTH": 30,
    "THIS QUARTER": 90,
}


def production_metrics(manufacturing: DataFrame) -> DataFrame:
    """Select completion, supply balance and quality metrics. Quality defaults to zero for uninspected materials."""
    quality_columns = ["avg_defect_rate_pct", "avg_quality_score"]
    return manufacturing.fillna(0, subset=quality_columns).select(
        *_MART_KEY,
        "avg_production_completion",
        "overdue_production_orders",
        "supply_demand_balance",
        "supply_demand_status",
        "customer_fulfillment_rate",
        "open_customer_demand",
        *quality_columns,
    )


def overdue_production(
    manufacturing: DataFrame, size: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the top `size` mart rows by overdue production order count."""
    overdue = manufacturing.filter(F.col("overdue_production_orders") > 0).select(
        *_MART_KEY,
        "overdue_production_orders",
        "avg_production_completion",
        "customer_fulfillment_rate",
    )
    return top_n(overdue, [F.desc("overdue_production_orders"), *_MART_KEY], size)


def uncovered_demand(manufacturing: DataFrame) -> DataFrame:
    """Return out-of-stock mart rows whose open demand exceeds planned supply."""
    return manufacturing.filter(F.col("supply_demand_status") == SUPPLY_GAP).select(
        *_MART_KEY,
        "production_order_count",
        "total_sales_demand_qty",
        "available_stock",
        "planned_supply_qty",
        "supply_demand_balance",
        "stockout_risk",
    )


def schedule_adherence(production_items: DataFrame) -> DataFrame:
    """Aggregate yield and schedule variance by plant and order status. Early deliveries have negative variance."""
    return production_items.groupBy("plant", "order_status").agg(
        *alias_columns(
            item_count=row_count(),
            order_count=F.count_distinct("production_order"),
            materials=count_distinct_non_empty("material_number"),
            late_items=F.count_if("is_late"),
            avg_planned_qty=mean("planned_qty"),
            avg_yield_rate=mean("yield_rate_pct"),
            avg_schedule_variance_days=mean("schedule_variance_days"),
        )
    )


def demand_signal(sales_orders: DataFrame) -> DataFrame:
    """Aggregate active sales orders by month, material group, sales organisation, plant and currency."""
    active_orders = sales_orders.filter("is_active_order")
    return active_orders.groupBy(
        "order_year", "order_month", "material_group", "sales_org", "plant", "currency"
    ).agg(
        *alias_columns(
            order_count=F.count_distinct("sales_order"),
            line_items=row_count(),
            total_requested_qty=F.sum("requested_qty"),
            total_confirmed_qty=F.sum("confirmed_qty"),
            total_net_amount=F.sum("item_net_amount"),
            total_open_demand=F.sum("open_demand_qty"),
            avg_fulfillment_pct=mean("fulfillment_rate_pct"),
        )
    )


def planning_urgency(planned_orders: DataFrame) -> DataFrame:
    """Aggregate planned orders by plant, procurement type, status and urgency bucket."""
    bucket = bucket_at_most("days_until_start", _URGENCY_MAX_DAYS, "FUTURE").alias(
        "urgency_bucket"
    )
    return planned_orders.groupBy(
        "plant", "procurement_category_desc", "planning_status", bucket
    ).agg(
        *alias_columns(
            planned_orders=F.count_distinct("planned_order"),
            distinct_materials=count_distinct_non_empty("material_number"),
            assigned_suppliers=count_distinct_non_empty("fixed_supplier"),
            total_quantity=F.sum("total_quantity"),
            total_open_quantity=F.sum("open_quantity"),
        )
    )


def downtime(notifications: DataFrame) -> DataFrame:
    """Aggregate faults, downtime and resolution time by plant, priority and unit. Units are not converted."""
    return notifications.groupBy("plant", "priority_level", "downtime_unit").agg(
        *alias_columns(
            notification_count=row_count(),
            downtime_events=F.count_if("is_object_down"),
            completed_notifications=F.count_if("is_completed"),
            open_notifications=F.count_if(~F.col("is_completed")),
            total_downtime=F.sum("downtime_duration"),
            avg_resolution_days=mean("resolution_days"),
        )
    )


def equipment_upkeep(components: DataFrame, notifications: DataFrame) -> DataFrame:
    """Aggregate maintenance parts cost and fault counts by equipment."""
    parts_costs = (
        components.filter(is_filled("equipment"))
        .groupBy("equipment")
        .agg(
            *alias_columns(
                orders_with_parts=F.count_distinct("order_number"),
                parts_cost=F.sum(multiply_decimals("required_qty", "component_price")),
            )
        )
    )
    equipment_notifications = notifications.filter(is_filled("technical_object"))
    fault_counts = equipment_notifications.groupBy(
        F.col("technical_object").alias("equipment")
    ).agg(
        *alias_columns(
            faults=row_count(),
            open_faults=F.count_if(~F.col("is_completed")),
            downtime_events=F.count_if("is_object_down"),
        )
    )
    return parts_costs.join(fault_counts, "equipment", "full").fillna(0)


def dashboard_production_metrics(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Report production completion, supply balance and quality by material, plant and status."""
    return Warehouse(spark, source_dir, **options).report(
        production_metrics, MANUFACTURING_ANALYTICS
    )


def dashboard_overdue_production(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Report the top 20 (material, plant, status) groups by overdue production order count."""
    return Warehouse(spark, source_dir, **options).report(
        overdue_production, MANUFACTURING_ANALYTICS
    )


def supply_gaps(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Report materials whose customer demand is not covered by stock or planned supply."""
    return Warehouse(spark, source_dir, **options).report(
        uncovered_demand, MANUFACTURING_ANALYTICS
    )


def production_schedule_adherence(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Report production yield and schedule variance by plant and order status."""
    return Warehouse(spark, source_dir, **options).report(
        schedule_adherence, PRODUCTION_ITEMS
    )


def monthly_demand_signal(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Report monthly demand, fulfilment and open quantity by material group, sales organisation and plant."""
    return Warehouse(spark, source_dir, **options).report(demand_signal, SALES_ORDERS)


def planned_order_urgency(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Report planned orders by plant, procurement type, status and urgency."""
    return Warehouse(spark, source_dir, **options).report(
        planning_urgency, PLANNED_ORDERS
    )


def maintenance_downtime(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Report equipment downtime, resolution time and open faults by plant and priority."""
    return Warehouse(spark, source_dir, **options).report(
        downtime, MAINTENANCE_NOTIFICATIONS
    )


def maintenance_parts_cost(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Report spare parts cost and fault counts by equipment to support replacement decisions."""
    warehouse = Warehouse(spark, source_dir, **options)
    return warehouse.report(
        equipment_upkeep, MAINTENANCE_COMPONENTS, MAINTENANCE_NOTIFICATIONS
    )
