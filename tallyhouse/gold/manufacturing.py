"""Compare production and planned supply with customer demand."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.labels import first_match, highest_priority_label, label_rank
from tallyhouse.functions.measures import mean, row_count
from tallyhouse.gold.material_quality import MATERIAL_QUALITY, MATERIAL_QUALITY_COLUMNS
from tallyhouse.operators.frames import alias_columns, sort_summary
from tallyhouse.plans.datasets import Table
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.silver.inventory import INVENTORY, RISK_LEVELS
from tallyhouse.silver.movements import MATERIAL_PLANT_KEY
from tallyhouse.silver.production import PLANNED_ORDERS, PRODUCTION_ORDERS
from tallyhouse.silver.sales import SALES_ORDERS

SUPPLY_GAP = "SUPPLY GAP"
_SUPPLY_STATUSES = (SUPPLY_GAP, "PARTIAL COVERAGE", "SUPPLY ADEQUATE")

_DETAIL_COLUMNS = (
    "production_confirmed_qty",
    "avg_production_duration_days",
    "total_delivered_to_customers",
    "sales_order_count",
    "unrestricted_stock",
    "planned_order_count",
    "next_planned_start",
    *MATERIAL_QUALITY_COLUMNS,
)


def _aggregate_production(production_orders: DataFrame) -> DataFrame:
    return production_orders.groupBy(*MATERIAL_PLANT_KEY, "order_status").agg(
        *alias_columns(
            production_order_count=row_count(),
            production_planned_qty=F.sum("total_quantity"),
            production_confirmed_qty=F.sum("confirmed_yield_qty"),
            avg_production_completion=mean("completion_pct"),
            avg_production_duration_days=mean("planned_duration_days"),
            overdue_production_orders=F.count_if("is_overdue"),
        )
    )


def _aggregate_demand(sales_orders: DataFrame) -> DataFrame:
    active_orders = sales_orders.filter("is_active_order")
    return active_orders.groupBy(*MATERIAL_PLANT_KEY).agg(
        *alias_columns(
            sales_order_count=F.count_distinct("sales_order"),
            total_sales_demand_qty=F.sum("requested_qty"),
            total_delivered_to_customers=F.sum("delivered_qty"),
            open_customer_demand=F.sum("open_demand_qty"),
            customer_fulfillment_rate=mean("fulfillment_rate_pct"),
        )
    )


def _aggregate_stock(inventory: DataFrame) -> DataFrame:
    return inventory.groupBy(*MATERIAL_PLANT_KEY).agg(
        *alias_columns(
            available_stock=F.sum("available_qty"),
            unrestricted_stock=F.sum("unrestricted_qty"),
            stockout_risk=highest_priority_label("stockout_risk", RISK_LEVELS),
        )
    )


def _aggregate_planned_supply(planned_orders: DataFrame) -> DataFrame:
    return planned_orders.groupBy(*MATERIAL_PLANT_KEY).agg(
        *alias_columns(
            planned_supply_qty=F.sum("open_quantity"),
            planned_order_count=F.count_distinct("planned_order"),
            next_planned_start=F.min("planned_start_date"),
        )
    )


def build_manufacturing_analytics(
    production_orders: DataFrame,
    sales_orders: DataFrame,
    inventory: DataFrame,
    planned_orders: DataFrame,
    material_quality: DataFrame,
) -> DataFrame:
    """Return one row per material, plant and production status, including materials with demand but no production.

    Demand, stock and planned supply are at material and plant grain, so they repeat for each status.
    """
    metrics = (
        _aggregate_production(production_orders)
        .join(_aggregate_demand(sales_orders), MATERIAL_PLANT_KEY, "full")
        .join(_aggregate_stock(inventory), MATERIAL_PLANT_KEY, "left")
        .join(_aggregate_planned_supply(planned_orders), MATERIAL_PLANT_KEY, "left")
        .fillna(0)
        .fillna({"stockout_risk": "UNKNOWN"})
        .join(material_quality, MATERIAL_PLANT_KEY, "left")
    )
    balance = (
        F.col("available_stock")
        + F.col("planned_supply_qty")
        - F.col("open_customer_demand")
    )
    status_rules = [
        ("SUPPLY ADEQUATE", balance >= 0),
        ("PARTIAL COVERAGE", F.col("available_stock") > 0),
    ]
    return metrics.select(
        *MATERIAL_PLANT_KEY,
        "order_status",
        "production_order_count",
        "production_planned_qty",
        "avg_production_completion",
        "overdue_production_orders",
        "total_sales_demand_qty",
        "open_customer_demand",
        "customer_fulfillment_rate",
        "available_stock",
        "stockout_risk",
        "planned_supply_qty",
        *alias_columns(
            supply_demand_balance=balance,
            supply_demand_status=first_match(status_rules, SUPPLY_GAP),
        ),
        *_DETAIL_COLUMNS,
    )


def summarise_manufacturing_analytics(manufacturing: DataFrame) -> DataFrame:
    """Summarise planned production, demand, stock and overdue orders by supply status and stockout risk, worst first.

    Demand and stock are counted once per material and plant, even though they repeat for each production status.
    """
    status_columns = ["supply_demand_status", "stockout_risk"]
    material_totals = manufacturing.groupBy(
        *MATERIAL_PLANT_KEY, *status_columns, "open_customer_demand", "available_stock"
    ).agg(
        *alias_columns(
            planned=F.sum("production_planned_qty"),
            overdue=F.sum("overdue_production_orders"),
        )
    )
    summary = material_totals.groupBy(*status_columns).agg(
        *alias_columns(
            material_plants=row_count(),
            total_planned_production=F.sum("planned"),
            total_open_demand=F.sum("open_customer_demand"),
            total_available_stock=F.sum("available_stock"),
            overdue_orders=F.sum("overdue"),
        )
    )
    return sort_summary(
        summary,
        label_rank("supply_demand_status", _SUPPLY_STATUSES),
        label_rank("stockout_risk", RISK_LEVELS),
    )


MANUFACTURING_ANALYTICS = Table(
    layer="gold",
    name="manufacturing_analytics",
    build=build_manufacturing_analytics,
    reads=(
        PRODUCTION_ORDERS,
        SALES_ORDERS,
        INVENTORY,
        PLANNED_ORDERS,
        MATERIAL_QUALITY,
    ),
    validate=summarise_manufacturing_analytics,
    stored_only=_DETAIL_COLUMNS,
)


def gold_manufacturing_analytics(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Rebuild the manufacturing mart: production, demand, stock, planned supply and the supply-demand balance."""
    return Warehouse(spark, source_dir, **options).refresh(MANUFACTURING_ANALYTICS)


def supply_status_summary(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Summarise demand, stock and overdue production orders by supply status."""
    warehouse = Warehouse(spark, source_dir, **options)
    return warehouse.report(summarise_manufacturing_analytics, MANUFACTURING_ANALYTICS)
