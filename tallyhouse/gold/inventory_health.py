"""Inventory health: stock aging and coverage of planned demand by stock and inbound orders."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import days_since
from tallyhouse.functions.labels import bucket_above, decode, first_match, label_rank
from tallyhouse.functions.measures import (
    mean,
    zero_if_null,
    safe_divide,
    row_count,
    sum_where,
)
from tallyhouse.gold.material_quality import MATERIAL_QUALITY, MATERIAL_QUALITY_COLUMNS
from tallyhouse.operators.frames import alias_columns, sort_summary
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.datasets import AS_OF, Table, View
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.silver.inventory import INVENTORY, STOCK_POSITION_KEY
from tallyhouse.silver.logistics import LOGISTICS_RATES
from tallyhouse.silver.movements import (
    MATERIAL_PLANT_KEY,
    MATERIAL_DOCUMENTS,
    quantity_issued,
    quantity_received,
)
from tallyhouse.silver.production import PLANNED_ORDERS
from tallyhouse.silver.purchasing import PURCHASE_ORDERS

AGING_COLUMNS = (
    "last_movement_date",
    "total_movements",
    "total_received",
    "total_issued",
    "days_since_last_movement",
    "stock_aging_status",
    "estimated_days_of_stock",
    "min_replenishment_days",
    "avg_replenishment_days",
)
_DETAIL_COLUMNS = (
    "unrestricted_qty",
    "quality_inspection_qty",
    "blocked_qty",
    "quality_hold_exceeds_free",
    "planned_order_count",
    "next_requirement_date",
    *AGING_COLUMNS,
    *MATERIAL_QUALITY_COLUMNS,
)

# Exclusive lower bound on days since the last movement for each label. Stock with no movements counts as fast moving.
_AGING_THRESHOLDS = {
    "SLOW MOVING (>180 days)": 180,
    "MEDIUM MOVING (90-180 days)": 90,
    "ACTIVE (30-90 days)": 30,
}
_FAST_MOVING = "FAST MOVING (<30 days)"
# Default replenishment days for plants without freight quotes.
_DEFAULT_MIN_DAYS, _DEFAULT_AVG_DAYS = 7, 14.0
# Action for each stockout risk level, and the escalated action when there is no inbound supply.
_ACTIONS = {
    "CRITICAL": "CRITICAL - SUPPLY INCOMING",
    "HIGH": "HIGH RISK - MONITOR",
    "MEDIUM": "MEDIUM RISK",
    "LOW": "LOW RISK",
}
_ACTIONS_WITHOUT_SUPPLY = {
    "CRITICAL": "URGENT ACTION REQUIRED",
    "HIGH": "HIGH RISK - NO SUPPLY",
}
URGENT_ACTIONS = (*_ACTIONS_WITHOUT_SUPPLY.values(), _ACTIONS["CRITICAL"])
_ACTIONS_BY_URGENCY = [
    actions[risk]
    for risk in _ACTIONS
    for actions in (_ACTIONS_WITHOUT_SUPPLY, _ACTIONS)
    if risk in actions
]


def with_aging(
    inventory: DataFrame,
    movements: DataFrame,
    freight_rates: DataFrame,
    as_of: date,
    **further: Column
) -> DataFrame:
    """Enrich stock positions with movement metrics per material and plant, and freight lead times per plant.

    `further` specifies additional named aggregates over the movements.
    """
    lead_times = freight_rates.groupBy(F.col("plant_code").alias("plant")).agg(
        *alias_columns(
            min_replenishment_days=F.min("est_delivery_days"),
            avg_replenishment_days=mean("est_delivery_days"),
        )
    )
    movement_stats = movements.groupBy(*MATERIAL_PLANT_KEY).agg(
        *alias_columns(
            last_movement_date=F.max("posting_date"),
            total_movements=row_count(),
            total_received=quantity_received(),
            total_issued=quantity_issued(),
            **further,
        )
    )
    idle_days = days_since("last_movement_date", as_of)
    issued_qty = F.col("total_issued")
    days_of_stock = safe_divide(F.col("available_qty") * idle_days, issued_qty)
    positions = lookup_join(inventory, lead_times, ["plant"]).join(
        movement_stats, MATERIAL_PLANT_KEY, "left"
    )
    return positions.withColumns(
        {
            "days_since_last_movement": idle_days,
            "stock_aging_status": bucket_above(
                idle_days, _AGING_THRESHOLDS, _FAST_MOVING
            ),
            "estimated_days_of_stock": F.when(
                (idle_days > 0) & (issued_qty > 0), days_of_stock
            ),
            "min_replenishment_days": F.coalesce(
                "min_replenishment_days", F.lit(_DEFAULT_MIN_DAYS)
            ),
            "avg_replenishment_days": F.coalesce(
                "avg_replenishment_days", F.lit(_DEFAULT_AVG_DAYS)
            ),
        }
    )


def _aggregate_planned_demand(planned_orders: DataFrame) -> DataFrame:
    return planned_orders.groupBy(*MATERIAL_PLANT_KEY).agg(
        *alias_columns(
            planned_demand_qty=F.sum("open_quantity"),
            planned_order_count=F.count_distinct("planned_order"),
            next_requirement_date=F.min("planned_start_date"),
        )
    )


def _aggregate_inbound_supply(orders: DataFrame) -> DataFrame:
    open_orders = orders.filter(F.col("delivery_status").isin("PENDING", "OVERDUE"))
    return open_orders.groupBy(*MATERIAL_PLANT_KEY).agg(
        *alias_columns(
            open_po_inbound_qty=F.sum(
                F.col("order_qty") - zero_if_null("scheduled_qty")
            ),
            open_po_count=F.count_distinct("po_number"),
            next_po_delivery_date=F.min("scheduled_delivery_date"),
        )
    )


def build_inventory_health(
    aged_stock: DataFrame,
    planned_orders: DataFrame,
    orders: DataFrame,
    material_quality: DataFrame,
) -> DataFrame:
    """Return one row per stock position, with its coverage and action priority.

    Demand, supply and quality are at material and plant grain, so they repeat for each storage location.
    """
    positions = (
        aged_stock.join(
            _aggregate_planned_demand(planned_orders), MATERIAL_PLANT_KEY, "left"
        )
        .join(_aggregate_inbound_supply(orders), MATERIAL_PLANT_KEY, "left")
        .join(material_quality, MATERIAL_PLANT_KEY, "left")
    )
    available = F.col("available_qty")
    demand = zero_if_null("planned_demand_qty")
    inbound = zero_if_null("open_po_inbound_qty")
    net_coverage = available + inbound - demand
    coverage_rules = [
        ("COVERED", net_coverage >= 0),
        ("PARTIALLY COVERED", available > 0),
    ]
    no_supply_action = F.when(
        inbound == 0, decode("stockout_risk", _ACTIONS_WITHOUT_SUPPLY)
    )
    return positions.select(
        *STOCK_POSITION_KEY,
        "total_stock_qty",
        "available_qty",
        "stockout_risk",
        *alias_columns(planned_demand_qty=demand, open_po_inbound_qty=inbound),
        "open_po_count",
        "next_po_delivery_date",
        *alias_columns(
            net_coverage_qty=net_coverage,
            coverage_status=first_match(coverage_rules, "NOT COVERED"),
            action_priority=F.coalesce(
                no_supply_action, decode("stockout_risk", _ACTIONS)
            ),
        ),
        *_DETAIL_COLUMNS,
    )


def summarise_inventory_health(health: DataFrame) -> DataFrame:
    """Summarise stock, demand, inbound supply and uncovered positions by action priority and aging, most urgent first.

    Demand and supply are counted once per material and plant, and attributed to its most urgent position.
    """
    urgency_rank = label_rank("action_priority", _ACTIONS_BY_URGENCY)
    is_most_urgent = (
        F.row_number().over(
            Window.partitionBy(*MATERIAL_PLANT_KEY).orderBy(urgency_rank)
        )
        == 1
    )
    summary = (
        health.withColumn("is_foremost", is_most_urgent)
        .groupBy("action_priority", "stock_aging_status")
        .agg(
            *alias_columns(
                positions=row_count(),
                total_available_qty=F.sum("available_qty"),
                total_demand_qty=sum_where(F.col("is_foremost"), "planned_demand_qty"),
                total_inbound_qty=sum_where(
                    F.col("is_foremost"), "open_po_inbound_qty"
                ),
                uncovered_positions=F.count_if(
                    F.col("coverage_status") == "NOT COVERED"
                ),
            )
        )
    )
    return sort_summary(
        summary, urgency_rank, label_rank("stock_aging_status", list(_AGING_THRESHOLDS))
    )


AGED_STOCK = View(
    build=with_aging, reads=(INVENTORY, MATERIAL_DOCUMENTS, LOGISTICS_RATES, AS_OF)
)
INVENTORY_HEALTH = Table(
    layer="gold",
    name="inventory_health",
    build=build_inventory_health,
    reads=(AGED_STOCK, PLANNED_ORDERS, PURCHASE_ORDERS, MATERIAL_QUALITY),
    validate=summarise_inventory_health,
    stored_only=_DETAIL_COLUMNS,
)


def gold_inventory_health(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Rebuild the inventory mart: stock compared with demand and inbound orders, with an action priority."""
    return Warehouse(spark, source_dir, **options).refresh(INVENTORY_HEALTH)


def inventory_aging(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Return each stock position's age since its last movement, with days of stock and replenishment time."""
    return (
        Warehouse(spark, source_dir, **options)
        .result(AGED_STOCK)
        .select(*STOCK_POSITION_KEY, *AGING_COLUMNS)
    )


def action_priority_summary(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Summarise the replenishment workload: positions, stock, demand and supply by action priority and aging."""
    return Warehouse(spark, source_dir, **options).report(
        summarise_inventory_health, INVENTORY_HEALTH
    )
