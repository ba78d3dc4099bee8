"""Stockout risk and replenishment reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.labels import decode
from tallyhouse.functions.measures import round_half_up
from tallyhouse.gold.inventory_health import INVENTORY_HEALTH, URGENT_ACTIONS
from tallyhouse.operators.ranking import DEFAULT_TOP_N, top_n
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.silver.inventory import STOCK_POSITION_KEY

# Heat map intensity for each stockout risk level.
_RISK_SCORES = {"CRITICAL": 4, "HIGH": 3, "MEDIUM": 2, "LOW": 1}


def stock_risk(health: DataFrame, risk: str | None = None) -> DataFrame:
    """Return the status and heat map score of each stock position, optionally filtered by risk level."""
    if risk is not None:
        health = health.filter(F.col("stockout_risk") == F.lit(risk))
    return health.select(
        *STOCK_POSITION_KEY,
        "total_stock_qty",
        "available_qty",
        "stockout_risk",
        decode("stockout_risk", _RISK_SCORES).alias("risk_score"),
        "open_po_inbound_qty",
        "coverage_status",
        "days_since_last_movement",
        "avg_replenishment_days",
    )


def urgent_positions(health: DataFrame) -> DataFrame:
    """Return stock positions that are critical, or at high risk with nothing on order."""
    return health.filter(F.col("action_priority").isin(*URGENT_ACTIONS)).select(
        *STOCK_POSITION_KEY,
        "available_qty",
        "planned_demand_qty",
        "open_po_inbound_qty",
        "net_coverage_qty",
        "action_priority",
        "next_po_delivery_date",
    )


def first_to_run_out(health: DataFrame, size: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the `size` positions with the fewest estimated days of stock, among those with stock and consumption."""
    in_stock = health.filter(F.col("estimated_days_of_stock") > 0).select(
        *STOCK_POSITION_KEY,
        "available_qty",
        "stockout_risk",
        "estimated_days_of_stock",
        "avg_replenishment_days",
    )
    return top_n(
        in_stock,
        [round_half_up("estimated_days_of_stock", 6), *STOCK_POSITION_KEY],
        size,
    )


def dashboard_stock_risk(
    spark: SparkSession, source_dir: str, *, risk: str | None = None, **options
) -> DataFrame:
    """Report stock status and risk heat map scores, optionally filtered by risk level."""
    return Warehouse(spark, source_dir, **options).report(
        stock_risk, INVENTORY_HEALTH, risk=risk
    )


def critical_stock(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Report stock positions that need urgent replenishment."""
    return Warehouse(spark, source_dir, **options).report(
        urgent_positions, INVENTORY_HEALTH
    )


def shortest_stock_cover(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Report the 20 stock positions closest to stockout. See `critical_stock` for those already out of stock."""
    return Warehouse(spark, source_dir, **options).report(
        first_to_run_out, INVENTORY_HEALTH
    )
