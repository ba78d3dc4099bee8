"""Reorder recommendations and stock shortage projections."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.analysis.fulfilment import received_quantities
from tallyhouse.functions.labels import first_match, highest_priority_label
from tallyhouse.functions.measures import (
    zero_if_null,
    safe_divide,
    round_half_up,
    sum_where,
)
from tallyhouse.functions.parsing import is_filled
from tallyhouse.gold.inventory_health import with_aging
from tallyhouse.operators.frames import alias_columns, union_all
from tallyhouse.plans.datasets import AS_OF
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.silver import movements as moves
from tallyhouse.silver.inventory import INVENTORY, RISK_LEVELS
from tallyhouse.silver.logistics import LOGISTICS_RATES
from tallyhouse.silver.movements import MATERIAL_PLANT_KEY, MATERIAL_DOCUMENTS
from tallyhouse.silver.production import PLANNED_ORDERS
from tallyhouse.silver.purchasing import ORDER_ITEM_KEY, PURCHASE_ORDERS

_DAYS_PER_YEAR = 365


def recommend_actions(
    inventory: DataFrame, movements: DataFrame, freight_rates: DataFrame, as_of: date
) -> DataFrame:
    """Compute consumption, a reorder point and a recommended action for each stocked material and plant.

    The reorder point is the demand during the replenishment lead time, at the trailing 12-month consumption rate.
    """
    stock = inventory.groupBy(*MATERIAL_PLANT_KEY).agg(
        *(
            zero_if_null(F.sum(name)).alias(name)
            for name in ("total_stock_qty", "available_qty")
        ),
        highest_priority_label("stockout_risk", RISK_LEVELS).alias("stockout_risk"),
    )
    is_consumption = moves.has_movement_type(
        moves.COST_CENTER_ISSUE, moves.PRODUCTION_ISSUE, moves.SALES_ISSUE
    )
    in_trailing_year = F.col("posting_date").between(
        F.add_months(F.lit(as_of), -12), F.date_sub(F.lit(as_of), 1)
    )
    stock_aging = with_aging(
        stock,
        movements,
        freight_rates,
        as_of,
        consumed=sum_where(is_consumption & in_trailing_year, "quantity"),
    )

    annual_consumption = zero_if_null("consumed")
    reorder_point = (
        annual_consumption * F.col("avg_replenishment_days") / _DAYS_PER_YEAR
    )
    is_critical = F.col("stockout_risk") == "CRITICAL"
    is_below_reorder_point = F.col("available_qty") < round_half_up(reorder_point, 6)
    is_non_moving = F.col("days_since_last_movement") > _DAYS_PER_YEAR
    action_rules = [
        ("URGENT_REPLENISH", is_critical & is_below_reorder_point),
        ("REDUCE_STOCK", F.col("total_stock_qty") > annual_consumption),
        ("REVIEW_OBSOLETE", is_non_moving),
    ]
    recommendation_rules = [
        ("Urgent: Material at critical stock level", is_critical),
        ("High: Below reorder point", is_below_reorder_point),
        ("Review: No movement for 1+ year", is_non_moving),
    ]
    return stock_aging.select(
        *stock.columns,
        safe_divide(annual_consumption, F.lit(12)).alias("avg_monthly_consumption"),
        "days_since_last_movement",
        "avg_replenishment_days",
        *alias_columns(
            reorder_point=reorder_point,
            action_type=first_match(action_rules, "MONITOR"),
            recommended_action=first_match(recommendation_rules, "Monitor: Status OK"),
        ),
    )


def project_stock(
    orders: DataFrame,
    movements: DataFrame,
    planned_orders: DataFrame,
    inventory: DataFrame,
    as_of: date,
) -> DataFrame:
    """Project the closing stock per material and plant for each date on which a delivery or demand is due.

    Overdue items are treated as due on `as_of`. Pre-aggregating by day keeps window partitions to one row per day.
    """
    open_orders = orders.filter(F.col("delivery_status").isin("PENDING", "OVERDUE"))
    deliveries = open_orders.join(
        received_quantities(movements), ORDER_ITEM_KEY, "left"
    ).select(
        *MATERIAL_PLANT_KEY,
        *alias_columns(
            due="scheduled_delivery_date",
            inbound=F.col("order_qty") - zero_if_null("received_qty"),
        ),
    )
    demands = planned_orders.select(
        *MATERIAL_PLANT_KEY,
        *alias_columns(due="planned_start_date", demand="open_quantity"),
    )
    has_required_fields = (
        is_filled("material_number") & is_filled("plant") & F.col("due").isNotNull()
    )
    daily_totals = (
        union_all([deliveries, demands])
        .filter(has_required_fields & (F.coalesce("inbound", "demand") > 0))
        .groupBy(*MATERIAL_PLANT_KEY, F.greatest("due", F.lit(as_of)).alias("due_date"))
        .agg(
            *alias_columns(
                inbound_qty=zero_if_null(F.sum("inbound")),
                demand_qty=zero_if_null(F.sum("demand")),
            )
        )
    )
    stock = inventory.groupBy(*MATERIAL_PLANT_KEY).agg(
        F.sum("available_qty").alias("available")
    )
    stock_window = Window.partitionBy(*MATERIAL_PLANT_KEY)
    cumulative_net_qty = F.sum(F.col("inbound_qty") - F.col("demand_qty")).over(
        stock_window.orderBy("due_date")
    )
    projected = daily_totals.join(stock, MATERIAL_PLANT_KEY, "left").select(
        *MATERIAL_PLANT_KEY,
        "due_date",
        zero_if_null("available").alias("opening_qty"),
        "inbound_qty",
        "demand_qty",
        (zero_if_null("available") + cumulative_net_qty).alias("projected_qty"),
    )
    shortage_date = F.when(F.col("projected_qty") < 0, F.col("due_date"))
    return projected.withColumn(
        "first_shortage_date", F.min(shortage_date).over(stock_window)
    )


def inventory_action_items(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Recommend whether to replenish, reduce, review or monitor each stocked material, by consumption and reorder point."""
    warehouse = Warehouse(spark, source_dir, **options)
    return warehouse.report(
        recommend_actions, INVENTORY, MATERIAL_DOCUMENTS, LOGISTICS_RATES, AS_OF
    )


def replenishment_timeline(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Project each material's stock from outstanding deliveries and planned demand to find its first shortage date."""
    warehouse = Warehouse(spark, source_dir, **options)
    return warehouse.report(
        project_stock,
        PURCHASE_ORDERS,
        MATERIAL_DOCUMENTS,
        PLANNED_ORDERS,
        INVENTORY,
        AS_OF,
    )
