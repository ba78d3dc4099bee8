"""Purchase order cycle time: days from order placement to scheduled delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.labels import bucket_at_most
from tallyhouse.functions.measures import mean, percent, round_half_up, row_count
from tallyhouse.gold.spend import with_vendor_attributes
from tallyhouse.operators.frames import alias_columns
from tallyhouse.operators.groups import with_first_occurrences
from tallyhouse.plans.datasets import Table
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.silver.purchasing import PURCHASE_ORDERS, delivery_status_counts
from tallyhouse.silver.vendors import VENDORS

CYCLE_GROUP_COLUMNS = [
    "vendor_id",
    "supplier_country",
    "material_group",
    "company_code",
    "plant",
    "purchasing_org",
    "payment_terms",
]
DELIVERY_BUCKETS = [
    "within_7_days",
    "within_8_14_days",
    "within_15_30_days",
    "over_30_days",
]

# Inclusive upper bound on average cycle days for each rating.
_RATING_MAX_DAYS = {"FAST": 7, "STANDARD": 14, "SLOW": 30}
_ESTIMATED_PERCENTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}
# The relative rank error of `percentile_approx` is at most 1 / accuracy.
_SKETCH_ACCURACY = 1000


def build_po_cycle_time(orders: DataFrame, vendors: DataFrame) -> DataFrame:
    """Compute cycle time statistics, buckets, status counts and a rating per vendor, material group and organisation.

    The percentiles are exact. Spark keeps one counter per distinct number of days for them, so memory
    per group does not grow with the row count.
    """
    cycle_days = F.col("po_to_scheduled_days")
    bucket_conditions = [
        cycle_days <= 7,
        cycle_days.between(8, 14),
        cycle_days.between(15, 30),
        cycle_days > 30,
    ]
    percentiles = F.percentile(cycle_days, [0.5, 0.9])
    cycle_stats = (
        with_first_occurrences(
            orders.filter(cycle_days.isNotNull()),
            CYCLE_GROUP_COLUMNS,
            new_order="po_number",
        )
        .groupBy(*CYCLE_GROUP_COLUMNS)
        .agg(
            *alias_columns(
                po_count=F.count("new_order"),
                line_item_count=row_count(),
                avg_po_to_delivery_days=mean(cycle_days),
                min_cycle_days=F.min(cycle_days),
                max_cycle_days=F.max(cycle_days),
                median_cycle_days=percentiles[0],
                p90_cycle_days=percentiles[1],
            ),
            *(
                F.count_if(condition).alias(name)
                for name, condition in zip(
                    DELIVERY_BUCKETS, bucket_conditions, strict=True
                )
            ),
            *delivery_status_counts(),
        )
    )
    return with_vendor_attributes(cycle_stats, vendors).select(
        *CYCLE_GROUP_COLUMNS,
        "vendor_name",
        *cycle_stats.columns[len(CYCLE_GROUP_COLUMNS) :],
        *alias_columns(
            overdue_rate_pct=percent("overdue_items", "line_item_count"),
            on_time_delivery_pct=percent("completed_items", "po_count"),
            cycle_time_rating=bucket_at_most(
                round_half_up("avg_po_to_delivery_days", 1),
                _RATING_MAX_DAYS,
                "CRITICAL",
            ),
        ),
        "vendor_category",
        "vendor_country",
    )


def summarise_po_cycle_time(cycle_times: DataFrame) -> DataFrame:
    """Summarise group count, average cycle days, orders and overdue items by rating."""
    return cycle_times.groupBy("cycle_time_rating").agg(
        *alias_columns(
            group_count=row_count(),
            avg_days=mean("avg_po_to_delivery_days"),
            total_pos=F.sum("po_count"),
            avg_on_time_pct=mean("on_time_delivery_pct"),
            overdue_items=F.sum("overdue_items"),
        )
    )


def estimate_cycle_percentiles(orders: DataFrame) -> DataFrame:
    """Estimate cycle time percentiles per material group and plant, using mergeable fixed-accuracy sketches."""
    cycle_days = F.col("po_to_scheduled_days")
    estimates = F.percentile_approx(
        cycle_days, list(_ESTIMATED_PERCENTILES.values()), _SKETCH_ACCURACY
    )
    return (
        orders.filter(cycle_days.isNotNull())
        .groupBy("material_group", "plant")
        .agg(
            *alias_columns(
                item_count=row_count(),
                min_days=F.min(cycle_days),
                max_days=F.max(cycle_days),
            ),
            *(
                estimates[index].alias(name)
                for index, name in enumerate(_ESTIMATED_PERCENTILES)
            ),
        )
    )


PO_CYCLE_TIME = Table(
    layer="gold",
    name="po_cycle_time",
    build=build_po_cycle_time,
    reads=(PURCHASE_ORDERS, VENDORS),
    validate=summarise_po_cycle_time,
    stored_only=("vendor_category", "vendor_country"),
)


def gold_po_cycle_time(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Rebuild the cycle time mart, with percentiles, buckets and a rating per vendor, material group and plant."""
    return Warehouse(spark, source_dir, **options).refresh(PO_CYCLE_TIME)


def cycle_rating_summary(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Summarise orders and overdue items by cycle time rating."""
    return Warehouse(spark, source_dir, **options).report(
        summarise_po_cycle_time, PO_CYCLE_TIME
    )


def approx_cycle_percentiles(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Return approximate p50, p90 and p99 cycle days per material group and plant."""
    return Warehouse(spark, source_dir, **options).report(
        estimate_cycle_percentiles, PURCHASE_ORDERS
    )
