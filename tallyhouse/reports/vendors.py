"""Vendor performance and segmentation reports."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.labels import decode
from tallyhouse.functions.measures import (
    count_distinct_non_empty,
    mean,
    zero_if_null,
    round_half_up,
    row_count,
)
from tallyhouse.gold.cycle_time import (
    CYCLE_GROUP_COLUMNS,
    DELIVERY_BUCKETS,
    PO_CYCLE_TIME,
)
from tallyhouse.gold.scorecard import SCORED_RATES, TIER_MIN_SCORES, VENDOR_SCORECARD
from tallyhouse.gold.spend import SPEND_ANALYTICS
from tallyhouse.operators.frames import alias_columns
from tallyhouse.operators.ranking import DEFAULT_TOP_N, top_n, with_global_rank
from tallyhouse.plans.datasets import AS_OF
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.silver.inspections import INSPECTION_LOTS, acceptance_rate
from tallyhouse.silver.vendors import INFO_RECORDS, VENDORS

# Dashboard display labels for the cycle time ratings.
_DISPLAY_RATINGS = {
    "FAST": "Excellent",
    "STANDARD": "Good",
    "SLOW": "Fair",
    "CRITICAL": "Poor",
}
# Quality thresholds in percent: a vendor fails below this acceptance rate or above this defect rate.
_MIN_ACCEPTANCE_PCT, _MAX_DEFECT_PCT = 80, 0.05


def _is_low_performer() -> Column:
    return round_half_up("vendor_score", 1) < TIER_MIN_SCORES["PREFERRED"]


def cycle_times(cycle_time: DataFrame) -> DataFrame:
    """Return groups with a non-negative average cycle time, adding a display rating and a volume rank."""
    valid_groups = cycle_time.filter(
        round_half_up("avg_po_to_delivery_days", 1) >= 0
    ).select(
        *CYCLE_GROUP_COLUMNS,
        "vendor_name",
        "avg_po_to_delivery_days",
        "median_cycle_days",
        "p90_cycle_days",
        *DELIVERY_BUCKETS,
        decode("cycle_time_rating", _DISPLAY_RATINGS).alias("display_rating"),
    )
    volume = sum(F.col(bucket) for bucket in DELIVERY_BUCKETS)
    return with_global_rank(valid_groups, "volume_rank", volume, CYCLE_GROUP_COLUMNS)


def vendors_with_overdue_items(spend: DataFrame) -> DataFrame:
    """Aggregate order and delivery metrics by vendor name, country and category, keeping those with overdue items."""
    vendor_metrics = spend.groupBy(
        "vendor_name", "vendor_country", "vendor_category"
    ).agg(
        *alias_columns(
            total_overdue=F.sum("overdue_items"),
            total_pos=F.sum("po_count"),
            avg_on_time_pct=mean("on_time_delivery_pct"),
        )
    )
    return vendor_metrics.filter(F.col("total_overdue") > 0)


def vendors_failing_quality(scorecard: DataFrame) -> DataFrame:
    """Return inspected vendors that fail the lot acceptance or defect rate threshold."""
    low_acceptance = round_half_up("lot_acceptance_rate_pct", 2) < _MIN_ACCEPTANCE_PCT
    high_defect_rate = round_half_up("avg_defect_rate_pct", 4) > _MAX_DEFECT_PCT
    return scorecard.filter(
        (F.col("total_inspection_lots") > 0) & (low_acceptance | high_defect_rate)
    ).select(
        "vendor_id",
        "vendor_name",
        "vendor_category",
        "country",
        "total_inspection_lots",
        "avg_defect_rate_pct",
        "lot_acceptance_rate_pct",
        "poor_lots",
        "vendor_score",
        "vendor_tier",
    )


def scores_beside_spend(
    scorecard: DataFrame, spend: DataFrame, as_of: date
) -> DataFrame:
    """Return each vendor's score and rank, joined to its spend in the year of `as_of`."""
    current_year_spend = (
        spend.filter(F.col("spend_year") == as_of.year)
        .groupBy("vendor_id")
        .agg(
            *alias_columns(
                ytd_spend_usd=F.sum("total_spend_usd"),
                ytd_line_items=F.sum("line_item_count"),
            )
        )
    )
    scores = scorecard.select(
        "vendor_id", "vendor_name", "vendor_category", "vendor_score", "vendor_tier"
    )
    scores_with_spend = scores.join(current_year_spend, "vendor_id", "left")
    return with_global_rank(
        scores_with_spend, "score_rank", round_half_up("vendor_score", 6), ["vendor_id"]
    ).select(
        *scores.columns,
        "score_rank",
        _is_low_performer().alias("is_low_performer"),
        "ytd_spend_usd",
        zero_if_null("ytd_line_items").alias("ytd_line_items"),
    )


def weakest_vendors(scorecard: DataFrame, size: int = 10) -> DataFrame:
    """Return the `size` lowest-scoring vendors below the preferred tier, with their five score components.

    Missing rates, which do not penalise the vendor's score, are returned as null.
    """
    rates = [
        F.when(~F.array_contains("missing_rates", rate), F.col(rate)).alias(rate)
        for rate in SCORED_RATES
    ]
    output_columns = [
        "vendor_id",
        "vendor_name",
        "vendor_score",
        *rates,
        "carrier_options",
    ]
    low_performers = scorecard.filter(_is_low_performer()).select(*output_columns)
    return top_n(low_performers, [round_half_up("vendor_score", 6), "vendor_id"], size)


def vendor_segments(vendors: DataFrame, size: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the top `size` vendor segments by total contract value."""
    group_columns = ["country", "vendor_category", "abc_classification"]
    segments = vendors.groupBy(*group_columns).agg(
        *alias_columns(
            vendor_count=row_count(),
            avg_lead_time_days=mean("planned_delivery_days"),
            total_contract_value=F.sum("total_contract_value"),
        )
    )
    return top_n(segments, [F.desc("total_contract_value"), *group_columns], size)


def defect_hotspots(lots: DataFrame, size: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the top `size` (vendor, material, plant, grade) groups by average defect rate."""
    group_columns = ["vendor_id", "material_number", "plant", "quality_grade"]
    accepted_count = F.count_if("is_accepted")
    quality_metrics = (
        lots.filter(F.col("vendor_id").isNotNull())
        .groupBy(*group_columns)
        .agg(
            *alias_columns(
                inspection_lots=row_count(),
                accepted_lots=accepted_count,
                rejected_lots=row_count() - accepted_count,
                acceptance_rate_pct=acceptance_rate(),
                avg_defect_rate=mean("defect_rate_pct"),
                avg_quality_score=mean("quality_score"),
            )
        )
    )
    return top_n(
        quality_metrics,
        [round_half_up("avg_defect_rate", 4).desc(), *group_columns],
        size,
    )


def widest_offers(info_records: DataFrame, size: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the top `size` (vendor, material group) pairs by info record count."""
    coverage = info_records.groupBy("vendor_id", "material_group").agg(
        *alias_columns(
            info_records=row_count(),
            materials_covered=count_distinct_non_empty("material_number"),
            regular_supplier_records=F.count_if("is_regular_supplier"),
            active_records=F.count_if("is_active"),
            earliest_availability=F.min("availability_start"),
            latest_availability=F.max("availability_end"),
            latest_creation=F.max("creation_date"),
        )
    )
    return top_n(
        coverage, [F.desc("info_records"), "vendor_id", "material_group"], size
    )


def dashboard_cycle_times(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Report cycle times with display ratings and delivery buckets, ranked by volume."""
    return Warehouse(spark, source_dir, **options).report(cycle_times, PO_CYCLE_TIME)


def overdue_vendors(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Report the number of overdue order items for each vendor that has any."""
    return Warehouse(spark, source_dir, **options).report(
        vendors_with_overdue_items, SPEND_ANALYTICS
    )


def quality_failing_vendors(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Report inspected vendors that fail a quality threshold."""
    return Warehouse(spark, source_dir, **options).report(
        vendors_failing_quality, VENDOR_SCORECARD
    )


def vendor_score_vs_spend(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Report all vendors ranked by score with their current-year spend, to highlight spend on low performers."""
    warehouse = Warehouse(spark, source_dir, **options)
    return warehouse.report(
        scores_beside_spend, VENDOR_SCORECARD, SPEND_ANALYTICS, AS_OF
    )


def lowest_scoring_vendors(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Report the 10 lowest-scoring vendors with their score components."""
    return Warehouse(spark, source_dir, **options).report(
        weakest_vendors, VENDOR_SCORECARD
    )


def vendor_breakdown(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Report the top 20 (country, category, ABC class) vendor segments by contract value."""
    return Warehouse(spark, source_dir, **options).report(vendor_segments, VENDORS)


def supplier_defect_hotspots(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Report the top 20 (vendor, material, plant, grade) groups by average defect rate."""
    return Warehouse(spark, source_dir, **options).report(
        defect_hotspots, INSPECTION_LOTS
    )


def info_record_coverage(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Report the top 20 (vendor, material group) pairs by purchasing info record count."""
    return Warehouse(spark, source_dir, **options).report(widest_offers, INFO_RECORDS)
