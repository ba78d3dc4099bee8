"""Vendor scorecard: a weighted score and tier for each vendor."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.labels import bucket_at_least
from tallyhouse.functions.measures import mean, zero_if_null, round_half_up, row_count
from tallyhouse.gold.vendor_metrics import (
    SOURCED_VENDORS,
    SOURCING_COLUMNS,
    VENDOR_DELIVERIES,
    VENDOR_QUALITY,
)
from tallyhouse.operators.frames import alias_columns
from tallyhouse.plans.datasets import Table
from tallyhouse.plans.warehouse import Warehouse

# Weight of each rate in the score, and the default used when a rate is null.
_RATE_WEIGHTS = {
    "on_time_delivery_pct": 0.30,
    "invoice_accuracy_pct": 0.20,
    "lot_acceptance_rate_pct": 0.25,
}
_NEUTRAL_RATE = 50.0
# Weight of the defect component. A defect rate of 1% or more scores zero on it.
_DEFECT_WEIGHT = 0.15
_POINTS_PER_CARRIER, _MAX_CARRIER_POINTS = 2, 10
# Minimum score for each tier.
TIER_MIN_SCORES = {"STRATEGIC": 85, "PREFERRED": 70, "APPROVED": 50}

# Rate columns that contribute to the score.
SCORED_RATES = (*_RATE_WEIGHTS, "avg_defect_rate_pct")

_KPI_COLUMNS = (
    "total_pos",
    "total_spend_usd",
    "on_time_delivery_pct",
    "invoice_accuracy_pct",
    "total_inspection_lots",
    "lot_acceptance_rate_pct",
    "avg_defect_rate_pct",
    "poor_lots",
    "carrier_options",
)
_DETAIL_COLUMNS = (
    "city",
    "payment_terms",
    "incoterms",
    "planned_delivery_days",
    "abc_classification",
    "is_active",
    "purchasing_blocked",
    "payment_blocked",
    "contract_count",
    "total_contract_value",
    "latest_contract_end",
    "total_line_items",
    "plants_supplied",
    "avg_delivery_days",
    "median_delivery_days",
    "overdue_rate_pct",
    "avg_scrap_rate_pct",
    "avg_return_rate_pct",
    "avg_quality_score",
    "excellent_lots",
    "best_quality_grade",
    *(name for name in SOURCING_COLUMNS if name not in _KPI_COLUMNS),
)


def _vendor_score() -> Column:
    rate_points = sum(
        weight * F.coalesce(rate, F.lit(_NEUTRAL_RATE))
        for rate, weight in _RATE_WEIGHTS.items()
    )
    defect_points = _DEFECT_WEIGHT * F.greatest(
        F.lit(0.0), 100 - 100 * zero_if_null("avg_defect_rate_pct")
    )
    carrier_points = F.least(
        F.lit(_MAX_CARRIER_POINTS), _POINTS_PER_CARRIER * F.col("carrier_options")
    )
    return rate_points + defect_points + carrier_points


def build_vendor_scorecard(
    sourced_vendors: DataFrame, deliveries: DataFrame, quality: DataFrame
) -> DataFrame:
    """Score each known vendor. Null rates are reported as zero, scored with defaults and listed in `missing_rates`."""
    metrics = sourced_vendors.join(deliveries, "vendor_id", "left").join(
        quality, "vendor_id", "left"
    )
    return metrics.withColumn("vendor_score", _vendor_score()).select(
        "vendor_id",
        "vendor_name",
        "vendor_category",
        "country",
        *(zero_if_null(name).alias(name) for name in _KPI_COLUMNS),
        "vendor_score",
        bucket_at_least(
            round_half_up("vendor_score", 1), TIER_MIN_SCORES, "UNDER REVIEW"
        ).alias("vendor_tier"),
        *_DETAIL_COLUMNS,
        F.array_compact(
            F.array(*(F.when(F.isnull(rate), rate) for rate in SCORED_RATES))
        ).alias("missing_rates"),
    )


def summarise_vendor_scorecard(scorecard: DataFrame) -> DataFrame:
    """Return the vendor count, average score, average rates and total spend per tier."""
    return scorecard.groupBy("vendor_tier").agg(
        *alias_columns(
            vendors=row_count(),
            avg_score=mean("vendor_score"),
            avg_on_time_pct=mean("on_time_delivery_pct"),
            avg_acceptance_pct=mean("lot_acceptance_rate_pct"),
            total_spend_usd=F.sum("total_spend_usd"),
        )
    )


VENDOR_SCORECARD = Table(
    layer="gold",
    name="vendor_scorecard",
    build=build_vendor_scorecard,
    reads=(SOURCED_VENDORS, VENDOR_DELIVERIES, VENDOR_QUALITY),
    validate=summarise_vendor_scorecard,
    stored_only=(*_DETAIL_COLUMNS, "missing_rates"),
)


def gold_vendor_scorecard(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Rebuild the scorecard that tiers every vendor by delivery, invoicing, quality and logistics."""
    return Warehouse(spark, source_dir, **options).refresh(VENDOR_SCORECARD)


def vendor_tier_summary(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Report the distribution of vendors and spend across scorecard tiers."""
    return Warehouse(spark, source_dir, **options).report(
        summarise_vendor_scorecard, VENDOR_SCORECARD
    )
