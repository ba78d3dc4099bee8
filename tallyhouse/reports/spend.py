"""Procurement spend reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.measures import (
    mean,
    percent,
    percent_or_zero,
    safe_divide,
    row_count,
)
from tallyhouse.gold.spend import (
    SPEND_ANALYTICS,
    SPEND_PARETO,
    aggregate_spend_by_vendor,
)
from tallyhouse.operators.frames import alias_columns
from tallyhouse.operators.ranking import DEFAULT_TOP_N, top_n
from tallyhouse.plans.datasets import AS_OF
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.files import materialize


def _filter_positive_spend(df: DataFrame) -> DataFrame:
    return df.filter(F.col("total_spend_usd") > 0)


def top_vendors(spend: DataFrame, size: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the top `size` vendors by spend, excluding mart rows with negative (credit), zero or null spend."""
    vendor_spend = aggregate_spend_by_vendor(_filter_positive_spend(spend)).select(
        "vendor_id",
        "vendor_country",
        "vendor_name",
        "vendor_category",
        "total_spend_usd",
    )
    return top_n(
        vendor_spend, [F.desc("total_spend_usd"), "vendor_id", "vendor_country"], size
    )


def spend_trend(spend: DataFrame, as_of: date) -> DataFrame:
    """Aggregate spend, order count and average on-time delivery rate by month."""
    monthly_spend = (
        _filter_positive_spend(spend)
        .groupBy("spend_month")
        .agg(
            *alias_columns(
                total_spend_usd=F.sum("total_spend_usd"),
                po_count=F.sum("po_count"),
                avg_on_time_pct=mean("on_time_delivery_pct"),
            )
        )
    )
    year = F.year("spend_month")
    return monthly_spend.select(
        *alias_columns(
            spend_year=year,
            spend_month_num=F.month("spend_month"),
            month_name=F.monthname("spend_month"),
        ),
        "total_spend_usd",
        "po_count",
        "avg_on_time_pct",
        (year == as_of.year).alias("is_current_year"),
    )


def material_group_spend(spend: DataFrame) -> DataFrame:
    """Return net spend and share of total by material group. All shares are zero unless the total is positive."""
    group_spend = materialize(
        spend.groupBy("material_group").agg(
            F.sum("total_spend_usd").alias("total_spend_usd")
        )
    )
    grand_total = group_spend.agg(F.sum("total_spend_usd")).scalar()
    return group_spend.withColumn(
        "percentage_of_total", percent_or_zero("total_spend_usd", grand_total)
    )


def po_metrics(spend: DataFrame, size: int = DEFAULT_TOP_N) -> DataFrame:
    """Return purchase order metrics for the top `size` vendors by `po_count`.

    The dashboard's `po_count` is the number of distinct order counts among a vendor's mart rows, and
    its `line_item_count` is the number of those rows. The actual totals are in `total_pos` and
    `total_line_items`.
    """
    positive_value_rows = spend.filter(F.col("avg_po_value_usd") > 0)
    vendor_metrics = positive_value_rows.groupBy("vendor_id", "vendor_name").agg(
        *alias_columns(
            po_count=F.count_distinct("po_count"),
            line_item_count=row_count(),
            total_pos=F.sum("po_count"),
            total_line_items=F.sum("line_item_count"),
            avg_po_value_usd=mean("avg_po_value_usd"),
        )
    )
    return top_n(vendor_metrics, [F.desc("po_count"), "vendor_id"], size)


def pareto_curve(pareto: DataFrame) -> DataFrame:
    """Return the rank and cumulative spend percentage of each vendor with positive spend."""
    return _filter_positive_spend(pareto).select(
        "vendor_id",
        "vendor_country",
        "vendor_name",
        "spend_rank",
        "total_spend_usd",
        "spend_pct_of_total",
        "cumulative_spend_pct",
        "spend_tier",
    )


def pareto_tiers(pareto: DataFrame) -> DataFrame:
    """Aggregate vendor count, spend, on-time delivery rate and share of total spend by Pareto tier."""
    tier_metrics = (
        _filter_positive_spend(pareto)
        .groupBy("spend_tier")
        .agg(
            *alias_columns(
                vendor_count=F.count_distinct("vendor_id"),
                total_spend_usd=F.sum("total_spend_usd"),
                avg_on_time_delivery_pct=mean("avg_on_time_delivery_pct"),
            )
        )
    )
    grand_total = F.sum("total_spend_usd").over(Window.partitionBy())
    return tier_metrics.withColumn(
        "percentage_of_total_spend", percent("total_spend_usd", grand_total)
    )


def leading_category_spend(
    spend: DataFrame, as_of: date, size: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the top `size` (material group, vendor) pairs by spend in the year of `as_of`."""
    current_year_spend = spend.filter(F.col("spend_year") == as_of.year)
    category_spend = current_year_spend.groupBy(
        "material_group", "vendor_id", "vendor_name"
    ).agg(
        *alias_columns(
            ytd_spend_usd=F.sum("total_spend_usd"),
            line_items=F.sum("line_item_count"),
            avg_item_value_usd=safe_divide(
                F.sum("total_spend_usd"), F.sum("line_item_count")
            ),
        )
    )
    return top_n(
        category_spend, [F.desc("ytd_spend_usd"), "material_group", "vendor_id"], size
    )


def dashboard_top_vendors(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Report the top 20 vendors by spend."""
    return Warehouse(spark, source_dir, **options).report(top_vendors, SPEND_ANALYTICS)


def dashboard_spend_trend(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Report monthly spend across all years, with a current-year flag."""
    return Warehouse(spark, source_dir, **options).report(
        spend_trend, SPEND_ANALYTICS, AS_OF
    )


def dashboard_material_group_spend(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Report spend and share of total spend by material group."""
    return Warehouse(spark, source_dir, **options).report(
        material_group_spend, SPEND_ANALYTICS
    )


def dashboard_po_metrics(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Report order count, line item count and average item value for the 20 most active vendors."""
    return Warehouse(spark, source_dir, **options).report(po_metrics, SPEND_ANALYTICS)


def dashboard_pareto_curve(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Report Pareto chart data: the rank and cumulative spend percentage of each vendor with positive spend."""
    return Warehouse(spark, source_dir, **options).report(pareto_curve, SPEND_PARETO)


def dashboard_pareto_tiers(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Report vendor count, spend and on-time delivery rate for the top-80% and tail spend tiers."""
    return Warehouse(spark, source_dir, **options).report(pareto_tiers, SPEND_PARETO)


def ytd_category_spend(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Report the top 20 (material group, vendor) pairs by current-year spend."""
    return Warehouse(spark, source_dir, **options).report(
        leading_category_spend, SPEND_ANALYTICS, AS_OF
    )
