"""Prioritize vendor contracts for renewal."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import days_until
from tallyhouse.functions.labels import first_match
from tallyhouse.functions.measures import zero_if_null
from tallyhouse.gold.scorecard import VENDOR_SCORECARD
from tallyhouse.gold.spend import SPEND_ANALYTICS
from tallyhouse.operators.frames import alias_columns
from tallyhouse.operators.ranking import SortedSlices
from tallyhouse.plans.datasets import AS_OF
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.silver.vendors import CONTRACTS

NOTICE_DAYS = 90


def get_continuous_coverage_end(contracts: DataFrame, as_of: date) -> DataFrame:
    """For each vendor with a valid contract, return the end of the continuous coverage period containing `as_of`.

    Overlapping or adjacent contracts form one period (gaps and islands). Contracts are pre-aggregated by start
    date, so a vendor's window partition has at most one row per day.
    """
    end_date = F.coalesce("end_date", F.lit(date.max))
    intervals = (
        contracts.filter(F.col("start_date") <= end_date)
        .groupBy("vendor_id", "start_date")
        .agg(F.max(end_date).alias("end"))
    )
    vendor_window = Window.partitionBy("vendor_id").orderBy("start_date")
    coverage = intervals.withColumns(
        {
            "reach": F.max("end").over(vendor_window),
            "next": F.lead("start_date").over(vendor_window),
        }
    )
    is_unexpired = F.col("reach") >= as_of
    is_period_end = F.col("next").isNull() | (F.datediff("next", "reach") > 1)
    is_covered = F.bool_or(is_unexpired & (F.col("start_date") <= as_of))
    covered_until = F.when(
        is_covered, F.min(F.when(is_unexpired & is_period_end, F.col("reach")))
    )
    return coverage.groupBy("vendor_id").agg(covered_until.alias("covered_until"))


def rank_renewals(
    scorecard: DataFrame,
    contracts: DataFrame,
    spend: DataFrame,
    as_of: date,
    notice_days: int = NOTICE_DAYS,
) -> DataFrame:
    """Return all contracted vendors, ranking those not covered beyond `notice_days` by the last 12 full months' spend."""
    current_month = as_of.replace(day=1)
    spend_month = F.col("spend_month")
    is_recent = (F.col("spend_year") >= as_of.year - 1) & (
        spend_month >= F.add_months(F.lit(current_month), -12)
    )
    trailing_spend = spend.filter(is_recent & (spend_month < current_month))
    vendor_spend = trailing_spend.groupBy("vendor_id").agg(
        F.sum("total_spend_usd").alias("usd")
    )

    days_to_expiry = days_until("covered_until", as_of)
    status_rules = [
        ("UNCOVERED", days_to_expiry.isNull()),
        ("EXPIRING", days_to_expiry <= notice_days),
    ]
    vendors = (
        scorecard.join(get_continuous_coverage_end(contracts, as_of), "vendor_id")
        .join(vendor_spend, "vendor_id", "left")
        .select(
            "vendor_id",
            "vendor_name",
            "vendor_score",
            "vendor_tier",
            "covered_until",
            *alias_columns(
                renewal_status=first_match(status_rules, "COVERED"),
                recent_spend_usd=zero_if_null("usd"),
            ),
        )
    )
    needs_renewal = F.col("renewal_status") != "COVERED"
    sorted_by_spend = SortedSlices.of(
        vendors, [F.desc("recent_spend_usd"), "vendor_id"]
    )
    ranked = sorted_by_spend.with_running_sum(
        "renewal_rank", needs_renewal.cast("int")
    ).rows()
    return ranked.withColumn(
        "renewal_rank", F.when(needs_renewal, F.col("renewal_rank"))
    )


def contract_renewal_priorities(
    spark: SparkSession, source_dir: str, *, notice_days: int = NOTICE_DAYS, **options
) -> DataFrame:
    """Rank vendors whose contract coverage has lapsed or expires soon, and include their recent spend and score."""
    warehouse = Warehouse(spark, source_dir, **options)
    return warehouse.report(
        rank_renewals,
        VENDOR_SCORECARD,
        CONTRACTS,
        SPEND_ANALYTICS,
        AS_OF,
        notice_days=notice_days,
    )
