"""Spend mart and Pareto analysis of vendor spend."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.currency import to_usd, to_usd_rounded
from tallyhouse.functions.dates import truncate_to_month
from tallyhouse.functions.measures import cents, mean, percent, row_count
from tallyhouse.functions.parsing import is_filled
from tallyhouse.operators.frames import alias_columns
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ranking import SortedSlices
from tallyhouse.plans.datasets import Table
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.silver.finance import USD_RATES
from tallyhouse.silver.purchasing import PURCHASE_ORDERS, delivery_status_counts
from tallyhouse.silver.vendors import VENDORS

# Cumulative share of spend, in percent, up to which vendors are in the top tier.
TOP_TIER_SHARE = 80
TOP_TIER, TAIL_TIER = "TOP 80%", "TAIL SPEND"


def with_vendor_attributes(df: DataFrame, vendors: DataFrame) -> DataFrame:
    """Add vendor name, category, country and terms. Unmatched rows fall back to the order's vendor id and country."""
    vendor_lookup = vendors.select(
        "vendor_id",
        "vendor_name",
        "vendor_category",
        *alias_columns(vendor_country="country", vendor_terms="payment_terms"),
    )
    return lookup_join(df, vendor_lookup, ["vendor_id"]).withColumns(
        {
            "vendor_name": F.coalesce("vendor_name", "vendor_id"),
            "vendor_category": F.coalesce("vendor_category", F.lit("Unknown")),
            "vendor_country": F.coalesce("vendor_country", "supplier_country"),
        }
    )


def build_spend_analytics(
    orders: DataFrame, vendors: DataFrame, usd_rates: DataFrame
) -> DataFrame:
    """Aggregate order value and delivery counts by vendor, material group, organisation, currency and month.

    Each group has a single currency, so its exact sum is converted once. `on_time_delivery_pct` divides
    received items by the order count and may exceed 100.
    """
    monthly_spend = (
        orders.filter(F.col("po_creation_date").isNotNull() & is_filled("vendor_id"))
        .groupBy(
            "vendor_id",
            "supplier_country",
            F.col("payment_terms").alias("po_payment_terms"),
            "material_group",
            "company_code",
            "purchasing_org",
            "plant",
            *alias_columns(
                original_currency="currency",
                spend_month=truncate_to_month("po_creation_date"),
            ),
        )
        .agg(
            *alias_columns(
                po_count=F.count_distinct("po_number"),
                line_item_count=row_count(),
                spend=F.sum("net_amount"),
                priced_items=F.count("net_amount"),
                fully_invoiced_pos=F.count_if("is_fully_invoiced"),
            ),
            *delivery_status_counts(),
        )
    )
    return with_vendor_attributes(monthly_spend, vendors).select(
        "vendor_id",
        "supplier_country",
        "po_payment_terms",
        "material_group",
        "company_code",
        "purchasing_org",
        "plant",
        "original_currency",
        "spend_month",
        "vendor_name",
        "vendor_category",
        "vendor_country",
        F.coalesce("vendor_terms", "po_payment_terms").alias("payment_terms"),
        "po_count",
        "line_item_count",
        *alias_columns(
            total_spend_original_currency=cents("spend"),
            total_spend_usd=to_usd_rounded("spend", "original_currency", usd_rates),
            avg_po_value_usd=F.try_divide(
                to_usd("spend", "original_currency", usd_rates), "priced_items"
            ),
        ),
        "completed_items",
        "overdue_items",
        "pending_items",
        "fully_invoiced_pos",
        *alias_columns(
            on_time_delivery_pct=percent("completed_items", "po_count"),
            spend_year=F.year("spend_month"),
            spend_month_num=F.month("spend_month"),
        ),
    )


def aggregate_spend_by_vendor(spend: DataFrame) -> DataFrame:
    """Aggregate the spend mart by vendor and country."""
    return spend.groupBy(
        "vendor_id", "vendor_country", "vendor_name", "vendor_category"
    ).agg(
        *alias_columns(
            total_spend_usd=F.sum("total_spend_usd"),
            total_pos=F.sum("po_count"),
            total_line_items=F.sum("line_item_count"),
            avg_on_time_delivery_pct=mean("on_time_delivery_pct"),
        )
    )


def build_spend_pareto(spend: DataFrame) -> DataFrame:
    """Rank all vendors by descending spend and add their share, cumulative share and tier."""
    total_spend = F.col("total_spend_usd")
    sorted_vendors = SortedSlices.of(
        aggregate_spend_by_vendor(spend),
        [total_spend.desc(), "vendor_id", "vendor_country"],
    )
    # Whole cents are exact as doubles, so a cumulative share of exactly 80% stays in the top tier.
    spend_cents = total_spend * 100
    grand_total = sorted_vendors.stored.agg(F.sum(spend_cents)).scalar()
    ranked = sorted_vendors.with_rank(
        "spend_rank", by="total_spend_usd"
    ).with_running_sum("so_far", spend_cents)
    cumulative_pct = percent("so_far", "grand_total")
    return (
        ranked.rows()
        .withColumn("grand_total", grand_total)
        .select(
            "vendor_id",
            "vendor_country",
            "vendor_name",
            "vendor_category",
            "spend_rank",
            "total_spend_usd",
            "total_pos",
            "total_line_items",
            "avg_on_time_delivery_pct",
            *alias_columns(
                spend_pct_of_total=percent(spend_cents, "grand_total"),
                cumulative_spend_pct=cumulative_pct,
                spend_tier=F.when(cumulative_pct <= TOP_TIER_SHARE, TOP_TIER).otherwise(
                    TAIL_TIER
                ),
            ),
        )
    )


def summarise_spend_pareto(pareto: DataFrame) -> DataFrame:
    """Return the vendor count, total spend and maximum cumulative share per tier."""
    return pareto.groupBy("spend_tier").agg(
        *alias_columns(
            vendors=row_count(),
            total_spend_usd=F.sum("total_spend_usd"),
            max_cumulative_pct=F.max("cumulative_spend_pct"),
        )
    )


SPEND_ANALYTICS = Table(
    layer="gold",
    name="spend_analytics",
    build=build_spend_analytics,
    reads=(PURCHASE_ORDERS, VENDORS, USD_RATES),
    partition_by=("spend_year",),
    stored_only=("spend_year", "spend_month_num"),
)
SPEND_PARETO = Table(
    layer="gold",
    name="spend_pareto",
    build=build_spend_pareto,
    reads=(SPEND_ANALYTICS,),
    validate=summarise_spend_pareto,
)


def gold_spend_analytics(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Rebuild the spend mart: order value in USD per vendor, material group, organisation and month."""
    return Warehouse(spark, source_dir, **options).refresh(SPEND_ANALYTICS)


def gold_spend_pareto(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Rebuild the vendor spend ranking that separates the top 80% from tail spend."""
    return Warehouse(spark, source_dir, **options).refresh(SPEND_PARETO)


def spend_tier_summary(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Report vendor count and spend per Pareto tier, to check the tier cutoff."""
    return Warehouse(spark, source_dir, **options).report(
        summarise_spend_pareto, SPEND_PARETO
    )
