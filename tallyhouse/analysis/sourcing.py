"""Sourcing analyses: off-contract spend, historical exchange rates and vendor price comparison."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.currency import BASE_CURRENCY, to_usd
from tallyhouse.functions.measures import (
    PRODUCT_DECIMAL_TYPE,
    cents,
    zero_if_null,
    percent,
    safe_divide,
    round_half_up,
    row_count,
    sum_where,
)
from tallyhouse.functions.parsing import is_filled, is_true
from tallyhouse.operators.frames import alias_columns, union_all
from tallyhouse.operators.joins import as_of_join
from tallyhouse.operators.records import get_latest_records
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.silver.finance import USD_RATES, filter_valid_usd_rates
from tallyhouse.silver.purchasing import ORDER_ITEM_KEY, PURCHASE_ORDERS
from tallyhouse.silver.vendors import CONTRACTS
from tallyhouse.sources.extracts import RAW_FX_RATES


def find_off_contract_spend(
    orders: DataFrame, contracts: DataFrame, usd_rates: DataFrame
) -> DataFrame:
    """Aggregate the PO items and spend ordered without an active contract, per vendor and year.

    Order dates and contract start dates are unioned into one timeline per vendor. A date is covered if the running
    maximum of contract end dates is on or after it. This avoids a range join between items and contracts, and
    daily pre-aggregation bounds each window partition regardless of the vendor's order volume.
    """
    daily_orders = (
        orders.filter(is_filled("vendor_id") & F.col("po_date").isNotNull())
        .groupBy("vendor_id", F.col("po_date").alias("day"), "currency")
        .agg(*alias_columns(items=row_count(), amount=F.sum("net_amount")))
        .withColumn(
            "usd", to_usd("amount", "currency", usd_rates, PRODUCT_DECIMAL_TYPE)
        )
    )
    contract_starts = (
        contracts.filter(F.col("start_date").isNotNull())
        .groupBy("vendor_id", F.col("start_date").alias("day"))
        .agg(F.max(F.coalesce("end_date", F.lit(date.max))).alias("end_date"))
    )
    covered_until = F.max("end_date").over(
        Window.partitionBy("vendor_id").orderBy("day")
    )
    is_covered = is_true(covered_until >= F.col("day"))
    timeline = union_all([daily_orders, contract_starts]).withColumn(
        "is_uncovered", ~is_covered
    )

    is_off_contract = F.col("is_uncovered")
    spend = F.col("spend_usd")
    annual_totals = (
        timeline.filter(F.col("items").isNotNull())
        .groupBy("vendor_id", F.year("day").alias("order_year"))
        .agg(
            *alias_columns(
                line_items=F.sum("items"),
                off_contract_items=sum_where(is_off_contract, "items"),
                spend_usd=cents(zero_if_null(F.sum("usd"))),
                off_contract_usd=cents(sum_where(is_off_contract, "usd")),
            )
        )
    )
    return annual_totals.withColumn(
        "off_contract_pct", F.when(spend > 0, percent("off_contract_usd", spend))
    )


def value_at_historic_rates(orders: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Convert each PO item to USD using the latest rate for its currency on or before the order date."""
    valid_rates = filter_valid_usd_rates(fx_rates).dropna(
        subset=["target_currency", "rate_date"]
    )
    daily_rates = get_latest_records(valid_rates, ["target_currency", "rate_date"])
    po_items = orders.select(*ORDER_ITEM_KEY, "currency", "po_date", "net_amount")
    items_with_rates = as_of_join(
        po_items.withColumn("target_currency", F.upper("currency")),
        daily_rates.select("target_currency", "rate_date", "exchange_rate"),
        key=["target_currency"],
        day="po_date",
        since="rate_date",
    )
    is_base_currency = F.col("target_currency") == BASE_CURRENCY
    rate = F.when(is_base_currency, 1.0).otherwise(F.col("exchange_rate"))
    return items_with_rates.select(
        *po_items.columns,
        *alias_columns(
            rate_date=F.when(~is_base_currency, F.col("rate_date")),
            exchange_rate=rate,
            net_amount_usd=safe_divide("net_amount", rate),
        ),
    )


def price_at_cheapest_vendor(orders: DataFrame, usd_rates: DataFrame) -> DataFrame:
    """Compare actual spend with spend at the cheapest vendor's price for each multi-sourced material."""
    po_items = orders.filter(
        is_filled("vendor_id")
        & is_filled("material_number")
        & (F.col("order_qty") > 0)
        & (F.col("net_price") > 0)
    )
    vendor_prices = (
        po_items.withColumn("usd", to_usd("net_amount", "currency", usd_rates))
        .filter(F.col("usd").isNotNull())
        .groupBy("material_number", "vendor_id")
        .agg(*alias_columns(qty=F.sum("order_qty"), usd=F.sum("usd")))
        .withColumn("price", safe_divide("usd", "qty"))
    )
    cheapest_vendor = F.min(F.struct(round_half_up("price", 6), "vendor_id", "price"))
    material_spend = vendor_prices.groupBy("material_number").agg(
        *alias_columns(
            vendor_count=row_count(),
            total_qty=F.sum("qty"),
            spend_usd=F.sum("usd"),
            best_vendor_id=cheapest_vendor["vendor_id"],
            best_price_usd=cheapest_vendor["price"],
            spend_at_best_price_usd=F.sum("qty") * cheapest_vendor["price"],
        )
    )
    return material_spend.filter(F.col("vendor_count") > 1)


def off_contract_spend(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Report each vendor's spend on orders placed without an active contract."""
    warehouse = Warehouse(spark, source_dir, **options)
    return warehouse.report(
        find_off_contract_spend, PURCHASE_ORDERS, CONTRACTS, USD_RATES
    )


def spend_at_historic_rates(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Value each PO item at the exchange rate on its order date instead of the single warehouse rate."""
    return Warehouse(spark, source_dir, **options).report(
        value_at_historic_rates, PURCHASE_ORDERS, RAW_FX_RATES
    )


def vendor_consolidation_savings(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Estimate the savings from buying each multi-sourced material from its cheapest vendor."""
    return Warehouse(spark, source_dir, **options).report(
        price_at_cheapest_vendor, PURCHASE_ORDERS, USD_RATES
    )
