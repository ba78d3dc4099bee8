"""Silver-layer transformations for freight quotes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.measures import mean, row_count
from tallyhouse.functions.parsing import iso_date, number, whole_number
from tallyhouse.operators.frames import alias_columns
from tallyhouse.operators.records import first_per_key
from tallyhouse.plans.datasets import NumericFields, Table
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.feeds import LOGISTICS_FEED

QUOTE_KEY = ["shipment_id", "carrier", "service"]


def parse_quotes(records: DataFrame) -> DataFrame:
    """Convert parsed logistics feed records to typed quotes, dropping rows with a null shipment ID."""
    return records.filter(F.col("shipment_id").isNotNull()).select(
        *QUOTE_KEY,
        "vendor_id",
        "plant_code",
        *alias_columns(
            rate_usd=number("rate_usd"),
            est_delivery_days=whole_number("est_delivery_days"),
        ),
        "delivery_guaranteed",
        iso_date("run_date").alias("run_date"),
        "record_id",
    )


def get_latest_quotes(quotes: DataFrame) -> DataFrame:
    """Return the latest quote per shipment, carrier and service. A null `run_date` is treated as the oldest."""
    return first_per_key(quotes, QUOTE_KEY, "run_date DESC NULLS LAST, record_id DESC")


def conform_logistics_rates(records: DataFrame) -> DataFrame:
    """Parse the feed records and keep the latest quote per shipment, carrier and service."""
    return get_latest_quotes(parse_quotes(records)).drop("record_id")


def summarise_logistics_rates(rates: DataFrame) -> DataFrame:
    """Return one row of control totals: quote, vendor, carrier and service counts, and average and minimum rate."""
    return rates.agg(
        *alias_columns(
            quotes=row_count(),
            vendors=F.count_distinct("vendor_id"),
            carriers=F.count_distinct("carrier"),
            services=F.count_distinct("service"),
            guaranteed_quotes=F.count_if("delivery_guaranteed"),
            avg_rate_usd=mean("rate_usd"),
            min_rate_usd=F.min("rate_usd"),
        )
    )


LOGISTICS_RATES = Table(
    layer="silver",
    name="logistics_rates",
    build=conform_logistics_rates,
    reads=(LOGISTICS_FEED,),
    validate=summarise_logistics_rates,
    numbers=(NumericFields(LOGISTICS_FEED, ("rate_usd",)),),
    source_system="FREIGHT_API",
)


def silver_logistics_rates(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Rebuild the logistics rates table with the latest freight quote per shipment, carrier and service."""
    return Warehouse(spark, source_dir, **options).refresh(LOGISTICS_RATES)


def logistics_quote_totals(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Return control totals for the latest freight quotes."""
    return Warehouse(spark, source_dir, **options).report(
        summarise_logistics_rates, LOGISTICS_RATES
    )
