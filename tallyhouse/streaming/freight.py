"""Maintain the cheapest current freight offer per shipment from a stream of JSON quotes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.silver.logistics import QUOTE_KEY, parse_quotes
from tallyhouse.sources.extracts import RAW_LANDING_LINES
from tallyhouse.sources.feeds import BAD, LOGISTICS_FEED
from tallyhouse.streaming.base import StreamJob
from tallyhouse.streaming.upserts import serial_block


def get_cheapest_quotes(quotes: DataFrame) -> DataFrame:
    """Return the number of quotes with a positive rate per shipment, and the cheapest of them, if any."""
    is_priced = F.col("rate_usd") > 0
    cheapest = F.min(
        F.when(
            is_priced,
            F.struct("rate_usd", "carrier", "service", "est_delivery_days", "run_date"),
        )
    )
    output_cols = ("carrier", "service", "rate_usd", "est_delivery_days", "run_date")
    return quotes.groupBy("shipment_id").agg(
        F.count_if(is_priced).alias("priced_quotes"),
        *(cheapest[name].alias(name) for name in output_cols)
    )


class FreightOfferStream(StreamJob):
    """Maintains the cheapest offers. Stores all current quotes, since a rate increase can make another the cheapest."""

    name = "freight_offers"
    extracts = (RAW_LANDING_LINES,)
    key = ("shipment_id",)

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.quarantine = self.table("quarantine", ["record_id"])
        self.quotes = self.table("quotes", QUOTE_KEY, serial_block("shipment_id"))

    def needed(self, raw_df: DataFrame) -> DataFrame:
        """Filter the landing lines to the logistics feed."""
        return LOGISTICS_FEED.lines(raw_df)

    def transform(self, landing_lines: DataFrame) -> DataFrame:
        """Parse the logistics feed, retaining both valid and invalid lines."""
        return LOGISTICS_FEED.parse(LOGISTICS_FEED.lines(landing_lines))

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Quarantine malformed lines, upsert the latest quotes and recompute offers for the affected shipments."""
        batch_df.persist()
        try:
            bad_lines = batch_df.filter(F.col("line_kind") == BAD).select(
                *RAW_LANDING_LINES.columns
            )
            self.quarantine.upsert(bad_lines.distinct(), batch_id)
            updated_quotes = self.quotes.keep_newest(
                parse_quotes(batch_df), batch_id, recency=("run_date", "record_id")
            )
        finally:
            batch_df.unpersist()
        offers = get_cheapest_quotes(
            self.quotes.read(matching=updated_quotes.select("shipment_id"))
        )
        self.target.upsert(offers, batch_id, removed=F.col("priced_quotes") == 0)


def stream_logistics_quotes(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Stream all landed freight quotes and return the cheapest current offer per shipment."""
    return FreightOfferStream(Warehouse(spark, source_dir, **options)).backfill()
