"""Current order lines and monthly vendor spend, updated incrementally from newly landed headers and items."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import truncate_to_month, timestamp_ntz_literal
from tallyhouse.functions.measures import row_count
from tallyhouse.functions.parsing import erp_date, is_filled
from tallyhouse.operators.frames import (
    alias_columns,
    union_all,
    union_with_label,
    cast_decimals_to_double,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.threads import run_concurrently
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.silver.purchasing import ORDER_ITEM_KEY, ordered_value
from tallyhouse.sources.extracts import PO_HEADER, PO_ITEM, RAW_PO_HEADERS, RAW_PO_ITEMS
from tallyhouse.sources.files import ProgressLog
from tallyhouse.streaming.base import StreamJob
from tallyhouse.streaming.upserts import UpsertTable, serial_block

_LINE_SOURCE_COLUMNS = (
    "record_id",
    *PO_ITEM.key,
    "supplier_id",
    "document_currency",
    "creation_date",
    "order_quantity",
    "net_price_amount",
    "is_completely_delivered",
)


def _select_header_versions(po_headers: DataFrame) -> DataFrame:
    return PO_HEADER.versions(po_headers).select(
        *alias_columns(
            po_number="purchase_order",
            vendor_id="supplier_id",
            currency="document_currency",
            spend_month=truncate_to_month(erp_date("creation_date")),
        ),
        "record_id",
    )


def _select_item_versions(po_items: DataFrame) -> DataFrame:
    return PO_ITEM.versions(po_items).select(
        *alias_columns(
            po_number="purchase_order",
            po_item="purchase_order_item",
            net_amount=ordered_value(),
            is_fully_received="is_completely_delivered",
        ),
        "record_id",
    )


class OrderStateStore:
    """Stores the latest version of each order header and item. Either may arrive first."""

    def __init__(self, spark: SparkSession, base_path: str):
        self._spark = spark
        block = serial_block("po_number")
        self.headers = UpsertTable(
            spark, f"{base_path}/headers", ["po_number"], block=block
        )
        self.items = UpsertTable(
            spark, f"{base_path}/items", ORDER_ITEM_KEY, block=block
        )

    def merge(
        self, headers: DataFrame, items: DataFrame, batch_id: int
    ) -> DataFrame | None:
        """Upsert a batch and return the changed order numbers, or None for the first batch (all orders changed)."""
        updates_by_table = {self.headers: headers, self.items: items}
        change_dfs = run_concurrently(
            self._spark,
            lambda table: table.keep_newest(updates_by_table[table], batch_id),
            updates_by_table,
        )
        if self.headers.last_batch(before=batch_id) is None:
            return None
        return union_all(df.select("po_number") for df in change_dfs)


class OrderLineStream(StreamJob):
    """Joins headers and items as they arrive. A header change updates or deletes all lines of that order."""

    name = "order_lines"
    extracts = (RAW_PO_HEADERS, RAW_PO_ITEMS)
    key = ORDER_ITEM_KEY

    def needed(self, raw_df: DataFrame) -> DataFrame:
        """Select the header or item columns required to build order lines."""
        return raw_df.select(
            *(name for name in raw_df.columns if name in _LINE_SOURCE_COLUMNS)
        )

    def transform(self, po_headers: DataFrame, po_items: DataFrame) -> DataFrame:
        """Union both inputs into one stream of `header` or `item` structs so that they advance together."""
        headers = _select_header_versions(po_headers).select(
            F.struct("*").alias("header")
        )
        items = _select_item_versions(po_items).select(F.struct("*").alias("item"))
        return union_all([headers, items])

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert newer headers and items, then rebuild the lines of the affected orders."""
        state_store = OrderStateStore(self.warehouse.spark, self.home)
        incoming_dfs = (
            batch_df.filter(F.col(struct_name).isNotNull()).select(f"{struct_name}.*")
            for struct_name in ("header", "item")
        )
        changed_orders = state_store.merge(*incoming_dfs, batch_id)
        headers = state_store.headers.read(changed_orders).withColumnRenamed(
            "record_id", "header_record_id"
        )
        items = state_store.items.read(changed_orders).withColumnRenamed(
            "record_id", "item_record_id"
        )
        order_lines = lookup_join(items, headers, ["po_number"], "inner").select(
            *ORDER_ITEM_KEY,
            "vendor_id",
            "currency",
            "net_amount",
            "is_fully_received",
            "item_record_id",
            "header_record_id",
        )
        self.target.upsert(order_lines, batch_id, removed=F.col("vendor_id").isNull())


class IncrementalMonthlySpend:
    """Maintains spend per vendor, currency and month through incremental loads of newly landed rows."""

    _GROUP = ("vendor_id", "currency", "spend_month")

    def __init__(self, warehouse: Warehouse):
        base_path = f"{warehouse.location}/incremental/monthly_spend"
        self._warehouse = warehouse
        self._loads = ProgressLog(warehouse.spark, f"{base_path}/loads")
        self._book = OrderStateStore(warehouse.spark, base_path)
        self._totals = UpsertTable(warehouse.spark, f"{base_path}/totals", self._GROUP)

    def load(self, landed_before: datetime = datetime.max) -> None:
        """Merge the rows that have landed since the last load.

        Each load logs its high watermark before it starts. An interrupted load is replayed first, over
        exactly the same rows. Nothing is written if no new rows have landed.
        """
        load_number = len(self._loads)
        if load_number and self._totals.last_batch() != load_number:
            self._merge(load_number)

        last_watermark = self._landed_through(load_number)
        landing_times = union_all(
            df.select("landed_at") for df in self._landed(last_watermark, landed_before)
        )
        times_before_cutoff = landing_times.filter(
            F.col("landed_at") < timestamp_ntz_literal(landed_before)
        )
        new_watermark = (
            times_before_cutoff.agg(F.max("landed_at")).first()[0] or last_watermark
        )
        if new_watermark > last_watermark or not load_number:
            self._merge(self._loads.append(landed_through=new_watermark.isoformat()))

    def totals(self, landed_before: datetime = datetime.max) -> DataFrame:
        """Return the totals as of the latest load whose high watermark is before `landed_before`."""
        load_number = len(self._loads)
        while load_number and self._landed_through(load_number) >= landed_before:
            load_number -= 1
        total_spend = F.when(F.col("priced_items") > 0, F.col("spend")).alias(
            "total_spend"
        )
        return self._totals.read(before=load_number + 1).select(
            *self._GROUP, "po_count", "line_item_count", total_spend
        )

    def _landed_through(self, load_number: int) -> datetime:
        return (
            datetime.fromisoformat(self._loads.entry(load_number)["landed_through"])
            if load_number
            else datetime.min
        )

    def _landed(self, start_time: datetime, end_time: datetime) -> list[DataFrame]:
        """Read headers and items in a landing time range, inclusive because rows at the last watermark may be late."""
        in_range = F.col("landed_at").between(
            timestamp_ntz_literal(start_time), timestamp_ntz_literal(end_time)
        )
        return [
            self._warehouse.read(extract).filter(in_range)
            for extract in (RAW_PO_HEADERS, RAW_PO_ITEMS)
        ]

    def _merge(self, load_number: int) -> None:
        headers, items = self._landed(
            self._landed_through(load_number - 1), self._landed_through(load_number)
        )
        changed_orders = self._book.merge(
            _select_header_versions(headers), _select_item_versions(items), load_number
        )
        deltas = self._order_totals(changed_orders, sign=1)
        if changed_orders is not None:
            deltas = deltas.unionByName(
                self._order_totals(changed_orders, sign=-1, before=load_number)
            )
        self._totals.add(deltas, load_number, count="line_item_count")

    def _order_totals(
        self, order_keys: DataFrame | None, sign: int, before: int | None = None
    ) -> DataFrame:
        """Compute signed totals per order. Each order belongs to one group, so order counts are additive too."""
        spend = F.sum("net_amount")
        item_totals = (
            self._book.items.read(order_keys, before)
            .groupBy("po_number")
            .agg(
                *alias_columns(
                    po_count=F.lit(sign),
                    line_item_count=sign * row_count(),
                    priced_items=sign * F.count("net_amount"),
                    spend=spend if sign > 0 else -spend,
                )
            )
        )
        headers = self._book.headers.read(order_keys, before)
        valid_headers = headers.filter(
            is_filled("vendor_id") & F.col("spend_month").isNotNull()
        )
        return item_totals.join(valid_headers, "po_number").drop(
            "po_number", "record_id"
        )


def stream_purchase_order_upsert(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Stream all order headers and items into the table of current order lines, and return it."""
    return OrderLineStream(Warehouse(spark, source_dir, **options)).backfill()


def incremental_spend_refresh(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Load monthly vendor spend up to the start of the as-of year, merge in the rest, and return both snapshots."""
    warehouse = Warehouse(spark, source_dir, **options)
    monthly_spend = IncrementalMonthlySpend(warehouse)
    cutoffs = {1: datetime(warehouse.as_of.year, 1, 1), 2: datetime.max}
    for cutoff in cutoffs.values():
        monthly_spend.load(cutoff)
    snapshots = {
        load_number: monthly_spend.totals(cutoff)
        for load_number, cutoff in cutoffs.items()
    }
    return cast_decimals_to_double(union_with_label("load_number", snapshots))
