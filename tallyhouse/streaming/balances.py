"""Streaming aggregates of stock balances and actual costs.

Each stream stores the latest version of every record. When a newer version arrives, the old contribution is
retracted and the new one added, so each micro-batch updates only the affected totals.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import truncate_to_month
from tallyhouse.functions.measures import zero_if_null
from tallyhouse.functions.parsing import erp_date, is_filled, is_true, number
from tallyhouse.operators.frames import alias_columns
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.silver.finance import negate_if_credit
from tallyhouse.silver.movements import MATERIAL_PLANT_KEY, classify_movement_direction
from tallyhouse.sources.extracts import (
    LEDGER_LINE,
    MOVEMENT_ITEM,
    RAW_JOURNAL,
    RAW_MATERIALS,
)
from tallyhouse.streaming.base import StreamJob
from tallyhouse.streaming.upserts import serial_block, to_signed_changes


class StockBalanceStream(StreamJob):
    """Maintains stock balances per material, plant and storage location from a stream of goods movements."""

    name = "stock_balances"
    extracts = (RAW_MATERIALS,)
    key = (*MATERIAL_PLANT_KEY, "storage_location")

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        block = serial_block("material_document", "material_document_year")
        self.movements = self.table("movements", MOVEMENT_ITEM.key, block)

    def needed(self, raw_df: DataFrame) -> DataFrame:
        """Select the movement rows and columns required to compute stock balances."""
        stock_cols = (
            "material",
            "plant",
            "storage_location",
            "goods_movement_type",
            "quantity",
            "is_cancelled",
        )
        return MOVEMENT_ITEM.versions(raw_df).select(
            "record_id", "entity_set", *MOVEMENT_ITEM.key, *stock_cols
        )

    def transform(self, material_records: DataFrame) -> DataFrame:
        """Parse all movement versions. Cancelled ones are retained because they supersede earlier versions."""
        return MOVEMENT_ITEM.versions(material_records).select(
            *MOVEMENT_ITEM.key,
            "record_id",
            "plant",
            "storage_location",
            "is_cancelled",
            *alias_columns(
                material_number="material",
                direction=classify_movement_direction("goods_movement_type"),
                quantity=zero_if_null(number("quantity")),
            ),
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the latest movements and apply the resulting deltas to the stock balances."""
        changes = to_signed_changes(self.movements.keep_newest(batch_df, batch_id))
        quantity = F.col("sign") * F.col("quantity")
        received = F.when(F.col("direction") == "INBOUND", quantity).otherwise(0)
        issued = F.when(F.col("direction") == "OUTBOUND", quantity).otherwise(0)
        deltas = (
            changes.filter(~is_true("is_cancelled"))
            .dropna(subset=MATERIAL_PLANT_KEY)
            .select(
                *self.key,
                *alias_columns(
                    movement_count="sign",
                    received_qty=received,
                    issued_qty=issued,
                    stock_qty=received - issued,
                ),
            )
        )
        self.target.add(deltas, batch_id, count="movement_count")


class CostCenterStream(StreamJob):
    """Maintains actual costs per cost center, posting month and currency from a stream of ledger lines."""

    name = "cost_center_actuals"
    extracts = (RAW_JOURNAL,)
    key = ("cost_center", "posting_month", "currency")

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        block = serial_block("accounting_document", "company_code", "fiscal_year")
        self.ledger_lines = self.table("ledger_lines", LEDGER_LINE.key, block)

    def needed(self, raw_df: DataFrame) -> DataFrame:
        """Select the ledger columns required to compute actual costs."""
        cost_cols = (
            "cost_center",
            "posting_date",
            "transaction_currency",
            "debit_credit_code",
            "amount",
        )
        return raw_df.select("record_id", *LEDGER_LINE.key, *cost_cols)

    def transform(self, journal_entries: DataFrame) -> DataFrame:
        """Parse all ledger line versions. Those without a cost center are retained, as they may supersede others."""
        return LEDGER_LINE.versions(journal_entries).select(
            *LEDGER_LINE.key,
            "record_id",
            "cost_center",
            *alias_columns(
                posting_month=truncate_to_month(erp_date("posting_date")),
                currency=F.upper("transaction_currency"),
                amount=zero_if_null(negate_if_credit(number("amount"))),
            ),
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the latest ledger lines and apply the resulting deltas to the monthly totals."""
        changes = to_signed_changes(self.ledger_lines.keep_newest(batch_df, batch_id))
        deltas = changes.filter(
            is_filled("cost_center") & F.col("posting_month").isNotNull()
        ).select(
            *self.key,
            *alias_columns(
                line_count="sign", actual_amount=F.col("sign") * F.col("amount")
            ),
        )
        self.target.add(deltas, batch_id, count="line_count")


def stream_stock_balances(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Stream all goods movements into stock balances, retracting superseded and cancelled movements."""
    return StockBalanceStream(Warehouse(spark, source_dir, **options)).backfill()


def stream_cost_center_actuals(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Stream all ledger lines into monthly actuals per cost center, counting each line once."""
    return CostCenterStream(Warehouse(spark, source_dir, **options)).backfill()
