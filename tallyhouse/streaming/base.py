"""Base class for streaming jobs, providing file ingestion, checkpointing and backfills."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import datetime, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.dates import timestamp_ntz_literal
from tallyhouse.operators.frames import (
    alias_columns,
    union_all,
    cast_decimals_to_double,
)
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.extracts import Extract
from tallyhouse.sources.files import ProgressLog
from tallyhouse.sources.lake import SourceFolder
from tallyhouse.streaming.upserts import UpsertTable

# A backfill period spans few input files. Small row groups let the stream still read it with many parallel tasks.
_SPLITTABLE_PARQUET_OPTIONS = {"parquet.block.size": 8 * 2**20}


class StreamJob(ABC):
    """Incrementally maintains a `target` table from streams of raw records.

    Spark's checkpoint records the files in each micro-batch, and the tables skip batches they have already
    committed. The job can therefore restart after a failure at any point without losing or duplicating rows.
    """

    name: str
    extracts: tuple[Extract, ...]
    key: Sequence[str]

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.home = f"{warehouse.location}/streams/{self.name}"
        self.target = self.table("target", self.key)

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Transform the source streams, one per extract, into the input for `merge`."""

    @abstractmethod
    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into the job's tables."""

    def needed(self, raw_df: DataFrame) -> DataFrame:
        """Select the rows and columns of an extract that `transform` requires. A backfill copies only these."""
        return raw_df

    def result(self) -> DataFrame:
        """Return the target table with decimal columns cast to double."""
        return cast_decimals_to_double(self.target.read())

    def table(
        self, name: str, key: Sequence[str], block: Column | None = None
    ) -> UpsertTable:
        """Return an `UpsertTable` stored under this job's folder."""
        return UpsertTable(
            self.warehouse.spark, f"{self.home}/{name}", key, block=block
        )

    def start(
        self,
        input_folder: SourceFolder,
        trigger_interval: str | None = None,
        max_batch_bytes: int = 100 * 2**30,
    ) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint.

        Args:
            input_folder: The source folder whose subfolders are monitored for new files.
            trigger_interval: How often to poll for new files, such as `1 minute`. If omitted, the query
                processes all available files and then stops.
            max_batch_bytes: Input size limit per micro-batch. A larger backlog is split into several batches.
        """
        streams = [
            input_folder.stream(extract, max_batch_bytes) for extract in self.extracts
        ]
        return (
            self.transform(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(self.merge)
            .option("checkpointLocation", f"{self.home}/progress")
            .trigger(
                **(
                    {"processingTime": trigger_interval}
                    if trigger_interval
                    else {"availableNow": True}
                )
            )
            .start()
        )

    def backfill(self, periods: int = 3) -> DataFrame:
        """Replay the source folder's full history through the stream and return the target table.

        The history is split into equal periods by arrival time. Each period is copied to the job's input folder
        and processed in a separate run that resumes from the previous run's checkpoint.
        Later backfills copy only new arrivals, unless rows were added to a period that was already copied.
        """
        input_folder = SourceFolder(self.warehouse.spark, f"{self.home}/inbox")
        delivery_log = ProgressLog(self.warehouse.spark, f"{self.home}/deliveries")
        sources = {extract: self.warehouse.read(extract) for extract in self.extracts}
        arrivals = union_all(
            df.select(
                *alias_columns(at=extract.arrival_column, serial=extract.columns[0])
            )
            for extract, df in sources.items()
        )
        min_ts, max_ts, *fingerprint = _get_arrival_stats(arrivals)
        upper_bound = (max_ts or datetime.min) + timedelta.resolution

        watermark = _get_delivery_watermark(delivery_log, arrivals)
        if watermark > datetime.min:
            self.start(input_folder).awaitTermination()
        bounds = [
            min_ts + (max_ts - min_ts) * step / periods
            for step in range(1, periods)
            if min_ts != max_ts
        ]
        for start, end in pairwise(
            [
                watermark,
                *(bound for bound in (*bounds, upper_bound) if bound > watermark),
            ]
        ):
            for extract, df in sources.items():
                arrival = F.col(extract.arrival_column)
                period_df = df.filter(
                    (arrival >= timestamp_ntz_literal(start))
                    & (arrival < timestamp_ntz_literal(end))
                )
                self.needed(period_df).write.mode("append").options(
                    **_SPLITTABLE_PARQUET_OPTIONS
                ).parquet(input_folder.path_of(extract))
            delivery_log.append(
                history=fingerprint,
                horizon=upper_bound.isoformat(),
                before=end.isoformat(),
            )
            self.start(input_folder).awaitTermination()
        return self.result()


def _get_arrival_stats(arrivals: DataFrame) -> Row:
    """Return the min and max arrival times, then the row count and max serial number that fingerprint the data."""
    return arrivals.agg(F.min("at"), F.max("at"), F.count("*"), F.max("serial")).first()


def _get_delivery_watermark(delivery_log: ProgressLog, arrivals: DataFrame) -> datetime:
    """Return the time before which all rows were copied, or `datetime.min` on a first run or fingerprint mismatch."""
    if not delivery_log:
        return datetime.min
    last_entry = delivery_log.entry(len(delivery_log))
    _, _, *fingerprint = _get_arrival_stats(
        arrivals.filter(
            F.col("at")
            < timestamp_ntz_literal(datetime.fromisoformat(last_entry["horizon"]))
        )
    )
    return (
        datetime.fromisoformat(last_entry["before"])
        if fingerprint == last_entry["history"]
        else datetime.min
    )
