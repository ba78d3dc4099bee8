"""Keyed Parquet tables that apply each numbered batch of changes exactly once."""

from collections.abc import Iterable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.parsing import is_filled
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.records import first_per_key
from tallyhouse.sources.files import Folder
from tallyhouse.sources.versions import TableVersion, VersionedTable

_BATCH = "_batch"
_REMOVED = "_removed"
_REPLACED = "_replaced"
# Blocks are hashed into at most this many partition folders, which bounds the listing cost per batch.
_BLOCK_FOLDERS = 1 << 16
# Above this row count, a batch's keys are shuffled instead of being broadcast through the driver.
_MAX_BROADCAST_ROWS = 100_000


def serial_block(serial_col: str, *series_cols: str, digits: int = 5) -> Column:
    """Hash the series columns (e.g. company and year) and the serial number minus its last digits into a block ID."""
    return F.pmod(
        F.xxhash64(*series_cols, F.left(serial_col, F.length(serial_col) - digits)),
        F.lit(_BLOCK_FOLDERS),
    )


class UpsertTable:
    """A merge-on-read table stored as folders of changed rows. Reads return the latest row per key.

    Each batch writes only changed rows. Whenever `merge_width` folders hold the same number of batches, they
    are compacted into one, so read and write amplification grow only logarithmically with the number of
    batches. Writes are idempotent: replaying a committed batch after a failure is a no-op.

    The first key column must be a string. If a `block` expression derived from the key is given, each folder
    is partitioned by it, and a batch reads only the partitions that it touches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        merge_width: int = 10,
        block: Column | None = None,
    ):
        self.key = list(key)
        self._block = block
        self._spark = spark
        self._versions = VersionedTable(spark, path)
        self._merge_width = merge_width

    def last_batch(self, before: int | None = None) -> int | None:
        """Return the latest committed batch ID (less than `before`, if given), or None if there is none."""
        version = self._version(before)
        return version.notes["batch"] if version else None

    def read(
        self, matching: DataFrame | None = None, before: int | None = None
    ) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys.

        Args:
            matching: Values of the leading key columns to filter on before deduplication. Only 64-bit
                hashes are compared, so a rare hash collision may return rows for other keys.
            before: Read the table as it was before this batch.
        """
        version = self._version(before)
        if version is None:
            raise FileNotFoundError("The table has not taken a batch yet.")
        folders = version.notes["folders"]
        df = (
            self._scan(version, folders)
            if matching is None
            else self._find(version, matching)
        )
        if len(folders) > 1:
            df = first_per_key(df, self.key, f"{_BATCH} DESC")
        return df.filter(~F.col(_REMOVED)).drop(_BATCH, _REMOVED, _REPLACED)

    def upsert(
        self, changes: DataFrame, batch_id: int, removed: Column | bool = False
    ) -> DataFrame:
        """Upsert a batch with one row per key, deleting keys where `removed` is true. Return the batch's rows."""
        version = self._version()
        if version and version.notes["batch"] > batch_id:
            raise ValueError(
                f"Batch {batch_id} comes after batch {version.notes['batch']}. Was saved progress lost?"
            )
        if version is None or version.notes["batch"] < batch_id:
            folders = version.notes["folders"] if version else {}
            metadata_cols = {
                _BATCH: F.lit(batch_id).cast("long"),
                _REMOVED: F.lit(removed),
            }
            version = self._stage(changes.withColumns(metadata_cols))
            self._versions.commit(
                version,
                batch=batch_id,
                folders=self._compact(version, folders | {version.path: 1}),
            )
        return self._scan(version, [version.path]).drop(_BATCH, _REMOVED)

    def keep_newest(
        self, updates: DataFrame, batch_id: int, recency: Sequence[str] = ("record_id",)
    ) -> DataFrame:
        """Upsert each key's row with the greatest `recency`, unless the existing row is at least as recent.

        Returns the applied rows. `to_signed_changes` converts them into deltas for incremental aggregation.
        """
        value_cols = [name for name in updates.columns if name not in self.key]
        candidates = updates.withColumn(_BATCH, F.lit(batch_id))
        if previous_version := self._version(before=batch_id):
            candidates = union_all(
                [candidates, self._find(previous_version, updates.select(*self.key))]
            )

        record_struct = F.struct(
            F.struct(*recency).alias("recency"), F.struct(*value_cols).alias("values")
        )
        incoming = F.col("arrived")
        existing = F.col("held")
        latest_df = candidates.groupBy(*self.key).agg(
            F.max(F.when(F.col(_BATCH) == batch_id, record_struct)).alias("arrived"),
            F.max(F.when(F.col(_BATCH) < batch_id, record_struct)).alias("held"),
        )
        changes = latest_df.filter(
            existing.isNull() | (incoming["recency"] > existing["recency"])
        )
        return self.upsert(
            changes.select(
                *self.key, "arrived.values.*", existing["values"].alias(_REPLACED)
            ),
            batch_id,
        )

    def add(self, deltas: DataFrame, batch_id: int, count: str) -> None:
        """Add deltas to each key's stored totals, deleting keys whose `count` column reaches zero."""
        measure_cols = [name for name in deltas.columns if name not in self.key]
        totals = batch_totals = deltas.groupBy(*self.key).agg(
            *(F.sum(name).alias(name) for name in measure_cols)
        )
        if self.last_batch(before=batch_id) is not None:
            existing_totals = self.read(
                matching=deltas.select(*self.key), before=batch_id
            )
            sum_exprs = [
                F.sum(name).cast(batch_totals.schema[name].dataType).alias(name)
                for name in measure_cols
            ]
            totals = (
                batch_totals.unionByName(existing_totals)
                .groupBy(*self.key)
                .agg(*sum_exprs)
            )
        self.upsert(totals, batch_id, removed=F.col(count) == 0)

    def _version(self, before: int | None = None) -> TableVersion | None:
        history = self._versions.history()
        return next(
            (
                version
                for version in history
                if before is None or version.notes["batch"] < before
            ),
            None,
        )

    def _scan(self, version: TableVersion, folders: Iterable[str]) -> DataFrame:
        return self._spark.read.schema(version.schema).parquet(
            *folders, recursiveFileLookup=True
        )

    def _stage(self, df: DataFrame) -> TableVersion:
        if self._block is None:
            return self._versions.stage(df)
        rebalanced_df = df.withColumn("block", self._block).hint("rebalance", "block")
        staged_version = self._versions.stage(
            rebalanced_df.sortWithinPartitions("block", *self.key),
            partition_by=["block"],
        )
        return replace(staged_version, schema=df.schema)

    def _find(self, version: TableVersion, matching: DataFrame) -> DataFrame:
        """Return the stored rows whose leading key columns match a row in `matching`.

        Partitions are pruned by block. Files are sorted by key, so a min/max filter lets the scan skip
        most of the remaining data. Missing keys fall outside that range and bypass the filter.

        `matching` is counted explicitly because Spark estimates its size from compressed files and would
        otherwise broadcast millions of keys.
        """
        leading_key = F.col(matching.columns[0])
        has_key = is_filled(matching.columns[0])
        distinct_blocks = F.collect_set(
            F.lit(0) if self._block is None else self._block
        )
        key_stats = matching.agg(
            F.min(F.when(has_key, leading_key)),
            F.max(leading_key),
            distinct_blocks,
            F.count("*"),
        )
        min_key, max_key, blocks, num_rows = key_stats.first()
        folders = version.notes["folders"]
        if self._block is not None:
            partition_names = {f"block={block}" for block in blocks}
            folders = [
                f"{path}/{name}"
                for path in folders
                for name in partition_names & Folder(self._spark, path).names()
            ]
        candidates = self._scan(version, folders).filter(
            leading_key.between(min_key, max_key) | ~has_key
        )

        key_hash = F.xxhash64(*matching.columns).alias("_fingerprint")
        lookup_hashes = matching.select(key_hash).distinct()
        if num_rows > _MAX_BROADCAST_ROWS:
            lookup_hashes = lookup_hashes.hint("merge")
        return lookup_join(
            candidates.select("*", key_hash),
            lookup_hashes,
            ["_fingerprint"],
            "left_semi",
        ).drop("_fingerprint")

    def _compact(
        self, version: TableVersion, folders: dict[str, int]
    ) -> dict[str, int]:
        """Run size-tiered compaction, merging folders that hold the same number of batches."""
        tier_size = 1
        while (
            len(
                tier_paths := [
                    path
                    for path, batch_count in folders.items()
                    if batch_count == tier_size
                ]
            )
            >= self._merge_width
        ):
            folders = {
                path: batch_count
                for path, batch_count in folders.items()
                if batch_count != tier_size
            }
            compacted_df = first_per_key(
                self._scan(version, tier_paths), self.key, f"{_BATCH} DESC"
            )
            # Tombstones must be retained while an older folder may still contain the key.
            compacted_df = (
                compacted_df if folders else compacted_df.filter(~F.col(_REMOVED))
            )
            tier_size *= len(tier_paths)
            folders[self._stage(compacted_df).path] = tier_size
        return folders


def to_signed_changes(changes: DataFrame) -> DataFrame:
    """Convert `keep_newest` output into new rows with `sign` 1 and the rows they replaced with `sign` -1."""
    replaced_df = changes.filter(F.col(_REPLACED).isNotNull()).select(f"{_REPLACED}.*")
    added_df = changes.select(*replaced_df.columns)
    return added_df.withColumn("sign", F.lit(1)).unionByName(
        replaced_df.withColumn("sign", F.lit(-1))
    )
