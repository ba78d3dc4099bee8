"""Top-N lists, ranks and running sums over a whole table or a very large group.

An unpartitioned window, or a window partition with a third of all rows, runs in a single task. Here the rows
are instead range-partitioned into slices by their sort order. Each slice is windowed independently and then
adjusted by an offset accumulated from the preceding slices.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.measures import zero_if_null
from tallyhouse.sources.files import Scratch, materialize

# Default row limit for top-N reports.
DEFAULT_TOP_N = 20

_SLICE_COLUMN = "_slice"


def top_n(df: DataFrame, order_by: Sequence[Column | str], limit: int) -> DataFrame:
    """Return the first `limit` rows, numbered from 1 in `list_position`. Only those rows are windowed in one task."""
    top_df = df.orderBy(*order_by).limit(limit)
    return top_df.withColumn(
        "list_position", F.row_number().over(Window.orderBy(*order_by))
    )


@dataclass(frozen=True)
class SortedSlices:
    """Range-partitioned rows in a total order, for computing ranks and running sums in parallel.

    Attributes:
        stored: The partitioned rows, materialized in shared storage and cheap to reread.
    """

    stored: DataFrame
    _extended: DataFrame
    _order: Sequence[Column | str]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        order_by: Sequence[Column | str],
        scratch: Scratch | None = None,
    ) -> "SortedSlices":
        """Range-partition the rows. `order_by` should end in a unique key, so that large ties are split too.

        The slices are materialized because their boundaries are sampled and must not change on recomputation,
        such as after executor loss. With a `scratch`, they are deleted when its context exits.
        """
        materialize_fn = scratch.keep if scratch else materialize
        stored = materialize_fn(
            df.repartitionByRange(*order_by).withColumn(
                _SLICE_COLUMN, F.spark_partition_id()
            )
        )
        max_slice_id = stored.agg(F.max(_SLICE_COLUMN)).first()[0] or 0
        num_partitions = max(
            max_slice_id + 1, df.sparkSession.sparkContext.defaultParallelism
        )
        # Hash partitioning on the slice ID would give some tasks several slices and others none.
        return cls(
            stored, stored.repartitionById(num_partitions, _SLICE_COLUMN), order_by
        )

    def rows(self) -> DataFrame:
        """Return the rows with the columns added so far."""
        return self._extended.drop(_SLICE_COLUMN)

    def with_running_sum(
        self, name: str, value: Column, within: Sequence[str] = ()
    ) -> "SortedSlices":
        """Add the running sum of `value` up to and including each row, ignoring nulls.

        The sum resets for each group of the `within` columns, which must be a prefix of the sort order.
        """
        window = Window.partitionBy(_SLICE_COLUMN, *within).orderBy(*self._order)
        local_sum = F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        offset = F.col("_carried")
        df = self._with_carry(self._extended, "_carried", value, within)
        df = df.withColumn(name, F.coalesce(offset + local_sum, offset, local_sum))
        return replace(self, _extended=df.drop("_carried"))

    def with_rank(self, name: str, by: str) -> "SortedSlices":
        """Add a rank: 1 plus the number of rows with a greater `by`. The order must begin with `by`, descending."""
        df = self._with_carry(self._extended, "_earlier_rows", F.lit(1), within=())
        df = self._with_carry(df, "_earlier_ties", F.lit(1), within=(by,))
        local_rank = F.rank().over(
            Window.partitionBy(_SLICE_COLUMN).orderBy(F.desc(by))
        )
        df = df.withColumn(
            name,
            zero_if_null("_earlier_rows") - zero_if_null("_earlier_ties") + local_rank,
        )
        return replace(self, _extended=df.drop("_earlier_rows", "_earlier_ties"))

    def _with_carry(
        self, df: DataFrame, name: str, value: Column, within: Sequence[str]
    ) -> DataFrame:
        """Add an offset column: the sum of `value` over the same group's rows in preceding slices.

        Only the first group of a slice can start in an earlier slice. There is therefore at most one offset
        per slice, regardless of the data, so the offsets are safe to broadcast.
        """
        group_key = (F.struct(*within) if within else F.lit(0)).alias("_group")
        window = (
            Window.partitionBy("_group")
            .orderBy(_SLICE_COLUMN)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        offsets = (
            self.stored.groupBy(group_key, _SLICE_COLUMN)
            .agg(F.sum(value).alias(name))
            .withColumn(name, F.sum(name).over(window))
            .filter(F.col(name).isNotNull())
        )
        return (
            df.select("*", group_key)
            .join(F.broadcast(offsets), [_SLICE_COLUMN, "_group"], "left")
            .drop("_group")
        )


def with_global_rank(
    df: DataFrame, name: str, score: Column, key: Sequence[str]
) -> DataFrame:
    """Add a global rank by descending score. Ties share a rank and leave gaps. `key` must be unique."""
    slices = SortedSlices.of(df.withColumn("_score", score), [F.desc("_score"), *key])
    return slices.with_rank(name, by="_score").rows().drop("_score")
