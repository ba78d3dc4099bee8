"""Distinct counts over high-cardinality grouping keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.parsing import ColumnOrName, as_column


def with_first_occurrences(
    df: DataFrame, key: Sequence[str], **columns: ColumnOrName
) -> DataFrame:
    """Add columns with each value's first occurrence per group, and null for duplicates. Null keys group together.

    Grouped by `key`, a plain count of such a column gives the distinct count. `count_distinct` expands each row
    once per counted column and shuffles the copies twice, along with all other aggregates. Here each row is
    shuffled once. A single task sorts each group, so the key must be granular enough to avoid skew.
    """
    df = df.withColumns({name: as_column(value) for name, value in columns.items()})
    for name in columns:
        previous = F.lag(name).over(Window.partitionBy(*key).orderBy(name))
        df = df.withColumn(name, F.when(~F.col(name).eqNullSafe(previous), F.col(name)))
    return df
