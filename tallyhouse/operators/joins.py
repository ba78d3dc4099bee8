"""Joins for a large left side with a potentially skewed join key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.sources.files import generate_unique_name


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join `df` to a lookup table with one or a few rows per key, allowing Spark to split skewed partitions.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. A table
    that has just been grouped or deduplicated by the join key does not: its partitioning is reused, and
    all rows of the hot key end up in one task. Adding the key's hash to the join key forces a new shuffle
    on both sides. There is no broadcast hint; Spark automatically broadcasts a side that is small enough.
    """
    hash_column = f"_key_hash_{generate_unique_name()}"
    left, right = (
        side.withColumn(hash_column, F.xxhash64(*key)) for side in (df, lookup_df)
    )
    return left.join(right, [hash_column, *key], how).drop(hash_column)


def _month_number(day: Column | str) -> Column:
    return F.year(day) * 12 + F.month(day)


def as_of_join(
    df: DataFrame, history: DataFrame, key: Sequence[str], day: str, since: str
) -> DataFrame:
    """Join each row to the `history` entry for its key with the latest `since` on or before the row's `day`.

    `history` has one row per key and date. It is bucketed by month, each bucket listing the entries in effect
    during that month (at most 32). As a result, `df` is read once and is never sorted or windowed by its key.
    """
    value_columns = [name for name in history.columns if name not in key]
    end_date = F.coalesce(
        F.lead(since).over(Window.partitionBy(*key).orderBy(since)), since
    )
    entry = F.struct(since, F.struct(*value_columns).alias("values"))
    monthly_history = (
        history.withColumn(
            "_months", F.sequence(_month_number(since), _month_number(end_date))
        )
        .select(*key, F.explode("_months").alias("_month"), entry.alias("_entry"))
        .groupBy(*key, "_month")
        .agg(F.collect_list("_entry").alias("_entries"))
    )
    latest_months = history.groupBy(*key).agg(
        F.max(_month_number(since)).alias("_month")
    )

    bucketed = lookup_join(df, latest_months, key).withColumn(
        "_month", F.least("_month", _month_number(day))
    )
    effective_entry = F.array_max(
        F.filter("_entries", lambda candidate: candidate[since] <= F.col(day))
    )
    joined = lookup_join(bucketed, monthly_history, [*key, "_month"]).withColumn(
        "_entry", effective_entry["values"]
    )
    return joined.select(*df.columns, "_entry.*")
