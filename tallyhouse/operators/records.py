"""Deduplication and top-N selection by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def top_per_key(
    df: DataFrame, key: Sequence[str], order_by: str, limit: int
) -> DataFrame:
    """Return the first `limit` rows per key by a SQL ordering, numbered in `place`. Null keys group together.

    Spark applies the limit in every task before the shuffle, so even a skewed key shuffles at
    most `limit` rows per task.
    """
    row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {order_by}) AS place"
    return df.selectExpr("*", row_number_expr).filter(f"place <= {limit}")


def first_per_key(df: DataFrame, key: Sequence[str], order_by: str) -> DataFrame:
    """Return the first row per key by a SQL ordering."""
    return top_per_key(df, key, order_by, 1).drop("place")


def get_latest_records(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the record with the highest `record_id` per key, regardless of arrival order."""
    return first_per_key(df, key, "record_id DESC")
