"""Key documents by content hash and join per-document results back to the corpus.

Ids may be null or non-unique, so the operators work on narrow tables keyed by a digest and join back to the
wide rows only at the end.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ranking import SortedSlices
from tallyhouse.sources.files import materialize, generate_unique_name

SKEW_THRESHOLD_ROWS = 10_000


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by an empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def valid_utf8_text() -> Column:
    """Return `text_or_empty` sanitised for Python code. Invalid UTF-8, which Spark allows, becomes U+FFFD."""
    return F.make_valid_utf8(text_or_empty())


def digest(text: Column) -> Column:
    """Return the first 128 bits of the text's SHA-256 hash."""
    return F.substring(F.unhex(F.sha2(text, 256)), 1, 16)


def text_key() -> Column:
    """Return a hash key that identifies documents with identical text."""
    return digest(text_or_empty())


def row_key(*extra_cols: str) -> Column:
    """Return a hash key that identifies rows with identical `doc_id`, text and `extra_cols`."""
    return digest(F.concat(F.to_json(F.struct("doc_id", *extra_cols)), text_or_empty()))


def temp_column_name() -> str:
    """Generate a temporary column name that does not collide with input columns."""
    return f"_{generate_unique_name()}"


def skew_join(
    df: DataFrame, key: Column, lookup: DataFrame, how: str = "left"
) -> DataFrame:
    """Join `df` to `lookup`, which must have one row per `key`. Skewed keys are split across tasks."""
    key_col = temp_column_name()
    overwritten_cols = [column for column in lookup.columns if column != "key"]
    keyed = df.withColumn(key_col, key).drop(*overwritten_cols)
    return lookup_join(
        keyed, lookup.withColumnRenamed("key", key_col), [key_col], how
    ).drop(key_col)


def skew_join_with_row_number(
    df: DataFrame,
    key: Column,
    lookup: DataFrame,
    output_col: str,
    skew_threshold: int = SKEW_THRESHOLD_ROWS,
) -> DataFrame:
    """Inner join `df` to `lookup` on a `row_key` and add a zero-based row number per key as `output_col`.

    The `rows` column of `lookup` holds the row count per key. Keys with more than `skew_threshold` rows are
    numbered in slices rather than in a single task.
    """
    key_col = temp_column_name()
    is_skewed = F.col("rows") > skew_threshold
    normal_keys, skewed_keys = (
        lookup.filter(cond).drop("rows").withColumnRenamed("key", key_col)
        for cond in (~is_skewed, is_skewed)
    )
    keyed = df.withColumn(key_col, key).drop(
        *(column for column in normal_keys.columns if column != key_col)
    )
    row_number = F.row_number().over(Window.partitionBy(key_col).orderBy(key_col)) - 1
    if skewed_keys.isEmpty():
        return (
            keyed.join(normal_keys, key_col)
            .withColumn(output_col, row_number)
            .drop(key_col)
        )

    normal_rows = (
        lookup_join(keyed, skewed_keys, [key_col], "left_anti")
        .join(normal_keys, key_col)
        .withColumn(output_col, row_number)
    )
    skewed_rows = lookup_join(keyed, skewed_keys, [key_col], "inner").select(
        key_col, F.struct("*").alias("row")
    )
    with_tiebreaker = materialize(
        skewed_rows.withColumn("tie", F.monotonically_increasing_id())
    )
    numbered = (
        SortedSlices.of(with_tiebreaker, [key_col, "tie"])
        .with_running_sum("count", F.lit(1), within=[key_col])
        .rows()
    )
    return normal_rows.unionByName(
        numbered.select("row.*", (F.col("count") - 1).alias(output_col))
    ).drop(key_col)
