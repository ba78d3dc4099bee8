"""Column completeness and cardinality profiling. All columns of a table are profiled in a single scan."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    MapType,
    StructField,
    StructType,
    TimestampType,
)

from tallyhouse.functions.labels import first_match
from tallyhouse.functions.measures import (
    zero_if_null,
    round_half_up,
    row_count,
    sum_where,
)
from tallyhouse.operators.frames import alias_columns, union_with_label
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources import extracts

# Non-null percentage thresholds for rating a column "Good" or "Sparse".
_GOOD_ABOVE, _SPARSE_BELOW = 80, 20
# HyperLogLog sketches use 2**14 registers: 8 KB per column, for a standard error of 0.8%.
_SKETCH_SIZE_LOG2 = 14
# Round doubles to this many decimal places so floating-point error does not inflate distinct counts.
_COMPARED_DECIMALS = 6


def _quoted_column(field: StructField) -> Column:
    return F.col("`{}`".format(field.name.replace("`", "``")))


def _normalise_for_comparison(field: StructField) -> Column:
    """Normalise a column so that distinct values stay distinct when cast to string or hashed."""
    if isinstance(field.dataType, ArrayType | MapType | StructType):
        return F.to_json(_quoted_column(field))
    if isinstance(field.dataType, TimestampType):
        return F.unix_micros(_quoted_column(field))
    if isinstance(field.dataType, DoubleType):
        return round_half_up(_quoted_column(field), _COMPARED_DECIMALS)
    return _quoted_column(field)


def profile_columns(table: DataFrame) -> DataFrame:
    """Return one row per column with exact counts, a completeness rating and a completeness rank.

    Grouping by both column position and value distributes each column's values across the cluster.
    """
    string_values = F.array(
        *(_normalise_for_comparison(field).cast("string") for field in table.schema)
    )
    exploded = table.select(F.posexplode(string_values).alias("position", "value"))
    counts = (
        exploded.groupBy("position", "value")
        .count()
        .groupBy("position")
        .agg(
            *alias_columns(
                total_rows=F.sum("count"),
                non_null_count=sum_where(F.col("value").isNotNull(), "count"),
                unique_count=F.count("value"),
            )
        )
    )
    column_names = table.sparkSession.tvf.posexplode(F.lit(table.columns)).toDF(
        "position", "column_name"
    )
    fill_pct = F.try_divide(
        F.col("non_null_count").cast("decimal(19,0)") * 100, "total_rows"
    ).cast("decimal(5,2)")
    rules = [
        ("Good", fill_pct > _GOOD_ABOVE),
        ("Sparse", fill_pct < _SPARSE_BELOW),
        ("Fair", fill_pct.isNotNull()),
    ]
    # An unpartitioned window is safe here: it holds only one row per profiled column.
    rank = F.row_number().over(Window.orderBy(fill_pct.desc(), "position"))
    return (
        column_names.join(counts, "position", "left")
        .fillna(0)
        .withColumns(
            {
                "percent_populated": fill_pct,
                "recommendation": first_match(rules),
                "populated_rank": rank,
            }
        )
        .drop("position")
    )


def sketch_columns(table: DataFrame) -> DataFrame:
    """Return one row per column with its approximate distinct count. Only HyperLogLog sketches are shuffled.

    Values are hashed first so that one sketch type supports every data type and counts empty strings,
    which it would otherwise skip.
    """
    hashes = {
        f"hash_{position}": F.when(
            _quoted_column(field).isNotNull(),
            F.xxhash64(_normalise_for_comparison(field)),
        )
        for position, field in enumerate(table.schema)
    }
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            row_count().alias("total_rows"),
            F.count(hash_column).alias("non_null_count"),
            zero_if_null(
                F.hll_sketch_estimate(F.hll_sketch_agg(hash_column, _SKETCH_SIZE_LOG2))
            ).alias("approx_unique_count"),
        )
        for name, hash_column in zip(table.columns, hashes, strict=True)
    ]
    return (
        table.select(*alias_columns(**hashes))
        .agg(F.array(*column_stats).alias("columns"))
        .select(F.inline("columns"))
    )


def _profile_extracts(
    warehouse: Warehouse,
    profile_fn: Callable[[DataFrame], DataFrame],
    tables: Iterable[extracts.Extract],
) -> DataFrame:
    raw_tables = {
        table.name: warehouse.source.read_as_stored(table) for table in tables
    }
    return union_with_label(
        "table_name", {name: profile_fn(df) for name, df in raw_tables.items()}
    )


def column_profile(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Profile every column of the purchase order item, vendor and journal extracts using exact counts."""
    tables = (extracts.RAW_PO_ITEMS, extracts.RAW_VENDORS, extracts.RAW_JOURNAL)
    return _profile_extracts(
        Warehouse(spark, source_dir, **options), profile_columns, tables
    )


def approx_column_profile(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Profile the two largest extracts, using approximate distinct counts to reduce cost."""
    tables = (extracts.RAW_JOURNAL, extracts.RAW_MATERIALS)
    return _profile_extracts(
        Warehouse(spark, source_dir, **options), sketch_columns, tables
    )
