"""General-purpose DataFrame helpers."""

from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tallyhouse.functions.parsing import ColumnOrName


def alias_columns(**columns: ColumnOrName) -> list[Column]:
    """Build aliased columns for `select` or `agg` from `name=expression` pairs. A string names an input column."""
    return [
        F.expr(f"{value} AS {name}") if isinstance(value, str) else value.alias(name)
        for name, value in columns.items()
    ]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(label_column: str, dfs: Mapping[Any, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a label column that holds each DataFrame's key in `dfs`."""
    return union_all(
        df.select(F.lit(label).alias(label_column), "*") for label, df in dfs.items()
    )


def materialize_single_row(df: DataFrame) -> DataFrame:
    """Eagerly evaluate a single-row DataFrame into literals, so downstream plans do not rescan its inputs."""
    field_values = zip(df.schema, df.first(), strict=True)
    literals = [
        F.lit(value).cast(field.dataType).alias(field.name)
        for field, value in field_values
    ]
    return df.sparkSession.sql("VALUES (1)").select(literals)


def sort_summary(summary: DataFrame, *order_by: Column) -> DataFrame:
    """Sort a small aggregate over a fixed set of labels in a single partition, avoiding another shuffle."""
    return summary.coalesce(1).orderBy(*order_by)


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double for job output. Amounts remain exact decimals inside the warehouse."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: F.expr(f"double({name})") for name in decimal_columns})
