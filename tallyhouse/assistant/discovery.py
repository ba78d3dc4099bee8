"""Catalog discovery and profiling tools that the assistant uses before writing a query."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.measures import row_count
from tallyhouse.operators.frames import (
    alias_columns,
    union_all,
    union_with_label,
    cast_decimals_to_double,
)
from tallyhouse.plans.build import materialize_missing_tables
from tallyhouse.plans.rebuild import ALL_TABLES, GOLD_MARTS
from tallyhouse.plans.threads import run_concurrently
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.quality.profiles import profile_columns
from tallyhouse.sources import catalog
from tallyhouse.sources.extracts import ALL_EXTRACTS

DEFAULT_PROFILE_COLUMN_LIMIT = 10

_SAMPLE_ROWS = 3


class UnknownTableError(LookupError):
    """Raised when the requested table does not exist in the schema."""


def _table(spark: SparkSession, schema: str, name: str) -> DataFrame:
    if not name.isidentifier() or not spark.catalog.tableExists(f"{schema}.{name}"):
        raise UnknownTableError(
            f"{schema} has no table {name!r}, only {catalog.list_table_names(spark, schema)}."
        )
    return spark.table(f"{schema}.{name}")


def sample_rows(spark: SparkSession, schema: str, name: str) -> DataFrame:
    """Return three rows of a registered table as a preview of its values."""
    return _table(spark, schema, name).limit(_SAMPLE_ROWS)


def describe_table(spark: SparkSession, schema: str, name: str) -> DataFrame:
    """Return one row per column of a registered table, with its position, data type and the table's row count."""
    df = _table(spark, schema, name)
    column_metadata = F.arrays_zip(
        *alias_columns(
            column_name=F.lit(df.columns),
            data_type=F.lit([data_type for _, data_type in df.dtypes]),
            is_nullable=F.lit([field.nullable for field in df.schema]),
        )
    )
    return (
        df.agg(row_count().alias("row_count"))
        .select("row_count", F.posexplode(column_metadata).alias("index", "column"))
        .select(
            F.lit(name).alias("table_name"),
            "column.column_name",
            (F.col("index") + 1).alias("ordinal_position"),
            "row_count",
            "column.data_type",
            "column.is_nullable",
        )
    )


def profile_table(
    spark: SparkSession,
    schema: str,
    name: str,
    column_limit: int = DEFAULT_PROFILE_COLUMN_LIMIT,
) -> DataFrame:
    """Compute an exact profile of the `column_limit` most populated columns of a registered table."""
    return profile_columns(cast_decimals_to_double(_table(spark, schema, name))).filter(
        F.col("populated_rank") <= column_limit
    )


def describe_schema(spark: SparkSession, schema: str) -> DataFrame:
    """Return the combined `describe_table` output for every table in a catalog schema."""
    return union_all(
        describe_table(spark, schema, name)
        for name in catalog.list_table_names(spark, schema)
    )


def register_extracts(warehouse: Warehouse) -> str:
    """Register every raw extract with the columns stored in its files, and return the catalog schema name."""
    schema = warehouse.create_schema("raw")
    run_concurrently(
        warehouse.spark,
        partial(warehouse.source.register, schema_name=schema, as_stored=True),
        ALL_EXTRACTS,
    )
    return schema


def resolve_table(warehouse: Warehouse, name: str) -> tuple[str, str]:
    """Register an extract (`po_items`) or materialized table (`gold_spend_pareto`) and return its schema and table name."""
    for table in ALL_TABLES:
        if table.full_name == name.replace(".", "_") and (
            version := warehouse.stored_version(table)
        ):
            schema = warehouse.create_schema(table.layer)
            warehouse.register(table, version)
            return schema, table.name
    for extract in ALL_EXTRACTS:
        if extract.name == name:
            schema = warehouse.create_schema("raw")
            warehouse.source.register(extract, schema, as_stored=True)
            return schema, name
    raise UnknownTableError(
        f"The warehouse has no table {name!r}, or has not stored it yet."
    )


def catalog_describe(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Register the raw extracts as stored, and list their columns, data types and row counts."""
    return describe_schema(
        spark, register_extracts(Warehouse(spark, source_dir, **options))
    )


def mart_discovery(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """List the gold marts in the catalog, materializing any that are missing, and profile their main columns."""
    warehouse = Warehouse(spark, source_dir, **options)
    materialize_missing_tables(warehouse, GOLD_MARTS)
    marts = {resolve_table(warehouse, mart.full_name)[1]: mart for mart in GOLD_MARTS}
    schema = warehouse.schema("gold")

    def profile_mart(name: str) -> DataFrame:
        mart_df = cast_decimals_to_double(
            _table(spark, schema, name).drop("run_date", *marts[name].stored_only)
        )
        column_types = F.map_from_arrays(
            *(F.lit(list(values)) for values in zip(*mart_df.dtypes))
        )
        stats = profile_columns(mart_df)
        return stats.select(
            "column_name",
            column_types[F.col("column_name")].alias("data_type"),
            *stats.columns[1:],
        )

    mart_names = [
        name for name in catalog.list_table_names(spark, schema) if name in marts
    ]
    return union_with_label(
        "table_name", {marts[name].full_name: profile_mart(name) for name in mart_names}
    )
