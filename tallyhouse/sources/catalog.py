"""Register stored tables in the Spark catalog so that SQL users can query them by name."""

from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType


def create_schema(spark: SparkSession, name: str, location: str, comment: str) -> None:
    """Create a schema if it does not exist."""
    spark.sql(
        "CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:name) COMMENT :comment LOCATION :location",
        args={"name": name, "comment": comment, "location": location},
    )


def get_schema_location(spark: SparkSession, name: str) -> str | None:
    """Return a schema's storage location, or None if the schema does not exist."""
    return (
        unquote(spark.catalog.getDatabase(name).locationUri)
        if spark.catalog.databaseExists(name)
        else None
    )


def _is_registered(spark: SparkSession, name: str) -> bool:
    """Return whether the table exists in the catalog.

    Raises:
        ValueError: If the table is not external, since dropping a managed table could delete its data files.
    """
    if not spark.catalog.tableExists(name):
        return False
    if spark.catalog.getTable(name).tableType != "EXTERNAL":
        raise ValueError(f"{name} exists and is not an external table.")
    return True


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop an external table from the catalog if it exists, leaving its data files in place."""
    if _is_registered(spark, name):
        spark.sql("DROP TABLE IDENTIFIER(:name)", args={"name": name})


def register_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType,
    file_format: str = "parquet",
    **options: str,
) -> None:
    """Drop and recreate an external table over the files at `path`, with an explicit schema."""
    drop_table(spark, name)
    spark.catalog.createTable(
        name, path=path, source=file_format, schema=schema, **options
    )


def set_table_location(
    spark: SparkSession, name: str, path: str, schema: StructType
) -> None:
    """Point a Parquet table at a new location. It stays registered throughout unless its schema changes."""
    if (
        _is_registered(spark, name)
        and spark.table(name).schema.simpleString() == schema.simpleString()
    ):
        spark.sql(
            "ALTER TABLE IDENTIFIER(:name) SET LOCATION :path",
            args={"name": name, "path": path},
        )
    else:
        register_table(spark, name, path, schema)


def list_table_names(spark: SparkSession, schema: str) -> list[str]:
    """Return the sorted names of the tables in a schema.

    Temporary views are filtered out by their empty namespace. A view that another thread drops during the
    listing is no longer flagged as temporary, which makes `listTables` fail.
    """
    tables = spark.sql("SHOW TABLES IN IDENTIFIER(:schema)", args={"schema": schema})
    return sorted(table.tableName for table in tables.collect() if table.namespace)
