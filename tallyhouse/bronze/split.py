"""Split extracts that contain multiple entity sets into one bronze table per entity set."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.measures import row_count
from tallyhouse.operators.frames import alias_columns, union_all
from tallyhouse.operators.ranking import with_global_rank
from tallyhouse.plans.threads import run_concurrently
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources import catalog
from tallyhouse.sources.extracts import WAREHOUSE_EXTRACTS, Extract
from tallyhouse.sources.files import Folder
from tallyhouse.sources.lake import READ_OPTIONS

# Fallback folder and table for rows whose entity set has no declared schema. These rows keep all their columns.
_UNKNOWN_ENTITY_SET = "unknown"


def _get_entity_schemas(extract: Extract) -> dict[str, StructType]:
    return {entity.entity_set: entity.schema for entity in extract.entities} | {
        _UNKNOWN_ENTITY_SET: extract.schema
    }


def write_entity_folders(warehouse: Warehouse, extract: Extract) -> dict[str, str]:
    """Write each entity set of a mixed extract to its own JSON folder, and return the paths keyed by table name.

    A single partitioned write produces all folders. The JSON writer omits nulls, so nulling out the columns
    outside a row's entity schema leaves each folder with only its own columns.
    """
    schemas = _get_entity_schemas(extract)
    partition_key = F.when(
        F.col("entity_set").isin(*schemas), F.col("entity_set")
    ).otherwise(_UNKNOWN_ENTITY_SET)

    def null_if_not_in_schema(column: str) -> Column:
        entity_sets = [
            name for name, schema in schemas.items() if column in schema.names
        ]
        return F.when(F.col("entity").isin(entity_sets), F.col(column)).alias(column)

    df = (
        warehouse.read(extract)
        .withColumn("entity", partition_key)
        .select("entity", *map(null_if_not_in_schema, extract.columns))
    )
    storage = warehouse.storage("bronze", extract.name)
    version = storage.stage(df, partition_by=["entity"], file_format="json")
    storage.commit(version)
    folder = Folder(warehouse.spark, version.path)
    return {f"{extract.name}_{name}": folder.make(f"entity={name}") for name in schemas}


def register_entity_folders(
    warehouse: Warehouse, extract: Extract, folders: Mapping[str, str]
) -> None:
    """Replace a mixed extract's bronze table with one per entity set, each reading its JSON folder recursively."""
    spark = warehouse.spark
    bronze_schema = warehouse.schema("bronze")
    for entity_set, schema in _get_entity_schemas(extract).items():
        name = f"{extract.name}_{entity_set}"
        path = folders.get(name) or Folder(spark, warehouse.location).make(
            "bronze/no_rows"
        )
        catalog.register_table(
            spark,
            f"{bronze_schema}.{name}",
            path,
            schema,
            "json",
            **READ_OPTIONS["json"],
        )
    catalog.drop_table(spark, f"{bronze_schema}.{extract.name}")


def _audit_extract(
    spark: SparkSession, schema: str, table_names: list[str], extract: Extract
) -> DataFrame:
    """Count rows and distinct records in an extract's bronze tables, skipping entity tables not in `table_names`."""
    counts = alias_columns(
        source_table=F.lit(extract.name),
        row_count=row_count(),
        distinct_records=F.count_distinct("record_id"),
    )
    if not extract.is_mixed:
        return spark.table(f"{schema}.{extract.name}").agg(*counts)

    labels = {
        entity.entity_set: F.lit(entity.entity_set) for entity in extract.entities
    }
    labels[_UNKNOWN_ENTITY_SET] = F.col("entity_set")
    labels_by_table = {
        f"{extract.name}_{name}": label.alias("entity_set")
        for name, label in labels.items()
    }
    records = union_all(
        spark.table(f"{schema}.{table}").select(labels_by_table[table], "record_id")
        for table in table_names
        if table in labels_by_table
    )
    return records.groupBy("entity_set").agg(*counts)


def bronze_entity_split(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Create one bronze table per entity set, and rank all bronze sources by row count."""
    warehouse = Warehouse(spark, source_dir, **options)
    schema = warehouse.create_schema("bronze")

    def publish_extract(extract: Extract) -> None:
        if extract.is_mixed:
            register_entity_folders(
                warehouse, extract, write_entity_folders(warehouse, extract)
            )
        else:
            warehouse.source.register(extract, schema)

    run_concurrently(spark, publish_extract, WAREHOUSE_EXTRACTS)
    table_names = catalog.list_table_names(spark, schema)
    source_counts = union_all(
        _audit_extract(spark, schema, table_names, extract)
        for extract in WAREHOUSE_EXTRACTS
    )
    ranked = with_global_rank(
        source_counts, "size_rank", F.col("row_count"), ["source_table", "entity_set"]
    )
    return ranked.select(
        "source_table",
        "entity_set",
        "row_count",
        "distinct_records",
        F.col("size_rank").cast("int"),
    )
