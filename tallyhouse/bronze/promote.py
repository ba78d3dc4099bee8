"""Entry points that load files through bronze into silver and reconcile the results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.bronze.ingest import load_landed_files
from tallyhouse.bronze.split import register_entity_folders, write_entity_folders
from tallyhouse.functions.dates import timestamp_ntz_literal
from tallyhouse.functions.measures import zero_if_null, row_count
from tallyhouse.operators.frames import alias_columns, union_all, union_with_label
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.build import build_tables
from tallyhouse.plans.datasets import SourceCount, Table
from tallyhouse.plans.threads import run_concurrently
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.silver import (
    finance,
    inspections,
    inventory,
    logistics,
    maintenance,
    movements,
    production,
    sales,
    vendors,
)
from tallyhouse.sources import extracts
from tallyhouse.sources.feeds import ALL_FEEDS
from tallyhouse.sources.files import Scratch
from tallyhouse.sources.landed import write_landing_files

# Silver tables built from feeds, mapped to the measure column summed for reconciliation.
_FEED_TABLES = {
    finance.BUDGET: "budget_amount_usd",
    logistics.LOGISTICS_RATES: "rate_usd",
    maintenance.MAINTENANCE_NOTIFICATIONS: "resolution_days",
    maintenance.MAINTENANCE_ORDERS: "planned_duration_days",
    maintenance.MAINTENANCE_COMPONENTS: "required_qty",
}
# Silver tables built from mixed extracts, mapped to their primary entity set and measure column.
_ENTITY_TABLES = {
    vendors.VENDORS: (extracts.SUPPLIER, "total_contract_value"),
    vendors.INFO_RECORDS: (extracts.INFO_RECORD, "qty_numerator"),
    movements.MATERIAL_DOCUMENTS: (extracts.MOVEMENT_ITEM, "quantity"),
    inventory.INVENTORY: (extracts.STOCK, "available_qty"),
    inspections.INSPECTION_LOTS: (extracts.INSPECTION_LOT, "number_of_defects"),
    production.PRODUCTION_ORDERS: (extracts.PRODUCTION_ORDER, "confirmed_yield_qty"),
    production.PRODUCTION_ITEMS: (extracts.PRODUCTION_ITEM, "goods_receipt_qty"),
    production.PLANNED_ORDERS: (extracts.PLANNED_ORDER, "open_quantity"),
    sales.SALES_ORDERS: (extracts.SALES_ITEM, "delivered_qty"),
}
_MIXED_EXTRACTS = [
    extract for extract in extracts.WAREHOUSE_EXTRACTS if extract.is_mixed
]


@dataclass(frozen=True)
class _BronzeRecords(SourceCount):
    """Count of distinct record IDs in an entity set, including superseded versions and rows with missing keys."""

    entity: extracts.Entity

    def applies(self) -> Column:
        return F.col("entity_set") == self.entity.entity_set

    def total(self) -> Column:
        return F.count_distinct(F.when(self.applies(), F.col("record_id")))


@contextmanager
def _disable_partition_coalescing(spark: SparkSession) -> Iterator[None]:
    """Temporarily disable AQE shuffle partition coalescing, for use when counting distinct IDs.

    Spark coalesces partitions by compressed size. IDs compress so well that a coalesced task would need more
    memory for the IDs alone than any table build task needs for full records.
    """
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    previous_value = spark.conf.get(config_key)
    spark.conf.set(config_key, "false")
    try:
        yield
    finally:
        if previous_value != "false":
            spark.conf.set(config_key, previous_value)


def _reconcile_table(
    warehouse: Warehouse, table: Table, measure: str, bronze_counts: DataFrame
) -> DataFrame:
    """Combine the single-row `bronze_counts` with the silver table's row count and the sum of `measure`."""
    totals = warehouse.read(table).agg(
        *alias_columns(
            silver_rows=row_count(), figure_total=F.sum(measure).cast("double")
        )
    )
    with_bronze_counts = totals.withColumn(
        "bronze", bronze_counts.select(F.struct("*")).scalar()
    )
    return with_bronze_counts.select(
        F.lit(table.full_name).alias("table_name"), "bronze.*", *totals.columns
    )


def promote_landed_files(
    warehouse: Warehouse, landing_dir: str, fx_rates: DataFrame
) -> DataFrame:
    """Load new files from a landing folder, and rebuild the budget, freight and maintenance tables from bronze.

    Returns one row per table with its file count, valid and quarantined line counts, silver row count and
    measure total.
    """
    load_landed_files(warehouse, landing_dir)
    records = run_concurrently(
        warehouse.spark,
        lambda feed: (feed, warehouse.feed_table(feed).records()),
        ALL_FEEDS,
    )
    build_tables(
        warehouse.with_inputs({extracts.RAW_FX_RATES: fx_rates, **dict(records)}),
        list(_FEED_TABLES),
    )
    counts = alias_columns(
        file_count=row_count(),
        bronze_rows=zero_if_null(F.sum("good_lines")),
        quarantined_lines=zero_if_null(F.sum("bad_lines")),
    )
    return union_all(
        _reconcile_table(
            warehouse,
            table,
            measure,
            warehouse.feed_table(table.reads[0]).line_counts().agg(*counts),
        )
        for table, measure in _FEED_TABLES.items()
    )


def promote_entity_folders(
    warehouse: Warehouse, folders: Mapping[str, str]
) -> DataFrame:
    """Register JSON folders as bronze tables, and rebuild the ERP silver tables from those tables only.

    `folders` maps bronze table names such as `vendor_records_supplier` to paths; omitted entity sets are treated
    as empty. Returns one row per table with its source record count, silver row count and measure total.
    """
    schema = warehouse.create_schema("bronze")

    def union_entity_tables(
        extract: extracts.Extract,
    ) -> tuple[extracts.Extract, DataFrame]:
        # Filtering on `entity_set` prunes the other entity tables from the query plan.
        register_entity_folders(warehouse, extract, folders)
        names = {
            entity.entity_set: f"{schema}.{extract.name}_{entity.entity_set}"
            for entity in extract.entities
        }
        return extract, union_with_label(
            "entity_set",
            {label: warehouse.spark.table(name) for label, name in names.items()},
        )

    bronze_warehouse = warehouse.with_inputs(
        dict(run_concurrently(warehouse.spark, union_entity_tables, _MIXED_EXTRACTS))
    )
    # Every scan re-parses a folder's JSON, so compute the reconciliation and validation counts in a single scan.
    record_metrics = {
        table: _BronzeRecords(table.reads[0], entity)
        for table, (entity, _) in _ENTITY_TABLES.items()
    }
    metrics = [
        metric
        for table in _ENTITY_TABLES
        for metric in (record_metrics[table], *table.numbers)
    ]
    with _disable_partition_coalescing(warehouse.spark):
        counts = bronze_warehouse.count(
            metrics, known=movements.record_material_source(bronze_warehouse, metrics)
        )
    build_tables(bronze_warehouse, list(_ENTITY_TABLES), counted=counts)

    def get_bronze_counts(table: Table) -> DataFrame:
        return warehouse.spark.sql(
            "SELECT bigint(:total) AS bronze_records",
            args={"total": counts[record_metrics[table]]},
        )

    return union_all(
        _reconcile_table(warehouse, table, measure, get_bronze_counts(table))
        for table, (_, measure) in _ENTITY_TABLES.items()
    )


def landed_files_to_silver(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Replay the archived JSON and CSV files through bronze into silver in two loads, and audit each.

    The first load contains files that had fully landed before the as-of year; the second contains the rest.
    """
    warehouse = Warehouse(spark, source_dir, **options)
    lines = warehouse.read(extracts.RAW_LANDING_LINES)
    is_late = F.col("landed_at") >= timestamp_ntz_literal(
        datetime(warehouse.as_of.year, 1, 1)
    )
    late_files = lines.filter(is_late).select("file_path").distinct()
    audits = {}
    with Scratch(spark) as landing:
        for load_number, join_type in enumerate(("left_anti", "left_semi"), start=1):
            write_landing_files(
                lookup_join(lines, late_files, ["file_path"], join_type), landing.path
            )
            audits[load_number] = promote_landed_files(
                warehouse, landing.path, warehouse.read(extracts.RAW_FX_RATES)
            )
    return union_with_label("load_number", audits)


def entity_folders_to_silver(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Split the mixed extracts into one JSON folder per entity set, then build and reconcile the silver tables."""
    warehouse = Warehouse(spark, source_dir, **options)
    extract_folders = run_concurrently(
        spark, lambda extract: write_entity_folders(warehouse, extract), _MIXED_EXTRACTS
    )
    return promote_entity_folders(
        warehouse,
        {name: path for folders in extract_folders for name, path in folders.items()},
    )
