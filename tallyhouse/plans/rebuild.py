"""Entry points that build the whole warehouse."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.measures import row_count
from tallyhouse.gold import (
    budget,
    cycle_time,
    inventory_health,
    manufacturing,
    scorecard,
    spend,
)
from tallyhouse.operators.frames import materialize_single_row, alias_columns, union_all
from tallyhouse.plans.build import BuildStoppedError, build_tables
from tallyhouse.plans.datasets import Table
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
    purchasing,
    sales,
    vendors,
)
from tallyhouse.sources.extracts import WAREHOUSE_EXTRACTS

SILVER_TABLES = (
    purchasing.PURCHASE_ORDERS,
    vendors.VENDORS,
    vendors.INFO_RECORDS,
    logistics.LOGISTICS_RATES,
    finance.BUDGET,
    finance.JOURNAL_ENTRIES,
    movements.MATERIAL_DOCUMENTS,
    movements.MATERIAL_MASTER,
    inventory.INVENTORY,
    inventory.INVENTORY_FROM_MOVEMENTS,
    inspections.INSPECTION_LOTS,
    production.PRODUCTION_ORDERS,
    production.PRODUCTION_ITEMS,
    production.PLANNED_ORDERS,
    sales.SALES_ORDERS,
    maintenance.MAINTENANCE_NOTIFICATIONS,
    maintenance.MAINTENANCE_ORDERS,
    maintenance.MAINTENANCE_COMPONENTS,
)
GOLD_MARTS = (
    spend.SPEND_ANALYTICS,
    spend.SPEND_PARETO,
    cycle_time.PO_CYCLE_TIME,
    inventory_health.INVENTORY_HEALTH,
    scorecard.VENDOR_SCORECARD,
    budget.BUDGET_VS_ACTUALS,
    manufacturing.MANUFACTURING_ANALYTICS,
)
ALL_TABLES = (*SILVER_TABLES, *GOLD_MARTS)

_SPEND_TABLES = (
    purchasing.PURCHASE_ORDERS,
    vendors.VENDORS,
    spend.SPEND_ANALYTICS,
    spend.SPEND_PARETO,
)


def attach_catalog(warehouse: Warehouse) -> None:
    """Create any missing layer schemas, and register the extracts and all stored tables in the catalog."""
    bronze = warehouse.create_schema("bronze")
    run_concurrently(
        warehouse.spark,
        lambda extract: warehouse.source.register(extract, bronze),
        WAREHOUSE_EXTRACTS,
    )
    for layer in ("silver", "gold"):
        warehouse.create_schema(layer)
    for table in ALL_TABLES:
        if version := warehouse.stored_version(table):
            warehouse.register(table, version)


def warehouse_full_rebuild(
    spark: SparkSession, source_dir: str, *, resume: bool = False, **options
) -> DataFrame:
    """Rebuild every silver table and gold mart from the raw extracts, and return their row counts.

    With `resume`, tables already committed by the last build are skipped.
    """
    warehouse = Warehouse(spark, source_dir, **options)
    attach_catalog(warehouse)
    counts = movements.record_material_source(
        warehouse, [fields for table in ALL_TABLES for fields in table.numbers]
    )
    rates = materialize_single_row(warehouse.read(finance.USD_RATES))
    build_tables(
        warehouse.with_inputs({finance.USD_RATES: rates}),
        ALL_TABLES,
        resume=resume,
        counted=counts,
    )

    def count_table_rows(table: Table) -> DataFrame:
        agg_exprs = alias_columns(
            table_name=F.lit(table.full_name),
            layer=F.lit(table.layer),
            row_count=row_count(),
        )
        return warehouse.read(table).agg(*agg_exprs)

    return union_all(run_concurrently(spark, count_table_rows, ALL_TABLES))


def warehouse_resume_after_stop(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Test recovery: interrupt a build of the spend marts, resume it, and report which run wrote each table.

    The first run stops with the spend mart staged but not committed. The two runs share only
    the storage location.
    """
    initial = Warehouse(spark, source_dir, **options)
    with suppress(BuildStoppedError):
        build_tables(
            initial,
            _SPEND_TABLES,
            should_stop=lambda table: table is spend.SPEND_ANALYTICS,
        )

    resumed = Warehouse(spark, source_dir, **{**options, "location": initial.location})
    build_tables(resumed, _SPEND_TABLES, resume=True)
    return union_all(
        resumed.read(table).agg(
            *alias_columns(
                table_name=F.lit(table.full_name),
                built_in_run=F.lit(resumed.stored_version(table).notes["run"]),
                row_count=row_count(),
                vendor_count=F.count_distinct("vendor_id"),
            )
        )
        for table in _SPEND_TABLES
    )
