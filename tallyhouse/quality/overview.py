"""Summary checks that compare the built tables to help spot empty tables and skewed distributions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.measures import row_count
from tallyhouse.gold.budget import BUDGET_VS_ACTUALS
from tallyhouse.gold.cycle_time import PO_CYCLE_TIME
from tallyhouse.gold.inventory_health import INVENTORY_HEALTH
from tallyhouse.gold.manufacturing import MANUFACTURING_ANALYTICS
from tallyhouse.gold.scorecard import VENDOR_SCORECARD
from tallyhouse.gold.spend import SPEND_PARETO
from tallyhouse.operators.frames import alias_columns, union_with_label
from tallyhouse.plans.build import materialize_shared_tables
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.silver.inspections import INSPECTION_LOTS
from tallyhouse.silver.inventory import INVENTORY
from tallyhouse.silver.movements import MATERIAL_DOCUMENTS
from tallyhouse.silver.production import PLANNED_ORDERS, PRODUCTION_ORDERS
from tallyhouse.silver.purchasing import PURCHASE_ORDERS
from tallyhouse.silver.sales import SALES_ORDERS

# The (date column, quantity column) to summarise for each material-related silver table.
_SILVER_MEASURES = {
    PURCHASE_ORDERS: ("po_creation_date", "order_qty"),
    MATERIAL_DOCUMENTS: ("posting_date", "quantity"),
    INVENTORY: ("snapshot_date", "total_stock_qty"),
    INSPECTION_LOTS: ("created_date", "lot_quantity"),
    PRODUCTION_ORDERS: ("creation_date", "total_quantity"),
    PLANNED_ORDERS: ("planned_start_date", "total_quantity"),
    SALES_ORDERS: ("creation_date", "requested_qty"),
}
# The (status column, measure column) to summarise for each mart that has a status label.
_MART_MEASURES = {
    SPEND_PARETO: ("spend_tier", "total_spend_usd"),
    PO_CYCLE_TIME: ("cycle_time_rating", "po_count"),
    INVENTORY_HEALTH: ("action_priority", "available_qty"),
    VENDOR_SCORECARD: ("vendor_tier", "total_spend_usd"),
    BUDGET_VS_ACTUALS: ("budget_status", "variance_usd"),
    MANUFACTURING_ANALYTICS: ("supply_demand_status", "open_customer_demand"),
}


def summarise_table(df: DataFrame, date_column: str, quantity_column: str) -> DataFrame:
    """Return one row with the row count, distinct material and plant counts, date range and total quantity."""
    return df.agg(
        *alias_columns(
            records=row_count(),
            materials=F.count_distinct("material_number"),
            plants=F.count_distinct("plant"),
            earliest_date=F.min(date_column),
            latest_date=F.max(date_column),
            undated_records=row_count() - F.count(date_column),
            total_quantity=F.sum(quantity_column).cast("double"),
        )
    )


def summarise_by_label(
    df: DataFrame, label_column: str, measure_column: str
) -> DataFrame:
    """Return the row count and the sum of `measure_column` for each value of `label_column`."""
    aggregates = alias_columns(
        row_count=row_count(), total=F.sum(measure_column).cast("double")
    )
    return df.groupBy(F.col(label_column).alias("label")).agg(*aggregates)


def validate_silver_tables(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Summarise the main silver tables: row, material and plant counts, date range and total quantity."""
    warehouse = Warehouse(spark, source_dir, **options)
    summaries = {
        table.full_name: summarise_table(warehouse.read(table), *columns)
        for table, columns in _SILVER_MEASURES.items()
    }
    return union_with_label("table_name", summaries)


def validate_gold_marts(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Summarise each mart's row count and main measure by status label."""
    warehouse = Warehouse(spark, source_dir, **options)
    materialize_shared_tables(warehouse, _MART_MEASURES)
    summaries = {
        mart.full_name: summarise_by_label(warehouse.read(mart), *columns)
        for mart, columns in _MART_MEASURES.items()
    }
    return union_with_label("mart", summaries)
