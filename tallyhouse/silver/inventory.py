"""Stock on hand from the ERP snapshot, or derived from movement history when there is no reliable snapshot."""

from collections.abc import Mapping
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.currency import to_usd
from tallyhouse.functions.dates import days_since
from tallyhouse.functions.labels import bucket_above, bucket_at_most, label_rank
from tallyhouse.functions.measures import (
    count_distinct_non_empty,
    mean,
    zero_if_null,
    safe_divide,
    row_count,
    sum_where,
)
from tallyhouse.functions.parsing import null_if_blank, number
from tallyhouse.operators.frames import alias_columns, sort_summary
from tallyhouse.operators.groups import with_first_occurrences
from tallyhouse.plans.datasets import AS_OF, NumericFields, Table, View
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.silver import movements as moves
from tallyhouse.silver.finance import USD_RATES
from tallyhouse.sources import extracts

STOCK_POSITION_KEY = ["material_number", "plant", "storage_location", "base_unit"]

# Stockout risk levels, most severe first.
RISK_LEVELS = ("CRITICAL", "HIGH", "MEDIUM", "LOW")
# ERP stock type codes that are pivoted into quantity columns.
_STOCK_TYPE_COLUMNS = {
    "01": "unrestricted_qty",
    "02": "quality_inspection_qty",
    "03": "blocked_qty",
}
# Inclusive upper bound per risk level, as a fraction of total stock (snapshot) or total receipts (derived).
_SNAPSHOT_RISK_THRESHOLDS = {
    "CRITICAL": Decimal("0"),
    "HIGH": Decimal("0.2"),
    "MEDIUM": Decimal("0.5"),
}
_DERIVED_RISK_THRESHOLDS = {
    "CRITICAL": Decimal("0"),
    "HIGH": Decimal("0.1"),
    "MEDIUM": Decimal("0.25"),
}
# Each activity status applies when the days since the last movement exceed its threshold.
_IDLE_DAYS = {"SLOW MOVING": 180, "MEDIUM MOVING": 90}


def _stockout_risk(
    stock_qty: Column, reference_qty: Column, thresholds: Mapping[str, Decimal]
) -> Column:
    upper_bounds = {
        risk: zero_if_null(reference_qty) * F.lit(fraction)
        for risk, fraction in thresholds.items()
    }
    return bucket_at_most(stock_qty, upper_bounds, "LOW")


def conform_inventory(material_records: DataFrame, as_of: date) -> DataFrame:
    """Return one row per stock position, with its quantities by stock type and its stockout risk."""
    stock_type = F.col("inventory_stock_type")
    quantity = F.col("quantity")
    batches = extracts.STOCK.current(material_records).withColumns(
        {"material_number": F.col("material"), "quantity": number("quantity")}
    )
    positions = batches.groupBy(*STOCK_POSITION_KEY).agg(
        *(
            sum_where(stock_type == code, quantity).alias(name)
            for code, name in _STOCK_TYPE_COLUMNS.items()
        ),
        *alias_columns(
            total_stock_qty=F.sum(quantity),
            active_stock_types=F.count(F.when(quantity > 0, stock_type)),
            batch_count=count_distinct_non_empty(F.when(quantity > 0, F.col("batch"))),
        ),
    )
    unrestricted_qty = F.col("unrestricted_qty")
    inspection_qty = F.col("quality_inspection_qty")
    return positions.select(
        *STOCK_POSITION_KEY,
        *_STOCK_TYPE_COLUMNS.values(),
        "total_stock_qty",
        (unrestricted_qty + inspection_qty).alias("available_qty"),
        "active_stock_types",
        "batch_count",
        *alias_columns(
            stockout_risk=_stockout_risk(
                unrestricted_qty, F.col("total_stock_qty"), _SNAPSHOT_RISK_THRESHOLDS
            ),
            quality_hold_exceeds_free=inspection_qty > unrestricted_qty,
            snapshot_date=F.lit(as_of),
        ),
    )


def summarise_inventory(inventory: DataFrame) -> DataFrame:
    """Roll up positions and stock by stockout risk, most severe first. The grand total row has a null risk."""
    summary = inventory.rollup("stockout_risk").agg(
        *alias_columns(
            positions=row_count(),
            materials=F.count_distinct("material_number"),
            plants=F.count_distinct("plant"),
            storage_locations=F.count_distinct("storage_location"),
        ),
        *(
            F.sum(name).alias(name)
            for name in (*_STOCK_TYPE_COLUMNS.values(), "total_stock_qty")
        ),
    )
    return sort_summary(summary, label_rank("stockout_risk", RISK_LEVELS))


def derive_inventory(movements: DataFrame, as_of: date, **further: Column) -> DataFrame:
    """Derive stock quantity and value from movements, with one row per stock position and cost centre.

    The value is in `currency`, unless the position has movements in multiple currencies.
    `further` maps output column names to additional aggregate expressions.
    """
    group_cols = [*STOCK_POSITION_KEY, "cost_center"]
    valid_df = movements.dropna(subset=moves.MATERIAL_PLANT_KEY)
    movement_totals = (
        with_first_occurrences(
            valid_df,
            group_cols,
            new_document="material_doc",
            new_vendor=null_if_blank("vendor_id"),
        )
        .groupBy(*group_cols)
        .agg(
            *alias_columns(
                total_received_qty=moves.quantity_received(),
                total_issued_qty=moves.quantity_issued(),
                scrapped_qty=sum_where(
                    moves.has_movement_type(moves.SCRAPPING), "quantity"
                ),
                po_receipt_qty=sum_where(
                    moves.has_movement_type(
                        moves.ORDER_RECEIPT, moves.RECEIPT_REVERSAL
                    ),
                    "quantity",
                ),
                production_issue_qty=sum_where(
                    moves.has_movement_type(moves.PRODUCTION_ISSUE), "quantity"
                ),
                movement_count=F.count("new_document"),
                first_movement_date=F.min("posting_date"),
                last_movement_date=F.max("posting_date"),
                avg_unit_value=F.avg(
                    safe_divide("amount_company_currency", "quantity")
                ),
                currency=F.max("company_currency"),
                distinct_vendors=F.count("new_vendor"),
                **further,
            )
        )
    )
    received_qty = F.col("total_received_qty")
    issued_qty = F.col("total_issued_qty")
    stock_qty = received_qty - issued_qty
    idle_days = days_since("last_movement_date", as_of)
    activity_status = F.when(stock_qty <= 0, "ZERO/NEGATIVE").otherwise(
        bucket_above(idle_days, _IDLE_DAYS, "ACTIVE")
    )
    return movement_totals.select(
        *group_cols,
        stock_qty.alias("current_stock_qty"),
        "total_received_qty",
        "total_issued_qty",
        "scrapped_qty",
        "movement_count",
        *alias_columns(
            days_since_last_movement=idle_days,
            avg_unit_value="avg_unit_value",
            estimated_stock_value=stock_qty * zero_if_null("avg_unit_value"),
            stock_turnover_ratio=F.when(
                stock_qty > 0, safe_divide(issued_qty, stock_qty)
            ),
            stock_activity_status=activity_status,
            stockout_risk=_stockout_risk(
                stock_qty, received_qty, _DERIVED_RISK_THRESHOLDS
            ),
            snapshot_date=F.lit(as_of),
        ),
        "po_receipt_qty",
        "production_issue_qty",
        "first_movement_date",
        "last_movement_date",
        "currency",
        "distinct_vendors",
        *further,
    )


def value_stock(movements: DataFrame, usd_rates: DataFrame, as_of: date) -> DataFrame:
    """Return the derived inventory valued in USD. Each movement is converted from its own company currency."""
    unit_value_usd = safe_divide(
        to_usd("amount_company_currency", "company_currency", usd_rates), "quantity"
    )
    positions = derive_inventory(
        movements.withColumn("unit_value_usd", unit_value_usd),
        as_of,
        currency_count=count_distinct_non_empty("company_currency"),
        avg_unit_value_usd=F.avg("unit_value_usd"),
    )
    return positions.withColumn(
        "stock_value_usd",
        F.col("current_stock_qty") * zero_if_null("avg_unit_value_usd"),
    )


def summarise_derived_inventory(inventory: DataFrame, **further: Column) -> DataFrame:
    """Aggregate stock, idle days and turnover by activity status and stockout risk, most severe first.

    `further` maps output column names to additional aggregate expressions.
    """
    summary = inventory.groupBy("stock_activity_status", "stockout_risk").agg(
        *alias_columns(
            positions=row_count(),
            total_stock_qty=F.sum("current_stock_qty"),
            **further,
            avg_days_since_movement=mean("days_since_last_movement"),
            avg_turnover_ratio=mean("stock_turnover_ratio"),
        )
    )
    return sort_summary(
        summary,
        label_rank("stockout_risk", RISK_LEVELS),
        label_rank("stock_activity_status", list(_IDLE_DAYS)),
    )


INVENTORY = Table(
    layer="silver",
    name="inventory",
    build=conform_inventory,
    reads=(extracts.RAW_MATERIALS, AS_OF),
    validate=summarise_inventory,
    numbers=(NumericFields(extracts.RAW_MATERIALS, ("quantity",), extracts.STOCK),),
    source_system="ERP",
)
INVENTORY_FROM_MOVEMENTS = Table(
    layer="silver",
    name="inventory_from_movements",
    build=derive_inventory,
    reads=(moves.MATERIAL_DOCUMENTS, AS_OF),
    validate=summarise_derived_inventory,
    source_system="ERP_MOVEMENTS",
    stored_only=(
        "snapshot_date",
        "po_receipt_qty",
        "production_issue_qty",
        "first_movement_date",
        "last_movement_date",
        "currency",
        "distinct_vendors",
    ),
)
VALUED_STOCK = View(
    build=value_stock, reads=(moves.MATERIAL_DOCUMENTS, USD_RATES, AS_OF)
)


def silver_inventory(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Rebuild the inventory table from the snapshot, with stockout risk and quantities by stock type."""
    return Warehouse(spark, source_dir, **options).refresh(INVENTORY)


def silver_inventory_from_movements(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Rebuild the inventory table derived from movement history, with stock, value, activity status and risk."""
    return Warehouse(spark, source_dir, **options).refresh(INVENTORY_FROM_MOVEMENTS)


def stockout_risk_summary(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Return snapshot stock totals by stockout risk, with a grand total."""
    return Warehouse(spark, source_dir, **options).report(
        summarise_inventory, INVENTORY
    )


def stock_activity_summary(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Return stock quantity and USD value by activity status and stockout risk."""
    warehouse = Warehouse(spark, source_dir, **options)
    return warehouse.report(
        summarise_derived_inventory,
        VALUED_STOCK,
        total_stock_value_usd=F.sum("stock_value_usd"),
    )


def stock_valuation(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Return derived stock with its currency, vendor count and a USD value that can be summed across positions."""
    return (
        Warehouse(spark, source_dir, **options)
        .result(VALUED_STOCK)
        .select(
            *STOCK_POSITION_KEY,
            "cost_center",
            "current_stock_qty",
            "estimated_stock_value",
            "currency",
            "currency_count",
            "distinct_vendors",
            "avg_unit_value_usd",
            "stock_value_usd",
        )
    )
