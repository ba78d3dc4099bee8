"""Silver-layer transformations for goods movements and the material dimension derived from them."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import year_and_month
from tallyhouse.functions.labels import describe_code, first_match
from tallyhouse.functions.measures import count_distinct_non_empty, row_count, sum_where
from tallyhouse.functions.parsing import (
    ColumnOrName,
    as_column,
    erp_date,
    is_true,
    number,
)
from tallyhouse.operators.frames import materialize_single_row, alias_columns
from tallyhouse.plans.datasets import NumericFields, SourceCount, Table
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources import extracts

MATERIAL_PLANT_KEY = ["material_number", "plant"]

# The ERP's movement types.
MOVEMENT_DESCRIPTIONS = {
    "101": "GR for Purchase Order",
    "102": "GR Reversal for PO",
    "103": "GR into Blocked Stock",
    "122": "Return Delivery to Vendor",
    "201": "GI for Cost Center",
    "261": "GI for Production Order",
    "301": "Transfer Plant to Plant",
    "311": "Transfer Storage Location",
    "501": "Receipt without Reference",
    "551": "Scrapping",
    "601": "GI for Sales Order Delivery",
    "641": "Transfer to Own Stock",
}
# Movement types grouped by whether they increase, decrease or only transfer stock.
MOVEMENT_DIRECTIONS = {
    "INBOUND": ("101", "103", "501", "641"),
    "OUTBOUND": ("102", "122", "201", "261", "551", "601"),
    "TRANSFER": ("301", "311"),
}
ORDER_RECEIPT = "101"
RECEIPT_REVERSAL = "102"
VENDOR_RETURN = "122"
COST_CENTER_ISSUE = "201"
PRODUCTION_ISSUE = "261"
SCRAPPING = "551"
SALES_ISSUE, OWN_STOCK_TRANSFER = "601", "641"


def classify_movement_direction(movement_type: ColumnOrName) -> Column:
    """Map a movement type to INBOUND, OUTBOUND, TRANSFER or OTHER."""
    code = as_column(movement_type)
    return first_match(
        (
            (direction, code.isin(*types))
            for direction, types in MOVEMENT_DIRECTIONS.items()
        ),
        "OTHER",
    )


def has_movement_type(*movement_types: str) -> Column:
    """Return a predicate matching conformed movements with any of the given types."""
    return F.col("movement_type").isin(*movement_types)


def quantity_received() -> Column:
    """Return an aggregate expression for the total inbound quantity."""
    return sum_where(F.col("movement_direction") == "INBOUND", "quantity")


def quantity_issued() -> Column:
    """Return an aggregate expression for the total outbound quantity."""
    return sum_where(F.col("movement_direction") == "OUTBOUND", "quantity")


def _movement_description() -> Column:
    return describe_code("movement_type", MOVEMENT_DESCRIPTIONS).alias(
        "movement_description"
    )


def conform_material_documents(material_records: DataFrame) -> DataFrame:
    """Return one row per non-cancelled goods movement, with dates from its document header."""
    document_key = {
        "material_doc": "material_document",
        "doc_year": "material_document_year",
    }
    header_cols = {
        "posting_date": erp_date("posting_date"),
        "document_date": erp_date("document_date"),
        "created_by": F.col("created_by_user"),
    }
    # Grouping tells the optimizer the join key is unique, so it can eliminate the join if no header column is used.
    header_versions = extracts.MOVEMENT_HEADER.versions(material_records).repartition(
        *document_key.values()
    )
    by_document = header_versions.groupBy(*alias_columns(**document_key))
    headers = by_document.agg(
        *(
            F.max_by(column, "record_id").alias(name)
            for name, column in header_cols.items()
        )
    )
    active_items = extracts.MOVEMENT_ITEM.current(material_records).filter(
        ~is_true("is_cancelled")
    )
    items = active_items.select(
        *alias_columns(
            **document_key,
            doc_item="material_document_item",
            material_number="material",
        ),
        "plant",
        "storage_location",
        "base_unit",
        *alias_columns(
            movement_type="goods_movement_type",
            movement_direction=classify_movement_direction("goods_movement_type"),
            quantity=number("quantity"),
            amount_company_currency=number("amount"),
            company_currency="company_currency",
            po_number="purchase_order",
            po_item="purchase_order_item",
            production_order="manufacturing_order",
            vendor_id="supplier_id",
        ),
        "cost_center",
    )
    # Both sides are already partitioned and sorted by document, so a sort-merge join needs no extra shuffle or sort.
    return items.join(headers.hint("merge"), list(document_key), "left").select(
        "*", _movement_description(), *year_and_month("posting_date", "posting")
    )


def summarise_material_documents(movements: DataFrame) -> DataFrame:
    """Aggregate movement, material and plant counts and total quantity by movement type."""
    agg_exprs = alias_columns(
        movement_count=row_count(),
        distinct_materials=count_distinct_non_empty("material_number"),
        distinct_plants=count_distinct_non_empty("plant"),
        total_quantity=F.sum("quantity"),
    )
    summary = movements.groupBy("movement_type").agg(*agg_exprs)
    return summary.select(
        "movement_type",
        _movement_description(),
        classify_movement_direction("movement_type").alias("movement_direction"),
        *summary.columns[1:],
    )


def derive_material_master(movements: DataFrame) -> DataFrame:
    """Return one row per material, plant and unit, with a material type inferred from its movement types."""
    movement_stats = movements.groupBy(*MATERIAL_PLANT_KEY, "base_unit").agg(
        *alias_columns(
            total_movements=F.count_distinct("material_doc"),
            first_seen_date=F.min("posting_date"),
            last_seen_date=F.max("posting_date"),
            supplier_count=count_distinct_non_empty("vendor_id"),
            cost_center_count=count_distinct_non_empty("cost_center"),
            po_receipt_movements=F.count_if(
                has_movement_type(ORDER_RECEIPT, RECEIPT_REVERSAL)
            ),
            production_movements=F.count_if(has_movement_type(PRODUCTION_ISSUE)),
            cost_center_movements=F.count_if(has_movement_type(COST_CENTER_ISSUE)),
            scrap_movements=F.count_if(has_movement_type(SCRAPPING)),
            delivery_movements=F.count_if(
                has_movement_type(SALES_ISSUE, OWN_STOCK_TRANSFER)
            ),
        )
    )
    is_production_input = F.col("production_movements") > 0
    type_rules = [
        ("RAW MATERIAL", is_production_input & (F.col("po_receipt_movements") > 0)),
        ("PRODUCTION INPUT", is_production_input),
        ("FINISHED GOODS", F.col("delivery_movements") > 0),
        ("CONSUMABLE", F.col("cost_center_movements") > 0),
    ]
    return movement_stats.withColumn(
        "derived_material_type", first_match(type_rules, "GENERAL")
    ).drop("delivery_movements")


def classify_material_source(
    material_records: DataFrame, **further: Column
) -> DataFrame:
    """Return a single row classifying the material extract as movement documents or master data.

    `further` maps output column names to additional aggregate expressions.
    """
    rules = [
        ("DOCUMENT DATA", F.count("material_document") > 0),
        ("MASTER DATA", F.count("material") > 0),
    ]
    return material_records.agg(
        *alias_columns(
            content=first_match(rules, "UNKNOWN"), record_count=row_count(), **further
        )
    )


def record_material_source(
    warehouse: Warehouse, counts: Iterable[SourceCount] = ()
) -> dict[SourceCount, int]:
    """Write the result of `classify_material_source` to the warehouse's validation storage.

    This scans the full extract, so any `counts` on that extract are computed in the same pass and returned.
    """
    material_counts = {
        f"count_{i}": count
        for i, count in enumerate(counts)
        if count.source == extracts.RAW_MATERIALS
    }
    agg_exprs = {name: count.total() for name, count in material_counts.items()}
    summary = materialize_single_row(
        warehouse.apply(classify_material_source, extracts.RAW_MATERIALS, **agg_exprs)
    )
    warehouse.storage("validation", "material_source").replace(
        summary.drop(*material_counts)
    )
    summary_row = summary.first()
    return {count: summary_row[name] for name, count in material_counts.items()}


MATERIAL_DOCUMENTS = Table(
    layer="silver",
    name="material_documents",
    build=conform_material_documents,
    reads=(extracts.RAW_MATERIALS,),
    validate=summarise_material_documents,
    numbers=(
        NumericFields(
            extracts.RAW_MATERIALS, ("quantity", "amount"), extracts.MOVEMENT_ITEM
        ),
    ),
    source_system="ERP",
    partition_by=("posting_year",),
    stored_only=("created_by", "movement_description", "posting_year", "posting_month"),
)
MATERIAL_MASTER = Table(
    layer="silver",
    name="material_master",
    build=derive_material_master,
    reads=(MATERIAL_DOCUMENTS,),
    source_system="ERP_MOVEMENTS",
)


def silver_material_documents(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Rebuild the goods movements table, excluding cancelled movements and classifying the rest by direction."""
    return Warehouse(spark, source_dir, **options).refresh(MATERIAL_DOCUMENTS)


def silver_material_master(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Rebuild the material dimension from movements, and record the extract's content type.

    Deriving the dimension is only valid while the ERP sends movement documents instead of a material master.
    """
    warehouse = Warehouse(spark, source_dir, **options)
    record_material_source(warehouse)
    return warehouse.refresh(MATERIAL_MASTER)


def movement_type_summary(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Return movement, material and plant counts and total quantity by movement type."""
    return Warehouse(spark, source_dir, **options).report(
        summarise_material_documents, MATERIAL_DOCUMENTS
    )
