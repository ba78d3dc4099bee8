"""Silver-layer transformations for quality inspections."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.labels import bucket_at_least
from tallyhouse.functions.measures import mean, percent, percent_or_zero, row_count
from tallyhouse.functions.parsing import erp_date, number, whole_number
from tallyhouse.operators.frames import alias_columns
from tallyhouse.plans.datasets import NumericFields, Table
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources import extracts

# Usage decision valuation codes.
ACCEPTED, REJECTED = "A", "R"
# Quality grades, best first, and the minimum score for each grade above POOR.
QUALITY_GRADES = ("EXCELLENT", "GOOD", "ACCEPTABLE", "POOR", "NOT SCORED")
_GRADE_MIN_SCORES = {"EXCELLENT": 90, "GOOD": 75, "ACCEPTABLE": 50}
# Maps each loss quantity column to its rate column (a percentage of the lot quantity).
_LOSS_RATE_COLUMNS = {
    "defective_quantity": "defect_rate_pct",
    "scrap_quantity": "scrap_rate_pct",
    "returned_quantity": "return_rate_pct",
}


def acceptance_rate() -> Column:
    """Return an aggregate expression for the percentage of accepted lots. Undecided lots count as not accepted."""
    return percent(F.count_if("is_accepted"), row_count())


def _prepare_lots(inspection_records: DataFrame) -> DataFrame:
    lots = extracts.INSPECTION_LOT.current(inspection_records)
    start_date = erp_date("start_date")
    end_date = erp_date("end_date")
    return lots.withColumns(
        {name: number(name) for name in ("lot_quantity", *_LOSS_RATE_COLUMNS)}
    ).select(
        "inspection_lot",
        *alias_columns(
            material_number="material",
            plant="plant",
            vendor_id="supplier_id",
            lot_quantity="lot_quantity",
            created_date=erp_date("created_on"),
            **{
                rate_col: percent_or_zero(qty_col, "lot_quantity")
                for qty_col, rate_col in _LOSS_RATE_COLUMNS.items()
            },
            inspection_duration_days=F.datediff(end_date, start_date),
            lot_start_date=start_date,
            lot_end_date=end_date,
            po_number="purchasing_document",
            po_item="purchasing_document_item",
        ),
        "lot_origin",
        *_LOSS_RATE_COLUMNS,
    )


def _prepare_usage_decisions(inspection_records: DataFrame) -> DataFrame:
    decisions = extracts.USAGE_DECISION.current(inspection_records)
    score = F.col("quality_score")
    return decisions.withColumn("quality_score", number("quality_score")).select(
        "inspection_lot",
        "usage_decision_valuation",
        "quality_score",
        *alias_columns(
            is_accepted=F.col("usage_decision_valuation").eqNullSafe(ACCEPTED),
            quality_grade=F.when(
                score > 0, bucket_at_least(score, _GRADE_MIN_SCORES, "POOR")
            ).otherwise("NOT SCORED"),
            usage_decided_date=erp_date("decided_on"),
        ),
    )


def conform_inspection_lots(inspection_records: DataFrame) -> DataFrame:
    """Return one row per inspection lot, with its defect rates, usage decision and defect count."""
    defect_counts = (
        extracts.INSPECTION_RESULT.current(inspection_records)
        .groupBy("inspection_lot")
        .agg(F.sum(whole_number("number_of_defects")).alias("number_of_defects"))
    )
    return (
        _prepare_lots(inspection_records)
        .join(_prepare_usage_decisions(inspection_records), "inspection_lot", "left")
        .join(defect_counts, "inspection_lot", "left")
    )


def summarise_inspection_lots(lots: DataFrame) -> DataFrame:
    """Aggregate lot counts, defect rate and acceptance rate by quality grade."""
    return lots.groupBy("quality_grade").agg(
        *alias_columns(
            lots=row_count(),
            vendors=F.count_distinct("vendor_id"),
            avg_defect_rate_pct=mean("defect_rate_pct"),
            avg_quality_score=mean("quality_score"),
            accepted_lots=F.count_if("is_accepted"),
            acceptance_rate_pct=acceptance_rate(),
        )
    )


INSPECTION_LOTS = Table(
    layer="silver",
    name="inspection_lots",
    build=conform_inspection_lots,
    reads=(extracts.RAW_INSPECTIONS,),
    validate=summarise_inspection_lots,
    numbers=(
        NumericFields(
            extracts.RAW_INSPECTIONS,
            ("lot_quantity", *_LOSS_RATE_COLUMNS, "quality_score"),
        ),
    ),
    source_system="ERP",
    stored_only=(
        "po_number",
        "po_item",
        "lot_origin",
        "lot_start_date",
        "lot_end_date",
        "usage_decided_date",
        *_LOSS_RATE_COLUMNS,
    ),
)


def silver_inspection_lots(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Rebuild the inspection lots table, with defect rates, usage decision and quality grade."""
    return Warehouse(spark, source_dir, **options).refresh(INSPECTION_LOTS)


def quality_grade_summary(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Return lot counts, defect rate and acceptance rate by grade, to check grades against usage decisions."""
    return Warehouse(spark, source_dir, **options).report(
        summarise_inspection_lots, INSPECTION_LOTS
    )
