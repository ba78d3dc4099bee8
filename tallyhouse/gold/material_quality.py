"""Inspection metrics per material and plant, shared by the inventory and manufacturing marts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.measures import mean, percent, row_count
from tallyhouse.operators.frames import alias_columns
from tallyhouse.plans.datasets import View
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.silver.inspections import INSPECTION_LOTS, acceptance_rate
from tallyhouse.silver.movements import MATERIAL_PLANT_KEY

MATERIAL_QUALITY_COLUMNS = (
    "quality_inspections",
    "avg_defect_rate_pct",
    "avg_quality_score",
    "quality_acceptance_rate",
    "inspection_lots_count",
    "avg_defect_rate",
    "acceptance_rate_pct",
)


def measure_material_quality(lots: DataFrame) -> DataFrame:
    """Compute quality metrics per material and plant: the first four over all lots, the rest over lots with a vendor."""
    has_vendor = F.col("vendor_id").isNotNull()
    return lots.groupBy(*MATERIAL_PLANT_KEY).agg(
        *alias_columns(
            quality_inspections=row_count(),
            avg_defect_rate_pct=mean("defect_rate_pct"),
            avg_quality_score=mean("quality_score"),
            quality_acceptance_rate=acceptance_rate(),
            inspection_lots_count=F.count("vendor_id"),
            avg_defect_rate=mean(F.when(has_vendor, F.col("defect_rate_pct"))),
            acceptance_rate_pct=percent(
                F.count_if(has_vendor & F.col("is_accepted")), F.count("vendor_id")
            ),
        )
    )


MATERIAL_QUALITY = View(build=measure_material_quality, reads=(INSPECTION_LOTS,))


def material_quality_metrics(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Return the inspection defect rate, quality score and acceptance rate per material and plant."""
    return Warehouse(spark, source_dir, **options).result(MATERIAL_QUALITY)
