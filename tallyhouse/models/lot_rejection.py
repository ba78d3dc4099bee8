"""Predict which inspection lots are likely to be rejected, so that inspectors can prioritise them."""

from datetime import date

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.labels import decode
from tallyhouse.functions.measures import row_count
from tallyhouse.models.effects import EffectModel, log_scale
from tallyhouse.operators.frames import alias_columns
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.silver.inspections import ACCEPTED, INSPECTION_LOTS, REJECTED
from tallyhouse.sources.versions import VersionedTable

# Use only features known when a lot is created, to avoid data leakage.
REJECTION_MODEL = EffectModel(
    "binomial",
    categories=("vendor_id", "material_number", "plant"),
    numbers=("lot_size",),
    shrinkage=10,
)


def score_lots(lots: DataFrame, cutoff: date, model_table: VersionedTable) -> DataFrame:
    """Train on labelled lots created before the cutoff, and score every lot created on or after it."""
    lots = lots.withColumns(
        {
            "lot_size": log_scale("lot_quantity"),
            "was_rejected": decode(
                "usage_decision_valuation", {REJECTED: True, ACCEPTED: False}
            ),
        }
    )
    is_before_cutoff = F.col("created_date") < cutoff
    was_rejected = F.col("was_rejected")
    REJECTION_MODEL.fit(
        lots.filter(is_before_cutoff & was_rejected.isNotNull()),
        was_rejected,
        model_table,
    )
    return REJECTION_MODEL.predict(lots.filter(~is_before_cutoff), model_table).select(
        "inspection_lot",
        "vendor_id",
        "material_number",
        was_rejected,
        F.col("prediction").alias("rejection_probability"),
    )


def evaluate_lot_scores(scored: DataFrame) -> DataFrame:
    """Return one row of metrics for the labelled lots: lot counts, Brier score and ROC AUC."""
    labelled = scored.filter(F.col("was_rejected").isNotNull()).withColumn(
        "label", F.col("was_rejected").cast("double")
    )
    has_both_classes = labelled.select("label").distinct().count() == 2
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="rejection_probability", numBins=0
    )
    auc = evaluator.evaluate(labelled) if has_both_classes else None
    return labelled.agg(
        *alias_columns(
            decided_lots=row_count(),
            rejected_lots=F.count_if("was_rejected"),
            brier_score=F.avg((F.col("rejection_probability") - F.col("label")) ** 2),
            area_under_roc=F.lit(auc).cast("double"),
        )
    )


def lot_rejection_model(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Train on prior years' lots, score the as-of year's with the saved model, and store predictions and metrics."""
    warehouse = Warehouse(spark, source_dir, **options)
    cutoff = date(warehouse.as_of.year, 1, 1)
    scored = score_lots(
        warehouse.read(INSPECTION_LOTS),
        cutoff,
        warehouse.storage("models", "lot_rejection"),
    )
    predictions = warehouse.storage("predictions", "lot_rejection").replace(scored)
    warehouse.storage("validation", "lot_rejection").replace(
        evaluate_lot_scores(predictions)
    )
    return predictions
