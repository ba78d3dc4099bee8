"""Predict the actual lead time, in days, of purchase order items."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.models.effects import EffectModel, log_scale
from tallyhouse.operators.frames import alias_columns
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.silver.movements import (
    MATERIAL_DOCUMENTS,
    ORDER_RECEIPT,
    has_movement_type,
)
from tallyhouse.silver.purchasing import ORDER_ITEM_KEY, PURCHASE_ORDERS
from tallyhouse.sources.files import materialize
from tallyhouse.sources.versions import VersionedTable

# Scheduled and actual lead times outside this range of days are treated as data errors.
_VALID_LEAD_TIME_DAYS = (0, 365)

# Predicts the delay relative to the schedule, using only features known when the order is placed.
DELAY_MODEL = EffectModel(
    "gaussian",
    categories=("vendor_id", "material_number", "material_group", "plant"),
    numbers=("order_size", "po_to_scheduled_days"),
    shrinkage=2,
)


def observe_lead_times(orders: DataFrame, movements: DataFrame) -> DataFrame:
    """Return items with a valid scheduled lead time, adding the days to first receipt (null if missing or invalid)."""
    receipts_df = movements.filter(has_movement_type(ORDER_RECEIPT))
    first_receipts_df = receipts_df.groupBy(*ORDER_ITEM_KEY).agg(
        F.min("posting_date").alias("received_on")
    )
    actual_days = F.datediff("received_on", "po_date")
    return (
        orders.filter(F.col("po_to_scheduled_days").between(*_VALID_LEAD_TIME_DAYS))
        .join(first_receipts_df, ORDER_ITEM_KEY, "left")
        .select(
            *ORDER_ITEM_KEY,
            *DELAY_MODEL.categories,
            "po_date",
            "po_to_scheduled_days",
            *alias_columns(
                order_size=log_scale("order_qty"),
                actual_days=F.when(
                    actual_days.between(*_VALID_LEAD_TIME_DAYS), actual_days
                ),
            ),
        )
    )


def predict_lead_times(
    items_df: DataFrame, cutoff: date, model_table: VersionedTable
) -> DataFrame:
    """Train on received items ordered before `cutoff`, then predict all items ordered on or after it."""
    is_before_cutoff = F.col("po_date") < cutoff
    scheduled_days = F.col("po_to_scheduled_days")
    actual_days = F.col("actual_days")
    DELAY_MODEL.fit(
        items_df.filter(is_before_cutoff & actual_days.isNotNull()),
        actual_days - scheduled_days,
        model_table,
    )
    predicted_days = F.greatest(scheduled_days + F.col("prediction"), F.lit(0.0)).alias(
        "predicted_days"
    )
    return DELAY_MODEL.predict(items_df.filter(~is_before_cutoff), model_table).select(
        *ORDER_ITEM_KEY, "vendor_id", scheduled_days, actual_days, predicted_days
    )


def evaluate_lead_times(predictions_df: DataFrame) -> DataFrame:
    """Return one row with the mean absolute error of the model and of the schedule baseline on received items."""
    actual_days = F.col("actual_days")
    return predictions_df.agg(
        *alias_columns(
            received_items=F.count(actual_days),
            model_error_days=F.avg(F.abs(F.col("predicted_days") - actual_days)),
            schedule_error_days=F.avg(
                F.abs(F.col("po_to_scheduled_days") - actual_days)
            ),
        )
    )


def lead_time_model(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Train on prior years' orders, predict the current year's, and save the model, predictions and error metrics."""
    warehouse = Warehouse(spark, source_dir, **options)
    items_df = materialize(
        warehouse.apply(observe_lead_times, PURCHASE_ORDERS, MATERIAL_DOCUMENTS)
    )
    predictions_df = predict_lead_times(
        items_df,
        date(warehouse.as_of.year, 1, 1),
        warehouse.storage("models", "lead_time"),
    )
    saved_df = warehouse.storage("predictions", "lead_time").replace(predictions_df)
    warehouse.storage("validation", "lead_time").replace(evaluate_lead_times(saved_df))
    return saved_df
