"""Forecast monthly customer demand per material group and plant, one quarter ahead."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.measures import safe_divide, row_count, sum_where
from tallyhouse.functions.parsing import is_filled
from tallyhouse.operators.frames import alias_columns
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.silver.sales import SALES_ORDERS
from tallyhouse.sources.files import materialize

HISTORY_MONTHS, FORECAST_MONTHS = 21, 3
# Number of historical order items at which a material group's own seasonal factor gets 50% weight.
_SHRINKAGE_ITEMS = 2000

_SERIES_KEY = ["material_group", "plant"]


def _build_monthly_features(sales_orders_df: DataFrame, as_of: date) -> DataFrame:
    """Return one row per series and forecast month with total historical, actual and prior-year demand."""
    forecast_start = F.add_months(F.lit(as_of.replace(day=1)), -FORECAST_MONTHS)
    items_df = sales_orders_df.filter(
        F.col("is_active_order") & is_filled("material_group") & is_filled("plant")
    )
    items_df = items_df.withColumn(
        "offset", F.months_between("order_month_date", forecast_start)
    )
    in_history = F.col("offset").between(-HISTORY_MONTHS, -1)
    month_structs = [
        F.struct(
            *alias_columns(
                forecast_month=F.add_months(forecast_start, offset),
                actual_qty=sum_where(F.col("offset") == offset, "requested_qty").cast(
                    "double"
                ),
                year_before_qty=sum_where(
                    F.col("offset") == offset - 12, "requested_qty"
                ),
            )
        )
        for offset in range(FORECAST_MONTHS)
    ]
    series_df = items_df.groupBy(*_SERIES_KEY).agg(
        *alias_columns(
            items=F.count_if(in_history),
            history_qty=sum_where(in_history, "requested_qty"),
            months=F.array(*month_structs),
        )
    )
    return series_df.filter(F.col("items") > 0).select(
        *_SERIES_KEY, "items", "history_qty", F.inline("months")
    )


def forecast_demand(sales_orders_df: DataFrame, as_of: date) -> DataFrame:
    """Forecast the three full months before `as_of` from the preceding 21 months.

    Each forecast is the series mean times the month's seasonal factor. A single series is too sparse to estimate
    seasonality, so the factor is computed per material group and shrunk towards the overall factor for small groups.
    """
    monthly_df = materialize(_build_monthly_features(sales_orders_df, as_of))
    history_total = F.sum("history_qty")
    seasonal_factor = F.when(
        history_total > 0,
        safe_divide(F.sum("year_before_qty"), history_total) * HISTORY_MONTHS,
    ).otherwise(1.0)
    overall_factors_df = monthly_df.groupBy("forecast_month").agg(
        seasonal_factor.alias("overall_factor")
    )
    group_factors_df = monthly_df.groupBy("material_group", "forecast_month").agg(
        *alias_columns(
            own_factor=seasonal_factor,
            trust=F.sum("items") / (F.sum("items") + _SHRINKAGE_ITEMS),
        )
    )
    blended_factor = F.col("trust") * F.col("own_factor") + (
        1 - F.col("trust")
    ) * F.col("overall_factor")
    seasonality_df = lookup_join(
        group_factors_df, overall_factors_df, ["forecast_month"]
    ).withColumn("season", blended_factor)

    mean_qty = F.col("history_qty").cast("double") / HISTORY_MONTHS
    return lookup_join(
        monthly_df, seasonality_df, ["material_group", "forecast_month"]
    ).select(
        *_SERIES_KEY,
        "forecast_month",
        *alias_columns(
            history_mean_qty=mean_qty,
            actual_qty="actual_qty",
            forecast_qty=F.greatest(mean_qty * F.col("season"), F.lit(0.0)),
        ),
    )


def evaluate_forecast(forecast_df: DataFrame) -> DataFrame:
    """Return one row with the sum of squared errors for the forecast and for the historical-mean baseline."""
    actual_qty = F.col("actual_qty")
    return forecast_df.agg(
        *alias_columns(
            forecasts=row_count(),
            forecast_squared_error=F.sum((F.col("forecast_qty") - actual_qty) ** 2),
            history_mean_squared_error=F.sum(
                (F.col("history_mean_qty") - actual_qty) ** 2
            ),
        )
    )


def demand_forecast(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Backtest the last quarter, then save the forecast and its metrics against the historical-mean baseline.

    To forecast a future quarter, pass the day after it ends as `as_of`.
    """
    warehouse = Warehouse(spark, source_dir, **options)
    forecast_df = forecast_demand(warehouse.read(SALES_ORDERS), warehouse.as_of)
    saved_df = warehouse.storage("predictions", "demand").replace(forecast_df)
    warehouse.storage("validation", "demand").replace(evaluate_forecast(saved_df))
    return saved_df
