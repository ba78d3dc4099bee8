"""Regression with target encoding for high-cardinality features such as vendor and material.

Each categorical value is encoded as its effect: the mean deviation of the label from the global mean for
that value, shrunk towards zero for rare values. The effects are stored in a distributed table, and the
regression on top of them fits only one weight per feature.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.measures import zero_if_null, row_count
from tallyhouse.operators.frames import alias_columns
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.files import materialize
from tallyhouse.sources.versions import TableVersion, VersionedTable

# Keeps the fit well defined when a feature is constant or perfectly separates the labels.
_RIDGE_PENALTY = 1e-4
_WEIGHT_TOLERANCE = 1e-3


def log_scale(quantity_col: str) -> Column:
    """Return `log1p` of a quantity column, treating null and negative values as zero."""
    return F.log1p(F.greatest(quantity_col, F.lit(0)))


@dataclass(frozen=True)
class EffectModel:
    """Model specification. The fitted parameters are stored in the table passed to `fit`.

    Attributes:
        family: `binomial` to predict the probability of a binary label, `gaussian` for a continuous label.
        categories: Categorical columns. Null and empty strings are one value; unseen values have zero effect.
        numbers: Numeric columns, which must not contain nulls.
        shrinkage: Number of occurrences at which a value gets half of its observed effect.
    """

    family: str
    categories: tuple[str, ...]
    numbers: tuple[str, ...]
    shrinkage: float

    def fit(
        self, train_df: DataFrame, label: Column, model_table: VersionedTable
    ) -> None:
        """Fit the model to predict `label` and save it to `model_table`."""
        input_cols = [*self.categories, *self.numbers]
        train_df = materialize(
            train_df.select(*input_cols, label.cast("double").alias("label"))
        )
        example_count, global_mean = train_df.agg(
            row_count(), zero_if_null(F.avg("label"))
        ).first()
        unpivoted_df = train_df.fillna("").unpivot(
            "label", list(self.categories), "category", "value"
        )
        residual = F.col("label") - global_mean
        stats_df = unpivoted_df.groupBy("category", "value").agg(
            *alias_columns(seen=row_count(), excess=F.sum(residual))
        )
        model_version = model_table.stage(stats_df, partition_by=["category"])

        intercept = 0.0
        weights = dict.fromkeys(self._feature_names, 0.0)
        if example_count:
            # Use leave-one-out encoding to avoid target leakage, which would overfit rare values.
            features_df = self._features(train_df, model_version, own_excess=residual)
            intercept, weights = self._regress(materialize(features_df))
        model_table.commit(
            model_version, examples=example_count, intercept=intercept, weights=weights
        )

    def predict(self, df: DataFrame, model_table: VersionedTable) -> DataFrame:
        """Add a non-null `prediction` column using the latest saved model."""
        model_version = model_table.latest()
        if model_version is None:
            raise FileNotFoundError("No model has been saved yet.")
        weights: Mapping[str, float] = model_version.notes["weights"]
        linear_predictor = model_version.notes["intercept"] + sum(
            weight * F.col(name) for name, weight in weights.items()
        )
        prediction = (
            1 / (1 + F.exp(-linear_predictor))
            if self.family == "binomial"
            else linear_predictor
        )
        return self._features(df, model_version).select(
            *df.columns, prediction.alias("prediction")
        )

    @property
    def _feature_names(self) -> list[str]:
        return [*(f"{category}_effect" for category in self.categories), *self.numbers]

    def _regress(self, features_df: DataFrame) -> tuple[float, dict[str, float]]:
        assembled_df = VectorAssembler(
            inputCols=self._feature_names, outputCol="features"
        ).transform(features_df)
        regression = GeneralizedLinearRegression(
            family=self.family, regParam=_RIDGE_PENALTY, tol=_WEIGHT_TOLERANCE
        )
        model = regression.fit(assembled_df)
        return model.intercept, dict(
            zip(self._feature_names, model.coefficients.toArray().tolist(), strict=True)
        )

    def _features(
        self,
        df: DataFrame,
        model_version: TableVersion,
        own_excess: Column | None = None,
    ) -> DataFrame:
        residual_sum = F.col("excess")
        value_count = F.col("seen")
        if own_excess is not None:
            residual_sum = residual_sum - own_excess
            value_count = value_count - 1
        for category in self.categories:
            stats_df = model_version.read_partition(
                df.sparkSession, "category", category
            )
            joined_df = lookup_join(
                df.withColumn("value", F.coalesce(category, F.lit(""))),
                stats_df,
                ["value"],
            )
            df = joined_df.select(
                *df.columns,
                zero_if_null(residual_sum / (value_count + self.shrinkage)).alias(
                    f"{category}_effect"
                ),
            )
        return df
