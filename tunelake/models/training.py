"""Helpers for fitting, saving and applying supervised MLlib models."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tunelake.functions.vectors import dot
from tunelake.runtime.scratch import materialize
from tunelake.sinks.lake import Lake

# A small ridge penalty keeps the fit well-defined when features are constant or collinear.
L2_REG_PARAM = 1e-3


def build_examples(
    df: DataFrame, inputs: Column, *passthrough_cols: Column | str
) -> DataFrame:
    """Materialize the `inputs` feature array with `passthrough_cols`, for reuse in both training and scoring."""
    return materialize(df.select(*passthrough_cols, inputs.alias("inputs")))


def _add_feature_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(col("inputs")))


@dataclass(frozen=True)
class Predictor:
    """A model over an `inputs` feature array. Its pipeline has no stages if the training set was empty."""

    pipeline: PipelineModel

    @classmethod
    def fit(cls, estimator: Estimator, train_df: DataFrame) -> "Predictor":
        """Fit `estimator` on all rows of `train_df`."""
        return cls(
            Pipeline(stages=[] if train_df.isEmpty() else [estimator]).fit(
                _add_feature_vector(train_df)
            )
        )

    @classmethod
    def load(cls, lake: Lake, name: str) -> "Predictor":
        """Load a saved model from the lake."""
        return cls(PipelineModel.load(lake.path(name)))

    def save(self, lake: Lake, name: str) -> None:
        """Save the model to the lake, overwriting any existing model with the same name."""
        self.pipeline.write().overwrite().save(lake.path(name))

    def apply(
        self, df: DataFrame, output_col: str, output_expr: Column, *, if_blank: Column
    ) -> DataFrame:
        """Score `df`, replacing `inputs` with `output_col`.

        Its value is `output_expr`, an expression over the model's output columns, or `if_blank` for an empty pipeline.
        """
        passthrough_cols = [column for column in df.columns if column != "inputs"]
        prediction = output_expr if self.pipeline.stages else if_blank
        return self.pipeline.transform(_add_feature_vector(df)).select(
            *passthrough_cols, prediction.alias(output_col)
        )

    def linear_score(self, inputs: Sequence[Column]) -> Column:
        """Return a linear model's raw score as a column expression, avoiding `apply`'s vectors on large tables."""
        if not self.pipeline.stages:
            return lit(0.0)
        (model,) = self.pipeline.stages
        return dot(inputs, model.coefficients.toArray()) + model.intercept
