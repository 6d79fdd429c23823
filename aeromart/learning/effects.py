"""Log-linear regression for positive targets with multiplicative effects, such as distance, airline and weekday."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import compress
from math import expm1, isclose

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, greatest, least, lit, log1p

from aeromart.learning.cells import aggregate_to_grid
from aeromart.storage.scratch import materialize_with_metrics

# Inputs are log-transformed, so values in the same grid cell are within about 10% of each other.
CELL_WIDTH = 0.1

# Training rows whose residual in the initial fit exceeds this multiple of the RMSE are excluded from the refit.
OUTLIER_ERROR_FACTOR = 2.5


@dataclass(frozen=True)
class EffectsModel:
    """Ridge regression of ``log(1 + target)`` on nullable numeric features and on categorical features.

    Unseen categories have no effect, and predictions are clipped to approximately the training target range.
    """

    numbers: Sequence[str]
    stages: PipelineModel | None
    lowest: float
    highest: float

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        target_col: str,
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str],
        default: float,
    ) -> "EffectsModel":
        """Fit on rows with a non-negative target. If there are none, the model predicts ``default``.

        ``rows`` is scanned once and aggregated into weighted grid cells. Both the initial fit and the refit
        after outlier removal train on those cells.
        """
        labeled_df = (
            _with_numeric_features(rows, numeric_cols)
            .filter(col(target_col) >= 0)
            .withColumn("label", log1p(target_col))
        )
        input_cols = [
            f"{name}_{suffix}"
            for name in numeric_cols
            for suffix in ("value", "missing")
        ]
        cells_df, metrics = materialize_with_metrics(
            aggregate_to_grid(
                labeled_df,
                categorical_cols,
                dict.fromkeys([*input_cols, "label"], CELL_WIDTH),
            ),
            size=F.sum("weight"),
            lowest=F.min("label"),
            highest=F.max("label"),
            varies=array(*(F.min(name) < F.max(name) for name in input_cols)),
        )
        if not metrics["size"]:
            return cls(numeric_cols, None, default, default)
        if isclose(metrics["lowest"], metrics["highest"]):
            return cls(
                numeric_cols, None, expm1(metrics["lowest"]), expm1(metrics["highest"])
            )
        preprocessor = _build_feature_pipeline(
            list(compress(input_cols, metrics["varies"])), categorical_cols
        ).fit(cells_df)
        train_df = preprocessor.transform(cells_df)
        # L2 regularization shrinks each coefficient toward zero with the weight of about one row.
        regression = LinearRegression(
            regParam=1 / metrics["size"], standardization=False, weightCol="weight"
        )
        initial_model = regression.fit(train_df)
        max_residual = OUTLIER_ERROR_FACTOR * initial_model.summary.rootMeanSquaredError
        inliers_df = initial_model.transform(train_df).filter(
            F.abs(col("label") - col("prediction")) <= max_residual
        )
        final_model = regression.fit(inliers_df.drop("prediction"))
        # Widen the clipping bounds, since a row can be up to one cell width from its cell's mean.
        lower_bound = expm1(max(metrics["lowest"] - CELL_WIDTH, 0))
        upper_bound = expm1(metrics["highest"] + CELL_WIDTH)
        return cls(
            numeric_cols,
            PipelineModel([*preprocessor.stages, final_model]),
            lower_bound,
            upper_bound,
        )

    def predict(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Return ``rows`` with the prediction added as ``output_col``."""
        if self.stages is None:
            return rows.withColumn(output_col, lit(self.lowest))
        clipped = least(
            greatest(F.expm1("prediction"), lit(self.lowest)), lit(self.highest)
        )
        return self.stages.transform(_with_numeric_features(rows, self.numbers)).select(
            *rows.columns, clipped.alias(output_col)
        )


def _with_numeric_features(rows: DataFrame, numeric_cols: Sequence[str]) -> DataFrame:
    imputed = {f"{name}_value": coalesce(name, lit(0.0)) for name in numeric_cols}
    return rows.withColumns(
        imputed
        | {
            f"{name}_missing": col(name).isNull().cast("double")
            for name in numeric_cols
        }
    )


def _build_feature_pipeline(
    numeric_cols: list[str], categorical_cols: Sequence[str]
) -> Pipeline:
    index_cols = [f"{name}_index" for name in categorical_cols]
    one_hot_cols = [f"{name}_indicator" for name in categorical_cols]
    return Pipeline(
        stages=[
            StringIndexer(
                inputCols=list(categorical_cols),
                outputCols=index_cols,
                handleInvalid="keep",
            ),
            OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
            VectorAssembler(
                inputCols=numeric_cols + one_hot_cols, outputCol="features"
            ),
        ]
    )
