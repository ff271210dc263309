"""Lightweight models trained with MLlib and scored with native column expressions.

Each model is a small set of parameters over features defined in SQL, persisted as JSON. Scoring
runs entirely in Spark's generated code, with no ML vectors or UDFs.
"""

import math
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from tablework.sinks.versions import (
    get_current_version,
    publish_version,
    get_published_content,
)

# Round parameters to this many decimals to hide floating-point noise from the order in which task results are summed.
_DECIMALS = 6


def _assemble_features(
    df: DataFrame, features: Mapping[str, str], *extra_exprs: str
) -> DataFrame:
    features_df = df.selectExpr(
        *(f"double({sql}) AS {name}" for name, sql in features.items()), *extra_exprs
    )
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(
        features_df
    )


class _PersistedModel:
    def save(self, spark: SparkSession, path: str) -> None:
        """Publish the model as the current version at `path`."""
        publish_version(spark, path, get_current_version(spark, path), asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the current model version from `path`."""
        return cls(**get_published_content(spark, path))


@dataclass(frozen=True)
class PropensityModel(_PersistedModel):
    """A logistic regression model. `features` maps names to SQL expressions that must never be null."""

    features: dict[str, str]
    weights: list[float]
    intercept: float

    @classmethod
    def fit(cls, df: DataFrame, features: Mapping[str, str], label: str) -> Self:
        """Fit to the boolean column `label`. Fall back to a smoothed base rate unless both classes are present."""
        training_df = (
            _assemble_features(df, features, f"double({label}) AS label")
            .select("features", "label")
            .persist()
        )
        try:
            total, positives = training_df.selectExpr(
                "count(*)", "count_if(label = 1)"
            ).first()
            if positives in (0, total):
                return cls(
                    dict(features),
                    [0.0] * len(features),
                    math.log((positives + 1) / (total - positives + 1)),
                )
            # A lasso penalty of about one standard error drops the features that only fit noise.
            lasso = LogisticRegression(
                regParam=0.5 / math.sqrt(total),
                elasticNetParam=1.0,
                maxIter=40,
                tol=1e-5,
            )
            model = lasso.fit(training_df)
        finally:
            training_df.unpersist()
        weights = [
            round(float(weight), _DECIMALS) for weight in model.coefficients.toArray()
        ]
        return cls(dict(features), weights, round(model.intercept, _DECIMALS))

    def probability(self) -> Column:
        """Return the predicted probability as an expression over the features' input columns."""
        terms = [
            f"{weight}D * ({sql})"
            for weight, sql in zip(self.weights, self.features.values())
        ]
        return expr(f"1 / (1 + exp(-({self.intercept}D + {' + '.join(terms)})))")


def evaluate_predictions(
    scored_df: DataFrame, label: str, score_col: str = "probability"
) -> dict[str, float | int | None]:
    """Evaluate predicted probabilities against labels. ROC AUC uses scores rounded to four decimals."""
    bins_df = scored_df.groupBy(expr(f"round({score_col}, 4) AS bin")).agg(
        expr(f"count_if({label}) AS hits"),
        expr(f"count_if(NOT {label}) AS misses"),
        expr(f"sum({score_col}) AS expected"),
    )
    positives = negatives = concordant_pairs = score_sum = 0
    for row in sorted(bins_df.collect()):
        concordant_pairs += row.hits * (negatives + row.misses / 2)
        positives = positives + row.hits
        negatives = negatives + row.misses
        score_sum = score_sum + row.expected
    total = positives + negatives
    return {
        "rows": total,
        "actual_share": positives / total if total else None,
        "mean_probability": score_sum / total if total else None,
        "area_under_roc": (
            concordant_pairs / (positives * negatives)
            if positives and negatives
            else None
        ),
    }


@dataclass(frozen=True)
class SegmentationModel(_PersistedModel):
    """K-means over standardised features. `features` maps names to SQL expressions that must never be null."""

    features: dict[str, str]
    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Mapping[str, str],
        num_segments: int,
        seed: int = 1,
    ) -> Self:
        """Fit the feature scaling and up to `num_segments` cluster centres, numbered in ascending order."""
        moments = df.selectExpr(
            *(f"struct(avg({sql}), stddev_pop({sql}))" for sql in features.values())
        ).first()
        means = [mean or 0.0 for mean, _ in moments]
        stddevs = [stddev or 1.0 for _, stddev in moments]
        scaling_model = cls(dict(features), means, stddevs, [[0.0] * len(features)])
        if moments[0][0] is None:
            return scaling_model
        training_df = _assemble_features(df, scaling_model._standardised())
        model = KMeans(
            k=num_segments, seed=seed, initSteps=4, maxIter=50, tol=5e-3
        ).fit(training_df)
        centres = sorted(
            [round(float(value), _DECIMALS) for value in centre]
            for centre in model.clusterCenters()
        )
        return cls(dict(features), means, stddevs, centres)

    def _standardised(self) -> dict[str, str]:
        return {
            name: f"(({sql}) - ({mean}D)) / {stddev}D"
            for (name, sql), mean, stddev in zip(
                self.features.items(), self.means, self.deviations
            )
        }

    def segment(self) -> Column:
        """Return the 1-based index of the nearest cluster centre as an expression over the features' input columns."""
        scaled_features = self._standardised().values()
        distances = [
            " + ".join(
                f"pow({sql} - ({value}D), 2)"
                for sql, value in zip(scaled_features, centre)
            )
            for centre in self.centres
        ]
        candidates_sql = ", ".join(
            f"struct({distance} AS distance, {segment_id} AS segment)"
            for segment_id, distance in enumerate(distances, 1)
        )
        return expr(f"array_min(array({candidates_sql})).segment")
