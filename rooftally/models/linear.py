"""A linear model over a place target encoding and a few clipped features, persisted as Parquet and JSON.

Training uses Spark ML. Scoring is a plain column expression, so it needs neither vectors nor the fitted
ML object, and null or unseen inputs fall back to the training means.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftally.models.places import (
    PLACE_ID_COLUMNS,
    aggregate_target_by_place,
    with_place_target_encoding,
)
from rooftally.plans.checkpoints import materialise
from rooftally.sources.datasets import write_dataset
from rooftally.sources.filesystem import read_text, write_text


def clip(expr: str, low: float, high: float) -> Column:
    """Clip a SQL expression to ``[low, high]`` so that one mistyped value cannot dominate a fit. Preserves nulls."""
    return F.expr(
        f"IF(({expr}) IS NULL, NULL, least(greatest({expr}, {low}D), {high}D))"
    )


@dataclass(frozen=True)
class LinearModel:
    """A fitted model whose ``score`` is the intercept plus a weighted sum of mean-centred features."""

    intercept: float
    coefficients: dict[str, float]
    means: dict[str, float]
    prior_sales: float
    places: DataFrame

    @classmethod
    def fit(
        cls,
        training_df: DataFrame,
        features: Sequence[str],
        estimator: LinearRegression | LogisticRegression,
        prior_sales: float,
    ) -> "LinearModel":
        """Fit ``label`` on the features and target-encoded place IDs. Empty input gives a model that scores zero."""
        training_data = materialise(
            training_df.select("label", *PLACE_ID_COLUMNS, *features),
            place_level=F.avg("label"),
            **{name: F.avg(name) for name in features},
        )
        means = {name: mean or 0.0 for name, mean in training_data.figures.items()}
        place_totals = materialise(
            aggregate_target_by_place(training_data.frame, "label")
        )
        if not training_data.rows:
            return cls(
                0.0, dict.fromkeys(means, 0.0), means, prior_sales, place_totals.frame
            )

        encoded_df = with_place_target_encoding(
            training_data.frame,
            place_totals,
            means["place_level"],
            prior_sales,
            leave_out="label",
        )
        vector = array_to_vector(
            F.array(*(_center_feature(name, mean) for name, mean in means.items()))
        )
        model = estimator.fit(encoded_df.select("label", vector.alias("features")))
        coefficients = dict(zip(means, model.coefficients.toArray().tolist()))
        return cls(
            model.intercept, coefficients, means, prior_sales, place_totals.frame
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add a ``score`` column. The input must contain the feature and place ID columns."""
        encoded_df = with_place_target_encoding(
            df, materialise(self.places), self.means["place_level"], self.prior_sales
        )
        terms = (
            _center_feature(name, self.means[name]) * weight
            for name, weight in self.coefficients.items()
        )
        return encoded_df.withColumn("score", sum(terms, F.lit(self.intercept)))

    def save(self, folder: str) -> None:
        """Write the place totals as Parquet and the remaining parameters as JSON."""
        write_dataset(self.places, f"{folder}/places")
        parameters = {
            name: value for name, value in vars(self).items() if name != "places"
        }
        write_text(
            self.places.sparkSession,
            f"{folder}/model.json",
            json.dumps(parameters, indent=2),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LinearModel":
        """Load a model written by :meth:`save`."""
        places_df = spark.read.parquet(f"{folder}/places")
        return cls(
            **json.loads(read_text(spark, f"{folder}/model.json")), places=places_df
        )


def _center_feature(feature: str, mean: float) -> Column:
    return F.zeroifnull(F.col(feature) - mean)
