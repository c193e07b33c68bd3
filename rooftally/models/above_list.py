"""Predict the probability that a home under contract closes above its list price."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.models.linear import LinearModel, clip
from rooftally.models.places import PLACE_COLUMNS, build_place_ids
from rooftally.operators.records import select_typed
from rooftally.plans.checkpoints import Stored, checkpoint, materialise
from rooftally.plans.shapes import literal_rows
from rooftally.sources.datasets import Output

_OFFER_TIME_COLUMNS = (
    "list_price",
    "original_list_price",
    "living_area",
    "days_on_market",
    *PLACE_COLUMNS,
)


def predict_above_list(sales: DataFrame, cutoff: date, output: Output) -> DataFrame:
    """Train on sales closed before ``cutoff`` and predict a ``probability`` for each sale closed on or after it.

    Features use only information available when the offer is accepted. Saves the model, scores with the
    reloaded copy, and reports ROC AUC on the holdout sales.
    """
    typed_sales = select_typed(
        sales, "row_id", "close_date", "close_price", *_OFFER_TIME_COLUMNS
    )
    features = _build_feature_columns()
    features_df = checkpoint(
        typed_sales.filter(
            "close_date IS NOT NULL AND close_price > 0 AND list_price > 0"
        ).select(
            "row_id",
            F.expr("close_price > list_price AS sold_above_list"),
            (F.col("close_date") < cutoff).alias("is_training"),
            *build_place_ids(),
            *(column.alias(name) for name, column in features.items()),
        )
    )
    train_df = features_df.filter("is_training").withColumn(
        "label", F.col("sold_above_list").cast("double")
    )
    estimator = LogisticRegression(family="binomial", regParam=1e-3, tol=1e-4)
    LinearModel.fit(train_df, list(features), estimator, prior_sales=40).save(
        output.path("model")
    )

    scored = LinearModel.load(output.spark, output.path("model")).score(
        features_df.filter("NOT is_training")
    )
    predictions = materialise(
        scored.selectExpr(
            "row_id", "sold_above_list", "1 / (1 + exp(-score)) AS probability"
        ),
        above=F.count_if("sold_above_list"),
    )
    report = literal_rows(
        output.spark,
        [{"rows_scored": predictions.rows, "roc_area": _compute_roc_auc(predictions)}],
    )
    output.write_report(
        "accuracy", report.withColumn("roc_area", F.col("roc_area").cast("double"))
    )
    return predictions.frame


def _build_feature_columns() -> dict[str, Column]:
    return {
        "log_days": F.log1p(clip("days_on_market", 0, 365)),
        "price_change": clip(
            "try_divide(list_price, original_list_price) - 1", -0.3, 0.1
        ),
        "log_list_price": F.ln(clip("list_price", 50_000, 20_000_000)),
        "log_area": F.ln(clip("living_area", 200, 20_000)),
    }


def _compute_roc_auc(predictions: Stored) -> float | None:
    """Return the area under the ROC curve, or ``None`` if it is undefined because either class is absent."""
    if predictions.figures["above"] in (0, predictions.rows):
        return None
    evaluation_df = predictions.frame.selectExpr(
        "probability AS rawPrediction", "double(sold_above_list) AS label"
    )
    return BinaryClassificationEvaluator().evaluate(evaluation_df)
