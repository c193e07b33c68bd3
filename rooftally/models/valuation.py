"""Home valuation model based on location, property type, size and age. List price is not a feature."""

from datetime import date
from sys import float_info

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.functions.numbers import safe_divide
from rooftally.models.linear import LinearModel, clip
from rooftally.models.places import PLACE_COLUMNS, build_place_ids
from rooftally.operators.records import select_typed
from rooftally.plans.checkpoints import Stored, checkpoint, materialise
from rooftally.plans.joins import lookup
from rooftally.plans.quantiles import median, summarise
from rooftally.schema import COUNTY
from rooftally.sources.datasets import Output

_BUILDING_COLUMNS = (
    "living_area",
    "bedrooms_total",
    "bathrooms_total_integer",
    "year_built",
    "lot_size_acres",
)

# A price per square foot that differs from the county median by more than this factor is treated as a
# data entry error and excluded from training.
_MAX_PLAUSIBLE_FACTOR = 4


def estimate_close_price(sales: DataFrame, cutoff: date, output: Output) -> DataFrame:
    """Train on sales closed before ``cutoff`` and predict a positive, finite ``estimated_price`` for later ones.

    Saves the model and scores with the reloaded copy. Reports the median relative error of the model
    and of a baseline: living area times the county's median price per square foot.
    """
    typed_df = select_typed(
        sales,
        "row_id",
        "close_date",
        "close_price",
        "property_sub_type",
        *_BUILDING_COLUMNS,
        *PLACE_COLUMNS,
    )
    features = _feature_columns(cutoff)
    dataset = materialise(
        typed_df.filter(
            "close_date IS NOT NULL AND close_price > 0 AND living_area > 0"
        ).select(
            "row_id",
            COUNTY,
            "close_price",
            "living_area",
            safe_divide("close_price", "living_area").alias("ppsf"),
            (F.col("close_date") < cutoff).alias("is_training"),
            *build_place_ids(),
            *(expr.alias(name) for name, expr in features.items()),
        )
    )
    with_baseline_df = _with_baseline(dataset)
    is_plausible = F.expr(
        f"ppsf BETWEEN baseline_ppsf / {_MAX_PLAUSIBLE_FACTOR} AND baseline_ppsf * {_MAX_PLAUSIBLE_FACTOR}"
    )
    training_df = with_baseline_df.filter(
        F.col("is_training") & is_plausible
    ).withColumn("label", F.ln("ppsf"))
    estimator = LinearRegression(solver="normal", regParam=1e-4)
    LinearModel.fit(training_df, list(features), estimator, prior_sales=3).save(
        output.path("model")
    )

    scored_df = LinearModel.load(output.spark, output.path("model")).score(
        with_baseline_df.filter("NOT is_training")
    )
    estimates_df = checkpoint(
        scored_df.selectExpr(
            "row_id",
            "close_price",
            f"greatest(least(exp(score) * living_area, {float_info.max}D), {float_info.min}D) AS estimated_price",
            "baseline_ppsf * living_area AS baseline_price",
        )
    )
    output.write_report(
        "errors",
        median_relative_errors(
            estimates_df, "close_price", "estimated_price", "baseline_price"
        ),
    )
    return estimates_df.drop("baseline_price")


def median_relative_errors(
    df: DataFrame, actual_col: str, prediction_col: str, baseline_col: str
) -> DataFrame:
    """Return one row with the median relative errors of the model and the baseline, ignoring null actuals."""
    errors_df = df.selectExpr(
        f"abs({prediction_col} / {actual_col} - 1) AS model",
        f"abs({baseline_col} / {actual_col} - 1) AS baseline",
    )
    aggregations = {
        "rows_scored": F.count("model"),
        "model_error": median("model"),
        "baseline_error": median("baseline"),
    }
    return summarise(errors_df, [], aggregations)


def _feature_columns(cutoff: date) -> dict[str, Column]:
    return {
        "log_area": F.ln(clip("living_area", 200, 20_000)),
        "log_lot": F.ln(clip("lot_size_acres", 0.01, 50)),
        "bedrooms": clip("bedrooms_total", 0, 10),
        "bathrooms": clip("bathrooms_total_integer", 0, 10),
        "age": clip(f"{cutoff.year} - year_built", 0, 150),
        "years_since_cutoff": clip(
            f"datediff(close_date, DATE'{cutoff}') / 365D", -5, 2
        ),
        "shares_walls": F.expr(
            "double(property_sub_type RLIKE '(?i)condo|townhouse|coop|plex|loft')"
        ),
    }


def _with_baseline(dataset: Stored) -> DataFrame:
    """Add the county's median price per square foot in the training set, falling back to the global median."""
    training_data = dataset.derive(dataset.frame.filter("is_training"))
    aggregations = {"baseline_ppsf": median("ppsf")}
    global_median = summarise(training_data, [], aggregations).first().baseline_ppsf
    joined_df = lookup(
        dataset.frame,
        summarise(training_data, [COUNTY], aggregations).dropna(),
        [COUNTY],
    )
    return joined_df.withColumn(
        "baseline_ppsf", F.coalesce("baseline_ppsf", F.lit(global_median))
    )
