"""Hedonic regression of price on living area and room counts, with one least-squares fit per county.

Each fit is solved from means and covariances computed with built-in aggregates, so a county's rows
never need to be collected, regardless of its size.
"""

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.operators.records import select_typed
from rooftally.schema import COUNTY

_PREDICTORS = {
    "log_area": "ln(living_area)",
    "bedrooms": "bedrooms_total",
    "bathrooms": "bathrooms_total_integer",
}
_TARGET = "log_price"

# Predictors are treated as numerically collinear if their correlation matrix has a smaller determinant.
_MIN_DETERMINANT = 1e-12


def fit_hedonic_price_model(sales: DataFrame, min_sales: int = 10) -> DataFrame:
    """Regress log price on log living area, bedroom count and bathroom count in each county.

    The fit is null for counties with fewer than ``min_sales`` sales, a constant price or no unique solution.
    """
    variables = {**_PREDICTORS, _TARGET: "ln(close_price)"}
    typed_df = select_typed(
        sales,
        COUNTY,
        "close_price",
        "living_area",
        "bedrooms_total",
        "bathrooms_total_integer",
    )
    training_df = typed_df.selectExpr(
        COUNTY, *(f"{expr} AS {name}" for name, expr in variables.items())
    ).dropna()
    pairs = combinations_with_replacement(variables, 2)
    moments_df = training_df.groupBy(COUNTY).agg(
        F.count("*").alias("sale_count"),
        F.expr(" AND ".join(f"min({name}) < max({name})" for name in variables)).alias(
            "all_vary"
        ),
        *(F.expr(f"avg({name}) AS mean_{name}") for name in variables),
        *(
            F.expr(f"covar_pop({a}, {b}) AS {_covariance_column_name(a, b)}")
            for a, b in pairs
        ),
    )

    determinant = _determinant_sql(list(_PREDICTORS))
    variance_product = " * ".join(
        _covariance_column_name(name, name) for name in _PREDICTORS
    )
    is_solvable = f"sale_count >= {min_sales} AND all_vary AND {determinant} > {_MIN_DETERMINANT} * {variance_product}"
    # Cramer's rule: replace each predictor's covariance column with the target's in turn.
    slopes = {
        name: F.expr(
            f"{_determinant_sql([_TARGET if other == name else other for other in _PREDICTORS])} / determinant"
        )
        for name in _PREDICTORS
    }
    coefficients_df = moments_df.withColumn(
        "determinant", F.expr(f"IF({is_solvable}, {determinant}, NULL)")
    ).withColumns(slopes)
    mean_effect = " + ".join(f"{name} * mean_{name}" for name in _PREDICTORS)
    explained_variance = " + ".join(
        f"{name} * {_covariance_column_name(name, _TARGET)}" for name in _PREDICTORS
    )
    return coefficients_df.selectExpr(
        COUNTY,
        "sale_count",
        f"mean_{_TARGET} - ({mean_effect}) AS intercept",
        *(f"{name} AS {name}_coefficient" for name in _PREDICTORS),
        f"try_divide({explained_variance}, {_covariance_column_name(_TARGET, _TARGET)}) AS r_squared",
    )


def _covariance_column_name(a: str, b: str) -> str:
    return "_with_".join(sorted((a, b)))


def _determinant_sql(columns: list[str]) -> str:
    """Build SQL for the determinant of the 3x3 cross-covariance matrix of the predictors and ``columns``."""
    (a, b, c), (d, e, f), (g, h, i) = (
        [_covariance_column_name(row, column) for column in columns]
        for row in _PREDICTORS
    )
    return f"({a} * ({e} * {i} - {f} * {h}) - {b} * ({d} * {i} - {f} * {g}) + {c} * ({d} * {h} - {e} * {g}))"
