"""Monthly repeat-sales price index (Bailey, Muth and Nourse, 1963)."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from rooftally.functions.dates import (
    format_month_index,
    date_to_month_index,
    parse_month_index,
)
from rooftally.operators.properties import with_previous_sale, filter_addressed_sales
from rooftally.plans.checkpoints import checkpoint
from rooftally.plans.shapes import literal_map


def compute_repeat_sales_index(
    sales: DataFrame, first_month: str, last_month: str, max_factor: float = 2
) -> DataFrame:
    """Return the pair count and price index for each month in a repeat-sale pair, with the earliest as base 100.

    Pairs whose price changed by more than a factor of ``max_factor`` are excluded. The index is null
    for months that are not connected to the base month by a chain of pairs.
    """
    month = date_to_month_index("close_date")
    in_period_df = filter_addressed_sales(sales).filter(
        month.between(parse_month_index(first_month), parse_month_index(last_month))
    )
    pairs_df = with_previous_sale(in_period_df, month).filter(
        F.col("resale_ratio").between(1 / max_factor, max_factor)
    )
    # The fit needs only one row per month pair, which bounds the collect regardless of the number of homes.
    edges_df = checkpoint(
        pairs_df.groupBy(
            F.col("previous.period").alias("earlier"), F.col("period").alias("later")
        ).agg(
            F.count("*").alias("pairs"), F.sum(F.ln("resale_ratio")).alias("log_change")
        )
    )
    index_by_month = {
        month: 100 * math.exp(log_index)
        for month, log_index in _solve_log_index(edges_df.collect()).items()
    }
    index_map = literal_map(index_by_month, "map<int, double>")
    month_groups = edges_df.selectExpr(
        "explode(array(earlier, later)) AS month", "pairs"
    ).groupBy("month")
    return month_groups.agg(F.sum("pairs").alias("pair_count")).select(
        format_month_index(F.col("month")).alias("year_month"),
        "pair_count",
        index_map[F.col("month")].alias("price_index"),
    )


def _solve_log_index(edges: Sequence[Row]) -> dict[int, float]:
    """Solve the normal equations for the connected component that contains the earliest month."""
    if not edges:
        return {}
    connected = {min(edge.earlier for edge in edges)}
    while frontier := [
        edge
        for edge in edges
        if (edge.earlier in connected) != (edge.later in connected)
    ]:
        connected.update(
            month for edge in frontier for month in (edge.earlier, edge.later)
        )

    positions = {month: position for position, month in enumerate(sorted(connected))}
    normal_matrix = np.zeros((len(positions), len(positions)))
    rhs = np.zeros(len(positions))
    signs = np.array([-1.0, 1.0])
    for edge in edges:
        if edge.earlier in connected:
            endpoints = [positions[edge.earlier], positions[edge.later]]
            normal_matrix[np.ix_(endpoints, endpoints)] += edge.pairs * np.outer(
                signs, signs
            )
            rhs[endpoints] += edge.log_change * signs
    return dict(zip(positions, [0.0, *np.linalg.solve(normal_matrix[1:, 1:], rhs[1:])]))
