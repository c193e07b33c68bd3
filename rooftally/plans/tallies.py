"""Counts for reports, computed with a separate scan or collected as observed metrics during a write."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rooftally.plans.shapes import literal_rows

CountExprs = Mapping[str, Column]


def count_rows(source: "DataFrame | Tally", counts: CountExprs) -> DataFrame:
    """Return the named counts as one row. A DataFrame is scanned; observed counts must already be collected."""
    if isinstance(source, ObservedCounts):
        return source.row().select(*counts)
    return source.agg(*(expr.alias(name) for name, expr in counts.items()))


def count_groups(
    source: "DataFrame | GroupTally", counts: CountExprs, by: Sequence[str]
) -> DataFrame:
    """Like :func:`count_rows`, with one row per group. Falls back to a scan if observed counts are incomplete."""
    if isinstance(source, ObservedGroupCounts):
        if groups := source.groups():
            return literal_rows(source.frame.sparkSession, groups).select(*by, *counts)
        source = source.frame
    return source.groupBy(*by).agg(*(expr.alias(name) for name, expr in counts.items()))


def counts_to_df(spark: SparkSession, counts: Mapping[str, int]) -> DataFrame:
    """Convert precomputed counts to a single-row DataFrame matching the output of :func:`count_rows`."""
    return spark.range(1, numPartitions=1).selectExpr(
        *(f"{count}L AS {name}" for name, count in counts.items())
    )


class ObservedCounts:
    """Counts observed while ``watched`` is written. There must be no shuffle between the observation and the write."""

    def __init__(self, df: DataFrame, counts: CountExprs) -> None:
        self.columns = df.columns
        self._observation = Observation()
        self.watched = df.observe(
            self._observation, *(expr.alias(name) for name, expr in counts.items())
        )

    def figures(self) -> dict[str, int]:
        """Return the observed counts by name. Available once the write has finished."""
        return self._observation.get

    def row(self) -> DataFrame:
        """Return the counts from :meth:`figures` as a single-row DataFrame."""
        return counts_to_df(self.watched.sparkSession, self.figures())


class ObservedGroupCounts(ObservedCounts):
    """The observed ``row_count``, plus counts of rows matching each condition for each expected value of ``by``."""

    def __init__(
        self,
        df: DataFrame,
        conditions: Mapping[str, Column],
        by: str,
        expected: Sequence[str],
    ) -> None:
        self.frame = df
        self._names = list(conditions)
        self._by = by
        # approx_top_k is exact until its capacity is exceeded, so size it for every expected value plus null.
        capacity = F.lit(len(expected) + 1)
        frequencies = {
            name: F.call_function(
                "approx_top_k", F.when(condition, F.col(by)), capacity, capacity
            )
            for name, condition in conditions.items()
        }
        totals = {
            "row_count": F.count("*"),
            "expected_rows": F.count_if(F.col(by).isin(list(expected))),
        }
        super().__init__(df, totals | frequencies)

    def groups(self) -> list[dict[str, object]] | None:
        """Return the key and counts of each group with a non-zero count, or None if any key was unexpected."""
        metrics = self.figures()
        if metrics["expected_rows"] != metrics["row_count"]:
            return None
        counts = {name: dict(metrics[name]) for name in self._names}
        group_keys = sorted(
            {key for frequencies in counts.values() for key in frequencies} - {None}
        )
        return [
            {self._by: key, **{name: counts[name].get(key, 0) for name in counts}}
            for key in group_keys
        ]
