"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.plans.checkpoints import Stored, materialise, materialise_as_parquet
from rooftally.plans.joins import lookup

# Reseeding the hash breaks up chains. Reusing a seed for a few iterations collapses a star at once, whereas
# reseeding on every iteration would only halve it.
_STEPS_PER_HASH = 3


def connected_components(edges: DataFrame) -> Stored:
    """Label every ``node`` of the undirected edges ``(a, b)`` with a representative node of its ``component``.

    Each iteration merges every node into its neighbour with the lowest hash. This shrinks the graph by a
    constant factor in expectation, so even a long chain takes a logarithmic number of iterations. The
    edges of a high-degree node are only ever aggregated, never collected in one place.
    """
    mappings: list[Stored] = []
    active_edges = materialise(edges.select("a", "b"))
    while active_edges.rows or not mappings:
        mapping = materialise(
            active_edges.fitted(
                _min_hash_neighbours(
                    active_edges.frame, seed=len(mappings) // _STEPS_PER_HASH
                )
            )
        )
        mappings.append(mapping)
        relabelled = _relabel(_relabel(active_edges.frame, "a", mapping), "b", mapping)
        contracted = (
            relabelled.filter("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        previous_edges = active_edges
        active_edges = materialise_as_parquet(active_edges.fitted(contracted))
        previous_edges.release()
    active_edges.release()

    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = materialise(_relabel(mapping.frame, "component", labels))
    return labels


def _min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node",
        f"IF(xxhash64({seed}, a) < xxhash64({seed}, b), a, b) AS offer",
    )
    return candidates.groupBy("node").agg(
        F.expr(f"min_by(offer, xxhash64({seed}, offer)) AS component")
    )


def _relabel(df: DataFrame, column: str, labels: Stored) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    labelled = lookup(df, labels.derive(labels.frame.toDF(column, "_label")), [column])
    return labelled.withColumn(column, F.coalesce("_label", column)).drop("_label")
