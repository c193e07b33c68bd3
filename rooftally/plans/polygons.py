"""Point-in-polygon and point-to-edge searches as equi-joins on a grid.

A feature contains a point that lies on none of its rings and inside an odd number of them (even-odd rule).
For each grid cell, the index stores only the edges that touch it, plus a parity bit for all other edges.
Points in interior cells therefore need no edge tests, and the index grows linearly with the edge count.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rooftally.plans.checkpoints import Stored, materialise
from rooftally.plans.joins import lookup
from rooftally.plans.shapes import with_columns_once

_CELL_COLUMNS = ["_cell_x", "_cell_y"]
_EDGES_PER_TASK = 10_000

# Positive if the point (_x, _y) lies to the left of edge e, zero if collinear with it.
_ORIENTATION_SQL = "(e.x2 - e.x1) * (_y - e.y1) - (e.y2 - e.y1) * (_x - e.x1)"
_ON_EDGE_SQL = f"_x >= e.x1 AND _x <= e.x2 AND (_y - e.y1) * (_y - e.y2) <= 0 AND {_ORIENTATION_SQL} = 0"

# Cast a ray east from the point. Edges entirely east of its cell form chains that begin and end on
# edges leaving the cell's column, and the ray crosses a chain an odd number of times iff exactly one
# of its endpoints lies above the point. Each such endpoint therefore counts as one crossing: here
# for the cell's own edges, and in the `odd_above` parity bit for edges in cells further north.
_RAY_CROSSES_EDGE_SQL = (
    f"(e.y1 > _y) != (e.y2 > _y) AND ({_ORIENTATION_SQL} > 0) = (e.y2 > e.y1)"
)
_COUNTS_AS_CROSSING_SQL = f"({_RAY_CROSSES_EDGE_SQL}) != (e.leaves AND e.y2 > _y)"
_CONTAINING_FEATURES_SQL = f"""
    filter(_candidates, c ->
        c.odd_above != (size(filter(c.edges, e -> {_COUNTS_AS_CROSSING_SQL})) % 2 = 1)
        AND NOT exists(c.edges, e -> {_ON_EDGE_SQL})).feature
"""


@dataclass(frozen=True)
class PolygonIndex:
    """A spatial grid index of polygon features. A ``feature`` is a struct of all columns except ``polygons``."""

    edges: Stored
    cells: Stored
    cell_size: float

    @classmethod
    def build(cls, features: DataFrame) -> "PolygonIndex":
        """Build the index. Columns other than ``polygons`` identify each feature and define its sort order."""
        edges = materialise(
            _extract_edges(features),
            area=F.expr("avg(ring_area_share + (x2 - x1) * abs(y2 - y1))"),
            length=F.expr("avg(x2 - x1 + abs(y2 - y1))"),
        )
        # Aim for about one cell per edge, regardless of the layer's units. Division by a power of two is exact.
        target_size = (
            max(math.sqrt(edges.figures["area"] or 0), edges.figures["length"] or 0)
            or 1
        )
        cell_size = 2.0 ** round(math.log2(target_size))
        # All later steps group within a grid column, so they can reuse this partitioning without another shuffle.
        cell_edges = _edges_by_cell(edges.frame, cell_size).repartition(
            1 + edges.rows // _EDGES_PER_TASK, "_cell_x"
        )
        return cls(edges, materialise(_build_cell_index(cell_edges)), cell_size)

    def containing(
        self, points: DataFrame, x: Column, y: Column, into: str
    ) -> DataFrame:
        """Add the sorted array of features that contain each point; it is null or empty if there are none."""
        with_cells = points.withColumns({"_x": x, "_y": y}).withColumns(
            {
                f"_cell_{axis}": F.floor(F.col(f"_{axis}") / self.cell_size)
                for axis in "xy"
            }
        )
        with_features = with_columns_once(
            lookup(with_cells, self.cells, _CELL_COLUMNS),
            {into: F.expr(_CONTAINING_FEATURES_SQL)},
        )
        return with_features.drop("_x", "_y", "_candidates", *_CELL_COLUMNS)

    def near(self, points: DataFrame, x: Column, y: Column, radius: float) -> DataFrame:
        """Return, per ``row_id``, a sorted array ``nearby`` of ``(feature, distance)`` within ``radius``.

        The distance is the planar distance to the feature's nearest edge.
        """
        cell_size = max(self.cell_size, radius)
        probes = points.select("row_id", x.alias("_x"), y.alias("_y"))
        for axis in "xy":
            cell_bounds = (
                F.floor((F.col(f"_{axis}") + offset) / cell_size)
                for offset in (-radius, radius)
            )
            probes = probes.withColumn(
                f"_cell_{axis}", F.explode(F.sequence(*cell_bounds))
            )
        pairs = lookup(
            probes, _edges_by_cell(self.edges.frame, cell_size), _CELL_COLUMNS
        )

        projection_sql = "try_divide((_x - x1) * (x2 - x1) + (_y - y1) * (y2 - y1), pow(x2 - x1, 2) + pow(y2 - y1, 2))"
        distances = pairs.withColumn(
            "along", F.expr(f"least(1, greatest(0, {projection_sql}))")
        ).withColumn(
            "distance",
            F.expr("hypot(_x - x1 - along * (x2 - x1), _y - y1 - along * (y2 - y1))"),
        )
        feature_in_radius = F.when(F.col("distance") <= radius, F.col("feature")).alias(
            "feature"
        )
        min_distances = distances.groupBy("row_id", feature_in_radius).agg(
            F.min("distance").alias("distance")
        )
        nearby = F.when(F.isnotnull("feature"), F.struct("feature", "distance"))
        return min_distances.groupBy("row_id").agg(
            F.sort_array(F.collect_list(nearby)).alias("nearby")
        )


def _extract_edges(features: DataFrame) -> DataFrame:
    """Return every ring's edges, oriented west to east. Invalid vertices are skipped and open rings are closed."""
    rings = features.select(
        F.struct(*features.drop("polygons").columns).alias("feature"),
        F.expr("explode(flatten(array_compact(polygons))) AS ring"),
    )
    valid_vertices_sql = "filter(ring, v -> abs(get(v, 0)) + abs(get(v, 1)) < 1e15)"
    rings = rings.withColumn(
        "ring",
        F.expr(f"transform({valid_vertices_sql}, v -> struct(v[0] AS x, v[1] AS y))"),
    )
    bbox_area_sql = "(array_max(ring.x) - array_min(ring.x)) * (array_max(ring.y) - array_min(ring.y))"
    endpoints = rings.withColumn(
        "ring_area_share", F.expr(f"try_divide({bbox_area_sql}, size(ring))")
    ).selectExpr(
        "feature",
        "ring_area_share",
        "inline(arrays_zip(ring, concat(slice(ring, 2, size(ring)), slice(ring, 1, 1)))) AS (a, b)",
    )
    return endpoints.selectExpr(
        "feature",
        "ring_area_share",
        "inline(array(IF(a <= b, struct(a, b), struct(b AS a, a AS b))))",
    ).selectExpr(
        "feature", "ring_area_share", "a.x AS x1", "a.y AS y1", "b.x AS x2", "b.y AS y2"
    )


def _edges_by_cell(edges: DataFrame, cell_size: float) -> DataFrame:
    """Explode each edge into one row per grid cell that its bounding box intersects."""
    with_bounds = edges.drop("ring_area_share").selectExpr(
        "*",
        f"floor(x2 / {cell_size}D) AS last_column",
        f"floor(least(y1, y2) / {cell_size}D) AS first_row",
    )
    with_cell_x = with_bounds.selectExpr(
        "*", f"explode(sequence(floor(x1 / {cell_size}D), last_column)) AS _cell_x"
    )
    return with_cell_x.selectExpr(
        "*",
        f"explode(sequence(first_row, floor(greatest(y1, y2) / {cell_size}D))) AS _cell_y",
    )


def _build_cell_index(cell_edges: DataFrame) -> DataFrame:
    """Collect each cell's candidate features: those that have edges in it or fully cover it."""
    cell_edges = cell_edges.withColumn("leaves", F.expr("_cell_x < last_column"))
    boundary_cells = cell_edges.groupBy("feature", *_CELL_COLUMNS).agg(
        F.expr("collect_list(struct(x1, y1, x2, y2, leaves)) AS edges"),
        F.expr("count_if(leaves AND _cell_y = first_row) AS exits"),
    )
    scanline_window = Window.partitionBy("feature", "_cell_x").orderBy(
        F.desc("_cell_y")
    )
    with_exit_totals = boundary_cells.withColumns(
        {
            "exits_so_far": F.sum("exits").over(scanline_window),
            "next_border": F.lead("_cell_y").over(scanline_window),
        }
    ).withColumnRenamed("_cell_y", "border")
    # After an odd number of exits, the cells down to the column's next boundary cell are inside the feature.
    filled_cells = with_exit_totals.selectExpr(
        "*",
        "explode(sequence(IF(exits_so_far % 2 = 1, next_border + 1, border), border)) AS _cell_y",
    )
    candidate_sql = """struct(
        feature,
        (exits_so_far - IF(_cell_y = border, exits, 0)) % 2 = 1 AS odd_above,
        IF(_cell_y = border, edges, array()) AS edges)"""
    return filled_cells.groupBy(*_CELL_COLUMNS).agg(
        F.expr(f"sort_array(collect_list({candidate_sql})) AS _candidates")
    )
