"""Find comparable sales: the nearest recent sales for each sale.

Comparing each sale with all others in range is quadratic wherever sales are dense. Three optimisations keep the
search exact and close to linear:

* Sales with the same coordinates and day, a *site*, have the same result, and only the first ``count`` of them can
  be comparables. Only those are candidates, and if a site has that many, one query serves all its sales.
* Sites next to a dense block first search a smaller radius. If that finds enough comparables the result
  is final, as nothing further away can outrank them. All other sites are searched only once.
* In a dense block the day is part of the join key, so a sale is never joined to sales from the same or a later
  day, however many there are.

Away from dense blocks, rows are partitioned by *tiles* of blocks, with border candidates replicated. Each task finds
and ranks all comparables of its sales, so no pair is shuffled. A task sorts its pairs to keep the
nearest, so the number of tasks scales with the number of pairs.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rooftally.functions.dates import date_to_day_index
from rooftally.functions.geo import (
    EARTH_RADIUS_M,
    MARKET_BBOX,
    BoundingBox,
    haversine_distance_m,
)
from rooftally.functions.numbers import safe_divide
from rooftally.operators.records import select_typed
from rooftally.plans.checkpoints import Stored, checkpoint, materialise
from rooftally.plans.joins import (
    TASK_COLUMN,
    block_join,
    lookup,
    distribute_to_tasks,
    repartitioned_join,
)
from rooftally.plans.shapes import top_per_group, union_by_name, with_columns_once
from rooftally.schema import COORDINATES

_SPACE_TIME_COLUMNS = [*COORDINATES, "day"]
_BLOCK_COLUMNS = [f"block_{axis}" for axis in _SPACE_TIME_COLUMNS]

# A query is a sale to find comparables for. ``place``, its rank within its site, distinguishes duplicate rows.
_QUERY_COLUMNS = [*_SPACE_TIME_COLUMNS, "place", "row_id"]

# A block with more candidates than this is considered dense.
_MAX_BLOCK_ROWS = 300
_RADIUS_SHRINK_FACTOR = 4

# Site-candidate pairs from probed blocks. Only the small fraction that is within range gets sorted.
_PAIRS_PER_TASK = 20_000_000

# Blocks along each side of a tile. None of them is dense, so even a full tile yields under a third of a task's pairs.
_TILE_BLOCKS = 2

# Task count multiplier for tiles, which cause more skew than single blocks.
_TILE_HEADROOM = 2

# Lengths in days of the aligned spans that a lookback is split into. A span's ID is first day * 128 + length.
_SPAN_DAYS = (64, 16, 4, 1)
_SPAN_ID_MULTIPLIER = 128


@dataclass(frozen=True)
class _SpaceTimeGrid:
    """A space-time grid sized so that a site's candidates lie in at most two blocks along each axis."""

    radius_m: int
    lookback_days: int
    region: BoundingBox

    def reach(self) -> dict[str, tuple[float, float]]:
        """Return the minimum and maximum offset of a candidate from a site along each axis."""
        # One metre of slack covers the rounding of distances.
        lat_delta = math.degrees((self.radius_m + 1) / EARTH_RADIUS_M)
        lon_delta = lat_delta / math.cos(
            math.radians(max(abs(self.region.south), abs(self.region.north)))
        )
        return {
            "latitude": (-lat_delta, lat_delta),
            "longitude": (-lon_delta, lon_delta),
            "day": (-self.lookback_days, 0),
        }

    def block(self, axis: str, offset: float = 0) -> Column:
        """Return a row's block index along one axis after shifting it by ``offset``."""
        lower, upper = self.reach()[axis]
        return F.expr(f"floor(({axis} + {offset}D) / {upper - lower}D)")

    def offers(self, candidates: DataFrame) -> DataFrame:
        """Add each candidate's block columns, producing the ``offers`` side of the block join."""
        return candidates.withColumns(
            dict(zip(_BLOCK_COLUMNS, map(self.block, _SPACE_TIME_COLUMNS)))
        )

    def corners(self, sites: DataFrame) -> DataFrame:
        """Add the lowest block that each site probes. Its other blocks are at most one higher along each axis."""
        lowest_block = (
            self.block(axis, lower) for axis, (lower, _) in self.reach().items()
        )
        return sites.withColumns(dict(zip(_BLOCK_COLUMNS, lowest_block)))

    def probes(self, sites: DataFrame) -> DataFrame:
        """Explode each site into one row per block that could contain its candidates."""
        for axis, (lower, upper) in self.reach().items():
            blocks = F.sequence(self.block(axis, lower), self.block(axis, upper))
            sites = sites.withColumn(f"block_{axis}", F.explode(blocks))
        return sites


def find_comparable_sales(
    sales: DataFrame,
    count: int = 5,
    radius_m: int = 1000,
    lookback_days: int = 180,
    region: BoundingBox = MARKET_BBOX,
) -> DataFrame:
    """For each sale, return up to ``count`` nearby sales that closed 1 to ``lookback_days`` calendar days before it.

    They are ranked by great-circle distance rounded to the metre, then by ``row_id``.
    """
    valid_sales = select_typed(
        sales, "row_id", "close_date", "close_price", "living_area", *COORDINATES
    ).filter(
        F.expr("close_date IS NOT NULL AND close_price > 0 AND living_area > 0")
        & region.contains()
    )
    sale_points = checkpoint(
        valid_sales.select(
            "row_id",
            *COORDINATES,
            date_to_day_index("close_date").alias("day"),
            safe_divide("close_price", "living_area").alias("ppsf"),
        )
    )
    top_per_site = top_per_group(
        sale_points, _SPACE_TIME_COLUMNS, ["row_id"], count, "place"
    )
    candidates = materialise(
        top_per_site.withColumn(
            "full",
            F.max("place").over(Window.partitionBy(*_SPACE_TIME_COLUMNS)) == count,
        )
    )
    is_representative = F.col("place") == count
    queries = candidates.frame.filter(is_representative | ~F.col("full")).select(
        *_QUERY_COLUMNS
    )
    grid = _SpaceTimeGrid(radius_m, lookback_days, region)
    results = candidates.fitted(
        checkpoint(_find_nearest_neighbours(queries, candidates, grid, count))
    )

    shared_results = lookup(
        sale_points,
        results.filter(is_representative).select(*_SPACE_TIME_COLUMNS, "nearest"),
        _SPACE_TIME_COLUMNS,
        "inner",
    )
    comparables = union_by_name(
        [results.filter(~is_representative), shared_results]
    ).select("row_id", F.posexplode("nearest"))
    return comparables.selectExpr(
        "row_id",
        "pos + 1 AS comparable_rank",
        "col.their_row_id AS comparable_row_id",
        "col.distance_m",
        "col.their_ppsf AS comparable_ppsf",
    )


def _find_nearest_neighbours(
    queries: DataFrame, candidates: Stored, grid: _SpaceTimeGrid, count: int
) -> DataFrame:
    """Return each query with ``nearest``, a sorted, possibly empty array of its nearest candidates within the radius.

    The queries must be a subset of the candidates.
    """
    offers = grid.offers(
        candidates.frame.select("row_id", *_SPACE_TIME_COLUMNS, "ppsf")
    )
    block_counts = offers.groupBy(*_BLOCK_COLUMNS).count()
    dense_blocks = materialise(
        block_counts.filter(F.col("count") > _MAX_BLOCK_ROWS), offers=F.sum("count")
    )
    if not dense_blocks.rows:
        return _nearest(
            _pairs_by_tile(queries, offers, candidates.rows, grid), grid, count
        )

    flagged_queries = lookup(
        grid.corners(queries),
        _corners_near_dense_blocks(dense_blocks.frame),
        _BLOCK_COLUMNS,
    )
    sparse_queries = flagged_queries.filter("hemmed_in IS NULL").select(*_QUERY_COLUMNS)
    sparse_offers = lookup(offers, dense_blocks, _BLOCK_COLUMNS, "left_anti")
    sparse_count = candidates.rows - dense_blocks.figures["offers"]
    results = [
        _nearest(
            _pairs_by_tile(sparse_queries, sparse_offers, sparse_count, grid),
            grid,
            count,
        )
    ]

    pending = materialise(flagged_queries.filter("hemmed_in").select(*_QUERY_COLUMNS))
    if pending.rows and grid.radius_m:
        finer_grid = replace(grid, radius_m=grid.radius_m // _RADIUS_SHRINK_FACTOR)
        nearby_candidates = materialise(
            _filter_to_probe_bounds(
                grid.probes(pending.frame), offers, finer_grid
            ).drop(*_BLOCK_COLUMNS)
        )
        nearby_results = pending.fitted(
            checkpoint(
                _find_nearest_neighbours(
                    pending.frame, nearby_candidates, finer_grid, count
                )
            )
        )
        results.append(nearby_results.filter(F.size("nearest") == count))
        pending = materialise(
            nearby_results.filter(F.size("nearest") < count).select(*_QUERY_COLUMNS)
        )
    if pending.rows:
        pairs = _pairs(
            pending.frame,
            _filter_to_probe_bounds(grid.probes(pending.frame), offers, grid),
            dense_blocks,
            grid,
        )
        self_pairs = pending.frame.withColumns(
            {f"their_{axis}": F.col(axis) for axis in _SPACE_TIME_COLUMNS}
        )
        results.append(_nearest(union_by_name([pairs, self_pairs]), grid, count))
    return union_by_name(results)


def _corners_near_dense_blocks(crowded: DataFrame) -> DataFrame:
    """Return the :meth:`_SpaceTimeGrid.corners` from which a dense block can be probed, flagged as ``hemmed_in``."""
    for block in _BLOCK_COLUMNS:
        crowded = crowded.withColumn(block, F.explode(F.array(F.col(block) - 1, block)))
    return (
        crowded.select(*_BLOCK_COLUMNS).distinct().withColumn("hemmed_in", F.lit(True))
    )


def _filter_to_probe_bounds(
    probes: DataFrame, offers: DataFrame, grid: _SpaceTimeGrid
) -> DataFrame:
    """Keep the candidates inside the bounding box of their block's probes, extended by the grid's search range."""
    bounds = []
    for axis, (lower, upper) in grid.reach().items():
        bounds += [
            (F.min(axis) + lower).alias(f"least_{axis}"),
            (F.max(axis) + upper).alias(f"most_{axis}"),
        ]
    with_bounds = lookup(
        offers, probes.groupBy(*_BLOCK_COLUMNS).agg(*bounds), _BLOCK_COLUMNS, "inner"
    )
    in_bounds = " AND ".join(
        f"{axis} BETWEEN least_{axis} AND most_{axis}" for axis in _SPACE_TIME_COLUMNS
    )
    return with_bounds.filter(in_bounds).select(*offers.columns)


def _pairs_by_tile(
    queries: DataFrame, offers: DataFrame, candidate_count: int, grid: _SpaceTimeGrid
) -> DataFrame:
    """Build pairs like :func:`_pairs` when no candidate block is dense. All pairs of a query are built in one task."""

    def tile_key(block_offsets: Sequence[int]) -> list[Column]:
        return [
            F.expr(f"floor(({block} - {offset}) / {_TILE_BLOCKS})")
            for block, offset in zip(_BLOCK_COLUMNS, block_offsets)
        ]

    # Assign a query to its corner's tile, and replicate a candidate to the tiles of all corners that probe its block.
    offsets = list(product((0, 1), repeat=len(_BLOCK_COLUMNS)))
    num_tasks = _TILE_HEADROOM * _task_count_for_pairs(
        queries.sparkSession, candidate_count * len(offsets) * _MAX_BLOCK_ROWS
    )
    queries = distribute_to_tasks(
        grid.corners(queries), [tile_key(offsets[0])], num_tasks
    ).drop(*_BLOCK_COLUMNS)
    candidates = distribute_to_tasks(offers, map(tile_key, offsets), num_tasks).drop(
        *_BLOCK_COLUMNS
    )
    return repartitioned_join(
        grid.probes(queries),
        _prefix_candidate_columns(grid.offers(candidates)),
        _BLOCK_COLUMNS,
    )


def _pairs(
    sites: DataFrame, offers: DataFrame, crowded: Stored, grid: _SpaceTimeGrid
) -> DataFrame:
    """Join each site to the candidates it must be compared with. Candidate columns are prefixed with ``their_``."""
    probes = grid.probes(sites)
    num_tasks = _estimate_task_count(probes, crowded)
    offers = _prefix_candidate_columns(offers)

    def explode_spans(df: DataFrame, spans_sql: str) -> DataFrame:
        span = F.expr(f"explode(IF(count IS NULL, array(0), {spans_sql}))")
        return (
            lookup(df, crowded, _BLOCK_COLUMNS).withColumn("span", span).drop("count")
        )

    candidate_spans = ", ".join(
        f"(their_day - pmod(their_day, {days})) * {_SPAN_ID_MULTIPLIER} + {days}"
        for days in _SPAN_DAYS
    )
    # The span pattern repeats with the period of the longest span, so precompute it for each day of that cycle.
    patterns = ", ".join(
        f"array({str(_covering_spans(day - grid.lookback_days, day))[1:-1]})"
        for day in range(_SPAN_DAYS[0])
    )
    phase = f"pmod(day, {_SPAN_DAYS[0]})"
    lookback_spans = f"transform(array({patterns})[{phase}], span -> (day - {phase}) * {_SPAN_ID_MULTIPLIER} + span)"
    return block_join(
        explode_spans(probes, lookback_spans),
        explode_spans(offers, f"array({candidate_spans})"),
        [*_BLOCK_COLUMNS, "span"],
        tasks=num_tasks,
    )


def _prefix_candidate_columns(offers: DataFrame) -> DataFrame:
    return offers.withColumnsRenamed(
        {
            name: f"their_{name}"
            for name in offers.drop(*_BLOCK_COLUMNS, TASK_COLUMN).columns
        }
    )


def _estimate_task_count(probes: DataFrame, crowded: Stored) -> int:
    """Estimate the task count from an upper bound on the number of pairs, with at least one task per core."""
    block_rows = F.coalesce("count", F.lit(_MAX_BLOCK_ROWS))
    (max_pairs,) = (
        lookup(probes, crowded, _BLOCK_COLUMNS).agg(F.sum(block_rows)).first()
    )
    return _task_count_for_pairs(probes.sparkSession, max_pairs or 0)


def _task_count_for_pairs(spark: SparkSession, pairs: int) -> int:
    return max(
        math.ceil(pairs / _PAIRS_PER_TASK), spark.sparkContext.defaultParallelism
    )


def _covering_spans(start: int, stop: int) -> list[int]:
    """Return the IDs of the fewest aligned spans that exactly cover the days in ``[start, stop)``."""
    spans = []
    while start < stop:
        days = next(
            days for days in _SPAN_DAYS if start % days == 0 and start + days <= stop
        )
        spans.append(start * _SPAN_ID_MULTIPLIER + days)
        start += days
    return spans


def _nearest(pairs: DataFrame, grid: _SpaceTimeGrid, count: int) -> DataFrame:
    """Collect each query's nearest candidates. Same-site pairs have a null distance and only ensure it gets a row."""
    range_conditions = (
        f"their_{axis} >= {axis} + {lower}D AND their_{axis} <= {axis} + {upper}D"
        for axis, (lower, upper) in grid.reach().items()
    )
    same_point = " AND ".join(f"their_{axis} = {axis}" for axis in COORDINATES)
    pairs = pairs.filter(
        " AND ".join([f"(their_day < day OR {same_point})", *range_conditions])
    )
    metres = haversine_distance_m(
        *map(F.col, ["latitude", "longitude", "their_latitude", "their_longitude"])
    )
    distance = F.when(
        F.col("their_day") < F.col("day"), F.floor(metres + 0.5).cast("int")
    )
    with_distance = with_columns_once(pairs, {"distance_m": distance})
    within_radius = with_distance.filter(
        F.isnull("distance_m") | (F.col("distance_m") <= grid.radius_m)
    )
    query_keys = (
        [*_QUERY_COLUMNS, TASK_COLUMN]
        if TASK_COLUMN in pairs.columns
        else _QUERY_COLUMNS
    )
    top_pairs = top_per_group(
        within_radius,
        query_keys,
        [F.asc_nulls_last("distance_m"), "their_row_id"],
        count,
        "rank",
    )
    comparable = F.when(
        F.isnotnull("distance_m"), F.struct("distance_m", "their_row_id", "their_ppsf")
    )
    # Collect over a window to reuse the existing sort order. An aggregate would sort again in its own buffers.
    collected = top_pairs.withColumn(
        "nearest", F.collect_list(comparable).over(Window.partitionBy(*query_keys))
    )
    return collected.filter("rank = 1").select(
        *_QUERY_COLUMNS, F.sort_array("nearest").alias("nearest")
    )
