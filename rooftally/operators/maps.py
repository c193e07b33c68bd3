"""Map layers on a regular grid. The region and the cell size bound the number of cells."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rooftally.functions.geo import MARKET_BBOX, BoundingBox
from rooftally.functions.numbers import safe_divide
from rooftally.operators.records import select_typed
from rooftally.plans.checkpoints import materialise
from rooftally.plans.components import connected_components
from rooftally.plans.joins import lookup
from rooftally.plans.quantiles import median, summarise
from rooftally.schema import COORDINATES

CELLS_PER_DEGREE = 16

_CELL_COLUMNS = ["cell_x", "cell_y"]

# Adjacency is symmetric, so four of a cell's eight neighbours are enough to generate every edge.
_FORWARD_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def price_grid(
    sales: DataFrame,
    cells_per_degree: int = CELLS_PER_DEGREE,
    region: BoundingBox = MARKET_BBOX,
) -> DataFrame:
    """Compute the count, median price and median price per square foot of positively priced sales in each cell."""
    priced_sales = select_typed(
        sales, "close_price", "living_area", *COORDINATES
    ).filter("close_price > 0")
    gridded_sales = _assign_grid_cells(priced_sales, cells_per_degree, region).select(
        *_CELL_COLUMNS,
        "close_price",
        safe_divide("close_price", "living_area").alias("ppsf"),
    )
    measures = {
        "sale_count": F.count("*"),
        "median_close_price": median("close_price"),
        "median_ppsf": median("ppsf"),
    }
    return summarise(gridded_sales, _CELL_COLUMNS, measures)


def sales_hotspots(
    sales: DataFrame,
    min_ratio_to_mean: float = 2,
    cells_per_degree: int = CELLS_PER_DEGREE,
    region: BoundingBox = MARKET_BBOX,
) -> DataFrame:
    """Cluster cells with at least ``min_ratio_to_mean`` times the mean sale count into hotspots.

    Dense cells that share a side or corner form one hotspot, identified by its lowest ``(cell_x, cell_y)``.
    """
    gridded_sales = _assign_grid_cells(
        select_typed(sales, *COORDINATES), cells_per_degree, region
    )
    cells = materialise(
        gridded_sales.groupBy(*_CELL_COLUMNS).agg(F.count("*").alias("sale_count")),
        sales=F.sum("sale_count"),
    )
    is_dense = F.col("sale_count") * cells.rows >= min_ratio_to_mean * (
        cells.figures["sales"] or 0
    )
    dense_cells = cells.frame.filter(is_dense).withColumn(
        "node", F.struct(*_CELL_COLUMNS)
    )

    neighbours = (
        F.expr(f"struct(cell_x + {dx} AS cell_x, cell_y + {dy} AS cell_y)")
        for dx, dy in _FORWARD_NEIGHBOUR_OFFSETS
    )
    candidate_edges = dense_cells.select(
        F.col("node").alias("a"), F.explode(F.array(*neighbours)).alias("b")
    )
    edges = lookup(
        candidate_edges,
        cells.derive(dense_cells.select(F.col("node").alias("b"))),
        ["b"],
        "left_semi",
    )

    hotspot_window = Window.partitionBy(F.coalesce("component", "node"))
    first_cell = F.min("node").over(hotspot_window)
    return lookup(dense_cells, connected_components(edges), ["node"]).select(
        *_CELL_COLUMNS,
        "sale_count",
        first_cell["cell_x"].alias("hotspot_x"),
        first_cell["cell_y"].alias("hotspot_y"),
        F.count("*").over(hotspot_window).alias("hotspot_cells"),
        F.sum("sale_count").over(hotspot_window).alias("hotspot_sales"),
    )


def _assign_grid_cells(
    sales: DataFrame, cells_per_degree: int, region: BoundingBox
) -> DataFrame:
    cell_indices = (
        F.floor(F.col(axis) * cells_per_degree).cast("int")
        for axis in ("longitude", "latitude")
    )
    return sales.filter(region.contains()).withColumns(
        dict(zip(_CELL_COLUMNS, cell_indices))
    )
