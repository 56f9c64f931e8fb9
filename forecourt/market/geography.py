"""Geographic distribution of listings."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.geo import grid_cell, has_valid_coordinates
from forecourt.functions.measures import average_price, total_listings
from forecourt.operators.aggregates import grouped_summary
from forecourt.operators.components import label_components
from forecourt.scratch import checkpoint


def geographic_activity(listings: DataFrame, cell_degrees: float = 0.5) -> DataFrame:
    """Return listing count and mean price per grid cell. In-range coordinates are used as is."""
    cells = listings.filter(has_valid_coordinates("latitude", "longitude")).groupBy(
        grid_cell("latitude", cell_degrees).alias("lat_cell"),
        grid_cell("longitude", cell_degrees).alias("lon_cell"),
    )
    return cells.agg(total_listings(), average_price())


def market_hotspots(listings: DataFrame, cell_degrees: float = 0.125) -> DataFrame:
    """Find hotspots: connected components of dense grid cells that share a side or corner.

    A cell is dense if its listing count is at least the mean over non-empty cells. A hotspot is
    identified by its southernmost cell, with ties going to the westernmost. The grid does not wrap
    at the antimeridian.
    """
    cells = checkpoint(geographic_activity(listings, cell_degrees))
    count = F.col("total_listings")
    dense_cells = cells.filter(count >= cells.agg(F.avg(count)).scalar())

    # Cell ids are row-major, padded so that the end of one row is not adjacent to the next's start.
    row_stride = math.ceil(360 / cell_degrees) + 4
    cell_id = F.col("lat_cell").cast("bigint") * row_stride + F.col("lon_cell")
    # Collapse each contiguous run of cells in a grid row into one node to shrink the graph.
    row_window = Window.partitionBy("lat_cell").orderBy("lon_cell")
    continues_run = F.lag("lon_cell").over(row_window).eqNullSafe(F.col("lon_cell") - 1)
    run_id = F.max(F.when(~continues_run, cell_id)).over(row_window)
    dense_cells = checkpoint(
        dense_cells.withColumns({"cell_id": cell_id, "stretch": run_id})
    )

    north_cell_id = F.col("cell_id") + row_stride
    north_neighbours = dense_cells.select(
        F.col("stretch").alias("southern_stretch"),
        F.explode(F.sequence(north_cell_id - 1, north_cell_id + 1)).alias("cell_id"),
    )
    edges = north_neighbours.join(dense_cells, "cell_id").select(
        "southern_stretch", "stretch"
    )

    hotspots = grouped_summary(
        label_components(dense_cells, "stretch", edges, "hotspot"),
        ["hotspot"],
        first=F.min(F.struct("lat_cell", "lon_cell")),
        cell_count=F.count("*"),
        average_price=F.sum(count * F.col("average_price")) / F.sum(count),
        total_listings=F.sum(count),
    )
    return hotspots.select("first.*", "cell_count", "total_listings", "average_price")
