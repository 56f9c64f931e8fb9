"""Connected components of an undirected graph.

Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
and Beyond" (2014). The edge count never grows, and the number of iterations is polylogarithmic in
the size of a component, regardless of its diameter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.joins import lookup_join
from forecourt.operators.rows import explode_rows
from forecourt.operators.skew import with_group_totals
from forecourt.scratch import checkpoint_to_parquet


def label_components(
    nodes: DataFrame, node_col: str, edges: DataFrame, label_col: str
) -> DataFrame:
    """Add ``label_col`` with the minimum node id in each node's component, possibly its own."""
    roots = component_roots(edges).toDF(node_col, label_col)
    return lookup_join(nodes, roots, [node_col]).withColumn(
        label_col, F.coalesce(label_col, node_col)
    )


def component_roots(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the minimum node id in its component.

    ``edges`` has two columns of node ids. Edge direction, duplicates and self-loops are ignored.
    """
    endpoint_cols = edges.columns
    canonical_edges = edges.select(
        F.greatest(*endpoint_cols).alias("high"), F.least(*endpoint_cols).alias("low")
    )
    canonical_edges = checkpoint_to_parquet(
        canonical_edges.filter(F.col("high") != F.col("low")).distinct()
    )
    while not _is_star_forest(canonical_edges):
        canonical_edges = checkpoint_to_parquet(
            _small_star(checkpoint_to_parquet(_large_star(canonical_edges)))
        )
    return canonical_edges.toDF("node", "root")


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    high, low = F.col("high"), F.col("low")
    return edges.select(
        explode_rows({"node": high, "other": low}, {"node": low, "other": high})
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_node_agg = {"low": F.min(F.least("node", "other"))}
    neighbours = with_group_totals(_symmetrise_edges(edges), ["node"], min_node_agg)
    return neighbours.filter(F.col("other") > F.col("node")).select(
        F.col("other").alias("high"), "low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    source_node = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    edges_with_min = with_group_totals(edges, ["high"], {"lowest": F.min("low")})
    return edges_with_min.select(
        source_node.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    is_unconverged = F.bool_or(F.col("other") < F.col("node")) & (F.count("*") > 1)
    node_status = (
        _symmetrise_edges(edges).groupBy("node").agg(is_unconverged.alias("open"))
    )
    return node_status.filter("open").isEmpty()
