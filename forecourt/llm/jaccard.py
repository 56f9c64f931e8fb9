"""Exact Jaccard similarity self-join on word shingles, using PartEnum signatures.

Signatures group candidates into neighbourhoods, where exact set intersections verify them. Pairs
are never materialised: each task emits a minimal set of connecting links, or per-document counts.

Grouping first compares documents within each block. This fully resolves small neighbourhoods and
connects most of a large one. Cross-block pairs are then compared in tiles, skipping those already
connected. The cost is therefore linear for large groups of near-duplicates or of documents that
only share a template, and quadratic only in documents just below the similarity threshold.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.documents import disable_broadcast, with_struct_fields
from forecourt.llm.neighbourhoods import (
    find_neighbourhoods,
    assign_cells,
    assign_tiles,
    prune_unmatchable_members,
)
from forecourt.llm.shingles import OverlapCounter, Similarity
from forecourt.llm.tasks import text_bytes
from forecourt.operators.components import component_roots
from forecourt.operators.rows import unused_column_name
from forecourt.operators.skew import with_group_totals
from forecourt.scratch import checkpoint_to_parquet

_LINKABLE_FILTER = "doc_id IS NOT NULL AND n_shingles > 0"
_LINKS_PER_TASK = 1_000_000


def near_duplicate_groups(
    documents: DataFrame, similarity: Similarity = Similarity(), block_size: int = 128
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each row.

    ``component_id`` is the smallest id in the document's connected component, including its own.
    Rows that share an id are versions of one document, and a link to any version counts. Rows with
    a null id have no links and a null component. Texts are compared without truncation.
    ``block_size`` is the approximate number of documents per block and does not affect the result.
    """
    shingle_sets = _summarize_shingle_sets(documents, similarity)
    labelled = _with_component_label(
        shingle_sets,
        _find_component_roots(documents, shingle_sets, similarity, block_size),
    )
    return labelled.select("doc_id", "n_shingles", F.col("label").alias("component_id"))


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity(), block_size: int = 128
) -> DataFrame:
    """Keep only the rows with the smallest id in each group from ``near_duplicate_groups``."""
    roots = _find_component_roots(
        documents,
        _summarize_shingle_sets(documents, similarity),
        similarity,
        block_size,
    )
    duplicate_id_col = unused_column_name(documents, "_duplicate")
    duplicates = disable_broadcast(roots.select(F.col("node").alias(duplicate_id_col)))
    return documents.join(
        duplicates, F.col("doc_id") == F.col(duplicate_id_col), "anti"
    )


def count_links(
    documents: DataFrame, similarity: Similarity = Similarity(), block_size: int = 128
) -> DataFrame:
    """Return each row's ``doc_id`` and ``n_links``, the number of other rows similar to it.

    Rows with a null id or no words have no links and are not counted by other rows. Exact
    duplicates add no comparisons, but unlike grouping, counting must compare every pair in a group
    of distinct near-duplicates.
    """
    shingle_sets = _summarize_shingle_sets(documents, similarity)
    linkable = shingle_sets.filter(_LINKABLE_FILTER)
    neighbourhoods = find_neighbourhoods(documents, linkable, similarity, block_size)
    members, texts = prune_unmatchable_members(neighbourhoods, similarity)
    members = checkpoint_to_parquet(members.withColumn("label", F.col("doc_id")))

    digest_counts = linkable.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("rows")
    )
    pivots = members.groupBy("doc_id").agg(F.collect_list("pivot").alias("pivots"))
    texts = with_struct_fields(texts, similarity.describe(F.col("text")))
    texts = texts.join(digest_counts, ["doc_id", "digest"]).dropDuplicates(["digest"])
    texts = texts.join(pivots, "doc_id")
    count_tile_links = partial(_count_links_in_tile, similarity)
    cross_set_counts = _compare(
        assign_tiles(members), texts, count_tile_links, "digest binary, linked long"
    )

    # Each row links to the rows of similar shingle sets and to every other row with the same set.
    combined = linkable.select("doc_id", "digest").unionByName(
        cross_set_counts, allowMissingColumns=True
    )
    aggregations = {"n_links": F.sum(F.coalesce("linked", F.lit(1))) - 1}
    link_counts = with_group_totals(
        checkpoint_to_parquet(combined), ["digest"], aggregations
    ).filter("linked IS NULL")
    unlinkable = shingle_sets.filter(f"NOT ({_LINKABLE_FILTER})").select(
        "doc_id", F.lit(0)
    )
    return link_counts.select("doc_id", "n_links").union(unlinkable)


def _summarize_shingle_sets(documents: DataFrame, similarity: Similarity) -> DataFrame:
    summary = similarity.describe(text_bytes()).alias("set")
    shingle_sets = documents.select(F.col("doc_id").cast("long"), summary)
    return checkpoint_to_parquet(shingle_sets.select("doc_id", "set.*"))


def _find_component_roots(
    documents: DataFrame,
    shingle_sets: DataFrame,
    similarity: Similarity,
    block_size: int,
) -> DataFrame:
    """Map each non-root document to the smallest id in its connected component."""

    def merge_components(
        cells: DataFrame, texts: DataFrame, known_links: DataFrame
    ) -> DataFrame:
        links = _compare(
            cells,
            texts,
            partial(_find_links_in_cell, similarity),
            "node long, root long",
        )
        return component_roots(_compress_local_paths(links.union(known_links)))

    shingle_sets = shingle_sets.filter(_LINKABLE_FILTER)
    exact_duplicates = with_group_totals(
        shingle_sets, ["digest"], {"root": F.min("doc_id")}, F.count("*") > 1
    )
    neighbourhoods = find_neighbourhoods(
        documents, shingle_sets, similarity, block_size
    )
    blocks = assign_cells(neighbourhoods.members.withColumn("label", F.col("doc_id")))
    roots = merge_components(
        blocks, neighbourhoods.texts, exact_duplicates.select("doc_id", "root")
    )

    large_neighbourhoods = neighbourhoods._replace(
        members=neighbourhoods.members.filter("blocks > 1")
    )
    if large_neighbourhoods.members.isEmpty():
        return roots
    members, texts = prune_unmatchable_members(large_neighbourhoods, similarity)
    return merge_components(
        assign_tiles(checkpoint_to_parquet(_with_component_label(members, roots))),
        texts,
        roots,
    )


def _compress_local_paths(links: DataFrame) -> DataFrame:
    """Apply path compression within each task to reduce the number of global iterations."""

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered = [], 0
        for batch in batches:
            buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
            if (n_buffered := n_buffered + len(batch)) >= _LINKS_PER_TASK:
                yield _to_star_edges(np.hstack(buffer))
                buffer, n_buffered = [], 0
        if buffer:
            yield _to_star_edges(np.hstack(buffer))

    links = checkpoint_to_parquet(links)
    return links.coalesce(links.count() // _LINKS_PER_TASK + 1).mapInArrow(
        compress_partition, links.schema
    )


def _to_star_edges(links: np.ndarray) -> pa.RecordBatch:
    """Map each node in a 2 x N edge array to the smallest node in its connected component."""
    nodes, endpoints = np.unique(links.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(links.shape)
    roots = np.arange(len(nodes))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return pa.record_batch({"node": nodes, "root": nodes[roots]})


def _with_component_label(rows: DataFrame, roots: DataFrame) -> DataFrame:
    labelled = rows.join(
        disable_broadcast(roots.toDF("doc_id", "label")), "doc_id", "left"
    )
    return labelled.withColumn("label", F.coalesce("label", "doc_id"))


def _compare(
    cells: DataFrame,
    texts: DataFrame,
    compare: Callable[[pa.Table], pa.Table],
    returns: str,
) -> DataFrame:
    def compare_cell(cell: pa.Table) -> pa.Table:
        return compare(cell)

    cells_with_text = disable_broadcast(cells).join(texts, "doc_id")
    return cells_with_text.groupBy("pivot", "cell").applyInArrow(compare_cell, returns)


def _find_links_in_cell(similarity: Similarity, cell: pa.Table) -> pa.Table:
    """Link each label to the smallest label reachable through similar texts in the cell."""
    overlaps = OverlapCounter(
        [similarity.shingles(text) for text in cell["text"].to_pylist()]
    )
    labels = cell["label"].to_numpy()
    roots = labels.copy()
    for i in range(len(labels) - 1):
        later_roots = roots[i + 1 :]
        if (is_unconnected := later_roots != roots[i]).any():
            roots_to_merge = later_roots[
                is_unconnected & similarity.reached(*overlaps.with_later(i))
            ]
            if roots_to_merge.size:
                roots_to_merge = np.append(roots_to_merge, roots[i])
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return pa.table({"node": labels[roots < labels], "root": roots[roots < labels]})


def _count_links_in_tile(similarity: Similarity, tile: pa.Table) -> pa.Table:
    """Count each similar pair once, in its two blocks' tile under its smallest common pivot."""
    pivot = tile["pivot"][0].as_py()
    shingle_overlaps = OverlapCounter(
        [similarity.shingles(text) for text in tile["text"].to_pylist()]
    )
    pivot_overlaps = OverlapCounter(
        [[p for p in pivots if p <= pivot] for pivots in tile["pivots"].to_pylist()]
    )
    block, partner, row_counts = (
        tile[name].to_numpy() for name in ("block", "partner", "rows")
    )
    link_counts = np.zeros(len(row_counts), np.int64)
    for i in range(len(row_counts) - 1):
        belongs_to_tile = (block[i + 1 :] == partner[i]) & (
            pivot_overlaps.with_later(i)[0] == 1
        )
        matches = (
            i
            + 1
            + np.flatnonzero(
                belongs_to_tile & similarity.reached(*shingle_overlaps.with_later(i))
            )
        )
        link_counts[i] += row_counts[matches].sum()
        link_counts[matches] += row_counts[i]
    return pa.table({"digest": tile["digest"], "linked": link_counts})
