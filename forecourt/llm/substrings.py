"""Remove long duplicate spans of text using a compacted de Bruijn graph.

Each window of k words is an edge from the node for its first k - 1 words to the node for its last
k - 1, and a document is a walk through this graph. The steps are:

1. Filter out edges whose minimizers show they cannot repeat. This shuffles a tenth of the data that
   counting every edge would, and reduces documents to shorter *walks*. Identical walks are
   deduplicated and added to the graph once, with an occurrence count.
2. Find *junctions*: nodes whose visits do not all share the same incoming and outgoing edge.
3. Join the junctions to the visits to split walks into non-branching *paths*. Every occurrence of
   an edge lies in an occurrence of the same path, so a path represents all of its edges.
4. Verify each occurrence by reading the words at its source offsets. A path is repeated only if the
   same words appear in two locations, so a 64-bit hash collision never removes text.

No step holds more than one document, regardless of how often a span repeats. Words are split on
ASCII whitespace and compared without normalization.
"""

import re
from collections.abc import Iterator
from functools import partial
from hashlib import blake2b
from itertools import compress, pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.documents import (
    ROW_KEY,
    disable_broadcast,
    row_key,
    text_or_empty,
    join_document_results,
)
from forecourt.llm.sieve import recurring_hashes
from forecourt.llm.tasks import map_chunks, text_bytes, make_text_udf
from forecourt.llm.words import WindowHasher, coverage_mask, word_hashes
from forecourt.operators.skew import with_group_totals
from forecourt.scratch import checkpoint_to_parquet

_BYTES_PER_WORD = 5
_WINDOW_BATCH_SIZE = 65_536
_WORD_WITH_SPACE = re.compile(rb"\S+\s*")


def remove_repeated_spans(documents: DataFrame, window: int = 35) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that also occurs elsewhere.

    All occurrences are removed, including those within one document. Duplicates are detected on
    the original input. Adds ``n_words`` (before removal) and ``n_removed``. Remaining words keep
    their trailing whitespace, and text without duplicates is unchanged, even if null or empty.
    Each row is a separate document: ids may be null or non-unique, and duplicate rows count as
    repeated text.
    """
    spans = _find_repeated_paths(documents, window).groupBy(ROW_KEY)
    bounds = F.flatten(F.collect_set(F.array("start", "end"))).alias("bounds")
    spans = checkpoint_to_parquet(spans.agg(bounds))
    remove_spans_udf = make_text_udf(
        "n_words long, n_removed long, rest string", _remove_spans
    )

    def build_columns(doc_bounds: Column) -> dict[str, Column]:
        result = remove_spans_udf(text_bytes(), doc_bounds)
        counts = {name: result[name] for name in ("n_words", "n_removed")}
        return {"text": F.coalesce(result["rest"], "text"), **counts}

    return join_document_results(documents, spans, build_columns)


def repeated_spans(documents: DataFrame, window: int = 35) -> DataFrame:
    """Return ``doc_id``, ``start``, ``end`` and ``path`` for each occurrence of a repeated path.

    Word offsets are zero-based and ``end`` is exclusive. Occurrences of the same words share a
    ``path``. Paths that meet at a junction overlap by ``window`` - 1 words.
    """
    paths = _find_repeated_paths(documents, window)
    return paths.select(
        f"{ROW_KEY}.doc_id", "start", "end", F.hex("path").alias("path")
    )


def _find_repeated_paths(documents: DataFrame, window: int) -> DataFrame:
    if window < 2:
        raise ValueError("window must be at least 2 words")
    occurrences = checkpoint_to_parquet(_find_candidate_walks(documents, window))
    walks = occurrences.groupBy("digest").agg(
        F.first("words").alias("words"), F.count("*").alias("copies")
    )
    walks = checkpoint_to_parquet(
        walks.withColumn("walk", F.monotonically_increasing_id())
    )

    junctions = disable_broadcast(checkpoint_to_parquet(_find_junctions(walks, window)))
    split_udf = make_text_udf(
        "array<struct<first:long,last:long,path:binary>>",
        partial(_split_at_junctions, window),
    )
    paths = walks.join(junctions, "walk", "left")
    paths = checkpoint_to_parquet(
        paths.select("digest", "copies", F.inline(split_udf("words", "junctions")))
    )
    verified_df = with_group_totals(
        paths, ["path"], having=F.sum("copies") > 1
    ).groupBy("digest")
    verified_df = verified_df.agg(
        F.collect_list(F.struct("first", "last", "path")).alias("own")
    )

    # Propagate each walk's verified paths to all of its occurrences, even for heavily skewed keys.
    union_df = occurrences.drop("words").unionByName(
        checkpoint_to_parquet(verified_df), allowMissingColumns=True
    )
    enriched_df = with_group_totals(
        union_df, ["digest"], {"paths": F.first("own", ignorenulls=True)}
    )
    start = F.col("start")
    return (
        enriched_df.filter(start.isNotNull())
        .select(ROW_KEY, start, F.inline("paths"))
        .withColumns(
            {"start": start + F.col("first"), "end": start + F.col("last") + 1}
        )
    )


def _find_candidate_walks(documents: DataFrame, window: int) -> DataFrame:
    """Return location, ``words`` and ``digest`` for each run of edges with repeated minimizers."""
    owner_id = F.coalesce(
        F.col("doc_id").cast("long"), F.xxhash64(text_or_empty())
    ).alias("owner")
    texts = documents.select(text_bytes(), owner_id, row_key())
    estimated_words = (
        texts.agg(F.sum(F.length("text"))).first()[0] or 0
    ) / _BYTES_PER_WORD

    seed_hasher = WindowHasher((window + 1) // 2)
    seeds_per_edge = window - seed_hasher.width + 1
    candidates = recurring_hashes(
        texts.select("text", "owner"),
        partial(_compute_minimizers, seed_hasher, seeds_per_edge),
        expected_hashes=2 * estimated_words / (seeds_per_edge + 1),
        details=("start", "end"),
    )
    bounds = F.flatten(F.collect_set(F.array("start", "end"))).alias("bounds")
    candidates = disable_broadcast(
        checkpoint_to_parquet(candidates.groupBy("owner").agg(bounds))
    )

    return_type = "array<struct<start:long,words:binary,digest:binary>>"
    merge_udf = make_text_udf(return_type, partial(_merge_edge_ranges, window))
    return texts.join(candidates, "owner").select(
        ROW_KEY, F.inline(merge_udf("text", "bounds"))
    )


def _find_junctions(walks: DataFrame, window: int) -> DataFrame:
    """Return the junction offsets for each walk."""
    visits = map_chunks(
        walks.select("words", "walk"),
        "node long, passage long, offset int, walk long",
        partial(_iter_node_visits, WindowHasher(window - 1)),
    )
    junction_visits = with_group_totals(
        visits, ["node"], having=F.min("passage") != F.max("passage")
    )
    return junction_visits.groupBy("walk").agg(
        F.collect_list("offset").alias("junctions")
    )


def _compute_minimizers(
    seeds: WindowHasher, seeds_per_edge: int, text: bytes
) -> tuple[np.ndarray, ...]:
    """Return each minimizer and its edge range. An edge's minimizer is its smallest seed hash."""
    hashes = seeds(text.split())
    n_edges = len(hashes) - seeds_per_edge + 1
    if n_edges < 1:
        return hashes[:0], np.empty(0, np.int64), np.empty(0, np.int64)
    edge_seeds = sliding_window_view(hashes, seeds_per_edge)
    batches = (
        edge_seeds[i : i + _WINDOW_BATCH_SIZE]
        for i in range(0, n_edges, _WINDOW_BATCH_SIZE)
    )
    minimizer_idx = np.concatenate(
        [batch.argmin(axis=1) for batch in batches]
    ) + np.arange(n_edges)
    bounds = np.concatenate(
        [[0], np.flatnonzero(minimizer_idx[1:] != minimizer_idx[:-1]) + 1, [n_edges]]
    )
    return hashes[minimizer_idx[bounds[:-1]]], bounds[:-1], bounds[1:]


def _merge_edge_ranges(
    window: int, text: bytes, bounds: list[int]
) -> list[tuple[int, bytes, bytes]]:
    """Merge adjacent or overlapping edge ranges and return (start, words, digest) for each."""
    words = text.split()
    edge_mask = coverage_mask(
        max(0, len(words) - window + 1), bounds[::2], bounds[1::2]
    )
    merged = np.flatnonzero(np.diff(edge_mask, prepend=False, append=False)).reshape(
        -1, 2
    )
    walks = [
        (start, b" ".join(words[start : end + window - 1]))
        for start, end in merged.tolist()
    ]
    return [(start, walk, _digest(walk)) for start, walk in walks]


def _iter_node_visits(
    nodes: WindowHasher, chunks: Iterator[list[list]]
) -> Iterator[list[np.ndarray]]:
    """Yield the nodes each walk visits, with a hash of the preceding and following words."""
    padding = np.zeros(1, np.uint64)

    def compute_visits(words: bytes, walk: int) -> tuple[np.ndarray, ...]:
        hashes = word_hashes(words.split())
        prev_hashes = np.concatenate([padding, hashes[: -nodes.width]])
        next_hashes = np.concatenate([hashes[nodes.width :], padding])
        node_ids = nodes.combine(hashes).view(np.int64)
        context_hashes = (3 * prev_hashes + next_hashes).view(np.int64)
        return (
            node_ids,
            context_hashes,
            np.arange(len(node_ids), dtype=np.int32),
            np.full(len(node_ids), walk),
        )

    for chunk in chunks:
        yield [
            np.concatenate(column)
            for column in zip(*map(compute_visits, *chunk), strict=True)
        ]


def _split_at_junctions(
    window: int, walk: bytes, junctions: list[int] | None
) -> list[tuple[int, int, bytes]]:
    """Split a walk at its junctions; return each path's first and last word offsets and digest."""
    words = walk.split()
    split_points = sorted({0, *(junctions or ()), len(words) - window + 1})
    spans = (
        (first, end_node + window - 2) for first, end_node in pairwise(split_points)
    )
    return [
        (first, last, _digest(b" ".join(words[first : last + 1])))
        for first, last in spans
    ]


def _digest(words: bytes) -> bytes:
    return blake2b(words, digest_size=16).digest()


def _remove_spans(
    text: bytes, bounds: list[int] | None
) -> tuple[int, int, bytes | None]:
    """Return the total and removed word counts and the remaining text (None if unchanged)."""
    if not bounds:
        return len(text.split()), 0, None
    words = _WORD_WITH_SPACE.findall(text)
    is_removed = coverage_mask(len(words), bounds[::2], bounds[1::2])
    return (
        len(words),
        int(is_removed.sum()),
        b"".join(compress(words, (~is_removed).tolist())).rstrip(),
    )
