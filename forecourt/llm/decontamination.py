"""Detect and remove training documents that overlap with a benchmark, using suffix arrays.

Each task splits its documents into shards of a few megabytes, builds a suffix array per shard, and
binary-searches it for every suffix of the benchmark. The corpus is never shuffled. Text is
tokenized with ``forecourt.llm.words.split_plain``, and words are compared exactly, not by hash.

The benchmark is broadcast in blocks, each checked to hold at most twice ``block_bytes``, excluding
its longest item. Each additional block costs another pass over the corpus but does not change the
result.
"""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import repeat

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from forecourt.llm.documents import (
    ROW_KEY,
    row_key,
    with_struct_fields,
    join_document_results,
)
from forecourt.llm.suffix_array import SENTINEL, SuffixArray
from forecourt.llm.tasks import broadcast, make_chunk_udf, text_bytes
from forecourt.llm.words import split_plain
from forecourt.operators.rows import unused_column_name
from forecourt.scratch import checkpoint_to_parquet

_BLOCK_BYTES = 16 * 1024 * 1024
_MATCH_TYPE = "struct<start:long,length:long,item_id:string,item_start:long>"
_MATCH_RESULT_SCHEMA = f"n_words long, matches array<{_MATCH_TYPE}>"


def find_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_bytes: int = _BLOCK_BYTES,
) -> DataFrame:
    """Add ``n_words`` and ``matches``, the maximal exact matches against benchmark items.

    ``benchmark`` has ``item_id`` and ``text`` columns. A match spans at least ``window`` words, or
    the entire item if it is shorter. Each match has its ``start`` in the document, its ``length``,
    the ``item_id`` as a string and the ``item_start``. Lengths and zero-based offsets are in words.
    Matches are sorted and may overlap.

    Null or empty text on either side has no words and matches nothing. Each document row is
    processed independently of its id. Items are deduplicated, and ``item_id`` may be null.
    """
    result_col = unused_column_name(documents, "_found")
    result_df = _search(documents, benchmark, window, block_bytes, result_col)
    return with_struct_fields(result_df, F.col(result_col)).drop(result_col)


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_bytes: int = _BLOCK_BYTES,
) -> DataFrame:
    """Drop the documents matched by ``find_benchmark_matches`` and return the rest unchanged."""
    result_col = unused_column_name(documents, "_found")
    result_df = _search(documents, benchmark, window, block_bytes, result_col)
    return result_df.filter(F.size(F.col(result_col)["matches"]) == 0).drop(result_col)


def count_matched_words(matches: Column) -> Column:
    """Count the words in a document that are covered by at least one match."""

    def merge_match(acc: Column, match: Column) -> Column:
        end = F.greatest(acc["end"], match["start"] + match["length"])
        newly_covered = end - F.greatest(acc["end"], match["start"])
        return F.struct((acc["hit"] + newly_covered).alias("hit"), end.alias("end"))

    initial_value = F.struct(
        *(F.lit(0).cast("long").alias(name) for name in ("hit", "end"))
    )
    return F.aggregate(matches, initial_value, merge_match)["hit"]


def longest_item_matches(matched_df: DataFrame) -> DataFrame:
    """Return each leaked item's match count and its longest match across all shards.

    Takes the output of ``find_benchmark_matches``. Ties are broken by lowest id, then position.
    """
    matches = matched_df.select("doc_id", F.inline("matches"))
    location = F.struct("doc_id", "start", "item_start", "length")
    longest = F.min_by(location, F.struct(-F.col("length"), location)).alias("longest")
    item_stats = matches.groupBy("item_id").agg(
        F.count("*").alias("n_matches"), longest
    )
    return item_stats.select("item_id", "n_matches", "longest.*")


def _search(
    documents: DataFrame, benchmark: DataFrame, window: int, block_bytes: int, name: str
) -> DataFrame:
    """Add a struct column ``name`` with the word count and the matches from all blocks."""
    if window < 1:
        raise ValueError("window must be at least 1 word")
    items = benchmark.select(F.col("item_id").cast("string"), text_bytes())
    items = items.filter(F.length("text") > 0).distinct()
    num_blocks = _choose_num_blocks(items, block_bytes)

    def broadcast_block(block_id: int) -> Broadcast:
        block_items = items.filter(_assign_block(num_blocks) == block_id)
        return broadcast(documents.sparkSession, _Block(block_items.collect(), window))

    def search_block(block_bc: Broadcast) -> Column:
        return make_chunk_udf(
            _MATCH_RESULT_SCHEMA, lambda texts: block_bc.value.search(texts)
        )(text_bytes())

    def checkpoint_matches(block_id: int) -> DataFrame:
        block_bc = broadcast_block(block_id)
        matches_df = documents.select(
            row_key(), F.explode_outer(search_block(block_bc)["matches"]).alias("match")
        )
        checkpointed_df = checkpoint_to_parquet(
            matches_df.filter(F.col("match").isNotNull())
        )
        block_bc.unpersist()
        return checkpointed_df

    first_result = search_block(broadcast_block(0))
    if num_blocks == 1:
        return documents.withColumn(name, first_result)

    def merge_results(other_matches: Column) -> dict[str, Column]:
        matches = F.array_union(
            first_result["matches"], F.coalesce(other_matches, F.array())
        )
        return {name: first_result.withField("matches", F.sort_array(matches))}

    other_matches_df = reduce(
        DataFrame.union, map(checkpoint_matches, range(1, num_blocks))
    )
    return join_document_results(
        documents,
        other_matches_df.groupBy(ROW_KEY).agg(F.collect_set("match")),
        merge_results,
    )


def _choose_num_blocks(items: DataFrame, block_bytes: int) -> int:
    """Estimate the block count from the total size, then double it until no block is oversized."""
    size = F.length("text") + F.coalesce(F.octet_length("item_id"), F.lit(0))
    num_blocks = max(
        1, math.ceil((items.agg(F.sum(size)).first()[0] or 0) / block_bytes)
    )
    is_oversized = (F.sum(size) - F.max(size) > 2 * block_bytes).alias("is_over")
    while (
        num_blocks > 1
        and items.groupBy(_assign_block(num_blocks))
        .agg(is_oversized)
        .filter("is_over")
        .count()
    ):
        num_blocks *= 2
    return num_blocks


def _assign_block(blocks: int) -> Column:
    return F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))


class _Block:
    """Benchmark items encoded as one sequence of word ids, with a sentinel after each item."""

    def __init__(self, items: Sequence[Row], window: int) -> None:
        self._ids = [item_id for item_id, _ in items]
        self._numbers: dict[bytes, int] = {}
        word_ids, min_lengths, starts = [], [], []
        for _, text in items:
            words = split_plain(bytes(text))
            min_length = min(window, len(words))
            starts.append(len(word_ids))
            word_ids += [
                self._numbers.setdefault(word, len(self._numbers) + 1) for word in words
            ]
            word_ids.append(SENTINEL)
            min_lengths += [min_length] * (len(words) - min_length + 1) + [
                0
            ] * min_length
        self._words, self._least, self._starts = (
            np.array(values, np.int32) for values in (word_ids, min_lengths, starts)
        )

    def search(self, texts: list[bytes]) -> list[tuple[int, list[tuple]]]:
        """Index the texts as one shard and return each text's word count and matches."""
        encoded_texts = [self._number(text) for text in texts]
        sizes = np.array([len(word_ids) for word_ids in encoded_texts])
        starts = np.cumsum(sizes) - sizes
        suffix_array = SuffixArray(np.concatenate(encoded_texts))
        shard_pos, block_pos, lengths = suffix_array.maximal_matches(
            self._words, self._least
        ).T
        doc_idx = np.searchsorted(starts, shard_pos, "right") - 1
        item_idx = np.searchsorted(self._starts, block_pos, "right") - 1

        matches = [set() for _ in texts]
        columns = (
            doc_idx,
            shard_pos - starts[doc_idx],
            lengths,
            item_idx,
            block_pos - self._starts[item_idx],
        )
        for row, start, length, index, item_start in np.column_stack(columns).tolist():
            matches[row].add((start, length, self._ids[index], item_start))
        sorted_matches = (
            sorted(doc_matches, key=_nulls_first_key) for doc_matches in matches
        )
        return list(zip((sizes - 1).tolist(), sorted_matches, strict=True))

    def _number(self, text: bytes) -> np.ndarray:
        """Encode a text as word ids. Sentinels stop matches at unknown words and at the end."""
        words = split_plain(text)
        words.append(b"")
        return np.fromiter(
            map(self._numbers.get, words, repeat(SENTINEL)), np.int32, len(words)
        )


def _nulls_first_key(match: tuple) -> list[tuple]:
    return [(value is not None, value) for value in match]
