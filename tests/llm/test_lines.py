"""Tests for line deduplication against brute force, and for compaction of the line index's runs."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from forecourt.llm.line_index import LineIndex
from forecourt.llm.lines import deduplicate_lines
from tests.llm.corpus import (
    documents,
    collect_and_check_passthrough,
    lower,
    text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_tuples

BOILERPLATE_LINE = "Subscribe to our letter"


def brute_force_line_dedup(rows, min_documents):
    def normalise(line):
        return lower(line.strip(" \t\n\v\f\r"))

    def sort_key(doc_id):
        return doc_id is not None, doc_id

    docs_by_line = defaultdict(set)
    for doc_id, value in rows:
        for line in (value or "").split("\n"):
            docs_by_line[normalise(line)].add(sort_key(doc_id))
    owners = {
        k: max(ids)
        for k, ids in docs_by_line.items()
        if len(k) >= 20 and len(ids) >= min_documents
    }
    for doc_id, value in rows:
        lines = (value or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if owners.get(normalise(line), sort_key(doc_id)) == sort_key(doc_id)
        ]
        yield doc_id, len(lines), len(lines) - len(kept_lines), value and "\n".join(
            kept_lines
        )


@pytest.mark.parametrize(("batches", "min_documents"), [(1, 2), (4, 3)])
def test_line_dedup_matches_brute_force_for_any_batch_count(
    spark, as_if_large, batches, min_documents
):
    rng = random.Random(0)
    line_pool = [text(seed, 6) for seed in range(70)]
    line_pool += [
        BOILERPLATE_LINE,
        f"\t{BOILERPLATE_LINE.upper()} \r",
        "",
        "ü" * 19,
        "ü" * 20,
        "Ü" * 20,
    ] * 3
    rows = [
        (i - 9, "\n".join(rng.choices(line_pool, k=rng.randrange(1, 8))))
        for i in range(60)
    ]
    rows += [
        (70, None),
        (71, ""),
        (None, BOILERPLATE_LINE),
        (None, "x"),
        (5, f"second version\n{BOILERPLATE_LINE}\n"),
    ]
    rows += [(72, "only in this repeated row")] * 3 + [
        (-20, f"{BOILERPLATE_LINE}\nkept\n" * 30_000)
    ]

    corpus = with_conflicting_columns(documents(spark, rows))
    deduplicated = collect_and_check_passthrough(
        deduplicate_lines(corpus, min_documents=min_documents, batches=batches)
    )
    actual = Counter(
        (row.doc_id, row.n_lines, row.n_dropped, row.text) for row in deduplicated
    )
    assert actual == Counter(brute_force_line_dedup(rows, min_documents))


def test_persistent_index_retains_line_owners_across_batches(spark, tmp_path):
    def process_batch(*doc_ids):
        corpus = documents(spark, [(doc_id, BOILERPLATE_LINE) for doc_id in doc_ids])
        index = LineIndex(spark, str(tmp_path))
        return collect_tuples(
            deduplicate_lines(corpus, 20, 2, 1, index), "doc_id", "n_dropped"
        )

    assert process_batch(1, 2) == process_batch(1, 2) == [(1, 1), (2, 0)]
    assert process_batch(3) == [(3, 1)]


def test_index_runs_are_compacted_by_level_and_not_shuffled_in_joins(
    spark, tmp_path, as_if_large
):
    def make_batch(batch_id):
        line_hash = F.col("id").cast("string").cast("binary").alias("line_hash")
        return spark.range(10 * batch_id, 10 * batch_id + 15).select(
            line_hash, F.lit(batch_id).alias("doc_id")
        )

    tables_before = spark.catalog.listTables()
    (tmp_path / "level3-batches0to7-buckets5-dead").mkdir()
    index = LineIndex(spark, str(tmp_path), fanout=2)
    levels = []
    for batch_id in range(5):
        index.add(make_batch(batch_id))
        levels.append([run.level for run in index.runs()])
    assert levels == [[0], [1], [1, 0], [2], [2, 0]]
    owners = sorted(
        (int(line), owner) for line, owner in collect_tuples(index.entries())
    )
    assert owners == [(line, max(0, (line - 5) // 10)) for line in range(55)]
    assert spark.catalog.listTables() == tables_before

    plan = get_physical_plan(
        make_batch(0).join(index._read(index.runs()[0]), "line_hash", "anti")
    )
    assert "SortMergeJoin" in plan and plan.count("Exchange") == 1
