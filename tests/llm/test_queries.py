"""Tests for the predefined corpus queries and the pipeline, on sample data and empty tables."""

import inspect
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from forecourt.llm import queries
from forecourt.llm.statements import get_sql_statement
from forecourt.scratch import checkpoint_to_parquet
from tests.llm.corpus import (
    SCHEMAS,
    make_arrow_table,
    collect_and_check_passthrough,
    text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
}


def write_tables(data_dir: Path, **rows_by_table) -> str:
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows_by_table.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def join_with_input_table(result_df, sample_dir, name):
    return result_df.toPandas().merge(
        pq.read_table(f"{sample_dir}/{name}.parquet").to_pandas()
    )


@pytest.mark.parametrize(
    "name",
    ["benchmark_contamination", "jaccard_groups", "line_dedup", "substring_dedup"],
)
def test_query_matches_reference_sql(spark, sample_dir, name):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = pa.table(connection.sql(get_sql_statement(name)))
    assert_same_rows(QUERIES[name](spark, sample_dir).toArrow(), expected)


def test_quality_filter_agrees_with_labels(spark, sample_dir):
    results = join_with_input_table(
        queries.tokeniser_quality(spark, sample_dir), sample_dir, "labels"
    )
    assert not results.kept[results.base_failed].any()
    keep_rate = results[~results.base_failed].groupby("quality").kept.mean()
    assert keep_rate[1] > 0.99 and keep_rate[0] < 0.1


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    predictions = join_with_input_table(
        queries.language_mixtures(spark, sample_dir), sample_dir, "documents"
    )
    assert 0.2 < predictions.held_out.mean() < 0.3
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() > 0.98


def test_detects_held_out_toxic_documents(spark, sample_dir):
    predictions = join_with_input_table(
        queries.toxicity_scores(spark, sample_dir), sample_dir, "labels"
    )
    positive_rate = predictions[predictions.held_out].groupby("toxic").predicted.mean()
    assert positive_rate[1] > 0.7 and positive_rate[0] < 0.03


def test_page_extraction_removes_boilerplate(spark, sample_dir):
    pages = join_with_input_table(
        queries.page_main_text(spark, sample_dir), sample_dir, "pages"
    )
    paragraph_counts = pages.html.str.count("<p>|<h1>")
    assert (pages.text.str.count("\n\n") + 1 == paragraph_counts).all()
    assert not pages.text.str.contains("©|track").any()


@pytest.mark.parametrize("query", [queries.license_scan, queries.line_dedup])
def test_no_step_runs_python_on_executors(spark, sample_dir, monkeypatch, query):
    plans = []
    original_init = DataFrameWriter.__init__

    def init_spy(writer, df):
        plans.append(get_physical_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", init_spy)
    plans.append(get_physical_plan(query(spark, sample_dir)))
    assert len(plans) > 1
    for operator in (
        "Python",
        "Arrow",
        "Pandas",
        "ExistingRDD",
        "Cartesian",
        "NestedLoop",
    ):
        assert not any(operator in plan for plan in plans)


@pytest.mark.parametrize("query", [*QUERIES.values(), corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_tables(tmp_path)).collect() == []


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    banner = text("banner", 80)
    question = text("question", 12)
    story = text("story", 200)
    texts = {
        1: story,
        2: "too short",
        3: f"{story} extra words",
        4: f"{text(4, 90)} {question}",
        5: f"{text('twin', 60)}\n{banner}",
        6: text("twin", 60),
        7: f"{banner}\n{text(7, 90)}",
        8: f"{banner}\n{text(8, 30_000)}",
        9: None,
        10: "",
        None: text("no id", 90),
    }
    rows = [
        (doc_id, value, "aa", None, len(value or "")) for doc_id, value in texts.items()
    ]
    data_dir = write_tables(
        tmp_path, documents=[*rows, rows[0]], benchmark=[(1, question)]
    )
    docs = with_conflicting_columns(spark.read.parquet(f"{data_dir}/documents.parquet"))
    input_dtypes, dropped_ids = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = checkpoint_to_parquet(stage(spark, docs, data_dir))
        assert docs.dtypes == input_dtypes
        rows_by_id = {row.doc_id: row for row in collect_and_check_passthrough(docs)}
        dropped_ids.append(sorted(texts.keys() - rows_by_id.keys()))
    assert dropped_ids == [
        [2, 9, 10],
        [2, 9, 10],
        [2, 3, 6, 9, 10],
        [2, 3, 4, 6, 9, 10],
    ]
    assert (rows_by_id[7].text, rows_by_id[8].text) == (text(7, 90), texts[8])
    assert all(row.n_chars == len(row.text) for row in rows_by_id.values())

    mixed = collect_and_check_passthrough(
        corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    )
    assert mixed and all(row.text == rows_by_id[row.doc_id].text for row in mixed)


def test_mix_excludes_documents_emptied_by_line_dedup(spark, tmp_path):
    duplicate_text = f"{text('first line', 40)}\n\n{text('second line', 40)}\n"
    rows = [
        (i, duplicate_text if i < 30 else text(i, 60), "aa", "web") for i in range(60)
    ]
    data_dir = write_tables(tmp_path, documents=rows)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    docs = checkpoint_to_parquet(corpus_pipeline.dedup_lines(spark, docs, data_dir))
    assert sum(not row.text.strip() for row in docs.collect()) == 29
    mixed = corpus_pipeline.mix(spark, docs, data_dir).collect()
    assert mixed and all(row.text.strip() for row in mixed)
