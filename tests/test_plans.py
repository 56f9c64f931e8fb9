"""Tests for physical plan properties that determine job performance at scale."""

import re

import pytest

from forecourt.catalog import discover_queries
from forecourt.operators import ordering
from forecourt.plans.datasets import load_listings, load_numbered
from forecourt.scratch import checkpoint
from forecourt.session import session_settings
from tests.support import get_physical_plan

VALIDATED_COLUMNS = {
    "price",
    "yearofregistration",
    "powerps",
    "datecreated",
    "lastseen",
}
JIT_METHOD_SIZE_LIMIT = 8000


def get_query_plan(spark, query_name, data_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        return get_physical_plan(discover_queries()[query_name](spark, data_dir))


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("invalid_price_count", {"price"}),
        ("date_issue_counts", {"datecreated", "lastseen"}),
        ("top_brands", VALIDATED_COLUMNS | {"brand"}),
        ("pricing_matrix", VALIDATED_COLUMNS | {"brand", "model", "kilometer"}),
    ],
)
def test_reports_prune_columns_and_shuffle_once(spark, awkward_dir, name, columns):
    plan = get_query_plan(spark, name, awkward_dir)
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert set(re.findall(r"(\w+):string", read_schema)) == columns
    assert plan.count("Exchange") == 1


def test_cleaning_does_not_shuffle_and_parses_each_column_once(spark, awkward_dir):
    plan = get_physical_plan(load_listings(spark, awkward_dir))
    assert "Exchange" not in plan
    assert plan.count("RLIKE(powerps") == 1


def test_cleaning_codegen_stays_below_jit_limit(spark, awkward_dir, capsys):
    load_listings(spark, awkward_dir).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 0 < max(map(int, method_sizes)) < JIT_METHOD_SIZE_LIMIT


def test_id_sort_packs_categorical_columns_and_stays_below_jit_limit(
    spark, awkward_dir, capsys, monkeypatch
):
    def explain_and_checkpoint(df):
        df.explain("formatted")
        df.explain("codegen")
        return checkpoint(df)

    monkeypatch.setattr(ordering, "checkpoint", explain_and_checkpoint)
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        load_numbered(spark, awkward_dir, "price")
    plan = capsys.readouterr().out
    (shuffle_input,) = re.findall(r"\) Exchange\nInput.*", plan)
    assert not re.search(r"seller|gearbox|brand|model", shuffle_input)
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan)
    assert 0 < max(map(int, method_sizes)) < JIT_METHOD_SIZE_LIMIT


def test_scoring_uses_broadcast_join_without_shuffling_listings(spark, awkward_dir):
    plan = get_query_plan(spark, "model_level_opportunities", awkward_dir)
    assert "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning" not in plan


def test_shortlist_applies_window_group_limit_before_shuffle(spark, awkward_dir):
    plan = get_query_plan(spark, "opportunity_shortlist", awkward_dir)
    assert re.search(
        r"Exchange hashpartitioning\(brand.*\n.*WindowGroupLimit.*Partial", plan
    )
