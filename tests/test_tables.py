"""Tests for table storage: overwrites, upserts, interrupted writes and partition pruning."""

from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from forecourt.operators.checks import DataCheckError
from forecourt.operators.rows import create_literal_df
from forecourt.plans.benchmarks import peer_price_percentiles
from forecourt.plans.warehouse import (
    CLEAN_TABLE,
    OPPORTUNITY_TABLE,
    Warehouse,
    make_uniqueness_check,
)
from forecourt.scratch import CHECKPOINT_SETTING, get_app_checkpoint_dir
from forecourt.sources.keyed import BatchOrderError, KeyedTable
from forecourt.sources.tables import Table
from tests.support import (
    SimulatedStop,
    make_clean_df,
    make_listing,
    other_parts_spoilt,
    make_raw_df,
    make_scored_df,
    corrupt_files,
    collect_tuples,
)

SCHEMA = "key int, text string"


def rows(spark, *values):
    return create_literal_df(spark, values, SCHEMA)


def test_replace_overwrites_table_without_deleting_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("someone else's file")
    table = Table(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(rows(spark, (1, "old")))
    paths_before = set(tmp_path.rglob("*"))
    table.replace(rows(spark, (2, "new")))

    assert collect_tuples(Table(spark, str(tmp_path)).read()) == [(2, "new")]
    assert paths_before < set(tmp_path.rglob("*"))
    marker_path, version_dir = table.obsolete_paths()
    assert Path(marker_path).name == Path(version_dir).name
    assert collect_tuples(spark.read.parquet(version_dir)) == [(1, "old")]


def test_invalid_and_interrupted_writes_are_not_visible_to_readers(
    spark, tmp_path, stop_before_publishing
):
    table = Table(spark, str(tmp_path))
    table.replace(rows(spark, (1, "good")))
    with pytest.raises(DataCheckError):
        table.replace(
            rows(spark, (2, "a"), (2, "b")), check=make_uniqueness_check(["key"])
        )
    stop_before_publishing(1)
    with pytest.raises(SimulatedStop):
        table.replace(rows(spark, (3, "unfinished")))
    assert collect_tuples(table.read()) == [(1, "good")]
    assert len(table.obsolete_paths()) == 2


def test_partitioned_tables_preserve_schema_even_when_empty(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(rows(spark, (1, "007")), partition_by=["text"])
    assert collect_tuples(table.read()) == [(1, "007")]
    table.replace(rows(spark), partition_by=["key"])
    assert table.read().dtypes == [("key", "int"), ("text", "string")]
    assert table.read().isEmpty()


def test_keyed_table_matches_reference_dict_across_compactions(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["key"], lambda _: F.lit(0), most_change_sets=3
    )
    assert table.read().isEmpty()
    batches = {
        0: ({1: "a", 2: "b", None: "null key"}, []),
        1: ({2: None}, [1]),
        2: ({1: "back", 3: "deleted and inserted"}, [3]),
        4: ({4: "after a rewrite"}, [2]),
        5: ({}, [None, 99]),
        9: ({2: "after a gap"}, []),
        10: ({}, []),
    }
    expected_state = {}
    for batch_id, (upserts, deletes) in batches.items():
        previous_state = expected_state
        expected_state = {
            key: text for key, text in expected_state.items() if key not in deletes
        } | upserts
        deletes_df = rows(spark, *((key, "") for key in deletes))
        table.apply(batch_id, rows(spark, *upserts.items()), deletes=deletes_df)
        assert dict(collect_tuples(table.read())) == expected_state
        assert dict(collect_tuples(table.read(before=batch_id))) == previous_state

    table.apply(1, rows(spark, (1, "a replay changes nothing")))
    assert collect_tuples(
        table.read(matching=rows(spark, (1, ""), (1, "")).select("key"))
    ) == [(1, "back")]
    obsolete_versions = {
        Path(path).name.split("-")[0] for path in table.obsolete_paths()
    }
    assert obsolete_versions == {f"v{batch_id:08d}" for batch_id in (0, 1, 2)}
    table.purge()
    assert table.has_batch(0) and dict(collect_tuples(table.read())) == expected_state


def test_out_of_order_batch_raises_batch_order_error(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    for batch_id in (0, 2):
        table.apply(batch_id, rows(spark, (batch_id, "in order")))
    with pytest.raises(BatchOrderError, match="batch 1 comes after batch 2"):
        table.apply(1, rows(spark, (1, "late")))


def test_only_affected_partitions_are_read_and_rewritten(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], most_change_sets=1)
    table.apply(0, rows(spark, *((key, "old") for key in range(40))))
    with other_parts_spoilt(tmp_path, key=7):
        table.apply(1, rows(spark, (7, "new")))
        assert collect_tuples(table.read(matching=spark.range(7, 8).toDF("key"))) == [
            (7, "new")
        ]
    assert table.read().count() == 40


def test_listing_tables_are_stored_in_id_order(spark, tmp_path, at_both_scales):
    clean_df = make_clean_df(
        spark, [make_listing(model=index % 7) for index in range(200)]
    )
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.write_clean(clean_df)
    warehouse.write_opportunities(
        clean_df, warehouse.write_benchmarks(peer_price_percentiles(clean_df))
    )
    for table in (CLEAN_TABLE, OPPORTUNITY_TABLE):
        files = sorted((tmp_path / table).rglob("part-*.parquet"))
        ids = [
            i for file in files for i in pq.read_table(file)["listing_id"].to_pylist()
        ]
        assert ids == list(range(1, 201))


def test_read_peer_group_prunes_other_buckets(spark, tmp_path):
    models = ["Golf", "golf", "golf", "a/b=c", "ü", None, *range(20)]
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.write_peer_lookup(
        make_clean_df(spark, [make_listing(model=model) for model in models])
    )
    assert collect_tuples(
        warehouse.read_peer_group("vw", "a/b=c", 2010), "listing_id"
    ) == [(4,)]

    peer_group_df = warehouse.read_peer_group("vw", "golf", 2010)
    bucket = Path(peer_group_df.select(F.input_file_name()).first()[0]).parent.name
    corrupt_files(
        file for file in tmp_path.rglob("part-*.parquet") if file.parent.name != bucket
    )
    assert collect_tuples(peer_group_df, "listing_id", "peer_group_size") == [
        (2, 2),
        (3, 2),
    ]


def test_read_flagged_prunes_partitions_and_returns_no_stale_rows(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.write_flag_lookup(
        make_scored_df(spark, [make_listing(price=1000), make_listing()])
    )
    corrupt_files(tmp_path.rglob("underpriced_flag=Normal/part-*.parquet"))
    assert collect_tuples(warehouse.read_flagged(), "listing_id") == [(1,)]

    warehouse.write_flag_lookup(make_scored_df(spark, [make_listing()]))
    assert warehouse.read_flagged().isEmpty()


def test_write_quarantine_raises_when_row_counts_do_not_reconcile(spark, tmp_path):
    raw_df = make_raw_df(spark, [make_listing(), make_listing(), make_listing(price=0)])
    with pytest.raises(
        DataCheckError, match="1 kept and 1 rejected rows, but 3 raw rows"
    ):
        Warehouse(spark, str(tmp_path)).write_quarantine(raw_df, kept=raw_df.limit(1))


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = Mock(master="yarn", **{"getCheckpointDir.return_value": None})
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_app_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))

    settings = {CHECKPOINT_SETTING: "hdfs:///scratch"}
    get_app_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf=settings))
    spark_context.setCheckpointDir.assert_called_once_with("hdfs:///scratch")
