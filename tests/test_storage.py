"""Tests for Parquet tables, snapshots and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException

from footfall.storage import files
from footfall.storage.scratch import ScratchDirectory, get_scratch_root
from footfall.storage.snapshots import SnapshotStore
from footfall.storage.table import ParquetTable, create_small_df
from tests.support import at, collect_sorted_rows


def test_partition_values_round_trip(spark, tmp_path):
    schema = "day string, n int"
    table = ParquetTable(spark, f"{tmp_path}/table", schema, split_by=("day",))
    assert table.read().isEmpty()

    days = ["", "007", "a/b=c", "2024-03-01"]
    df = create_small_df(
        spark, [{"day": day, "n": n} for n, day in enumerate(days)], schema
    )
    table.create(df)
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(df)
    assert collect_sorted_rows(table.read_days(["007", "008"])) == [("007", 1)]


def test_small_appends_are_compatible_with_spark_writes(spark, tmp_path):
    schema = "n bigint, at timestamp"
    table = ParquetTable(spark, f"{tmp_path}/table", schema)
    table.append_few([{"n": 1, "at": at(0.0000001)}])
    table.append(create_small_df(spark, [{"n": 2, "at": at(2)}], schema))
    table.append_few([{"n": 3}])
    assert collect_sorted_rows(table.read()) == [
        (1, at(0.0000001)),
        (2, at(2)),
        (3, None),
    ]


def test_partition_overwrite_rejects_unpartitioned_table(spark, tmp_path):
    with pytest.raises(ValueError, match="no splits"):
        ParquetTable(spark, str(tmp_path), "id bigint").replace_splits(spark.range(1))


def test_committed_snapshot_is_preserved_and_failed_write_can_be_retried(
    spark, tmp_path
):
    store = SnapshotStore(spark, str(tmp_path), "id bigint")
    store.write_once(0, spark.range(1))
    with pytest.raises(SparkRuntimeException, match="disk full"):
        store.write_once(1, spark.range(1).filter("raise_error('disk full') IS NULL"))

    assert store.latest() == 0
    assert [entry.name for entry in tmp_path.iterdir()] == ["version=0"]
    assert store.write_once(0, spark.range(5)).count() == 1
    assert store.write_once(1, spark.range(5), note={"rows": 5}).count() == 5
    assert (store.latest(), store.note(1)) == (1, {"rows": 5})


def test_release_deletes_only_snapshots_written_by_current_run(spark, tmp_path):
    spark.range(1).write.parquet(f"{tmp_path}/version=0")
    for version in (0, 1, 2):
        store = SnapshotStore(spark, str(tmp_path), "id bigint")
        store.write_once(version, spark.range(1))
    store.release(before=2)
    assert [store.has(version) for version in (0, 1, 2)] == [True, False, True]


def test_scratch_directory_is_under_shared_root_and_deleted_on_exit(spark):
    with ScratchDirectory(spark, "test") as scratch:
        assert scratch.materialize(spark.range(3)).count() == 3
        assert Path(scratch.path).is_relative_to(get_scratch_root(spark))
    assert not files.exists(spark, scratch.path)


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=cluster_context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=cluster_context
    )
    assert get_scratch_root(configured_session) == "hdfs:///shared"
