"""Tests for idempotent, fault-tolerant table writes and scratch storage for intermediate results."""

from datetime import timedelta
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from rackwatch.sinks.tables import (
    AppendTable,
    SnapshotTable,
    Partitioning,
    ServingTable,
)
from rackwatch.storage import Folder, materialize, create_scratch_folder, scratch_scope
from tests.builders import frame
from tests.streams import crash_after_writing

SCHEMA = "key int, value string"
PARTITION_BY_TENS = Partitioning("tens", "key div 10")


@pytest.fixture
def rows(spark):
    return lambda *pairs: frame(spark, pairs, SCHEMA)


def read_sorted_rows(table):
    return sorted(table.read().collect())


@pytest.mark.parametrize("partitioning", [None, PARTITION_BY_TENS])
def test_append_is_idempotent_per_batch_id(spark, folder, rows, partitioning):
    table = AppendTable(folder, SCHEMA, partitioning)
    assert read_sorted_rows(table) == []
    for batch_id, batch in [
        (0, rows((1, "a"))),
        (1, rows()),
        (2, rows((11, "b"))),
        (2, rows((11, "b"))),
    ]:
        table.append(batch, batch_id)
    assert read_sorted_rows(table) == [(1, "a"), (11, "b")]
    assert table.read_batch(1).isEmpty()
    assert spark.read.parquet(folder.path).count() == 2


@pytest.mark.parametrize("partitioning", [None, PARTITION_BY_TENS])
def test_append_new_skips_existing_keys(folder, rows, partitioning):
    for batch in [
        rows((1, "a"), (11, "b")),
        rows((21, "c")),
        rows((1, "again"), (2, "d")),
    ]:
        AppendTable(folder, SCHEMA, partitioning).append_new(batch, ["key"])
    assert read_sorted_rows(AppendTable(folder, SCHEMA, partitioning)) == [
        (1, "a"),
        (2, "d"),
        (11, "b"),
        (21, "c"),
    ]


def test_upsert_rewrites_only_affected_partitions(folder, rows):
    table = SnapshotTable(folder, SCHEMA, PARTITION_BY_TENS)
    table.upsert(rows((1, "a"), (2, "b"), (11, "c")), ["key"], 0)
    table.upsert(rows((2, "new"), (21, "d")), ["key"], 1)
    table.upsert(rows((2, "replayed")), ["key"], 1)
    assert read_sorted_rows(table) == [(1, "a"), (2, "new"), (11, "c"), (21, "d")]
    assert sorted(row.key for row in table.read_batch(1).collect()) == [1, 2, 21]
    assert table.superseded_folders() == [folder / "batch=0" / "tens=0"]


def test_failed_merge_leaves_table_unchanged(folder, rows):
    table = SnapshotTable(folder, SCHEMA)
    table.replace(rows((1, "a")))
    with pytest.raises(Exception, match="lost"):
        table.merge(
            rows((2, "b")),
            lambda existing_df, new_df: new_df.selectExpr(
                "key", "string(raise_error('lost')) AS value"
            ),
        )
    assert read_sorted_rows(table) == [(1, "a")]
    assert [path.name for path in Path(folder.path).iterdir()] == ["batch=0"]


def test_writer_deletes_only_its_own_superseded_batches_beyond_retention_limit(
    folder, rows
):
    SnapshotTable(folder, SCHEMA, PARTITION_BY_TENS).replace(rows((1, "earlier run")))
    table = SnapshotTable(folder, SCHEMA, PARTITION_BY_TENS, retained_batches=2)
    table.replace(rows((1, "first"), (11, "still current")))
    for version in range(2, 6):
        table.replace(rows((1, f"version {version}")))
    assert table.batch_ids() == [0, 1, 3, 4, 5]
    assert read_sorted_rows(table) == [(1, "version 5"), (11, "still current")]


def test_superseded_batches_are_deleted_after_retention_period(folder, rows):
    table = SnapshotTable(folder, SCHEMA, retention=timedelta(0))
    for version in range(4):
        table.replace(rows((1, f"version {version}")))
    assert table.batch_ids() == [2, 3]


def test_serving_table_exposes_only_current_rows_and_deletes_only_its_own_files(
    spark, folder, rows
):
    def open_table():
        return ServingTable(folder / "served", SCHEMA, PARTITION_BY_TENS, "orc")

    def concat_values_by_key(existing_df, new_df):
        return (
            existing_df.union(new_df)
            .groupBy("key")
            .agg(F.expr("array_join(sort_array(collect_list(value)), '') AS value"))
        )

    open_table().merge(rows((1, "a"), (11, "a"), (21, "a")), concat_values_by_key, 0)
    with crash_after_writing("superseded"):
        open_table().merge(rows((1, "b"), (11, "b")), concat_values_by_key, 1)
    table = open_table()
    for batch_id, value in [(1, "b"), (2, "c"), (3, "d"), (3, "d")]:
        table.merge(rows((1, value), (11, value)), concat_values_by_key, batch_id)

    assert sorted(spark.read.orc(table.folder.path).drop("tens").collect()) == [
        (1, "abcd"),
        (11, "abcd"),
        (21, "a"),
    ]
    superseded_df = spark.read.orc(
        (folder / "_served" / "superseded").path, recursiveFileLookup=True
    )
    assert sorted(row.value for row in superseded_df.collect()) == [
        "a",
        "a",
        "ab",
        "ab",
    ]


def test_table_path_supports_spaces_and_glob_characters(spark, tmp_path, rows):
    table = SnapshotTable(
        Folder(spark, str(tmp_path / "rack [1] {a,b} *")), SCHEMA, PARTITION_BY_TENS
    )
    table.upsert(rows((1, "a")), ["key"])
    table.upsert(rows((2, "b")), ["key"])
    assert read_sorted_rows(table) == [(1, "a"), (2, "b")]


def test_materialize_writes_to_checkpoint_dir_and_cleans_up_on_scope_exit(spark, rows):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    outer_folder = create_scratch_folder(spark, "outside")
    with scratch_scope():
        files = [
            Path(urlparse(file).path)
            for file in materialize(rows((1, "a"))).inputFiles()
        ]
        assert files and all(
            file.is_relative_to(urlparse(checkpoint_dir).path) and file.exists()
            for file in files
        )
    assert not any(file.exists() for file in files)
    assert outer_folder.exists()
