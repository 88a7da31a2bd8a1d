"""Tests for publishing to topics: offsets, ordering and reruns."""

import json
from random import Random

import pytest
from pyspark.sql import functions as F

from rackwatch.operators.decoding import encode_readings
from rackwatch.plans.ingestion import publish_in_server_order
from rackwatch.schema import TELEMETRY_TOPIC
from rackwatch.sinks.notes import BatchMetadataLog
from rackwatch.sinks.topics import event_sink
from rackwatch.sources.tables import StoredTables
from rackwatch.storage import materialize
from rackwatch.streaming.publishing import (
    Publisher,
    PublishSettings,
    telemetry_topic_job,
)
from tests.builders import make_logged_event, make_reading, make_series, write_tables
from tests.compare import assert_same_rows, rows_of, run_duckdb_query
from tests.streams import StreamingJobRunner, column, crash_after_writing

RANKS_SQL = """
SELECT 'server_telemetry' AS topic, reading_id AS source_id,
       row_number() OVER (PARTITION BY server_id ORDER BY event_time, reading_id) AS key_position
FROM telemetry WHERE rack_id IS NOT NULL
UNION ALL
SELECT 'incident_events', event_id, row_number() OVER (PARTITION BY server_id ORDER BY event_time, event_id)
FROM (SELECT DISTINCT * FROM incident_log)
"""


def test_records_are_published_in_event_time_order_per_server(
    spark, tmp_path, at_any_scale
):
    rng = Random(0)
    time_server_pairs = [
        (rng.randrange(80) / 4, rng.choice(["SRV001"] * 4 + ["srv001", "A", "B"]))
        for _ in range(300)
    ]
    readings = [
        make_reading(time, server_id=server) for time, server in time_server_pairs
    ] + [make_reading(rack_id=None)]
    events = [
        make_logged_event("INC-1", time, server_id=server)
        for time, server in time_server_pairs[:50]
    ]
    data_dir = write_tables(
        tmp_path, telemetry=readings[::-1], incident_log=events + events[:9]
    )

    published_df = publish_in_server_order(spark, data_dir, partitions=2)
    rows = rows_of(published_df)
    key_positions = [
        {name: row[name] for name in ("topic", "source_id", "key_position")}
        for row in rows
    ]
    assert_same_rows(key_positions, run_duckdb_query(RANKS_SQL, data_dir))
    assert len(
        {(row["topic"], row["partition_id"], row["msg_offset"]) for row in rows}
    ) == len(rows)
    assert len({(row["msg_key"], row["partition_id"]) for row in rows}) == 4
    assert all(
        json.loads(row["msg_value"])["server_id"].encode() == row["msg_key"]
        for row in rows
    )


def test_rerun_appends_only_new_rows(spark, tmp_path, folder):
    def make_runner(**settings):
        return StreamingJobRunner(
            spark,
            tmp_path,
            "telemetry",
            lambda rows: telemetry_topic_job(rows, folder, PublishSettings(**settings)),
        )

    sent_offsets = []
    runner = make_runner(
        partitions=1,
        wave_records=2,
        send=lambda chunk_df: sent_offsets.append(
            [row[2] for row in chunk_df.collect()]
        ),
    )
    readings = [make_reading(seconds) for seconds in (10, 20, 30, 5, 40)]
    runner.deliver(readings[2::-1])
    with crash_after_writing(TELEMETRY_TOPIC):
        runner.deliver(readings[:2:-1])
    runner.restart()
    topic = make_runner().restart().tables[TELEMETRY_TOPIC]

    assert topic.batch_ids() == [0, 1] and sent_offsets == [[0, 1], [2], [3, 4]]
    assert sorted(topic.read().select("msg_offset", "reading_id").collect()) == [
        (offset, row["reading_id"]) for offset, row in enumerate(readings)
    ]
    with pytest.raises(ValueError, match="started with 1 partitions"):
        make_runner(partitions=3).restart()


def make_publisher(rows, folder, partitions=3, **settings):
    return Publisher(
        rows,
        "reading_id",
        encode_readings,
        folder,
        TELEMETRY_TOPIC,
        PublishSettings(partitions, **settings),
    )


def test_large_batch_with_hot_key_is_scanned_twice(spark, tmp_path, folder, as_if_huge):
    readings = [
        make_reading(10 * n, server_id=server)
        for n in range(100)
        for server in ("SRV001", f"other {n % 10}")
    ]
    telemetry_df = StoredTables(spark, write_tables(tmp_path, telemetry=readings)).read(
        "telemetry"
    )
    rows_read = spark.sparkContext.accumulator(0)
    instrumented_df = telemetry_df.filter(
        F.udf(lambda _: rows_read.add(1) is None, "boolean").asNondeterministic()(
            "reading_id"
        )
    )

    make_publisher(telemetry_df, folder)(instrumented_df, 0)
    assert rows_read.value == 2 * len(readings)


@pytest.mark.parametrize("stuck", [0, 200], ids=["running clocks", "a stuck clock"])
def test_offsets_are_contiguous_with_nulls_duplicates_and_empty_batches(
    spark, tmp_path, folder, as_if_huge, stuck
):
    servers = ["SRV001", "A", "B", "", None]
    readings = [
        make_reading(25 * n, server_id=server) for n in range(20) for server in servers
    ]
    readings += [
        make_reading(server_id=server) | {"event_time": None} for server in servers
    ]
    readings += [
        make_reading() | {"event_time": None, "reading_id": None},
        make_reading(60) | {"reading_id": None},
    ]
    readings += readings[::7] + [make_reading(90) for _ in range(stuck)]
    schema = (
        StoredTables(spark, write_tables(tmp_path, telemetry=[make_reading()]))
        .read("telemetry")
        .schema
    )
    telemetry_df = materialize(spark.createDataFrame(readings[::-1], schema))

    publisher = make_publisher(telemetry_df, folder)
    for batch_id, batch_df in enumerate(
        [telemetry_df, telemetry_df.filter("reading_id < 0"), telemetry_df]
    ):
        publisher(batch_df, batch_id)

    all_batches_df = telemetry_df.selectExpr(
        "*",
        "explode(array(0, 2)) AS batch",
        "pmod(xxhash64(server_id), 3) AS partition_id",
    )
    offset_expr = "row_number() OVER (PARTITION BY partition_id ORDER BY batch, event_time, reading_id) - 1"
    published_df = publisher.topic.read().select(
        "partition_id", "msg_offset", "reading_id"
    )
    assert sorted(published_df.collect()) == sorted(
        all_batches_df.selectExpr("partition_id", offset_expr, "reading_id").collect()
    )


def test_next_offsets_are_computed_without_rereading_large_batch(
    spark, tmp_path, folder, as_if_huge, monkeypatch
):
    telemetry_df = StoredTables(
        spark, write_tables(tmp_path, telemetry=make_series(range(100)))
    ).read("telemetry")
    publisher = make_publisher(telemetry_df, folder, partitions=1)
    original_read_batch = publisher.topic.read_batch
    fail_on_read = "assert_true(msg_offset < 0, 'read back') IS NULL"
    monkeypatch.setattr(
        publisher.topic,
        "read_batch",
        lambda batch_id: original_read_batch(batch_id).filter(fail_on_read),
    )

    publisher(telemetry_df, 0)
    assert BatchMetadataLog(folder / "_next_offsets").read(0) == {"next_offsets": [100]}


def test_offsets_resume_after_stored_records_when_replayed_batch_is_smaller(
    spark, tmp_path, folder, as_if_huge
):
    telemetry_df = StoredTables(
        spark, write_tables(tmp_path, telemetry=make_series(range(100)))
    ).read("telemetry")
    sent_offsets = []
    publisher = make_publisher(
        telemetry_df,
        folder,
        partitions=1,
        send=lambda chunk_df: sent_offsets.extend(column(chunk_df, "msg_offset")),
    )
    with crash_after_writing(TELEMETRY_TOPIC):
        publisher(telemetry_df, 0)
    publisher(telemetry_df.filter("cpu_utilization >= 50"), 0)
    publisher(telemetry_df, 1)
    assert (
        column(publisher.topic.read(), "msg_offset") == sent_offsets == list(range(200))
    )


def test_console_sink_reports_omitted_event_count(spark, capsys):
    event_sink("console:25")(spark.range(100, 130))
    output = capsys.readouterr().out
    assert "124" in output and "125" not in output and "5 more events" in output
