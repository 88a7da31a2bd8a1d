"""Tests for topic and capture file ingestion, including restart and crash recovery."""

import json
from pathlib import Path

import pytest

from rackwatch.operators.decoding import decode_readings, encode_readings
from rackwatch.plans.ingestion import backfill_merge, capture_files_ingest
from rackwatch.schema import READING_FIELDS
from rackwatch.service import TopicService
from rackwatch.sinks.tables import AppendTable
from rackwatch.sinks.topics import to_kafka_records
from rackwatch.sources.captures import stream_capture_files
from rackwatch.sources.topics import (
    LATEST,
    STORED_TOPIC,
    KafkaTopic,
    from_kafka,
    open_topic,
    read_saved_offsets,
)
from rackwatch.streaming.ingest import capture_job, validation_job
from tests.builders import frame, make_payload, make_reading, make_record, write_tables
from tests.compare import assert_same_rows
from tests.streams import StreamingJobRunner, column, crash_after_writing


def records(partition_id, *offsets):
    return [
        make_record(
            make_payload(make_reading()), partition_id=partition_id, msg_offset=offset
        )
        for offset in offsets
    ]


def make_json_line(*args, **fields):
    return make_payload(make_reading(*args, **fields)).decode() + "\n"


@pytest.fixture
def service_from(spark, tmp_path, folder):
    return lambda starting_offsets: TopicService(
        spark, str(tmp_path), STORED_TOPIC, starting_offsets, folder.path
    )


def test_kafka_options_set_starting_offsets_and_tolerate_data_loss(spark):
    topic = open_topic(
        spark, "kafka://a:9092,b:9092", "readings", {"maxOffsetsPerTrigger": "1000"}
    )
    assert topic.options(LATEST) == {
        "kafka.bootstrap.servers": "a:9092,b:9092",
        "subscribe": "readings",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "1000",
    }
    with pytest.raises(ValueError, match="the start must be"):
        topic.options("yesterday")


def test_kafka_starts_from_saved_offsets_when_partition_count_is_known(spark):
    saved_offsets = frame(spark, [(1, 40), (7, 5)], "consumer_offsets")
    starting_offsets = KafkaTopic(spark, partition_count=2).options(saved_offsets)[
        "startingOffsets"
    ]
    assert json.loads(starting_offsets) == {"server_telemetry": {"0": -2, "1": 40}}
    assert KafkaTopic(spark).options(saved_offsets)["startingOffsets"] == "earliest"


def test_readings_round_trip_through_kafka_connector_schema(spark):
    readings = frame(spark, [make_reading()]).select(*READING_FIELDS)
    produced_df = to_kafka_records(encode_readings(readings))
    consumed_df = produced_df.selectExpr(
        "*",
        "3 AS partition",
        "17L AS offset",
        "now() AS timestamp",
        "0 AS timestampType",
    )
    assert_same_rows(
        decode_readings(from_kafka(consumed_df)),
        readings.selectExpr("3 AS partition_id", "17 AS msg_offset", "*"),
    )


def test_ingestion_resumes_from_saved_offsets_and_commits_new_offsets(
    spark, tmp_path, service_from, folder
):
    saved_offsets = frame(spark, [(0, 11), (1, 5), (2, 99)], "consumer_offsets")
    runner = StreamingJobRunner(
        spark,
        tmp_path,
        "telemetry_topic",
        lambda _: service_from(saved_offsets).ingest(),
    )
    runner.deliver(
        records(0, 10, 11, 14) + records(1, 20) + records(2, 30) + records(3, 40)
    )
    with crash_after_writing("readings"):
        runner.deliver(records(0, 15))
    assert column(runner.restart().read("readings"), "msg_offset") == [
        11,
        14,
        15,
        20,
        40,
    ]
    assert dict(read_saved_offsets(folder / "positions").collect()) == {
        0: 16,
        1: 21,
        2: 99,
        3: 41,
    }


def test_latest_starting_offsets_apply_only_to_first_run(spark, tmp_path, service_from):
    runner = StreamingJobRunner(
        spark, tmp_path, "telemetry_topic", lambda _: service_from(LATEST).ingest()
    )
    assert runner.deliver(records(0, 1, 2)).read("readings").isEmpty()
    assert column(
        runner.deliver(records(0, 3) + records(1, 0)).read("readings"), "msg_offset"
    ) == [0, 3]


def test_tail_emits_only_records_published_after_start(spark, tmp_path, service_from):
    write_tables(tmp_path, telemetry_topic=records(0, 1, 2))
    query = service_from(LATEST).tail("memory", queryName="tail").start()
    try:
        write_tables(tmp_path, telemetry_topic=records(0, 3))
        query.processAllAvailable()
    finally:
        query.stop()
    assert spark.table("tail").select("msg_offset", "server_id").collect() == [
        (3, "SRV001")
    ]


def test_validation_writes_rows_exactly_once_after_crash_between_table_writes(
    spark, tmp_path, folder
):
    valid_rows = [make_reading(0), make_reading(5)]
    invalid_rows = [make_reading(temperature=None), make_reading(server_id="")]
    runner = StreamingJobRunner(
        spark, tmp_path, "telemetry", lambda readings: validation_job(readings, folder)
    )
    with crash_after_writing("valid_readings"):
        runner.deliver([valid_rows[0], invalid_rows[0]])
    job = runner.deliver([valid_rows[1], invalid_rows[1]])
    assert_same_rows(job.read("valid_readings"), valid_rows)
    assert_same_rows(
        job.read("quarantine"), [row | {"is_valid": False} for row in invalid_rows]
    )


def test_job_rejects_existing_tables_without_checkpoint(spark, tmp_path, folder):
    AppendTable(folder / "valid_readings").append(frame(spark, [make_reading()]))
    runner = StreamingJobRunner(
        spark, tmp_path, "telemetry", lambda readings: validation_job(readings, folder)
    )
    with pytest.raises(ValueError, match="not their checkpoint"):
        runner.deliver([make_reading()])


def test_capture_job_ingests_files_once_and_quarantines_raw_malformed_lines(folder):
    landing_folder = (folder / "inbox").create()
    for name, content in [
        ("a b+.jsonl", make_json_line() + "\nsender restarted\n"),
        ("c.jsonl", make_json_line()),
    ]:
        Path(landing_folder.path, name).write_text(content)
        job = capture_job(stream_capture_files(landing_folder), folder).catch_up()
    assert column(job.read("valid_readings"), "file_name") == ["a b+.jsonl", "c.jsonl"]
    assert job.read("quarantine").select("line_no", "line").collect() == [
        (3, "sender restarted")
    ]


def test_rerun_ingests_only_new_captures_regardless_of_file_name(
    spark, tmp_path, folder
):
    edge_case_names = ["", "__HIVE_DEFAULT_PARTITION__", "a/b\nü", "n" * 5000]
    for names in (edge_case_names, ["second"]):
        data_dir = write_tables(
            tmp_path, capture_files=[(name, make_json_line()) for name in names]
        )
        ingested_df = capture_files_ingest(spark, data_dir, folder.path)
    assert column(ingested_df, "file_name") == [*edge_case_names, "second"]


def test_backfill_merges_new_rows_from_both_sources(spark, tmp_path, folder):
    initial_tables = {
        "telemetry": [make_reading(0), make_reading(5)],
        "capture_files": [
            ("b", make_json_line(5, temperature=30.0) + make_json_line(10))
        ],
    }
    backfill_merge(spark, write_tables(tmp_path, **initial_tables), folder.path)
    new_readings = [
        make_reading(0, temperature=21.0),
        make_reading(10),
        make_reading(15),
    ]
    write_tables(
        tmp_path,
        telemetry=new_readings,
        capture_files=[("a", make_json_line(5, temperature=40.0) + make_json_line(20))],
    )
    merged_df = backfill_merge(spark, str(tmp_path), folder.path).orderBy("event_time")
    assert merged_df.select("temperature", "merge_action").collect() == [
        (21.0, "kept"),
        (30.0, "updated"),
        (25.0, "kept"),
        (25.0, "kept"),
        (25.0, "inserted"),
    ]


def test_backfill_merge_is_idempotent(spark, tmp_path, folder):
    capture_content = (
        make_json_line(5, temperature=30.0)
        + make_json_line(7200)
        + make_json_line(10, temperature=99.0)
    )
    data_dir = write_tables(
        tmp_path,
        telemetry=[make_reading(0), make_reading(5)],
        capture_files=[("capture", capture_content)],
    )
    first_df, second_df = (
        backfill_merge(spark, data_dir, folder.path) for _ in range(2)
    )
    assert first_df.orderBy("event_time").select(
        "temperature", "merge_action"
    ).collect() == [
        (25.0, "kept"),
        (30.0, "updated"),
        (25.0, "inserted"),
    ]
    assert_same_rows(second_df.drop("merge_action"), first_df.drop("merge_action"))
