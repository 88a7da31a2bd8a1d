"""Telemetry ingestion and publishing plans: decoding, validation, deduplication and backfill."""

from pyspark.sql import DataFrame, SparkSession

from rackwatch.operators.decoding import decode_readings
from rackwatch.operators.validation import get_quarantined_readings
from rackwatch.scaling.skew import repartition_if_small
from rackwatch.scaling.timeline import Timeline, total
from rackwatch.schema import (
    ID_FIELDS,
    INCIDENT_TOPIC,
    READING_FIELDS,
    RECORD_KEY,
    TELEMETRY_TOPIC,
)
from rackwatch.service import TopicService
from rackwatch.sources.captures import unpack_capture_files
from rackwatch.sources.tables import StoredTables
from rackwatch.sources.topics import (
    EARLIEST,
    LATER_TOPIC,
    STORED_TOPIC,
    StartingOffsets,
    compute_next_offsets,
)
from rackwatch.storage import resolve_output_folder
from rackwatch.streaming.backfill import backfill
from rackwatch.streaming.ingest import capture_job, validation_job
from rackwatch.streaming.jobs import StreamJob
from rackwatch.streaming.publishing import (
    PublishSettings,
    incident_topic_job,
    telemetry_topic_job,
)
from rackwatch.streaming.readings import dedupe_job, latest_readings_job


def ingest_telemetry_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    start: StartingOffsets = EARLIEST,
) -> DataFrame:
    """Stream the raw topic and decode each record into the thirteen reading fields."""
    return (
        TopicService(spark, data_dir, STORED_TOPIC, start, output)
        .ingest()
        .catch_up()
        .read("readings")
    )


def ingest_from_saved_offsets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Resume ingestion from a previous consumer's saved offsets, skipping offsets that are no longer available."""
    saved_offsets_df = StoredTables(spark, data_dir).read("consumer_offsets")
    return ingest_telemetry_stream(spark, data_dir, output, start=saved_offsets_df)


def live_topic_tail(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Consume the topic from its latest offsets, decoding and returning only records published afterwards."""
    folder = resolve_output_folder(spark, output)
    stored_topic_df = StoredTables(spark, data_dir).read(STORED_TOPIC)
    service = TopicService(
        spark, data_dir, LATER_TOPIC, compute_next_offsets(stored_topic_df), folder.path
    )
    sink_folder = folder / "shown"
    service.tail("parquet", path=sink_folder.path).catch_up()
    return spark.read.schema(decode_readings(stored_topic_df).schema).parquet(
        sink_folder.pattern
    )


def decode_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the entire stored topic in batch mode, for inspection without a streaming query."""
    return decode_readings(
        repartition_if_small(StoredTables(spark, data_dir).read("telemetry_topic"))
    )


def validate_telemetry_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split streamed readings into valid and quarantine tables, and return their union with an `is_valid` flag."""
    readings_df = StoredTables(spark, data_dir).stream("telemetry")
    job = validation_job(readings_df, resolve_output_folder(spark, output)).catch_up()
    return _union_valid_and_quarantined(job, "reading_id")


def valid_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored readings that have an event time, both IDs and every metric within its physical bounds."""
    return StoredTables(spark, data_dir).valid_readings()


def quarantined_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored readings that fail validation."""
    return get_quarantined_readings(StoredTables(spark, data_dir).read("telemetry"))


def topic_to_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the topic's valid readings, and return quarantined records with their raw payloads and failed fields."""
    job = TopicService(spark, data_dir, STORED_TOPIC, EARLIEST, output).monitor()
    quarantined_df = job.catch_up().read("quarantine")
    return quarantined_df.select(
        *RECORD_KEY,
        "broker_time",
        "msg_value",
        "event_time",
        *ID_FIELDS,
        "failed_fields"
    )


def dedupe_readings_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Drop duplicates caused by producer retries, so that a single reading cannot confirm an alarm by itself."""
    job = dedupe_job(
        StoredTables(spark, data_dir).valid_stream(),
        resolve_output_folder(spark, output),
    )
    return job.catch_up().read("clean_readings")


def latest_server_readings_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest valid reading for each server to maintain a live view of the fleet."""
    job = latest_readings_job(
        StoredTables(spark, data_dir).valid_stream(),
        resolve_output_folder(spark, output),
    )
    return job.catch_up().read("latest_readings")


def capture_files_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load and validate the producers' JSON Lines files, recording each row's source file and line number."""
    folder = resolve_output_folder(spark, output)
    capture_files = unpack_capture_files(
        StoredTables(spark, data_dir).stream("capture_files"), folder / "captures"
    )
    return _union_valid_and_quarantined(
        capture_job(capture_files, folder).catch_up(), "file_name", "line_no"
    )


def backfill_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert readings recovered from capture files into the stored readings, filling gaps and correcting rows."""
    tables = StoredTables(spark, data_dir)
    history = backfill(
        tables.valid_stream(),
        tables.stream("capture_files"),
        resolve_output_folder(spark, output),
    )
    return history.read().select(*READING_FIELDS, "merge_action")


def publish_telemetry_topic(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay valid readings in the producers' wire format to a folder that simulates the topic."""
    job = telemetry_topic_job(
        StoredTables(spark, data_dir).valid_stream(),
        resolve_output_folder(spark, output),
    )
    return job.catch_up().read(TELEMETRY_TOPIC).drop(*RECORD_KEY)


def publish_in_server_order(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Publish incrementally to the telemetry and incident topics, and return their records numbered per key by offset."""
    tables = StoredTables(spark, data_dir)
    folder = resolve_output_folder(spark, output)
    settings = PublishSettings(partitions)
    readings_df = (
        telemetry_topic_job(tables.valid_stream(), folder / "telemetry", settings)
        .catch_up()
        .read(TELEMETRY_TOPIC)
    )
    incident_log_df = tables.stream("incident_log")
    events_df = (
        incident_topic_job(incident_log_df, folder / "incidents", settings)
        .catch_up()
        .read(INCIDENT_TOPIC)
    )
    records_df = readings_df.withColumnRenamed("reading_id", "source_id").union(
        events_df
    )
    numbered_df = (
        Timeline.of(records_df, ["topic", "msg_key"], ["msg_offset"])
        .scan(key_position=total("1"))
        .rows()
    )
    return numbered_df.select(
        "topic", "source_id", *RECORD_KEY, "msg_key", "msg_value", "key_position"
    )


def _union_valid_and_quarantined(job: StreamJob, *ids: str) -> DataFrame:
    valid_df = job.read("valid_readings").selectExpr(
        *ids, *READING_FIELDS, "true AS is_valid"
    )
    return valid_df.unionByName(job.read("quarantine").select(valid_df.columns))
