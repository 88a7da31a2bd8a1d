"""Data quality jobs: checks for rejected, late and conflicting readings, and topic audits."""

from pyspark.sql import DataFrame, SparkSession

from rackwatch.operators import arrivals, topic_audit, validation
from rackwatch.operators.windows import TUMBLING
from rackwatch.scaling.skew import repartition_if_small
from rackwatch.schema import READING_FIELDS
from rackwatch.sources.tables import StoredTables
from rackwatch.storage import resolve_output_folder
from rackwatch.streaming.windows import WindowOutput, window_job


def reject_counts_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarantined readings by field and rejection reason."""
    return validation.count_rejects(StoredTables(spark, data_dir).read("telemetry"))


def quarantine_rate_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track the quarantine rate per rack on the stream, to detect failing sensors and producers."""
    report = arrivals.QUARANTINE_RATES
    rack_validity = arrivals.get_rack_validity(
        StoredTables(spark, data_dir).stream("telemetry")
    )
    job = window_job(
        rack_validity,
        report,
        resolve_output_folder(spark, output),
        TUMBLING,
        WindowOutput("complete"),
    )
    rates = job.catch_up().read(report.name)
    return rates.selectExpr(
        "window_start AS slot_start", "rack_id", *report.totals, *report.figures
    )


def id_format_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find server and rack IDs that pass validation but violate the naming convention."""
    return validation.find_malformed_ids(
        StoredTables(spark, data_dir).read("telemetry")
    )


def clamp_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clamp each metric to its physical bounds and flag which readings are valid after clamping."""
    readings = StoredTables(spark, data_dir).read("telemetry")
    return validation.clamp_to_bounds(readings.select("reading_id", *READING_FIELDS))


def conflicting_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting readings for the same server and event time, which suggest two producers own the server."""
    return validation.find_conflicting_readings(
        StoredTables(spark, data_dir).valid_readings()
    )


def late_readings_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings that exceed the 10-minute allowed lateness and may be dropped by streaming windows."""
    return arrivals.find_late_readings(StoredTables(spark, data_dir).valid_readings())


def payload_schema_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw payloads with missing or unknown keys, type mismatches, or forbidden alert fields."""
    return topic_audit.count_schema_violations(
        StoredTables(spark, data_dir).read("telemetry_topic")
    )


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset ranges missing from the broker, which ingestion skips silently."""
    tables = StoredTables(spark, data_dir)
    return topic_audit.find_offset_gaps(
        tables.read("telemetry_topic"), tables.read("consumer_offsets")
    )


def topic_partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report load, consumer lag and key mismatches per partition. Per-server ordering depends on correct keys."""
    tables = StoredTables(spark, data_dir)
    return topic_audit.summarize_partition_health(
        repartition_if_small(tables.read("telemetry_topic")),
        tables.read("consumer_offsets"),
    )


def flooding_keys_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot message keys with over 5% of the records in a 10-minute window, without counting every key."""
    return topic_audit.find_frequent_keys(
        StoredTables(spark, data_dir).read("telemetry_topic")
    )
