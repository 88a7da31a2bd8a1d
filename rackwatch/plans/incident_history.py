"""Jobs downstream of detection: publishing incident events and analyzing the incident log."""

from pyspark.sql import DataFrame, SparkSession

from rackwatch.operators import incident_log, incident_overlaps
from rackwatch.schema import INCIDENT_TOPIC, RECORD_KEY
from rackwatch.sources.tables import StoredTables
from rackwatch.storage import resolve_output_folder
from rackwatch.streaming.incident_log import incident_table_job, notification_job
from rackwatch.streaming.publishing import incident_topic_job


def notification_feed_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each event that requires a notification to the messaging service's outbox exactly once."""
    job = notification_job(
        StoredTables(spark, data_dir).stream("incident_log"),
        resolve_output_folder(spark, output),
    )
    return job.catch_up().read("outbox")


def publish_incident_topic(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each event once, as a keyed JSON record, to a folder that simulates the incident topic."""
    job = incident_topic_job(
        StoredTables(spark, data_dir).stream("incident_log"),
        resolve_output_folder(spark, output),
    )
    return job.catch_up().read(INCIDENT_TOPIC).drop(*RECORD_KEY)


def incident_table_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the event stream into one current row per incident, tolerating replayed and out-of-order events."""
    job = incident_table_job(
        StoredTables(spark, data_dir).stream("incident_log"),
        resolve_output_folder(spark, output),
    )
    id_columns = ["incident_id", "server_id", "rack_id", "incident_type"]
    state_columns = [
        "severity",
        "status",
        "first_seen",
        "last_seen",
        "current_value",
        "event_count",
        "notified",
        "timed_out",
    ]
    return job.catch_up().read("incidents").select(*id_columns, *state_columns)


def incident_resolution_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize incident outcomes and recovery times by type and peak severity."""
    return incident_log.compute_resolution_stats(_read_incident_log(spark, data_dir))


def incident_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the log against the incident lifecycle to detect missing events and duplicate notifications."""
    return incident_log.find_lifecycle_violations(_read_incident_log(spark, data_dir))


def abandoned_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incidents that will never close because a new one superseded them after a recurrence or restart."""
    return incident_log.find_abandoned_incidents(_read_incident_log(spark, data_dir))


def hourly_incident_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly operator workload: opened, closed and active incidents, and notifications sent."""
    return incident_log.compute_hourly_load(_read_incident_log(spark, data_dir))


def flapping_servers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Servers whose incidents keep reopening despite hysteresis."""
    return incident_log.find_flapping_servers(_read_incident_log(spark, data_dir))


def concurrent_incident_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count co-occurrences of incident types on the same server, such as overload and overheating."""
    return incident_overlaps.count_concurrent_types(_read_incident_log(spark, data_dir))


def rack_incident_storms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping incidents of the same type on multiple servers in a rack, as in a cooling failure."""
    return incident_overlaps.find_incident_storms(_read_incident_log(spark, data_dir))


def worst_servers_per_rack(
    spark: SparkSession, data_dir: str, top: int = 3
) -> DataFrame:
    """Return the top servers in each rack, ranked by total time with at least one active incident."""
    return incident_overlaps.rank_servers_by_incident_time(
        _read_incident_log(spark, data_dir), top
    )


def incident_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group incidents that cascade across a server's metrics and a rack's servers, and identify the root cause."""
    return incident_overlaps.find_cascades(_read_incident_log(spark, data_dir))


def _read_incident_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return StoredTables(spark, data_dir).read("incident_log")
