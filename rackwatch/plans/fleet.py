"""Fleet jobs: inventory, producer coverage, power consumption and capacity usage."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from rackwatch.operators import capacity, inventory
from rackwatch.operators.arrivals import sessionize_activity
from rackwatch.sinks.tables import SnapshotTable, partition_by_date
from rackwatch.sources.tables import StoredTables
from rackwatch.storage import resolve_output_folder
from rackwatch.streaming.readings import activity_job, profile_usage_job


def topology_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reporting servers and racks, per rack and fleet-wide."""
    return inventory.summarize_topology(StoredTables(spark, data_dir).valid_readings())


def server_shard_assignment(
    spark: SparkSession, data_dir: str, total_shards: int = 7
) -> DataFrame:
    """Assign servers to producer replicas in balanced, contiguous shards."""
    return inventory.assign_shards(
        StoredTables(spark, data_dir).read("servers"), total_shards
    )


def shard_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each server is assigned to exactly one deployed replica."""
    tables = StoredTables(spark, data_dir)
    return inventory.check_shard_coverage(
        tables.read("servers"), tables.read("producers")
    )


def inventory_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile inventory with telemetry to find servers that are unlisted, never seen, inactive or in the wrong rack."""
    tables = StoredTables(spark, data_dir)
    return inventory.reconcile_inventory(
        tables.valid_readings(), tables.read("servers")
    )


def reporting_completeness(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2026, 11, 17, 23, tzinfo=UTC),
    end: datetime = datetime(2026, 11, 18, 1, tzinfo=UTC),
) -> DataFrame:
    """Compute each server's telemetry completeness and longest reporting gap between `start` and `end`."""
    tables = StoredTables(spark, data_dir)
    return inventory.compute_completeness(
        tables.valid_timeline(),
        tables.read("servers"),
        tables.read("producers"),
        start,
        end,
    )


def reporting_sessions_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize each server's readings using a 30-minute inactivity gap."""
    job = activity_job(
        StoredTables(spark, data_dir).valid_stream(),
        resolve_output_folder(spark, output),
    )
    return sessionize_activity(job.catch_up().read("activity"))


def profile_usage_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join the stream with the inventory and aggregate resource usage per workload profile."""
    tables = StoredTables(spark, data_dir)
    job = profile_usage_job(
        tables.valid_stream(),
        tables.read("servers"),
        resolve_output_folder(spark, output),
    )
    return job.catch_up().read("profile_usage").drop(*capacity.USAGE_SUMS)


def rack_energy_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly energy consumption per rack, independent of each server's reporting interval."""
    return capacity.compute_hourly_energy(
        StoredTables(spark, data_dir).valid_timeline()
    )


def rack_peak_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rack's peak total power draw, for capacity planning."""
    return capacity.compute_peak_power(StoredTables(spark, data_dir).valid_readings())


def hourly_metric_rollups(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate readings into hourly rollups for long-term storage. A rerun overwrites the affected date partitions."""
    table = SnapshotTable(
        resolve_output_folder(spark, output) / "hourly_rollups",
        partitioning=partition_by_date("hour_start"),
    )
    table.replace(
        capacity.compute_hourly_rollups(StoredTables(spark, data_dir).valid_readings())
    )
    return table.read()
