"""Compare each built-in job that can be expressed in SQL with its reference query in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from rackwatch.plans import (
    alert_tuning,
    alert_tuning_sql,
    alerting,
    alerting_sql,
    data_quality,
    data_quality_sql,
    fleet,
    fleet_sql,
    incident_history,
    incident_history_sql,
    ingestion,
    ingestion_sql,
    models,
    models_sql,
    sensor_health,
    sensor_health_sql,
    windows,
    windows_sql,
)
from rackwatch.scaling.skew import MAX_BROADCAST_BYTES, MIN_HOT_KEY_ROWS
from tests.builders import write_tables
from tests.compare import assert_same_rows, rows_of, run_duckdb_query
from tests.odd_fleet import generate_edge_case_tables

SQL_BY_JOB = {
    ingestion.ingest_telemetry_stream: ingestion_sql.DECODED_RECORDS,
    ingestion.ingest_from_saved_offsets: ingestion_sql.UNREAD_RECORDS,
    ingestion.live_topic_tail: ingestion_sql.LATER_RECORDS,
    ingestion.decode_telemetry: ingestion_sql.DECODED_RECORDS,
    ingestion.validate_telemetry_stream: ingestion_sql.READINGS_WITH_VALIDITY,
    ingestion.valid_telemetry: ingestion_sql.VALID_READINGS,
    ingestion.quarantined_telemetry: ingestion_sql.QUARANTINED_READINGS,
    ingestion.topic_to_quarantine: ingestion_sql.REJECTED_RECORDS,
    ingestion.dedupe_readings_stream: ingestion_sql.DISTINCT_READINGS,
    ingestion.latest_server_readings_upsert: ingestion_sql.LATEST_READINGS,
    ingestion.capture_files_ingest: ingestion_sql.CAPTURED_LINES,
    ingestion.backfill_merge: ingestion_sql.BACKFILLED_READINGS,
    windows.server_cpu_windows_stream: windows_sql.SERVER_CPU_WINDOWS,
    windows.server_memory_power_windows_stream: windows_sql.SERVER_MEMORY_POWER_WINDOWS,
    windows.rack_thermal_windows_stream: windows_sql.RACK_THERMAL_WINDOWS,
    windows.server_cpu_tumbling_windows: windows_sql.TUMBLING_CPU_WINDOWS,
    windows.final_rack_windows_append: windows_sql.FINAL_RACK_WINDOWS,
    windows.rack_window_updates_stream: windows_sql.RACK_WINDOW_UPDATES,
    windows.server_window_table_upsert: windows_sql.WATERMARKED_CPU_WINDOWS,
    windows.topic_to_window_tables: windows_sql.TOPIC_WINDOW_TABLES,
    windows.serve_window_tables: windows_sql.WINDOW_TABLES_AFTER_TWO_RUNS,
    windows.server_cpu_windows: windows_sql.SERVER_CPU_WINDOWS,
    windows.server_memory_power_windows: windows_sql.SERVER_MEMORY_POWER_WINDOWS,
    windows.rack_thermal_windows: windows_sql.RACK_THERMAL_WINDOWS,
    windows.hottest_racks_per_window: windows_sql.HOTTEST_RACKS,
    alerting.detect_incidents_stream: alerting_sql.INCIDENT_EVENTS,
    alerting.detect_incidents_with_timeouts: alerting_sql.EVENTS_WITH_TIMEOUTS,
    alerting.incident_stream_restart: alerting_sql.EVENTS_BY_RUN,
    alerting.incidents_in_arrival_order: alerting_sql.EVENTS_IN_ARRIVAL_ORDER,
    alerting.incidents_with_hold_back: alerting_sql.EVENTS_AFTER_BUFFERING,
    alerting.sweep_live_incidents: alerting_sql.EVENTS_WITH_SWEEPS,
    alerting.history_to_live_handover: alerting_sql.LIVE_EVENTS_AFTER_HISTORY,
    alerting.incident_records_upsert: alerting_sql.INCIDENT_RECORDS,
    alerting.topic_to_notifications: alerting_sql.TOPIC_NOTIFICATIONS,
    alerting.fleet_monitoring_job: alerting_sql.MONITORING_ROW_COUNTS,
    alerting.incident_events: alerting_sql.INCIDENT_EVENTS,
    alerting.incident_messages: alerting_sql.INCIDENT_MESSAGES,
    alerting.incident_replay_numbered: alerting_sql.FLEET_NUMBERED_EVENTS,
    alerting.incident_state_snapshot: alerting_sql.CURRENT_STATES,
    alerting.stale_incident_closures: alerting_sql.STALE_CLOSURES,
    alerting.alert_band_counters: alerting_sql.BAND_COUNTERS,
    alert_tuning.rule_backtest: alert_tuning_sql.TRIAL_ALARM_LOAD,
    alert_tuning.alert_suppression_report: alert_tuning_sql.SUPPRESSION,
    alert_tuning.time_in_alert_bands: alert_tuning_sql.TIME_IN_BANDS,
    alert_tuning.incident_context: alert_tuning_sql.OPENING_CONTEXT,
    alert_tuning.fault_detection_quality: alert_tuning_sql.DETECTION_QUALITY,
    data_quality.reject_counts_by_rule: data_quality_sql.REJECT_COUNTS,
    data_quality.quarantine_rate_stream: data_quality_sql.QUARANTINE_RATES,
    data_quality.id_format_violations: data_quality_sql.MALFORMED_IDS,
    data_quality.clamp_metrics: data_quality_sql.CLAMPED_READINGS,
    data_quality.conflicting_readings: data_quality_sql.CONFLICTING_READINGS,
    data_quality.late_readings_audit: data_quality_sql.LATE_READINGS,
    data_quality.payload_schema_audit: data_quality_sql.PAYLOAD_PROBLEMS,
    data_quality.topic_offset_gaps: data_quality_sql.OFFSET_GAPS,
    data_quality.topic_partition_health: data_quality_sql.PARTITION_HEALTH,
    fleet.topology_counts: fleet_sql.TOPOLOGY,
    fleet.server_shard_assignment: fleet_sql.SEVEN_SHARDS,
    fleet.shard_coverage_audit: fleet_sql.SHARD_COVERAGE,
    fleet.inventory_reconciliation: fleet_sql.INVENTORY_FINDINGS,
    fleet.reporting_completeness: fleet_sql.COMPLETENESS,
    fleet.reporting_sessions_stream: fleet_sql.REPORTING_SESSIONS,
    fleet.profile_usage_stream: fleet_sql.PROFILE_USAGE,
    fleet.rack_energy_hourly: fleet_sql.HOURLY_ENERGY,
    fleet.rack_peak_power: fleet_sql.PEAK_POWER,
    fleet.hourly_metric_rollups: fleet_sql.HOURLY_ROLLUPS,
    sensor_health.operating_band_counts: sensor_health_sql.OPERATING_BANDS,
    sensor_health.metric_correlations: sensor_health_sql.CORRELATIONS,
    sensor_health.step_continuity_violations: sensor_health_sql.SENSOR_JUMPS,
    sensor_health.stuck_sensor_runs: sensor_health_sql.FLATLINES,
    sensor_health.baseline_outliers: sensor_health_sql.OUTLIERS,
    incident_history.notification_feed_stream: incident_history_sql.NOTIFICATIONS,
    incident_history.incident_table_merge: incident_history_sql.CURRENT_INCIDENTS,
    incident_history.incident_resolution_stats: incident_history_sql.RESOLUTION_STATS,
    incident_history.incident_log_audit: incident_history_sql.LIFECYCLE_VIOLATIONS,
    incident_history.abandoned_incidents: incident_history_sql.ABANDONED_INCIDENTS,
    incident_history.hourly_incident_load: incident_history_sql.HOURLY_LOAD,
    incident_history.flapping_servers: incident_history_sql.FLAPPING_SERVERS,
    incident_history.concurrent_incident_types: incident_history_sql.CONCURRENT_TYPES,
    incident_history.rack_incident_storms: incident_history_sql.RACK_STORMS,
    incident_history.worst_servers_per_rack: incident_history_sql.TOP_INCIDENT_SERVERS,
    incident_history.incident_cascades: incident_history_sql.CASCADES,
    models.power_model_fit: models_sql.POWER_MODELS,
    models.thermal_inertia_fit: models_sql.THERMAL_MODELS,
}


@pytest.fixture(scope="module")
def data_dirs(spark, sample_data, tmp_path_factory):
    edge_case_tables = generate_edge_case_tables()
    rules_only_tables = {
        name: rows if "rule" in name else [] for name, rows in edge_case_tables.items()
    }
    return {
        "sample": str(sample_data / "sf0.001"),
        "odd": write_tables(tmp_path_factory.mktemp("odd"), **edge_case_tables),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), **rules_only_tables),
    }


@pytest.fixture(scope="module")
def runs(request, spark, data_dirs):
    """Yield futures for the selected jobs, run concurrently because each is too small to saturate a machine.

    On the edge-case ("odd") tables, jobs are forced onto the large-input code paths, which split hot keys.
    """

    def run_job(job, tables):
        session = spark.newSession()
        if tables == "odd":
            session.conf.set(MIN_HOT_KEY_ROWS, "1")
            session.conf.set(MAX_BROADCAST_BYTES, "0")
        return rows_of(job(session, data_dirs[tables]))

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["job"], case["tables"]): pool.submit(run_job, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
@pytest.mark.parametrize("tables", ["odd", "sample", "empty"])
def test_job_matches_reference_sql(runs, data_dirs, job, tables):
    expected = run_duckdb_query(SQL_BY_JOB[job], data_dirs[tables])
    assert (
        expected or tables != "odd"
    ), "the odd tables should give every job something to find"
    assert_same_rows(runs[job, tables].result(), expected)
