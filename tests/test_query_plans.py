"""Tests for physical plan properties that determine the cost of the main jobs at scale."""

import re

import pytest
from pyspark.sql import functions as F

from rackwatch.operators.decoding import decode_readings
from rackwatch.operators.ordering import valid_timeline
from rackwatch.operators.validation import valid_readings
from rackwatch.plans import (
    alert_tuning,
    alerting,
    data_quality,
    ingestion,
    sensor_health,
    windows,
)
from rackwatch.rules import DEFAULT_RULES
from rackwatch.scaling.skew import MIN_HOT_KEY_ROWS
from rackwatch.sinks.tables import SnapshotTable
from rackwatch.sources.tables import StoredTables
from rackwatch.streaming.alerts import LIVE_ALERTS, IncidentDetector
from tests.builders import frame, make_series, write_tables


@pytest.fixture
def plan_of(spark, sample_data, capsys):
    def explain_job(job):
        job(spark, str(sample_data / "sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain_job


def steps(plan):
    """Return the plan's operator names, from the scan upwards."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_validation_filters_are_pushed_down_to_parquet_scan(plan_of):
    (pushed_filters,) = re.findall(
        "PushedFilters: .*", plan_of(ingestion.valid_telemetry)
    )
    assert (
        "LessThanOrEqual(temperature,50.0)" in pushed_filters
        and "IsNotNull(server_id)" in pushed_filters
    )


@pytest.mark.parametrize(
    "job", [data_quality.topic_offset_gaps, data_quality.flooding_keys_estimate]
)
def test_message_metadata_audits_prune_payload_column(plan_of, job):
    assert "msg_value" not in plan_of(job)


@pytest.mark.parametrize(
    "job",
    [
        alerting.incident_events,
        alerting.alert_band_counters,
        sensor_health.baseline_outliers,
    ],
)
def test_all_rules_share_one_scan_and_one_shuffle_without_python_udfs(plan_of, job):
    plan = plan_of(job)
    assert steps(plan).count("Scan") == steps(plan).count("Exchange") == 1
    assert "Python" not in plan


@pytest.mark.parametrize(
    ("job", "passes"),
    [
        (alerting.incident_events, 2),
        (alerting.alert_band_counters, 2.5),
        (sensor_health.baseline_outliers, 2.5),
        (sensor_health.cooling_fault_residuals, 2.5),
        (alert_tuning.incident_context, 3),
    ],
)
def test_hot_key_splitting_has_bounded_read_amplification(
    spark, tmp_path, monkeypatch, job, passes
):
    """Half of all readings come from one server. Hot key detection counts as one of the passes."""
    session = spark.newSession()
    session.conf.set(MIN_HOT_KEY_ROWS, "1")
    loads = [95, 95, 60, 60] * 5
    write_tables(
        tmp_path,
        telemetry=make_series(loads * 10),
        alert_rules=[vars(rule) for rule in DEFAULT_RULES],
    )
    write_tables(
        tmp_path,
        telemetry=[
            row for n in range(10) for row in make_series(loads, server_id=f"other {n}")
        ],
    )
    rows_read = spark.sparkContext.accumulator(0)
    telemetry_df = StoredTables(session, str(tmp_path)).read("telemetry")
    instrumented_df = telemetry_df.filter(
        F.udf(lambda _: rows_read.add(1) is None, "boolean")("reading_id")
    )
    monkeypatch.setattr(
        StoredTables, "valid_timeline", lambda _: valid_timeline(instrumented_df)
    )

    job(session, str(tmp_path)).write.format("noop").mode("append").save()
    assert 2 * 400 <= rows_read.value <= passes * 400


def test_hot_key_filter_is_pushed_down_to_parquet_scan(
    spark, tmp_path, as_if_huge, capsys
):
    timeline = StoredTables(
        spark, write_tables(tmp_path, telemetry=make_series(range(50)))
    ).valid_timeline()
    timeline.rows().filter(timeline.is_cut).explain("formatted")
    assert "EqualTo(server_id,SRV001)" in capsys.readouterr().out


def test_watermark_filter_is_pushed_down_to_buffered_readings_scan(
    spark, folder, monkeypatch, capsys
):
    original_replace = SnapshotTable.replace

    def explain_and_replace(table, df, batch_id):
        if table.folder.path.endswith("held_back_readings"):
            df.explain("formatted")
        original_replace(table, df, batch_id)

    monkeypatch.setattr(SnapshotTable, "replace", explain_and_replace)
    detector = IncidentDetector(
        frame(spark, make_series([40])), folder, LIVE_ALERTS, ["reading_id"]
    )
    for batch_id in range(2):
        detector(frame(spark, make_series([40], since=600 * batch_id)), batch_id)
    assert "GreaterThan(event_time," in capsys.readouterr().out


def test_readings_are_preaggregated_before_sliding_window_expansion(plan_of):
    operators = steps(plan_of(windows.rack_thermal_windows))
    assert (
        operators.index("HashAggregate")
        < operators.index("Exchange")
        < operators.index("Expand")
    )


def test_validation_does_not_reparse_payloads(plan_of):
    def decode_topic(spark, data_dir):
        return decode_readings(StoredTables(spark, data_dir).read("telemetry_topic"))

    validation_plan = plan_of(
        lambda spark, data_dir: valid_readings(decode_topic(spark, data_dir))
    )
    assert (
        validation_plan.count("from_json")
        == plan_of(decode_topic).count("from_json")
        == 3
    )
