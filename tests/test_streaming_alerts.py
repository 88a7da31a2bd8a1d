"""Tests for streaming incident detection and the end-to-end monitor job, including restart and crash recovery."""

from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from rackwatch.operators.incident_views import (
    get_current_states,
    incident_events,
    incident_records,
)
from rackwatch.operators.incidents import trace_incidents
from rackwatch.operators.validation import with_validity_flag
from rackwatch.operators.windows import STANDARD_REPORTS
from rackwatch.plans.alerting import incident_replay_numbered, incident_stream_restart
from rackwatch.rules import DEFAULT_RULES, INACTIVITY_TIMEOUT
from rackwatch.schema import CLOSED, OPENED, RECOVERY_STARTED
from rackwatch.sources.tables import StoredTables
from rackwatch.streaming.alert_ledger import (
    AlertSettings,
    read_current_states,
    sweep_incidents,
)
from rackwatch.streaming.alerts import IncidentDetector, alert_job
from rackwatch.streaming.monitor import monitor_job
from tests.builders import (
    at,
    frame,
    make_payload,
    make_reading,
    make_record,
    make_series,
    write_tables,
)
from tests.compare import assert_same_rows, rows_of
from tests.incident_model import (
    select_compared_columns,
    make_cpu_rule,
    compute_expected_events,
    make_random_readings,
)
from tests.streams import StreamingJobRunner, column, crash_after_writing


@pytest.fixture
def alerting(spark, tmp_path, folder):
    def make_runner(**settings):
        return StreamingJobRunner(
            spark,
            tmp_path,
            "telemetry",
            lambda stream: alert_job(stream, folder, AlertSettings(**settings)),
        )

    return make_runner


def test_incremental_runs_match_single_batch_run(spark, folder, alerting, at_any_scale):
    rules = [make_cpu_rule(2, 2, 2), make_cpu_rule(3, 1, 4)]
    readings = make_random_readings(seed=4, runs=400)
    runner = alerting(rules=rules, timeout=INACTIVITY_TIMEOUT, keep_records=True)
    for batch in (readings[:333], readings[333:335], readings[335:]):
        job = runner.deliver(batch)

    assert_same_rows(
        select_compared_columns(job.read("incident_events")),
        compute_expected_events(readings, rules, INACTIVITY_TIMEOUT),
    )
    clock = readings[-1]["event_time"]
    batch_trace = trace_incidents(
        frame(spark, readings),
        rules,
        timeout=INACTIVITY_TIMEOUT,
        clock=clock,
        with_peaks=True,
    )
    events = job.read("incident_events").drop("timed_out", "released_at", "swept_at")
    assert_same_rows(events, incident_events(batch_trace, rules))
    assert_same_rows(job.read("incident_records"), incident_records(batch_trace))
    assert_same_rows(read_current_states(folder), get_current_states(batch_trace))


def test_crash_after_any_table_write_does_not_duplicate_notifications(alerting):
    forwarded = set()
    runner = alerting(
        keep_notifications=True,
        forward=lambda events: forwarded.update(column(events, "event_type")),
    )
    first, second, third = make_series([95, 95, 95])
    runner.deliver([first])
    with crash_after_writing("incident_state"):
        runner.deliver([second])
    for table in ("incident_events", "notifications"):
        with crash_after_writing(table):
            runner.restart()
    job = runner.deliver([third])

    assert column(job.read("incident_events"), "reading_id") == [second["reading_id"]]
    assert_same_rows(job.read("notifications"), job.read("incident_events"))
    assert forwarded == {OPENED}


def test_inactive_server_times_out_once_when_other_servers_advance_watermark(alerting):
    runner = alerting(timeout=timedelta(minutes=5))
    runner.deliver(make_series([95, 95]) + [make_reading(304, server_id="other")])
    runner.deliver([make_reading(305, server_id="other")])
    events = (
        runner.deliver(make_series([95], since=900))
        .read("incident_events")
        .orderBy("reading_id", "timed_out")
    )
    assert events.select(
        "event_type", "timed_out", "notification_required"
    ).collect() == [
        (OPENED, False, True),
        (CLOSED, True, False),
        (OPENED, False, True),
    ]


def test_buffering_reorders_out_of_order_readings(alerting):
    spike, late_reading, second_spike, confirmation = make_series([95, 40, 95, 95])
    runner = alerting(hold_back=timedelta(seconds=30))
    assert (
        runner.deliver([spike, second_spike], flush=False)
        .read("incident_events")
        .isEmpty()
    )
    job = runner.deliver(
        [late_reading, confirmation, make_reading(45, server_id="other")], flush=False
    )
    assert column(job.read("incident_events"), "reading_id") == [
        confirmation["reading_id"]
    ]


def test_large_skewed_batch_is_scanned_three_times(spark, tmp_path, folder, as_if_huge):
    """Expect one scan for the watermark and hot keys, one for rows to buffer, and one for rows ready to process."""
    telemetry = StoredTables(
        spark, write_tables(tmp_path, telemetry=make_series([95, 95, 60, 60] * 25))
    ).read("telemetry")
    rows_read = spark.sparkContext.accumulator(0)
    instrumented_df = telemetry.filter(
        F.udf(lambda _: rows_read.add(1) is None, "boolean").asNondeterministic()(
            "reading_id"
        )
    )

    IncidentDetector(
        telemetry,
        folder,
        AlertSettings(hold_back=timedelta(seconds=30)),
        ["reading_id"],
    )(instrumented_df, 0)
    assert rows_read.value == 3 * 100


def test_watermark_advances_on_invalid_readings_but_not_on_null_arrival_times(
    spark, tmp_path, folder, at_any_scale
):
    settings = AlertSettings(DEFAULT_RULES[:1], hold_back=timedelta(seconds=30))
    runner = StreamingJobRunner(
        spark,
        tmp_path,
        "telemetry",
        lambda stream: alert_job(with_validity_flag(stream), folder, settings),
    )
    (spike,) = make_series([95], received_at=None)
    for batch in ([], [spike, spike, make_reading(900, received_at=None)]):
        assert runner.deliver(batch, flush=False).read("incident_events").isEmpty()

    job = runner.deliver(
        [make_reading(30, server_id=None), make_reading(20, event_time=None)],
        flush=False,
    )
    events = job.read("incident_events").select(
        "reading_id", "event_type", "released_at"
    )
    assert rows_of(events) == [
        {"reading_id": spike["reading_id"], "event_type": OPENED, "released_at": at(30)}
    ]


def test_final_flush_processes_buffered_readings_once_despite_crash(alerting):
    runner = alerting(hold_back=timedelta(seconds=30))
    readings = make_series([95, 95])
    job = runner.deliver(readings, flush=False)
    with crash_after_writing("incident_state"):
        job.flush()
    for _ in range(2):
        assert column(runner.restart().read("incident_events"), "reading_id") == [
            readings[1]["reading_id"]
        ]


def test_idle_source_flushes_buffer_then_times_out_incidents(alerting):
    job = alerting(hold_back=timedelta(seconds=30), timeout=INACTIVITY_TIMEOUT).deliver(
        make_series([95, 95]), flush=False
    )
    for idle_seconds, expected in [
        (29, []),
        (1799, [OPENED]),
        (1800, [CLOSED, OPENED]),
        (1810, [CLOSED, OPENED]),
    ]:
        job.pending.wait(timedelta(seconds=idle_seconds))
        assert column(job.read("incident_events"), "event_type") == expected


def test_running_job_detects_idle_source(spark, tmp_path, alerting):
    def stop_on_first_event(events):
        if not events.isEmpty():
            spark.streams.active[0].stop()

    readings = StoredTables(
        spark, write_tables(tmp_path, telemetry=make_series([95, 95]))
    ).valid_stream()
    job = alerting(hold_back=timedelta(seconds=0.5), forward=stop_on_first_event).build(
        readings
    )
    job.run(check_every=timedelta(seconds=0.2))
    assert column(job.read("incident_events"), "event_type") == [OPENED]


def test_clock_skew_does_not_time_out_other_servers(alerting):
    runner = alerting(timeout=INACTIVITY_TIMEOUT, clock_lead=timedelta(minutes=1))
    runner.deliver(
        [
            *make_series([95, 95]),
            make_reading(3600, server_id="fast", received_at=at(5)),
        ]
    )
    assert column(
        runner.deliver(make_series([95, 95], since=10)).read("incident_events"),
        "event_type",
    ) == [OPENED]


def test_sweep_closes_inactive_incident_once_and_detection_resumes(folder, alerting):
    runner = alerting(keep_notifications=True, keep_records=True)
    sweep_incidents(folder, at(9000))
    job = runner.deliver(
        make_series([95, 95]) + make_series([95, 95], since=1, server_id="later")
    )
    for clock in (None, "half past", at(1804)):
        sweep_incidents(folder, clock)
    with crash_after_writing("incident_state"):
        sweep_incidents(folder, at(1805))
    sweep_incidents(folder, at(1805).isoformat())
    assert column(job.read("incident_records"), "status") == ["CLOSED", "OPEN"]

    events = (
        runner.deliver(make_series([95], since=2000))
        .read("incident_events")
        .filter("server_id = 'SRV001'")
    )
    actual_df = events.orderBy("reading_id", "timed_out").select(
        "event_type", "swept_at", "notification_required"
    )
    assert [tuple(row.values()) for row in rows_of(actual_df)] == [
        (OPENED, None, True),
        (CLOSED, at(1805), False),
        (OPENED, None, True),
    ]


def test_streaming_job_bootstraps_from_history_only_once(spark, tmp_path, folder):
    *history, third_spike, first_recovery, second_recovery = make_series(
        [95, 95, 95, 60, 60]
    )
    history_df = frame(spark, history)
    runner = StreamingJobRunner(
        spark,
        tmp_path,
        "telemetry",
        lambda stream: alert_job(stream, folder, AlertSettings(), history=history_df),
    )
    with crash_after_writing("incident_state"):
        runner.deliver([third_spike, first_recovery])
    runner.restart()
    events = runner.deliver([second_recovery]).read("incident_events")
    assert column(events, "event_type") == [CLOSED, OPENED, RECOVERY_STARTED]
    assert set(column(events, "incident_id")) == {"INC-20261117-SRV001-CPU-0001"}


def test_events_are_forwarded_in_order_per_server(alerting, as_if_huge):
    forwarded = []
    readings = [
        row | {"event_time": at(0)} for row in make_series([95, 95, 60, 60] * 10)
    ]
    runner = alerting(
        forward=lambda events: forwarded.extend(
            row.event_type for row in events.collect()
        )
    )
    runner.deliver(readings[::-1])
    assert forwarded == [OPENED, RECOVERY_STARTED, CLOSED] * 10


def test_incident_state_is_preserved_while_rule_is_disabled(alerting):
    cpu_rule, memory_rule, *_ = DEFAULT_RULES
    readings = make_series([95, 95, 95, 95, 95, 60, 60, 95, 95])
    alerting(rules=[cpu_rule]).deliver(readings[:2])
    alerting(rules=[memory_rule]).deliver(readings[2:3])
    events = alerting(rules=[cpu_rule]).deliver(readings[3:]).read("incident_events")
    notified_ids = column(events.filter("notification_required"), "incident_id")
    assert (
        notified_ids == ["INC-20261117-SRV001-CPU-0001", "INC-20261117-SRV001-CPU-0002"]
        and events.count() == 4
    )


def test_open_incidents_persist_across_rule_changes(alerting):
    cpu_rule, memory_rule, *_ = DEFAULT_RULES
    readings = make_series([85] * 4, memory_utilization=85.0)
    alerting(rules=[cpu_rule]).deliver(readings[:2])
    job = alerting(
        rules=[memory_rule, replace(cpu_rule, critical_threshold=85.0)]
    ).deliver(readings[2:])
    assert sorted(
        job.read("incident_events").select("incident_id", "severity").collect()
    ) == [
        ("INC-20261117-SRV001-CPU-0001", "CRITICAL"),
        ("INC-20261117-SRV001-CPU-0001", "WARNING"),
        ("INC-20261117-SRV001-MEM-0001", "WARNING"),
    ]


@pytest.mark.parametrize(
    "job",
    [incident_stream_restart, incident_replay_numbered],
    ids=lambda job: job.__name__,
)
def test_rerun_without_new_readings_adds_no_events(spark, tmp_path, folder, job):
    rules = [vars(rule) for rule in DEFAULT_RULES]
    data_dir = write_tables(
        tmp_path, telemetry=make_series([95, 95, 60], since=1795), alert_rules=rules
    )
    assert [job(spark, data_dir, folder.path).count() for _ in range(2)] == [2, 2]


def test_monitor_output_after_crash_matches_uninterrupted_run(spark, tmp_path, folder):
    def make_job_builder(name):
        alert_settings = AlertSettings(keep_notifications=True)
        return lambda records: monitor_job(
            records, folder / name, STANDARD_REPORTS, alert_settings
        )

    records = [
        make_record(make_payload(row))
        for row in make_series([85, 85, 95, 105, 95, 60, 60])
    ] + [make_record(None)]
    runner = StreamingJobRunner(
        spark, tmp_path, "telemetry_topic", make_job_builder("interrupted")
    )
    runner.deliver(records[:3])
    with crash_after_writing("server_memory_power"):
        runner.deliver(records[3:])
    recovered_job = runner.restart()
    baseline_job = StreamingJobRunner(
        spark, tmp_path, "telemetry_topic", make_job_builder("undisturbed")
    ).restart()

    assert len(baseline_job.tables) == 7
    for table in baseline_job.tables:
        assert not baseline_job.read(table).isEmpty()
        assert_same_rows(recovered_job.read(table), baseline_job.read(table))
