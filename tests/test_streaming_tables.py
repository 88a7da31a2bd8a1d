"""Tests that tables built from reading and event streams are independent of arrival order, batching and replays."""

from rackwatch.operators.arrivals import sessionize_activity
from rackwatch.plans.fleet import hourly_metric_rollups
from rackwatch.streaming.incident_log import incident_table_job, notification_job
from rackwatch.streaming.readings import (
    activity_job,
    dedupe_job,
    latest_readings_job,
    profile_usage_job,
)
from tests.builders import at, frame, make_logged_event, make_reading, write_tables
from tests.compare import rows_of
from tests.streams import StreamingJobRunner, column, crash_after_writing


def test_dedupe_removes_duplicates_and_keeps_late_readings(spark, tmp_path, folder):
    runner = StreamingJobRunner(
        spark, tmp_path, "telemetry", lambda readings: dedupe_job(readings, folder)
    )
    with crash_after_writing("clean_readings"):
        runner.deliver(
            [
                make_reading(0, disk_read=0.0),
                make_reading(0, disk_read=-0.0),
                make_reading(0, disk_read=1.0),
            ]
        )
    runner.deliver([make_reading(0, disk_read=0.0), make_reading(700, disk_read=2.0)])
    late_readings = [
        make_reading(-2700, disk_read=3.0),
        make_reading(-2e9, disk_read=4.0),
    ]
    runner.deliver(
        [
            make_reading(0, disk_read=1.0),
            make_reading(700, disk_read=2.0),
            *late_readings,
        ]
    )
    job = runner.deliver(late_readings)

    assert column(job.read("clean_readings"), "disk_read") == [0.0, 1.0, 2.0, 3.0, 4.0]
    assert not (folder / "checkpoint" / "state").exists()
    clean_table = job.tables["clean_readings"]
    assert column(
        clean_table.read(clean_table.partitions_of(frame(spark, late_readings[:1]))),
        "disk_read",
    ) == [3.0]


def test_late_reading_does_not_overwrite_newer_reading(spark, tmp_path, folder):
    newer = make_reading(9)
    late = make_reading(1)
    tied = make_reading(server_id="B")
    tie_winner = make_reading(server_id="B")
    runner = StreamingJobRunner(
        spark,
        tmp_path,
        "telemetry",
        lambda readings: latest_readings_job(readings, folder),
    )
    runner.deliver([newer, tied])
    job = runner.deliver([late, tie_winner])
    assert column(job.read("latest_readings"), "reading_id") == [
        newer["reading_id"],
        tie_winner["reading_id"],
    ]


def test_late_reading_merges_two_sessions(spark, tmp_path, folder):
    def collect_sessions(job):
        return (
            sessionize_activity(job.read("activity"))
            .select("reading_count", "rack_count")
            .collect()
        )

    runner = StreamingJobRunner(
        spark, tmp_path, "telemetry", lambda readings: activity_job(readings, folder)
    )
    assert collect_sessions(runner.deliver([make_reading(0), make_reading(1800)])) == [
        (1, 1),
        (1, 1),
    ]
    assert collect_sessions(runner.deliver([make_reading(1, rack_id="RACK02")])) == [
        (3, 2)
    ]


def test_profile_usage_counts_each_reading_once_after_replay(spark, tmp_path, folder):
    servers = frame(
        spark,
        [("SRV001", 1, "RACK01", "NORMAL"), ("SRV002", 2, "RACK01", None)],
        "servers",
    )
    runner = StreamingJobRunner(
        spark,
        tmp_path,
        "telemetry",
        lambda readings: profile_usage_job(readings, servers, folder),
    )
    runner.deliver(
        [
            make_reading(cpu_utilization=10.0),
            make_reading(cpu_utilization=20.0),
            make_reading(server_id="SRV002"),
        ]
    )
    with crash_after_writing("profile_usage"):
        runner.deliver(
            [make_reading(cpu_utilization=60.0), make_reading(server_id="SRV003")]
        )
    usage = (
        runner.restart()
        .read("profile_usage")
        .select("workload_profile", "reading_count", "avg_cpu_utilization")
    )
    assert sorted(usage.collect()) == [
        ("NORMAL", 3, 30.0),
        ("UNLABELLED", 1, 35.0),
        ("UNLISTED", 1, 35.0),
    ]


def test_outbox_deduplicates_events_regardless_of_lateness(spark, tmp_path, folder):
    old_event, new_event = (
        make_logged_event("INC-1", days * 86_400, notification_required=True)
        for days in (0, 90)
    )
    runner = StreamingJobRunner(
        spark, tmp_path, "incident_log", lambda events: notification_job(events, folder)
    )
    for events in (
        [old_event, old_event, make_logged_event("INC-2", 0)],
        [new_event],
        [old_event],
    ):
        job = runner.deliver(events)
    assert column(job.read("outbox"), "event_id") == [
        old_event["event_id"],
        new_event["event_id"],
    ]


def test_late_event_backfills_incident_without_overwriting_status(
    spark, tmp_path, folder
):
    opened_event = make_logged_event("INC-1", 0, notification_required=True)
    timeout_event = make_logged_event("INC-1", 86_400, "CLOSED", rack_id="UNKNOWN")
    runner = StreamingJobRunner(
        spark,
        tmp_path,
        "incident_log",
        lambda events: incident_table_job(events, folder),
    )
    runner.deliver([timeout_event])
    with crash_after_writing("seen_events"):
        runner.deliver([opened_event, timeout_event])
    (incident,) = rows_of(runner.restart().read("incidents"))
    assert (incident["rack_id"], incident["status"], incident["first_seen"]) == (
        "RACK01",
        "CLOSED",
        at(0),
    )
    assert (incident["event_count"], incident["notified"], incident["timed_out"]) == (
        2,
        True,
        True,
    )


def test_rollup_overwrites_only_dates_present_in_input(spark, tmp_path, folder):
    two_days_dir = write_tables(
        tmp_path / "first", telemetry=[make_reading(0), make_reading(1800)]
    )
    second_day_dir = write_tables(tmp_path / "second", telemetry=[make_reading(9000)])
    hourly_metric_rollups(spark, two_days_dir, folder.path)
    rollups = hourly_metric_rollups(spark, second_day_dir, folder.path)
    assert column(
        rollups.filter("scope = 'fleet' AND metric = 'temperature'"), "hour_start"
    ) == [at(-1800), at(9000)]
