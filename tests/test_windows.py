"""Tests for batch and streaming window aggregations: boundaries, late data, output modes and restarts."""

from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest

from rackwatch.operators.windows import (
    RACK_THERMAL,
    SERVER_CPU,
    TUMBLING,
    Windows,
    build_standard_reports,
    build_window_report,
)
from rackwatch.sinks.tables import SnapshotTable
from rackwatch.sources.tables import StoredTables
from rackwatch.streaming.jobs import build_sink_job
from rackwatch.streaming.windows import WindowOutput, window_job
from tests.builders import at, frame, make_reading, make_series, write_tables
from tests.compare import assert_same_rows, rows_of
from tests.streams import StreamingJobRunner, column, crash_after_writing


def counts_by_start(report):
    return {row["window_start"]: row["reading_count"] for row in rows_of(report)}


@pytest.fixture
def thermal_runs(spark, tmp_path, folder):
    def make_runner(mode, windows=TUMBLING, **output_options):
        def build_job(readings):
            return window_job(
                readings,
                RACK_THERMAL,
                folder,
                windows,
                WindowOutput(mode, **output_options),
            )

        return StreamingJobRunner(spark, tmp_path, "telemetry", build_job)

    return make_runner


def test_reading_falls_in_ten_half_open_sliding_windows(spark):
    report = build_window_report(frame(spark, [make_reading(0)]), SERVER_CPU)
    assert column(report, "window_start") == [
        at(60 * minutes) for minutes in range(-9, 1)
    ]


def test_supports_window_duration_not_divisible_by_slide(spark):
    readings = make_series([step * 7 % 64 for step in range(120)])
    report = build_window_report(
        frame(spark, readings),
        SERVER_CPU,
        Windows(timedelta(seconds=100), timedelta(seconds=40)),
    )

    expected = {}
    for start in map(at, range(-120, 600, 40)):
        cpu_values = [
            row["cpu_utilization"]
            for row in readings
            if 0 <= (row["event_time"] - start).total_seconds() < 100
        ]
        if cpu_values:
            expected[start] = (
                len(cpu_values),
                pytest.approx(sum(cpu_values) / len(cpu_values), abs=0.00501),
                max(cpu_values),
            )
    agg_columns = ("reading_count", "avg_cpu_utilization", "max_cpu_utilization")
    assert {
        row["window_start"]: tuple(row[name] for name in agg_columns)
        for row in rows_of(report)
    } == expected


def test_rejects_invalid_slide_and_output_mode(thermal_runs):
    with pytest.raises(ValueError, match="slide"):
        Windows(timedelta(minutes=1), timedelta(minutes=2))
    with pytest.raises(ValueError, match="mode"):
        thermal_runs("upsert").deliver([make_reading()])


def test_standard_reports_streamed_to_spark_sink_match_batch_results(
    spark, tmp_path, folder
):
    readings = make_series(range(50)) + make_series(
        range(20, 50), "temperature", server_id="SRV002"
    )
    tables = StoredTables(spark, write_tables(tmp_path, telemetry=readings))
    batch_reports = build_standard_reports(tables.valid_readings())
    assert list(batch_reports) == ["server_cpu", "server_memory_power", "rack_thermal"]
    for name, report in build_standard_reports(tables.valid_stream()).items():
        build_sink_job(
            report, folder / name, "memory", "complete", queryName=name
        ).catch_up()
        assert_same_rows(spark.table(name), batch_reports[name])


@pytest.mark.parametrize("on_cluster", [False, True])
def test_spark_sink_job_handles_pre_epoch_timestamps_and_evicts_state(
    spark, tmp_path, folder, monkeypatch, on_cluster
):
    monkeypatch.setattr("rackwatch.streaming.jobs.is_on_cluster", lambda _: on_cluster)
    tables = StoredTables(
        spark,
        write_tables(
            tmp_path,
            telemetry=[make_reading(-3e9), make_reading(0), make_reading(1200)],
        ),
    )
    report = build_window_report(tables.valid_stream(), RACK_THERMAL, TUMBLING)
    build_sink_job(report, folder, "memory", queryName="heat").catch_up()
    assert counts_by_start(spark.table("heat")) == {at(-3e9): 1, at(0): 1, at(1200): 1}
    assert (
        spark.read.format("statestore").load((folder / "checkpoint").path).count() == 1
    )


def test_late_readings_are_counted_until_watermark_passes_window(
    spark, folder, thermal_runs
):
    forwarded = []
    runner = thermal_runs(
        "update",
        forward=lambda updated_df: forwarded.append(column(updated_df, "window_start")),
    )
    runner.deliver([make_reading(-3e9), make_reading(0), make_reading(1199)])
    with crash_after_writing("rack_thermal"):
        runner.deliver([make_reading(1), make_reading(1200)])
    runner.deliver([make_reading(2), make_reading(601)])

    parquet_df = spark.read.parquet((folder / "rack_thermal").path)
    assert counts_by_start(parquet_df) == {
        at(-3e9): 1,
        at(0): 2,
        at(600): 2,
        at(1200): 1,
    }
    assert parquet_df.count() == 4
    assert forwarded == [[at(-3e9), at(0), at(600)], [at(0), at(1200)], [at(600)]]
    assert not (folder / "checkpoint" / "state").exists()


def test_late_reading_rewrites_only_its_time_slot_and_bucket(folder, thermal_runs):
    def list_data_files():
        return set(Path(folder.path, "rack_thermal").glob("*/*.parquet"))

    thermal_runs("update", buckets=4).deliver(
        [make_reading(s, rack_id=f"RACK{n}") for n in range(20) for s in (0, 600)]
    )
    files_before = list_data_files()
    thermal_runs("update").deliver([make_reading(1, rack_id="RACK7")])
    assert (
        len({file.parent for file in files_before}) == 8
        and len({file.parent for file in files_before ^ list_data_files()}) == 1
    )
    with pytest.raises(ValueError, match="started with 4 buckets"):
        thermal_runs("update", buckets=5).restart()


def test_clock_skew_does_not_make_other_readings_late(thermal_runs):
    runner = thermal_runs("update", replace(TUMBLING, clock_lead=timedelta(minutes=1)))
    runner.deliver([make_reading(0), make_reading(3600, received_at=at(0))])
    assert counts_by_start(runner.deliver([make_reading(5)]).read("rack_thermal")) == {
        at(0): 2,
        at(3600): 1,
    }


def test_append_mode_writes_only_finalized_windows(folder, thermal_runs):
    runner = thermal_runs("append", file_format="json")
    assert (
        counts_by_start(
            runner.deliver([make_reading(0), make_reading(1199)]).read("rack_thermal")
        )
        == {}
    )
    with crash_after_writing("rack_thermal_open"):
        runner.deliver([make_reading(1), make_reading(1200)])
    assert counts_by_start(runner.restart().read("rack_thermal")) == {at(0): 2}
    assert runner.restart().read("rack_thermal").count() == 1
    assert column(
        SnapshotTable(folder / "rack_thermal_open").read(), "window_start"
    ) == [at(600), at(1200)]


def test_max_just_below_rounding_midpoint_rounds_down(spark):
    readings = [
        make_reading(0, temperature=45.00499999999),
        make_reading(600, temperature=45.005),
    ]
    report = build_window_report(frame(spark, readings), RACK_THERMAL, TUMBLING)
    assert column(report, "max_rack_temperature") == [45.0, 45.01]


def test_complete_mode_keeps_late_readings(thermal_runs):
    runner = thermal_runs("complete")
    runner.deliver([make_reading(0), make_reading(7200)])
    assert counts_by_start(runner.deliver([make_reading(1)]).read("rack_thermal")) == {
        at(0): 2,
        at(7200): 1,
    }


def test_starting_job_leaves_session_config_unchanged(spark, thermal_runs):
    original_conf = spark.conf.getAll
    thermal_runs("update").deliver([make_reading()])
    assert spark.conf.getAll == original_conf
