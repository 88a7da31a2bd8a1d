"""Tests for the CLI. Broker addresses are placeholders and are never contacted."""

from datetime import timedelta

import pytest

from rackwatch.cli import main, parse_arguments, run_batch_job, build_stream_job
from tests.builders import (
    make_payload,
    make_reading,
    make_record,
    make_series,
    write_tables,
)
from tests.streams import column

ENVIRONMENT = {
    "KAFKA_BOOTSTRAP_SERVERS": "broker:9092",
    "KAFKA_TOPIC": "metrics",
    "STARTING_OFFSETS": "latest",
}


@pytest.mark.parametrize(
    ("arguments", "environment", "expected"),
    [
        (
            "ingest --output out",
            {},
            ("kafka://localhost:9092", "server_telemetry", "earliest"),
        ),
        ("tail", {}, ("kafka://localhost:9092", "server_telemetry", "latest")),
        (
            "monitor --output out",
            ENVIRONMENT,
            ("kafka://broker:9092", "metrics", "latest"),
        ),
        (
            "alerts --output out --source data --topic raw --start earliest",
            ENVIRONMENT,
            ("data", "raw", "earliest"),
        ),
    ],
)
def test_option_precedence_is_arguments_then_environment_then_defaults(
    arguments, environment, expected
):
    options = parse_arguments(arguments.split(), environment)
    assert (options.source, options.topic, options.start) == expected


@pytest.mark.parametrize(
    "arguments",
    ["monitor", "run nothing --data data", "alerts --output out --forward pager"],
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit):
        parse_arguments(arguments.split(), {})


def test_lists_jobs_with_descriptions(capsys):
    main(["jobs"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        descriptions["flapping_servers"]
        == "Servers whose incidents keep reopening despite hysteresis."
    )


def test_monitor_resumes_from_ingest_offsets_with_custom_rules_and_windows(
    spark, tmp_path, capsys
):
    def run_command(command):
        source_args = f"--source {tmp_path} --topic telemetry_topic"
        return build_stream_job(
            spark, parse_arguments(f"{command} {source_args}".split(), {})
        ).catch_up()

    write_tables(tmp_path, telemetry_topic=[make_record(None)])
    run_command(f"ingest --output {tmp_path}/ingest")
    write_tables(
        tmp_path,
        telemetry_topic=[
            make_record(make_payload(row))
            for row in make_series([6000, 6000], "fan_speed")
        ],
        alert_rules=[
            ("LOUD_FAN", "fan_speed", 5000.0, 6000.0, 4000.0, "RPM", "FAN", 1)
        ],
    )
    job = run_command(
        f"monitor --output {tmp_path}/monitor --start {tmp_path}/ingest/positions --window 60 --slide 60 "
        f"--rules {tmp_path}/alert_rules.parquet --forward console"
    )
    assert job.read("quarantine").isEmpty()
    assert job.read("rack_thermal").selectExpr(
        "window_end - window_start"
    ).collect() == [(timedelta(minutes=1),)]
    assert column(job.read("notifications"), "incident_id") == [
        "INC-20261117-SRV001-FAN-0001"
    ]
    assert "CRITICAL LOUD FAN" in capsys.readouterr().out


def test_report_uses_configured_sink_and_output_mode(spark, tmp_path):
    readings = [
        make_reading(0, temperature=30.0),
        make_reading(1, temperature=99.0),
        make_reading(1200),
    ]
    write_tables(
        tmp_path, telemetry_topic=[make_record(make_payload(row)) for row in readings]
    )
    arguments = (
        f"report rack_thermal --source {tmp_path} --topic telemetry_topic --slide 600 "
        f"--mode append --sink json --sink-option path={tmp_path}/heat"
    )
    build_stream_job(spark, parse_arguments(arguments.split(), {})).catch_up()
    assert column(spark.read.json(f"{tmp_path}/heat"), "max_rack_temperature") == [30.0]


def test_builtin_job_persists_result_or_output_tables(spark, tmp_path):
    write_tables(tmp_path, telemetry=[make_reading(), make_reading(rack_id=None)])
    for job in ("topology_counts", "validate_telemetry_stream"):
        run_batch_job(
            spark,
            parse_arguments(
                f"run {job} --data {tmp_path} --output {tmp_path}/{job}".split(), {}
            ),
        )
    assert column(spark.read.parquet(f"{tmp_path}/topology_counts"), "scope") == [
        "fleet",
        "rack",
    ]
    assert (
        spark.read.parquet(f"{tmp_path}/validate_telemetry_stream/quarantine").count()
        == 1
    )
