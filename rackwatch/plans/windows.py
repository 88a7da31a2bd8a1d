"""Streaming and batch jobs that aggregate load and temperature over time windows."""

from collections.abc import Callable
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from rackwatch.functions.sql import literal
from rackwatch.operators.windows import (
    ACTIVE_SERVERS,
    RACK_THERMAL,
    SERVER_CPU,
    SERVER_MEMORY_POWER,
    SLIDING,
    STANDARD_REPORTS,
    TUMBLING,
    WindowReport,
    Windows,
    find_hottest_racks,
    build_window_report,
)
from rackwatch.service import TopicService
from rackwatch.sources.replay import Replay
from rackwatch.sources.tables import StoredTables
from rackwatch.sources.topics import (
    EARLIEST,
    LATER_TOPIC,
    STORED_TOPIC,
    StoredTopic,
    compute_next_offsets,
)
from rackwatch.storage import resolve_output_folder
from rackwatch.streaming.monitor import monitor_job
from rackwatch.streaming.windows import WindowOutput, window_job


def server_cpu_windows_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    windows: Windows = SLIDING,
    mode: str = "update",
    sink: str = "parquet",
) -> DataFrame:
    """Track each server's mean and peak CPU load over sliding windows of the validated stream."""
    return _run_streaming_report(
        spark, data_dir, output, SERVER_CPU, windows, mode, sink
    ).drop("reading_count")


def server_memory_power_windows_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    windows: Windows = SLIDING,
    mode: str = "update",
    sink: str = "parquet",
) -> DataFrame:
    """Track each server's mean memory use and power draw over sliding windows of the validated stream."""
    return _run_streaming_report(
        spark, data_dir, output, SERVER_MEMORY_POWER, windows, mode, sink
    ).drop("reading_count")


def rack_thermal_windows_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    windows: Windows = SLIDING,
    mode: str = "update",
    sink: str = "parquet",
) -> DataFrame:
    """Track each rack's mean and peak temperature over sliding windows of the validated stream."""
    return _run_streaming_report(
        spark, data_dir, output, RACK_THERMAL, windows, mode, sink
    ).drop("reading_count")


def server_cpu_tumbling_windows(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    windows: Windows = TUMBLING,
) -> DataFrame:
    """Aggregate each server's CPU load over tumbling windows, so results roll up without double counting."""
    return _run_streaming_report(
        spark, data_dir, output, SERVER_CPU, windows, "complete"
    )


def final_rack_windows_append(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append each rack's thermal window once it is finalized; open windows remain in the state store."""
    return _run_streaming_report(
        spark, data_dir, output, RACK_THERMAL, SLIDING, "append"
    )


def rack_window_updates_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay readings in arrival order and log the rack windows each batch updates before they expire."""
    folder = resolve_output_folder(spark, output)
    readings = StoredTables(spark, data_dir).valid_stream()
    replay = Replay.by_arrival(
        readings.select("received_at", *RACK_THERMAL.inputs), folder / "deliveries"
    )
    report = replace(
        RACK_THERMAL, more_totals={"delivery_start": ("max(delivery_start)", "max")}
    )
    job = window_job(replay.stream(), report, folder, output=WindowOutput("changes"))
    replay.feed(job.start())
    return job.read(report.name).select(
        "delivery_start", *report.columns(with_count=True)
    )


def server_window_table_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay readings in arrival order and upsert the CPU window table, restarting the job halfway through."""
    folder = resolve_output_folder(spark, output)
    readings = StoredTables(spark, data_dir).valid_stream()
    replay = Replay.by_arrival(
        readings.select("received_at", *SERVER_CPU.inputs), folder / "deliveries"
    )
    for max_batches in (len(replay.waiting()) // 2, None):
        job = window_job(replay.stream(), SERVER_CPU, folder)
        replay.feed(job.start(), max_batches)
    return job.read(SERVER_CPU.name).select(SERVER_CPU.columns(with_count=True))


def topic_to_window_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the analytics job from raw topic records to the three window tables, and return their union."""
    job = (
        TopicService(spark, data_dir, STORED_TOPIC, EARLIEST, output)
        .monitor(STANDARD_REPORTS)
        .catch_up()
    )
    return _union_reports(job.read)


def serve_window_tables(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    file_format: str = "parquet",
    mode: str = "update",
) -> DataFrame:
    """Update the three window tables over two runs, then read their files as an external consumer would.

    The first run processes the stored topic and the second processes records published later.
    Each table is written to a folder with the same name.
    """
    tables = StoredTables(spark, data_dir)
    folder = resolve_output_folder(spark, output)
    later_records = StoredTopic(tables, LATER_TOPIC).stream(
        compute_next_offsets(tables.read(STORED_TOPIC)), folder
    )
    initial_records = tables.stream(STORED_TOPIC)
    records = initial_records.selectExpr("*", "1 AS run_no").unionByName(
        later_records.selectExpr("*", "2 AS run_no")
    )
    replay = Replay(records.drop("msg_key"), "run_no", folder / "deliveries")
    for run_no in (1, 2):
        replay.deliver(run_no)
        job = monitor_job(
            replay.stream(),
            folder,
            STANDARD_REPORTS,
            output=WindowOutput(mode, file_format),
        ).catch_up()

    def read_table_files(name: str) -> DataFrame:
        return spark.read.load(
            (folder / name).pattern, file_format, job.tables[name].schema
        )

    return _union_reports(read_table_files)


def active_servers_estimate_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate the distinct server count per sliding window, to quickly detect a producer that stops reporting."""
    readings = (
        StoredTables(spark, data_dir).valid_stream().select("event_time", "server_id")
    )
    job = window_job(
        readings,
        ACTIVE_SERVERS,
        resolve_output_folder(spark, output),
        output=WindowOutput("complete"),
    )
    return (
        job.catch_up()
        .read(ACTIVE_SERVERS.name)
        .select(ACTIVE_SERVERS.columns(with_count=True))
    )


def server_cpu_windows(
    spark: SparkSession, data_dir: str, windows: Windows = SLIDING
) -> DataFrame:
    """Recompute each server's CPU windows from stored history."""
    return _run_batch_report(spark, data_dir, SERVER_CPU, windows)


def server_memory_power_windows(
    spark: SparkSession, data_dir: str, windows: Windows = SLIDING
) -> DataFrame:
    """Recompute each server's memory and power windows from stored history."""
    return _run_batch_report(spark, data_dir, SERVER_MEMORY_POWER, windows)


def rack_thermal_windows(
    spark: SparkSession, data_dir: str, windows: Windows = SLIDING
) -> DataFrame:
    """Recompute each rack's thermal windows from stored history."""
    return _run_batch_report(spark, data_dir, RACK_THERMAL, windows)


def hottest_racks_per_window(
    spark: SparkSession, data_dir: str, top: int = 3
) -> DataFrame:
    """Rank the hottest racks in each sliding window and identify the server that reported each peak."""
    return find_hottest_racks(StoredTables(spark, data_dir).valid_readings(), top)


def _run_streaming_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    report: WindowReport,
    windows: Windows,
    mode: str,
    sink: str = "parquet",
) -> DataFrame:
    input_cols = (
        report.inputs if windows.clock_lead is None else [*report.inputs, "received_at"]
    )
    readings = StoredTables(spark, data_dir).valid_stream().select(input_cols)
    job = window_job(
        readings,
        report,
        resolve_output_folder(spark, output),
        windows,
        WindowOutput.to(sink, mode),
    )
    return job.catch_up().read(report.name).select(report.columns(with_count=True))


def _union_reports(read_table: Callable[[str], DataFrame]) -> DataFrame:
    tables = (
        read_table(report.name).selectExpr(
            f"{literal(report.name)} AS table_name", *report.columns()
        )
        for report in STANDARD_REPORTS
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)


def _run_batch_report(
    spark: SparkSession, data_dir: str, report: WindowReport, windows: Windows
) -> DataFrame:
    return build_window_report(
        StoredTables(spark, data_dir).valid_readings(), report, windows
    ).select(report.columns())
