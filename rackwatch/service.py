"""Entry point for streaming jobs that consume the telemetry topic."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from rackwatch.operators.decoding import decode_readings
from rackwatch.operators.validation import valid_readings
from rackwatch.operators.windows import (
    SLIDING,
    WindowReport,
    Windows,
    build_window_report,
)
from rackwatch.schema import TELEMETRY_TOPIC
from rackwatch.sources.topics import EARLIEST, StartingOffsets, open_topic
from rackwatch.storage import resolve_output_folder
from rackwatch.streaming.alert_ledger import AlertSettings
from rackwatch.streaming.ingest import ingest_job
from rackwatch.streaming.jobs import StreamJob, build_sink_job
from rackwatch.streaming.monitor import NO_WATERMARK_OUTPUT, monitor_job
from rackwatch.streaming.windows import WindowOutput


class TopicService:
    """Builds streaming jobs on a topic. Each job needs its own output folder and resumes from it on restart.

    Args:
        source: `kafka://host:port,...` or a folder of stored tables.
        topic: The name of the topic, or of the table that holds its records.
        start: Starting offsets for the first run: `EARLIEST`, `LATEST` or a table of saved offsets.
        output: The folder for the job's tables and checkpoint. Defaults to a new temporary folder.
        kafka_options: Options passed to the Kafka connector.
        kafka_partitions: The topic's partition count. Lets Kafka seek directly to saved offsets.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        topic: str = TELEMETRY_TOPIC,
        start: StartingOffsets = EARLIEST,
        output: str | None = None,
        kafka_options: Mapping[str, str] | None = None,
        kafka_partitions: int | None = None,
    ):
        self._topic = open_topic(spark, source, topic, kafka_options, kafka_partitions)
        self._start = start
        self._folder = resolve_output_folder(spark, output)

    def tail(self, sink: str = "console", **sink_options: str) -> StreamJob:
        """Build a job that decodes every record and writes it to a Spark sink."""
        return build_sink_job(
            decode_readings(self._records()),
            self._folder,
            sink,
            "append",
            **sink_options,
        )

    def ingest(self) -> StreamJob:
        """Build a job that maintains the `readings` and `positions` tables."""
        return ingest_job(self._records(), self._folder)

    def report(
        self,
        report: WindowReport,
        windows: Windows = SLIDING,
        sink: str = "console",
        mode: str = "update",
        **sink_options: str,
    ) -> StreamJob:
        """Build a job that writes a watermarked window report of the valid readings to a Spark sink."""
        report_df = build_window_report(
            valid_readings(decode_readings(self._records())), report, windows
        )
        return build_sink_job(
            report_df.select(report.columns()), self._folder, sink, mode, **sink_options
        )

    def monitor(
        self,
        reports: Sequence[WindowReport] = (),
        alerts: AlertSettings | None = None,
        windows: Windows = SLIDING,
        output: WindowOutput = NO_WATERMARK_OUTPUT,
    ) -> StreamJob:
        """Build a job that maintains `valid_readings`, `quarantine`, one table per report, and any alert tables."""
        return monitor_job(
            self._records(), self._folder, reports, alerts, windows, output
        )

    def _records(self) -> DataFrame:
        return self._topic.stream(self._start, self._folder)
