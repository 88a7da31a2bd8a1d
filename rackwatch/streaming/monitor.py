"""The monitoring service, which turns raw records into readings, window tables, incidents and an outbox."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from rackwatch.operators.decoding import decode_readings
from rackwatch.operators.validation import failed_fields_expr, with_validity_flag
from rackwatch.operators.windows import SLIDING, WindowReport, Windows
from rackwatch.scaling.skew import repartition_if_small
from rackwatch.schema import RECORD_KEY
from rackwatch.session import run_concurrently
from rackwatch.storage import Folder
from rackwatch.streaming.alert_ledger import AlertSettings
from rackwatch.streaming.alerts import IncidentDetector
from rackwatch.streaming.ingest import ValiditySplitWriter
from rackwatch.streaming.jobs import StreamJob, build_table_job
from rackwatch.streaming.windows import WindowOutput, WindowTables

# The monitor's window tables never drop late readings.
NO_WATERMARK_OUTPUT = WindowOutput("complete")

_RECORD_FIELDS = (*RECORD_KEY, "broker_time", "msg_value")


def monitor_job(
    records: DataFrame,
    folder: Folder,
    reports: Sequence[WindowReport] = (),
    alert_settings: AlertSettings | None = None,
    windows: Windows = SLIDING,
    output: WindowOutput = NO_WATERMARK_OUTPUT,
) -> StreamJob:
    """Decode and validate a stream of records, then optionally update window `reports` and raise alerts.

    Runs as one query with one checkpoint, so the topic is read and decoded once, and all tables cover
    the same records. Rejected records go to `quarantine` with their raw payload and failed fields.
    """
    records = records.select(*_RECORD_FIELDS)
    flagged_df = _decode_and_validate(records)
    split_writer = ValiditySplitWriter(
        flagged_df,
        folder,
        evidence={"msg_value": "msg_value", "failed_fields": failed_fields_expr()},
    )
    window_writer = (
        WindowTables(flagged_df, folder, reports, windows, output) if reports else None
    )
    detector = (
        IncidentDetector(
            flagged_df.drop("is_valid"), folder, alert_settings, RECORD_KEY
        )
        if alert_settings
        else None
    )
    stages = [stage for stage in (window_writer, detector) if stage]

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        split_writer(_decode_and_validate(repartition_if_small(batch_df)), batch_id)
        valid_df = split_writer.valid.read_batch(batch_id)
        run_concurrently(
            folder.spark, [partial(stage, valid_df, batch_id) for stage in stages]
        )

    tables = {
        name: table
        for stage in (split_writer, *stages)
        for name, table in stage.tables.items()
    }
    return build_table_job(records, folder, tables, write_batch, detector)


def _decode_and_validate(records: DataFrame) -> DataFrame:
    return with_validity_flag(decode_readings(records, keep=_RECORD_FIELDS))
