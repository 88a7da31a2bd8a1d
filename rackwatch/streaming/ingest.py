"""Ingestion jobs that decode topic records, validate readings and load capture files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from rackwatch.functions.sql import columns
from rackwatch.operators.decoding import decode_captures, decode_readings
from rackwatch.operators.validation import with_validity_flag
from rackwatch.scaling.skew import repartition_if_small
from rackwatch.schema import RECORD_KEY
from rackwatch.sinks.tables import AppendTable, SnapshotTable, partition_by_date
from rackwatch.sources.topics import (
    OFFSETS_SCHEMA,
    compute_next_offsets,
    get_starting_offsets_table,
)
from rackwatch.storage import Folder
from rackwatch.streaming.jobs import StreamJob, build_table_job

_BY_DAY = partition_by_date("event_time")


class ValiditySplitWriter:
    """Routes each reading to either `valid_readings` or `quarantine`, based on its `is_valid` flag.

    Each batch is computed once and never cached: a single write partitions the rows by
    validity. The `evidence` columns help debug rejections and are only populated for rejected rows.
    """

    def __init__(
        self,
        flagged_df: DataFrame,
        folder: Folder,
        evidence: Mapping[str, str] | None = None,
    ):
        self._evidence = columns(
            **{
                name: f"if(is_valid, NULL, {expr})"
                for name, expr in (evidence or {}).items()
            }
        )
        self.valid = AppendTable(
            folder / "valid_readings",
            flagged_df.drop("is_valid", *self._evidence).schema,
            _BY_DAY,
        )
        self.quarantine = AppendTable(
            folder / "quarantine", flagged_df.withColumns(self._evidence).schema
        )
        self.tables = {"valid_readings": self.valid, "quarantine": self.quarantine}

    def __call__(self, flagged_df: DataFrame, batch_id: int) -> None:
        with self.valid.folder.draft() as staging_dir:
            split_dir = staging_dir / "sides"
            date_partition = columns(
                **{_BY_DAY.name: f"if(is_valid, {_BY_DAY.value}, 'any')"}
            )
            flagged_df.withColumns(self._evidence | date_partition).write.partitionBy(
                "is_valid", *date_partition
            ).parquet(split_dir.path)
            valid_dir, rejected_dir = (
                (split_dir / f"is_valid={flag}").create() for flag in ("true", "false")
            )
            self.valid.adopt(valid_dir, batch_id)
            reader = flagged_df.sparkSession.read.schema(self.quarantine.schema)
            rejected_df = reader.parquet(rejected_dir.pattern, recursiveFileLookup=True)
            self.quarantine.append(
                rejected_df.withColumns(columns(is_valid="false")), batch_id
            )


def ingest_job(records: DataFrame, folder: Folder) -> StreamJob:
    """Decode every record, append it to `readings`, and track each partition's next offset in `positions`.

    Another consumer can pass these offsets as its `start` to resume where this job stopped.
    """
    records = records.select(*RECORD_KEY, "msg_value")
    readings_table = AppendTable(
        folder / "readings", decode_readings(records).schema, _BY_DAY
    )
    offsets_table = SnapshotTable(folder / "positions", OFFSETS_SCHEMA)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        readings_table.append(decode_readings(repartition_if_small(batch_df)), batch_id)
        previous_offsets = (
            offsets_table.read()
            if batch_id
            else get_starting_offsets_table(folder).read()
        )
        all_offsets = previous_offsets.unionByName(
            compute_next_offsets(readings_table.read_batch(batch_id))
        )
        offsets_table.replace(
            all_offsets.groupBy("partition_id")
            .max("next_offset")
            .toDF(*previous_offsets.columns),
            batch_id,
        )

    return build_table_job(
        records,
        folder,
        {"readings": readings_table, "positions": offsets_table},
        write_batch,
    )


def validation_job(readings: DataFrame, folder: Folder) -> StreamJob:
    """Split a stream of readings into `valid_readings` and `quarantine`."""
    flagged_df = with_validity_flag(readings)
    split_writer = ValiditySplitWriter(flagged_df, folder)
    return build_table_job(flagged_df, folder, split_writer.tables, split_writer)


def capture_job(capture_files: DataFrame, folder: Folder) -> StreamJob:
    """Load a stream of capture files into `valid_readings`; invalid lines go to `quarantine` with their raw text."""
    flagged_df = with_validity_flag(decode_captures(capture_files))
    split_writer = ValiditySplitWriter(flagged_df, folder, evidence={"line": "line"})
    return build_table_job(flagged_df, folder, split_writer.tables, split_writer)
