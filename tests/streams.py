"""Helpers for testing streaming jobs across restarts and injected failures."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from rackwatch.sources.tables import StoredTables
from rackwatch.storage import Folder
from rackwatch.streaming.jobs import StreamJob
from tests.builders import write_tables


class StreamingJobRunner:
    """Appends rows to a source table and runs a job, rebuilding it each time to simulate a restart."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: Path,
        table: str,
        build: Callable[[DataFrame], StreamJob],
    ):
        self._tables = StoredTables(spark, str(data_dir))
        self._data_dir = data_dir
        self._table = table
        self.build = build

    def deliver(self, rows: Sequence[dict | tuple], flush: bool = True) -> StreamJob:
        write_tables(self._data_dir, **{self._table: rows})
        return self.restart(flush)

    def restart(self, flush: bool = True) -> StreamJob:
        return self.build(self._tables.stream(self._table)).catch_up(flush)


@contextmanager
def crash_after_writing(table: str) -> Iterator[None]:
    """Inject and expect a failure right after a batch is written to the table, so Spark replays the batch."""
    original_move_to = Folder.move_to

    def move_and_crash(source: Folder, target: Folder) -> Folder:
        moved_folder = original_move_to(source, target)
        if Path(target.path).parent.name == table:
            raise OSError("made-up crash")
        return moved_folder

    expected_errors = (StreamingQueryException, OSError)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        expected_errors, match="made-up crash"
    ):
        patch.setattr(Folder, "move_to", move_and_crash)
        yield


def column(rows: DataFrame, name: str) -> list:
    return sorted(rows.select(name).toArrow()[name].to_pylist())
