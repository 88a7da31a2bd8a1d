"""Folders of files that take each micro-batch all or nothing, and at most once.

`foreachBatch` may hand over a batch twice, and plain Parquet has no transactions. So a batch is
written to a hidden folder and then renamed to `batch=N`: readers never see half of it, and a
replayed batch finds its folder and does nothing. A table has one writer at a time.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass, field
from datetime import timedelta
from time import monotonic

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from rackwatch.functions.sql import columns, comma_join
from rackwatch.functions.times import (
    TEN_MINUTES,
    format_date,
    format_hour,
    format_iso_time,
    slot_start,
)
from rackwatch.scaling.skew import join_lookup, get_shuffle_partitions
from rackwatch.sinks.notes import get_or_init_layout_setting
from rackwatch.storage import Folder, OwnFolder

# Given the stored rows that a batch touches and the batch's own rows, the rows to write.
Merge = Callable[[DataFrame, DataFrame], DataFrame]

FILE_FORMATS = ("parquet", "orc", "json")

# How many shuffle tasks share a bucket of keys, unless the number of buckets is chosen.
_TASKS_PER_BUCKET = 256
# The only partition of a table that has no partitioning.
_UNPARTITIONED = ""


@dataclass(frozen=True)
class Partitioning:
    """Divides a table into `name=value` folders. The value must not be null or need escaping.

    Where a batch may span many partitions, `gather` spends a shuffle so that not every task writes
    a small file to each. Spark still splits a large partition among tasks.
    """

    name: str
    value: str
    gather: bool = False


def partition_by_date(time: str, gather: bool = False) -> Partitioning:
    return Partitioning("date", f"coalesce({format_date(time)}, 'unknown')", gather)


def partition_by_hour(time: str) -> Partitioning:
    return Partitioning("hour", format_hour(time))


def partition_by_slot(
    time: str, length: timedelta, keys: Sequence[str] = (), buckets: int = 1
) -> Partitioning:
    """By slots of time, each divided into `buckets` by the keys, as in `slot=2026-11-18T0110-3`."""
    start = f"replace(substring_index({format_iso_time(slot_start(time, length))}, ':', 2), ':')"
    bucket = f"pmod(xxhash64({comma_join(keys)}), {buckets})" if keys else "0"
    return Partitioning("slot", f"concat({start}, '-', {bucket})", gather=buckets > 1)


def resolve_bucket_count(folder: Folder, chosen: int | None = None) -> int:
    """Into how many buckets the job in `folder` divides its slots."""
    return get_or_init_layout_setting(
        folder,
        "buckets",
        chosen,
        default=1 + get_shuffle_partitions(folder.spark) // _TASKS_PER_BUCKET,
    )


@dataclass
class Table(ABC):
    """What all kinds of table share. A `schema` is needed only to read one that has no rows."""

    folder: Folder
    schema: StructType | str | None = None
    partitioning: Partitioning | None = None
    file_format: str = "parquet"
    # A finished batch never changes, so its partitions are listed once.
    _listed: dict[int, dict[str, Folder]] = field(
        default_factory=dict, init=False, repr=False
    )

    @abstractmethod
    def current_folders(
        self, partitions: Collection[str] | None = None
    ) -> list[Folder]:
        """The folders that hold the table's rows, or those of some partitions."""

    def batch_ids(self) -> list[int]:
        return sorted(map(int, self._workplace.values("batch")))

    def has_batch(self, batch_id: int) -> bool:
        return self._batch(batch_id).exists()

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """The table's rows, or only those in some partitions."""
        return self._load(self.current_folders(partitions))

    def read_batch(self, batch_id: int) -> DataFrame:
        """The rows that one batch wrote."""
        return self._load([self._batch(batch_id)])

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """The partitions that the rows fall into."""
        return {
            row[0]
            for row in rows.selectExpr(f"string({self.partitioning.value})")
            .distinct()
            .toLocalIterator()
        }

    @property
    def _workplace(self) -> Folder:
        """Where batches are written."""
        return self.folder

    def _write(
        self, rows: DataFrame, batch_id: int | None, merge: Merge | None = None
    ) -> OwnFolder | None:
        """Write the given batch, or else the next one. Returns its folder, or None if it was there already."""
        self.schema = self.schema or rows.schema
        if batch_id is None:
            batch_id = max(self.batch_ids(), default=-1) + 1
        elif self.has_batch(batch_id):
            return None
        with self._workplace.draft() as draft:
            written = self._save(rows, draft / "new")
            touched = (
                self.current_folders(self._partitions_in(written)) if merge else []
            )
            if touched:
                written = self._save(
                    merge(self._load(touched), self._load([written])), draft / "merged"
                )
            return written.move_to(self._batch(batch_id))

    def _history(
        self, partitions: Collection[str] | None
    ) -> Iterator[tuple[str, Folder]]:
        """The partitions that batches wrote, with their folders, newest first."""
        batch_ids = self.batch_ids()
        self._listed = {
            batch_id: self._listed[batch_id]
            for batch_id in batch_ids
            if batch_id in self._listed
        }
        for batch_id in reversed(batch_ids):
            if batch_id not in self._listed:
                self._listed[batch_id] = self._partitions_in(self._batch(batch_id))
            for partition, folder in self._listed[batch_id].items():
                if partitions is None or partition in partitions:
                    yield partition, folder

    def _batch(self, batch_id: int) -> Folder:
        return self._workplace / f"batch={batch_id}"

    def _partitions_in(self, batch: Folder) -> dict[str, Folder]:
        if self.partitioning is None:
            return {_UNPARTITIONED: batch}
        name = self.partitioning.name
        return {value: batch / f"{name}={value}" for value in batch.values(name)}

    def _save(self, rows: DataFrame, target: OwnFolder) -> OwnFolder:
        divided_by = (
            {self.partitioning.name: self.partitioning.value}
            if self.partitioning
            else {}
        )
        rows = rows.withColumns(columns(**divided_by))
        if self.partitioning and self.partitioning.gather:
            rows = rows.hint("rebalance", *divided_by)
        rows.write.partitionBy(*divided_by).save(target.path, self.file_format)
        return target

    def _load(self, folders: Sequence[Folder]) -> DataFrame:
        spark = self.folder.spark
        if not folders and self.schema is None:
            raise ValueError(f"{self.folder.path} has no rows to take a schema from")
        reader = spark.read if self.schema is None else spark.read.schema(self.schema)
        return reader.load(
            [folder.pattern for folder in folders],
            self.file_format,
            recursiveFileLookup=True,
        )


class AppendTable(Table):
    """A table that only grows: its rows are those of all batches, so any Parquet reader can read its folder."""

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        self._write(rows, batch_id)

    def adopt(self, files: Folder, batch_id: int) -> None:
        """Append rows that have already been written, by moving their folder into the table."""
        if not self.has_batch(batch_id):
            files.move_to(self._batch(batch_id))

    def append_new(
        self, rows: DataFrame, keys: Sequence[str], batch_id: int | None = None
    ) -> None:
        """Append the rows whose keys the table doesn't have yet.

        The table itself is the memory of what has been seen, and only the partitions that the rows
        fall into are read. So copies are caught however far apart they come, without growing state.
        Stored rows are narrowed down to the new keys first, so a few late rows do not shuffle a whole partition.
        """

        def unseen(stored: DataFrame, new: DataFrame) -> DataFrame:
            known = join_lookup(
                stored.select(*keys), new.select(*keys), keys, "left_semi"
            )
            return new.join(known, list(keys), "left_anti").select(new.columns)

        self._write(rows, batch_id, unseen)

    def current_folders(
        self, partitions: Collection[str] | None = None
    ) -> list[Folder]:
        if partitions is None or self.partitioning is None:
            return [self.folder] if self.batch_ids() else []
        return [folder for _, folder in self._history(partitions)]


@dataclass
class _WrittenBatch:
    """A batch that a table object wrote, the partitions that it still holds, and since when it has held none."""

    folder: OwnFolder
    partitions: set[str]
    needed_at: float = field(default_factory=monotonic)
    obsolete_for: int = 0


@dataclass
class SnapshotTable(Table):
    """A table of current rows: each partition is what the latest batch wrote for it.

    A batch rewrites only the partitions that it touches, so a row's key must decide its partition.
    Queries may still be reading a superseded batch, so it stays for the `retention`, or for another
    `retained_batches` if those come sooner. Then it is removed, but only if this very object wrote it.
    """

    retention: timedelta = TEN_MINUTES
    retained_batches: int = 100
    _own: list[_WrittenBatch] = field(default_factory=list, init=False, repr=False)

    def replace(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Replace the partitions that the rows fall into, or all of an undivided table."""
        self._retire_behind(self._write(rows, batch_id))

    def upsert(
        self, rows: DataFrame, keys: Sequence[str], batch_id: int | None = None
    ) -> None:
        """Add the rows, each taking the place of any stored row with its keys."""

        def newest(stored: DataFrame, new: DataFrame) -> DataFrame:
            """The one shuffle also packs the result into well-sized files."""
            versions = stored.selectExpr("*", "1 AS _age").unionByName(
                new.selectExpr("*", "0 AS _age")
            )
            place = f"row_number() OVER (PARTITION BY {comma_join(keys)} ORDER BY _age) AS _place"
            return (
                versions.selectExpr("*", place).filter("_place = 1").select(new.columns)
            )

        self.merge(rows, newest, batch_id)

    def merge(self, rows: DataFrame, merge: Merge, batch_id: int | None = None) -> None:
        """Combine the rows with the stored ones. Where nothing is stored, they are taken as they are."""
        self._retire_behind(self._write(rows, batch_id, merge))

    def current_folders(
        self, partitions: Collection[str] | None = None
    ) -> list[Folder]:
        wanted = partitions if self.partitioning else [_UNPARTITIONED]
        newest: dict[str, Folder] = {}
        for partition, folder in self._history(wanted):
            newest.setdefault(partition, folder)
            if wanted is not None and len(newest) == len(wanted):
                break
        return list(newest.values())

    def superseded_folders(self) -> list[Folder]:
        """Older versions of partitions, such as earlier runs leave behind for a retention policy to remove."""
        current = set(self.current_folders())
        return [folder for _, folder in self._history(None) if folder not in current]

    def _retire_behind(self, written: OwnFolder | None) -> None:
        if written is None:
            return
        rewritten = set(self._partitions_in(written))
        now = monotonic()
        for batch in list(self._own):
            if batch.partitions:
                batch.needed_at = now
            batch.partitions -= rewritten
            batch.obsolete_for += not batch.partitions
            if (
                batch.obsolete_for > self.retained_batches
                or now - batch.needed_at > self.retention.total_seconds()
            ):
                batch.folder.remove()
                self._own.remove(batch)
        self._own.append(_WrittenBatch(written, rewritten))


@dataclass
class ServingTable(Table):
    """A partitioned table whose folder holds its current rows and nothing else, so that any reader can open it.

    A batch is prepared in the folder `_<name>` beside it. Then its partitions change places with the current ones,
    one rename after the other; if that is interrupted, the replay of the batch finishes it. Replaced partitions are
    removed if this very object wrote them. Those of earlier runs stay in `_<name>/superseded` for a retention policy.
    """

    _own: set[str] = field(default_factory=set, init=False, repr=False)
    _last_written: OwnFolder | None = field(default=None, init=False, repr=False)

    def merge(self, rows: DataFrame, merge: Merge, batch_id: int) -> None:
        """Combine the rows with the stored ones. Where nothing is stored, they are taken as they are."""
        written = self._write(rows, batch_id, merge)
        current = self._partitions_in(self.folder.create())
        new = self._partitions_in(self._batch(batch_id))
        for partition, prepared in new.items():
            place = self.folder / f"{self.partitioning.name}={partition}"
            if partition in self._own:
                OwnFolder(place.spark, place.path).remove()
            elif partition in current:
                place.move_to(
                    (self._workplace / "superseded").create()
                    / f"{partition}-by-{batch_id}"
                )
            prepared.move_to(place)
        self._own = self._own | set(new) if written else self._own - set(new)
        if written:
            if self._last_written:
                self._last_written.remove()
            self._last_written = written

    def current_folders(
        self, partitions: Collection[str] | None = None
    ) -> list[Folder]:
        if partitions is None:
            return [self.folder] if self.folder.exists() else []
        return [
            folder
            for partition, folder in self._partitions_in(self.folder).items()
            if partition in partitions
        ]

    @property
    def _workplace(self) -> Folder:
        parent, slash, name = self.folder.path.rstrip("/").rpartition("/")
        return Folder(self.folder.spark, f"{parent}{slash}_{name}")
