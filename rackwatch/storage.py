"""Folders on the cluster's shared file system, and scratch space for intermediate results."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from typing import Self

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from rackwatch.session import is_on_cluster

_scoped_folders: ContextVar[list["OwnFolder"] | None] = ContextVar(
    "scoped_folders", default=None
)


@dataclass(frozen=True)
class Folder:
    """A path on any Hadoop-compatible file system."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Self:
        return replace(self, path=f"{self.path.rstrip('/')}/{name}")

    @property
    def pattern(self) -> str:
        """The path with glob characters escaped, for use with Spark readers."""
        return re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path)

    def exists(self) -> bool:
        fs, hadoop_path = self._hadoop()
        return fs.exists(hadoop_path)

    def is_file(self) -> bool:
        fs, hadoop_path = self._hadoop()
        return fs.isFile(hadoop_path)

    def is_mounted(self) -> bool:
        """Return whether the path is on a local or mounted file system rather than HDFS or an object store."""
        fs, _ = self._hadoop()
        return fs.getUri().getScheme() == "file"

    def values(self, column: str) -> list[str]:
        """List the partition values of the immediate `column=value` subfolders."""
        fs, hadoop_path = self._hadoop()
        if not fs.exists(hadoop_path):
            return []
        paths = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            fs.listStatus(hadoop_path)
        )
        # Fetch the listing as a single "{path,path}" string to avoid a Py4J call per path.
        listing = getattr(
            self.spark._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString(paths)
        return re.findall(rf"/{re.escape(column)}=([\w+-]+)[,}}]", listing)

    def read_text(self) -> str:
        """Read the small file at this path as text."""
        fs, hadoop_path = self._hadoop()
        with closing(fs.open(hadoop_path)) as file:
            return bytes(file.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Write a small text file at this path, which must not already exist."""
        fs, hadoop_path = self._hadoop()
        with closing(fs.create(hadoop_path, False)) as file:
            file.write(bytearray(text.encode()))

    def create(self) -> Self:
        """Create the folder if it does not exist."""
        fs, hadoop_path = self._hadoop()
        fs.mkdirs(hadoop_path)
        return self

    def move_to(self, target: "Folder") -> Self:
        """Rename this folder to `target` so that its files appear atomically. `target` must not already exist."""
        fs, source_path = self._hadoop()
        _, target_path = target._hadoop()
        if fs.exists(target_path) or not fs.rename(source_path, target_path):
            raise OSError(f"cannot move {self.path} to {target.path}")
        return replace(self, path=target.path)

    def new_subfolder(self, prefix: str) -> "OwnFolder":
        return OwnFolder(
            self.spark, (self / f"{prefix}-{uuid.uuid4().hex}").path
        ).create()

    @contextmanager
    def draft(self) -> Iterator["OwnFolder"]:
        """Create a staging subfolder that is hidden from readers, and delete it on exit."""
        staging = self.new_subfolder("_draft")
        try:
            yield staging
        finally:
            staging.remove()

    def _hadoop(self) -> tuple[JavaObject, JavaObject]:
        hadoop_path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return (
            hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()),
            hadoop_path,
        )


class OwnFolder(Folder):
    """A folder created by this run with `new_subfolder`, or derived from one. Only these folders can be deleted."""

    def remove(self) -> None:
        fs, hadoop_path = self._hadoop()
        fs.delete(hadoop_path, True)

    def remove_at_exit(self) -> None:
        fs, hadoop_path = self._hadoop()
        fs.deleteOnExit(hadoop_path)


def create_scratch_folder(spark: SparkSession, prefix: str) -> OwnFolder:
    """Make a new folder under `spark.checkpoint.dir`.

    It lasts until the enclosing `scratch_scope` ends or, without one, until the application does.
    """
    folder = Folder(spark, _get_checkpoint_root(spark)).new_subfolder(prefix)
    scope = _scoped_folders.get()
    if scope is None:
        folder.remove_at_exit()
    else:
        scope.append(folder)
    return folder


def resolve_output_folder(spark: SparkSession, path: str | None) -> Folder:
    """Return the folder at `path`, or a new scratch folder if `path` is None."""
    return (
        create_scratch_folder(spark, "output") if path is None else Folder(spark, path)
    )


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in this block on exit, so they don't accumulate in a streaming job."""
    created_folders: list[OwnFolder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to shared scratch space and read it back, so it is computed once and survives executor loss."""
    spark = df.sparkSession
    data_folder = create_scratch_folder(spark, "pinned") / "rows"
    df.write.parquet(data_folder.path)
    return spark.read.schema(df.schema).parquet(data_folder.pattern)


def checkpoint_frame(df: DataFrame) -> DataFrame:
    """Checkpoint `df`. Use instead of `materialize` only when partitioning and row order must be preserved."""
    sc = df.sparkSession.sparkContext
    root = _get_checkpoint_root(df.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return df.checkpoint()


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if is_on_cluster(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_folder = OwnFolder(spark, tempfile.mkdtemp(prefix="rackwatch-"))
    temp_folder.remove_at_exit()
    sc.setCheckpointDir(temp_folder.path)
    return sc.getCheckpointDir()
