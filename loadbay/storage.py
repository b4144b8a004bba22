"""Paths on the cluster's shared file system, and scratch space for intermediate tables."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession

from loadbay.errors import LoadError
from loadbay.tuning import CONCURRENT_WRITER_SETTINGS, session_defaults


class SharedPath:
    """A path on any Hadoop-compatible file system that Spark can access."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def _located(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        file_system, path = self._located()
        return file_system.exists(path)

    def absolute(self) -> SharedPath:
        file_system, path = self._located()
        return SharedPath(self.spark, file_system.makeQualified(path).toString())

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it doesn't exist."""
        file_system, path = self._located()
        entries = file_system.listStatus(path) if file_system.exists(path) else []
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        file_system, path = self._located()
        return file_system.getContentSummary(path).getLength()

    def read_bytes(self) -> bytes:
        file_system, path = self._located()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Write ``content`` to a new file. Fails without overwriting if the file exists."""
        file_system, path = self._located()
        stream = file_system.create(path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def touch(self) -> None:
        file_system, path = self._located()
        file_system.createNewFile(path)


class OwnedFolder(SharedPath):
    """A uniquely named folder owned by this process. No other kind of path can be deleted."""

    _made: ClassVar[dict[str, OwnedFolder]] = {}

    def __init__(self, parent: SharedPath, prefix: str):
        super().__init__(
            parent.spark, (parent / f"{prefix}-{uuid.uuid4().hex[:16]}").path
        )
        self._made[self.path] = self

    @classmethod
    def at(cls, folder: SharedPath) -> OwnedFolder | None:
        """Return the owned folder at this path, or None if this process didn't create it."""
        return cls._made.get(folder.path)

    def remove(self, subpath: str | None = None) -> None:
        """Recursively delete the folder, or only ``subpath`` within it."""
        file_system, path = (self / subpath if subpath else self)._located()
        file_system.delete(path, True)
        if not subpath:
            self._made.pop(self.path, None)

    def remove_at_exit(self) -> None:
        file_system, path = self._located()
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)

    def move_to(self, destination: SharedPath) -> None:
        file_system, path = self._located()
        _, new_path = destination._located()
        file_system.mkdirs(new_path.getParent())
        if file_system.exists(new_path) or not file_system.rename(path, new_path):
            raise LoadError(f"could not move {self.path} to {destination.path}")
        del self._made[self.path]


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of each input file of ``df``, without collecting them into Python."""
    spark = df.sparkSession
    array_seq = getattr(spark._jvm, "scala.collection.immutable.ArraySeq")
    uris = array_seq.unsafeWrapArray(df._jdf.inputFiles())
    encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, encoder).toDF(), spark
    ).toDF("uri")


def count_input_files(df: DataFrame) -> int:
    """Return the number of files that ``df`` reads, without fetching their names."""
    return len(df._jdf.inputFiles())


_scratch_roots: dict[tuple[str, str], OwnedFolder] = {}
_scratch_lock = threading.Lock()
_scoped_folders: ContextVar[list[OwnedFolder] | None] = ContextVar(
    "scoped_folders", default=None
)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise LoadError("set spark.checkpoint.dir to a folder that all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="loadbay-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> OwnedFolder:
    """Return a new scratch folder under ``spark.checkpoint.dir``.

    It is deleted when the enclosing :func:`scratch_scope` exits, or else on application exit.
    """
    with _scratch_lock:
        parent = _get_checkpoint_dir(spark)
        root_key = (spark.sparkContext.applicationId, parent)
        if root_key not in _scratch_roots:
            _scratch_roots[root_key] = OwnedFolder(
                SharedPath(spark, parent).absolute(), "loadbay"
            )
            _scratch_roots[root_key].remove_at_exit()
    folder = OwnedFolder(_scratch_roots[root_key], prefix)
    if (scope := _scoped_folders.get()) is not None:
        scope.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders that this thread created inside the block."""
    folders: list[OwnedFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def materialise(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to shared scratch space and read it back, so it survives executor loss."""
    folder = create_scratch_folder(df.sparkSession, prefix)
    df.write.parquet(folder.path)
    return df.sparkSession.read.schema(df.schema).parquet(folder.path)


def materialise_split(
    df: DataFrame, condition: Column, prefix: str
) -> tuple[DataFrame, DataFrame]:
    """Like :func:`materialise`, but return the rows matching ``condition`` and the rest separately.

    The output is partitioned by the condition, so reading one side doesn't scan the other.
    """
    spark = df.sparkSession
    flagged_df = df.withColumn("passed", condition.eqNullSafe(True))
    folder = create_scratch_folder(spark, prefix)
    with session_defaults(spark, CONCURRENT_WRITER_SETTINGS):
        flagged_df.write.parquet(folder.path, partitionBy="passed")
    stored_df = spark.read.schema(flagged_df.schema).parquet(folder.path)
    return stored_df.filter("passed").drop("passed"), stored_df.filter(
        "NOT passed"
    ).drop("passed")
