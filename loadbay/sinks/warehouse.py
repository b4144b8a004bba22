"""Versioned external Parquet tables with all-or-nothing overwrites.

Each load writes a new version folder next to the old one, and only then points the table at it::

    <directory>/<database>/<table>/v000002-<token>/rows/       the table's data files
                                                  /<name>/     side tables, e.g. unreadable inputs
                                                  /_PUBLISHED  commit marker for a complete version

An interrupted load leaves an unpublished folder, which readers ignore. Merge targets are stored as
partitions (*parts*) in subfolders of ``rows``. Each version writes only the changed partitions, and
its ``_PARTS`` manifest lists every partition it references, including those of earlier versions.
"""

from __future__ import annotations

import json
import posixpath
import re
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, lit, spark_partition_id
from pyspark.sql.types import StructType

from loadbay.errors import LoadError
from loadbay.settings import TableTarget
from loadbay.sinks.catalog import (
    PARTITION_COLUMN,
    get_existing_table,
    register_external_table,
    register_partitioned_table,
    qualified_name,
)
from loadbay.storage import OwnedFolder, SharedPath, create_scratch_folder

_VERSION_PATTERN = re.compile(r"v(\d+)-[0-9a-f]+")
_SIDE_TABLE_PATTERN = re.compile(r"[A-Za-z]\w*")
_ROWS = "rows"
_PUBLISHED = "_PUBLISHED"
_MANIFEST = "_PARTS"
_STAGE, _PENDING = "stage", "pending"

# Parquet can't store an empty schema, which is what results when no input has a header.
_PLACEHOLDER_COLUMN = "_no_columns"


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, falling back to a scratch folder if the catalog is in-memory.

    A persistent catalog would outlive the scratch folder, so it requires an ``output_dir``.
    """
    if output_dir:
        return output_dir
    if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
        raise LoadError(
            "the catalog outlives this session, so its tables need an output folder"
        )
    return create_scratch_folder(spark, "output").path


class Warehouse:
    """Manages the tables written by one run. Concurrent writes to a table are not supported.

    If ``root`` is set, target directories are resolved relative to it. Superseded files are
    deleted only if this process wrote them; see :meth:`leftovers` for files from earlier runs.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self._root = root
        self._stages: dict[str, OwnedFolder] = {}
        self._schemas: dict[str, StructType] = {}

    @classmethod
    def under(cls, spark: SparkSession, output_dir: str | None = None) -> Warehouse:
        """Create a warehouse rooted at the folder returned by :func:`resolve_output_folder`."""
        return cls(spark, resolve_output_folder(spark, output_dir))

    def folder(self, target: TableTarget) -> SharedPath:
        """Return the table's base folder."""
        if not re.fullmatch(r"\w+\.\w+", target.name, re.ASCII):
            raise LoadError(
                f"{target.name!r}: names may hold only letters, digits and underscores"
            )
        return self._directory(target) / target.name.replace(".", "/")

    def read(self, target: TableTarget) -> DataFrame:
        """Read the table from the catalog, without the partition column."""
        return self.read_parts(target).drop(PARTITION_COLUMN)

    def read_parts(self, target: TableTarget) -> DataFrame:
        """Read the table with its ``_part`` column, which is an empty string if unpartitioned."""
        df = self.spark.table(qualified_name(target)).drop(_PLACEHOLDER_COLUMN)
        return (
            df
            if PARTITION_COLUMN in df.columns
            else df.withColumn(PARTITION_COLUMN, lit(""))
        )

    def replace(
        self, target: TableTarget, rows: DataFrame, **side_tables: DataFrame
    ) -> DataFrame:
        """Overwrite the table's data and schema with ``rows``, and return the new table."""
        return self.publish(target, self.write_version(target, rows, **side_tables))

    def replace_parts(
        self,
        target: TableTarget,
        partitions: Collection[str],
        rows: DataFrame,
        **side_tables: DataFrame,
    ) -> DataFrame:
        """Replace ``partitions`` with ``rows``, leaving the other partitions unchanged.

        Each Spark partition of ``rows`` becomes one table partition.
        """
        sizes = {
            partition: size
            for partition, size in self.part_sizes(target).items()
            if partition not in partitions
        }
        version = self._new_version(target)
        name = concat_ws(".", lit(version.name), spark_partition_id())
        rows.withColumn(PARTITION_COLUMN, name).write.parquet(
            (version / _ROWS).path, partitionBy=PARTITION_COLUMN
        )
        sizes |= self._measure(target, _list_written_partitions(version))
        manifest = {
            "schema": rows.schema.jsonValue(),
            "parts": list(sizes),
            "sizes": sizes,
        }
        (version / _MANIFEST).write_bytes(json.dumps(manifest).encode())
        for name, side_df in side_tables.items():
            _write(side_df, version / name)
        return self.publish(target, version)

    def part_sizes(self, target: TableTarget) -> dict[str, int]:
        """Return each partition's size in bytes, or an empty dict if the table is unpartitioned."""
        version = self._current_version(target)
        if not (manifest := version and _read_manifest(version)):
            return {}
        return manifest.get("sizes") or self._measure(target, manifest["parts"])

    def write_version(
        self, target: TableTarget, rows: DataFrame, **side_tables: DataFrame
    ) -> OwnedFolder:
        """Write a new, unpublished version. ``rows`` may be derived from the table itself."""
        version = self._new_version(target)
        self._schemas[version.path] = _write(rows, version / _ROWS)
        for name, side_df in side_tables.items():
            _write(side_df, version / name)
        return version

    def publish(self, target: TableTarget, version: OwnedFolder) -> DataFrame:
        """Point the table at ``version`` and delete superseded files written by this process."""
        (version / _PUBLISHED).touch()
        df = self._point_at(target, version)
        for old_version, subpath in self._superseded(target, version):
            if owned_folder := OwnedFolder.at(old_version):
                owned_folder.remove(subpath)
                self._schemas.pop(old_version.path, None)
        return df

    def append(
        self,
        target: TableTarget,
        batch_id: str,
        rows: DataFrame,
        **side_tables: DataFrame,
    ) -> DataFrame:
        """Append a batch idempotently by ``batch_id``, adding any new columns to the schema.

        The batch is written to a temporary folder and renamed into place, so it appears atomically.
        """
        version = self._current_version(target)
        if version is None:
            version = self._new_version(target)
            self._schemas[version.path] = StructType()
        elif _read_manifest(version):
            raise LoadError(
                f"{target.name} is kept by merges; rows can't be appended to it"
            )
        for name, df in {**side_tables, _ROWS: rows}.items():
            if not (version / name / batch_id).exists():
                pending_folder = OwnedFolder(version, _PENDING)
                _write(df, pending_folder)
                pending_folder.move_to(version / name / batch_id)
        current_schema = self._schema(version)
        new_fields = [
            field
            for field in _with_placeholder_column(rows).schema
            if field.name not in current_schema.names
        ]
        self._schemas[version.path] = StructType([*current_schema, *new_fields])
        (version / _PUBLISHED).touch()
        return self._point_at(target, version)

    def has_batch(self, target: TableTarget, batch_id: str) -> bool:
        """Return whether the batch has already been appended."""
        version = self._current_version(target)
        return version is not None and (version / _ROWS / batch_id).exists()

    def register(self, target: TableTarget) -> DataFrame | None:
        """Register the published version in the catalog, using its stored schema.

        Returns None if nothing has been published. This is idempotent and writes no data.
        """
        version = self._current_version(target)
        return None if version is None else self._point_at(target, version)

    def side_table(self, target: TableTarget, name: str) -> DataFrame | None:
        """Read a side table of the published version, or return None if it doesn't exist."""
        folder = self.side_table_folder(target, name)
        return folder and self.spark.read.parquet(folder, recursiveFileLookup=True)

    def side_tables(self, target: TableTarget) -> dict[str, DataFrame]:
        """Return all side tables, keyed by name."""
        version = self._current_version(target)
        names = filter(
            _SIDE_TABLE_PATTERN.fullmatch, version.names() if version else ()
        )
        return {name: self.side_table(target, name) for name in names if name != _ROWS}

    def side_table_folder(self, target: TableTarget, name: str) -> str | None:
        version = self._current_version(target)
        return (version / name).path if version and (version / name).exists() else None

    def stage(self, target: TableTarget, rows: DataFrame) -> DataFrame:
        """Overwrite this run's staging folder for the target with ``rows``, and read them back."""
        if target.name not in self._stages:
            self._stages[target.name] = OwnedFolder(self.folder(target), _STAGE)
        folder = self._stages[target.name]
        schema = _write(rows, folder, mode="overwrite")
        return (
            self.spark.read.schema(schema)
            .parquet(folder.path)
            .drop(_PLACEHOLDER_COLUMN)
        )

    def discard_stage(self, target: TableTarget) -> None:
        """Delete this run's staging folder for the target, if it has one."""
        if folder := self._stages.pop(target.name, None):
            folder.remove()

    def leftovers(self, target: TableTarget) -> list[str]:
        """List folders that the table doesn't reference, for a retention job to delete.

        These are superseded or incomplete versions and partitions, staging folders, and
        uncommitted batches.
        """
        current_version = self._current_version(target)
        unused = [
            version / subpath if subpath else version
            for version, subpath in self._superseded(target, current_version)
        ]
        unused += _list_paths_with_label(self.folder(target), _STAGE)
        unused += (
            _list_paths_with_label(current_version, _PENDING) if current_version else []
        )
        return [folder.path for folder in unused]

    def _superseded(
        self, target: TableTarget, current_version: SharedPath | None
    ) -> list[tuple[SharedPath, str | None]]:
        """Return (version, subpath) pairs for data that ``current_version`` doesn't reference.

        The subpath is None if the whole version is unreferenced. A version with partitions still
        in use gets one pair per unreferenced partition.
        """
        referenced = set(self._parts(current_version))
        superseded = []
        for _, version in self._versions(target):
            if current_version is not None and version.path == current_version.path:
                continue
            partitions = _list_written_partitions(version) if referenced else []
            if referenced.isdisjoint(partitions):
                superseded.append((version, None))
            else:
                superseded += [
                    (version, _partition_folder(partition))
                    for partition in partitions
                    if partition not in referenced
                ]
        return superseded

    def _parts(self, version: SharedPath | None) -> list[str]:
        manifest = version and _read_manifest(version)
        return manifest["parts"] if manifest else []

    def _part_paths(
        self, target: TableTarget, partitions: Collection[str]
    ) -> dict[str, SharedPath]:
        folder = self.folder(target)
        return {
            name: folder / name.partition(".")[0] / _partition_folder(name)
            for name in partitions
        }

    def _measure(
        self, target: TableTarget, partitions: Collection[str]
    ) -> dict[str, int]:
        return {
            name: path.size()
            for name, path in self._part_paths(target, partitions).items()
        }

    def _directory(self, target: TableTarget) -> SharedPath:
        if self._root is None:
            return SharedPath(self.spark, target.directory or ".").absolute()
        relative_path = posixpath.normpath("/" + target.directory).lstrip("/")
        return (SharedPath(self.spark, self._root) / relative_path).absolute()

    def _versions(self, target: TableTarget) -> list[tuple[int, SharedPath]]:
        """Return (number, folder) pairs for the table's versions, newest first."""
        folder = self.folder(target)
        matches = filter(None, map(_VERSION_PATTERN.fullmatch, folder.names()))
        versions = sorted(
            ((int(match[1]), match[0]) for match in matches), reverse=True
        )
        return [(number, folder / name) for number, name in versions]

    def _new_version(self, target: TableTarget) -> OwnedFolder:
        latest_number = max((number for number, _ in self._versions(target)), default=0)
        get_existing_table(self.spark, target)
        return OwnedFolder(self.folder(target), f"v{latest_number + 1:06d}")

    def _current_version(self, target: TableTarget) -> SharedPath | None:
        versions = (version for _, version in self._versions(target))
        return next(
            (version for version in versions if (version / _PUBLISHED).exists()), None
        )

    def _schema(self, version: SharedPath) -> StructType:
        if version.path in self._schemas:
            return self._schemas[version.path]
        data_path = (version / _ROWS).path
        return self.spark.read.parquet(
            data_path, recursiveFileLookup=True, mergeSchema=True
        ).schema

    def _point_at(self, target: TableTarget, version: SharedPath) -> DataFrame:
        # Dropping a database deletes its folder, so table data is stored outside that folder.
        database_folder = self._directory(target) / f"{target.database.lower()}.db"
        data_path = (version / _ROWS).path
        if (manifest := _read_manifest(version)) is None:
            schema = self._schema(version)
            df = register_external_table(
                self.spark, target, data_path, schema, database_folder.path
            )
            return df.drop(_PLACEHOLDER_COLUMN)
        schema = StructType.fromJson(manifest["schema"])
        partition_paths = {
            name: folder.path
            for name, folder in self._part_paths(target, manifest["parts"]).items()
        }
        df = register_partitioned_table(
            self.spark, target, data_path, schema, database_folder.path, partition_paths
        )
        return df.drop(PARTITION_COLUMN)


def _read_manifest(version: SharedPath) -> dict | None:
    manifest_path = version / _MANIFEST
    return json.loads(manifest_path.read_bytes()) if manifest_path.exists() else None


def _list_written_partitions(version: SharedPath) -> list[str]:
    """List the partitions stored in a version's own folder, named ``<version>.<number>``."""
    split_names = (name.partition("=") for name in (version / _ROWS).names())
    return [value for key, _, value in split_names if key == PARTITION_COLUMN]


def _partition_folder(partition: str) -> str:
    return f"{_ROWS}/{PARTITION_COLUMN}={partition}"


def _list_paths_with_label(parent: SharedPath, label: str) -> list[SharedPath]:
    return [parent / name for name in parent.names() if name.startswith(f"{label}-")]


def _with_placeholder_column(rows: DataFrame) -> DataFrame:
    return (
        rows
        if rows.columns
        else rows.withColumn(_PLACEHOLDER_COLUMN, lit(None).cast("string"))
    )


def _write(
    rows: DataFrame, folder: SharedPath, mode: str = "errorifexists"
) -> StructType:
    output_df = _with_placeholder_column(rows)
    output_df.write.parquet(folder.path, mode)
    return output_df.schema
