"""Derive partition columns from Hive-style ``key=value`` directories."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import replace
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from loadbay.functions.names import normalise_label
from loadbay.operators.joins import join_lookup
from loadbay.sources.extract import Extract
from loadbay.storage import SharedPath, materialise

# Placeholder that Hive and Spark write in a directory name for a null partition value.
HIVE_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def with_partition_columns(
    extract: Extract, files_df: DataFrame, input_paths: Sequence[str]
) -> Extract:
    """Add a string column for each partition key found between ``input_paths`` and their files.

    Keys are normalised like column labels and override file columns of the same name. Values are
    URL-decoded, and are null for files whose path lacks that partition key.
    """
    if files_df.filter(col("file_id").rlike("=[^/]*/")).isEmpty():
        return extract
    roots = [
        SharedPath(files_df.sparkSession, path).absolute().path for path in input_paths
    ]
    input_pattern = "|".join(
        map(_build_path_pattern, sorted(roots, key=lambda root: root.count("/")))
    )

    @arrow_udf("map<string, string>")
    def parse_partitions(uris: pa.Array) -> pa.Array:
        partition_values = [
            _parse_partition_values(input_pattern, uri) for uri in uris.to_pylist()
        ]
        return pa.array(partition_values, pa.map_(pa.string(), pa.string()))

    partitions_df = materialise(
        files_df.select("file_id", parse_partitions("file_id")).toDF(
            "_file_id", "_folders"
        ),
        "folders",
    )
    keys_df = (
        partitions_df.selectExpr("posexplode(map_keys(_folders)) AS (depth, key)")
        .groupBy("key")
        .agg(F.min("depth").alias("depth"))
    )
    partition_columns = [row.key for row in keys_df.orderBy("depth", "key").collect()]
    if not partition_columns:
        return extract
    df = join_lookup(extract.rows, partitions_df, "_file_id")
    df = df.withColumns(
        {name: col("_folders")[name] for name in partition_columns}
    ).drop("_folders")
    data_columns = [name for name in extract.columns if name not in partition_columns]
    return replace(extract, rows=df, columns=data_columns + partition_columns)


def _build_path_pattern(root: str) -> str:
    """Build a regex for the path of a fully qualified input; glob segments match any name."""
    segments = re.sub(r"^[^/]*:(//[^/]*)?", "", root).rstrip("/").split("/")
    return "".join(
        "[^/]*/" if re.search(r"[*?\[{\\]", s) else re.escape(s) + "/" for s in segments
    )


def _parse_partition_values(
    input_pattern: str, uri: str
) -> list[tuple[str, str | None]]:
    path = unquote(urlsplit(uri).path)
    root_match = re.match(input_pattern, path)
    values = {}
    for directory in path[root_match.end() :].split("/")[:-1] if root_match else ():
        key, separator, value = directory.partition("=")
        if separator and (name := normalise_label(unquote(key))):
            values[name] = (
                None if value in ("", HIVE_NULL_PARTITION) else unquote(value)
            )
    return list(values.items())
