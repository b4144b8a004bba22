"""Detect header changes, row changes and duplicate files across deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    col,
    concat_ws,
    conv,
    count,
    expr,
    substring,
)

from loadbay.functions.text import quoted
from loadbay.operators.joins import join_lookup
from loadbay.operators.ordering import with_row_number, with_lag
from loadbay.storage import materialise


def detect_header_changes(headers: DataFrame, listing: DataFrame) -> DataFrame:
    """Return the columns added, removed or moved since the same sender's previous file.

    For each file_id, ``headers`` has the column ``names`` and ``listing`` has sender and arrived_at.
    """
    senders = listing.filter("sender IS NOT NULL").select(
        "file_id", "sender", "arrived_at"
    )
    files = materialise(
        headers.select("file_id", "names").join(senders, "file_id"), "headers"
    )
    return (
        with_lag(files, "sender", ["arrived_at", "file_id"], ["file_id", "names"])
        .filter("names != previous_names")
        .selectExpr("*", "explode(array_union(previous_names, names)) AS column_name")
        .selectExpr(
            "*",
            "cast(nullif(array_position(previous_names, column_name), 0) - 1 AS int) AS old_no",
            "cast(nullif(array_position(names, column_name), 0) - 1 AS int) AS new_no",
        )
        .filter("old_no IS DISTINCT FROM new_no")
        .selectExpr(
            "file_id",
            "column_name",
            "sender",
            "previous_file_id",
            "if(old_no IS NULL, 'added', if(new_no IS NULL, 'removed', 'moved')) AS change_kind",
            "old_no",
            "new_no",
        )
    )


def find_changed_keys(df: DataFrame, key: str, is_new_col: str) -> DataFrame:
    """Return the keys whose set of distinct rows differs between the old and new snapshots.

    ``df`` contains both snapshots, distinguished by the boolean column ``is_new_col``. Grouping by
    the full row first spreads a hot key across tasks.
    """
    compare_cols = [quoted(name) for name in df.columns if name != is_new_col]
    distinct_rows = df.groupBy(*compare_cols).agg(
        bool_or(~col(is_new_col)).alias("_in_old"), bool_or(is_new_col).alias("_in_new")
    )
    return (
        distinct_rows.groupBy(key)
        .agg(
            expr("count_if(_in_old) AS old_count"),
            expr("count_if(_in_new) AS new_count"),
            expr("bool_or(_in_old != _in_new) AS differs"),
        )
        .filter("differs")
        .selectExpr(
            key,
            "if(old_count = 0, 'added', if(new_count = 0, 'removed', 'changed')) AS change_kind",
            "old_count",
            "new_count",
        )
    )


def compute_file_checksums(lines: DataFrame) -> DataFrame:
    """Compute and materialise a ``checksum`` per file_id that is independent of line order."""
    checksum = expr("xxhash64(count(*), bit_xor(xxhash64(line_text))) AS checksum")
    return materialise(lines.groupBy("file_id").agg(checksum), "checksums")


def find_duplicate_files(
    lines: DataFrame, listing: DataFrame, checksums: DataFrame | None = None
) -> DataFrame:
    """Return files whose lines duplicate an earlier file, each paired with the first to arrive.

    Files missing from ``listing`` are treated as arriving last. No file has to fit in a single
    task: a cheap checksum rules out most files, and only the remaining candidates get a digest.
    Passing ``checksums`` from :func:`compute_file_checksums` saves one scan of ``lines``.
    """
    checksums = compute_file_checksums(lines) if checksums is None else checksums
    candidate_lines = join_lookup(lines, _find_checksum_matches(checksums), "file_id")
    arrival_times = listing.select("file_id", "arrived_at")
    digests = materialise(
        _compute_file_digests(candidate_lines).join(arrival_times, "file_id", "left"),
        "digests",
    )
    earliest_file_id = expr(
        "min_by(file_id, (arrived_at IS NULL, arrived_at, file_id)) AS original_file_id"
    )
    originals = materialise(
        digests.groupBy("digest").agg(earliest_file_id), "originals"
    )
    duplicates = digests.join(originals, "digest").filter("file_id != original_file_id")
    return duplicates.select("file_id", "original_file_id", "line_count")


def _find_checksum_matches(checksums: DataFrame) -> DataFrame:
    """Return the files that share a checksum with another file."""
    unique_files = (
        checksums.groupBy("checksum")
        .agg(F.min("file_id").alias("file_id"), count("*").alias("file_count"))
        .filter("file_count = 1")
    )
    return materialise(
        checksums.select("file_id").join(unique_files, "file_id", "left_anti"),
        "suspects",
    )


def _compute_file_digests(lines: DataFrame) -> DataFrame:
    """Return each file's line_count and a 180-bit XOR of the SHA-256 of each (line, position)."""
    line_hashes = lines.selectExpr(
        "file_id", "line_no", "unhex(sha2(line_text, 256)) AS line_hash"
    )
    # Materialise because a range sort evaluates its input twice, first to sample the range bounds.
    line_hashes = materialise(line_hashes, "line-hashes")
    positional_hashes = with_row_number(
        line_hashes, "file_id", ["line_no"], "place"
    ).selectExpr(
        "file_id",
        "sha2(concat(line_hash, encode(cast(place AS string), 'UTF-8')), 256) AS hash",
    )
    hash_chunks = [
        conv(substring("hash", start, 15), 16, 10).cast("bigint")
        for start in (1, 16, 31)
    ]
    digest = concat_ws("-", *map(bit_xor, hash_chunks))
    return positional_hashes.groupBy("file_id").agg(
        count("*").alias("line_count"), digest.alias("digest")
    )
