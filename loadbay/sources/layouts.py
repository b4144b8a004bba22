"""Align files with different schemas by column name, in a single pass over their records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, explode, expr, lit

from loadbay.errors import LoadError
from loadbay.operators.joins import LookupSize, join_lookup, estimate_row_bytes
from loadbay.storage import materialise

# A load fails if the merged schema exceeds this limit. The default matches Spark's CSV reader.
MAX_COLUMNS_SETTING = "spark.loadbay.maxColumns"
DEFAULT_MAX_COLUMNS = 20_480


class FileLayouts:
    """Per-file column names and the merged schema across all files.

    ``headers_df`` has one row per file: its file_id, its column ``names`` and any other columns to
    join onto its records. Only the merged column names and their statistics reach the driver.
    """

    def __init__(self, headers_df: DataFrame):
        self.per_file = materialise(headers_df, "layouts")
        column_stats = _collect_columns(self.per_file)
        self.columns: list[str] = [column.name for column in column_stats]
        index_array_bytes = 4 * len(column_stats)
        self._size = LookupSize(
            total=sum(
                column.total_bytes + column.file_count * index_array_bytes
                for column in column_stats
            ),
            largest_row=max((column.most_bytes for column in column_stats), default=0)
            + index_array_bytes,
        )

    def attach(self, records_df: DataFrame) -> DataFrame:
        """Join each record to its file's layout, dropping records from files without one.

        The added ``places`` array holds each merged column's index in the file, or -1 if missing.
        """
        merged_columns = lit(self.columns).cast("array<string>")
        lookup_df = self.per_file.withColumn("wanted", merged_columns).selectExpr(
            "* EXCEPT (names, wanted)",
            "transform(wanted, name -> int(array_position(names, name)) - 1) AS places",
        )
        return join_lookup(records_df, lookup_df, "file_id", self._size)


def _collect_columns(headers_df: DataFrame) -> list[Row]:
    """Collect one row per column ``name``, ordered by average position across files.

    The same job estimates the size of the per-file rows, counting each under its first column.
    """
    passthrough_columns = [name for name in headers_df.columns if name != "names"]
    max_columns = int(
        headers_df.sparkSession.conf.get(MAX_COLUMNS_SETTING, str(DEFAULT_MAX_COLUMNS))
    )
    column_stats = (
        headers_df.withColumn("bytes", estimate_row_bytes(passthrough_columns))
        .selectExpr("bytes", "posexplode(names) AS (place, name)")
        .groupBy("name")
        .agg(
            expr("avg(place) AS usual_place"),
            expr("count_if(place = 0) AS file_count"),
            expr("sum(if(place = 0, bytes, 0)) AS total_bytes"),
            expr("max(bytes) AS most_bytes"),
        )
        .orderBy("usual_place", "name")
        .take(max_columns + 1)
    )
    if len(column_stats) > max_columns:
        raise LoadError(
            f"the inputs name over {max_columns} columns; raise {MAX_COLUMNS_SETTING}, or check the "
            f"headers of the files that add most: {', '.join(_find_files_adding_most_columns(headers_df))}"
        )
    return column_stats


def _find_files_adding_most_columns(headers_df: DataFrame) -> list[str]:
    """Return the five files that introduce the most new columns when read in file_id order."""
    names_df = headers_df.select("file_id", explode("names").alias("name"))
    counts_df = (
        names_df.groupBy("name")
        .agg(F.min("file_id").alias("file_id"))
        .groupBy("file_id")
        .count()
    )
    return [
        str(row.file_id) for row in counts_df.orderBy(desc("count"), "file_id").take(5)
    ]
