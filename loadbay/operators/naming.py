"""Column name normalisation for a catalog of header labels from many sources."""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    nullif,
    regexp_replace,
    reverse,
)

from loadbay.functions.names import UniqueNameAllocator, normalise_label_expr
from loadbay.sources.batches import to_record_batches, iter_rows


def name_source_columns(labels_df: DataFrame) -> DataFrame:
    """Add a normalised, unique ``column_name`` to (source_id, column_no, raw_name) rows.

    Suffixes are assigned in column order, but only names with the same stem (the name without
    suffixes like ``_2``) can collide. Rows are therefore partitioned by source and stem, and each
    stem's names are streamed through one task in order.
    """
    base_name = coalesce(
        nullif(normalise_label_expr(col("raw_name")), lit("")), expr("'c' || column_no")
    )
    # The stem is only a grouping key, so it can stay reversed, which lets the regex be anchored.
    stem = regexp_replace(reverse("column_name"), "^(?:[0-9]++_)++", "").alias("stem")
    partitioned_df = (
        labels_df.select("source_id", "column_no", "raw_name")
        .distinct()
        .withColumn("column_name", base_name)
        .select("source_id", stem, "column_no", "raw_name", "column_name")
        .repartition("source_id", "stem")
        .sortWithinPartitions("source_id", "stem", "column_no")
    )
    schema = partitioned_df.schema

    def assign_unique_names(rows):
        for _, stem_rows in groupby(rows, key=lambda row: row[:2]):
            allocator = UniqueNameAllocator()
            yield from ((*row[:-1], allocator.give(row[-1])) for row in stem_rows)

    named_df = partitioned_df.mapInArrow(
        lambda batches: to_record_batches(
            assign_unique_names(iter_rows(batches)), schema
        ),
        schema,
    )
    return named_df.drop("stem")
