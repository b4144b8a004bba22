"""Salted many-to-one joins for skewed keys, such as a dominant host, source or text."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from loadbay.functions.text import quoted

ROWS_PER_SALT = 100_000
MAX_SALTED_KEYS = 1000


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join ``rows`` to ``lookup``, salting hot keys to spread them across tasks.

    A hot key's lookup row is replicated once per ``ROWS_PER_SALT`` rows. Only the
    ``MAX_SALTED_KEYS`` largest keys are salted; any other key has at most ``1 / MAX_SALTED_KEYS``
    of the rows and is joined normally. Pass ``sizes``, with the key and its ``count``, to avoid
    recounting the rows.

    The salt hashes a row's integer columns, which spreads a key stored in a single partition, and
    its input partition id, which spreads identical rows. A recomputed task assigns the same salts.
    Hot keys are matched by hash, so ``key`` must have the same type on both sides.
    """
    sizes = rows.groupBy(key).count() if sizes is None else sizes
    hot_keys_df = sizes.filter(col("count") > ROWS_PER_SALT).select(
        xxhash64(key), "count"
    )
    if not (top_keys := hot_keys_df.orderBy(desc("count")).take(MAX_SALTED_KEYS)):
        return rows.join(lookup, key, how)
    hashes = ", ".join(f"{key_hash}L" for key_hash, _ in top_keys)
    cases = " ".join(
        f"WHEN {key_hash}L THEN {math.ceil(n / ROWS_PER_SALT)}"
        for key_hash, n in top_keys
    )
    n_salts = expr(
        f"if(xxhash64({key}) IN ({hashes}), CASE xxhash64({key}) {cases} END, 1)"
    )
    int_columns = [
        quoted(field.name)
        for field in rows.schema
        if isinstance(field.dataType, IntegralType)
    ]
    salt = pmod(xxhash64(spark_partition_id(), *int_columns), n_salts)
    salted_rows = rows.withColumn("_salt", salt.cast("int"))
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return salted_rows.join(replicated_lookup, [key, "_salt"], how).drop("_salt")
