"""Filter documents using a DataFrame of keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_get, bit_or, broadcast, shiftright

from loadbay.storage import materialise

# At one or two integers per key, this many keys use about 50 MB of executor memory.
MAX_BROADCAST_KEYS = 1_000_000


def build_key_filter(keys: DataFrame) -> DataFrame:
    """Prepare integer ``keys`` as the right side of a semi or anti join with documents.

    The keys are broadcast if there are at most ``MAX_BROADCAST_KEYS``, which avoids shuffling the
    document text. Otherwise both sides are shuffled by key.
    """
    keys_df = materialise(keys, "keys")
    return broadcast(keys_df) if keys_df.count() <= MAX_BROADCAST_KEYS else keys_df


def exclude_doc_ids(docs: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is null or not in ``excluded_ids``.

    Each block of 64 ids is packed into one bitmask, so up to 64 times as many dense ids fit within
    the broadcast limit of :func:`build_key_filter`.
    """
    bits = excluded_ids.selectExpr(
        "shiftright(bigint(doc_id), 6) AS run",
        "shiftleft(1L, int(bigint(doc_id) & 63)) AS bit",
    )
    masks = build_key_filter(bits.groupBy("run").agg(bit_or("bit").alias("mask")))
    doc_id = docs["doc_id"].cast("long")
    is_set = bit_get(masks["mask"], doc_id.bitwiseAND(63).cast("int")) == 1
    return docs.join(
        masks, (shiftright(doc_id, 6) == masks["run"]) & is_set, "left_anti"
    )
