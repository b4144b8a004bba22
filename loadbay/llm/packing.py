"""Sequence packing: concatenate tokenised documents and split them into fixed-length sequences."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    greatest,
    lit,
    rpad,
    sort_array,
    struct,
    transform,
)

from loadbay.llm.bpe import ID_TYPE, BytePairCodec
from loadbay.llm.texts import (
    to_binary_array,
    get_bytes_and_offsets,
    slice_batches,
    to_valid_utf8,
)
from loadbay.storage import materialise

_TOKEN_SCHEMA = (
    "doc_id long, part long, tokens_before long, doc_tokens long, ids binary"
)
_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)


def pack_documents(
    docs: DataFrame,
    codec: BytePairCodec,
    sequence_length: int = 1024,
    separator_id: int = 0,
) -> DataFrame:
    """Pack documents into training sequences and return one row per document piece.

    The first pass materialises each document's tokens with their offset within the partition. A
    prefix sum over the partition totals makes those offsets global, and the second pass splits at
    multiples of ``sequence_length``, so only the last sequence needs padding. Neither text nor
    tokens are shuffled, so documents stay in scan order.

    A piece holds ``length`` of the ``doc_tokens`` token ids of ``doc_id``, beginning at ``start``,
    and is placed at ``offset`` in ``sequence_id``. Its ``ids`` are little-endian unsigned 32-bit
    integers. Every document ends with ``separator_id``; a null or empty ``text`` yields only that
    token. Long texts span multiple sequences. Duplicate rows and rows with a null id are packed
    normally, other columns are ignored, and empty input gives empty output.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be at least 1")
    storage_dtype = np.min_scalar_type(max(codec.size - 1, separator_id)).newbyteorder(
        "<"
    )
    # Materialise, because a recomputed partition might not have the row order that was counted.
    tokens = materialise(_tokenise(docs, codec, separator_id, storage_dtype), "tokens")
    partition_totals = dict(
        sorted(tokens.groupBy("part").agg(F.sum("doc_tokens")).collect())
    )
    partition_offsets = dict(
        zip(partition_totals, accumulate(partition_totals.values(), initial=0))
    )

    def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            doc_starts = np.array(
                [
                    partition_offsets[partition_id]
                    for partition_id in batch["part"].to_pylist()
                ]
            )
            doc_starts += batch["tokens_before"].to_numpy()
            yield _split_at_sequence_boundaries(
                batch, doc_starts, storage_dtype, sequence_length
            )

    return tokens.mapInArrow(split_batches, _PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Assemble the ``pieces`` from :func:`pack_documents` into one row per sequence.

    ``sequence_length`` must match the length used for packing. ``ids`` holds ``n_tokens`` token
    ids, right-padded with ``pad_id``. ``boundaries`` lists each piece's ``offset``, ``length``,
    ``doc_id`` and ``start`` in order, so a trainer can mask attention across documents. Empty input
    gives empty output.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", "doc_id", "start", "ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    concatenated_ids = aggregate(
        "pieces", lit(b""), lambda acc, piece: concat(acc, piece["ids"])
    )
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    padded_byte_length = (
        greatest("n_tokens", lit(sequence_length)).cast("int") * ID_TYPE.itemsize
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        transform("pieces", lambda piece: piece.dropFields("ids")).alias("boundaries"),
        rpad(concatenated_ids, padded_byte_length, padding).alias("ids"),
    )


def _tokenise(
    docs: DataFrame, codec: BytePairCodec, separator_id: int, storage_dtype: np.dtype
) -> DataFrame:
    def tokenise_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        token_offset = 0
        for batch in slice_batches(batches):
            ids, bounds = codec.encode(batch["text"])
            ids = np.insert(ids.astype(storage_dtype), bounds[1:], separator_id)
            bounds = bounds + np.arange(len(bounds))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "part": np.full(len(batch), partition_id),
                    "tokens_before": token_offset + bounds[:-1],
                    "doc_tokens": np.diff(bounds),
                    "ids": to_binary_array(ids, bounds).cast(pa.binary()),
                }
            )
            token_offset += len(ids)

    texts = docs.select(col("doc_id").cast("long"), to_valid_utf8().alias("text"))
    return texts.mapInArrow(tokenise_partition, _TOKEN_SCHEMA)


def _split_at_sequence_boundaries(
    docs: pa.RecordBatch,
    doc_starts: np.ndarray,
    storage_dtype: np.dtype,
    sequence_length: int,
) -> pa.RecordBatch:
    """Split documents at sequence boundaries, given their global token offsets ``doc_starts``."""
    doc_tokens = docs["doc_tokens"].to_numpy()
    first_sequence_ids = doc_starts // sequence_length
    n_pieces = (doc_starts + doc_tokens - 1) // sequence_length - first_sequence_ids + 1
    doc_idx = np.repeat(np.arange(len(docs)), n_pieces)
    sequence_ids = (
        first_sequence_ids[doc_idx]
        + np.arange(len(doc_idx))
        - (np.cumsum(n_pieces) - n_pieces)[doc_idx]
    )
    global_starts = np.maximum(sequence_ids * sequence_length, doc_starts[doc_idx])
    starts_in_doc = global_starts - doc_starts[doc_idx]

    data, doc_bounds = get_bytes_and_offsets(docs["ids"])
    ids = data.view(storage_dtype).astype(ID_TYPE)
    bounds = np.append(
        doc_bounds[doc_idx] // storage_dtype.itemsize + starts_in_doc, len(ids)
    )
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_idx),
            "start": starts_in_doc,
            "length": np.diff(bounds),
            "doc_tokens": doc_tokens[doc_idx],
            "sequence_id": sequence_ids,
            "offset": global_starts % sequence_length,
            "ids": to_binary_array(ids, bounds).cast(pa.binary()),
        }
    )
