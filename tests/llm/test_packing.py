"""Tests that packing preserves every document and fills every sequence except the last."""

import zlib
from collections import Counter

import numpy as np

from loadbay.llm import jobs
from loadbay.llm.packing import assemble_sequences, pack_documents
from tests.llm.corpus import EDGE_CASE_DOCUMENTS


def sort_and_check_pieces(pieces, sequence_length):
    """Return the sorted pieces, asserting they are contiguous and cross no sequence boundary."""
    sorted_pieces = sorted(pieces, key=lambda p: (p.sequence_id, p.offset))
    position = 0
    for piece in sorted_pieces:
        assert (piece.sequence_id, piece.offset) == divmod(position, sequence_length)
        assert 0 < piece.length <= sequence_length - piece.offset
        position += piece.length
    return sorted_pieces


def test_manifest_covers_each_token_once(spark, usual_dir, usual_texts, tokenizer):
    ids_by_doc = {
        i: np.array([*tokenizer.encode(text).ids, 0], "<u4")
        for i, text in usual_texts.items()
    }
    covered_tokens = Counter()
    for piece in sort_and_check_pieces(
        jobs.packed_pieces(spark, usual_dir).collect(), 1024
    ):
        token_ids = ids_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            covered_tokens[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        covered_tokens[piece.doc_id] += piece.length
    assert covered_tokens == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }


def test_edge_case_documents_round_trip_across_partitions(odd_docs, codec, tokenizer):
    pieces = pack_documents(
        odd_docs, codec, sequence_length=100, separator_id=70_000
    ).collect()
    unpacked_docs = []
    for piece in sort_and_check_pieces(pieces, 100):
        if piece.start == 0:
            unpacked_docs.append([piece.doc_id])
        unpacked_docs[-1] += np.frombuffer(piece.ids, "<u4").tolist()
    assert Counter(map(tuple, unpacked_docs)) == Counter(
        (doc_id, *tokenizer.encode(text or "").ids, 70_000)
        for doc_id, text in EDGE_CASE_DOCUMENTS
    )


def test_sequences_contain_ordered_pieces_followed_by_padding(odd_docs, codec):
    packed_df = pack_documents(odd_docs, codec, sequence_length=100)
    pieces = sort_and_check_pieces(packed_df.collect(), 100)
    sequences = sorted(assemble_sequences(packed_df, 100, pad_id=70_001).collect())
    tokens = np.frombuffer(b"".join(piece.ids for piece in pieces), "<u4").tolist()
    padded_tokens = np.frombuffer(
        b"".join(sequence.ids for sequence in sequences), "<u4"
    ).tolist()
    assert len(tokens) % 100 and padded_tokens == tokens + [70_001] * (
        -len(tokens) % 100
    )
    assert sum(sequence.n_tokens for sequence in sequences) == len(tokens)
    assert [
        tuple(boundary) for sequence in sequences for boundary in sequence.boundaries
    ] == [(piece.offset, piece.length, piece.doc_id, piece.start) for piece in pieces]


def test_handles_empty_input(no_docs, codec):
    pieces_df = pack_documents(no_docs, codec)
    assert pieces_df.count() == assemble_sequences(pieces_df).count() == 0
