"""Tests for byte-level BPE, using the tokenizers library as the reference."""

import os
from collections import Counter
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadbay.llm import jobs, texts
from loadbay.llm.bpe import BytePairCodec, decode_documents, encode_documents
from loadbay.llm.merge_tree import MergeRules, merge_pieces
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, collect_row_counts, table

FRAGMENTS = [
    "'",
    "s",
    "re",
    "ll",
    " ",
    "\n",
    "\t",
    "\xa0",
    "\x1c",
    "é",
    "1",
    "!",
    "<|endoftext|>",
]
TRICKY_TEXTS = st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text()


def encode_token_bytes(tokenizer, text) -> bytes:
    return np.array(
        tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4"
    ).tobytes()


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(TRICKY_TEXTS, min_size=1))
def test_batch_encoding_matches_reference_tokenizer(codec, tokenizer, batch):
    ids, offsets = codec.encode(pa.array(batch))
    assert [ids[start:end].tobytes() for start, end in pairwise(offsets)] == [
        encode_token_bytes(tokenizer, text) for text in batch
    ]
    assert codec.decode(ids, offsets) == batch


@pytest.mark.parametrize("copies", [1, 40])
def test_merges_lowest_rank_first_and_leftmost_on_ties(copies):
    rules = MergeRules([(1, 2, 7), (0, 1, 8), (0, 0, 9)])
    symbols = np.array([0, 0, 0, 0, 0, 1, 2] * copies)
    ids, offsets = merge_pieces(symbols, np.arange(copies + 1) * 7, rules)
    assert ids.tolist() == [9, 9, 0, 7] * copies and offsets[-1] == 4 * copies


def test_round_trip_job(spark, usual_dir, usual_texts, tokenizer):
    expected = Counter(
        (
            doc_id,
            len(token_bytes) // 4,
            sha256(token_bytes).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in usual_texts.items()
        for token_bytes in [encode_token_bytes(tokenizer, text)]
    )
    assert collect_row_counts(jobs.token_round_trip(spark, usual_dir)) == expected


def test_round_trips_edge_cases_and_empty_input(odd_docs, no_docs, codec, tokenizer):
    decoded_df = decode_documents(encode_documents(odd_docs, codec), codec)
    assert collect_row_counts(decoded_df) == Counter(
        (doc_id, encode_token_bytes(tokenizer, text), text or "")
        for doc_id, text in EDGE_CASE_DOCUMENTS
    )
    assert decode_documents(encode_documents(no_docs, codec), codec).count() == 0


def test_decodes_null_unknown_and_partial_ids(spark, codec, tokenizer):
    ids = [tokenizer.encode("😀").ids[0], 4_000_000, 64]
    rows = [(1, None), (2, np.array(ids, "<u4").tobytes())]
    decoded_df = decode_documents(
        table(spark, rows, doc_id=pa.int64(), ids=pa.binary()), codec
    )
    assert dict(decoded_df.select("doc_id", "text").collect()) == {
        1: "",
        2: tokenizer.decode(ids),
    }


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_splits_large_batches_on_row_boundaries():
    batch = pa.record_batch({"text": ["a" * (texts.SLICE_BYTES // 2 + 1)] * 5})
    assert [len(chunk) for chunk in texts.slice_batches([batch, batch[:0]])] == [
        2,
        2,
        1,
    ]
