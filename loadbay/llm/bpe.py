"""Byte-level BPE encoding and decoding that matches the output of the tokenizers library."""

from __future__ import annotations

import json
import re
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from loadbay.llm.merge_tree import NO_SYMBOL, MergeRules, merge_pieces
from loadbay.llm.pieces import find_piece_offsets
from loadbay.llm.texts import (
    to_binary_array,
    map_texts,
    get_bytes_and_offsets,
    to_valid_utf8,
)

ID_TYPE = np.dtype("<u4")

# Bytes that map to their own code point in a vocabulary file; the rest map to U+0100 onwards.
_PRINTABLE_BYTES = frozenset(
    [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
)


class BytePairCodec:
    """Byte-level BPE vocabulary and merges, loaded from a file in the tokenizers library's format.

    Its size depends only on that file, not the corpus, and it is serialised in the task closure.
    """

    def __init__(self, tokenizer_path: str):
        tokenizer = json.loads(Path(tokenizer_path).read_bytes())
        _validate_byte_level_bpe(tokenizer, tokenizer_path)
        vocab = tokenizer["model"]["vocab"]
        merges = (
            m.split(" ") if isinstance(m, str) else m
            for m in tokenizer["model"]["merges"]
        )
        self._rules = MergeRules(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in merges]
        )
        self._special = {
            t["content"].encode(): t["id"] for t in tokenizer["added_tokens"]
        }

        code_points = count(0x100)
        char_to_byte = {
            chr(b if b in _PRINTABLE_BYTES else next(code_points)): b
            for b in range(256)
        }
        self._byte_ids = np.array([vocab[char] for char in char_to_byte])
        id_to_bytes = {token_id: token for token, token_id in self._special.items()}
        for token, token_id in vocab.items():
            if token_id not in id_to_bytes:
                id_to_bytes[token_id] = bytes(map(char_to_byte.get, token))
        self.size = max(id_to_bytes) + 1
        self._spellings = pa.array(
            [id_to_bytes.get(i, b"") for i in range(self.size + 1)]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the offsets that delimit each text."""
        data, text_offsets = get_bytes_and_offsets(texts)
        piece_offsets = self._piece_bounds(data, text_offsets)
        pieces = to_binary_array(data, piece_offsets).dictionary_encode()
        id_bytes, id_offsets = get_bytes_and_offsets(
            self._encode_pieces(pieces.dictionary).take(pieces.indices)
        )
        first_piece_indices = np.searchsorted(piece_offsets, text_offsets)
        return (
            id_bytes.view(ID_TYPE),
            id_offsets[first_piece_indices] // ID_TYPE.itemsize,
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode the token ids between each consecutive pair of ``offsets`` into a string."""
        data, byte_offsets = get_bytes_and_offsets(
            self._spellings.take(np.minimum(ids, self.size))
        )
        texts = to_binary_array(data, byte_offsets[offsets]).to_pylist()
        return [text.decode(errors="replace") for text in texts]

    def _piece_bounds(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Pre-tokenise with :func:`find_piece_offsets`, keeping each special token as one piece."""
        content = data.tobytes()
        special_tokens = sorted(
            (token for token in self._special if token in content), key=len
        )
        if not special_tokens:
            return find_piece_offsets(data, text_offsets)
        pattern = re.compile(b"|".join(map(re.escape, reversed(special_tokens))))
        text_spans = pairwise(text_offsets)
        special_spans = [
            match.span()
            for span in text_spans
            for match in pattern.finditer(content, *span)
        ]
        offsets = find_piece_offsets(
            data, np.union1d(text_offsets, np.array(special_spans, np.int64))
        )
        in_special_token = np.zeros(len(data) + 1, bool)
        for start, end in special_spans:
            in_special_token[start + 1 : end] = True
        return offsets[~in_special_token[offsets]]

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        data, offsets = get_bytes_and_offsets(pieces)
        symbols = self._byte_ids[data]
        is_special = pc.is_in(pieces, pa.array(list(self._special), pieces.type))
        for i in np.flatnonzero(is_special):
            symbols[offsets[i] : offsets[i + 1]] = NO_SYMBOL
            symbols[offsets[i]] = self._special[pieces[i].as_py()]
        ids, id_offsets = merge_pieces(symbols, offsets, self._rules)
        return to_binary_array(ids.astype(ID_TYPE), id_offsets)


def encode_documents(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Tokenise each row of ``docs`` in one pass with no shuffle, returning ``doc_id`` and ``ids``.

    ``ids`` is a binary column of little-endian uint32 values, the layout training jobs memory-map.
    No tokens are added, and there is no truncation or padding; a special token that appears in the
    text is encoded as its id. Null or empty ``text`` produces no ids. Duplicate rows and null
    ``doc_id`` values pass through, other columns are ignored, and empty input produces empty
    output. When pairs have equal rank, the leftmost is merged first.
    """

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        return [to_binary_array(*codec.encode(texts))]

    return map_texts(
        docs.select("doc_id", to_valid_utf8().alias("text")), encode_batch, "ids binary"
    )


def decode_documents(encoded_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode the output of :func:`encode_documents`, returning ``doc_id``, ``ids`` and ``text``.

    Null ``ids`` decode to an empty string, unknown ids are skipped, and invalid UTF-8 bytes are
    replaced with U+FFFD.
    """

    def decode_batch(ids: pa.Array) -> list:
        data, offsets = get_bytes_and_offsets(ids)
        return [ids, codec.decode(data.view(ID_TYPE), offsets // ID_TYPE.itemsize)]

    ids_col = coalesce("ids", lit(b"")).alias("ids")
    return map_texts(
        encoded_df.select("doc_id", ids_col), decode_batch, "ids binary, text string"
    )


def _validate_byte_level_bpe(tokenizer: dict, path: str) -> None:
    model = tokenizer["model"]
    pre_tokenizer = tokenizer.get("pre_tokenizer") or {}
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or tokenizer.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_model_options))
        or any(
            any(map(token.get, unsupported_token_options))
            for token in tokenizer["added_tokens"]
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
