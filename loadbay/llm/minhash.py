"""Shingle sets, MinHash LSH bands and odd sketches (Mitzenmacher, Pagh and Pham, 2014)."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from loadbay.llm.components import Pairs
from loadbay.llm.words import mix_hash64, sorted_distinct, split_words, rolling_hashes

SKETCH_SCHEMA = "n_shingles long, digest binary, buckets array<long>, odd_sketch binary"

# Batch sizes for array operations, chosen to limit temporary arrays to a few megabytes.
_SHINGLE_BATCH_SIZE = 1024
_SKETCH_BATCH_SIZE = 64


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and sketch parameters for near-duplicate detection.

    With the defaults, a pair exactly at the ``threshold`` shares no LSH band with a probability of
    2 in a million, and exceeds the sketch's ``safety`` margin (in standard deviations) about as
    rarely. Both false negative rates drop sharply for pairs above the threshold.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    bands: int = 48
    band_samples: int = 5
    sketch_words: int = 8
    safety: float = 4.5

    @property
    def samples(self) -> int:
        return self.bands * self.band_samples

    @property
    def sketch_bits(self) -> int:
        return 64 * self.sketch_words

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes."""
        words = split_words(pc.ascii_lower(texts))
        hashes, width = words.hashes(), self.shingle_words
        shingles = rolling_hashes(hashes, width)
        return [
            (
                sorted_distinct(shingles[start : end - width + 1])
                if end - start >= width
                else rolling_hashes(hashes[start:end], max(end - start, 1))
            )
            for start, end in pairwise(words.bounds.tolist())
        ]

    def sketch(self, texts: pa.Array) -> list:
        """Compute the ``SKETCH_SCHEMA`` columns: set size, set digest, LSH buckets and odd sketch."""
        sets = self.shingle_sets(texts)
        seeds = np.arange(1, self.samples + 1, dtype=np.uint64)
        multipliers = (mix_hash64(seeds) | 1).astype(np.uint32)[:, None]
        signatures = np.full((len(sets), self.samples), 0xFFFFFFFF, np.uint32)
        for signature, shingles in zip(signatures, sets):
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                batch = shingles[start : start + _SHINGLE_BATCH_SIZE].astype(np.uint32)
                np.minimum(signature, (multipliers * batch).min(axis=1), out=signature)
        samples = mix_hash64(seeds << 32 | signatures)

        parities = np.zeros((len(sets), self.sketch_bits), np.uint8)
        bit_indices = (samples % self.sketch_bits).astype(np.int64)
        np.add.at(parities, (np.arange(len(sets))[:, None], bit_indices), 1)
        return [
            [len(shingles) for shingles in sets],
            [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets],
            list(samples.reshape(len(sets), self.bands, -1).sum(axis=2).view(np.int64)),
            [sketch.tobytes() for sketch in np.packbits(parities & 1, axis=1)],
        ]

    def most_differing_bits(self) -> float:
        """Return the maximum Hamming distance between the odd sketches of a candidate pair.

        Matching samples cancel in the XOR, and each remaining sample flips a random bit. The
        popcount therefore estimates the number of differing samples, most precisely when it is small.
        """
        n_bits = self.sketch_bits
        n_flips = 2 * self.samples * (1 - self.threshold)
        slope = math.exp(-2 * n_flips / n_bits)
        sampling_variance = 2 * n_flips * self.threshold * slope**2
        collision_variance = n_bits / 4 * (1 - slope**2) - n_flips * slope**2
        return n_bits / 2 * (1 - slope) + self.safety * math.sqrt(
            sampling_variance + collision_variance
        )

    def close_sketches(
        self, sketches: Sequence[bytes], left: np.ndarray, right: np.ndarray
    ) -> Iterator[Pairs]:
        """Yield the index pairs whose odd sketches are within the maximum Hamming distance."""
        words = (
            np.frombuffer(b"".join(sketches), np.uint64).reshape(len(sketches), -1).T
        )
        right_words = np.ascontiguousarray(words[:, None, right])
        max_distance = self.most_differing_bits()
        for start in range(0, len(left), _SKETCH_BATCH_SIZE):
            batch = left[start : start + _SKETCH_BATCH_SIZE]
            popcounts = np.bitwise_count(
                np.ascontiguousarray(words[:, batch, None]) ^ right_words
            )
            rows, columns = np.nonzero(
                popcounts.sum(axis=0, dtype=np.int32) <= max_distance
            )
            yield batch[rows], right[columns]

    def similar_sets(
        self, sets: Sequence[bytes], left: np.ndarray, right: np.ndarray
    ) -> Iterator[Pairs]:
        """Yield the index pairs whose exact Jaccard similarity is at least the threshold."""
        sizes = np.array([len(shingles) // 8 for shingles in sets])
        intersection_sizes = np.zeros((len(left), len(right)))
        for incidence in _iter_shared_shingle_blocks(
            np.frombuffer(b"".join(sets), np.uint64), sizes
        ):
            intersection_sizes += incidence[left] @ incidence[right].T
        union_sizes = sizes[left, None] + sizes[right] - intersection_sizes
        threshold = Fraction(self.threshold).limit_denominator(10_000)
        rows, columns = np.nonzero(
            intersection_sizes * threshold.denominator
            >= union_sizes * threshold.numerator
        )
        yield left[rows], right[columns]


def _iter_shared_shingle_blocks(
    shingles: np.ndarray, sizes: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield column blocks of the set-by-shingle incidence matrix, omitting shingles unique to one set."""
    order = np.argsort(shingles)
    sorted_shingles = shingles[order]
    is_first = np.concatenate(
        [[True], sorted_shingles[1:] != sorted_shingles[:-1], [True]]
    )
    is_shared = ~(is_first[:-1] & is_first[1:])
    set_indices = np.repeat(np.arange(len(sizes)), sizes)[order[is_shared]]
    block_ids, columns = np.divmod(
        np.cumsum(is_first[:-1][is_shared]) - 1, _SHINGLE_BATCH_SIZE
    )
    for start, end in pairwise(
        [0, *np.flatnonzero(np.diff(block_ids)) + 1, len(block_ids)]
    ):
        incidence = np.zeros((len(sizes), _SHINGLE_BATCH_SIZE), np.float32)
        incidence[set_indices[start:end], columns[start:end]] = 1
        yield incidence
