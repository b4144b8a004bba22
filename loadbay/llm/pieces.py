r"""Pre-tokenisation for byte-level BPE: split texts into the pieces within which merges apply.

The pieces are the matches of the pattern below. They are found by a vectorised comparison of
adjacent character classes, which is many times faster than running the regular expression::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

from __future__ import annotations

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

LETTER, NUMBER, OTHER, SPACE = range(4)

# Suffixes that form a separate piece together with the preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def find_piece_offsets(data: np.ndarray, text_boundaries: np.ndarray) -> np.ndarray:
    """Return the start offset of each piece in UTF-8 ``data``, followed by the data's length.

    ``text_boundaries`` are the byte offsets where texts start or end; matching never crosses them.
    """
    char_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
    code_points = np.frombuffer(
        (data.tobytes().decode() + "\0").encode("utf-32-le"), np.uint32
    )
    is_boundary = np.zeros(len(code_points), bool)
    is_boundary[np.searchsorted(char_offsets, text_boundaries)] = True
    char_classes = _classify_code_points(code_points)

    is_start = is_boundary.copy()
    is_start[1:] |= (char_classes[1:] != char_classes[:-1]) & (
        code_points[:-1] != ord(" ")
    )
    # Split off the last whitespace character before a word: it prefixes the word or is its own piece.
    is_start[:-1] |= (
        (char_classes[:-1] == SPACE) & (char_classes[1:] != SPACE) & ~is_boundary[1:]
    )

    apostrophes = np.flatnonzero(is_start & (code_points == ord("'")))
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for i, letter in enumerate(suffix, 1):
            matches = matches[
                (code_points[matches + i] == ord(letter)) & ~is_boundary[matches + i]
            ]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True
    return char_offsets[is_start]


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Return each code point's character class, per the tokenizers library's Unicode version."""
    pre_tokeniser = ByteLevel(add_prefix_space=False)
    class_lookup = np.full(max(code_points.max() + 1, 128), SPACE, np.uint8)
    for code_point in [*range(128), *np.unique(code_points[code_points >= 128])]:
        for char_class, sample in ((LETTER, "a"), (NUMBER, "1"), (OTHER, "!")):
            if len(pre_tokeniser.pre_tokenize_str(sample + chr(code_point))) == 1:
                class_lookup[code_point] = char_class
    return class_lookup[code_points]
