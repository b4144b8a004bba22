"""Text quality filtering with adaptive thresholds per language and source."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    greatest,
    inline,
    lit,
    map_from_entries,
    size,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from loadbay.llm import quantiles
from loadbay.llm.salting import join_salted
from loadbay.llm.texts import offsets_to_segment_ids, slice_batches, to_valid_utf8
from loadbay.llm.words import (
    ByteClass,
    TokenisedTexts,
    mix_hash64,
    split_words,
    segment_sums,
    rolling_hashes,
)
from loadbay.operators.joins import join_lookup
from loadbay.storage import materialise

REPEAT_WINDOW = 3

_UTF8_START_BYTES = ByteClass(rb"[^\x80-\xBF]")
_SYMBOL_BYTES = ByteClass(rb"[#*$%&|<>]")
_UPPERCASE_BYTES = ByteClass(rb"[A-Z]")
_NON_NEWLINE_BYTES = ByteClass(rb"[^\n]")
_COUNT_COLUMNS = (
    "n_words word_chars n_symbols n_dup_lines n_repeat_words n_capitals n_lines".split()
)
_GROUP_EXPR = "struct(lang, source) AS group"


class QualitySignal(NamedTuple):
    """A ratio of two count columns, with the minimum margin allowed beyond its quartiles."""

    count: str
    per: str
    tolerance: float
    may_be_too_low: bool = False

    def value(self) -> Column:
        return zeroifnull(try_divide(self.count, self.per))


QUALITY_SIGNALS = {
    "word_length": QualitySignal("word_chars", "n_words", 1.5, may_be_too_low=True),
    "symbols": QualitySignal("n_symbols", "n_words", 0.1),
    "capitals": QualitySignal("n_capitals", "word_chars", 0.15),
    "repeated_lines": QualitySignal("n_dup_lines", "n_lines", 0.5),
    "repeated_words": QualitySignal("n_repeat_words", "n_words", 0.4),
}


@dataclass(frozen=True)
class QualityRules:
    """Configuration for the two global base rules and the adaptive thresholds.

    A signal's thresholds lie beyond the quartiles of the texts that pass the base rules, by
    ``fence`` interquartile ranges or the signal's tolerance, whichever is larger. Unlike a
    percentile cutoff, this drops nothing from a clean source. A group with fewer than
    ``min_group_size`` such texts falls back to its language's thresholds, and a language that small
    falls back to the corpus-wide thresholds.
    """

    min_words: int = 50
    max_repeated_percent: int = 50
    fence: float = 3.0
    min_group_size: int = 50
    signals: Mapping[str, QualitySignal] = field(default_factory=QUALITY_SIGNALS.copy)


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate each row of ``docs``, which needs ``doc_id``, ``text``, ``lang`` and ``source``.

    Returns the text's counts, ``base_failed``, the ``outliers`` among its signals, and ``kept``.
    A null or empty text has no words and fails, and long texts are not truncated. A null language
    or source forms its own group. Thresholds are inclusive. Duplicate rows are each counted and
    get the same result, null ids pass through, other columns are ignored, and empty input gives
    empty output.
    """
    counts = _with_text_counts(docs.selectExpr("doc_id", _GROUP_EXPR, "text"), rules)
    counts = materialise(counts, "text-counts")
    evaluated = _apply_thresholds(
        join_salted(counts, _compute_thresholds(counts, rules), "group", "left"), rules
    )
    return evaluated.select("*", "group.*").drop("group")


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`evaluate_quality` keeps, with all their columns.

    The first pass computes the thresholds; the second recomputes the counts and applies them. This
    lets the small thresholds table be broadcast, instead of shuffling the texts to join them with
    stored results.
    """
    rows = docs.selectExpr("struct(*) AS row", _GROUP_EXPR)
    thresholds = _compute_thresholds(
        _with_text_counts(docs.selectExpr(_GROUP_EXPR, "text"), rules), rules
    )
    with_limits = join_lookup(rows, thresholds, "group").withColumn(
        "text", col("row.text")
    )
    return (
        _apply_thresholds(_with_text_counts(with_limits, rules), rules)
        .filter("kept")
        .select("row.*")
    )


def _apply_thresholds(counts: DataFrame, rules: QualityRules) -> DataFrame:
    """Check each row against its ``limits``, replacing that column with ``outliers`` and ``kept``."""

    def name_if_outlier(name: str, signal: QualitySignal) -> Column:
        limits = col("limits")[name]
        low = limits["low"] if signal.may_be_too_low else lit(0)
        return when(~signal.value().between(low, limits["high"]), lit(name))

    outliers = array(*(name_if_outlier(*item) for item in rules.signals.items()))
    return (
        counts.withColumn("outliers", array_compact(outliers))
        .withColumn("kept", ~col("base_failed") & (size("outliers") == 0))
        .drop("limits")
    )


def _compute_thresholds(counts: DataFrame, rules: QualityRules) -> DataFrame:
    """Return a ``limits`` map per ``group``, from signal name to its ``low`` and ``high`` bounds."""
    signal_structs = [
        struct(lit(name).alias("signal"), signal.value().alias("value"))
        for name, signal in rules.signals.items()
    ]
    signal_values = counts.filter("NOT base_failed").select(
        "group", struct("group.lang").alias("language"), inline(array(*signal_structs))
    )
    keys = ["signal", "language", "group"]
    sketches = materialise(
        quantiles.sketch(signal_values, keys, "value"), "signal-sketches"
    )

    def compute_quartiles(
        group_keys: list[str], min_count: int, name: str
    ) -> DataFrame:
        estimates = quantiles.compute_quantiles(
            quantiles.merge_sketches(sketches, group_keys),
            group_keys,
            {"lower": 0.25, "upper": 0.75},
        )
        quartiles_or_null = when(col("count") >= min_count, struct("lower", "upper"))
        return estimates.select(*group_keys, quartiles_or_null.alias(name))

    quartiles = coalesce("in_group", "in_language", "in_corpus")
    tolerance = coalesce(
        *(when(col("signal") == name, s.tolerance) for name, s in rules.signals.items())
    )
    margin = greatest(
        rules.fence * (quartiles["upper"] - quartiles["lower"]), tolerance
    )
    low = (quartiles["lower"] - margin).alias("low")
    high = (quartiles["upper"] + margin).alias("high")
    limits = map_from_entries(collect_list(struct("signal", struct(low, high))))
    thresholds = (
        compute_quartiles(keys, rules.min_group_size, "in_group")
        .join(
            compute_quartiles(keys[:2], rules.min_group_size, "in_language"), keys[:2]
        )
        .join(compute_quartiles(keys[:1], 1, "in_corpus"), keys[:1])
        .groupBy("group")
        .agg(limits.alias("limits"))
    )
    return materialise(thresholds, "thresholds")


def _with_text_counts(df: DataFrame, rules: QualityRules) -> DataFrame:
    """Replace ``text`` with its counts and ``base_failed``; only ``text`` is sent to Python."""

    @arrow_udf(", ".join(f"{name} long" for name in _COUNT_COLUMNS))
    def compute_counts(texts: pa.Array) -> pa.Array:
        parts = [
            _compute_text_counts(batch["text"])
            for batch in slice_batches([pa.record_batch({"text": texts})])
        ]
        return pa.StructArray.from_arrays(list(np.hstack(parts)), _COUNT_COLUMNS)

    # Mark as nondeterministic so Spark doesn't rerun the UDF for each filter pushed below a join.
    counts = compute_counts.asNondeterministic()(to_valid_utf8())
    is_too_short = col("n_words") < rules.min_words
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeated_percent * col(
        "n_words"
    )
    with_counts = (
        df.withColumn("counts", counts).select("*", "counts.*").drop("text", "counts")
    )
    return with_counts.withColumn("base_failed", is_too_short | is_repetitive)


def _compute_text_counts(texts: pa.Array) -> list[np.ndarray]:
    words = split_words(texts)
    lines = split_words(texts, _NON_NEWLINE_BYTES)
    has_word = np.asarray(
        pc.match_substring_regex(lines.vocabulary, r"[^\x20\x09-\x0D]")
    )
    n_lines = lines.total(has_word)
    return [
        np.diff(words.bounds),
        words.total(_UTF8_START_BYTES.count_in(words.vocabulary)),
        words.total(_SYMBOL_BYTES.count_in(words.vocabulary)),
        n_lines - lines.distinct().total(has_word),
        _count_repeated_words(words),
        words.total(_UPPERCASE_BYTES.count_in(words.vocabulary)),
        n_lines,
    ]


def _count_repeated_words(words: TokenisedTexts) -> np.ndarray:
    """Count, per text, the words covered by an n-gram that occurs more than once in that text.

    Words are hashed together with their text's index, so an n-gram spanning two texts is unique.
    """
    word_keys = (offsets_to_segment_ids(words.bounds) << 32 | words.codes).view(
        np.uint64
    )
    ngram_hashes = rolling_hashes(mix_hash64(word_keys + 1), REPEAT_WINDOW)
    sorted_hashes = np.sort(ngram_hashes)
    duplicate_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    starts = np.flatnonzero(
        pc.is_in(pa.array(ngram_hashes), pa.array(duplicate_hashes))
    )
    is_covered = np.zeros(len(word_keys), bool)
    is_covered[starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return segment_sums(is_covered, words.bounds)
