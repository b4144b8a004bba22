"""License detection with an exact set-similarity join, using only built-in Spark functions."""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    exists,
    explode,
    flatten,
    forall,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from loadbay.llm.license_templates import (
    LICENSE_PHRASES,
    LICENSE_TEMPLATES,
    LicenseTemplate,
)
from loadbay.llm.literals import typed_literal
from loadbay.llm.texts import ascii_lower, to_valid_utf8
from loadbay.storage import materialise

# Words consist of digits, a-z and non-ASCII characters. Separators are listed individually because
# Java's regex engine checks single characters with one table lookup but tests ranges sequentially.
_SEPARATORS = (*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80))
WORD_PATTERN = "[^" + "".join(rf"\x{code:02X}" for code in _SEPARATORS) + "]+"

# Match a newline only after a sentence end or on a blank line, so wrapped notices stay in one block.
BLOCK_END_PATTERN = r"\n(?<=[.!?\n]\r?\n)"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = LICENSE_TEMPLATES,
    containment: float = 0.9,
    phrases: Mapping[str, str] = LICENSE_PHRASES,
) -> DataFrame:
    """Detect the licenses mentioned or quoted in the ``text`` column of ``docs``.

    ``n_base`` counts occurrences of ``phrases``, ``first_word`` and ``last_word`` are the zero-based
    start positions of the first and last occurrence among the ``n_words`` words, and ``base_labels``
    holds their labels. ``labels`` also includes matching ``templates``. A template matches when one
    block contains at least a ``containment`` fraction of its distinct words, in any order. ``score``
    is the highest such fraction, or 0 if none match. Labels are distinct, sorted and comma-separated.

    Within a family, the highest score is selected, with ties going to the longer template and then
    the label that sorts last. Null or empty text has no words or labels, and long text is not
    truncated. Duplicate rows and null ids are preserved, other columns are ignored, and empty input
    returns an empty result.
    """
    scanned = _scan_texts(docs, phrases, templates)
    template_matches = (
        _select_best_matches(scanned, templates, containment)
        .groupBy("row")
        .agg(collect_set("label").alias("found"), F.max("score").alias("score"))
    )
    phrase_labels = col("places.label")
    return scanned.join(template_matches, "row", "left").select(
        "doc_id",
        "n_words",
        size("places").cast("long").alias("n_base"),
        array_min("places.start").cast("long").alias("first_word"),
        array_max("places.start").cast("long").alias("last_word"),
        _format_labels(phrase_labels).alias("base_labels"),
        _format_labels(concat(phrase_labels, coalesce("found", array()))).alias(
            "labels"
        ),
        zeroifnull("score").alias("score"),
    )


def find_notices(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = LICENSE_TEMPLATES,
    containment: float = 0.9,
) -> DataFrame:
    """Return ``doc_id``, ``block``, ``label`` and ``score`` for each notice :func:`scan_licenses` finds.

    ``block`` is the notice's zero-based index in the text split on ``BLOCK_END_PATTERN``, so it can
    be reviewed or removed. Texts without a notice, including null and empty ones, produce no rows.
    Ties, duplicate rows, null ids and other columns are handled as in :func:`scan_licenses`.
    """
    notices = _select_best_matches(
        _scan_texts(docs, {}, templates), templates, containment
    )
    return notices.select("doc_id", "block", "label", "score")


def match_templates(
    blocks: DataFrame, word_sets: Mapping[LicenseTemplate, set[str]], containment: float
) -> DataFrame:
    """Join ``blocks`` of distinct ``words`` to every template that meets the containment threshold.

    Adds the template's ``label`` and ``family``, the word ``overlap`` and the containment ``score``.
    Uses prefix filtering (Xiao, Wang, Lin and Yu, 2008): with words sorted by ascending frequency
    across all blocks, a matching pair's first shared word falls in a short prefix of both sides, so
    only the prefixes are joined. Collected and broadcast data is bounded by the size of the templates.
    """
    if not 0 < containment <= 1:
        raise ValueError("containment must be above 0 and at most 1")
    vocabulary = sorted(set().union(*word_sets.values()))
    words = blocks.select(explode("words").alias("word")).filter(
        col("word").isin(vocabulary)
    )
    word_counts = dict(words.groupBy("word").count().collect())
    words_by_frequency = sorted(vocabulary, key=lambda word: word_counts.get(word, 0))
    word_ranks = {word: rank for rank, word in enumerate(words_by_frequency)}
    threshold = Fraction(containment).limit_denominator(10_000)
    min_overlaps = {
        template: math.ceil(threshold * len(word_set))
        for template, word_set in word_sets.items()
        if word_set
    }
    global_min_overlap = min(min_overlaps.values(), default=1)
    indexed_words = {
        word
        for template, min_overlap in min_overlaps.items()
        for word in _get_filter_prefix(
            sorted(word_sets[template], key=word_ranks.get), min_overlap
        )
    }

    rank_map = typed_literal(word_ranks, "map<string, int>")
    sorted_ranks = sort_array(
        array_compact(transform("words", lambda word: rank_map[word]))
    )
    prefix = F.slice(
        "ranks", 1, greatest(size("ranks") - global_min_overlap + 1, lit(0))
    )
    probes = (
        blocks.filter(size("words") >= global_min_overlap)
        .filter(exists("words", lambda word: word.isin(sorted(indexed_words))))
        .withColumn("ranks", sorted_ranks)
        .select("*", posexplode(prefix).alias("at", "rank"))
    )
    index = _build_prefix_index(
        blocks.sparkSession, word_sets, min_overlaps, word_ranks
    )
    length_filter = size("ranks") >= col("need")
    position_filter = size("ranks") - col("at") >= col("need")
    candidates = probes.join(broadcast(index), "rank").filter(
        length_filter & position_filter
    )

    shared_ranks = array_intersect("ranks", "template_ranks")
    verified = candidates.filter(
        (size(shared_ranks) >= col("need")) & (shared_ranks[0] == col("rank"))
    )
    score = size(shared_ranks) / size("template_ranks")
    return verified.select(
        *blocks.columns,
        "label",
        "family",
        size(shared_ranks).alias("overlap"),
        score.alias("score"),
    )


def _select_best_matches(
    scanned: DataFrame, templates: Sequence[LicenseTemplate], containment: float
) -> DataFrame:
    """Return the best match per template family for each block in ``scanned``."""
    word_sets = {template: set(_tokenise_text(template.text)) for template in templates}
    blocks = scanned.select(
        "row", "doc_id", posexplode("blocks").alias("block", "words")
    )
    return (
        match_templates(blocks, word_sets, containment)
        .groupBy("row", "doc_id", "block", "family")
        .agg(F.max(struct("score", "overlap", "label")).alias("best"))
        .select("row", "doc_id", "block", "best.label", "best.score")
    )


def _build_prefix_index(
    spark: SparkSession,
    word_sets: Mapping[LicenseTemplate, set[str]],
    min_overlaps: Mapping[LicenseTemplate, int],
    word_ranks: Mapping[str, int],
) -> DataFrame:
    """Build one row per template and prefix word; a matching block must contain one of these words."""
    entries = []
    for template, min_overlap in min_overlaps.items():
        ranks = sorted(word_ranks[word] for word in word_sets[template])
        metadata = {**template._asdict(), "need": min_overlap, "template_ranks": ranks}
        entries += [
            {"rank": rank, **metadata}
            for rank in _get_filter_prefix(ranks, min_overlap)
        ]
    schema = (
        "rank int, label string, family string, need int, template_ranks array<int>"
    )
    return spark.range(1, numPartitions=1).select(
        inline(typed_literal(entries, f"array<struct<{schema}>>"))
    )


def _get_filter_prefix(sorted_items: list, need: int) -> list:
    """Return the shortest prefix that intersects every subset of ``need`` items."""
    return sorted_items[: len(sorted_items) - need + 1]


def _scan_texts(
    docs: DataFrame, phrases: Mapping[str, str], templates: Sequence[LicenseTemplate]
) -> DataFrame:
    """Extract phrase positions (``places``) and each block's in-vocabulary words in a single pass."""
    search_texts = [*phrases, *(template.text for template in templates)]
    vocabulary = sorted(
        {word for text in search_texts for word in _tokenise_text(text)}
    )

    def summarise_block(words: Column) -> Column:
        known_words = array_distinct(
            F.filter(words, lambda word: word.isin(vocabulary))
        )
        return struct(size(words).alias("n_words"), known_words.alias("known"))

    # Split and summarise in one expression so that no row has to store all the words of its text.
    blocks = transform(
        transform(split(to_valid_utf8(), BLOCK_END_PATTERN), _split_words),
        summarise_block,
    )
    # Tokenise a text again to locate phrases only if it contains every word of at least one phrase.
    phrase_checks = [_contains_all_words(col("seen"), phrase) for phrase in phrases]
    may_contain_phrase = array_contains(array(lit(False), *phrase_checks), True)
    tokenised = (
        docs.select("doc_id", "text", blocks.alias("blocks"))
        .withColumn("seen", flatten("blocks.known"))
        .withColumn(
            "words",
            when(may_contain_phrase, _split_words(to_valid_utf8())).otherwise(array()),
        )
    )
    positions = [
        _find_phrase_positions(col("words"), phrase, label)
        for phrase, label in phrases.items()
    ]
    scanned = tokenised.select(
        monotonically_increasing_id().alias("row"),
        "doc_id",
        aggregate("blocks.n_words", lit(0), lambda acc, x: acc + x)
        .cast("long")
        .alias("n_words"),
        concat(
            typed_literal([], "array<struct<start int, label string>>"), *positions
        ).alias("places"),
        col("blocks.known").alias("blocks"),
    )
    return materialise(scanned, "license-scan")


def _split_words(text: Column) -> Column:
    return regexp_extract_all(ascii_lower(text), lit(WORD_PATTERN), 0)


def _contains_all_words(words: Column, phrase: str) -> Column:
    phrase_words = typed_literal(_tokenise_text(phrase), "array<string>")
    return forall(phrase_words, lambda word: array_contains(words, word))


def _find_phrase_positions(words: Column, phrase: str, label: str) -> Column:
    first, *rest = _tokenise_text(phrase)

    def match_at(word: Column, start: Column) -> Column:
        rest_matches = F.slice(words, start + 2, len(rest)) == typed_literal(
            rest, "array<string>"
        )
        return when(
            (word == first) & rest_matches, struct(start.alias("start"), label_column)
        )

    label_column = lit(label).alias("label")
    words_to_search = when(array_contains(words, first), words).otherwise(array())
    return array_compact(transform(words_to_search, match_at))


def _tokenise_text(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


def _format_labels(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")
