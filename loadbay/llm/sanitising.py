"""Redaction of personal data (PII) and of terms that would let a reader infer it from the corpus.

Masking an address achieves little if a rare word next to it only occurs with that address. A term t
discloses an entity c if PMI(c; t) >= IC(c) / alpha, that is, if it carries at least 1 / alpha of
the entity's information content (Sanchez and Batet, 2016). Both quantities are estimated from the
document frequencies and co-occurrence counts of c and t.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_xor,
    col,
    collect_set,
    count,
    explode,
    log,
    sha2,
    struct,
    xxhash64,
)

from loadbay.functions.text import quoted
from loadbay.llm.identifiers import Span, find_adjacent_identifiers, find_identifiers
from loadbay.llm.salting import join_salted
from loadbay.llm.texts import map_texts, slice_batches, to_valid_utf8
from loadbay.llm.words import ByteClass, TokenisedTexts, split_words
from loadbay.storage import materialise

# A term is a run of letters, digits and non-ASCII characters, with A-Z lower-cased.
_TERM = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
_TERM_BYTES = ByteClass(rb"[0-9A-Za-z\x80-\xff]")

# A term is generalised to its prefix, like a postal code: 94110 becomes 941*.
_STEM_LENGTH, _STEM_MARK = 3, "*"

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_REDACTED_SCHEMA = "text string, spans array<struct<kind string, start long, end long>>"


@dataclass(frozen=True)
class DisclosurePolicy:
    """Configuration for which entities are protected and how strictly.

    Entities are the identifiers found in the texts plus the ``protected_terms``, in lower case.
    With an ``alpha`` of 1, only terms that never occur without an entity disclose it; larger values
    also catch weaker associations. Evidence from fewer than ``min_texts`` distinct texts is ignored.
    """

    alpha: float = 1.1
    min_texts: int = 3
    protected_terms: frozenset[str] = frozenset()

    def entities_in(self, text: str) -> list[Span]:
        identifiers = find_identifiers(text)
        protected = [
            Span("protected", *span)
            for _, span in _find_term_spans(self.protected_terms, text)
        ]
        return [*identifiers, *find_adjacent_identifiers(text, identifiers), *protected]


def sanitise(
    docs: DataFrame,
    policy: DisclosurePolicy = DisclosurePolicy(),
    spans_column: str | None = None,
) -> DataFrame:
    """Redact ``text`` in ``docs``, optionally recording the replaced spans in ``spans_column``.

    Each entity is replaced by its kind, such as ``[EMAIL]``. In texts that contain the entity, a
    term that discloses it is ``generalised`` to its stem, or ``removed`` if the stem would disclose
    it too. Spans are code point offsets into the original text, ordered by kind (email, ip, card,
    phone, identifier, protected, generalised, removed) and then by start. Overlapping spans get a
    single replacement, taken from the earliest and longest one.

    Texts without entities, including null and empty ones, are left unchanged and aren't shuffled.
    Long texts are not truncated. Duplicate rows are each counted and get the same result. All other
    columns are preserved regardless of name or value, and empty input gives empty output.
    """

    @arrow_udf("boolean")
    def has_entity(texts: pa.Array) -> pa.Array:
        return pa.array(
            [bool(policy.entities_in(text)) for text in texts.to_pylist()], pa.bool_()
        )

    @arrow_udf(_REDACTED_SCHEMA)
    def redact(texts: pa.Array, term_lists: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), term_lists.to_pylist())
        results = [
            _redact_text(text, set(terms or ()), policy) for text, terms in pairs
        ]
        return pa.array(results, pa.struct({"text": pa.string(), "spans": _SPANS_TYPE}))

    pii_docs = docs.filter(has_entity(to_valid_utf8()))
    pii_docs = pii_docs.select(
        struct("*").alias("row"), sha2("text", 256).alias("digest")
    )
    pii_docs = materialise(pii_docs, "exposed-documents")
    risky_terms = materialise(_find_risky_terms(pii_docs, docs, policy), "risky-terms")
    redacted_docs = join_salted(pii_docs, risky_terms, "digest", "left").select(
        "row", redact(to_valid_utf8("row.text"), "terms").alias("new")
    )
    row = col("row").withField("text", col("new.text"))
    clean_docs = docs.filter(~has_entity(to_valid_utf8()))
    if spans_column:
        row = row.withField(quoted(spans_column), col("new.spans"))
        clean_docs = clean_docs.withColumn(spans_column, array())
    return redacted_docs.select(row.alias("row")).select("row.*").union(clean_docs)


def _find_risky_terms(
    pii_docs: DataFrame, docs: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Return, per text ``digest``, the ``terms`` and stems that disclose one of its entities."""
    entity_documents = materialise(
        _find_entity_documents(pii_docs, policy), "entity-holders"
    )
    digest_counts = entity_documents.selectExpr("digest", "copies AS count").distinct()
    texts = join_salted(pii_docs, digest_counts, "digest")
    texts = texts.select("digest", to_valid_utf8("row.text").alias("text")).distinct()
    term_lists = materialise(
        map_texts(texts, _build_term_lists, "terms array<string>"), "term-lists"
    )
    entity_terms = entity_documents.join(term_lists, "digest").withColumn(
        "term", explode("terms")
    )

    cooccurrences = (
        entity_terms.groupBy("entity", "entity_docs", "term")
        .agg(F.sum("copies").alias("both_docs"), count("*").alias("both_texts"))
        .filter(col("both_texts") >= policy.min_texts)
    )
    pair_stats = join_salted(
        materialise(cooccurrences, "co-occurrences"),
        _compute_document_frequencies(docs),
        "term",
    )
    information_content = log(docs.count() / col("entity_docs"))
    # PMI(c; t) = IC(c) - IC(c | t), where IC(c | t) is the information left in c once t is seen.
    conditional_information = log(col("term_docs") / col("both_docs"))
    discloses = (information_content > 0) & (
        conditional_information <= information_content * (1 - 1 / policy.alpha)
    )
    disclosing_pairs = materialise(
        pair_stats.filter(discloses).select("entity", "term"), "disclosing-terms"
    )
    pair_key = struct("entity", "term").alias("pair")
    risky_terms = join_salted(
        entity_terms.select("digest", "term", pair_key),
        disclosing_pairs.select(pair_key),
        "pair",
    )
    return risky_terms.groupBy("digest").agg(collect_set("term").alias("terms"))


def _find_entity_documents(pii_docs: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Return ``digest``, ``copies``, ``entity`` and ``entity_docs`` for entities in enough texts.

    Entities that occur in exactly the same texts have identical statistics and are collapsed into
    one. This avoids a cross product of every address in a mailing list with every word in it.
    """

    def extract_entities(texts: pa.Array) -> list[list[list[str]]]:
        def get_entity_values(text: str) -> list[str]:
            return list(
                {text[start:end].lower() for _, start, end in policy.entities_in(text)}
            )

        return [[get_entity_values(text) for text in texts.to_pylist()]]

    texts = pii_docs.select("digest", to_valid_utf8("row.text").alias("text"))
    mentions = map_texts(texts, extract_entities, "found array<string>")
    mentions = mentions.select("digest", explode("found").alias("value"))
    mentions = materialise(
        mentions.groupBy("digest", "value").agg(count("*").alias("copies")), "mentions"
    )
    entities = mentions.groupBy("value").agg(
        bit_xor(xxhash64("digest")).alias("entity"),
        F.sum("copies").alias("entity_docs"),
        count("*").alias("entity_texts"),
    )
    frequent_entities = materialise(
        entities.filter(col("entity_texts") >= policy.min_texts), "entities"
    )
    sizes = frequent_entities.selectExpr("value", "entity_texts AS count")
    entity_mentions = join_salted(mentions, frequent_entities, "value", sizes=sizes)
    return entity_mentions.select(
        "digest", "copies", "entity", "entity_docs"
    ).distinct()


def _compute_document_frequencies(docs: DataFrame) -> DataFrame:
    """Return the document frequency ``term_docs`` of each ``term``, including stems."""

    def count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            for terms in _extract_terms_and_stems(batch["text"]):
                yield pa.record_batch(
                    {"term": terms.vocabulary, "docs": np.bincount(terms.codes)}
                )

    counts = docs.select(to_valid_utf8().alias("text")).mapInArrow(
        count_terms, "term string, docs long"
    )
    return counts.groupBy("term").agg(F.sum("docs").alias("term_docs"))


def _extract_terms_and_stems(texts: pa.Array) -> tuple[TokenisedTexts, TokenisedTexts]:
    """Return each text's distinct terms and distinct stems."""
    terms = split_words(pc.ascii_lower(texts), _TERM_BYTES).distinct()
    terms = terms._replace(vocabulary=terms.vocabulary.cast(pa.string()))
    prefixes = pc.utf8_slice_codeunits(
        terms.vocabulary, 0, _STEM_LENGTH
    ).dictionary_encode()
    stems = pc.binary_join_element_wise(prefixes.dictionary, _STEM_MARK, "")
    return (
        terms,
        TokenisedTexts(
            stems, prefixes.indices.to_numpy()[terms.codes], terms.bounds
        ).distinct(),
    )


def _build_term_lists(texts: pa.Array) -> list[list[list[str]]]:
    term_sets = (set(_TERM.findall(text)) for text in pc.ascii_lower(texts).to_pylist())
    return [[[*terms, *set(map(_stem, terms))] for terms in term_sets]]


def _stem(term: str) -> str:
    return term[:_STEM_LENGTH] + _STEM_MARK


def _has_safe_stem(term: str, risky_terms: set[str]) -> bool:
    return len(term) > _STEM_LENGTH and _stem(term) not in risky_terms


def _find_term_spans(
    terms: frozenset[str] | set[str], text: str
) -> list[tuple[str, tuple[int, int]]]:
    matches = _TERM.finditer(text.encode().lower().decode()) if terms else ()
    return [(match[0], match.span()) for match in matches if match[0] in terms]


def _redact_text(
    text: str, risky_terms: set[str], policy: DisclosurePolicy
) -> tuple[str, list[Span]]:
    entities = policy.entities_in(text)
    masked_positions = {pos for _, start, end in entities for pos in range(start, end)}
    term_spans = [
        Span("generalised" if _has_safe_stem(term, risky_terms) else "removed", *span)
        for term, span in _find_term_spans(risky_terms, text)
        if masked_positions.isdisjoint(range(*span))
    ]
    spans = [*entities, *sorted(term_spans)]
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            replacement = (
                _stem(text[start:end]) if kind == "generalised" else f"[{kind.upper()}]"
            )
            parts += [text[cursor:start], replacement]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]]), spans
