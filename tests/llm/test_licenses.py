"""Tests for license phrase matching and the filtered template join, against a Python reference."""

import random
import re
from collections import Counter

import pytest

from loadbay.llm import jobs, licenses
from loadbay.llm.license_templates import LICENSE_PHRASES, LicenseTemplate
from loadbay.llm.licenses import find_notices, match_templates, scan_licenses
from loadbay.storage import materialise
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    ascii_lower,
    make_documents_df,
    collect_row_counts,
)
from tests.support.compare import get_query_plan

BASE_COLUMNS = "doc_id n_words n_base first_word last_word base_labels".split()


def expected_phrase_matches(doc_id, text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    matches = [
        (start, label)
        for phrase, label in LICENSE_PHRASES.items()
        for phrase_words in [phrase.split()]
        for start in range(len(words))
        if words[start : start + len(phrase_words)] == phrase_words
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    first = min(starts, default=None)
    last = max(starts, default=None)
    return doc_id, len(words), len(matches), first, last, labels


def test_job_matches_reference(spark, usual_dir, usual_texts):
    result_df = jobs.document_licenses(spark, usual_dir)
    assert collect_row_counts(result_df, *BASE_COLUMNS) == Counter(
        expected_phrase_matches(*doc) for doc in usual_texts.items()
    )
    reserved_ids = {
        row.doc_id for row in result_df.collect() if "all-rights-reserved" in row.labels
    }
    assert reserved_ids == {
        i for i, text in usual_texts.items() if "All rights reserved" in text
    }


def test_edge_cases_and_empty_input(spark, no_docs):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (20, "MIT.\nLicense cc CC-BY émit license apache"),
        (21, "cc by cc by"),
    ]
    result_df = scan_licenses(make_documents_df(spark, rows))
    assert collect_row_counts(result_df, *BASE_COLUMNS) == Counter(
        expected_phrase_matches(*row) for row in rows
    )
    assert scan_licenses(no_docs).count() == 0


def test_notices_match_only_within_a_single_block(spark):
    wrapped_notice = (
        "Intro.\n# This library is free software: you can redistribute it and/or\n"
        "# modify it under the terms of the GNU Lesser General Public\n"
        "# License as published by the Free Software Foundation."
    )
    reworded_notice = (
        "Redistribution and usage in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met"
    )
    texts = [
        wrapped_notice,
        reworded_notice,
        "Licensed under CC BY-NC 4.0.",
        "All is well.\nRights reserved.",
    ]
    results = (
        scan_licenses(make_documents_df(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.labels, row.score) for row in results] == [
        ("lgpl", 1.0),
        ("bsd", 18 / 19),
        ("cc-by,cc-by-nc", 1.0),
        ("", 0.0),
    ]


def test_lists_every_notice_with_its_block_index(spark, no_docs):
    text = (
        "Intro.\nReleased under the MIT License.\nMore.\n"
        "Parts are under the GNU Affero General Public License. All rights reserved."
    )
    result_df = find_notices(
        make_documents_df(spark, [*EDGE_CASE_DOCUMENTS, (None, text), (None, text)])
    )
    assert collect_row_counts(result_df) == {
        (None, 1, "mit", 1.0): 2,
        (None, 3, "agpl", 1.0): 2,
        (None, 3, "all-rights-reserved", 1.0): 2,
    }
    assert find_notices(no_docs).count() == 0


@pytest.mark.parametrize("tenths", [3, 7, 10])
def test_candidate_filters_have_no_false_negatives(spark, tenths):
    rng = random.Random(tenths)
    letters = "abcdefghijklmnop"
    word_sets = {
        LicenseTemplate(f"t{n}", "any", ""): set(
            rng.sample(letters[:14], rng.randint(1, 10))
        )
        for n in range(15)
    }
    blocks = [(n, rng.sample(letters, rng.randint(0, 14))) for n in range(300)]
    blocks_df = spark.createDataFrame(blocks, "block int, words array<string>")
    result_df = match_templates(blocks_df, word_sets, tenths / 10)
    assert collect_row_counts(result_df, "block", "label", "overlap") == Counter(
        (n, template.label, len(template_words & set(words)))
        for n, words in blocks
        for template, template_words in word_sets.items()
        if 10 * len(template_words & set(words)) >= tenths * len(template_words)
    )


def test_tokenization_and_case_folding_use_ascii_rules(spark):
    # Synthetic data: dotted and dotless i and the Kelvin sign case-map to ASCII letters.
    chars = [*map(chr, range(0x180)), "\u212a", "\u2028", "😀"]
    texts = [f"Apache{char}LICENSE.\nM{char}T license" for char in chars]
    texts += ["license mit", "by\n\ncc, by", "É GNU.\nGeneral Public License"]
    rows = list(enumerate(texts))
    result_df = scan_licenses(make_documents_df(spark, rows))
    assert collect_row_counts(result_df, *BASE_COLUMNS) == Counter(
        expected_phrase_matches(*row) for row in rows
    )


def test_custom_non_ascii_phrases_and_templates(spark):
    # Synthetic data; the last row contains an invalid UTF-8 byte.
    texts = ["KEINE Gewähr, für ALLE", "\u212aeine Gewähr, FÜR alle", "keine GEWÄHR"]
    rows = list(
        enumerate([*map(str.encode, texts), None, b"\xff " + "keine Gewähr".encode()])
    )
    docs_df = spark.createDataFrame(rows, "doc_id long, text binary")
    result_df = scan_licenses(
        docs_df,
        [LicenseTemplate("all", "own", "Für alle")],
        0.9,
        {"keine Gewähr": "no"},
    )
    assert collect_row_counts(
        result_df, "doc_id", "n_words", "first_word", "labels"
    ) == Counter(
        [
            (0, 4, 0, "all,no"),
            (1, 4, None, ""),
            (2, 2, None, ""),
            (3, 0, None, ""),
            (4, 3, 1, "no"),
        ]
    )


def test_expensive_expressions_are_guarded_by_cheap_predicates(spark, monkeypatch):
    plans = []

    def record_plan_and_materialise(df, prefix):
        plans.append(get_query_plan(df))
        return materialise(df, prefix)

    monkeypatch.setattr(licenses, "materialise", record_plan_and_materialise)
    join_plan = get_query_plan(
        scan_licenses(make_documents_df(spark, [(1, "Under the MIT License")]))
    )
    (scan_plan,) = plans
    assert scan_plan.count("translate(") == scan_plan.count("ELSE translate(")
    assert scan_plan.count("split(") == 1 and "array_contains(seen" in scan_plan
    assert re.search(r"Filter .*exists\(words", join_plan)
