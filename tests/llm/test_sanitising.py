"""Tests for redacting PII and disclosing terms. All names, addresses and numbers are synthetic."""

import re
from collections import Counter
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadbay.llm import jobs, salting
from loadbay.llm.identifiers import IDENTIFIER_KINDS, find_identifiers
from loadbay.llm.sanitising import DisclosurePolicy, sanitise
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    collect_row_counts,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a@._-+ (é😀0",
    "a@b.c",
    "1.2",
    "256.",
    "007.",
    "+1 555",
    "4111 1111 1111 1111",
]


def is_valid(kind, candidate):
    digits = re.sub("[^0-9]", "", candidate)
    luhn_digits = "".join(
        str(int(d) * (1 + i % 2)) for i, d in enumerate(reversed(digits))
    )
    if kind == "ip":
        return max(map(int, candidate.split("."))) <= 255
    if kind == "card":
        return 13 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def find_reference_matches(text):
    return [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]


@settings(max_examples=1000, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_linear_time_patterns_match_reference_patterns(text):
    assert find_identifiers(text) == find_reference_matches(text)


def test_long_inputs_avoid_catastrophic_backtracking():
    assert find_identifiers("a" * 500_000 + " @ " + "1" * 500_000 + ".1.1.1") == []


def test_detects_all_adjacent_identifiers():
    entities = DisclosurePolicy().entities_in("10.0.0.1 4111111111111111")
    assert entities == [("ip", 0, 8), ("identifier", 9, 25)]
    entities = DisclosurePolicy().entities_in("+1 (555) 555-0100 4111 1111 1111 1111")
    assert entities == [("identifier", 0, 17), ("identifier", 18, 37)]
    assert (
        DisclosurePolicy().entities_in(
            "order 4111111111111112, part 41111111111111110000"
        )
        == []
    )


def test_job_matches_reference_spans(spark, usual_dir, usual_texts):
    rows = jobs.personal_data_spans(spark, usual_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(usual_texts)
    for row in rows:
        spans = find_reference_matches(usual_texts[row.doc_id])
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == sha256(serialised_spans.encode()).hexdigest()
        assert row.spans.startswith(serialised_spans)
        counts = Counter({kind: row[f"n_{kind}"] for kind in IDENTIFIER_KINDS})
        assert counts == Counter(kind for kind, _, _ in spans)


@pytest.mark.parametrize("rows_per_salt", [salting.ROWS_PER_SALT, 2])
def test_disclosing_terms_are_generalised_or_removed(spark, monkeypatch, rows_per_salt):
    monkeypatch.setattr(salting, "ROWS_PER_SALT", rows_per_salt)
    clean_texts = [
        f"ask the baker at harbour {n} about flu {generate_text(n, 5)}"
        for n in range(60)
    ]
    redactions = {
        f"Ask Zyxwell the baker at Harwick {n} zed@mail.test": (
            f"Ask [REMOVED] the baker at Har* {n} [EMAIL]"
        )
        for n in range(3)
    }
    redactions |= {
        f"{n} about Gout colchicine": f"{n} about [PROTECTED] [REMOVED]"
        for n in range(3)
    }
    duplicate_redactions = {"Quibble once@mail.test": "Quibble [EMAIL]"}
    rows = list(enumerate([*clean_texts, *redactions, *list(duplicate_redactions) * 5]))
    sanitised_df = sanitise(
        make_documents_df(spark, rows),
        DisclosurePolicy(protected_terms=frozenset({"gout"})),
    )
    assert collect_row_counts(sanitised_df, "doc_id", "text") == Counter(
        (doc_id, (redactions | duplicate_redactions).get(text, text))
        for doc_id, text in rows
    )


def test_handles_edge_case_documents_and_empty_input(spark, no_docs):
    overlapping_pii = "😀 10.0.0.1@mail.test, +1 (555) 555-0100 or 4111-1111-1111-1111."
    docs_df = make_documents_df(
        spark, [*EDGE_CASE_DOCUMENTS, (None, overlapping_pii), (None, overlapping_pii)]
    )
    expected_rows = [
        *EDGE_CASE_DOCUMENTS,
        *[(None, "😀 [EMAIL], [PHONE] or [CARD].")] * 2,
    ]
    assert collect_row_counts(sanitise(docs_df)) == collect_row_counts(
        make_documents_df(spark, expected_rows)
    )
    spans_df = sanitise(docs_df, spans_column="spans").selectExpr("inline(spans)")
    assert collect_row_counts(spans_df) == Counter(
        find_reference_matches(overlapping_pii) * 2
    )
    assert sanitise(no_docs).count() == 0
