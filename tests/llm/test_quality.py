"""Tests for per-group quality thresholds, and for text metrics against a Python reference."""

import re
from collections import Counter

import numpy as np
import pytest

from loadbay.llm import jobs, quantiles
from loadbay.llm.quality import drop_low_quality, evaluate_quality
from loadbay.operators.joins import MAX_BROADCAST_BYTES_KEY
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    collect_row_counts,
)
from tests.support.compare import get_query_plan

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def expected_base_counts(doc_id, text):
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text or "")
    lines = [line for line in (text or "").split("\n") if word_pattern.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, t in enumerate(trigrams)
        if trigram_counts[t] > 1
        for offset in range(3)
    }
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_job_matches_reference_counts_and_held_out_labels(
    spark, usual_dir, usual_texts
):
    verdicts_df = jobs.quality_verdicts(spark, usual_dir)
    assert collect_row_counts(verdicts_df, *BASE_COLUMNS) == Counter(
        expected_base_counts(*doc) for doc in usual_texts.items()
    )
    labelled_df = verdicts_df.join(
        jobs.read_table(spark, usual_dir, "labels"), "doc_id"
    )
    confusion_matrix = collect_row_counts(
        labelled_df.filter("NOT base_failed"), "quality", "kept"
    )
    assert confusion_matrix[1, False] <= 0.02 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


def test_handles_edge_case_documents(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (20, "a b\n \n \na b\na b\r\nc"),
        (21, "a b c"),
        (22, "a b c a b c d"),
    ]
    docs_df = make_documents_df(spark, rows)
    assert collect_row_counts(evaluate_quality(docs_df), *BASE_COLUMNS) == Counter(
        expected_base_counts(*row) for row in rows
    )
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert collect_row_counts(filtered_df, "doc_id") == {(6,): 1, (8,): 2, (None,): 1}


def test_outlier_thresholds_depend_on_source(spark):
    def generate_tabular_text(seed):
        return generate_text(seed, 80).replace(" ", "| ")

    rows = [(i, generate_text(i, 80), "en", "books") for i in range(300)]
    rows += [(i, generate_tabular_text(i), "en", "tables") for i in range(300, 360)]
    rows += [
        (-1, generate_tabular_text(0), "en", "books"),
        (-2, generate_tabular_text(0), "en", "tables"),
    ]
    rows += [
        (-3, generate_tabular_text(0), "en", "tiny source"),
        (-4, generate_tabular_text(0), "tiny language", None),
    ]
    rejected = (
        evaluate_quality(make_documents_df(spark, rows)).filter("NOT kept").collect()
    )
    reasons = {row.doc_id: row.outliers for row in rejected}
    assert reasons == dict.fromkeys([-1, -3, -4], ["symbols"])


def test_filter_plan_has_one_udf_pass_and_no_shuffle(spark, usual_dir, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    docs_df = jobs.read_table(spark, usual_dir, "documents")
    filtered_df = drop_low_quality(docs_df)
    plan = get_query_plan(filtered_df)
    assert "hashpartitioning" not in plan and plan.count("ArrowEvalPython") == 1
    expected = collect_row_counts(evaluate_quality(docs_df).filter("kept"), "doc_id")
    assert collect_row_counts(filtered_df, "doc_id") == expected
    configure({MAX_BROADCAST_BYTES_KEY: 2000})
    assert collect_row_counts(drop_low_quality(docs_df), "doc_id") == expected


def test_handles_empty_input(no_docs):
    assert drop_low_quality(no_docs).count() == 0


def test_merged_sketches_stay_within_relative_error(spark):
    values_df = spark.range(5000).selectExpr(
        "id % 7 AS part", "0 AS whole", "pow(id DIV 10, 3) AS x"
    )
    merged_df = quantiles.merge_sketches(
        quantiles.sketch(values_df, ["whole", "part"], "x"), ["whole"]
    )
    probabilities = {"zero": 0.001, "median": 0.5, "top": 0.99}
    estimates = quantiles.compute_quantiles(merged_df, ["whole"], probabilities).first()
    for name, probability in probabilities.items():
        exact = np.quantile(
            (np.arange(5000) // 10) ** 3, probability, method="inverted_cdf"
        )
        assert estimates[name] == pytest.approx(exact, rel=quantiles.RELATIVE_ERROR)
