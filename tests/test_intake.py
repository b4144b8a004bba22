"""Tests for scan counts and edge case handling in claims intake."""

import re
from datetime import UTC, datetime

from pyspark.sql.functions import udf

from loadbay.payer import feeds, intake
from loadbay.payer.tables import read_table
from loadbay.storage import materialise
from tests.support.compare import assert_rows, get_query_plan
from tests.support.odd_tables import write_tables
from tests.test_scale import LARGE_SCALE_CONF

# All claims in these tests are synthetic.
HEADER = "Claim #,Service-Date,Billed (USD)"


def make_claim_lines(file_id, claim_ids):
    lines = [HEADER, *(f"{claim_id},2024-01-10,1.00" for claim_id in claim_ids)]
    return [(file_id, line_no, line) for line_no, line in enumerate(lines, 1)]


def test_each_step_scans_lines_once(spark, tmp_path, monkeypatch):
    lines = (
        make_claim_lines(1, "AB")
        + make_claim_lines(2, "AB")
        + make_claim_lines(3, "BC")
    )
    data_dir = write_tables(tmp_path, {"claim_lines": lines})
    lines_read = spark.sparkContext.accumulator(0)
    count_udf = udf(lambda: lines_read.add(1) or True, "boolean").asNondeterministic()
    monkeypatch.setattr(
        feeds, "read_table", lambda *args: read_table(*args).filter(count_udf())
    )

    expected = [
        (1, 2, 0, 0, 0, 1, 1, 1),
        (2, 2, 2, 0, 0, 0, 0, 0),
        (3, 2, 0, 0, 0, 0, 2, 2),
    ]
    assert_rows(intake.build_claims_ledger(spark, data_dir), expected)
    # One scan each for checksums, digests, quotes, header line numbers, headers and fields.
    assert lines_read.value == 6 * len(lines)


def test_looks_up_only_resubmitted_claims_and_handles_skew(
    spark, tmp_path, monkeypatch, configure
):
    claim_ids = [f"C{n}" if n % 3 else "often" for n in range(30_000)]
    data_dir = write_tables(
        tmp_path, {"claim_lines": make_claim_lines(1, [*claim_ids, ""])}
    )
    lines_df, landed_files_df = (
        read_table(spark, data_dir, name) for name in ("claim_lines", "landed_files")
    )
    counts, plans = {}, {}

    def record_and_materialise(df, label):
        counts[label], plans[label] = df.toArrow().num_rows, get_query_plan(df)
        return materialise(df, label)

    monkeypatch.setattr(intake, "materialise", record_and_materialise)
    configure(LARGE_SCALE_CONF)
    classified = intake._classify_records(
        lines_df, intake._flag_duplicate_files(lines_df, landed_files_df)
    )
    assert counts == {"resent-claims": 1, "superseded": 9999}
    assert "skew=true" in plans["superseded"]
    accepted_df, excluded_df = classified
    assert accepted_df.count() == 20_001 and excluded_df.count() == 10_000
    assert all(
        "line_no" in key
        for key in re.findall("hashpartitioning.*", get_query_plan(accepted_df))
    )
    assert re.search("PartitionFilters: [^]]*NOT passed", get_query_plan(excluded_df))


def test_handles_duplicate_rows_and_nulls(spark, tmp_path):
    older_lines = make_claim_lines(2, "ABC")
    newer_lines = make_claim_lines(1, "AD")
    duplicates = [older_lines[1], older_lines[2], newer_lines[1]]
    nulls = [
        (1, 9, None),
        (1, None, "E,2024-01-10,1.00"),
        (None, 1, HEADER),
        (3, 1, None),
    ]
    landed_files = [
        (1, "claims", "sender", "1.txt", None, datetime(2024, 1, 1, tzinfo=UTC)),
        (2,),
    ]
    tables = {
        "claim_lines": older_lines + newer_lines + duplicates + nulls,
        "landed_files": landed_files,
    }
    expected = [
        (1, 3, 0, 0, 0, 0, 3, 3),
        (2, 5, 0, 0, 0, 2, 3, 3),
        (3, 0, 0, 0, 0, 0, 0, 0),
        (None, 0, 0, 0, 0, 0, 0, 0),
    ]
    assert_rows(
        intake.build_claims_ledger(spark, write_tables(tmp_path, tables)), expected
    )


def test_handles_duplicate_file_ids_and_line_numbers(spark, tmp_path):
    lines = [*make_claim_lines(1, "AA"), (1, 2, "B,2024-01-10,2.00")]
    landed_files = [
        (1, "claims", "sender", "1.txt", None, datetime(2024, 1, 1, tzinfo=UTC)),
        (1,),
    ]
    data_dir = write_tables(
        tmp_path, {"claim_lines": lines, "landed_files": landed_files}
    )
    assert_rows(intake.build_claims_ledger(spark, data_dir), [(1, 6, 0, 0, 0, 4, 2, 3)])
