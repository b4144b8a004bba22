"""Test each report on a small synthetic dataset against hand-calculated rows."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from loadbay.payer import intake, reloads, reports
from tests.support.compare import assert_rows
from tests.support.odd_tables import write_tables
from tests.support.workbook_builder import Styled, build_workbook, rows_to_cells

ANN, BOB, CAT, DAN = (str(7000000000 + n) for n in range(1, 5))
JAN, FEB, MAR = (date(2024, month, 1) for month in (1, 2, 3))
JAN_10 = date(2024, 1, 10)
JAN_20 = date(2024, 1, 20)
FEB_15 = date(2024, 2, 15)

CLAIM_HEADER = "Claim #,Provider #,Member ID,Service-Date,Proc. Code,Units,Billed (USD),Claim Status"
REGISTRY_HEADER = (
    "Provider #|Legal Name|State (Code)|Specialty 1|Specialty 2|Last Update"
)
REGISTRY_PREAMBLE = ["", "", "", REGISTRY_HEADER]


def make_line_rows(files):
    return [
        (file_id, line_no, text)
        for file_id, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]


def make_file_record(file_id, batch_date):
    arrived_at = datetime(batch_date.year, batch_date.month, batch_date.day, tzinfo=UTC)
    return file_id, "any", "sender", f"{file_id}.txt", batch_date, arrived_at


@pytest.fixture(scope="module")
def small_dir(tmp_path_factory):
    claims = [
        CLAIM_HEADER,
        f"C1,{ANN},M1,2024-01-10,A1,2,100.00,paid",
        f"C2,{ANN},M1,2024-02-15,A1,1,50.00,DENIED",
        f"C3,{BOB},M2,2024-01-20,B2,1,70.00,PAID",
        f"C4,{DAN},M1,2024-01-20,A1,1,5.00,PAID",
        f"C5,{ANN},M1,2024-02-30,A1,1,9.00,PAID",
    ]
    registry = {
        11: [f"{ANN}|Ann|qa|X||2023-01-01", f"{BOB}|Bob|QA|Y|X|2023-01-01"],
        12: [f"{ANN}|Ann|qa|X||2023-02-01"],
        13: [f"{ANN}|Ann Ltd|qa|Z|X|2024-02-20", f"{BOB}|Bob|QA|Y||2023-01-01"],
    }
    rates = [
        ["Provider #", "Proc. Code", "Effective-Date", "Rate (USD)"],
        [ANN, "A1", Styled(45292, 14), 30],
        [ANN, "A1", Styled(45323, 14), 45],
    ]
    tables = {
        "claim_lines": make_line_rows({1: claims}),
        "registry_lines": make_line_rows(
            {file_id: REGISTRY_PREAMBLE + rows for file_id, rows in registry.items()}
        ),
        "remit_lines": make_line_rows(
            {21: ["r||C1||d||60.00", "r||C3||d||70.00", "r||C4||d||5.00"]}
        ),
        "enrollment_lines": make_line_rows({31: [f"D{'M1':65}2024010120240131"]}),
        "fee_workbooks": [(41, build_workbook({"Rates": rows_to_cells(rates)}))],
        "landed_files": [
            make_file_record(11, JAN),
            make_file_record(12, FEB),
            make_file_record(13, MAR),
        ],
        "db_providers": [
            (provider_id, provider_num, None, None, None, parent_id)
            for provider_id, provider_num, parent_id in [
                (1, ANN, None),
                (2, BOB, 1),
                (3, CAT, 2),
                (4, None, 99),
            ]
        ],
        "db_payments": [
            (payment_id, provider_id, claim_num, Decimal(amount))
            for payment_id, (provider_id, claim_num, amount) in enumerate(
                [(1, "C1", 80), (1, "C1", -20), (2, "C3", 65), (1, "C2", 1)]
            )
        ],
    }
    return write_tables(tmp_path_factory.mktemp("small"), tables)


EXPECTED_REPORT_ROWS = {
    reports.claims_rollup: [
        (0, JAN, "PAID", 3, 3, 175),
        (0, FEB, "DENIED", 1, 1, 50),
        (1, JAN, None, 3, 3, 175),
        (1, FEB, None, 1, 1, 50),
        (2, None, None, 4, 3, 225),
    ],
    reports.claims_with_providers: [
        ("C1", ANN, JAN_10, 100, "Ann Ltd", "QA", True),
        ("C2", ANN, FEB_15, 50, "Ann Ltd", "QA", True),
        ("C3", BOB, JAN_20, 70, "Bob", "QA", True),
        ("C4", DAN, JAN_20, 5, None, None, False),
    ],
    reports.unknown_providers: [(DAN, 1, 5, JAN_20, JAN_20)],
    reports.claim_coverage: [
        ("C1", "M1", JAN_10, "covered", JAN),
        ("C2", "M1", FEB_15, "outside", None),
        ("C3", "M2", JAN_20, "no_spans", None),
        ("C4", "M1", JAN_20, "covered", JAN),
    ],
    reports.priced_claims: [
        ("C1", ANN, "A1", JAN_10, 100, JAN, 30, 60),
        ("C2", ANN, "A1", FEB_15, 50, FEB, 45, 45),
        ("C3", BOB, "B2", JAN_20, 70, None, None, None),
        ("C4", DAN, "A1", JAN_20, 5, None, None, None),
    ],
    reports.running_billed: [
        ("C1", ANN, JAN_10, 100, 1, 100, 100),
        ("C2", ANN, FEB_15, 50, 2, 150, 50),
        ("C3", BOB, JAN_20, 70, 1, 70, 70),
        ("C4", DAN, JAN_20, 5, 1, 5, 5),
    ],
    reports.provider_presence: [(ANN, "both"), (BOB, "both"), (CAT, "database_only")],
    reports.top_providers: [
        ("QA", 1, ANN, "Ann Ltd", 2, 150),
        ("QA", 2, BOB, "Bob", 1, 70),
    ],
    reports.provider_specialties: [
        (ANN, "X", 1, 3),
        (ANN, "Z", 1, 1),
        (BOB, "Y", 1, 2),
        (BOB, "X", 2, 1),
    ],
    reports.reconciled_payments: [
        ("C1", 1, 2, 60, 60, "agreed"),
        ("C2", 0, 1, None, 1, "payment_only"),
        ("C3", 1, 1, 70, 65, "differs"),
        ("C4", 1, 0, 5, None, "remit_only"),
    ],
    reports.provider_summary: [
        (ANN, "QA", 2, 150, 1, 1, 61),
        (BOB, "QA", 1, 70, 0, 0, 65),
    ],
    reports.top_owners: [
        (1, 1, 0, "rooted"),
        (2, 1, 1, "rooted"),
        (3, 1, 2, "rooted"),
        (4, 4, 0, "dangling"),
    ],
    reloads.registry_history: [
        (ANN, 1, "Ann", None, None, "qa", None, JAN, MAR),
        (ANN, 2, "Ann Ltd", None, None, "qa", None, MAR, None),
        (BOB, 1, "Bob", None, None, "QA", None, JAN, FEB),
        (BOB, 2, "Bob", None, None, "QA", None, MAR, None),
    ],
}


@pytest.mark.parametrize("job", EXPECTED_REPORT_ROWS, ids=lambda job: job.__name__)
def test_report(spark, small_dir, job):
    assert_rows(job(spark, small_dir), EXPECTED_REPORT_ROWS[job])


def test_ledger_assigns_first_matching_disposition_to_each_record(spark, tmp_path):
    header = "Claim #,Service-Date,Billed (USD),Note"
    first_file = [
        header,
        'A,2024-01-10,1.00,"torn',
        'note"',
        "B,2024-01-10,2.00,",
        "C,2024-01-10,4.00,",
    ]
    files = {
        1: first_file,
        2: [
            header,
            "A,2024-01-10,8.00",
            "B,2024-01-10,16.00,",
            "C,soon,32.00,",
            header,
        ],
        3: first_file,
        4: [header],
        9: [header, "A,2024-01-10,64.00,unlisted"],
    }
    landed_files = [
        make_file_record(1, JAN),
        make_file_record(2, FEB),
        make_file_record(3, MAR),
    ]
    input_dir = write_tables(
        tmp_path, {"claim_lines": make_line_rows(files), "landed_files": landed_files}
    )
    expected = [
        (1, 3, 0, 0, 0, 1, 2, 5),
        (2, 4, 0, 2, 1, 0, 1, 16),
        (3, 3, 3, 0, 0, 0, 0, 0),
        (4, 0, 0, 0, 0, 0, 0, 0),
        (9, 1, 0, 0, 0, 1, 0, 0),
    ]
    assert_rows(intake.build_claims_ledger(spark, input_dir), expected)
    current_df = spark.table(intake.CURRENT_CLAIMS.name).select("claim_num", "billed")
    assert_rows(current_df, [("A", 1), ("B", 16), ("C", 4)])
    rejected_df = spark.table(intake.SET_ASIDE_CLAIMS.name).filter("fate = 'rejected'")
    assert_rows(rejected_df, [(2, 4, "C,soon,32.00,", "rejected")])
