"""Tests for lossless type inference on tables of string columns."""

import json
from datetime import date
from decimal import Decimal

from loadbay.operators.column_types import CAST_FAILURES_COLUMN, apply_inferred_types
from tests.support.compare import assert_rows


def test_infers_dominant_type_and_preserves_cast_failures(spark):
    typical_row = ("-12", "3.5", "2024-02-29", "007")
    outlier_row = ("1.5", "0.125", "2023-02-29", "7")
    rows = [typical_row] * 38 + [outlier_row, (None, "VOID", None, None)]
    input_df = spark.createDataFrame(
        rows, "n string, `a.``b` string, day string, code string"
    )
    typed_df = apply_inferred_types(input_df)
    expected_types = ["bigint", "decimal(21,3)", "date", "string", "string"]
    assert typed_df.dtypes == list(
        zip([*input_df.columns, CAST_FAILURES_COLUMN], expected_types)
    )
    expected = [(-12, Decimal("3.5"), date(2024, 2, 29), "007", None)] * 38 + [
        (None, Decimal("0.125"), None, "7", '{"n":"1.5","day":"2023-02-29"}'),
        (None, None, None, None, '{"a.`b":"VOID"}'),
    ]
    assert_rows(typed_df, expected)


def test_decimal_exceeding_max_scale_is_not_rounded(spark):
    long_decimal = "0." + "3" * 30
    typed_df = apply_inferred_types(
        spark.createDataFrame([("1.5",), (long_decimal,)], "n string")
    )
    assert_rows(typed_df, [(Decimal("1.5"), None), (None, f'{{"n":"{long_decimal}"}}')])


def strip_trailing_zeros(text):
    """Strip trailing fractional zeros, since casting preserves a number's value but not its scale."""
    if text is None or not text.replace(".", "", 1).removeprefix("-").isdigit():
        return text
    number = text.rstrip("0").rstrip(".") if "." in text else text
    return "0" if number == "-0" else number
