"""Tests for formatting numbers with spreadsheet format codes."""

import pytest

from loadbay.functions.cell_formats import build_number_formatter

ACCOUNTING_FORMAT = '_("$"* #,##0.00_);_("$"* \\(#,##0.00\\);_("$"* "-"??_);_(@_)'


@pytest.mark.parametrize(
    ("code", "number", "text"),
    [
        ("General", 12.0, "12"),
        ("General", -0.1, "-0.1"),
        ("General", 0.0, "0"),
        ("General", 1e21, "1000000000000000000000"),
        ("General", 1e-7, "0.0000001"),
        ('General" kg"', 2.5, "2.5 kg"),
        ("@", -1.5, "-1.5"),
        ("0.00", 12.5, "12.50"),
        ("0.00", 2.675, "2.68"),
        ("0.00", -2.675, "-2.68"),
        ("0.00", -0.001, "0.00"),
        ("#.##", 0.5, ".5"),
        (".00", 12.5, "12.50"),
        ("0.0#", 3.0, "3.0"),
        ("#,##0.00", 1234.5, "1,234.50"),
        ("#,##0", 999999.5, "1,000,000"),
        ('0.0,,"M"', 12_250_000, "12.3M"),
        ("0%", 0.07, "7%"),
        ("0%", 0.145, "15%"),
        ("0.00%", -0.12345, "-12.35%"),
        ('0"%"', 7, "7%"),
        ("00000", 420, "00420"),
        ("00000", -420, "-00420"),
        ("00000", 1234567, "1234567"),
        ("00000-0000", 4201234, "00420-1234"),
        ("0.00E+00", 38857614, "3.89E+07"),
        ("0.00E+00", 0.00012, "1.20E-04"),
        ("0.00E+00", 9.999, "1.00E+01"),
        ("0.00E+00", 0, "0.00E+00"),
        ("0.0e-0", -1500, "-1.5e3"),
        ("##0.0E+0", 38857614, "38.9E+6"),
        ("##0.0E+0", 0.012, "12.0E-3"),
        ("# ?/?", 3.125, "3 1/8"),
        ("# ?/?", -0.5, "-1/2"),
        ("# ?/?", 2.99, "3"),
        ("# ?/?", 0, "0"),
        ("#\\ ?/?", 4, "4"),
        ("# ??/??", 3.14159, "3 14/99"),
        ("# ?/8", 1.5, "1 4/8"),
        ("?/?", 1.5, "3/2"),
        ('#,##0.0" usd";[Red]\\(#,##0.0\\)', 4730.86, "4,730.9 usd"),
        ('#,##0.0" usd";[Red]\\(#,##0.0\\)', -4730.86, "(4,730.9)"),
        (ACCOUNTING_FORMAT, 1234.5, "$ 1,234.50"),
        (ACCOUNTING_FORMAT, -1234.5, "$ (1,234.50)"),
        (ACCOUNTING_FORMAT, 0, "$ -"),
        ("[$€-407] #,##0.00", -5, "-€ 5.00"),
        ("0;@", -5, "-5"),
        ('"yes";"no";"even"', -3, "no"),
        (";;;", 5, ""),
        ('[>=1000]0.0,"k";0', 2500, "2.5k"),
        ('[>=1000]0.0,"k";0', -25, "-25"),
        ("yyyy\\-mm\\-dd", 45383.3541666667, "04-01-2024 08:30:00"),
        ("[$-409]d-mmm", 45383.9999999, "04-02-2024 00:00:00"),
        ("m/d/yy", 1, "01-01-1900 00:00:00"),
        ("m/d/yy", 61, "03-01-1900 00:00:00"),
        ("m/d/yy", -1, "-1"),
        ("m/d/yy", 1e9, "1000000000"),
        ('0" days"', 3, "3 days"),
        ("[h]:mm:ss", 1.5, "36:00:00"),
        ("[mm]:ss.0;@", 0.05001, "72:00.9"),
        ('[Red][h]" hours"', -2, "-48 hours"),
    ],
)
def test_formats_number_as_displayed_text(code, number, text):
    assert build_number_formatter(code)(float(number)) == text


def test_supports_1904_date_system():
    assert (
        build_number_formatter("m/d/yy", date_1904=True)(0.5) == "01-01-1904 12:00:00"
    )
