"""Tests for splitting delimited and fixed-width lines into fields."""

from random import Random

import pytest
from pyspark.sql.functions import col

from loadbay.functions.fields import split_fixed_width, split_fields
from tests.support.brute_force import BLANK_CHARS, split_line
from tests.support.compare import assert_rows


def make_lines_df(spark, lines):
    return spark.createDataFrame([(line,) for line in lines], "line string")


def split(spark, lines, delimiter=","):
    return make_lines_df(spark, lines).select(
        "line", split_fields(col("line"), delimiter)
    )


def test_quoting_rules(spark):
    cases = {
        "a, b ,": ["a", "b", ""],
        ' "a, b" ," c ",""': ["a, b", " c ", ""],
        r'"say \"hi\"","a\\b","a\b",a\\b': ['say "hi"', r"a\b", r"a\b", r"a\\b"],
        '"marked ""x"" by desk, late"': ['"marked ""x"" by desk', 'late"'],
        'a,"open, to the end': ["a", "open, to the end"],
        '3" nail,#note,NULL,007': ['3" nail', "#note", "NULL", "007"],
        "\xa0a\xa0,\x00b\x1f": ["\xa0a\xa0", "b"],
    }
    assert_rows(split(spark, cases), cases.items())


@pytest.mark.parametrize(
    "delimiter",
    [
        ",",
        "|",
        "||",
        "\t",
        " ",
        ", ",
        " | ",
        "ab",
        "§",
        "😀",
        "^",
        "]",
        "\x01",
        "\\",
        "&&",
    ],
)
def test_split_matches_reference_parser_on_random_lines(spark, delimiter):
    rng = Random(delimiter)
    tokens = [
        delimiter,
        delimiter,
        *delimiter,
        "a",
        "b",
        " ",
        "\t",
        '"',
        '"',
        "\\",
        "é",
        "\x85",
    ]
    lines = ["".join(rng.choices(tokens, k=rng.randint(0, 14))) for _ in range(4000)]
    expected = [
        (line, [field or "" for field in split_line(line, delimiter)]) for line in lines
    ]
    assert_rows(split(spark, lines, delimiter), expected)


def test_very_long_fields_are_not_truncated(spark):
    words = "word " * 200_000
    escapes = r"a\"" * 200_000
    spaces = " " * 500_000
    cases = {
        f"{words}x,b": [f"{words}x", "b"],
        f"a{spaces}b ,{spaces}c{spaces}": [f"a{spaces}b", "c"],
        f' {words},"{escapes}",a{spaces}b{spaces}': [
            words.strip(),
            'a"' * 200_000,
            f"a{spaces}b",
        ],
    }
    assert_rows(split(spark, cases), cases.items())


def test_fixed_width_split_counts_characters_and_trims_control_characters(spark):
    rng = Random(2)
    lines = [
        "".join(
            rng.choices(rng.choice(["ab 0", "ab \t\x00é😀\xa0"]), k=rng.randint(0, 12))
        )
        for _ in range(1000)
    ]
    layout = [("Rec. Type", 1), ("A", 5), ("a", 3)]
    fields_df = make_lines_df(spark, [*lines, None]).select(
        split_fixed_width(col("line"), layout)
    )
    expected = [
        [field.strip(BLANK_CHARS) for field in (line[:1], line[1:6], line[6:9])]
        for line in lines
    ]
    assert fields_df.columns == ["rec_type", "a", "a_2"]
    assert_rows(fields_df, [*expected, [None] * 3])
