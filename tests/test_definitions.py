"""Tests for validating and parsing JSON load definitions."""

import json
from random import Random

import pytest

from loadbay import (
    DatabaseSource,
    DefinitionError,
    DelimitedSource,
    FixedWidthSource,
    LoadError,
    TableTarget,
    WorkbookSource,
    parse_definition,
    read_definition,
)
from loadbay.plans.definition_table import with_verdicts
from tests.support.brute_force import validate_definition
from tests.support.compare import assert_rows
from tests.support.odd_tables import SOURCES, generate_edge_case_definitions

TARGET = {
    "jsonClass": "HiveTarget",
    "hiveDbName": "Db",
    "tableName": "T",
    "hiveDir": "/data",
}


def make_definition_json(source=SOURCES[0], **target):
    return json.dumps({"source": source, "target": TARGET | target})


def get_verdict(definition_json):
    try:
        parse_definition(definition_json)
    except DefinitionError as error:
        return error.verdict
    return "ok"


def test_applies_defaults():
    definition = parse_definition(make_definition_json(SOURCES[0] | {"encoding": None}))
    assert definition.source == DelimitedSource(",", True, "UTF-8", None)
    assert definition.target == TableTarget("Db", "T", "/data")


def test_parser_and_dataframe_validation_results_match(spark):
    definitions = generate_edge_case_definitions(Random(4), 3000)
    expected = [(text, validate_definition(text)) for text in definitions]
    expected.append((make_definition_json()[:-1] + ', "a": 1, "a": 2}', "ok"))
    expected.append((make_definition_json()[:-1] + ', "source": 2}', "bad_kind"))
    verdicts = {verdict for _, verdict in expected}
    assert verdicts == {"ok", "not_json", "bad_kind", "bad_field", "bad_value"}
    assert [(text, get_verdict(text)) for text, _ in expected] == expected
    definitions_df = spark.createDataFrame(
        [row[:1] for row in expected], "definition_json string"
    )
    assert_rows(with_verdicts(definitions_df), expected)


def test_validation_error_includes_field_path():
    source = {"jsonClass": "FixedWidthSource", "columns": [{"name": "a", "width": 0}]}
    with pytest.raises(DefinitionError, match="source.columns.width is below 1"):
        parse_definition(make_definition_json(source))


def test_parses_and_validates_tuning_options():
    assert (
        parse_definition(
            make_definition_json(SOURCES[3] | {"bannerLines": 2})
        ).source.skip_lines
        == 2
    )
    source_with_bounds = SOURCES[6] | {"bounds": {"lower": 1, "upper": 2**40}}
    definition = parse_definition(
        make_definition_json(source_with_bounds, replaceManaged=True)
    )
    assert definition.source.bounds == (1, 2**40) and definition.target.replace_managed
    with pytest.raises(LoadError, match="bannerLines must be of type int"):
        parse_definition(make_definition_json(SOURCES[3] | {"bannerLines": "2"}))


@pytest.mark.parametrize("as_url", [False, True])
def test_reads_definition_and_sql_from_files(spark, tmp_path, as_url):
    path = tmp_path / "my load.json"
    path.write_text(make_definition_json(sqlFile="shape é.sql"), encoding="utf-8-sig")
    (tmp_path / "shape é.sql").write_text("SELECT 'é'", encoding="utf-8")
    location = path.as_uri() if as_url else str(path)
    definition = read_definition(spark, location)
    assert (definition.location, definition.target.sql) == (location, "SELECT 'é'")


@pytest.mark.parametrize("scheme", ["", "file://"])
def test_missing_definition_raises_load_error(spark, tmp_path, scheme):
    with pytest.raises(LoadError, match="could not read"):
        read_definition(spark, f"{scheme}{tmp_path}/absent.json")


@pytest.mark.parametrize(
    ("source", "summary"),
    [
        (
            DelimitedSource("|", skip_lines=3),
            "Delimiter=|, HasHeader=true, Encoding=UTF-8, SkipLines=Some(3)",
        ),
        (
            DelimitedSource(),
            "Delimiter=,, HasHeader=true, Encoding=UTF-8, SkipLines=None",
        ),
        (DatabaseSource("t", "s", "d"), "Server=s, Database=d, Port=1433"),
        (FixedWidthSource((("a", 1),) * 9), "Columns=9, "),
        (
            WorkbookSource("Site List", "B3", "F35", False),
            "DataAddress='Site List'!B3:F35, HasHeader=false",
        ),
    ],
)
def test_source_summaries(source, summary):
    assert source.summary() == summary
