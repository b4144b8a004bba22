"""Compare load definition and request jobs with plain Python on typical, edge-case and empty data."""

import json
import re
from collections import Counter

import pytest

from loadbay import parse_definition
from loadbay.payer import control
from tests.support.brute_force import validate_definition
from tests.support.compare import assert_rows, read_stored_rows


@pytest.fixture(scope="module")
def sound(data_dir):
    return {
        definition_id: (path, text, json.loads(text)["source"])
        for definition_id, path, _, text in read_stored_rows(
            data_dir, "load_definitions"
        )
        if validate_definition(text) == "ok"
    }


@pytest.fixture(scope="module")
def calls(data_dir, sound):
    requests_by_id = {
        row[0]: row for row in read_stored_rows(data_dir, "load_requests")
    }
    return [
        (req_id, sound[def_id], ts, texts or [])
        for req_id, def_id, ts, texts in requests_by_id.values()
        if def_id in sound
    ]


@pytest.fixture(scope="module")
def inputs(calls):
    rows = []
    for request_id, (_, _, source), _, texts in calls:
        kind = source["jsonClass"]
        request_inputs = [
            (input_no, kind, text, False)
            for input_no, text in enumerate(texts, 1)
            if text is not None
        ]
        if not request_inputs and kind == "SqlServerSource":
            request_inputs = [(1, kind, source["tableOrQuery"], True)]
        rows += [(request_id, *row) for row in request_inputs]
    return rows


def test_definition_validation_results(spark, data_dir):
    definitions = read_stored_rows(data_dir, "load_definitions")
    expected = [
        (definition_id, validate_definition(text))
        for definition_id, _, _, text in definitions
    ]
    assert_rows(control.definition_verdicts(spark, data_dir), expected)


def test_settings_match_parsed_definitions(spark, data_dir, sound):
    settings = (
        "KIND",
        "delimiter",
        "has_header",
        "encoding",
        "skip_lines",
        "record_width",
    )
    settings += ("address", "table_or_query", "num_partitions", "fetch_size")
    expected = []
    for definition_id, (_, text, _) in sound.items():
        definition = parse_definition(text)
        source = {name: getattr(definition.source, name, None) for name in settings}
        if source["KIND"] != "CsvSource":
            source["encoding"] = None
        target = [
            getattr(definition.target, name)
            for name in ("database", "table", "directory", "sql")
        ]
        expected.append((definition_id, *source.values(), *target))
    assert_rows(control.definition_settings(spark, data_dir), expected)


def test_request_inputs(spark, data_dir, inputs):
    assert_rows(control.request_inputs(spark, data_dir), inputs)


def test_database_input_kinds(spark, data_dir, inputs):
    def has_select_and_from(text):
        return {"select", "from"} <= {word.lower() for word in re.findall(r"\w+", text)}

    use_counts = Counter(
        text for _, _, kind, text, _ in inputs if kind == "SqlServerSource"
    )
    expected = []
    for text, use_count in use_counts.items():
        on_one_line = any(map(has_select_and_from, re.split("[\r\n]", text)))
        expected.append(
            (
                text,
                "query" if has_select_and_from(text) else "table",
                on_one_line,
                use_count,
            )
        )
    assert_rows(control.database_input_kinds(spark, data_dir), expected)


def test_request_summaries_match_source_and_target_summaries(spark, data_dir, calls):
    expected = []
    for request_id, (path, text, _), _, texts in calls:
        definition = parse_definition(text)
        joined_inputs = "\n".join(text for text in texts if text is not None)
        summaries = definition.source.summary(), definition.target.summary()
        expected.append((request_id, path, joined_inputs, *summaries))
    assert_rows(control.request_summaries(spark, data_dir), expected)


def test_missing_inputs(spark, data_dir, calls, inputs):
    request_times = {request_id: ts for request_id, _, ts, _ in calls}
    landed_files = read_stored_rows(data_dir, "landed_files")
    expected = []
    for request_id, input_no, kind, text, _ in inputs:
        first_arrival = min(
            (row[5] for row in landed_files if row[3] == text), default=None
        )
        if kind != "SqlServerSource" and (
            first_arrival is None or first_arrival > request_times[request_id]
        ):
            problem = "landed_later" if first_arrival else "never_landed"
            expected.append((request_id, input_no, text, problem, first_arrival))
    assert_rows(control.missing_inputs(spark, data_dir), expected)


def test_overwritten_loads(spark, data_dir, sound, inputs):
    ids_with_inputs = {request_id for request_id, *_ in inputs}
    requests = [
        row
        for row in read_stored_rows(data_dir, "load_requests")
        if row[0] in ids_with_inputs
    ]
    last_request_by_table, expected = {}, []
    for _, request_id, definition_id in sorted(
        {(ts, req_id, def_id) for req_id, def_id, ts, _ in requests if def_id in sound}
    ):
        target = json.loads(sound[definition_id][1])["target"]
        table = f"{target['hiveDbName']}.{target['tableName']}".lower()
        if (
            table in last_request_by_table
            and last_request_by_table[table][1] != definition_id
        ):
            expected.append(
                (request_id, definition_id, table, *last_request_by_table[table])
            )
        last_request_by_table[table] = request_id, definition_id
    assert bool(expected) == bool(requests)
    assert_rows(control.overwritten_loads(spark, data_dir), expected)
