"""Parse and validate a single JSON load definition."""

from __future__ import annotations

import json
import posixpath
from collections.abc import Iterable, Iterator
from dataclasses import replace
from urllib.request import urlopen

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from loadbay.errors import DefinitionError, LoadError, first_line
from loadbay.plans.definition_format import (
    KIND_FIELD,
    FIELDS_BY_KIND,
    TUNING_FIELDS,
    Field,
)
from loadbay.settings import (
    DEFAULT_ENCODING,
    DatabaseSource,
    DelimitedSource,
    FixedWidthSource,
    LoadDefinition,
    Source,
    TableTarget,
    WorkbookSource,
)
from loadbay.storage import SharedPath


def read_definition(spark: SparkSession, location: str) -> LoadDefinition:
    """Read a definition from a URL or from any path that Spark can access."""
    return parse_definition(_read_text(spark, location), location, spark)


def parse_definition(
    text: str | None, location: str = "(in code)", spark: SparkSession | None = None
) -> LoadDefinition:
    """Parse and validate a JSON definition, raising :class:`DefinitionError` if it is invalid.

    For duplicate keys, the last value is used. A target's ``sqlFile`` is resolved relative to
    ``location`` and read through ``spark``.
    """
    document = _parse_and_validate(text)
    definition = _build_definition(document, location)
    if not (sql_file := document["target"].get("sqlFile")):
        return definition
    if spark is None:
        raise LoadError("a definition with a sqlFile needs a session to read it")
    sql = _read_text(spark, posixpath.join(posixpath.dirname(location), sql_file))
    return replace(definition, target=replace(definition.target, sql=sql))


def _read_text(spark: SparkSession, location: str) -> str:
    try:
        if location.startswith(("http:", "https:", "file:")):
            with urlopen(location, timeout=60) as response:
                return response.read().decode("utf-8-sig")
        return SharedPath(spark, location).read_bytes().decode("utf-8-sig")
    except (OSError, UnicodeDecodeError, Py4JJavaError) as error:
        raise LoadError(f"could not read {location}: {first_line(error)}") from error


def _parse_and_validate(text: str | None) -> dict:
    try:
        document = json.loads(text or "", parse_constant=_refuse)
    except (ValueError, RecursionError) as error:
        raise DefinitionError("not_json", str(error)) from None
    if not isinstance(document, dict):
        raise DefinitionError("not_json", "a definition is a JSON object")
    errors, tuning_errors = [], []
    for section, kinds in FIELDS_BY_KIND.items():
        settings = document.get(section)
        kind = settings.get(KIND_FIELD) if isinstance(settings, dict) else None
        if not isinstance(kind, str) or kind not in kinds:
            raise DefinitionError(
                "bad_kind", f"{section}.{KIND_FIELD} must be {' or '.join(kinds)}"
            )
        errors += _iter_validation_errors(settings, kinds[kind], section)
        tuning_errors += _iter_validation_errors(
            settings, TUNING_FIELDS.get(kind, ()), section
        )
    for verdict in ("bad_field", "bad_value"):
        if messages := [
            message for error_code, message in errors if error_code == verdict
        ]:
            raise DefinitionError(verdict, "; ".join(messages))
    if tuning_errors:
        raise LoadError("; ".join(message for _, message in tuning_errors))
    return document


def _refuse(constant: str):
    raise ValueError(f"{constant} is not JSON")


def _iter_validation_errors(
    parent: object, fields: Iterable[Field], path: str
) -> Iterator[tuple[str, str]]:
    """Recursively validate ``fields`` of ``parent``, yielding (error code, message) pairs."""
    for field in fields:
        value = parent.get(field.name) if isinstance(parent, dict) else None
        field_path = f"{path}.{field.name}"
        int_limit = 2 ** (field.bits - 1)
        if value is None:
            if not field.optional:
                yield "bad_field", f"{field_path} is missing"
        elif type(value) is not field.type or (
            field.type is int and not -int_limit <= value < int_limit
        ):
            yield "bad_field", f"{field_path} must be of type {field.type.__name__}"
        else:
            if field.least is not None and _size(value) < field.least:
                violation = f"below {field.least}" if field.type is int else "empty"
                yield "bad_value", f"{field_path} is {violation}"
            for child in value if field.type is list else [value]:
                yield from _iter_validation_errors(child, field.members, field_path)


def _size(value: int | str | list) -> int:
    return value if isinstance(value, int) else len(value)


def _build_definition(document: dict, location: str) -> LoadDefinition:
    target = document["target"]
    return LoadDefinition(
        _build_source(
            {name: v for name, v in document["source"].items() if v is not None}
        ),
        TableTarget(
            database=target["hiveDbName"],
            table=target["tableName"],
            directory=target["hiveDir"],
            sql=target.get("sql"),
            expected_columns=tuple(map(str, target.get("expectedColumns") or ())),
            replace_managed=bool(target.get("replaceManaged")),
        ),
        location,
    )


def _build_source(source: dict) -> Source:
    match source[KIND_FIELD]:
        case DelimitedSource.KIND:
            return DelimitedSource(
                delimiter=source["delimiter"],
                has_header=source["hasHeader"],
                encoding=source.get("encoding", DEFAULT_ENCODING),
                skip_lines=source.get("skipLines"),
            )
        case FixedWidthSource.KIND:
            return FixedWidthSource(
                columns=tuple(
                    (column["name"], column["width"]) for column in source["columns"]
                ),
                encoding=source.get("charset", DEFAULT_ENCODING),
                skip_lines=source.get("bannerLines"),
            )
        case WorkbookSource.KIND:
            return WorkbookSource(
                sheet=source["excelRange"].get("sheet"),
                start_cell=source["excelRange"]["startCell"],
                end_cell=source["excelRange"].get("endCell"),
                has_header=source["hasHeader"],
            )
        case _:
            bounds = source.get("bounds")
            return DatabaseSource(
                table_or_query=source["tableOrQuery"],
                server=source["server"],
                database=source["database"],
                port=source["port"],
                num_partitions=source["numPartitions"],
                fetch_size=source["fetchSize"],
                partition_column=source.get("partitionColumn"),
                tiebreak_column=source.get("tiebreakColumn"),
                bounds=bounds and (bounds["lower"], bounds["upper"]),
            )
