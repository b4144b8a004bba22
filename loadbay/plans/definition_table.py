"""Parse and validate a table of JSON definitions with Spark's VARIANT functions.

The table has a ``definition_json`` column; its other columns are passed through. The checks are
SQL predicates generated from ``definition_format``, the same schema that a single load uses.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, format_string, parse_json, to_json

from loadbay.functions.text import prevent_filter_pushdown
from loadbay.plans.definition_format import KIND_FIELD, FIELDS_BY_KIND, Field
from loadbay.settings import (
    DEFAULT_ENCODING,
    DatabaseSource,
    DelimitedSource,
    FixedWidthSource,
    TableTarget,
    WorkbookSource,
)
from loadbay.storage import materialise
from loadbay.tuning import session_defaults

_ALLOW_DUPLICATE_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}
_VARIANT_TYPES = {
    str: "STRING",
    bool: "BOOLEAN",
    int: "BIGINT",
    dict: "OBJECT",
    list: "ARRAY",
}


def _variant_get_sql(variant_col: str, path: str, sql_type: str = "string") -> str:
    """Build SQL that extracts ``path`` from ``variant_col``, or null if missing or not castable."""
    return f"try_variant_get({variant_col}, '$.{path}', '{sql_type}')"


def _source_field_sql(path: str, sql_type: str = "string") -> str:
    return _variant_get_sql("document", f"source.{path}", sql_type)


# Output column -> (source kinds it applies to, SQL that extracts it from the document).
_SOURCE_SETTINGS = {
    "field_delimiter": ([DelimitedSource], _source_field_sql("delimiter")),
    "has_header": (
        [DelimitedSource, WorkbookSource],
        _source_field_sql("hasHeader", "boolean"),
    ),
    "charset_name": (
        [DelimitedSource],
        f"coalesce({_source_field_sql('encoding')}, '{DEFAULT_ENCODING}')",
    ),
    "skip_lines": ([DelimitedSource], _source_field_sql("skipLines", "int")),
    "column_count": (
        [FixedWidthSource],
        f"size({_source_field_sql('columns', 'array<variant>')})",
    ),
    "record_width": (
        [FixedWidthSource],
        f"aggregate({_source_field_sql('columns', 'array<struct<width: bigint>>')}, 0L, "
        "(total, piece) -> total + piece.width)",
    ),
    "data_address": (
        [WorkbookSource],
        rf"concat_ws('', '\'' || {_source_field_sql('excelRange.sheet')} || '\'!', "
        f"{_source_field_sql('excelRange.startCell')}, ':' || {_source_field_sql('excelRange.endCell')})",
    ),
    "table_or_query": ([DatabaseSource], _source_field_sql("tableOrQuery")),
    "server": ([DatabaseSource], _source_field_sql("server")),
    "database": ([DatabaseSource], _source_field_sql("database")),
    "port": ([DatabaseSource], _source_field_sql("port", "int")),
    "num_partitions": ([DatabaseSource], _source_field_sql("numPartitions", "int")),
    "fetch_size": ([DatabaseSource], _source_field_sql("fetchSize", "int")),
}
_TARGET_SETTINGS = {
    "target_db": "hiveDbName",
    "target_table": "tableName",
    "target_dir": "hiveDir",
    "target_sql": "sql",
}


def with_verdicts(definitions: DataFrame) -> DataFrame:
    """Add a ``verdict`` column: ``ok``, or the error code of the first failed check."""
    return _parse_and_validate(definitions).drop("document")


def with_settings(definitions: DataFrame) -> DataFrame:
    """Return valid definitions with one typed column per setting, null where not applicable."""
    valid_df = _parse_and_validate(definitions).filter("verdict = 'ok'")
    return valid_df.withColumn(
        "source_kind", expr(_source_field_sql(KIND_FIELD))
    ).selectExpr(
        "* EXCEPT (document, verdict)",
        *(
            f"if(source_kind IN ({_to_sql_list(kind.KIND for kind in kinds)}), {value}, NULL) AS {name}"
            for name, (kinds, value) in _SOURCE_SETTINGS.items()
        ),
        *(
            f"{_variant_get_sql('document', 'target.' + field)} AS {name}"
            for name, field in _TARGET_SETTINGS.items()
        ),
    )


def source_summary() -> Column:
    """Format the source summary line from the columns added by :func:`with_settings`."""
    skip_lines_sql = "coalesce('Some(' || skip_lines || ')', 'None')"
    format_args_by_kind = {
        DelimitedSource: f"field_delimiter, has_header, charset_name, {skip_lines_sql}",
        FixedWidthSource: "column_count",
        WorkbookSource: "data_address, has_header",
        DatabaseSource: "server, database, port",
    }
    cases = (
        f"WHEN '{kind.KIND}' THEN format_string('{kind.SUMMARY}', {format_args})"
        for kind, format_args in format_args_by_kind.items()
    )
    return expr(f"CASE source_kind {' '.join(cases)} END")


def target_summary() -> Column:
    """Format the target summary line from the columns added by :func:`with_settings`."""
    return format_string(TableTarget.SUMMARY, "target_db", "target_table", "target_dir")


def _parse_and_validate(definitions: DataFrame) -> DataFrame:
    """Add the parsed ``document`` column and its validation result, ``verdict``."""
    kind_check_sql = " AND ".join(
        f"{_variant_get_sql('document', f'{section}.{KIND_FIELD}')} IN ({_to_sql_list(kinds)})"
        for section, kinds in FIELDS_BY_KIND.items()
    )
    verdict_sql = f"""
        CASE WHEN startswith(schema_of_variant(document), 'OBJECT') IS NOT TRUE THEN 'not_json'
             WHEN ({kind_check_sql}) IS NOT TRUE THEN 'bad_kind'
             WHEN ({_check_by_kind_sql(_type_check_sql)}) IS NOT TRUE THEN 'bad_field'
             WHEN ({_check_by_kind_sql(_minimum_check_sql)}) IS FALSE THEN 'bad_value'
             ELSE 'ok' END"""
    # Spark accepts duplicate JSON keys only with this config, so materialise while it is set.
    with session_defaults(definitions.sparkSession, _ALLOW_DUPLICATE_KEYS_CONF):
        parsed_df = definitions.withColumn(
            "document", prevent_filter_pushdown(_parse_strict_json("definition_json"))
        )
        validated_df = parsed_df.withColumns(
            {"verdict": expr(verdict_sql), "document": to_json("document")}
        )
        materialised_df = materialise(validated_df, "definitions")
    return materialised_df.withColumn(
        "document", prevent_filter_pushdown(parse_json("document"))
    )


def _parse_strict_json(json_col: str) -> Column:
    """Parse ``json_col`` as a variant, returning null unless it is exactly one JSON value.

    Spark's parser ignores trailing content after the first value. To detect it, the text is parsed
    as the first element of an array whose second element must be the text's own MD5 hash.
    """
    array_sql = (
        f"""try_parse_json(concat('[', {json_col}, ', "', md5({json_col}), '"]'))"""
    )
    value_sql = f"try_variant_get({array_sql}, '$[0]', 'variant')"
    return expr(
        f"if(try_variant_get({array_sql}, '$[1]', 'string') = md5({json_col}), {value_sql}, NULL)"
    )


def _check_by_kind_sql(check: Callable[[str, str, Field], str]) -> str:
    """Build a predicate that applies ``check`` to every field of the source and target kinds."""
    conditions = []
    for section, kinds in FIELDS_BY_KIND.items():
        cases = (
            f"WHEN '{kind}' THEN {_all(check, 'document', f'{section}.', fields)}"
            for kind, fields in kinds.items()
        )
        conditions.append(
            f"CASE {_variant_get_sql('document', f'{section}.{KIND_FIELD}')} {' '.join(cases)} END"
        )
    return " AND ".join(conditions)


def _all(
    check: Callable[[str, str, Field], str],
    variant_col: str,
    prefix: str,
    fields: Iterable[Field],
) -> str:
    """Build a predicate that applies ``check`` recursively to ``fields`` and their members."""
    conditions = []
    for field in fields:
        path = prefix + field.name
        conditions.append(check(variant_col, path, field))
        if field.type is dict:
            conditions.append(_all(check, variant_col, f"{path}.", field.members))
        elif field.type is list:
            array_sql = _variant_get_sql(variant_col, path, "array<variant>")
            element_check_sql = _all(check, "element", "", field.members)
            conditions.append(f"forall({array_sql}, element -> {element_check_sql})")
    return " AND ".join(conditions)


def _type_check_sql(variant_col: str, path: str, field: Field) -> str:
    """Build a predicate that a field has the expected JSON type, or is optional and missing."""
    actual_type = f"coalesce(schema_of_variant({_variant_get_sql(variant_col, path, 'variant')}), 'VOID')"
    type_matches = f"startswith({actual_type}, '{_VARIANT_TYPES[field.type]}')"
    if field.type is int:
        type_matches += f" AND {_variant_get_sql(variant_col, path, 'int')} IS NOT NULL"
    return (
        f"({actual_type} = 'VOID' OR {type_matches})"
        if field.optional
        else type_matches
    )


def _minimum_check_sql(variant_col: str, path: str, field: Field) -> str:
    """Build a predicate that a field meets its minimum value or length; null if it is missing."""
    if field.least is None:
        return "TRUE"
    size_sql_by_type = {
        int: _variant_get_sql(variant_col, path, "int"),
        str: f"length({_variant_get_sql(variant_col, path)})",
        list: f"array_size({_variant_get_sql(variant_col, path, 'array<variant>')})",
    }
    return f"{size_sql_by_type[field.type]} >= {field.least}"


def _to_sql_list(kinds: Iterable[str]) -> str:
    return ", ".join(f"'{kind}'" for kind in kinds)
