"""Schema of a JSON load definition: source and target kinds, their fields and constraints."""

from __future__ import annotations

from typing import NamedTuple

from loadbay.settings import (
    DatabaseSource,
    DelimitedSource,
    FixedWidthSource,
    TableTarget,
    WorkbookSource,
)

KIND_FIELD = "jsonClass"


class Field(NamedTuple):
    """Type and constraints of a JSON field.

    ``least`` is the minimum value of an integer, or the minimum length of a string or list.
    ``members`` are the nested fields of an object, or of each object in a list. ``bits`` is the
    width of a signed integer.
    """

    name: str
    type: type
    optional: bool = False
    least: int | None = None
    members: tuple[Field, ...] = ()
    bits: int = 32


# Field specs for each source and target kind.
FIELDS_BY_KIND: dict[str, dict[str, tuple[Field, ...]]] = {
    "source": {
        DelimitedSource.KIND: (
            Field("delimiter", str, least=1),
            Field("hasHeader", bool),
            Field("encoding", str, optional=True),
            Field("skipLines", int, optional=True, least=0),
        ),
        FixedWidthSource.KIND: (
            Field(
                "columns",
                list,
                least=1,
                members=(Field("name", str), Field("width", int, least=1)),
            ),
        ),
        WorkbookSource.KIND: (
            Field("hasHeader", bool),
            Field(
                "excelRange",
                dict,
                members=(
                    Field("sheet", str, optional=True),
                    Field("startCell", str, least=1),
                    Field("endCell", str, optional=True),
                ),
            ),
        ),
        DatabaseSource.KIND: (
            Field("tableOrQuery", str),
            Field("server", str),
            Field("database", str),
            Field("port", int),
            Field("numPartitions", int, least=1),
            Field("fetchSize", int),
        ),
    },
    "target": {
        TableTarget.KIND: (
            Field("hiveDbName", str),
            Field("tableName", str),
            Field("hiveDir", str),
            Field("sql", str, optional=True),
        ),
    },
}

# Optional tuning fields. They are validated when a load runs and do not affect the verdict.
TUNING_FIELDS: dict[str, tuple[Field, ...]] = {
    FixedWidthSource.KIND: (
        Field("charset", str, optional=True),
        Field("bannerLines", int, optional=True, least=0),
    ),
    DatabaseSource.KIND: (
        Field("partitionColumn", str, optional=True),
        Field("tiebreakColumn", str, optional=True),
        Field(
            "bounds",
            dict,
            optional=True,
            members=(Field("lower", int, bits=64), Field("upper", int, bits=64)),
        ),
    ),
    TableTarget.KIND: (
        Field("sqlFile", str, optional=True, least=1),
        Field("expectedColumns", list, optional=True),
        Field("replaceManaged", bool, optional=True),
    ),
}
