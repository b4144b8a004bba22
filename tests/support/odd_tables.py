"""Small payer tables in which nearly every row covers an edge case.

All data, including the malformed text and corrupt files, is synthetic.
"""

from __future__ import annotations

import copy
import gzip
import json
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from loadbay.payer.tables import SCHEMAS
from tests.support.workbook_builder import (
    RawCell,
    Styled,
    build_workbook,
    rows_to_cells,
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(12,2)": pa.decimal128(12, 2),
    "array<string>": pa.list_(pa.string()),
}

PROVIDERS = ["7000000001"] * 8 + [f"70000000{n:02}" for n in range(2, 16)]
PROVIDERS += ["", "123", "70000000011", "７000000001", "7000000001 "]
MEMBERS = ["M1"] * 4 + ["M2", "m1", "M3", "M4", "Mé😀", ""]
CODES = ["A1", "A1", "a1", "00420", "", "B 2"]
DATES = [
    str(date(2024, 1, 1) + timedelta(days))
    for days in (0, 0, 1, 29, 30, 31, 59, 60, 200)
] * 2
DATES += [
    "0001-01-01",
    "9999-12-31",
    "1582-10-10",
    "0000-01-01",
    "2023-02-29",
    "2024-1-05",
    "",
]
DATES += ["2024-01-01T00", "2024-01-01\x85", "+2024-01-01"]
AMOUNTS = ["10", "10.5", "-3.25", "0", "-0.00", "007.10", "9999999999.99", "250.00"] * 3
AMOUNTS += [
    "",
    "1.",
    ".5",
    "1.234",
    "+1",
    "1e3",
    "12345678901",
    "VOID",
    '"1,200.00"',
    "٣",
]
PAID_AMOUNTS = ["10.00", "-3.25", "0.00", "249.99", "250.00", "9999999999.99"]
NOTES = [
    "",
    "plain words",
    '"a, b"',
    '" in "',
    '"open, quote ',
    '"x""y", z',
    '"a\\"b\\\\"',
    '""',
]
NOTES += [
    "\xa0",
    "#c",
    'a"b',
    "back\\\\slash",
    '"end\\',
    "😀\x00x",
    "\x0b",
    '"q" \t',
    "NULL",
    '"',
]
LABELS = [
    None,
    "",
    " ",
    "a b",
    "A_B",
    "a_b_2",
    "a_b_2_2",
    "a_b_3",
    "a-b",
    "---",
    "c1",
    "C2",
]
LABELS += ["#", "%", "x" + "_" * 17 + "y", "x" + " " * 33 + "y"]
LABELS += ["İl", "ΟΔΟΣ", "Größe\xa0", "`q`", "\x01a\x02b"]
INPUTS = [None, "", "t", "a/1.csv", "A/1.csv", "a/2 b.csv", "a/*.csv"]
INPUTS += [
    "select 1\nfrom t",
    "FROM select",
    "select\rfrom",
    "selected_from",
    "éselect from",
]
INPUTS += ["[select].[from]", "ſelect from", "select1 from"]
INPUTS += ["x\nSeLeCt fRoM", "select from_"]
TIMES = [datetime(2024, month, 1, tzinfo=UTC) for month in (1, 7, 7, 10)]
TIMES += [
    datetime(2024, 9, 24, tzinfo=UTC) + timedelta(microseconds=n) for n in (-1, 0, 1)
]
TIMES += [
    datetime(2024, 1, 4, 1, tzinfo=UTC),
    datetime(1969, 12, 31, 23, 59, 59, 5, tzinfo=UTC),
]
DAYS = [None, date(2024, 1, 1), date(2024, 4, 1), date(2024, 7, 1), date(2024, 9, 30)]

CLAIM_COLUMNS = {
    "Claim #": [f"C{n}" for n in range(25)] + ["C1"] * 10 + ["", "c1"],
    "Provider #": PROVIDERS,
    "Member ID": MEMBERS,
    "Service-Date": DATES,
    "Proc. Code": CODES,
    "Units": ["1", "02", "999999999", "1234567890", "-1", ""],
    "Billed (USD)": AMOUNTS,
    "Claim Status": ["PAID", "paid", "DENIED", "é", ""],
    "Notes/Remarks": NOTES,
}
REGISTRY_COLUMNS = {
    "Provider #": PROVIDERS,
    "Legal Name": ["", "Zed", "abe", "Éa", "😀", "￮"],
    "Addr. Line 1": ["", "1 Way"],
    "City": ["", "X", '"a|b"'],
    "State (Code)": ["qa", "QA", "QA", "QA", "QA", "QA", "QB", ""],
    "Specialty 1": ["", "S1", "S2"],
    "Specialty 3": ["", "S1", "s1"],
    "Last Update": ["2024-01-01", "2024-01-01", "2023-05-05", "2024-13-01", ""],
}

_TARGET = {
    "jsonClass": "HiveTarget",
    "hiveDbName": "Odd",
    "tableName": "T",
    "hiveDir": "w h/x",
}
SOURCES = [
    {"jsonClass": "CsvSource", "delimiter": ",", "hasHeader": True},
    {
        "jsonClass": "CsvSource",
        "delimiter": "|",
        "hasHeader": False,
        "skipLines": 3,
        "port": "x",
    },
    {"jsonClass": "CsvSource", "delimiter": "\t", "hasHeader": True, "encoding": "%s"},
    {
        "jsonClass": "FixedWidthSource",
        "columns": [{"name": "a", "width": 2**31 - 1}] * 2,
    },
    {"jsonClass": "ExcelSource", "hasHeader": True, "excelRange": {"startCell": "A1"}},
    {
        "jsonClass": "ExcelSource",
        "hasHeader": True,
        "excelRange": {"sheet": "It's é", "startCell": "B3", "endCell": "F35"},
    },
    {
        "jsonClass": "SqlServerSource",
        "tableOrQuery": "select payment_id\nfrom db_payments",
        "server": "db.example.invalid",
        "database": "d",
        "port": -1,
        "numPartitions": 2,
        "fetchSize": 0,
        "hasHeader": True,
    },
]
_EDGE_CASE_VALUES = [
    None,
    "",
    "1433",
    0,
    -1,
    1,
    2.5,
    1.0,
    2**31,
    10**40,
    True,
    [],
    [None],
    [1],
    {},
    [{}],
]


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every payer table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema_ddl in SCHEMAS.items():
        fields = (column.split() for column in schema_ddl.split(", "))
        schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = Random(seed)
    choice = rng.choice
    claims = [
        _generate_delimited_lines(rng, CLAIM_COLUMNS, ",", row_count)
        for row_count in (400, 0, *[40] * 12)
    ]
    claims += [
        claims[2],
        claims[2],
        claims[3],
        claims[3][::-1],
        claims[3] + [""],
        [" "],
        [" "],
    ]
    registry = [
        rng.choices(["", 'a|"b', "Provider #|X"], k=3)
        + _generate_delimited_lines(rng, REGISTRY_COLUMNS, "|", 15)
        for _ in range(12)
    ]
    remit_fields = [["1", ""], CLAIM_COLUMNS["Claim #"], ["a|b", "|", '"x||y"', ""]]
    remit_fields += [AMOUNTS, NOTES, NOTES]
    remits = [
        [
            "||".join(map(choice, remit_fields[: choice([0, 4, 5, 5, 6])]))
            for _ in range(20)
        ]
        for _ in range(6)
    ]
    definitions = [
        json.dumps({"source": source, "target": _TARGET}) for source in SOURCES
    ]
    landing_tables = [
        "claim_lines",
        "registry_lines",
        "claim_lines",
        "enrollment_lines",
    ]
    landing_tables += ["fee_workbooks", "fee_workbooks", "database"]
    scheduled_loads = [
        *zip(landing_tables, definitions),
        ("database", definitions[0]),
        ("claim_lines", None),
    ]
    scheduled_loads += [("nowhere", definitions[0]), ("fee_workbooks", definitions[0])]
    scheduled_loads += [
        ("claim_lines", definitions[4]),
        ("claim_lines", definitions[6]),
    ]
    definition_entries = scheduled_loads + [
        (None, text) for text in generate_edge_case_definitions(rng, 150)
    ]
    requests = [
        (
            n,
            choice([None, 999, 0, 0, 6, 6, *range(30)]),
            choice(TIMES),
            rng.choices(INPUTS, k=n % 4),
        )
        for n in range(400)
    ] + [
        (400, 6, TIMES[0], None),
        (401, 6, TIMES[0], [None]),
        (402, 6, TIMES[0], INPUTS),
    ]
    labels = [(n % 7, n // 7 * 2 - 4, choice(LABELS)) for n in range(280)]
    tables = {
        "claim_lines": _lines(rng, claims, first_id=-3),
        "registry_lines": _lines(rng, [*registry, ["only", "banner"]], first_id=100),
        "remit_lines": _lines(rng, [*remits, [""]], first_id=200),
        "enrollment_lines": _lines(
            rng, [_generate_enrollment_lines(rng) for _ in range(12)], first_id=300
        ),
        "roster_files": [(400 + n, *_generate_roster_file(rng)) for n in range(80)],
        "fee_workbooks": list(enumerate(_generate_workbooks(rng), 500)),
        "landed_files": [
            (
                n,
                *map(
                    choice,
                    ("aAb", [None, "s", "s", "s", "S"], INPUTS[2:6], DAYS, TIMES),
                ),
            )
            for n in range(-3, 120)
            if rng.random() < 0.8
        ],
        "db_providers": [_generate_provider(rng, n) for n in range(-2, 90)],
        "db_payments": [_generate_payment(rng, 2**40 + n**3) for n in range(200)],
        "source_columns": labels + labels[::9],
        "load_definitions": [
            (n, f"d/{n}.json", *entry) for n, entry in enumerate(definition_entries)
        ],
        "load_requests": requests + requests[::5],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def generate_edge_case_definitions(rng: Random, count: int) -> list[str | None]:
    """Return JSON parsing edge cases and definitions with one or two values mutated or removed."""
    valid_json = json.dumps({"source": SOURCES[0], "target": _TARGET})
    definitions = [None, "", "null", "[]", f"[{valid_json}]"]
    definitions += [
        valid_json[:-1],
        valid_json + "}",
        valid_json + " x",
        f" {valid_json}\n",
    ]
    definitions += [
        f"{valid_json},{valid_json}",
        valid_json + "]",
        valid_json.replace('"', "'"),
        valid_json[:-1] + ',"x":NaN}',
    ]
    definitions += [
        valid_json[:-1] + ",}",
        valid_json.replace("CsvSource", "csvsource"),
        json.dumps(valid_json),
    ]
    for _ in range(count):
        document = json.loads(
            json.dumps({"source": rng.choice(SOURCES), "target": _TARGET})
        )
        for _ in range(rng.randint(1, 2)):
            container, key = rng.choice(
                list(_iter_nested_keys(document)) or [(document, "source")]
            )
            container[key] = copy.deepcopy(rng.choice(_EDGE_CASE_VALUES))
            if rng.random() < 0.1:
                del container[key]
        definitions.append(json.dumps(document))
    return definitions


def _iter_nested_keys(container):
    for key in (
        list(container) if isinstance(container, dict) else range(len(container))
    ):
        yield container, key
        if isinstance(container[key], dict | list):
            yield from _iter_nested_keys(container[key])


def _lines(rng: Random, files: list[list[str]], first_id: int) -> list[tuple]:
    rows = []
    for file_id, lines in enumerate(files, first_id):
        line_no = rng.choice([-50, 0, 7, 2**40])
        for line in lines:
            line_no += rng.choice([1, 1, 2, 10**6])
            rows.append((file_id, line_no, line))
    return rows


def _generate_delimited_lines(
    rng: Random, columns: dict[str, list[str]], delimiter: str, row_count: int
) -> list[str]:
    labels = [label for label in columns if row_count > 100 or rng.random() < 0.95]
    labels += [label or "" for label in rng.choices(LABELS, k=rng.choice([0, 0, 1, 4]))]
    if rng.random() < 0.3:
        rng.shuffle(labels)
    header = delimiter.join(labels)
    lines = rng.choices(["", " \t"], k=rng.randint(0, 2)) + [header]
    for _ in range(row_count):
        fields = [rng.choice(columns.get(label, NOTES)) for label in labels]
        fields = [
            rng.choice(["{}"] * 12 + [" {}", "{}\t", '"{}"']).format(f) for f in fields
        ]
        fields = rng.choice(
            [fields] * 12 + [fields[:-2], fields + ["x"], [header], ["\x1a"]]
        )
        lines += [delimiter.join(fields)] * rng.choice([1] * 9 + [2])
    return lines


def _generate_enrollment_lines(rng: Random) -> list[str]:
    choice, lines, total = rng.choice, ["Hsender"], 0
    count = rng.randint(0, 12)
    for _ in range(count):
        start = date(2024, 1, 1) + timedelta(rng.randint(0, 70))
        end = f"{start + timedelta(rng.randint(-1, 3)):%Y%m%d}"
        member = choice(MEMBERS)
        premium = choice(["000000100", "  5", "-5", "", "1 2"])
        if member == "M2":
            end = choice(["", "99991231", "20240230", "2024"])
        total += int(premium) if premium.strip().isdigit() else 0
        name = choice(["Doe", "\tÅ😀\xa0", ""])
        lines.append(f"D{member:12}{name:18}{'':26}{premium:9}{start:%Y%m%d}{end}")
        lines[-1] += choice(["", "", " " * 12, " " * 12 + "lost"])
    trailer = f"T{choice([count, count, count, 99, 'x']):>12}{choice([total, total, 1, '']):>18}"
    lines += rng.choices(["", " " * 90, "d", "\x1a", "t1"], k=2)
    return lines + [trailer] * choice([0, 1, 1, 1, 2])


def _generate_roster_file(rng: Random) -> tuple:
    choice = rng.choice
    header = choice(["Provider #;Full Name;City", "City;FTE %;Provider #"])
    lines = ["", header, header, '1;"Zoë; €";x\x0cy', " ", "2;é;� \x85;extra"]
    text = "".join(
        line + choice(["\n", "\r\n", "\r"]) for line in lines[: rng.randint(0, 9)]
    )
    codec = choice(["utf-8", "utf-8", "latin-1", "cp1252", "utf-16-be", "utf-16-le"])
    content = (choice(["", "﻿"]) + text + choice(["", "3;last"])).encode(
        codec, "ignore"
    )
    content += choice([b"", b"", b"", b"\x81", b"\xe2\x82"])
    charset_by_codec = {
        "utf-8": choice([None, "utf-8"]),
        "latin-1": "ISO-8859-1",
        "cp1252": "WINDOWS-1252",
    }
    charset = choice(
        [charset_by_codec.get(codec, "UTF-16")] * 9 + ["UTF-8", "utf8", "", "UTF-16LE"]
    )
    compressed = gzip.compress(content)
    name, content = choice(
        [("a.csv", content)] * 5
        + [
            ("a.gz", data)
            for data in (compressed, compressed * 2, compressed[:-3], content, b"")
        ]
    )
    return name, charset, choice([None, None, -1, 0, 2, 50]), content


def _generate_workbooks(rng: Random) -> list[bytes]:
    choice = rng.choice
    edge_cases = [None, "", " ", True, RawCell("e", "<v>#N/A</v>")]
    edge_cases += [RawCell("str", "<f>A1</f><v>made</v>"), 1e21, 1e-7]
    edge_cases += [
        RawCell("inlineStr", "<is><r><t>rich </t></r><r><t>text</t></r></is>"),
        Styled(0.075, 9),
    ]
    columns = {
        "Provider #": [7000000001, "7000000001", 7000000002, None],
        "Proc. Code": ["A1", "A1", Styled(420, "00000"), ""],
        "Effective-Date": [
            Styled(n, choice([14, 22, "d\\-mmm"])) for n in (43830, 45292, 45321.999999)
        ]
        + ["01-31-2024 23:59:59", "01-31-2024 24:00:00", "02-30-2024 00:00:00"],
        "Rate (USD)": [
            Styled(1234.505, 4),
            Styled(-2.675, 2),
            12.5,
            " 1, 0.5 ",
            "n/a",
            1.234,
        ],
        "Remark": edge_cases,
        "": edge_cases,
    }
    workbooks = [b"", b"no workbook", build_workbook({"Empty": {}})]
    for _ in range(10):
        labels = rng.sample(list(columns), choice([4, 6, 6, 6]))
        rate_count = choice([0, 15, 25])
        rates = [labels] + [
            [choice(columns[label]) for label in labels] for _ in range(rate_count)
        ]
        sites = [["Site #", "Beds", None, "Beds"]]
        sites += [rng.choices(edge_cases, k=choice([0, 3, 8])) for _ in range(36)]
        contacts = [["x", "Contact Name", "Ext. #"]] + [
            rng.choices(edge_cases, k=5) for _ in range(6)
        ]
        sheets = {
            "Rates": rows_to_cells(rates, top=choice([1, 3])),
            choice(["Site List", "Site List", "site list"]): rows_to_cells(
                sites, "B", 3
            )
            | {"A5": 1, "AAB9": 2},
            "Summary": rows_to_cells(contacts, "C", 2),
        }
        tables = {"Summary": (choice(["ContactList", "ContactList", "Other"]), "D2:F7")}
        workbooks.append(build_workbook(sheets, tables, date_1904=rng.random() < 0.3))
    return [*workbooks, workbooks[-1], workbooks[-1][:200]]


def _generate_provider(rng: Random, provider_id: int) -> tuple:
    choice = rng.choice
    parent_overrides = {0: 0, 1: 2, 2: 3, 3: 1, 4: None}
    parent_id = (
        provider_id - 1
        if 4 < provider_id < 45
        else choice([None, 999, 1, 44, 44, 60, 70])
    )
    return (
        provider_id,
        choice([None, " 7000000002", *PROVIDERS[6:14]]),
        choice([None, "", " padded ", "Zoë 😀"]),
        choice(LABELS),
        choice([None, "QA"]),
        parent_overrides.get(provider_id, parent_id),
        choice([None, True, False]),
        choice([None, -(2**31), 2**31 - 1]),
        choice([None, 0.1, -1e300]),
        choice([None, Decimal("-9999999999.99"), Decimal("1.50")]),
        choice([*DAYS, date(1, 1, 1), date(9999, 12, 31)]),
        choice([None, *TIMES]),
        choice(
            [
                None,
                "",
                " QA 0000000001",
                "é😀\t " + "0123456789" * 4,
                "QA  " + "x" * 29 + "\xa0",
            ]
        ),
    )


def _generate_payment(rng: Random, payment_id: int) -> tuple:
    choice = rng.choice
    return (
        payment_id,
        choice([None, 1, 1, 1, 2, 3, 7, 50, -(2**63), 2**63 - 1]),
        choice([None, "C99", *CLAIM_COLUMNS["Claim #"][10:]]),
        choice([None, *map(Decimal, PAID_AMOUNTS)]),
        choice([None, "", "check "]),
        choice([*DAYS, date(2024, 6, 30), date(2024, 10, 1)]),
        choice([None, *TIMES]),
        choice([None, None, None, "", " two\nlines ", "é" * 4000]),
    )
