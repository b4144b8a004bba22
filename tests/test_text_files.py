"""Test delimited and fixed-width sources against files on disk."""

import gzip
import zlib

import pytest

from loadbay import (
    DefinitionError,
    DelimitedSource,
    FixedWidthSource,
    LoadError,
    read_source,
)
from loadbay.operators.joins import MAX_BROADCAST_BYTES_KEY
from loadbay.sources import delimited, layouts
from loadbay.sources.files import list_files
from loadbay.sources.reader import read_files
from tests.support.compare import assert_rows, get_query_plan


@pytest.fixture
def read(spark, tmp_path):
    def write_and_read(source, files, inputs=("",)):
        for name, content in files.items():
            (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / name).write_bytes(
                content.encode() if isinstance(content, str) else content
            )
        return read_source(spark, source, [f"{tmp_path}/{path}" for path in inputs])

    return write_and_read


def test_ragged_lines_are_padded_or_truncated(read):
    df = read(DelimitedSource(), {"a.csv": "\n \nA,B\n1\n\n1,2,3\nA,B\n"}).table()
    assert df.columns == ["a", "b"]
    assert_rows(df, [("1", None), ("1", "2"), ("A", "B")])


def test_columns_are_aligned_by_header_across_files(read):
    files = {
        "1.csv": "Cust #,Name\n1,x",
        "2.csv": "NAME,CUST#,`New`\ny,2,z",
        "3.csv": "Only",
        "4": "",
    }
    extract = read(DelimitedSource(), files)
    assert sorted(extract.columns) == ["`new`", "cust_num", "name", "only"]
    assert_rows(
        extract.select("cust_num", "name", "`new`"), [("1", "x", None), ("2", "y", "z")]
    )


def test_header_names_do_not_collide_with_internal_columns(read):
    df = read(
        DelimitedSource(), {"a": "file_id,fields,places,_line_no\n1,2,3,4"}
    ).table()
    assert df.columns == ["file_id", "fields", "places", "line_no"]
    assert_rows(df, [("1", "2", "3", "4")])


def test_headerless_file_column_count_is_inferred_from_first_line(read):
    df = read(
        DelimitedSource("||", False), {"a": "1||2\n3||4||lost", "b": "5||6|7||8"}
    ).table()
    assert df.columns == ["c0", "c1", "c2"]
    assert_rows(df, [("1", "2", None), ("3", "4", None), ("5", "6|7", "8")])


def test_lines_are_numbered_only_when_skipping_is_required(read):
    files = {"a": "banner\n\n1,2"}
    assert "Python" not in get_query_plan(
        read(DelimitedSource(has_header=False), files).table()
    )
    assert "Python" not in get_query_plan(
        read(FixedWidthSource((("a", 1),)), files).table()
    )
    assert_rows(
        read(DelimitedSource(has_header=False, skip_lines=1), files).table(),
        [("1", "2")],
    )


@pytest.mark.parametrize(
    ("delimiter", "separator"),
    [(r"\t", "\t"), (r"\\t", r"\t"), (r"\u0000", "\0"), ("\\", "\\")],
)
def test_delimiter_supports_escape_sequences(read, delimiter, separator):
    df = read(
        DelimitedSource(delimiter), {"a": f"A{separator}B\n1{separator} 2"}
    ).table()
    assert_rows(df.select("a", "b"), [("1", "2")])


@pytest.mark.parametrize("block_bytes", [7, 64, 1 << 27])
def test_preamble_is_skipped_per_file_for_any_split_size(read, configure, block_bytes):
    configure({"spark.sql.files.maxPartitionBytes": block_bytes})
    text = 'REPORT "\n\nN,M\n\nN,M\n' + "".join(f"{n},x\n" for n in range(20)) + "N,M\n"
    files = {
        "a.csv": text,
        "b.csv": text.replace("\n", "\r\n"),
        "c.csv": "banner\nonly",
    }
    expected = [(str(n), "x") for n in range(20)] + [("N", "M")]
    assert_rows(read(DelimitedSource(skip_lines=3), files).table(), expected * 2)


def test_large_file_is_split_into_multiple_partitions(read, configure):
    configure({"spark.sql.files.maxPartitionBytes": 100_000})
    text = "banner\nN\n" + "".join(f"{n}\n" for n in range(100_000))
    df = read(DelimitedSource(skip_lines=1), {"big.csv": text}).table()
    assert df.rdd.getNumPartitions() > 5
    assert_rows(df, [(str(n),) for n in range(100_000)])


@pytest.mark.parametrize("limit", [0, 700])
def test_rows_are_unchanged_when_headers_exceed_broadcast_limit(read, configure, limit):
    configure({MAX_BROADCAST_BYTES_KEY: limit})
    files = {f"{n}.csv": f"B,A\n{n},y" for n in range(9)} | {
        "hot.csv": "A,B\n" + "x,1\n" * 500
    }
    expected = [("y", str(n)) for n in range(9)] + [("x", "1")] * 500
    assert_rows(read(DelimitedSource(), files).select("a", "b"), expected)


def test_overlapping_paths_directories_and_globs_are_deduplicated(read):
    files = {
        "in/a [1]%20.csv": "N\n1",
        "in/b.csv.gz": gzip.compress(b"N\n2"),
        "c.csv": "N\n3",
        "d": "N\n4",
    }
    df = read(DelimitedSource(), files, ["in", "*.csv", "c.csv", "in/b.csv.gz"]).table()
    assert_rows(df, [("1",), ("2",), ("3",)])


@pytest.mark.parametrize(
    ("encoding", "word"),
    [
        ("UTF-8", "é😀"),
        ("ISO-8859-1", "é\x85ÿ"),
        ("windows-1252", "é€…"),
        ("KOI8-R", "да"),
        ("UTF-16", "é😀Ċ"),
        ("UTF-32BE", "é😀"),
        ("Shift_JIS", "表示"),
        ("IBM037", "é"),
    ],
)
def test_delimited_with_preamble_and_encoding(read, encoding, word):
    content = f"banner\r\n{word};N\r\n{word};1\r\n".encode(encoding)
    df = read(DelimitedSource(";", True, encoding, 1), {"a.csv": content}).table()
    assert df.columns == [word.lower(), "n"]
    assert_rows(df, [(word, "1")])


def test_large_compressed_file_preserves_lines_across_chunks(read):
    text = "banner\r\nN;Note\r\n" + "".join(f"{n};😀é\r\n" for n in range(60_000))
    files = {"a.csv.gz": gzip.compress(text.encode("UTF-16"))}
    extract = read(DelimitedSource(";", True, "UTF-16", 1), files)
    expected = [(n + 2, str(n), "😀é") for n in range(60_000)]
    assert_rows(extract.select("_line_no", "n", "note"), expected)


def test_bom_is_stripped_and_invalid_bytes_are_replaced(read):
    # The Latin-1 byte, invalid in UTF-8, is synthetic test data.
    df = read(DelimitedSource(), {"a.csv": b"\xef\xbb\xbfA\ncaf\xe9"}).table()
    assert df.columns == ["a"]
    assert_rows(df, [("caf�",)])


def test_unknown_encoding_raises_error(read):
    with pytest.raises(LoadError, match="unknown encoding"):
        read(DelimitedSource(encoding="PC-LOCAL"), {"a.csv": "A"})


def test_exceeding_column_limit_raises_error_listing_files(read, configure):
    configure({layouts.MAX_COLUMNS_SETTING: 3})
    with pytest.raises(
        LoadError, match=r"over 3 columns.*maxColumns.*/b\.csv, .*/a\.csv"
    ):
        read(DelimitedSource(), {"a.csv": "A,B", "b.csv": "C,D,E"})


def test_headers_are_found_without_full_scan(read, configure, monkeypatch):
    monkeypatch.delattr(delimited, "file_headers")
    configure({"spark.sql.files.maxPartitionBytes": 5000})
    text = "banner\r" * 3000 + "\n \n" * 2000 + "N\n1\nN\n"
    df = read(DelimitedSource(skip_lines=3000), {"a.csv": text}).table()
    plan = get_query_plan(df)
    assert plan.count("FileScan text") == 1 and "Sort" not in plan
    assert_rows(df, [("1",), ("N",)])


def test_header_detection_falls_back_to_scan_for_spark_only_codecs(read):
    files = {"a.csv.deflate": zlib.compress(b"x\nA\n1"), "b.csv": "x\nB,A\ny,2"}
    assert_rows(
        read(DelimitedSource(skip_lines=1), files).select("a"), [("1",), ("2",)]
    )


@pytest.mark.parametrize(
    "source", [DelimitedSource(",", False), FixedWidthSource((("c0", 9),))]
)
def test_corrupt_gzip_is_reported_and_skipped(read, source):
    # The corrupt files are synthetic test data.
    compressed = gzip.compress("".join(f"{n}\n" for n in range(100_000)).encode())
    files = {
        "cut off.gz": compressed[:-500],
        "plain.gz": "7",
        "ok.gz": gzip.compress(b"1"),
        "b": "2",
    }
    extract = read(source, files)
    assert_rows(extract.table(), [("1",), ("2",)])
    unread_df = extract.unread.selectExpr(
        "substring_index(file_id, '/', -1)", "problem"
    )
    assert_rows(
        unread_df, [("cut%20off.gz", "broken_gzip"), ("plain.gz", "broken_gzip")]
    )


def test_partition_columns_are_discovered_below_input_path(read):
    files = {
        "run=1/State=CA/Zip-Code=007/a.csv": "A,State\n1,lost",
        "run=1/State=N%2FY 5%25+/Zip-Code=__HIVE_DEFAULT_PARTITION__/x=y.csv": "A\n2",
        "run=1/loose/a.csv": "A\n3",
    }
    df = read(DelimitedSource(), files, ["run=*"]).table()
    assert df.columns == ["a", "state", "zip_code"]
    assert_rows(df, [("1", "CA", "007"), ("2", "N/Y 5%+", None), ("3", None, None)])


def test_reads_listed_files_with_special_characters_in_names(spark, tmp_path):
    for n, name in enumerate(["a [1]%20{x,y}*.csv", "a 1%20x.csv"]):
        (tmp_path / name).write_text(f"N\n{n}")
    selected_files_df = list_files(spark, [str(tmp_path)]).filter("file_id LIKE '%*%'")
    assert_rows(read_files(selected_files_df, DelimitedSource()).table(), [("0",)])


def test_fixed_width_keeps_blank_and_short_lines(read):
    source = FixedWidthSource((("Plan #", 5), ("Code", 4)))
    df = read(source, {"a.dat": "ab  \tcd12lost\nx\n\n"}).table()
    assert df.columns == ["plan_num", "code"]
    assert_rows(df, [("ab", "cd12"), ("x", ""), ("", "")])


@pytest.mark.parametrize("encoding", ["ISO-8859-1", "UTF-16"])
def test_fixed_width_with_preamble_and_encoding(read, encoding):
    source = FixedWidthSource((("a", 2), ("b", 2)), encoding, skip_lines=2)
    files = {"1": "\nbanner\nééxy".encode(encoding), "2": "banner".encode(encoding)}
    assert_rows(read(source, files).table(), [("éé", "xy")])


@pytest.mark.parametrize("columns", [(), (("a", 0),), (("a", 1), ("b", -1))])
def test_non_positive_width_is_rejected(columns):
    with pytest.raises(DefinitionError):
        FixedWidthSource(columns)
