"""Tests for reading files, API responses and directory listings."""

import gzip
import os
from datetime import datetime
from decimal import Decimal

import pytest

from fundloom.session import settings
from fundloom.sources import delimited
from fundloom.sources.delimited import Field, Layout
from fundloom.sources.lines import read_lines
from fundloom.sources.listing import list_files, build_manifest
from fundloom.sources.responses import flatten_records, parse_responses
from fundloom.sources.tables import SCHEMAS, read_table, table_path
from tests.support import create_df, collect_rows, collect_values, write_file

TINY_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "512",
    "spark.sql.files.openCostInBytes": "1",
}


def create_lines_df(spark, **files):
    return create_df(
        spark,
        "feed_lines",
        [(path, *line) for path, texts in files.items() for line in enumerate(texts)],
    )


@pytest.mark.parametrize("name", SCHEMAS)
def test_declared_schemas_match_parquet_schemas(spark, sample_books, name):
    assert (
        read_table(spark, sample_books, name).dtypes
        == spark.read.parquet(table_path(sample_books, name)).dtypes
    )


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    texts = [f"line {number}" if number % 7 else "" for number in range(900)]
    folder = tmp_path / "in [box]"
    write_file(folder, "ü %41+{a}.txt", *texts)
    (folder / "windows.txt").write_bytes(b"\xef\xbb\xbfone\r\nt\rwo\r\nlast")
    (folder / "packed.txt.gz").write_bytes(gzip.compress(b"zipped\n"))
    with settings(spark, TINY_SPLITS_CONF):
        lines = collect_rows(read_lines(spark, str(folder)))
    assert lines == [
        ("packed.txt.gz", 0, "zipped"),
        *(("windows.txt", *line) for line in enumerate(["one", "t\rwo", "last"])),
        *(("ü %41+{a}.txt", *line) for line in enumerate(texts)),
    ]


def test_part_files_are_read_as_one_logical_file(spark, tmp_path):
    header = ["title " * 200, "names"]
    for part_number, records in enumerate([[], ["a", "b"], [], ["c"]]):
        write_file(tmp_path / "input.csv", f"part-{part_number:05d}", *header, *records)
    with settings(spark, TINY_SPLITS_CONF):
        lines_df = read_lines(spark, str(tmp_path), header_lines=2)
    assert collect_rows(lines_df) == [
        ("input.csv", *line) for line in enumerate([*header, "a", "b", "c"])
    ]


def test_quoted_newlines_do_not_split_records(spark, tmp_path):
    records = ['1,"a\n\n""b""\r\nc"', '2,"d\n","\ne"', "3,plain", '4,""""'] * 60
    write_file(tmp_path, "input.csv", *records)
    with settings(spark, TINY_SPLITS_CONF):
        lines_df = read_lines(spark, str(tmp_path), multiline=True)
    assert [
        text for _, text in collect_rows(lines_df, "line_no", "line_text")
    ] == records


def test_parses_all_declared_types(spark):
    types = [
        "String",
        "integer",
        "largeinteger",
        "float",
        "largefloat",
        "category",
        "datetime",
        "decimal(5,2)",
    ]
    layout = Layout(
        [Field(f"c{n}", name) for n, name in enumerate(types)],
        "\t",
        0,
        date_formats=["dd.MM.yyyy"],
    )
    lines_df = create_lines_df(
        spark,
        f=[
            "NA\t1\t4294967296\t0.5\t-2\tx\t31.01.2024\t1.25",
            "\t4294967296",
            "a\t\t\t\t\t\tsoon",
        ],
    )
    records_df = delimited.parse_records(lines_df, layout, audit=True).drop("file_path")
    assert [dtype for _, dtype in records_df.dtypes[1:-1]] == [
        "string",
        "int",
        "bigint",
        "float",
        "double",
        "string",
        "timestamp_ntz",
        "decimal(5,2)",
    ]
    assert collect_rows(records_df) == [
        (
            0,
            "NA",
            1,
            4294967296,
            0.5,
            -2.0,
            "x",
            datetime(2024, 1, 31),
            Decimal("1.25"),
            False,
        ),
        (1, *[None] * 8, True),
        (2, "a", *[None] * 7, False),
    ]


@pytest.mark.parametrize("name", ["text", "Integer64", "a int, b int", ""])
def test_unknown_type_is_rejected(spark, name):
    with pytest.raises(ValueError, match="Unknown type"):
        delimited.parse_records(create_lines_df(spark), Layout([Field("a", name)]))


def test_overflow_falls_back_to_text_only_for_affected_file(spark):
    layout = Layout([Field("n", "integer"), Field("day", "datetime")], header_lines=0)
    lines_df = create_lines_df(
        spark, big=["01,2024-01-02", "2147483648"], small=["01", "word"]
    )
    assert collect_rows(
        delimited.parse_with_text_fallback(lines_df, layout),
        "file_path",
        "line_no",
        "n",
        "n_text",
        "day",
    ) == [
        ("big", 0, None, "01", datetime(2024, 1, 2)),
        ("big", 1, None, "2147483648", None),
        ("small", 0, 1, None, None),
        ("small", 1, None, None, None),
    ]


def test_schema_is_inferred_across_files(spark):
    lines_df = create_lines_df(
        spark, one=["a,b,c,d", "1,2,3,"], two=["a,b,c,d,e", "1,2.5,x,4"]
    )
    inferred_fields = delimited.discover_fields(lines_df, Layout(), infer=True)
    assert [field.type for field in inferred_fields] == [
        "largeinteger",
        "largefloat",
        "String",
        "largeinteger",
        "String",
    ]
    assert delimited.discover_fields(lines_df, Layout()) == delimited.make_text_fields(
        *"abcde"
    )
    assert delimited.discover_fields(
        lines_df, Layout(header_lines=0)
    ) == delimited.make_text_fields(*"01234")


def test_nested_structs_are_flattened_recursively(spark):
    body = '{"data": [7, {"a": {"b": {"c": {"d": 1}}, "flag": true}, "tags": ["x"]}, {"a": {"b": {"c": {"d": "1"}}}}]}'
    schema = "a struct<b: struct<c: struct<d: int>>, flag: boolean>, tags array<string>"
    records_df = flatten_records(create_df(spark, "body string", [(body,)]), schema)
    assert records_df.columns == ["record_no", "a.b.c.d", "a.flag", "tags"]
    assert collect_rows(records_df) == [(1, 1, True, ["x"]), (2, None, None, None)]


def test_malformed_responses_include_reason(spark):
    bodies = [
        None,
        '{"data": [',
        '{"data": []} x',
        '{"status": "down"}',
        '{"data": {}}',
        '{"data": []}',
    ]
    _, malformed_df = parse_responses(
        create_df(spark, "n int, body string", enumerate(bodies)), "k string"
    )
    reasons = [
        "No body",
        "Invalid JSON",
        "Invalid JSON",
        "No data array",
        "No data array",
    ]
    assert collect_rows(malformed_df, "n", "reason") == list(enumerate(reasons))


def test_builds_manifest_from_directory_listing(spark, tmp_path):
    for name in ("fx_dev_20240102.csv", "fx_dev_20240102xcsv", "other_1.csv"):
        write_file(tmp_path, f"exchange/app/input/{name}", "content")
    os.utime(tmp_path / "exchange/app/input/fx_dev_20240102.csv", (86_400, 86_400))
    files_df = list_files(spark, str(tmp_path))
    manifest_df = build_manifest(
        files_df, "exchange/", "/input/", "fx_[env]_[datetime].csv"
    )
    assert collect_rows(manifest_df, "app", "job", "last_modified") == [
        ("app", "fx_dev", datetime(1970, 1, 2))
    ]
    assert collect_values(build_manifest(files_df, keyword="other"), "file_path") == [
        "exchange/app/input/other_1.csv"
    ]


def test_body_must_be_single_json_value_and_may_have_duplicate_keys(spark):
    bodies = [
        '{"data":[{"k":"spliced"}]},"status":"OK"',
        '{"data":[{"k":"spliced"}]}],"more":[1',
        '{"data":[{"k":"two"}]},{"data":[]}',
        '{"data":[{"k":"a","extra":1,"extra":2},{"k":"b"}],"seal":{}}',
        '[{"data":[{"k":"nested"}]}]',
    ]
    records_df, malformed_df = parse_responses(
        create_df(spark, "n int, body string", enumerate(bodies)), "k string"
    )
    assert collect_rows(records_df) == [(3, 0, "a"), (3, 1, "b")]
    assert collect_rows(malformed_df, "n", "reason") == [
        *((n, "Invalid JSON") for n in range(3)),
        (4, "No data array"),
    ]


def test_stray_quote_drops_no_records_and_unclosed_quote_is_flagged(spark, tmp_path):
    stray_quote_records = [
        '0;5" pipe',
        '1;"a\nb;"',
        '2;x,"y',
        *(f"{number};plain" for number in range(3, 200)),
    ]
    write_file(tmp_path, "stray.csv", *stray_quote_records)
    write_file(tmp_path, "unclosed.csv", '0;"a\nb"', '1;"never closed', "2;plain")
    lines_df = read_lines(spark, str(tmp_path), multiline=True, separator=";")
    assert [
        text
        for _, text in collect_rows(
            lines_df.filter("file_path = 'stray.csv'"), "line_no", "line_text"
        )
    ] == stray_quote_records
    layout = Layout(
        [Field("n", "integer"), Field("k")], ";", header_lines=0, multiline=True
    )
    unclosed_df = delimited.parse_records(
        lines_df.filter("file_path = 'unclosed.csv'"), layout, audit=True
    )
    assert collect_rows(unclosed_df, "n", "unreadable") == [
        (0, False),
        (1, True),
        (2, False),
    ]


@pytest.mark.parametrize("header", [[], [""], ["n"]])
def test_record_index_is_contiguous_across_splits_part_files_and_empty_lines(
    spark, tmp_path, header
):
    for part in range(3):
        numbers = range(part * 300, part * 300 + 300)
        lines = [
            line
            for number in numbers
            for line in [str(number), "", "\r"][: 1 + number % 3]
        ]
        write_file(tmp_path, f"input.csv/part-{part}", *header, *lines)
    layout = Layout([Field("n", "integer")], header_lines=len(header))
    with settings(spark, TINY_SPLITS_CONF):
        lines = read_lines(
            spark, str(tmp_path), header_lines=len(header), count_records=True
        )
    assert collect_rows(
        delimited.parse_records(lines, layout, index="place"), "place", "n"
    ) == [(n, n) for n in range(900)]
