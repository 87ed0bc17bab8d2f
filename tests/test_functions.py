"""Tests that check column expressions against Python reference implementations."""

import csv
import io
import itertools
import random
from datetime import datetime
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from pyspark.sql.functions import col, lit, struct, transform

from fundloom.functions import dates, fields, numbers, paths, text
from fundloom.monitoring.queries import decoded_scripts
from fundloom.session import settings
from fundloom.sources.delimited import DATE_FORMATS
from tests.support import create_df, sort_rows, collect_rows, run_sql


def evaluate(spark, expression, inputs, data_type="string"):
    df = create_df(spark, f"value {data_type}", [(value,) for value in inputs])
    return [row[0] for row in df.select(expression(col("value"))).collect()]


def decode_in_python(content):
    for encoding in ("ascii", "utf-8", "utf-16"):
        missing_bom = encoding == "utf-16" and content[:2] not in (
            b"\xff\xfe",
            b"\xfe\xff",
        )
        try:
            return encoding, content.decode("utf-16-le" if missing_bom else encoding)
        except UnicodeDecodeError:
            continue
    return None, None


@pytest.mark.parametrize("separator", [",", "|", "\t", " ", "."])
def test_split_fields_round_trips_csv_writer_output(spark, separator):
    rng = random.Random(1)
    records = [
        [
            "".join(rng.choices(f'ab"{separator} \\\né', k=rng.randrange(5)))
            for _ in range(width)
        ]
        for width in rng.choices(range(1, 6), k=500)
    ] + [['"' * 50_000, "x" * 50_000]]

    def to_csv_line(record):
        buffer = io.StringIO()
        csv.writer(buffer, delimiter=separator, lineterminator="\n").writerow(record)
        return buffer.getvalue()[:-1]

    def parse_line(line):
        return transform(fields.split_fields(line, separator), fields.unquote)

    assert evaluate(spark, parse_line, map(to_csv_line, records)) == records


def test_split_fields_supports_multichar_separators_and_literal_quotes(spark):
    assert evaluate(
        spark, lambda line: fields.split_fields(line, "||"), ['a|b||"c||d"||']
    ) == [["a|b", '"c||d"', ""]]
    assert evaluate(
        spark, lambda line: fields.split_fields(line, ",", quoted=False), ['"a,b"']
    ) == [['"a', 'b"']]


def test_decoding_matches_python_on_all_short_sequences_of_edge_case_bytes(spark):
    edge_case_bytes = b"\x00A\x80\xa9\xc3\xd8\xdc\xed\xfe\xff"
    contents = [
        bytes(sequence)
        for size in range(5)
        for sequence in itertools.product(edge_case_bytes, repeat=size)
    ]

    def decode(content):
        return struct(
            text.detect_encoding(content),
            text.decode_text(content, text.detect_encoding(content)),
        )

    assert list(map(tuple, evaluate(spark, decode, contents, "binary"))) == list(
        map(decode_in_python, contents)
    )


def test_stored_scripts_are_fully_decoded(spark, books):
    _, files = run_sql(
        books, "SELECT file_path, content FROM stored_files WHERE content IS NOT NULL"
    )
    assert collect_rows(decoded_scripts(spark, books)) == sort_rows(
        (path, *decode_in_python(data)) for path, data in files
    )


def test_percentage_rounds_half_up_without_double_rounding(spark):
    pairs = [
        ("1.00", "200000.00"),
        ("-1.00", "200000.00"),
        ("1.00", "200000.01"),
        ("-3.00", "-7.00"),
        ("0", "-1"),
    ]
    pairs += [("9999999999999999.99", "0.01"), ("12345.67", "9999999999999999.99")]
    pairs = [(Decimal(value), Decimal(total)) for value, total in pairs]
    undefined_pairs = [(Decimal(1), Decimal(0)), (None, Decimal(1))]
    df = create_df(
        spark, "value decimal(28,2), total decimal(38,2)", pairs + undefined_pairs
    )
    result = [
        row[0]
        for row in df.select(
            numbers.percentage(col("value"), col("total"), 3)
        ).collect()
    ]
    expected = [
        Context(60).divide(100 * value, total).quantize(Decimal("0.001"), ROUND_HALF_UP)
        for value, total in pairs
    ]
    assert result == [*expected, None, None]


def test_parse_number_returns_null_for_malformed_or_overflowing_values(spark):
    inputs = ["-007", "2147483648", "+1", " 1", "1\n", "1.0", "1e3", "١", "", None]
    parsed = evaluate(
        spark,
        lambda value: numbers.parse_number(value, numbers.INTEGER_PATTERN, "int"),
        inputs,
    )
    assert parsed == [-7] + [None] * 9


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_parse_timestamp_is_strict_in_any_time_zone(spark, zone):
    cases = {
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-02-29": datetime(2024, 2, 29),
        "05-jAN-2024": datetime(2024, 1, 5),
        **dict.fromkeys(
            [
                "2023-02-29",
                "2024-1-5",
                "0000-01-01",
                "2024-01-05 ",
                "2024-01-05 24:00:00",
                "05-Foo-2024",
            ]
        ),
    }
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        assert evaluate(
            spark, lambda value: dates.parse_timestamp(value, DATE_FORMATS), cases
        ) == list(cases.values())


def test_parse_timestamp_supports_custom_formats(spark):
    formats = ["d/M/yy h:mm a", "yyyy-MM-dd'T'HH:mm[:ss]", "d MMMM yyyy"]
    inputs = [
        "5/1/24 3:07 PM",
        "2024-01-05T15:07",
        "2024-01-05T15:07:00",
        "5 January 2024",
    ]
    parsed = evaluate(
        spark, lambda value: dates.parse_timestamp(value, formats), inputs
    )
    assert parsed == [datetime(2024, 1, 5, 15, 7)] * 3 + [datetime(2024, 1, 5)]


def test_fill_template_escapes_values_without_expanding_them(spark):
    df = create_df(spark, "`a.b` string, n int", [("<${1}> &amp;\n%s", None)])
    rendered = text.fill_template("<x>\r\n${0}|${n}|${a.b}\n</x>100%", df.columns)
    escaped = "&lt;${1}&gt; &amp;amp;\n%s"
    assert df.select(rendered).first()[0] == f"<x>{escaped}||{escaped}</x>100%"
    with pytest.raises(ValueError, match="no column 2"):
        text.fill_template("${2}", df.columns)


def test_concat_keeps_separator_for_nulls_and_leading_zeros_are_stripped(spark):
    assert evaluate(
        spark,
        lambda issue: text.concat_null_as_empty(" ", lit("A"), issue),
        ["B", None],
    ) == ["A B", "A "]
    assert evaluate(spark, text.strip_leading_zeros, ["0012300", "0000000", None]) == [
        "12300",
        None,
        None,
    ]


def test_extracts_path_fields(spark):
    def parse_path(path):
        extractors = (
            paths.app_of,
            paths.folder_of,
            paths.job_of,
            paths.extension_of,
            paths.staged_at,
        )
        return struct(*(extract(path) for extract in extractors))

    staged_at = datetime(2024, 1, 2, 3, 4, 5, 6)
    cases = {
        "x/app/input/app_fx.spot_2024-01-02-03-04-05-000006.csv": (
            "app",
            "x/app/input",
            "app_fx.spot",
            "csv",
            staged_at,
        ),
        "x/a_b.c/readme": ("a_b.c", "x/a_b.c", "", None, None),
        "job_2024-01-02-03-04-05-6.": (None, "", "job", "", None),
    }
    assert list(map(tuple, evaluate(spark, parse_path, cases))) == list(cases.values())
