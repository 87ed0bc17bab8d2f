"""Parse delimited lines into typed records, by position, by header name, or with per-file type inference."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bool_and,
    coalesce,
    col,
    explode_outer,
    get,
    is_valid_utf8,
    lit,
    posexplode,
    size,
    transform,
    when,
    zeroifnull,
)

from fundloom.datatypes import spark_type
from fundloom.functions.dates import parse_timestamp
from fundloom.functions.fields import (
    has_unclosed_quote,
    null_if_token,
    split_fields,
    unquote,
)
from fundloom.functions.names import column, quoted
from fundloom.functions.numbers import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    parse_number,
    strip_redundant_zeros,
)
from fundloom.functions.text import is_full_match
from fundloom.operators.joins import join_null_safe
from fundloom.session import materialize
from fundloom.sources.lines import RECORD_NO_COL, with_file_row_index

# Tokens that pandas, and therefore many feeds, treat as missing values.
STANDARD_NULL_TOKENS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "n/a",
    "nan",
    "null",
)
DATE_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd", "dd-MMM-yyyy")
NUMBER_PATTERNS = {
    "integer": INTEGER_PATTERN,
    "largeinteger": INTEGER_PATTERN,
    "float": DECIMAL_PATTERN,
    "largefloat": DECIMAL_PATTERN,
}

_FIELDS_COL = "_fields"


@dataclass(frozen=True)
class Field:
    """A feed column. `source` is its name in the header, and `pattern` is a regex that its raw value must match."""

    name: str
    type: str = "String"
    source: str | None = None
    pattern: str | None = None


@dataclass(frozen=True)
class Layout:
    """A feed's file format. Records are the non-empty lines after the `header_lines`; fields are not trimmed.

    Fields are resolved by position or, with `by_name`, by their name in each file's last header line.
    """

    fields: Sequence[Field] = ()
    separator: str = ","
    header_lines: int = 1
    by_name: bool = False
    quoted: bool = True
    multiline: bool = False
    null_tokens: Sequence[str] = ()
    date_formats: Sequence[str] = DATE_FORMATS

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]


def make_text_fields(*names: str) -> tuple[Field, ...]:
    return tuple(Field(name) for name in names)


def make_numbered_fields(count: int) -> tuple[Field, ...]:
    """Return string fields named '0' to 'count - 1' for a headerless file."""
    return make_text_fields(*map(str, range(count)))


def filter_data_lines(lines: DataFrame, header_lines: Column | int = 1) -> DataFrame:
    return lines.where((col("line_no") >= header_lines) & (col("line_text") != ""))


def parse_records(
    lines: DataFrame, layout: Layout, *, index: str | None = None, audit: bool = False
) -> DataFrame:
    """Return one row per record with `file_path`, `line_no` and the typed fields. Unparseable fields are null.

    `index` names an extra column for the record's 0-based index within its file. `audit` adds `unreadable`, which is
    true if the record is malformed or has a non-date value that is invalid for its type.
    """
    return _cast_columns(
        _parse_text_columns(
            _with_record_index(lines, layout, index),
            _filter_header_lines(lines, layout),
            layout,
        ),
        layout,
        audit,
    )


def parse_with_header_row(
    lines: DataFrame, layout: Layout, header_row: int, index: str
) -> DataFrame:
    """Like `parse_records`, for files whose header is at the 0-based index `header_row` among the non-empty lines."""
    indexed_df = with_file_row_index(filter_data_lines(lines, 0), index)
    row_index = col(index)
    records_df = indexed_df.where(row_index > header_row).withColumn(
        index, row_index - header_row - 1
    )
    return _cast_columns(
        _parse_text_columns(
            records_df, indexed_df.where(row_index == header_row), layout
        ),
        layout,
        audit=False,
    )


def skip_preamble_lines(lines: DataFrame, header_row: int) -> DataFrame:
    """Drop empty lines, skip the first `header_row` remaining lines of each file, and renumber the rest from 0."""
    indexed_df = with_file_row_index(
        filter_data_lines(lines.drop(RECORD_NO_COL), 0), "place"
    ).where(col("place") >= header_row)
    return materialize(
        indexed_df.withColumn("line_no", col("place") - header_row).drop("place"),
        bulk=True,
    )


def parse_with_text_fallback(lines: DataFrame, layout: Layout) -> DataFrame:
    """Like `parse_records`, but keep all of a file's numeric fields as strings if any integer overflows its type.

    `as_text` flags the records of such files. Each numeric field gets a second column, `<name>_text`, and only one of
    the two is populated. Dates are parsed either way.
    """
    raw_df = _parse_text_columns(
        filter_data_lines(lines, layout.header_lines),
        _filter_header_lines(lines, layout),
        layout,
    )
    return _cast_with_overflow_fallback(raw_df, lines, layout, audit=False)


def parse_numbers_as_text(
    lines: DataFrame, layout: Layout, *, index: str | None, audit: bool
) -> DataFrame:
    """Like `parse_records`, but return numbers as strings: normalized, or verbatim in files with an integer overflow."""
    raw_df = _parse_text_columns(
        _with_record_index(lines, layout, index),
        _filter_header_lines(lines, layout),
        layout,
    )
    numeric_patterns = {
        field.name: NUMBER_PATTERNS[field.type]
        for field in layout.fields
        if field.type in NUMBER_PATTERNS
    }
    normalized_cols = {
        f"{name}_short": strip_redundant_zeros(
            column(name), with_decimal=pattern == DECIMAL_PATTERN
        )
        for name, pattern in numeric_patterns.items()
    }
    output_cols = {
        name: coalesce(
            column(f"{name}_text"),
            when(column(name).isNotNull(), column(f"{name}_short")),
        )
        for name in numeric_patterns
    }
    typed_df = _cast_with_overflow_fallback(
        raw_df.withColumns(normalized_cols), lines, layout, audit
    )
    return typed_df.withColumns(output_cols).drop(
        "as_text", *normalized_cols, *(f"{name}_text" for name in numeric_patterns)
    )


def extract_header_names(lines: DataFrame, layout: Layout) -> DataFrame:
    """Return one row per header field of each file, with `file_path`, the 0-based `column_pos` and `column_name`."""
    return _explode_fields(_filter_header_lines(lines, layout), layout, "column_name")


def infer_types(lines: DataFrame, layout: Layout) -> DataFrame:
    """Infer the narrowest of 'largeinteger', 'largefloat' and 'String' that fits all values, per file and header field.

    Returns `file_path`, `column_pos`, `column_name`, `inferred_type` and `non_null`, the count of non-null values.
    """
    value = col("value")
    cells_df = _explode_fields(
        filter_data_lines(lines, layout.header_lines), layout, "value"
    )
    non_null_df = cells_df.where(~value.isin("", *layout.null_tokens))
    profile_df = non_null_df.groupBy("file_path", "column_pos").agg(
        F.count("*").alias("non_null"),
        bool_and(parse_number(value, INTEGER_PATTERN, "bigint").isNotNull()).alias(
            "integers"
        ),
        bool_and(is_full_match(value, DECIMAL_PATTERN)).alias("numbers"),
    )
    headers_df = extract_header_names(lines, layout)
    inferred_type = (
        when(col("integers"), "largeinteger")
        .when(col("numbers"), "largefloat")
        .otherwise("String")
    )
    return headers_df.join(profile_df, ["file_path", "column_pos"], "left").select(
        *headers_df.columns,
        inferred_type.alias("inferred_type"),
        zeroifnull("non_null").alias("non_null"),
    )


def discover_fields(
    lines: DataFrame, layout: Layout, *, infer: bool = False
) -> tuple[Field, ...]:
    """Derive fields for files with no declared schema: the union of all header names, as strings or inferred types.

    Only the first of any duplicate column names is read, and unnamed columns are skipped. Without a header, the fields
    are numbered up to the field count of the widest record.
    """
    if not layout.header_lines:
        return make_numbered_fields(
            filter_data_lines(lines, 0).agg(F.max(size(_split_line(layout)))).first()[0]
            or 0
        )
    # The type names happen to sort from widest to narrowest, so `min` picks the widest.
    widest_type = F.min(when(col("non_null") > 0, col("inferred_type")))
    profile_df = infer_types(
        lines if infer else lines.where(col("line_no") < layout.header_lines), layout
    )
    column_rows = (
        profile_df.groupBy("column_name")
        .agg(F.min("column_pos").alias("place"), widest_type.alias("type"))
        .collect()
    )
    sorted_rows = sorted(column_rows, key=lambda row: (row.place, row.column_name))
    return tuple(
        Field(row.column_name, row.type or "String")
        for row in sorted_rows
        if row.column_name
    )


def _with_record_index(
    lines: DataFrame, layout: Layout, index: str | None
) -> DataFrame:
    records_df = filter_data_lines(lines, layout.header_lines)
    if not index:
        return records_df.drop(RECORD_NO_COL)
    if RECORD_NO_COL in lines.columns:
        return records_df.withColumnRenamed(RECORD_NO_COL, index)
    return with_file_row_index(records_df, index)


def _filter_header_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    return lines.where(col("line_no") == layout.header_lines - 1)


def _explode_fields(lines: DataFrame, layout: Layout, output_col: str) -> DataFrame:
    exploded_df = lines.select(
        "file_path", posexplode(_split_line(layout)).alias("column_pos", output_col)
    )
    return exploded_df.withColumn(output_col, _unquote(col(output_col), layout))


def _split_line(layout: Layout) -> Column:
    return split_fields(col("line_text"), layout.separator, layout.quoted)


def _unquote(field: Column, layout: Layout) -> Column:
    return unquote(field) if layout.quoted else field


def _parse_text_columns(
    records_df: DataFrame, headers_df: DataFrame, layout: Layout
) -> DataFrame:
    """Replace `line_text` with one string column per field and a `_malformed` flag.

    A record is malformed if it has too many fields, invalid UTF-8, or a quote that no later line closes.
    """
    # Explode to block predicate pushdown: a plain projection would re-split the line for each field reference in a filter.
    split_df = records_df.withColumn(
        _FIELDS_COL, explode_outer(array(_split_line(layout)))
    )
    positions, num_fields = range(len(layout.fields)), len(layout.fields)
    if layout.by_name:
        header_names = transform(
            _split_line(layout), lambda name: _unquote(name, layout)
        )
        header_positions = [
            array_position("_names", field.source or field.name).cast("int") - 1
            for field in layout.fields
        ]
        headers_df = headers_df.withColumn("_names", header_names)
        headers_df = headers_df.select(
            "file_path",
            array(*header_positions).alias("_places"),
            size("_names").alias("_width"),
        )
        split_df = join_null_safe(split_df, headers_df, ["file_path"], "left")
        positions, num_fields = [
            get("_places", position) for position in positions
        ], col("_width")
    raw_cols = [
        get(_FIELDS_COL, position).alias(name)
        for name, position in zip(layout.names, positions, strict=True)
    ]
    is_malformed = (size(_FIELDS_COL) > num_fields) | ~is_valid_utf8("line_text")
    if layout.multiline:
        is_malformed |= has_unclosed_quote(col("line_text"), layout.separator)
    passthrough_cols = [
        quoted(name) for name in records_df.columns if name != "line_text"
    ]
    return (
        split_df.select(*passthrough_cols, *raw_cols, is_malformed.alias("_malformed"))
        .withColumns({name: _unquote(column(name), layout) for name in layout.names})
        .withColumns(
            {
                name: null_if_token(column(name), layout.null_tokens)
                for name in layout.names
            }
        )
    )


def _cast_columns(raw_df: DataFrame, layout: Layout, audit: bool) -> DataFrame:
    fields_to_cast = [
        field
        for field in layout.fields
        if field.pattern or spark_type(field.type) != "string"
    ]
    output_cols = {field.name: _cast_field(field, layout) for field in fields_to_cast}
    if audit:
        audited_names = [
            field.name for field in fields_to_cast if field.type != "datetime"
        ]
        cast_failures = [
            column(name).isNotNull() & output_cols[name].isNull()
            for name in audited_names
        ]
        output_cols["unreadable"] = coalesce(
            reduce(or_, cast_failures, col("_malformed")), lit(False)
        )
    return raw_df.withColumns(output_cols).drop("_malformed")


def _cast_with_overflow_fallback(
    raw_df: DataFrame, lines: DataFrame, layout: Layout, audit: bool
) -> DataFrame:
    numeric_fields = [field for field in layout.fields if field.type in NUMBER_PATTERNS]
    overflow_checks = [
        is_full_match(column(field.name), INTEGER_PATTERN)
        & column(field.name).try_cast(spark_type(field.type)).isNull()
        for field in numeric_fields
        if NUMBER_PATTERNS[field.type] == INTEGER_PATTERN
    ]
    unindexed_df = _parse_text_columns(
        filter_data_lines(lines, layout.header_lines),
        _filter_header_lines(lines, layout),
        layout,
    )
    overflow_files_df = unindexed_df.where(
        reduce(or_, overflow_checks, lit(False))
    ).select("file_path", lit(True).alias("as_text"))
    flagged_df = join_null_safe(
        raw_df, overflow_files_df.distinct(), ["file_path"], "left"
    ).fillna({"as_text": False})
    as_text = col("as_text")
    fallback_cols = {
        f"{field.name}_text": when(as_text, column(field.name))
        for field in numeric_fields
    }
    cols_to_cast = {
        field.name: when(~as_text, column(field.name)) for field in numeric_fields
    }
    return _cast_columns(
        flagged_df.withColumns(fallback_cols | cols_to_cast), layout, audit
    )


def _cast_field(field: Field, layout: Layout) -> Column:
    raw_value = column(field.name)
    if field.type == "datetime":
        return parse_timestamp(raw_value, layout.date_formats)
    pattern = field.pattern or NUMBER_PATTERNS.get(field.type)
    return (
        parse_number(raw_value, pattern, spark_type(field.type))
        if pattern
        else raw_value.try_cast(spark_type(field.type))
    )
