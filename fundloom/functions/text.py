"""Column expressions for matching, cleaning, templating and decoding text."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    coalesce,
    concat,
    concat_ws,
    decode,
    forall,
    get,
    is_valid_utf8,
    length,
    lit,
    ltrim,
    nullif,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    translate,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from fundloom.functions.names import column, resolve_column_index

# The ampersand must come first to avoid double-escaping the other entities.
MARKUP_ENTITIES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"))
PLACEHOLDER_PATTERN = re.compile(r"\$\{([^}]+)\}")

# Regexes for valid hex-encoded UTF-16: non-surrogate code units or high-low surrogate pairs.
UTF16_BIG_ENDIAN = "(?:(?!D[89A-F]).{4}|D[89AB]..D[C-F]..)*+"
UTF16_LITTLE_ENDIAN = "(?:..(?!D[89A-F])..|..D[89AB]..D[C-F])*+"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches a regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def null_if_empty(text: Column) -> Column:
    return nullif(text, lit(""))


def strip_leading_zeros(identifier: Column) -> Column:
    """Strip the zero padding from an identifier. An all-zero identifier is a placeholder and becomes null."""
    return null_if_empty(ltrim(identifier, lit("0")))


def concat_null_as_empty(separator: str, *cols: Column | str) -> Column:
    """Concatenate columns with a separator, treating nulls as empty strings so that their separators are kept."""
    return concat_ws(separator, *(coalesce(col, lit("")) for col in cols))


def escape_markup(value: Column) -> Column:
    """Escape a value for use as XML or HTML element content. Null becomes an empty string."""
    text = value.cast("string")
    for character, entity in MARKUP_ENTITIES:
        text = replace(text, lit(character), lit(entity))
    return coalesce(text, lit(""))


def fill_template(template: str, columns: Sequence[str]) -> Column:
    """Render each row using a template whose `${n}` or `${name}` placeholders refer to `columns`.

    Line breaks in the template are removed. Values are escaped, and placeholders inside them are not expanded.
    """
    prefix, *tokens = PLACEHOLDER_PATTERN.split(re.sub(r"[\r\n]", "", template))
    segments = [lit(prefix)]
    for key, literal in zip(tokens[::2], tokens[1::2], strict=True):
        name = columns[
            resolve_column_index(columns, int(key) if key.isdecimal() else key)
        ]
        segments += [escape_markup(column(name)), lit(literal)]
    return concat(*segments)


def compile_template(template: Column, field_count: int) -> Column:
    """Compile a template column into an array of text segments, each with the index of the field that follows it.

    Return null if any placeholder is not an index below `field_count`. Line breaks are removed, as in `fill_template`.
    """
    text = translate(template, "\r\n", "")
    keys = regexp_extract_all(text, lit(PLACEHOLDER_PATTERN.pattern))
    field_indices = transform(
        keys, lambda key: when(is_full_match(key, "[0-9]+"), key.try_cast("int"))
    )
    segments = arrays_zip(
        split(text, PLACEHOLDER_PATTERN.pattern).alias("text"),
        field_indices.alias("field"),
    )
    return when(forall(field_indices, lambda index: index < field_count), segments)


def render_template(segments: Column, values: Sequence[Column]) -> Column:
    """Render a compiled template with the escaped `values`."""
    escaped = array(*map(escape_markup, values))
    rendered = transform(
        segments,
        lambda segment: concat_ws("", segment["text"], get(escaped, segment["field"])),
    )
    return array_join(rendered, "")


def detect_encoding(content: Column) -> Column:
    """Return the first of 'ascii', 'utf-8' and 'utf-16' in which the bytes are valid, or null if there is none."""
    text = content.cast("string")
    is_single_byte = length(text) == length(content)
    is_utf16 = is_full_match(
        F.hex(content), f"FEFF{UTF16_BIG_ENDIAN}|(?!FEFF){UTF16_LITTLE_ENDIAN}"
    )
    return when(
        is_valid_utf8(text), when(is_single_byte, "ascii").otherwise("utf-8")
    ).when(is_utf16, "utf-16")


def decode_text(content: Column, encoding: Column) -> Column:
    """Decode bytes using the encoding returned by `detect_encoding`.

    For UTF-16, the byte order mark (BOM) sets the endianness and is stripped. Without one, little-endian is assumed.
    """
    has_bom = F.hex(substring(content, 1, 2)).isin("FEFF", "FFFE")
    with_bom = when(has_bom, content).otherwise(concat(lit(b"\xff\xfe"), content))
    return when(encoding == "utf-16", decode(with_bom, "UTF-16")).when(
        encoding.isNotNull(), content.cast("string")
    )


def parse_json_strict(text: Column) -> Column:
    """Parse `text` into a variant, or return null unless it is exactly one JSON value.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped in an array with
    its own hash as a sentinel second element, which the input cannot feasibly forge.
    """
    sentinel = xxhash64(text)
    wrapped = try_parse_json(
        concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    )

    def has_sentinel(parsed: Column) -> Column:
        return try_variant_get(parsed, "$[1]", "bigint") == sentinel

    return try_variant_get(
        get(F.filter(array(wrapped), has_sentinel), 0), "$[0]", "variant"
    )
