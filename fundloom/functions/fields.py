"""Column expressions for splitting delimited text into fields.

Unlike `from_csv`, splitting returns an array, so the field count is available and can vary between files.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)


def split_fields(line: Column, separator: str, quoted: bool = True) -> Column:
    """Split a line into raw fields. If `quoted` is set, ignore separators inside double quotes."""
    sep_regex = re.escape(separator)
    simple_split = split(line, sep_regex)
    if not quoted:
        return simple_split
    # Possessive quantifiers keep matching linear and avoid a stack overflow on long fields.
    field = rf'(?s)("(?:[^"]++|"")*+"|(?:(?!{sep_regex}).)*+){sep_regex}'
    terminated_line = concat(line, lit(separator))
    return when(
        line.contains('"'), regexp_extract_all(terminated_line, lit(field))
    ).otherwise(simple_split)


def has_unclosed_quote(line: Column, separator: str) -> Column:
    """Check whether a line's last field has an unclosed quote. Quotes only open at the start of a field."""
    sep_regex = re.escape(separator)
    open_quote_regex = '"(?:[^"]++|"")*+'
    field_regex = rf'(?:{open_quote_regex}"|(?!"))(?:(?!{sep_regex}).)*+{sep_regex}'
    return line.contains('"') & line.rlike(
        rf"(?s)\A(?:{field_regex})*+{open_quote_regex}\z"
    )


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape the doubled quotes inside them."""
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unquoted).otherwise(field)


def null_if_token(field: Column, tokens: Sequence[str] = ()) -> Column:
    """Return null if the field is empty or exactly matches one of `tokens`."""
    return when(~field.isin("", *tokens), field)
