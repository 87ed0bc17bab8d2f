"""Helpers for referencing columns by arbitrary name or by position."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col


def quoted(name: str) -> str:
    """Quote `name` as an identifier, so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name."""
    return col(quoted(name))


def as_spelled_in(columns: Sequence[str], name: str) -> str:
    """Return the case-insensitive match for `name` in `columns`, or `name` itself if there is none.

    Spark column names are case-insensitive, and many databases use uppercase names.
    """
    return next(
        (candidate for candidate in columns if candidate.lower() == name.lower()), name
    )


def resolve_column_index(columns: Sequence[str], name_or_position: str | int) -> int:
    """Resolve a column name or position to a 0-based index."""
    if name_or_position in columns:
        return columns.index(name_or_position)
    if name_or_position in range(len(columns)):
        return name_or_position
    raise ValueError(f"There is no column {name_or_position!r} among {list(columns)}")
