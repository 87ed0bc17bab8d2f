"""Equi-joins between datasets, against per-key lookups and against effective-dated tables."""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from fundloom.functions.names import as_spelled_in, column, quoted

JOIN_TYPES = ("inner", "left", "right", "outer")

KeyPairs = Sequence[str | tuple[str, str]]


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Join on shared key names using null-safe equality, keeping the key columns of `left`.

    Use this to join group aggregates back to their rows when keys may be skewed. A window would process each group
    in one task. So would a plain join to an aggregate: it reuses the aggregate's partitioning, and adaptive query
    execution (AQE) only splits a skewed join if both sides are shuffled. Null-safe equality forces both shuffles.
    """
    if not keys:
        raise ValueError("A join needs at least one key")
    aliases = {key: f"_key_{position}" for position, key in enumerate(keys)}
    conditions = [column(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    if where is not None:
        conditions.append(where)
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def join_on_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Join like `join_null_safe`, but with standard SQL semantics: null keys never match."""
    quoted_keys = [quoted(key) for key in keys]
    if how in ("inner", "left_semi"):
        left = left.dropna(subset=quoted_keys)
    return join_null_safe(left, right.dropna(subset=quoted_keys), keys, how, where)


def join_datasets(
    left: DataFrame,
    right: DataFrame,
    on: KeyPairs,
    how: str = "inner",
    *,
    match_nulls: bool = True,
    suffixes: tuple[str, str] = (".left", ".right"),
    unique_keys: bool = False,
) -> DataFrame:
    """Join two datasets, with each join key given as a shared name or a (left, right) pair of names.

    Keys with the same name on both sides are coalesced into one column. Other columns that occur on both sides
    are disambiguated with `suffixes`.

    AQE cannot split a hot key in a full outer join. Unless both sides have `unique_keys`, that join is therefore
    computed as the union of an inner join and two anti joins, all of which AQE can split.
    """
    if how not in JOIN_TYPES:
        raise ValueError(f"Unknown join type {how!r}; choose from {JOIN_TYPES}")
    if not on:
        raise ValueError("A join needs at least one key")
    resolve_name = partial(as_spelled_in, left.columns + right.columns)
    right = right.toDF(*map(resolve_name, right.columns))
    key_pairs = [
        tuple(map(resolve_name, (key, key) if isinstance(key, str) else key))
        for key in on
    ]
    key_aliases = {
        left_key: f"_merged_{i}"
        for i, (left_key, right_key) in enumerate(key_pairs)
        if left_key == right_key
    }
    ambiguous_cols = [
        name
        for name in left.columns
        if name in right.columns and name not in key_aliases
    ]
    left_renames = {name: name + suffixes[0] for name in ambiguous_cols}
    right_renames = {name: name + suffixes[1] for name in ambiguous_cols} | key_aliases
    left, right = left.withColumnsRenamed(left_renames), right.withColumnsRenamed(
        right_renames
    )

    left_keys = [
        column(left_renames.get(left_key, left_key)) for left_key, _ in key_pairs
    ]
    right_keys = [
        column(right_renames.get(right_key, right_key)) for _, right_key in key_pairs
    ]
    conditions = [
        left_key.eqNullSafe(right_key) if match_nulls else left_key == right_key
        for left_key, right_key in zip(left_keys, right_keys, strict=True)
    ]
    if how == "outer" and not unique_keys:
        joined = left.join(right, conditions)
        for df, other_keys in (
            (left, right.select(right_keys)),
            (right, left.select(left_keys)),
        ):
            unmatched = df.join(other_keys.distinct(), conditions, "left_anti")
            joined = joined.unionByName(unmatched, allowMissingColumns=True)
    else:
        joined = left.join(right, conditions, how)
    if how in ("right", "outer"):
        joined = joined.withColumns(
            {name: coalesce(column(name), alias) for name, alias in key_aliases.items()}
        )
    return joined.drop(*key_aliases.values())


def join_validity_periods(
    df: DataFrame,
    periods: DataFrame,
    keys: Sequence[str],
    date_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join each row to its key's periods where `date_col` is between `valid_from` and `valid_to`, inclusive.

    Overlapping periods produce one row per match. A period with reversed or null bounds matches nothing.
    """
    return join_on_keys(
        df,
        periods,
        keys,
        how,
        col(date_col).between(col("valid_from"), col("valid_to")),
    )


def is_unexpired(end: Column, as_of: date) -> Column:
    """Return whether `end` is later than one day before `as_of`."""
    return end > lit(as_of - timedelta(days=1))
