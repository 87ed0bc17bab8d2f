"""Data quality rules for flagging invalid rows, reporting violations and deciding which rows can be delivered."""

from collections.abc import Sequence
from dataclasses import dataclass
from enum import IntEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat, inline, lit, size, struct, when

from fundloom.functions.names import column, resolve_column_index
from fundloom.operators.groups import find_first_of_duplicates
from fundloom.operators.joins import join_null_safe

# Failure reasons as they appear in violation reports.
DUPLICATE_VALUE = "Primary Key Validation: Duplicate Value"
NULL_VALUE = "Null Value Validation: Null Value"

# Column-level checks for each rule type. `not_empty` has none because it applies to the whole input.
RULE_CHECKS = {
    "primary_key": (DUPLICATE_VALUE, NULL_VALUE),
    "unique": (DUPLICATE_VALUE,),
    "not_null": (NULL_VALUE,),
    "not_empty": (),
}

VIOLATIONS_COLUMN = "violations"
VIOLATIONS_TYPE = "array<struct<column_pos: int, reason: string>>"


class Severity(IntEnum):
    """The action to take on a violation. Violations are reported at every severity."""

    REPORT = 1
    DROP = 2
    FAIL = 3


@dataclass(frozen=True)
class Rule:
    """A validation rule and its columns, given by name or 0-based position. Each column is checked independently."""

    kind: str
    columns: Sequence[str | int] = ()

    def __post_init__(self) -> None:
        if self.kind not in RULE_CHECKS:
            raise ValueError(
                f"Unknown rule {self.kind!r}; choose from {list(RULE_CHECKS)}"
            )
        if isinstance(self.columns, str) or bool(self.columns) != bool(
            RULE_CHECKS[self.kind]
        ):
            raise ValueError(
                f"{self.columns!r} is not a valid list of columns for the rule {self.kind!r}"
            )


def flag_violations(
    df: DataFrame,
    rules: Sequence[Rule],
    order_col: str,
    *,
    scope: Sequence[str] = (),
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Add a `violations` column listing the checks each row fails. Every check runs against all rows.

    A value is a duplicate if it appears in an earlier row, by `order_col`, within the same `scope`. The comparison is
    null-safe. Column positions are relative to `columns`, which defaults to all columns.
    """
    columns = list(columns or df.columns)
    checks = {
        (resolve_column_index(columns, name), reason)
        for rule in rules
        for name in rule.columns
        for reason in RULE_CHECKS[rule.kind]
    }
    flagged_df = df
    violation_exprs = []
    temp_cols = []
    for position, reason in sorted(checks):
        if reason == NULL_VALUE:
            is_invalid = column(columns[position]).isNull()
        else:
            keys = [*scope, columns[position]]
            first_seen_col = f"_first_{position}"
            flagged_df = join_null_safe(
                flagged_df,
                find_first_of_duplicates(df, first_seen_col, keys, order_col),
                keys,
                "left",
            )
            is_invalid = col(order_col) > col(first_seen_col)
            temp_cols.append(first_seen_col)
        violation_exprs.append(
            when(is_invalid, _build_violation(position, reason)).otherwise(array())
        )
    return flagged_df.withColumn(
        VIOLATIONS_COLUMN, concat(array().cast(VIOLATIONS_TYPE), *violation_exprs)
    ).drop(*temp_cols)


def override_violations(
    flagged_df: DataFrame, condition: Column, reason: str
) -> DataFrame:
    """Replace the violations of rows matching `condition` with one row-level violation with a null `column_pos`.

    Column-level violations are discarded because the values in these rows are not meaningful.
    """
    return flagged_df.withColumn(
        VIOLATIONS_COLUMN,
        when(condition, _build_violation(None, reason)).otherwise(
            col(VIOLATIONS_COLUMN)
        ),
    )


def has_violations() -> Column:
    """Return a predicate that is true for rows with at least one violation."""
    return size(VIOLATIONS_COLUMN) > 0


def explode_violations(flagged_df: DataFrame) -> DataFrame:
    """Explode `violations` into one row per failed check, with its `column_pos` and `reason`."""
    return flagged_df.select("*", inline(VIOLATIONS_COLUMN)).drop(VIOLATIONS_COLUMN)


def _build_violation(position: int | None, reason: str) -> Column:
    return array(struct(lit(position), lit(reason))).cast(VIOLATIONS_TYPE)
