"""Test joins, updates, reshaping and validation on small, hand-checkable datasets."""

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import DataType

from fundloom.operators import columns, groups, joins, updates, validation
from fundloom.operators.columns import Constant
from fundloom.operators.validation import DUPLICATE_VALUE, NULL_VALUE, Rule
from tests.support import create_df, sort_rows, collect_rows, collect_values

EXPECTED_MATCHES = [(None, "b", "y"), (None, "b", "z"), (1, "a", "x")]
LEFT_ONLY = (2, "c", None)
RIGHT_ONLY = (3, None, "w")


@pytest.fixture
def left(spark):
    return create_df(spark, "k int, v string", [(1, "a"), (None, "b"), (2, "c")])


@pytest.fixture
def right(spark):
    return create_df(
        spark, "k int, v string", [(1, "x"), (None, "y"), (None, "z"), (3, "w")]
    )


@pytest.mark.parametrize(
    ("how", "unmatched"),
    [
        ("inner", []),
        ("left", [LEFT_ONLY]),
        ("right", [RIGHT_ONLY]),
        ("outer", [LEFT_ONLY, RIGHT_ONLY]),
    ],
)
def test_join_is_null_safe_and_coalesces_shared_keys(left, right, how, unmatched):
    joined_df = joins.join_datasets(left, right, ["k"], how)
    assert joined_df.columns == ["k", "v.left", "v.right"]
    assert collect_rows(joined_df) == EXPECTED_MATCHES + unmatched


def test_null_key_matching_is_optional(left, right):
    joined_df = joins.join_datasets(
        left, right.toDF("other.key", "w"), [("k", "other.key")], match_nulls=False
    )
    assert collect_rows(joined_df) == [(1, "a", 1, "x")]
    assert collect_rows(
        joins.join_on_keys(left, right.toDF("k", "w"), ["k"], "left")
    ) == sort_rows([(1, "a", "x"), (None, "b", None), (2, "c", None)])
    assert (
        collect_rows(joins.join_null_safe(left, right.toDF("k", "w"), ["k"]))
        == EXPECTED_MATCHES
    )


def test_self_join_is_supported(left):
    assert collect_rows(joins.join_datasets(left, left, ["k"])) == [
        (None, "b", "b"),
        (1, "a", "a"),
        (2, "c", "c"),
    ]


@pytest.mark.parametrize(("on", "how"), [([], "inner"), (["k"], "cross")])
def test_join_requires_keys_and_supported_join_type(left, right, on, how):
    with pytest.raises(ValueError, match="join"):
        joins.join_datasets(left, right, on, how)


def test_validity_period_bounds_are_inclusive(spark):
    days_df = create_df(
        spark,
        "k int, day date",
        [(1, date(2024, 1, day)) for day in (1, 2, 3, 4)] + [(1, None)],
    )
    jan_2, jan_3 = date(2024, 1, 2), date(2024, 1, 3)
    date_ranges = [(jan_2, jan_3), (jan_3, jan_3), (jan_3, jan_2), (jan_2, None)]
    periods_df = create_df(
        spark,
        "k int, valid_from date, valid_to date",
        [(1, *date_range) for date_range in date_ranges],
    )
    assert collect_values(
        joins.join_validity_periods(days_df, periods_df, ["k"], "day"), "day"
    ) == [jan_2, jan_3, jan_3]


def test_update_by_key_applies_latest_change_without_inserting(spark, left):
    change_rows = [(1, "y", 2), (1, "x", 1), (2, None, 3), (3, "z", 4), (None, "q", 5)]
    changes_df = create_df(spark, "k int, v string, n int", change_rows)
    updated_df = updates.update_by_key(left, changes_df, ["k"], ["v"], ["n"])
    assert collect_rows(updated_df) == [
        (None, "b", False),
        (1, "y", True),
        (2, None, True),
    ]
    assert collect_rows(
        updates.update_by_key(
            updated_df, changes_df.filter("k = 1"), ["k"], ["v"], ["n"]
        )
    ) == collect_rows(updated_df)


def test_accumulate_by_key_sums_all_changes(spark):
    target_df = create_df(
        spark, "k int, balance int", [(1, 10), (1, 20), (2, None), (4, 5)]
    )
    changes_df = create_df(spark, "k int, amount int", [(1, 1), (1, 1), (2, 7), (3, 9)])
    updated_df = updates.accumulate_by_key(
        target_df, changes_df, ["k"], {"balance": "amount"}
    )
    assert collect_rows(updated_df) == [(1, 12, 2), (1, 22, 2), (2, None, 1), (4, 5, 0)]
    assert collect_rows(
        updates.accumulate_by_key(updated_df, changes_df, ["k"], {"balance": "amount"})
    )[0] == (1, 14, 4)


def test_top_n_supports_large_n(spark):
    ranked_df = groups.get_top_n_rows(
        spark.range(3000).selectExpr("id % 2 AS k", "-id AS v"),
        "rank",
        ["k"],
        ["v"],
        1200,
    )
    assert dict(ranked_df.dtypes)["rank"] == "int"
    assert collect_rows(ranked_df.filter("k = 0"), "rank", "v") == [
        (rank, 2 * rank - 3000) for rank in range(1, 1201)
    ]


@pytest.mark.parametrize("at_once", [2, 100])
def test_sequential_updates_apply_each_change_to_previous_result(
    spark, monkeypatch, at_once
):
    monkeypatch.setattr(updates, "CHANGES_AT_ONCE", at_once)
    target_df = create_df(
        spark,
        "k int, n int, was int",
        [(1, 1, 0), (1, 6, 0), (2, None, 0), (None, 1, 0)],
    )
    changes_df = create_df(
        spark,
        "k int, n int, step int",
        [(1, 5, 1), (1, 2, 0), (1, 3, 2), (2, 1, 3), (None, 9, 4)],
    )
    assignments = {"n": "target.n + change.n", "was": "target.n"}
    updated_df = updates.apply_sequential_updates(
        target_df, changes_df, ["k"], assignments, "change.n > target.n", ["step"]
    )
    assert collect_rows(updated_df) == [
        (None, 1, 0),
        (1, 6, 0),
        (1, 8, 3),
        (2, None, 0),
    ]


def test_constant_columns_are_inserted_sequentially(left):
    result_df = columns.insert_constants(
        left, [Constant(0, "first", "x"), Constant(2, "third", "7", "integer")]
    )
    assert result_df.dtypes == [
        ("first", "string"),
        ("k", "int"),
        ("third", "int"),
        ("v", "string"),
    ]
    assert collect_rows(result_df)[1] == ("x", 1, 7, "a")


@pytest.mark.parametrize(
    "constant", [Constant(3, "c", 1), Constant(-1, "c", 1), Constant(0, "k", 1)]
)
def test_constant_column_requires_unique_name_and_valid_position(left, constant):
    with pytest.raises(ValueError, match="Cannot insert"):
        columns.insert_constants(left, [constant])


def test_names_and_types_must_match_column_count(left):
    with pytest.raises(ValueError, match="1 names for the 2 columns"):
        columns.rename_by_position(left, ["only"])
    with pytest.raises(ValueError, match="1 types for the 2 columns"):
        columns.cast_by_position(left, ["String"])


def test_invalid_cast_raises_if_strict_and_returns_null_otherwise(left):
    assert (
        collect_values(
            columns.cast_by_position(left, ["String", "integer"], strict=False), "v"
        )
        == [None] * 3
    )
    with pytest.raises(PySparkException, match="CAST_INVALID_INPUT"):
        columns.cast_by_position(left, ["String", "integer"]).collect()


def test_conform_to_schema_matches_columns_by_name(left):
    assert collect_rows(
        columns.conform_to_schema(
            left, DataType.fromDDL("v string, note string, k string")
        )
    )[0] == ("a", None, "1")
    with pytest.raises(ValueError, match=r"no columns \['v'\]"):
        columns.conform_to_schema(left, DataType.fromDDL("k int, note string"))


def test_all_null_rows_and_columns_are_dropped(spark):
    df = create_df(
        spark,
        "`a.b` double, none string, c string",
        [(float("nan"), None, None), (0.0, None, "")],
    )
    cleaned_df = columns.drop_empty_columns(
        columns.drop_empty_rows(columns.nan_to_null(df))
    )
    assert (cleaned_df.columns, collect_rows(cleaned_df)) == (["a.b", "c"], [(0.0, "")])


def test_optional_footer_is_appended_to_every_output(spark):
    df = create_df(
        spark, "file string, n bigint, amount int", [("a", 0, 5), ("a", 1, 6)]
    )
    outputs_df = create_df(spark, "file string", [("a",), ("empty",)])
    body_rows = [("a", 0, "5", False), ("a", 1, "6", False)]
    with_footer_df = columns.append_footer(df, outputs_df, {"amount": "END"}, "n")
    assert collect_rows(with_footer_df) == [
        *body_rows,
        ("a", 2, "END", True),
        ("empty", 0, "END", True),
    ]
    assert columns.append_footer(df, outputs_df, None, "n").count() == 2


def test_repeated_null_key_is_reported_as_null_and_duplicate(spark):
    df = create_df(
        spark,
        "key string, n int",
        zip(["A", "A", None, None, "B"], range(5), strict=True),
    )
    flagged_df = validation.flag_violations(
        df, [Rule("primary_key", [0]), Rule("not_null", ["key"])], "n"
    )
    violations = collect_rows(validation.explode_violations(flagged_df), "n", "reason")
    assert violations == [
        (1, DUPLICATE_VALUE),
        (2, NULL_VALUE),
        (3, NULL_VALUE),
        (3, DUPLICATE_VALUE),
    ]
    assert collect_values(flagged_df.filter(~validation.has_violations()), "n") == [
        0,
        4,
    ]


def test_key_columns_are_validated_independently_within_scope(spark):
    df = create_df(
        spark,
        "a int, b string, file int, n int",
        [(1, "x", 1, 0), (1, "y", 1, 1), (1, "y", 2, 2)],
    )
    flagged_df = validation.flag_violations(
        df, [Rule("primary_key", ["a", "b"])], "n", scope=["file"]
    )
    assert collect_rows(
        validation.explode_violations(flagged_df), "n", "column_pos"
    ) == [(1, 0)]


@pytest.mark.parametrize(
    ("kind", "names"),
    [
        ("nullility", [0]),
        ("unique", "12"),
        ("unique", []),
        ("unique", [2]),
        ("unique", ["K"]),
    ],
)
def test_invalid_rule_raises_value_error(left, kind, names):
    with pytest.raises(ValueError, match=r"rule|column"):
        validation.flag_violations(left, [Rule(kind, names)], "k")
