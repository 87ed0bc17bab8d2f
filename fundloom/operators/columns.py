"""Transformations to rename, cast and insert columns, drop empty rows and columns, and append footers."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrays_zip, count, isnan, lit, posexplode, when
from pyspark.sql.types import StructType

from fundloom.datatypes import spark_type
from fundloom.functions.names import as_spelled_in, column, quoted
from fundloom.operators.joins import join_null_safe


@dataclass(frozen=True)
class Constant:
    """A literal column to insert at a 0-based position."""

    position: int
    name: str
    value: object
    type: str = "String"


def rename_by_position(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename all columns by position."""
    if len(names) != len(df.columns):
        raise ValueError(
            f"Got {len(names)} names for the {len(df.columns)} columns {df.columns}"
        )
    return df.toDF(*names)


def select_and_rename(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select the columns named by the keys of `column_mapping`, in order, and rename them to its values."""
    return df.select(*map(quoted, column_mapping)).toDF(*column_mapping.values())


def cast_by_position(
    df: DataFrame, types: Sequence[str], *, strict: bool = True
) -> DataFrame:
    """Cast columns to `types` by position. Invalid values fail the job if `strict` and become null otherwise."""
    if len(types) != len(df.columns):
        raise ValueError(
            f"Got {len(types)} types for the {len(df.columns)} columns {df.columns}"
        )
    cast_fn = "cast" if strict else "try_cast"
    names = map(quoted, df.columns)
    return df.selectExpr(
        *(
            f"{cast_fn}({name} AS {spark_type(type_name)}) AS {name}"
            for name, type_name in zip(names, types, strict=True)
        )
    )


def insert_constants(df: DataFrame, constants: Sequence[Constant]) -> DataFrame:
    """Insert constant columns in order. Each position includes the constants already inserted."""
    if not constants:
        return df
    names = list(df.columns)
    for constant in constants:
        if constant.name in names or constant.position not in range(len(names) + 1):
            raise ValueError(
                f"Cannot insert {constant.name!r} at position {constant.position} of {names}"
            )
        names.insert(constant.position, constant.name)
    literals = {
        constant.name: lit(constant.value).cast(spark_type(constant.type))
        for constant in constants
    }
    return df.withColumns(literals).select(*map(quoted, names))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder and cast columns by name to match `schema`. Missing columns are null; unknown ones raise an error."""
    source_types = {
        as_spelled_in(schema.names, field.name): field.dataType for field in df.schema
    }
    unknown_cols = [name for name in source_types if name not in schema.names]
    if unknown_cols:
        raise ValueError(
            f"The target has no columns {unknown_cols}; it has {schema.names}"
        )
    return df.select(
        *(
            (
                quoted(field.name)
                if source_types.get(field.name) == field.dataType
                else (column(field.name) if field.name in source_types else lit(None))
                .cast(field.dataType)
                .alias(field.name)
            )
            for field in schema
        )
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null so that it cannot pass a null check or be written to a target."""
    float_cols = [
        name for name, data_type in df.dtypes if data_type in ("float", "double")
    ]
    return df.withColumns(
        {name: when(~isnan(column(name)), column(name)) for name in float_cols}
    )


def drop_empty_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows in which all of `columns` (by default, every column) are null or NaN."""
    return df.dropna(how="all", subset=[quoted(name) for name in columns or df.columns])


def count_non_null_values(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count non-null values per group and column, omitting columns that are entirely null in a group.

    Returns the group columns, `column_pos` (the index among non-empty columns), `column_name` and `non_null`.
    """
    value_cols = [name for name in df.columns if name not in group_cols]
    counts = df.groupBy(*group_cols).agg(
        array(*(count(quoted(name)) for name in value_cols)).alias("non_null")
    )
    entries = arrays_zip(lit(value_cols).alias("column_name"), "non_null")
    non_empty = posexplode(
        F.filter(entries, lambda entry: entry["non_null"] > 0)
    ).alias("column_pos", "entry")
    return counts.select(*group_cols, non_empty).select(
        *group_cols, "column_pos", "entry.*"
    )


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """Drop columns that are null in every row. This triggers one full scan of the data."""
    return df.select(
        *(quoted(row.column_name) for row in count_non_null_values(df).collect())
    )


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def append_footer(
    df: DataFrame,
    output_keys: DataFrame,
    footer: Mapping[str, str | None] | None,
    row_number_col: str | None = None,
) -> DataFrame:
    """Append one row of literals, flagged `is_footer`, to each output. No row is added without a `footer`.

    `output_keys` has one row per output, including empty outputs, and only the key columns. Columns that receive
    a literal are cast to string. If `row_number_col` is given, the footer gets its output's next row number.
    """
    body = df.withColumn("is_footer", lit(False))
    if not footer:
        return body
    if row_number_col:
        footer_positions = df.groupBy(*output_keys.columns).agg(
            (F.max(row_number_col) + 1).alias(row_number_col)
        )
        output_keys = join_null_safe(
            output_keys, footer_positions, output_keys.columns, "left"
        ).fillna({row_number_col: 0})
    body = body.withColumns({name: column(name).cast("string") for name in footer})
    literals = {name: lit(text).cast("string") for name, text in footer.items()}
    return union_by_name(
        [body, output_keys.withColumns(literals | {"is_footer": lit(True)})]
    )
