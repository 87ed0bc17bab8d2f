"""Parse records from a table of landed JSON responses whose `body` has the form `{"data": [record, ...]}`."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode_outer,
    from_json,
    get,
    lit,
    posexplode_outer,
    schema_of_variant,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    DataType,
    IntegralType,
    NumericType,
    StructField,
    StructType,
    VariantType,
)

from fundloom import storage
from fundloom.functions.names import quoted
from fundloom.functions.text import parse_json_strict
from fundloom.session import allow_duplicate_json_keys, materialize

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def flatten_records(
    responses_df: DataFrame, record_schema: str, separator: str = "."
) -> DataFrame:
    """Return one row per object in a body's `data` array: the other response columns, `record_no` and the record fields.

    `record_no` is the 0-based array index. `record_schema` declares the fields, nested to any depth, and each leaf
    becomes a column named by its path. A missing or mistyped field is null and does not affect the other fields.
    """
    return _filter_valid_records(
        _parse_records_and_errors(responses_df, record_schema, separator)
    )


def parse_responses(
    responses_df: DataFrame, record_schema: str, separator: str = "."
) -> tuple[DataFrame, DataFrame]:
    """Return the `flatten_records` output and the invalid responses with their `reason`, parsing each body once."""
    parsed_df = materialize(
        _parse_records_and_errors(responses_df, record_schema, separator), bulk=True
    )
    response_cols = [
        col("_body").alias(name) if name == "body" else quoted(name)
        for name in responses_df.columns
    ]
    return _filter_valid_records(parsed_df), parsed_df.dropna(subset="_reason").select(
        *response_cols, col("_reason").alias("reason")
    )


def _filter_valid_records(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(col("_reason").isNull()).drop("_reason", "_body")


def _parse_records_and_errors(
    responses_df: DataFrame, record_schema: str, separator: str
) -> DataFrame:
    """Return one row per record, plus one error row with `_reason` and `_body` per invalid response."""
    schema = DataType.fromDDL(record_schema)
    invalid_body = when(col("_data").isNull(), col("body"))
    reason = when(invalid_body.isNull(), "No body").when(
        parse_json_strict(invalid_body).isNull(), "Invalid JSON"
    )
    passthrough_cols = [quoted(name) for name in responses_df.columns if name != "body"]
    error_cols = [
        when(col("_data").isNull(), reason.otherwise("No data array")).alias("_reason"),
        invalid_body.alias("_body"),
    ]
    elements_df = _with_data_array(responses_df).select(
        *passthrough_cols, *error_cols, "_data"
    )
    elements_df = elements_df.select(
        "*", posexplode_outer("_data").alias("record_no", "_element")
    )
    parsed_df = elements_df.filter(
        col("_element").try_cast(StructType()).isNotNull() | col("_reason").isNotNull()
    )
    parsed_df = parsed_df.withColumn(
        "_record", col("_element").try_cast(_numeric_types_to_variant(schema))
    )
    leaf_cols = [
        value.alias(separator.join(path))
        for path, value in _iter_leaf_columns(col("_record"), schema, ())
    ]
    return parsed_df.select(
        *passthrough_cols, "record_no", *leaf_cols, "_reason", "_body"
    )


def _with_data_array(responses_df: DataFrame) -> DataFrame:
    """Add the body's `data` array as `_data`, which is null if the array is missing or the JSON is invalid.

    Elements are kept as variants so that one malformed element does not invalidate the other records. Spark's parser
    ignores trailing content after the first JSON value. To detect it, the body is wrapped in an array followed by a
    sentinel holding the body's hash, which only appears at index 1 if the body is exactly one JSON value.
    """
    spark = responses_df.sparkSession
    allow_duplicate_json_keys(spark)
    if (
        not responses_df.isStreaming
        and storage.count_input_files(responses_df)
        < spark.sparkContext.defaultParallelism
    ):
        # Bodies compress so well that one row group can hold millions of records. Parsing costs more than a shuffle.
        responses_df = responses_df.hint("rebalance")
    body_hash = xxhash64("body").cast("string")
    wrapped_json = concat(lit("["), "body", lit(',{"seal":"'), body_hash, lit('"}]'))
    parsed = from_json(
        wrapped_json,
        "array<struct<data: array<variant>, seal: string>>",
        STRICT_JSON_OPTIONS,
    )
    validated = F.filter(array(parsed), lambda pair: get(pair, 1)["seal"] == body_hash)
    return responses_df.withColumn(
        "_data", explode_outer(transform(validated, lambda pair: pair[0]["data"]))
    )


def _numeric_types_to_variant(data_type: DataType) -> DataType:
    """Replace numeric types with variant, because a direct cast would also coerce strings and booleans to numbers."""
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _numeric_types_to_variant(field.dataType))
                for field in data_type
            ]
        )
    return VariantType() if isinstance(data_type, NumericType) else data_type


def _iter_leaf_columns(
    value: Column, data_type: DataType, path: tuple[str, ...]
) -> Iterator[tuple[tuple[str, ...], Column]]:
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _iter_leaf_columns(
                value[field.name], field.dataType, (*path, field.name)
            )
    elif isinstance(data_type, NumericType):
        type_pattern = (
            "^BIGINT"
            if isinstance(data_type, IntegralType)
            else "^(BIGINT|DECIMAL|DOUBLE)"
        )
        yield path, when(
            schema_of_variant(value).rlike(type_pattern), value.try_cast(data_type)
        )
    else:
        yield path, value
