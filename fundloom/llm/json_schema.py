"""Validate JSON values against JSON Schemas stored in a column, using Spark's variant functions.

Supported keywords are `type`, `enum`, `minimum`, `maximum`, `minLength`, `maxLength`, `minItems`, `maxItems`,
`required`, `properties`, `additionalProperties` and `items`. Unrecognised keywords are ignored, per the specification.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_size,
    arrays_overlap,
    coalesce,
    concat,
    flatten,
    length,
    lit,
    map_entries,
    map_keys,
    struct,
    to_json,
    transform,
    when,
)

# Maps the first character of a serialized JSON value to its type; anything else is a number.
JSON_TYPE_BY_FIRST_CHAR = {
    '"': "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def violations(
    value: Column, schema: Column, max_depth: int, path: Column | None = None
) -> Column:
    """Return an array with `<path>: <keyword>` for each `schema` keyword that `value` violates. Both are variants.

    Object members and array items are validated recursively up to `max_depth` levels. Deeper values that the schema
    describes are reported as `too deep` rather than silently accepted.
    """
    parsed = struct(
        to_json(value).alias("text"),
        value.try_cast("map<string, variant>").alias("members"),
        value.try_cast("array<variant>").alias("items"),
        schema.try_cast("map<string, variant>").alias("rules"),
    )
    path = lit("$") if path is None else path
    # Inside a lambda, Spark re-evaluates an expression on every reference, so bind the struct to a lambda variable.
    errors = transform(
        array(parsed),
        lambda parsed_var: _collect_violations(value, parsed_var, max_depth, path),
    )[0]
    return when(
        ~schema.try_cast("boolean"), array(concat(path, lit(": not allowed")))
    ).otherwise(errors)


def _collect_violations(
    value: Column, parsed: Column, max_depth: int, path: Column
) -> Column:
    members = parsed["members"]
    items = parsed["items"]
    rules = parsed["rules"]
    keyword_errors = [
        when(is_violated, concat(path, lit(f": {keyword}")))
        for keyword, is_violated in _build_keyword_checks(value, parsed).items()
    ]
    missing_keys = array_except(
        rules["required"].try_cast("array<string>"), map_keys(members)
    )
    error_arrays = [
        array(*keyword_errors),
        transform(
            missing_keys, lambda name: concat(path, lit("."), name, lit(": required"))
        ),
    ]

    def build_child(
        child_value: Column, child_schema: Column, path_segment: Column
    ) -> Column:
        return struct(
            child_value.alias("value"),
            child_schema.alias("schema"),
            concat(path, path_segment).alias("path"),
        )

    def build_member_child(entry: Column) -> Column:
        property_schema = rules["properties"].try_cast("map<string, variant>")[
            entry["key"]
        ]
        child_schema = coalesce(property_schema, rules["additionalProperties"])
        return build_child(entry["value"], child_schema, concat(lit("."), entry["key"]))

    def build_item_child(child_value: Column, index: Column) -> Column:
        return build_child(
            child_value, rules["items"], concat(lit("["), index, lit("]"))
        )

    children = coalesce(
        transform(map_entries(members), build_member_child),
        transform(items, build_item_child),
    )
    children = F.filter(children, lambda child: child["schema"].isNotNull())
    if max_depth:
        child_errors = transform(
            children,
            lambda child: violations(
                child["value"], child["schema"], max_depth - 1, child["path"]
            ),
        )
        error_arrays.append(flatten(child_errors))
    else:
        error_arrays.append(
            transform(children, lambda child: concat(child["path"], lit(": too deep")))
        )
    return array_compact(flatten(array_compact(array(*error_arrays))))


def _build_keyword_checks(value: Column, parsed: Column) -> dict[str, Column]:
    """Map each keyword that constrains the value itself to a predicate: true if violated, null if not applicable."""
    json_text = parsed["text"]
    rules = parsed["rules"]
    json_type = lit("number")
    for first_char, type_name in JSON_TYPE_BY_FIRST_CHAR.items():
        json_type = when(json_text.startswith(first_char), type_name).otherwise(
            json_type
        )
    number = when(json_type == "number", value.try_cast("double"))
    actual_types = array(
        json_type, when(number % 1 == 0, "integer").otherwise(json_type)
    )
    allowed_types = coalesce(
        rules["type"].try_cast("array<string>"), array(rules["type"].try_cast("string"))
    )
    enum_values = transform(
        rules["enum"].try_cast("array<variant>"), lambda enum_value: to_json(enum_value)
    )
    checks = {
        "type": ~arrays_overlap(allowed_types, actual_types),
        "enum": ~array_contains(enum_values, json_text),
    }
    bounded_values = {
        ("minimum", "maximum"): number,
        ("minLength", "maxLength"): when(
            json_type == "string", length(value.try_cast("string"))
        ),
        ("minItems", "maxItems"): array_size(parsed["items"]),
    }
    for (min_keyword, max_keyword), actual in bounded_values.items():
        checks[min_keyword] = rules[min_keyword].try_cast("double") > actual
        checks[max_keyword] = rules[max_keyword].try_cast("double") < actual
    return checks
