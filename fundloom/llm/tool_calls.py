"""Format tool-use conversations. Each call is linked to its result, ordered after its dependencies, validated against
its tool's schema and serialized as canonical JSON.

Only built-in Spark functions are used. Linking and ordering operate on identifiers alone, so the texts are shuffled
only once. A conversation is never collected into a single row or task, so it can be of any length.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_size,
    bit_xor,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    posexplode,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from fundloom.functions.text import parse_json_strict
from fundloom.llm.frames import self_contained
from fundloom.llm.json_schema import violations
from fundloom.operators.columns import union_by_name
from fundloom.operators.joins import join_null_safe
from fundloom.operators.ordering import with_row_index
from fundloom.session import allow_duplicate_json_keys, materialize

TOOL_CALLS_TYPE = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"
MESSAGE = "message"
CALL = "tool_call"
RESULT = "tool_result"
MAX_TURN = 2**63 - 1
_CALL_KEY = ["conv_id", "call_id"]


def format_conversations(
    messages: DataFrame, tools: DataFrame, *, schema_depth: int = 3
) -> DataFrame:
    """Return one row per message, call and result: `conv_id`, `position`, `turn`, `type`, `call_id`, `problems`, `json`.

    `messages` has `conv_id`, `turn`, `role` and `text`, and optionally `tool_calls` (of type `TOOL_CALLS_TYPE`) and
    `tool_call_id`. A message with the role `tool` is a result. `tools` has each tool's `name` and the JSON Schema of
    its `parameters`, which is validated up to `schema_depth` levels deep. Duplicate tool names use the maximum schema.

    Positions are zero-based within each conversation. They follow turn order, except that a result comes directly after
    its call and a call is deferred until after the results it depends on. Null turns sort last, ties within a turn are
    broken by a content hash, and identical rows are deduplicated. Rows with a null `conv_id` form one conversation.
    `json` has sorted keys at every level, no whitespace and no null fields; duplicate argument keys keep the last
    value. Texts are never truncated.

    Invalid rows are kept, with their validation errors listed in `problems`. If calls or results share an id, the first
    is linked. A dependency cycle is broken at one or more of its calls, which keep their logged order. Other columns
    are ignored, and empty input returns an empty result.
    """
    allow_duplicate_json_keys(messages.sparkSession)
    events = _build_events(messages, tools, schema_depth)
    positions = _order_and_validate_links(
        events.select("place", "conv_id", "type", "call_id", "depends_on")
    )
    payloads = events.select("place", "turn", "faults", "json").dropDuplicates(
        ["place"]
    )
    problems = concat("problems", coalesce("faults", array())).alias("problems")
    return payloads.join(positions, "place").select(
        "conv_id", "position", "turn", "type", "call_id", problems, "json"
    )


def _build_events(
    messages: DataFrame, tools: DataFrame, schema_depth: int
) -> DataFrame:
    """Build one event per message, result and call. `place` is the event key and sorts events in logged order."""
    optional_types = {"tool_calls": TOOL_CALLS_TYPE, "tool_call_id": "string"}
    missing_cols = {
        name: lit(None).cast(dtype)
        for name, dtype in optional_types.items()
        if name not in messages.columns
    }
    content_cols = ["role", "text", *optional_types]
    messages = messages.withColumns(missing_cols).select(
        "conv_id",
        "turn",
        *content_cols,
        xxhash64(to_json(struct(*content_cols))).alias("digest"),
    )
    is_result = col("role").eqNullSafe("tool")
    event_type = when(is_result, RESULT).otherwise(MESSAGE)
    result_call_id = when(is_result, col("tool_call_id"))
    message_events = messages.select(
        *_event_key_columns(lit(-1), event_type, result_call_id),
        _to_canonical_json(
            type=event_type,
            role=col("role"),
            content=col("text"),
            tool_call_id=result_call_id,
        ),
    )
    calls = messages.select(
        "conv_id",
        "turn",
        "role",
        "digest",
        posexplode("tool_calls").alias("number", "call"),
    )
    return union_by_name(
        [
            message_events,
            _validate_calls(calls.filter(col("call").isNotNull()), tools, schema_depth),
        ]
    )


def _validate_calls(calls: DataFrame, tools: DataFrame, schema_depth: int) -> DataFrame:
    schemas = tools.groupBy(col("name").alias("tool")).agg(
        parse_json_strict(F.max("parameters")).alias("schema")
    )
    call = col("call")
    arguments = col("arguments")
    calls = calls.join(materialize(schemas), call["name"] == col("tool"), "left")
    errors = (
        when(arguments.isNull(), lit(["malformed arguments"]))
        .when(col("schema").isNull(), lit(["unknown tool"]))
        .otherwise(violations(arguments, col("schema"), schema_depth))
    )
    depends_on = sort_array(array_distinct(array_compact(call["depends_on"])))
    return calls.withColumn("arguments", parse_json_strict(call["arguments"])).select(
        *_event_key_columns(col("number"), lit(CALL), call["id"]),
        depends_on.alias("depends_on"),
        errors.alias("faults"),
        _to_canonical_json(
            type=lit(CALL),
            role=col("role"),
            id=call["id"],
            name=call["name"],
            arguments=arguments,
            raw_arguments=when(arguments.isNull(), call["arguments"]),
            depends_on=when(array_size(depends_on) > 0, depends_on),
        ),
    )


def _event_key_columns(
    call_index: Column, event_type: Column, call_id: Column
) -> list[Column]:
    turn = coalesce("turn", lit(MAX_TURN)).alias("turn")
    event_key = struct("conv_id", turn, "digest", call_index.alias("number"))
    return [
        event_key.alias("place"),
        col("conv_id"),
        col("turn"),
        event_type.alias("type"),
        call_id.alias("call_id"),
    ]


def _to_canonical_json(**columns: Column) -> Column:
    """Serialize the columns as a JSON object with sorted keys. Keys inside a variant are already sorted."""
    fields = struct(*(columns[name].alias(name) for name in sorted(columns)))
    return to_json(fields, {"ignoreNullFields": "true"}).alias("json")


@self_contained
def _order_and_validate_links(events: DataFrame) -> DataFrame:
    """Assign each event its `position`, and list any linking or dependency errors in `problems`."""
    events = materialize(events.distinct())
    is_call = col("type") == CALL
    is_result = col("type") == RESULT
    event_key = col("place")
    events_with_id = events.dropna(subset="call_id")
    calls = (
        events_with_id.filter(is_call)
        .groupBy(_CALL_KEY)
        .agg(F.min("place").alias("called"))
    )
    results = (
        events_with_id.filter(is_result)
        .groupBy(_CALL_KEY)
        .agg(F.min("place").alias("answered"))
    )
    # Both sides have one row per join key, so the hash join has no key skew.
    links = materialize(
        join_null_safe(calls, results.hint("shuffle_hash"), _CALL_KEY, "left")
    )

    dependency_ids = events.select(
        "place", "conv_id", explode("depends_on").alias("call_id")
    )
    dependencies = materialize(
        join_null_safe(dependency_ids, links, _CALL_KEY, "left").select(
            "place", col("called").alias("needed")
        )
    )
    deferred_calls = _find_deferred_calls(dependencies).withColumnRenamed(
        "place", "anchor"
    )
    is_linked_result = is_result & (event_key == col("answered"))
    linked = join_null_safe(events, links, _CALL_KEY, "left")
    linked = linked.withColumn(
        "anchor", when(is_linked_result, col("called")).otherwise(event_key)
    )
    checks = {
        "missing id": (is_call | is_result) & col("call_id").isNull(),
        "repeated id": is_call & (event_key != col("called")),
        "no result": is_call & (event_key == col("called")) & col("answered").isNull(),
        "no call": is_result & col("call_id").isNotNull() & col("called").isNull(),
        "repeated result": is_result & (event_key != col("answered")),
        "unknown dependency": is_call & col("dangling"),
        "circular dependency": is_call & col("circular"),
    }
    validated = join_null_safe(linked, deferred_calls, ["anchor"], "left").select(
        "place",
        "conv_id",
        "type",
        "call_id",
        array_compact(
            array(*(when(condition, name) for name, condition in checks.items()))
        ).alias("problems"),
        coalesce("path", array("anchor")).alias("path"),
    )
    return with_row_index(
        validated, "position", ["conv_id"], [col("path"), is_result]
    ).drop("path")


def _find_deferred_calls(dependencies: DataFrame) -> DataFrame:
    """Return the calls that must be reordered or have circular or dangling dependencies, given `place` -> `needed` edges.

    Events sort by a `path` of event keys, initially just their own. A call that would sort before a dependency takes
    that dependency's `path` with its own key appended, which sorts directly after the dependency and its result. This
    iterates to a fixed point, so the number of iterations depends on the longest chain of out-of-order calls, not on
    conversation length. A call whose key appears in the path of one of its dependencies is flagged `circular`.
    """
    event_key = col("place")
    edges = dependencies.withColumn("path", array("needed"))
    fingerprint = (0, None)
    while True:
        calls = edges.groupBy("place").agg(
            F.max("path").alias("latest"),
            bool_or(array_contains("path", event_key).eqNullSafe(True)).alias(
                "circular"
            ),
            bool_or(col("needed").isNull()).alias("dangling"),
        )
        is_out_of_order = ~col("circular") & (col("latest") > array(event_key))
        calls = calls.withColumn(
            "path", when(is_out_of_order, array_append("latest", event_key))
        ).drop("latest")
        deferred = materialize(
            calls.filter(col("path").isNotNull() | col("circular") | col("dangling"))
        )
        prev_fingerprint = fingerprint
        fingerprint = tuple(
            deferred.agg(count("*"), bit_xor(xxhash64(*deferred.columns))).first()
        )
        if fingerprint == prev_fingerprint:
            return deferred
        # Add a self-loop to each circular call so that it stays flagged in later iterations.
        edges = dependencies.union(deferred.filter("circular").select("place", "place"))
        edges = join_null_safe(
            edges,
            deferred.select(event_key.alias("needed"), "path"),
            ["needed"],
            "left",
        )
        edges = edges.withColumn("path", coalesce("path", array("needed")))
