"""Render rows as XML envelopes and HTML bodies. The outbox consumer is responsible for sending them."""

from collections.abc import Sequence
from html import escape

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    collect_list,
    concat,
    count,
    expr,
    lit,
    sort_array,
    struct,
)

from fundloom.functions.text import fill_template
from fundloom.operators.ordering import with_row_index

# Envelope format expected by the order system's message adapter.
ENVELOPE_OPEN_TAG = '<envelope ack="info" {attributes} >'
ENVELOPE_CLOSE_TAG = "</envelope>"


def pack_envelopes(
    df: DataFrame,
    template: str,
    columns: Sequence[str],
    by: Sequence[str],
    index: str,
    batch_size: int,
    transaction: str | None = None,
) -> DataFrame:
    """Render each row's `columns` with the template and batch the messages into envelopes of up to `batch_size`.

    `index` names a column holding the contiguous, 0-based row index within each group. Returns the `by` columns,
    `batch_no`, `messages` and `envelope`.
    """
    if batch_size < 1:
        raise ValueError("An envelope must hold at least one message")
    open_tag = ENVELOPE_OPEN_TAG.format(
        attributes="" if transaction is None else f'transaction="{escape(transaction)}"'
    )
    content = _concat_ordered(fill_template(template, columns), [index])
    return df.groupBy(*by, expr(f"{index} div {batch_size}").alias("batch_no")).agg(
        count("*").alias("messages"),
        concat(lit(open_tag), content, lit(ENVELOPE_CLOSE_TAG)).alias("envelope"),
    )


def render_html_tables(
    df: DataFrame,
    row_template: str,
    by: Sequence[str],
    order_by: Sequence[str],
    rows_per_page: int | None = None,
) -> DataFrame:
    """Render each group as an HTML table in `body`, with its number of rows in `row_count`.

    Each body is a single value and must fit in one task's memory. For large groups, set `rows_per_page` to
    paginate the output, with a 0-based page number in `page_no`.
    """
    if rows_per_page:
        df = with_row_index(df, "_place", by, order_by).withColumn(
            "page_no", expr(f"_place div {rows_per_page}")
        )
        by = [*by, "page_no"]
    content = _concat_ordered(fill_template(row_template, df.columns), order_by)
    return df.groupBy(*by).agg(
        count("*").alias("row_count"),
        concat(lit("<table>"), content, lit("</table>")).alias("body"),
    )


def _concat_ordered(text: Column, order_by: Sequence[str]) -> Column:
    sorted_fragments = sort_array(collect_list(struct(*order_by, text.alias("_text"))))
    return array_join(sorted_fragments["_text"], "")
