"""Classify order messages from the bus: accept typed orders, quarantine the rest.

A message has partition_id, msg_offset, enqueued_at and body (bytes). Every
function here is a narrow, per-row projection: no shuffle, and the same code
serves batch DataFrames and streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import decode_orders, order_lines_as_written, order_reason

POSITION = ("partition_id", "msg_offset")
ORDER_COLUMNS = ("order_id", "customer_id", "order_lines", "amount", "timestamp")
STAMP_PREFIX = "stamped-"


def _valid_text(body: Column) -> Column:
    text = body.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def classify_messages(messages: DataFrame) -> DataFrame:
    """Add `reason` (null when accepted) and the decoded `order` struct to each message.

    Reasons, first failing check wins: 'null_body', 'invalid_utf8', 'not_json',
    'missing_field', 'bad_line', 'bad_amount', 'bad_timestamp'.
    """
    with_text = messages.withColumn("_text", _valid_text(F.col("body")))
    decoded = decode_orders(with_text, "_text", "order")
    reason = (
        F.when(F.col("body").isNull(), F.lit("null_body"))
        .when(F.col("_text").isNull(), F.lit("invalid_utf8"))
        .otherwise(order_reason(F.col("order")))
    )
    return decoded.withColumn("reason", reason).drop("_text")


def rows_where(df: DataFrame, condition: Column, columns: list) -> DataFrame:
    """The `columns` of the rows of `df` where `condition` holds.

    Written as a generator over a zero- or one-element array rather than as a
    filter: the optimizer pushes filters below projections by copying the
    projected expressions into the predicate, which would evaluate the JSON
    decoding once more per row. A generator stays where it is.
    """
    return df.select(F.inline(F.when(condition, F.array(F.struct(*columns)))))


def accepted_orders(classified: DataFrame) -> DataFrame:
    """The typed orders of accepted messages, with their position."""
    return rows_where(
        classified,
        F.col("reason").isNull(),
        ["partition_id", "msg_offset", "enqueued_at", *[F.col("order")[c].alias(c) for c in ORDER_COLUMNS]],
    )


def rejected_messages(classified: DataFrame) -> DataFrame:
    """The messages that fail a check, unchanged, with the first reason."""
    return rows_where(
        classified,
        F.col("reason").isNotNull(),
        ["partition_id", "msg_offset", "enqueued_at", "body", "reason"],
    )


def decode_values(messages: DataFrame, column: str = "body") -> DataFrame:
    """Add `value`: the message bytes decoded as UTF-8 text, null when they are not valid UTF-8."""
    return messages.withColumn("value", _valid_text(F.col(column)))


def parse_orders(messages: DataFrame, strict: bool = False) -> DataFrame:
    """Decode message bodies into typed nested orders, keeping only complete, valid ones.

    One row per accepted message, with its position; repeated messages give
    repeated orders. With `strict`, the first rejected message fails the job
    (with its position and reason) instead of being left out.
    """
    classified = classify_messages(messages)
    if strict:
        failure = F.concat_ws(
            " ", F.lit("rejected order message"), F.col("partition_id"), F.col("msg_offset"), F.col("reason")
        )
        classified = classified.withColumn("reason", F.when(F.col("reason").isNotNull(), F.raise_error(failure)))
    return accepted_orders(classified)


def order_rejects(messages: DataFrame) -> DataFrame:
    """The messages that `parse_orders` does not accept, with the first failing check."""
    return rejected_messages(classify_messages(messages))


def parse_order_lines(messages: DataFrame) -> DataFrame:
    """One row per object in a message's order_lines array, nulling values that do not parse.

    Messages that are not valid UTF-8 holding one JSON object with an
    order_lines array give no rows. line_index counts array positions from 0.
    """
    with_text = messages.select(*POSITION, _valid_text(F.col("body")).alias("_text"))
    lines = order_lines_as_written(with_text, "_text", "lines")
    return lines.select(*POSITION, F.explode("lines").alias("line")).select(
        *POSITION,
        F.col("line.line_index").alias("line_index"),
        F.col("line.product_id").alias("product_id"),
        F.col("line.volume").alias("volume"),
        F.col("line.price").alias("price"),
    )


def stamp_orders(messages: DataFrame) -> DataFrame:
    """Supply a stable order id and an arrival time where a message lacks them.

    A message is stamped when it would be accepted except that order_id or
    timestamp is absent or null. A missing id becomes 'stamped-' plus the
    SHA-256 of the body bytes (equal bodies, equal ids; a rerun gives the same
    ids); a missing time becomes enqueued_at. Returns one row per message that is
    then accepted, with id_stamped and time_stamped flags.
    """
    with_text = messages.withColumn("_text", _valid_text(F.col("body")))
    decoded = decode_orders(with_text, "_text", "order")
    reason = (
        F.when(F.col("body").isNull(), F.lit("null_body"))
        .when(F.col("_text").isNull(), F.lit("invalid_utf8"))
        .otherwise(order_reason(F.col("order"), optional=("order_id", "timestamp")))
    )
    order = F.col("order")
    return rows_where(
        decoded.withColumn("_reason", reason),
        F.col("_reason").isNull(),
        [
            *POSITION,
            F.coalesce(order["order_id"], F.concat(F.lit(STAMP_PREFIX), F.sha2(F.col("body"), 256))).alias("order_id"),
            F.coalesce(order["timestamp"], F.col("enqueued_at")).alias("timestamp"),
            (~order["has_order_id"]).alias("id_stamped"),
            (~order["has_timestamp"]).alias("time_stamped"),
        ],
    )


def line_total(order_lines: Column) -> Column:
    """Sum of volume x price over the lines in array order; 0 for no lines."""
    return F.aggregate(
        order_lines,
        F.lit(0.0),
        lambda acc, x: acc + x["volume"].cast("double") * x["price"],
    )


def order_amount(orders: DataFrame) -> DataFrame:
    """Each accepted order's stated amount next to the total recomputed from its lines."""
    return orders.select(
        *POSITION,
        "order_id",
        "amount",
        line_total(F.col("order_lines")).alias("line_total"),
    )
