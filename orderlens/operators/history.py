"""Exported order history (JSON Lines) and its union with live orders.

History lines carry file_name, line_no and line. A line is classified like a message
body after removing a leading byte-order mark and trailing white space; blank
lines are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import decode_orders, order_reason, strip_spaces, utc_date
from .messages import rows_where

ORDER_COLUMNS = ("order_id", "customer_id", "order_lines", "amount", "timestamp")


def classify_history_lines(lines: DataFrame) -> DataFrame:
    """Add `skipped` (blank lines), `reason` (null when accepted) and the decoded `order`."""
    text = F.regexp_replace(F.regexp_replace(F.col("line"), "^\ufeff", ""), r"\s+$", "")
    staged = lines.withColumn("_text", text)
    decoded = decode_orders(staged, "_text", "order")
    skipped = strip_spaces(F.col("_text")) == F.lit("")
    return (
        decoded.withColumn("skipped", skipped)
        .withColumn("reason", F.when(~F.col("skipped"), order_reason(F.col("order"))))
        .drop("_text")
    )


def history_rejects(classified: DataFrame) -> DataFrame:
    """Lines that are neither accepted nor skipped, unchanged, with the first failing check."""
    return rows_where(
        classified, ~F.col("skipped") & F.col("reason").isNotNull(), ["file_name", "line_no", "line", "reason"]
    )


def history_candidates(classified: DataFrame) -> DataFrame:
    """Accepted history lines as orders with their file position and order_date."""
    return rows_where(
        classified,
        ~F.col("skipped") & F.col("reason").isNull(),
        [
            *[F.col("order")[c].alias(c) for c in ORDER_COLUMNS],
            utc_date(F.col("order")["timestamp"]).alias("order_date"),
            F.col("file_name").alias("source_file"),
            F.col("line_no").alias("source_line"),
        ],
    )


def keep_first_copy(candidates: DataFrame) -> DataFrame:
    """One row per order_id: smallest (timestamp, customer_id, amount), then file position.

    A min over a struct is associative, so merging already kept rows with new
    candidates gives the same result as keeping over all candidates at once.
    """
    kept = F.struct(
        "timestamp", "customer_id", "amount", "source_file", "source_line", "order_lines", "order_date"
    )
    grouped = candidates.groupBy("order_id").agg(F.min(kept).alias("_k"))
    return grouped.select(
        "order_id",
        *[F.col(f"_k.{c}").alias(c) for c in ("customer_id", "order_lines", "amount", "timestamp", "order_date")],
        F.col("_k.source_file").alias("source_file"),
        F.col("_k.source_line").alias("source_line"),
    )


def history_orders(classified: DataFrame) -> DataFrame:
    """One row per order_id of the accepted lines, with order_date = UTC date of timestamp.

    The copy with the smallest (timestamp, customer_id, amount) wins, then the
    smallest (file_name, line_no), so files may be loaded in any order.
    """
    return keep_first_copy(history_candidates(classified)).select(*ORDER_COLUMNS, "order_date")


def all_orders(history: DataFrame, live: DataFrame) -> DataFrame:
    """History and deduplicated live orders combined, one row per order_id.

    The row with the smallest (timestamp, customer_id, amount) is kept; on a tie
    the history row. `source` says where the kept row came from.
    """
    cols = ["order_id", "customer_id", "order_lines", "amount", "timestamp"]
    both = history.select(*cols, F.lit("history").alias("source")).unionByName(
        live.select(*cols, F.lit("live").alias("source"))
    )
    kept = F.struct("timestamp", "customer_id", "amount", "source", "order_lines")
    grouped = both.groupBy("order_id").agg(F.min(kept).alias("_k"))
    return grouped.select(
        "order_id",
        F.col("_k.customer_id").alias("customer_id"),
        F.col("_k.order_lines").alias("order_lines"),
        F.col("_k.amount").alias("amount"),
        F.col("_k.timestamp").alias("timestamp"),
        utc_date(F.col("_k.timestamp")).alias("order_date"),
        F.col("_k.source").alias("source"),
    )
