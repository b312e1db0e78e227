"""Deduplicated orders and the checks and views built on them.

Input is accepted orders (see `messages.accepted_orders`): partition_id,
msg_offset, enqueued_at, order_id, customer_id, order_lines, amount, timestamp.

Deduplication is an aggregation keyed by order_id with a min over a struct, not
a window: partial aggregation before the shuffle collapses the copies of a hot
order id on the map side, so no task ever holds all copies of one key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import utc_date
from .messages import line_total
from .products import attach_day_price, known_product_ids


def _as_column(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def deduplicate_orders(
    orders: DataFrame, with_lines: bool = True, extra: tuple[str, ...] = ()
) -> DataFrame:
    """One row per order_id: the copy with the smallest (timestamp, customer_id, amount).

    Ties go to the earliest (enqueued_at, partition_id, msg_offset), so the
    result does not depend on message order or partitioning. `copies` counts the
    accepted messages of the order and `first_enqueued_at` is the earliest
    arrival. Set `with_lines=False` to leave order_lines out of the shuffle when
    a consumer does not need them. `extra` names more columns to carry along
    from the kept copy.
    """
    payload = [c for c in ("order_lines",) if with_lines] + list(extra)
    kept = F.struct(
        "timestamp", "customer_id", "amount", "enqueued_at", "partition_id", "msg_offset", *payload
    )
    grouped = orders.groupBy("order_id").agg(
        F.min(kept).alias("_kept"),
        F.count(F.lit(1)).alias("copies"),
        F.min("enqueued_at").alias("first_enqueued_at"),
    )
    cols = ["order_id", "customer_id"] + (["order_lines"] if with_lines else []) + ["amount", "timestamp"]
    return grouped.select(
        *[F.col("order_id")] + [F.col(f"_kept.{c}").alias(c) for c in cols[1:]],
        *[F.col(f"_kept.{c}").alias(c) for c in extra],
        "copies",
        "first_enqueued_at",
    )


def latest_timestamp(orders: DataFrame) -> Column:
    """The latest order timestamp, as a scalar subquery usable in expressions."""
    return orders.select(F.max("timestamp")).scalar()


def trailing_orders(orders: DataFrame, as_of=None, hours: int = 24) -> DataFrame:
    """Orders with as_of - hours < timestamp <= as_of (as_of defaults to the latest order)."""
    end = latest_timestamp(orders) if as_of is None else _as_column(as_of)
    start = end - F.make_dt_interval(F.lit(0), F.lit(hours))
    return orders.where((F.col("timestamp") > start) & (F.col("timestamp") <= end))


def daily_orders(orders: DataFrame, start=None, end=None) -> DataFrame:
    """Order count and amount for every UTC day from start to end, zero for empty days.

    start and end default to the first and last order day. The calendar is
    derived from the data and joined to the per-day totals; both sides hold one
    row per day.
    """
    per_day = orders.groupBy(utc_date(F.col("timestamp")).alias("order_date")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("amount")
    )
    bounds = per_day.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"))
    lo = F.col("lo") if start is None else F.to_date(_as_column(start))
    hi = F.col("hi") if end is None else F.to_date(_as_column(end))
    calendar = bounds.select(F.explode(F.sequence(lo, hi)).alias("order_date"))
    return calendar.join(per_day, "order_date", "left").select(
        "order_date",
        F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(F.col("amount"), F.lit(0.0)).alias("amount"),
    )


def enrich_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders of known customers with the customer's name and industries (exact id match)."""
    return orders.join(customers, "customer_id", "inner").select(
        "order_id", "customer_id", "company_name", "specialized_industries", "amount", "timestamp"
    )


def orphan_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders whose customer_id equals no cleansed customer id exactly."""
    return orders.join(customers.select("customer_id"), "customer_id", "left_anti").select(
        "order_id", "customer_id", "amount", "timestamp"
    )


def amount_mismatches(orders: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Orders whose stated amount differs from the sum of their lines by more than `tolerance`."""
    return (
        orders.select("order_id", "amount", line_total(F.col("order_lines")).alias("line_total"))
        .withColumn("difference", F.col("amount") - F.col("line_total"))
        .where(F.abs(F.col("difference")) > F.lit(tolerance))
    )


def redelivered_orders(accepted: DataFrame) -> DataFrame:
    """Order ids accepted from two or more messages, with distinct bodies and arrival span.

    `accepted` needs order_id, enqueued_at and body. Bodies are compared by their
    SHA-256, so only a fixed-size digest is shuffled.
    """
    per_body = accepted.groupBy("order_id", F.sha2(F.col("body"), 256).alias("_digest")).agg(
        F.count(F.lit(1)).alias("n"), F.min("enqueued_at").alias("lo"), F.max("enqueued_at").alias("hi")
    )
    return (
        per_body.groupBy("order_id")
        .agg(
            F.sum("n").alias("copies"),
            F.count(F.lit(1)).alias("distinct_bodies"),
            F.min("lo").alias("first_enqueued_at"),
            F.max("hi").alias("last_enqueued_at"),
        )
        .where(F.col("copies") >= 2)
    )


def late_orders(deduplicated: DataFrame, threshold_seconds: float = 3600.0) -> DataFrame:
    """Orders that first reached the bus more than `threshold_seconds` after their order time."""
    lag = (F.unix_micros("first_enqueued_at") - F.unix_micros("timestamp")) / F.lit(1_000_000.0)
    return deduplicated.select(
        "order_id", "timestamp", "first_enqueued_at", lag.alias("lag_seconds")
    ).where(F.col("lag_seconds") > F.lit(threshold_seconds))


def order_line_rows(orders: DataFrame) -> DataFrame:
    """One row per line of each order, with line_index counting from 0."""
    return orders.select(
        "order_id", "timestamp", F.posexplode("order_lines").alias("line_index", "line")
    ).select(
        "order_id",
        "timestamp",
        F.col("line_index").cast("int").alias("line_index"),
        F.col("line.product_id").alias("product_id"),
        F.col("line.volume").alias("volume"),
        F.col("line.price").alias("price"),
    )


def unknown_product_lines(orders: DataFrame, product_rows: DataFrame) -> DataFrame:
    """Lines naming a product id that no landed product record carries (after trimming)."""
    known = known_product_ids(product_rows)
    return (
        order_line_rows(orders)
        .join(known, "product_id", "left_anti")
        .select("order_id", "line_index", "product_id")
    )


def price_snapshot_drift(orders: DataFrame, timeline: DataFrame) -> DataFrame:
    """Lines whose unit price differs from the catalog price valid on the order's UTC day.

    Lines without a catalog price that day are left out.
    """
    lines = order_line_rows(orders).withColumn("_day", utc_date(F.col("timestamp")))
    priced = attach_day_price(lines, timeline, "product_id", "_day", "catalog_price")
    return priced.where(
        F.col("catalog_price").isNotNull() & (F.col("price") != F.col("catalog_price"))
    ).select("order_id", "line_index", "product_id", F.col("price").alias("line_price"), "catalog_price")


def window_from_curated(live: DataFrame, start, end, with_lines: bool = True) -> DataFrame:
    """Deduplicated orders with start < timestamp <= end, read from a table partitioned by order_date.

    Exact without reading the whole table: an order lies in the window when its
    kept copy (the smallest) does. So the window's copies are deduplicated among
    themselves, and orders that also have a copy at or before `start` are
    removed with an anti-join against the order ids of earlier partitions,
    which reads only order_id and timestamp there. Copies after `end` can never
    be the kept one of an order with a copy inside the window. Ties between
    copies of equal (timestamp, customer_id, amount) differ at most in their
    lines; set `with_lines=False` when the lines are not needed.
    """
    lo, hi = _as_column(start).cast("timestamp"), _as_column(end).cast("timestamp")
    ts = F.col("timestamp")
    inside = live.where(
        (F.col("order_date") >= utc_date(lo)) & (F.col("order_date") <= utc_date(hi)) & (ts > lo) & (ts <= hi)
    )
    earlier = live.where((F.col("order_date") <= utc_date(lo)) & (ts <= lo)).select("order_id").distinct()
    payload = ["order_lines"] if with_lines else []
    kept = F.struct("timestamp", "customer_id", "amount", *payload)
    deduplicated = inside.groupBy("order_id").agg(F.min(kept).alias("_k")).select(
        "order_id",
        *[F.col(f"_k.{c}").alias(c) for c in ["customer_id", *payload, "amount", "timestamp"]],
    )
    return deduplicated.join(earlier, "order_id", "left_anti")
