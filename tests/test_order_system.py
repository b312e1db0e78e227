"""Pricing, nesting and timing of flat order lines, checked against plain Python."""

from __future__ import annotations

import bisect
import collections
import datetime
import math

from orderlens.jobs import batch
from orderlens.sources.tables import read_table

from helpers import diff


def _price_on(catalog, pid, day):
    entries = catalog.get(pid)
    if not entries or day is None:
        return None
    end = datetime.datetime.combine(day + datetime.timedelta(days=1), datetime.time())
    times = [t.replace(tzinfo=None) for t, _ in entries]
    i = bisect.bisect_left(times, end) - 1
    return entries[i][1] if i >= 0 else None


def _headers(spark, tables):
    best = {}
    for r in read_table(spark, tables, "order_headers").collect():
        key = (r.order_date, r.customer_id is None, r.customer_id or "")
        if r.order_id not in best or key < best[r.order_id][0]:
            best[r.order_id] = (key, r)
    return {k: v[1] for k, v in best.items()}


def test_assembled_orders_and_rejected_lines_cover_all_lines(spark, tables_odd):
    priced = batch.price_lines(spark, tables_odd).collect()
    rejected = batch.rejected_order_lines(spark, tables_odd).collect()
    assembled = batch.assemble_orders(spark, tables_odd).collect()
    kept = sum(len(o.order_lines) for o in assembled)
    assert kept + len(rejected) == len(priced)
    for o in assembled:
        total = 0.0
        for line in o.order_lines:
            total += line.volume * line.price
        assert math.isclose(o.amount, total, rel_tol=1e-12, abs_tol=1e-9)
    headers = _headers(spark, tables_odd)
    assert {o.order_id for o in assembled} == set(headers)


def test_spread_over_day_is_even_and_inside_the_day(spark, tables_small):
    rows = batch.spread_over_day(spark, tables_small).collect()
    per_day = collections.defaultdict(list)
    for r in rows:
        per_day[r.order_date].append((r.order_id, r.timestamp))
    for day, items in per_day.items():
        items.sort()
        n = len(items)
        midnight = datetime.datetime.combine(day, datetime.time())
        for i, (_, ts) in enumerate(items):
            assert ts - midnight == datetime.timedelta(microseconds=(i * 86_400_000_000) // n)


def test_export_round_trip_keeps_every_value(spark, tables_small):
    exported = {r.order_id: r for r in batch.export_order_history(spark, tables_small).collect()}
    assembled = {r.order_id: r for r in batch.assemble_orders(spark, tables_small).collect()}
    times = {r.order_id: r.timestamp for r in batch.spread_over_day(spark, tables_small).collect()}
    assert set(exported) == set(assembled)
    for oid, o in assembled.items():
        e = exported[oid]
        assert (e.customer_id, e.amount, e.timestamp) == (o.customer_id, o.amount, times[oid])
        assert [tuple(x) for x in e.order_lines] == [tuple(x) for x in o.order_lines]


def test_published_values_decode_to_the_same_orders(spark, tables_small):
    from pyspark.sql import functions as F
    from orderlens.operators.messages import parse_orders

    published = batch.publish_orders(spark, tables_small)
    as_messages = published.select(
        F.lit(0).alias("partition_id"), F.monotonically_increasing_id().alias("msg_offset"),
        F.current_timestamp().alias("enqueued_at"), F.col("value").cast("binary").alias("body"),
    )
    decoded = {r.order_id: r for r in parse_orders(as_messages).collect()}
    exported = {r.order_id: r for r in batch.export_order_history(spark, tables_small).collect() if r.customer_id}
    assert set(decoded) == set(exported)
    for oid, e in exported.items():
        d = decoded[oid]
        assert (d.customer_id, d.amount, d.timestamp) == (e.customer_id, e.amount, e.timestamp)
