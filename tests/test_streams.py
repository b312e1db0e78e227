"""Streams consume messages that arrive in two rounds, with a restart between them,
and end with the same result as the batch queries over all messages."""

from __future__ import annotations

import datetime
import glob
import os
import random
import shutil

import pytest
from pyspark.sql import functions as F

from orderlens.jobs import batch
from orderlens.operators.customers import cleanse_customers
from orderlens.sources.bus import MESSAGE_SCHEMA, read_order_stream
from orderlens.sources.tables import read_table
from orderlens.sources.zones import Zones, local_path
from orderlens.streaming import ingest, outputs, totals
from orderlens.streaming.history import start_history_files

from helpers import diff, same_rows

FILES = 6


@pytest.fixture(scope="module")
def staged(spark, tables_small, tmp_path_factory):
    """order_messages written as FILES Parquet files in arrival order."""
    folder = str(tmp_path_factory.mktemp("staged-messages"))
    read_table(spark, tables_small, "order_messages").repartitionByRange(FILES, "enqueued_at", "partition_id", "msg_offset") \
        .sortWithinPartitions("enqueued_at").write.parquet(folder + "/all")
    return sorted(glob.glob(folder + "/all/part-*.parquet"))


def _arrive(files, folder):
    os.makedirs(folder, exist_ok=True)
    for f in files:
        shutil.copy(f, os.path.join(folder, os.path.basename(f)))


def _two_rounds(spark, staged, scratch, start):
    """Run `start(stream, zones)` over the first half of the files, then again after the rest arrive."""
    inbox = os.path.join(local_path(scratch), "inbox")
    zones = Zones(spark, scratch)
    half = len(staged) // 2
    for files in (staged[:half], staged[half:]):
        _arrive(files, inbox)
        stream = read_order_stream(spark, format="parquet", path=inbox, max_per_trigger=1)
        for query in start(stream, zones):
            query.awaitTermination()
    return zones


def test_ingest_restart_loses_and_repeats_nothing(spark, tables_small, staged, scratch):
    def start(stream, zones):
        return [ingest.start_live_orders(stream, zones.curated("live_orders"), zones.checkpoint("live"),
                                         rejects_path=zones.quarantine("order_messages"))]

    zones = _two_rounds(spark, staged, scratch, start)
    live = zones.live_orders().collect()
    expected = batch.backfill_live_orders(spark, tables_small).collect()
    assert same_rows(live, expected), diff(live, expected)
    rejects = spark.read.parquet(zones.quarantine("order_messages")).collect()
    expected_rejects = batch.order_rejects(spark, tables_small).collect()
    assert same_rows(rejects, expected_rejects), diff(rejects, expected_rejects)


def test_running_totals_equal_batch_totals(spark, tables_small, staged, scratch):
    customers = cleanse_customers(read_table(spark, tables_small, "customer_rows"))

    def start(stream, zones):
        return [
            totals.daily_totals(spark, zones.curated("daily")).start(stream, zones.checkpoint("daily")),
            totals.customer_totals(spark, zones.curated("customers")).start(stream, zones.checkpoint("customers")),
            ingest.start_partition_progress(stream, zones.curated("progress"), zones.checkpoint("progress")),
        ]

    zones = _two_rounds(spark, staged, scratch, start)
    daily = totals.daily_orders_now(totals.daily_totals(spark, zones.curated("daily"))).collect()
    expected = batch.daily_orders(spark, tables_small).where("orders > 0").collect()
    assert same_rows(daily, expected), diff(daily, expected)
    by_customer = totals.customer_totals(spark, zones.curated("customers"))
    per_industry = totals.industry_totals_now(by_customer, customers).collect()
    expected_industry = (
        batch.industry_daily_orders(spark, tables_small)
        .groupBy("industry").agg(F.sum("orders").alias("orders"), F.sum("amount").alias("amount")).collect()
    )
    assert same_rows(per_industry, expected_industry), diff(per_industry, expected_industry)
    activity = totals.customer_activity_now(by_customer, customers).collect()
    expected_activity = batch.customer_activity(spark, tables_small).select(*activity[0].__fields__).collect()
    assert same_rows(activity, expected_activity), diff(activity, expected_activity)
    progress = {r.partition_id: r for r in spark.read.parquet(zones.curated("progress")).collect()}
    messages = read_table(spark, tables_small, "order_messages")
    assert sum(r.messages for r in progress.values()) == messages.count()
    assert sum(r.rejected for r in progress.values()) == batch.order_rejects(spark, tables_small).count()
    assert all(r.messages == r.accepted + r.rejected for r in progress.values())


def _orders(spark, copies):
    """Made-up messages from (order id, customer, amount, order time, arrival) with hours as times."""
    body = '{"order_id": "%s", "customer_id": "%s", "order_lines": [], "amount": %d, "timestamp": "2026-03-01T%02d:00:00"}'
    at = lambda hour: datetime.datetime(2026, 3, 1, hour, tzinfo=datetime.timezone.utc)
    rows = [(0, n, at(hour), bytearray((body % tuple(order)).encode())) for n, (*order, hour) in copies]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


@pytest.mark.parametrize("seed", range(3))
def test_corrected_orders_are_taken_back_in_any_order(spark, scratch, seed):
    copies = [
        ("a", "x", 5, 20, 21), ("a", "y", 7, 10, 22),  # moves to another customer and an earlier time
        ("b", "x", 1, 8, 8), ("b", "x", 1, 8, 12),  # in time, then repeated
        ("c", "x", 2, 9, 13), ("c", "x", 2, 9, 9),  # late until its first copy is read
        ("d", "z", 3, 23, 23), ("d", "z", 3, 4, 23),  # late only by its earlier copy
        ("e", "x", 4, 1, 9),
    ]
    numbered = list(enumerate(copies))
    random.Random(seed).shuffle(numbered)
    customers = spark.createDataFrame([(c, c, ["i"]) for c in "xyzw"], "customer_id string, company_name string, specialized_industries array<string>")
    by_customer = totals.customer_totals(spark, f"{scratch}/customers")
    for part in (numbered[:3], numbered[3:6], numbered[6:]):
        _orders(spark, part).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        stream = read_order_stream(spark, format="parquet", path=f"{scratch}/in")
        by_customer.start(stream, f"{scratch}/c1").awaitTermination()
        totals.start_late_orders(stream, f"{scratch}/late", f"{scratch}/c2").awaitTermination()
    found = {r.customer_id: (r.orders, r.amount, *[t and t.hour for t in (r.first_order_at, r.last_order_at)]) for r in totals.customer_activity_now(by_customer, customers).collect()}
    assert found == {"x": (3, 7.0, 1, 9), "y": (1, 7.0, 10, 10), "z": (1, 3.0, 4, 4), "w": (0, 0.0, None, None)}
    assert {r.order_id: r.lag_seconds / 3600 for r in totals.late_orders_now(spark, f"{scratch}/late").collect()} == {"a": 11, "d": 19, "e": 8}


def test_streamed_late_orders_equal_the_batch_report(spark, tables_small, staged, scratch):
    zones = _two_rounds(spark, staged, scratch, lambda stream, zones: [totals.start_late_orders(stream, zones.curated("late"), zones.checkpoint("late"))])
    late = totals.late_orders_now(spark, zones.curated("late")).collect()
    expected = batch.late_orders(spark, tables_small).collect()
    assert same_rows(late, expected), diff(late, expected)


def test_streamed_ranking_equals_batch_ranking(spark, tables_small, staged, scratch):
    customers = cleanse_customers(read_table(spark, tables_small, "customer_rows"))

    def start(stream, zones):
        return [totals.start_top_industries(stream, customers, zones.curated("consumed"), zones.curated("top"),
                                            zones.checkpoint("top"))]

    zones = _two_rounds(spark, staged, scratch, start)
    ranking = spark.read.parquet(zones.curated("top")).collect()
    expected = batch.top_industries(spark, tables_small).collect()
    assert same_rows(ranking, expected), diff(ranking, expected)


def test_published_and_enriched_streams(spark, tables_small, staged, scratch):
    customers = cleanse_customers(read_table(spark, tables_small, "customer_rows"))

    def start(stream, zones):
        return [
            outputs.start_publish(stream, format="parquet", path=zones.curated("published"),
                                  checkpoint=zones.checkpoint("publish")),
            outputs.start_enrich(stream, customers, zones.curated("enriched"), zones.checkpoint("enrich")),
        ]

    zones = _two_rounds(spark, staged, scratch, start)
    published = spark.read.parquet(zones.curated("published"))
    accepted = batch.parse_orders(spark, tables_small)
    assert published.distinct().count() == accepted.count() == published.count()
    enriched = spark.read.parquet(zones.curated("enriched"))
    assert enriched.count() == accepted.join(customers.select("customer_id"), "customer_id").count()


def test_history_files_stream_equals_batch_load(spark, tables_small, scratch):
    lines = read_table(spark, tables_small, "history_lines")
    folder = os.path.join(local_path(scratch), "history-inbox")
    zones = Zones(spark, scratch)
    files = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    # Files arrive newest first, in two rounds.
    for round_files in (files[::-1][: len(files) // 2], files[::-1][len(files) // 2:]):
        for name in round_files:
            target = os.path.join(folder, name)
            os.makedirs(os.path.dirname(target), exist_ok=True)
            rows = lines.where(F.col("file_name") == name).orderBy("line_no").collect()
            with open(target, "w", encoding="utf-8", newline="") as out:
                for r in rows:
                    out.write(r.line + "\n")
        start_history_files(spark, folder, zones, zones.checkpoint("history"), max_files_per_trigger=1).awaitTermination()
    cols = ["order_id", "customer_id", "order_lines", "amount", "timestamp", "order_date"]
    streamed = spark.read.parquet(zones.curated("order_history")).select(*cols).collect()
    expected = batch.load_order_history(spark, tables_small).select(*cols).collect()
    assert same_rows(streamed, expected), diff(streamed, expected)
