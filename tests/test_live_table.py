"""The live order table: loads show as a whole, repeat nothing, and days can be rewritten meanwhile."""

from __future__ import annotations

import datetime
import random

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from orderlens.jobs import batch
from orderlens.operators.customers import unify_industry_names
from orderlens.operators.messages import line_total
from orderlens.operators.orders import deduplicate_orders
from orderlens.plans.industry import explain_industry_change, industry_change
from orderlens.sources import live_table
from orderlens.sources.bus import MESSAGE_SCHEMA
from orderlens.sources.live_table import LiveTable
from orderlens.sources.zones import Zones
from orderlens.streaming.ingest import load_messages

LINE = '{"order_id": "%s", "customer_id": "%s", "order_lines": [], "amount": %d, "timestamp": "%s"}'
NOW = datetime.datetime(2026, 3, 9)


def messages(spark, orders, first=0):
    """Made-up messages from (order id, customer, amount, time), at offsets from `first`."""
    rows = [(0, first + i, NOW, bytearray((LINE % order).encode())) for i, order in enumerate(orders)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def stored(live):
    return sorted((r.order_id, r.customer_id, r.amount, str(r.timestamp), str(r.order_date)) for r in live.now().read().collect())


def test_compaction_keeps_the_first_copy_and_moves_it_off_other_days(spark, scratch):
    live = LiveTable(spark, f"{scratch}/live")
    load_messages(messages(spark, [("a", "c", 5, "2026-03-02T10:00:00"), ("b", "c", 1, "2026-03-03T10:00:00")]), live, None)
    live.compact()
    assert live.now().is_compact()
    # Copies on an earlier day, on the same time with another amount, and a day that only has a copy.
    load_messages(messages(spark, [("a", "c", 5, "2026-03-01T10:00:00"), ("b", "c", 0, "2026-03-03T10:00:00"), ("b", "c", 0, "2026-03-04T10:00:00")], 2), live, None)
    assert len(stored(live)) == 5 and not live.now().is_compact()
    live.compact()
    compact = [("a", "c", 5.0, "2026-03-01 10:00:00", "2026-03-01"), ("b", "c", 0.0, "2026-03-03 10:00:00", "2026-03-03")]
    assert stored(live) == compact
    files = live.now().read().inputFiles()
    live.compact()
    assert sorted(live.now().read().inputFiles()) == sorted(files) and len(files) == 2
    assert not any(folder in file for folder in live.replaced_folders() for file in files)


def test_orders_added_during_a_compaction_stay(spark, scratch, monkeypatch):
    live, other = LiveTable(spark, f"{scratch}/live"), LiveTable(spark, f"{scratch}/live")
    load_messages(messages(spark, [("a", "c", 1, "2026-03-01T10:00:00")] * 3), live, None)
    add = LiveTable.add

    def add_late(*args, **kwargs):
        # Another load of the same day ends between the compaction's reading and its switch.
        monkeypatch.setattr(LiveTable, "add", add)
        load_messages(messages(spark, [("b", "c", 2, "2026-03-01T11:00:00")], 3), other, None)
        add(*args, **kwargs)

    monkeypatch.setattr(LiveTable, "add", add_late)
    live.compact()
    assert [r[0] for r in stored(other)] == ["a", "b"]


def test_a_load_that_was_interrupted_leaves_nothing_behind(spark, scratch, monkeypatch):
    live, quarantine = LiveTable(spark, f"{scratch}/live"), f"{scratch}/rejects"
    batch_rows = messages(spark, [("a", "c", 1, "2026-03-01T10:00:00"), ("b", "c", 1, "not a time")])
    with monkeypatch.context() as stop:
        # The orders are written, but not the file that makes them count.
        stop.setattr("orderlens.sources.live_table._ranges", lambda rows: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            load_messages(batch_rows, live, quarantine)
    assert stored(live) == []
    for _ in range(2):
        load_messages(batch_rows, live, quarantine)
    assert [r[0] for r in stored(live)] == ["a"]
    assert spark.read.parquet(quarantine).count() == 1


def test_loaded_positions_are_remembered_exactly(spark, scratch):
    live, draw = LiveTable(spark, f"{scratch}/live"), random.Random(4)
    border = 1 << 20
    everything = [(p, border - 40 + i) for p in (0, 1) for i in range(80)]
    positions = lambda rows: spark.createDataFrame(rows, "partition_id int, msg_offset bigint")
    known = set()
    nothing = messages(spark, []).select(F.lit("a").alias("order_id"), F.lit("c").alias("customer_id"), F.array().cast("array<struct<product_id:string,volume:bigint,price:double>>").alias("order_lines"), F.lit(0.0).alias("amount"), F.col("enqueued_at").alias("timestamp"), F.to_date("enqueued_at").alias("order_date"))
    for _ in range(3):
        some = draw.sample(everything, 50)
        live.add(nothing, positions(some))
        known |= set(some)
        assert {tuple(r) for r in live.not_loaded(positions(everything)).collect()} == set(everything) - known


def test_positions_become_ranges_before_they_are_sorted(spark):
    offsets = [-2, -1, *range(5, 200), 200, 200, 300, 2**20 - 1, 2**20]
    ranges = live_table._ranges(spark.createDataFrame([(0, o) for o in offsets], "partition_id int, msg_offset bigint"))
    found = sorted((r.first_offset, r.last_offset) for r in ranges.collect())
    assert found == [(-2, -1), (5, 200), (300, 300), (2**20 - 1, 2**20 - 1), (2**20, 2**20)]
    plan = ranges._jdf.queryExecution().executedPlan().toString()
    assert not any("Sort [" in line and "msg_offset" in line for line in plan.splitlines())


def test_the_task_that_writes_a_loads_file_gets_finished_ranges(spark, scratch, monkeypatch):
    live = LiveTable(spark, f"{scratch}/live")
    task = F.udf(lambda _: TaskContext.get().partitionId(), "bigint")
    columns = [F.lit(0).alias("partition_id"), F.lit(0).cast("bigint").alias("block"), task("id").alias("first_offset"), F.col("id").alias("last_offset")]
    monkeypatch.setattr(live_table, "_ranges", lambda positions: spark.range(0, 4, 1, 4).select(*columns))
    load_messages(messages(spark, [("a", "c", 1, "2026-03-01T10:00:00")]), live, None)
    assert len({r.first_offset for r in live._loads().where("partition_id is not null").collect()}) == 4


def test_a_load_holds_the_bodies_of_rejected_messages_only(spark, scratch, monkeypatch):
    held = []
    monkeypatch.setattr(LiveTable, "add", lambda self, orders, positions: held.extend(positions.where("body is not null").collect()))
    # The second time is deliberately broken.
    rows = messages(spark, [("a", "c", 1, "2026-03-01T10:00:00"), ("b", "c", 1, "never")])
    load_messages(rows, LiveTable(spark, f"{scratch}/live"), f"{scratch}/rejects")
    assert [(r.msg_offset, r.reason) for r in held] == [(1, "bad_timestamp")]
    assert b"never" in spark.read.parquet(f"{scratch}/rejects").first().body


def test_compaction_does_not_shuffle_all_orders_to_find_copies(spark, scratch, monkeypatch):
    live, plans, add = LiveTable(spark, f"{scratch}/live"), [], LiveTable.add

    def keep_plan(self, orders, **kwargs):
        plans.append(orders._jdf.queryExecution().executedPlan().toString())
        add(self, orders, **kwargs)

    load_messages(messages(spark, [("a", "c", 2, "2026-03-01T10:00:00"), ("a", "c", 1, "2026-03-01T10:00:00"), ("b", "c", 3, "2026-03-01T10:00:00")]), live, None)
    monkeypatch.setattr(LiveTable, "add", keep_plan)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as if the tables were large
    try:
        live.compact()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert [row[:3] for row in stored(live)] == [("a", "c", 1.0), ("b", "c", 3.0)]
    assert "SortMergeJoin" not in plans[0]


def test_refresh_twice_changes_nothing(spark, tables_small, scratch):
    first = batch.incremental_refresh(spark, tables_small, root=scratch).collect()
    zones = Zones(spark, scratch)
    orders, customers = stored(zones.live), spark.table(zones.customer_table).count()
    again = batch.incremental_refresh(spark, tables_small, root=scratch).collect()
    assert [r[1:] for r in again] == [r[1:] for r in first if r.load == 2] * 2
    assert stored(zones.live) == orders and spark.table(zones.customer_table).count() == customers
    for table in ("curated.live_orders", zones.customer_table):
        spark.sql(f"DROP TABLE {table}")  # frees the name for other tests; the files stay


def test_changes_add_up_to_that_of_the_mean_line_total(spark, tables_small):
    orders = deduplicate_orders(batch.parse_orders(spark, tables_small)).withColumn("amount", line_total(F.col("order_lines"))).checkpoint()
    customers = batch.cleanse_customers(spark, tables_small)
    parts = explain_industry_change(orders, customers).groupBy("industry").agg(F.sum("change").alias("parts"))
    whole = industry_change(orders, customers).where("orders_24h > 0")
    both = parts.join(whole, "industry", "full").select("parts", "change_in_24_hours").collect()
    assert both and all(abs(r.parts - r.change_in_24_hours) < 1e-3 for r in both)


def test_versions_adjoin_and_begin_with_the_cleansed_customers(spark, tables_odd):
    versions = batch.customer_versions(spark, tables_odd).collect()
    by_customer = {}
    for v in sorted(versions, key=lambda v: v.valid_from):
        by_customer.setdefault(v.customer_id, []).append(v)
    assert all(a.valid_to == b.valid_from for vs in by_customer.values() for a, b in zip(vs, vs[1:]))
    assert all(vs[-1].valid_to is None for vs in by_customer.values())
    key = lambda r: str((r.customer_id, r.company_name, r.specialized_industries))
    assert sorted(key(vs[0]) for vs in by_customer.values()) == sorted(map(key, batch.cleanse_customers(spark, tables_odd).collect()))


def test_unified_names_stay_as_they_are(spark):
    composed, split = "Caf\u00e9", "Cafe\u0301"
    rows = [("1", "A", [split, "food", "Food"]), ("2", None, [composed, "Food"]), ("3", "C", ["CAF\u00c9", composed]), ("4", "D", [])]
    customers = spark.createDataFrame(rows, "customer_id string, company_name string, specialized_industries array<string>")
    once = unify_industry_names(customers)
    expected = {"1": [composed, "Food"], "2": [composed, "Food"], "3": [composed], "4": []}
    assert {r.customer_id: r.specialized_industries for r in once.collect()} == expected
    assert {r.customer_id: r.specialized_industries for r in unify_industry_names(once).collect()} == expected
