"""Loads that move, reorder or rename what earlier ones stored."""

from __future__ import annotations

import datetime
import os

import pytest

from orderlens.functions import ORDER_LINES_TYPE
from orderlens.jobs import batch, streams
from orderlens.operators.history import classify_history_lines
from orderlens.sources.bus import MESSAGE_SCHEMA
from orderlens.sources.jsonl import latest_export, read_written_orders, write_order_lines_file
from orderlens.sources.landed_csv import CUSTOMER_CSV_COLUMNS, read_landed_csv
from orderlens.sources.zones import Zones, land_raw, read_raw
from orderlens.streaming.ingest import live_order_rows, start_live_orders
from orderlens.streaming.outputs import start_deduplicated

LINE = '{"order_id": "%s", "customer_id": "c", "order_lines": [], "amount": 0, "timestamp": "%s"}'


def test_an_earlier_copy_moves_an_order_off_its_only_day(spark, scratch):
    zones = Zones(spark, scratch)
    for file, day in (("b", "2026-02-02"), ("a", "2026-02-01")):
        line = LINE % ("o1", f"{day}T00:00:00")
        zones.load_history(classify_history_lines(spark.createDataFrame([(file, 1, line)], "file_name string, line_no bigint, line string")))
    rows = spark.read.parquet(zones.curated("order_history")).collect()
    assert [(r.order_id, str(r.order_date)) for r in rows] == [("o1", "2026-02-01")]


def test_a_history_load_leaves_stored_files_of_its_days_alone(spark, scratch):
    zones = Zones(spark, scratch)
    stored = []
    # Made-up orders; the third file has an order of the first one again, with a later time.
    for file, orders in (("a", ("o1", "o2")), ("b", ("o3",)), ("c", ("o1", "o4"))):
        lines = [(file, n, LINE % (order, f"2026-02-01T0{ord(file) - 97}:00:00")) for n, order in enumerate(orders, 1)]
        zones.load_history(classify_history_lines(spark.createDataFrame(lines, "file_name string, line_no bigint, line string")))
        table = spark.read.parquet(zones.curated("order_history"))
        assert set(stored) <= set(table.inputFiles())
        stored = table.inputFiles()
    assert sorted((r.order_id, r.source_file) for r in table.collect()) == [("o1", "a"), ("o2", "a"), ("o3", "b"), ("o4", "c")]


def test_csv_files_with_columns_in_different_orders(spark, scratch):
    for name, text in (("1.csv", "customer_id,company_name,specialized_industries\nc1,Alpha,x\n"), ("2.csv", "company_name,customer_id,specialized_industries\nBeta,c2,y\n")):
        with open(os.path.join(scratch, name), "w") as file:
            file.write(text)
    rows = read_landed_csv(spark, scratch, CUSTOMER_CSV_COLUMNS).orderBy("customer_id").collect()
    assert [tuple(r) for r in rows] == [("c1", "Alpha", "x"), ("c2", "Beta", "y")]


def test_file_names_like_dates_stay_text(spark, scratch):
    rows = spark.createDataFrame([("c1", "2026-01-05")], "customer_id string, source_file string")
    land_raw(spark, rows, f"{scratch}/raw")
    assert read_raw(spark, f"{scratch}/raw", rows.columns).collect() == rows.collect()


def test_a_late_first_copy_stays_in_the_deduplicated_stream(spark, scratch):
    start = datetime.datetime(2026, 3, 1)
    for number in range(4):
        # The last batch has an order that is two days old when it first arrives.
        ordered = start - datetime.timedelta(days=2) if number == 3 else start + datetime.timedelta(hours=3 * number)
        body = bytearray((LINE % (f"o{number}", ordered.isoformat())).encode())
        rows = [(0, number, start + datetime.timedelta(hours=3 * number), body)]
        spark.createDataFrame(rows, MESSAGE_SCHEMA).write.mode("append").parquet(f"{scratch}/in")
        messages = spark.readStream.schema(MESSAGE_SCHEMA).parquet(f"{scratch}/in")
        start_deduplicated(messages, f"{scratch}/out", f"{scratch}/checkpoint").awaitTermination()
    assert {r.order_id for r in spark.read.parquet(f"{scratch}/out").collect()} == {"o0", "o1", "o2", "o3"}


def test_a_partition_read_far_behind_another_loses_no_order(spark, scratch):
    # Made-up messages: the second micro-batch has a partition that is three hours behind, and a redelivery.
    start = datetime.datetime(2026, 3, 1, 12)
    parts = [[(0, 0, start, "a"), (0, 1, start, "b")], [(1, 0, start - datetime.timedelta(hours=3), "c"), (0, 2, start, "a")], [(1, 1, start - datetime.timedelta(hours=3), "d")]]
    for part in parts:
        rows = [(p, o, at, bytearray((LINE % (order, at.isoformat())).encode())) for p, o, at, order in part]
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        messages = spark.readStream.schema(MESSAGE_SCHEMA).parquet(f"{scratch}/in")
        start_deduplicated(messages, f"{scratch}/out", f"{scratch}/checkpoint").awaitTermination()
    assert sorted(r.order_id for r in spark.read.parquet(f"{scratch}/out").collect()) == ["a", "b", "c", "d"]


def test_an_export_takes_the_place_of_the_one_before(spark, scratch):
    schema = f"order_id string, customer_id string, order_lines {ORDER_LINES_TYPE.simpleString()}, amount double, timestamp timestamp"
    for order in ("first", "second"):
        orders = spark.createDataFrame([(order, "c", [], 0.0, datetime.datetime(2026, 3, 1))], schema)
        write_order_lines_file(orders, f"{scratch}/export")
        assert [r.order_id for r in read_written_orders(spark, latest_export(spark, f"{scratch}/export")).collect()] == [order]


def _messages(spark, orders):
    """Made-up messages from (offset, order id, day)."""
    rows = [(0, offset, datetime.datetime(2026, 3, 9), bytearray((LINE % (order, f"{day}T10:00:00")).encode())) for offset, order, day in orders]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_streams_and_batch_jobs_share_the_live_table(spark, scratch):
    zones = Zones(spark, scratch)
    stored = lambda: sorted((r.order_id, str(r.order_date)) for r in zones.live_orders().collect())

    def stream(orders, checkpoint="live"):
        if orders:
            _messages(spark, orders).write.mode("append").parquet(f"{scratch}/in")
        messages = spark.readStream.schema(MESSAGE_SCHEMA).parquet(f"{scratch}/in")
        start_live_orders(messages, zones.curated("live_orders"), zones.checkpoint(checkpoint), rejects_path=zones.quarantine("order_messages")).awaitTermination()

    stream([(1, "a", "2026-03-01"), (2, "b", "2026-03-02"), (3, "c", "2026-03-03")])
    more = live_order_rows(_messages(spark, [(4, "a", "2026-03-04"), (5, "d", "2026-03-04")])).drop("partition_id", "msg_offset")
    assert [r.order_id for r in zones.append_orders(more).collect()] == ["d"]
    assert zones.append_orders(more).count() == 0
    # The second of March has no order in the retained messages any more.
    retained = live_order_rows(_messages(spark, [(1, "a", "2026-03-01"), (6, "e", "2026-03-03")]))
    for _ in range(2):
        zones.live.replace_days(retained, datetime.date(2026, 3, 2), datetime.date(2026, 3, 3))
        assert stored() == [("a", "2026-03-01"), ("d", "2026-03-04"), ("e", "2026-03-03")]
    stream([(7, "f", "2026-03-02")])
    everything = [("a", "2026-03-01"), ("d", "2026-03-04"), ("e", "2026-03-03"), ("f", "2026-03-02")]
    assert stored() == everything


def test_a_repeated_micro_batch_adds_nothing(spark, scratch):
    zones = Zones(spark, scratch)
    _messages(spark, [(1, "a", "2026-03-01"), (2, "b", "2026-03-02")]).write.parquet(f"{scratch}/in")
    # A stream without the first one's checkpoint reads the same micro-batch again.
    for checkpoint in ("first", "second"):
        messages = spark.readStream.schema(MESSAGE_SCHEMA).parquet(f"{scratch}/in")
        start_live_orders(messages, zones.curated("live_orders"), zones.checkpoint(checkpoint)).awaitTermination()
    assert sorted(r.order_id for r in zones.live_orders().collect()) == ["a", "b"]


def test_lasting_tables_keep_their_catalog_name(spark, scratch):
    lasting = Zones(spark, f"{scratch}/lasting", database="cleansed_lasting")
    for _ in range(2):
        lasting.create_tables()
    with pytest.raises(ValueError, match="is registered at"):
        Zones(spark, f"{scratch}/other", database="cleansed_lasting", one_run=True).create_tables()
    for run in ("one", "two"):
        Zones(spark, f"{scratch}/{run}", database="cleansed_runs", one_run=True).create_tables()


def test_loads_continue_the_tables_of_earlier_ones(spark, tables_tiny, scratch):
    orders = batch.backfill_live_orders(spark, tables_tiny, root=scratch).count()
    assert streams.ingest_order_stream(spark, tables_tiny, root=scratch).count() == orders
    assert batch.append_new_orders(spark, tables_tiny, root=scratch).count() == 0
    spark.sql("DROP TABLE curated.live_orders")  # frees the name for other tests; the files stay
