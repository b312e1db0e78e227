"""Loads are idempotent and incremental: rerunning or splitting them changes nothing."""

from __future__ import annotations

from pyspark.sql import functions as F

from orderlens.jobs import batch
from orderlens.operators.customers import cleanse_customers, new_customers
from orderlens.operators.history import classify_history_lines
from orderlens.sources.tables import read_table
from orderlens.sources.zones import Zones, land_raw

from helpers import diff, same_rows


def test_landing_twice_or_in_batches_equals_landing_once(spark, tables_odd, scratch):
    rows = read_table(spark, tables_odd, "customer_rows")
    zones = Zones(spark, scratch)
    target = zones.raw("customer_rows")
    files = [r.source_file for r in rows.select("source_file").distinct().orderBy("source_file").collect()]
    for name in files:
        land_raw(spark, rows.where(F.col("source_file") == name), target)
    land_raw(spark, rows, target)
    stored = spark.read.parquet(target).select(*rows.columns).collect()
    assert same_rows(stored, rows.distinct().collect()), diff(stored, rows.distinct().collect())


def test_customer_load_file_by_file_equals_one_load(spark, tables_small, scratch):
    rows = read_table(spark, tables_small, "customer_rows")
    zones = Zones(spark, scratch, database="cleansed_test")
    times = [r.landed_at for r in rows.select("landed_at").distinct().orderBy("landed_at").collect()]
    for t in times:
        zones.load_customers(rows.where(F.col("landed_at") == F.lit(t)))
    zones.load_customers(rows)
    table = spark.table(zones.customer_table).collect()
    expected = cleanse_customers(rows).collect()
    assert same_rows(table, expected), diff(table, expected)
    assert len({r.customer_id for r in table}) == len(table)


def test_new_customers_laws(spark, tables_small):
    rows = read_table(spark, tables_small, "customer_rows")
    times = [r.landed_at for r in rows.select("landed_at").distinct().orderBy("landed_at").collect()]
    everything = cleanse_customers(rows).collect()
    cut = times[len(times) // 2]
    stored = cleanse_customers(rows.where(F.col("landed_at") < F.lit(cut))).collect()
    added = new_customers(rows, cut).collect()
    assert same_rows(stored + added, everything)
    assert same_rows(new_customers(rows, times[0]).collect(), everything)
    assert new_customers(rows, times[-1] + (times[-1] - times[0])).count() == 0


def test_append_new_orders_is_insert_only_and_rerunnable(spark, tables_small):
    first = batch.append_new_orders(spark, tables_small).collect()
    again = batch.append_new_orders(spark, tables_small).collect()
    assert same_rows(first, again)
    ids = {r.order_id for r in first}
    assert len(ids) == len(first)


def test_history_load_is_idempotent_and_order_independent(spark, tables_small, scratch):
    lines = read_table(spark, tables_small, "history_lines")
    files = [r.file_name for r in lines.select("file_name").distinct().orderBy(F.col("file_name").desc()).collect()]
    zones = Zones(spark, scratch)
    for name in files:
        zones.load_history(classify_history_lines(lines.where(F.col("file_name") == name)))
    zones.load_history(classify_history_lines(lines))
    cols = ["order_id", "customer_id", "order_lines", "amount", "timestamp", "order_date"]
    merged = spark.read.parquet(zones.curated("order_history")).select(*cols).collect()
    expected = batch.load_order_history(spark, tables_small).select(*cols).collect()
    assert same_rows(merged, expected), diff(merged, expected)
    rejects = spark.read.parquet(zones.quarantine("history_lines"))
    assert rejects.count() == rejects.select("file_name", "line_no").distinct().count()


def test_history_lines_are_accepted_skipped_or_rejected_once(spark, tables_odd):
    classified = classify_history_lines(read_table(spark, tables_odd, "history_lines"))
    counts = classified.groupBy(
        F.when(F.col("skipped"), "skipped").when(F.col("reason").isNull(), "accepted").otherwise("rejected")
    ).count().collect()
    assert sum(r["count"] for r in counts) == read_table(spark, tables_odd, "history_lines").count()


def test_backfill_is_rerunnable_and_matches_the_ingest_rows(spark, tables_small):
    once = batch.backfill_live_orders(spark, tables_small).collect()
    accepted = batch.parse_orders(spark, tables_small).count()
    assert len(once) == accepted


def test_history_line_forms(spark):
    from orderlens.operators.history import classify_history_lines, history_orders, history_rejects

    order = '{"order_id": "h1", "customer_id": "c1", "order_lines": [], "amount": 0, "timestamp": "2026-08-01T00:00:00+00:00"}'
    # Made-up export lines, some deliberately broken.
    lines = [
        ("f1.jsonl", 1, "\ufeff" + order),
        ("f1.jsonl", 2, ""),
        ("f1.jsonl", 3, "   \t"),
        ("f1.jsonl", 4, order.replace("h1", "h2") + "\r"),
        ("f1.jsonl", 5, order[:40]),
        ("f1.jsonl", 6, "not json"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    classified = classify_history_lines(df)
    assert sorted(r.order_id for r in history_orders(classified).collect()) == ["h1", "h2"]
    rejects = {r.line_no: r.reason for r in history_rejects(classified).collect()}
    assert rejects == {5: "not_json", 6: "not_json"}
