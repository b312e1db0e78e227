"""Physical plans keep the properties the jobs are built for."""

from __future__ import annotations

import re

from orderlens.jobs import batch


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def _final(plan: str) -> str:
    return plan.split("== Initial Plan ==")[0]


def test_decoding_reads_each_body_at_most_three_ways(spark, tables_small):
    plan = _final(_plan(batch.parse_orders(spark, tables_small)))
    assert plan.count("from_json") <= 3
    assert not [line for line in plan.splitlines() if "Filter" in line and "from_json" in line]


def test_customer_scan_reads_only_needed_columns(spark, tables_small):
    plan = _plan(batch.cleanse_customers(spark, tables_small))
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    assert scans and all("source_file" not in s for s in scans)


def test_curated_ranking_prunes_partitions_and_columns(spark, tables_small):
    ranking = batch.top_industries_curated(spark, tables_small)
    days = set(re.findall(r"order_date=([0-9-]+)/", " ".join(ranking.inputFiles())))
    # The messages span 60 days; 30 days up to a time of day touch 31 dates.
    assert 25 < len(days) <= 31
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", _plan(ranking))
    orders = [s for s in scans if s.split(",")[0].startswith("order_id") or "amount" in s]
    assert orders and all("order_lines" not in s for s in orders)


def test_small_catalogs_are_broadcast(spark, tables_small):
    plan = _final(_plan(batch.price_lines(spark, tables_small)))
    assert "BroadcastHashJoin" in plan


def test_batch_jobs_run_no_python(spark, tables_small):
    for job in (batch.top_industries, batch.deduplicate_orders, batch.assemble_orders, batch.load_order_history):
        plan = _plan(job(spark, tables_small))
        assert "Python" not in plan
