"""The industry ranking on a hand-computed case, its variants, and its laws on real tables."""

from __future__ import annotations

import datetime
import json

import pytest
from pyspark.sql import functions as F

from orderlens.jobs import batch
from orderlens.operators.customers import cleanse_customers
from orderlens.operators.messages import parse_orders
from orderlens.operators.orders import deduplicate_orders
from orderlens.plans import industry

AS_OF = datetime.datetime(2023, 8, 5, 12, 0, 0)

# Made-up customers and orders for the hand-computed case.
CUSTOMERS = [
    ("c1", "Alpha", "Food;Pharma"),
    ("c2", 'Beta "B", Ltd', "Pharma"),
    ("c3", "Gamma", "Coatings;Coatings"),
    ("c4", "Delta", "Mining"),
    ("c5", "Epsilon", None),
    ("c6", "Zeta", "Water; Food"),
]
ORDERS = [
    ("o1", "c1", 100, "2023-07-20T00:00:00"),
    ("o2", "c1", 300, "2023-08-05T12:00:00"),
    ("o2", "c1", 300, "2023-08-05T12:00:00"),
    ("o3", "c2", 200, "2023-08-04T12:00:00"),
    ("o4", "c3", 500, "2023-07-10T08:00:00+00:00"),
    ("o5", "c3", 100, "2023-08-05T01:00:00.000001"),
    ("o6", "c4", 900, "2023-07-30T00:00:00"),
    ("o7", "c1", 9999, "2023-07-06T12:00:00"),
    ("o8", "c1", 9999, "2023-08-05T12:00:00.000001"),
    ("o9", "c9", 50, "2023-08-05T03:00:00"),
    ("o10", "c5", 70, "2023-08-05T04:00:00"),
    ("o11", "c6", 200, "2023-08-05T06:00:00"),
]


@pytest.fixture(scope="module")
def case(spark):
    landed = datetime.datetime(2023, 8, 1, 7, 0, 0)
    rows = spark.createDataFrame(
        [(c, n, i, "customers_2023-08-01.csv", landed) for c, n, i in CUSTOMERS],
        "customer_id string, company_name string, specialized_industries string, source_file string, landed_at timestamp",
    )
    bodies = []
    for i, (oid, cid, amount, ts) in enumerate(ORDERS):
        body = {"order_id": oid, "customer_id": cid,
                "order_lines": [{"product_id": "p1", "volume": 1, "price": float(amount)}],
                "amount": float(amount), "timestamp": ts}
        bodies.append((0, i, datetime.datetime(2023, 8, 5, 13, 0, i), bytearray(json.dumps(body).encode())))
    messages = spark.createDataFrame(bodies, "partition_id int, msg_offset bigint, enqueued_at timestamp, body binary")
    return deduplicate_orders(parse_orders(messages)), cleanse_customers(rows)


def _rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy("rank").collect()]


def test_flagship_ranking(case):
    orders, customers = case
    top = industry.top_industries(orders, customers, AS_OF)
    assert _rows(top, "rank", "industry", "orders_30d", "orders_24h") == [
        (1, "Coatings", 2, 1), (2, "Pharma", 3, 1), (3, "Food", 3, 2)
    ]
    got = {r.industry: r for r in top.collect()}
    assert got["Coatings"].past_30_days_avg_price == pytest.approx(300)
    assert got["Coatings"].last_24_hours_avg_price == pytest.approx(100)
    assert got["Coatings"].change_in_24_hours == pytest.approx(-200)
    assert got["Food"].change_in_24_hours == pytest.approx(50)


def test_change_table_keeps_industries_without_recent_orders(case):
    orders, customers = case
    change = {r.industry: r for r in industry.industry_change(orders, customers, AS_OF).collect()}
    assert set(change) == {"Coatings", "Pharma", "Food", "Water", "Mining"}
    assert change["Mining"].orders_24h == 0 and change["Mining"].change_in_24_hours is None
    assert change["Water"].change_in_24_hours == pytest.approx(0)


def test_daily_total_ranking(case):
    orders, customers = case
    top = industry.top_industries_daily_total(orders, customers, AS_OF)
    assert [r.industry for r in top.orderBy("rank").collect()] == ["Food", "Pharma", "Water"]
    food = top.where(F.col("industry") == "Food").first()
    assert food.total_24h == pytest.approx(500) and food.change_in_24_hours == pytest.approx(480)


def test_exclude_recent_ranking(case):
    orders, customers = case
    top = industry.top_industries_exclude_recent(orders, customers, AS_OF)
    assert _rows(top, "rank", "industry", "orders_30d") == [(1, "Coatings", 1), (2, "Food", 1), (3, "Pharma", 2)]
    assert top.where(F.col("industry") == "Coatings").first().change_in_24_hours == pytest.approx(-400)


def test_relative_ranking(case):
    orders, customers = case
    top = industry.top_industries_relative(orders, customers, AS_OF)
    assert [r.industry for r in top.orderBy("rank").collect()] == ["Coatings", "Pharma", "Food"]
    assert top.orderBy("rank").first().relative_change == pytest.approx(-2 / 3)


def test_line_price_ranking_equals_amount_for_single_unit_lines(case):
    orders, customers = case
    by_lines = industry.top_industries_line_price(orders, customers, AS_OF)
    assert _rows(by_lines, "industry", "lines_30d", "lines_24h") == [("Coatings", 2, 1), ("Pharma", 3, 1), ("Food", 3, 2)]


def test_distinct_customers_and_quantiles(case):
    orders, customers = case
    counts = {r.industry: r.customers for r in industry.industry_customers(orders, customers, AS_OF).collect()}
    assert counts == {"Food": 2, "Pharma": 2, "Coatings": 1, "Mining": 1, "Water": 1}
    q = {r.industry: r for r in industry.amount_quantiles(orders, customers, AS_OF).collect()}
    assert q["Coatings"].amount_p50 == 100 and q["Coatings"].amount_p99 == 500


def test_by_day_equals_single_runs(spark, tables_small):
    orders = batch._deduplicated(spark, tables_small, with_lines=False)
    customers = batch._customers(spark, tables_small)
    by_day = industry.top_industries_by_day(orders, customers).cache()
    days = [r.as_of for r in by_day.select("as_of").distinct().orderBy("as_of").collect()]
    assert len(days) > 20
    for as_of in days[::15] + days[-1:]:
        single = industry.top_industries(orders, customers, as_of).collect()
        expected = [(r.rank, r.industry, r.orders_30d, r.orders_24h) for r in single]
        got = [(r.rank, r.industry, r.orders_30d, r.orders_24h)
               for r in by_day.where(F.col("as_of") == F.lit(as_of)).orderBy("rank").collect()]
        assert got == expected


def test_top_is_first_rows_of_change_table(spark, tables_small):
    change = batch.industry_change(spark, tables_small).where(F.col("change_in_24_hours").isNotNull()).collect()
    ordered = sorted(change, key=lambda r: (-abs(r.change_in_24_hours), r.industry))[:3]
    top = batch.top_industries(spark, tables_small).orderBy("rank").collect()
    assert [r.industry for r in top] == [r.industry for r in ordered]


def test_flagship_plan_stays_in_the_jvm_and_pre_aggregates(spark, tables_small):
    plan = batch.top_industries(spark, tables_small)._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "partial_sum" in plan


def test_ranking_from_the_curated_table_equals_the_ranking(spark, tables_odd):
    assert sorted(map(tuple, batch.top_industries_curated(spark, tables_odd).collect())) == sorted(
        map(tuple, batch.top_industries(spark, tables_odd).collect())
    )
