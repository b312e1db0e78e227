"""Approximate queries stay within their error bounds against exact answers."""

from __future__ import annotations

import collections
import math

from pyspark.sql import functions as F

from orderlens.jobs import batch
from orderlens.plans import industry


def test_daily_customers_within_five_percent(spark, tables_small):
    orders = batch._deduplicated(spark, tables_small, with_lines=False)
    exact = {
        r.order_date: r.n
        for r in orders.groupBy(F.to_date(F.col("timestamp")).alias("order_date"))
        .agg(F.countDistinct("customer_id").alias("n"))
        .collect()
    }
    approx = {r.order_date: r.customers for r in batch.approx_daily_customers(spark, tables_small).collect()}
    assert set(approx) == set(exact)
    for day, n in exact.items():
        assert abs(approx[day] - n) <= max(1, 0.05 * n)


def test_amount_quantiles_within_rank_error(spark, tables_small):
    orders = batch._deduplicated(spark, tables_small, with_lines=False)
    customers = batch._customers(spark, tables_small)
    as_of = orders.agg(F.max("timestamp")).first()[0]
    in_base = industry._windows(F.lit(as_of), False)[0]
    amounts = collections.defaultdict(list)
    joined = orders.where(in_base).join(
        customers.select("customer_id", F.explode("specialized_industries").alias("industry")), "customer_id"
    )
    for r in joined.select("industry", "amount").collect():
        amounts[r.industry].append(r.amount)
    result = {r.industry: r for r in batch.approx_amount_quantiles(spark, tables_small).collect()}
    assert set(result) == set(amounts)
    for name, values in amounts.items():
        values.sort()
        n = len(values)
        for q, got in ((0.5, result[name].amount_p50), (0.9, result[name].amount_p90), (0.99, result[name].amount_p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, f"{got} is not an amount of {name}"
            assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_top_products_are_exact_counts(spark, tables_small):
    orders = batch._deduplicated(spark, tables_small)
    lines = orders.select(F.explode("order_lines").alias("l")).groupBy("l.product_id").count().collect()
    ranked = sorted(((r["count"], r.product_id) for r in lines), key=lambda x: (-x[0], x[1]))[:10]
    got = [(r.lines, r.product_id) for r in batch.approx_top_products(spark, tables_small).collect()]
    assert sorted(got, key=lambda x: (-x[0], x[1])) == ranked
