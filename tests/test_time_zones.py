"""Results do not depend on the session time zone: times are instants, days are UTC days."""

from __future__ import annotations

import collections

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.jobs import batch

QUERIES = ["top_industries", "top_industries_by_day", "daily_orders", "spread_over_day", "load_order_history",
           "export_order_history", "price_lines", "append_new_orders", "new_customers"]


def _instants(df):
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.unix_micros(f.name).alias(f.name))
        elif isinstance(f.dataType, (T.ArrayType, T.StructType)):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name).cast("string").alias(f.name))
    return collections.Counter(tuple(r) for r in df.select(*cols).collect())


@pytest.mark.parametrize("name", QUERIES)
def test_same_result_in_another_session_time_zone(spark, tables_small, name):
    utc = _instants(getattr(batch, name)(spark, tables_small))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = _instants(getattr(batch, name)(spark, tables_small))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc
