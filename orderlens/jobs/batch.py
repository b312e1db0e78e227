"""Batch jobs over a folder of landed tables: each takes (spark, tables) and returns a DataFrame.

`tables` is a folder holding customer_rows, product_rows, order_messages,
history_lines, order_headers and order_lines as Parquet. Jobs that write
(landing, loading, quarantine, export) do so under a new folder of the shared
root (see `orderlens.session.shared_root`) and return what they read back. Those with
a `root` parameter continue the tables in that folder instead.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import customers as cu
from ..operators import history as hi
from ..operators import messages as me
from ..operators import order_system as osys
from ..operators import orders as od
from ..operators import products as pr
from ..operators import sales
from ..functions import utc_date, utc_midnight
from ..plans import activity, industry
from ..session import fresh_folder
from ..sources.jsonl import latest_export, read_written_orders, write_order_lines_file
from ..sources.live_table import LIVE_COLUMNS
from ..sources.tables import balance_partitions, read_table
from ..sources.zones import HISTORY_TABLE_SCHEMA, Zones, land_raw, read_raw
from ..streaming.ingest import live_order_rows, load_messages


# Tables whose rows are decoded (JSON); their scans are spread over all cores.
_DECODED = ("order_messages", "history_lines")


def _t(spark: SparkSession, tables: str, name: str) -> DataFrame:
    df = read_table(spark, tables, name)
    return balance_partitions(df) if name in _DECODED else df


def _zones(spark: SparkSession, name: str, root: str | None = None) -> Zones:
    """The zones below `root`, where earlier runs may have left tables, or below a new folder."""
    return Zones(spark, root or fresh_folder(spark, name), one_run=root is None)


def _deduplicated(spark: SparkSession, tables: str, with_lines: bool = True) -> DataFrame:
    return od.deduplicate_orders(me.parse_orders(_t(spark, tables, "order_messages")), with_lines=with_lines)


def _customers(spark: SparkSession, tables: str) -> DataFrame:
    return cu.cleanse_customers(_t(spark, tables, "customer_rows"))


def _history(spark: SparkSession, tables: str) -> DataFrame:
    return hi.history_orders(hi.classify_history_lines(_t(spark, tables, "history_lines")))


# --- customers -------------------------------------------------------------


def parse_customers(spark: SparkSession, tables: str) -> DataFrame:
    """Landed customer records typed, industries split exactly as written."""
    return cu.parse_customers(_t(spark, tables, "customer_rows"))


def cleanse_customers(spark: SparkSession, tables: str) -> DataFrame:
    """One clean row per customer: trimmed text, distinct industries, earliest record wins."""
    return _customers(spark, tables)


def customer_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantine landed customer records without a usable id."""
    zones = _zones(spark, "customer-rejects")
    return zones.write_quarantine("customer_rows", cu.customer_rejects(_t(spark, tables, "customer_rows")))


def explode_industries(spark: SparkSession, tables: str) -> DataFrame:
    """One row per cleansed customer and industry."""
    return cu.explode_industries(_customers(spark, tables))


def industry_customer_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Number of cleansed customers naming each industry."""
    return cu.industry_customer_counts(_customers(spark, tables))


def customers_without_industry(spark: SparkSession, tables: str) -> DataFrame:
    """Cleansed customers naming no industry."""
    return cu.customers_without_industry(_customers(spark, tables))


def conflicting_customers(spark: SparkSession, tables: str) -> DataFrame:
    """Customers landed with differing records that the insert-only load ignores."""
    return cu.conflicting_customers(_t(spark, tables, "customer_rows"))


def middle_landing(rows: DataFrame):
    """The middle one of the distinct landed_at times of a set of landed records (one scalar)."""
    micros = rows.select(F.unix_micros("landed_at").alias("t")).distinct()
    return micros.agg(F.timestamp_micros(F.percentile_approx("t", 0.5, 1_000_000))).first()[0]


def new_customers(spark: SparkSession, tables: str, cutoff=None) -> DataFrame:
    """Customers that landings from the cutoff on add to cleansed.customer.

    cutoff defaults to the middle landing time. The customers cleansed from the
    earlier landings are loaded first; the new ones are then appended and
    returned.
    """
    rows = _t(spark, tables, "customer_rows")
    cut = middle_landing(rows) if cutoff is None else cutoff
    zones = _zones(spark, "new-customers")
    zones.load_customers(rows.where(F.col("landed_at") < F.lit(cut)))
    return zones.append_customers(cu.new_customers(rows, cut))


def land_customer_files(spark: SparkSession, tables: str) -> DataFrame:
    """Land customer records into an empty raw zone; return the raw zone."""
    zones = _zones(spark, "land-customers")
    rows = _t(spark, tables, "customer_rows")
    land_raw(spark, rows, zones.raw("customer_rows"))
    return read_raw(spark, zones.raw("customer_rows"), rows.columns)


def load_customers(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Land all customer records and load those new to cleansed.customer; return the table."""
    zones = _zones(spark, "load-customers", root)
    land_raw(spark, _t(spark, tables, "customer_rows"), zones.raw("customer_rows"))
    zones.load_customers(spark.read.parquet(zones.raw("customer_rows")))
    return spark.table(zones.customer_table)


# --- products --------------------------------------------------------------


def parse_products(spark: SparkSession, tables: str) -> DataFrame:
    """Landed product records typed, price read as a finite decimal or null."""
    return pr.parse_products(_t(spark, tables, "product_rows"))


def cleanse_products(spark: SparkSession, tables: str) -> DataFrame:
    """One row per product with its current valid unit price."""
    return pr.cleanse_products(_t(spark, tables, "product_rows"))


def product_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantine landed product records with a blank id or an unreadable price."""
    zones = _zones(spark, "product-rejects")
    return zones.write_quarantine("product_rows", pr.product_rejects(_t(spark, tables, "product_rows")))


def price_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Catalog price changes per product, one row per landing that changed the price."""
    return pr.price_changes(_t(spark, tables, "product_rows"))


def land_product_files(spark: SparkSession, tables: str) -> DataFrame:
    """Land product records into an empty raw zone; return the raw zone."""
    zones = _zones(spark, "land-products")
    rows = _t(spark, tables, "product_rows")
    land_raw(spark, rows, zones.raw("product_rows"))
    return read_raw(spark, zones.raw("product_rows"), rows.columns)


# --- order messages --------------------------------------------------------


def parse_orders(spark: SparkSession, tables: str) -> DataFrame:
    """Accepted order messages as typed nested orders with their position."""
    return me.parse_orders(_t(spark, tables, "order_messages"))


def order_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantine the order messages that fail validation, with the first reason."""
    zones = _zones(spark, "order-rejects")
    rejects = me.order_rejects(_t(spark, tables, "order_messages"))
    return zones.write_quarantine("order_messages", rejects, key=["partition_id", "msg_offset"])


def parse_order_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Order lines inside message bodies, flattened with their position."""
    return me.parse_order_lines(_t(spark, tables, "order_messages"))


def order_amount(spark: SparkSession, tables: str) -> DataFrame:
    """Each accepted order's stated amount next to the total of its lines."""
    return me.order_amount(me.parse_orders(_t(spark, tables, "order_messages")))


def stamp_orders(spark: SparkSession, tables: str) -> DataFrame:
    """Accepted messages, with a stable id and arrival time supplied where missing."""
    return me.stamp_orders(_t(spark, tables, "order_messages"))


def deduplicate_orders(spark: SparkSession, tables: str) -> DataFrame:
    """One row per order id with the number of accepted copies."""
    return _deduplicated(spark, tables).drop("first_enqueued_at")


def redelivered_orders(spark: SparkSession, tables: str) -> DataFrame:
    """Order ids accepted from several messages: copies, distinct bodies, arrival span."""
    classified = me.classify_messages(_t(spark, tables, "order_messages"))
    accepted = me.rows_where(
        classified, F.col("reason").isNull(), [F.col("order.order_id").alias("order_id"), "enqueued_at", "body"]
    )
    return od.redelivered_orders(accepted)


def late_orders(spark: SparkSession, tables: str, threshold_seconds: float = 3600.0) -> DataFrame:
    """Orders that first reached the bus more than an hour after their order time."""
    return od.late_orders(_deduplicated(spark, tables, with_lines=False), threshold_seconds)


def amount_mismatches(spark: SparkSession, tables: str) -> DataFrame:
    """Orders whose amount differs from the sum of their lines by more than half a cent."""
    return od.amount_mismatches(_deduplicated(spark, tables))


def trailing_orders(spark: SparkSession, tables: str, as_of=None, hours: int = 24) -> DataFrame:
    """Deduplicated orders of the last `hours` up to as_of (default: latest order)."""
    orders = _deduplicated(spark, tables, with_lines=False)
    return od.trailing_orders(orders, as_of, hours).select("order_id", "customer_id", "amount", "timestamp")


def daily_orders(spark: SparkSession, tables: str, start=None, end=None) -> DataFrame:
    """Order count and amount for every day from the first to the last order day."""
    return od.daily_orders(_deduplicated(spark, tables, with_lines=False), start, end)


def enrich_orders(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicated orders of known customers with the customer's name and industries."""
    return od.enrich_orders(_deduplicated(spark, tables, with_lines=False), _customers(spark, tables))


def orphan_orders(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicated orders whose customer is not a cleansed customer."""
    return od.orphan_orders(_deduplicated(spark, tables, with_lines=False), _customers(spark, tables))


def unknown_product_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Lines of deduplicated orders naming a product missing from the product records."""
    return od.unknown_product_lines(_deduplicated(spark, tables), _t(spark, tables, "product_rows"))


def price_snapshot_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Lines whose price differs from the catalog price valid on the order's day."""
    timeline = pr.price_timeline(_t(spark, tables, "product_rows"))
    return od.price_snapshot_drift(_deduplicated(spark, tables), timeline)


def append_new_orders(spark: SparkSession, tables: str, cutoff=None, root: str | None = None) -> DataFrame:
    """Merge the last day's accepted orders into a live order table loaded with the earlier ones.

    cutoff defaults to midnight UTC of the latest arrival; orders before it are
    stored first, then the merge appends the unseen order ids and they are
    returned.
    """
    messages = _t(spark, tables, "order_messages")
    accepted = me.parse_orders(messages)
    last_midnight = utc_midnight(utc_date(F.max("enqueued_at")))
    cut = messages.agg(last_midnight).first()[0] if cutoff is None else cutoff
    zones = _zones(spark, "append-orders", root)

    def batch(cond):
        orders = od.deduplicate_orders(accepted.where(cond)).drop("copies", "first_enqueued_at")
        return orders.withColumn("order_date", utc_date(F.col("timestamp")))

    zones.append_orders(batch(F.col("enqueued_at") < F.lit(cut)))
    appended = zones.append_orders(batch(F.col("enqueued_at") >= F.lit(cut)))
    return appended.drop("order_date")


def backfill_live_orders(spark: SparkSession, tables: str, first_day=None, last_day=None, root: str | None = None) -> DataFrame:
    """Rebuild live orders in batch from the retained messages; return the whole table.

    Accepted orders whose order_date is in the range replace those days; rejects
    that aren't in the quarantine yet are added to it.
    """
    messages = _t(spark, tables, "order_messages")
    zones = _zones(spark, "backfill", root)
    zones.write_quarantine("order_messages", me.order_rejects(messages), key=["partition_id", "msg_offset"])
    all_days = first_day is None and last_day is None
    days = [d and datetime.date.fromisoformat(str(d)) for d in (first_day, last_day)]
    zones.live.replace_days(live_order_rows(messages), *days, positions=messages if all_days else None)
    return zones.live_orders()


# --- order system ----------------------------------------------------------


def price_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Each distinct flat order line with the catalog price valid on its order's day."""
    return osys.price_lines(
        _t(spark, tables, "order_lines"), _t(spark, tables, "order_headers"), _t(spark, tables, "product_rows")
    )


def assemble_orders(spark: SparkSession, tables: str) -> DataFrame:
    """Nested, priced orders built from flat headers and lines."""
    headers = _t(spark, tables, "order_headers")
    priced = osys.price_lines(_t(spark, tables, "order_lines"), headers, _t(spark, tables, "product_rows"))
    return osys.assemble_orders(priced, headers)


def rejected_order_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantine flat order lines that cannot be priced or attached to an order."""
    zones = _zones(spark, "line-rejects")
    return zones.write_quarantine("order_lines", osys.rejected_order_lines(price_lines(spark, tables)))


def orphan_order_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Order ids with lines but no header, with their line rows."""
    return osys.orphan_order_lines(_t(spark, tables, "order_lines"), _t(spark, tables, "order_headers"))


def spread_over_day(spark: SparkSession, tables: str) -> DataFrame:
    """Evenly spaced times for date-only order headers, in order id order."""
    return osys.spread_over_day(_t(spark, tables, "order_headers"))


def _system_orders(spark: SparkSession, tables: str) -> DataFrame:
    """The order system's orders, priced, nested and spaced over their day."""
    times = osys.spread_over_day(_t(spark, tables, "order_headers")).select("order_id", "timestamp")
    return assemble_orders(spark, tables).join(times, "order_id", "inner")


def export_order_history(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Write assembled, timed orders as JSON Lines and return them read back.

    In `target`, the export takes the place of earlier ones (see `write_order_lines_file`).
    """
    path = target or f"{fresh_folder(spark, 'order-export')}/orders"
    write_order_lines_file(_system_orders(spark, tables), path)
    return read_written_orders(spark, latest_export(spark, path))


def publish_orders(spark: SparkSession, tables: str, format: str = "parquet", path: str | None = None, options=None) -> DataFrame:
    """Publish exported orders with a customer, one JSON message per order; read the sink back."""
    from ..sources.bus import order_message_value, publish

    exported = export_order_history(spark, tables).where(F.col("customer_id").isNotNull())
    sink = path or fresh_folder(spark, "published-orders")
    publish(order_message_value(exported), format=format, path=sink, options=options)
    if format == "kafka":
        return exported.select("order_id")
    back = spark.read.format(format).load(sink)
    return back.select(
        F.get_json_object(F.col("value"), "$.order_id").alias("order_id"), F.col("value").cast("string").alias("value")
    )


# --- history ---------------------------------------------------------------


def load_order_history(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Merge the exported history lines into the curated history table; return it."""
    zones = _zones(spark, "history", root)
    zones.load_history(hi.classify_history_lines(_t(spark, tables, "history_lines")))
    table = zones.register("order_history", HISTORY_TABLE_SCHEMA)
    return spark.table(table).select(*hi.ORDER_COLUMNS, "order_date")


def history_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantine the history lines the load rejects, with the first reason."""
    zones = _zones(spark, "history-rejects")
    rejects = hi.history_rejects(hi.classify_history_lines(_t(spark, tables, "history_lines")))
    return zones.write_quarantine("history_lines", rejects, key=["file_name", "line_no"])


def all_orders(spark: SparkSession, tables: str) -> DataFrame:
    """History and live orders combined, one row per order."""
    return hi.all_orders(_history(spark, tables), _deduplicated(spark, tables))


# --- industry analytics ----------------------------------------------------


def top_industries(spark: SparkSession, tables: str, as_of=None, k: int = 3) -> DataFrame:
    """The k industries whose last 24 hours' mean order amount differs most from 30 days."""
    return industry.top_industries(_deduplicated(spark, tables, with_lines=False), _customers(spark, tables), as_of, k)


def industry_baseline(spark: SparkSession, tables: str, as_of=None) -> DataFrame:
    """Per industry: orders and mean amount in the 30 days up to as_of."""
    return industry.industry_baseline(_deduplicated(spark, tables, with_lines=False), _customers(spark, tables), as_of)


def industry_change(spark: SparkSession, tables: str, as_of=None) -> DataFrame:
    """Per industry: the last 24 hours' mean against the 30-day mean."""
    return industry.industry_change(_deduplicated(spark, tables, with_lines=False), _customers(spark, tables), as_of)


def top_industries_relative(spark: SparkSession, tables: str, as_of=None, k: int = 3) -> DataFrame:
    """Top industries by change relative to the 30-day mean."""
    return industry.top_industries_relative(
        _deduplicated(spark, tables, with_lines=False), _customers(spark, tables), as_of, k
    )


def top_industries_exclude_recent(spark: SparkSession, tables: str, as_of=None, k: int = 3) -> DataFrame:
    """Top industries against a baseline that leaves out the last 24 hours."""
    return industry.top_industries_exclude_recent(
        _deduplicated(spark, tables, with_lines=False), _customers(spark, tables), as_of, k
    )


def top_industries_daily_total(spark: SparkSession, tables: str, as_of=None, k: int = 3) -> DataFrame:
    """Top industries by the last 24 hours' total against the mean daily total."""
    return industry.top_industries_daily_total(
        _deduplicated(spark, tables, with_lines=False), _customers(spark, tables), as_of, k
    )


def top_industries_line_price(spark: SparkSession, tables: str, as_of=None, k: int = 3) -> DataFrame:
    """Top industries by the change of the mean unit price of ordered lines."""
    return industry.top_industries_line_price(_deduplicated(spark, tables), _customers(spark, tables), as_of, k)


def top_industries_by_day(spark: SparkSession, tables: str, k: int = 3) -> DataFrame:
    """The flagship ranking at the end of every day."""
    return industry.top_industries_by_day(_deduplicated(spark, tables, with_lines=False), _customers(spark, tables), k)


def top_industries_all_orders(spark: SparkSession, tables: str, as_of=None, k: int = 3) -> DataFrame:
    """The flagship ranking over history and live orders together.

    as_of defaults to the end of the exported history, where the live stream
    has taken over and the baseline lies mostly in history.
    """
    history = _history(spark, tables)
    orders = hi.all_orders(history, _deduplicated(spark, tables))
    end = history.agg(F.max("timestamp")).first()[0] if as_of is None else as_of
    return industry.top_industries(orders, _customers(spark, tables), end, k)


def industry_daily_orders(spark: SparkSession, tables: str) -> DataFrame:
    """Per industry and day: number and total amount of orders."""
    return industry.industry_daily_orders(_deduplicated(spark, tables, with_lines=False), _customers(spark, tables))


def approx_industry_customers(spark: SparkSession, tables: str, as_of=None) -> DataFrame:
    """Distinct ordering customers per industry over the 30 days up to as_of."""
    return industry.industry_customers(_deduplicated(spark, tables, with_lines=False), _customers(spark, tables), as_of)


def approx_amount_quantiles(spark: SparkSession, tables: str, as_of=None) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order amounts per industry."""
    return industry.amount_quantiles(_deduplicated(spark, tables, with_lines=False), _customers(spark, tables), as_of)


def approx_top_products(spark: SparkSession, tables: str) -> DataFrame:
    """The ten most often ordered products by number of lines."""
    return activity.top_products(_deduplicated(spark, tables), 10)


def approx_daily_customers(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct ordering customers per day."""
    return activity.daily_customers(_deduplicated(spark, tables, with_lines=False))


def top_industries_curated(spark: SparkSession, tables: str, as_of=None, k: int = 3, root: str | None = None) -> DataFrame:
    """The flagship ranking from the stored tables, cleansed.customer and curated.live_orders.

    With `root`, the tables that loads and streams have left there are read as they
    are; otherwise both are first loaded from the landed records. Only the 30 days'
    partitions are read, of a table that isn't compact also the ids of earlier orders. as_of defaults to the latest deduplicated order
    time, as in `top_industries`.
    """
    zones = _zones(spark, "curated-ranking", root)
    if root is None:
        zones.load_customers(_t(spark, tables, "customer_rows"))
        orders = _deduplicated(spark, tables).withColumn("order_date", utc_date(F.col("timestamp")))
        zones.live.add(orders.select(*LIVE_COLUMNS), compact=True)
    zones.create_tables()
    return industry.top_industries_from_curated(zones.live.now(), spark.table(zones.customer_table), as_of, k)


def customer_activity(spark: SparkSession, tables: str) -> DataFrame:
    """Per cleansed customer: first and last order, order count and total."""
    return activity.customer_activity(_deduplicated(spark, tables, with_lines=False), _customers(spark, tables))


def late_order_effect(spark: SparkSession, tables: str, as_of=None) -> DataFrame:
    """Per industry: the 24-hour change with and without orders that arrived over an hour late."""
    return industry.late_order_effect(_deduplicated(spark, tables, with_lines=False), _customers(spark, tables), as_of)


def customer_versions(spark: SparkSession, tables: str) -> DataFrame:
    """Every version of a customer with its period of validity."""
    return cu.customer_versions(_t(spark, tables, "customer_rows"))


def unify_industry_names(spark: SparkSession, tables: str) -> DataFrame:
    """Cleansed customers with one common name per industry, whatever its case or Unicode form."""
    return cu.unify_industry_names(_customers(spark, tables).checkpoint())


def products_bought_together(spark: SparkSession, tables: str) -> DataFrame:
    """Pairs of products that at least one in a thousand orders contain, and how much more often than chance."""
    return activity.products_bought_together(_deduplicated(spark, tables))


def explain_industry_change(spark: SparkSession, tables: str, as_of=None) -> DataFrame:
    """Per industry and product: what the product adds to the change in the last 24 hours."""
    return industry.explain_industry_change(_deduplicated(spark, tables).checkpoint(), _customers(spark, tables), as_of)


def due_reorders(spark: SparkSession, tables: str, as_of=None) -> DataFrame:
    """Products that a customer orders regularly, in history or live orders, and is overdue to reorder."""
    orders = all_orders(spark, tables).select("customer_id", "order_lines", "timestamp").checkpoint()
    return activity.due_reorders(orders, as_of)


def sales_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Write the order lines of all sources to curated.sales_lines, by order_date; return the table."""
    zones = _zones(spark, "sales")
    orders = all_orders(spark, tables).checkpoint()
    lines = sales.sales_lines(orders, _system_orders(spark, tables), customer_versions(spark, tables), cleanse_products(spark, tables))
    lines.hint("rebalance", "order_date").write.partitionBy("order_date").parquet(zones.curated("sales_lines"))
    return spark.table(zones.register("sales_lines", sales.SALES_TABLE_SCHEMA)).select(*sales.SALES_COLUMNS)


def _middle_midnight(rows: DataFrame, time: str):
    """The last midnight UTC up to the middle between the earliest and the latest `time`."""
    middle = F.timestamp_micros(F.floor((F.min(F.unix_micros(time)) + F.max(F.unix_micros(time))) / 2))
    return rows.agg(utc_midnight(utc_date(middle))).first()[0]


def incremental_refresh(
    spark: SparkSession, tables: str, customer_cutoff=None, message_cutoff=None, k: int = 3, root: str | None = None
) -> DataFrame:
    """Load customers and messages in two steps into the stored tables; return the ranking after each.

    Load 1 brings what arrived before the cutoffs, load 2 the rest; each cutoff defaults to a midnight about
    halfway. Only unseen customers and message positions are added. The live table is compacted before
    it is ranked, so that the ranking reads no more than 30 days of it.
    """
    zones = _zones(spark, "refresh", root)
    customers, messages = _t(spark, tables, "customer_rows"), _t(spark, tables, "order_messages")
    landed = F.lit(_middle_midnight(customers, "landed_at") if customer_cutoff is None else customer_cutoff).cast("timestamp")
    enqueued = F.lit(_middle_midnight(messages, "enqueued_at") if message_cutoff is None else message_cutoff).cast("timestamp")
    parts = [
        (customers.where(F.col("landed_at") < landed), messages.where(F.col("enqueued_at") < enqueued)),
        (customers.where(F.col("landed_at") >= landed), messages.where(F.col("enqueued_at") >= enqueued)),
    ]
    rankings = []
    for number, (new_customers, new_messages) in enumerate(parts, 1):
        zones.load_customers(new_customers)
        load_messages(new_messages, zones.live, zones.quarantine("order_messages"))
        zones.live.compact()
        ranking = industry.top_industries_from_curated(zones.live.now(), spark.table(zones.customer_table), k=k)
        # The next load changes the customers that this ranking reads.
        rankings.append(ranking.select(F.lit(number).alias("load"), "*").checkpoint())
    zones.register_live_orders()
    return rankings[0].unionByName(rankings[1])
