"""Streaming jobs over a folder of landed tables: each takes (spark, tables).

The order_messages table is replayed through a file stream source, a few files
per micro-batch, as a stand-in for the bus (pass format='kafka' and options to
the library functions for a real bus). Each job runs its query with an
availableNow trigger until the input is consumed, under a new folder of the
shared root, and returns its sink read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.customers import cleanse_customers
from ..session import fresh_folder
from ..sources.bus import read_order_stream
from ..sources.tables import read_table, table_stream_source
from ..sources.live_table import LIVE_COLUMNS
from ..sources.zones import Zones
from ..streaming import ingest, outputs, totals


def _messages(spark: SparkSession, tables: str) -> DataFrame:
    folder, options = table_stream_source(spark, tables, "order_messages")
    return read_order_stream(spark, format="parquet", path=folder, options=options)


def _customers(spark: SparkSession, tables: str) -> DataFrame:
    return cleanse_customers(read_table(spark, tables, "customer_rows"))


def _zones(spark: SparkSession, name: str, root: str | None = None) -> Zones:
    return Zones(spark, root or fresh_folder(spark, name), one_run=root is None)


def _run(*queries) -> None:
    for q in queries:
        q.awaitTermination()


def read_order_stream_job(spark: SparkSession, tables: str) -> DataFrame:
    """Consume the whole message stream from the earliest position; return what was read."""
    zones = _zones(spark, "stream-read")
    _run(outputs.start_message_copy(_messages(spark, tables), zones.raw("order_messages"), zones.checkpoint("read")))
    return spark.read.parquet(zones.raw("order_messages"))


def ingest_order_stream(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Run the continuous ingest over the whole stream; return curated live orders.

    With `root`, the stream goes on where it stopped and adds to the tables there.
    """
    zones = _zones(spark, "stream-ingest", root)
    live, rejects = zones.curated("live_orders"), zones.quarantine("order_messages")
    _run(ingest.start_live_orders(_messages(spark, tables), live, zones.checkpoint("live_orders"), rejects_path=rejects))
    return spark.table(zones.register_live_orders()).select(*LIVE_COLUMNS)


def stream_order_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Continuously quarantine rejected messages; return the quarantine."""
    zones = _zones(spark, "stream-rejects")
    _run(
        ingest.start_order_rejects(
            _messages(spark, tables), zones.quarantine("order_messages"), zones.checkpoint("order_rejects")
        )
    )
    return spark.read.parquet(zones.quarantine("order_messages"))


def stream_partition_progress(spark: SparkSession, tables: str) -> DataFrame:
    """Per-partition read progress of the ingest; return the final table."""
    zones = _zones(spark, "stream-progress")
    path = zones.curated("partition_progress")
    _run(ingest.start_partition_progress(_messages(spark, tables), path, zones.checkpoint("progress")))
    return spark.read.parquet(path)


def stream_daily_orders(spark: SparkSession, tables: str) -> DataFrame:
    """Running per-day totals of deduplicated live orders; return the final totals."""
    zones = _zones(spark, "stream-daily")
    days = totals.daily_totals(spark, zones.curated("daily_orders"))
    _run(days.start(_messages(spark, tables), zones.checkpoint("daily")))
    return totals.daily_orders_now(days)


def stream_industry_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Running per-industry totals of deduplicated live orders; return the final totals."""
    zones = _zones(spark, "stream-industry")
    by_customer = totals.customer_totals(spark, zones.curated("customer_totals"))
    _run(by_customer.start(_messages(spark, tables), zones.checkpoint("industry")))
    return totals.industry_totals_now(by_customer, _customers(spark, tables))


def stream_customer_activity(spark: SparkSession, tables: str) -> DataFrame:
    """Each customer's order activity kept current over the stream; return the final activity."""
    zones = _zones(spark, "stream-activity")
    by_customer = totals.customer_totals(spark, zones.curated("customer_totals"))
    _run(by_customer.start(_messages(spark, tables), zones.checkpoint("activity")))
    return totals.customer_activity_now(by_customer, _customers(spark, tables))


def stream_late_orders(spark: SparkSession, tables: str, threshold_seconds: float = 3600.0) -> DataFrame:
    """Orders that first arrived late, reported continuously; return the final report."""
    zones = _zones(spark, "stream-late")
    path = zones.curated("late_orders")
    _run(totals.start_late_orders(_messages(spark, tables), path, zones.checkpoint("late"), threshold_seconds))
    return totals.late_orders_now(spark, path, threshold_seconds)


def stream_top_industries(spark: SparkSession, tables: str) -> DataFrame:
    """The top industries ranking kept current over the stream; return the final ranking."""
    zones = _zones(spark, "stream-top")
    ranking = zones.curated("top_industries")
    _run(
        totals.start_top_industries(
            _messages(spark, tables),
            _customers(spark, tables),
            zones.curated("consumed_orders"),
            ranking,
            zones.checkpoint("top"),
        )
    )
    return spark.read.parquet(ranking)


def stream_publish_orders(spark: SparkSession, tables: str) -> DataFrame:
    """Republish accepted orders as normalised JSON; return the sink read back."""
    zones = _zones(spark, "stream-publish")
    path = zones.curated("published_orders")
    _run(outputs.start_publish(_messages(spark, tables), format="parquet", path=path, checkpoint=zones.checkpoint("publish")))
    return spark.read.parquet(path)


def stream_enrich_orders(spark: SparkSession, tables: str) -> DataFrame:
    """Join live messages to their customers as they stream; return the enriched rows."""
    zones = _zones(spark, "stream-enrich")
    path = zones.curated("enriched_orders")
    _run(outputs.start_enrich(_messages(spark, tables), _customers(spark, tables), path, zones.checkpoint("enrich")))
    return spark.read.parquet(path)


def deduplicate_order_stream(spark: SparkSession, tables: str, delay: str = "1 hour") -> DataFrame:
    """Drop redeliveries within a watermark delay; return the deduplicated stream's output."""
    zones = _zones(spark, "stream-dedupe")
    path = zones.curated("deduplicated_orders")
    _run(outputs.start_deduplicated(_messages(spark, tables), path, zones.checkpoint("dedupe"), delay))
    return spark.read.parquet(path)
