"""Continuous ingest of order messages into curated.live_orders and the quarantine.

The ingest is stateless: every message is classified on its own, accepted orders
are appended with order_date, and redeliveries and late orders are kept as they
come (readers deduplicate). Each micro-batch is decoded once for both tables, and is
one load of the live table, so that batch jobs can add to the same tables, rebuild
days of them or compact them meanwhile.

A micro-batch may have been written, wholly or in part, before a stream was
stopped. Only the first one after a start can be such a repetition, so that one
leaves out the messages whose position is stored already.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions import utc_date
from ..operators.messages import POSITION, accepted_orders, classify_messages, rejected_messages
from ..sources.live_table import LIVE_COLUMNS, LiveTable
from ..sources.zones import path_exists


def _live_rows(classified: DataFrame) -> DataFrame:
    return accepted_orders(classified).withColumn("order_date", utc_date(F.col("timestamp"))).select(*LIVE_COLUMNS, *POSITION)


def live_order_rows(messages: DataFrame) -> DataFrame:
    """Accepted orders as stored in curated.live_orders, with the position of their message."""
    return _live_rows(classify_messages(messages))


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def _not_stored(rows: DataFrame, path: str) -> DataFrame:
    """The rows whose message position isn't in the table at `path`."""
    spark = rows.sparkSession
    if not path_exists(spark, path):
        return rows
    stored = spark.read.schema(rows.schema).parquet(path).select(*POSITION)
    return rows.join(stored, list(POSITION), "left_anti")


def load_messages(messages: DataFrame, live: LiveTable | None, rejects_path: str | None, may_repeat: bool = True) -> None:
    """Add accepted orders to the live table and rejected messages to the quarantine, if given.

    With `may_repeat`, messages that an earlier load covers are left out.
    """
    new = live.not_loaded(messages) if live and may_repeat else messages
    # Of accepted messages, the order is all that is needed.
    rejected_body = F.when(F.col("reason").isNotNull(), F.col("body"))
    classified = classify_messages(new).withColumn("body", rejected_body).persist()
    # Rejects first: once the live table has a load, its messages aren't looked at again.
    if rejects_path:
        rejects = rejected_messages(classified)
        (_not_stored(rejects, rejects_path) if may_repeat else rejects).write.mode("append").parquet(rejects_path)
    if live:
        live.add(_live_rows(classified), positions=classified)
    classified.unpersist()


def _start_loading(messages: DataFrame, live: LiveTable | None, rejects_path: str | None, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    """Load every micro-batch of a stream."""
    may_repeat = True

    def load(batch: DataFrame, batch_id: int) -> None:
        nonlocal may_repeat
        load_messages(batch, live, rejects_path, may_repeat)
        may_repeat = False

    return _trigger(messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(load), trigger).start()


def start_live_orders(
    messages: DataFrame, path: str, checkpoint: str, trigger: dict | None = None, rejects_path: str | None = None
) -> StreamingQuery:
    """Add the accepted orders of a message stream to the live table at `path`, by order_date.

    Rejected messages go to the quarantine at `rejects_path`, if given.
    """
    return _start_loading(messages, LiveTable(messages.sparkSession, path), rejects_path, checkpoint, trigger)


def start_order_rejects(messages: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append the rejected messages of a stream, with their reason, to the quarantine at `path`."""
    return _start_loading(messages, None, path, checkpoint, trigger)


def partition_progress(messages: DataFrame) -> DataFrame:
    """Per bus partition: messages read, accepted, rejected, last offset and arrival."""
    classified = classify_messages(messages)
    return classified.groupBy("partition_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.when(F.col("reason").isNull(), 1).otherwise(0)).cast("bigint").alias("accepted"),
        F.sum(F.when(F.col("reason").isNotNull(), 1).otherwise(0)).cast("bigint").alias("rejected"),
        F.max("msg_offset").alias("last_offset"),
        F.max("enqueued_at").alias("last_enqueued_at"),
    )


def overwrite_each_batch(path: str):
    """A foreachBatch function that replaces the table at `path` with the batch.

    Used with complete output mode, where every batch is the whole result, so a
    repeated batch writes the same table again.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def start_partition_progress(
    messages: DataFrame, path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the per-partition progress table at `path` current after every micro-batch."""
    writer = (
        partition_progress(messages)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(overwrite_each_batch(path))
    )
    return _trigger(writer, trigger).start()
