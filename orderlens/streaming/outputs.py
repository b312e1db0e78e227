"""Streams that republish, enrich or deduplicate live orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions import encode_order
from ..operators.messages import accepted_orders, classify_messages


def _start_files(df: DataFrame, path: str, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = df.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return writer.trigger(**(trigger or {"availableNow": True})).start(path)


def start_message_copy(messages: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Write the messages of a stream unchanged to Parquet files at `path`."""
    return _start_files(messages, path, checkpoint, trigger)


def normalised_messages(messages: DataFrame) -> DataFrame:
    """Accepted orders as normalised JSON values, keyed by their source position.

    Columns: partition_id, msg_offset, order_id, value. The value holds exactly
    the five order keys with the timestamp in ISO 8601 UTC without offset.
    """
    accepted = accepted_orders(classify_messages(messages))
    value = encode_order(
        F.col("order_id"), F.col("customer_id"), F.col("order_lines"), F.col("amount"), F.col("timestamp")
    )
    return accepted.select("partition_id", "msg_offset", "order_id", value.alias("value"))


def start_publish(
    messages: DataFrame,
    format: str = "kafka",
    path: str | None = None,
    checkpoint: str | None = None,
    options: dict | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Republish accepted orders continuously to a sink.

    Kafka (at least once; key 'partition_id:msg_offset', value the JSON) with
    the connection in `options`, or Parquet files at `path` (exactly once).
    """
    out = normalised_messages(messages)
    if format == "kafka":
        keyed = out.select(
            F.concat_ws(":", "partition_id", "msg_offset").cast("binary").alias("key"),
            F.col("value").cast("binary").alias("value"),
        )
        writer = keyed.writeStream.format("kafka").options(**(options or {})).option("checkpointLocation", checkpoint)
        return writer.trigger(**(trigger or {"availableNow": True})).start()
    return _start_files(out, path, checkpoint, trigger)


def enriched_messages(messages: DataFrame, customers: DataFrame) -> DataFrame:
    """Each accepted message joined to its cleansed customer (exact id); redeliveries kept."""
    accepted = accepted_orders(classify_messages(messages))
    return accepted.join(customers, "customer_id", "inner").select(
        "partition_id",
        "msg_offset",
        "order_id",
        "customer_id",
        "company_name",
        "specialized_industries",
        "amount",
        "timestamp",
    )


def start_enrich(
    messages: DataFrame, customers: DataFrame, path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Join live orders to their customers as they stream in; append to `path`."""
    return _start_files(enriched_messages(messages, customers), path, checkpoint, trigger)


def deduplicated_stream(messages: DataFrame, delay: str = "1 hour") -> DataFrame:
    """Accepted orders without redeliveries, with bounded state.

    A copy that is read within `delay` of the first is dropped; after that the id is forgotten, and an even
    later copy counts as new. The watermark follows the time at which the stream reads a message. A message
    is never behind it, so that no first copy is lost, however late it was sent or however far one bus
    partition is read behind another. Tables keep every copy and deduplicate on read.
    """
    accepted = accepted_orders(classify_messages(messages)).withColumn("read_at", F.current_timestamp())
    return accepted.withWatermark("read_at", delay).dropDuplicatesWithinWatermark(["order_id"]).drop("read_at")


def start_deduplicated(
    messages: DataFrame, path: str, checkpoint: str, delay: str = "1 hour", trigger: dict | None = None
) -> StreamingQuery:
    """Write the watermark-deduplicated stream of accepted orders to `path`."""
    return _start_files(deduplicated_stream(messages, delay), path, checkpoint, trigger)
