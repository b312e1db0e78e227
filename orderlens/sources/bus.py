"""The order message bus: batch and streaming reads, and publishing orders.

Messages have partition_id, msg_offset, enqueued_at and body (bytes). With
format 'kafka' the Kafka connector's columns are mapped onto these; any other
format is a file source (for example Parquet) holding the four columns, which
is how retained messages are replayed.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import encode_order

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("partition_id", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("enqueued_at", T.TimestampType()),
        T.StructField("body", T.BinaryType()),
    ]
)


def _from_kafka(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("partition").cast("int").alias("partition_id"),
        F.col("offset").cast("bigint").alias("msg_offset"),
        F.col("timestamp").alias("enqueued_at"),
        F.col("value").alias("body"),
    )


def read_order_stream(
    spark: SparkSession,
    format: str = "kafka",
    path: str | None = None,
    options: Mapping[str, str] | None = None,
    max_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to order messages as a stream, from the earliest position.

    For Kafka pass the connection in `options` (kafka.bootstrap.servers,
    subscribe, and any security settings); `max_per_trigger` limits the
    offsets read per micro-batch. For a file source pass `path` (a folder) and
    `max_per_trigger` limits the files per micro-batch. Positions are tracked in
    the query's checkpoint, so a restart resumes after the last committed batch.
    """
    opts = dict(options or {})
    reader = spark.readStream.format(format)
    if format == "kafka":
        opts.setdefault("startingOffsets", "earliest")
        if max_per_trigger is not None:
            opts["maxOffsetsPerTrigger"] = str(max_per_trigger)
        return _from_kafka(reader.options(**opts).load())
    if max_per_trigger is not None:
        opts["maxFilesPerTrigger"] = str(max_per_trigger)
    return reader.schema(MESSAGE_SCHEMA).options(**opts).load(path)


def read_messages(
    spark: SparkSession, format: str = "parquet", path: str | None = None, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Read retained order messages in batch (Kafka: earliest to latest offsets)."""
    opts = dict(options or {})
    if format == "kafka":
        opts.setdefault("startingOffsets", "earliest")
        opts.setdefault("endingOffsets", "latest")
        return _from_kafka(spark.read.format("kafka").options(**opts).load())
    df = spark.read.format(format).options(**opts).load(path)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in MESSAGE_SCHEMA.fields])


def order_message_value(orders: DataFrame) -> DataFrame:
    """Orders as bus messages: key = order_id, value = UTF-8 JSON of the order.

    The value holds exactly order_id, customer_id, order_lines, amount and
    timestamp (ISO 8601 UTC without offset, microseconds unless zero); nulls are
    written as null.
    """
    value = encode_order(
        F.col("order_id"), F.col("customer_id"), F.col("order_lines"), F.col("amount"), F.col("timestamp")
    )
    return orders.select(F.col("order_id").alias("key"), value.alias("value"))


def publish(messages: DataFrame, format: str = "kafka", path: str | None = None, options=None) -> None:
    """Write key/value messages to a sink in batch: Kafka (with `options`) or files at `path`.

    Kafka delivery is at least once: a failed task may repeat a message.
    """
    opts = dict(options or {})
    if format == "kafka":
        out = messages.select(F.col("key").cast("binary"), F.col("value").cast("binary"))
        out.write.format("kafka").options(**opts).save()
        return
    messages.write.mode("append").format(format).options(**opts).save(path)
