"""JSON Lines files: orders written one JSON object per line, and read back."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import ORDER_LINES_TYPE, encode_order, parse_order_timestamp

# Schema for reading order JSON that this library wrote, keeping nulls as written.
_WRITTEN_ORDER = (
    "order_id string, customer_id string, "
    "order_lines array<struct<product_id:string,volume:bigint,price:double>>, "
    "amount double, timestamp string"
)


def _exports(spark: SparkSession, target: str) -> list[str]:
    """Names of the complete exports in the folder `target`, oldest first."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{target}/export=*/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(f.getPath().getParent().getName() for f in found or [])


def latest_export(spark: SparkSession, target: str) -> str:
    """The folder of the current export in `target`."""
    return f"{target}/{_exports(spark, target)[-1]}"


def write_order_lines_file(orders: DataFrame, target: str, offset: str = "+00:00") -> None:
    """Write JSON Lines files, one order object per line, as the current export in `target`.

    Keys are order_id, customer_id, order_lines, amount and timestamp; nulls are
    written as null; timestamps are ISO 8601 UTC with microseconds unless zero,
    ending in `offset`. Each export has a numbered folder in `target`, and the last
    complete one counts (`latest_export`). So an export replaces the one before at
    once, and one that fails leaves it in place. Nothing at the caller's path is
    deleted; superseded folders are the caller's to remove.
    """
    spark = orders.sparkSession
    encoded = orders.select(
        encode_order(
            F.col("order_id"),
            F.col("customer_id"),
            F.col("order_lines"),
            F.col("amount"),
            F.col("timestamp"),
            offset,
        ).alias("value")
    )
    number = max([int(name.split("=")[1].split("-")[0]) for name in _exports(spark, target)], default=0) + 1
    # The second part tells an export apart from one that failed at the same number.
    encoded.write.text(f"{target}/export={number:08d}-{uuid.uuid4().hex[:8]}")


def read_written_orders(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines orders as written by `write_order_lines_file`, values as stored."""
    lines = spark.read.text(path)
    parsed = lines.select(F.from_json("value", _WRITTEN_ORDER).alias("o"))
    return parsed.select(
        "o.order_id",
        "o.customer_id",
        F.col("o.order_lines").cast(ORDER_LINES_TYPE).alias("order_lines"),
        "o.amount",
        parse_order_timestamp(F.col("o.timestamp")).alias("timestamp"),
    )
