"""Reading the landed input tables (one Parquet dataset per table name)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

INPUT_TABLES = (
    "customer_rows",
    "product_rows",
    "order_messages",
    "history_lines",
    "order_headers",
    "order_lines",
)

#: So many ids or hashes take about 100 MB in every executor.
FEW_ROWS = 1_000_000


def table_path(root: str, name: str) -> str:
    """Location of input table `name` under the folder `root`."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read input table `name` from the folder `root`."""
    return spark.read.parquet(table_path(root, name))


def balance_partitions(df: DataFrame) -> DataFrame:
    """Spread rows over the cluster's cores when the scan yields fewer partitions.

    A large table arrives in many file splits and is returned unchanged; a table
    stored as one or few files would otherwise be decoded by one task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def broadcast_if_few(rows: DataFrame) -> DataFrame:
    """The rows, computed once; joins send them to all tasks, instead of shuffling the other side, if they are few."""
    rows = rows.checkpoint()
    return F.broadcast(rows) if rows.limit(FEW_ROWS + 1).count() <= FEW_ROWS else rows


def table_stream_source(spark: SparkSession, root: str, name: str) -> tuple[str, dict]:
    """Folder and options that replay input table `name` through a file stream source.

    A table stored as a folder of files streams from that folder; a table stored
    as a single file streams from its parent folder, filtered to that file name.
    """
    path = table_path(root, name)
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(jpath).isDirectory():
        return path, {}
    return root.rstrip("/"), {"pathGlobFilter": f"{name}.parquet"}
