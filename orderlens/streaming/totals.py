"""Reports over the live stream, each order counted once.

Orders count once per order_id with the copy deduplication keeps: the smallest
(timestamp, customer_id, amount). A copy read later can win, however late, so what
an order has added to a report must be taken back then. A streaming aggregation
keeps the smallest copy of every order and passes on the orders that a micro-batch
touched. These are filed under each value (customer, day) that any of their copies
names, in one of a fixed number of buckets, and the totals of the touched buckets
are summed anew. As the smallest copy only ever gets smaller, filing a row twice, or
an outdated one, changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions import utc_date
from ..operators.customers import explode_industries
from ..operators.messages import accepted_orders, classify_messages
from ..operators.orders import deduplicate_orders, late_orders
from ..plans.industry import top_industries
from ..sources.zones import path_exists

#: A micro-batch sums the orders of as many buckets anew as it touches.
BUCKETS = 64

_COPY = "struct<timestamp:timestamp,customer_id:string,amount:double>"


def _accepted(messages: DataFrame) -> DataFrame:
    return accepted_orders(classify_messages(messages))


def _start(changes: DataFrame, handle, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = changes.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(handle)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


@dataclass
class OrderTotals:
    """Number, amount and first and last time of the orders per `key`, a column expression over an order.

    Below `path` lie the smallest copies seen of each order (`orders`) and the totals. Every start gathers
    the orders in a new folder with few files; the ones before can be deleted then.
    """

    spark: SparkSession
    path: str
    key: str
    key_type: str

    def _orders(self, run: int) -> str:
        return f"{self.path}/orders/run={run}"

    def _latest_run(self) -> int:
        run = 0
        while path_exists(self.spark, f"{self._orders(run + 1)}/_SUCCESS"):
            run += 1
        return run

    def _filed(self, run: int) -> DataFrame:
        schema = f"order_id string, kept {_COPY}, filed_under {self.key_type}, bucket int"
        if not run:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self._orders(run))

    def _sum(self, filed: DataFrame) -> None:
        """Write the totals of all buckets in `filed`, which has every order of theirs."""
        orders = filed.groupBy("bucket", "filed_under", "order_id").agg(F.min("kept").alias("kept")).select("bucket", "filed_under", "kept.*")
        counts = F.expr(self.key) == F.col("filed_under")
        # Values that have lost their last order stay with 0, so that their bucket is written in any case.
        totals = orders.groupBy("bucket", "filed_under").agg(
            F.count_if(counts).alias("orders"),
            F.coalesce(F.sum(F.when(counts, F.col("amount"))), F.lit(0.0)).alias("amount"),
            F.min(F.when(counts, F.col("timestamp"))).alias("first_order_at"),
            F.max(F.when(counts, F.col("timestamp"))).alias("last_order_at"),
        )
        writer = totals.repartition("bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("bucket").parquet(f"{self.path}/totals")

    def start(self, messages: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        """Keep the totals current with a stream of messages."""
        run = self._latest_run() + 1
        before = self._filed(run - 1).groupBy("bucket", "filed_under", "order_id").agg(F.min("kept").alias("kept"))
        before.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(self._orders(run))
        # The last micro-batch may have been interrupted after its orders were filed.
        self._sum(self._filed(run))

        copy = F.struct("timestamp", "customer_id", "amount")
        kept = _accepted(messages).groupBy("order_id").agg(F.min(copy).alias("kept"), F.collect_set(F.expr(self.key)).alias("named"))

        def handle(batch: DataFrame, batch_id: int) -> None:
            bucket = F.pmod(F.hash("filed_under"), F.lit(BUCKETS)).alias("bucket")
            filed = batch.select("order_id", "kept", F.explode("named").alias("filed_under")).select("*", bucket).persist()
            filed.repartition("bucket").write.mode("append").partitionBy("bucket").parquet(self._orders(run))
            touched = [r["bucket"] for r in filed.select("bucket").distinct().collect()]
            filed.unpersist()
            self._sum(self._filed(run).where(F.col("bucket").isin(touched)))

        return _start(kept, handle, checkpoint, trigger)

    def read(self) -> DataFrame:
        """The totals of now, for values with orders; `filed_under` is the key's value."""
        schema = f"filed_under {self.key_type}, orders bigint, amount double, first_order_at timestamp, last_order_at timestamp, bucket int"
        if not path_exists(self.spark, f"{self.path}/totals"):
            return self.spark.createDataFrame([], schema).drop("bucket")
        return self.spark.read.schema(schema).parquet(f"{self.path}/totals").where("orders > 0").drop("bucket")


def daily_totals(spark: SparkSession, path: str) -> OrderTotals:
    """Running totals per UTC day."""
    return OrderTotals(spark, path, "date_from_unix_date(cast(floor(unix_micros(timestamp) / 86400000000) as int))", "date")


def customer_totals(spark: SparkSession, path: str) -> OrderTotals:
    """Running totals per customer."""
    return OrderTotals(spark, path, "customer_id", "string")


def daily_orders_now(totals: OrderTotals) -> DataFrame:
    """order_date, orders, amount of the days with orders."""
    return totals.read().select(F.col("filed_under").alias("order_date"), "orders", "amount")


def customer_activity_now(totals: OrderTotals, customers: DataFrame) -> DataFrame:
    """One row per customer: industries, orders, amount, first and last order time; without orders 0, 0.0 and nulls."""
    return customers.join(totals.read().withColumnRenamed("filed_under", "customer_id"), "customer_id", "left").select(
        "customer_id",
        F.size("specialized_industries").cast("bigint").alias("industries"),
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("amount", F.lit(0.0)).alias("amount"),
        "first_order_at",
        "last_order_at",
    )


def industry_totals_now(totals: OrderTotals, customers: DataFrame) -> DataFrame:
    """industry, orders, amount over the customers' orders."""
    by_customer = totals.read().withColumnRenamed("filed_under", "customer_id")
    joined = by_customer.join(explode_industries(customers), "customer_id")
    return joined.groupBy("industry").agg(F.sum("orders").alias("orders"), F.sum("amount").alias("amount"))


def start_late_orders(messages: DataFrame, path: str, checkpoint: str, threshold_seconds: float = 3600.0, trigger: dict | None = None) -> StreamingQuery:
    """Keep at `path` what a report of late orders needs; `late_orders_now` reads the report.

    A streaming aggregation has every order's smallest copy and first arrival. Of the orders that a micro-batch
    touched, those are written that are late, or have been before: an order read once and in time never was.
    """
    copies = _accepted(messages).groupBy("order_id").agg(
        F.min(F.struct("timestamp", "customer_id", "amount")).alias("kept"),
        F.min("enqueued_at").alias("first_enqueued_at"),
        F.count(F.lit(1)).alias("copies"),
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        orders = batch.select("order_id", "kept.timestamp", "first_enqueued_at", "copies").persist()
        late = late_orders(orders, threshold_seconds).select("order_id")
        again = orders.where("copies > 1").select("order_id")
        orders.join(late.union(again), "order_id", "left_semi").drop("copies").write.mode("append").parquet(path)
        orders.unpersist()

    return _start(copies, handle, checkpoint, trigger)


def late_orders_now(spark: SparkSession, path: str, threshold_seconds: float = 3600.0) -> DataFrame:
    """Orders that first arrived more than `threshold_seconds` after their order time, by what was read so far.

    Both times of an order only get earlier, so the smallest ones written are those of now. The threshold
    must not be below the stream's.
    """
    schema = "order_id string, timestamp timestamp, first_enqueued_at timestamp"
    orders = spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)
    now = orders.groupBy("order_id").agg(F.min("timestamp").alias("timestamp"), F.min("first_enqueued_at").alias("first_enqueued_at"))
    return late_orders(now, threshold_seconds)


def start_top_industries(
    messages: DataFrame,
    customers: DataFrame,
    consumed_path: str,
    ranking_path: str,
    checkpoint: str,
    k: int = 3,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Refresh the top industries ranking after every micro-batch.

    Each batch's accepted orders (the columns the ranking needs) are appended
    to the table at `consumed_path`; the ranking is then recomputed over all
    orders consumed so far, deduplicated on read, with as_of = their latest
    timestamp, and replaces the table at `ranking_path`. A repeated batch only
    appends copies that deduplication removes again.
    """
    spark = messages.sparkSession
    accepted = accepted_orders(classify_messages(messages)).select(
        "partition_id", "msg_offset", "enqueued_at", "order_id", "customer_id", "amount", "timestamp"
    )

    def refresh(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(consumed_path)
        consumed = spark.read.parquet(consumed_path)
        orders = deduplicate_orders(consumed, with_lines=False)
        top_industries(orders, customers, k=k).write.mode("overwrite").parquet(ranking_path)

    writer = accepted.writeStream.option("checkpointLocation", checkpoint).foreachBatch(refresh)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
