"""Product and customer activity over deduplicated orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import utc_date
from ..operators.orders import latest_timestamp, order_line_rows


def top_products(orders: DataFrame, k: int = 10) -> DataFrame:
    """The k most often ordered product ids by number of lines (ties by product_id).

    Counts are exact: a hash aggregate with map-side combine reduces a hot
    product to one partial count per partition, and the top-k is merged from
    per-partition top-k lists.
    """
    counts = order_line_rows(orders).groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"))
    return counts.orderBy(F.col("lines").desc(), F.col("product_id").asc()).limit(k)


def daily_customers(orders: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated number of distinct ordering customers per UTC day (HyperLogLog++)."""
    return orders.groupBy(utc_date(F.col("timestamp")).alias("order_date")).agg(
        F.approx_count_distinct("customer_id", relative_error).alias("customers")
    )


def customer_activity(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per cleansed customer: first and last order time, order count and total amount.

    Orders are summed per customer before the join, so a customer holding many
    orders is one row by then; customers without orders keep count 0.
    """
    per_customer = orders.groupBy("customer_id").agg(
        F.min("timestamp").alias("first_order_at"),
        F.max("timestamp").alias("last_order_at"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("amount").alias("amount"),
    )
    return customers.join(per_customer, "customer_id", "left").select(
        "customer_id",
        "company_name",
        F.size("specialized_industries").cast("int").alias("industries"),
        "first_order_at",
        "last_order_at",
        F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(F.col("amount"), F.lit(0.0)).alias("amount"),
    )


def products_bought_together(orders: DataFrame, orders_per_pair: int = 1000) -> DataFrame:
    """Pairs of products that at least one in `orders_per_pair` of all orders contain together.

    `lift` is how many times more often that is than if products were ordered independently. A frequent
    pair has two frequent products, so the others are left out before an order's pairs are formed.
    """
    products = F.array_distinct(F.transform("order_lines", lambda line: line["product_id"]))
    contents = orders.select("order_id", products.alias("products")).checkpoint()
    total = contents.count()
    frequent = F.col("orders") * orders_per_pair >= total
    listed = contents.select("order_id", F.explode("products").alias("product"))
    counts = listed.groupBy("product").agg(F.count(F.lit(1)).alias("orders")).where(frequent).checkpoint()
    baskets = listed.join(counts.select("product"), "product").groupBy("order_id").agg(F.collect_list("product").alias("products"))
    firsts = baskets.select(F.explode("products").alias("product_a"), "products")
    later = F.filter("products", lambda product: product > F.col("product_a"))
    pairs = firsts.select("product_a", F.explode(later).alias("product_b")).groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders")).where(frequent)
    of_a = counts.select(F.col("product").alias("product_a"), F.col("orders").alias("orders_a"))
    of_b = counts.select(F.col("product").alias("product_b"), F.col("orders").alias("orders_b"))
    lift = F.col("orders").cast("double") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.join(of_a, "product_a").join(of_b, "product_b").select("product_a", "product_b", "orders", lift.alias("lift"))


def due_reorders(orders: DataFrame, as_of=None) -> DataFrame:
    """Products that a customer has ordered on three days or more and is now overdue to order again.

    The usual gap is the median number of days between neighbouring order days; an order is overdue once
    more days than that have passed up to `as_of` (default: the latest order). Lines without volume don't
    count. Lines are reduced to distinct days first, so that no customer and product has more rows than days.
    """
    end = latest_timestamp(orders) if as_of is None else F.lit(as_of).cast("timestamp")
    lines = orders.where(F.col("timestamp") <= end).select("customer_id", utc_date(F.col("timestamp")).alias("day"), F.explode("order_lines").alias("line"))
    days = lines.where("line.volume > 0").select("customer_id", F.col("line.product_id").alias("product_id"), "day").distinct()
    by_day = Window.partitionBy("customer_id", "product_id").orderBy("day")
    gaps = days.withColumn("gap", F.datediff("day", F.lag("day").over(by_day)))
    habits = gaps.groupBy("customer_id", "product_id").agg(
        F.count(F.lit(1)).alias("order_days"), F.max("day").alias("last_order_date"), F.median("gap").alias("usual_gap_days")
    )
    overdue = F.datediff(utc_date(end), F.col("last_order_date")) - F.col("usual_gap_days")
    return habits.where("order_days >= 3").withColumn("overdue_days", overdue).where("overdue_days > 0")
