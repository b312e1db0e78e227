"""Industry analytics: which industries' last 24 hours differ most from their 30 days.

Orders are deduplicated orders (order_id, customer_id, amount, timestamp and,
for line metrics, order_lines); customers are cleansed customers. An order
counts once for each distinct industry of its customer, and orders of unknown
customers or customers without industries drop out.

Plan shape, chosen for skewed data: orders are filtered to the windows and
summed per customer_id first, so the partial aggregate before the shuffle
absorbs a customer holding a large share of all orders. Only one row per
customer then meets the exploded customer table, and the per-industry
aggregate handles a few thousand keys at most. Every metric is a count or a
sum, so the per-customer totals add up exactly to per-industry totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import utc_date
from ..operators.customers import explode_industries
from ..operators.orders import latest_timestamp, window_from_curated
from ..sources.live_table import LiveOrders

RECENT_HOURS = 24
BASELINE_DAYS = 30

METRIC_COLUMNS = (
    "industry",
    "orders_30d",
    "orders_24h",
    "past_30_days_avg_price",
    "last_24_hours_avg_price",
    "change_in_24_hours",
)


def _as_of(orders: DataFrame, as_of) -> Column:
    if as_of is None:
        return latest_timestamp(orders)
    return as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp")


def _windows(as_of: Column, exclude_recent: bool) -> tuple[Column, Column]:
    ts = F.col("timestamp")
    recent_start = as_of - F.make_dt_interval(F.lit(0), F.lit(RECENT_HOURS))
    base_start = as_of - F.make_dt_interval(F.lit(BASELINE_DAYS))
    base_end = recent_start if exclude_recent else as_of
    in_recent = (ts > recent_start) & (ts <= as_of)
    in_base = (ts > base_start) & (ts <= base_end)
    return in_base, in_recent


def industry_totals(
    orders: DataFrame,
    customers: DataFrame,
    as_of=None,
    exclude_recent: bool = False,
    metric: str = "amount",
) -> DataFrame:
    """Per industry with a baseline order: counts and sums of both windows.

    Returns industry, n_base, s_base, n_recent, s_recent. With metric='amount'
    n counts orders and s sums amounts; with metric='line_price' n counts lines
    and s sums unit prices. The baseline is as_of - 30 days < timestamp <= as_of
    (or <= as_of - 24 hours with `exclude_recent`); recent is the last 24 hours.
    """
    end = _as_of(orders, as_of)
    in_base, in_recent = _windows(end, exclude_recent)
    if metric == "amount":
        n, s = F.lit(1), F.col("amount")
        cols = ["customer_id", "amount", "timestamp"]
    elif metric == "line_price":
        n = F.size("order_lines")
        s = F.aggregate("order_lines", F.lit(0.0), lambda acc, x: acc + x["price"])
        cols = ["customer_id", "order_lines", "timestamp"]
    else:
        raise ValueError(f"unknown metric {metric!r}")
    windowed = orders.select(*cols).where(in_base | in_recent)
    per_customer = windowed.groupBy("customer_id").agg(
        F.sum(F.when(in_base, n).otherwise(0)).alias("n_base"),
        F.sum(F.when(in_base, s)).alias("s_base"),
        F.sum(F.when(in_recent, n).otherwise(0)).alias("n_recent"),
        F.sum(F.when(in_recent, s)).alias("s_recent"),
    )
    per_industry = (
        per_customer.join(explode_industries(customers), "customer_id", "inner")
        .groupBy("industry")
        .agg(
            F.sum("n_base").cast("bigint").alias("n_base"),
            F.sum("s_base").alias("s_base"),
            F.sum("n_recent").cast("bigint").alias("n_recent"),
            F.sum("s_recent").alias("s_recent"),
        )
    )
    return per_industry.where(F.col("n_base") > 0)


def _means(totals: DataFrame, count_names=("orders_30d", "orders_24h")) -> DataFrame:
    past = F.try_divide(F.col("s_base"), F.col("n_base"))
    recent = F.when(F.col("n_recent") > 0, F.try_divide(F.col("s_recent"), F.col("n_recent")))
    return totals.select(
        "industry",
        F.col("n_base").alias(count_names[0]),
        F.col("n_recent").alias(count_names[1]),
        past.alias("past_30_days_avg_price"),
        recent.alias("last_24_hours_avg_price"),
        (recent - past).alias("change_in_24_hours"),
    )


def industry_baseline(orders: DataFrame, customers: DataFrame, as_of=None) -> DataFrame:
    """Per industry with a baseline order: order count and mean amount over 30 days."""
    return _means(industry_totals(orders, customers, as_of)).select(
        "industry", "orders_30d", "past_30_days_avg_price"
    )


def industry_change(orders: DataFrame, customers: DataFrame, as_of=None) -> DataFrame:
    """Per industry with a baseline order: both means and recent minus baseline.

    Without recent orders, orders_24h is 0 and the recent mean and change are null.
    """
    return _means(industry_totals(orders, customers, as_of))


def rank_top(df: DataFrame, score: Column, k: int) -> DataFrame:
    """The k rows with the largest |score| (ties by industry), numbered from 1.

    Rows with a null score are not ranked. The top-k is taken per partition and
    merged, so no task sees more than k rows per input partition; numbering
    then runs over k rows only.
    """
    ordered = [F.abs(score).desc(), F.col("industry").asc()]
    top = df.where(score.isNotNull()).orderBy(*ordered).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*ordered)).cast("int"))


def top_industries(orders: DataFrame, customers: DataFrame, as_of=None, k: int = 3) -> DataFrame:
    """The k industries whose mean order amount in the last 24 hours differs most from 30 days."""
    change = industry_change(orders, customers, as_of)
    return rank_top(change, F.col("change_in_24_hours"), k).select("rank", *METRIC_COLUMNS)


def top_industries_relative(orders: DataFrame, customers: DataFrame, as_of=None, k: int = 3) -> DataFrame:
    """Ranked by the change relative to the 30-day mean; a baseline mean of 0 is not ranked."""
    change = industry_change(orders, customers, as_of)
    relative = change.withColumn(
        "relative_change",
        F.when(F.col("past_30_days_avg_price") != 0, F.col("change_in_24_hours") / F.col("past_30_days_avg_price")),
    )
    return rank_top(relative, F.col("relative_change"), k).select("rank", *METRIC_COLUMNS, "relative_change")


def top_industries_exclude_recent(orders: DataFrame, customers: DataFrame, as_of=None, k: int = 3) -> DataFrame:
    """The flagship ranking against the 29 days before the last 24 hours."""
    change = _means(industry_totals(orders, customers, as_of, exclude_recent=True))
    return rank_top(change, F.col("change_in_24_hours"), k).select("rank", *METRIC_COLUMNS)


def top_industries_daily_total(orders: DataFrame, customers: DataFrame, as_of=None, k: int = 3) -> DataFrame:
    """Ranked by the last 24 hours' total minus the average daily total over 30 days.

    Every industry with a baseline order is ranked; without recent orders its
    recent total is 0.
    """
    totals = industry_totals(orders, customers, as_of)
    recent_total = F.coalesce(F.col("s_recent"), F.lit(0.0))
    scored = totals.select(
        "industry",
        F.col("n_base").alias("orders_30d"),
        F.col("n_recent").alias("orders_24h"),
        F.col("s_base").alias("total_30d"),
        recent_total.alias("total_24h"),
        (recent_total - F.col("s_base") / F.lit(float(BASELINE_DAYS))).alias("change_in_24_hours"),
    )
    return rank_top(scored, F.col("change_in_24_hours"), k).select(
        "rank", "industry", "orders_30d", "orders_24h", "total_30d", "total_24h", "change_in_24_hours"
    )


def top_industries_line_price(orders: DataFrame, customers: DataFrame, as_of=None, k: int = 3) -> DataFrame:
    """Ranked by the change of the mean unit price of ordered lines (not volume-weighted)."""
    totals = industry_totals(orders, customers, as_of, metric="line_price")
    change = _means(totals, count_names=("lines_30d", "lines_24h"))
    return rank_top(change, F.col("change_in_24_hours"), k).select(
        "rank",
        "industry",
        "lines_30d",
        "lines_24h",
        "past_30_days_avg_price",
        "last_24_hours_avg_price",
        "change_in_24_hours",
    )


def top_industries_by_day(orders: DataFrame, customers: DataFrame, k: int = 3) -> DataFrame:
    """The flagship ranking as of the end of every day (as_of = next midnight UTC).

    With as_of at midnight, an order's recent window is its "bucket day" D with
    midnight(D) < timestamp <= midnight(D + 1), and the baseline is buckets
    D - 29 to D. So orders are summed once per (customer, bucket), joined to
    industries, and the baseline is a 30-row range window over each industry's
    daily series: one pass for all days instead of one query per day.
    """
    bucket = utc_date(F.col("timestamp") - F.expr("INTERVAL 1 MICROSECOND"))
    days = orders.select(utc_date(F.col("timestamp")).alias("d")).agg(
        F.min("d").alias("first_day"), F.max("d").alias("last_day")
    )
    per_customer = orders.groupBy("customer_id", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s")
    )
    per_industry = (
        per_customer.join(explode_industries(customers), "customer_id", "inner")
        .groupBy("industry", "bucket")
        .agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
        .withColumn("day_no", F.unix_date("bucket"))
    )
    baseline = Window.partitionBy("industry").orderBy("day_no").rangeBetween(-(BASELINE_DAYS - 1), 0)
    scored = (
        per_industry.withColumn("n_base", F.sum("n").over(baseline))
        .withColumn("s_base", F.sum("s").over(baseline))
        .where(
            (F.col("bucket") >= days.select("first_day").scalar())
            & (F.col("bucket") <= days.select("last_day").scalar())
        )
    )
    past = F.col("s_base") / F.col("n_base")
    recent = F.col("s") / F.col("n")
    metrics = scored.select(
        F.timestamp_micros((F.col("day_no") + 1).cast("bigint") * F.lit(86_400_000_000)).alias("as_of"),
        "industry",
        F.col("n_base").cast("bigint").alias("orders_30d"),
        F.col("n").cast("bigint").alias("orders_24h"),
        past.alias("past_30_days_avg_price"),
        recent.alias("last_24_hours_avg_price"),
        (recent - past).alias("change_in_24_hours"),
    )
    per_day = Window.partitionBy("as_of").orderBy(
        F.abs(F.col("change_in_24_hours")).desc(), F.col("industry").asc()
    )
    return (
        metrics.withColumn("rank", F.row_number().over(per_day).cast("int"))
        .where(F.col("rank") <= k)
        .select("as_of", "rank", *METRIC_COLUMNS)
    )


def industry_daily_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per industry and UTC day with orders: order count and total amount."""
    per_customer = orders.groupBy("customer_id", utc_date(F.col("timestamp")).alias("order_date")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s")
    )
    return (
        per_customer.join(explode_industries(customers), "customer_id", "inner")
        .groupBy("industry", "order_date")
        .agg(F.sum("n").cast("bigint").alias("orders"), F.sum("s").alias("amount"))
    )


def industry_customers(orders: DataFrame, customers: DataFrame, as_of=None) -> DataFrame:
    """Per industry with a baseline order: the number of distinct customers that ordered.

    Orders are reduced to one row per customer before the join, so the count
    per industry is exact and needs no distinct-count sketch.
    """
    end = _as_of(orders, as_of)
    in_base, _ = _windows(end, exclude_recent=False)
    buyers = orders.where(in_base).select("customer_id").distinct()
    return (
        buyers.join(explode_industries(customers), "customer_id", "inner")
        .groupBy("industry")
        .agg(F.count(F.lit(1)).cast("bigint").alias("customers"))
    )


# KLL sketch size: a normalised rank error of about 0.1% at this k, well inside
# the 1% the quantile report allows, for a few tens of kilobytes per sketch.
QUANTILE_SKETCH_K = 4096


def amount_quantiles(orders: DataFrame, customers: DataFrame, as_of=None, k: int = QUANTILE_SKETCH_K) -> DataFrame:
    """Per industry: approximate 50th, 90th and 99th percentile of baseline order amounts.

    Each customer's baseline amounts are summarised in a KLL sketch first, so a
    customer holding a large share of orders is one sketch before the join;
    the sketches of an industry's customers are then merged. Every returned
    value is one of the amounts, and a sketch holding fewer than `k` amounts is
    exact.
    """
    end = _as_of(orders, as_of)
    in_base, _ = _windows(end, exclude_recent=False)
    per_customer = (
        orders.where(in_base)
        .groupBy("customer_id")
        .agg(F.kll_sketch_agg_double(F.col("amount"), k).alias("sketch"))
    )
    merged = (
        per_customer.join(explode_industries(customers), "customer_id", "inner")
        .groupBy("industry")
        .agg(F.kll_merge_agg_double("sketch", k).alias("sketch"))
    )
    q = F.kll_sketch_get_quantile_double("sketch", F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99)))
    return merged.select(
        "industry",
        q[0].alias("amount_p50"),
        q[1].alias("amount_p90"),
        q[2].alias("amount_p99"),
    )


def top_industries_from_curated(live: LiveOrders, customers: DataFrame, as_of=None, k: int = 3) -> DataFrame:
    """The flagship ranking read from the live order table with partition pruning.

    A compact table has one row per order, so that only the 30 days' partitions are read, and the default
    for `as_of` comes from the last one. Otherwise earlier ids are needed too (see `window_from_curated`).
    """
    if as_of is None:
        # An order counts at its earliest copy's time.
        latest = live.days(first=live.latest_day()) if live.is_compact() else live
        as_of = latest.read().groupBy("order_id").agg(F.min("timestamp").alias("at")).agg(F.max("at")).first()[0]
    end = F.lit(as_of).cast("timestamp")
    start = end - F.make_dt_interval(F.lit(BASELINE_DAYS))
    if live.is_compact():
        first, last = live.spark.range(1).select(utc_date(start), utc_date(end)).first()
        orders = live.days(first, last).read().select("order_id", "customer_id", "amount", "timestamp")
    else:
        orders = window_from_curated(live.read(), start, end, with_lines=False)
    return top_industries(orders, customers, end, k)


def late_order_effect(orders: DataFrame, customers: DataFrame, as_of=None, threshold_seconds: float = 3600.0) -> DataFrame:
    """Per industry: the 24-hour change with all orders and with on-time orders only.

    An order is late when it first reached the bus more than `threshold_seconds`
    after its order time (`orders` needs first_enqueued_at). Both changes use
    the same as_of (default: the latest order), so `shift` shows how much late
    delivery moves each industry's change.
    """
    end = _as_of(orders, as_of)
    lag = F.unix_micros("first_enqueued_at") - F.unix_micros("timestamp")
    on_time = orders.where(lag <= F.lit(int(threshold_seconds * 1_000_000)))
    everything = industry_change(orders, customers, end).select(
        "industry", "orders_30d", "orders_24h", F.col("change_in_24_hours").alias("change_all")
    )
    timely = industry_change(on_time, customers, end).select(
        "industry",
        F.col("orders_30d").alias("on_time_orders_30d"),
        F.col("orders_24h").alias("on_time_orders_24h"),
        F.col("change_in_24_hours").alias("change_on_time"),
    )
    return everything.join(timely, "industry", "left").select(
        "industry",
        "orders_30d",
        "orders_24h",
        F.coalesce(F.col("on_time_orders_30d"), F.lit(0)).cast("bigint").alias("on_time_orders_30d"),
        F.coalesce(F.col("on_time_orders_24h"), F.lit(0)).cast("bigint").alias("on_time_orders_24h"),
        "change_all",
        "change_on_time",
        (F.col("change_all") - F.col("change_on_time")).alias("shift"),
    )


#: Smaller changes per order are rounding errors of sums.
LEAST_CHANGE = 1e-6


def explain_industry_change(orders: DataFrame, customers: DataFrame, as_of=None) -> DataFrame:
    """Per industry with recent orders and product of its baseline orders: the product's share of the change.

    A product's value is volume x price. baseline_per_order and recent_per_order spread it over all orders
    of the 30 days and of the 24 hours, so that an industry's changes add up to that of its mean order
    value. Lines are summed per customer and product before they meet the customer's industries.
    """
    end = _as_of(orders, as_of)
    in_base, in_recent = _windows(end, exclude_recent=False)
    counts = industry_totals(orders, customers, end).where("n_recent > 0").select("industry", "n_base", "n_recent")
    lines = orders.where(in_base).select("customer_id", in_recent.alias("recent"), F.explode("order_lines").alias("line"))
    value = F.col("line.volume").cast("double") * F.col("line.price")
    per_customer = lines.groupBy("customer_id", F.col("line.product_id").alias("product_id")).agg(
        F.sum(value).alias("base"), F.sum(F.when(F.col("recent"), value).otherwise(0.0)).alias("recent")
    )
    per_industry = per_customer.join(explode_industries(customers), "customer_id").groupBy("industry", "product_id").agg(F.sum("base").alias("base"), F.sum("recent").alias("recent"))
    shares = per_industry.join(counts, "industry").select(
        "industry", "product_id",
        (F.col("base") / F.col("n_base")).alias("baseline_per_order"),
        (F.col("recent") / F.col("n_recent")).alias("recent_per_order"),
    )
    change = F.col("recent_per_order") - F.col("baseline_per_order")
    return shares.withColumn("change", F.when(F.abs(change) < LEAST_CHANGE, 0.0).otherwise(change))
