"""Reference SQL (DuckDB dialect) stating what the jobs compute, as an independent check.

Each statement reads the input tables as views named customer_rows,
product_rows, order_messages, history_lines, order_headers and order_lines,
and returns the same columns as the job of the same name. The SQL re-derives
every rule (JSON validation, trimming, deduplication, windows) without sharing
code with the Spark implementation; the tests run both and compare.
"""

from __future__ import annotations

# --- shared building blocks -------------------------------------------------

# Text of a JSON order and whether it is exactly one object. `src` provides
# columns txt (text or null) and any carried columns.
_ORDER_CHECKS_TEMPLATE = r"""
__P__checked AS (
  SELECT *,
    CASE WHEN is_obj THEN json_type(txt, '$.order_id') END AS t_oid,
    CASE WHEN is_obj THEN json_type(txt, '$.customer_id') END AS t_cid,
    CASE WHEN is_obj THEN json_type(txt, '$.order_lines') END AS t_lines,
    CASE WHEN is_obj THEN json_type(txt, '$.amount') END AS t_amount,
    CASE WHEN is_obj THEN json_type(txt, '$.timestamp') END AS t_ts
  FROM (
    SELECT * REPLACE (jtxt AS txt), coalesce(json_type(jtxt) = 'OBJECT', false) AS is_obj
    FROM (SELECT *, CASE WHEN json_valid(txt) THEN txt END AS jtxt FROM __SRC__)
  )
),
__P__typed AS (
  SELECT *,
    CASE WHEN t_lines = 'ARRAY' THEN list_transform(json_extract(txt, '$.order_lines[*]'), lambda e: {
      'is_obj': json_type(e) = 'OBJECT',
      'product_id': CASE WHEN json_type(e) = 'OBJECT' AND json_type(e, '$.product_id') = 'VARCHAR' THEN e ->> '$.product_id' END,
      'volume': CASE WHEN json_type(e) <> 'OBJECT' THEN NULL
                     WHEN json_type(e, '$.volume') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(e ->> '$.volume' AS BIGINT)
                     WHEN json_type(e, '$.volume') = 'VARCHAR' AND regexp_full_match(e ->> '$.volume', '[+-]?[0-9]+')
                       THEN TRY_CAST(e ->> '$.volume' AS BIGINT) END,
      'price': CASE WHEN json_type(e) <> 'OBJECT' THEN NULL
                    WHEN json_type(e, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(e ->> '$.price' AS DOUBLE)
                    WHEN json_type(e, '$.price') = 'VARCHAR'
                      AND regexp_full_match(e ->> '$.price', '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                      THEN TRY_CAST(e ->> '$.price' AS DOUBLE) END
    }) END AS raw_lines,
    CASE WHEN t_amount IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(txt ->> '$.amount' AS DOUBLE)
         WHEN t_amount = 'VARCHAR'
           AND regexp_full_match(txt ->> '$.amount', '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
           THEN TRY_CAST(txt ->> '$.amount' AS DOUBLE) END AS amount_value,
    CASE WHEN t_ts = 'VARCHAR'
           AND regexp_full_match(txt ->> '$.timestamp',
               '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?')
         THEN TRY_CAST(
           CASE WHEN regexp_matches(txt ->> '$.timestamp', '(Z|[+-][0-9]{2}:[0-9]{2})$')
                THEN replace(txt ->> '$.timestamp', 'Z', '+00:00')
                ELSE (txt ->> '$.timestamp') || '+00:00' END AS TIMESTAMPTZ) END AS ts_value
  FROM __P__checked
),
__P__validated AS (
  SELECT *,
    coalesce(t_lines = 'ARRAY' AND len(list_filter(raw_lines, lambda x: NOT (
        x.is_obj AND x.product_id IS NOT NULL AND x.volume IS NOT NULL AND x.price IS NOT NULL AND isfinite(x.price)))) = 0,
      false) AS lines_ok,
    coalesce(t_oid <> 'VARCHAR', true) AS no_oid,
    (t_ts IS NULL OR t_ts = 'NULL') AS no_ts,
    (t_cid IS NULL OR t_cid <> 'VARCHAR' OR t_lines IS NULL OR t_lines = 'NULL' OR t_amount IS NULL OR t_amount = 'NULL')
      AS no_other
  FROM __P__typed
),
__P__orders_classified AS (
  SELECT *,
    CASE WHEN NOT is_obj THEN 'not_json'
         WHEN no_oid OR no_ts OR no_other THEN 'missing_field'
         WHEN NOT lines_ok THEN 'bad_line'
         WHEN amount_value IS NULL OR NOT isfinite(amount_value) THEN 'bad_amount'
         WHEN ts_value IS NULL THEN 'bad_timestamp' END AS order_reason,
    CASE WHEN lines_ok THEN list_transform(raw_lines, lambda x: {'product_id': x.product_id, 'volume': x.volume,
                                                         'price': x.price}) END AS order_lines,
    txt ->> '$.order_id' AS order_id,
    txt ->> '$.customer_id' AS customer_id
  FROM __P__validated
)"""



def _order_checks(src: str = "src", prefix: str = "") -> str:
    """The order-classifying CTEs over `src` (columns txt plus carried ones), names prefixed."""
    return _ORDER_CHECKS_TEMPLATE.replace("__SRC__", src).replace("__P__", prefix)


_ORDER_CHECKS = _order_checks()

_MESSAGES_SRC = """
src AS (
  SELECT partition_id, msg_offset, enqueued_at, body,
         CASE WHEN body IS NOT NULL THEN try(decode(body)) END AS txt,
         body IS NULL OR try(decode(body)) IS NOT NULL AS utf8
  FROM order_messages
)"""

_CLASSIFIED_MESSAGES = (
    "WITH "
    + _MESSAGES_SRC.strip()
    + ","
    + _ORDER_CHECKS
    + """,
messages_classified AS (
  SELECT *,
    CASE WHEN body IS NULL THEN 'null_body' WHEN NOT utf8 THEN 'invalid_utf8' ELSE order_reason END AS reason
  FROM orders_classified
),
parsed AS (
  SELECT partition_id, msg_offset, enqueued_at, order_id, customer_id, order_lines,
         amount_value AS amount, ts_value AS "timestamp", body
  FROM messages_classified WHERE reason IS NULL
),
dedup AS (
  SELECT order_id, customer_id, order_lines, amount, "timestamp", copies, first_enqueued_at FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY "timestamp", customer_id, amount,
                                 enqueued_at, partition_id, msg_offset) AS rn,
           count(*) OVER (PARTITION BY order_id) AS copies,
           min(enqueued_at) OVER (PARTITION BY order_id) AS first_enqueued_at
    FROM parsed) WHERE rn = 1
)"""
)

_CUSTOMERS = r"""
trimmed_customers AS (
  SELECT regexp_replace(customer_id, '^\s+|\s+$', '', 'g') AS customer_id,
         regexp_replace(company_name, '^\s+|\s+$', '', 'g') AS company_name,
         specialized_industries AS raw_industries,
         list_filter(items, lambda x, i: list_position(items, x) = i) AS specialized_industries,
         landed_at
  FROM (
    SELECT *, list_filter(
      list_transform(string_split(coalesce(specialized_industries, ''), ';'),
                     lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')),
      lambda x: x <> '') AS items
    FROM customer_rows)
  WHERE regexp_replace(customer_id, '^\s+|\s+$', '', 'g') <> ''
),
customers AS (
  SELECT customer_id, company_name, specialized_industries FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY landed_at, company_name NULLS FIRST,
                                 raw_industries NULLS FIRST) AS rn
    FROM trimmed_customers) WHERE rn = 1
),
customer_industries AS (
  SELECT DISTINCT customer_id, unnest(specialized_industries) AS industry FROM customers
)"""


def _with(*blocks: str) -> str:
    """Join CTE blocks after a leading WITH (the first block may already start with WITH)."""
    parts = [b.strip() for b in blocks]
    head = parts[0] if parts[0].upper().startswith("WITH ") else "WITH " + parts[0]
    return ",\n".join([head, *parts[1:]])



_AS_OF_LATEST = """
bounds AS (
  SELECT max("timestamp") AS as_of FROM dedup
),
windowed AS (
  SELECT d.customer_id, d.amount, d."timestamp", d.first_enqueued_at,
    d."timestamp" > b.as_of - INTERVAL 30 DAY AND d."timestamp" <= b.as_of AS in_base,
    d."timestamp" > b.as_of - INTERVAL 24 HOUR AND d."timestamp" <= b.as_of AS in_recent
  FROM dedup d, bounds b
),
per_industry AS (
  SELECT ci.industry,
    count(*) FILTER (WHERE in_base) AS n_base, sum(amount) FILTER (WHERE in_base) AS s_base,
    count(*) FILTER (WHERE in_recent) AS n_recent, sum(amount) FILTER (WHERE in_recent) AS s_recent
  FROM windowed w JOIN customer_industries ci USING (customer_id)
  GROUP BY ci.industry
  HAVING count(*) FILTER (WHERE in_base) > 0
),
change AS (
  SELECT industry, n_base AS orders_30d, n_recent AS orders_24h,
         s_base / n_base AS past_30_days_avg_price,
         CASE WHEN n_recent > 0 THEN s_recent / n_recent END AS last_24_hours_avg_price,
         CASE WHEN n_recent > 0 THEN s_recent / n_recent - s_base / n_base END AS change_in_24_hours
  FROM per_industry
)"""

# --- per-query statements ---------------------------------------------------

SQL: dict[str, str] = {}

SQL["parse_orders"] = _CLASSIFIED_MESSAGES + """
SELECT partition_id, msg_offset, enqueued_at, order_id, customer_id, order_lines, amount, "timestamp" FROM parsed"""

SQL["order_rejects"] = _CLASSIFIED_MESSAGES + """
SELECT partition_id, msg_offset, enqueued_at, body, reason FROM messages_classified WHERE reason IS NOT NULL"""

SQL["deduplicate_orders"] = _CLASSIFIED_MESSAGES + """
SELECT order_id, customer_id, order_lines, amount, "timestamp", copies FROM dedup"""

SQL["order_amount"] = _CLASSIFIED_MESSAGES + """
SELECT partition_id, msg_offset, order_id, amount,
       coalesce(list_sum(list_transform(order_lines, lambda x: x.volume * x.price)), 0.0) AS line_total
FROM parsed"""

SQL["amount_mismatches"] = _CLASSIFIED_MESSAGES + """,
totals AS (
  SELECT order_id, amount, coalesce(list_sum(list_transform(order_lines, lambda x: x.volume * x.price)), 0.0) AS line_total
  FROM dedup
)
SELECT order_id, amount, line_total, amount - line_total AS difference FROM totals
WHERE abs(amount - line_total) > 0.005"""

SQL["late_orders"] = _CLASSIFIED_MESSAGES + """
SELECT order_id, "timestamp", first_enqueued_at,
       (epoch_us(first_enqueued_at) - epoch_us("timestamp")) / 1e6 AS lag_seconds
FROM dedup WHERE (epoch_us(first_enqueued_at) - epoch_us("timestamp")) / 1e6 > 3600"""

SQL["redelivered_orders"] = _CLASSIFIED_MESSAGES + """
SELECT order_id, count(*) AS copies, count(DISTINCT body) AS distinct_bodies,
       min(enqueued_at) AS first_enqueued_at, max(enqueued_at) AS last_enqueued_at
FROM parsed GROUP BY order_id HAVING count(*) >= 2"""

SQL["trailing_orders"] = _CLASSIFIED_MESSAGES + """
SELECT order_id, customer_id, amount, "timestamp" FROM dedup
WHERE "timestamp" > (SELECT max("timestamp") FROM dedup) - INTERVAL 24 HOUR
  AND "timestamp" <= (SELECT max("timestamp") FROM dedup)"""

SQL["daily_orders"] = _CLASSIFIED_MESSAGES + """,
per_day AS (
  SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS order_date, count(*) AS orders, sum(amount) AS amount
  FROM dedup GROUP BY 1
),
days AS (
  SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE) AS order_date
  FROM per_day
)
SELECT d.order_date, coalesce(p.orders, 0) AS orders, coalesce(p.amount, 0.0) AS amount
FROM days d LEFT JOIN per_day p USING (order_date)"""

SQL["stamp_orders"] = _CLASSIFIED_MESSAGES + """
SELECT partition_id, msg_offset,
       coalesce(order_id, 'stamped-' || sha256(body)) AS order_id,
       coalesce(ts_value, enqueued_at) AS "timestamp",
       no_oid AS id_stamped, no_ts AS time_stamped
FROM messages_classified
WHERE body IS NOT NULL AND txt IS NOT NULL AND is_obj AND NOT no_other AND lines_ok
  AND amount_value IS NOT NULL AND isfinite(amount_value) AND (no_ts OR ts_value IS NOT NULL)"""

SQL["parse_customers"] = """
SELECT customer_id, company_name, string_split(coalesce(specialized_industries, ''), ';') AS specialized_industries
FROM customer_rows"""

SQL["cleanse_customers"] = _with(_CUSTOMERS) + """
SELECT customer_id, company_name, specialized_industries FROM customers"""

SQL["explode_industries"] = _with(_CUSTOMERS) + """
SELECT customer_id, industry FROM customer_industries"""

SQL["industry_customer_counts"] = _with(_CUSTOMERS) + """
SELECT industry, count(*) AS customers FROM customer_industries GROUP BY industry"""

SQL["customers_without_industry"] = _with(_CUSTOMERS) + """
SELECT customer_id, company_name FROM customers WHERE len(specialized_industries) = 0"""

SQL["customer_rejects"] = r"""
SELECT customer_id, company_name, specialized_industries, source_file, landed_at, 'blank_id' AS reason
FROM customer_rows WHERE regexp_replace(customer_id, '^\s+|\s+$', '', 'g') = ''"""

SQL["conflicting_customers"] = _with(_CUSTOMERS) + """
SELECT customer_id, count(DISTINCT (company_name, specialized_industries)) AS versions,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM trimmed_customers GROUP BY customer_id
HAVING count(DISTINCT (company_name, specialized_industries)) >= 2"""

SQL["land_customer_files"] = """
SELECT DISTINCT customer_id, company_name, specialized_industries, source_file, landed_at FROM customer_rows"""

SQL["load_customers"] = SQL["cleanse_customers"]

SQL["enrich_orders"] = _with(_CLASSIFIED_MESSAGES, _CUSTOMERS) + """
SELECT d.order_id, d.customer_id, c.company_name, c.specialized_industries, d.amount, d."timestamp"
FROM dedup d JOIN customers c USING (customer_id)"""

SQL["orphan_orders"] = _with(_CLASSIFIED_MESSAGES, _CUSTOMERS) + """
SELECT order_id, customer_id, amount, "timestamp" FROM dedup
WHERE customer_id NOT IN (SELECT customer_id FROM customers)"""

SQL["industry_change"] = _with(_CLASSIFIED_MESSAGES, _CUSTOMERS, _AS_OF_LATEST) + """
SELECT * FROM change"""

SQL["industry_baseline"] = _with(_CLASSIFIED_MESSAGES, _CUSTOMERS, _AS_OF_LATEST) + """
SELECT industry, orders_30d, past_30_days_avg_price FROM change"""

SQL["top_industries"] = _with(_CLASSIFIED_MESSAGES, _CUSTOMERS, _AS_OF_LATEST) + """
SELECT CAST(row_number() OVER (ORDER BY abs(change_in_24_hours) DESC, industry) AS INTEGER) AS rank, *
FROM change WHERE change_in_24_hours IS NOT NULL
ORDER BY rank LIMIT 3"""

SQL["industry_daily_orders"] = _with(_CLASSIFIED_MESSAGES, _CUSTOMERS) + """
SELECT ci.industry, CAST(timezone('UTC', d."timestamp") AS DATE) AS order_date, count(*) AS orders, sum(d.amount) AS amount
FROM dedup d JOIN customer_industries ci USING (customer_id) GROUP BY 1, 2"""

SQL["parse_products"] = r"""
SELECT product_id, product_name,
  CASE WHEN regexp_full_match(regexp_replace(price, '^\s+|\s+$', '', 'g'),
                              '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND isfinite(TRY_CAST(regexp_replace(price, '^\s+|\s+$', '', 'g') AS DOUBLE))
       THEN TRY_CAST(regexp_replace(price, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS price
FROM product_rows"""

SQL["land_product_files"] = """
SELECT DISTINCT product_id, product_name, price, source_file, landed_at FROM product_rows"""

SQL["orphan_order_lines"] = """
SELECT order_id, count(*) AS line_rows FROM order_lines
WHERE order_id NOT IN (SELECT order_id FROM order_headers) GROUP BY order_id"""

SQL["spread_over_day"] = """
WITH h AS (
  SELECT order_id, order_date FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY order_date, customer_id NULLS LAST) AS rn
    FROM order_headers) WHERE rn = 1
)
SELECT order_id, order_date,
  make_timestamptz(epoch_us(CAST(order_date AS TIMESTAMP))
    + CAST(floor((row_number() OVER (PARTITION BY order_date ORDER BY order_id) - 1) * 86400000000.0
                 / count(*) OVER (PARTITION BY order_date)) AS BIGINT)) AS "timestamp"
FROM h"""


_PRODUCTS = r"""
typed_products AS (
  SELECT regexp_replace(product_id, '^\s+|\s+$', '', 'g') AS product_id,
         regexp_replace(product_name, '^\s+|\s+$', '', 'g') AS product_name,
         CASE WHEN regexp_full_match(regexp_replace(price, '^\s+|\s+$', '', 'g'),
                                     '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
               AND isfinite(TRY_CAST(regexp_replace(price, '^\s+|\s+$', '', 'g') AS DOUBLE))
              THEN TRY_CAST(regexp_replace(price, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS price,
         landed_at
  FROM product_rows
),
landed_prices AS (
  SELECT product_id, landed_at, min(price) AS price FROM typed_products
  WHERE product_id <> '' AND price IS NOT NULL GROUP BY 1, 2
)"""

_HEADERS = """
one_header AS (
  SELECT order_id, customer_id, order_date FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY order_date, customer_id NULLS LAST) AS rn
    FROM order_headers) WHERE rn = 1
),
priced_lines AS (
  SELECT l.order_id, l.line_no, l.product_id, l.volume, h.order_date,
         CASE WHEN h.order_date IS NOT NULL AND l.product_id IS NOT NULL THEN p.price END AS price
  FROM (SELECT *, CAST(order_date_bound AS TIMESTAMPTZ) AS bound FROM (
          SELECT DISTINCT dl.order_id, dl.line_no, dl.product_id, dl.volume, oh.order_date,
                 oh.order_date + INTERVAL 1 DAY AS order_date_bound
          FROM order_lines dl LEFT JOIN one_header oh USING (order_id))) l
  LEFT JOIN one_header h USING (order_id)
  ASOF LEFT JOIN landed_prices p ON l.product_id = p.product_id AND l.bound > p.landed_at
),
line_reasons AS (
  SELECT *, CASE WHEN order_date IS NULL THEN 'no_header' WHEN product_id IS NULL THEN 'null_product'
                 WHEN volume IS NULL THEN 'null_volume' WHEN volume < 0 THEN 'negative_volume'
                 WHEN price IS NULL THEN 'no_price' END AS reason
  FROM priced_lines
)"""

def _history_classified(prefix: str = "") -> str:
    """CTEs classifying history lines; the last one, `history`, keeps one row per order."""
    return (
        rf"""{prefix}src AS (
  SELECT *, regexp_replace(txt, '^\s+|\s+$', '', 'g') = '' AS skipped FROM (
    SELECT file_name, line_no, line,
           regexp_replace(regexp_replace(line, '^' || chr(65279), ''), '\s+$', '') AS txt
    FROM history_lines)
),"""
        + _order_checks(f"{prefix}src", prefix)
        + rf""",
history_classified AS (
  SELECT * FROM {prefix}orders_classified
),
history AS (
  SELECT order_id, customer_id, order_lines, amount, "timestamp",
         CAST(timezone('UTC', "timestamp") AS DATE) AS order_date FROM (
    SELECT order_id, customer_id, order_lines, amount_value AS amount, ts_value AS "timestamp",
           row_number() OVER (PARTITION BY order_id ORDER BY ts_value, customer_id, amount_value, file_name, line_no) AS rn
    FROM history_classified WHERE NOT skipped AND order_reason IS NULL) WHERE rn = 1
)"""
    )


_HISTORY_CLASSIFIED = "WITH " + _history_classified()

SQL["cleanse_products"] = _with(_PRODUCTS) + """
SELECT product_id, product_name, price, landed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id
                               ORDER BY price IS NULL, landed_at DESC, price, product_name NULLS FIRST) AS rn
  FROM typed_products WHERE product_id <> '') WHERE rn = 1"""

SQL["product_rejects"] = r"""
SELECT p.product_id, p.product_name, p.price, p.source_file, p.landed_at,
       CASE WHEN regexp_replace(p.product_id, '^\s+|\s+$', '', 'g') = '' THEN 'blank_id' ELSE 'bad_price' END AS reason
FROM product_rows p
WHERE regexp_replace(p.product_id, '^\s+|\s+$', '', 'g') = ''
   OR NOT coalesce(regexp_full_match(regexp_replace(p.price, '^\s+|\s+$', '', 'g'),
                                     '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   AND isfinite(TRY_CAST(regexp_replace(p.price, '^\s+|\s+$', '', 'g') AS DOUBLE)), false)"""

SQL["price_changes"] = _with(_PRODUCTS) + """
SELECT product_id, landed_at, previous_price, price FROM (
  SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY landed_at) AS previous_price FROM landed_prices)
WHERE previous_price IS NOT NULL AND price <> previous_price"""

SQL["price_lines"] = _with(_PRODUCTS, _HEADERS) + """
SELECT order_id, line_no, product_id, volume, order_date, price FROM priced_lines"""

SQL["rejected_order_lines"] = _with(_PRODUCTS, _HEADERS) + """
SELECT order_id, line_no, product_id, volume, reason FROM line_reasons WHERE reason IS NOT NULL"""

SQL["assemble_orders"] = _with(_PRODUCTS, _HEADERS) + """,
nested AS (
  SELECT order_id,
         list({'product_id': product_id, 'volume': volume, 'price': price} ORDER BY line_no, product_id, volume)
           AS order_lines,
         sum(volume * price) AS amount
  FROM line_reasons WHERE reason IS NULL GROUP BY order_id
)
SELECT h.order_id, h.customer_id, h.order_date, coalesce(n.order_lines, []) AS order_lines,
       coalesce(n.amount, 0.0) AS amount
FROM one_header h LEFT JOIN nested n USING (order_id)"""

SQL["load_order_history"] = _HISTORY_CLASSIFIED + """
SELECT * FROM history"""

SQL["history_rejects"] = _HISTORY_CLASSIFIED + """
SELECT file_name, line_no, line, order_reason AS reason FROM history_classified
WHERE NOT skipped AND order_reason IS NOT NULL"""

SQL["unknown_product_lines"] = _with(_CLASSIFIED_MESSAGES) + r""",
lines AS (
  SELECT order_id, CAST(generate_subscripts(order_lines, 1) - 1 AS INTEGER) AS line_index,
         unnest(order_lines).product_id AS product_id
  FROM dedup
)
SELECT order_id, line_index, product_id FROM lines
WHERE product_id NOT IN (SELECT regexp_replace(product_id, '^\s+|\s+$', '', 'g') FROM product_rows)"""

SQL["price_snapshot_drift"] = _with(_CLASSIFIED_MESSAGES, _PRODUCTS) + """,
lines AS (
  SELECT order_id, CAST(generate_subscripts(order_lines, 1) - 1 AS INTEGER) AS line_index,
         unnest(order_lines).product_id AS product_id, unnest(order_lines).price AS line_price,
         CAST(CAST(timezone('UTC', "timestamp") AS DATE) + INTERVAL 1 DAY AS TIMESTAMPTZ) AS bound
  FROM dedup
)
SELECT l.order_id, l.line_index, l.product_id, l.line_price, p.price AS catalog_price
FROM lines l ASOF JOIN landed_prices p ON l.product_id = p.product_id AND l.bound > p.landed_at
WHERE l.line_price <> p.price"""

SQL["approx_top_products"] = _with(_CLASSIFIED_MESSAGES) + """
SELECT product_id, count(*) AS lines FROM (SELECT unnest(order_lines).product_id AS product_id FROM dedup)
GROUP BY product_id ORDER BY lines DESC, product_id LIMIT 10"""

SQL["approx_industry_customers"] = _with(_CLASSIFIED_MESSAGES, _CUSTOMERS, _AS_OF_LATEST) + """
SELECT ci.industry, count(DISTINCT w.customer_id) AS customers
FROM windowed w JOIN customer_industries ci USING (customer_id) WHERE w.in_base GROUP BY ci.industry"""

SQL["all_orders"] = _with(_CLASSIFIED_MESSAGES, _history_classified("h_")) + """,
combined AS (
  SELECT order_id, customer_id, order_lines, amount, "timestamp", 'history' AS source FROM history
  UNION ALL
  SELECT order_id, customer_id, order_lines, amount, "timestamp", 'live' AS source FROM dedup
)
SELECT order_id, customer_id, order_lines, amount, "timestamp",
       CAST(timezone('UTC', "timestamp") AS DATE) AS order_date, source FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY "timestamp", customer_id, amount, source) AS rn
  FROM combined) WHERE rn = 1"""

_RANK = """
SELECT CAST(row_number() OVER (ORDER BY abs({score}) DESC, industry) AS INTEGER) AS rank, {cols}
FROM {source} WHERE {score} IS NOT NULL ORDER BY rank LIMIT 3"""

SQL["top_industries_relative"] = _with(_CLASSIFIED_MESSAGES, _CUSTOMERS, _AS_OF_LATEST) + """,
relative AS (
  SELECT *, CASE WHEN past_30_days_avg_price <> 0 THEN change_in_24_hours / past_30_days_avg_price END AS relative_change
  FROM change
)""" + _RANK.format(score="relative_change", source="relative",
                    cols="industry, orders_30d, orders_24h, past_30_days_avg_price, last_24_hours_avg_price, "
                         "change_in_24_hours, relative_change")

SQL["top_industries_daily_total"] = _with(_CLASSIFIED_MESSAGES, _CUSTOMERS, _AS_OF_LATEST) + """,
totals AS (
  SELECT industry, n_base AS orders_30d, n_recent AS orders_24h, s_base AS total_30d,
         coalesce(s_recent, 0.0) AS total_24h, coalesce(s_recent, 0.0) - s_base / 30.0 AS change_in_24_hours
  FROM per_industry
)""" + _RANK.format(score="change_in_24_hours", source="totals",
                    cols="industry, orders_30d, orders_24h, total_30d, total_24h, change_in_24_hours")

_EXCLUDE = _AS_OF_LATEST.replace(
    """d."timestamp" > b.as_of - INTERVAL 30 DAY AND d."timestamp" <= b.as_of AS in_base""",
    """d."timestamp" > b.as_of - INTERVAL 30 DAY AND d."timestamp" <= b.as_of - INTERVAL 24 HOUR AS in_base""",
)
SQL["top_industries_exclude_recent"] = _with(_CLASSIFIED_MESSAGES, _CUSTOMERS, _EXCLUDE) + _RANK.format(
    score="change_in_24_hours", source="change",
    cols="industry, orders_30d, orders_24h, past_30_days_avg_price, last_24_hours_avg_price, change_in_24_hours")

_LINE_WINDOWS = _AS_OF_LATEST.replace(
    """SELECT d.customer_id, d.amount, d."timestamp",""",
    """SELECT d.customer_id, unnest(d.order_lines).price AS amount, d."timestamp",""",
)
SQL["top_industries_line_price"] = _with(_CLASSIFIED_MESSAGES, _CUSTOMERS, _LINE_WINDOWS) + _RANK.format(
    score="change_in_24_hours", source="change",
    cols="industry, orders_30d AS lines_30d, orders_24h AS lines_24h, past_30_days_avg_price, "
         "last_24_hours_avg_price, change_in_24_hours")

SQL["top_industries_by_day"] = _with(_CLASSIFIED_MESSAGES, _CUSTOMERS) + """,
days AS (
  SELECT unnest(generate_series(min(CAST(timezone('UTC', "timestamp") AS DATE)),
                                max(CAST(timezone('UTC', "timestamp") AS DATE)), INTERVAL 1 DAY)) AS d
  FROM dedup
),
as_ofs AS (SELECT CAST(CAST(d AS DATE) + INTERVAL 1 DAY AS TIMESTAMPTZ) AS as_of FROM days),
per_industry AS (
  SELECT a.as_of, ci.industry,
    count(*) FILTER (WHERE o."timestamp" > a.as_of - INTERVAL 30 DAY) AS n_base,
    sum(o.amount) FILTER (WHERE o."timestamp" > a.as_of - INTERVAL 30 DAY) AS s_base,
    count(*) FILTER (WHERE o."timestamp" > a.as_of - INTERVAL 24 HOUR) AS n_recent,
    sum(o.amount) FILTER (WHERE o."timestamp" > a.as_of - INTERVAL 24 HOUR) AS s_recent
  FROM as_ofs a JOIN dedup o ON o."timestamp" <= a.as_of AND o."timestamp" > a.as_of - INTERVAL 30 DAY
  JOIN customer_industries ci ON ci.customer_id = o.customer_id
  GROUP BY 1, 2
),
change AS (
  SELECT as_of, industry, n_base AS orders_30d, n_recent AS orders_24h, s_base / n_base AS past_30_days_avg_price,
         s_recent / n_recent AS last_24_hours_avg_price, s_recent / n_recent - s_base / n_base AS change_in_24_hours
  FROM per_industry WHERE n_recent > 0
)
SELECT as_of, rank, industry, orders_30d, orders_24h, past_30_days_avg_price, last_24_hours_avg_price,
       change_in_24_hours FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY as_of ORDER BY abs(change_in_24_hours) DESC, industry) AS INTEGER)
         AS rank FROM change)
WHERE rank <= 3"""


SQL["customer_activity"] = _with(_CLASSIFIED_MESSAGES, _CUSTOMERS) + """
SELECT c.customer_id, c.company_name, CAST(len(c.specialized_industries) AS INTEGER) AS industries,
       min(d."timestamp") AS first_order_at, max(d."timestamp") AS last_order_at,
       count(d.order_id) AS orders, coalesce(sum(d.amount), 0.0) AS amount
FROM customers c LEFT JOIN dedup d USING (customer_id)
GROUP BY c.customer_id, c.company_name, c.specialized_industries"""

SQL["late_order_effect"] = _with(_CLASSIFIED_MESSAGES, _CUSTOMERS, _AS_OF_LATEST) + """,
per_industry_on_time AS (
  SELECT ci.industry,
    count(*) FILTER (WHERE in_base) AS n_base, sum(amount) FILTER (WHERE in_base) AS s_base,
    count(*) FILTER (WHERE in_recent) AS n_recent, sum(amount) FILTER (WHERE in_recent) AS s_recent
  FROM windowed w JOIN customer_industries ci USING (customer_id)
  WHERE epoch_us(w.first_enqueued_at) - epoch_us(w."timestamp") <= 3600000000
  GROUP BY ci.industry
  HAVING count(*) FILTER (WHERE in_base) > 0
),
change_on_time AS (
  SELECT industry, n_base AS orders_30d, n_recent AS orders_24h,
         CASE WHEN n_recent > 0 THEN s_recent / n_recent - s_base / n_base END AS change_in_24_hours
  FROM per_industry_on_time
)
SELECT a.industry, a.orders_30d, a.orders_24h, coalesce(t.orders_30d, 0) AS on_time_orders_30d,
       coalesce(t.orders_24h, 0) AS on_time_orders_24h, a.change_in_24_hours AS change_all,
       t.change_in_24_hours AS change_on_time, a.change_in_24_hours - t.change_in_24_hours AS shift
FROM change a LEFT JOIN change_on_time t USING (industry)"""

# Read from the curated table the ranking must not change.
SQL["top_industries_curated"] = SQL["top_industries"]


SQL["customer_versions"] = _with(_CUSTOMERS) + """,
landed AS (
  SELECT customer_id, landed_at, {'name': company_name, 'industries': specialized_industries} AS version FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, landed_at
                                 ORDER BY company_name NULLS FIRST, raw_industries NULLS FIRST) AS rn
    FROM trimmed_customers) WHERE rn = 1
),
changed AS (
  SELECT * FROM (SELECT *, lag(version) OVER w AS before, row_number() OVER w AS n FROM landed
                 WINDOW w AS (PARTITION BY customer_id ORDER BY landed_at))
  WHERE n = 1 OR version.name IS DISTINCT FROM before.name OR version.industries <> before.industries
)
SELECT customer_id, version.name AS company_name, version.industries AS specialized_industries,
       landed_at AS valid_from, lead(landed_at) OVER (PARTITION BY customer_id ORDER BY landed_at) AS valid_to
FROM changed"""

SQL["unify_industry_names"] = _with(_CUSTOMERS) + """,
common AS (
  SELECT industry, first(industry) OVER (PARTITION BY nfc_normalize(lower(industry)) ORDER BY n DESC, industry) AS common
  FROM (SELECT industry, count(*) AS n FROM customer_industries GROUP BY industry)
),
renamed AS (
  SELECT customer_id, common, min(place) AS place
  FROM (SELECT customer_id, unnest(specialized_industries) AS industry, generate_subscripts(specialized_industries, 1) AS place
        FROM customers)
  JOIN common USING (industry) GROUP BY customer_id, common
)
SELECT customer_id, any_value(company_name) AS company_name,
       coalesce(list(common ORDER BY place) FILTER (WHERE common IS NOT NULL), []) AS specialized_industries
FROM customers LEFT JOIN renamed USING (customer_id) GROUP BY customer_id"""

SQL["products_bought_together"] = _CLASSIFIED_MESSAGES + """,
contents AS (SELECT DISTINCT order_id, unnest(order_lines).product_id AS product FROM dedup),
counts AS (SELECT product, count(*) AS n FROM contents GROUP BY product),
pairs AS (
  SELECT a.product AS product_a, b.product AS product_b, count(*) AS orders
  FROM contents a JOIN contents b ON a.order_id = b.order_id AND a.product < b.product GROUP BY ALL
)
SELECT product_a, product_b, orders, orders * (SELECT count(*) FROM dedup) / (a.n * b.n) AS lift
FROM pairs JOIN counts a ON a.product = product_a JOIN counts b ON b.product = product_b
WHERE orders * 1000 >= (SELECT count(*) FROM dedup)"""

SQL["explain_industry_change"] = _with(_CLASSIFIED_MESSAGES, _CUSTOMERS, _AS_OF_LATEST) + """,
lines AS (
  SELECT customer_id, "timestamp", unnest(order_lines) AS line FROM dedup
),
sums AS (
  SELECT industry, line.product_id AS product_id, sum(line.volume * line.price) AS base,
         coalesce(sum(line.volume * line.price) FILTER (WHERE "timestamp" > as_of - INTERVAL 24 HOUR), 0) AS recent
  FROM lines JOIN customer_industries USING (customer_id), bounds
  WHERE "timestamp" > as_of - INTERVAL 30 DAY AND "timestamp" <= as_of GROUP BY ALL
)
SELECT industry, product_id, base / n_base AS baseline_per_order, recent / n_recent AS recent_per_order,
       CASE WHEN abs(recent / n_recent - base / n_base) < 1e-6 THEN 0 ELSE recent / n_recent - base / n_base END AS change
FROM sums JOIN per_industry USING (industry) WHERE n_recent > 0"""


SQL["due_reorders"] = f"""WITH combined AS ({SQL["all_orders"]}),""" + """
end_day AS (SELECT CAST(timezone('UTC', max("timestamp")) AS DATE) AS today FROM combined),
days AS (
  SELECT DISTINCT customer_id, line.product_id AS product_id, day FROM (
    SELECT customer_id, CAST(timezone('UTC', "timestamp") AS DATE) AS day, unnest(order_lines) AS line FROM combined)
  WHERE line.volume > 0
),
habits AS (
  SELECT customer_id, product_id, count(*) AS order_days, max(day) AS last_order_date, median(gap) AS usual_gap_days
  FROM (SELECT *, day - lag(day) OVER (PARTITION BY customer_id, product_id ORDER BY day) AS gap FROM days)
  GROUP BY customer_id, product_id
)
SELECT habits.*, today - last_order_date - usual_gap_days AS overdue_days FROM habits, end_day
WHERE order_days >= 3 AND today - last_order_date > usual_gap_days"""


SQL["sales_lines"] = f"""WITH newer AS ({SQL["all_orders"]}),
system AS (SELECT order_id, customer_id, order_lines, "timestamp" FROM ({SQL["assemble_orders"]})
           JOIN (SELECT order_id, "timestamp" FROM ({SQL["spread_over_day"]})) USING (order_id)),
versions AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY valid_from) AS n FROM ({SQL["customer_versions"]})),
products AS ({SQL["cleanse_products"]}),
orders AS (
  SELECT order_id, customer_id, order_lines, "timestamp", source FROM newer
  UNION ALL SELECT *, 'system' FROM system WHERE order_id NOT IN (SELECT order_id FROM newer)
),
lines AS (SELECT * EXCLUDE order_lines, unnest(order_lines) AS line, generate_subscripts(order_lines, 1) AS place FROM orders)
SELECT order_id, CAST(place - 1 AS INTEGER) AS line_index, source, "timestamp",
       CAST(timezone('UTC', "timestamp") AS DATE) AS order_date, l.customer_id, company_name, specialized_industries,
       line.product_id, product_name, line.volume, line.price, line.volume * line.price AS amount
FROM lines l
LEFT JOIN versions v ON v.customer_id = l.customer_id AND (n = 1 OR "timestamp" >= valid_from)
                    AND (valid_to IS NULL OR "timestamp" < valid_to)
LEFT JOIN products p ON p.product_id = line.product_id"""


def _landed_before_midnight(table: str, time: str) -> str:
    """The rows of `table` up to the last midnight before the middle of its times."""
    middle = f"make_timestamp((epoch_us(min({time})) + epoch_us(max({time}))) // 2)"
    cutoff = f"(SELECT timezone('UTC', date_trunc('day', {middle})) FROM {table})"
    return f"(SELECT * FROM {table} WHERE timezone('UTC', timezone('UTC', {time})) < {cutoff})"


_FIRST_LOAD = SQL["top_industries"].replace("FROM order_messages", "FROM " + _landed_before_midnight("order_messages", "enqueued_at")).replace(
    "FROM customer_rows", "FROM " + _landed_before_midnight("customer_rows", "landed_at")
)
SQL["incremental_refresh"] = f"""SELECT 1 AS load, * FROM ({_FIRST_LOAD})
UNION ALL SELECT 2 AS load, * FROM ({SQL["top_industries"]})"""


def reference_sql_by_query() -> dict[str, str]:
    """One DuckDB statement per query name."""
    return dict(SQL)
