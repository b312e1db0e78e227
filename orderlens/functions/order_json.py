"""Decode and encode order JSON with Spark's built-in JSON functions.

An order is one JSON object with the keys order_id, customer_id, order_lines
(objects with product_id, volume, price), amount and timestamp. The decoder never
raises: it returns the parsed fields together with the checks an order must pass,
so callers can accept, quarantine or repair records in one pass over the text.

A typed JSON read alone cannot apply the rules (it turns a volume sent as "42"
or a price sent as "12.5" into null, like a missing value), so rows where the
typed read lost a value are read again with every leaf as text, and the text
is checked and cast with strict rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .numbers import parse_decimal, parse_integer
from .times import iso_utc, parse_order_timestamp

ORDER_LINE_TYPE = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("volume", T.LongType()),
        T.StructField("price", T.DoubleType()),
    ]
)
ORDER_LINES_TYPE = T.ArrayType(ORDER_LINE_TYPE)

ORDER_FIELDS = ("order_id", "customer_id", "order_lines", "amount", "timestamp")

# Ids as variants, which keep a string apart from a number, and other leaves as text. The body is wrapped in [ ] so that the parser must see exactly
# one value: trailing text, a second object or a truncated body then fails.
_TEXT_LINE = "struct<product_id:variant,volume:string,price:string>"
_STRICT_SCHEMA = (
    "array<struct<order_id:variant,customer_id:variant,"
    f"order_lines:array<{_TEXT_LINE}>,amount:string,timestamp:string>>"
)
# The fast read: final types. A JSON string where a number is expected, a fraction
# for the volume or a missing key leaves a null, which routes the row to the
# exact read below.
_TYPED_SCHEMA = (
    "array<struct<order_id:string,customer_id:string,"
    "order_lines:array<struct<product_id:string,volume:bigint,price:double>>,"
    "amount:double,timestamp:string>>"
)
# A price or amount written as a JSON string.
_QUOTED_DOUBLE_FIELD = r'"(price|amount)"\s*:\s*"'
# An id that may not be a JSON string, or a key written with escapes; the typed read would turn a number into text.
_UNQUOTED_ID = r'"(order_id|customer_id|product_id)"\s*:\s*[^"\s]|\\u'
# Used only when the strict read has no order_lines, to tell an absent value
# from one of the wrong shape (a failed conversion only nulls that field).
_LOOSE_SCHEMA = (
    "array<struct<order_id:variant,customer_id:variant,order_lines:string,amount:string,timestamp:string>>"
)


# Plain JSON only: strings in double quotes.
_JSON = {"allowSingleQuotes": "false"}


def _single(parsed: Column) -> Column:
    """The one object of a wrapped read, or null when there is not exactly one before the end mark."""
    return F.when(F.size(parsed) == 2, parsed.getItem(0))


def _string(value: Column) -> Column:
    """The text of a variant that is a JSON string, else null."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def _with_text_ids(order: Column) -> Column:
    """An order read with ids as variants, with their text instead; null stays null."""
    return order.withField("order_id", _string(order["order_id"])).withField("customer_id", _string(order["customer_id"]))


def _wrapped(text: Column) -> Column:
    """The text as the first element of an array with an empty object as its end mark.

    The parser stops at the end of the array, so without the mark it would miss what follows a
    closing bracket in the text.
    """
    return F.concat(F.lit("["), text, F.lit("\n,{}]"))


def _typed_line(line: Column) -> Column:
    return F.struct(
        _string(line["product_id"]).alias("product_id"),
        parse_integer(line["volume"]).alias("volume"),
        parse_decimal(line["price"]).alias("price"),
    )


def _line_ok(line: Column) -> Column:
    return (
        line.isNotNull()
        & _string(line["product_id"]).isNotNull()
        & parse_integer(line["volume"]).isNotNull()
        & parse_decimal(line["price"]).isNotNull()
    )


def _fast_ok(typed: Column) -> Column:
    """The typed read holds every value: nothing was absent, null or unconvertible."""
    present = typed.isNotNull()
    for name in ORDER_FIELDS:
        present = present & typed[name].isNotNull()
    lines_full = F.forall(
        typed["order_lines"],
        lambda x: x.isNotNull() & x["product_id"].isNotNull() & x["volume"].isNotNull() & x["price"].isNotNull(),
    )
    return F.coalesce(present & lines_full, F.lit(False))


def _finite(value: Column) -> Column:
    return ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))


def decode_orders(df: DataFrame, text_col: str, out: str = "order") -> DataFrame:
    """Add a struct column `out` holding the decoded order of the text in `text_col`.

    Two paths give the same answer. The fast path reads the text once with the
    final types; it is used when every value converted (the common case). A
    failed conversion only nulls that value, so any null sends the row to the
    exact path, which reads leaves as text and applies the strict rules
    (volumes sent as "42", prices as "12.5", missing keys, wrong shapes).

    Fields of the struct:
      is_object      the text is exactly one JSON object
      order_id, customer_id   ids as given (JSON strings, unchanged)
      order_lines    typed lines when every line is valid, else null
      amount, timestamp       typed values, null when absent or malformed
      has_<field>    the key is present and not null, for each of the five fields
      lines_ok, amount_ok, timestamp_ok   the value passes its check
    """
    wrapped = _wrapped(F.col(text_col))
    # Each read is its own column first, so the parser runs once per read.
    # A JSON string where the typed read expects a double can raise instead of
    # giving null, so such bodies skip the fast path, as do those with unusual ids.
    unusual = F.col(text_col).rlike(f"{_QUOTED_DOUBLE_FIELD}|{_UNQUOTED_ID}")
    staged = df.withColumn("_typed_all", F.when(~unusual, F.from_json(wrapped, _TYPED_SCHEMA, _JSON)))
    staged = staged.withColumn("_typed", _single(F.col("_typed_all"))).drop("_typed_all")
    staged = staged.withColumn("_fast", _fast_ok(F.col("_typed")))
    staged = staged.withColumn("_strict_all", F.when(~F.col("_fast"), F.from_json(wrapped, _STRICT_SCHEMA, _JSON)))
    staged = staged.withColumn("_strict", _with_text_ids(_single(F.col("_strict_all")))).drop("_strict_all")
    staged = staged.withColumn(
        "_loose_all",
        F.when(
            ~F.col("_fast") & F.col("_strict")["order_lines"].isNull(), F.from_json(wrapped, _LOOSE_SCHEMA, _JSON)
        ),
    )
    staged = staged.withColumn("_loose", _with_text_ids(_single(F.col("_loose_all")))).drop("_loose_all")
    typed, fast, strict, loose = F.col("_typed"), F.col("_fast"), F.col("_strict"), F.col("_loose")

    def pick(name: str) -> Column:
        # Only for string fields: mixing a typed double with its text would cast.
        return F.when(fast, typed[name]).otherwise(F.coalesce(strict[name], loose[name]))

    def present(name: str) -> Column:
        # The fast path requires every field, so presence is known there.
        return fast | F.coalesce(strict[name], loose[name]).isNotNull()

    raw_lines = strict["order_lines"]
    slow_lines_ok = F.coalesce(raw_lines.isNotNull() & F.forall(raw_lines, _line_ok), F.lit(False))
    fast_lines_ok = F.forall(typed["order_lines"], lambda x: _finite(x["price"]))
    slow_amount = parse_decimal(F.coalesce(strict["amount"], loose["amount"]))
    fast_amount = F.when(_finite(typed["amount"]), typed["amount"])
    staged = staged.withColumn(
        "_checked",
        F.struct(
            F.when(fast, fast_lines_ok).otherwise(slow_lines_ok).alias("lines_ok"),
            F.when(fast, fast_amount).otherwise(slow_amount).alias("amount"),
            parse_order_timestamp(pick("timestamp")).alias("timestamp"),
        ),
    )
    checked = F.col("_checked")
    lines = F.when(fast, typed["order_lines"]).otherwise(F.transform(raw_lines, _typed_line))
    decoded = F.struct(
        (fast | strict.isNotNull() | loose.isNotNull()).alias("is_object"),
        pick("order_id").alias("order_id"),
        pick("customer_id").alias("customer_id"),
        F.when(checked["lines_ok"], lines).alias("order_lines"),
        checked["amount"].alias("amount"),
        checked["timestamp"].alias("timestamp"),
        present("order_id").alias("has_order_id"),
        present("customer_id").alias("has_customer_id"),
        (fast | raw_lines.isNotNull() | loose["order_lines"].isNotNull()).alias("has_order_lines"),
        present("amount").alias("has_amount"),
        present("timestamp").alias("has_timestamp"),
        checked["lines_ok"].alias("lines_ok"),
        checked["amount"].isNotNull().alias("amount_ok"),
        checked["timestamp"].isNotNull().alias("timestamp_ok"),
    )
    return staged.withColumn(out, decoded).drop("_typed", "_fast", "_strict", "_loose", "_checked")


def order_reason(decoded: Column, optional: tuple[str, ...] = ()) -> Column:
    """First failing check of a decoded order, or null when it is accepted.

    The checks run in this order: 'not_json', 'missing_field', 'bad_line',
    'bad_amount', 'bad_timestamp'. Fields named in `optional` may be absent
    (used when a missing id or time is supplied afterwards); a present value
    is still checked.
    """
    required = [f for f in ORDER_FIELDS if f not in optional]
    missing = F.lit(False)
    for field in required:
        missing = missing | ~decoded[f"has_{field}"]
    ts_bad = ~decoded["timestamp_ok"]
    if "timestamp" in optional:
        ts_bad = decoded["has_timestamp"] & ts_bad
    return (
        F.when(~decoded["is_object"], F.lit("not_json"))
        .when(missing, F.lit("missing_field"))
        .when(~decoded["lines_ok"], F.lit("bad_line"))
        .when(~decoded["amount_ok"], F.lit("bad_amount"))
        .when(ts_bad, F.lit("bad_timestamp"))
    )


def order_lines_as_written(df: DataFrame, text_col: str, out: str = "lines") -> DataFrame:
    """Add `out`: every object element of the order_lines array, with its position.

    The column is an array of struct<line_index int, product_id string, volume
    bigint, price double> (values that do not parse are null), or null when the
    text is not one JSON object with an order_lines array. Elements that are not
    objects are skipped but still count for the position.
    """
    wrapped = _wrapped(F.col(text_col))
    staged = df.withColumn("_strict_all", F.from_json(wrapped, _STRICT_SCHEMA, _JSON))
    staged = staged.withColumn("_strict", _single(F.col("_strict_all"))).drop("_strict_all")
    staged = staged.withColumn(
        "_loose_all", F.when(F.col("_strict")["order_lines"].isNull(), F.from_json(wrapped, _LOOSE_SCHEMA, _JSON))
    )
    staged = staged.withColumn("_loose", _single(F.col("_loose_all"))).drop("_loose_all")

    def indexed(elements: Column) -> Column:
        positioned = F.transform(elements, lambda x, i: F.struct(i.alias("i"), x.alias("x")))
        kept = F.filter(positioned, lambda p: p["x"].isNotNull())
        return F.transform(
            kept,
            lambda p: F.struct(
                p["i"].alias("line_index"),
                _string(p["x"]["product_id"]).alias("product_id"),
                parse_integer(p["x"]["volume"]).alias("volume"),
                parse_decimal(p["x"]["price"]).alias("price"),
            ),
        )

    # Fallback for an array holding non-object elements: read each element on its own.
    elements = F.from_json(F.col("_loose")["order_lines"], "array<string>")
    as_objects = F.transform(
        elements,
        lambda e: F.when(F.ltrim(e).startswith("{"), F.from_json(e, _TEXT_LINE)),
    )
    lines = F.coalesce(indexed(F.col("_strict")["order_lines"]), indexed(as_objects))
    return staged.withColumn(out, lines).drop("_strict", "_loose")


def encode_order(
    order_id: Column,
    customer_id: Column,
    order_lines: Column,
    amount: Column,
    timestamp: Column,
    offset: str = "",
) -> Column:
    """Serialise an order as one JSON object with exactly the five order keys.

    Null values are written as null. The timestamp is ISO 8601 in UTC with six
    fraction digits unless the fraction is zero, followed by `offset`.
    """
    body = F.struct(
        order_id.alias("order_id"),
        customer_id.alias("customer_id"),
        order_lines.alias("order_lines"),
        amount.alias("amount"),
        iso_utc(timestamp, offset).alias("timestamp"),
    )
    return F.to_json(body, {"ignoreNullFields": "false"})
