"""Decoding order messages: the sample order, every rejection reason and odd shapes."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from orderlens.functions import encode_order
from orderlens.operators import messages as me
from orderlens.operators.orders import deduplicate_orders

# An order made up for the tests; its lines total 12 x 40.5 + 3 x 7.25 = 507.75.
SAMPLE = (
    '{"order_id": "order-a", "customer_id": "customer-a", '
    '"order_lines": [{"product_id": "product-a", "volume": 12, "price": 40.5}, '
    '{"product_id": "product-b", "volume": 3, "price": 7.25}], '
    '"amount": 507.75, "timestamp": "2026-03-04T09:15:27.123456"}'
)


def _order(**fields) -> str:
    base = {
        "order_id": '"o1"',
        "customer_id": '"c1"',
        "order_lines": '[{"product_id": "p1", "volume": 2, "price": 1.5}]',
        "amount": "3.0",
        "timestamp": '"2023-08-05T12:00:00"',
    }
    base.update(fields)
    return "{" + ", ".join(f'"{k}": {v}' for k, v in base.items() if v is not None) + "}"


def _messages(spark, bodies):
    rows = [
        (0, i, datetime.datetime(2023, 8, 5, 13, 0, i % 60), None if b is None else bytearray(b))
        for i, b in enumerate(bodies)
    ]
    return spark.createDataFrame(rows, "partition_id int, msg_offset bigint, enqueued_at timestamp, body binary")


def _reasons(spark, bodies):
    classified = me.classify_messages(_messages(spark, bodies))
    return [r.reason for r in classified.orderBy("msg_offset").select("reason").collect()]


def test_sample_order_amount_and_microseconds(spark):
    orders = me.parse_orders(_messages(spark, [SAMPLE.encode()])).collect()
    assert len(orders) == 1
    o = orders[0]
    total = sum(line.volume * line.price for line in o.order_lines)
    assert total == pytest.approx(507.75)
    assert o.amount == 507.75
    assert o.timestamp == datetime.datetime(2026, 3, 4, 9, 15, 27, 123456)


# Made-up message bodies for the test, many deliberately broken (truncated,
# invalid UTF-8, wrong types), each with the first check it should fail.
CASES = [
    (None, "null_body"),
    (b'{"order_id": "o\xff\xfe"}', "invalid_utf8"),
    (b"", "not_json"),
    (b"ping", "not_json"),
    (b"[]", "not_json"),
    (b"null", "not_json"),
    (b'{"order_id": "o1", "customer', "not_json"),
    (_order().encode() + b" trailing", "not_json"),
    (_order().encode() + b" " + _order().encode(), "not_json"),
    (b"{}", "missing_field"),
    (_order(order_id="null").encode(), "missing_field"),
    (_order(amount=None).encode(), "missing_field"),
    (_order(order_lines='"none"').encode(), "bad_line"),
    (_order(order_lines="[1]").encode(), "bad_line"),
    (_order(order_lines='[{"product_id": "p1", "volume": 2.9, "price": 1.5}]').encode(), "bad_line"),
    (_order(order_lines='[{"product_id": "p1", "volume": "4x", "price": 1.5}]').encode(), "bad_line"),
    (_order(order_lines='[{"product_id": "p1", "volume": 2, "price": NaN}]').encode(), "bad_line"),
    (_order(order_lines='[{"product_id": "p1", "volume": 2, "price": "nan"}]').encode(), "bad_line"),
    (_order(order_lines='[{"product_id": "p1", "volume": 2}]').encode(), "bad_line"),
    (_order(amount='"abc"').encode(), "bad_amount"),
    (_order(amount="NaN").encode(), "bad_amount"),
    (_order(timestamp='"Aug 5 2023"').encode(), "bad_timestamp"),
    (_order(timestamp='"2023-02-30T00:00:00"').encode(), "bad_timestamp"),
    (_order(timestamp='"2023-08-05T12:00:00.1234567"').encode(), "bad_timestamp"),
    (_order().encode(), None),
    (_order(order_lines="[]", amount="0").encode(), None),
    (_order(order_lines='[{"product_id": "p1", "volume": "42", "price": "12.5"}]').encode(), None),
    (_order(amount='"3.0"').encode(), None),
    (b'{"timestamp": "2023-08-05T12:00:00Z", "amount": 3.0, "channel": "web",\n "order_lines": [], '
     b'"customer_id": "c1", "order_id": "o1"}', None),
]


def test_every_reason_is_the_first_failing_check(spark):
    bodies = [b for b, _ in CASES]
    assert _reasons(spark, bodies) == [r for _, r in CASES]


def test_accepted_and_rejected_partition_all_messages(spark):
    messages = _messages(spark, [b for b, _ in CASES])
    accepted = {r.msg_offset for r in me.parse_orders(messages).collect()}
    rejected = {r.msg_offset for r in me.order_rejects(messages).collect()}
    assert accepted.isdisjoint(rejected)
    assert accepted | rejected == set(range(len(CASES)))


def test_values_are_typed_strictly(spark):
    body = _order(order_lines='[{"product_id": "p1", "volume": "42", "price": "12.5"}, '
                              '{"product_id": "p2", "volume": -3, "price": 1.23e+02}]')
    o = me.parse_orders(_messages(spark, [body.encode()])).first()
    assert [(x.product_id, x.volume, x.price) for x in o.order_lines] == [("p1", 42, 12.5), ("p2", -3, 123.0)]


@pytest.mark.parametrize(
    "text, expected",
    [
        ('"2023-08-05T12:00:58"', datetime.datetime(2023, 8, 5, 12, 0, 58)),
        ('"2023-08-05 12:00:58"', datetime.datetime(2023, 8, 5, 12, 0, 58)),
        ('"2023-08-05T02:00:00+02:00"', datetime.datetime(2023, 8, 5, 0, 0, 0)),
        ('"2023-08-05T12:00:00.5Z"', datetime.datetime(2023, 8, 5, 12, 0, 0, 500000)),
        ('"2023-08-04T21:30:00-02:30"', datetime.datetime(2023, 8, 5, 0, 0, 0)),
    ],
)
def test_timestamp_forms(spark, text, expected):
    o = me.parse_orders(_messages(spark, [_order(timestamp=text).encode()])).first()
    assert o.timestamp == expected


def test_order_lines_as_written_keeps_positions_and_nulls(spark):
    body = _order(order_lines='[{"product_id": "p1", "volume": 4.9, "price": "x"}, 7, '
                              '{"product_id": 5, "volume": "12", "price": 2}]')
    rows = me.parse_order_lines(_messages(spark, [body.encode(), b"ping", None])).orderBy("line_index").collect()
    assert [(r.line_index, r.product_id, r.volume, r.price) for r in rows] == [
        (0, "p1", None, None),
        (2, None, 12, 2.0),
    ]


def test_stamping_supplies_missing_id_and_time(spark):
    missing_both = _order(order_id=None, timestamp=None).encode()
    bodies = [missing_both, missing_both, _order().encode(), _order(timestamp='"bad"').encode()]
    rows = me.stamp_orders(_messages(spark, bodies)).orderBy("msg_offset").collect()
    assert [r.msg_offset for r in rows] == [0, 1, 2]
    assert rows[0].order_id == rows[1].order_id and rows[0].order_id.startswith("stamped-")
    assert rows[0].id_stamped and rows[0].time_stamped and not rows[2].id_stamped
    assert rows[0].timestamp == datetime.datetime(2023, 8, 5, 13, 0, 0)


def test_encode_then_decode_is_the_identity(spark):
    orders = me.parse_orders(_messages(spark, [SAMPLE.encode(), _order(order_lines="[]", amount="0").encode()]))
    encoded = orders.select(
        "partition_id", "msg_offset", "enqueued_at",
        encode_order(F.col("order_id"), F.col("customer_id"), F.col("order_lines"), F.col("amount"),
                     F.col("timestamp")).cast("binary").alias("body"),
    )
    again = me.parse_orders(encoded)
    cols = ["order_id", "customer_id", "order_lines", "amount", "timestamp"]
    assert sorted(map(tuple, again.select(cols).collect())) == sorted(map(tuple, orders.select(cols).collect()))


def test_deduplication_keeps_smallest_copy_and_is_idempotent(spark):
    bodies = [
        _order(amount="5.0").encode(),
        _order(amount="3.0").encode(),
        _order(amount="3.0").encode(),
        _order(order_id='"o2"', timestamp='"2023-08-05T13:00:00"').encode(),
        _order(order_id='"o2"', timestamp='"2023-08-05T11:00:00"', amount="9.0").encode(),
    ]
    parsed = me.parse_orders(_messages(spark, bodies))
    once = deduplicate_orders(parsed)
    rows = {r.order_id: r for r in once.collect()}
    assert rows["o1"].amount == 3.0 and rows["o1"].copies == 3
    assert rows["o2"].amount == 9.0 and rows["o2"].copies == 2
    shuffled = deduplicate_orders(parsed.repartition(3).orderBy(F.rand(7)))
    assert sorted(map(tuple, shuffled.drop("first_enqueued_at").collect())) == sorted(
        map(tuple, once.drop("first_enqueued_at").collect())
    )


def test_strict_parsing_fails_on_the_first_reject(spark):
    from pyspark.errors import PySparkException
    from py4j.protocol import Py4JJavaError

    good = me.parse_orders(_messages(spark, [_order().encode()]), strict=True).collect()
    assert len(good) == 1
    with pytest.raises((PySparkException, Py4JJavaError)):
        me.parse_orders(_messages(spark, [_order().encode(), b"ping"]), strict=True).collect()


def test_text_beside_one_plain_json_object_is_rejected(spark):
    # Made-up bodies: single quotes, text after a closing bracket, two objects, a line break after the time.
    good = _order()
    bodies = [good.replace('"', "'"), good + "] garbage", good + "," + good, _order(timestamp='"2023-08-05T12:00:00Z\\n"'), good + " "]
    assert _reasons(spark, [b.encode() for b in bodies]) == ["not_json", "not_json", "not_json", "bad_timestamp", None]


def test_ids_must_be_strings(spark):
    line = '[{"product_id": 5, "volume": 2, "price": 1.5}]'
    bodies = [_order(order_id="7"), _order(customer_id="true"), _order(order_lines=line), _order(order_id='"\\u0037"')]
    assert _reasons(spark, [b.encode() for b in bodies]) == ["missing_field", "missing_field", "bad_line", None]
