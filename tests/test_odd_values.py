"""Values at the edges: trailing line ends, far dates, 64-bit limits, tables of one or many files."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from moodstream.functions.binary import decimal_text_long
from moodstream.functions.dates import bucket_start, created_ms, utc_day
from moodstream.functions.json import long_text
from moodstream.functions.text import Dictionaries
from moodstream.operators.ingest import ingest_posts, message_triage
from moodstream.operators.routing import compact_json
from moodstream.plans.feed import route_feed_weighted
from moodstream.schema import MESSAGE_DDL

SMALLEST, LARGEST = -(2**63), 2**63 - 1


def test_a_line_end_after_digits_is_no_number(spark):
    texts = spark.createDataFrame([("123",), ("123\n",), ("-5",), ("-5\n",), ("",)], "s string")
    found = texts.select(long_text(F.col("s")), decimal_text_long(F.col("s").cast("binary")), created_ms(F.col("s"))).collect()
    assert [tuple(x) for x in found] == [(123, 123, 123), (None, None, 0), (-5, -5, -5), (None, None, 0), (None, None, 0)]


def test_far_dates_keep_their_own_window_and_day(spark):
    year_2300 = 10_413_792_000_000
    times = spark.createDataFrame([(year_2300 + 61_000,), (SMALLEST,), (LARGEST,)], "ms long")
    bucket = F.unix_millis(bucket_start(F.col("ms")))
    rows = times.select(bucket, utc_day(F.col("ms")).cast("string")).collect()
    assert tuple(rows[0]) == (year_2300, "2300-01-01")
    assert [tuple(x) for x in rows[1:]] == [(None, None), (None, None)]


def test_the_last_of_repeated_keys_counts(spark):
    """An object may name a key twice; the post is stored with the later value."""
    value = '{"id":4,"id":5,"text":"sad","text":"good","x":{"y":1,"y":2}}'
    messages = spark.createDataFrame([("paris", 0, 1, None, None, value)], MESSAGE_DDL)
    assert [tuple(r)[3:] for r in message_triage(messages).collect()] == [("post", 5)]
    post = ingest_posts(messages, Dictionaries(lexicon={"good": 1, "sad": -1})).first()
    assert (post["id"], post["tweet"]["text"], post["feeling"]["level"]) == (5, "good", 1)
    compact = compact_json(spark.createDataFrame([(value,), ('{"a":1} {"a":2}',)], "body string"))
    assert [(r["ok"], r["value"]) for r in compact.collect()] == [(True, '{"id":5,"text":"good","x":{"y":2}}'), (False, None)]
