"""Post and author creation dates against Python's own date parser; XML dictionaries against tables."""

from __future__ import annotations

import datetime as dt
import json
import re

import pandas as pd
import pytest

from moodstream.plans import dictionaries as PD
from moodstream.sources import dictionaries as D

POST_DATE = (r"(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) "
             r"[0-9]{1,2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}")
MISSING = object()


def created_ms(x) -> int:
    if x is MISSING or x is None:
        return 0
    s = x if isinstance(x, str) else json.dumps(x, separators=(",", ":"))
    if re.fullmatch(POST_DATE, s):
        try:
            when = dt.datetime.strptime(s[4:], "%b %d %H:%M:%S %z %Y")
            return (when - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(milliseconds=1)
        except ValueError:
            pass
    if re.fullmatch(r"-?[0-9]+", s):
        n = int(s)
        if -(1 << 63) <= n < (1 << 63):
            return n
    return 0


@pytest.fixture(params=["small", "odd"])
def data_dir(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


@pytest.mark.parametrize(
    "text, ms",
    [
        ("Sun Mar 01 07:35:00 +0000 2026", 1772350500000),
        ("Sun Mar 1 07:35:00 +0100 2026", 1772346900000),
        ("Mon Mar 32 07:35:00 +0000 2026", 0),
        ("Fri Feb 29 00:00:00 +0000 2026", 0),
        ("Sat Feb 29 00:00:00 +0000 2020", 1582934400000),
        ("1772350500000", 1772350500000),
        ("-5", -5),
        ("2026-03-01T07:35:00Z", 0),
        ("", 0),
        ("99999999999999999999", 0),
    ],
)
def test_created_ms_cases(spark, text, ms):
    from pyspark.sql import functions as F

    from moodstream.functions.dates import created_ms as spark_created_ms

    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(spark_created_ms(F.col("s"))).first()[0] == ms == created_ms(text)


def test_xml_dictionaries_equal_tables(spark, data_dir):
    lexicon = {tuple(r) for r in PD.load_lexicon(spark, data_dir).select("lang", "word", "value").collect()}
    table = {tuple(r) for r in D.lexicon_table(spark.read.parquet(f"{data_dir}/lexicon_words.parquet")).collect()}
    assert lexicon == table
    emoji = {(r["lang"], r["emoji"], tuple(r["keywords"])) for r in PD.load_emoji(spark, data_dir).collect()}
    notes = D.emoji_table(spark.read.parquet(f"{data_dir}/emoji_notes.parquet"))
    assert emoji == {(r["lang"], r["emoji"], tuple(r["keywords"])) for r in notes.collect()}
