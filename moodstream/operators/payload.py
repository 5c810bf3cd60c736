"""Parsing payload columns once per row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodstream.functions import json as J
from moodstream.operators.common import materialize


def with_json(df: DataFrame, value: str, out: str, objects_only: bool = False) -> DataFrame:
    """Adds ``out``: the VARIANT of text column ``value`` when it holds exactly one JSON value
    (exactly one JSON object with ``objects_only``), else NULL.

    The text is parsed once per row, and later filters on fields of ``out`` read the
    parsed value instead of parsing again.  An object may repeat a key; its last value counts.  Spark
    allows that by a setting of the session, which is switched on here.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", True)
    tmp = f"__{out}_wrapped"
    parsed = materialize(df, **{tmp: J.wrapped_json(F.col(value))})
    v = J.unwrap_json(F.col(tmp))
    if objects_only:
        v = F.when(J.starts_as_object(F.col(value)), v)
    return materialize(parsed, **{out: v}).drop(tmp)
