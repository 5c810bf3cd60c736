"""Jobs loading dictionaries from their XML exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodstream.plans.inputs import Inputs
from moodstream.sources import dictionaries as D


def load_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """(lang, word, value) from the XML word lists, the last entry of a repeated word winning."""
    return D.lexicon_from_xml(Inputs(spark, data_dir).table("dictionary_xml"))


def load_emoji(spark: SparkSession, data_dir: str) -> DataFrame:
    """(lang, emoji, keywords) from the XML annotations, keyed by first code point."""
    return D.emoji_from_xml(Inputs(spark, data_dir).table("dictionary_xml"))
