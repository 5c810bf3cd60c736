"""Word-weight and emoji dictionaries.

Dictionaries come either as tables in file order (``lexicon_words``, ``emoji_notes``) or
as the XML files they were exported from (``dictionary_xml``).  Both are reduced with
Spark to one entry per key, the last entry in file order winning.  Only the reduced
dictionaries are ever brought to the driver, and only after their size has been checked,
because scoring compiles them into the query plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodstream.functions.text import Dictionaries

# Upper bound on entries compiled into a plan.  Natural-language lexicons and the whole
# Unicode emoji set are far below it; larger lexicons are scored with a join instead.
MAX_INLINE_ENTRIES = 200_000

# Emoji keys are single code points, so the emoji set is bounded by Unicode itself; it
# becomes a regular-expression class and a keyword map in the plan.
MAX_INLINE_EMOJI = 200_000

# Languages with dictionaries; there are fewer than 10,000 languages.
MAX_LANGUAGES = 10_000

KEYWORD_SEPARATOR = r" \| "


def lexicon_table(lexicon_words: DataFrame) -> DataFrame:
    """(lang, word, value): the greatest seq wins per (lang, word)."""
    return lexicon_words.groupBy("lang", "word").agg(
        F.max_by("value", "seq").cast("int").alias("value")
    )


def emoji_table(emoji_notes: DataFrame) -> DataFrame:
    """(lang, emoji, keywords): entries without a tts attribute, keyed by first code point.

    The greatest seq wins per key; keywords are split on the exact separator ' | '.
    """
    return (
        emoji_notes.where(F.col("tts").isNull())
        .withColumn("emoji", F.substring("cp", 1, 1))
        .groupBy("lang", "emoji")
        .agg(F.max_by("keywords", "seq").alias("keywords"))
        .select("lang", "emoji", F.split("keywords", KEYWORD_SEPARATOR).alias("keywords"))
    )


# -- XML exports ------------------------------------------------------------------------
_LEXICON_XML = "word ARRAY<STRUCT<`@value`: STRING, `#text`: STRING>>"
_EMOJI_XML = (
    "annotations STRUCT<annotation: ARRAY<STRUCT<`@cp`: STRING, `@tts`: STRING, "
    "`@type`: STRING, `#text`: STRING>>>"
)
_XML_OPTIONS = {
    "attributePrefix": "@",
    "valueTag": "#text",
    "ignoreSurroundingSpaces": "false",
    "nullValue": "\u0000",
    "mode": "PERMISSIVE",
}


def lexicon_from_xml(dictionary_xml: DataFrame) -> DataFrame:
    """(lang, word, value) from XML word lists; the last entry of a repeated word wins."""
    parsed = dictionary_xml.where(F.col("kind") == "lexicon").select(
        "lang", F.from_xml("body", _LEXICON_XML, _XML_OPTIONS).alias("x")
    )
    words = parsed.select("lang", F.posexplode("x.word").alias("pos", "w"))
    return (
        words.select(
            "lang",
            "pos",
            F.coalesce(F.col("w.`#text`"), F.lit("")).alias("word"),
            F.col("w.`@value`").try_cast("int").alias("value"),
        )
        .groupBy("lang", "word")
        .agg(F.max_by("value", "pos").alias("value"))
    )


def emoji_from_xml(dictionary_xml: DataFrame) -> DataFrame:
    """(lang, emoji, keywords) from XML annotations.

    Annotations with a ``tts`` attribute are skipped (a ``type`` attribute does not skip);
    the key is the first code point of ``cp`` and the last element wins.
    """
    parsed = dictionary_xml.where(F.col("kind") == "emoji").select(
        "lang", F.from_xml("body", _EMOJI_XML, _XML_OPTIONS).alias("x")
    )
    notes = parsed.select("lang", F.posexplode("x.annotations.annotation").alias("pos", "a"))
    return (
        notes.where(F.col("a.`@tts`").isNull())
        .select(
            "lang",
            "pos",
            F.substring("a.`@cp`", 1, 1).alias("emoji"),
            F.coalesce(F.col("a.`#text`"), F.lit("")).alias("text"),
        )
        .groupBy("lang", "emoji")
        .agg(F.max_by("text", "pos").alias("text"))
        .select("lang", "emoji", F.split("text", KEYWORD_SEPARATOR).alias("keywords"))
    )


# -- bringing reduced dictionaries into the plan ------------------------------------------
class DictionaryTooLarge(ValueError):
    """A dictionary has more entries than may be compiled into a plan."""


def _bounded_rows(df: DataFrame, what: str, limit: int, hint: str = ""):
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise DictionaryTooLarge(f"{what} has more than {limit} entries{hint}")
    return rows


def inline_dictionaries(lexicon: DataFrame, emoji: DataFrame, langs=None) -> dict:
    """{lang: Dictionaries} from reduced (lang, word, value) and (lang, emoji, keywords) tables."""
    if langs is not None:
        lexicon = lexicon.where(F.col("lang").isin(*langs))
        emoji = emoji.where(F.col("lang").isin(*langs))
    words: dict = {}
    for r in _bounded_rows(
        lexicon.select("lang", "word", "value"),
        "the lexicon",
        MAX_INLINE_ENTRIES,
        "; score it with the join-based operators in moodstream.operators.feeling instead",
    ):
        if r["value"] is not None and r["word"] is not None:
            words.setdefault(r["lang"], {})[r["word"]] = int(r["value"])
    emo: dict = {}
    for r in _bounded_rows(emoji.select("lang", "emoji", "keywords"), "the emoji dictionary", MAX_INLINE_EMOJI):
        if r["emoji"]:
            emo.setdefault(r["lang"], {})[r["emoji"]] = list(r["keywords"])
    return {lang: Dictionaries(lexicon=words.get(lang, {}), emoji=emo.get(lang, {})) for lang in set(words) | set(emo)}


def dictionaries_from_tables(lexicon_words: DataFrame, emoji_notes: DataFrame, langs=None) -> dict:
    return inline_dictionaries(lexicon_table(lexicon_words), emoji_table(emoji_notes), langs)


def emoji_dictionaries(lexicon_words: DataFrame, emoji_notes: DataFrame) -> dict:
    """{lang: Dictionaries} with emoji but no word weights, for each language that has either."""
    found = inline_dictionaries(lexicon_table(lexicon_words).limit(0), emoji_table(emoji_notes))
    langs = _bounded_rows(lexicon_words.select("lang").distinct(), "the list of languages", MAX_LANGUAGES)
    return {r["lang"]: Dictionaries() for r in langs} | found


def english(dicts: dict) -> Dictionaries:
    return dicts.get("en", Dictionaries())
