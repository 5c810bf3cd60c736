"""Access to the input tables of one data folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodstream.functions.text import Dictionaries
from moodstream.operators.feeling import with_joined_level
from moodstream.operators.ingest import latest_levels, latest_posts, latest_projection, post_messages, stored_posts
from moodstream.schema import CITIES
from moodstream.sources import dictionaries as D
from moodstream.sources.tables import read_table, topic_messages


class Inputs:
    """Tables of ``data_dir`` and the dictionaries and stored posts derived from them."""

    def __init__(self, spark: SparkSession, data_dir: str, cities=CITIES):
        self.spark = spark
        self.data_dir = data_dir
        self.cities = tuple(cities)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def messages(self, topics=None) -> DataFrame:
        return topic_messages(self.spark, self.data_dir, topics)

    @cached_property
    def dictionaries(self) -> dict:
        """{lang: Dictionaries} reduced from lexicon_words and emoji_notes."""
        return D.dictionaries_from_tables(self.table("lexicon_words"), self.table("emoji_notes"))

    @cached_property
    def english(self):
        """The English dictionaries; other languages' entries don't count towards the size limit."""
        return D.english(D.dictionaries_from_tables(self.table("lexicon_words"), self.table("emoji_notes"), ["en"]))

    @cached_property
    def emoji_dictionaries(self) -> dict:
        """{lang: Dictionaries} without word weights, for lexicons too large to compile into a plan."""
        return D.emoji_dictionaries(self.table("lexicon_words"), self.table("emoji_notes"))

    @property
    def english_emoji(self) -> Dictionaries:
        return D.english(self.emoji_dictionaries)

    def lexicon(self, lang: str = "en") -> DataFrame:
        """(word, value) of one language, for joins."""
        table = D.lexicon_table(self.table("lexicon_words"))
        return table.where((F.col("lang") == lang) & F.col("value").isNotNull()).select("word", "value")

    def stream_scorer(self) -> dict:
        """The arguments with which the streaming jobs score in English.

        Word weights are a table to join where they are too many to compile into the plan.
        """
        try:
            return {"scorer": self.english}
        except D.DictionaryTooLarge:
            return {"scorer": self.english_emoji, "lexicon": self.lexicon()}

    def stored_posts(self) -> DataFrame:
        """Stored posts of the city topics, scored with the English dictionaries."""
        return self.scored(latest_posts(post_messages(self.messages(self.cities), self.cities)))

    def scored(self, latest: DataFrame) -> DataFrame:
        """Stored rows of kept messages (see ``latest_posts``), scored in English.

        A lexicon too large to compile into the plan is applied with a join instead, here as below.
        """
        try:
            return stored_posts(latest, self.english)
        except D.DictionaryTooLarge:
            return self.scored_by_join(latest)

    def scored_by_join(self, latest: DataFrame) -> DataFrame:
        return with_joined_level(stored_posts(latest, self.english_emoji), ["city", "id"], self.lexicon())

    def with_level(self, df: DataFrame, keys: list, text: str) -> DataFrame:
        """Adds ``level``, the English mood of column ``text``; ``keys`` name a row."""
        try:
            return df.withColumn("level", self.english.level(self.english.decode(F.col(text))))
        except D.DictionaryTooLarge:
            decoded = df.withColumn("_feeling", F.struct(self.english_emoji.decode(F.col(text)).alias("text")))
            joined = with_joined_level(decoded, keys, self.lexicon(), "_feeling")
            return joined.withColumn("level", F.col("_feeling.level")).drop("_feeling")

    def stored_levels(self) -> DataFrame:
        """(city, id, version, created_at, level) of the stored posts, for mood over time."""
        try:
            return latest_levels(self.messages(self.cities), self.english, self.cities)
        except D.DictionaryTooLarge:
            posts = self.stored_fields(tweet=("created_at",), feeling=("level",))
            return posts.select("city", "id", "version", "tweet.created_at", "feeling.level")

    def stored_fields(self, tweet=(), user=(), feeling=(), origin=()) -> DataFrame:
        """Stored posts with only the named fields of each struct (see ``latest_projection``)."""
        messages = self.messages(self.cities)
        try:
            scorer = self.english if "level" in feeling else self.english_emoji if feeling else Dictionaries()
        except D.DictionaryTooLarge:
            needed = tuple({**dict.fromkeys(feeling), "text": None})  # the decoded text is what meets the lexicon
            posts = latest_projection(messages, self.english_emoji, self.cities, tweet, user, needed, origin)
            return with_joined_level(posts, ["city", "id"], self.lexicon())
        return latest_projection(messages, scorer, self.cities, tweet, user, feeling, origin)

    def stored_levels_as_posts(self) -> DataFrame:
        """The stored levels shaped like stored posts (city, id, tweet.created_at, feeling.level)."""
        levels = self.stored_levels()
        return levels.select(
            "city",
            "id",
            F.struct("created_at").alias("tweet"),
            F.struct("level").alias("feeling"),
        )
