"""Jobs over the stored posts of the city topics.

Each job is a function of (spark, data_dir) returning a DataFrame; ``data_dir`` holds the
input tables as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodstream.functions.text import normalize
from moodstream.operators import cells as C
from moodstream.operators import eras as ER
from moodstream.operators import forecast as FC
from moodstream.operators import hotspots as HS
from moodstream.operators import influence as IN
from moodstream.operators import phrases as PH
from moodstream.operators import reports as R
from moodstream.operators import routing as RT
from moodstream.operators import store as S
from moodstream.operators import timeline as TL
from moodstream.operators import word_weights as WW
from moodstream.operators.feeling import with_joined_level
from moodstream.operators.ingest import feeling_for_language, language_used
from moodstream.plans.inputs import Inputs
from moodstream.plans.outputs import RunOutputs
from moodstream.schema import FEELING_FIELDS
from moodstream.sources import dictionaries as D


def ingest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored posts: one scored row per (city, id), the latest delivery winning."""
    return Inputs(spark, data_dir).stored_posts()


def mood_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total mood per city in each five-minute window, one column per city."""
    inp = Inputs(spark, data_dir)
    return TL.mood_timeline(TL.level_bucketed(inp.stored_levels()), inp.cities)


def mood_by_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mood per city and five-minute window in long form, with the posts behind each sum."""
    inp = Inputs(spark, data_dir)
    return TL.mood_by_bucket(TL.level_bucketed(inp.stored_levels()))


def analyze_feeling(spark: SparkSession, data_dir: str) -> DataFrame:
    """The English mood score of each stored post."""
    posts = Inputs(spark, data_dir).stored_fields(feeling=FEELING_FIELDS)
    return posts.select("city", "id", "feeling.*")


def posts_with_language_scores(inp: Inputs, posts: DataFrame | None = None) -> DataFrame:
    """Stored posts (text, creation time and declared language) scored in their own language."""
    try:
        dicts, lexicon = inp.dictionaries, None
    except D.DictionaryTooLarge:
        dicts, lexicon = inp.emoji_dictionaries, D.lexicon_table(inp.table("lexicon_words"))
    if posts is None:
        posts = inp.stored_fields(tweet=("text", "created_at"), origin=("lang",))
    scored = posts.withColumn("lang_used", language_used(F.col("origin.lang"), dicts)).withColumn(
        "lang_feeling", feeling_for_language(F.col("tweet.text"), F.col("lang_used"), dicts)
    )
    if lexicon is None:
        return scored
    return with_joined_level(scored, ["city", "id", "lang_used"], lexicon.withColumnRenamed("lang", "lang_used"), "lang_feeling")


def feeling_by_post_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored post scored with its own language's dictionaries (English as fallback)."""
    posts = posts_with_language_scores(Inputs(spark, data_dir))
    return posts.select("city", "id", "lang_used", F.col("lang_feeling.level").alias("level"),
                        F.col("lang_feeling.text").alias("text"))


def mood_timeline_by_post_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five-minute timeline with each post scored in its own language."""
    inp = Inputs(spark, data_dir)
    posts = posts_with_language_scores(inp)
    rows = TL.bucketed(posts, F.col("tweet.created_at"), F.col("lang_feeling.level"))
    return TL.mood_timeline(rows, inp.cities)


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored post's text as lower-case letters and digits separated by single spaces."""
    posts = Inputs(spark, data_dir).stored_fields(tweet=("text",))
    return posts.select("city", "id", normalize(F.col("tweet.text")).alias("normalized"))


def emoji_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each dictionary emoji in each stored post."""
    inp = Inputs(spark, data_dir)
    return R.emoji_histogram(inp.stored_fields(tweet=("text",)), inp.english_emoji)


def top_emoji_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most used dictionary emoji per city."""
    inp = Inputs(spark, data_dir)
    return R.top_emoji_by_city(R.emoji_histogram(inp.stored_fields(tweet=("text",)), inp.english_emoji))


def emoji_usage_by_city_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily use of each dictionary emoji per city."""
    inp = Inputs(spark, data_dir)
    return R.emoji_usage_by_city_day(inp.stored_fields(tweet=("text", "created_at")), inp.english_emoji)


def lexicon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many decoded tokens per city the English lexicon knows."""
    inp = Inputs(spark, data_dir)
    return R.lexicon_coverage(inp.stored_fields(feeling=("level", "text")), inp.lexicon())


def daily_city_mood(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_city_mood(Inputs(spark, data_dir).stored_levels_as_posts())


def hourly_mood_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.hourly_mood_profile(Inputs(spark, data_dir).stored_levels_as_posts())


def mood_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.mood_by_language(Inputs(spark, data_dir).stored_fields(feeling=("level",), origin=("lang",)))


def author_activity_top(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = Inputs(spark, data_dir).stored_fields(user=("id", "screen_name"), feeling=("level",))
    return R.author_activity_top(posts)


def mood_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.mood_extremes(mood_by_bucket(spark, data_dir))


def approx_distinct_authors_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = Inputs(spark, data_dir).stored_fields(tweet=("created_at",), user=("id",))
    return R.approx_distinct_authors_daily(posts)


def approx_level_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.approx_level_quantiles(Inputs(spark, data_dir).stored_levels_as_posts())


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = Inputs(spark, data_dir).stored_fields(tweet=("created_at",), origin=("msg_ts",))
    return R.late_arrival_report(posts)


def cross_city_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.cross_city_posts(Inputs(spark, data_dir).stored_fields(tweet=("text",)))


def timeline_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The timeline as tab-separated lines with a header, also written as one text file."""
    inp = Inputs(spark, data_dir)
    timeline = TL.mood_timeline(TL.level_bucketed(inp.stored_levels()), inp.cities)
    out = RunOutputs(spark, "timeline_report")
    lines = out.parquet(TL.report_lines(timeline, inp.cities), "lines")
    # One file, as the report is read by people; it has one line per five-minute window.
    lines.repartition(1).sortWithinPartitions("line_no").select("line").write.text(out.path("report"))
    return lines


def rows_to_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored posts exported as cells of the old store."""
    return C.rows_to_cells(Inputs(spark, data_dir).stored_posts())


def key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored posts fetched for a list of (city, post_id) requests."""
    inp = Inputs(spark, data_dir)
    requests = inp.table("key_requests")
    return S.key_lookup(inp.messages(inp.cities), requests, inp.scored, inp.cities)


def city_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creates the city-partitioned post table and lists each city's stored rows."""
    inp = Inputs(spark, data_dir)
    return S.city_table_demo(spark, inp.stored_posts(), inp.cities, RunOutputs(spark, "city_tables"))


def routing_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored city, where the posts' points actually lie."""
    inp = Inputs(spark, data_dir)
    regions = RT.parse_regions(inp.table("region_boxes"))
    return S.routing_agreement(inp.stored_fields(origin=("point",)), regions)


def hashtag_mood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which topics lift or lower a city's mood: posts and total mood per city and hashtag."""
    return R.hashtag_mood(Inputs(spark, data_dir).stored_fields(feeling=("level",), origin=("hashtags",)))


def lexicon_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that posts use but the English lexicon lacks, with the mood around them."""
    inp = Inputs(spark, data_dir)
    known = inp.table("lexicon_words").where(F.col("lang") == "en").select("word")
    return R.lexicon_candidates(inp.stored_fields(tweet=("text",), feeling=("level",)), known)


def lexicon_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggested weights for words that the English lexicon lacks, from the words they stand next to."""
    inp = Inputs(spark, data_dir)
    known = inp.table("lexicon_words").where(F.col("lang") == "en").select("word")
    return WW.lexicon_weights(inp.stored_fields(tweet=("text",)), known, inp.lexicon())


def shared_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phrases of any length that at least ten posts share, such as slogans, campaigns and copied texts."""
    return PH.shared_phrases(Inputs(spark, data_dir).stored_fields(tweet=("text",)))


def mood_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The places where a city's posts gather, and the mood at each."""
    posts = Inputs(spark, data_dir).stored_fields(feeling=("level",), origin=("point",))
    return HS.mood_hotspots(posts.select("city", "id", "origin.point.*", "feeling.level"))


def mood_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city's mood hour by hour as forecast for the next day, and how such forecasts did on past days."""
    return FC.mood_forecast(Inputs(spark, data_dir).stored_levels())


def post_mood_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post beside its city's mood just before it, to find posts and authors that go against the mood."""
    levels = RunOutputs(spark, "post_mood_context").parquet(Inputs(spark, data_dir).stored_levels(), "levels")
    return TL.post_mood_context(levels)


def mood_eras(spark: SparkSession, data_dir: str) -> DataFrame:
    """The days on which a city's mood shifted for good, and the mood before and after each shift."""
    return ER.mood_eras(Inputs(spark, data_dir).stored_levels())


def influential_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors by influence: those whose posts draw replies from authors who are themselves replied to."""
    return IN.author_influence(Inputs(spark, data_dir).stored_fields(tweet=("in_reply_to_status_id",), user=("id",)))
