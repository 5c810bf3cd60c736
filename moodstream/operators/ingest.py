"""From routed messages to stored posts.

A routed message is a payload on a city topic.  Each distinct message (topic,
kafka_partition, offset) is triaged once:

* ``malformed_json`` - the payload is not exactly one JSON object;
* ``notice``         - an object without a ``text`` key (delete and limit notices);
* ``bad_id``         - a post whose ``id`` is missing, null or not a 64-bit integer;
* ``post``           - everything else, keyed by its id.

The stored table holds one row per (city, id): the post message with the greatest offset,
so re-deliveries collapse and an edited post replaces its earlier text.  Rows carry the
39 author fields, the 19 post fields and the 8-field mood score, with the offset as the
row version.

Only the message winning each key is projected and scored.  The key reduction is an
aggregation (partial per partition, then final), so a key with many deliveries is
combined before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodstream.functions import json as J
from moodstream.functions.dates import created_ms
from moodstream.functions.text import Dictionaries
from moodstream.operators.common import materialize
from moodstream.operators.payload import with_json
from moodstream.schema import CITIES, FEELING_FIELDS, TWEET_FIELDS, USER_FIELDS


def with_payload(messages: DataFrame) -> DataFrame:
    """Adds ``v`` (the payload as a VARIANT object, NULL when malformed), ``outcome`` and ``id``."""
    parsed = with_json(messages, "value", "v", objects_only=True)
    outcome, pid = J.triage(F.col("value"), F.col("v"))
    return parsed.withColumn("outcome", outcome).withColumn("id", pid)


def message_triage(messages: DataFrame) -> DataFrame:
    """One row per distinct message: topic, kafka_partition, offset, outcome, id."""
    key = ["topic", "kafka_partition", "offset"]
    return with_payload(messages).select(*key, "outcome", "id").dropDuplicates(key)


def post_messages(messages: DataFrame, cities=CITIES) -> DataFrame:
    """Post messages of the city topics, with their payload VARIANT.

    Columns: topic, kafka_partition, offset, msg_ts, value, v, id.  Exported copies of a
    message are not removed here; the key reduction absorbs them.
    """
    if cities is not None:
        messages = messages.where(F.col("topic").isin(*cities))
    return (
        with_payload(messages)
        .where(F.col("outcome") == J.POST)
        .select("topic", "kafka_partition", "offset", "msg_ts", "value", "v", "id")
    )


def latest_posts(posts: DataFrame) -> DataFrame:
    """The message with the greatest offset per (topic, id), as (city, id, version, ...)."""
    kept = posts.groupBy("topic", "id").agg(
        F.max_by(
            F.struct("kafka_partition", "offset", "msg_ts", "v"),
            F.struct("offset", "kafka_partition"),
        ).alias("m")
    )
    return kept.select(
        F.col("topic").alias("city"),
        "id",
        F.col("m.offset").alias("version"),
        F.col("m.kafka_partition").alias("kafka_partition"),
        F.col("m.msg_ts").alias("msg_ts"),
        F.col("m.v").alias("v"),
    )


def _coerced_long(text: Column) -> Column:
    return F.coalesce(J.long_text(text), F.lit(0).cast("bigint"))


def user_struct(v: Column, fields=USER_FIELDS) -> Column:
    user = J.field(v, "$.user")  # Spark computes this part once for all fields
    cols = []
    for f in fields:
        text = J.stored_text(user, f"$.{f}")
        if f == "created_at":
            col = created_ms(text)
        elif f == "id":
            col = _coerced_long(text)
        else:
            col = text
        cols.append(col.alias(f))
    return F.struct(*cols)


def tweet_struct(v: Column, post_id: Column, fields=TWEET_FIELDS) -> Column:
    cols = []
    for f in fields:
        if f == "id":
            col = post_id
        elif f == "created_at":
            col = created_ms(J.stored_text(v, "$.created_at"))
        else:
            col = J.stored_text(v, f"$.{f}")
        cols.append(col.alias(f))
    return F.struct(*cols)


def declared_lang(v: Column) -> Column:
    """The payload's top-level ``lang`` as given; NULL when missing or null."""
    x = J.field(v, "$.lang")
    return F.when(x.isNotNull() & ~F.is_variant_null(x), J.stored_text(v, "$.lang"))


def feeling_for_language(text: Column, lang: Column, dicts: dict, default: str = "en") -> Column:
    """Mood score with the dictionaries of ``lang`` when it has any, else those of ``default``.

    Only the branch of the row's language is evaluated.
    """
    fallback = dicts.get(default, Dictionaries())
    expr = None
    for name in sorted(dicts):
        if name == default:
            continue
        cond = lang == F.lit(name)
        score = dicts[name].feeling(text)
        expr = F.when(cond, score) if expr is None else expr.when(cond, score)
    return fallback.feeling(text) if expr is None else expr.otherwise(fallback.feeling(text))


def language_used(lang: Column, dicts: dict, default: str = "en") -> Column:
    known = sorted(set(dicts) | {default})
    return F.when(lang.isin(*known), lang).otherwise(F.lit(default))


def stored_posts(latest: DataFrame, scorer: Dictionaries) -> DataFrame:
    """Projects and scores kept messages into stored rows.

    Columns: city, id, version, user, tweet, feeling, origin.  ``origin`` describes the kept
    message: kafka_partition, offset, msg_ts, its declared lang and its point (lon, lat).
    """
    v = F.col("v")
    projected = latest.select(
        "city",
        "id",
        "version",
        user_struct(v).alias("user"),
        tweet_struct(v, F.col("id")).alias("tweet"),
        F.struct(
            "kafka_partition",
            F.col("version").alias("offset"),
            "msg_ts",
            declared_lang(v).alias("lang"),
            J.point(v).alias("point"),
        ).alias("origin"),
    )
    scored = with_feeling(projected, F.col("tweet.text"), scorer)
    return scored.select("city", "id", "version", "user", "tweet", "feeling", "origin")


def with_feeling(df: DataFrame, text: Column, scorer: Dictionaries, fields=FEELING_FIELDS) -> DataFrame:
    """Adds ``feeling`` with the named fields; text, decoded text and emoji list are computed once per row."""
    df = materialize(df, _text=text)
    parts = {}
    if {"level", "text"} & {*fields}:
        parts["_decoded"] = scorer.decode(F.col("_text"))
    if any("emoji" in f for f in fields):
        parts["_emoji"] = scorer.emoji_list(F.col("_text"))
    if parts:
        df = materialize(df, **parts)
    score = scorer.feeling(F.col("_text"), *[F.col(x) if x in parts else None for x in ("_decoded", "_emoji")])
    return df.withColumn("feeling", F.struct(*[score[f].alias(f) for f in fields])).drop("_text", *parts)


def latest_projection(messages: DataFrame, scorer: Dictionaries, cities=CITIES, tweet=(), user=(),
                      feeling=(), origin=()) -> DataFrame:
    """Stored posts holding only the named fields, shaped like :func:`ingest_posts`.

    Columns: city, id, version, then ``tweet``, ``user``, ``feeling`` and ``origin`` structs
    with the named fields of each (a struct is left out when no field of it is named).  The
    winners are those of :func:`ingest_posts`, but the fields are computed for every post
    message before the key reduction, so the shuffle carries them instead of the payload.
    ``origin`` also offers ``hashtags``, the list that came with the kept message.
    """
    v = F.col("v")
    parts = {}
    if tweet:
        parts["tweet"] = tweet_struct(v, F.col("id"), tweet)
    if user:
        parts["user"] = user_struct(v, user)
    posts = post_messages(messages, cities)
    if feeling:
        posts = with_feeling(posts, J.stored_text(v, "$.text"), scorer, feeling)
        parts["feeling"] = F.col("feeling")
    if origin:
        known = {
            "kafka_partition": F.col("kafka_partition"),
            "offset": F.col("offset"),
            "msg_ts": F.col("msg_ts"),
            "lang": declared_lang(v),
            "point": J.point(v),
            "hashtags": J.hashtags(v),
        }
        parts["origin"] = F.struct(*[known[f].alias(f) for f in origin])
    projected = posts.select(
        "topic", "id", "kafka_partition", "offset", *[c.alias(n) for n, c in parts.items()]
    )
    kept = projected.groupBy("topic", "id").agg(
        F.max_by(F.struct("offset", *parts), F.struct("offset", "kafka_partition")).alias("m")
    )
    return kept.select(
        F.col("topic").alias("city"), "id", F.col("m.offset").alias("version"), *[F.col(f"m.{n}").alias(n) for n in parts]
    )


def latest_levels(messages: DataFrame, scorer: Dictionaries, cities=CITIES) -> DataFrame:
    """(city, id, version, created_at, level) of the stored posts, without the full rows.

    The same winners as :func:`ingest_posts`, but each post message is reduced to its
    creation time and mood level before the key reduction, so the shuffle carries a few
    numbers per message instead of the whole payload.  Scoring the few deliveries that
    lose costs less than moving every payload across the network.
    """
    v = F.col("v")
    scored = post_messages(messages, cities).select(
        "topic",
        "id",
        "kafka_partition",
        "offset",
        created_ms(J.stored_text(v, "$.created_at")).alias("created_at"),
        scorer.level(scorer.decode(J.stored_text(v, "$.text"))).alias("level"),
    )
    # One number for the order and one aggregate per value: all have a fixed size, so Spark hashes and needs no sort.
    order = F.col("offset").cast("decimal(19,0)") * F.lit(1 << 31).cast("decimal(10,0)") + F.col("kafka_partition")
    return scored.withColumn("_order", order).groupBy(F.col("topic").alias("city"), "id").agg(
        F.max("offset").alias("version"), *[F.max_by(x, "_order").alias(x) for x in ("created_at", "level")]
    )


def ingest_posts(messages: DataFrame, scorer: Dictionaries, cities=CITIES) -> DataFrame:
    """The stored posts of routed messages: one scored row per (city, id)."""
    return stored_posts(latest_posts(post_messages(messages, cities)), scorer)
