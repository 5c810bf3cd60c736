"""Field lists and table schemas shared by every job.

A stored post has three families of cells: 39 author fields, 19 post fields and the
8 fields of the mood score.  Nine of them hold 64-bit integers; every other cell is
text, including booleans and counters.
"""

from __future__ import annotations

# Author fields kept from the post's embedded "user" object.
USER_FIELDS = (
    "id", "id_str", "name", "screen_name", "location", "url", "description",
    "protected", "verified", "followers_count", "friends_count", "listed_count",
    "favourites_count", "statuses_count", "created_at", "utc_offset", "time_zone",
    "geo_enabled", "lang", "contributors_enabled", "is_translator",
    "profile_background_color", "profile_background_image_url",
    "profile_background_image_url_https", "profile_background_tile",
    "profile_image_url", "profile_image_url_https", "profile_link_color",
    "profile_sidebar_border_color", "profile_sidebar_fill_color", "profile_text_color",
    "profile_use_background_image", "default_profile", "default_profile_image",
    "following", "follow_request_sent", "notifications", "show_all_inline_media",
    "entities",
)

# Post fields kept from the top level of the payload.
TWEET_FIELDS = (
    "id", "id_str", "created_at", "text", "source", "truncated",
    "in_reply_to_status_id", "in_reply_to_status_id_str", "in_reply_to_user_id",
    "in_reply_to_user_id_str", "in_reply_to_screen_name", "geo", "coordinates",
    "place", "contributors", "retweet_count", "favorited", "retweeted", "entities",
)

# Fields of the mood score, in output order.
FEELING_FIELDS = (
    "level", "char_count", "emoji_count", "unique_emoji_count",
    "most_used_emoji", "most_used_emoji_count", "text", "error",
)

# Qualifiers whose cells hold 64-bit integers, in any family.
LONG_QUALIFIERS = (
    "id", "created_at", "level", "char_count", "emoji_count",
    "unique_emoji_count", "most_used_emoji_count",
)

FAMILIES = {"user": USER_FIELDS, "tweet": TWEET_FIELDS, "feeling": FEELING_FIELDS}

# Default topic cities, as deployed.
CITIES = ("paris", "london", "nyc")

assert len(USER_FIELDS) == 39 and len(set(USER_FIELDS)) == 39
assert len(TWEET_FIELDS) == 19 and len(set(TWEET_FIELDS)) == 19
assert len(FEELING_FIELDS) == 8


def is_long_field(name: str) -> bool:
    return name in LONG_QUALIFIERS


def struct_ddl(fields) -> str:
    return ", ".join(f"{f}: {'BIGINT' if is_long_field(f) else 'STRING'}" for f in fields)


STORED_POST_DDL = (
    "city STRING, id BIGINT, version BIGINT, "
    f"user STRUCT<{struct_ddl(USER_FIELDS)}>, "
    f"tweet STRUCT<{struct_ddl(TWEET_FIELDS)}>, "
    f"feeling STRUCT<{struct_ddl(FEELING_FIELDS)}>, "
    "origin STRUCT<kafka_partition: INT, offset: BIGINT, msg_ts: TIMESTAMP, lang: STRING, point: STRUCT<lon: DOUBLE, lat: DOUBLE>>"
)

MESSAGE_DDL = "topic STRING, kafka_partition INT, offset BIGINT, msg_key STRING, msg_ts TIMESTAMP, value STRING"
