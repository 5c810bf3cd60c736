"""A lexicon too large to compile into a plan is joined, and every job returns the same rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from moodstream.plans import feed as PF
from moodstream.plans import posts as PP
from moodstream.plans import store as PS
from moodstream.plans.inputs import Inputs
from moodstream.sources import dictionaries as D

JOBS = [
    PP.analyze_feeling, PP.mood_timeline, PP.feeling_by_post_language, PP.mood_timeline_by_post_language, PP.emoji_histogram,
    PP.top_emoji_by_city, PP.emoji_usage_by_city_day, PP.lexicon_coverage, PP.key_lookup, PP.hashtag_mood,
    PS.rescore_store_texts, PF.feed_to_timeline,
]


def _rows(df) -> list:
    return sorted(r[0] for r in df.select(F.to_json(F.struct(*df.columns))).collect())


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_joined_lexicon_gives_the_same_rows(spark, odd_dir, monkeypatch, job):
    compiled = _rows(job(spark, odd_dir))
    monkeypatch.setattr(D, "MAX_INLINE_ENTRIES", 5)
    with pytest.raises(D.DictionaryTooLarge):
        Inputs(spark, odd_dir).english
    assert compiled and _rows(job(spark, odd_dir)) == compiled
