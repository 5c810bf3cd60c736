"""Timeline and report jobs against pandas computations over the stored posts."""

from __future__ import annotations

import datetime as dt
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from moodstream.operators.common import global_row_number, top_k_per_group
from moodstream.plans import posts as PP
from moodstream.plans import store as PS

from . import brute

CITIES = ["paris", "london", "nyc"]
EPOCH = dt.datetime(1970, 1, 1)


@pytest.fixture(scope="module", params=["small", "odd"])
def case(request, spark, small_dir, odd_dir):
    data_dir = small_dir if request.param == "small" else odd_dir
    rows = PP.ingest_posts(spark, data_dir).select(
        "city", "id", F.col("tweet.created_at").alias("created"), F.col("feeling.level").alias("level"),
        F.col("user.id").alias("user_id"), F.col("user.screen_name").alias("screen_name"),
        F.col("tweet.text").alias("text"),
    ).toPandas()
    return data_dir, rows


def _bucket(ms: int) -> dt.datetime:
    return EPOCH + dt.timedelta(milliseconds=(ms // 300_000) * 300_000)


def test_timeline_and_long_form(spark, case):
    data_dir, posts = case
    posts = posts.assign(bucket=posts["created"].map(_bucket))
    want = {}
    for b, c, lv in zip(posts["bucket"], posts["city"], posts["level"]):
        want.setdefault(b, dict.fromkeys(CITIES, 0))[c] += int(lv)
    got = {r["bucket"]: {c: r[c] for c in CITIES} for r in PP.mood_timeline(spark, data_dir).collect()}
    assert got == want
    long_want = posts.groupby(["bucket", "city"]).agg(level=("level", "sum"), posts=("id", "size"))
    long_got = {(r["bucket"], r["city"]): (r["level"], r["posts"]) for r in PP.mood_by_bucket(spark, data_dir).collect()}
    assert long_got == {k: (int(v["level"]), int(v["posts"])) for k, v in long_want.iterrows()}


def test_daily_city_mood(spark, case):
    data_dir, posts = case
    dated = posts[posts["created"] != 0].copy()
    dated["day"] = dated["created"].map(lambda ms: (EPOCH + dt.timedelta(milliseconds=int(ms))).date())
    want = {}
    for (city, day), g in dated.groupby(["city", "day"]):
        lv = g["level"]
        want[(city, day)] = (len(g), int(lv.sum()), int(lv.sum()) / len(g), int((lv > 0).sum()), int((lv < 0).sum()),
                             int((lv == 0).sum()))
    got = {(r["city"], r["day"]): (r["posts"], r["level_sum"], r["mean_level"], r["positive"], r["negative"], r["neutral"])
           for r in PP.daily_city_mood(spark, data_dir).collect()}
    assert got == want


def test_author_activity_top(spark, case):
    data_dir, posts = case
    authored = posts[posts["user_id"] != 0]
    want = set()
    for city, g in authored.groupby("city"):
        per = g.groupby("user_id").agg(posts=("id", "size"), level_sum=("level", "sum")).reset_index()
        names = g.sort_values("id").groupby("user_id")["screen_name"].last()
        per = per.sort_values(["posts", "user_id"], ascending=[False, True]).head(10)
        for rank, (uid, n, lv) in enumerate(zip(per["user_id"], per["posts"], per["level_sum"]), start=1):
            want.add((city, rank, int(uid), names[uid], int(n), int(lv)))
    got = {tuple(r) for r in PP.author_activity_top(spark, data_dir).collect()}
    assert got == want


def test_mood_extremes(spark, case):
    data_dir, posts = case
    posts = posts.assign(bucket=posts["created"].map(_bucket))
    want = set()
    for city, g in posts.groupby("city"):
        sums = g.groupby("bucket")["level"].sum().sort_index()
        best = sums[sums == sums.max()].index[0]
        worst = sums[sums == sums.min()].index[0]
        want.add((city, best, int(sums[best]), worst, int(sums[worst])))
    assert {tuple(r) for r in PP.mood_extremes(spark, data_dir).collect()} == want


def test_top_emoji_by_city(spark, case):
    data_dir, posts = case
    _, emoji = brute.dictionaries(data_dir)
    want = set()
    for city, g in posts.groupby("city"):
        occ, cnt = {}, {}
        for text in g["text"]:
            found = [ch for ch in text if ch in emoji]
            for ch in found:
                occ[ch] = occ.get(ch, 0) + 1
            for ch in set(found):
                cnt[ch] = cnt.get(ch, 0) + 1
        ranked = sorted(occ, key=lambda e: (-occ[e], ord(e)))[:5]
        want |= {(city, i + 1, e, occ[e], cnt[e]) for i, e in enumerate(ranked)}
    assert {tuple(r) for r in PP.top_emoji_by_city(spark, data_dir).collect()} == want


def _decode_long(value: bytes):
    text = value.decode("utf-8", errors="replace")
    if re.fullmatch(r"-?[0-9]+", text):
        n = int(text)
        if -(1 << 63) <= n < (1 << 63):
            return n
    if len(value) == 8:
        return int.from_bytes(value, "big", signed=True)
    return None


def test_city_level_scan_and_store_timeline(spark, case):
    data_dir, _ = case
    cells = pd.read_parquet(f"{data_dir}/store_cells.parquet")
    cells["row_key"] = cells["row_key"].map(bytes)
    cells["value"] = cells["value"].map(bytes)
    latest = cells.sort_values("version", kind="stable").groupby(
        ["city", "row_key", "family", "qualifier"], sort=False).tail(1)
    created = latest[(latest["family"] == "tweet") & (latest["qualifier"] == "created_at")]
    level = latest[(latest["family"] == "feeling") & (latest["qualifier"] == "level")]
    ts = {(c, k): _decode_long(v) for c, k, v in zip(created["city"], created["row_key"], created["value"])}
    lv = {(c, k): _decode_long(v) for c, k, v in zip(level["city"], level["row_key"], level["value"])}
    want = {(c, k, EPOCH + dt.timedelta(milliseconds=ts[(c, k)]), lv[(c, k)])
            for (c, k) in ts.keys() & lv.keys() if ts[(c, k)] is not None and lv[(c, k)] is not None}
    got = {(r["city"], bytes(r["row_key"]), r["ts"], r["level"]) for r in PS.city_level_scan(spark, data_dir).collect()}
    assert got == want
    timeline = {}
    for c, _, t, level_value in want:
        b = EPOCH + dt.timedelta(milliseconds=((t - EPOCH) // dt.timedelta(milliseconds=1) // 300_000) * 300_000)
        timeline.setdefault(b, dict.fromkeys(CITIES, 0))[c] += level_value
    got_tl = {r["bucket"]: {c: r[c] for c in CITIES} for r in PS.mood_timeline_from_store(spark, data_dir).collect()}
    assert got_tl == timeline


def test_top_k_per_group_with_a_hot_group(spark):
    # One group holds a third of the rows; ties in the score are broken by the row id.
    df = spark.range(30_000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("g"), (F.col("id") % 97).cast("string"))).alias("g"),
        (F.col("id") * 7919 % 1000).alias("score"),
        "id",
    )
    got = top_k_per_group(df, ["g"], [F.col("score").desc(), F.col("id")], 4, spread_by=[F.col("id")])
    pdf = df.toPandas().sort_values(["g", "score", "id"], ascending=[True, False, True])
    pdf["rank"] = pdf.groupby("g").cumcount() + 1
    want = {tuple(r) for r in pdf[pdf["rank"] <= 4][["g", "score", "id", "rank"]].itertuples(index=False, name=None)}
    assert {tuple(r) for r in got.select("g", "score", "id", "rank").collect()} == want


def test_global_row_number_is_a_dense_sequence(spark):
    df = spark.range(5_000).select((F.col("id") * 37 % 5_000).alias("k"))
    rows = global_row_number(df, ["k"], "n", partitions=7).collect()
    assert sorted((r["n"], r["k"]) for r in rows) == [(i + 1, i) for i in range(5_000)]


def _same(a, b):
    def rows(df):
        return sorted((tuple(r) for r in df.collect()), key=repr)

    assert a.columns == b.columns
    assert rows(a) == rows(b)


def test_projected_jobs_equal_reports_over_full_rows(spark, case):
    from moodstream.functions.text import normalize
    from moodstream.operators import reports as R
    from moodstream.plans.inputs import Inputs

    data_dir, _ = case
    inp = Inputs(spark, data_dir)
    full = inp.stored_posts()
    en = inp.english
    _same(PP.analyze_feeling(spark, data_dir), full.select("city", "id", "feeling.*"))
    _same(PP.normalize_text(spark, data_dir), full.select("city", "id", normalize(F.col("tweet.text")).alias("normalized")))
    _same(PP.emoji_histogram(spark, data_dir), R.emoji_histogram(full, en))
    _same(PP.emoji_usage_by_city_day(spark, data_dir), R.emoji_usage_by_city_day(full, en))
    _same(PP.lexicon_coverage(spark, data_dir), R.lexicon_coverage(full, inp.lexicon()))
    _same(PP.mood_by_language(spark, data_dir), R.mood_by_language(full))
    _same(PP.approx_distinct_authors_daily(spark, data_dir), R.approx_distinct_authors_daily(full))
    _same(PP.late_arrival_report(spark, data_dir), R.late_arrival_report(full))
    _same(PP.cross_city_posts(spark, data_dir), R.cross_city_posts(full))
    _same(PP.hourly_mood_profile(spark, data_dir), R.hourly_mood_profile(full))
    _same(PP.approx_level_quantiles(spark, data_dir), R.approx_level_quantiles(full))


def test_routing_agreement_equals_report_over_full_rows(spark, case):
    from moodstream.operators import routing as RT
    from moodstream.operators import store as S
    from moodstream.plans.inputs import Inputs

    data_dir, _ = case
    inp = Inputs(spark, data_dir)
    regions = RT.parse_regions(inp.table("region_boxes"))
    _same(PP.routing_agreement(spark, data_dir), S.routing_agreement(inp.stored_posts(), regions))


def test_language_scores_equal_scores_over_full_rows(spark, case):
    from moodstream.plans.inputs import Inputs

    data_dir, _ = case
    inp = Inputs(spark, data_dir)
    full = PP.posts_with_language_scores(inp, inp.stored_posts())
    _same(
        PP.feeling_by_post_language(spark, data_dir),
        full.select("city", "id", "lang_used", F.col("lang_feeling.level").alias("level"),
                    F.col("lang_feeling.text").alias("text")),
    )


def test_feeling_by_post_language_matches_brute_force(spark, case):
    import json

    data_dir, _ = case
    dicts = {lang: brute.dictionaries(data_dir, lang) for lang in ("en", "fr")}
    msgs = pd.read_parquet(f"{data_dir}/topic_messages.parquet")
    kept = {(r["city"], r["id"]): r["version"] for r in PP.ingest_posts(spark, data_dir).select("city", "id", "version").collect()}
    values = {(t, o): v for t, o, v in zip(msgs["topic"], msgs["offset"], msgs["value"])}
    want = set()
    for (city, pid), offset in kept.items():
        post = json.loads(values[(city, offset)])
        lang = post.get("lang")
        used = lang if lang in ("en", "fr") else "en"
        text = post["text"]
        text = "null" if text is None else text if isinstance(text, str) else json.dumps(text, separators=(",", ":"))
        scored = brute.feeling(text, *dicts[used])
        want.add((city, pid, used, scored["level"], scored["text"]))
    assert {tuple(r) for r in PP.feeling_by_post_language(spark, data_dir).collect()} == want


def test_timeline_report_lines(spark, case):
    data_dir, _ = case
    timeline = sorted((tuple(r) for r in PP.mood_timeline(spark, data_dir).collect()), key=lambda r: r[0])
    want = [(1, "Date\tparis\tlondon\tnyc")]
    for i, (bucket, paris, london, nyc) in enumerate(timeline, start=2):
        stamp = bucket.strftime("%a %b %d %H:%M:%S UTC %Y")
        want.append((i, "\t".join([stamp, str(paris), str(london), str(nyc)])))
    got = sorted(tuple(r) for r in PP.timeline_report(spark, data_dir).collect())
    assert got == want
