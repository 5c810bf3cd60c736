"""Stages of the corpus pipeline on small tables made up for these tests."""

from __future__ import annotations

import base64
import os
import random

import pyarrow as pa
import pytest

import corpus_pipeline
from corpus_pipeline import cut_repeated_passages, drop_toxic, keep_known_languages, keep_one_of_each_group
from moodstream.session import small_arrow_batches

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_one_copy_of_each_text_stays_whole(spark):
    choose = random.Random(6)
    texts = [" ".join(f"w{choose.randrange(10_000)}" for _ in range(60)) for _ in range(6)]
    rows = [
        (1, texts[0]), (1, texts[0]), (1, texts[0]),  # a repeated row
        (2, texts[1]), (None, texts[1]),  # a copy without an id
        (None, texts[2]), (None, texts[2]),  # no copy has an id
        (3, texts[3]), (4, texts[3] + " more"), (4, texts[4]),  # one id with a near copy and with a text of its own
        (5, texts[5]), (6, ""), (6, ""), (None, None),
    ]
    docs = spark.createDataFrame([(i, x, None, "made up", 0) for i, x in rows], SCHEMA)
    kept = cut_repeated_passages(spark, keep_one_of_each_group(spark, docs, ""), "")
    assert kept.columns == docs.columns
    wanted = [(1, texts[0]), (2, texts[1]), (None, texts[2]), (3, texts[3]), (4, texts[4]), (5, texts[5]), (6, ""), (6, ""), (None, None)]
    assert sorted(((x.doc_id, x.text) for x in kept.collect()), key=str) == sorted(wanted, key=str)


def test_large_rows_reach_python_in_small_batches(spark):
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)
    try:
        for given, most in (("64m", 4 << 20), ("2m", 2 << 20)):
            spark.conf.set(setting, given)
            small_arrow_batches(spark)
            rows = spark.range(0, 24, 1, 1).selectExpr("repeat('x', 1000000) as text")
            sizes = rows.mapInArrow(lambda batches: (pa.record_batch({"n": [x.nbytes]}) for x in batches), "n long").collect()
            assert sum(x.n for x in sizes) >= 24_000_000
            assert max(x.n for x in sizes) <= most + 1_100_000
    finally:
        spark.conf.set(setting, before)


def test_texts_stay_when_none_has_a_known_language(spark):
    rows = [(1, "Some text"), (2, "12 !"), (3, None), (4, "日本語"), (None, "more text")]
    docs = spark.createDataFrame([(i, x, None, "made up", 0) for i, x in rows], SCHEMA)
    assert {x.doc_id for x in keep_known_languages(spark, docs, "").collect()} == {1, 4, None}


def test_junk_goes_and_clean_texts_of_every_language_stay(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).select("doc_id", "text", "lang")
    # clean documents lose their label and so are not learned from; the junk is made up for this test
    unseen = docs.where("doc_id % 5 = 0 and length(text) > 20").selectExpr("doc_id", "text", "null lang")
    choose = random.Random(7)
    letters = "".join(choose.choices("bcdfghjklmnpqrstvwxz   ", k=600))
    junk = [letters, base64.b64encode(choose.randbytes(600)).decode(), "Это текст на языке, которого никто не учил. " * 5]
    rows = spark.createDataFrame([(-1 - i, x, None) for i, x in enumerate(junk)] + [(-10, "Hm, ok", None)], "doc_id long, text string, lang string")
    kept = keep_known_languages(spark, docs.where("doc_id % 5 <> 0").union(unseen).union(rows), "")
    assert {x.doc_id for x in kept.where("doc_id < 0").collect()} == {-10}
    assert unseen.join(kept, "doc_id", "left_anti").count() == 0


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A corpus made up for these tests: two languages, texts marked toxic by invented insults, copies and junk."""
    choose = random.Random(8)
    words = {x: ["".join(choose.choices(letters, k=choose.randint(3, 8))) for _ in range(3_000)] for x, letters in (("xa", "abcdefgh"), ("xb", "mnopqrstu"))}
    insults = ["zugrak", "vorblix", "skenthar", "plizzot"]

    def text(lang: str, toxic: bool) -> str:
        found = choose.choices(words[lang], k=80)
        return " ".join([*found, *choose.choices(insults, k=6)] if toxic else found)

    rows = [(i, text("xa" if i % 2 else "xb", i % 5 == 0), "xa" if i % 2 else "xb", "made up", 0) for i in range(600)]
    copies = [(600 + i, rows[i][1] + " again", rows[i][2], "made up", 0) for i in range(1, 40)]
    junk = [(700, "12 34 -- 56", None, "made up", 0), (701, None, None, "made up", 0), (702, "", None, "made up", 0), (703, " " * 2_000_000 + "\n", None, "", 0)]
    long = [(704, text("xa", False) + " " * 2_000_000 + "\n" * 20_000 + text("xa", False), "xa", "made up", 0)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows + copies + junk + long, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i % 5 == 0)) for i in range(0, 600, 2)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_the_whole_pipeline(spark, corpus):
    pieces = corpus_pipeline.run(spark, corpus).toPandas()
    clean = {i for i in range(600) if i % 5} | {704}
    assert set(pieces.doc_id) <= clean and 704 in set(pieces.doc_id)
    assert len(clean - set(pieces.doc_id)) <= 0.01 * len(clean)  # learned from few examples
    assert (pieces.groupby("sequence_id").length.sum() <= 1024).all()


def test_toxic_texts_go_and_odd_ones_stay(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    odd = spark.createDataFrame([(None, None, None, None, None), (9_000, "", None, None, None), (None, "x", None, None, None)], SCHEMA)
    kept = [x.doc_id for x in drop_toxic(spark, docs.union(odd), corpus).select("doc_id").collect()]
    assert kept.count(None) == 2 and {9_000, 701, 702} <= set(kept)
    assert not {i for i in range(0, 600, 5)} & set(kept) and len({i for i in range(600) if i % 5} - set(kept)) <= 5


def test_stages_of_an_empty_table(spark, corpus):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, corpus).count() == 0
