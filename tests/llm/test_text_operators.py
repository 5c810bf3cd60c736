"""Counting, encoding, language, toxicity, page text and packing, against plain versions of the same rules."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from moodstream.llm.bpe import SPLIT_PATTERN, byte_bpe, decode_ids, encode_texts, round_trip_digests
from moodstream.llm.html_text import extract_text, page_text
from moodstream.llm.language import _count_ngrams, _labelled, _ngram_counts, in_known_language, learn_languages, least_scores, predict_languages
from moodstream.llm.packing import SequencePlan, best_plan, pack_documents
from moodstream.llm.tokens import PieceCounter, token_counts
from moodstream.llm.toxicity import fit_toxicity, learn_toxicity, score_toxicity

SCHEMA = "doc_id long, text string, lang string, tokens int"  # the last column clashes with nothing that is read
ODD = ["", " ", "  a  b ", "a\n \nb", "x<|endoftext|>y", "日本語。テキスト", "\x1c\x85 é", "word " * 3000, "z" * 20_000]


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, x, None, 1) for i, x in enumerate(ODD)] + [(None, None, None, None), (3, ODD[3], None, 1)]
    return spark.createDataFrame(rows, SCHEMA)


def test_token_counts_equal_the_library(odd_docs):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    rows = token_counts(odd_docs, vocabulary("byte_bpe_50k.json"), limit=5).collect()
    assert len(rows) == len(ODD) + 2
    for row in rows:
        text = "" if row.doc_id is None else ODD[row.doc_id]
        n = len(library.encode(text, add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), n, n > 5)


def test_pieces_keep_the_tokens_of_random_texts():
    from tokenizers import Tokenizer

    with open(vocabulary("byte_bpe_50k.json"), "rb") as f:
        file = f.read()
    library, counter, codec = Tokenizer.from_buffer(file), PieceCounter(file), byte_bpe(file)
    parts = [" ", "  ", "\n", " \n", "\t", "　", "a", "The", " it's", "'s", "12", "é", "漢字", "。", "<|endoftext|>", "<|endo", "_", "\x85", "😀", "²"]
    choose = random.Random(3)
    for _ in range(3000):
        text = "".join(choose.choices(parts, k=choose.randint(0, 12)))
        ids = library.encode(text, add_special_tokens=False).ids
        assert (counter.count([text]), codec.encode(text)) == ([len(ids)], ids), repr(text)


def test_bpe_round_trip(odd_docs):
    import hashlib

    file = vocabulary("byte_bpe_multi_50k.tiktoken")
    for row in decode_ids(encode_texts(odd_docs, file), file).collect():
        assert bytes(row.data) == ("" if row.doc_id is None else ODD[row.doc_id]).encode()
    import base64

    import tiktoken

    with open(file, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    library = tiktoken.Encoding("whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in round_trip_digests(odd_docs, file).collect():
        text = "" if row.doc_id is None else ODD[row.doc_id]
        ids = library.encode_ordinary(text)
        assert (row.n_tokens, row.ids_sha256) == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_very_long_white_space():
    from tokenizers import Tokenizer

    with open(vocabulary("byte_bpe_50k.json"), "rb") as f:
        file = f.read()
    library, codec, choose = Tokenizer.from_buffer(file), byte_bpe(file), random.Random(9)
    for n in (9_999, 10_000, 10_001, 30_000):
        for space in (" " * n, "\n" * n, "".join(choose.choices(" \n\t　\xa0", k=n))):
            for text in (space, space + "a", "ab" + space + ".", "x " + space + "\x1c" + space + "y"):
                assert codec.encode(text) == library.encode(text, add_special_tokens=False).ids
    text = " " * 2_000_000 + "a" + "\n" * 2_000_000 + "b" + "".join(choose.choices(" \n\t", k=2_000_000)) + "c"
    assert codec.decode(codec.encode(text)).decode() == text


def test_languages_on_texts_made_up_for_this(spark):
    words = {"xx": ["kala", "mana", "suru", "tiki"], "yy": ["bropf", "schtel", "gruft", "knarz"]}
    choose = random.Random(1)
    rows = [(i, " ".join(choose.choices(words[x], k=30)), x, 0) for i in range(60) for x in [("xx", "yy")[i % 2]]]
    filters = learn_languages(spark.createDataFrame(rows, SCHEMA))
    asked = [(1, "Kala suru tiki", None, 0), (2, "gruft schtel", None, 0), (3, None, None, 0), (4, " 12 ²!", None, 0), (None, "mana kala", None, 0)]
    docs = spark.createDataFrame(asked, SCHEMA)
    assert {x.doc_id: x.lang_pred for x in predict_languages(docs, filters).collect()} == {1: "xx", 2: "yy", 3: "und", 4: "und", None: "xx"}
    assert {x.doc_id for x in in_known_language(docs, filters).collect()} == {1, 2, None}
    nothing = learn_languages(docs.limit(0))
    assert nothing is None and {x.lang_pred for x in predict_languages(docs, nothing).collect()} == {"und"}


def test_every_labelled_text_counts(spark):
    # Made up for this: 1,500 texts of a language, in which one text in a hundred has words of its own.
    choose = random.Random(3)
    texts = [" ".join(choose.choices(["kala", "mana", "suru", "tiki"], k=20)) for _ in range(1500)]
    rare = [i for i in range(1500) if i % 100 == 0]
    for i in rare:
        texts[i] += " bropfknarz"
    docs = spark.createDataFrame([(i, x, "xx", 0) for i, x in enumerate(texts)], SCHEMA)
    grams = {(x.lang, x.gram): x.n for x in _ngram_counts(_labelled(docs)).groupBy("lang", "gram").agg(F.sum("n").alias("n")).collect()}
    assert grams["xx", int.from_bytes(b"knar", "big")] == len(rare)
    assert sum(grams.values()) == sum(len(x) - 3 for x in texts)
    assert learn_languages(docs).shares(pa.array(["bropfknarz"]))[0, 0] == 1
    scores = least_scores(docs.union(spark.createDataFrame([(0, "gruft schtel " * 5 + str(i), "yy", 0) for i in range(3)], SCHEMA)))
    assert scores["xx"] == pytest.approx(0.5, abs=0.01) and set(scores) == {"xx", "yy"}


def test_ngram_counts_leave_in_small_batches():
    # Letters at random, made up for this: nearly every run of four is a new one.
    choose = random.Random(4)
    texts = ["".join(choose.choices("abcdefghijklmnopqrstuvwxyz", k=10_000)) for _ in range(60)]
    batch = pa.record_batch({"text": texts, "lang": ["xx", "yy"] * 30, "half": pa.array([0, 1, 1] * 20, pa.int64())})
    found = [*_count_ngrams(iter([batch]))]
    assert sum(pa.compute.sum(x.column("n")).as_py() for x in found) == 60 * 9_997
    assert max(x.nbytes for x in found) < 2 << 20 < sum(x.nbytes for x in found)


def test_toxicity_learns_from_toxic_and_unlabelled_texts():
    choose = np.random.default_rng(2)
    harmless = [np.unique(choose.integers(0, 500, 40)).astype(np.int32) for _ in range(2000)]
    toxic = [np.append(x, np.int32(600 + i % 3)) for i, x in enumerate(harmless[:200])]
    model = fit_toxicity(toxic[:100], toxic[100:] + harmless[200:], prior=0.06)
    assert model.weights[600:603].min() > 2 and np.abs(np.delete(model.weights, [600, 601, 602])).max() == 0


def test_toxicity_without_any_label(spark, odd_docs):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    rows = score_toxicity(odd_docs, learn_toxicity(odd_docs, labels)).collect()
    assert len(rows) == len(ODD) + 2 and all(0 <= x.score <= 1 for x in rows)


def test_page_layout():
    html = """<title>no</title><p>One<p>two <b>bold</b><br>line<ul><li>x<li>y<ol><li>a</ol></ul>
    <table><tr><th>Name<th>N<tr><td>longer<td>12</table><div hidden>no</div><span style="display:none">no</span>end"""
    assert page_text(html) == "One\n\ntwo bold\nline\n\n- x\n- y\n  1. a\n\nName    N\nlonger  12\n\nend"


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<table><form><tr><td>a<td>b</form><tr><td>c</table>d", "a  b\nc\n\nd"),
        ("x<table>one<tr><b>two</b><td>a</td>three</tr><div>four</div><tr><td>b</table>y", "xonetwothree\nfour\n\na\nb\n\ny"),
        ("<table><tr><td>a<table><tr><td>b</table>c</table>", "a\n\nb\n\nc"),
        ("<table><colgroup><col><tr><td>a</table>", "a"),
        ("<head><title>no</title><meta name=x>\nshown <b>too</b><p>end", "shown too\n\nend"),
        ("<head><style>no</style><span>shown</span></head> x", "shown x"),
        ("<textarea>\na &amp; b\n  c</textarea>", "a & b\n  c"),
        ("<select><option>a<option selected>b<option>c</select> <select><option disabled>d<optgroup label=no><option>e</select>", "b e"),
        ("<select multiple><option>a<option>b</select>", "a\nb"),
        ("<svg><title>no</title><defs/><path d='x'/><text>a</text><desc>no</desc><text>b</text></svg>", "a\nb"),
        ("<details><summary>a</summary>no</details><details open><summary>b</summary>c</details>", "a\nb\nc"),
        ("<dialog>no</dialog><dialog open>shown</dialog>", "shown"),
        ("<ruby>K<rp>(<rt>kan<rp>)</ruby>", "Kkan"),
        ("<input value=Ann> <input type=password value=no> <input placeholder=Name>", "Ann Name"),
        ("<div style='visibility:hidden'>no<b style='visibility: visible'>a</b><ul><li>no<li style='visibility:visible'>b</ul></div>", "a\n\n- b"),
        ("<table><tr><th colspan=2>Name<th>Age<tr><td>Ann<td>Lee<td>30</table>", "Name      Age\nAnn  Lee  30"),
        ("<table><tr><td rowspan=2>Bob<td>Ray<td>4<tr><td>Roy<td>5<tr><td>x</table>", "Bob  Ray  4\n     Roy  5\nx"),
        ("<table><tr><td>a<br>bb<td>c<tr><td>ddd<td><br></table>", "a    c\nbb\nddd"),
        ("<table><tr><td><p>one<p>two<td>c</table>", "one\n\ntwo\nc"),
        ("<math><mi>x</mi><mo>=</mo><mn>1</mn><annotation>no</annotation></math> end", "x=1 end"),
    ],
)
def test_all_visible_text_is_given(html, text):
    assert page_text(html) == text


def test_broken_pages_never_fail(spark):
    pages = ["", "<", "<a title='x", "<script>x", "<!--", "</p></b>x", "<td>a<td>b", "<div>" * 5000 + "deep", "<ul><li>" * 500 + "deep", "<table>" + "<tr><td rowspan=9999 colspan=9999>" * 5000]
    table = spark.createDataFrame([(i, None, x) for i, x in enumerate(pages)] + [(None, "u", None)], "page_id long, url string, html string")
    found = {x.page_id: x.text for x in extract_text(table).collect()}
    assert found[None] is None and found[0] == "" and found[5] == "x" and found[7] == "deep" and found[8].endswith("deep")


def test_packing_plan_places_every_piece_once():
    choose = random.Random(5)
    for capacity in (7, 64):
        counts = {n: choose.randint(1, 40) for n in choose.sample(range(1, capacity + 1), 7)}
        for groups in (2, 1000):
            plan = SequencePlan(dict(counts), capacity, groups)
            filled, pieces = {}, []
            for length, first, count, sequence, offset in plan.places:
                for i in range(count):
                    filled.setdefault(sequence + i, []).append((offset, length))
                    pieces.append((length, first + i))
            assert sorted(pieces) == sorted((n, i) for n, k in counts.items() for i in range(k))
            for parts in filled.values():
                parts.sort()
                assert [x for x, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
                assert sum(n for _, n in parts) <= capacity


def test_the_best_number_of_groups_is_taken():
    choose = np.random.default_rng(5)
    for lengths in (choose.integers(1, 1025, 20_000), choose.integers(257, 600, 5_000), np.minimum(choose.exponential(500, 20_000).astype(int) + 1, 1024)):
        counts = dict(zip(*(x.tolist() for x in np.unique(lengths, return_counts=True)), strict=True))
        plans = {n: SequencePlan(counts, 1024, n).sequences for n in (50, 200, 1_000)}
        plan = best_plan(counts, 1024)
        assert plan.sequences == min(plans.values()) <= 1.02 * max(lengths.sum() / 1024, (lengths > 512).sum()) + 1
        assert sum(count for _, _, count, _, _ in plan.places) == len(lengths)


def test_packed_pieces_hold_the_documents(odd_docs):
    with open(vocabulary("byte_bpe_50k.json"), "rb") as f:
        codec = byte_bpe(f.read())
    rows = pack_documents(odd_docs, vocabulary("byte_bpe_50k.json"), capacity=100).toPandas()
    for row in rows.itertuples():
        text = "" if np.isnan(row.doc_id) else ODD[int(row.doc_id)]
        ids = np.array([*codec.encode(text), 2], "<u4")[row.start : row.start + row.length]
        assert len(ids) == row.length and zlib.crc32(ids.tobytes()) == row.ids_crc32
    ordered = rows.sort_values(["sequence_id", "offset"])
    assert (ordered.offset == ordered.groupby("sequence_id").length.cumsum() - ordered.length).all()
    assert pack_documents(odd_docs.limit(0), vocabulary("byte_bpe_50k.json")).count() == 0
