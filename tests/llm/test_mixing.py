"""Source mixes: shares, limits and repeatability."""

from __future__ import annotations

import random

import pytest

from moodstream.llm.mixing import mix_sources, source_targets, words_taken

DOCS = "doc_id long, text string, source string, row string"


def shares(sizes: dict, weights: dict, most: int) -> dict:
    """Targets by raising a common level in small rounds: whoever is full leaves, the rest is shared again."""
    target, full = dict.fromkeys(sizes, 0.0), set()
    left = float(sum(sizes.values()))
    while left > 1e-9 and len(full) < len(sizes):
        weight = sum(w for s, w in weights.items() if s not in full)
        if not weight:
            break
        over = 0.0
        for s in sizes:
            if s not in full:
                target[s] += left * weights[s] / weight
                if target[s] >= most * sizes[s]:
                    over += target[s] - most * sizes[s]
                    target[s] = most * sizes[s]
                    full.add(s)
        left = over
    return target


@pytest.fixture(scope="module")
def docs():
    """Texts made up for this test: one source holds most words, others little, one nothing."""
    choose = random.Random(2)
    rows = []
    for source, count in (("big", 1500), ("mid", 300), ("small", 60), ("tiny", 9), (None, 200), ("void", 5)):
        for _ in range(count):
            rows.append((len(rows), " ".join(["w"] * (0 if source == "void" else choose.randint(0, 60))), source, "a"))
    return [*rows, rows[0], rows[0], (None, "three more words", "mid", "b"), (None, None, "mid", "b")]


def test_every_source_gets_its_target(spark, docs):
    weights = {"big": 1.0, "mid": 2.0, "small": 3.0, "tiny": 1.0, None: 2.0, "void": 3.0}
    frame = spark.createDataFrame(docs, DOCS)
    documents, mix = mix_sources(frame, spark.createDataFrame([*weights.items()], "source string, weight double"))
    found = words_taken(documents, mix).collect()
    assert sorted(str(x["doc_id"]) for x in found) == sorted(str(x[0]) for x in docs)
    sizes = dict.fromkeys(weights, 0)
    for _, text, source, _ in docs:
        sizes[source] += len((text or "").split())
    targets = shares(sizes, weights, 3)
    for source, target in targets.items():
        rows = [x for x in found if x["source"] == source]
        assert {round(x["target"], 6) for x in rows} == {round(target, 6)}
        assert {x["source_size"] for x in rows} == {sizes[source]}
        assert abs(sum(x["taken"] for x in rows) - target) <= 60
        assert all(x["taken"] % max(1, x["size"]) == 0 and x["taken"] <= 3 * x["size"] for x in rows)

    order = mix.orderBy("position", "size").collect()
    ends = [0, *(x["position"] + x["size"] for x in order)]
    assert [x["position"] for x in order] == ends[:-1] and sum(sizes.values()) - 60 <= ends[-1] <= sum(sizes.values())
    assert all(a["finish"] <= b["finish"] for a, b in zip(order[:-1], order[1:], strict=True))
    again = words_taken(*mix_sources(frame.repartition(7), spark.createDataFrame([*weights.items()], "source string, weight double")))
    key = ["doc_id", "size", "taken"]
    assert sorted(map(str, again.select(key).collect())) == sorted(map(str, words_taken(documents, mix).select(key).collect()))


def test_small_slices_give_the_same_mix(spark, docs, monkeypatch):
    weights = spark.createDataFrame([("big", 1.0), ("small", 5.0), (None, 1.0)], "source string, weight double")
    frame = spark.createDataFrame(docs, DOCS)
    whole = sorted(map(str, mix_sources(frame, weights)[1].drop("row").collect()))
    monkeypatch.setattr("moodstream.llm.mixing._SLICE_ROWS", 16)
    assert sorted(map(str, mix_sources(frame, weights)[1].drop("row").collect())) == whole


def test_odd_sources(spark):
    weights = spark.createDataFrame([("a", 1)], "source string, weight int")
    empty = mix_sources(spark.createDataFrame([], DOCS), weights)
    assert words_taken(*empty).count() == 0
    void = words_taken(*mix_sources(spark.createDataFrame([(1, None, "a", ""), (2, "", None, "")], DOCS), weights)).collect()
    assert {(x["doc_id"], x["size"], x["taken"], x["target"]) for x in void} == {(1, 0, 0, 0.0), (2, 0, 0, 0.0)}
    long = words_taken(*mix_sources(spark.createDataFrame([(1, "w " * 2_000_000, "a", "")], DOCS), weights)).collect()
    assert [(x["size"], x["taken"]) for x in long] == [(2_000_000, 2_000_000)]


def test_targets_stop_at_the_limit(spark):
    rows = [("a", 1.0, 100), ("b", 100.0, 10), ("c", 1.0, 50)]
    found = source_targets(spark.createDataFrame(rows, "source string, weight double, source_size long"))
    assert {x["source"]: x["target"] for x in found.collect()} == {"a": 65.0, "b": 30.0, "c": 65.0}
