"""Similar documents, repeated passages, near vectors, fingerprints and components, against brute force."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import numpy as np
import pytest

from moodstream.operators.components import components
from moodstream.llm import shingles
from moodstream.llm.merkle import fingerprints
from moodstream.llm.shingles import similar_documents
from moodstream.llm.spans import repeated_passages, without_repeated_passages
from moodstream.llm.trie import similar_sets
from moodstream.llm.vectors import _near_links, near_vectors

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts():
    """Texts made up for these tests: near copies of a few, shared passages, short and empty ones."""
    choose = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    base = [choose.choices(words, k=120) for _ in range(12)]
    found = [" ".join(x) for x in base]
    for _ in range(60):
        copy = list(choose.choice(base))
        for _ in range(choose.randint(0, 6)):
            copy[choose.randrange(len(copy))] = choose.choice(words)
        found.append(" ".join(copy))
    passage = " ".join(base[0][:50])
    found += [" ".join(choose.choices(words, k=30)) + " " + passage + "\n" + found[1][:40] for _ in range(5)]
    return [*found, found[0].upper(), "", " \n", "one two", "One  two", "one two three", found[3], None]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i * 3, x, "owner") for i, x in enumerate(texts)], "doc_id long, text string, hashes string")


def smallest_reachable(links: list[tuple[int, int]], nodes: list[int]) -> dict[int, int]:
    label = {x: x for x in nodes}
    for _ in nodes:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_similar_documents(docs, texts):
    sets = {}
    for i, text in enumerate(texts):
        words = WORD.findall((text or "").lower())
        runs = {tuple(words[k : k + 5]) for k in range(len(words) - 4)}
        sets[i * 3] = runs or ({tuple(words)} if words else set())
    pairs = itertools.combinations(sets, 2)
    links = [(a, b) for a, b in pairs if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    label = smallest_reachable(links, [*sets])
    rows = similar_documents(docs).collect()
    assert {x.doc_id: (x.n_shingles, x.component_id) for x in rows} == {i: (len(x), label[i]) for i, x in sets.items()}


def test_similar_documents_of_odd_tables(spark, docs):
    assert similar_documents(docs.limit(0)).count() == 0
    rows = [(None, "a b c d e f"), (4, "a b c d e f"), (4, "a b c d e f"), (None, None)]
    found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((x.n_shingles, x.component_id or -1) for x in found) == [(0, -1), (2, 4), (2, 4), (2, 4)]


def test_no_task_of_similar_documents_needs_two_python_workers(docs, monkeypatch):
    plans = []

    def noted(step):
        def run(rows, *rest):
            rows.collect()
            plans.append(rows._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0])
            return step(rows, *rest)

        return run

    monkeypatch.setattr(shingles, "cut_lineage", noted(shingles.cut_lineage))
    monkeypatch.setattr(shingles, "components", noted(shingles.components))
    similar_documents(docs).collect()
    between = [x for plan in plans for x in plan.split("MapInArrow")[1:-1]]
    assert len(between) >= 6 and all("Exchange" in x for x in between)


def test_links_along_the_tree_connect_all_similar_sets():
    choose = np.random.default_rng(1)
    sets = [np.unique(choose.integers(0, 14, choose.integers(1, 12))).astype(np.uint64) for _ in range(80)]
    totals = np.array([len(x) for x in sets])
    for left in (None, 30):
        wanted = [
            (a, b) for a, b in itertools.combinations(range(80), 2)
            if (left is None or a < left <= b) and 100 * len(np.intersect1d(sets[a], sets[b])) >= 75 * len(np.union1d(sets[a], sets[b]))
        ]
        found = [tuple(sorted(x)) for x in similar_sets(sets, totals, 75, left)]
        assert set(found) <= set(wanted)
        assert smallest_reachable(found, range(80)) == smallest_reachable(wanted, range(80))


def test_repeated_passages(docs, texts):
    words = [WORD.findall(x or "") for x in texts]
    runs = [tuple(x[k : k + 35]) for x in words for k in range(len(x) - 34)]
    repeated = {x for x in runs if runs.count(x) > 1}
    rows = {x.doc_id: x for x in repeated_passages(docs).collect()}
    cut = {x.doc_id: x for x in without_repeated_passages(docs).collect()}
    for i, own in enumerate(words):
        gone = {k + j for k in range(len(own) - 34) if tuple(own[k : k + 35]) in repeated for j in range(35)}
        kept = " ".join(x for k, x in enumerate(own) if k not in gone)
        row = rows[i * 3]
        assert (row.n_words, row.n_removed, row.kept_sha256) == (len(own), len(gone), hashlib.sha256(kept.encode()).hexdigest())
        assert sum(x.end - x.start for x in row.passages) == len(gone)
        assert cut[i * 3].text == (kept if gone else texts[i]) and cut[i * 3].hashes == "owner"


def test_near_vectors(spark):
    choose = np.random.default_rng(3)
    centres = choose.standard_normal((6, 16))
    rows = [(int(i), [float(np.float32(x)) for x in centres[i % 6] + choose.standard_normal(16) * 0.12]) for i in range(90)]
    rows += [(100, rows[0][1]), (101, rows[0][1]), (102, None), (103, [0.0] * 16), (104, [float("nan")] * 16), (105, [None] * 16), (106, []), (107, rows[0][1][:8])]
    usable = {i: np.array(x) / np.linalg.norm(x) for i, x in rows if i < 102}
    links = [(a, b) for a, b in itertools.combinations(usable, 2) if usable[a] @ usable[b] >= 0.9]
    label = smallest_reachable(links, [i for i, _ in rows])
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), window=16).collect()
    assert len(found) == len(rows)
    for x in found:
        assert (x.n_links, x.component_id, x.kept) == (sum(x.vec_id in pair for pair in links), label[x.vec_id], label[x.vec_id] == x.vec_id)


def test_near_vectors_with_more_partitions_than_windows(spark):
    choose = np.random.default_rng(8)
    one = choose.standard_normal((100, 32))
    rows = [(i, x.tolist()) for i, x in enumerate(np.concatenate([one, one + choose.standard_normal((100, 32)) * 0.2]))]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(1)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 200)
    try:
        found = near_vectors(vectors).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert {(x.vec_id, x.n_links, x.component_id) for x in found} == {(i, 1, i % 100) for i in range(200)}


def test_isolated_pairs_in_a_dense_cone_are_found(spark):
    choose = np.random.default_rng(9)

    def directions(n: int) -> np.ndarray:
        x = np.c_[np.zeros(n), choose.standard_normal((n, 255))]
        return x / np.linalg.norm(x, axis=1, keepdims=True)

    apart = directions(1000)  # any two vectors of the cone have a cosine near 0.8, those of a pair 0.90 to 0.92
    share = choose.uniform(0.52, 0.6, (200, 1))
    near = share * apart[:200] + np.sqrt(1 - share**2) * directions(200)
    cone = np.eye(1, 256) * 0.8**0.5 + np.concatenate([apart, near]) * 0.2**0.5
    unit = cone / np.linalg.norm(cone, axis=1, keepdims=True)
    links = np.argwhere(np.triu(unit @ unit.T >= 0.9, 1)).tolist()
    assert len(links) > 150
    label = smallest_reachable(links, [*range(len(cone))])
    rows = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(cone)], "vec_id long, embedding array<double>")
    assert {x.vec_id: x.component_id for x in near_vectors(rows).collect()} == label
    vectors = rows.selectExpr("size(embedding) size", "vec_id node", "embedding vector")
    found = {tuple(sorted(x)) for x in _near_links(vectors, 0.9, window=150).collect()}
    assert found <= set(map(tuple, links)) and len(found) >= 0.98 * len(links)


def test_vectors_under_one_id_keep_their_own_links(spark):
    one, other = [1.0, 0.0, 0.0], [0.0, 1.0, 0.0]
    rows = [(1, one), (1, other), (2, [1.0, 0.1, 0.0]), (3, [1.0, 0.0, 0.1]), (4, [0.0, 1.0, 0.1])]
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted((x.vec_id, x.n_links, x.component_id) for x in found) == [(1, 1, 1), (1, 2, 1), (2, 2, 1), (3, 2, 1), (4, 1, 1)]
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0


def test_fingerprints(docs, texts):
    rows = {x.doc_id: x for x in fingerprints(docs).collect()}
    order = sorted(rows, reverse=True)
    for i, doc_id in enumerate(order):
        text, following = texts[doc_id // 3] or "", texts[order[(i + 1) % len(order)] // 3] or ""
        third = len(text) // 3
        edited = text[: len(text) - third] + following[:third]
        assert rows[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (rows[doc_id].fingerprint == rows[doc_id].edited_fingerprint) == (text == edited)
    assert len({x.fingerprint for x in rows.values()}) == len({x or "" for x in texts})
    assert fingerprints(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(80, 70), (5, 5), (None, 3)], "a long, b long")
    assert dict(map(tuple, components(edges).collect())) == {i: 1 for i in range(1, 61)} | {70: 70, 80: 70}
