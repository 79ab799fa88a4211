"""Near duplicates by MinHash, resampling and whitening against brute force over small, partly odd tables."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter
from functools import partial

import numpy as np
import pytest

from feedgate.llm import importance, minhash_forest
from feedgate.llm.contour_eigen import leading_eigenpairs
from feedgate.llm.importance import checksums, resample_towards
from feedgate.llm.minhash_forest import similar_documents
from feedgate.llm.whitening import whiten

SCHEMA = "doc_id long, text string, node int, marks string, component string, score int, weight string"


def frame(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    rows = [(i, t, 1, "x", None, 2, "y") for i, t in (texts.items() if isinstance(texts, dict) else texts)]
    return spark.createDataFrame(rows, SCHEMA)


def near_corpus(seed: int, families: int = 12, docs: int = 150) -> dict:
    """Made-up documents, each a changed copy of one of a few texts."""
    dice = random.Random(seed)
    base = [[f"n{dice.randrange(3000)}" for _ in range(dice.choice([4, 12, 60, 200]))] for _ in range(families)]
    texts = {}
    for i in range(docs):
        words = list(dice.choice(base))
        for _ in range(dice.randint(0, 1 + len(words) // 40)):
            words[dice.randrange(len(words))] = f"changed{dice.randrange(50)}"
        texts[i] = dice.choice([" ", "\n"]).join(words)
    return texts | {docs: None, docs + 1: "", docs + 2: " \n", docs + 3: "One two", docs + 4: "one  TWO", docs + 5: "é " * 9000}


def brute_classes(texts: dict, shingle: int, similarity: int = 80) -> dict:
    sets = {}
    for i, t in texts.items():
        words = (t or "").encode().lower().split()
        sets[i] = {tuple(words[k:k + shingle]) for k in range(max(1, len(words) - shingle + 1))} if words else set()
    near = {i: [j for j in texts if i == j or sets[i] and 100 * len(sets[i] & sets[j]) >= similarity * len(sets[i] | sets[j])] for i in texts}
    smallest, before = {i: i for i in texts}, None
    while smallest != before:
        before, smallest = smallest, {i: min(smallest[j] for j in near[i]) for i in texts}
    return {i: (len(sets[i]), smallest[i], smallest[i] == i) for i in texts}


@pytest.mark.parametrize(("seed", "shingle", "limits"), [(1, 4, {}), (2, 5, {}), (3, 4, {"REACH": 3, "GATHERED": 100})])
def test_near_documents_match_brute_force(spark, monkeypatch, seed, shingle, limits):
    for name, value in limits.items():  # small limits take crowded regions and large gatherings through their own paths
        monkeypatch.setattr(minhash_forest, name, value)
    texts = near_corpus(seed)
    rows = similar_documents(frame(spark, texts), shingle).collect()
    expected = brute_classes(texts, shingle)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in rows} == expected
    assert len({c for _, c, _ in expected.values()}) > 10


@pytest.mark.parametrize("gathered", [2_000_000, 1000])
def test_a_large_gathering_has_the_links_of_a_small_one(spark, monkeypatch, gathered):
    """A chain in which only neighbours are similar, in runs that hold a few documents each."""
    monkeypatch.setattr(minhash_forest, "GATHERED", gathered)
    monkeypatch.setattr(minhash_forest, "overlapping_runs", partial(minhash_forest.overlapping_runs, limit=1500))
    texts = {i: " ".join(f"c{k}" for k in range(10 * i, 10 * i + 100)) for i in range(200)}
    found = {r["doc_id"]: r["component_id"] for r in similar_documents(frame(spark, texts), 4).collect()}
    assert found == {i: smallest for i, (_, smallest, _) in brute_classes(texts, 4).items()} == dict.fromkeys(texts, 0)


def test_near_documents_with_repeated_rows_and_missing_ids(spark):
    text = " ".join(f"r{i}" for i in range(30))
    rows = similar_documents(frame(spark, [(None, text), (7, text), (7, text), (3, f"{text} more"), (None, None)])).collect()
    found = sorted((r["doc_id"] or 0, r["component_id"] or 0, r["kept"]) for r in rows)
    assert found == [(0, 0, True), (0, 3, False), (3, 3, True), (7, 3, False), (7, 3, False)]


def test_overlapping_runs_bring_all_neighbours_together():
    import pyarrow as pa

    batches = [pa.RecordBatch.from_pydict({"row": pa.array(range(k, k + 7)), "text": pa.array([b"x" * 10] * 7)}) for k in range(0, 70, 7)]
    runs = [t["row"].to_pylist() for t in minhash_forest.overlapping_runs(iter(batches), limit=80)]
    assert {(a, b) for r in runs for a, b in zip(r, r[1:])} == {(a, a + 1) for a in range(69)}


def test_checksums_are_those_of_zlib():
    import pyarrow as pa

    dice = random.Random(4)
    values = [dice.randbytes(dice.choice([0, 1, 5, 5, 9, 300])) for _ in range(500)]
    assert checksums(pa.array(values, pa.binary())).tolist() == [zlib.crc32(v) for v in values]


def brute_draw(docs: list, target: list, percent: int, min_words: int, longest: int, buckets: int) -> list:
    def features(text):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        return len(words), [zlib.crc32(" ".join(words[k:k + n]).encode()) % buckets for n in range(1, longest + 1) for k in range(len(words) - n + 1)]

    found = [(i, *features(t)) for i, t in docs]
    s, t = Counter(b for *_, f in found for b in f), Counter(b for x in target for b in features(x)[1])
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in s}
    rows = []
    for i, words, f in found:
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in f) // len(f) if f else 0
        rows.append((i, words, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    able = sorted((-score, i) for i, words, _, _, score in rows if words >= min_words)
    rank = {i: k for k, (_, i) in enumerate(able[:len(able) * percent // 100], 1)}
    return sorted((i, n, weight, score, rank.get(i)) for i, _, n, weight, score in rows)


@pytest.mark.parametrize(("longest", "percent", "piece"), [(1, 10, 1 << 20), (3, 35, 40)])
def test_resampling_matches_brute_force(spark, monkeypatch, longest, percent, piece):
    whole = importance.feature_buckets
    monkeypatch.setattr(importance, "feature_buckets", lambda texts, n, b: whole(texts, n, b, piece))
    dice = random.Random(5)
    docs = [(i, dice.choice([" ", ", ", "\n"]).join(f"W{int(dice.paretovariate(0.7)) % 90}é" for _ in range(dice.randint(0, 60)))) for i in range(200)]
    docs += [(200, None), (201, ""), (202, "--- ..."), (203, "A1b2 " * 5000)]
    target = [" ".join(f"w{k}é" for k in range(20)), None, "W3é w3é"]
    rows = resample_towards(frame(spark, docs), frame(spark, list(enumerate(target))), percent, 20, longest, 500).collect()
    assert sorted(tuple(r) for r in rows) == brute_draw(docs, target, percent, 20, longest, 500)


def test_resampling_repeated_rows_and_missing_ids(spark):
    text = "word " * 30
    rows = resample_towards(frame(spark, [(None, text), (4, text), (4, text), (5, text)]), frame(spark, {}), percent=70).collect()
    assert sorted((r["doc_id"] or 0, r["rank"] or 0, r["score"] is None) for r in rows)[0] == (0, 0, True)
    assert sorted(r["rank"] for r in rows if r["rank"]) == [1, 2]


def vectors(seed: int, n: int, size: int) -> list:
    dice = np.random.default_rng(seed)
    return (dice.standard_normal((n, size)) * np.linspace(2, 0.1, size) @ dice.standard_normal((size, size)) + 3).tolist()


@pytest.mark.parametrize(("size", "kept"), [(6, 6), (40, 32)])
def test_whitening_matches_direct_eigenvectors(spark, size, kept):
    good = vectors(size, 300, size)
    odd = [None, [], [None] * size, [float("nan")] * size, [1.0] * (size + 1), good[0][:-1] + [float("inf")]]
    table = spark.createDataFrame([(i, v, "x", 1.0) for i, v in enumerate(good + odd)], "vec_id long, embedding array<double>, vector string, n double")
    rows = whiten(table).collect()
    x = np.floor(64 * np.array(good)) + 1_000_000
    values, components = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (x - x.mean(axis=0)) @ components[:, ::-1][:, :kept] / np.sqrt(values[::-1][:kept])
    found = np.zeros_like(expected)
    for r in rows:
        found[r["vec_id"], r["component"] - 1] = r["whitened"]
    assert len(rows) == expected.size
    assert np.abs(np.abs(found) - np.abs(expected)).max() < 1e-8
    assert np.abs(found.T @ found / len(x) - np.eye(kept)).max() < 1e-9 and rows[0]["identity_error"] < 1e-9
    exact = [sum((len(x) * int(c) - int(s)) ** 2 for c, s in zip(v, x.sum(axis=0))) for v in x]
    assert {(r["vec_id"], int(r["deviation"]), r["n"]) for r in rows} == {(i, d, len(x)) for i, d in enumerate(exact)}
    share = {r["component"]: r["explained"] for r in rows}
    assert np.allclose([share[k + 1] for k in range(kept)], values[::-1][:kept] / values.sum())


def test_whitening_without_variance(spark):
    schema = "vec_id long, embedding array<double>"
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, None)], schema)).collect() == []
    flat = whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 4.0])], schema)).collect()
    assert sorted((r["vec_id"], r["component"], abs(round(r["whitened"], 9))) for r in flat) == [(1, 1, 1.0), (2, 1, 1.0)]


def test_eigenpairs_of_repeated_and_clustered_eigenvalues():
    dice = np.random.default_rng(2)
    turn, _ = np.linalg.qr(dice.standard_normal((50, 50)))
    eigenvalues = np.array([5.0] * 12 + [3 + 1e-14 * k for k in range(15)] + [1e-3 * k for k in range(23)])
    matrix = turn * eigenvalues @ turn.T
    values, found = leading_eigenpairs(matrix, 32)
    assert np.allclose(values, np.sort(eigenvalues)[::-1][:32], atol=1e-13)
    assert np.abs(matrix @ found - found * values).max() < 1e-13 and np.abs(found.T @ found - np.eye(32)).max() < 1e-13


def test_empty_tables(spark):
    empty = frame(spark, {})
    assert similar_documents(empty).collect() == [] and resample_towards(empty, empty).collect() == []
    assert whiten(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []
