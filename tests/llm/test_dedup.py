"""The deduplication operators against brute force over small, partly odd corpora."""

from __future__ import annotations

import hashlib
import random

import pytest
import xxhash

from feedgate.llm import exact_dedup, line_dedup, simhash, substring_dedup
from feedgate.llm.components import connected_components
from feedgate.llm.exact_dedup import RadixTrie, exact_duplicates
from feedgate.llm.line_dedup import remove_repeated_lines
from feedgate.llm.simhash import near_duplicates
from feedgate.llm.substring_dedup import remove_repeated_passages

SCHEMA = "doc_id long, text string, words string, minimiser int, lines string, label string"


def frame(spark, texts: dict):
    """Documents with extra columns whose names the operators use themselves."""
    rows = [(i, t, "x", 1, None, "y") for i, t in (texts.items() if isinstance(texts, dict) else texts)]
    return spark.createDataFrame(rows, SCHEMA)


def invented_corpus(seed: int, docs: int = 60) -> dict:
    """Documents of made-up words that share passages of various lengths."""
    dice = random.Random(seed)
    words = [f"w{i}" for i in range(40)] + ["é", "日本", "The,"]
    passages = [[dice.choice(words) for _ in range(dice.randint(10, 40))] for _ in range(6)]
    texts = {}
    for i in range(docs):
        parts = []
        for _ in range(dice.randint(0, 4)):
            parts += dice.choice(passages) if dice.random() < 0.5 else [dice.choice(words) for _ in range(dice.randint(0, 30))]
        texts[i * 7 % docs] = dice.choice([" ", "\n", "\t "]).join(parts)
    return texts | {docs: None, docs + 1: "", docs + 2: " \n ", docs + 3: "a " * 3000, docs + 4: "a " * 50, docs + 5: "one"}


def brute_passages(texts: dict, window: int) -> dict:
    words = {i: (t or "").encode().split() for i, t in texts.items()}
    first: dict = {}
    for i in sorted(words):
        for k in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][k:k + window]), i)
    out = {}
    for i, own in words.items():
        gone = {k + j for k in range(len(own) - window + 1) if first[tuple(own[k:k + window])] < i for j in range(window)}
        kept = b" ".join(w for k, w in enumerate(own) if k not in gone)
        out[i] = (len(own), len(gone), hashlib.sha256(kept).hexdigest())
    return out


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize("hot_slices", [1, 100])
def test_passages_match_brute_force(spark, monkeypatch, seed, hot_slices):
    monkeypatch.setattr(substring_dedup, "HOT_SLICES", hot_slices)
    texts = invented_corpus(seed)
    rows = remove_repeated_passages(frame(spark, texts)).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_sha256"]) for r in rows} == brute_passages(texts, 13)


def test_equal_window_hashes_are_told_apart(monkeypatch):
    import numpy as np

    monkeypatch.setattr(substring_dedup, "gram_hashes", lambda h, n: np.zeros(max(0, len(h) - n + 1), np.uint64))
    words = b"a b c a b d a b c".split()
    gone = substring_dedup.repeated_windows(words, np.array([0, 3, 6]), np.array([1, 2, 3]), 3)
    assert gone.tolist() == [False, False, True]


def test_repeated_rows_and_missing_ids_keep_their_passages(spark):
    text = " ".join(f"v{i}" for i in range(20))
    rows = remove_repeated_passages(frame(spark, [(None, text), (5, text), (5, text), (9, text)])).collect()
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in rows) == [(0, 0), (5, 0), (5, 0), (9, 20)]


def brute_lines(texts: dict, similarity: float, min_words: int = 1) -> dict:
    lines = [(i, k, frozenset(x.lower().split())) for i in sorted(texts) for k, x in enumerate((texts[i] or "").encode().split(b"\n"))
             if len(x.split()) >= min_words]
    gone: dict = {i: [] for i in texts}
    for at, (i, k, own) in enumerate(lines):
        if any(len(own & other) >= similarity * len(own | other) - 1e-9 for _, _, other in lines[:at]):
            gone[i].append(k)
    return gone


@pytest.mark.parametrize("seed", [3, 4])
@pytest.mark.parametrize("options", [{}, {"min_words": 5}])
@pytest.mark.parametrize("crowd", [2, 4096])
def test_lines_match_brute_force(spark, monkeypatch, seed, options, crowd):
    monkeypatch.setattr(line_dedup, "CROWD", crowd)
    dice = random.Random(seed)
    base = [[f"t{int(dice.paretovariate(0.6)) % 500}" for _ in range(dice.randint(1, 30))] for _ in range(40)]
    base += [[f"t{k}" for k in range(n)] for n in range(1, 7)]
    texts = {}
    for i in range(60):
        lines = []
        for _ in range(dice.randint(0, 5)):
            line = list(dice.choice(base))
            for _ in range(dice.randint(0, 4)):
                line[dice.randrange(len(line))] = f"t{dice.randrange(500)}"
            lines.append(" ".join(line))
        texts[i] = "\n".join(lines)
    texts |= {60: None, 61: "", 62: "\n\n", 63: "a b c d e " * 2000, 64: "E d c b a", 65: "Read more\nshare", 66: "share\n\nread more"}
    rows = remove_repeated_lines(frame(spark, texts), **options).collect()
    assert {r["doc_id"]: r["removed_lines"] for r in rows} == brute_lines(texts, 0.8, **options)
    for r in rows:
        lines = (texts[r["doc_id"]] or "").split("\n")
        assert r["kept_text"] == "\n".join(x for k, x in enumerate(lines) if k not in r["removed_lines"])


def test_line_copies_and_missing_ids(spark):
    line = "one two three four five"
    rows = remove_repeated_lines(frame(spark, [(None, line), (2, line), (2, line), (3, f"new\n{line}")])).collect()
    assert sorted((r["doc_id"] or 0, r["kept_text"]) for r in rows) == [(0, line), (2, line), (2, line), (3, "new")]
    rows = remove_repeated_lines(frame(spark, [(2, f"{line} six"), (2, f"{line} six"), (4, line), (4, line)])).collect()
    assert sorted((r["doc_id"], r["kept_text"]) for r in rows) == [(2, f"{line} six"), (2, f"{line} six"), (4, ""), (4, "")]


def test_similar_sets_after_each_other():
    lines = [" ".join(map(str, numbers)).encode() for numbers in (range(10), range(1, 11), range(50, 60), range(10), range(2, 12))]
    assert line_dedup.later_matches(lines, 0.8) == {1, 3, 4}


def test_many_lines_of_one_template(spark):
    template = " ".join(f"word{i}" for i in range(12))
    docs = spark.range(100_000).selectExpr("id AS doc_id", f"concat('{template} number', id) AS text")
    kept = remove_repeated_lines(docs).filter("size(removed_lines) = 0").collect()
    assert [r["doc_id"] for r in kept] == [0]


def test_cut_documents_share_one_shuffle_of_their_rows(spark, capsys, scratch):
    frame(spark, invented_corpus(5)).write.parquet(f"{scratch}/docs")
    fixed = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in fixed}
    for name, value in fixed.items():
        spark.conf.set(name, value)
    try:
        line_dedup.cut_repeated_lines(spark.read.parquet(f"{scratch}/docs")).explain()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    reused = [x for x in capsys.readouterr().out.splitlines() if "ReusedExchange" in x]
    assert any("others#" in x for x in reused)


def test_word_hashes_do_not_depend_on_the_cut_and_tell_words_apart():
    text = " ".join(["a", "b" * 8, "b" * 9, "b" * 1024, "b" * 1023 + "c", "é", "a"] * 30).encode() + b"\n\x0b"
    starts, hashes = line_dedup.hashed_words(text, 5)
    for limit in (1, 17, 5000):
        again = line_dedup.hashed_words(text, 5, limit)
        assert (again[0] == starts).all() and (again[1] == hashes).all()
    assert len(set(hashes.tolist())) == 6 and text[starts[3]:].split()[0] == b"b" * 1024
    assert line_dedup.hashed_words(text, 6)[1][0] != hashes[0]


def brute_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_brute_force(spark):
    dice = random.Random(5)
    base = [[f"s{dice.randrange(900)}" for _ in range(200)] for _ in range(6)]
    texts = {}
    for i in range(90):
        words = list(base[i % 6])
        for _ in range(dice.randint(0, 3)):
            words[dice.randrange(200)] = "changed"
        texts[i] = " ".join(words)
    texts |= {90: None, 91: "", 92: "Two words", 93: "two  words", 94: "x " * 5000}
    prints = {i: brute_fingerprint(t) for i, t in texts.items()}
    smallest = {i: i for i in texts}
    for _ in texts:
        smallest = {i: min(smallest[j] for j in texts if (prints[i] ^ prints[j]).bit_count() <= 2) for i in texts}
    rows = near_duplicates(frame(spark, texts)).collect()
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in rows} == {i: (f"{prints[i]:016x}", smallest[i]) for i in texts}
    assert any(smallest[i] != i and prints[smallest[i]] != prints[i] for i in texts)


def test_no_near_pair_is_lost_in_a_crowd():
    import numpy as np

    dice = np.random.default_rng(1)
    prints = np.uint64(77) ^ (np.uint64(1) << dice.integers(0, 64, 300).astype(np.uint64)) ^ (np.uint64(1) << dice.integers(0, 64, 300).astype(np.uint64))
    found = {(int(a), int(b)) for x, y in simhash.near_pairs(prints, np.zeros(300, int), 2) for a, b in zip(x, y)}
    near = np.bitwise_count(prints[:, None] ^ prints[None]) <= 2
    assert found == {(a, b) for a, b in zip(*np.nonzero(near)) if a < b}


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(7, 7), (300, 200)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 31)} | {i: 100 for i in range(101, 140)} | {300: 200}


def test_exact_copies(spark):
    texts = [(1, "a"), (2, "a"), (3, "b"), (4, None), (5, ""), (6, "a "), (7, "x" * 100_000), (8, "x" * 100_000), (9, "é"), (9, "é"), (None, "a")]
    rows = exact_duplicates(frame(spark, texts)).collect()
    found = sorted((r["doc_id"] or 0, r["keep_id"], r["group_size"], r["kept"]) for r in rows)
    assert found == [(0, 2, 3, False), (1, 2, 3, False), (2, 2, 3, True), (3, 3, 1, True), (4, 5, 2, False), (5, 5, 2, True),
                     (6, 6, 1, True), (7, 8, 2, False), (8, 8, 2, True), (9, 9, 2, True), (9, 9, 2, True)]
    assert next(r for r in rows if r["doc_id"] == 4)["text_sha256"] == hashlib.sha256(b"").hexdigest()


def test_radix_trie_holds_what_was_inserted():
    dice = random.Random(6)
    trie, expected = RadixTrie(), {}
    for i in range(3000):
        key = bytes(dice.choice(b"ab") for _ in range(dice.randint(0, 9)))
        trie.insert(key, i)
        expected[key] = (i, expected.get(key, (0, 0))[1] + 1)
    assert {k: (o, n) for k, o, n in trie.terminals()} == expected


def test_tries_share_beginnings_and_write_out_finished_subtrees():
    trie, taken = RadixTrie(), []
    for i, key in enumerate([b"aab", b"aac", b"aac", b"abc", b"bcd", b"bce"]):
        trie.insert(key, i)
    assert sorted(trie.root.children) == [ord("a"), ord("b")] and trie.root.children[ord("b")].label == b"bc"
    taken = list(trie.take_before(b"bce"))
    assert sorted(taken) == [(b"aab", 0, 1), (b"aac", 2, 2), (b"abc", 3, 1), (b"bcd", 4, 1)]
    assert list(trie.terminals()) == [(b"bce", 5, 1)]


def test_exact_copies_match_brute_force_with_tiny_tries(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "TRIE_BYTES", 20)
    monkeypatch.setattr(exact_dedup, "SHARES", 2)
    dice = random.Random(8)
    texts = {i: "".join(dice.choice("abé") for _ in range(dice.randint(0, 6))) + "tail" * dice.randint(0, 3) for i in range(600)}
    groups: dict = {}
    for i, t in texts.items():
        groups.setdefault(t, []).append(i)
    rows = exact_duplicates(frame(spark, texts).repartition(4)).collect()
    assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in rows} == {
        i: (max(groups[t]), len(groups[t]), max(groups[t]) == i) for i, t in texts.items()}


@pytest.mark.parametrize("operator", [exact_duplicates, near_duplicates, remove_repeated_lines, remove_repeated_passages])
def test_empty_tables(spark, operator):
    assert operator(frame(spark, {})).collect() == []
