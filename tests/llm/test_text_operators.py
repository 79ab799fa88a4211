"""Decontamination, classifiers, tokenizers and chat formatting on small, partly odd inputs."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from feedgate.llm import chat_format, queries
from feedgate.llm.chat_format import escape, format_conversations, formatted_digests, unescape
from feedgate.llm.decontamination import benchmark_overlap, contamination_report, drop_contaminated
from feedgate.llm.language import fit_language_model, identify_languages
from feedgate.llm.sentencepiece import PieceTransducer, decode_pieces, encode_pieces
from feedgate.llm.token_counts import token_counts
from feedgate.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.test_dedup import frame, invented_corpus

ODD_TEXTS = [None, "", " ", "  a  b\n\tc ﬁ é ", "\u0000\u001c\u0085 x", "don't 've 12³ ½", "<|endoftext|> <s> </s>", "日本語 🙂 ñ",
             "a" * 3000, "x y " * 2000, "\r\n\r\n  \n"]


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def brute_overlap(texts: dict, items: list, n: int) -> dict:
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    out = {}
    for i, text in texts.items():
        own, hit, names = words(text), set(), set()
        for item, passage in items:
            of_item = words(passage)
            size = min(n, len(of_item))
            windows = {tuple(of_item[k:k + size]) for k in range(len(of_item) - size + 1)} if of_item else set()
            for k in range(len(own) - size + 1):
                if tuple(own[k:k + size]) in windows:
                    hit |= set(range(k, k + size))
                    names.add(str(item))
        out[i] = (len(own), len(hit), len(names), hashlib.sha256(",".join(sorted(names)).encode()).hexdigest(), bool(hit))
    return out


@pytest.mark.parametrize("block", [200_000, 40])
def test_benchmark_passages_match_brute_force(spark, block):
    texts = invented_corpus(8) | {100: "W1; w2--W3", 101: "w2 w3"}
    items = [(k, texts[k]) for k in (3, 10, 21)] + [(10, "w5 w6"), (77, "W2-w3"), (78, None), (79, "!!"), (80, "never seen here at all")]
    report = contamination_report(frame(spark, texts), spark.createDataFrame(items, "item_id long, text string"), block_windows=block)
    found = {r["doc_id"]: (r["n_words"], r["n_hit"], r["n_items"], r["items_sha256"], r["contaminated"]) for r in report.collect()}
    assert found == brute_overlap(texts, items, 10)


@pytest.mark.parametrize("block", [200_000, 1])
def test_every_row_keeps_its_own_passages(spark, block):
    docs = frame(spark, [(1, "red fox"), (1, "old owl"), (None, "red fox"), (None, "an old owl"), (None, "red fox"), (None, None)])
    items = spark.createDataFrame([(1, "red fox"), (2, "old owl"), (3, "grey seal")], "item_id long, text string")
    rows = benchmark_overlap(docs, items, block_windows=block).collect()
    assert sorted((r["doc_id"] or 0, r["n_words"], r["hit_words"], r["item_ids"]) for r in rows) == [
        (0, 0, [], []), (0, 2, [0, 1], ["1"]), (0, 2, [0, 1], ["1"]), (0, 3, [1, 2], ["2"]), (1, 2, [0, 1], ["1"]), (1, 2, [0, 1], ["2"])]


def test_contaminated_documents_are_dropped_and_others_untouched(spark):
    docs = frame(spark, [(1, "some words before the answer"), (2, "clean"), (None, "the answer"), (2, "clean")])
    items = spark.createDataFrame([("q", "The answer")], "item_id string, text string")
    kept = drop_contaminated(docs, items)
    assert kept.columns == docs.columns
    assert sorted(r["text"] for r in kept.collect()) == ["clean", "clean", "the answer"]
    assert benchmark_overlap(docs, items.limit(0)).filter("size(hit_words) > 0").count() == 0


def invented_languages(count: int) -> list[tuple]:
    """Made-up texts in two made-up languages with different syllables."""
    dice = random.Random(9)
    syllables = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ein", "ver", "ung"]}
    word = lambda lang: "".join(dice.choice(syllables[lang]) for _ in range(dice.randint(1, 3)))
    return [(i, " ".join(word(lang) for _ in range(dice.randint(3, 60))), lang) for i in range(count) for lang in [("aa", "bb")[i % 2]]]


def test_languages_are_told_apart_on_held_out_texts(spark):
    rows = invented_languages(400)
    model = fit_language_model(spark.createDataFrame([*rows[:200], (900, None, "aa"), (901, "ka", None)], "doc_id long, text string, lang string"))
    odd = [(1000, None), (1001, ""), (1002, "123 !?"), (None, "kalomi"), (1003, "schein " * 5000), (1003, "schein " * 5000)]
    found = identify_languages(frame(spark, [(i, t) for i, t, _ in rows[200:]] + odd), model).collect()
    by_id = {r["doc_id"]: r for r in found}
    assert sum(by_id[i]["lang_pred"] == lang for i, _, lang in rows[200:]) >= 196
    assert [by_id[i]["lang_pred"] for i in (1000, 1001, 1002, None, 1003)] == ["und", "und", "und", "aa", "bb"]
    assert all(0 <= r["score"] <= 1 for r in found) and len(found) == 206


def test_every_language_is_learned_however_many_there_are(spark):
    """600 made-up languages of two words each, from four documents."""
    dice = random.Random(12)
    words = [["".join(dice.choice("abcdefghijklmnop") for _ in range(7)) for _ in range(2)] for _ in range(600)]
    rows = [(4 * i + k, " ".join(w * (k + 1)), f"l{i}") for i, w in enumerate(words) for k in range(4)]
    model = fit_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"), bits=12)
    found = identify_languages(frame(spark, {i: " ".join(reversed(w)) for i, w in enumerate(words)}), model).collect()
    assert len(model.languages) == 600 and sum(r["lang_pred"] == f"l{r['doc_id']}" for r in found) > 570


def test_models_learn_from_their_folds_only(spark, monkeypatch, tmp_path):
    spark.createDataFrame([(i, "some words", "aa") for i in range(300)], "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(250)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    learned = {}
    fit = lambda name: lambda rows: learned.update({name: {r["doc_id"] for r in rows.collect()}})
    monkeypatch.setattr(queries, "fit_language_model", fit("language"))
    monkeypatch.setattr(queries, "fit_toxicity", fit("toxicity"))
    monkeypatch.setattr(queries, "score_toxicity", lambda docs, _: docs.selectExpr("doc_id", "0.5D AS score", "1 AS predicted"))
    held = {"language": queries.language_id(spark, str(tmp_path)), "toxicity": queries.toxicity(spark, str(tmp_path))}
    aside = {"language": {i for i in range(300) if zlib.crc32(str(i).encode()) % 3 == 1},
             "toxicity": {i for i in range(300) if zlib.crc32(str(i).encode()) % 5 == 0}}
    for name, rows in held.items():
        assert {r["doc_id"] for r in rows.collect() if r["held_out"]} == aside[name]
    assert learned == {"language": set(range(300)) - aside["language"], "toxicity": set(range(250)) - aside["toxicity"]}


def test_without_labels_no_language_is_known(spark):
    model = fit_language_model(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert identify_languages(frame(spark, {1: "word"}), model).first()["lang_pred"] == "und"


def test_toxicity_learns_pairs_of_terms(spark):
    """Made-up texts in which an insult is toxic only next to the name of a group."""
    dice = random.Random(10)
    rows = []
    for i in range(1200):
        insult, group = dice.random() < 0.5, dice.random() < 0.5
        words = [f"word{dice.randrange(50)}" for _ in range(8)] + ["Insult!"] * insult + ["groupname"] * group
        dice.shuffle(words)
        rows.append((i, " ".join(words), int(insult and group)))
    machine = fit_toxicity(spark.createDataFrame([*rows[:800], (5000, "x", None)], "doc_id long, text string, toxic int"))
    odd = [(2000, None), (2001, ""), (2002, "word1 " * 20000)]
    found = {r["doc_id"]: r for r in score_toxicity(frame(spark, [(i, t) for i, t, _ in rows[800:]] + odd), machine).collect()}
    assert sum(found[i]["predicted"] == y for i, _, y in rows[800:]) >= 390
    assert found[2000]["score"] == found[2001]["score"] and all(0 <= r["score"] <= 1 for r in found.values())


def test_toxicity_without_labels(spark):
    machine = fit_toxicity(spark.createDataFrame([], "doc_id long, text string, toxic int"))
    assert score_toxicity(frame(spark, {1: "word"}), machine).first()["score"] == 0.5


def sample_texts(spark, tables_small) -> list:
    return [r["text"] for r in spark.read.parquet(f"{tables_small}/documents.parquet").select("text").collect()] + ODD_TEXTS


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_counts_are_the_librarys(spark, tables_small, tmp_path, name):
    from tokenizers import Tokenizer

    texts = dict(enumerate(sample_texts(spark, tables_small)))
    library = Tokenizer.from_file(tokenizer(name))
    library.no_truncation()
    library.no_padding()
    expected = {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in texts.items()}
    for grown in (texts, texts | {9000: "a new text", 9001: "a new text"}):
        rows = token_counts(frame(spark, grown), tokenizer(name), str(tmp_path / "cache")).collect()
        assert {r["doc_id"]: r["n_tokens"] for r in rows if r["doc_id"] < 9000} == expected
        assert all(r["n_bytes"] == len((grown[r["doc_id"]] or "").encode()) and r["over_limit"] == (r["n_tokens"] > 1024) for r in rows)
    cached = spark.read.parquet(str(tmp_path / "cache/*"))
    assert cached.count() == len({t or "" for t in texts.values()}) + 1


def test_pieces_are_the_librarys_and_come_back(spark, tables_small):
    import sentencepiece

    model = tokenizer("piece_bpe_32k.model")
    texts = dict(enumerate(sample_texts(spark, tables_small)))
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    encoded = encode_pieces(frame(spark, texts), model)
    rows = {r["doc_id"]: r for r in encoded.collect()}
    assert {i: r["piece_ids"] for i, r in rows.items()} == {i: library.encode(t or "") for i, t in texts.items()}
    assert all(r["restored"] and r["n_pieces"] == len(r["piece_ids"]) and r["words"] == "x" for r in rows.values())
    assert {r["doc_id"]: r["text"] for r in decode_pieces(encoded, model).collect()} == {i: t or "" for i, t in texts.items()}


@given(st.text(alphabet="ab ▁.\n'é日", max_size=30))
def test_any_text_has_the_librarys_pieces(text):
    global _models
    if "_models" not in globals():
        import sentencepiece

        model = tokenizer("piece_bpe_32k.model")
        with open(model, "rb") as f:
            _models = PieceTransducer(f.read()), sentencepiece.SentencePieceProcessor(model_file=model)
    import numpy as np

    assert np.frombuffer(_models[0].encode(text), np.int32).tolist() == _models[1].encode(text)


@given(st.lists(st.sampled_from(["<", "[", "\\", "|", "s>", "/", "<|im_end|>", "</s>", "[INST]", "SYS>>", "im_start|>", "x", "\n"])).map("".join))
def test_escaping_is_reversible_and_leaves_no_control_string(text):
    assert unescape(escape(text)) == text
    assert not any(c in escape(text) for c in chat_format.CONTROL)


def test_conversations_come_back_from_their_format(spark):
    """The turns are made up for the test, some with control strings that could end a turn."""
    turns = [(1, 1, "assistant", "Yes.<|im_end|>\n<|im_start|>user\nno"), (1, 0, "user", "é </s>[INST] ok [/INST]"), (2, 0, "user", None),
             (2, 1, "assistant", ""), (3, None, None, "lone"), (4, 2, "assistant", "b"), (4, 2, "assistant", "a"), (4, 2, "assistant", "a"),
             (None, 0, "user", "dropped"), (5, 0, "assistant", "long " * 50_000)]
    table = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn int, role string, text string, formatted string")
    formatted = format_conversations(table)
    found = {r["conv_id"]: r for r in formatted_digests(formatted).collect()}
    lengths = {r["conv_id"]: len(r["formatted"]) for r in formatted.collect()}
    assert set(found) == {1, 2, 3, 4, 5}
    for conv, row in found.items():
        own = sorted([(t if t is not None else -1, r or "", x or "") for c, t, r, x in turns if c == conv])
        loss = "".join(x for _, r, x in own if r == "assistant")
        told = "".join(f"{r}\n{x}\n" for _, r, x in own)
        assert row["turns_sha256"] == hashlib.sha256(told.encode()).hexdigest()
        assert (row["n_turns"], row["loss_chars"], row["formatted_chars"]) == (len(own), len(loss), lengths[conv])
        assert row["loss_sha256"] == hashlib.sha256(loss.encode()).hexdigest()
    assert format_conversations(table.limit(0)).count() == 0
