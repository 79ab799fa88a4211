"""The corpus pipeline over a small table with nulls, copies and repeated rows."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Made-up documents: clean ones, near copies, one with a benchmark passage, and odd rows."""
    dice = random.Random(11)
    clean = [" ".join("".join(dice.choice(["ka", "lo", "mi", "tu", "re", "sa"]) for _ in range(3)) for _ in range(60)) for _ in range(40)]
    rows = [(i, f"{t}\nkalo {i}", "aa", "s", None) for i, t in enumerate(clean)]
    rows += [(100, clean[0], "aa", "s", 5), (101, f"{clean[1]}\nsomething else that is new here", "aa", "s", None),
             (102, "kalo mitu " + " ".join(f"b{i}" for i in range(12)), "aa", None, None), (103, "?? 12", None, "s", None),
             (104, None, None, None, None), (105, "mitu", "aa", "s", 4), (105, "mitu", "aa", "s", 4), (None, "kalomi sare", None, None, 11)]
    path = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, " ".join(f"B{i}" for i in range(12)))], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_each_stage_keeps_columns_and_clean_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        kept[name] = sorted(r["doc_id"] if r["doc_id"] is not None else -1 for r in docs.select("doc_id").collect())
        if name != corpus_pipeline.STAGES[-1][0]:
            assert [f.simpleString() for f in docs.schema] == SCHEMA.replace("long", "bigint").replace(" ", ":").replace(",:", ",").split(",")
            docs = docs.checkpoint()
    everything = [-1, *range(40), 100, 101, 102, 103, 104, 105, 105]
    assert kept["language ID"] == [i for i in everything if i not in (103, 104)]
    assert kept["line dedup"] == [i for i in everything if i not in (100, 103, 104)]
    assert set(kept["SimHash near-dedup"]) >= {*range(40), 101, 105}
    assert set(kept["benchmark decontamination"]) == set(kept["SimHash near-dedup"]) - {102}
    assert kept["SentencePiece encoding"] == kept["benchmark decontamination"]


def test_cut_documents_have_their_new_text_and_length(spark, folder):
    docs = corpus_pipeline.drop_repeated_lines(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder)
    row = docs.filter("doc_id = 101").first()
    assert (row["text"], row["n_chars"]) == ("something else that is new here", 31)


def test_cut_rows_keep_their_own_text_and_emptied_ones_go(spark, folder):
    rows = [(1, "one line of words", "aa", 0), (2, " \n\nOne line of words\n\t\r", "aa", 0), (3, "\n", "aa", 0),
            (4, "one line of words\nfirst text", "aa", 1), (4, "one line of words\nsecond, another one", "aa", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lines string, gone_id int")
    kept = corpus_pipeline.drop_repeated_lines(spark, docs, folder).collect()
    assert sorted(tuple(r) for r in kept) == [(1, "one line of words", "aa", 0), (3, "\n", "aa", 0), (4, "first text", "aa", 1), (4, "second, another one", "aa", 2)]


def test_each_text_is_cut_once_though_rows_are_filtered_by_the_result(spark, folder):
    docs = corpus_pipeline.drop_repeated_lines(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder)
    plan = docs._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_texts_with_letters_stay_if_no_language_is_given(spark, folder):
    texts = ["some words", "日本", "12 ?!", None, "", "1 é"]
    docs = spark.createDataFrame([(i, t, None, "s", None) for i, t in enumerate(texts)], SCHEMA)
    assert sorted(r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, docs, folder).collect()) == [0, 1, 5]


def test_short_benchmark_items_drop_only_documents_they_make_up(spark, tmp_path):
    """Made-up benchmark items of one, two and ten words."""
    passage = " ".join(f"b{i}" for i in range(10))
    spark.createDataFrame([(1, "the"), (2, "Blue whale"), (3, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = ["the sea is wide", "the blue whale sings at night", "the answer: blue whale, blue whale", f"long ago {passage} " + "x " * 50, "The"]
    docs = spark.createDataFrame([(i, t, "aa", "s", None) for i, t in enumerate(texts)], SCHEMA)
    kept = corpus_pipeline.decontaminate(spark, docs, str(tmp_path)).collect()
    assert sorted(r["doc_id"] for r in kept) == [0, 1]


def test_run_writes_every_stage(spark, folder):
    result = corpus_pipeline.run(spark, folder)
    assert result.filter("restored").count() == result.count() > 40


@pytest.mark.parametrize("number", range(5))
def test_stages_take_an_empty_table(spark, folder, number):
    empty = spark.createDataFrame([], SCHEMA)
    assert corpus_pipeline.STAGES[number][1](spark, empty, folder).count() == 0
