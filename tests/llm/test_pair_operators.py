"""Small made-up texts for the operators that compare documents."""

import duckdb
import numpy as np
import pytest

from campanile.llm import near_duplicates as near
from campanile.llm.components import connected_components
from campanile.llm.contamination import drop_leaking, find_leaks
from campanile.llm.exact_duplicates import exact_duplicates
from campanile.llm.exact_duplicates_sql import EXACT_DUPLICATES_SQL
from campanile.llm.near_duplicates import near_duplicates

DOCS = "doc_id long, text string, keys string"


def _made_up_texts(seed: int = 3) -> list[str]:
    random = np.random.default_rng(seed)
    words = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(40):
        base = list(random.choice(words, random.integers(1, 120)))
        texts.append(" ".join(base))
        for _ in range(random.integers(0, 4)):
            copy = list(base)
            for k in random.integers(0, len(copy), random.integers(0, 4)):
                copy[k] = random.choice(words)
            texts.append("\n".join(copy))
    return texts + ["", "  ", "one", "ONE", "one two", "x " * 30_000]


def _grouped(texts: list[str], n: int, percent: int) -> list[int]:
    sets = []
    for text in texts:
        w = text.lower().split()
        sets.append({tuple(w[k:k + n]) for k in range(max(len(w) - n + 1, 1))} if w else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return group


@pytest.mark.parametrize("words,threshold", [(3, 0.9), (5, 0.8), (1, 0.5)])
def test_near_duplicates_equal_brute_force(spark, words, threshold):
    texts = _made_up_texts()
    docs = spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)], DOCS).repartition(5)
    got = sorted(map(tuple, near_duplicates(docs, words, threshold).select("doc_id", "component_id").collect()))
    assert got == list(enumerate(_grouped(texts, words, round(threshold * 100))))


def test_large_clusters_need_few_comparisons(spark, monkeypatch):
    monkeypatch.setattr(near, "TILE_DOCS", 20)
    dealt = {}
    write = near.materialize

    def counted(rows, path):
        table = write(rows, path)
        if {"lo", "hi"} <= set(table.columns):
            dealt[path] = table.count()
        return table

    monkeypatch.setattr(near, "materialize", counted)
    random = np.random.default_rng(5)
    base = [f"w{i}" for i in range(200)]
    texts = []
    for i in range(300):  # made-up copies that differ in one word each, and some that are linked through others only
        copy = list(base)
        copy[random.integers(0, 200)] = f"new{i}"
        texts.append(" ".join(copy))
    texts += [" ".join([*(f"x{j}" for j in range(4 * i)), *base[4 * i:]]) for i in range(1, 12)]
    docs = spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)], DOCS)
    got = sorted(map(tuple, near_duplicates(docs, 3, 0.9).select("doc_id", "component_id").collect()))
    assert got == list(enumerate(_grouped(texts, 3, 90)))
    assert 0 < sum(dealt.values()) < 5 * len(texts)


def test_a_common_passage_makes_no_candidates(spark):
    passage = " ".join(f"common{i}" for i in range(30))  # made-up
    docs = spark.createDataFrame([(i, f"{passage} " + " ".join(f"own{i}x{j}" for j in range(150)), "") for i in range(200)], DOCS)
    common = near.common_groups(docs, 5, 0.8, 200)
    assert near.candidate_links(docs, 5, 0.8, common).where("a <> b").count() == 0


def test_pair_operators_accept_odd_rows(spark):
    rows = [(None, "a b c", None), (2, "a b c", None), (2, "a b c", None), (3, None, "x"), (4, "", "x")]
    docs = spark.createDataFrame(rows, DOCS)
    assert {r.component_id for r in near_duplicates(docs).where("doc_id = 2").collect()} == {2}
    kept = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_duplicates(docs).collect()}
    assert kept == {(None, 2, 3, False), (2, 2, 3, True), (3, 3, 2, True), (4, 3, 2, False)}
    for empty in (near_duplicates(docs.limit(0)), exact_duplicates(docs.limit(0))):
        assert empty.count() == 0


def test_components_of_a_long_path(spark):
    links = spark.range(60).selectExpr("id + 1 as a", "id as b").union(spark.sql("select 100L, 100L"))
    assert {tuple(r) for r in connected_components(links).collect()} == {(i, 0) for i in range(61)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_exact_duplicates_match_sql(spark, data_root, folder):
    path = f"{data_root}/{folder}/documents.parquet"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{path}'")
    got = exact_duplicates(spark.read.parquet(path)).collect()
    assert sorted(map(tuple, got)) == sorted(con.execute(EXACT_DUPLICATES_SQL).fetchall())


def test_leaks_need_question_and_answer(spark):
    # Made-up quiz items.
    question = "which invented river flows through the seven imaginary towns of upper lorvania"
    items = spark.createDataFrame([(1, question, "the quill"), (2, question, "the fern"), (3, None, None), (4, "", "")],
                                  "item_id long, question string, answer string")
    filler = " ".join(f"filler{i}" for i in range(300))
    docs = spark.createDataFrame([(1, f"{filler} {question.upper()}? The Quill! {filler}", ""), (2, question[:40], ""),
                                  (3, None, ""), (4, filler, "")], DOCS)
    assert [(r.doc_id, r.item_id) for r in find_leaks(docs, items).collect()] == [(1, 1)]
    kept = drop_leaking(docs, items)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 3, 4]
    assert find_leaks(docs, items.limit(0)).count() == 0
