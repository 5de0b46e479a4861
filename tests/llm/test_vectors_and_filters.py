"""Byte-level encoding, whitening and the filter audit, on small made-up rows."""

import base64
import os
import random
import re
from itertools import permutations

import numpy as np
import tiktoken
from pyspark.sql import functions as F

from campanile.llm.byte_level import RANKS_FILE, SPLIT_PATTERN, encode_byte_level, load_byte_tokenizer
from campanile.llm.filter_audit import audit_filters, document_failures, merge, run_audit_filters, union_sizes
from campanile.llm.whitening import cross_products, fit_whitening, usable_vectors, whiten, whiten_embeddings


def _tiktoken():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    return tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_byte_level_ids_equal_tiktoken(spark):
    random.seed(3)
    texts = [None, "", " ", "  a", "\0 a\0", "a\n b  c \n", "I'll they've", "<|endoftext|>", "a" * 70000, "ß中文🙂 " * 9000, "===" * 50]
    texts += ["".join(random.choices("aabeht ' sSΣİé\x1c\x85  中1٣½🙂-_.,!\n\t\0", k=random.randint(0, 60))) for _ in range(600)]
    docs = spark.createDataFrame([(i, t, "x", 1.5) for i, t in enumerate(texts + texts[:20])],
                                 "doc_id long, text string, tokens string, `a.b` double")
    known = _tiktoken()
    rows = encode_byte_level(docs, load_byte_tokenizer(), offsets=True, decode=True).collect()
    assert len(rows) == len(texts) + 20 and all(r["a.b"] == 1.5 for r in rows)
    for row in rows:
        text = row.text or ""
        assert row.tokens == known.encode_ordinary(text) and row.n_tokens == len(row.tokens)
        assert bytes(row.decoded) == text.encode()
        # Tokens cover the text without gaps; one that is whole characters spells its own place.
        assert [*row.starts[:1], *row.ends[-1:]] == ([0, len(text)] if text else [])
        for token, a, b in list(zip(row.tokens, row.starts, row.ends))[:200]:
            piece = known.decode_single_token_bytes(token)
            assert piece in text[a:b].encode()
    assert encode_byte_level(docs.limit(0), load_byte_tokenizer()).count() == 0


def test_split_characters(spark):
    own = load_byte_tokenizer()
    text = "a🙂b中"
    ids = own.encode([text])[0]
    starts, ends = own.offsets(text, ids)
    assert len(ids) > len(text) and list(zip(starts, ends))[1:3] == [(1, 2), (1, 2)]
    assert "".join(own.decode_parts([ids[k:k + 1] for k in range(len(ids))])) == text
    assert own.decode_parts([ids[:2]]) == ["a�"]
    row = encode_byte_level(spark.createDataFrame([(text,)], "text string"), own).first()
    assert row.split_chars == sum(len(own.encode([c])[0]) > 1 for c in text)


def test_bit_planes_give_exact_cross_products():
    rng = np.random.default_rng(1)
    for rows, top in ((1, 5), (63, 1), (200, 2000), (130, 2 ** 30)):
        x = rng.integers(-top, top + 1, (rows, 5)) * np.array([1, 1, 0, 1, 1]) + 7
        exact = x.astype(object).T @ x.astype(object)
        assert (cross_products(x) == np.triu(exact)).all()


def test_whitening_equals_numpy(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(400, 12)) * np.arange(1, 13) / 10).astype(np.float32)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(900, None, "x"), (901, [None] * 12, "x"), (902, [float("nan")] * 12, "x"), (903, [float("-inf")] + [0.0] * 11, None),
           (904, [], None), (905, [1.0, 2.0], None), (None, rows[0][1], None), (1, rows[1][1], None)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, whitened string")
    got = whiten_embeddings(df).collect()
    used = np.floor(1024 * np.vstack([vectors, vectors[:2]]).astype(float)).astype(np.int64) + 100_000
    n, sums = len(used), used.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(used.T, bias=True))
    expected = np.abs((used - sums / n) @ directions[:, ::-1][:, :8] / np.sqrt(values[::-1][:8]))
    deviation = ((n * used - sums) ** 2).sum(axis=1)
    assert len(got) == 8 * n and {r.n for r in got} == {n} and max(r.identity_error for r in got) < 1e-9
    for r in got:
        if r.vec_id is not None and r.vec_id != 1:
            assert abs(abs(r.whitened) - expected[r.vec_id, r.component - 1]) < 1e-9 and int(r.deviation) == deviation[r.vec_id]
            assert abs(r.explained - values[::-1][r.component - 1] / values.sum()) < 1e-12


def test_whitening_without_variance(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert whiten_embeddings(df).count() == whiten_embeddings(df.limit(0)).count() == 0
    line = spark.createDataFrame([(1, [1.0, 2.0]), (2, [2.0, 4.0]), (3, [1e30, 2e30])], "vec_id long, embedding array<double>")
    assert {r.component for r in whiten_embeddings(line).collect()} == {1}  # the last row counts as (1e6, 1e6)
    usable, dims = usable_vectors(line.where("vec_id < 3"), "embedding")
    assert [len(r.whitened) for r in whiten(usable, fit_whitening(usable, dims)).collect()] == [1, 1]


def test_galloping_unions():
    rng = np.random.default_rng(4)
    lists = [np.unique(rng.integers(0, 300, n)) for n in (0, 3, 200, 80, 500)]
    assert merge(lists[1], lists[2]).tolist() == sorted({*lists[1].tolist(), *lists[2].tolist()})
    assert union_sizes(lists) == [len(set().union(*(lists[k].tolist() for k in range(5) if s >> k & 1))) for s in range(32)]


def _applied(rows: list[dict], names: str) -> set[tuple]:
    """Apply the filters one after another, in every order."""
    found = []
    for part in {r["part"] for r in rows}:
        own, total = [r for r in rows if r["part"] == part], dict.fromkeys(names, 0)
        for order in permutations(names):
            left = own
            for step, f in enumerate(order, 1):
                gone, left = [r for r in left if r[f]], [r for r in left if not r[f]]
                total[f] += len(gone)
                found.append([part, "".join(order), step, len(left), len(gone), sum(r[f] for r in own) - len(gone),
                              sum(r[f] and sum(r[g] for g in names) == 1 for r in own),
                              sum(r["good"] for r in gone), sum(r["toxic"] for r in gone)])
        for row in found:
            if row[0] == part:
                row.append(total[row[1][row[2] - 1]])
    return set(map(tuple, found))


def test_filter_audit_equals_applying_the_filters(spark):
    rng = np.random.default_rng(6)
    rows = [{"key": int(k) if k else None, "part": str(p), "good": bool(g), "toxic": bool(t), **dict(zip("ABC", map(bool, f)))}
            for k, p, g, t, *f in rng.integers(0, 3, (400, 7)) // np.array([1, 1, 2, 2, 1, 2, 2])]
    df = spark.createDataFrame(rows, "key long, part string, good boolean, toxic boolean, A boolean, B boolean, C boolean")
    df = df.withColumn("part", F.when(F.col("part") != "0", F.col("part")))
    for r in rows:
        r["part"] = r["part"].replace("0", "")
    got = audit_filters(df, {f: F.col(f) for f in "ABC"}, "key", "part", {"good": F.col("good"), "toxic": F.col("toxic")})
    assert {tuple(r) for r in got.collect()} == _applied(rows, "ABC")
    assert audit_filters(df.limit(0), {"A": F.col("A")}, "key", "part").count() == 0


def test_document_filters(spark):
    long = " ".join(f"w{k}" for k in range(100))
    texts = [(1, long), (2, long), (2, long), (3, None), (4, " \n"), (5, ""), (6, "a a a a b"), (7, "AB" + "c" * 18), (8, "ABc" + "d" * 17),
             (9, long + " |"), (None, long), (10, "\x0bx " * 5000)]
    docs = spark.createDataFrame([(i, t, None, 3) for i, t in texts], "doc_id long, text string, lang string, short int")
    got = {(r.doc_id, r.short, r.repetitive, r.shouting, r.symbols, r.copied) for r in document_failures(docs).collect()}
    first = {}
    for i, t in texts:
        first[t or ""] = min(first.get(t or "", 99), i or 99)
    for i, t in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        assert (i, len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", t or "")) > 10 * len(t or ""),
                "|" in (t or ""), i is not None and i > first[t or ""]) in got
    assert len(got) == len(texts) - 1


def test_filter_audit_of_the_documents(spark, sf0001):
    docs, got = spark.read.parquet(f"{sf0001}/documents.parquet"), run_audit_filters(spark, sf0001)
    last = got.where("step = 5 and filter_order = 'ABCDE'").agg(F.sum("kept"), F.sum("removed"), F.sum("redundant")).first()
    assert got.count() == 600 * docs.select(F.coalesce("lang", F.lit(""))).distinct().count()
    assert last[1] + last[2] == docs.count() - docs.select(F.coalesce("text", F.lit(""))).distinct().count()
