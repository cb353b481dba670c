"""Ranked search against scores computed document by document."""

import math
import random
import re

import pytest

from eventfold.llm import ranked_search
from eventfold.llm.ranked_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(docs, items, k):
    found = {i: terms(t) for i, t in docs.items() if terms(t)}
    n, length, best = len(found), sum(map(len, found.values())), {}
    for item, wanted in items.items():
        scores = []
        for i, words in found.items():
            m, score = 50 + 50 * len(words) * n // length, 0
            for t in wanted & set(words):
                df = sum(t in w for w in found.values())
                tf = words.count(t)
                score += math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) * (10**9 * tf // (1000 * tf + 20 * m))
            if score > 0:
                scores.append((-score, i))
        best[item] = [(rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return {i: rows for i, rows in best.items() if rows}


@pytest.mark.parametrize(("block", "shard", "read"), [(5, 300, 3), (1000, 10**6, 512)])
def test_ranking_equals_brute_force(spark, monkeypatch, block, shard, read):
    monkeypatch.setattr(ranked_search, "FIRST_READ", read)
    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)] + ["É", "é", "x\x85y", "İ"]
    spread = [1 / (i + 1) for i in range(len(words))]
    texts = [rng.choice([" ", "-", "_\n"]).join(rng.choices(words, spread, k=rng.choice([1, 4, 30, 200]))).upper() for _ in range(300)]
    texts += texts[:20] + [None, "", "!?", "w59 " * 30_000]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(None, "w1", 0)], "doc_id long, text string, score int")
    rows = [(i, " ".join(rng.choices(words, k=rng.choice([1, 3, 12])))) for i in range(12)] + [(3, "w1 w1"), (20, None), (21, "unknown"), (None, "w1")]
    items = {}
    for i, t in rows:
        if i is not None:
            items[i] = items.get(i, set()) | set(terms(t))
    ranked = rank_documents(docs, spark.createDataFrame(rows, "item_id long, text string"), k=9, block_terms=block, shard_postings=shard)
    got = {}
    for r in ranked.orderBy("item_id", "rank").collect():
        got.setdefault(r.item_id, []).append((r.rank, r.doc_id, r.score))
    assert got == brute_force(dict(enumerate(texts)), items, 9)


def test_ranking_of_nothing(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([("x", "a")], "item_id string, text string")
    assert rank_documents(docs.limit(0), items).count() == 0
    assert rank_documents(docs, items.limit(0)).count() == 0
