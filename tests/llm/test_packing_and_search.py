"""Packing, vector search, URL lists and archive audits against plain computations."""

import math
import random

from pyspark.sql import functions as F

from eventfold.llm.fixity import audit
from eventfold.llm.packing import LENGTHS, pack_pieces, pack_sequences
from eventfold.llm.url_filter import filter_urls
from eventfold.llm.vector_search import top_k


def test_every_unit_is_packed_once_without_overlap(spark):
    rng = random.Random(3)
    sizes = [(i, rng.choice([0, 1, 50, 700, 2048, 5000, 16384, 40000])) for i in range(400)] + [(7, 90), (7, 90), (None, 12), (8, None)]
    rows = pack_sequences(spark.createDataFrame(sizes, "doc_id long, n long"), F.col("n"), group_units=300_000).collect()
    assert sum(r.length for r in rows) == sum(n or 0 for _, n in sizes)
    bins = {}
    for r in rows:
        if r.length:
            assert r.bin_offset + r.length <= r.bin_length and r.bin_length in LENGTHS
            bins.setdefault((r.bin_id, r.bin_length), []).append((r.bin_offset, r.bin_offset + r.length))
        else:
            assert r.bin_id is None
    assert len({b for b, _ in bins}) == len(bins)
    for (_, length), spans in bins.items():
        spans.sort()
        assert all(a[1] == b[0] for a, b in zip(spans, spans[1:]))
        assert length == min(n for n in LENGTHS if n >= spans[-1][1])
    whole = [r for r in rows if r.doc_id is not None and r.doc_id < 5]
    assert {r.doc_id for r in whole} == set(range(5))
    assert pack_sequences(spark.createDataFrame([], "doc_id long, n long"), F.col("n")).count() == 0


def test_texts_can_be_rebuilt_from_the_sequences(spark):
    texts = ["é" * 30_000, "short", "", None, "x" * 2048]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = pack_sequences(docs, F.octet_length("text"), content=F.col("text").cast("binary")).orderBy("doc_id", "start").collect()
    assert all(len(r.content or b"") == r.length for r in rows)
    assert [b"".join(bytes(r.content or b"") for r in rows if r.doc_id == i) for i in range(5)] == [(t or "").encode() for t in texts]


def test_rows_without_an_id_are_packed_in_many_groups(spark):
    docs = spark.range(4000).select(F.lit(None).cast("long").alias("doc_id"), F.lit(1000).alias("n"))
    groups = pack_sequences(docs, F.col("n"), group_units=200_000).groupBy(F.shiftright("bin_id", 32).alias("group")).count()
    assert groups.count() == 20 and groups.agg(F.max("count")).first()[0] < 400


def test_packing_wastes_little():
    rng = random.Random(5)
    sizes = sorted((rng.randint(20, 3000) for _ in range(3000)), reverse=True)
    _, bins = pack_pieces(sizes, list(LENGTHS))
    assert sum(sizes) > 0.98 * sum(bins)


def test_top_k_equals_brute_force(spark):
    rng = random.Random(4)
    rows = [(i, [rng.choice([0.0, rng.uniform(-1, 1), 0.25]) for _ in range(12)], 1) for i in range(230)]
    rows += [(500, rows[3][1], 1), (550, rows[3][1], 1), (600, None, 1), (601, [None] * 12, 1), (602, [math.inf] + [0.0] * 11, 1),
             (603, [math.nan] * 12, 1), (604, [], 1), (650, [1.0, 2.0], 1)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score int").repartition(3)
    whole = {i: [math.floor(256 * x) for x in spark_float(v)] for i, v, _ in rows
             if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    want = {}
    for q in whole:
        if q % 50 == 0:
            scores = sorted((-sum(a * b for a, b in zip(whole[q], whole[v])), v) for v in whole if v != q)[:5]
            want[q] = [(r + 1, v, -s) for r, (s, v) in enumerate(scores)]
    for block in (3, 8192):
        got = {}
        for r in top_k(frame, frame.where("vec_id % 50 = 0"), block_queries=block).orderBy("query_id", "rank").collect():
            got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
        assert got == want
    two = frame.where("vec_id in (0, 1)")
    assert top_k(two, two).count() == 2
    assert top_k(frame.limit(0), frame).count() == 0


def spark_float(values):
    """Values as 32-bit floats, as the frame holds them."""
    import numpy as np

    return np.array(values, dtype=np.float32).astype(float).tolist()


def test_urls_are_judged_by_the_entries_of_their_day(spark):
    entries = spark.sql("""
        select * from values ('bad.example', true, timestamp'2026-01-01'), ('bad.example', false, timestamp'2026-02-01'),
            ('bad.example', true, timestamp'2026-03-01'), ('bad.example', true, timestamp'2026-03-01'),
            ('ok.example/shop/', true, timestamp'2026-01-01'), ('same.example', false, timestamp'2026-01-01'),
            ('same.example', true, timestamp'2026-01-01'), (null, true, timestamp'2026-01-01'), ('x.example', null, timestamp'2026-01-01'),
            ('', true, timestamp'2026-01-01') as t(pattern, listed, effective_at)""")
    cases = [("http://bad.example/a", "2025-12-31", []), ("http://bad.example/a", "2026-01-01", ["bad.example"]),
             ("https://u:p@WWW.Bad.Example.:8080?x", "2026-01-15", ["bad.example"]), ("http://bad.example", "2026-02-01", []),
             ("http://notbad.example", "2026-01-15", []), ("http://bad.example", "2027-01-01", ["bad.example"]),
             ("http://ok.example/shop/x?y", "2026-05-01", ["ok.example/shop"]), ("http://ok.example/shopping", "2026-05-01", []),
             ("http://same.example", "2026-05-01", ["same.example"]), ("no url", "2026-05-01", []), (None, "2026-05-01", []),
             ("http://bad.example", None, []), ("http://bad.example/a", "2026-01-01", ["bad.example"])]
    rows = [(i, u, t, True) for i, (u, t, _) in enumerate(cases)]
    captures = spark.createDataFrame(rows, "id int, url string, t string, blocked boolean").withColumn("fetched_at", F.col("t").cast("timestamp"))
    got = {r.id: (r.blocked, r.matched) for r in filter_urls(captures, entries).collect()}
    assert got == {i: (bool(m), m) for i, (_, _, m) in enumerate(cases)}
    named = captures.withColumns({"asked_url": F.col("id"), "asked_at": F.col("id"), "pattern": F.col("id"), "capture": F.col("id")})
    assert filter_urls(named, entries).where("blocked and asked_url = id and asked_at = id and pattern = id and capture = id").count() == 6
    assert filter_urls(captures.limit(0), entries).count() == 0
    assert filter_urls(captures, entries.limit(0)).where("blocked").count() == 0


def test_audit_finds_exactly_the_damaged_records(spark):
    rng = random.Random(6)
    rows = [(f"f{i % 3}", i * 200_000, f"made-up record {i}") for i in range(300)] + [("f0", 0, "made-up record 0"), ("f1", 5, None), (None, 1, "x")]
    wrong = {5: "changed", 77: "changed", 130: "missing", 299: "changed"}
    copy = [(f, o, c + "!" if wrong.get(i) == "changed" else c) for i, (f, o, c) in enumerate(rows) if wrong.get(i) != "missing"]
    copy.append(("f9", 3, "new"))
    rng.shuffle(copy)
    schema = "file string, offset long, content string"
    original, replica = spark.createDataFrame(rows, schema), spark.createDataFrame(copy, schema)
    got = {(r.file, r.offset): r.status for r in audit(original, replica).collect()}
    assert got == {(rows[i][0], rows[i][1]): s for i, s in wrong.items()} | {("f9", 3): "added"}
    assert audit(original, original).count() == 0
    assert audit(original.limit(0), replica.limit(0)).count() == 0
