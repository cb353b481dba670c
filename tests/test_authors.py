"""Influence against a dense solution, and erasure on a made-up log."""

import random

import numpy as np
from pyspark.sql import functions as F

from eventfold.plans.authors import _pass_on, author_influence
from eventfold.plans.erasure import posts_of, without_author
from eventfold.plans.related import related_tags
from eventfold.sources.tables import POST_SCHEMA
from tests.logs import events_df
from tests.test_plans import plan_text


def posts_df(spark, rows):
    frame = spark.createDataFrame(rows, "post_id string, created_position long, account_id string, share_of string")
    return frame.select(*[F.col(f.name) if f.name in frame.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in POST_SCHEMA])


def test_influence_equals_the_dense_solution(spark):
    rng, authors = random.Random(2), [f"a{i}" for i in range(12)]
    rows = [(f"p{i}", i, rng.choice(authors[:9]) if i % 3 else rng.choice(authors), f"p{rng.randrange(i)}" if i % 3 and i > 9 else None) for i in range(120)]
    rows += [("p3", 500, "a11", None), (None, 501, "nobody", "p1"), ("q", 502, None, "p1"), ("r", 503, "a0", "missing")]
    last = {p: (a, s) for p, _, a, s in rows if p}
    names = sorted({a for a, _ in last.values() if a})
    counts = np.zeros((len(names), len(names)))
    for a, s in last.values():
        b = last.get(s, (None,))[0]
        if a and b and a != b:
            counts[names.index(b), names.index(a)] += 1
    sent, n = counts.sum(axis=0), len(names)
    moves = np.where(sent > 0, counts / np.maximum(sent, 1), 1 / n)
    want = np.linalg.solve(np.eye(n) - 0.85 * moves, np.full(n, 0.15 / n))
    got = {r.account_id: (r.shares_received, r.influence) for r in author_influence(posts_df(spark, rows)).collect()}
    assert sorted(got) == names
    assert [got[a][0] for a in names] == counts.sum(axis=1).tolist()
    assert np.allclose([got[a][1] for a in names], want, rtol=1e-9, atol=0)
    assert abs(sum(x for _, x in got.values()) - 1) < 1e-12
    assert author_influence(posts_df(spark, rows).limit(0)).count() == 0


def test_erasure_removes_readable_and_unreadable_events(spark):
    # All payloads are made up, the broken ones too.
    log = [
        (1, "post_created", dict(post_id="p1", account_id="me")), (2, "post_created", dict(post_id="p2", account_id="other")),
        (3, "post_deleted", dict(post_id="p1")), (4, "post_viewed", dict(post_id="p1")), (5, "post_share_created", dict(post_id="p3", share_of="p1")),
        (6, "post_deleted", b'{"data": {"post_id": "p1"'), (7, "post_deleted", b'{"data": {"post_id": "p11"'), (8, "post_deleted", b'\xff "me" "'),
        (9, "post_deleted", b"p1"), (10, "post_deleted", b""), (11, "post_deleted", b'{"post_id": "p1"}'), (12, "post_deleted", b'[{"data": 1}]'),
        (13, "post_deleted", b'{"data": {"text": "\\"p1\\" in quotes", "post_id": "p2"}}'), (14, "post_deleted", b'"p1'),
    ]
    events = events_df(spark, log)
    events = events.union(events.where("position in (2, 9)"))
    erased = posts_of(posts_df(spark, [("p1", 1, "me", None), (None, 2, "me", None), ("p2", 3, "other", None)]), "me")
    left = without_author(events, erased, "me")
    assert left.columns == events.columns
    assert sorted(r.position for r in left.collect()) == [2, 2, 5, 7, 9, 9, 10, 12, 13, 14]
    assert without_author(left, erased, "me").exceptAll(left).count() == 0
    assert without_author(left, erased, "me").count() == left.count()


def test_related_tags_of_repeated_and_missing_tags(spark):
    rows = [(["a", "b", "a", None],), (["b", "a"],), (["a", "c"],), (None,), ([],), ([None],), (["c", "a"],), (["d"],)]
    got = [tuple(r) for r in related_tags(spark.createDataFrame(rows, "tags array<string>")).orderBy("tag_id", "rank").collect()]
    assert got == [("a", 1, "b", 2, 0.5), ("a", 2, "c", 2, 0.5), ("b", 1, "a", 2, 0.5), ("c", 1, "a", 2, 0.5)]


def test_rounds_of_influence_broadcast_nothing(spark):
    state = spark.createDataFrame([("a", 1, 0.5), ("b", 0, 0.5)], "account_id string, shares_received long, passed double")
    after = _pass_on(state, spark.createDataFrame([("b", "a", 1.0)], "source string, target string, weight double"), 0.1)
    assert {(r.account_id, round(r.passed, 9), r.before) for r in after.collect()} == {("a", 0.51, 0.5), ("b", 0, 0.5)}
    assert "Broadcast" not in plan_text(after)
