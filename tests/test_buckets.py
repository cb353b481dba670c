"""Bucketed operators give the same answer as a brute-force pass when groups span many buckets.

Positions and keys are made up for the test; tiny buckets force every cross-bucket path.
"""

import random

from eventfold.operators.log import detect_position_gaps
from eventfold.operators.sequence import rank_within_key


def brute_gaps(present, start):
    top = max(present) if present else start - 1
    gaps, run = [], None
    for p in range(start, top + 1):
        if p not in present:
            run = [p, p] if run is None else [run[0], p]
        elif run is not None:
            gaps.append(tuple(run))
            run = None
    return sorted((a, b, b - a + 1) for a, b in gaps)


def test_gaps_across_buckets(spark):
    rnd = random.Random(11)
    present = sorted({p for p in rnd.sample(range(0, 400), 250)} | {399})
    events = spark.createDataFrame([(p,) for p in present + present[:20]], "position long")
    for start in (0, 5, 37):
        got = sorted(tuple(r) for r in detect_position_gaps(events, start, bucket=4).collect())
        assert got == brute_gaps(set(p for p in present if p >= start), start)


def test_rank_within_key_across_buckets(spark):
    rnd = random.Random(12)
    rows = [(rnd.choice(["hot", "hot", "hot", "a", "b", None]), p) for p in rnd.sample(range(1000), 300)]
    rows = [(k, p) for k, p in rows if k is not None]
    df = spark.createDataFrame(rows, "post_id string, position long")
    got = {r.position: (r.seq, r.previous_position) for r in rank_within_key(df, "post_id", bucket=8).collect()}
    want = {}
    for key in {k for k, _ in rows}:
        ordered = sorted(p for k, p in rows if k == key)
        for i, p in enumerate(ordered):
            want[p] = (i + 1, ordered[i - 1] if i else None)
    assert got == want


def test_gap_free_prefix_edges(spark):
    from eventfold.operators.log import gap_free_prefix
    from tests.logs import events_df

    log = [(p, "post_viewed", b"{}") for p in [3, 4, 5, 7, 8]]
    events = events_df(spark, log + log[:2])
    def positions(start):
        return sorted(r.position for r in gap_free_prefix(events, start).collect())

    assert positions(3) == [3, 4, 5]
    assert positions(7) == [7, 8]
    assert positions(2) == []
    assert positions(6) == []
