"""Repair of rejected payloads.  All payloads are made up for the test, the defective ones too."""

import pytest
from pyspark.sql import functions as F

from eventfold.operators.projection import project_posts
from eventfold.plans.repair import parked_events, repair_payloads
from tests.logs import empty_posts, events_df

EDIT = "post_description_edited"
LOG = [
    (1, "post_created", b'[{"data": {"post_id": "p1", "status": "draft", "account_id": "a1"}}]'),
    (2, EDIT, b'{"post_id": "p1", "description": "no \\"wrapper\\""}'),
    (3, EDIT, b'{"data": {"postId": "p1", "description": "old key"}}'),
    (4, EDIT, b' [ {"postId": 1, "description": "all three"} ] '),
    (5, EDIT, b'[{"post_id": "p1", "description": "x"}, {"post_id": "p1"}]'),
    (6, EDIT, b'[1]'),
    (7, EDIT, b'{"post_id": "p1", "descr'),
    (8, EDIT, b"\xff\xfe"),
    (9, EDIT, b""),
    (10, EDIT, b'{"data": {"post_id": null, "postId": "p1", "description": "named but null"}}'),
    (11, EDIT, b'{"data": "{\\"postId\\": \\"p1\\", \\"description\\": \\"x\\"}"}'),
    (12, EDIT, b'{"data": {"postid": "p1", "description": "wrong case"}}'),
    (13, EDIT, b'{"postId": "p\\"}1", "description": "quoted"}'),
]


def test_only_known_defects_are_recovered_and_bytes_are_kept(spark):
    parked = {r.position: r for r in parked_events(events_df(spark, LOG), 0).collect()}
    assert sorted(parked) == [p for p, _, _ in LOG]
    assert [p for p, r in sorted(parked.items()) if r.recovered] == [1, 2, 3, 4, 13]
    assert {p: bytes(r.data) for p, r in parked.items()} == {p: data for p, _, data in LOG}


def test_recovered_events_apply_at_their_own_positions(spark):
    later = [(14, EDIT, dict(post_id="p2", description="never made"))]
    posts = project_posts(empty_posts(spark), repair_payloads(events_df(spark, LOG + later)), 0).collect()
    assert [(r.post_id, r.created_position, r.account_id, r.description) for r in posts] == [("p1", 1, "a1", "old key")]


@pytest.mark.parametrize("data", [b'{"data": {"post_id": "p1", "postId": "p2", "x": 1.50}}', b"\xff", b"", None])
def test_other_payloads_keep_their_bytes(spark, data):
    events = spark.range(1).select(F.lit(data).cast("binary").alias("data"))
    assert repair_payloads(events).first().data == data
