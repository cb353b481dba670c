"""Small event logs built in the tests.  All ids, texts and times are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from eventfold.sources.envelope import ENVELOPE_SCHEMA
from eventfold.sources.tables import CHECKPOINT_SCHEMA, POST_SCHEMA, POST_TAG_SCHEMA

LANDED = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def t(n: int) -> dt.datetime:
    """T<n>: 2024-01-01 00:<n>:00 UTC."""
    return dt.datetime(2024, 1, 1, 0, n, 0, tzinfo=dt.timezone.utc)


def iso(n: int) -> str:
    return f"2024-01-01T00:{n:02d}:00Z"


def payload(**fields) -> bytes:
    return json.dumps({"data": fields}).encode()


# The golden log: (position, type, payload fields).  Event n happens at T<n>.
GOLDEN = [
    (0, "post_created", dict(post_id="p1", status="draft", account_id="a1")),
    (1, "post_description_edited", dict(id="e1", post_id="p1", description="first")),
    (2, "post_description_edited", dict(id="e2", post_id="p1", description="it's a\\b")),
    (3, "tag_associated", dict(id="e3", post_id="p1", tag_id="t1")),
    (4, "post_status_changed_to_publish", dict(id="e4", post_id="p1", status="publish")),
    (5, "post_share_created", dict(post_id="p2", share_of="p1", status="publish", account_id="a2")),
    (6, "tag_dissociated", dict(id="e6", post_id="p1", tag_id="t1")),
    (7, "tag_associated", dict(id="e7", post_id="p1", tag_id="t1")),
    (8, "post_deleted", dict(id="e8", post_id="p2")),
    (9, "post_description_edited", dict(id="e9", post_id="p2", description="after delete")),
    (10, "post_description_edited", dict(id="e10", post_id="p3", description="early")),
    (11, "post_created", dict(post_id="p3", status="draft", account_id="a1")),
    (12, "post_status_changed_to_draft", dict(id="e12", post_id="p1", status="draft")),
    (13, "publish_time_edited", dict(id="e13", post_id="p3", publish_time="2024-02-01T00:00:00Z")),
    (14, "post_viewed", dict(id="e14", post_id="p1")),
    (15, "post_deleted", dict(id="e15", post_id="p9")),
    (16, "post_deleted", dict(id="e16", post_id="p2")),
    (17, "post_created", dict(post_id="p2", status="draft", account_id="a3")),
    (18, "tag_associated", dict(id="e18", post_id="p9", tag_id="t2")),
]


def envelope_rows(log=GOLDEN, landed=LANDED):
    rows = []
    for position, event_type, fields in log:
        if isinstance(fields, dict):
            body = payload(**{"created_at": iso(position), **fields})
        else:
            body = fields
        rows.append((position, f"ev{position}", event_type, bytearray(body), landed))
    return rows


def events_df(spark, log=GOLDEN, landed=LANDED):
    return spark.createDataFrame(envelope_rows(log, landed), ENVELOPE_SCHEMA)


def empty_posts(spark):
    return spark.createDataFrame([], POST_SCHEMA)


def empty_links(spark):
    return spark.createDataFrame([], POST_TAG_SCHEMA)


def checkpoint_df(spark, position: int):
    return spark.createDataFrame([("posts", position, LANDED)], CHECKPOINT_SCHEMA)
