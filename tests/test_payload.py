"""Decoding, JSON reading, strict times, sanitising and reject reasons on dirty payloads.

All payloads here are made up for the tests, including the deliberately broken ones.
"""

import datetime as dt

from pyspark.sql import functions as F

from eventfold.functions.payload import decode_payload, parse_event_time, sanitize_description
from eventfold.operators.parse import parse_payloads
from eventfold.operators.quality import with_reason
from eventfold.sources.envelope import ENVELOPE_SCHEMA
from tests.logs import LANDED


def test_decode_payload(spark):
    df = spark.createDataFrame([(bytearray(b"\xff\x61"),), (bytearray("mañana".encode()),), (bytearray(b""),)],
                               "b binary")
    got = [r[0] for r in df.select(decode_payload("b")).collect()]
    assert got == [None, "mañana", ""]


def test_parse_event_time(spark):
    texts = ["2024-01-01T10:00:00.1234567+02:00", "2026-03-01T10:00:00Z", "2026-13-01T10:00:00Z",
             "2026-03-01T10:00:00", "nope", "2026-03-01T10:00:00.5-05:30", None]
    df = spark.createDataFrame([(x,) for x in texts], "s string")
    got = [r[0] for r in df.select(parse_event_time("s")).collect()]
    utc = dt.timezone.utc
    want = [dt.datetime(2024, 1, 1, 8, 0, 0, 123456, utc), dt.datetime(2026, 3, 1, 10, 0, tzinfo=utc), None, None,
            None, dt.datetime(2026, 3, 1, 15, 30, 0, 500000, utc), None]
    assert [g.astimezone(utc) if g else None for g in got] == want


def test_sanitize_laws(spark):
    texts = ["it's a\\b", "’curly’ \"double\" ${x}", "", "''\\\\"]
    df = spark.createDataFrame([(x,) for x in texts], "s string")
    once = df.select(sanitize_description("s").alias("a"))
    twice = once.select(sanitize_description("a").alias("b"), "a")
    got = [(r.a, r.b) for r in twice.collect()]
    assert [a for a, _ in got] == ["it^s a^b", "’curly’ \"double\" ${x}", "", "^^^^"]
    assert all(a == b for a, b in got)
    assert [len(a) for a, _ in got] == [len(x) for x in texts]


CASES = [
    # (type, payload bytes, expected reason, expected post_id)
    ("post_created", b"\xff\x61", "invalid_utf8", None),
    ("post_created", b"{bad", "malformed_json", None),
    ("post_created", b'[{"data": {"post_id": "p1"}}]', "malformed_json", None),
    ("post_created", b'{"post_id": "p1"}', "missing_key", None),
    ("post_created", b"", "missing_key", None),
    ("post_created", b"   ", "malformed_json", None),
    ("post_created", b"null", "malformed_json", None),
    ("tag_associated", b'{"data": {"post_id": "p1"}}', "missing_key", "p1"),
    ("post_description_edited", b'{"data": {"post_id": "p1", "description": null}}', "missing_value", "p1"),
    ("post_description_edited", b'{"data": {"post_id": "p1", "description": ""}}', None, "p1"),
    ("post_deleted", b'{"data": {"post_id": "p1", "created_at": "nope"}}', "missing_value", "p1"),
    ("post_created", b'{"data": {"post_id": "p1", "created_at": "nope"}}', None, "p1"),
    ("post_created", b'{"data": {"post_id": 7}}', None, "7"),
    ("post_created", b'{"data": {"postId": "p1"}}', "missing_key", None),
    ("post_created", b'{"data": "text"}', "missing_key", None),
    ("post_created", b'{"data": {"post_id": "q\'1", "extra": {"a": 1}}}', None, "q'1"),
]


def test_reject_reasons(spark):
    rows = [(i, f"e{i}", typ, bytearray(data), LANDED) for i, (typ, data, _, _) in enumerate(CASES)]
    parsed = with_reason(parse_payloads(spark.createDataFrame(rows, ENVELOPE_SCHEMA)))
    got = {r.position: (r.reason, r.post_id) for r in parsed.collect()}
    assert [got[i] for i in range(len(CASES))] == [(c[2], c[3]) for c in CASES]


def test_fields_a_type_lacks_are_null(spark):
    body = b'{"data": {"id": "x", "post_id": "p1", "status": "s", "tag_id": "t", "created_at": "2024-01-01T00:00:00Z"}}'
    rows = [(0, "e0", "post_created", bytearray(body), LANDED), (1, "e1", "tag_associated", bytearray(body), LANDED)]
    parsed = parse_payloads(spark.createDataFrame(rows, ENVELOPE_SCHEMA)).orderBy("position").collect()
    assert (parsed[0].id, parsed[0].status, parsed[0].tag_id) == (None, "s", None)
    assert (parsed[1].id, parsed[1].status, parsed[1].tag_id) == ("x", None, "t")
    assert parsed[1].created_at is not None and parsed[1].publish_time is None


def test_offset_and_fraction_digits(spark):
    body = b'{"data": {"post_id": "p1", "created_at": "2024-01-01T10:00:00.1234567+02:00"}}'
    parsed = parse_payloads(spark.createDataFrame([(0, "e", "post_created", bytearray(body), LANDED)],
                                                  ENVELOPE_SCHEMA))
    value = parsed.select(F.unix_micros("created_at")).first()[0]
    assert value == int(dt.datetime(2024, 1, 1, 8, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000 + 123456
