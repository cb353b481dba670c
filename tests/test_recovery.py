"""Order, retries, saved states, undo and search on small logs with answers worked out by hand.  All events are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventfold.operators.projection import accepted, fold_links, fold_posts, pending_events
from eventfold.plans import delivery, undo
from eventfold.plans.audits import edited_after_share
from eventfold.plans.saved_states import _row_updates, _state
from eventfold.sources.tables import POST_SCHEMA
from tests.logs import LANDED, empty_links, empty_posts, events_df
from tests.test_golden import  rows
from tests.test_plans import plan_text


def landing(spark, *deliveries):
    """A log whose deliveries land an hour apart."""
    frames = [events_df(spark, log, LANDED + dt.timedelta(hours=i)) for i, log in enumerate(deliveries)]
    log = frames[0]
    for frame in frames[1:]:
        log = log.union(frame)
    return log



def test_events_wait_for_earlier_positions(spark):
    seen = "post_viewed"
    log = landing(spark, [(1, seen, {}), (3, seen, {})], [(4, seen, {}), (3, seen, {})], [(2, seen, {})], [(6, seen, {}), (5, seen, {})], [(8, seen, {})])
    got = delivery.release_times(log, 1).select("position", *[((F.unix_seconds(c) - int(LANDED.timestamp())) / 3600).alias(c) for c in ("landed_at", "released_at")])
    assert sorted(map(tuple, got.collect())) == [(1, 0, 0), (2, 2, 2), (3, 0, 2), (4, 1, 2), (5, 3, 3), (6, 3, 3), (8, 4, None)]
    assert delivery.release_times(log, 0).where("released_at is not null").count() == 0


def test_updates_are_tried_again_until_parked(spark):
    edit, create = "post_description_edited", "post_created"

    def new(post):
        return dict(post_id=post)

    def text(post):
        return dict(post_id=post, description="x")

    log = landing(spark, [(2, edit, text("a")), (4, edit, text("b")), (5, edit, text("c")), (6, create, b"{bad")], [(1, create, new("a"))], [], [],
                  [(8, edit, text("c"))], [(3, create, new("b"))], [(7, create, new("c"))], [(9, "tag_dissociated", dict(post_id="a", tag_id="t"))])
    got = delivery.try_outcomes(log, pending_events(log, -1, keep=("landed_at",)), empty_posts(spark), empty_links(spark))
    # Six deliveries landed, as two of the eight are empty.
    found = {r.position: (r.retries, r.outcome, r.reason) for r in got.collect()}
    assert found == {1: (0, "applied", None), 2: (1, "applied", None), 3: (0, "applied", None), 4: (3, "applied", None), 5: (5, "parked", "no_target"),
                     6: (5, "parked", "malformed_json"), 7: (0, "applied", None), 8: (2, "applied", None), 9: (0, "waiting", "no_target")}
    assert got.where("(outcome = 'waiting') <> (settled_at is null)").count() == 0


def test_shares_of_texts_that_changed(spark):
    def edit(text):
        return "post_description_edited", dict(post_id="p", description=text)

    share = "post_share_created", dict(post_id="s", account_id="me", share_of="p")
    log = [(1, *share), (2, "post_created", dict(post_id="p")), (3, *share), (4, *edit("a")), (5, *share), (6, *edit("b")), (7, *edit("a")), (8, *share)]
    events = accepted(pending_events(events_df(spark, log + log[2:5]), -1))
    assert list(map(tuple, edited_after_share(empty_posts(spark), events).collect())) == [(3, "s", "me", "p", None, "a", 3)]


def test_undoing_a_release_restores_what_it_replaced(spark):
    good, bad = dict(client="app", client_version="1"), dict(client="app", client_version="2")
    log = [(1, "post_created", dict(post_id="p", status="draft", **good)), (2, "post_status_changed_to_publish", dict(post_id="p", status="publish", **good)),
           (3, "post_status_changed_to_draft", dict(post_id="p", status="draft", **bad)), (4, "post_created", dict(post_id="q", **bad)),
           (5, "post_deleted", dict(post_id="q")), (6, "post_deleted", dict(post_id="none", **bad))]
    valid = undo.with_release(accepted(pending_events(events_df(spark, log), -1, keep=("data",))))
    release = undo.busiest_release(valid)
    assert release == ("app", "2") and undo.busiest_release(valid.where("client is null")) is None
    now, then = (fold_posts(empty_posts(spark), events) for events in (valid, valid.where(~undo.sent_by(release))))
    got = sorted((r.created_position, r.action, r.post_id, r.status) for r in undo.corrections(now, then).collect())
    assert got == [(1, "revert", "p", "publish"), (4, "remove", None, None)]
    assert fold_links(empty_links(spark), valid.where(undo.sent_by(None))).count() == 0


def test_saved_states_share_one_shuffle(spark):
    log = events_df(spark, [(1, "post_created", {"post_id": "p", "status": "draft"}), (2, "post_status_changed_to_publish", {"post_id": "p", "status": "publish"}),
                            (4, "post_status_changed_to_draft", {"post_id": "p", "status": "draft"}), (5, "post_created", {"post_id": "p", "status": "new"})])
    rows_once = _row_updates("post", POST_SCHEMA, empty_posts(spark), accepted(pending_events(log, 0)), [0, 1, 3, 5])
    states = [_state("post", POST_SCHEMA, rows_once, i) for i in range(4)]
    assert [sorted((r.created_position, r.status) for r in s.collect()) for s in states] == [
        [], [(1, "draft")], [(1, "publish")], [(1, "draft"), (5, "new")]]
    assert all("Exchange" not in plan_text(s) for s in states)
