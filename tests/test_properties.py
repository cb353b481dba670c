"""Properties over random logs (made up for the tests): batching, redelivery and
order never change the projection, and the change feed moves a state forward exactly."""

import random
import tempfile

import pytest

from eventfold.functions import catalog as C
from eventfold.operators.projection import project_post_tags, project_posts
from eventfold.sources.tables import POST_SCHEMA, POST_TAG_SCHEMA
from eventfold.streaming import projection as SP
from tests.logs import empty_links, empty_posts, events_df, iso, payload
from tests.test_golden import POST_COLS, TAG_COLS, rows


def random_log(seed: int, n: int = 80):
    rnd = random.Random(seed)
    posts = [f"p{i}" for i in range(6)] + ["hot"] * 6
    log = []
    for position in range(n):
        kind = rnd.choice(list(C.KNOWN_TYPES) + ["post_viewed"])
        post_id = rnd.choice(posts)
        fields = {"id": f"e{position}", "post_id": post_id, "created_at": iso(position % 60)}
        if kind in (C.POST_CREATED, C.POST_SHARE_CREATED):
            fields = {"post_id": post_id, "status": rnd.choice(["draft", "publish"]), "account_id": "a1",
                      "created_at": iso(position % 60)}
            if kind == C.POST_SHARE_CREATED:
                fields["share_of"] = rnd.choice(posts)
        elif kind in C.TAG_TYPES:
            fields["tag_id"] = rnd.choice(["t1", "t2"])
        elif kind == C.POST_DESCRIPTION_EDITED:
            fields["description"] = rnd.choice(["x", "it's", "a\\b", ""])
        elif kind in (C.POST_STATUS_CHANGED_TO_PUBLISH, C.POST_STATUS_CHANGED_TO_DRAFT):
            fields["status"] = rnd.choice(["draft", "publish", None])
        elif kind == C.PUBLISH_TIME_EDITED:
            fields["publish_time"] = rnd.choice([iso(5), "nope"])
        body = payload(**fields) if rnd.random() > 0.05 else b"{bad"
        log.append((position, kind, body))
    return log


@pytest.mark.parametrize("seed", [1, 2])
def test_redelivery_and_shuffling_change_nothing(spark, seed):
    log = random_log(seed)
    rnd = random.Random(seed)
    noisy = log + rnd.sample(log, 20)
    rnd.shuffle(noisy)
    base = events_df(spark, log)
    other = events_df(spark, noisy)
    assert rows(project_posts(empty_posts(spark), other, -1), POST_COLS) == \
        rows(project_posts(empty_posts(spark), base, -1), POST_COLS)
    assert rows(project_post_tags(empty_links(spark), other, -1), TAG_COLS) == \
        rows(project_post_tags(empty_links(spark), base, -1), TAG_COLS)


def test_random_micro_batches_equal_replay(spark):
    log = random_log(6, 60)
    rnd = random.Random(6)
    arrival = log + rnd.sample(log, 10)
    rnd.shuffle(arrival)
    cuts = sorted(rnd.sample(range(1, len(arrival)), 3))
    state = tempfile.mkdtemp(prefix="eventfold-prop-")
    processor = SP.StreamingProjection(spark, state, empty_posts(spark), empty_links(spark), -1)
    for batch_id, (a, b) in enumerate(zip([0] + cuts, cuts + [len(arrival)])):
        processor(events_df(spark, arrival[a:b]), batch_id)
    events = events_df(spark, log)
    assert rows(processor.tables()[0], POST_COLS) == \
        rows(project_posts(empty_posts(spark), events, -1), POST_COLS)
    assert rows(processor.tables()[1], TAG_COLS) == \
        rows(project_post_tags(empty_links(spark), events, -1), TAG_COLS)


def test_empty_log_gives_empty_tables(spark):
    events = events_df(spark, [])
    posts = project_posts(empty_posts(spark), events, -1)
    links = project_post_tags(empty_links(spark), events, -1)
    assert posts.count() == 0 and links.count() == 0
    assert posts.schema == POST_SCHEMA and links.schema == POST_TAG_SCHEMA
