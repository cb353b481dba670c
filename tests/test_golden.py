"""The golden log applied in log order, with seven types, and in batch order."""

import datetime as dt

from eventfold.functions import catalog as C
from eventfold.operators.projection import BATCH_ORDER, project_post_tags, project_posts
from tests.logs import empty_links, empty_posts, events_df, t

FEB1 = dt.datetime(2024, 2, 1)


def naive(v):
    return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if isinstance(v, dt.datetime) else v


def rows(df, cols):
    return sorted(tuple(naive(r[c]) for c in cols) for r in df.collect())


POST_COLS = ["post_id", "created_position", "account_id", "status", "share_of", "created_at",
             "description", "publish_at", "deleted_at"]
TAG_COLS = ["post_id", "tag_id", "created_position", "deleted_at"]


def T(n):
    return naive(t(n))


def test_posts_in_log_order(spark):
    got = rows(project_posts(empty_posts(spark), events_df(spark), -1), POST_COLS)
    assert got == [
        ("p1", 0, "a1", "draft", None, T(0), "it^s a^b", None, None),
        ("p2", 5, "a2", "publish", "p1", T(5), "after delete", None, T(16)),
        ("p2", 17, "a3", "draft", None, T(17), None, None, None),
        ("p3", 11, "a1", "draft", None, T(11), None, FEB1, None),
    ]


def test_links_in_log_order(spark):
    got = rows(project_post_tags(empty_links(spark), events_df(spark), -1), TAG_COLS)
    assert got == [("p1", "t1", 3, T(6)), ("p1", "t1", 7, None), ("p9", "t2", 18, None)]


def test_seven_types(spark):
    got = rows(project_posts(empty_posts(spark), events_df(spark), -1, C.SEVEN_TYPES), POST_COLS)
    assert got[0][3] == "publish"
    assert got[3][7] is None
    assert [r[:3] for r in got] == [("p1", 0, "a1"), ("p2", 5, "a2"), ("p2", 17, "a3"), ("p3", 11, "a1")]


def test_batch_order_one_batch(spark):
    posts = rows(project_posts(empty_posts(spark), events_df(spark), -1, C.SEVEN_TYPES, BATCH_ORDER, 500),
                 POST_COLS)
    assert posts == [
        ("p1", 0, "a1", "publish", None, T(0), "it^s a^b", None, None),
        ("p2", 5, "a2", "publish", "p1", T(5), "after delete", None, T(16)),
        ("p2", 17, "a3", "draft", None, T(17), "after delete", None, T(16)),
        ("p3", 11, "a1", "draft", None, T(11), "early", None, None),
    ]
    links = rows(project_post_tags(empty_links(spark), events_df(spark), -1, C.SEVEN_TYPES, BATCH_ORDER, 500),
                 TAG_COLS)
    assert links == [("p1", "t1", 3, T(6)), ("p1", "t1", 7, T(6)), ("p9", "t2", 18, None)]


def test_snapshot_rows_take_every_later_update(spark):
    snapshot = project_posts(empty_posts(spark), events_df(spark).where("position <= 9"), -1)
    later = project_posts(snapshot, events_df(spark), 9)
    full = project_posts(empty_posts(spark), events_df(spark), -1)
    assert rows(later, POST_COLS) == rows(full, POST_COLS)


def test_redelivery_and_order_change_nothing(spark):
    base = events_df(spark)
    copies = base.unionByName(base.where("position % 3 = 0")).orderBy("type")
    assert (rows(project_posts(empty_posts(spark), copies, -1), POST_COLS)
            == rows(project_posts(empty_posts(spark), base, -1), POST_COLS))
    assert (rows(project_post_tags(empty_links(spark), copies, -1), TAG_COLS)
            == rows(project_post_tags(empty_links(spark), base, -1), TAG_COLS))
