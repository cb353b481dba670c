"""Physical plans: filters reach the scan, no Python per row, no cartesian products."""

import contextlib
import io
import re

from eventfold.jobs import log, mutations, reports
from eventfold.jobs.tableset import TableSet
from eventfold.operators.projection import project_posts
from tests.helpers import data_dir

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def plan_text(df):
    """The formatted physical plan, as printed by ``explain("formatted")``."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_projection_pushes_filters_and_prunes_columns(spark):
    t = TableSet(spark, data_dir("sf0.01"))
    text = plan_text(project_posts(t.posts, t.events, t.last_position))
    pushed = [line for line in text.split("\n") if "PushedFilters" in line and "GreaterThan(position," in line]
    assert pushed and all("In(type," in line for line in pushed)
    assert "ReadSchema: struct<position:bigint,type:string,data:binary>" in text
    assert text.count("from_json(") <= 2, "each scan branch parses payloads once"
    for bad in FORBIDDEN:
        assert bad not in text


def test_reports_have_no_python_or_cartesian_steps(spark):
    folder = data_dir("sf0.01")
    for job in [reports.update_outcomes, reports.search_documents, reports.change_feed,
                reports.post_change_timeline, log.validate_events, mutations.keyed_update]:
        text = plan_text(job(spark, folder))
        for bad in FORBIDDEN:
            assert bad not in text, (job.__name__, bad)


def test_updates_aggregate_partially_before_the_shuffle(spark):
    t = TableSet(spark, data_dir("sf0.01"))
    text = plan_text(project_posts(t.posts, t.events, t.last_position))
    assert "partial_max(CASE WHEN" in text
    assert "hashpartitioning(post_id" in text


def test_posts_meet_their_updates_by_key(spark):
    """With few updates too, posts are dealt out by key and don't stay in the task that read them."""
    t = TableSet(spark, data_dir("sf0.01"))
    current = project_posts(t.posts, t.events, t.last_position)
    current.collect()
    text = plan_text(current)
    assert "SortMergeJoin" in text and "BroadcastHashJoin" not in text


def test_timeline_windows_are_bucketed(spark):
    """Events are ranked inside (post, position bucket) groups, never over a whole post."""
    text = plan_text(reports.post_change_timeline(spark, data_dir("sf0.01")))
    assert re.search(r"row_number\(\) windowspecdefinition\(post_id#\d+, _bucket#\d+L?, position", text)
    assert not re.search(r"row_number\(\) windowspecdefinition\(post_id#\d+, position", text)


HOT_KEY_JOBS = ["updates_after_delete", "update_outcomes", "dangling_shares", "orphan_tag_links"]


def test_joins_on_a_hot_key_are_split(spark):
    session = spark.newSession()
    for key, value in {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.01", "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1b",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1b",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }.items():
        session.conf.set(key, value)
    unsplit = []
    for name in HOT_KEY_JOBS:
        df = getattr(reports, name)(session, data_dir("sf0.01"))
        df.collect()
        if "skew=true" not in plan_text(df):
            unsplit.append(name)
    assert not unsplit
