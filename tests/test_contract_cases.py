"""Small logs with answers worked out by hand."""

import tempfile

from pyspark.sql import functions as F

from eventfold.functions.payload import is_json_object, parse_event_time
from eventfold.jobs import mutations, projection
from eventfold.plans import intake
from eventfold.plans.history_table import ingest_event_history, read_history
from tests.helpers import data_dir
from tests.logs import events_df


def test_only_text_that_is_one_object_is_read(spark):
    cases = {'{"data": {"post_id": "p"}}': True, ' {"a": [1, {"b": null}]}\n': True, "{}": True, '{"a": 1} trailing': False,
             '{"a": 1}{"a": 2}': False, '{"a": 1}, {"a": 2}': False, "{'a': 1}": False, """{"a": 'x"y'}""": False,
             '{"it\'s": "a \\\\\\" b\'s"}': True, '{"a": "' + "\\\\n'" * 20_000 + '"}': True, "[1]": False, '"x"': False, "": False, " ": False,
             '{"a": 1': False, '{"a": 1}], [0': False, None: False}
    frame = spark.createDataFrame([(t,) for t in cases], "t string").select("t", is_json_object("t").alias("one"))
    assert {r.t: r.one for r in frame.collect()} == cases


def test_drift_counts_fields_of_real_objects_only(spark):
    log = [(0, "post_deleted", b'{"data": {"post_id": "p", "postId": null}}'), (1, "post_deleted", b'{"data": "{\\"extra\\": 1}"}'),
           (2, "post_deleted", b'{"data": {"extra": 1}} x'), (3, "post_deleted", b'{"data": {"postId": {"deep": 1}}}')]
    assert [tuple(r) for r in intake.schema_drift_report(events_df(spark, log)).collect()] == [("post_deleted", "postId", 2)]


def landed(spark):
    """Positions by landing time: late ones within a day, across days, and a redelivery."""
    rows = [(5, "01 10:00"), (2, "01 11:00"), (6, "01 11:00"), (4, "03 00:00"), (9, "03 00:00"), (5, "03 00:00"), (10, "03 01:00")]
    return spark.createDataFrame([(p, "e", "t", b"", f"2026-03-{at}") for p, at in rows],
                                 "position long, event_id string, type string, data binary, at string").withColumn(
        "landed_at", F.col("at").cast("timestamp")).drop("at")


def test_late_arrivals_and_file_statistics(spark):
    late = {(r.position, r.max_earlier_position) for r in intake.late_arrivals(landed(spark)).collect()}
    assert late == {(2, 5), (4, 6)}
    stats = {r.landed_at.strftime("%d %H"): (r.rows, r.positions, r.redelivered, r.late) for r in intake.micro_batch_stats(landed(spark)).collect()}
    assert stats == {"01 10": (1, 1, 0, 0), "01 11": (2, 2, 0, 1), "03 00": (3, 3, 1, 1), "03 01": (1, 1, 0, 0)}


def test_history_keeps_empty_types_and_lands_positions_once(spark):
    events = events_df(spark, [(0, "", b"{}"), (1, "post_viewed", b"{}"), (1, "post_viewed", b"{}")])
    path = tempfile.mkdtemp(prefix="eventfold-history-test-") + "/history"
    assert [ingest_event_history(spark, events, path) for _ in range(2)] == [2, 0]
    assert sorted(r.type for r in read_history(spark, path).collect()) == ["", "post_viewed"]


def test_named_tables_follow_the_log(spark):
    small, large = data_dir("sf0.001"), data_dir("sf0.01")
    for folder in (small, large):
        mutations.register_table(spark, folder)
        assert spark.sql("SELECT * FROM post").exceptAll(projection.project_posts(spark, folder)).count() == 0
        assert spark.sql("SELECT * FROM post_tag").count() == projection.project_post_tags(spark, folder).count()
