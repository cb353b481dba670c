"""The stages in order on a small folder of tables."""

from pyspark.sql import functions as F

import corpus_pipeline
from tests.helpers import data_dir


def test_every_stage_keeps_columns_and_the_last_packs_what_is_left(spark):
    folder = data_dir("sf0.001")
    docs = corpus_pipeline.table(spark, folder, "documents")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "stage")
        assert docs.columns == columns
        assert 0 < docs.count() <= before, name
        before = docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    texts = {r.doc_id: r.text.encode() for r in docs.select("doc_id", "text").collect() if r.text}
    rebuilt = {}
    for r in packed.where("length > 0").orderBy("doc_id", "start").collect():
        rebuilt[r.doc_id] = rebuilt.get(r.doc_id, b"") + bytes(r.content)
    assert rebuilt == texts
    assert packed.select("doc_id").distinct().count() == before
    assert corpus_pipeline.run(spark, folder).select("doc_id").distinct().count() == before


def test_near_duplicates_keep_rows_without_id_and_one_of_repeated_rows(spark):
    rows = [(None, "no id"), (None, "no id"), (1, "one text"), (1, "one text"), (2, "one text"), (3, "another text"), (4, None), (4, None)]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([*rows[:3], *rows[5:7]], key=str)


def test_columns_named_like_an_operators_own_stay_as_they_are(spark):
    folder = data_dir("sf0.001")
    names = ["score", "n_words", "hit_words", "item_ids", "spans", "others", "component_id", "n_shingles", "_"]
    docs = corpus_pipeline.table(spark, folder, "documents").withColumns({n: F.concat(F.lit(n), "doc_id") for n in names})
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        assert kept.count() > 0
        assert kept.where(" or ".join(f"`{n}` is distinct from concat('{n}', doc_id)" for n in names)).count() == 0
