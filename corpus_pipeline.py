"""Turn raw documents into packed training sequences, stage by stage.

Every stage takes the documents its predecessor kept, with all their columns, whatever
their names.  ``run`` writes each stage's
result to the session's checkpoint directory and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfold.llm.decontamination import find_benchmark_windows
from eventfold.llm.frames import put_back, set_apart
from eventfold.llm.near_duplicates import near_duplicates
from eventfold.llm.packing import pack_sequences
from eventfold.llm.personal_data import redact
from eventfold.llm.quality import score_quality, train_quality
from eventfold.llm.queries import is_held_out, table
from eventfold.session import stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    weights = train_quality(table(spark, folder, "documents"), table(spark, folder, "labels"), ~is_held_out())
    return put_back(score_quality(set_apart(docs, "text"), weights).where("score >= 0.5"), "text", docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near duplicates.

    Rows without an id belong to no group and all stay.  Of rows that repeat a kept id,
    one stays for each distinct text.
    """
    kept = stored(near_duplicates(docs).groupBy("doc_id").agg(F.count("*").alias("n"), F.max("component_id").alias("first"))
                  .where("doc_id = first").select("doc_id", "n"), "kept-documents")
    repeated = stored(kept.where("n > 1"), "repeated-documents")
    once = docs.join(kept.where("n = 1"), "doc_id", "left_semi")
    again = docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return once.unionByName(again).unionByName(docs.where("doc_id is null"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a passage of a benchmark item."""
    found = find_benchmark_windows(set_apart(docs, "text"), table(spark, folder, "benchmark"))
    return put_back(found.where("size(hit_words) = 0"), "text", docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data and what gives it away; ``n_chars`` follows the new text."""
    return redact(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the texts into pieces of bytes and assign them to training sequences of several lengths.

    The pieces with one ``bin_id``, in the order of ``bin_offset``, are the sequence.
    """
    return pack_sequences(docs, F.octet_length("text"), content=F.col("text").cast("binary"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
