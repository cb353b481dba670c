"""The operators applied to a folder of tables, each with its production parameters.

Every function takes the session and the folder that holds ``documents.parquet``,
``pages.parquet`` and the other tables, and processes whole tables and whole texts.
"""

from __future__ import annotations

import os
from functools import partial
from operator import eq

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfold.llm.byte_bpe import ByteBpe
from eventfold.llm.decontamination import find_benchmark_windows
from eventfold.llm.frames import joined_sha256
from eventfold.llm.main_text import extract_main_text
from eventfold.llm.near_duplicates import near_duplicates
from eventfold.llm.packing import pack_sequences
from eventfold.llm.personal_data import KINDS, find_personal_data
from eventfold.llm.quality import score_quality, train_quality
from eventfold.llm.ranked_search import rank_documents
from eventfold.llm.spelling import spelling_variants
from eventfold.llm.token_counts import count_tokens
from eventfold.llm.vector_search import top_k

VOCABULARY = "byte_bpe_50k.json"
RANKS = "byte_bpe_50k.tiktoken"
TOKEN_LIMIT = 512
QUERY_STEP = 50


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents for a byte-level model: where each piece of each document goes."""
    return pack_sequences(table(spark, folder, "documents"), F.octet_length("text"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best inner products of every fiftieth vector with all others."""
    vectors = table(spark, folder, "embeddings")
    return top_k(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near duplicates by pairs of words; the first of each group is kept."""
    return near_duplicates(table(spark, folder, "documents"), shingle_words=2).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and of which."""
    found = find_benchmark_windows(table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "benchmark"),
                                   keep_text=False)
    hits = F.size("hit_words").cast("long")
    return found.select("doc_id", "n_words", hits.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
                        joined_sha256(F.col("item_ids")).alias("items_sha256"), (hits > 0).alias("contaminated"))


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document; ``tokenizers`` defaults to the folder in TOKENIZER_DIR."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY)
    docs = table(spark, folder, "documents").select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return count_tokens(docs, path, keep_text=False).select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, its length in code points, and the words around it that the host repeats."""
    return extract_main_text(table(spark, folder, "pages")).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"), "n_repeated")


def _listed(spans: Column) -> Column:
    return F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, all spans, and a digest of the pattern matches."""
    found = find_personal_data(table(spark, folder, "documents").select("doc_id", "text"), keep_text=False)
    base = F.filter("spans", lambda s: s["kind"] != "hint")
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, partial(eq, F.lit(kind)))).cast("long").alias(f"n_{kind}") for kind in KINDS[:4]]
    return found.select("doc_id", *counts, joined_sha256(_listed(base)).alias("base_sha256"), F.array_join(_listed(F.col("spans")), ",").alias("spans"))


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Every third document by id is kept from training, to measure the classifier."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learned from labelled documents that are not held out."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    weights = train_quality(docs, table(spark, folder, "labels"), ~is_held_out())
    return score_quality(docs, weights, keep_text=False).select(
        "doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def token_ids(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's number of tokens, and digests of their ids and of the text decoded from them."""
    bpe = ByteBpe(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANKS))
    ids = F.col("ids")
    return bpe.encode(table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", F.size(ids).cast("long").alias("n_tokens"), F.sha2(bpe.packed(ids), 256).alias("ids_sha256"),
        F.sha2(bpe.decode(ids), 256).alias("decoded_sha256"))


def word_forms(spark: SparkSession, folder: str) -> DataFrame:
    """The near spellings and the usual form of every frequent word in the documents."""
    return spelling_variants(table(spark, folder, "documents"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 best documents for the text of every benchmark item."""
    return rank_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
