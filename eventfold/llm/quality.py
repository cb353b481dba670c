"""Score text quality with logistic regression on hashed word n-grams.

Every word gives two tokens: the lower-cased word and its form (letter case,
trailing punctuation, whether it repeats the word before it).  Unigrams and bigrams
of words, and unigrams to trigrams of forms, are hashed into ``DIMENSIONS`` slots;
a document is the sparse vector of its n-gram shares.  Weights are learned with
follow-the-regularised-leader (FTRL-proximal) updates, whose L1 term keeps the
weights of rare n-grams at zero.

The model is fitted on at most ``SAMPLE_ROWS`` labelled documents, chosen by a hash
of their ids.  All documents are scored.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventfold.llm.frames import add_columns

DIMENSIONS = 1 << 18
SAMPLE_ROWS = 8_000
PASSES = 4
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.5, 1.0
# The intercept's slot follows those of the n-grams.
BIAS = DIMENSIONS
SHARE_SCALE = 10.0
FORM_CACHE = 300_000
_REPEAT = 0x9E3779B1
_MIX = np.uint64(0x9E3779B97F4A7C15)


class WordForms(dict):
    """Word -> (hash of the lower-cased word) << 32 | hash of its form."""

    def __missing__(self, word: str) -> int:
        if len(self) >= FORM_CACHE:
            self.clear()
        core = word.rstrip(string.punctuation)
        case = ("upper" if len(core) > 1 and core.isupper() else "title" if core[:1].isupper()
                else "letters" if core.isalpha() else "mark" if not core else "other")
        form = case + word[len(core):][-3:]
        value = self[word] = zlib.crc32(word.lower().encode()) << 32 | zlib.crc32(form.encode())
        return value


def features(text: str, forms: WordForms) -> np.ndarray:
    """The slot of every n-gram of a text, repeats included."""
    packed = np.array([forms[w] for w in text.split()], dtype=np.uint64)
    if not len(packed):
        return np.empty(0, dtype=np.int64)
    word, form = packed >> np.uint64(32), packed & np.uint64(0xFFFFFFFF)
    form[1:][word[1:] == word[:-1]] ^= np.uint64(_REPEAT)
    pair = form[:-1] * _MIX + form[1:]
    grams = [word, word[:-1] * _MIX + word[1:] + np.uint64(1), form + np.uint64(2), pair + np.uint64(3),
             pair[:-1] * _MIX + form[2:] + np.uint64(4)]
    return ((np.concatenate(grams) * _MIX) >> np.uint64(46)).astype(np.int64)


def fit_ftrl(rows: list[tuple[np.ndarray, np.ndarray, int]]) -> np.ndarray:
    """Weights after ``PASSES`` passes of FTRL-proximal updates over (slots, values, label) rows."""
    z, n = np.zeros(DIMENSIONS + 1), np.zeros(DIMENSIONS + 1)

    def weights(zs: np.ndarray, ns: np.ndarray) -> np.ndarray:
        return np.where(np.abs(zs) <= L1, 0.0, -(zs - np.sign(zs) * L1) / ((BETA + np.sqrt(ns)) / ALPHA + L2))

    for _ in range(PASSES):
        for slots, values, label in rows:
            w = weights(z[slots], n[slots])
            gradient = (1 / (1 + np.exp(-np.clip(w @ values, -35, 35))) - label) * values
            squared = gradient * gradient
            z[slots] += gradient - (np.sqrt(n[slots] + squared) - np.sqrt(n[slots])) / ALPHA * w
            n[slots] += squared
    return weights(z, n)


def train_quality(docs: DataFrame, labels: DataFrame, eligible: Column | None = None, doc_id: str = "doc_id",
                  text: str = "text", label: str = "quality", sample_rows: int = SAMPLE_ROWS) -> np.ndarray:
    """Learn quality weights from labelled documents.

    ``eligible`` limits the labels by a condition on their columns.  Null labels and
    ids take no part.  At most ``sample_rows`` labels, those with the lowest hash of
    their id, are used; this is the model's documented bound.  Without usable labels
    all weights are zero and every score is 0.5.
    """
    usable = labels.where(F.col(doc_id).isNotNull() & F.col(label).isin(0, 1))
    if eligible is not None:
        usable = usable.where(eligible)
    chosen = (usable.groupBy(F.col(doc_id).alias("id")).agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(sample_rows))
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id")
    forms = WordForms()

    def vectorise(batch: pa.RecordBatch) -> list:
        slots, values = [], []
        for data in batch.column("text").to_pylist():
            found, counts = np.unique(features(data or "", forms), return_counts=True)
            slots.append(np.r_[found, BIAS])
            values.append(np.r_[counts * (SHARE_SCALE / max(1, counts.sum())), 1.0])
        return [slots, values]

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        data = pd.concat([*batches, pd.DataFrame(columns=["id", "label", "slots", "values"])]).sort_values("id")
        data = data.sample(frac=1, random_state=7)
        weights = fit_ftrl(list(zip(data.slots, data["values"], data.label, strict=True)))
        yield pd.DataFrame({"weights": [weights.astype(np.float64).tobytes()]})

    vectors = add_columns(rows, "slots array<int>, values array<double>", vectorise, drop=("text",))
    fitted = vectors.repartition(1).mapInPandas(fit, "weights binary").first()
    return np.frombuffer(bytes(fitted.weights)) if fitted else np.zeros(DIMENSIONS + 1)


def score_quality(docs: DataFrame, weights: np.ndarray, text: str = "text", into: str = "score",
                  keep_text: bool = True) -> DataFrame:
    """Add the probability of good quality, 0 to 1; empty and null texts get the intercept's score."""
    model, forms = docs.sparkSession.sparkContext.broadcast(weights), WordForms()

    def score(batch: pa.RecordBatch) -> list:
        w, scores = model.value, []
        for data in batch.column(text).to_pylist():
            slots = features(data or "", forms)
            margin = w[BIAS] + (SHARE_SCALE * w[slots].mean() if len(slots) else 0.0)
            scores.append(1 / (1 + np.exp(-np.clip(margin, -35, 35))))
        return [scores]

    return add_columns(docs, f"`{into}` double", score, drop=() if keep_text else (text,))
