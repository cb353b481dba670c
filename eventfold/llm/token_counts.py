"""Count byte-level BPE tokens by merging many pre-tokens at once in numpy.

Texts are split into pre-tokens, and each distinct pre-token is merged once.  The
pre-tokens of a batch lie one after another in a flat array of symbol ids.  In each
round every pre-token finds its own pair of lowest merge rank and merges all its
occurrences; pre-tokens without a mergeable pair leave the array.  The symbols that
remain are the tokens.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from eventfold.llm.frames import add_columns

# White space as the vocabulary's split pattern means it (Unicode White_Space).
_SPACE = r"\t-\r \x85\xa0  -     　"
# The split pattern that belongs to the vocabulary.
PRE_TOKENS = (rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+"
              rf"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
# Distinct pre-tokens remembered by a task, and characters split at a time.
CACHE_SIZE = 400_000
SLICE_CHARS = 2_000_000
NO_RANK = np.iinfo(np.int64).max


def byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary: printable bytes are themselves."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {b: chr(b) for b in printable}
    for n, b in enumerate(b for b in range(256) if b not in letters):
        letters[b] = chr(256 + n)
    return [letters[b] for b in range(256)]


class TokenCounter:
    """Token counts under the byte-level BPE vocabulary of a ``tokenizers`` JSON file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab = spec["model"]["vocab"]
        self.size = max(vocab.values()) + 1
        self.symbols = np.array([vocab[x] for x in byte_letters()], dtype=np.int64)
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in merges], dtype=np.int64)
        made = np.array([vocab[a + b] for a, b in merges], dtype=np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.made = keys[order], order, made
        special = [t["content"] for t in spec["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.pattern = regex.compile(PRE_TOKENS)
        self.lengths: dict[str, int] = {}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NO_RANK)

    def merge(self, pieces: list[bytes]) -> np.ndarray:
        """The number of tokens of each non-empty piece."""
        sizes = np.array([len(p) for p in pieces], dtype=np.int64)
        symbols = self.symbols[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
        owner = np.repeat(np.arange(len(pieces)), sizes)
        counts = sizes.copy()
        rank = np.full(len(symbols), NO_RANK)
        rank[:-1] = np.where(owner[1:] == owner[:-1], self._rank(symbols[:-1], symbols[1:]), NO_RANK)
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            lowest = np.minimum.reduceat(rank, starts)
            spans = np.diff(np.r_[starts, len(symbols)])
            live = np.repeat(lowest != NO_RANK, spans)
            if not live.all():
                symbols, owner, rank, lowest = symbols[live], owner[live], rank[live], np.repeat(lowest, spans)[live]
            else:
                lowest = np.repeat(lowest, spans)
            if not len(symbols):
                break
            hit = np.flatnonzero(rank == lowest)
            # In a run such as "aaa" pairs overlap: merge every second one, from the left.
            run = np.r_[True, hit[1:] != hit[:-1] + 1]
            first = hit[np.maximum.accumulate(np.where(run, np.arange(len(hit)), 0))]
            hit = hit[(hit - first) % 2 == 0]
            symbols[hit] = self.made[rank[hit]]
            counts -= np.bincount(owner[hit], minlength=len(counts))
            keep = np.ones(len(symbols), dtype=bool)
            keep[hit + 1] = False
            hit = hit - np.arange(len(hit))
            symbols, owner, rank = symbols[keep], owner[keep], rank[keep]
            changed = np.unique(np.r_[hit, hit[hit > 0] - 1])
            right = np.minimum(changed + 1, len(symbols) - 1)
            same = (owner[changed] == owner[right]) & (right > changed)
            rank[changed] = np.where(same, self._rank(symbols[changed], symbols[right]), NO_RANK)
        return counts

    def _learn(self, pieces: Iterable[str]) -> None:
        missing = sorted(pieces)
        if missing:
            self.lengths.update(zip(missing, self.merge([p.encode() for p in missing]).tolist(), strict=True))

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text; a special token inside a text counts as one."""
        totals, at = [], 0
        while at < len(texts):
            end, chars = at, 0
            while end < len(texts) and (end == at or chars + len(texts[end]) <= SLICE_CHARS):
                chars += len(texts[end])
                end += 1
            if len(self.lengths) > CACHE_SIZE:
                self.lengths.clear()
            split, marks = [], []
            for text in texts[at:end]:
                parts = self.special.split(text) if self.special else [text]
                marks.append(len(parts) - 1)
                split.append([p for part in parts for p in self.pattern.findall(part)])
            self._learn({p for pieces in split for p in pieces} - self.lengths.keys())
            totals += [n + sum(map(self.lengths.__getitem__, pieces)) for n, pieces in zip(marks, split, strict=True)]
            at = end
        return totals


def count_tokens(docs: DataFrame, vocabulary: str, text: str = "text", into: str = "n_tokens",
                 keep_text: bool = True) -> DataFrame:
    """Add the number of tokens of each whole text; null and empty texts have none.

    ``vocabulary`` is the path of a ``tokenizers`` JSON file with a byte-level BPE
    model, readable on every executor.  A column named ``into`` is replaced.
    """
    counters: list[TokenCounter] = []

    def compute(batch: pa.RecordBatch) -> list:
        if not counters:
            counters.append(TokenCounter(vocabulary))
        return [counters[0].count([t or "" for t in batch.column(text).to_pylist()])]

    return add_columns(docs, f"`{into}` long", compute, drop=() if keep_text else (text,))
