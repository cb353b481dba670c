"""Find and remove personal data, and the words that give it away.

*Base spans* come from patterns: e-mail addresses, IPv4 addresses, payment cards
(Luhn-checked) and international phone numbers.  Every distinct value is a protected
entity.

*Hints* come from the corpus.  With N distinct texts, an entity seen in n(e) independent
contexts and a word t seen in n(t) passages, n(e, t) of them beside the entity, the word
discloses

    log(N / n(e) * n(e, t) / n(t)) / log(N / n(e))

of the entity's information content: 1 when the word appears with this entity only.
Words at or above ``GENERALISE`` are replaced by a general term, those at or above
``REMOVE`` are removed.  A context is the ``CONTEXT`` words on either side of a span.
Contexts that share their lowest-hashed word count once, so copies of one passage
are not mistaken for independent evidence, and ``MIN_CONTEXTS`` are needed that have less
than half of their words in common, as edited copies have more.  Passages are
counted without copies too: a text has one passage per word, the words around its first
occurrence, and passages with the same two lowest-hashed words count once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventfold.llm.frames import IdFilter, add_columns, put_back, set_apart
from eventfold.session import stored

KINDS = ("email", "ip", "card", "phone", "hint")
CONTEXT = 8
MIN_CONTEXTS = 3
GENERALISE, REMOVE = 0.95, 0.99
# One text in this many is read first, to drop words that are too common to disclose anything.
SAMPLE_STEP = 32
# Disclosing words held by a task at once.
BLOCK_WORDS = 1_000_000

# An e-mail address is a run of LOCAL characters, an @ and a DOMAIN; an IPv4 address is four parts of a DOTTED run.
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++)+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WORD = re.compile(r"[^\W\d_]{3,}")


def passes_luhn(digits: str) -> bool:
    """The check-digit test of payment card numbers."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of each address, found from its @ so that long runs are read once."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = end + len(text[end:at].rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        end = domain.end() if domain else at + 1
        if domain:
            yield start, end
        at = text.find("@", end)


def _ips(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of each four parts in a dotted run of numbers, if all are at most 255."""
    for run in DOTTED.finditer(text):
        parts, start = run[0].split("."), run.start()
        for i in range(0, len(parts) - 3, 4):
            end = start + sum(map(len, parts[i:i + 4])) + 3
            numbers = [p.lstrip("0") for p in parts[i:i + 4]]
            if all(len(n) <= 3 and int(n or 0) <= 255 for n in numbers):
                yield start, end
            start = end + 1


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, by kind and then start."""
    spans = [("email", *span) for span in _emails(text)] + [("ip", *span) for span in _ips(text)]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append(("card", *m.span()))
    if "+" in text:
        spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= sum(c in "0123456789" for c in m[0]) <= 15]
    return spans


def word_hash(word: str) -> int:
    """Signed 64-bit hash of a lower-cased word."""
    return int.from_bytes(xxhash.xxh3_64_digest(word.encode()), "big", signed=True)


def _first_places(text: str) -> tuple[list[str], dict[str, int]]:
    """The lower-cased words of a text, and where each occurs first."""
    words = WORD.findall(text.lower())
    return words, dict(zip(reversed(words), range(len(words) - 1, -1, -1)))


def _passage(words: list[str], at: int) -> int:
    """Hash of the two lowest-hashed other words around a place; copies of a passage have the same."""
    around = set(words[max(0, at - CONTEXT):at + CONTEXT + 1]) - {words[at]}
    return word_hash(" ".join(sorted(around, key=xxhash.xxh3_64_intdigest)[:2]))


def _contexts(text: str) -> list[dict]:
    """One row per entity and word around it; ``context`` is the lowest other word hash, ``window`` has all."""
    rows, spans = [], base_spans(text)
    if not spans:
        return rows
    words, first = _first_places(text)
    taken = sorted((s, e) for _, s, e in spans)
    for _, start, end in spans:
        before = WORD.findall(text[max(0, start - 20 * CONTEXT):start])[-CONTEXT:]
        after = WORD.findall(text[end:end + 20 * CONTEXT])[:CONTEXT]
        inside = {w.lower() for s, e in taken if s < end + 20 * CONTEXT and e > start - 20 * CONTEXT for w in WORD.findall(text[s:e])}
        near = {word_hash(w): w for w in map(str.lower, before + after) if w in first and w not in inside}
        hashes = sorted(near)
        entity = word_hash("".join(c for c in text[start:end].lower() if c.isalnum() or c == "@"))
        rows += [{"entity": entity, "word": h, "context": hashes[0] if h != hashes[0] else hashes[1],
                  "passage": _passage(words, first[near[h]]), "window": hashes}
                 for h in hashes if len(hashes) > 1]
    return rows


def disclosing_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """(word, disclosure) for words, by hash, that disclose at least ``GENERALISE`` of some entity."""
    texts = docs.select(F.col(text).alias("text")).where("text is not null")

    def contexts(batch: pa.RecordBatch) -> list:
        return [[_contexts(t) for t in batch.column("text").to_pylist()]]

    seen = add_columns(texts, "found array<struct<entity: long, word: long, context: long, passage: long, window: array<long>>>", contexts,
                       drop=("text",))
    seen = stored(seen.select(F.inline("found")), "entity-contexts")
    joint = (seen.groupBy("entity", "word").agg(F.count_distinct("context").alias("evidence"), F.count_distinct("passage").alias("together"))
             .where(F.col("evidence") >= MIN_CONTEXTS))
    entities = seen.select("entity", "context").distinct().groupBy("entity").agg(F.count("*").alias("contexts"))
    total = F.lit(float(max(2, texts.select(F.xxhash64("text")).distinct().count())))
    joint = joint.join(entities, "entity").where(F.col("contexts") < total).select("entity", "word", "together", "contexts")
    disclosure = 1 - F.log(F.col("passages") / F.col("together")) / F.log(total / F.col("contexts"))
    # A sample finds at most as many passages as there are, so it drops no word that discloses enough.
    for part in (texts.where(F.pmod(F.xxhash64("text"), F.lit(SAMPLE_STEP)) == 0), texts):
        joint = stored(joint, "entity-words")
        joint = (joint.join(_passage_counts(part, IdFilter(joint, "word")), "word", "left")
                 .withColumn("passages", F.greatest("passages", "together")).withColumn("disclosure", disclosure)
                 .where(F.col("disclosure") >= GENERALISE).drop("passages"))
        found, joint = joint, joint.drop("disclosure")
    found = stored(found, "disclosures")
    windows = (seen.join(found.select("entity", "word"), ["entity", "word"]).groupBy("entity", "word", "context").agg(F.min("window").alias("window"))
               .groupBy("entity", "word").agg(F.collect_list("window").alias("windows")))

    def independent(batch: pa.RecordBatch) -> list:
        return [[_are_independent(w) for w in batch.column("windows").to_pylist()]]

    proven = add_columns(windows, "proven boolean", independent, drop=("windows",)).where("proven")
    return found.join(proven, ["entity", "word"]).groupBy("word").agg(F.max("disclosure").alias("disclosure"))


def _are_independent(windows: list[list[int]]) -> bool:
    """Whether ``MIN_CONTEXTS`` of the windows have less than half of their words in common."""
    apart: list[set[int]] = []
    for window in map(set, windows):
        if all(2 * len(window & other) < min(len(window), len(other)) for other in apart):
            apart.append(window)
            if len(apart) == MIN_CONTEXTS:
                return True
    return False


def _passage_counts(texts: DataFrame, wanted: IdFilter) -> DataFrame:
    """(word, passages) of at least the wanted words, by hash."""
    def passages(batch: pa.RecordBatch) -> list:
        known: dict[str, int | None] = {}
        result = []
        for t in batch.column("text").to_pylist():
            words, first = _first_places(t)
            new = [w for w in first if w not in known]
            hashes = np.array([word_hash(w) for w in new], dtype=np.int64)
            known.update((w, int(h) if m else None) for w, h, m in zip(new, hashes, wanted.may_contain(hashes), strict=True))
            result.append([{"word": known[w], "passage": _passage(words, at)} for w, at in first.items() if known[w] is not None])
        return [result]

    rows = add_columns(texts, "found array<struct<word: long, passage: long>>", passages, drop=("text",))
    return rows.select(F.inline("found")).distinct().groupBy("word").agg(F.count("*").alias("passages"))


def find_personal_data(docs: DataFrame, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add ``spans``: an array of (kind, start, end, removed), by kind as in ``KINDS`` and then start.

    Positions are code points, ends exclusive.  Spans of different kinds may overlap.
    ``removed`` is true for hints that disclose nearly everything.  Null and empty
    texts have no spans; a column named ``spans`` is replaced.
    """
    hints = stored(disclosing_words(docs, text), "disclosing-words")
    blocks = max(1, -(-hints.count() // BLOCK_WORDS))
    frame = docs.withColumn("spans", F.array().cast("array<struct<kind: string, start: int, end: int, removed: boolean>>"))
    for block in range(blocks):
        held = dict(map(tuple, hints.where(F.pmod("word", F.lit(blocks)) == block).collect()))
        last = block == blocks - 1
        frame = _add_spans(frame, text, docs.sparkSession.sparkContext.broadcast(held), last, () if keep_text or not last else (text,))
        if not last:
            frame = stored(frame, "personal-data")
    return frame


def _add_spans(frame: DataFrame, text: str, hints, with_base: bool, drop: tuple[str, ...]) -> DataFrame:
    def find(batch: pa.RecordBatch) -> list:
        words, result = hints.value, []
        known: dict[str, float | None] = {}
        for t, old in zip(batch.column(text).to_pylist(), batch.column("spans").to_pylist(), strict=True):
            spans = list(old)
            if t and words:
                distinct = set(WORD.findall(t))
                known.update((w, words.get(word_hash(w.lower()))) for w in distinct.difference(known))
                if any(known[w] is not None for w in distinct):
                    spans += [{"kind": "hint", "start": m.start(), "end": m.end(), "removed": known[m[0]] >= REMOVE}
                              for m in WORD.finditer(t) if known[m[0]] is not None]
            if t and with_base:
                base = base_spans(t)
                inside = [(s, e) for _, s, e in base]
                spans = [{"kind": k, "start": s, "end": e, "removed": False} for k, s, e in base] + sorted(
                    (x for x in spans if not any(s <= x["start"] < e for s, e in inside)), key=lambda x: x["start"])
            result.append(spans)
        return [result]

    return add_columns(frame, "spans array<struct<kind: string, start: int, end: int, removed: boolean>>", find, drop)


def redacted(text: str, spans: list[dict]) -> str:
    """The text with each span replaced by its kind in brackets, or by nothing if it is to be removed."""
    parts, at = [], 0
    for span in sorted(spans, key=lambda x: (x["start"], -x["end"])):
        if span["start"] >= at:
            parts += [text[at:span["start"]], "" if span["removed"] else f"[{span['kind'].upper()}]"]
        at = max(at, span["end"])
    return "".join(parts) + text[at:]


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace personal data and its hints in ``text``; other columns stay as they are."""
    def replace(batch: pa.RecordBatch) -> list:
        pairs = zip(batch.column(text).to_pylist(), batch.column("spans").to_pylist(), strict=True)
        return [[redacted(t, s) if t and s else t for t, s in pairs]]

    found = find_personal_data(set_apart(docs, text), text)
    return put_back(add_columns(found, f"`{text}` string", replace, drop=("spans",)), text, docs.columns)
