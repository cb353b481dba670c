"""Token ids and spelling variants against a library and brute force."""

import os
import random
import zlib

import tiktoken
from pyspark.sql import functions as F

from eventfold.llm.byte_bpe import ByteBpe, merges
from eventfold.llm import spelling
from eventfold.llm.spelling import are_near, near_spellings, spelling_variants

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def test_token_ids_equal_the_library_and_decode_to_the_text(spark):
    bpe, rng = ByteBpe(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")), random.Random(10)
    assert sum(map(len, merges(bpe.ranks).values())) == len(bpe.ranks) - 256
    library = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=bpe.ranks, special_tokens={})
    parts = ["a", "aa", " ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "é", "ß", "1", "²", "़", "😀", "'s", "'LL", "!!", "_", "<|endoftext|>", "\x00",
             "the", "中文", "\r\n", "￿"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(300)]
    texts += [None, "", "a" * 5001, "ab-" * 3000, "".join(rng.choices("abcdefghij", k=1000)), "word " * 20_000]
    docs = spark.createDataFrame([(t, "kept") for t in texts], "text string, word string")
    encoded = bpe.encode(docs)
    assert encoded.columns == ["text", "word", "ids"]
    rows = encoded.select("text", "ids", bpe.decode(F.col("ids")).alias("decoded"), bpe.packed(F.col("ids")).alias("packed")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.ids == library.encode_ordinary(r.text or "")
        assert bytes(r.decoded) == (r.text or "").encode()
        assert bytes(r.packed) == b"".join(i.to_bytes(4, "little") for i in r.ids)
    assert bpe.encode(docs.limit(0)).count() == 0


def test_rows_hold_no_copy_of_the_known_words(spark):
    bpe = ByteBpe(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    plan = bpe.encode(spark.createDataFrame([("some words",)], "text string"))._jdf.queryExecution().optimizedPlan().toString()
    assert "scalar-subquery" in plan and "AS common_" not in plan


def changed(rng, word):
    at, kind, letter = rng.randrange(len(word)), rng.randrange(3), rng.choice("abetßéxq")
    return word[:at] + (letter if kind else "") + word[at + (kind < 2):]


def brute_force(words):
    near = {w: [v for v in words if are_near(w, v)] for w in words}
    return {w: (len(v), min(v, key=lambda x: (-words[x], x))) for w, v in near.items() if v}


def test_near_words_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(spelling, "COPY_WORDS", 9)
    assert are_near("abc", "abd") and are_near("abc", "ab") and are_near("bc", "abc") and not are_near("abc", "abc")
    assert not are_near("abcd", "bacd") and not are_near("ab", "abcd")
    rng, words = random.Random(3), {}
    for _ in range(150):
        word = "".join(rng.choices("aeinorstldumzéß", k=rng.choice([6, 7, 9, 30])))
        for _ in range(rng.choice([1, 2, 6])):
            words[word] = rng.choice([5, 6, 50, 300])
            word = changed(rng, word)
    frame, want = spark.createDataFrame(list(words.items()), "word string, n long"), brute_force(words)
    for levels, block in ((1, 7), (3, 1000), (12, 1000)):
        got = {r.word: (r.n_near, r.form) for r in near_spellings(frame, levels, block).collect()}
        assert got == want


def test_variants_of_documents_equal_brute_force(spark):
    rng = random.Random(4)
    base = ["".join(rng.choices("aeinorstlé", k=8)) for _ in range(12)]
    pool = [w for w in base for _ in range(80)] + [v for w in base for v in [changed(rng, w)] * 8] + ["SHORT", "Groß"]
    texts = [" 1".join(rng.choices(pool, k=60)).title() for _ in range(150)] + [None, "", "x" * 100_000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    counts = {}
    for i, t in enumerate(texts):
        letters = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c if c.isascii() and c.isalpha() or "\xc0" <= c <= "\xff" else " " for c in t or "")
        for run in letters.split():
            h = zlib.crc32(f"{i}:{run}".encode())
            word = run[:h % len(run)] + run[h % len(run) + 1:] if h % 199 == 0 else run
            counts[word] = counts.get(word, 0) + 1
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = brute_force(words)
    forms = {w: f for w, (_, f) in near.items() if words[f] >= 5 * words[w]}
    assert forms

    def root(w):
        return root(forms[w]) if w in forms else w

    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants(docs).collect()}
    assert got == {w: (forms.get(w), root(w), n, near.get(w, (0,))[0], words.get(forms.get(w))) for w, n in words.items()}
    assert spelling_variants(docs.limit(0)).count() == 0
