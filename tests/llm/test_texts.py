"""Text operators against brute force, known answers and held-out labels."""

import os
import random
import re
import time

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventfold.llm.decontamination import find_benchmark_windows, words_of
from eventfold.llm.main_text import blocks_of, extract_main_text
from eventfold.llm.near_duplicates import near_duplicates
from eventfold.llm.personal_data import base_spans, find_personal_data, passes_luhn, redact
from eventfold.llm.quality import score_quality, train_quality
from eventfold.llm.token_counts import count_tokens

DOCS = "doc_id long, text string, n_words string"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "other") for i, t in enumerate(texts)], DOCS)


def variants(rng, n):
    """Random texts with copies, near copies in chains, and odd ones."""
    words = [f"w{i}" for i in range(400)]
    texts = []
    while len(texts) < n:
        text = rng.choices(words, k=rng.choice([1, 2, 5, 12, 40, 120]))
        for _ in range(rng.choice([1, 1, 3, 12])):
            texts.append(rng.choice([" ", "\n"]).join(text))
            if rng.random() < 0.7:
                text = list(text)
                text[rng.randrange(len(text))] = rng.choice(words).upper()
    return texts[:n] + [None, "", " \t\n", "one", "ONE", "a b", "long " * 5000, "W1 w2\x1fw3"]


@pytest.mark.parametrize("length", [2, 5])
def test_near_duplicates_equal_brute_force(spark, length):
    texts = variants(random.Random(8), 260)
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[i:i + length]) for i in range(max(1, len(w) - length + 1))} if w else set())
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            common = len(a & sets[j])
            if a and sets[j] and 100 * common >= 80 * (len(a) + len(sets[j]) - common):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(documents(spark, texts), shingle_words=length).collect()}
    assert got == {i: (len(s), find(i)) for i, s in enumerate(sets)}


def test_texts_that_share_only_pairs_of_words_are_no_near_duplicates_by_default(spark):
    words = [f"w{i}" for i in range(100)]
    edited = ["new" if i % 20 == 10 else w for i, w in enumerate(words)]
    docs = documents(spark, [" ".join(words), " ".join(edited)])
    assert {r.component_id for r in near_duplicates(docs, shingle_words=2).collect()} == {0}
    assert {r.component_id for r in near_duplicates(docs).collect()} == {0, 1}


def test_near_duplicates_of_nothing(spark):
    assert near_duplicates(documents(spark, ["x"]).limit(0)).count() == 0
    assert [r.component_id for r in near_duplicates(documents(spark, [None, "a b c"])).orderBy("doc_id").collect()] == [0, 1]


@pytest.mark.parametrize("block", [7, 100_000])
def test_benchmark_windows_equal_brute_force(spark, block):
    rng = random.Random(9)
    vocabulary = ["a", "b", "cé", "d1"]
    items = [" ".join(rng.choices(vocabulary, k=k)) for k in (12, 15, 10, 11)] + ["zz yy", "Rare!", "", None, "zz yy"]
    texts = [" ".join(rng.choices(vocabulary, k=300)) for _ in range(20)]
    texts += ["x. " + items[0].upper().replace(" ", "--") + " y", "zz, YY zz yy", "rare", items[1] + " " + items[1], "", None]
    benchmark = spark.createDataFrame([(i if i != 5 else None, t) for i, t in enumerate(items)], "item_id int, text string")
    windows = []
    for i, t in enumerate(items):
        w = words_of((t or "").encode())
        windows += [(w[s:s + 10], i) for s in range(max(1, len(w) - 9))] if w else []
    want = {}
    for d, t in enumerate(texts):
        w, hit, found = words_of((t or "").encode()), set(), set()
        for window, item in windows:
            for s in range(len(w) - len(window) + 1):
                if w[s:s + len(window)] == window:
                    hit.update(range(s, s + len(window)))
                    found.add(str(item))
        want[d] = (len(w), sorted(hit), sorted(found - {"5"}))
    rows = find_benchmark_windows(documents(spark, texts), benchmark, block_windows=block).collect()
    assert {r.doc_id: (r.n_words, r.hit_words, r.item_ids) for r in rows} == want
    assert find_benchmark_windows(documents(spark, texts), benchmark.limit(0)).where("size(hit_words) > 0").count() == 0


def test_token_counts_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, rng = Tokenizer.from_file(path), random.Random(10)
    parts = ["a", "aa", " ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "é", "ß", "1", "²", "़", "😀", "'s", "'LL", "!!", "_", "<|endoftext|>",
             "\x00", "the", "中文", "\r\n"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 14))) for _ in range(3000)]
    texts += [None, "", "a" * 5001, "".join(rng.choices("abcdefghij", k=5000)), "word " * 20_000]
    want = {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}
    assert {r.doc_id: r.n_tokens for r in count_tokens(documents(spark, texts), path).collect()} == want


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p><p>no";</script></head><body class="nav">
<nav><a href="/">Home</a></nav><div class="ad">Buy</div><header>Site</header><article><header><h1>Head &amp; more</h1></header>
<p>One <b>two</b>&nbsp;three<br>four<p>Five<!-- no --><aside>Side</aside> six<form><p>Mail?</form></p><section class="comments"><p>First!</section>
<div>Last 1 &lt; 2</div></article><footer>Foot</footer>"""


def test_marked_pages_keep_their_article(spark):
    rows = [(1, "http://a.example/1", PAGE), (2, None, None), (3, "x", ""), (4, "http://a.example/1", PAGE), (5, "y", "<nav>only</nav>")]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    text = "Head & more\n\nOne two three four\n\nFive\n\nsix\n\nLast 1 < 2"
    assert got == {1: text, 2: "", 3: "", 4: text, 5: ""}


def test_everyday_names_and_broken_markup_lose_no_text():
    def text(body):
        return [t for p, t in blocks_of(f"<article>{body}</article>") if p in ("own", "doubt")]

    assert text('<h2 id="search-engines">A</h2><section id="social-history"><p data-role="share">B</p></section>') == ["A", "B"]
    assert text('<p class="promo">Buy<p>Main text') == ["Buy", "Main text"]
    assert text('<p title="abc>One</p><a href="x">two</a>') == ["One", "two"]
    assert text('<ul><li class="ad">x<li>y</ul><table><tr><td class=ad>q<td>r</table><dl><dt class=ad>s<dd>t</dl>') == ["y", "r", "t"]
    start = time.monotonic()
    assert len(blocks_of("<article>" + "<li><div>x" * 50_000)) == 50_000
    assert time.monotonic() - start < 10


def test_doubtful_blocks_go_only_where_the_host_repeats_them(spark):
    page = '<article><p>{}</p><div class="share">{}</div></article>'
    repeated = "Send this made up page to all of your friends"
    rows = [(i, "http://h.example/", page.format(f"story {i}", repeated if i < 3 else "only here")) for i in range(4)]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {0: "story 0", 1: "story 1", 2: "story 2", 3: "story 3\n\nonly here"}


def test_unmarked_pages_lose_what_their_host_repeats(spark):
    shared = "All rights reserved by the owners of this made up site"
    page = "<body><div>Welcome</div><div>{}</div><div>" + shared + "</div></body>"
    bodies = [f"story number {i} tells of {i * 7} things that happened on day {i}" for i in range(6)]
    rows = [(i, f"http://h.example/{i}", page.format(b)) for i, b in enumerate(bodies)]
    rows += [(10, "http://other.example/", page.format("alone")), (11, "http://copy.example/", page.format("twice")),
             (12, "http://copy.example/b", page.format("twice"))]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [got[i] for i in range(6)] == bodies
    assert got[10] == f"Welcome\n\nalone\n\n{shared}" and got[11] == got[12] == f"Welcome\n\ntwice\n\n{shared}"


def test_runs_that_hosts_repeat_equal_brute_force(spark):
    rng = random.Random(16)
    passages = [[f"p{i}w{j}" for j in range(14)] for i in range(4)]

    def words():
        made = rng.choices("abcdefgh", k=rng.choice([2, 9, 20]))
        for _ in range(rng.choice([0, 1, 2])):
            at, passage = rng.randrange(len(made)), rng.choice(passages)
            made[at:at] = passage[rng.randrange(5):rng.randrange(9, 15)]
        return made

    # Footers are laid around articles, divisions around nothing.
    pages = [(f"http://{rng.choice('xy')}.example/{i}", i % 2, [words() for _ in range(3)]) for i in range(60)]
    pages += [pages[0], pages[1]]

    def runs(block):
        return [tuple(block[i:i + 8]) for i in range(max(1, len(block) - 7))]

    holders = {}
    for url, marked, blocks in pages:
        for run in (r for b in blocks for r in runs(b)):
            holders.setdefault((url[7], marked, run), set()).add(url)
    want = {}
    for i, (url, marked, blocks) in enumerate(pages):
        covered = [len({k for s, r in enumerate(runs(b)) if len(holders[url[7], marked, r]) > 1 for k in range(s, min(s + 8, len(b)))}) for b in blocks]
        own = [" ".join(b) for b, n in zip(blocks, covered, strict=True) if n <= len(b) / 2]
        want[i] = (f"story {url}" if marked else "\n\n".join(own), sum(covered))
    rows = [(i, url, (f"<article>story {url}</article>" if marked else "")
             + "".join(f"<{tag}>{' '.join(b)}</{tag}>" for b in blocks for tag in ["footer" if marked else "div"]))
            for i, (url, marked, blocks) in enumerate(pages)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: (r.text, r.n_repeated) for r in got} == want and len(got) == len(want)
    assert any(n and t.startswith("story") for t, n in want.values())


def test_personal_data_patterns(spark):
    # Made-up addresses and numbers.
    text = "é a.b@c-d.org, 10.0.0.255 or 10.0.0.256; 4111 1111 1111 1111, 4111 1111 1111 1112; +1 (555) 010-9999 @x +1 2"
    row = find_personal_data(documents(spark, [text, None, ""])).orderBy("doc_id").collect()
    assert [(s.kind, text[s.start:s.end]) for s in row[0].spans] == [
        ("email", "a.b@c-d.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    assert row[1].spans == row[2].spans == []
    kept = redact(documents(spark, [text, None, ""])).orderBy("doc_id").collect()
    assert kept[0].text.startswith("é [EMAIL], [IP] or 10.0.0.256; [CARD], 4111") and kept[1].text is None and kept[2].text == ""


def test_spans_equal_the_patterns_on_random_texts():
    email, ip = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    card, phone = re.compile(r"[0-9]([\x20-]?[0-9])+"), re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
    rng = random.Random(15)
    for _ in range(4000):
        text = "".join(rng.choices(["a", "@", ".", "b.c", "1", "25", "256", "007", "-", "+", " ", "é", "4111 1111 1111 1111", "(0)"], k=rng.randint(0, 30)))
        want = [("email", *m.span()) for m in email.finditer(text)]
        want += [("ip", *m.span()) for m in ip.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
        numbers = [(m, re.sub("[^0-9]", "", m[0])) for m in card.finditer(text)]
        want += [("card", *m.span()) for m, digits in numbers if 13 <= len(digits) <= 19 and passes_luhn(digits)]
        want += [("phone", *m.span()) for m in phone.finditer(text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
        assert base_spans(text) == want


def test_long_runs_are_read_once():
    start = time.monotonic()
    assert base_spans("0" * 1_000_000 + "1.1.1.1") == [("ip", 0, 1_000_007)]
    assert base_spans("1" * 1_000_000) == base_spans("a." * 500_000) == base_spans("1.2.3 " * 200_000) == []
    assert time.monotonic() - start < 10


def test_words_that_disclose_a_person_are_removed(spark):
    # A made-up person whose surname appears only near their address, in unrelated sentences.
    fill = [f"w{chr(97 + i)}{chr(97 + j)}x" for i in range(26) for j in range(26)]
    rng = random.Random(12)
    texts = [" ".join(rng.choices(fill, k=30)) for _ in range(400)]
    for i in range(0, 60, 10):
        texts[i] = " ".join(rng.choices(fill, k=6)) + " Quuxley q@site.example " + " ".join(rng.choices(fill, k=6))
    for i in range(100, 130):
        texts[i] = "copied words around r@site.example in one passage"
    rows = {r.doc_id: [(s.kind, texts[r.doc_id][s.start:s.end]) for s in r.spans] for r in find_personal_data(documents(spark, texts)).collect()}
    assert all(rows[i] == [("email", "q@site.example"), ("hint", "Quuxley")] for i in range(0, 60, 10))
    assert all(rows[i] == [("email", "r@site.example")] for i in range(100, 130))
    assert all(not r for i, r in rows.items() if i >= 130)


def test_copies_do_not_hide_words_that_disclose_a_person(spark):
    # A made-up person; each text with their surname has many copies, some inside longer texts.
    fill = [f"w{chr(97 + i)}{chr(97 + j)}x" for i in range(26) for j in range(26)]
    rng = random.Random(14)
    named = [" ".join(rng.choices(fill, k=9)) + " Quuxley q@site.example " + " ".join(rng.choices(fill, k=9)) for _ in range(6)]
    texts = [t + (" " + " ".join(rng.choices(fill, k=9))) * (i % 2) for t in named for i in range(40)]
    # Edited copies of one passage are no independent evidence against its words.
    passage = "a made up notice by Zorbling asks r@site.example about seven green boxes near some old river".split()
    edited = [passage[:i] + [w] + passage[i + 1:] for w in fill[:30] for i in (0, 1, 2, 8, 9, 10, 11, 12)]
    texts += [" ".join(w) for w in edited] + [" ".join(rng.choices(fill, k=30)) for _ in range(400)]
    found = find_personal_data(documents(spark, texts))
    assert found.where("doc_id >= 240 and exists(spans, s -> s.kind = 'hint')").count() == 0
    rows = found.where("doc_id < 240").collect()
    assert all([(s.kind, texts[r.doc_id][s.start:s.end]) for s in r.spans] == [("email", "q@site.example"), ("hint", "Quuxley")] for r in rows)


def test_quality_is_learned_and_held_out_texts_are_ranked(spark):
    rng = random.Random(13)
    words = [f"w{i}" for i in range(3000)]
    good = [" ".join(rng.choices(words, k=40)) + "." for _ in range(150)]
    bad = [" ".join(w + "$$$" for w in rng.choices(words, k=40)) for _ in range(75)] + [(rng.choice(words) + " ") * 30 for _ in range(75)]
    docs = documents(spark, [t for pair in zip(good, bad) for t in pair] + ["", None])
    labels = docs.where("doc_id < 200 or doc_id = 300").select("doc_id", F.when(F.col("doc_id") == 300, None).otherwise(1 - F.col("doc_id") % 2).alias("quality"))
    scores = {r.doc_id: r.score for r in score_quality(docs, train_quality(docs, labels)).collect()}
    assert all((scores[i] >= 0.5) == (i % 2 == 0) for i in range(200, 300))
    assert 0 <= scores[300] == scores[301] <= 1
    untrained = score_quality(docs, train_quality(docs, labels.limit(0)))
    assert untrained.where("score = 0.5").count() == 302
