"""Personal data against plain regular expressions, and page text on made-up pages."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from quarry.llm.page_text import LONG, RUN, covered_tokens, main_text
from quarry.llm.personal_data import KINDS, find_formed, find_personal_data, mask_personal_data, mask_text

FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind: str, text: str) -> bool:
    digits = [int(c) for c in text if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in text.split("."))
    if kind == "card":
        total = sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits)))
        return 14 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def test_formed_items():
    """Made-up strings over the characters that matter."""
    rng = random.Random(7)
    parts = ["a", "b.c", "@", "@x.y", "1", "12", "255", ".", " ", "-", "+1", "(9)", "4111 1111 1111 1111", "\n", "é", "+", "4532015112830366", "300"]
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 25)))
        want = sorted(
            (m.start(), i, m.end()) for i, k in enumerate(KINDS) for m in re.finditer(FORMS[k], text) if valid(k, m[0])
        )
        assert find_formed(text) == want, text
    assert find_formed("1" * 200_000 + "a" * 200_000 + "@" * 50_000) == []


def test_contexts(spark):
    """Made-up phone numbers: those without a country code follow the same word as the well-formed ones."""
    rows = [(i, f"Reach us, hotline +1 (212) 555-01{i:02d} today {i} times") for i in range(40)]
    rows += [(100, "é hotline 212 555 0177 now"), (101, "order 212 555 0178 shipped"), (102, None), (103, "")]
    rows += [(104, "x" * 400_000 + " hotline 212 555 0179"), (105, "a@b.example " * 20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in find_personal_data(docs).collect()}
    assert [tuple(s) for s in got[100].found] == [(10, 3, 22)] and got[100].n_phone == 0
    assert got[101].found == got[102].found == got[103].found == []
    assert got[5].n_phone == 1
    assert [tuple(s) for s in got[104].found] == [(400_009, 3, 400_021)] and len(got[105].found) == 20_000
    masked = {r.doc_id: r.text for r in mask_personal_data(docs).collect()}
    assert masked[100] == "é hotline <phone> now" and masked[101] == "order 212 555 0178 shipped" and masked[102] is None
    assert masked[5] == "Reach us, hotline <phone> today 5 times"
    assert masked[105] == "<email> " * 20_000


def test_contexts_with_many_unseen_items(spark):
    """Made-up numbers: half of those after one word have no country code; another word precedes two kinds."""
    rows = [(i, f"{i} hotline +1 (212) 555-01{i:02d} {i}") for i in range(30)]
    rows += [(100 + i, f"{i} hotline 212 555 02{i:02d} {i}") for i in range(30)]
    rows += [(200 + i, f"{i} contact +1 (212) 555-03{i:02d} {i}") for i in range(15)]
    rows += [(300 + i, f"{i} contact 10.0.0.{i} {i}") for i in range(15)] + [(400, "x contact 212 555 0400 y")]
    rows += [(500 + i, f"{i} on +1 (212) 555-05{i:02d} {i}") for i in range(15)]
    rows += [(600 + i, f"{i} on 2024-05-{i + 10} {i}") for i in range(15)]
    got = {r.doc_id: r.found for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all([s.kind for s in got[i]] == [3] for i in [*range(30), *range(100, 130)]) and got[400] == []
    assert not any(got[600 + i] for i in range(15))


def test_overlapping_spans_become_one():
    assert mask_text("call 0123456789 now", [5, 8, 15], [3, 2, 0], [12, 15, 19]) == "call <phone><email>"
    assert mask_text("", [], [], []) == ""


PAGE = """<!DOCTYPE html><html><head><title>Not this</title><style>p{}</style></head><body class="has-sidebar">
<nav><ul><li><a href="/a">Menu</a></li></ul></nav><div class="cookie-notice">We use cookies</div>
<main><article><header><h1>A &amp; B</h1></header><p><b>One<br>two   three<p>Four &lt;p&gt;</p><script>var x = "</p>";</script>
<aside>Read more</aside><form><input> Sign up</form><!-- hidden <p>text</p> --><p>Last</p></article></main>
<section id="comments"><article><p>First!</p></article></section><footer>&copy; me</footer>"""


@pytest.mark.parametrize("copies", [1, 4])
def test_page_text(spark, copies):
    rows = [(i, f"https://example.org/{i}", PAGE) for i in range(copies)]
    rows += [(50, None, None), (51, "x", ""), (52, "https://example.org", "<p>Plain text only")]
    rows += [
        (60 + i, "http://h.example/", f"<div>Welcome to the site of our great town</div><p>Story number {i} is unlike all others {i}</p>")
        for i in range(4)
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r for r in main_text(pages).collect()}
    for i in range(copies):
        assert got[i].text == "A & B\n\nOne two three\n\nFour <p>\n\nLast"
    assert (got[50].text, got[51].text, got[52].text) == ("", "", "Plain text only")
    assert got[61].text == "Story number 1 is unlike all others 1" and got[61].n_chars == len(got[61].text)
    assert main_text(pages.limit(0)).count() == 0


def test_pages_without_a_declared_article(spark):
    """Copies of a page keep their text, also without an id; what different pages share goes."""
    notice = " ".join(f"term{i}" for i in range(30))
    story = lambda i: " ".join(f"story{i}word{k}" for k in range(12))
    page = lambda i: f"<div>Home News Sport Weather Travel Contact</div><p>{story(i)} {notice} end{i}</p>"
    rows = [(i, "http://a.example/", f"<p>{story(0)}</p>") for i in (1, 2, 2, None)] + [(10 + i, "http://b.example/", page(i)) for i in range(2)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("host", F.lit(1)).withColumn("text", F.lit(1))
    got = sorted(((r.page_id or 0, r.text) for r in main_text(pages).collect()))
    assert got == [(0, story(0)), (1, story(0)), (2, story(0)), (2, story(0)), (10, f"{story(0)} end0"), (11, f"{story(1)} end1")]


def test_repeated_runs_against_all_pairs(spark):
    rng = random.Random(11)
    streams = [("h" if i % 4 else "g", str(i), [rng.choice("ab") for _ in range(rng.randint(0, 40))]) for i in range(24)]
    streams += [("h", f"menu{i}", list("uvwxyz")) for i in range(30)]
    got = {r.stream: sorted(r.covered) for r in covered_tokens(spark.createDataFrame(streams, "host string, stream string, tokens array<string>")).collect()}
    runs = {name: [(host, *tokens[i : i + RUN]) for i in range(len(tokens) - RUN + 1)] for host, name, tokens in streams}
    for name, own in runs.items():
        others = {run for other, found in runs.items() if other != name for run in found}
        assert got.get(name, []) == [i for i, run in enumerate(own) if run in others]


def test_repeated_lengths_against_all_pairs(spark):
    """Made-up streams over few words, and more equal ones than an Arrow batch holds: the longest
    string from each place on that another stream of the host has, in few and in many tasks."""
    rng = random.Random(5)
    streams = [("h" if i % 4 else "g", str(i), [rng.choice("ab") for _ in range(rng.randint(0, 60))]) for i in range(30)]
    streams += [("h", "one word", ["c"] * 70), ("h", "the same word", ["c"] * 9)]
    frame = spark.createDataFrame(streams, "host string, stream string, tokens array<string>")

    def shared(a, b):
        return next((n for n, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))

    want = {}
    for host, name, tokens in streams:
        others = [t[k : k + LONG] for h, other, t in streams if h == host and other != name for k in range(len(t))]
        longest = [max(shared(tokens[i : i + LONG], o) for o in others) for i in range(len(tokens))]
        want[name] = {i: n for i, n in enumerate(longest) if n >= RUN}
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    tasks = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for rows, parts in ((7, 1), (10_000, 40)):
            spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            got = {name: {} for name in want}
            for row in covered_tokens(frame).collect():
                for at, length in sorted(row.runs):
                    got[row.stream][at] = length
            assert got == want
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
        spark.conf.set("spark.sql.shuffle.partitions", tasks)


def test_phrases_in_common_are_no_repeated_passage(spark):
    """Four phrases of six words, each on another page too, make up a paragraph that no other page has."""
    phrase = lambda i: " ".join(f"phrase{i}word{k}" for k in range(6))
    rows = [(i, "http://a.example/", f"<p>{phrase(i)} and page {i} goes on by itself</p>") for i in range(4)]
    rows += [(4, "http://a.example/", f"<p>{' '.join(phrase(i) for i in range(4))}</p>")]
    got = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[4] == " ".join(phrase(i) for i in range(4))


def test_rows_that_repeat_or_lack_an_id_are_masked_once(spark):
    """Made-up addresses; one text stands twice, two have no id."""
    rows = [(1, "write to ada@mail.example"), (1, "write to ada@mail.example"), (None, "or bo@mail.example"), (None, None), (None, "no one"), (2, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("found", F.lit("x"))
    masked = sorted(((r.doc_id, r.text) for r in mask_personal_data(docs).collect()), key=repr)
    expected = [(i, t and t.replace("ada@mail.example", "<email>").replace("bo@mail.example", "<email>")) for i, t in rows]
    assert masked == sorted(expected, key=repr)
    assert mask_personal_data(docs.limit(0)).count() == 0
