"""Personal data from patterns and from the contexts in which it stands.

E-mail addresses, IP addresses, card and phone numbers that follow the usual
form are found in every text.  They are the seeds of a graph: the words next
to a seed are lexical patterns, and look-alikes that no form fits (a phone
number without its country, an address without a domain ending) stand next to
such words too.  Patterns and instances score each other over a few rounds,
and instances that reliable patterns point to become findings of that kind.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.staging import staged, table

KINDS = ("email", "ip", "card", "phone")
ROUNDS = 3
#: A pattern needs so many different instances of a kind, and so large a share of all it stands with.
LEAST_SUPPORT, LEAST_SCORE = 8, 0.9

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NUMERIC = re.compile(r"[0-9][0-9 .-]+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Possessive and only from the start of a run, so that a long text without white space takes linear time.
_ALIKE = re.compile(r"(?<![^\s@])[^\s@]++@[^\s@]++|[0-9][0-9() .-]{5,}[0-9]")
#: Look-alikes that are dates, spans of years or decimal numbers, and the kind that stands for them in the scores.
_YEAR = "(?:1[0-9]|20)[0-9]{2}"
_OTHER = (
    rf"^(?:{_YEAR}([-.])[0-9]{{1,2}}\1[0-9]{{1,2}}(?: [0-9]{{1,2}})?|[0-9]{{1,2}}([-.])[0-9]{{1,2}}\2{_YEAR}"
    rf"|{_YEAR} ?- ?{_YEAR}|[0-9]+[.][0-9]{{1,2}})$"
)
OTHER = len(KINDS)
_SPAN = "struct<start: int, kind: int, end: int>"


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _octet(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) < 4 and int(part or 0) <= 255


def find_formed(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) in code points of the well-formed items of ``text``, in that order.

    Matches are leftmost and do not overlap within a kind; one that fails its
    check is dropped.  The time is linear in the length of the text.
    """
    found = []
    at, free = text.find("@"), 0
    while at >= 0:
        if domain := _DOMAIN.match(text, at):
            start = at
            while start > free and text[start - 1] in _LOCAL:
                start -= 1
            if start < at:
                free = domain.end()
                found.append((start, 0, free))
        at = text.find("@", at + 1)
    for run in _NUMERIC.finditer(text):
        if run.end() - run.start() < 7:
            continue
        for m in _IP.finditer(text, *run.span()):
            if all(map(_octet, m[0].split("."))):
                found.append((m.start(), 1, m.end()))
        for m in _CARD.finditer(text, *run.span()):
            if 14 <= len(digits := _digits(m[0])) <= 19 and _luhn(digits):
                found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(found)


def _neighbour(text: str, start: int, end: int) -> tuple[str, str]:
    """The lower-cased words before and after a span, at most 40 characters of each."""
    before, after = text[max(0, start - 41) : start].split(), text[end : end + 41].split()
    return "<" + before[-1].lower() if before else "<", ">" + after[0].lower() if after else ">"


def find_mentions(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, counts by kind, the digest of the well-formed spans,
    and ``mentions``: these and the look-alikes (kind -1), with their contexts."""
    mention = pa.struct(
        [("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("item", pa.string()),
         ("before", pa.string()), ("after", pa.string())]
    )
    fields = [("doc_id", pa.int64()), *[(f"n_{k}", pa.int64()) for k in KINDS], ("base_sha256", pa.string())]
    schema = pa.schema([*fields, ("mentions", pa.list_(mention))])

    def find(text: str) -> tuple:
        formed = find_formed(text)
        listed = ",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e in formed)
        seen = [(s, k, e, text[s:e], *_neighbour(text, s, e)) for s, k, e in formed]
        starts, reach = [s for s, _, _ in formed], list(accumulate((e for _, _, e in formed), max, initial=0))
        for m in _ALIKE.finditer(text):
            s, e = m.span()
            if ("@" in m[0] or len(_digits(m[0])) >= 7) and reach[bisect_left(starts, e)] <= s:
                seen.append((s, -1, e, m[0], *_neighbour(text, s, e)))
        counts = [sum(k == kind for _, k, _ in formed) for kind in range(4)]
        return *counts, hashlib.sha256(listed.encode()).hexdigest(), [dict(zip(("start", "kind", "end", "item", "before", "after"), x)) for x in seen]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [find(value.as_py() or "") for value in batch.column(1)]
            if rows:
                columns = [pa.array(c, f.type) for c, f in zip(zip(*rows), list(schema)[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], schema=schema)

    types = (
        "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, "
        "mentions array<struct<start: int, kind: int, end: int, item: string, before: string, after: string>>"
    )
    return docs.select(docs["doc_id"].cast("long"), "text").mapInArrow(scan, types)


def _may_be(item: str, kind: str) -> Column:
    """Whether a look-alike has the make of a kind: an @ for addresses, else enough digits and no more."""
    digits = F.length(F.regexp_replace(item, "[^0-9]", ""))
    address, number = F.contains(F.col(item), F.lit("@")), ~F.contains(F.col(item), F.lit("@"))
    return (
        F.when(F.col(kind) == 0, address)
        .when(F.col(kind) == 1, number & F.col(item).rlike(r"^[0-9]+([.][0-9]+){3}$"))
        .when(F.col(kind) == 2, number & digits.between(12, 19))
        .when(F.col(kind) == 3, number & digits.between(7, 15))
        .otherwise(number)
    )


def score_instances(mentions: DataFrame) -> DataFrame:
    """(item, kind) of the look-alikes in ``mentions`` that reliable patterns point to.

    In every round a pattern's score for a kind is the mean over the distinct
    items it stands with that are well-formed or already rated, and an item's
    is that of its best pattern.  Look-alikes not rated yet say nothing
    about a pattern, however many there are.  Dates and the like are a kind of
    their own, which keeps words such as "on" from pointing to phone numbers.
    """
    kind = F.when((F.col("kind") < 0) & F.col("item").rlike(_OTHER), OTHER).otherwise(F.col("kind")).alias("kind")
    edges = staged(
        mentions.select(kind, "item", F.explode(F.array("before", "after")).alias("pattern")).distinct(), "pattern-items"
    )
    open_patterns = edges.where("kind < 0").select("pattern").distinct()
    edges = edges.join(open_patterns, "pattern", "left_semi")
    seeds = edges.where("kind >= 0").withColumn("score", F.lit(1.0))
    loose = edges.where("kind < 0").drop("kind")
    best = F.max(F.struct("score", -F.col("kind"))).alias("best")
    items = None
    for _ in range(ROUNDS):
        scored = seeds if items is None else seeds.unionByName(loose.join(items, "item"))
        support = scored.groupBy("pattern", "kind").agg(F.sum("score").alias("support"), F.count("*").alias("items"))
        sizes = support.groupBy("pattern").agg(F.sum("items").alias("rated"))
        patterns = (
            support.join(sizes, "pattern")
            .where((F.col("support") >= LEAST_SUPPORT) & (F.col("support") >= LEAST_SCORE * F.col("rated")))
            .select("pattern", "kind", (F.col("support") / F.col("rated")).alias("score"))
        )
        rated = loose.join(patterns, "pattern").where(_may_be("item", "kind")).groupBy("item").agg(best)
        items = staged(rated.select("item", (-F.col("best")["col2"]).alias("kind"), F.col("best.score").alias("score")), "item-scores")
    return items.where(F.col("kind") != OTHER).select("item", F.col("kind").alias("found"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, counts and digest of the well-formed items, and
    ``found``: all spans as (start, kind, end) in order, kinds by their place in KINDS.

    A null text is empty.  Repeated rows of a doc_id must be equal; rows without
    one get their well-formed items only.  Other columns are ignored.
    """
    scanned = staged(find_mentions(docs), "personal-mentions")
    mentions = scanned.select("doc_id", F.inline("mentions"))
    more = (
        mentions.where("kind < 0").join(score_instances(mentions), "item")
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("start", F.col("found").cast("int").alias("kind"), "end")).alias("more"))
    )
    formed = F.transform(
        F.filter("mentions", lambda m: m["kind"] >= 0), lambda m: F.struct(m["start"], m["kind"], m["end"]).cast(_SPAN)
    )
    spans = F.array_sort(F.concat(formed, F.coalesce("more", F.array().cast(f"array<{_SPAN}>"))))
    return scanned.join(more, "doc_id", "left").withColumn("found", spans).drop("mentions", "more")


def mask_text(text: str, starts: list[int], kinds: list[int], ends: list[int]) -> str:
    """``text`` with each span, in order, replaced by its kind; overlapping spans become one, of the first's kind."""
    parts, at = [], 0
    for start, kind, end in zip(starts, kinds, ends):
        if start >= at:
            parts += text[at:start], f"<{KINDS[kind]}>"
        at = max(at, end)
    return "".join([*parts, text[at:]])


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind, as in ``<email>``.

    Repeated rows of a doc_id must be equal, and all stay.  Rows without a doc_id
    are told apart by their texts.
    """

    @F.pandas_udf("string")
    def masked(text: pd.Series, starts: pd.Series, kinds: pd.Series, ends: pd.Series) -> pd.Series:
        rows = zip(text, starts, kinds, ends)
        return pd.Series([t if s is None else mask_text(t, s, k, e) for t, s, k, e in rows], dtype=object)

    key = F.coalesce(docs["doc_id"].cast("long"), F.xxhash64(docs["text"]))
    found = find_personal_data(docs.select(key.alias("doc_id"), docs["text"])).where(F.size("found") > 0)
    spans = found.groupBy(F.col("doc_id").alias("_id")).agg(F.first("found").alias("_found"))
    joined = docs.join(spans, key == spans["_id"], "left")
    joined = joined.withColumn("text", masked("text", "_found.start", "_found.kind", "_found.end"))
    if "n_chars" in docs.columns:
        joined = joined.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return joined.select(*docs.columns)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data in every document of ``folder``."""
    found = find_personal_data(table(spark, folder, "documents"))
    names = F.array(*[F.lit(k) for k in KINDS])
    listed = F.transform("found", lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"]))
    return found.withColumn("spans", F.array_join(listed, ",")).drop("found")
