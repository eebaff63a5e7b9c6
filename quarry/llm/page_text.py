"""Main text of web pages, from their markup and what their host repeats.

Every page passes through the suffix array of its host: the token streams of the
host's different pages, outside the articles, are cut into suffixes, which Spark
sorts; the common prefix of neighbours gives the longest string from each place
on that another page has too.  The markup tells the declared article and the
parts that never belong to it; in what it leaves open, the repeated strings are
boilerplate: those that hold a whole block, and ``LONG`` tokens or more within a
block.  Unique text stays.
Passages inside a declared article are never removed, however often other
pages quote them.
"""

from __future__ import annotations

import html as references
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.llm.staging import let, staged, table

RUN = 6
LONG = 20
ARTICLE, OPEN, FRAME, COMMENTS = 0, 1, 2, 3
ORDER = ["host", "suffix", "stream", "at"]

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[|<[!?][^>]*(?:>|\Z)"
    r"|<(script|style|title|textarea|noscript|template|iframe|svg|select|button)\b(?:[^>]*/>|.*?(?:</\1\s*>|\Z))"
    r"|<(/?)([A-Za-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|</?[A-Za-z][^>]*>",
    re.S | re.I,
)
_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody "
    "td tfoot th thead tr ul".split()
)
_HELD = _BLOCKS - frozenset("p li dt dd tr td th hr h1 h2 h3 h4 h5 h6 thead tbody tfoot caption html body".split())
_FRAMES = frozenset("nav footer aside form head menu dialog".split())
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HINTS = frozenset(
    "ad ads advert advertisement advertising sponsored sponsor promo banner cookie cookies consent gdpr notice sidebar "
    "menu nav navigation navbar breadcrumb breadcrumbs footer comment comments respond disqus related share sharing "
    "social newsletter subscribe popup modal widget pagination pager search".split()
)
_COMMENTS = frozenset("comment comments respond disqus".split())


def page_blocks(html: str) -> list[tuple[int, str]]:
    """(zone, text) of each non-empty block of a page, in order.

    Zones are ARTICLE (inside a declared article or main part), FRAME (menus,
    notices and other parts around it), COMMENTS (by readers) and OPEN (the markup does not say).
    White space in a block, line breaks included, becomes one space.
    """
    blocks: list[tuple[int, str]] = []
    held: list[tuple[str, int]] = []
    pieces: list[str] = []
    zone, at = OPEN, 0

    def close() -> None:
        if pieces and (text := " ".join(references.unescape("".join(pieces)).split())):
            blocks.append((zone, text))
        pieces.clear()

    for tag in _TAG.finditer(html):
        pieces.append(html[at : tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if name == "br":
            pieces.append(" ")
        if name not in _BLOCKS:
            continue
        close()
        if name not in _HELD:
            continue
        if tag[2]:
            if any(open_name == name for open_name, _ in held):
                while True:
                    open_name, zone = held.pop()
                    if open_name == name:
                        break
            continue
        names = {w for m in _NAMES.finditer(tag[4] or "") for w in re.split(r"[\s_-]+", (m[1] or m[2] or m[3] or "").lower())}
        held.append((name, zone))
        if zone == COMMENTS or names & _COMMENTS:
            zone = COMMENTS
        elif name in ("article", "main"):
            zone = ARTICLE
        elif name in _FRAMES or names & _HINTS or name == "header" and zone != ARTICLE:
            zone = FRAME
    pieces.append(html[at:])
    close()
    return blocks


def parse_pages(pages: DataFrame) -> DataFrame:
    """(page_id, url, host, blocks) per page; a null html has no blocks, a null url an empty host."""
    block = pa.list_(pa.struct([("zone", pa.int32()), ("text", pa.string())]))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parsed = [[{"zone": z, "text": t} for z, t in page_blocks(h.as_py() or "")] for h in batch.column(3)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(parsed, block)], names=["page_id", "url", "host", "blocks"]
            )

    added = StructType.fromDDL("host string, blocks array<struct<zone: int, text: string>>")
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    return pages.select("page_id", "url", host.alias("host"), "html").mapInArrow(
        parse, StructType([pages.schema["page_id"], pages.schema["url"], *added])
    )


def repeated_lengths(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """(begins, length) of the sorted suffixes ``rows`` (host, suffix, stream, at).

    ``length`` counts the tokens that a suffix shares with the nearest one of another
    stream, 0 below ``RUN``; ``begins`` marks where neighbours stop being of one stream.
    """
    n = len(rows)
    host, suffix, stream = rows.column(0), rows.column(1), rows.column(2)
    size = pc.list_value_length(suffix).to_numpy(zero_copy_only=False)
    tokens = np.zeros((n, LONG + 1), np.int32)
    tokens[np.arange(LONG + 1) < size[:, None]] = suffix.flatten().to_numpy(zero_copy_only=False)
    differ = tokens[1:] != tokens[:-1]
    differ[:, LONG] = True
    common = np.zeros(n + 1, np.int64)
    common[1:n] = np.minimum(differ.argmax(axis=1), np.minimum(size[1:], size[:-1]))
    common[1:n] *= pc.equal(host.slice(1), host.slice(0, n - 1)).to_numpy(zero_copy_only=False)
    common[common < RUN] = 0
    begins = common[:n] == 0
    begins[1:] |= pc.not_equal(stream.slice(1), stream.slice(0, n - 1)).to_numpy(zero_copy_only=False)
    # The least common prefix up to the nearest other stream; the offsets start it anew for each stretch.
    offset = np.cumsum(begins) * 2 * LONG
    before = np.minimum.accumulate(common[:n] - offset) + offset
    after = np.minimum.accumulate((common[1:] + offset)[::-1])[::-1] - offset
    return begins, np.maximum(before, after)


def compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(host, suffix, stream, at, length) of the repeated ones of a task's sorted suffixes.

    Those at both ends of the task keep their ``suffix``, repeated or not, as their
    neighbours may be in the tasks beside it; for the others it is null.
    """
    def found(rows: pa.RecordBatch, length: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
        suffix = pc.if_else(pa.array(end), rows.column(1), pa.scalar(None, rows.column(1).type))
        columns = [rows.column(0), suffix, *rows.columns[2:4], pa.array(length.astype(np.int32))]
        return pa.RecordBatch.from_arrays(columns, names=[*ORDER, "length"]).filter(pa.array(end | (length > 0)))

    held, opening = None, True
    for batch in batches:
        if not len(batch):
            continue
        rows = batch if held is None else pa.concat_batches([held, batch])
        begins, length = repeated_lengths(rows)
        starts = np.flatnonzero(begins[1:]) + 1
        if not len(starts):
            held = rows
            continue
        first, last = (0, max(starts[0] + 1, starts[-1])) if opening else (1, starts[-1])
        end = opening & (np.arange(first, last) <= starts[0])
        yield found(rows.slice(first, last - first), length[first:last], end)
        held, opening = rows.slice(starts[-1] - 1), False
    if held is not None:
        yield found(held, repeated_lengths(held)[1], np.ones(len(held), bool))


def covered_tokens(streams: DataFrame) -> DataFrame:
    """(host, stream, covered, runs) of the token streams that share a run with another one.

    ``streams`` (host, stream, tokens) has a row for each different stream of a host.
    ``covered`` are the places where repeated strings of ``RUN`` tokens or more begin;
    ``runs`` has each place (at) with their length, up to ``LONG``: longer ones are
    repeated from the next place on as well.  Sorted by all columns, a suffix that every
    page has is spread over many tasks.
    """
    numbers = F.transform("tokens", lambda t: F.hash(t))
    cut = let(numbers, lambda t: F.transform(F.sequence(F.lit(1), F.size(t) - (RUN - 1)), lambda i: F.slice(t, i, LONG)))
    suffixes = streams.where(F.size("tokens") >= RUN).select("host", "stream", F.posexplode(cut).alias("at", "suffix")).select(ORDER)
    schema = StructType([*suffixes.schema, *StructType.fromDDL("length int")])
    ordered = suffixes.repartitionByRange(*ORDER).sortWithinPartitions(*ORDER)
    found = staged(ordered.mapInArrow(compare_neighbours, schema), "page-repeats")
    ends = found.where("suffix is not null").select(ORDER).distinct().repartition(1).sortWithinPartitions(*ORDER)
    repeated = found.unionByName(ends.mapInArrow(compare_neighbours, schema)).where("length > 0")
    runs = F.collect_list(F.struct("at", "length")).alias("runs")
    return repeated.groupBy("host", "stream").agg(runs).select("host", "stream", F.array_distinct("runs.at").alias("covered"), "runs")


def unique_blocks(blocks: list[dict], runs: list[dict]) -> list[str]:
    """Texts of the article and of what the repeated ``runs`` leave of the blocks
    that the markup does not decide."""
    reach: dict[int, int] = {}
    for run in runs:
        reach[run["at"]] = max(run["length"], reach.get(run["at"], 0))
    kept, at = [], 0
    for block in blocks:
        if block["zone"] == ARTICLE:
            kept.append(block["text"])
            continue
        end = at + block["words"]
        if block["zone"] == OPEN:
            gone: set[int] = set()
            for start in range(at - LONG, end):
                run = range(max(start, at), min(start + reach.get(start, 0), end))
                if len(run) >= min(LONG, end - at):
                    gone.update(run)
            if left := [word for i, word in enumerate(block["text"].split(" "), at) if i not in gone]:
                kept.append(" ".join(left))
        at = end
    return kept


def main_text(pages: DataFrame) -> DataFrame:
    """Per page: page_id, url, text (blocks joined by an empty line; empty if
    there is none) and n_chars.

    Every row gives one, repeated rows and those without a page_id too; pages
    of a host with equal tokens outside their articles count as one page when
    repeats are sought.  Other columns are ignored.  ``pages`` is read twice,
    which takes less room than keeping all blocks.
    """
    words = F.flatten(F.transform(F.filter("blocks", lambda b: b["zone"] != ARTICLE), lambda b: F.split(b["text"], " ")))
    parsed = parse_pages(pages).withColumn("tokens", words)
    parsed = parsed.withColumn("stream", F.unhex(F.sha2(F.array_join("tokens", " "), 256)))
    repeats = staged(covered_tokens(parsed.select("host", "stream", "tokens").dropDuplicates(["host", "stream"])), "page-runs")
    needed = F.transform("blocks", lambda b: F.struct(
        b["zone"].alias("zone"), F.size(F.split(b["text"], " ")).alias("words"),
        F.when(b["zone"].isin(ARTICLE, OPEN), b["text"]).alias("text"),
    ))
    judged = parsed.select("page_id", "url", "host", "stream", needed.alias("blocks")).join(repeats, ["host", "stream"], "left")

    def unique(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())
            texts = ["\n\n".join(unique_blocks(blocks, runs or [])) for blocks, runs in rows]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    schema = StructType([pages.schema["page_id"], pages.schema["url"], *StructType.fromDDL("text string")])
    texts = judged.select("page_id", "url", "blocks", "runs").mapInArrow(unique, schema)
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page of ``folder``."""
    return main_text(table(spark, folder, "pages"))
