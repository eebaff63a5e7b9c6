"""Which parts of a corpus repeat: the shared frame of the substring operators.

Every window of ``length`` units (bytes or words) is filed under its
minimiser, the smallest hash among the short grams inside it.  Equal windows
have equal minimisers, so a run of windows with one minimiser is compared with
the others of that minimiser only.  Runs that equal an earlier one as a whole,
as those inside copied passages do, are settled by their hash.  Just the first
of each kind are packed and compared window by window, and only where different
runs share more than the minimiser: two equal windows also have half of their
other units in common on one side of it.  The rest of the corpus is never shipped.

A minimiser with more than ``CROWDED`` different runs would bring an unbounded
group of texts to one task.  Its windows are compared as single hashes
instead, which Spark combines before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.arrays import BYTE, Sums, mix, text_slices, word_spans
from quarry.llm.staging import staged

CROWDED = 2000
_PLACE = np.uint64((1 << 24) - 1)
_RUN = pa.schema([("key", pa.int64()), ("body", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int32()), ("n", pa.int32()), ("anchor", pa.int32()), ("left", pa.int32()), ("right", pa.int32())])
_PACKED = pa.schema([*(f for f in _RUN if f.name not in ("body", "left", "right")), ("packed", pa.binary())])
_SPAN = pa.schema([("doc_id", pa.int64()), ("start", pa.int32()), ("end", pa.int32())])


def spark_type(schema: pa.Schema) -> str:
    names = {pa.int64(): "long", pa.int32(): "int", pa.binary(): "binary", pa.string(): "string"}
    return ", ".join(f"{f.name} {names[f.type]}" for f in schema)


def units(data: np.ndarray, offsets: np.ndarray, words: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hashes, first unit of each text, start byte, end byte) of the units."""
    if not words:
        places = np.arange(len(data))
        return BYTE[data], offsets, places, places + 1
    start, end, first = word_spans(data, offsets)
    return Sums(BYTE[data]).spans(start, end), first, start, end


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    reach = 1
    while reach * 2 <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[: len(values) - width + reach], values[width - reach :]) if reach < width else values


def _runs(hashes: np.ndarray, first: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """(text, start, windows, anchor, key) of the runs of windows with one minimiser."""
    if len(hashes) < length:
        return (np.zeros(0, np.int64),) * 5
    grams = Sums(hashes).windows(gram)
    found = _least(grams & ~_PLACE | np.arange(len(grams), dtype=np.uint64) & _PLACE, length - gram + 1)
    starts = np.arange(len(found))
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))[: len(found)]
    inside = starts + length <= first[text + 1]
    turn = np.ones(len(found), bool)
    turn[1:] = (found[1:] != found[:-1]) | (text[1:] != text[:-1])
    begin = np.flatnonzero(turn & inside)
    edges = np.flatnonzero(np.append(turn | ~inside, True))
    count = edges[np.searchsorted(edges, begin, "right")] - begin
    anchor = ((found[begin] & _PLACE).astype(np.int64) - begin) % (1 << 24)
    return text[begin], begin, count, anchor, grams[begin + anchor].view(np.int64)


def _sides(
    sums: Sums, begin: np.ndarray, count: np.ndarray, anchor: np.ndarray, alone: np.ndarray, length: int, gram: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the minimiser with what stands before it, and with what follows it.

    A window has half of its other units on one side of the minimiser at least, so
    two equal windows share one of these.  A run whose windows all lie on the other
    side gets a hash of its own, ``alone``.  32 bits do: equal hashes of different
    texts only bring a run along that need not be compared.
    """
    half = (length - gram) // 2
    at = begin + anchor
    left, right = anchor >= half, anchor - count + 1 < half
    before, after = np.where(left, at - half, at), np.where(right, at + length - half + 1, at)
    found = (np.where(left, sums.spans(before, at + gram).view(np.int64), alone), np.where(right, sums.spans(at, after).view(np.int64), alone))
    return found[0].astype(np.int32), found[1].astype(np.int32)


def _again(text: np.ndarray, body: np.ndarray) -> np.ndarray:
    """Which runs equal an earlier run of the same text."""
    order = np.lexsort([body, text])
    again = np.zeros(len(text), bool)
    again[order[1:]] = (text[order[1:]] == text[order[:-1]]) & (body[order[1:]] == body[order[:-1]])
    return again


def runs(docs: DataFrame, length: int, gram: int, words: bool) -> DataFrame:
    """One row per run of consecutive windows of a document that share a minimiser.

    Runs that repeat an earlier one of their own document have a negative ``n``.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for row, _, data, offsets in text_slices(batch.column(1)):
                hashes, first, _, _ = units(data, offsets, words)
                text, begin, count, anchor, key = _runs(hashes, first, length, gram)
                body = Sums(hashes).spans(begin, begin + count + length - 1).view(np.int64)
                again = _again(text, body)
                # Repeats within a text are known here: neighbours become one row, under a key of its own.
                part = np.flatnonzero(~again | np.append(True, ~again[:-1] | (begin[1:] != begin[:-1] + count[:-1]) | (text[1:] != text[:-1]))[: len(again)])
                again, text, begin, anchor = again[part], text[part], begin[part], anchor[part]
                count = np.add.reduceat(count, part) if len(part) else count
                doc = ids[row + text]
                alone = mix((doc * 1_000_003 + begin).view(np.uint64)).view(np.int64)
                left, right = _sides(Sums(hashes), begin, count, anchor, alone, length, gram)
                key = np.where(again, alone, key[part])
                columns = [key, body[part], doc, begin - first[text], np.where(again, -count, count), anchor, left, right]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _RUN)], schema=_RUN)

    return docs.mapInArrow(scan, spark_type(_RUN))


def _sliced(batches: Iterator[pa.RecordBatch], words: bool) -> Iterator[tuple]:
    """Per joined document its runs as NumPy columns and the bytes of each run."""
    for batch in batches:
        lists = batch.column(2)
        for i, (doc, row) in enumerate(zip(batch.column(0).to_pylist(), text_slices(batch.column(1), 0))):
            _, _, data, offsets = row
            found = lists.slice(i, 1).flatten()
            columns = (found.field(k).to_numpy(zero_copy_only=False) for k in range(5))
            yield doc, data, units(data, offsets, words), *columns


def repeated_spans(
    docs: DataFrame, length: int, gram: int, words: bool,
    compare: Callable[[pa.Table], tuple[np.ndarray, np.ndarray, np.ndarray]],
) -> DataFrame:
    """(doc_id, start, end) in units: spans covered by windows that also start earlier.

    ``compare`` gets packed runs sorted by minimiser, document and place, all
    runs of a minimiser together, and returns the repeated windows as (run,
    first window, end window).

    Repeated rows of a document are one document; rows without a doc_id take no part.
    """
    docs = docs.where("doc_id is not null")
    alike = Window.partitionBy("key", "body").orderBy("doc_id", "start")
    shared = [F.count_if(~F.col("whole")).over(Window.partitionBy("key", side)) > 1 for side in ("left", "right")]
    kinds = F.count_if(~F.col("whole")).over(Window.partitionBy("key"))
    found = staged(
        runs(docs, length, gram, words).repartition("key")
        .withColumn("whole", (F.rank().over(alike) > 1) | (F.col("n") < 0))
        .withColumn("near", shared[0] | shared[1]).where("whole or near")
        .select("key", "doc_id", "start", "n", "anchor", "whole", (kinds > CROWDED).alias("crowded")),
        "repeated-runs",
    )
    whole = found.where("whole").select("doc_id", "start", (F.col("start") + F.abs("n") + (length - 1)).alias("end"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The runs of joined documents as text, or window by window as hashes (``key``) if crowded."""
        for doc, data, (hashes, _, begin, end), key, start, count, anchor, crowded in _sliced(batches, words):
            body, few = data.tobytes(), ~crowded
            packed = [body[begin[s] : end[s + n + length - 2]] for s, n in zip(start[few], count[few])]
            places = np.concatenate([np.arange(s, s + n) for s, n in zip(start[crowded], count[crowded])] or [start[:0]])
            single = Sums(hashes).spans(places, places + length).view(np.int64)
            none = np.zeros(len(places), np.int32)
            pairs = [(key[few], single), (start[few], places), (count[few], none), (anchor[few], none)]
            keys, starts, counts, anchors = map(np.concatenate, pairs)
            columns = [keys, np.full(len(keys), doc), starts, counts, anchors, packed + [None] * len(places)]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _PACKED)], schema=_PACKED)

    def spans(tables: Iterator[pa.Table]) -> Iterator[pa.RecordBatch]:
        for held in tables:
            place = np.stack([held[c].to_numpy() for c in ("key", "doc_id", "start")])
            held = held.filter(pa.array(np.append(True, (place[:, 1:] != place[:, :-1]).any(axis=0))))
            run, first, last = compare(held)
            doc, start = (held[c].to_numpy()[run] for c in ("doc_id", "start"))
            columns = [doc, start + first, start + last + length - 1]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _SPAN)], schema=_SPAN)

    listed = found.where("not whole").groupBy("doc_id").agg(F.collect_list(F.struct("key", "start", "n", "anchor", "crowded")).alias("runs"))
    candidates = docs.join(listed, "doc_id").select("doc_id", "text", "runs")
    packed = staged(candidates.mapInArrow(pack, spark_type(_PACKED)), "packed-runs")
    few = packed.where("packed is not null").repartition("key").sortWithinPartitions("key", "doc_id", "start")
    cold = few.mapInArrow(lambda batches: spans(_whole_keys(batches)), spark_type(_SPAN))
    single = packed.where("packed is null").select("key", "doc_id", "start")
    earliest = single.groupBy("key").agg(F.min(F.struct("doc_id", "start")).alias("earliest"))
    hot = (
        single.join(earliest, "key")
        .where(F.struct("doc_id", "start") > F.col("earliest"))
        .select("doc_id", "start", (F.col("start") + length).alias("end"))
    )
    return whole.unionByName(cold).unionByName(hot)


def _whole_keys(batches: Iterator[pa.RecordBatch], rows: int = 20_000) -> Iterator[pa.Table]:
    """Tables of about ``rows`` sorted rows that never part the rows of one key."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(len(b) for b in held) < rows:
            continue
        together = pa.Table.from_batches(held)
        keys = together["key"].to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut:
            yield together.slice(0, cut)
        held = together.slice(cut).to_batches()
    if held:
        yield pa.Table.from_batches(held)


def without_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) with the list of each document's ``spans``, empty for most."""
    gathered = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return docs.join(gathered, "doc_id", "left").select("doc_id", "text", "spans")


def merged(spans: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs that a document's spans cover."""
    if not len(spans):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    start, end = (spans.field(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in (0, 1))
    order = np.argsort(start, kind="stable")
    start, reach = start[order], np.maximum.accumulate(end[order])
    gap = np.flatnonzero(start[1:] > reach[:-1])
    return start[np.append(0, gap + 1)], reach[np.append(gap, len(reach) - 1)]
