"""Byte-level substring de-duplication by externally sorted, induced suffixes.

Suffixes that start at minimisers are the sample.  Spark ships them as tuples
and sorts them on disk; each bucket orders them by what follows, together
with the length of the common prefix of neighbours.  From that order the
order of the suffixes one byte further left is induced, again and again: a
stable sort by the byte in front, which carries the common-prefix lengths
along.  So all suffixes of a repeated passage are sorted though only a few
were compared byte by byte, and a common prefix of ``LENGTH`` bytes marks a
repeated string.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quarry.llm.arrays import text_slices
from quarry.llm.repeats import merged, repeated_spans, without_spans
from quarry.llm.staging import table

LENGTH = 100
GRAM = 32


def _common_prefix(bucket: np.ndarray, tails: np.ndarray) -> np.ndarray:
    """Length that each row of ``tails`` shares with the one above; 0 across buckets."""
    common = np.zeros(len(tails) + 1, np.int64)
    for at in range(1, len(tails), 1 << 16):
        end = min(at + (1 << 16), len(tails))
        differ = tails[at:end] != tails[at - 1 : end - 1]
        length = np.where(differ.any(axis=1), differ.argmax(axis=1), LENGTH)
        common[at:end] = np.where(bucket[at:end] == bucket[at - 1 : end - 1], length, 0)
    return common


def _induce_suffixes(held: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of packed runs that equal an earlier window of their bucket."""
    key, count, anchor = (held[c].to_numpy() for c in ("key", "n", "anchor"))
    (_, _, data, offsets), = text_slices(held["packed"].combine_chunks(), 1 << 62)
    data = np.append(data, np.zeros(LENGTH, np.uint8))
    sample = offsets[:-1] + anchor
    tails = data[sample[:, None] + np.arange(LENGTH)]
    tails[np.arange(LENGTH) >= (offsets[1:] - sample)[:, None]] = 0
    bucket = np.cumsum(np.append(0, key[1:] != key[:-1]))
    columns = np.concatenate([tails, np.zeros((len(tails), -LENGTH % 8), np.uint8)], axis=1).view(">u8")
    order = np.lexsort([*columns.T[::-1].astype(np.uint64), bucket])
    common = _common_prefix(bucket[order], tails[order])
    runs, places = [], []
    for back in range(LENGTH - GRAM + 1):
        if back:
            # One byte to the left: equal bytes keep their order, and their common prefix grows by one.
            front = bucket[order] * 256 + data[sample[order] - back]
            turn = np.argsort(front, kind="stable")
            same = front[turn[1:]] == front[turn[:-1]]
            ranges = np.stack([turn[:-1][same] + 1, turn[1:][same] + 1], axis=1).ravel()
            order, carried = order[turn], np.zeros(len(turn) + 1, np.int64)
            if len(ranges):
                carried[1:-1][same] = np.minimum.reduceat(common, ranges)[::2] + 1
            common = carried
        present = back > anchor[order] - count[order]
        groups = np.cumsum(common[:-1] < LENGTH)
        rows, group = order[present], groups[present]
        if len(rows):
            first = np.minimum.reduceat(rows, np.flatnonzero(np.append(True, group[1:] != group[:-1])))
            again = rows[rows != first[np.cumsum(np.append(0, group[1:] != group[:-1]))]]
            runs.append(again)
            places.append(anchor[again] - back)
        # Suffixes that cannot reach the length any more, or end here, drop out.
        nearest = np.maximum(common[:-1], common[1:])
        stay = (anchor[order] > back) & (nearest + anchor[order] - back >= LENGTH)
        if not stay.any():
            break
        at = np.flatnonzero(stay)
        lowest = np.zeros(len(at) + 1, np.int64)
        if len(at) > 1:
            ranges = np.stack([at[:-1] + 1, at[1:] + 1], axis=1).ravel()
            lowest[1:-1] = np.minimum.reduceat(common, ranges)[::2]
        order, common = order[at], lowest
    run, place = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (runs, places))
    return run, place, place + 1


def strip_repeats(docs: DataFrame, text: bool = False) -> DataFrame:
    """Remove every byte under a string of ``LENGTH`` bytes that also starts
    earlier (smaller doc_id, or the same document further up).

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and
    kept_sha256, and with ``text`` the kept bytes.  Strings are judged on the
    input and never cross documents.  Null and short texts keep all they have.
    Repeated rows of a doc_id must be equal and count as one document; rows
    without a doc_id keep all they have.  Other columns are ignored.
    """
    docs = docs.select(docs["doc_id"].cast("long"), "text")
    fields = [(n, pa.int64()) for n in ("doc_id", "n_bytes", "n_removed", "n_spans")] + [("kept_sha256", pa.string())]
    schema = pa.schema(fields + [("kept", pa.binary())] * text)

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i, (_, _, data, _) in enumerate(text_slices(batch.column(1), 0)):
                start, end = merged(batch.column(2).slice(i, 1).flatten())
                edges = np.concatenate([[0], np.stack([start, end], axis=1).ravel(), [len(data)]]).tolist()
                whole = data.tobytes()
                body = b"".join([whole[s:e] for s, e in zip(edges[::2], edges[1::2])])
                row = (len(whole), len(whole) - len(body), len(start), hashlib.sha256(body).hexdigest())
                rows.append(row + (body,) if text else row)
            if rows:
                columns = [batch.column(0), *[pa.array(c, f.type) for c, f in zip(zip(*rows), list(schema)[1:])]]
                yield pa.RecordBatch.from_arrays(columns, schema=schema)

    spans = repeated_spans(docs, LENGTH, GRAM, False, _induce_suffixes)
    types = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * text
    return without_spans(docs, spans).mapInArrow(strip, types)


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document of ``folder`` without repeated strings."""
    return strip_repeats(table(spark, folder, "documents"))
