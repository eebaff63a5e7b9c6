"""Word-level substring de-duplication with super-k-mers.

Consecutive windows that share a minimiser travel as one packed string to the
minimiser's bucket, where sorting the windows shows which occur more than once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quarry.llm.arrays import Sums, text_slices
from quarry.llm.repeats import merged, repeated_spans, units, without_spans
from quarry.llm.staging import table

WINDOW = 20
GRAM = 6


def _sort_windows(held: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of packed runs that equal an earlier window of their bucket."""
    runs, places, values = [], [], []
    for row, _, data, offsets in text_slices(held["packed"].combine_chunks()):
        hashes, first, _, _ = units(data, offsets, True)
        count = np.maximum(np.diff(first) - WINDOW + 1, 0)
        run = np.repeat(np.arange(len(count)), count)
        place = np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)
        values.append(Sums(hashes).spans(first[run] + place, first[run] + place + WINDOW))
        runs.append(run + row)
        places.append(place)
    run, place, value = map(np.concatenate, (runs, places, values))
    order = np.argsort(value, kind="stable")
    again = np.zeros(len(value), bool)
    again[order[1:]] = value[order[1:]] == value[order[:-1]]
    hit = np.flatnonzero(again)
    return run[hit], place[hit], place[hit] + 1


def strip_repeats(docs: DataFrame, text: bool = False) -> DataFrame:
    """Remove every word under a window of ``WINDOW`` words that also starts
    earlier (smaller doc_id, or the same document further up).

    Returns doc_id, n_words, n_removed and kept_sha256, and with ``text`` the
    kept words joined by one space.  Windows are judged on the input.  Null
    and short texts keep all they have.
    Repeated rows of a doc_id must be equal and count as one document; rows
    without a doc_id keep all they have.  Other columns are ignored.
    """
    docs = docs.select(docs["doc_id"].cast("long"), "text")
    fields = [("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_sha256", pa.string())]
    schema = pa.schema(fields + [("text", pa.string())] * text)

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i, (_, _, data, _) in enumerate(text_slices(batch.column(1), 0)):
                words = data.tobytes().split()
                start, end = merged(batch.column(2).slice(i, 1).flatten())
                kept, at = [], 0
                for s, e in zip(start.tolist(), end.tolist()):
                    kept += words[at:s]
                    at = e
                body = b" ".join(kept + words[at:])
                row = (len(words), int((end - start).sum()), hashlib.sha256(body).hexdigest())
                rows.append(row + (body.decode(),) if text else row)
            columns = [batch.column(0), *[pa.array(c, f.type) for c, f in zip(zip(*rows), list(schema)[1:])]]
            if rows:
                yield pa.RecordBatch.from_arrays(columns, schema=schema)

    spans = repeated_spans(docs, WINDOW, GRAM, True, _sort_windows)
    types = "doc_id long, n_words long, n_removed long, kept_sha256 string" + ", text string" * text
    return without_spans(docs, spans).mapInArrow(strip, types)


def repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document of ``folder`` without repeated passages."""
    return strip_repeats(table(spark, folder, "documents"))
