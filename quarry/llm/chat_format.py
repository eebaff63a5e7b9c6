"""Chat formatting: whole conversations as one training text with a loss mask.

The text is put together column by column: segment lengths give the place of
every header, role and message in one buffer allocated beforehand, and NumPy
copies them there.  No Python code runs per turn.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.arrays import text_slices
from quarry.llm.turns import conversation_digests, ordered_turns, record_batches

PIECE = 1 << 26


@dataclass(frozen=True)
class Template:
    """``start role middle text end`` for every turn.

    In roles and texts, a backslash after its first character keeps a control
    string from being read as one; ``plain`` takes it away again.  No control
    string may contain the first character of any after its own first.
    """

    start: str = "<|im_start|>"
    middle: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    others: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    learned: str = "assistant"

    def _controls(self) -> tuple[str, str]:
        every = (self.start, self.middle, self.end, *self.others)
        first = "".join(sorted({re.escape(c[0]) for c in every}))
        return f"([{first}])", f"(\\\\*(?:{'|'.join(re.escape(c[1:]) for c in every)}))"

    def escaped(self, texts: pa.Array) -> pa.Array:
        first, rest = self._controls()
        return pc.replace_substring_regex(texts, first + rest, r"\1\\\2")

    def plain(self, text: str) -> str:
        first, rest = self._controls()
        return re.sub(first + r"\\" + rest, r"\1\2", text)

    def turns(self, text: str) -> list[tuple[str, str]]:
        """(role, text) of every turn of a formatted text."""
        found = re.findall("(.*?)".join(map(re.escape, (self.start, self.middle, self.end))), text, re.DOTALL)
        return [(self.plain(role), self.plain(said)) for role, said in found]


def assembled(segments: list[bytes | pa.Array], rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(buffer, starts, ends): for each row its segments one after another, a fixed
    string or that row's value of a column, and where each of them lies."""
    lengths = np.empty((rows, len(segments)), np.int64)
    for at, segment in enumerate(segments):
        lengths[:, at] = len(segment) if isinstance(segment, bytes) else pc.binary_length(segment).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths).reshape(lengths.shape)
    starts = ends - lengths
    out = np.empty(int(ends[-1, -1]) if rows else 0, np.uint8)
    for at, segment in enumerate(segments):
        if isinstance(segment, bytes):
            out[starts[:, at, None] + np.arange(len(segment))] = np.frombuffer(segment, np.uint8)
            continue
        for row, end, data, offsets in text_slices(segment):
            if end - row == 1:
                out[starts[row, at] : ends[row, at]] = data
            else:
                out[np.repeat(starts[row:end, at] - offsets[:-1], np.diff(offsets)) + np.arange(len(data))] = data
    return out, starts, ends


def format_conversations(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """Conversations (conv_id, turn, role, text) as texts with a loss mask.

    Returns conv_id, place, n_turns, ``formatted`` and ``loss``: the byte spans of
    ``formatted`` that hold what the template's ``learned`` role says, escapes
    included.  Turns come in order of ``turn``, nulls first.  A conversation is one
    row; one that is longer than 64 MB or lies on the border of two tasks comes
    in several, and run together in the order of ``place`` they are the whole.

    Null role and text count as empty, null conv_id as one conversation.
    Repeated rows are repeated turns; other columns are ignored.
    """
    schema = pa.schema([
        ("conv_id", pa.int64()), ("place", pa.int64()), ("n_turns", pa.int64()), ("formatted", pa.string()),
        ("loss", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
    ])

    def formatted(rows: pa.Table, edges: np.ndarray) -> pa.RecordBatch:
        role, text = (pc.fill_null(rows[c].combine_chunks(), "") for c in ("role", "text"))
        parts = [template.start.encode(), template.escaped(role), template.middle.encode(), template.escaped(text), template.end.encode()]
        data, starts, ends = assembled(parts, len(rows))
        base = np.append(starts[:, 0], len(data))[edges]
        learned = np.flatnonzero(pc.equal(role, template.learned).to_numpy(zero_copy_only=False))
        own = base[np.searchsorted(edges, learned, "right") - 1]
        spans = pa.StructArray.from_arrays([pa.array(starts[learned, 3] - own), pa.array(ends[learned, 3] - own)], ["start", "end"])
        texts = pa.LargeStringArray.from_buffers(len(edges) - 1, pa.py_buffer(base), pa.py_buffer(data))
        first = pa.array(edges[:-1])
        return pa.RecordBatch.from_arrays([
            rows["conv_id"].combine_chunks().take(first), rows["place"].combine_chunks().take(first), pa.array(np.diff(edges)),
            texts.cast(pa.string()), pa.ListArray.from_arrays(pa.array(np.searchsorted(learned, edges), pa.int32()), spans),
        ], schema=schema)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch] if held is None else [*held.to_batches(), batch])
            if not len(rows):
                continue
            ids = rows["conv_id"].combine_chunks()
            edges = np.append(0, pc.run_end_encode(ids).run_ends.to_numpy())
            whole = edges if rows.slice(edges[-2]).nbytes > PIECE else edges[:-1]
            if len(whole) > 1:
                yield formatted(rows.slice(0, whole[-1]), whole)
            held = rows.slice(whole[-1]) if whole[-1] < len(rows) else None
        if held is not None:
            yield formatted(held, np.array([0, len(held)]))

    columns = "conv_id long, place long, n_turns long, formatted string, loss array<struct<start: long, end: long>>"
    rows = ordered_turns(turns).select(F.col("conv_id").cast("long"), "place", "role", "text")
    return rows.mapInArrow(work, columns)


def read_back(formatted: DataFrame, template: Template = Template()) -> DataFrame:
    """What formatted conversations say, read from their texts and masks alone.

    Returns conv_id, n_turns, turns_sha256 (role, line feed, text, line feed for each
    turn), loss_chars and loss_sha256 (all that lies under the mask, without
    escapes) and formatted_chars.
    """
    schema = pa.schema([
        ("conv_id", pa.int64()), ("place", pa.int64()), ("turns", pa.string()), ("loss", pa.string()),
        ("n_turns", pa.int64()), ("loss_chars", pa.int64()), ("formatted_chars", pa.int64()),
    ])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                for conv, place, text, loss in zip(*(c.to_pylist() for c in batch.columns)):
                    turns, data = template.turns(text), text.encode()
                    learned = "".join(template.plain(data[s["start"] : s["end"]].decode()) for s in loss)
                    yield conv, place, "".join(f"{r}\n{t}\n" for r, t in turns), learned, len(turns), len(learned), len(text)

        return record_batches(rows(), schema, 500)

    columns = "conv_id long, place long, turns string, loss string, n_turns long, loss_chars long, formatted_chars long"
    said = formatted.select("conv_id", "place", "formatted", "loss").mapInArrow(work, columns)
    found = conversation_digests(
        said, ["place"], {"turns_sha256": "turns", "loss_sha256": "loss"}, ["n_turns", "loss_chars", "formatted_chars"]
    )
    return found.select("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")
