"""Byte-level BPE encoding and decoding with a two-tier lookup.

A text is split into pre-tokens.  A minimal perfect hash over the vocabulary
resolves those that are one token already; the others are merged pair by
pair, lowest rank first, with a heap over linked byte runs, in O(n log n)
however long the pre-token is.  Each worker remembers a bounded number of
pre-tokens it has met.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import struct
from collections.abc import Iterator

import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession

from quarry.llm.staging import table

#: How the vocabulary's authors split text; white space is Unicode's.
SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"""
    r"""|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"""
)
#: Results kept by a worker, and the longest pre-token among them in characters.
REMEMBERED, LONGEST_REMEMBERED = 500_000, 64
#: Documents whose ids a worker holds at a time.
HELD = 500


class PerfectHash:
    """Minimal perfect hash of ``keys``: hash, then displace per bucket.

    Buckets with several keys look for a displacement that sends all of them
    to free slots; single keys take what is left, stored as a negative number.
    """

    def __init__(self, keys: list[bytes]) -> None:
        self.size = len(keys)
        buckets: list[list[int]] = [[] for _ in range(max(1, self.size))]
        hashes = [xxhash.xxh3_64_intdigest(k) for k in keys]
        for h in hashes:
            buckets[h % self.size].append(h)
        self.moves = [0] * self.size
        taken = bytearray(self.size)
        order = sorted(range(self.size), key=lambda b: -len(buckets[b]))
        free = 0
        for b in order:
            held = buckets[b]
            if not held:
                break
            if len(held) == 1:
                while taken[free]:
                    free += 1
                taken[free] = 1
                self.moves[b] = -1 - free
                continue
            move = 1
            while True:
                slots = {self._slot(h, move) for h in held}
                if len(slots) == len(held) and not any(taken[s] for s in slots):
                    break
                move += 1
            for s in slots:
                taken[s] = 1
            self.moves[b] = move

    def _slot(self, h: int, move: int) -> int:
        return ((h ^ move) * 0x9E3779B97F4A7C15 >> 24 & 0xFFFFFFFFFF) % self.size

    def __call__(self, key: bytes) -> int:
        """The slot of ``key``; any slot for other keys."""
        h = xxhash.xxh3_64_intdigest(key)
        move = self.moves[h % self.size]
        return -1 - move if move < 0 else self._slot(h, move)


class ByteBpe:
    """Encoder and decoder for one table of token ranks and its perfect hash."""

    def __init__(self, ranks: dict[bytes, int], place: PerfectHash | None = None) -> None:
        self.ranks = ranks
        self.place = place or PerfectHash(list(ranks))
        self.slots: list[tuple[bytes, int]] = [(b"", -1)] * len(ranks)
        for token, rank in ranks.items():
            self.slots[self.place(token)] = (token, rank)
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(SPLIT).findall
        self.known: dict[str, bytes] = {}

    def merge(self, piece: bytes) -> list[int]:
        """Token ids of ``piece``: the adjacent pair of lowest rank merges first, the leftmost of equals."""
        rank_of, n = self.ranks.get, len(piece)
        after = list(range(1, n + 2))  # where the run that starts here ends
        before = list(range(-1, n))
        # Rank of the pair that starts here; a heap entry is out of date once this has changed.
        paired = [rank_of(piece[i : i + 2]) for i in range(n - 1)] + [None, None]
        heap = [r << 40 | i for i, r in enumerate(paired) if r is not None]
        heapq.heapify(heap)
        while heap:
            top = heapq.heappop(heap)
            i = top & 0xFFFFFFFFFF
            if paired[i] != top >> 40:
                continue
            j = after[i]
            k = after[i] = after[j]
            paired[j] = None
            before[k] = i
            paired[i] = r = rank_of(piece[i : after[k]]) if k < n else None
            if r is not None:
                heapq.heappush(heap, r << 40 | i)
            if i:
                p = before[i]
                paired[p] = r = rank_of(piece[p:k])
                if r is not None:
                    heapq.heappush(heap, r << 40 | p)
        ids, i = [], 0
        while i < n:
            ids.append(rank_of(piece[i : after[i]]))
            i = after[i]
        return ids

    def _resolve(self, word: str) -> bytes:
        piece = word.encode()
        token, rank = self.slots[self.place(piece)]
        ids = [rank] if token == piece else self.merge(piece)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(word) <= LONGEST_REMEMBERED:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            self.known[word] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        known, resolve = self.known, self._resolve
        return b"".join([known.get(w) or resolve(w) for w in self.split(text)])

    def decode(self, ids: bytes) -> bytes:
        tokens = self.tokens
        return b"".join([tokens[i] for i in memoryview(ids).cast("I")])


def read_ranks(path: str) -> dict[bytes, int]:
    """Token ranks from a file with one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], text: bool = False) -> DataFrame:
    """Per row of ``docs``: doc_id, n_tokens, the digests of the ids and of the
    decoded bytes, and with ``text`` the ids themselves (``ids``, binary).

    A null text is empty and has no tokens.  The vocabulary, of a fixed size,
    is broadcast.
    """
    shared = docs.sparkSession.sparkContext.broadcast((ranks, PerfectHash(list(ranks))))
    fields = [("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())]
    if text:
        fields.append(("ids", pa.binary()))
    schema = pa.schema(fields)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(*shared.value)
        for batch in (whole.slice(at, HELD) for whole in batches for at in range(0, len(whole), HELD)):
            rows = []
            for value in batch.column(1):
                ids = bpe.encode(value.as_py() or "")
                row = (len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(bpe.decode(ids)).hexdigest())
                rows.append(row + (ids,) if text else row)
            columns = [pa.array(c, f.type) for c, f in zip(zip(*rows), list(schema)[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], schema=schema)

    types = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids binary" * text
    return docs.select(docs["doc_id"].cast("long"), "text").mapInArrow(encode, types)


def byte_tokens(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts and digests of every document of ``folder``; the vocabulary
    defaults to the multilingual one in the folder TOKENIZER_DIR."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return encode_documents(table(spark, folder, "documents"), read_ranks(path))
