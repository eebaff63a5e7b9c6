"""Stretches in which a document says the same few words over and over.

A suffix automaton of such a stretch holds, along the suffix links from a prefix
to the root, all strings that end there.  Appending a word *accesses* that path
in a link-cut forest whose preferred paths are coloured with the place where
their strings last ended.  Where the distance to that place is the length of one
of the path's strings, the string stands twice in a row: a square, which is then
extended to the whole run.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quarry.llm.arrays import BYTE, Sums, text_slices, word_spans

SHORTEST = 6
REPEATS = 4
GRAM = 3


def suffix_automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """(link, length, prefix): suffix link and longest length of every state, and the
    state of every prefix.  State 0 is the root."""
    go: list[dict[int, int]] = [{}]
    link, length, prefix, last = [-1], [0], [], 0
    for word in words:
        new, at = len(go), last
        go.append({})
        length.append(length[last] + 1)
        link.append(0)
        while at >= 0 and word not in go[at]:
            go[at][word] = new
            at = link[at]
        if at >= 0:
            old = go[at][word]
            if length[old] != length[at] + 1:
                copy = len(go)
                go.append(go[old].copy())
                length.append(length[at] + 1)
                link.append(link[old])
                link[old] = copy
                while at >= 0 and go[at].get(word) == old:
                    go[at][word] = copy
                    at = link[at]
                old = copy
            link[new] = old
        prefix.append(new)
        last = new
    return link, length, prefix


def squares(words: list[int]) -> Iterator[tuple[int, int]]:
    """(last word, period) of squares whose half is no repetition itself: all but
    those that end in a run of the same period that has been reported before."""
    link, length, prefix = suffix_automaton(words)
    # Each preferred path is a splay tree by depth; its root has the colour, and the path's parent.
    above = [max(parent, 0) for parent in link]
    shallow, deep, colour = ([0] * len(link) for _ in range(3))

    def rotate(x: int) -> bool:
        """Lift ``x`` over its parent; whether it is now the root."""
        y = above[x]
        z = above[y]
        if shallow[y] == x:
            inner = shallow[y] = deep[x]
            deep[x] = y
        else:
            inner = deep[y] = shallow[x]
            shallow[x] = y
        if inner:
            above[inner] = y
        above[y], above[x] = x, z
        if z and shallow[z] == y:
            shallow[z] = x
        elif z and deep[z] == y:
            deep[z] = x
        else:
            colour[x] = colour[y]
            return True
        return False

    def splay(x: int) -> None:
        y = above[x]
        root = not y or (shallow[y] != x and deep[y] != x)
        while not root:
            y = above[x]
            z = above[y]
            if z and (shallow[z] == y or deep[z] == y):
                rotate(y if (shallow[z] == y) == (shallow[y] == x) else x)
            root = rotate(x)

    for end, state in enumerate(prefix, 1):
        below = 0
        while state:
            splay(state)
            if deep[state]:
                colour[deep[state]] = colour[state]
            deep[state] = below
            period = end - colour[state]
            if colour[state] and length[above[state]] < period <= length[state]:
                yield end - 1, period
            below, state = state, above[state]
        colour[below] = end


def runs(words: list[int], start: int = 0, end: int | None = None) -> set[tuple[int, int, int]]:
    """(start, length, period) of every run with a square in ``words[start:end]``.

    A run is at least ``SHORTEST`` words and ``REPEATS`` periods long, its period
    is the smallest, and no neighbouring word extends it.
    """
    found, known = set(), {}
    for last, period in squares(words[start:end]):
        last += start
        if last < known.get(period, 0):
            continue
        first, stop = last - period, last + 1
        while first and words[first - 1] == words[first - 1 + period]:
            first -= 1
        while stop < len(words) and words[stop] == words[stop - period]:
            stop += 1
        known[period] = stop
        if stop - first >= max(SHORTEST, REPEATS * period):
            found.add((first, stop - first, period))
    return found


def periodic_stretches(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, start, end) of the stretches of words that can hold a run.

    After its first period, every three words of a run have stood at most a
    period earlier, and at least two more periods of such places follow one
    another.  Places whose last occurrence is too far for the stretch around them
    are taken out until none is left to take; no run is lost.
    """
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    gram = Sums(hashes).windows(GRAM)
    inside = text[: len(gram)] == text[GRAM - 1 :][: len(gram)]
    at = np.flatnonzero(inside)
    at = at[np.lexsort((text[at], gram[at]))]
    same = (gram[at[1:]] == gram[at[:-1]]) & (text[at[1:]] == text[at[:-1]])
    back = np.full(len(hashes) + 1, len(hashes) + 1)
    back[at[1:][same]] = (at[1:] - at[:-1])[same]
    near = np.flatnonzero(back <= len(hashes))
    while True:
        fresh = np.ones(len(near), bool)
        fresh[1:] = (np.diff(near) > 1) | (np.diff(text[near]) > 0)
        group = np.cumsum(fresh) - 1
        longest = (np.bincount(group) + GRAM - 1)[group] // (REPEATS - 1)
        keep = back[near] <= longest
        if keep.all():
            break
        near = near[keep]
    heads = np.flatnonzero(fresh)
    start, last = near[heads], near[np.append(heads[1:], len(near)) - 1] if len(near) else near
    return text[start], np.maximum(start - longest[heads], first[text[start]]), last + GRAM


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Find the runs of every document, and keep only the first period of each.

    Words are what stands between ASCII white space, numbered from 0.  A run is a
    stretch of six or more words that repeats its first ``period`` words at least
    four times.  Returns doc_id, n_words, ``runs`` (start, length, period; by start,
    then period), ``strongest`` (the run with the most repeats, the first if tied)
    and ``text``, the kept words joined by single spaces.

    Null and short texts have no runs and keep all words.  Rows are judged one by
    one: ids may be null or repeat, and other columns are ignored.  A worker needs
    about a kilobyte for each word of the longest repetitive stretch.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("runs", pa.list_(run)), ("strongest", run), ("text", pa.string())])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, stop, data, offsets in text_slices(batch.column(1)):
                begin, finish, first = word_spans(data, offsets)
                hashes = Sums(BYTE[data]).spans(begin, finish)
                found: dict[int, set] = {}
                for text, start, end in zip(*(a.tolist() for a in periodic_stretches(hashes, first))):
                    base = int(first[text])
                    words = hashes[base : first[text + 1]].tolist()
                    found.setdefault(text, set()).update(runs(words, start - base, end - base))
                rows = []
                for text in range(stop - row):
                    words = data[offsets[text] : offsets[text + 1]].tobytes().split()
                    ordered = sorted(found.get(text, ()), key=lambda r: (r[0], r[2]))
                    strongest = min(ordered, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None)
                    kept = words
                    if ordered:
                        dropped = np.zeros(len(words), bool)
                        for start, length, period in ordered:
                            dropped[start + period : start + length] = True
                        kept = [word for word, drop in zip(words, dropped.tolist()) if not drop]
                    names = run.names
                    rows.append((len(words), [dict(zip(names, r)) for r in ordered], strongest and dict(zip(names, strongest)), b" ".join(kept).decode()))
                columns = [pa.array(values, field.type) for values, field in zip(zip(*rows), list(schema)[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, stop - row), *columns], schema=schema)

    shape = "struct<start: long, length: long, period: long>"
    rows = docs.select(docs["doc_id"].cast("long"), docs["text"])
    return rows.mapInArrow(work, f"doc_id long, n_words long, runs array<{shape}>, strongest {shape}, text string")
