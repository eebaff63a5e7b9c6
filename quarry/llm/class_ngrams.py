"""Language-model scores from Brown class bigrams.

P(word | previous) = P(class | previous class) * P(word | class).

1. ``encode_chunks`` writes the corpus once as chunks of word numbers, each
   chunk with the list of its own words, so later passes touch no text.
2. Exchange clustering moves the ``CORE`` most frequent words between classes
   while the likelihood of their bigrams rises.  That table has a fixed size,
   so it happens on the driver.
3. Every other training word joins the class whose neighbours are most like
   its own.  Spark adds up what stands before and after each word in all
   training documents; this and all else that grows with the corpus stays there.
4. Class bigrams and each word's share of its class give the scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.arrays import LOWER_BYTE, Sums, list_array, text_slices, word_spans
from quarry.llm.staging import let, staged, table

CHUNK_BYTES = 12 << 20
CORE = 400
CLASSES = 40
OTHER = CLASSES  # in place of a class: words not clustered yet, and in the end those that training has not seen
SIDES = 2 * (CLASSES + 1)  # what can stand before a word, then what can follow it
SWEEPS = 4
END = 1  # the word number hash of the end of a text


def encode_chunks(docs: DataFrame) -> DataFrame:
    """Chunks of about ``CHUNK_BYTES`` of text from ``docs`` (doc_id, text, held_out).

    Columns: chunk (its number), doc_ids, held_out, sizes (tokens of each
    document, its end included), tokens (places in ``words``, compressed), words
    (hashes) and counts (occurrences in training documents).
    """
    schema = pa.schema(
        [("chunk", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("held_out", pa.list_(pa.bool_())),
         ("sizes", pa.list_(pa.int64())), ("tokens", pa.binary()), ("words", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64()))]
    )

    def pack(chunk: int, ids: list, held: list, sizes: list, streams: list) -> pa.RecordBatch:
        words, tokens = np.unique(np.concatenate(streams), return_inverse=True)
        size = np.concatenate(sizes)
        train = np.repeat(~np.concatenate(held), size)
        counts = np.bincount(tokens[train], minlength=len(words))
        values = [chunk, ids, np.concatenate(held), size, pa.compress(tokens.astype("<i4").tobytes(), "zstd", asbytes=True), words.view(np.int64), counts]
        return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, schema)], schema=schema)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        ids, held, sizes, streams, held_bytes = [], [], [], [], 0
        for batch in batches:
            doc_ids = batch.column(0).to_pylist()
            out = batch.column(2).to_numpy(zero_copy_only=False).astype(bool)
            for row, end, data, offsets in text_slices(batch.column(1)):
                start, stop, first = word_spans(data, offsets)
                words = Sums(LOWER_BYTE[data]).spans(start, stop)
                streams.append(np.insert(words, first[1:], np.uint64(END)))
                ids += doc_ids[row:end]
                held.append(out[row:end])
                sizes.append(np.diff(first) + 1)
                held_bytes += len(data)
                if held_bytes >= CHUNK_BYTES:
                    yield pack(chunk, ids, held, sizes, streams)
                    chunk += 1
                    ids, held, sizes, streams, held_bytes = [], [], [], [], 0
        if ids:
            yield pack(chunk, ids, held, sizes, streams)

    types = (
        "chunk long, doc_ids array<long>, held_out array<boolean>, sizes array<long>, tokens binary, "
        "words array<long>, counts array<long>"
    )
    return docs.mapInArrow(encode, types)


def frequent_words(chunks: DataFrame) -> np.ndarray:
    """The end of a text and the ``CORE`` words used most in training, ordered by hash.

    A chunk counts the words that make up over a 20,000th of it, so that rare ones are not shuffled.
    """
    size = F.aggregate("counts", F.lit(0).cast("long"), lambda total, n: total + n)
    often = let(size, lambda size: F.filter(F.arrays_zip("words", "counts"), lambda w: (w["counts"] * 20_000 > size) & (w["words"] != END)))
    counts = chunks.select(F.inline(often)).groupBy("words").agg(F.sum("counts").alias("n"))
    return np.sort(np.array([END] + [r["words"] for r in counts.orderBy(F.desc("n"), "words").limit(CORE).collect()], np.int64))


def core_symbols(words: np.ndarray, core: np.ndarray) -> np.ndarray:
    """Each word's place in ``core``, or ``len(core)``."""
    place = np.minimum(np.searchsorted(core, words), len(core) - 1)
    return np.where(core[place] == words, place, len(core))


def _row(batch: pa.RecordBatch, row: int) -> dict:
    """One chunk's lists as NumPy arrays."""
    out = {}
    for name, column in zip(batch.schema.names, batch.columns):
        value = column[row]
        out[name] = value.values.to_numpy(zero_copy_only=False) if isinstance(value, pa.ListScalar) else value.as_py()
    return out


def _tokens(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(each token's place in the chunk's words, where texts start, which tokens are for training)."""
    sizes = row["sizes"]
    tokens = np.frombuffer(pa.decompress(row["tokens"], int(sizes.sum()) * 4, "zstd", asbytes=True), "<i4")
    return tokens, np.cumsum(sizes) - sizes, np.repeat(~np.array(row["held_out"], bool), sizes)


def _before(symbol: np.ndarray, starts: np.ndarray, end: int) -> np.ndarray:
    """The symbol before each token; a text starts after an end."""
    before = np.empty_like(symbol)
    before[1:] = symbol[:-1]
    before[starts] = end
    return before


def count_bigrams(chunks: DataFrame, symbols: Callable[[dict], np.ndarray], size: int, end: int) -> np.ndarray:
    """How often each of ``size`` symbols follows each other one in the training
    documents; ``symbols`` gives the symbol of every word of a chunk."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size, np.int64)
        for batch in batches:
            for row in range(len(batch)):
                values = _row(batch, row)
                tokens, starts, train = _tokens(values)
                symbol = symbols(values).astype(np.int64)[tokens]
                total += np.bincount(_before(symbol, starts, end)[train] * size + symbol[train], minlength=size * size)
        pair = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(total[pair])], names=["pair", "n"])

    found = chunks.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(size * size)
    out[found["pair"].to_numpy(np.int64)] = found["n"].to_numpy(np.float64)
    return out.reshape(size, size)


def exchange_classes(bigrams: np.ndarray, classes: int = CLASSES) -> np.ndarray:
    """Class of every symbol but the last: each in turn moves to where the likelihood of the bigrams is highest.

    The last symbol stands for all other words and stays alone in class ``classes``.
    """
    entropy = lambda x: x * np.log(np.maximum(x, 1))
    volume = bigrams.sum(axis=0) + bigrams.sum(axis=1)
    order = np.argsort(-volume[:-1], kind="stable")
    member = np.full(len(bigrams), classes)
    member[order] = np.arange(len(order)) % classes
    one = np.eye(classes + 1)
    for _ in range(SWEEPS):
        moved = 0
        for w in order[volume[order] > 0]:
            held = one[member]
            held[w] = 0
            table_ = held.T @ bigrams @ held
            after, before = bigrams[w] @ held, bigrams[:, w] @ held
            self_ = bigrams[w, w]
            rows, columns = table_.sum(axis=1) + before, table_.sum(axis=0) + after
            # Joining class k changes its row, its column and, where they cross, one cell.
            gain = (entropy(table_ + after) - entropy(table_)).sum(axis=1) + (entropy(table_ + before[:, None]) - entropy(table_)).sum(axis=0)
            cell = np.diag(table_)
            gain += entropy(cell + after + before + self_) - entropy(cell + after) - entropy(cell + before) + entropy(cell)
            gain -= entropy(rows + bigrams[w].sum()) - entropy(rows) + entropy(columns + bigrams[:, w].sum()) - entropy(columns)
            best = int(np.argmax(gain[:classes]))
            if gain[best] > gain[member[w]] + 1e-9:
                member[w] = best
                moved += 1
        if not moved:
            break
    return member


def side_weights(bigrams: np.ndarray, member: np.ndarray) -> np.ndarray:
    """log P(neighbour | class) for each of the ``SIDES`` and each class, smoothed with the neighbours' own shares."""
    held = np.eye(CLASSES + 1)[member]
    pairs = held.T @ bigrams @ held
    sides = []
    for counts in (pairs, pairs.T):
        share = (counts.sum(axis=1) + 1) / (counts.sum() + CLASSES + 1)
        sides.append(np.log((counts + 10 * share[:, None]) / (counts.sum(axis=0) + 10))[:, :CLASSES])
    return np.concatenate(sides)


def count_sides(chunks: DataFrame, core: np.ndarray, member: np.ndarray) -> DataFrame:
    """(word, sides) for every training word of a chunk: how often each of the
    ``SIDES`` stands beside it, as count * SIDES + side."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                values = _row(batch, row)
                tokens, starts, train = _tokens(values)
                near = member[core_symbols(values["words"], core)][tokens]
                end = member[core_symbols(np.array([END]), core)[0]]
                after = np.append(near[1:], end)
                after[starts[1:] - 1] = end
                key = tokens[train].astype(np.int64) * SIDES
                key, n = np.unique(np.concatenate([key + _before(near, starts, end)[train], key + SIDES // 2 + after[train]]), return_counts=True)
                word, first = np.unique(key // SIDES, return_index=True)
                sides = list_array(n * SIDES + key % SIDES, np.diff(np.append(first, len(key))))
                yield pa.RecordBatch.from_arrays([pa.array(values["words"][word]), sides], names=["word", "sides"])

    return chunks.mapInArrow(count, "word long, sides array<long>")


def assign_classes(chunks: DataFrame) -> DataFrame:
    """(word, n, class) for every word of the training documents."""
    core = frequent_words(chunks)
    end = int(core_symbols(np.array([END]), core)[0])
    bigrams = count_bigrams(chunks, lambda row: core_symbols(row["words"], core), len(core) + 1, end)
    member = exchange_classes(bigrams)
    weights = side_weights(bigrams, member)

    def choose(words: np.ndarray, sides: np.ndarray) -> pa.RecordBatch:
        symbol = core_symbols(words, core)
        best = np.where(symbol < len(core), member[symbol], np.argmax(sides @ weights, axis=1))
        n = sides[:, : SIDES // 2].sum(axis=1).astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(words), pa.array(n), pa.array(best.astype(np.int32))], names=["word", "n", "class"])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, sides = np.zeros(0, np.int64), np.zeros((0, SIDES))
        for batch in batches:
            if not len(batch):
                continue
            # Rows come in order of their word; the last word may go on in the next batch.
            found = np.concatenate([words, batch.column(0).to_numpy()])
            words, place = np.unique(found, return_inverse=True)
            sizes = np.diff(batch.column(1).offsets.to_numpy())
            packed = batch.column(1).flatten().to_numpy()
            cell = np.repeat(place[len(found) - len(batch) :], sizes) * SIDES + packed % SIDES
            total = np.bincount(cell, packed // SIDES, len(words) * SIDES).reshape(-1, SIDES)
            total[: len(sides)] += sides
            yield choose(words[:-1], total[:-1])
            words, sides = words[-1:], total[-1:]
        yield choose(words, sides)

    rows = count_sides(chunks, core, member).repartition("word").sortWithinPartitions("word")
    return rows.mapInArrow(assign, "word long, n long, class int")


def class_model(pairs: np.ndarray, volume: np.ndarray, single: np.ndarray) -> np.ndarray:
    """log10 of what a word's count is multiplied by, for each previous and each own class.

    ``pairs`` counts class bigrams, ``volume`` the tokens of each class and
    ``single`` its words seen once: so many tokens, and one more, are set aside
    for words that training has not seen, which share the last row and column.
    """
    share = (pairs.sum(axis=0) + 1) / (pairs.sum() + len(pairs))
    follow = (pairs + 10 * share) / (pairs.sum(axis=1, keepdims=True) + 10)
    aside = single + 1
    follow = np.vstack([follow, aside / aside.sum() @ follow])
    return np.log10(np.column_stack([follow / (volume + aside), follow @ (aside / (volume + aside))]))


def score_documents(docs: DataFrame, held_out) -> DataFrame:
    """Per document: doc_id, held_out, n_tokens, n_known, train_tokens,
    base_score (smoothed unigrams) and score (class bigrams), both log10.

    The model learns from the documents where the column ``held_out`` is not
    true.  A null text is only its end.  Every row is scored,
    repeated ones and those without a doc_id too.
    """
    rows = docs.select(docs["doc_id"].cast("long"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    chunks = staged(encode_chunks(rows), "encoded-chunks")
    classes = staged(assign_classes(chunks), "word-classes")
    volume, single, words = np.zeros(CLASSES), np.zeros(CLASSES), 0
    for row in classes.groupBy("class").agg(F.sum("n").alias("n"), F.count_if(F.col("n") == 1).alias("single"), F.count("*").alias("words")).collect():
        volume[row["class"]], single[row["class"]] = row["n"], row["single"]
        words += row["words"]
    total = int(volume.sum())
    listed = chunks.select("chunk", F.posexplode("words").alias("at", "word")).join(classes, "word", "left")
    known = (
        listed.groupBy("chunk").agg(F.array_sort(F.collect_list(F.struct("at", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("class", F.lit(OTHER)).alias("class")))).alias("w"))
        .select("chunk", F.col("w.n").alias("known"), F.col("w.class").alias("classes"))
    )
    chunks = staged(chunks.drop("counts", "words").join(known, "chunk"), "counted-chunks")
    end = classes.where(F.col("word") == END).first()
    end = end["class"] if end else OTHER
    pairs = count_bigrams(chunks, lambda row: row["classes"], CLASSES + 1, end)[:CLASSES, :CLASSES]
    model = class_model(pairs, volume, single)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                values = _row(batch, row)
                tokens, starts, _ = _tokens(values)
                own, count = values["classes"][tokens], values["known"][tokens]
                base = np.log10((count + 1) / (total + words + 1))
                sizes = values["sizes"]
                columns = [
                    batch["doc_ids"][row].values, np.array(values["held_out"], bool), sizes, np.add.reduceat((count > 0).astype(np.int64), starts),
                    np.full(len(sizes), total), np.add.reduceat(base, starts),
                    np.add.reduceat(model[_before(own, starts, end), own] + np.log10(np.maximum(count, 1)), starts),
                ]
                yield pa.RecordBatch.from_arrays(
                    [c if isinstance(c, pa.Array) else pa.array(c) for c in columns],
                    names=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
                )

    return chunks.mapInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every document of ``folder``, a seventh of them held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_documents(table(spark, folder, "documents"), held_out)
