"""Remove passages that occur more than once in a corpus, word for word.

A passage of ``window`` words repeats when its word sequence also starts
somewhere else. Each window belongs to the bucket of its minimiser, the n-gram
with the smallest hash among those in it, so equal windows always meet.
Consecutive windows mostly share a minimiser and travel together as one packed
string. Only minimisers that occur twice or more are sent at all. In a bucket the
windows themselves are sorted, and equal neighbours are repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dossier.llm.joins import by_ids
from dossier.llm.words import Words, hash_words, ngrams
from dossier.session import checkpointed

WINDOW = 35
#: Words of the n-grams among which minimisers are chosen.
NGRAM = 10
#: A minimiser with more runs than this is too common for one bucket: its windows travel alone, each by its own hash.
CROWDED = 2_000
RUNS = "key LONG, doc_id LONG, first LONG, windows INT"


def minimiser_runs(words: Words, window: int, ngram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of consecutive windows with one minimiser: text, first window, number of windows, minimiser.

    A run ends where the minimiser's place changes, so that equal windows are never in one run.
    """
    grams = ngrams(words.hashes, ngram)
    lowest, width, span = np.arange(len(grams), dtype=np.int32), 1, window - ngram + 1
    while width < span:  # place of the first minimum among the n-grams of a window, by doubling
        step = min(width, span - width)
        left, right = lowest[: max(0, len(lowest) - step)], lowest[step:]
        lowest = np.where(grams[right] < grams[left], right, left)
        width += step
    counts = np.maximum(np.diff(words.starts) - window + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    own = lowest[words.starts[text] + place] if len(text) else np.zeros(0, np.int32)
    first = np.flatnonzero(np.concatenate(([True], (own[1:] != own[:-1]) | (place[1:] == 0)))) if len(own) else np.zeros(0, np.int64)
    return text[first], place[first], np.diff(np.append(first, len(own))), grams[own[first]].view(np.int64)


def _runs(window: int, ngram: int):
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, first, n, key = minimiser_runs(hash_words(batch["text"], lower=False), window, ngram)
            yield pa.RecordBatch.from_arrays(
                [pa.array(key), batch["doc_id"].take(pa.array(text)), pa.array(first), pa.array(n.astype(np.int32))],
                ["key", "doc_id", "first", "windows"])

    return runs


def _packed(window: int):
    """Cut the runs out of the texts. A crowded run is cut into single windows, keyed by their text."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text, runs in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary()), batch["runs"].to_pylist(), strict=True):
                words = (text.as_py() or b"").split()
                for run in runs:
                    first, n = run["first"], run["windows"]
                    if run["crowded"]:
                        for at in range(first, first + n):
                            packed = b" ".join(words[at : at + window])
                            rows.append((int.from_bytes(hashlib.blake2b(packed, digest_size=8).digest(), "little", signed=True), doc_id, at, packed, True))
                    else:
                        rows.append((run["key"], doc_id, first, b" ".join(words[first : first + n + window - 1]), False))
                if len(rows) > 20_000:
                    yield _table(rows)
                    rows = []
            yield _table(rows)

    def _table(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True)) or [()] * 5
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.bool_()), strict=True)],
            ["key", "doc_id", "first", "packed", "single"])

    return pack


def _repeated(window: int):
    """Sort the windows of each bucket. Single windows come sorted, and only the last one is held."""

    def repeats(windows: list[tuple[bytes, int, int]]) -> Iterator[tuple[int, int, int]]:
        windows.sort()
        found = [w[1:] for i, w in enumerate(windows)
                 if (i and windows[i - 1][0] == w[0]) or (i + 1 < len(windows) and windows[i + 1][0] == w[0])]
        found.sort()
        begin = 0
        for i in range(1, len(found) + 1):  # neighbouring windows become one stretch of words
            if i == len(found) or found[i][0] != found[i - 1][0] or found[i][1] > found[i - 1][1] + 1:
                yield found[begin][0], found[begin][1], found[i - 1][1] + window
                begin = i

    def table(rows: list[tuple[int, int, int]]) -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True)) or [()] * 3
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "begin", "end"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, out, last = None, [], [], (b"", 0, 0)
        for batch in batches:
            for key, doc_id, first, packed, single in zip(*(batch[x].to_pylist() for x in ("key", "doc_id", "first", "packed", "single")), strict=True):
                if single:
                    if packed == last[0]:
                        out += [(doc_id, first, first + window), *([(last[1], last[2], last[2] + window)] if last[1] is not None else [])]
                        last = (packed, None, None)
                    else:
                        last = (packed, doc_id, first)
                    continue
                if key != current:
                    out += repeats(held)
                    current, held = key, []
                edges = [0, *(i + 1 for i, byte in enumerate(packed) if byte == 32), len(packed) + 1]
                held += [(packed[edges[i] : edges[i + window] - 1], doc_id, first + i) for i in range(len(edges) - window)]
            yield table(out)
            out = []
        yield table([*out, *repeats(held)])

    return search


def repeated_stretches(docs: DataFrame, window: int = WINDOW, ngram: int = NGRAM) -> DataFrame:
    """Stretches of words that repeated windows cover: doc_id, begin, end (words, end exclusive). They may overlap."""
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    runs = checkpointed(texts.mapInArrow(_runs(window, ngram), RUNS))
    shared = runs.groupBy("key").count().where("count > 1").select(F.col("key").alias("shared"), (F.col("count") > CROWDED).alias("crowded"))
    by_doc = runs.join(shared, runs["key"] == shared["shared"]).groupBy("doc_id").agg(
        F.collect_list(F.struct("key", "first", "windows", "crowded")).alias("runs"))
    by_doc = checkpointed(by_doc)
    packed = by_ids(texts, by_doc.select("doc_id")).join(by_doc, "doc_id").mapInArrow(
        _packed(window), "key LONG, doc_id LONG, first LONG, packed BINARY, single BOOLEAN")
    return packed.repartition("key").sortWithinPartitions("key", F.when(F.col("single"), F.col("packed"))).mapInArrow(_repeated(window), "doc_id LONG, begin LONG, end LONG")


def without_repeats(docs: DataFrame, window: int = WINDOW, ngram: int = NGRAM) -> DataFrame:
    """Documents (doc_id, text) without the words that a repeated window covers.

    Returns doc_id, n_words, n_removed and kept (the other words, joined by one
    space). Words are runs without ASCII white space, compared as they are.
    Every occurrence of a repeated window goes, the first one too. Null and
    empty texts have no words. doc_id must be unique.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_removed, kept = [], [], []
            for text, stretches in zip(batch["text"].cast(pa.binary()), batch["stretches"].to_pylist(), strict=True):
                words, left, at = (text.as_py() or b"").split(), [], 0
                for s in stretches or []:
                    left += words[at : s["begin"]]
                    at = max(at, s["end"])
                left += words[at:]
                n_words.append(len(words))
                n_removed.append(len(words) - len(left))
                kept.append(b" ".join(left).decode())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())],
                                             ["doc_id", "n_words", "n_removed", "kept"])

    stretches = checkpointed(repeated_stretches(docs, window, ngram).groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("begin", "end"))).alias("stretches")))
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ids = stretches.select("doc_id")
    touched = by_ids(texts, ids).join(stretches, "doc_id")
    others = by_ids(texts, ids, "left_anti").withColumn("stretches", F.lit(None).cast(stretches.schema["stretches"].dataType))
    return touched.unionByName(others).mapInArrow(cut, "doc_id LONG, n_words LONG, n_removed LONG, kept STRING")
