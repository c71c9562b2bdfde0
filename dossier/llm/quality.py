"""Score texts for quality with boosted trees over document statistics.

Every text becomes a row of statistics: shares of kinds of characters, how its
words repeat, how long its lines are. Gradient-boosted trees are grown on
histograms of the labelled rows. The fitted trees are complete and lie in flat
arrays, so that numpy walks all trees for all texts of a slice at once, a level
at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dossier.llm.words import hash_words, slices, text_bytes
from dossier.session import checkpointed

#: Labelled texts that the trees are grown on, at most.
LABELLED = 20_000
TREES, DEPTH, RATE, BINS = 80, 4, 0.15, 64
#: Added to a node's curvature, and the least curvature on either side of a split.
PENALTY, LEAST = 1.0, 1.0
#: Bytes looked at together, so that working arrays stay small for a text of any length.
BLOCK = 1 << 20
#: Kinds of bytes: letters, digits, blanks and marks of prose, and what prose holds little of.
KINDS = {"lower": range(97, 123), "upper": range(65, 91), "digit": range(48, 58), "blank": (9, 32), "line": (10, 11, 12, 13),
         "stop": b".,;:?'\"()-", "shout": b"!", "wide": range(128, 256)}
STATISTICS = (*KINDS, "symbol", "repeated", "size", "words", "word_length", "distinct", "line_words")


class Trees(NamedTuple):
    """Trees of equal depth: each inner node's statistic and threshold, level after level, and each leaf's value."""

    statistic: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    start: float


def _kind_table() -> np.ndarray:
    kinds = np.full(256, len(KINDS), np.uint8)
    for i, members in enumerate(KINDS.values()):
        kinds[list(members)] = i
    return kinds


def statistics(texts: pa.Array) -> np.ndarray:
    """A row of STATISTICS for each text; null is empty, and an empty text has only zeros."""
    data, offsets = text_bytes(texts)
    words, table = hash_words(texts), _kind_table()
    rows = np.zeros((len(texts), len(STATISTICS)))
    for i, row in enumerate(rows):
        begin, end = int(offsets[i]), int(offsets[i + 1])
        if begin == end:
            continue
        counts, repeated = np.zeros(len(KINDS) + 1), 0
        for at in range(begin, end, BLOCK):
            part = data[at : min(end, at + BLOCK)]
            counts += np.bincount(table[part], minlength=len(KINDS) + 1)
            repeated += int(np.count_nonzero((part[2:] == part[1:-1]) & (part[1:-1] == part[:-2])))
        own = words.hashes[words.starts[i] : words.starts[i + 1]]
        blanks = counts[3] + counts[4]
        row[: len(counts)] = counts / (end - begin)
        row[len(counts) :] = (repeated / (end - begin), np.log(end - begin), np.log1p(len(own)), (end - begin - blanks) / max(1, len(own)),
                              len(np.unique(own)) / max(1, len(own)), len(own) / (1 + counts[4]))
    return rows


def _bent(raw: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))


def grow(rows: np.ndarray, good: np.ndarray, trees: int = TREES, depth: int = DEPTH, rate: float = RATE, bins: int = BINS) -> Trees:
    """Fit trees to rows of statistics whose class is 0 or 1, by Newton steps on histograms of gradients."""
    n, width = rows.shape
    start = float(np.log((good.sum() + 0.5) / (n - good.sum() + 0.5)))
    if not 0 < good.sum() < n:  # nothing to tell apart
        return Trees(np.zeros((0, 0), np.int64), np.zeros((0, 0)), np.zeros((0, 1)), start)
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1], method="lower")) for c in rows.T]
    binned = np.stack([np.searchsorted(e, c, "left") for e, c in zip(edges, rows.T, strict=True)], axis=1)
    cuts = np.full((width, bins + 1), np.inf)  # the last one sends every row to the left
    for i, e in enumerate(edges):
        cuts[i, : len(e)] = e
    raw, every = np.full(n, start), np.arange(n)
    out = Trees(np.zeros((trees, 2**depth - 1), np.int64), np.zeros((trees, 2**depth - 1)), np.zeros((trees, 2**depth)), start)
    for t in range(trees):
        chance = _bent(raw)
        slope, bend = chance - good, chance * (1 - chance)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            nodes = 2**level
            cells = ((node[:, None] * width + np.arange(width)) * bins + binned).ravel()
            left = [np.bincount(cells, np.repeat(v, width), nodes * width * bins).reshape(nodes, width, bins).cumsum(axis=2) for v in (slope, bend)]
            right = [side[:, :, -1:] - side for side in left]
            gain = left[0] ** 2 / (left[1] + PENALTY) + right[0] ** 2 / (right[1] + PENALTY)
            gain -= (left[0] + right[0]) ** 2 / (left[1] + right[1] + PENALTY)
            gain[(left[1] < LEAST) | (right[1] < LEAST)] = 0
            best = gain.reshape(nodes, -1).argmax(axis=1)
            chosen, cut = best // bins, best % bins
            cut[gain.reshape(nodes, -1).max(axis=1) <= 1e-9] = bins
            out.statistic[t, nodes - 1 : 2 * nodes - 1] = chosen
            out.threshold[t, nodes - 1 : 2 * nodes - 1] = cuts[chosen, cut]
            node = 2 * node + (binned[every, chosen[node]] > cut[node])
        leaves = [np.bincount(node, v, 2**depth) for v in (slope, bend)]
        out.value[t] = -rate * leaves[0] / (leaves[1] + PENALTY)
        raw += out.value[t][node]
    return out


def walk(model: Trees, rows: np.ndarray) -> np.ndarray:
    """Each row's chance of class 1: all rows go down all trees together."""
    trees, inner = model.statistic.shape
    first = np.arange(trees) * inner
    at = np.zeros((len(rows), trees), np.int64)
    every = np.arange(len(rows))[:, None]
    for _ in range(inner.bit_length()):  # levels of inner nodes
        node = first + at
        at = 2 * at + 1 + (rows[every, model.statistic.ravel()[node]] > model.threshold.ravel()[node])
    return _bent(model.start + model.value.ravel()[np.arange(trees) * (inner + 1) + at - inner].sum(axis=1))


def fit(docs: DataFrame, labels: DataFrame, labelled: int = LABELLED) -> Trees:
    """Learn from labelled texts (doc_id, quality 0 or 1), at most ``labelled`` of them, drawn by a hash of doc_id.

    Labels that are null are left out. Where all labels are equal, or there are
    none, no text is told from another: each scores the share of good labels,
    or 0.5 without any.
    """
    drawn = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").select(
        "doc_id", F.col("quality").cast("double").alias("quality")).orderBy(F.xxhash64("doc_id"), "quality").limit(labelled)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays([part["quality"], pa.array(list(statistics(part["text"])), pa.list_(pa.float64()))], ["quality", "row"])

    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(checkpointed(drawn)), "doc_id")
    found = texts.select("quality", "text").mapInArrow(measure, "quality DOUBLE, row ARRAY<DOUBLE>").toArrow()  # ``labelled`` short rows
    good = found["quality"].to_numpy()
    rows = np.array(found["row"].to_pylist()).reshape(-1, len(STATISTICS))
    order = np.lexsort((*rows.T, good))  # sums of floats must not depend on which task ends first
    return grow(rows[order], good[order])


def score_quality(docs: DataFrame, model: Trees, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Add ``quality_score`` (0 to 1, from 0.5 the text is likelier good) to the kept columns. Null texts are empty.

    Every row of the input gives one row, so repeated rows stay repeated. A kept
    column may have any name but ``quality_score``.
    """
    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "quality_score"):
                scores = walk(model, statistics(part["quality_score"]))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(scores)], part.schema.names)

    rows = docs.select(*keep, F.col("text").cast("string").alias("quality_score"))
    kinds = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rows.schema[:-1])
    return rows.mapInArrow(look, f"{kinds}quality_score DOUBLE")
