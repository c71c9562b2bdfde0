"""Pack documents into training sequences of a fixed length with almost no padding.

Every document becomes tokens and an end token; only documents longer than a
sequence are cut. Packing then works on lengths alone: a sequence's gap is
filled exactly by one, two or three pieces whose lengths add up to it, taken
as often as the pieces last, and what is left goes by best fit. The plan is
made from the number of pieces of each length, at most ``capacity`` numbers
however large the corpus, and Spark hands the planned places out to the pieces.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from math import gcd

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dossier.session import checkpointed

PIECES = "doc_id LONG, piece INT, start LONG, length LONG, ids_crc32 LONG"
#: Words whose tokens a worker remembers; those not met again while as many new ones come are forgotten.
REMEMBERED_WORDS = 400_000
#: Marks that a word is often followed by; its tokens are put together from theirs.
MARKS = b",."
MARK_BYTES = [MARKS[i : i + 1] for i in range(len(MARKS))]
#: Pieces ranked together in one window partition.
RANKED_TOGETHER = 20_000


class WordTokens:
    """Token ids of a text as little-endian 32-bit bytes, word by word.

    The tokenizer must read A to Z as a to z and never join characters across
    white space, or a letter and the mark after it. Then a text's tokens are
    those of its words and marks, and only spellings not met before are encoded.
    """

    def __init__(self, tokenizer: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core; more threads only wait
        from tokenizers import Tokenizer

        self.encode = Tokenizer.from_file(tokenizer).encode
        self.known: dict[bytes, bytes] = {}
        self.earlier: dict[bytes, bytes] = {}

    def __call__(self, text: bytes) -> bytes:
        words = text.lower().split()
        if len(self.known) > REMEMBERED_WORDS:
            self.known, self.earlier = {}, self.known
        missing = set(words).difference(self.known)
        marked = {w: w[:-1] for w in missing if w[-1] in MARKS and w[:-1].isalpha()}
        missing.difference_update(marked)
        missing.update(MARK_BYTES, marked.values())
        new = []
        for word in missing.difference(self.known):
            if word in self.earlier:
                self.known[word] = self.earlier[word]
            else:
                new.append(word)
        for i in range(0, len(new), 10_000):
            self._encode(new[i : i + 10_000])
        for word, plain in marked.items():
            self.known[word] = self.known[plain] + self.known[word[-1:]]
        return b"".join(map(self.known.__getitem__, words))


    def _encode(self, words: list[bytes]) -> None:
        """Encode many words as one text, which costs less than one by one, and tell their tokens apart by where they begin."""
        texts = [w.decode() for w in words]
        found = self.encode(" ".join(texts), add_special_tokens=False)
        ends = np.cumsum([len(t) + 1 for t in texts])
        begins = np.fromiter((begin for begin, _ in found.offsets), np.int64, len(found))
        bounds = np.concatenate(([0], np.searchsorted(begins, ends))).tolist()
        tokens = np.array(found.ids, "<u4").tobytes()
        for word, begin, end in zip(words, bounds, bounds[1:], strict=False):
            self.known[word] = tokens[4 * begin : 4 * end]


_TOKENIZERS: dict[str, WordTokens] = {}


def tokens_of(tokenizer: str) -> WordTokens:
    """This worker's tokenizer for a file, loaded once."""
    if tokenizer not in _TOKENIZERS:
        _TOKENIZERS[tokenizer] = WordTokens(tokenizer)
    return _TOKENIZERS[tokenizer]


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1, keep_ids: bool = False) -> DataFrame:
    """Cut every document's tokens into pieces of at most ``capacity``.

    Returns doc_id, piece (from 0), start, length, ids_crc32 and, with
    keep_ids, the token ids. A null or empty text is a piece holding only the
    end token. Other columns are ignored.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = tokens_of(tokenizer), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch["doc_id"], batch["text"].cast(pa.binary()), strict=True):
                ids = encode(text.as_py() or b"") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[at : at + 4 * capacity]
                    rows.append((doc_id.as_py(), piece, at // 4, len(own) // 4, zlib.crc32(own), own))
            columns = list(zip(*rows, strict=True)) or [()] * 6
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=False)]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if keep_ids:
                flat = pa.array(np.frombuffer(b"".join(columns[5]), "<u4").astype(np.int32))
                offsets = np.concatenate(([0], np.cumsum(columns[3] or [0])[: len(rows)])).astype(np.int32)
                arrays, names = [*arrays, pa.ListArray.from_arrays(pa.array(offsets), flat)], [*names, "ids"]
            yield pa.RecordBatch.from_arrays(arrays, names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        cut, PIECES + ", ids ARRAY<INT>" * keep_ids)


def exact_fill(counts: np.ndarray, gap: int) -> tuple[int, ...] | None:
    """One, two or three available lengths that add up to the gap, longest first."""
    if counts[gap]:
        return (gap,)

    def pair(total: int, longest: int) -> tuple[int, int] | None:
        low, high = (total + 1) // 2, min(total - 1, longest)
        both = (counts[low : high + 1] > 0) & (counts[total - high : total - low + 1][::-1] > 0)
        if total % 2 == 0 and len(both) and counts[low] < 2:
            both[0] = False
        found = np.flatnonzero(both)
        return (low + int(found[-1]), total - low - int(found[-1])) if len(found) else None

    if two := pair(gap, gap):
        return two
    for first in (np.flatnonzero(counts[(gap + 2) // 3 : gap - 1]) + (gap + 2) // 3)[::-1].tolist():
        counts[first] -= 1
        rest = pair(gap - first, first)
        counts[first] += 1
        if rest:
            return (first, *rest)
    return None


def plan_sequences(pieces_by_length: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Which lengths share a sequence, and how many sequences are made so."""
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in pieces_by_length.items():
        counts[length] = n
    plan = [((capacity,), int(counts[capacity]))]
    counts[capacity] = 0
    for length in range(capacity - 1, 0, -1):
        while counts[length]:
            counts[length] -= 1
            fill = exact_fill(counts, capacity - length)
            counts[length] += 1
            if not fill:
                break
            group = (length, *fill)
            times = min(int(counts[x]) // group.count(x) for x in group)
            for x in group:
                counts[x] -= times
            plan.append((group, times))
    open_by_gap: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    for length in range(capacity, 0, -1):
        left = int(counts[length])
        while left:
            gap = min((g for g in open_by_gap if g >= length), default=None)
            if gap is None:  # new sequences take as many of this length as fit
                each = min(left, capacity // length)
                group, times, taken = (length,) * each, left // each, each
            else:
                group, times = open_by_gap[gap].pop()
                if times > left:
                    open_by_gap[gap].append((group, times - left))
                    times = left
                if not open_by_gap[gap]:
                    del open_by_gap[gap]
                group, taken = (*group, length), 1
            left -= times * taken
            open_by_gap.setdefault(capacity - sum(group), []).append((group, times))
    return [x for x in plan if x[1]] + [x for groups in open_by_gap.values() for x in groups]


def _places(plan: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """Runs of places: length, first rank within that length, first sequence, offset."""
    runs, used, sequence = [], {}, 0
    for group, times in plan:
        offset = 0
        for length in group:
            runs.append((length, used.get(length, 0), sequence, offset))
            used[length] = used.get(length, 0) + times
            offset += length
        sequence += times
    return np.array(sorted(runs), np.int64).reshape(-1, 4)


def _placer(runs: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts = (runs[:, 0] << 48) + runs[:, 1]
        for batch in batches:
            rank = batch["rank"].to_numpy()
            run = runs[np.searchsorted(starts, (batch["length"].to_numpy() << 48) + rank, "right") - 1]
            kept = batch.drop_columns(["rank"])
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(run[:, 2] + rank - run[:, 1]), pa.array(run[:, 3])],
                [*kept.schema.names, "sequence_id", "offset"])

    return place


def pack_pieces(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Give every piece (doc_id, piece, length, ids_crc32, ...) a sequence_id and an offset.

    Sequences are filled from offset 0 without gaps. Pieces are ranked within
    their length in small random groups, so one length may hold any share of
    the corpus. pieces must not change when computed again: checkpoint them.
    """
    by_length = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    groups = sum(by_length.values()) // RANKED_TOGETHER + 1
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    before = pieces.groupBy("length", "part").count().select(
        "length", "part",
        (F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col("count")).alias("before"))
    rank = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32"))
    ranked = pieces.withColumn("rank", rank).join(before, ["length", "part"]).withColumn(
        "rank", F.col("rank") - 1 + F.col("before")).drop("part", "before")
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ranked.schema if f.name != "rank")
    return ranked.mapInArrow(_placer(_places(plan_sequences(by_length, capacity))), f"{kinds}, sequence_id LONG, offset LONG")


def _pack_stretch(capacity: int) -> Callable[[pa.Table], pa.Table]:
    def pack(pieces: pa.Table) -> pa.Table:
        pieces = pieces.sort_by([(c, "ascending") for c in ("length", "doc_id", "piece", "ids_crc32")]).combine_chunks()
        lengths, counts = np.unique(pieces["length"].to_numpy(), return_counts=True)
        plan = plan_sequences(dict(zip(lengths.tolist(), counts.tolist(), strict=True)), capacity)
        rank = np.arange(len(pieces)) - np.repeat(np.cumsum(counts) - counts, counts)
        batch = pa.RecordBatch.from_arrays([pieces["length"].combine_chunks(), pa.array(rank)], ["length", "rank"])
        placed = next(_placer(_places(plan))(iter([batch])))
        # The plan begins with the longest pieces; even steps through it spread all lengths over the stretch.
        n = sum(times for _, times in plan)
        step = next(s for s in range(int(0.618 * n) + 1, 2 * n + 2) if gcd(s, n) == 1)
        sequence = placed["sequence_id"].to_numpy() * step % n
        return pieces.append_column("sequence", pa.array(sequence)).append_column("offset", placed["offset"])

    return pack


def pack_in_order(pieces: DataFrame, stretches: DataFrame, capacity: int = 4096) -> DataFrame:
    """Like pack_pieces, but sequences follow the order of the stretches (doc_id, stretch) that their documents are in.

    Each stretch is packed by itself in one task, which holds the lengths of its
    pieces. Documents without a stretch come first, copies of a doc_id together.
    """
    stretches = stretches.groupBy("doc_id").agg(F.min("stretch").cast("long").alias("stretch"))
    pieces = pieces.join(stretches, "doc_id", "left").withColumn("stretch", F.coalesce("stretch", F.lit(-1).cast("long")))
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    placed = checkpointed(pieces.groupBy("stretch").applyInArrow(_pack_stretch(capacity), f"{kinds}, sequence LONG, offset LONG"))
    sizes = placed.groupBy("stretch").agg((F.max("sequence") + 1).alias("n"))
    first = sizes.select("stretch", (F.sum("n").over(Window.orderBy("stretch")) - F.col("n")).alias("first"))  # a row a stretch
    return placed.join(first, "stretch").withColumn("sequence_id", F.col("first") + F.col("sequence")).drop("stretch", "sequence", "first")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1, stretches: DataFrame | None = None) -> DataFrame:
    """Where each piece of each document (doc_id, text) goes.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset.
    An empty table gives no rows; rows that repeat are packed as often as they
    occur. With stretches (doc_id, stretch) the sequences keep their order.
    """
    pieces = checkpointed(token_pieces(docs, tokenizer, capacity, end_id))
    placed = pack_pieces(pieces, capacity) if stretches is None else pack_in_order(pieces, stretches, capacity)
    return placed.select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def token_sequences(docs: DataFrame, placed: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """The packed token ids: placed pieces of documents with unique doc_id, with their ids."""
    ids = token_pieces(docs, tokenizer, capacity, end_id, keep_ids=True).select("doc_id", "piece", "ids")
    return placed.join(ids, ["doc_id", "piece"])
