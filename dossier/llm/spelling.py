"""Group spelling variants: words that differ by one letter put in, left out or replaced.

Each word becomes a vector of letter counts and its length. One edit moves it by
an L1 distance of two at most, so near words lie in neighbouring boxes of a k-d
tree. The tree's upper part, grown on a sample of the words, deals words to tasks;
each word is also sent, as a question, to every box within reach. A task grows the
lower part on its own words, one tree for each length, searches the boxes that are
near enough for each pair of lengths, and compares the letters of what it finds in
order.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dossier.session import checkpointed

RUN = re.compile("[a-zÀ-ÿ]+")
#: Words counted by a task before it passes its counts on.
COUNTED = 500_000
#: Words that the upper tree is grown on, at most; words that a task holds at a time, about; words in a box of its trees.
SAMPLE, PART, BOX = 200_000, 4_096, 24
#: Letter-count dimensions (a to z, then five for all other letters) and, as the last one, the length.
LETTERS = np.concatenate([26 + np.arange(97) % 5, np.arange(26), 26 + np.arange(133) % 5])
DIMENSIONS = 32
REACH = 2
#: Array cells worked on at a time.
CELLS = 1 << 22


def lower_ascii(text: str) -> str:
    """The text with A to Z, and no other letter, in lower case."""
    return text.lower() if text.isascii() else text.encode().lower().decode()


def count_words(docs: DataFrame, letters: int = 6, times: int = 5) -> DataFrame:
    """word, n: runs of Latin letters (A-Z in lower case) of whole texts, of so many letters and occurrences at least. Null texts have none."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def passed_on() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

        counts = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(w for w in RUN.findall(lower_ascii(text.as_py() or "")) if len(w) >= letters)
                if len(counts) > COUNTED:
                    yield passed_on()
                    counts = Counter()
        yield passed_on()

    found = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "word STRING, n LONG")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= times)


def vectors(words: list[bytes]) -> np.ndarray:
    """Letter counts and length of each word. A count of over 30,000 counts as 30,000, which brings no two words further apart."""
    lengths = np.array([len(w) for w in words], np.int64)
    places = np.repeat(np.arange(len(words)) * DIMENSIONS, lengths) + LETTERS[np.frombuffer(b"".join(words), np.uint8)]
    counts = np.bincount(places, minlength=len(words) * DIMENSIONS).reshape(-1, DIMENSIONS)
    counts[:, -1] = lengths
    return np.minimum(counts, 30_000).astype(np.int16)


class Tree:
    """A k-d tree over vectors. Its boxes are those of the space, or with ``tight`` those of the given points alone."""

    def __init__(self, points: np.ndarray, box: int, tight: bool) -> None:
        self.dimension, self.cut, self.right, self.low, self.high, self.members = [], [], [], [], [], []
        whole = np.full(DIMENSIONS, -1, np.int16), np.full(DIMENSIONS, 32_000, np.int16)
        waiting = [(np.arange(len(points)), *whole, -1)]
        while waiting:
            own, low, high, parent = waiting.pop()
            at, held = len(self.cut), points[own]
            if parent >= 0:
                self.right[parent] = at
            if tight and len(own):
                low, high = held.min(axis=0), held.max(axis=0)
            dimension, cut = self._split(held) if len(own) > box else (-1, 0)
            for values, value in ((self.dimension, dimension), (self.cut, cut), (self.right, -1), (self.low, low), (self.high, high),
                                  (self.members, own if dimension < 0 else None)):
                values.append(value)
            if dimension >= 0:
                left = held[:, dimension] <= cut
                below, above = high.copy(), low.copy()
                below[dimension], above[dimension] = cut, cut + 1
                waiting.append((own[~left], above, high, at))  # taken after the whole left side, whose root is at + 1
                waiting.append((own[left], low, below, -1))

    @staticmethod
    def _split(points: np.ndarray) -> tuple[int, int]:
        """The dimension and value that halve the points best, or -1 where all are equal."""
        middle = np.sort(points, axis=0)[(len(points) - 1) // 2]
        best = (0, -1, 0)
        for cuts in (middle, middle - 1):
            left = (points <= cuts).sum(axis=0)
            even = np.minimum(left, len(points) - left)
            if even.max() > best[0]:
                best = int(even.max()), int(even.argmax()), int(cuts[even.argmax()])
        return best[1:]

    def home(self, points: np.ndarray) -> np.ndarray:
        """The box that each point lies in."""
        at = np.zeros(len(points), np.int64)
        dimension, cut, right = (np.array(x, np.int64) for x in (self.dimension, self.cut, self.right))
        inner = np.flatnonzero(dimension[at] >= 0)
        while len(inner):
            node = at[inner]
            at[inner] = np.where(points[inner, dimension[node]] <= cut[node], node + 1, right[node])
            inner = inner[dimension[at[inner]] >= 0]
        return at

    def within_reach(self, points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Every box that some points can reach, with these points."""
        waiting = [(0, np.arange(len(points)))]
        while waiting:
            node, own = waiting.pop()
            near = points[own]
            gap = np.maximum(self.low[node] - near, 0) + np.maximum(near - self.high[node], 0)
            own = own[gap.sum(axis=1) <= REACH]
            if len(own) and self.dimension[node] < 0:
                yield node, own
            elif len(own):
                waiting += [(node + 1, own), (self.right[node], own)]


def one_edit_apart(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """For rows of letters, whose lengths differ by one at most, whether they differ by exactly one edit."""
    if one.shape[1] == two.shape[1]:
        return (one != two).sum(axis=1) == 1
    short, long = (one, two) if one.shape[1] < two.shape[1] else (two, one)
    from_start = np.logical_and.accumulate(short == long[:, :-1], axis=1).sum(axis=1)
    from_end = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return from_start + from_end >= short.shape[1]


class _Length:
    """Words of one length, their vectors and letters."""

    def __init__(self, words: list[bytes], places: np.ndarray, length: int) -> None:
        self.places = places
        own = [words[i] for i in places]
        self.vectors, self.letters = vectors(own), np.frombuffer(b"".join(own), np.uint8).reshape(-1, length)


def _by_length(words: list[bytes]) -> dict[int, _Length]:
    lengths = np.array([len(w) for w in words])
    return {int(n): _Length(words, np.flatnonzero(lengths == n), int(n)) for n in np.unique(lengths)}


def near_pairs(asked: list[bytes], held: dict[int, _Length], trees: dict[int, Tree]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of asked and held words that are one edit apart."""
    for length, questions in _by_length(asked).items():
        for other in {length - 1, length, length + 1} & trees.keys():
            words = held[other]
            for box, own in trees[other].within_reach(questions.vectors):
                members = trees[other].members[box]
                step = max(1, CELLS // (DIMENSIONS * len(members)))
                for at in range(0, len(own), step):
                    part = own[at : at + step]
                    gap = np.abs(questions.vectors[part][:, None] - words.vectors[members]).sum(axis=2)
                    q, w = np.nonzero(gap <= REACH)
                    q, w = part[q], members[w]
                    for some in range(0, len(q), max(1, CELLS // other)):
                        i, j = q[some : some + max(1, CELLS // other)], w[some : some + max(1, CELLS // other)]
                        near = one_edit_apart(questions.letters[i], words.letters[j])
                        yield questions.places[i[near]], words.places[j[near]]


def _answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come by part, its own words before its questions; each question gets its near words' number and the commonest of them."""
    part, words, counts, held, trees = None, [], [], None, {}
    for batch in batches:
        edges = np.flatnonzero(np.diff(batch["part"].to_numpy())) + 1
        asks = np.flatnonzero(np.diff(batch["asks"].to_numpy(zero_copy_only=False).astype(np.int8))) + 1
        ends = np.unique([*edges, *asks, len(batch)])
        for begin, end in zip([0, *ends[:-1]], ends, strict=True):
            rows = batch.slice(begin, end - begin)
            if not len(rows):
                continue
            if rows["part"][0].as_py() != part:
                part, words, counts, held, trees = rows["part"][0].as_py(), [], [], None, {}
            texts = rows["word"].to_pylist()
            if not rows["asks"][0].as_py():
                words += [w.encode("latin-1") for w in texts]
                counts += rows["n"].to_pylist()
                continue
            if held is None:
                held = _by_length(words)
                trees = {n: Tree(own.vectors, BOX, tight=True) for n, own in held.items()}
            found: dict[int, tuple[int, int, bytes]] = {}
            for asked, near in near_pairs([w.encode("latin-1") for w in texts], held, trees):
                for i, j in zip(asked.tolist(), near.tolist(), strict=True):
                    n, most, best = found.get(i, (0, 0, b""))
                    found[i] = (n + 1, *((counts[j], words[j]) if (-counts[j], words[j]) < (-most, best) else (most, best)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([texts[i] for i in found], pa.string()), *[pa.array([v[k] for v in found.values()], pa.int64()) for k in (0, 1)],
                 pa.array([v[2].decode("latin-1") for v in found.values()], pa.string())], ["word", "n_near", "near_n", "near_word"])


def near_words(words: DataFrame) -> DataFrame:
    """word, n_near, near_n, near_word: how many words are one edit away, and the commonest (of equals the first) of them.

    ``words`` has word (Latin letters alone) and n, each word once. Words without a near one are left out.
    """
    total = words.count()
    sample = [r["word"].encode("latin-1") for r in words.select("word").orderBy(F.xxhash64("word")).limit(SAMPLE).collect()]
    upper = Tree(vectors(sample), max(1, len(sample) * PART // max(1, total)), tight=False)

    def homes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(upper.home(vectors([w.encode("latin-1") for w in batch["word"].to_pylist()])))], ["box"])

    # Boxes that hold more than they should, such as words of the same letters, are dealt to several tasks; a row for each box.
    sizes = {r["box"]: r["count"] for r in words.select("word").mapInArrow(homes, "box LONG").groupBy("box").count().collect()}
    pieces = {box: -(-n // (2 * PART)) for box, n in sizes.items()}
    first = dict(zip(pieces, np.cumsum([0, *pieces.values()]).tolist(), strict=False))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = vectors([w.encode("latin-1") for w in batch["word"].to_pylist()])
            box = upper.home(own)
            part = np.array([first[b] for b in box.tolist()]) + batch["piece"].to_numpy() % np.array([pieces[b] for b in box.tolist()])
            yield sent(batch, np.arange(len(batch)), part, False)
            for near, asking in upper.within_reach(own):
                for part in range(first.get(near, 0), first.get(near, 0) + pieces.get(near, 0)):
                    yield sent(batch, asking, np.full(len(asking), part), True)

    def sent(batch: pa.RecordBatch, rows: np.ndarray, part: np.ndarray, asks: bool) -> pa.RecordBatch:
        taken = batch.take(pa.array(rows))
        return pa.RecordBatch.from_arrays([pa.array(part.astype(np.int64)), pa.array(np.full(len(rows), asks)), taken["word"], taken["n"]], ["part", "asks", "word", "n"])

    dealt = words.select("word", "n", F.pmod(F.xxhash64("word", F.lit(1)), F.lit(1 << 40)).alias("piece")).mapInArrow(
        deal, "part LONG, asks BOOLEAN, word STRING, n LONG")
    answers = dealt.repartition(F.col("part")).sortWithinPartitions("part", "asks").mapInArrow(
        _answers, "word STRING, n_near LONG, near_n LONG, near_word STRING")
    best = answers.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near_word")).alias("best"))
    return best.select("word", "n_near", (-F.col("best.col1")).alias("near_n"), F.col("best.near_word").alias("near_word"))


def follow(forms: DataFrame) -> DataFrame:
    """word, root for each (word, form): the last form that following forms leads to. Each round doubles the steps taken."""
    roots = checkpointed(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        further = checkpointed(roots.join(onward, "root", "left").select("word", F.coalesce("onward", "root").alias("root"), F.col("onward").isNotNull().alias("moved")))
        if not further.where("moved").head(1):
            return further.select("word", "root")
        roots = further.select("word", "root")


def group_variants(words: DataFrame, times: int = 5) -> DataFrame:
    """word, form, root, n, n_near, form_n for each word of ``words`` (word, n; each word once).

    A word's form is the commonest word one edit away (of equals the first in
    code-point order), if it occurs ``times`` as often; else null. root is where
    following forms ends, the word itself if it has none. As counts grow with
    every form, this ends.
    """
    words = checkpointed(words.select("word", "n"))
    has_form = F.col("near_n") >= times * F.col("n")
    rows = checkpointed(words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(has_form, F.col("near_word")).alias("form"), F.when(has_form, F.col("near_n")).alias("form_n")))
    roots = follow(rows.where("form IS NOT NULL"))
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
