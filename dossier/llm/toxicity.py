"""Score texts for toxicity after undoing leetspeak, spacing and repetition.

An obfuscated word is read as a noisy version of a plain one: each character
stands for one of a few letters, for none, or repeats the one before. Viterbi
decoding finds the likeliest plain word under a letter-trigram model of the whole
corpus. The restored words give evidence learnt from labelled texts, and a
logistic regression on the evidence of a text gives its score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dossier.llm.words import text_bytes
from dossier.session import checkpointed

#: Labelled texts that the classifier is fitted on, at most.
LABELLED = 10_000
#: Letters that a character may stand for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e"}
#: log-probabilities of the channel: a look-alike, a mark put in, a look-alike put in, a repetition.
SWAPPED, MARK, STRAY, REPEATED = log(0.5), log(0.1), log(1e-5), log(0.05)
#: Symbols of the letter model: 0 for a word's edge, 1 to 26 for a to z, 27 for any other letter's byte.
SYMBOLS = 28
EDGES = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum()) + "«»“”„‘’…–—¿¡"
#: What may be taken off a word's edge: all marks but those that mostly stand for letters, all marks, and those that never stand for one.
EDGE_MARKS = ("".join(c for c in EDGES if c not in "$@"), EDGES, "".join(c for c in EDGES if c not in LOOKALIKES))
LETTER, OTHER, TRIPLE = re.compile(r"[^\W\d_]"), re.compile(r"[\W\d_]"), re.compile(r"(.)\1\1", re.DOTALL)
#: A word of look-alikes alone.
ALL_MARKS = re.compile(r"[@$!|+]{3,}")
#: Four or more single characters between spaces or dots.
SPACED = re.compile(r"(?<!\S)(?:[^\s.][ .]){3,}[^\s.](?!\S)")
#: Words that a worker remembers before it starts afresh.
REMEMBERED = 300_000
#: Bytes whose trigrams are counted at a time; only the working arrays depend on it, not the result.
COUNTED = 1 << 20
PREFIXES = (4, 5, 6, 7)
INPUTS = "toxicity_inputs"


class Model(NamedTuple):
    letters: np.ndarray
    evidence: dict[str, float]
    weights: np.ndarray


def count_trigrams(data: np.ndarray) -> np.ndarray:
    """How often each three symbols follow one another in the bytes of texts."""
    symbol = np.full(256, 27, np.int32)
    symbol[:128] = 0
    symbol[65:91] = symbol[97:123] = np.arange(1, 27)
    counts = np.zeros(SYMBOLS**3, np.int64)
    for at in range(0, len(data), COUNTED):
        own = symbol[data[at : at + COUNTED + 2]]  # two more, which end the last trigrams
        counts += np.bincount((own[:-2] * SYMBOLS + own[1:-1]) * SYMBOLS + own[2:], minlength=SYMBOLS**3)
    return counts


def letter_trigrams(docs: DataFrame) -> np.ndarray:
    """log-probability of each symbol after the two before it, from all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SYMBOLS**3, np.int64)
        for batch in batches:
            counts += count_trigrams(text_bytes(batch["text"])[0])
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(counts)), pa.array(counts[counts > 0])], ["trigram", "n"])

    counts = np.zeros(SYMBOLS**3)
    for row in docs.select(F.col("text").cast("string")).mapInArrow(count, "trigram LONG, n LONG").groupBy("trigram").agg(F.sum("n").alias("n")).collect():
        counts[row["trigram"]] = row["n"]
    counts = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS)
    pairs = counts.sum(axis=0) + 0.1
    smoothed = counts + 10 * (pairs / pairs.sum(axis=1, keepdims=True))
    return np.log(smoothed / smoothed.sum(axis=2, keepdims=True))


def looks_odd(word: str) -> bool:
    """Whether a word mixes letters with other characters or repeats one three times."""
    return bool(LETTER.search(word) and OTHER.search(word) or TRIPLE.search(word))


def decode(word: str, letters: np.ndarray) -> str:
    """The likeliest plain word behind a lower-case one, by Viterbi over its character lattice."""
    symbol = lambda c: ord(c) - 96 if "a" <= c <= "z" else 27
    # By the last two symbols and the last character kept: the chance, and the letters kept, each with those before it.
    best: dict[tuple, tuple[float, tuple | None]] = {(0, 0, ""): (0.0, None)}
    for char in word:
        choices = [(char, 0.0)] if char.isalpha() else [(c, SWAPPED) for c in LOOKALIKES.get(char, "")]
        after: dict[tuple, tuple[float, tuple | None]] = {}
        for (x, y, last), (chance, kept) in best.items():
            options = [] if char.isalpha() else [((x, y, last), chance + (STRAY if choices else MARK), kept)]
            for c, cost in choices:
                if c == last:
                    options.append(((x, y, last), chance + REPEATED + cost, kept))
                s = symbol(c)
                options.append(((y, s, c), chance + cost + float(letters[x, y, s]), (kept, c)))
            for state, value, reached in options:
                if state not in after or value > after[state][0]:
                    after[state] = (value, reached)
        best = after
    kept = max(((chance + float(letters[x, y, 0]), kept) for (x, y, _), (chance, kept) in best.items()), key=lambda way: way[0])[1]
    plain = []
    while kept:
        kept, char = kept
        plain.append(char)
    return "".join(reversed(plain))


def readings(word: str, letters: np.ndarray) -> list[str]:
    """What a lower-case word may be, decoded where it looks disguised.

    A mark at an edge is punctuation or stands for a letter, so the word is read
    both ways at either end. The first reading is the likeliest.
    """
    inner = word.strip(EDGE_MARKS[2])
    if inner.strip(EDGES) == inner:
        return [decode(inner, letters) if looks_odd(inner) else inner]
    cut = dict.fromkeys(word.lstrip(a).rstrip(b) for a in EDGE_MARKS for b in EDGE_MARKS)
    return list(dict.fromkeys(decode(w, letters) if looks_odd(w) or ALL_MARKS.fullmatch(w) else w for w in cut))


def restore(text: str, letters: np.ndarray) -> str:
    """The whole text in lower case with disguised words restored."""
    text = SPACED.sub(lambda m: re.sub("[ .]", "", m[0]), text.lower())
    return " ".join(readings(w, letters)[0] for w in text.split())


def parts_of(words: list[str]) -> list[str]:
    """What a word's readings give evidence by: themselves and their beginnings."""
    return [part for word in words for part in (word, *(word[:n] + "*" for n in PREFIXES if len(word) >= n))]


class _Words:
    """Looks words up as they stand in texts and remembers what was found."""

    def __init__(self, letters: np.ndarray, value) -> None:
        self.letters, self.value, self.known = letters, value, {}

    def __call__(self, text: str) -> list:
        text = text.lower()
        words = text.split()
        if SPACED.search(text):
            words += [re.sub("[ .]", "", m[0]) for m in SPACED.finditer(text)]
        if len(self.known) > REMEMBERED:
            self.known = {}
        for word in set(words).difference(self.known):
            self.known[word] = self.value(readings(word, self.letters))
        return [self.known[w] for w in words]


def _inputs(values: list[float]) -> tuple[float, float, float, float]:
    """What the regression sees of a text: strong words, their sum, their share, the length."""
    strong = [v for v in values if v > 1]
    return log(1 + len(strong)), log(1 + sum(strong)), sum(strong) / (len(values) + 5), log(1 + len(values))


def _scored(docs: DataFrame, letters: np.ndarray, evidence: dict[str, float], kept: list[str]) -> DataFrame:
    """The regression's inputs for each text, beside the kept columns."""
    held = docs.sparkSession.sparkContext.broadcast((letters, evidence))

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, evidence = held.value
        words = _Words(letters, lambda w: max(evidence.get(p, 0.0) for p in parts_of(w)))
        for batch in batches:
            inputs = [list(_inputs(words(t.as_py() or ""))) for t in batch.column(len(kept))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(inputs, pa.list_(pa.float64()))], [*kept, INPUTS])

    rows = docs.select(*kept, F.col("text").cast("string").alias(INPUTS))
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[:-1])
    return rows.mapInArrow(look, f"{kinds}, {INPUTS} ARRAY<DOUBLE>")


def _regression(inputs: np.ndarray, toxic: np.ndarray, steps: int = 30) -> np.ndarray:
    """Weights, the last one constant, by Newton's method with a small penalty."""
    x = np.hstack([inputs, np.ones((len(inputs), 1))])
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (chance - toxic) + 0.1 * weights
        weights -= np.linalg.solve((x * (chance * (1 - chance))[:, None]).T @ x + 0.1 * np.eye(len(weights)), slope)
    return weights


def fit(docs: DataFrame, labels: DataFrame, labelled: int = LABELLED) -> Model:
    """Learn from labelled texts (doc_id, toxic 0 or 1), at most ``labelled`` of them, drawn by a hash of doc_id.

    The letter model is made from all texts. Labels that are null are left out.
    Where the labels tell no word of toxic texts from those of clean ones, every
    text scores 0: nothing speaks against it.
    """
    letters = letter_trigrams(docs)
    drawn = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").select(
        F.col("doc_id"), F.col("toxic").cast("int")).orderBy(F.xxhash64("doc_id"), "toxic").limit(labelled)
    texts = checkpointed(docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id"))  # ``labelled`` rows

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts = _Words(letters, parts_of), {}
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"].to_pylist(), strict=True):
                for part in {p for own in words(text.as_py() or "") for p in own}:
                    counts.setdefault(part, [0, 0])[toxic] += 1
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), *[pa.array([v[i] for v in counts.values()], pa.int64()) for i in (0, 1)]],
                                         ["part", "clean", "toxic"])

    total = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    clean, toxic = (total.get(i, 0) + 1 for i in (0, 1))
    weight = F.log((F.col("toxic") + 0.2) / toxic / ((F.col("clean") + 0.2) / clean))
    found = texts.select("text", "toxic").mapInArrow(parts, "part STRING, clean LONG, toxic LONG").groupBy("part").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where("toxic >= 5").select("part", weight.alias("weight")).where("weight > 1")
    evidence = {r["part"]: r["weight"] for r in found.collect()}  # at most as many as ``labelled`` texts can repeat
    if not evidence or 0 not in total:
        return Model(letters, {}, np.array([0.0, 0.0, 0.0, 0.0, -np.inf]))
    rows = _scored(texts, letters, evidence, ["toxic"]).collect()
    inputs = np.array([r[INPUTS] for r in rows]).reshape(-1, 4)
    return Model(letters, evidence, _regression(inputs, np.array([r["toxic"] for r in rows], float)))


def score_toxicity(docs: DataFrame, model: Model, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Score every document's text. Null texts are empty.

    Returns the kept columns, toxicity (0 to 1) and is_toxic (from 0.5).
    """
    raw = F.lit(float(model.weights[-1]))
    for i, w in enumerate(model.weights[:-1]):
        raw = raw + F.col(INPUTS)[i] * float(w)
    scored = _scored(docs, model.letters, model.evidence, list(keep)).withColumn(INPUTS, 1 / (1 + F.exp(-raw)))
    return scored.select(*keep, F.col(INPUTS).alias("toxicity"), (F.col(INPUTS) >= 0.5).alias("is_toxic"))
