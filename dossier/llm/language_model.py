"""Score texts with an n-gram language model kept in a log-frequency Bloom filter.

Word and word-pair counts of the training texts are quantised to powers of a
base, and an n-gram of level q is entered into a Bloom filter once for each
level from 1 to q (Talbot and Osborne, "Randomised Language Modelling for
Statistical Machine Translation", ACL 2007). Workers hold the filter and find a
count by probing level after level until one is absent. Probabilities of pairs are
smoothed towards those of words, and those of words towards an unseen word.

The filter and the vocabulary that pairs are counted in grow with the corpus. Where
the filter would outgrow what workers can hold, the rarest n-grams stay in a table,
and a join adds to each text's score what they tell.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dossier.llm.words import BASE, hash_words, mix, slices
from dossier.session import scratch_dir

#: Token that ends every text.
END = np.uint64(1)
#: Stands for all words outside the vocabulary in a pair.
RARE = np.uint64(2)
#: Words that occur so often are held by workers with exact counts, and word pairs are counted among them.
OFTEN = 20
#: The filter takes about six bits for each level of an n-gram, at most so many in all (512 MB).
MOST_BITS = 1 << 32
#: The filter is built in so many parts, each n-gram in one part.
PARTS = 1 << 10
HASHES = 4
#: Each level stands for counts this many times those of the level before.
LEVEL_BASE = 2.0
#: Weight of the word probability when a pair is estimated, in counts.
PAIR_WEIGHT = 200.0
#: Bytes of text whose tokens are counted together, and scored together.
COUNTED, SCORED = 1 << 24, 1 << 22
#: Taken off every seen word's count and given to unseen words.
DISCOUNT = 0.75


class Model(NamedTuple):
    """What workers need: frequent words with counts, the filter, and a few totals."""

    words: np.ndarray
    counts: np.ndarray
    bits: np.ndarray
    tokens: int
    distinct: int
    out_of_vocabulary: int
    #: N-grams up to this level are in the table of counts, not in the filter.
    tabled: int


class Lacking(NamedTuple):
    """N-grams that the filter lacks: the token each belongs to, its key, and what each tabled level would add to the score."""

    places: np.ndarray
    keys: np.ndarray
    gains: np.ndarray


def tokens_with_ends(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, an end after each, and where each text begins."""
    words = hash_words(texts)
    hashes = np.maximum(words.hashes, np.uint64(3))
    return np.insert(hashes, words.starts[1:], END), words.starts + np.arange(len(words.starts))


def in_vocabulary(tokens: np.ndarray, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each token in the sorted vocabulary, and whether it is there."""
    at = np.minimum(np.searchsorted(vocabulary, tokens), len(vocabulary) - 1)
    return at, vocabulary[at] == tokens


def pair_keys(tokens: np.ndarray, starts: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Key of each token with the one before it, an end at a text's start; words outside the vocabulary are one."""
    own = np.where(common, tokens, RARE)
    before = np.concatenate(([END], own[:-1]))
    before[starts[:-1]] = END
    return mix(before * np.uint64(BASE) + own)


def _counted(docs: DataFrame, vocabulary: np.ndarray | None = None) -> DataFrame:
    """Counts of all tokens, or of all token pairs where a vocabulary is given: key, n."""

    held = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text", COUNTED)):
            keys, starts = tokens_with_ends(batch["text"])
            if held.value is not None and len(keys):
                keys = pair_keys(keys, starts, in_vocabulary(keys, held.value)[1])
            keys, n = np.unique(keys, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["key", "n"])

    return docs.select(F.col("text").cast("string")).mapInArrow(count, "key LONG, n LONG").groupBy("key").agg(F.sum("n").alias("n"))


def _stored(frame: DataFrame) -> DataFrame:
    """The rows, written once as a compressed table in the shared checkpoint folder."""
    folder = scratch_dir(frame.sparkSession, "language-model")
    frame.write.parquet(folder)
    return frame.sparkSession.read.parquet(folder)


def level_of(counts: np.ndarray) -> np.ndarray:
    return 1 + np.floor(np.log(counts) / np.log(LEVEL_BASE) + 1e-9).astype(np.int64)


def count_of(level: np.ndarray) -> np.ndarray:
    """The count that a level stands for: the middle of the counts it holds; 0 for level 0."""
    low, high = np.ceil(LEVEL_BASE ** (level - 1.0) - 1e-9), np.ceil(LEVEL_BASE ** level - 1e-9) - 1
    return np.where(level > 0, (low + np.maximum(low, high)) / 2, 0.0)


def _places(keys: np.ndarray, level: int, bits: int) -> Iterator[np.ndarray]:
    """The bits that n-grams set for a level, one hash function after the other; ask for a subset by sending it."""
    mask = np.uint64(bits // PARTS - 1)
    part = (keys & np.uint64(PARTS - 1)) * np.uint64(bits // PARTS)
    drawn = mix(keys + np.uint64(BASE * level % (1 << 64)))
    step = (drawn >> np.uint64(32)) | np.uint64(1)
    for _ in range(HASHES):
        kept = yield (part + (drawn & mask)).view(np.int64)
        if kept is not None:
            part, drawn, step = part[kept], drawn[kept], step[kept]
        drawn = drawn + step


def levels_in(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Level of each n-gram in the filter, by probing from level 1 until one is absent."""
    levels, active, level = np.zeros(len(keys), np.int64), np.arange(len(keys)), 1
    while len(active):
        places = _places(keys[active], level, len(bits) * 8)
        at = next(places)
        for i in range(HASHES):
            found = np.flatnonzero((bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1)
            active = active[found]
            if i + 1 < HASHES:
                at = places.send(found)
        levels[active] = level
        level += 1
    return levels


def _level() -> Column:
    return (F.floor(F.log(LEVEL_BASE, F.col("n")) + 1e-9) + 1).cast("int")


def _filter(counts: DataFrame, most_bits: int) -> tuple[np.ndarray, int]:
    """Enter n-grams (key, n) into a filter of the size they need; parts are built where their n-grams are.

    Returns the filter and the highest level that has no room in it, or 0.
    """
    level = _level()
    entries = {r["level"]: r["n"] for r in counts.groupBy(level.alias("level")).agg(F.count(F.lit(1)).alias("n")).collect()}
    needed = sum(level * n for level, n in entries.items()) * HASHES / np.log(2)
    bits = min(most_bits, 1 << max(20, int(np.ceil(np.log2(needed + 1)))))
    room, least = bits * np.log(2) / HASHES, max(entries, default=1)
    while least >= 1 and (room := room - least * entries.get(least, 0)) >= 0:
        least -= 1

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = bits // PARTS
        flags, present = np.zeros(bits, bool), np.zeros(PARTS, bool)  # untouched parts take no memory
        for batch in batches:
            keys, levels = batch["key"].to_numpy().view(np.uint64), level_of(batch["n"].to_numpy())
            present[(keys & np.uint64(PARTS - 1)).view(np.int64)] = True
            for level in range(1, int(levels.max(initial=0)) + 1):
                for at in _places(keys[levels >= level], level, bits):
                    flags[at] = True
        for part in np.flatnonzero(present).tolist():
            packed = np.packbits(flags[part * size : (part + 1) * size], bitorder="little").tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([packed])], ["part", "bits"])

    part = F.pmod(F.col("key"), F.lit(PARTS))  # the same for signed and unsigned keys: PARTS is a power of two
    whole = np.zeros(bits // 8, np.uint8)
    for row in counts.where(level > least).repartition(part).mapInArrow(build, "part INT, bits BINARY").toLocalIterator():
        whole[row["part"] * (bits // PARTS // 8) :][: bits // PARTS // 8] = np.frombuffer(row["bits"], np.uint8)
    return whole, least


def train(docs: DataFrame, often: int = OFTEN, most_bits: int = MOST_BITS) -> tuple[Model, DataFrame]:
    """The model of all texts, and the exact count (key, n) of every token and of every pair that the filter has no room for."""
    words = _stored(_counted(docs))
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("v")).first()
    top = words.where((F.col("key") == int(END)) | (F.col("n") >= often)).toPandas()  # the end is always in
    keys, counts = top["key"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(np.int64)
    order = np.argsort(keys)
    known = keys[order] if len(keys) else np.array([END])
    counts = counts[order] if len(keys) else np.array([0])
    pairs = _stored(_counted(docs, known))
    bits, tabled = _filter(words.union(pairs), most_bits)
    model = Model(known, counts, bits, total["n"], total["v"], total["n"] - int(counts.sum()), tabled)
    return model, words.union(pairs.where(_level() <= tabled)) if tabled else words


class Scorer:
    """Probabilities of tokens on one worker; those of vocabulary words are looked up in the filter once."""

    def __init__(self, model: Model) -> None:
        self.model = model
        self.unseen = DISCOUNT * model.distinct / max(model.tokens, 1)
        self.rare = max(model.out_of_vocabulary / max(model.tokens, 1), self.unseen)
        self.counts = count_of(np.maximum(levels_in(model.bits, model.words), level_of(np.maximum(model.counts, 1))))
        self.tabled = count_of(np.arange(1, model.tabled + 1))
        self.alone = self._alone(self.counts)

    def _alone(self, counts: np.ndarray) -> np.ndarray:
        return np.where(counts > 0, np.maximum(counts - DISCOUNT, 0.1) / max(self.model.tokens, 1), self.unseen)

    def _found(self, keys: np.ndarray) -> np.ndarray:
        """Counts of n-grams in the filter; a level that is tabled is there by mistake."""
        levels = levels_in(self.model.bits, keys)
        return count_of(np.where(levels > self.model.tabled, levels, 0))

    def _within(self, counts: np.ndarray) -> np.ndarray:
        """Share that a word outside the vocabulary has of all such words."""
        return np.minimum(self._alone(counts) / self.rare, 1.0)

    def __call__(self, tokens: np.ndarray, starts: np.ndarray, at: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, Lacking]:
        """log10 probability of each token after the one before it, as far as the filter tells; at: its place in the vocabulary if common."""
        if not self.model.tokens:
            return np.zeros(len(tokens)), Lacking(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros((0, 0)))
        pairs, back = np.unique(pair_keys(tokens, starts, common), return_inverse=True)
        together = self._found(pairs)[back]
        counts = np.where(common, self.counts[at], self.model.out_of_vocabulary)
        end = np.searchsorted(self.model.words, END)
        context = np.concatenate(([0.0], counts[:-1]))
        context[starts[:-1]] = self.counts[end]
        group = np.where(common, self.alone[at], self.rare)  # of the token's vocabulary word, or of any other word
        others = np.flatnonzero(~common)
        alone = self._found(tokens[others])
        within = np.ones(len(tokens))
        within[others] = self._within(alone)

        def score(together: np.ndarray, context: np.ndarray, group: np.ndarray, within: np.ndarray) -> np.ndarray:
            chance = (np.minimum(together, context) + PAIR_WEIGHT * group) / (context + PAIR_WEIGHT)
            return np.log10(np.minimum(chance * within, 1.0))

        scores = score(together, context, group, within)
        # A pair's chance and a word's share of the other words are factors of at most 1, so each adds its own gain.
        pair, word = (np.flatnonzero(together == 0), others[alone == 0]) if len(self.tabled) else (others[:0], others[:0])
        by_pair = score(self.tabled, context[pair, None], group[pair, None], within[pair, None]) - scores[pair, None]
        by_word = np.log10(self._within(self.tabled)) - np.log10(within[word, None])
        return scores, Lacking(np.concatenate((pair, word)), np.concatenate((pairs[back[pair]], tokens[word])), np.concatenate((by_pair, by_word)))


def _by_text(lacking: Lacking, starts: np.ndarray) -> pa.Array:
    """For each text a list of (key, gains)."""
    order = np.argsort(lacking.places, kind="stable")
    gains = lacking.gains[order]
    ends = np.arange(len(gains) + 1, dtype=np.int32) * gains.shape[1]
    entries = pa.StructArray.from_arrays(
        [pa.array(lacking.keys[order].view(np.int64)), pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(gains.ravel()))], ["key", "gains"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(lacking.places[order], starts).astype(np.int32)), entries)


def score_texts(docs: DataFrame, model: Model, words: DataFrame, add: float = 0.1) -> DataFrame:
    """Score every document (doc_id, text) with a model and its token counts.

    Returns doc_id, n_tokens, n_known (tokens seen in training), base_score (sum
    of log10((c + add) / (N + add * (V + 1))) over the tokens, with exact counts)
    and score (the model's log10 probability of the text). Words are runs without
    ASCII white space, A-Z in lower case; an end counts as a token. Null texts
    are empty. Counts of frequent words are at hand; the others are joined, and so
    are those of n-grams that the filter has no room for.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)  # MOST_BITS bounds the filter

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = held.value
        chances = Scorer(m)
        for batch in (part for whole in batches for part in slices(whole, "text", SCORED)):
            tokens, starts = tokens_with_ends(batch["text"])
            total = lambda x: np.diff(np.concatenate(([0], np.cumsum(x)))[starts])
            at, common = in_vocabulary(tokens, m.words)
            counts = np.where(common, m.counts[at], 0)
            base = np.where(common, np.log10((counts + add) / (m.tokens + add * (m.distinct + 1))), 0.0)
            others = np.concatenate(([0], np.cumsum(~common)))[starts].astype(np.int32)
            scores, lacking = chances(tokens, starts, at, common)
            yield pa.RecordBatch.from_arrays([
                batch["row"], batch["doc_id"], pa.array(np.diff(starts)), pa.array(total(counts > 0)), pa.array(total(base)), pa.array(total(scores)),
                pa.ListArray.from_arrays(pa.array(others), pa.array(tokens[~common].view(np.int64))), _by_text(lacking, starts)],
                ["row", "doc_id", "n_tokens", "n_common", "base", "score", "others", "lacking"])

    scored = _stored(docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        score, "row LONG, doc_id LONG, n_tokens LONG, n_common LONG, base DOUBLE, score DOUBLE, others ARRAY<LONG>, lacking ARRAY<STRUCT<key: LONG, gains: ARRAY<DOUBLE>>>"))
    count = F.coalesce("n", F.lit(0))
    rest = scored.select("doc_id", F.explode("others").alias("key")).join(words, "key", "left").groupBy("doc_id").agg(
        F.count("n").alias("n_rare"), F.sum(F.log10((count + add) / (model.tokens + add * (model.distinct + 1)))).alias("rest"))
    if model.tabled:
        gained = scored.select("row", F.inline("lacking")).join(words.where(_level() <= model.tabled), "key").groupBy("row").agg(F.sum(F.get("gains", _level() - 1)).alias("gain"))
        scored = scored.join(gained, "row", "left").withColumn("score", F.col("score") + F.coalesce("gain", F.lit(0.0)))
    return scored.drop("others", "lacking").join(rest, "doc_id", "left").select(
        "doc_id", "n_tokens", (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        (F.col("base") + F.coalesce("rest", F.lit(0.0))).alias("base_score"), "score")
