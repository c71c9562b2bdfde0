"""Join documents whose sets of word n-grams overlap, and give each group one id.

Two texts are linked when the Jaccard similarity of their n-gram sets reaches a
threshold. Each document is indexed under the rarest n-grams of its set, just as
many that two linked documents must share one. Documents that meet there are
checked by size, by the places of the shared n-gram and by a bitmap that bounds
how far the sets differ; what remains is verified on the sets, once per pair.

Groups of near copies may be large, so pairs are never listed within a group.
Every document is first compared with one central document it meets. Documents
that end up in one component need no further comparison; only those that meet
across components are compared pair by pair, until every possible link between
components has been decided. The components are exactly those of all links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dossier.llm.joins import by_ids
from dossier.llm.words import hash_words, shingle_sets
from dossier.operators.links import connected_components
from dossier.session import checkpointed

WORDS = 5
#: Percent of the union that linked sets have in common.
THRESHOLD = 80
#: N-grams are counted by hash in this many counters, whatever the corpus holds; counts only order them.
COUNTERS = 1 << 20
#: Counters sent in one row.
SLICE = 1 << 16
#: Bits of the bitmap that bounds the difference of two sets.
BITMAP = 1024
#: Documents compared with one copy of their central document.
TOGETHER = 1_000
MEETINGS = "key LONG, doc LONG, size INT, place INT"


def ngram_ranks(docs: DataFrame, words: int = WORDS) -> np.ndarray:
    """How common the n-grams of each counter are in all documents: 0 for the rarest."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            grams, _ = shingle_sets(hash_words(batch["text"]), words)
            counts += np.bincount((grams % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        for i in range(0, COUNTERS, SLICE):
            yield pa.RecordBatch.from_arrays([pa.array([i], pa.int64()), pa.array([counts[i : i + SLICE].tobytes()])], ["slice", "counts"])

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, counts in zip(batch["slice"].to_pylist(), batch["counts"], strict=True):
                sums[i] = sums.get(i, 0) + np.frombuffer(counts.as_buffer(), np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int64()), pa.array([x.tobytes() for x in sums.values()], pa.binary())], ["slice", "counts"])

    kind = "slice LONG, counts BINARY"
    rows = docs.select(F.col("text").cast("string")).mapInArrow(count, kind).repartition("slice").mapInArrow(total, kind).collect()
    counts = np.zeros(COUNTERS, np.int64)
    for row in rows:
        counts[row["slice"] : row["slice"] + SLICE] = np.frombuffer(row["counts"], np.int64)
    return np.unique(counts, return_inverse=True)[1].astype(np.int32)


def rare_ngrams(docs: DataFrame, words: int = WORDS, threshold: int = THRESHOLD) -> DataFrame:
    """Index entries of all documents: key (an n-gram, ordered rare first), doc, size of the set, place of the key in it.

    Sets that overlap by the threshold share one of these keys at least.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(ngram_ranks(docs, words))  # COUNTERS numbers

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams, starts = shingle_sets(hash_words(batch["text"]), words)
            keys = (ranks.value[(grams % np.uint64(COUNTERS)).astype(np.int64)].astype(np.int64) << 43) | (grams >> np.uint64(21)).astype(np.int64)
            sizes = np.diff(starts)
            prefixes = np.where(sizes > 0, sizes - (threshold * sizes + 99) // 100 + 1, 0)
            own = [np.sort(keys[a:b])[:n] for a, b, n in zip(starts[:-1], starts[1:], prefixes, strict=True)]
            places = np.arange(prefixes.sum()) - np.repeat(np.cumsum(prefixes) - prefixes, prefixes)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate(own) if own else np.zeros(0, np.int64)), pa.array(np.repeat(batch["doc_id"].to_numpy(), prefixes)),
                pa.array(np.repeat(sizes, prefixes).astype(np.int32)), pa.array(places.astype(np.int32))], ["key", "doc", "size", "place"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null").mapInArrow(entries, MEETINGS)


def meetings(entries: DataFrame) -> DataFrame:
    """Entries whose key other documents share, each with the key's most central document and its entry.

    The entries at place 0 stay too: there is one for each document with words.
    """
    central_first = Window.partitionBy("key").orderBy("place", "size", "doc")
    rows = entries.withColumns({
        "centre": F.first(F.struct("doc", "size", "place")).over(central_first), "alone": F.lead("doc").over(central_first).isNull() & (F.row_number().over(central_first) == 1)})
    return checkpointed(rows.where(~F.col("alone") | (F.col("place") == 0)))


def linked_to_centre(docs: DataFrame, centres: DataFrame, words: int = WORDS, threshold: int = THRESHOLD) -> DataFrame:
    """Links (a, b) between documents and the central document of each (doc, centre).

    The texts travel to their centre, which goes first and is compared with one
    after the other. A centre with many documents has a copy in several places.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre = np.zeros(0, np.uint64)
        for batch in batches:
            grams, starts = shingle_sets(hash_words(batch["text"]), words)
            linked = np.zeros(len(batch), bool)
            for i, follows in enumerate(batch["follows"].to_pylist()):
                own = grams[starts[i] : starts[i + 1]]
                if follows:
                    common = len(np.intersect1d(own, centre, assume_unique=True))
                    linked[i] = 100 * common >= threshold * (len(own) + len(centre) - common)
                else:
                    centre = own
            yield pa.RecordBatch.from_arrays([batch["doc"], batch["centre"]], ["a", "b"]).filter(pa.array(linked))

    places = centres.groupBy("centre").agg((F.floor(F.count(F.lit(1)) / TOGETHER) + 1).alias("places"))
    first = places.select(F.col("centre").alias("doc"), "centre", F.explode(F.sequence(F.lit(0), F.col("places") - 1)).alias("place"), F.lit(False).alias("follows"))
    others = centres.join(places, "centre").select("doc", "centre", F.pmod(F.xxhash64("doc"), F.col("places")).alias("place"), F.lit(True).alias("follows"))
    moves = checkpointed(first.union(others))
    rows = by_ids(docs, moves.select("doc")).join(moves, "doc").repartition("centre", "place").sortWithinPartitions("centre", "place", "follows")
    return rows.select("doc", "centre", "follows", "text").mapInArrow(compare, "a LONG, b LONG")


def ngram_sets(docs: DataFrame, wanted: DataFrame, words: int = WORDS) -> DataFrame:
    """The sets of the wanted documents (doc): doc, size, bitmap (parity of the n-grams per bit) and grams."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams, starts = shingle_sets(hash_words(batch["text"]), words)
            bits = np.repeat(np.arange(len(starts) - 1), np.diff(starts)) * BITMAP + (grams % np.uint64(BITMAP)).astype(np.int64)
            odd = np.bincount(bits, minlength=(len(starts) - 1) * BITMAP) & 1
            yield pa.RecordBatch.from_arrays([
                batch["doc"], pa.array(np.diff(starts).astype(np.int32)),
                pa.ListArray.from_arrays(pa.array(np.arange(len(starts), dtype=np.int32) * (BITMAP // 64)), pa.array(np.packbits(odd.astype(bool)).view(np.int64))),
                pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(grams.view(np.int64)))], ["doc", "size", "bitmap", "grams"])

    return checkpointed(by_ids(docs, wanted).mapInArrow(sets, "doc LONG, size INT, bitmap ARRAY<LONG>, grams ARRAY<LONG>"))


def _enough(common: Column, sizes: Column, threshold: int) -> Column:
    """Whether so many common n-grams make the threshold, given both sizes together."""
    return (100 + threshold) * common >= threshold * sizes


def verified(pairs: DataFrame, sets: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """The pairs (a, b) whose sets overlap by the threshold, after the bitmap filter."""
    side = lambda name, *columns: sets.select(F.col("doc").alias(name), *[F.col(c).alias(f"{c}_{name}") for c in columns])
    sizes = F.col("size_a") + F.col("size_b")
    differ = F.aggregate(F.zip_with("bitmap_a", "bitmap_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, x: n + x)
    near = pairs.join(side("a", "size", "bitmap"), "a").join(side("b", "size", "bitmap"), "b").where(
        _enough((sizes - differ) / 2, sizes, threshold)).select("a", "b")
    common = F.size(F.array_intersect("grams_a", "grams_b"))
    return near.join(side("a", "size", "grams"), "a").join(side("b", "size", "grams"), "b").where(
        _enough(common, sizes, threshold)).select("a", "b")


def _possible(size_a: Column, place_a: Column, size_b: Column, place_b: Column, threshold: int) -> Column:
    """Whether two sets may be linked, judged by their sizes and the places of an n-gram that they share."""
    sizes = size_a + size_b
    most = F.least(place_a, place_b) + F.least(size_a - place_a, size_b - place_b)
    return _enough(most, sizes, threshold) & _enough(F.least(size_a, size_b), sizes, threshold)


def _across(met: DataFrame, labels: DataFrame, threshold: int) -> DataFrame:
    """Pairs that share a key but no component and may still be linked."""
    rows = met.join(labels, met["doc"] == labels["node"], "left").select(
        "key", "doc", "size", "place", F.coalesce("component", "doc").alias("component"))
    main = rows.groupBy("key", "component").count().groupBy("key").agg(
        F.max_by("component", F.struct("count", "component")).alias("main"), F.count(F.lit(1)).alias("components")).where("components > 1")
    rows = rows.join(main.drop("components"), "key")
    a = rows.where("component != main").select("key", *[F.col(c).alias(f"{c}_a") for c in ("doc", "size", "place", "component")])
    b = rows.select("key", "main", *[F.col(c).alias(f"{c}_b") for c in ("doc", "size", "place", "component")])
    sizes = F.col("size_a") + F.col("size_b")
    rest = F.least(F.col("size_a") - F.col("place_a"), F.col("size_b") - F.col("place_b"))
    # Before the first n-gram that two sets share nothing is common, so what follows it must suffice; places
    # only grow after it, so a linked pair passes there and other pairs pass nowhere.
    possible = _enough(rest, sizes, threshold) & _enough(F.least("size_a", "size_b"), sizes, threshold)
    pairs = a.join(b, (a["key"] == b["key"]) & (F.col("component_a") != F.col("component_b"))
                   & ((F.col("component_b") == F.col("main")) | (F.col("doc_a") < F.col("doc_b"))) & possible)
    return pairs.select(F.least("doc_a", "doc_b").alias("a"), F.greatest("doc_a", "doc_b").alias("b")).distinct()


def components(docs: DataFrame, met: DataFrame, words: int = WORDS, threshold: int = THRESHOLD) -> DataFrame:
    """Components of all links between documents that meet: node, component. Documents without links are left out."""
    met = met.where("not alone")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc"), F.col("text").cast("string"))
    possible = _possible(F.col("size"), F.col("place"), F.col("centre.size"), F.col("centre.place"), threshold)
    to_centre = checkpointed(met.where((F.col("doc") != F.col("centre.doc")) & possible).groupBy("doc", F.col("centre.doc").alias("centre")).count().groupBy("doc").agg(
        F.max_by("centre", F.struct("count", -F.col("centre"))).alias("centre")))
    links = checkpointed(linked_to_centre(texts, to_centre, words, threshold))
    labels = checkpointed(connected_components(links))
    pairs = checkpointed(_across(met, labels, threshold))
    sets = ngram_sets(texts, pairs.select(F.col("a").alias("doc")).union(pairs.select("b")), words)
    more = checkpointed(verified(pairs, sets, threshold))
    return checkpointed(connected_components(links.union(more)))


def similar_documents(docs: DataFrame, words: int = WORDS, threshold: int = THRESHOLD) -> DataFrame:
    """One row per document (doc_id, text): doc_id, n_shingles, component_id.

    component_id is the smallest doc_id that links lead to, itself included.
    Words are runs without ASCII white space, A-Z in lower case. A text of fewer
    words is one n-gram; a null or empty text has none and no links. doc_id is
    expected to be unique: rows that repeat one get the same result.
    """
    met = meetings(rare_ngrams(docs, words, threshold))
    found = components(docs, met, words, threshold)
    sizes = met.where("place = 0").groupBy("doc").agg(F.max("size").alias("size"))
    ids = docs.select(F.col("doc_id").cast("long"))
    return ids.join(sizes, ids["doc_id"] == sizes["doc"], "left").join(found, ids["doc_id"] == found["node"], "left").select(
        "doc_id", F.coalesce("size", F.lit(0)).cast("long").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))
