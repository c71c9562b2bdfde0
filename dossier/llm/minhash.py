"""MinHash fingerprints of documents, and near copies found through them.

A fingerprint holds, for each of many hash permutations of the word n-grams,
the smallest value in the text. The share of equal values estimates the Jaccard
similarity of two texts. Of each value the low 16 bits are kept, which agree by
chance once in 65,536 times. Documents that agree in a whole band of values are
candidates; their similarity is then verified on the n-gram sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dossier.llm import similarity
from dossier.llm.words import hash_words, mix, ngrams

WORDS = 5
PERMUTATIONS = 128
#: Values in a band: pairs at a similarity of 0.8 share one of 32 bands of 4 in all but one case of ten million.
BAND = 4
#: N-grams permuted at a time, so that the working arrays stay in the processor's cache.
BLOCK = 1 << 14


def _permutations(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Odd factors and summands: x * a + b modulo 2**32 is a permutation of 32-bit values."""
    draws = mix(np.arange(1, 2 * n + 1, dtype=np.uint64))
    return (draws[:n] >> np.uint64(32)).astype(np.uint32) | np.uint32(1), (draws[n:] >> np.uint64(32)).astype(np.uint32)


def signatures(texts: pa.Array, words: int = WORDS, permutations: int = PERMUTATIONS) -> np.ndarray:
    """A row for each text: the low bits of its smallest permuted values, all set where it has no words."""
    found = hash_words(texts)
    factors, summands = _permutations(permutations)
    counts = np.diff(found.starts)
    out = np.full((len(counts), permutations), np.iinfo(np.uint32).max, np.uint32)
    grams = (ngrams(found.hashes, words) >> np.uint64(32)).astype(np.uint32)
    for i, (begin, count) in enumerate(zip(found.starts, counts, strict=False)):
        if count >= words:
            own = grams[begin : begin + count - words + 1]
        elif count:
            own = (ngrams(found.hashes[begin : begin + count], int(count)) >> np.uint64(32)).astype(np.uint32)
        else:
            continue
        for at in range(0, len(own), BLOCK // 8):
            permuted = np.multiply.outer(factors, own[at : at + BLOCK // 8])
            permuted += summands[:, None]
            np.minimum(out[i], permuted.min(axis=1), out=out[i])
    return out.astype(np.uint16)


def fingerprints(docs: DataFrame, text: str = "text", name: str = "fingerprint", words: int = WORDS, permutations: int = PERMUTATIONS) -> DataFrame:
    """Add the fingerprint of a text column as binary, 2 bytes a permutation; null counts as empty."""
    docs = docs.drop(name)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = signatures(batch[text], words, permutations)
            own = pa.FixedSizeBinaryArray.from_buffers(pa.binary(2 * permutations), len(rows), [None, pa.py_buffer(rows.tobytes())])
            yield pa.RecordBatch.from_arrays([*batch.columns, own.cast(pa.binary())], [*batch.schema.names, name])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(add, f"{kinds}, `{name}` BINARY")


def likeness(a: Column, b: Column, permutations: int = PERMUTATIONS) -> Column:
    """Share of equal values in two hexadecimal fingerprints."""
    value = lambda x, i: F.substring(x, i * 4 + 1, 4)
    same = F.aggregate(F.sequence(F.lit(0), F.lit(permutations - 1)), F.lit(0), lambda n, i: n + (value(a, i) == value(b, i)).cast("int"))
    return same / permutations


def near_documents(docs: DataFrame, threshold: int = similarity.THRESHOLD, words: int = WORDS, permutations: int = PERMUTATIONS, band: int = BAND) -> DataFrame:
    """Groups of near copies (doc_id, text) found by signature bands: doc_id, component_id.

    Documents that share a band are candidates; links are verified on the
    n-gram sets. Documents without words or links are their own component.
    """

    def bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = signatures(batch["text"], words, permutations).astype(np.uint64)
            n = permutations // band
            keys = ngrams(rows.reshape(-1), band)[:: band].reshape(len(rows), n) if len(rows) else np.zeros((0, n), np.uint64)
            keys = mix(keys + np.arange(n, dtype=np.uint64))
            sizes = np.diff(hash_words(batch["text"]).starts)
            rows_in = np.flatnonzero(sizes)
            yield pa.RecordBatch.from_arrays([
                pa.array(keys[rows_in].reshape(-1).view(np.int64)), pa.array(np.repeat(batch["doc_id"].to_numpy()[rows_in], n))], ["key", "doc"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    # Bands say nothing about sizes or places; equal ones keep the filters on them open.
    entries = texts.mapInArrow(bands, "key LONG, doc LONG").select("key", "doc", F.lit(1).alias("size"), F.lit(0).alias("place"))
    found = similarity.components(docs, similarity.meetings(entries), words, threshold)
    return texts.join(found, texts["doc_id"] == found["node"], "left").select("doc_id", F.coalesce("component", "doc_id").alias("component_id"))
