"""How filters over the same documents interact, for every order in which they may run.

A document's failures are a mask. Whatever the order, the first filter in it that
the document fails removes it. Each mask therefore stands for one wide integer
with a 64-bit field for every step of every order, which is 1 where a document
with that mask is removed. Multiplied by the number of such documents and summed
over masks, the fields count removed documents; no field can overflow into the
next, as a count fits 63 bits. Everything else a report needs follows from these
counts.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIELD_BYTES = 8
BLANKS = " \t\n\u000b\f\r"
REPORT = ("part STRING, filter_order STRING, step INT, kept LONG, removed LONG, redundant LONG, "
          "unique_fails LONG, good_lost LONG, toxic_lost LONG, shapley LONG")


def packed_outcomes(filters: int) -> list[int]:
    """For every mask the wide integer of its outcomes: order after order, step after step."""
    packed = []
    for mask in range(2**filters):
        fields = bytearray()
        for order in permutations(range(filters)):
            removed_by = next((f for f in order if mask >> f & 1), None)
            for f in order:
                fields += int(f == removed_by).to_bytes(FIELD_BYTES, "little")
        packed.append(int.from_bytes(fields, "little"))
    return packed


def unpacked(total: int, filters: int) -> np.ndarray:
    """The fields of a wide integer, one row for each order."""
    steps = sum(1 for _ in permutations(range(filters))) * filters
    return np.frombuffer(total.to_bytes(steps * FIELD_BYTES, "little"), "<i8").reshape(-1, filters)


def audit(documents: DataFrame, filters: dict[str, Column], part: Column, good: Column, toxic: Column) -> DataFrame:
    """Each part's report (``REPORT``): a row for each order of the filters and each step of it.

    ``filters`` maps one-letter names to the condition under which a document
    fails; a null condition holds for no document. Documents of a null part are
    counted under the empty string. kept and removed count documents after and
    at the step; redundant those that fail its filter but went earlier;
    unique_fails those that fail no other filter; good_lost and toxic_lost the
    removed ones for which ``good`` or ``toxic`` holds; shapley the removed ones
    of the step's filter, summed over all orders. No documents, no rows.

    Documents are counted by part and mask first, so at most one row for each
    mask of a part is brought together.
    """
    names, outcomes = list(filters), packed_outcomes(len(filters))
    orders = np.array(list(permutations(range(len(names)))))
    labels = ["".join(names[f] for f in order) for order in orders]

    def report(found: pa.Table) -> pa.Table:
        masks = found["mask"].to_pylist()
        total, removed, good_lost, toxic_lost = (
            [sum(n * outcomes[m] for m, n in zip(masks, found[c].to_pylist(), strict=True)) for c in ("n", "good", "toxic")][i] if i >= 0
            else sum(found["n"].to_pylist()) for i in (-1, 0, 1, 2))
        removed, good_lost, toxic_lost = (unpacked(x, len(names)) for x in (removed, good_lost, toxic_lost))
        of = lambda f: orders == f
        fails = np.array([removed[of(f)[:, 0], 0][0] for f in range(len(names))])  # nothing went before the first step
        alone = np.array([removed[of(f)[:, -1], -1][0] for f in range(len(names))])  # all other filters went before the last
        shapley = np.array([removed[of(f)].sum() for f in range(len(names))])
        columns = [np.repeat(labels, len(names)), np.tile(np.arange(1, len(names) + 1, dtype=np.int32), len(labels)),
                   total - removed.cumsum(axis=1), removed, fails[orders] - removed, alone[orders], good_lost, toxic_lost, shapley[orders]]
        columns = [pa.array(c.ravel()) for c in columns]
        return pa.table([pa.array([found["part"][0].as_py()] * len(columns[0]), pa.string()), *columns],
                        names=[c.split()[0] for c in REPORT.split(", ")])

    mask = sum((F.when(fails, F.lit(1 << i)).otherwise(F.lit(0)) for i, fails in enumerate(filters.values())), F.lit(0))
    counted = documents.select(F.coalesce(part.cast("string"), F.lit("")).alias("part"), mask.alias("mask"), good.alias("good"), toxic.alias("toxic"))
    counted = counted.groupBy("part", "mask").agg(F.count(F.lit(1)).alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    return counted.groupBy("part").applyInArrow(report, REPORT)


def text_failures(text: Column) -> dict[str, Column]:
    """Four filters on a text: too short, too repetitive, too many capitals, odd symbols."""
    inner = F.btrim(text, F.lit(BLANKS))
    words = F.split(inner, "[ \t-\r]+")
    n = F.when(inner == "", F.lit(0)).otherwise(F.size(words))
    return {
        "A": n < 50,
        "B": F.when(inner != "", 100 * F.size(F.array_distinct(words)) < 65 * n).otherwise(F.lit(False)),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 5 * F.char_length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def with_failures(docs: DataFrame) -> DataFrame:
    """doc_id, source and whether the document fails each of ``text_failures`` (null text: empty), or copies another (E).

    A copy is a document whose whole text some smaller doc_id has too; a null
    doc_id is larger and smaller than none. Only digests are compared across
    documents, and only the smallest doc_id of each is joined back, so any
    number of copies stays spread out.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select("doc_id", "source", F.unhex(F.sha2(text, 256)).alias("digest"), *[c.alias(f) for f, c in text_failures(text).items()])
    first = rows.where("doc_id IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    copy = F.col("doc_id").isNotNull() & F.col("is_first").isNull()
    return rows.join(first, ["doc_id", "digest"], "left").select("doc_id", "source", *"ABCD", copy.alias("E"))


def audit_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The report of the five filters of ``with_failures``, by source; labels (doc_id, quality, toxic) say what is lost."""
    marked = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return audit(with_failures(docs).join(marked, "doc_id", "left"), {f: F.col(f) for f in "ABCDE"}, F.col("source"), F.col("good"), F.col("toxic"))
