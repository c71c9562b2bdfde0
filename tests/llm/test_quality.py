import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from dossier.llm import quality


def one_by_one(model, row):
    """Go down every tree for one row."""
    total = model.start
    for statistic, threshold, value in zip(model.statistic, model.threshold, model.value, strict=True):
        at = 0
        while at < len(statistic):
            at = 2 * at + 1 + bool(row[statistic[at]] > threshold[at])
        total += value[at - len(statistic)]
    return 1 / (1 + np.exp(-total))


def test_walk_equals_going_down_one_by_one():
    rows = np.random.default_rng(1).normal(size=(300, 5))
    good = ((rows[:, 0] > 0) ^ (rows[:, 3] > 0.5)).astype(float)
    model = quality.grow(rows, good, trees=40, depth=3, rate=0.3)
    found = quality.walk(model, rows)
    assert np.allclose(found, [one_by_one(model, r) for r in rows])
    assert ((found >= 0.5) == good).mean() > 0.95


def test_statistics_of_slices_and_long_texts(monkeypatch):
    texts = pa.array(["One two two.\nThree!", None, "", "x" * 5000, "###"])
    whole = quality.statistics(texts)
    assert not whole[1].any() and not whole[2].any()
    names = dict(zip(quality.STATISTICS, whole[0], strict=True))
    assert names["upper"] == 2 / 19 and names["shout"] == 1 / 19 and names["distinct"] == 1
    monkeypatch.setattr(quality, "BLOCK", 700)
    assert np.allclose(quality.statistics(texts)[:, :9], whole[:, :9])


def test_held_out_labels(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = quality.fit(docs, labels.where(~held_out))
    told = quality.score_quality(docs, model).join(labels.where(held_out), "doc_id").where("quality IS NOT NULL")
    right = told.groupBy("quality").agg(F.avg(((F.col("quality_score") >= 0.5).cast("int") == F.col("quality")).cast("int")).alias("share"))
    assert all(r["share"] > 0.9 for r in right.collect())


def test_odd_rows_and_labels(spark, docs):
    none = spark.createDataFrame([(1, None), (None, 1), (77, 1)], "doc_id LONG, quality INT")
    scored = quality.score_quality(docs.union(docs), quality.fit(docs, none), keep=("doc_id", "period", "key"))
    assert scored.columns == ["doc_id", "period", "key", "quality_score"]
    assert [r["quality_score"] for r in scored.collect()] == [0.5] * 2 * docs.count()
    assert quality.score_quality(docs.limit(0), quality.fit(docs, none)).count() == 0
