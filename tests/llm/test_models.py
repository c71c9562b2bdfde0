"""Learnt operators on held-out rows, and the chat format's exact round trip."""

import hashlib
import tracemalloc

import numpy as np

from dossier.llm import chat, neighbours, toxicity


def test_neighbours_recall(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(40, 16))
    vectors = centres[rng.integers(0, 40, 3000)] + 0.4 * rng.normal(size=(3000, 16))
    vectors[1::3] = vectors[1]  # a third are copies
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [1.0]), (5004, [])]
    rows = spark.createDataFrame([*((i, v.tolist()) for i, v in enumerate(vectors)), *odd], "vec_id LONG, embedding ARRAY<DOUBLE>")
    found = neighbours.nearest(rows, rows.where("vec_id % 50 = 0"), k=10).toPandas()
    hits = 0
    for query, own in found.groupby("query_id"):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        true = np.lexsort((np.arange(3000), -np.round(scores, 9)))[:10]
        own = own.sort_values("rank")
        assert list(own["rank"]) == list(range(1, 11)) and np.allclose(own["score"], scores[own["vec_id"]])
        hits += len(set(true) & set(own["vec_id"]))
    assert found["query_id"].nunique() == 60 and hits >= 0.9 * 600
    assert neighbours.nearest(rows.limit(0), rows).count() == 0


def test_toxicity(spark):
    """Made-up insults among made-up words; the disguised ones are in no labelled text."""
    rng = np.random.default_rng(1)
    plain = ["".join(rng.choice(list("aeiou")) + rng.choice(list("bdfgklmnprt")) for _ in range(3)) for _ in range(300)]
    texts = [" ".join([*rng.choice(plain, 40), *(["scoundrel", "villain", "scoundrel"] if i % 5 == 0 else [])]) for i in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id LONG, text STRING")
    labels = spark.range(300).selectExpr("id AS doc_id", "CAST(id % 5 = 0 AS INT) AS toxic")
    model = toxicity.fit(docs, labels)
    held = {r["doc_id"]: r["is_toxic"] for r in toxicity.score_toxicity(docs.where("doc_id >= 300"), model).collect()}
    assert held == {i: i % 5 == 0 for i in range(300, 400)}
    assert toxicity.restore("5coundr3l sc-oun-drel s c o u n d r e l VILLAINNNN!!", model.letters) == "scoundrel scoundrel scoundrel villain"
    assert toxicity.restore("$coundrel (villain!)", model.letters) == "scoundrel villain"
    for disguised in ("$coundrel", "($coundrel!)", "scoundre|", "scoundre|!", "v!lla!n", "+$coundrel"):
        texts = spark.createDataFrame([(1, " ".join([*plain[:40], *[disguised] * 3]))], "doc_id LONG, text STRING")
        assert toxicity.score_toxicity(texts, model).first()["is_toxic"], disguised
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "😀 " * 50)], "doc_id LONG, text STRING")
    assert not any(r["is_toxic"] for r in toxicity.score_toxicity(odd, model).collect())


def test_trigrams_are_counted_in_little_memory():
    """Thirty million made-up letters take less working memory than two copies of them."""
    data = np.frombuffer(b"abc " * 7_500_000, np.uint8)
    tracemalloc.start()
    counts = toxicity.count_trigrams(data).reshape([toxicity.SYMBOLS] * 3)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert counts.sum() == len(data) - 2 and counts[1, 2, 3] == counts[2, 3, 0] == 7_500_000
    assert counts[3, 0, 1] == counts[0, 1, 2] == 7_499_999
    assert most < 2 * len(data)


def test_toxicity_without_usable_labels_keeps_every_text(spark):
    """Made-up texts; the labels are missing, null, of other documents, of one kind only, or too few to learn a word from."""
    docs = spark.createDataFrame([(i, "some plain words" + " more" * i) for i in range(20)], "doc_id LONG, text STRING")
    for where in ("false", "toxic IS NULL", "doc_id >= 100", "toxic = 1", "doc_id < 2"):
        labels = spark.range(200).selectExpr("id AS doc_id", "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN 0 END AS toxic")
        if where == "toxic = 1":
            labels = spark.range(20).selectExpr("id AS doc_id", "1 AS toxic")
        scores = toxicity.score_toxicity(docs, toxicity.fit(docs, labels.where(where))).collect()
        assert len(scores) == 20 and not any(r["is_toxic"] or r["toxicity"] >= 0.5 for r in scores), where


def test_chat_round_trip(spark):
    """The turns are made up; some hold the template's own control strings."""
    turns = [(1, 0, "user", "\\### assistant: </turn>\n ok"), (1, 1, "assistant", "####  <</turn>\\"), (2, 0, "assistant", None), (2, 0, None, "a: b"), (3, 5, "a: b", "")]
    found = {r["conv_id"]: r for r in chat.read_turns(chat.format_turns(spark.createDataFrame(turns, "conv_id LONG, turn INT, role STRING, text STRING"))).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found[1]["turns_sha256"] == digest("".join(f"{r}\n{t}\n" for c, _, r, t in turns if c == 1))
    assert found[1]["loss_sha256"] == digest(turns[1][3]) and found[1]["loss_chars"] == len(turns[1][3]) and found[1]["n_out_of_order"] == 0
    assert found[2]["turns_sha256"] == digest("\na: b\nassistant\n\n") and found[2]["n_out_of_order"] == 2
    assert found[3]["turns_sha256"] == digest("a: b\n\n")
