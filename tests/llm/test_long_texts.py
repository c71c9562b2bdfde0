"""Texts of a size that only a linear method gets through. Words and credentials are made up for the test."""

import re

import numpy as np
from pyspark.sql import functions as F

from dossier.llm import secrets, toxicity


def test_many_secrets_in_one_text(spark):
    text = "é " + " ".join(f"{i:020x} w{i}" for i in range(100_000))
    docs = spark.createDataFrame([(1, text), (2, "none"), (3, None)], "doc_id LONG, text STRING")
    held = secrets.versions(docs)
    found = secrets.findings(held, secrets.scan_unseen(held))
    rows = {r["path"]: r for r in found.select("path", "spans", secrets.masked(F.col("text"), F.col("spans")).alias("masked")).collect()}
    assert [(s["start"], s["end"]) for s in rows[1]["spans"]] == [m.span() for m in re.finditer("[0-9a-f]{16,}", text)]
    assert rows[1]["masked"] == re.sub("[0-9a-f]{16,}", "[secret]", text)
    assert (rows[2]["masked"], rows[3]["masked"], rows[3]["spans"]) == ("none", "", [])


def test_overlapping_spans_share_a_mask(spark):
    spans = ", ".join(f"named_struct('start', {a}L, 'end', {b}L)" for a, b in [(1, 3), (2, 5), (2, 4), (5, 6), (8, 9)])
    row = spark.range(1).select(secrets.masked(F.lit("0123456789"), F.expr(f"array({spans})"))).first()[0]
    assert row == "0[secret][secret]67[secret]9"


def test_words_of_a_million_letters():
    letters = np.log(np.full((toxicity.SYMBOLS,) * 3, 1 / toxicity.SYMBOLS))
    assert toxicity.readings("ab" * 500_000, letters) == ["ab" * 500_000]
    assert toxicity.decode("ab" * 100_000 + "-c", letters) == "ab" * 100_000 + "c"
