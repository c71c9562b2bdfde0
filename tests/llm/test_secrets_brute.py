"""The basic kinds of secrets in whole tables, compared with plain regular expressions."""

import hashlib
import re

import pytest

from dossier.llm import jobs

#: Kind, pattern, and whether a match is long enough to count.
KINDS = [
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[1]) >= 12),
    ("access", r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18),
    ("hex", r"[0-9a-f]+", lambda m: len(m[0]) >= 16),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_basic_secrets(spark, data_dir, tables):
    folder = f"{data_dir}/{tables}"
    found = {r["doc_id"]: r for r in jobs.document_secrets(spark, folder).collect()}
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    assert sorted(found) == sorted(r["doc_id"] for r in docs)
    total = 0
    for doc_id, text in docs:
        spans = [[m.span() for m in re.finditer(pattern, text or "") if counts(m)] for _, pattern, counts in KINDS]
        listed = sorted((start, i, end) for i, own in enumerate(spans) for start, end in own)
        base = ",".join(f"{KINDS[i][0]}:{start}:{end}" for start, i, end in listed)
        row = found[doc_id]
        assert [row["n_assign"], row["n_access"], row["n_hex"]] == list(map(len, spans))
        assert row["base_sha256"] == hashlib.sha256(base.encode()).hexdigest()
        assert set(base.split(",")) - {""} <= set(row["spans"].split(","))
        total += len(listed)
    assert total or tables == "odd"
