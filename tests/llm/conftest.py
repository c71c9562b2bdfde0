import os

import pytest


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="session")
def docs(spark):
    """Made-up documents: copies, near copies, repeats, long, empty and null texts, and columns with common names."""
    base = " ".join(f"word{i}" for i in range(120))
    near = base.replace("word60 ", "changed ")
    texts = [base, near, base, None, "", "   ", "one two", "One  TWO", "again " * 200, base + " " + "tail " * 3, "x" * 70_000, "é ü 😀 end"]
    rows = [(i, t, None if i == 3 else f"s{i % 2}", i, "k") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id LONG, text STRING, source STRING, period INT, key STRING")


@pytest.fixture(scope="session")
def texts(docs):
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}
