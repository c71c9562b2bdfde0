"""Each document operator beside a plain version of its rules, on small made-up tables and on empty ones."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from dossier.llm import jobs, language_model, minhash, mixing, packing, repeats, secrets, similarity

SPACE = re.compile("[^\x20\x09-\x0D]+")


def words(text, lower=True):
    return SPACE.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text) if lower else text)


def shingles(text):
    w = words(text)
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def components(texts):
    sets = {k: shingles(t) for k, t in texts.items()}
    label = {k: k for k in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    label[a] = label[b] = min(label[a], label[b])
    return label


def test_similar_documents(docs, texts):
    rows = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similarity.similar_documents(docs).collect()}
    label = components(texts)
    assert rows == {k: (len(shingles(t)), label[k]) for k, t in texts.items()}
    assert similarity.similar_documents(docs.limit(0)).count() == 0


def test_similar_documents_across_a_chain(spark):
    """Each text shares 90 of 100 words with the next, and few with those further on."""
    texts = {i: " ".join(f"w{j}" for j in range(10 * i, 10 * i + 100)) for i in range(12)}
    rows = similarity.similar_documents(spark.createDataFrame(list(texts.items()), "doc_id LONG, text STRING")).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == components(texts)
    assert {r["component_id"] for r in rows} == {0}


def test_minhash(docs, texts):
    rows = {r["doc_id"]: bytes(r["fingerprint"]) for r in minhash.fingerprints(docs).collect()}
    assert rows[0] == rows[2] and rows[3] == rows[4] == rows[5] and rows[6] == rows[7]
    a, b = (np.frombuffer(rows[i], np.uint16) for i in (0, 1))
    true = len(shingles(texts[0]) & shingles(texts[1])) / len(shingles(texts[0]) | shingles(texts[1]))
    assert abs((a == b).mean() - true) < 0.15
    label = components(texts)
    assert {r["doc_id"]: r["component_id"] for r in minhash.near_documents(docs).collect()} == label


@pytest.mark.parametrize("crowded", [1, 2_000])
def test_repeats(docs, texts, monkeypatch, crowded):
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    own = {k: words(t, lower=False) for k, t in texts.items()}
    seen = Counter(tuple(w[i : i + 35]) for w in own.values() for i in range(len(w) - 34))
    for r in repeats.without_repeats(docs).collect():
        w, gone = own[r["doc_id"]], set()
        for i in range(len(w) - 34):
            if seen[tuple(w[i : i + 35])] > 1:
                gone |= set(range(i, i + 35))
        assert (r["n_words"], r["n_removed"], r["kept"]) == (len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone))
    assert repeats.without_repeats(docs.limit(0)).count() == 0


def test_packing(docs, texts, tokenizer):
    from tokenizers import Tokenizer

    encode = Tokenizer.from_file(tokenizer).encode
    placed = packing.pack_documents(docs, tokenizer, capacity=256)
    rows = packing.token_sequences(docs, placed, tokenizer, capacity=256).collect()
    for k, t in texts.items():
        own = sorted((r for r in rows if r["doc_id"] == k), key=lambda r: r["piece"])
        assert [i for r in own for i in r["ids"]] == [*encode(t, add_special_tokens=False).ids, 1]
        assert all(r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes()) for r in own)
    for s in {r["sequence_id"] for r in rows}:
        end = 0
        for r in sorted((r for r in rows if r["sequence_id"] == s), key=lambda r: r["offset"]):
            assert r["offset"] == end
            end += r["length"]
        assert end <= 256


def test_packed_sequences_follow_the_mix(spark, monkeypatch):
    """One source has long documents, the other short ones; every tenth of the sequences holds both by their share."""
    monkeypatch.setattr(corpus_pipeline, "PACKED_SLOTS", 4)
    docs = spark.range(4_400).selectExpr("id AS doc_id", "IF(id < 400, 'long', 'short') AS source", "REPEAT('word ', IF(id < 400, 3000, 300)) AS text")
    rows = corpus_pipeline.pack(spark, corpus_pipeline.mix(spark, docs, ""), "").collect()
    assert sorted((r["doc_id"], r["piece"]) for r in rows) == [(i, 0) for i in range(4_400)]
    n = 1 + max(r["sequence_id"] for r in rows)
    filled, tokens = Counter(), Counter()
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled[r["sequence_id"]]
        filled[r["sequence_id"]] += r["length"]
        tokens[10 * r["sequence_id"] // n, r["doc_id"] < 400] += r["length"]
    assert len(filled) == n and max(filled.values()) <= 4096
    assert all(0.35 < tokens[i, True] / (tokens[i, True] + tokens[i, False]) < 0.65 for i in range(10))
    slots = {r["doc_id"]: r["mix_slot"] // 4 for r in mixing.mix_sources(docs, mixing.shares_by_size(docs)).collect()}
    order = [slots[r["doc_id"]] for r in sorted(rows, key=lambda r: r["sequence_id"])]
    assert order == sorted(order) and len(set(order)) > 10
    assert corpus_pipeline.pack(spark, corpus_pipeline.mix(spark, docs.limit(0), ""), "").count() == 0


def test_packing_takes_the_slots_that_the_mix_gave(spark):
    """Slots handed on in descending order of doc_id turn the sequences round."""
    docs = spark.range(6).selectExpr("id AS doc_id", "'one' AS source", "REPEAT('word ', 3000) AS text", "(5 - id) * 50 AS mix_slot", "0L AS mix_place")
    rows = corpus_pipeline.pack(spark, docs, "").orderBy("sequence_id").collect()
    assert [r["doc_id"] for r in rows] == [5, 4, 3, 2, 1, 0]


def test_plan_fills_gaps_exactly():
    plan = packing.plan_sequences({60: 10, 40: 10, 50: 3, 30: 2, 20: 2}, 100)
    assert sum(times for _, times in plan) == 13  # 1250 tokens
    used = Counter()
    for group, times in plan:
        assert sum(group) <= 100
        used.update({x: times * group.count(x) for x in set(group)})
    assert used == {60: 10, 40: 10, 50: 3, 30: 2, 20: 2}


def test_mix_stays_within_one_block(spark):
    rows = spark.range(600).selectExpr("id AS doc_id", "IF(id % 3 = 0, 'a', IF(id % 3 = 1, 'b', NULL)) AS source", "'0123456789' AS text", "1 AS share")
    shares = {"a": 3, "b": 2}
    mixed = mixing.mix_sources(rows, shares, block_chars=10).orderBy("mix_slot").collect()
    assert len(mixed) == 600 and mixed[0]["share"] == 1
    seen = Counter()
    for r in mixed[:300]:  # no source has run out yet
        seen[r["source"]] += 1
        assert r["mix_release"] <= r["mix_slot"] < r["mix_deadline"]
        for source, share in ((("a", 3), ("b", 2), (None, 1))):
            assert abs(seen[source] - share * (r["mix_slot"] + 1) / 6) < 1
    assert mixing.mix_sources(rows.limit(0)).count() == 0


def test_source_mix_holds_all_sources_to_the_end(spark, tmp_path):
    """A third of the text is from one source; the rest is dealt evenly over nine others and null."""
    rows = spark.range(6_000).selectExpr("id AS doc_id", "IF(id % 3 = 0, 'large', IF(id % 10 = 0, NULL, CONCAT('s', id % 10))) AS source", "REPEAT('x', 20000) AS text")
    rows.write.parquet(f"{tmp_path}/documents.parquet")
    mixed = jobs.source_mix(spark, str(tmp_path)).orderBy("mix_slot", "mix_place").collect()
    assert len(mixed) == 6_000
    for part in (mixed[:2_000], mixed[2_000:4_000], mixed[4_000:]):
        seen = Counter(r["source"] for r in part)
        assert len(seen) == 11 and abs(seen.pop("large") - 667) < 40 and all(abs(n - 133) < 25 for n in seen.values())


def test_mix_takes_any_number_of_sources(spark):
    """A third of the text is from one source, a third from null, the rest from 7,000 sources of one or two documents."""
    docs = spark.range(30_000).selectExpr("id AS doc_id", "CASE id % 3 WHEN 0 THEN 'large' WHEN 1 THEN NULL ELSE CONCAT('s', id % 7000) END AS source", "'0123456789' AS text")
    shares = mixing.shares_by_size(docs)
    assert shares == {"large": 333, None: 333, mixing.OTHERS: 333}
    mixed = mixing.mix_sources(docs, shares, block_chars=100).orderBy("mix_slot", "mix_place").collect()
    assert sorted(r["doc_id"] for r in mixed) == list(range(30_000))
    seen = Counter()
    for i, r in enumerate(mixed, 1):
        seen[r["source"] if r["source"] in ("large", None) else "others"] += 1
        assert all(abs(seen[k] - i / 3) < 20 for k in ("large", None, "others"))  # two blocks of ten documents


def test_secrets_are_scanned_once(spark):
    """The credentials are made up for the test."""
    docs = spark.createDataFrame([
        (1, 'é token = "abcdefghijkl" end'), (2, 'é token = "abcdefghijkl" end'), (3, "token: secret: abcdefghijklmnop"), (4, None),
        (5, "AKIAABCDEFGHIJKLMN 0123456789abcdef")], "doc_id LONG, text STRING")
    held = secrets.versions(docs)
    ledger = secrets.scan_unseen(held).cache()
    assert ledger.count() == 4 * len(secrets.RULES)
    found = {r["path"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"]] for r in secrets.findings(held, ledger).collect()}
    assert found == {1: [("assign", 2, 23)], 2: [("assign", 2, 23)], 3: [], 4: [], 5: [("access", 0, 18), ("hex", 19, 35)]}
    assert secrets.scan_unseen(held, ledger).count() == 0
    newer = (*secrets.RULES[:-1], secrets.Rule("jwt", "eyJ", version=2))
    assert {(r["rule"], r["rule_version"]) for r in secrets.scan_unseen(held, ledger, newer).collect()} == {("jwt", 2)}
    clean = {r["path"]: r["t"] for r in secrets.findings(held, ledger).select("path", secrets.masked(held["text"], secrets.F.col("spans")).alias("t")).collect()}
    assert clean[1] == 'é [secret]" end' and clean[5] == "[secret] [secret]"


def test_private_keys_are_masked_whole(spark):
    """The keys are made up for the test."""
    line, begin, end = "MIIEowIBAAKCAQEA7bq+/x" * 3, "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    texts = {
        f"é {begin}\n{line}\n{line}\nAb3=\n{end}\nrest": "é [secret]\nrest",
        f"{begin}\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0A1B\n\n{line}\n{end} and {begin} {line} {end}.": "[secret] and [secret].",
        f'"{begin}\\n{line}\\nAb3=\\n{end}\\n"': '"[secret]\\n"',
        f"cut off: {begin}\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0A1B\n\n{line}\n{line}\nAb3": "cut off: [secret]",
        f"a key begins with {begin} and a line break": "a key begins with [secret] and a line break",
        f"{begin}\n{'ab-c ' * 200_000}{begin}\n{line * 10_000}\n{end}": f"[secret]\n{'ab-c ' * 200_000}[secret]",
    }
    held = secrets.versions(spark.createDataFrame(list(enumerate(texts)), "doc_id LONG, text STRING"))
    found = secrets.findings(held, secrets.scan_unseen(held))
    clean = {r["path"]: r["t"] for r in found.select("path", secrets.masked(F.col("text"), F.col("spans")).alias("t")).collect()}
    assert [clean[i] == t for i, t in enumerate(texts.values())] == [True] * len(texts)


def test_language_model(docs, texts):
    model, counts = language_model.train(docs.where("doc_id < 9"))
    tokens = {k: [*words(t), None] for k, t in texts.items()}
    n = Counter(w for k, t in tokens.items() if k < 9 for w in t)
    total, distinct = sum(n.values()), len(n)
    assert (model.tokens, model.distinct) == (total, distinct)
    for r in language_model.score_texts(docs, model, counts).collect():
        own = tokens[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"]) == (len(own), sum(n[w] > 0 for w in own))
        assert math.isclose(r["base_score"], sum(math.log10((n[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in own), rel_tol=1e-9)
        assert r["score"] <= 0


def test_n_grams_without_room_in_the_filter_still_count(spark):
    """Made-up texts of 500 words and a rare one each. The filter holds all n-grams, or all but those seen once; it errs on one in thousands."""
    docs = spark.range(1_000).selectExpr("id AS doc_id", "CONCAT_WS(' ', TRANSFORM(SEQUENCE(1, 30), i -> CONCAT('w', PMOD(XXHASH64(id, i), 500))), CONCAT('rare', id)) AS text")
    scores = []
    for most_bits, tabled in ((1 << 30, 0), (1 << 17, 1)):
        model, counts = language_model.train(docs.where("doc_id % 10 > 0"), most_bits=most_bits)
        assert model.tabled == tabled
        scores.append(np.array([r["score"] for r in language_model.score_texts(docs, model, counts).orderBy("doc_id").collect()]))
    assert len(scores[1]) == 1_000 and np.allclose(scores[1], scores[0], rtol=0.02) and np.isclose(scores[1].sum(), scores[0].sum(), rtol=0.001)
