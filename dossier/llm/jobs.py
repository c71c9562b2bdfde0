"""Runnable jobs over a folder of document tables: ``job(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dossier.llm import filter_audit, language_model, mixing, neighbours, packing, quality, repeats, secrets, similarity, toxicity
from dossier.session import checkpointed


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def word_tokenizer() -> str:
    """The word tokenizer's file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sequence and offset of every document piece in sequences of 4096 tokens."""
    return packing.pack_documents(table(spark, tables_dir, "documents"), word_tokenizer())


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's slot in a mix that holds every source in proportion to its text from beginning to end."""
    sizes = table(spark, tables_dir, "documents").select("doc_id", "source", F.char_length("text").alias("size"))
    return mixing.mix_sources(sizes, mixing.shares_by_size(sizes, F.col("size")), size=F.col("size")).drop("size")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, a digest of the three basic kinds, all spans."""
    held = secrets.versions(table(spark, tables_dir, "documents"))
    ledger = checkpointed(secrets.scan_unseen(held))
    spans = F.col("spans")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
    basic = F.filter(spans, lambda s: s["kind"].isin("assign", "access", "hex"))
    return secrets.findings(held.drop("text"), ledger).select(
        F.col("path").alias("doc_id"), count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(_listed(basic), 256).alias("base_sha256"), _listed(spans).alias("spans"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies of every document, by five-word shingles and a similarity of 0.8."""
    return similarity.similar_documents(table(spark, tables_dir, "documents"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts of every document and a digest of what is left without repeated passages of 35 words."""
    return repeats.without_repeats(table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """log10 probability of every document under a model of nine tenths of them."""
    docs = table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    model, words = language_model.train(docs.where(~held_out))
    return language_model.score_texts(docs, model, words).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other vectors, by inner product, of every twentieth vector."""
    vectors = table(spark, tables_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of four fifths of them."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.fit(docs, labels.where(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), F.col("is_toxic").cast("int").alias("predicted"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labels of two thirds of them."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    scored = quality.score_quality(docs, quality.fit(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"), (F.col("quality_score") >= 0.5).cast("int").alias("predicted"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove at each step of every order of them, by source."""
    return filter_audit.audit_documents(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))
