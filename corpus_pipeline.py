"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns what it keeps. All but the
last return the columns of ``documents``; the mix adds each document's place in it,
which packing follows. ``run`` writes every stage's result as
Parquet and reads it again for the next one, so a lost executor costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dossier.llm import mixing, packing, secrets, similarity, toxicity
from dossier.llm.jobs import table, word_tokenizer
from dossier.session import scratch_dir

#: Slots of the mix that are packed together: long enough to leave almost no padding.
PACKED_SLOTS = 50


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity score accepts."""
    model = toxicity.fit(docs, table(spark, tables_dir, "labels"))
    scored = toxicity.score_toxicity(docs, model, keep=tuple(docs.columns))
    return scored.where(~F.col("is_toxic")).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, the one with the smallest doc_id, of each group of near copies."""
    copies = similarity.similar_documents(docs).where("component_id != doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with credentials in their texts masked."""
    held = docs.select(F.struct(*docs.columns).alias("doc"), F.coalesce("text", F.lit("")).alias("text"))
    held = held.withColumn("blob", F.sha2("text", 256))
    found = secrets.findings(held.drop("text"), secrets.scan_unseen(held))
    text = secrets.masked(F.col("doc.text"), F.col("spans"))
    clean = found.select(F.col("doc").withField("text", text).alias("doc"))
    return clean.select("doc.*").withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, in an order that holds every source in proportion to its text at any point: mix_slot, then mix_place."""
    return mixing.mix_sources(docs, mixing.shares_by_size(docs)).orderBy("mix_slot", "mix_place").select(*docs.columns, "mix_slot", "mix_place")


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every piece of the mixed documents in sequences of 4096 tokens, which follow their mix_slot."""
    stretches = docs.select("doc_id", F.floor(F.col("mix_slot") / PACKED_SLOTS).alias("stretch"))
    return packing.pack_documents(docs, word_tokenizer(), stretches=stretches)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        folder = scratch_dir(spark, name)
        stage(spark, docs, tables_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
