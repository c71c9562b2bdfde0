"""Applicant-phone links, shared-phone pairs and phone rings.

The link table is a bipartite graph between identity numbers and phones.
Rings are its connected components. Every round is checkpointed, so lineage
stays short and a lost executor only repeats one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dossier.session import checkpointed

LINK_DDL = "idCard STRING, phone STRING, relation STRING"


def phone_links(link_rows: DataFrame) -> DataFrame:
    """link_rows: one row per (line, idCard, phone, relation), already distinct within a line.

    Returns one row per distinct (idCard, phone, relation) with the number of lines giving it.
    """
    return (
        link_rows.where(F.col("idCard").isNotNull() & F.col("phone").isNotNull())
        .groupBy("idCard", "phone", "relation").agg(F.count(F.lit(1)).alias("reports"))
    )


def shared_phone_pairs(links: DataFrame) -> DataFrame:
    """Pairs of different applicants linked to at least one common phone.

    Links are first reduced to one row per (phone, idCard) with its relations,
    so the self-join on phone sees each applicant once per phone. The output
    has one row per pair sharing a phone, which is quadratic in the
    applicants of a phone by definition; adaptive execution splits a hot
    phone's partition across tasks.
    """
    per_phone = links.groupBy("phone", "idCard").agg(F.collect_set("relation").alias("rels"))
    a = per_phone.select("phone", F.col("idCard").alias("idCard_a"), F.col("rels").alias("rels_a"))
    b = per_phone.select("phone", F.col("idCard").alias("idCard_b"), F.col("rels").alias("rels_b"))
    pairs = a.join(b, "phone").where(F.col("idCard_a") < F.col("idCard_b"))
    return pairs.groupBy("idCard_a", "idCard_b").agg(
        F.count(F.lit(1)).alias("shared_phones"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.array_union("rels_a", "rels_b"))))).alias("relations"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each node: node, component.

    edges: two columns of one orderable type, an edge each; nulls are ignored.
    Large-star and small-star steps (Kiveris et al., "Connected Components in
    MapReduce and Beyond", SOCC 2014) alternate until every node points at its
    component's smallest node, which takes a logarithmic number of rounds even
    on long chains. A step joins each edge with its node's minimum, so no
    node's neighbours are ever gathered in one row.
    """
    first, second = edges.columns
    edges = edges.select(F.greatest(first, second).alias("u"), F.least(first, second).alias("v"))
    edges = checkpointed(edges.where(F.col("u") != F.col("v")).distinct())
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct())
        before = state
        both = edges.union(edges.select("v", "u"))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = edges.select(F.col("v").alias("u"), F.col("u").alias("v")).join(lowest, "u").select(
            F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where(F.col("u") != F.col("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").select(F.greatest("v", "m").alias("u"), F.least("v", "m").alias("v"))
        edges = checkpointed(small.union(lowest).where(F.col("u") != F.col("v")).distinct())


def ring_components(links: DataFrame) -> DataFrame:
    """Connected components of the idCard-phone graph, labelled by the smallest idCard.

    Returns idCard, component, ring_size (idCards in the component) and
    ring_phones (distinct phones in it).
    """
    edges = links.select(F.concat(F.lit("0"), "idCard"), F.concat(F.lit("1"), "phone")).toDF("a", "b")
    nodes = checkpointed(connected_components(edges))  # identity numbers sort before phones
    sizes = nodes.groupBy("component").agg(
        F.count_if(F.col("node").startswith("0")).alias("ring_size"),
        F.count_if(F.col("node").startswith("1")).alias("ring_phones"))
    return nodes.where(F.col("node").startswith("0")).join(sizes, "component").select(
        F.substring("node", 2, 1 << 30).alias("idCard"), F.substring("component", 2, 1 << 30).alias("component"),
        "ring_size", "ring_phones")
