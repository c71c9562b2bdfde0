"""Per-applicant summaries over the usable reports of the three batch feeds.

``feed_lines`` stacks the decoded feeds into one frame of
(feed, file_name, landed_at, line, idCard, reason, features...) so each
summary is one aggregation. Grouping keys are exact text; nulls group
together where a summary keeps them.

Scale notes: every aggregation here is partially aggregated before its
shuffle, which absorbs hot identities (a monitoring identity sends about a
tenth of TZ lines). Top-k outputs use ``row_number`` under a rank filter,
which Spark plans as a per-partition group limit ahead of the shuffle, or a
global ``orderBy().limit()``; neither gathers a whole feed in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dossier.functions.json import decimal_int, level, lookup_or_blank
from dossier.operators.features import tz_lookup_columns
from dossier.operators.reports import BR_PROFILE_PATHS
from dossier.schemas import PROFILE_COLUMNS

FEEDS = ("ja", "tz", "br")


def feed_lines(ja: DataFrame, tz: DataFrame, br: DataFrame, extra: dict[str, list[Column]] | None = None) -> DataFrame:
    """The three decoded feeds stacked: feed, file_name, landed_at, line, idCard, reason [, features]."""
    extra = extra or {}
    parts = []
    for feed, rep in zip(FEEDS, (ja, tz, br)):
        cols = [F.lit(feed).alias("feed"), "file_name", "landed_at", "line", F.col("doc.idCard").alias("idCard"), "reason"]
        if feed in extra:
            cols.append(F.struct(*extra[feed]).alias(f"f_{feed}"))
        parts.append(rep.select(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def counted(lines: DataFrame) -> DataFrame:
    """Usable lines with a non-null idCard."""
    return lines.where(F.col("reason").isNull() & F.col("idCard").isNotNull())


def monthly_activity(lines: DataFrame) -> DataFrame:
    d = lines.where(F.col("reason").isNull()).withColumn("month", F.date_format("landed_at", "yyyy-MM"))
    return d.groupBy("feed", "month").agg(F.count(F.lit(1)).alias("reports"), F.count_distinct("idCard").alias("applicants"))


def approx_distinct(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct idCards per feed and month (relative error ~rsd)."""
    d = lines.where(F.col("reason").isNull()).withColumn("month", F.date_format("landed_at", "yyyy-MM"))
    return d.groupBy("feed", "month").agg(F.approx_count_distinct("idCard", rsd).cast("double").alias("approx_applicants"))


def top_applicants(lines: DataFrame, k: int = 10) -> DataFrame:
    d = counted(lines)
    per_id = d.groupBy("feed", "idCard").agg(F.count(F.lit(1)).alias("reports"))
    totals = d.groupBy("feed").agg(F.count(F.lit(1)).alias("total"))
    w = Window.partitionBy("feed").orderBy(F.col("reports").desc(), F.col("idCard").asc())
    top = per_id.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return top.join(F.broadcast(totals), "feed").select(
        "feed", F.col("rank").cast("int").alias("rank"), "idCard", "reports",
        (F.col("reports") / F.col("total")).alias("share"),
    )


def coverage(lines: DataFrame) -> DataFrame:
    d = counted(lines)
    agg = d.groupBy("idCard").agg(
        *[F.count_if(F.col("feed") == f).alias(f"{f}_reports") for f in FEEDS],
        F.min("landed_at").alias("first_landed"), F.max("landed_at").alias("last_landed"),
    )
    return agg.select(
        "idCard", "ja_reports", "tz_reports", "br_reports",
        ((F.col("ja_reports") > 0) & (F.col("tz_reports") > 0) & (F.col("br_reports") > 0)).alias("in_profile"),
        "first_landed", "last_landed",
    )


def join_fanout(lines: DataFrame, k: int = 20) -> DataFrame:
    """Identities that multiply most in the three-way join, from per-feed counts only."""
    c = coverage(lines).where(F.col("in_profile"))
    c = c.withColumn("profile_rows", F.col("ja_reports") * F.col("tz_reports") * F.col("br_reports"))
    total = c.agg(F.sum("profile_rows").alias("total"))
    top = c.orderBy(F.col("profile_rows").desc(), F.col("idCard").asc()).limit(k)
    w = Window.orderBy(F.col("profile_rows").desc(), F.col("idCard").asc())
    return top.crossJoin(F.broadcast(total)).select(
        F.row_number().over(w).cast("int").alias("rank"), "idCard", "ja_reports", "tz_reports", "br_reports",
        "profile_rows", (F.col("profile_rows") / F.col("total")).alias("share"),
    )


def quality_daily(lines: DataFrame) -> DataFrame:
    valid = F.col("reason").isNull()
    return lines.withColumn("day", F.to_date("landed_at")).groupBy("feed", "day").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(~valid).alias("invalid"),
        F.count_distinct(F.when(valid, F.col("idCard"))).alias("applicants"),
    )


# ---------------------------------------------------------------- latest report

def latest_per_applicant(lines: DataFrame) -> DataFrame:
    """Per (feed, idCard) the most recently landed usable line; ties go to the greatest line text.

    ``max`` over a struct ordered (landed_at, line, ...) is partially
    aggregated, so a hot identity is reduced map-side.
    """
    d = counted(lines)
    carried = [c for c in d.columns if c.startswith("f_")]
    payload = [F.col("landed_at"), F.col("line"), F.col("file_name"), *[F.col(c) for c in carried]]
    chosen = d.groupBy("feed", "idCard").agg(F.max(F.struct(*payload)).alias("c"), F.count(F.lit(1)).alias("reports"))
    cols = ["feed", "idCard", F.col("c.file_name").alias("file_name"), F.col("c.landed_at").alias("landed_at"),
            F.col("c.line").alias("line"), "reports", *[F.col(f"c.{c}").alias(c) for c in carried]]
    return chosen.select(*cols)


def _chosen(latest: DataFrame, feed: str, *cols: str) -> DataFrame:
    return latest.where(F.col("feed") == feed).select("idCard", *cols)


def profile_features() -> dict[str, list[Column]]:
    """Profile columns of each feed (as the profile decodes them), carried with each chosen line."""
    return {
        "ja": [F.col("doc.realName").alias("realName"), F.col("desc.TJXX_90d.regfirsttime").alias("regfirsttime")],
        "tz": tz_lookup_columns(F.col("ci")),
        "br": [F.coalesce(F.col("br_paths")[n], F.lit("")).alias(n) for n in BR_PROFILE_PATHS],
    }


def snapshot_rows(latest: DataFrame) -> DataFrame:
    """One profile row per idCard chosen in all three feeds, stamped with the latest landing."""
    parts = {}
    for feed in FEEDS:
        parts[feed] = _chosen(latest, feed, f"f_{feed}.*", F.col("landed_at").alias(f"{feed}_landed"))
    ja = parts["ja"]
    joined = ja.join(parts["br"], "idCard").join(parts["tz"], "idCard")
    return joined.select(*PROFILE_COLUMNS, F.greatest("ja_landed", "tz_landed", "br_landed").alias("updated_at"))


# ---------------------------------------------------------------- feature matrix

MATRIX_COLUMNS = [
    "idCard", "reg_90d", "app_90d", "loan_90d", "rej_90d", "score_l", "score_s", "loan_offer_sum_m1",
    "verif_count_m6", "tot_mons", "oth_orgnum", "nsloan_orgnum_m12", "night_allnum_m12", "label",
]
NUMERIC_FEATURES = MATRIX_COLUMNS[1:-1]


def matrix_features() -> dict[str, list[Column]]:
    t = F.col("desc.TJXX_90d")
    return {
        "ja": [decimal_int(t[f"{a}times"]).alias(f"{a}_90d") for a in ("reg", "app", "loan", "rej")],
        "tz": [
            F.col("doc.data.score_l").cast("bigint").alias("score_l"),
            F.col("doc.data.score_s").cast("bigint").alias("score_s"),
            decimal_int(lookup_or_blank(F.col("ci.eveSums"), "m1", "loan_offer_sum")).alias("loan_offer_sum_m1"),
            decimal_int(lookup_or_blank(F.col("ci.platform_Infos"), "m6", "verif_count")).alias("verif_count_m6"),
        ],
        "br": [
            *[decimal_int(F.coalesce(F.col("br_paths")[src], F.lit(""))).alias(dst) for src, dst in [
                ("tot_mons_str", "tot_mons"), ("oth_orgnum_str", "oth_orgnum"),
                ("m12_nsloan_orgnum_str", "nsloan_orgnum_m12"), ("m12_night_allnum_str", "night_allnum_m12")]],
            level("doc.RiskStrategy", ["final_decision"])["final_decision"].alias("label"),
        ],
    }


def feature_matrix(latest: DataFrame) -> DataFrame:
    ja = _chosen(latest, "ja", "f_ja.*")
    tz = _chosen(latest, "tz", "f_tz.*")
    br = _chosen(latest, "br", "f_br.*")
    return ja.join(br, "idCard").join(tz, "idCard").select(*MATRIX_COLUMNS)


def score_band(score: Column) -> Column:
    """Largest multiple of 50 not above the score."""
    return (F.floor(score / 50) * 50).cast("int")


def score_vs_decision(latest: DataFrame) -> DataFrame:
    tz = _chosen(latest, "tz", F.col("f_tz.score_l").alias("score_l"))
    br = _chosen(latest, "br", F.col("f_br.label").alias("decision"))
    return tz.join(br, "idCard").groupBy(score_band(F.col("score_l")).alias("band_low"), "decision").agg(
        F.count(F.lit(1)).alias("applicants"))


__all__ = [
    "feed_lines", "counted", "monthly_activity", "approx_distinct", "top_applicants", "coverage", "join_fanout",
    "quality_daily", "latest_per_applicant", "profile_features", "snapshot_rows", "matrix_features", "feature_matrix",
    "score_band", "score_vs_decision",
]
