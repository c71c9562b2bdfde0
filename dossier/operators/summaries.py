"""Feed-level summaries: carriers, score bands, decisions, rule hits, special lists, lateness, sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dossier.functions.json import trimmed
from dossier.operators.applicants import score_band


def carrier_distribution(ja_objects: DataFrame) -> DataFrame:
    """ja_objects: decoded JA object lines. Reports and applicants per (province, city, isp)."""
    isp = F.col("doc.data.ISPNUM")
    return ja_objects.groupBy(isp["province"].alias("province"), isp["city"].alias("city"), isp["isp"].alias("isp")).agg(
        F.count(F.lit(1)).alias("reports"), F.count_distinct("doc.idCard").alias("applicants"))


def tz_score_bands(tz_header: DataFrame) -> DataFrame:
    """tz_header: rows of tz_report_header. Reports, applicants and mean short score per 50-point band."""
    return tz_header.groupBy(score_band(F.col("score_l")).alias("band_low")).agg(
        F.count(F.lit(1)).alias("reports"), F.count_distinct("idCard").alias("applicants"),
        F.avg("score_s").alias("avg_score_s"))


def decision_summary(decisions: DataFrame) -> DataFrame:
    """decisions: rows of br_decisions."""
    g = decisions.groupBy("product_name", "strategy_id", "rs_final_decision").agg(
        F.count(F.lit(1)).alias("reports"), F.count_distinct("idCard").alias("applicants"))
    w = Window.partitionBy("product_name", "strategy_id")
    return g.withColumn("share", F.col("reports") / F.sum("reports").over(w))


def rule_hit_rates(hits: DataFrame, reports: int | DataFrame) -> DataFrame:
    """hits: rows of br_rule_hits; reports: a one-row frame with column n (BR object lines)."""
    per_rule = hits.groupBy("rule_id").agg(F.count(F.lit(1)).alias("hits"), F.count_distinct("idCard").alias("applicants"))
    names = (
        hits.where(F.col("name_rule").isNotNull()).groupBy("rule_id", "name_rule").agg(F.count(F.lit(1)).alias("c"))
        .groupBy("rule_id").agg(F.min_by("name_rule", F.struct(-F.col("c"), F.col("name_rule"))).alias("rule_name"))
    )
    return (
        per_rule.join(names, "rule_id", "left").crossJoin(F.broadcast(reports))
        .select("rule_id", "rule_name", "hits", "applicants", (F.col("hits") / F.col("n")).alias("hit_rate"))
    )


def special_list_rate(special_rows: DataFrame) -> DataFrame:
    """special_rows: clean rows of the special-list feed."""
    flag = F.col("flag_specialList_c")
    return special_rows.groupBy("rs_product_name", "rs_strategy_id").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(trimmed(flag) == "1").alias("flagged"),
        F.count_if(flag.isNull()).alias("unknown"),
    ).withColumn("rate", F.col("flagged") / F.col("requests"))


def intent_special_join(intent: DataFrame, special: DataFrame) -> DataFrame:
    """Clean intent rows and special-list rows (each with swift_number) paired on request number."""
    i = intent.where(F.col("swift_number").isNotNull()).select(
        "swift_number", "rs_product_name", "rs_Rule_decision", "als_m12_cell_nbank_night_allnum")
    s = special.where(F.col("swift_number").isNotNull()).select("swift_number", "flag_specialList_c", "rs_strategy_id")
    return i.join(s, "swift_number")


REPORT_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def report_lateness(tz_header: DataFrame) -> DataFrame:
    """tz_header: report_time and landed_at per TZ object line. Reports per lag in days."""
    t = F.col("report_time")
    report_day = F.when(t.rlike(REPORT_TIME), F.to_date(F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss"))))
    lag = F.datediff(F.to_date("landed_at"), report_day).cast("int")
    return tz_header.groupBy(lag.alias("lag_days")).agg(F.count(F.lit(1)).alias("reports"))


def score_quantiles(tz_header: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 of score_l per operator (rank error about n/accuracy)."""
    q = F.percentile_approx("score_l", [0.5, 0.9, 0.99], accuracy)
    return (
        tz_header.where(F.col("score_l").isNotNull())
        .groupBy("operator_type").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("operator_type", "n", *[F.col("q")[i].cast("int").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])
    )
