"""Batch jobs over a folder of landed feed tables: ``job(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dossier import schemas as S
from dossier.functions.json import text_fields
from dossier.operators import applicants as A
from dossier.operators import cleaning as C
from dossier.operators import history as H
from dossier.operators import links as L
from dossier.operators import model as M
from dossier.operators import quality as Q
from dossier.operators import summaries as SU
from dossier.operators import tables as T
from dossier.operators.identity import resolve_identities
from dossier.operators.pseudonyms import pseudonymise
from dossier.operators.reports import br_reports, ja_reports, object_lines, tz_reports
from dossier.operators.sketches import heavy_hitters
from dossier.session import checkpoint_root, scratch_dir
from dossier.sources.csv import parse_profile_lines
from dossier.sources.lines import ALL_FEED_TABLES, BATCH_FEEDS, read_feed


def _feed(spark: SparkSession, tables_dir: str, short: str) -> DataFrame:
    return read_feed(spark, tables_dir, BATCH_FEEDS[short])


def _decoded(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (ja_reports(_feed(spark, tables_dir, "ja")), tz_reports(_feed(spark, tables_dir, "tz")),
            br_reports(_feed(spark, tables_dir, "br")))


def _stacked(spark: SparkSession, tables_dir: str, extra=None) -> DataFrame:
    return A.feed_lines(*_decoded(spark, tables_dir), extra=extra)


# ---------------------------------------------------------------- long-form tables

def ja_window_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.ja_window_stats(_feed(spark, tables_dir, "ja"))


def ja_result_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.ja_result_codes(_feed(spark, tables_dir, "ja"))


def tz_report_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.tz_report_header(_feed(spark, tables_dir, "tz"))


def tz_credit_slices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.tz_credit_slices(_feed(spark, tables_dir, "tz"))


def tz_sections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.tz_sections(_feed(spark, tables_dir, "tz"))


def tz_related_phones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.tz_related_phones(_feed(spark, tables_dir, "tz"))


def br_apply_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.br_apply_metrics(_feed(spark, tables_dir, "br"))


def br_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.br_decisions(_feed(spark, tables_dir, "br"))


def br_rule_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.br_rule_hits(_feed(spark, tables_dir, "br"))


def br_flat_metric_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.br_flat_metric_long(read_feed(spark, tables_dir, "br_intent_feed"))


# ---------------------------------------------------------------- per-applicant summaries

def monthly_applicant_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.monthly_activity(_stacked(spark, tables_dir))


def approx_distinct_applicants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_distinct(_stacked(spark, tables_dir))


def top_applicants_by_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.top_applicants(_stacked(spark, tables_dir), k=10)


def feed_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.coverage(_stacked(spark, tables_dir))


def profile_join_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.join_fanout(_stacked(spark, tables_dir), k=20)


def feed_quality_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.quality_daily(_stacked(spark, tables_dir))


def latest_report_per_applicant(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.latest_per_applicant(_stacked(spark, tables_dir)).select(
        "feed", "idCard", "file_name", "landed_at", "line", "reports")


def _latest_with(spark: SparkSession, tables_dir: str, extra) -> DataFrame:
    return A.latest_per_applicant(_stacked(spark, tables_dir, extra=extra))


def applicant_feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.feature_matrix(_latest_with(spark, tables_dir, A.matrix_features()))


def tz_score_vs_decision(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.score_vs_decision(_latest_with(spark, tables_dir, A.matrix_features()))


def profile_snapshot_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge all landed reports into a fresh snapshot folder, rerun once (a no-op), and return the table."""
    from dossier.plans.snapshot import upsert_snapshot

    folder = scratch_dir(spark, "profile-snapshot")
    lines = {short: _feed(spark, tables_dir, short) for short in BATCH_FEEDS}
    upsert_snapshot(spark, folder, lines)
    return upsert_snapshot(spark, folder, lines)


# ---------------------------------------------------------------- history

def _with_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    extra = A.matrix_features()
    extra["br"].append(F.col("doc.swift_number").alias("swift_number"))
    return A.counted(_stacked(spark, tables_dir, extra=extra))


def decision_features_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each BR decision with the applicant's JA and TZ features as known when it landed: training rows without leaks."""
    return H.decisions_as_of(_with_features(spark, tables_dir))


def applicant_risk_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each applicant's counters, scores and decision month by month."""
    return H.risk_timeline(_with_features(spark, tables_dir))


def feature_drift_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each month's applicants have drifted from the first month's, per risk feature."""
    return H.monthly_drift(applicant_risk_timeline(spark, tables_dir))


def br_window_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each applicant's newest application counters by time window, telling those that shrink as it grows."""
    br = br_reports(_feed(spark, tables_dir, "br")).select(F.lit("br").alias("feed"), "file_name", "landed_at", "line", "doc.idCard", "reason")
    return H.window_trend(T.br_apply_metrics(A.latest_per_applicant(br)))


def profile_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which applicants of the new profile are new, changed, unchanged or gone against what earlier runs left."""
    lines = read_feed(spark, tables_dir, "profile_csv_lines")
    old = parse_profile_lines(lines, keep=["landed_at", "line"]).where("idCard IS NOT NULL")
    columns = [c for c in S.PROFILE_COLUMNS if c != "idCard"]
    old = old.groupBy("idCard").agg(F.max(F.struct("landed_at", "line", *columns)).alias("r")).select("idCard", "r.*")
    return H.profile_changes(old, profile_snapshot_upsert(spark, tables_dir), columns)


# ---------------------------------------------------------------- feed summaries

def carrier_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SU.carrier_distribution(object_lines(_feed(spark, tables_dir, "ja"), S.JA_ENVELOPE))


def tz_score_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SU.tz_score_bands(T.tz_report_header(_feed(spark, tables_dir, "tz")))


def approx_score_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SU.score_quantiles(T.tz_report_header(_feed(spark, tables_dir, "tz")))


def tz_report_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    tz = object_lines(_feed(spark, tables_dir, "tz"), T.TZ_HEADER)
    return SU.report_lateness(tz.select("landed_at", F.col("doc.data.report_info.time").alias("report_time")))


def br_decision_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SU.decision_summary(T.br_decisions(_feed(spark, tables_dir, "br")))


def br_rule_hit_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    br = _feed(spark, tables_dir, "br")
    n = object_lines(br, text_fields(["idCard"])).agg(F.count(F.lit(1)).alias("n"))
    return SU.rule_hit_rates(T.br_rule_hits(br), n)


def special_list_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    cleaned = C.clean_br_special(read_feed(spark, tables_dir, "br_special_feed"))
    return SU.special_list_rate(C.clean_rows("br_special", cleaned))


def intent_special_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    def cleaned(table: str, columns: list[str]) -> DataFrame:
        fields = columns + (["swift_number"] if "swift_number" not in columns else [])
        d = C._decoded(read_feed(spark, tables_dir, table), fields).where(F.col("state") != "malformed")
        # Repeated lines are told by their digest; their texts stay where they are read.
        d = d.select(F.sha2("line", 256).alias("digest"), *[F.col("doc")[c].alias(c) for c in fields])
        return d.dropDuplicates(["digest"]).drop("digest")
    return SU.intent_special_join(cleaned("br_intent_feed", S.BR_INTENT_COLUMNS), cleaned("br_special_feed", S.BR_SPECIAL_COLUMNS))


def approx_heavy_idcards(spark: SparkSession, tables_dir: str, k: int = 1000) -> DataFrame:
    """Identities holding at least 1% of a feed's object lines, from merged Misra-Gries summaries.

    With k counters the estimate is at most N/(k+1) low, so keeping
    estimates of at least 0.75% of N returns every identity at 1% or more
    and none below 0.5% for k >= 400.
    """
    parts = []
    for short in BATCH_FEEDS:
        d = object_lines(_feed(spark, tables_dir, short), text_fields(["idCard"]))
        parts.append(d.select(F.lit(short).alias("grp"), F.col("doc.idCard").alias("key")))
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    totals = rows.groupBy("grp").agg(F.count(F.lit(1)).alias("n"))
    hh = heavy_hitters(rows.where(F.col("key").isNotNull()), k=k)
    return hh.join(F.broadcast(totals), "grp").where(F.col("est") >= 0.0075 * F.col("n")).select(
        F.col("grp").alias("feed"), F.col("key").alias("idCard"), "est").withColumnRenamed("est", "est_reports")


# ---------------------------------------------------------------- quality

def duplicate_lines_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    parts = [Q.repeated_lines(read_feed(spark, tables_dir, t), t) for t in ALL_FEED_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _id_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    parts = []
    for short in BATCH_FEEDS:
        d = object_lines(_feed(spark, tables_dir, short), text_fields(["idCard", "realName", "mobile"]))
        parts.append(d.select(F.lit(short).alias("feed"), "file_name", *[F.col(f"doc.{c}").alias(c) for c in ["idCard", "realName", "mobile"]]))
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.where(F.col("idCard").isNotNull())


def idcard_format_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.idcard_problems(_id_lines(spark, tables_dir))


def applicant_identity_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.identity_conflicts(_id_lines(spark, tables_dir))


def ja_window_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.window_inconsistencies(T.ja_statistics(_feed(spark, tables_dir, "ja"))).select(
        "idCard", "rsl_pos", "measure", "activity", "scope", "short_window", "long_window", "short_value", "long_value")


def applicant_identity_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The person of every report, by identity number or else by mobile."""
    parts = []
    for short in BATCH_FEEDS:
        d = object_lines(_feed(spark, tables_dir, short), text_fields(["idCard", "mobile"]))
        parts.append(d.select(F.lit(short).alias("feed"), "file_name", "doc.idCard", "doc.mobile"))
    return resolve_identities(parts[0].unionByName(parts[1]).unionByName(parts[2])).select("feed", "file_name", "idCard", "mobile", "person_id", "method")


def pseudonymised_reports(spark: SparkSession, tables_dir: str, secret: str = "pepper") -> DataFrame:
    """The three feeds to share: written to a folder of their own without names, identity numbers and phones.

    Whoever knows the secret can test guesses, so give one of your own; the default is for trying out.
    """
    parts = [object_lines(_feed(spark, tables_dir, short), "`_`: STRING").select(F.lit(short).alias("feed"), "landed_at", "line") for short in BATCH_FEEDS]
    folder = scratch_dir(spark, "pseudonymised")
    pseudonymise(parts[0].unionByName(parts[1]).unionByName(parts[2]), secret).write.parquet(folder)
    return spark.read.parquet(folder)


# ---------------------------------------------------------------- phone graph

def _link_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    env = text_fields(["idCard", "mobile"])
    parts = []
    for short in ("ja", "br"):
        d = object_lines(_feed(spark, tables_dir, short), env)
        parts.append(d.select(F.col("doc.idCard").alias("idCard"), F.col("doc.mobile").alias("phone"), F.lit("mobile").alias("relation")))
    tz_ddl = env + ", `data`: " + S.struct([
        f"`mb_infos`: ARRAY<{S.struct(['`phone_number`: STRING'])}>",
        f"`relationPhone_infos`: ARRAY<{S.struct(['`phone_number`: STRING'])}>",
    ])
    tz = object_lines(_feed(spark, tables_dir, "tz"), tz_ddl)
    links = F.array_distinct(F.concat(
        F.array(F.struct(F.col("doc.mobile").alias("phone"), F.lit("mobile").alias("relation"))),
        F.transform(F.coalesce(F.col("doc.data.mb_infos"), F.array()), lambda m: F.struct(m["phone_number"].alias("phone"), F.lit("own").alias("relation"))),
        F.transform(F.coalesce(F.col("doc.data.relationPhone_infos"), F.array()), lambda r: F.struct(r["phone_number"].alias("phone"), F.lit("related").alias("relation"))),
    ))
    parts.append(tz.select(F.col("doc.idCard").alias("idCard"), F.inline(links)))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def applicant_phone_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.phone_links(_link_rows(spark, tables_dir))


def shared_phone_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.shared_phone_pairs(L.phone_links(_link_rows(spark, tables_dir)))


def phone_ring_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    checkpoint_root(spark)
    return L.ring_components(L.phone_links(_link_rows(spark, tables_dir)))


# ---------------------------------------------------------------- models

def _matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature matrix, checkpointed: model fitting scans it many times."""
    checkpoint_root(spark)
    return applicant_feature_matrix(spark, tables_dir).checkpoint(eager=True)


def decision_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reject probability per applicant; the fitted pipeline and held-out AUC are saved with it."""
    scored, _auc = M.decision_model(_matrix(spark, tables_dir), model_dir=scratch_dir(spark, "decision-model"))
    return scored


def applicant_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.applicant_segments(_matrix(spark, tables_dir))


# ---------------------------------------------------------------- lines and CSV

def scan_profile_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_profile_lines(read_feed(spark, tables_dir, "profile_csv_lines"))
