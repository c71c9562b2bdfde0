"""Every field the providers send, unfolded into flat tables.

These jobs expose the parts of the documents the profile does not read:
JA statistics of every window, code lists, the TZ report header, sliced
credit lists, sections and related phones, and BR counters, decisions and
rule hits. List order is kept through 0-based positions (BIGINT); NULL stays
NULL. Lines that are not one JSON object give no rows; repeated lines give
repeated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dossier import schemas as S
from dossier.functions.json import decode_once, is_json_object, level, parse, parsed_ok, text_map
from dossier.operators.reports import desc_objects, object_lines, text_lines, tz_reports


def _empty_if_null(arr: Column) -> Column:
    return F.coalesce(arr, F.array())


# ---------------------------------------------------------------- JA

def ja_statistics(ja_lines: DataFrame) -> DataFrame:
    """Every RSL element whose desc is text of a JSON object: idCard, rsl_pos, ift and the decoded desc."""
    d = object_lines(ja_lines, S.JA_ENVELOPE)
    d = decode_once(d, desc_objects=desc_objects(F.col("line")))
    d = d.select(F.col("doc.idCard").alias("idCard"), "desc_objects", F.posexplode(F.col("doc.data.RSL")).alias("rsl_pos", "rsl"))
    d = d.where(F.get("desc_objects", F.col("rsl_pos")).isNull())
    d = decode_once(d, desc=parse(F.col("rsl.RS.desc"), S.JA_DESC))
    # A desc holding an object counts even when one of its windows has the wrong shape.
    d = d.where(parsed_ok("rsl.RS.desc", F.col("desc")) | is_json_object("rsl.RS.desc"))
    return d.select("idCard", F.col("rsl_pos").cast("bigint").alias("rsl_pos"), F.col("rsl.IFT").alias("ift"), "desc")


def ja_window_stats(ja_lines: DataFrame) -> DataFrame:
    """One row per RSL element, window, activity and lender scope."""
    windows = F.array(*[F.struct(F.lit(w).alias("window"), F.col("desc")[w].alias("stats")) for w in S.JA_WINDOWS])
    d = ja_statistics(ja_lines).select("idCard", "rsl_pos", "ift", F.inline(windows)).where(F.col("stats").isNotNull())
    cells = []
    for activity in S.JA_ACTIVITIES:
        for scope, suffix in S.JA_SCOPES:
            def field(measure: str) -> Column:
                if measure not in S.JA_MEASURES[activity]:
                    return F.lit(None).cast("string")
                return F.col("stats")[f"{activity}{measure}{suffix}"]
            cells.append(F.struct(
                F.lit(activity).alias("activity"), F.lit(scope).alias("scope"),
                *[field(m).alias(m) for m in ("times", "platforms", "money", "firsttime", "lasttime")],
            ))
    return d.select("idCard", "rsl_pos", "ift", "window", F.inline(F.array(*cells)))


def ja_result_codes(ja_lines: DataFrame) -> DataFrame:
    """One row per element of data.RSL and data.ECL with its list and position."""
    d = object_lines(ja_lines, S.JA_ENVELOPE)
    rsl = F.transform(_empty_if_null(F.col("doc.data.RSL")), lambda x, i: F.struct(
        F.lit("RSL").alias("list"), i.cast("bigint").alias("pos"), x["IFT"].alias("ift"), x["RS"]["code"].alias("code")))
    ecl = F.transform(_empty_if_null(F.col("doc.data.ECL")), lambda x, i: F.struct(
        F.lit("ECL").alias("list"), i.cast("bigint").alias("pos"), x["IFT"].alias("ift"), x["code"].alias("code")))
    return d.select(F.col("doc.idCard").alias("idCard"), F.inline(F.concat(rsl, ecl)))


# ---------------------------------------------------------------- TZ

TZ_HEADER = S.ddl(
    S.strings(["msg", "realName", "code", "idCard", "mobile"])
    + [f"`data`: {S.struct([f'`report_info`: {S.REPORT_INFO}', '`version`: STRING', '`score_l`: INT', '`score_s`: INT', f'`basic_info`: {S.BASIC_INFO}'])}"]
)


def tz_report_header(tz_lines: DataFrame) -> DataFrame:
    """Envelope, report number and time, version, scores and identity; never the token.

    Only the header fields are decoded, so a score of the wrong type nulls
    that score alone.
    """
    d = object_lines(tz_lines, TZ_HEADER)
    b = F.col("doc.data.basic_info")
    return d.select(
        *[F.col(f"doc.{c}").alias(c) for c in ["msg", "realName", "code", "idCard", "mobile"]],
        F.col("doc.data.report_info.time").alias("report_time"),
        F.col("doc.data.report_info.report_no").alias("report_no"),
        F.col("doc.data.version").alias("version"),
        F.col("doc.data.score_l").alias("score_l"),
        F.col("doc.data.score_s").alias("score_s"),
        b["name"].alias("name"), b["idcard_location"].alias("idcard_location"), b["idcard"].alias("basic_idcard"),
        b["phone_number_location"].alias("phone_number_location"), b["phone_number"].alias("phone_number"),
        b["operator_type"].alias("operator_type"),
    )


def _well_typed_tz(tz_lines: DataFrame) -> DataFrame:
    """TZ reports that are one JSON object with every declared integer an integer or null."""
    return tz_reports(tz_lines, S.TZ_ENVELOPE).where(~F.coalesce("reason", F.lit("")).isin("malformed", "tz_bad_integer"))


def _slice_rows(lst: str, metrics: list[str]):
    def rows(e: Column, i: Column) -> Column:
        return F.struct(
            F.lit(lst).alias("list"), i.cast("bigint").alias("pos"), e["slice_name"].alias("slice_name"),
            F.array(*[F.struct(F.lit(m).alias("metric"), e[m].cast("string").alias("value")) for m in metrics]).alias("metrics"),
        )
    return rows


def tz_credit_slices(tz_lines: DataFrame) -> DataFrame:
    """One row per phone, sliced-list element and declared metric, value as text."""
    d = _well_typed_tz(tz_lines).select(
        F.col("doc.idCard").alias("idCard"), F.col("doc.data.report_info.report_no").alias("report_no"),
        F.posexplode(F.col("doc.data.mb_infos")).alias("phone_pos", "mb"),
    ).where(F.col("mb.credit_info").isNotNull())
    parts = [F.transform(_empty_if_null(F.col("mb.credit_info")[lst]), _slice_rows(lst, metrics))
             for lst, metrics in S.SLICE_LISTS.items()]
    d = d.select("idCard", "report_no", F.col("phone_pos").cast("bigint").alias("phone_pos"),
                 F.col("mb.phone_number").alias("phone_number"), F.inline(F.concat(*parts)))
    return d.select("idCard", "report_no", "phone_pos", "phone_number", "list", "pos", "slice_name", F.inline("metrics"))


def tz_sections(tz_lines: DataFrame) -> DataFrame:
    """One row per credit section of every phone."""
    d = _well_typed_tz(tz_lines).select(
        F.col("doc.idCard").alias("idCard"), F.col("doc.data.report_info.report_no").alias("report_no"),
        F.posexplode(F.col("doc.data.mb_infos")).alias("phone_pos", "mb"),
    )
    d = d.select("idCard", "report_no", "phone_pos", F.posexplode(F.col("mb.credit_info.sections")).alias("pos", "s"))
    return d.select(
        "idCard", "report_no", F.col("phone_pos").cast("bigint").alias("phone_pos"), F.col("pos").cast("bigint").alias("pos"),
        F.col("s.section_name").alias("section_name"),
        *[F.col("s")[c].try_cast("int").alias(c) for c in S.SECTION_COUNTERS],
        *[F.col("s")[c].alias(c) for c in S.SECTION_LEVELS],
    )


TZ_RELATED = S.ddl(
    S.strings(["idCard"])
    + [f"`data`: {S.struct([f'`report_info`: {S.REPORT_INFO}', f'`relationPhone_infos`: ARRAY<{S.RELATION_PHONE}>'])}"]
)


def tz_related_phones(tz_lines: DataFrame) -> DataFrame:
    """Phones linked to each applicant, in report order."""
    d = object_lines(tz_lines, TZ_RELATED)
    d = d.select(F.col("doc.idCard").alias("idCard"), F.col("doc.data.report_info.report_no").alias("report_no"),
                 F.posexplode(F.col("doc.data.relationPhone_infos")).alias("pos", "r"))
    return d.select("idCard", "report_no", F.col("pos").cast("bigint").alias("pos"),
                    *[F.col("r")[c].alias(c) for c in S.RELATION_PHONE_FIELDS])


# ---------------------------------------------------------------- BR

def br_apply_metrics(br_lines: DataFrame) -> DataFrame:
    """Every ApplyLoanStr counter: window, side, lender class, metric, value.

    Each level is read as a key -> text map, which accepts an object and
    JSON text of one alike; anything else contributes no rows.
    """
    d = text_lines(br_lines, S.BR_ENVELOPE)
    d = d.select(F.col("doc.idCard").alias("idCard"), F.col("doc.swift_number").alias("swift_number"),
                 F.col("doc.ApplyLoanStr").alias("als"))
    d = decode_once(d, als_map=text_map("als"))
    d = d.select("idCard", "swift_number", F.explode("als_map").alias("window", "w_text"))
    d = decode_once(d, w_map=text_map("w_text"))
    d = d.select("idCard", "swift_number", "window", F.explode("w_map").alias("side", "s_text"))
    d = decode_once(d, s_map=text_map("s_text"))
    d = d.select("idCard", "swift_number", "window", "side", F.explode("s_map").alias("lender_class", "c_text"))
    d = decode_once(d, c_map=text_map("c_text"))
    return d.select("idCard", "swift_number", "window", "side", "lender_class", F.explode("c_map").alias("metric", "value"))


RISK_STRATEGY_KEYS = ["product_type", "strategy_version", "final_decision", "strategy_id", "Rule", "product_name", "platform", "scene"]


def br_decisions(br_lines: DataFrame) -> DataFrame:
    """Risk strategy, rule-engine result and product flags, one row per report."""
    d = text_lines(br_lines, S.BR_ENVELOPE)
    d = decode_once(d, rs=level("doc.RiskStrategy", RISK_STRATEGY_KEYS),
                    rule=level("doc.Rule", ["result", "hit_rules"]),
                    flag=level("doc.Flag", ["applyloanstr", "riskstrategy", "ruleapplyloan"]))
    d = decode_once(d, rs_rule=level("rs.Rule", ["decision", "weight"]),
                    result=level("rule.result", ["final_weight", "final_decision"]))
    return d.select(
        F.col("doc.idCard").alias("idCard"), F.col("doc.swift_number").alias("swift_number"), F.col("doc.code").alias("code"),
        *[F.col(f"rs.{k}").alias(k) for k in ["product_type", "product_name", "strategy_id", "strategy_version", "platform", "scene"]],
        F.col("rs.final_decision").alias("rs_final_decision"),
        F.col("rs_rule.decision").alias("rs_rule_decision"), F.col("rs_rule.weight").alias("rs_rule_weight"),
        F.col("result.final_decision").alias("rule_final_decision"), F.col("result.final_weight").alias("rule_final_weight"),
        F.col("flag.applyloanstr").alias("flag_applyloanstr"), F.col("flag.riskstrategy").alias("flag_riskstrategy"),
        F.col("flag.ruleapplyloan").alias("flag_ruleapplyloan"),
    )


def br_rule_hits(br_lines: DataFrame) -> DataFrame:
    """One row per rule identifier under Rule.hit_rules.ruleapplyloan, any identifier."""
    d = text_lines(br_lines, S.BR_ENVELOPE).select(
        F.col("doc.idCard").alias("idCard"), F.col("doc.swift_number").alias("swift_number"), F.col("doc.Rule").alias("rule_text"))
    d = decode_once(d, rule=level("rule_text", ["hit_rules"]))
    d = decode_once(d, hits=level("rule.hit_rules", ["ruleapplyloan"]))
    d = decode_once(d, rules=text_map("hits.ruleapplyloan"))
    d = d.select("idCard", "swift_number", F.explode("rules").alias("rule_id", "entry"))
    d = decode_once(d, e=level("entry", ["name_rule", "weight"]))
    return d.select("idCard", "swift_number", "rule_id", F.col("e.name_rule").alias("name_rule"), F.col("e.weight").alias("weight"))


FLAT_COUNTER = r"^als_([^_]*)_([^_]*)_([^_]*)_(.+)$"


def br_flat_metric_long(intent_lines: DataFrame) -> DataFrame:
    """Flat loan-intent counters als_<window>_<side>_<class>_<metric> in the nested dialect's long form."""
    d = text_lines(intent_lines, ["swift_number"])
    d = decode_once(d, kv=text_map("line"))
    d = d.select(F.col("doc.swift_number").alias("swift_number"), F.explode("kv").alias("key", "value"))
    d = d.where(F.col("key").rlike(FLAT_COUNTER))
    return d.select(
        "swift_number",
        *[F.regexp_extract("key", FLAT_COUNTER, i).alias(n) for i, n in [(1, "window"), (2, "side"), (3, "lender_class"), (4, "metric")]],
        "value",
    )
