"""Decode and validate the three batch feeds.

Each ``*_reports`` function takes landed lines (file_name, landed_at, line),
drops blank lines, decodes every line once with the feed's explicit schema
and adds ``reason``: null for a usable line, else the first rule it breaks.
The profile job, the quarantine and every per-applicant summary share these
rules, so "usable" means the same everywhere.

Decoding is one ``from_json`` per line. Only lines the typed decode rejects
are parsed a second time, to tell malformed text from a well-formed object
with a field of the wrong type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dossier import schemas as S
from dossier.functions.json import (
    CORRUPT,
    any_null_field,
    bad_level,
    decode_once,
    is_blank,
    is_json_object,
    level,
    parse,
    parse_as_text,
    parsed_ok,
)

# The part of the JA statistics that the profile and the feature matrix read.
JA_DESC_90D = S.ddl([f"`TJXX_90d`: {S.struct(S.strings(['regfirsttime', 'regtimes', 'apptimes', 'loantimes', 'rejtimes']))}"])

# Profile paths under BR ApplyLoanStr: output column -> (window, side, class, metric).
BR_PROFILE_PATHS = {
    "tot_mons_str": ("m3", "id", "nbank", "tot_mons"),
    "oth_orgnum_str": ("m6", "cell", "nbank", "oth_orgnum"),
    "m12_nsloan_orgnum_str": ("m12", "id", "nbank", "nsloan_orgnum"),
    "m12_night_allnum_str": ("m12", "cell", "nbank", "night_allnum"),
}


def _nonblank(lines: DataFrame) -> DataFrame:
    return lines.where(~is_blank(F.col("line")))


def object_state(line: str, doc: Column) -> Column:
    """'ok', 'mistyped' (one JSON object, but a field has the wrong type) or 'malformed'."""
    return (
        F.when(parsed_ok(line, doc), F.lit("ok"))
        .when(is_json_object(line), F.lit("mistyped"))
        .otherwise(F.lit("malformed"))
    )


# ---------------------------------------------------------------- JA

def desc_objects(line: Column) -> Column:
    """Per element of data.RSL, its RS.desc if that is an object itself; null if it is text, as it should be.

    Read as text, the two look alike. Only lines that may hold such an object are parsed for it.
    """
    doc = parse(line, "`data`: STRUCT<`RSL`: ARRAY<STRUCT<`RS`: STRUCT<`desc`: STRUCT<`_`: STRING>>>>>")
    return F.when(line.rlike(r'"desc"\s*:\s*\{'), doc["data"]["RSL"]["RS"]["desc"])


def ja_reports(lines: DataFrame, desc_ddl: str = JA_DESC_90D, envelope_ddl: str = S.JA_ENVELOPE) -> DataFrame:
    """JA lines with ``doc`` (envelope), ``rsl0`` (first result), ``desc`` (its statistics) and ``reason``.

    Reasons: 'malformed', 'ja_no_result' (data, RSL or RSL[0].RS missing, or
    RSL empty), 'ja_bad_desc' (desc null or not text of a JSON object, or TJXX_90d missing).
    """
    d = decode_once(_nonblank(lines).select("file_name", "landed_at", "line"), doc=parse(F.col("line"), envelope_ddl))
    d = d.withColumn("state", object_state("line", F.col("doc")))
    d = d.withColumn("rsl0", F.get(F.col("doc.data.RSL"), 0))
    d = decode_once(d, desc_raw=parse(F.col("rsl0.RS.desc"), desc_ddl), desc_object=F.get(desc_objects(F.col("line")), 0))
    is_text_of_object = parsed_ok("rsl0.RS.desc", F.col("desc_raw")) & F.col("desc_object").isNull()
    d = d.withColumn("desc", F.when(is_text_of_object, F.col("desc_raw"))).drop("desc_raw", "desc_object")
    reason = (
        F.when(F.col("state") == "malformed", F.lit("malformed"))
        .when(
            F.col("doc.data").isNull() | F.col("doc.data.RSL").isNull() | (F.size(F.col("doc.data.RSL")) == 0)
            | F.col("rsl0.RS").isNull(),
            F.lit("ja_no_result"),
        )
        .when(F.col("desc").isNull() | F.col("desc.TJXX_90d").isNull(), F.lit("ja_bad_desc"))
    )
    return d.withColumn("reason", reason)


# ---------------------------------------------------------------- TZ

def holds_bad_integer(line: Column, state: Column, enveloped: bool) -> Column:
    """True when a declared integer holds anything but a JSON integer or null.

    Such a field is null when read as an integer, but not when read as text. Any
    other field of the wrong type is null both ways. Only mistyped lines are read again.
    """
    def integers(kind: str) -> str:
        return f"`data`: STRUCT<{S.tz_integers(kind)}>" if enveloped else S.tz_integers(kind)

    as_numbers = parse(line, integers("BIGINT")).dropFields(CORRUPT).cast(f"STRUCT<{integers('STRING')}>")
    as_text = parse(line, integers("STRING")).dropFields(CORRUPT)
    return F.when(state == "mistyped", ~as_numbers.eqNullSafe(as_text)).otherwise(F.lit(False))


def tz_checks(data: Column, state: Column, bad_integer: Column) -> Column:
    """TZ reason for a decoded payload ``data`` (envelope ``data`` or the bare stream payload)."""
    ci = F.get(data["mb_infos"], 0)["credit_info"]
    null_counter = any_null_field(ci["eveSums"], "m1", "loan_offer_sum") | any_null_field(ci["platform_Infos"], "m6", "verif_count")
    return (
        F.when(state == "malformed", F.lit("malformed"))
        .when(bad_integer, F.lit("tz_bad_integer"))
        .when(ci.isNull(), F.lit("tz_no_credit_info"))
        .when(null_counter, F.lit("tz_null_counter"))
    )


def tz_reports(lines: DataFrame, envelope_ddl: str = S.TZ_CHECKED) -> DataFrame:
    """TZ lines with ``doc``, ``ci`` (first phone's credit_info) and ``reason``.

    The first that applies: 'malformed'; 'tz_bad_integer' (a declared integer
    holds anything else); 'tz_no_credit_info' (mb_infos empty or its first
    credit_info null); 'tz_null_counter' (an 'm1' eveSums element without
    loan_offer_sum or an 'm6' platform_Infos element without verif_count).
    Any other field of the wrong type counts as null.
    """
    d = decode_once(_nonblank(lines).select("file_name", "landed_at", "line"), doc=parse(F.col("line"), envelope_ddl))
    d = d.withColumn("state", object_state("line", F.col("doc")))
    d = d.withColumn("ci", F.get(F.col("doc.data.mb_infos"), 0)["credit_info"])
    d = decode_once(d, bad_integer=holds_bad_integer(F.col("line"), F.col("state"), enveloped=True))
    return d.withColumn("reason", tz_checks(F.col("doc.data"), F.col("state"), F.col("bad_integer"))).drop("bad_integer")


# ---------------------------------------------------------------- BR

def br_profile_levels(df: DataFrame, als_text: str) -> DataFrame:
    """Parse the ApplyLoanStr levels on the four profile paths, each object or JSON text.

    Adds ``br_paths`` (a struct of the four leaf values as text, null when
    absent) and ``br_bad_level`` (a present level that is not an object).
    """
    # Parse the levels depth by depth, each depth in one decode step: a
    # prefix tree of the requested paths, so shared prefixes (m12) parse once.
    df = decode_once(df, _als=level(als_text, sorted({p[0] for p in BR_PROFILE_PATHS.values()})))
    bad = [bad_level(als_text, F.col("_als"))]
    nodes = {(): "_als"}
    for depth in (1, 2, 3):
        new = {}
        for prefix, name in list(nodes.items()):
            if len(prefix) != depth - 1:
                continue
            for key in sorted({p[depth - 1] for p in BR_PROFILE_PATHS.values() if p[:depth - 1] == prefix}):
                children = sorted({p[depth] for p in BR_PROFILE_PATHS.values() if p[:depth] == prefix + (key,)})
                child = f"{name}_{key}"
                new[child] = (prefix + (key,), level(f"{name}.{key}", children), f"{name}.{key}")
        df = decode_once(df, **{n: expr for n, (_, expr, _) in new.items()})
        for n, (path, _, text) in new.items():
            nodes[path] = n
            bad.append(bad_level(text, F.col(n)))
    leaf = {p: F.col(nodes[p[:3]])[p[3]] for p in BR_PROFILE_PATHS.values()}
    any_bad = bad[0]
    for b in bad[1:]:
        any_bad = any_bad | F.coalesce(b, F.lit(False))
    helper_cols = [c for c in df.columns if c.startswith("_als")]
    paths = F.struct(*[leaf[p].alias(name) for name, p in BR_PROFILE_PATHS.items()])
    return df.withColumn("br_paths", paths).withColumn("br_bad_level", F.coalesce(any_bad, F.lit(False))).drop(*helper_cols)


def br_reports(lines: DataFrame) -> DataFrame:
    """BR (nested dialect) lines with ``doc``, ``br_paths`` and ``reason``.

    Reasons: 'malformed', 'br_no_id' (idCard null or absent), 'br_bad_level'
    (on a profile path a present level is neither an object nor JSON text of one).
    """
    d = decode_once(_nonblank(lines).select("file_name", "landed_at", "line"), doc=parse_as_text("line", S.BR_ENVELOPE))
    d = d.withColumn("state", object_state("line", F.col("doc")))
    d = br_profile_levels(d, "doc.ApplyLoanStr")
    reason = (
        F.when(F.col("state") == "malformed", F.lit("malformed"))
        .when(F.col("doc.idCard").isNull(), F.lit("br_no_id"))
        .when(F.col("br_bad_level"), F.lit("br_bad_level"))
    )
    return d.withColumn("reason", reason)


def usable(reports: DataFrame) -> DataFrame:
    return reports.where(F.col("reason").isNull())


def object_lines(lines: DataFrame, fields_ddl: str) -> DataFrame:
    """Non-blank lines that are one JSON object, decoded with ``fields_ddl`` into ``doc``.

    A field of the wrong type only nulls that field; the line still counts.
    """
    return _objects(lines, parse(F.col("line"), fields_ddl))


def text_lines(lines: DataFrame, names: list[str]) -> DataFrame:
    """``object_lines`` with every field as text, numbers as plain decimals."""
    return _objects(lines, parse_as_text("line", names))


def _objects(lines: DataFrame, doc: Column) -> DataFrame:
    d = decode_once(_nonblank(lines).select("file_name", "landed_at", "line"), doc=doc)
    d = d.withColumn("state", object_state("line", F.col("doc")))
    return d.where(F.col("state") != "malformed").drop("state")


__all__ = [
    "CORRUPT", "JA_DESC_90D", "BR_PROFILE_PATHS", "ja_reports", "tz_reports", "br_reports", "tz_checks",
    "br_profile_levels", "usable", "object_lines", "object_state", "text_lines",
]
