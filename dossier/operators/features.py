"""Per-report features of the three batch feeds, and the slice lookup.

Each function takes decoded reports (see ``reports``) and keeps usable lines
only; repeated lines give repeated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dossier import schemas as S
from dossier.functions.json import lookup_or_blank
from dossier.operators.reports import BR_PROFILE_PATHS, usable

# (list, label, field) of the three TZ profile features.
TZ_PROFILE_LOOKUPS = {
    "loan_offer_sum": ("eveSums", "m1", "loan_offer_sum"),
    "verif_count": ("platform_Infos", "m6", "verif_count"),
    "ave_repay_amount_level": ("refInfos", "m1", "ave_repay_amount_level"),
}


def ja_feature_columns() -> list[F.Column]:
    """realName, idCard and TJXX_90d.regfirsttime of the first JA result."""
    return [
        F.col("doc.realName").alias("realName"),
        F.col("doc.idCard").alias("idCard"),
        F.col("desc.TJXX_90d.regfirsttime").alias("regfirsttime"),
    ]


def tz_lookup_columns(ci: F.Column) -> list[F.Column]:
    return [lookup_or_blank(ci[lst], label, field).alias(name) for name, (lst, label, field) in TZ_PROFILE_LOOKUPS.items()]


def tz_feature_columns() -> list[F.Column]:
    """idCard and the three last-match slice features of the first phone."""
    return [F.col("doc.idCard").alias("idCard"), *tz_lookup_columns(F.col("ci"))]


def br_feature_columns() -> list[F.Column]:
    """idCard and the four non-bank counters; '' when any step is absent."""
    return [
        F.col("doc.idCard").alias("idCard"),
        *[F.coalesce(F.col("br_paths")[name], F.lit("")).alias(name) for name in BR_PROFILE_PATHS],
    ]


FEATURE_COLUMNS = {"ja": ja_feature_columns, "tz": tz_feature_columns, "br": br_feature_columns}


def ja_features(ja: DataFrame) -> DataFrame:
    return usable(ja).select(*ja_feature_columns())


def tz_features(tz: DataFrame) -> DataFrame:
    return usable(tz).select(*tz_feature_columns())


def br_features(br: DataFrame) -> DataFrame:
    return usable(br).select(*br_feature_columns())


def tz_slice_lookup(tz: DataFrame, lookups: list[tuple[str, str, str]]) -> DataFrame:
    """For each (list, label, field): the field of the last element labelled ``label``.

    '' when no element matches, null when the match holds null. One row per
    usable report and lookup.
    """
    rows = []
    for lst, label, field in lookups:
        if lst not in S.SLICE_LISTS or field not in S.SLICE_LISTS[lst]:
            raise ValueError(f"{lst} declares no field {field!r}")
        rows.append(F.struct(F.lit(lst).alias("list"), F.lit(label).alias("label"), F.lit(field).alias("field"),
                             lookup_or_blank(F.col("ci")[lst], label, field).alias("value")))
    return (
        usable(tz)
        .select(F.col("doc.idCard").alias("idCard"), F.col("doc.data.report_info.report_no").alias("report_no"),
                F.inline(F.array(*rows)))
        .select("idCard", "report_no", "list", "label", "field", "value")
    )
