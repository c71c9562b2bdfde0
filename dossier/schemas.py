"""Explicit schemas of the provider documents, as Spark DDL strings.

Field names are the wire names, misspellings included (``platform_Infos``,
``describle``, ``overdue_replay_count``); ``from_json`` matches them
case-sensitively. Every field is nullable. Integers are declared only where
the provider declares them (TZ scores and counters); everything else is text.
"""

from __future__ import annotations


def struct(fields: list[str]) -> str:
    return "STRUCT<" + ", ".join(fields) + ">"


def strings(names: list[str]) -> list[str]:
    return [f"`{n}`: STRING" for n in names]


def ints(names: list[str]) -> list[str]:
    return [f"`{n}`: BIGINT" for n in names]


def ddl(fields: list[str]) -> str:
    """Top-level field list (``name: TYPE, ...``) for ``from_json``."""
    return ", ".join(fields)


# ---------------------------------------------------------------- JA
# Time windows of the borrowing statistics, shortest first; TJXX is all time.
JA_WINDOWS = ["TJXX_3d", "TJXX_30d", "TJXX_60d", "TJXX_90d", "TJXX_180d", "TJXX"]
JA_ACTIVITIES = ["reg", "app", "loan", "rej"]
# Measures per activity; money exists only for applications and loans.
JA_MEASURES = {
    "reg": ["times", "platforms", "lasttime", "firsttime"],
    "app": ["times", "platforms", "money", "lasttime", "firsttime"],
    "loan": ["times", "platforms", "money", "firsttime", "lasttime"],
    "rej": ["times", "platforms", "firsttime", "lasttime"],
}
# Lender scope: output name and field-name suffix.
JA_SCOPES = [("all", ""), ("bank", "_bank"), ("nonbank", "_nonbank")]


def ja_message_fields() -> list[str]:
    """The 54 statistics of one window, named <activity><measure><suffix>."""
    return [f"{a}{m}{s}" for a in JA_ACTIVITIES for s in (suffix for _, suffix in JA_SCOPES) for m in JA_MEASURES[a]]


JA_MESSAGE = struct(strings(ja_message_fields()))
JA_DESC = ddl([f"`{w}`: {JA_MESSAGE}" for w in JA_WINDOWS])

JA_ISPNUM = struct(strings(["province", "city", "isp"]))
JA_RSL = f"ARRAY<{struct([f'`RS`: {struct(strings(['code', 'desc']))}', '`IFT`: STRING'])}>"
JA_ECL = f"ARRAY<{struct(strings(['code', 'IFT']))}>"
JA_DATA_FIELDS = [f"`ISPNUM`: {JA_ISPNUM}", f"`RSL`: {JA_RSL}", f"`ECL`: {JA_ECL}"]
JA_DATA = struct(JA_DATA_FIELDS)
JA_ENVELOPE = ddl(strings(["msg", "realName", "code"]) + [f"`data`: {JA_DATA}"] + strings(["idCard", "mobile"]))
# The stream delivers the bare payload.
JA_PAYLOAD = ddl(JA_DATA_FIELDS)

# ---------------------------------------------------------------- TZ
EVE_SUM_COUNTERS = [
    "apply_request_sum", "apply_reject_sum", "verif_sum", "register_sum", "repay_fail_sum",
    "repay_remind_sum", "overdue_sum", "loan_offer_sum", "overdue_repay_sum",
]
PLATFORM_COUNTERS = [
    "apply_request_count", "repay_fail_count", "apply_reject_count", "verif_count", "repay_remind_count",
    "loan_offer_count", "overdue_count", "overdue_replay_count", "register_count",
]
REF_LEVELS = [
    "max_repay_amount_level", "ave_apply_request_amount_level", "max_overdue_amount_level",
    "ave_overdue_repay_amount_level", "ave_loan_offer_amount_level", "max_overdue_delay_level",
    "max_overdue_repay_amount_level", "max_loan_offer_amount_level", "ave_overdue_repay_delay_level",
    "max_apply_request_amount_level", "ave_overdue_amount_level", "ave_repay_amount_level",
    "ave_overdue_delay_level", "max_overdue_repay_delay_level",
]
SECTION_COUNTERS = [
    "apply_request_count", "repay_fail_count", "verif_count", "overdue_count", "register_count",
    "overdue_repay_count", "apply_reject_count", "repay_remind_count", "loan_offer_count",
]
SECTION_LEVELS = [
    "overdue_repay_maxdelay_level", "overdue_repay_average_level", "overdue_average_level",
    "repay_remind_average_level", "apply_request_average_level", "repay_fail_average_level",
    "overdue_maxdelay_level", "loan_offer_average_level",
]
# The three sliced credit lists and the metrics each declares.
SLICE_LISTS = {
    "eveSums": EVE_SUM_COUNTERS,
    "platform_Infos": PLATFORM_COUNTERS,
    "refInfos": REF_LEVELS,
}
INTEGER_LISTS = {"eveSums", "platform_Infos"}

EVE_SUM = struct(["`slice_name`: STRING"] + ints(EVE_SUM_COUNTERS))
PLATFORM_INFO = struct(["`slice_name`: STRING"] + ints(PLATFORM_COUNTERS))
REF_INFO = struct(["`slice_name`: STRING"] + strings(REF_LEVELS))
SECTION = struct(["`section_name`: STRING"] + ints(SECTION_COUNTERS) + strings(SECTION_LEVELS))
CREDIT_INFO = struct([
    f"`refInfos`: ARRAY<{REF_INFO}>", f"`platform_Infos`: ARRAY<{PLATFORM_INFO}>",
    f"`eveSums`: ARRAY<{EVE_SUM}>", f"`sections`: ARRAY<{SECTION}>",
])
MB_INFO = struct([f"`credit_info`: {CREDIT_INFO}", "`phone_number`: STRING", "`describle`: STRING"])
REPORT_INFO = struct(strings(["time", "report_no"]))
BASIC_INFO_FIELDS = ["idcard_location", "idcard", "name", "phone_number_location", "phone_number", "operator_type"]
BASIC_INFO = struct(strings(BASIC_INFO_FIELDS))
RELATION_PHONE_FIELDS = ["phone_number", "phone_number_location", "operator_type", "recent_time"]
RELATION_PHONE = struct(strings(RELATION_PHONE_FIELDS))
TZ_DATA_FIELDS = [
    f"`mb_infos`: ARRAY<{MB_INFO}>", f"`report_info`: {REPORT_INFO}", "`score_l`: INT",
    f"`basic_info`: {BASIC_INFO}", f"`relationPhone_infos`: ARRAY<{RELATION_PHONE}>", "`score_s`: INT",
    "`version`: STRING",
]
TZ_DATA = struct(TZ_DATA_FIELDS)
TZ_ENVELOPE = ddl(strings(["msg", "realName", "code"]) + [f"`data`: {TZ_DATA}"] + strings(["idCard", "mobile", "token"]))
TZ_PAYLOAD = ddl(TZ_DATA_FIELDS)

# What validation and the profile read: every declared integer (so a
# mistyped one is caught), the slice labels, the profile's level, the report
# number and the identity. Text fields nobody reads are skipped, not built.
_CHECKED_CREDIT = struct([
    f"`refInfos`: ARRAY<{struct(['`slice_name`: STRING', '`ave_repay_amount_level`: STRING'])}>",
    f"`platform_Infos`: ARRAY<{PLATFORM_INFO}>", f"`eveSums`: ARRAY<{EVE_SUM}>",
    f"`sections`: ARRAY<{struct(ints(SECTION_COUNTERS))}>",
])
TZ_CHECKED_DATA_FIELDS = [
    f"`mb_infos`: ARRAY<{struct([f'`credit_info`: {_CHECKED_CREDIT}'])}>", f"`report_info`: {struct(strings(['report_no']))}",
    "`score_l`: INT", "`score_s`: INT", f"`basic_info`: {struct(strings(['idcard']))}",
]
TZ_CHECKED = ddl(strings(["realName", "idCard", "mobile"]) + [f"`data`: {struct(TZ_CHECKED_DATA_FIELDS)}"])


def tz_integers(kind: str) -> str:
    """Every declared integer of the TZ payload, read as ``kind``."""
    lists = {"eveSums": EVE_SUM_COUNTERS, "platform_Infos": PLATFORM_COUNTERS, "sections": SECTION_COUNTERS}
    credit = struct([f"`{name}`: ARRAY<{struct([f'`{c}`: {kind}' for c in counters])}>" for name, counters in lists.items()])
    return ddl([f"`mb_infos`: ARRAY<{struct([f'`credit_info`: {credit}'])}>", f"`score_l`: {kind}", f"`score_s`: {kind}"])

# ---------------------------------------------------------------- BR
# Nested dialect: every capitalised level may be an object or JSON text, so
# the envelope reads them as text and each level is parsed on its own.
BR_ENVELOPE = ["realName", "code", "swift_number", "RiskStrategy", "ApplyLoanStr", "idCard", "mobile", "Rule", "Flag"]
BR_WINDOWS = ["d7", "d15", "m1", "m3", "m6", "m12", "fst", "lst"]
BR_SIDES = ["id", "cell"]

# Flat dialect read by the loan-intent stream; every value is text.
BR_INTENT_COUNTERS = [
    "als_m12_cell_nbank_night_allnum", "als_lst_cell_nbank_consnum", "als_m12_id_nbank_cf_orgnum",
    "als_m12_id_nbank_max_monnum", "als_m12_cell_bank_tra_orgnum", "als_lst_cell_nbank_inteday",
]
BR_INTENT_DECISIONS = ["rs_Rule_decision", "rs_product_type", "rs_scene", "rs_product_name"]
BR_INTENT_COLUMNS = BR_INTENT_COUNTERS + BR_INTENT_DECISIONS
BR_SPECIAL_COLUMNS = ["rs_product_name", "swift_number", "code", "flag_specialList_c", "rs_strategy_id"]

# ---------------------------------------------------------------- profile
PROFILE_COLUMNS = [
    "realName", "idCard", "regfirsttime", "loan_offer_sum", "verif_count", "ave_repay_amount_level",
    "tot_mons_str", "oth_orgnum_str", "m12_nsloan_orgnum_str", "m12_night_allnum_str",
]
PROFILE_DDL = ", ".join(f"{c} STRING" for c in PROFILE_COLUMNS)
