"""Data-quality checks: repeated lines, identity-number format, identity conflicts, window consistency."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dossier import schemas as S
from dossier.functions.json import is_blank

# ISO 7064 MOD 11-2 check character of the 18-character identity number:
# weights of the first 17 digits, and the check character for remainders 0-10.
ID_WEIGHTS = [7, 9, 10, 5, 8, 4, 2, 1, 6, 3, 7, 9, 10, 5, 8, 4, 2]
ID_CHECK_CHARS = ["1", "0", "X", "9", "8", "7", "6", "5", "4", "3", "2"]


# Repeated lines of the eight line tables in plain SQL (views named as the tables).
REPEATED_LINES_SQL = """
SELECT feed, line, count(*) AS copies, count(DISTINCT file_name) AS files,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM (
""" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS feed, file_name, landed_at, line FROM {t}"
    for t in ["ja_feed", "tz_feed", "br_feed", "ja_stream_feed", "tz_stream_feed", "br_intent_feed", "br_special_feed", "profile_csv_lines"]
) + """
) AS all_lines
WHERE trim(line, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> ''
GROUP BY feed, line
HAVING count(*) >= 2
"""


def repeated_lines(lines: DataFrame, feed: str) -> DataFrame:
    """Non-blank line texts occurring at least twice.

    Lines are counted by their SHA-256, so that only the few texts that repeat
    are grouped themselves.
    """
    hashed = lines.where(~is_blank(F.col("line"))).withColumn("digest", F.unhex(F.sha2("line", 256)))
    repeated = (
        hashed.groupBy("digest")
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("file_name").alias("files"),
             F.min("landed_at").alias("first_landed"), F.max("landed_at").alias("last_landed"))
        .where(F.col("copies") >= 2)
    )
    texts = hashed.select("digest", "line").join(repeated.select("digest"), "digest", "left_semi").groupBy("digest").agg(
        F.first("line").alias("line"))
    return repeated.join(texts, "digest").select(F.lit(feed).alias("feed"), "line", "copies", "files", "first_landed", "last_landed")


def check_character(id_text: Column) -> Column:
    """Expected check character from the first 17 digits (digits assumed)."""
    total = sum(F.substring(id_text, i + 1, 1).cast("int") * F.lit(w) for i, w in enumerate(ID_WEIGHTS))
    return F.element_at(F.array(*[F.lit(c) for c in ID_CHECK_CHARS]), (total % 11 + 1).cast("int"))


def id_problem(id_text: Column) -> Column:
    """First format problem of an identity number, or null when well formed."""
    return (
        F.when(id_text.rlike(r"^\s|\s$"), F.lit("white_space"))
        .when(id_text.endswith("x"), F.lit("lower_case_x"))
        .when(F.length(id_text) != 18, F.lit("length"))
        .when(~id_text.rlike(r"^[0-9]{17}[0-9X]$"), F.lit("characters"))
        .when(F.substring(id_text, 18, 1) != check_character(id_text), F.lit("check_digit"))
    )


def idcard_problems(id_lines: DataFrame) -> DataFrame:
    """id_lines: feed, file_name, idCard (non-null). One row per failing line."""
    return id_lines.select("feed", "file_name", "idCard", id_problem(F.col("idCard")).alias("problem")).where(
        F.col("problem").isNotNull())


def identity_conflicts(id_lines: DataFrame) -> DataFrame:
    """id_lines: feed, idCard, realName, mobile. Identities with several names or mobiles."""
    return (
        id_lines.groupBy("idCard")
        .agg(F.count_distinct("realName").alias("names"), F.count_distinct("mobile").alias("mobiles"),
             F.count_distinct("feed").cast("int").alias("feeds"))
        .where((F.col("names") > 1) | (F.col("mobiles") > 1))
    )


def _count(text: Column) -> Column:
    """A non-negative decimal integer, else null."""
    return F.when(text.rlike(r"^[0-9]+$"), text.try_cast("bigint"))


def window_inconsistencies(results: DataFrame) -> DataFrame:
    """results: idCard, rsl_pos, desc (decoded statistics of one RSL element).

    Compares each window with the next longer one for times and platforms of
    every activity and scope, as one projection per result (no shuffle).
    """
    checks = []
    for short, long in zip(S.JA_WINDOWS, S.JA_WINDOWS[1:]):
        for activity in S.JA_ACTIVITIES:
            for scope, suffix in S.JA_SCOPES:
                for measure in ("times", "platforms"):
                    name = f"{activity}{measure}{suffix}"
                    sv, lv = _count(F.col("desc")[short][name]), _count(F.col("desc")[long][name])
                    checks.append(F.when(sv > lv, F.struct(
                        F.lit(measure).alias("measure"), F.lit(activity).alias("activity"), F.lit(scope).alias("scope"),
                        F.lit(short).alias("short_window"), F.lit(long).alias("long_window"),
                        sv.alias("short_value"), lv.alias("long_value"))))
    flagged = F.filter(F.array(*checks), lambda c: c.isNotNull())
    return results.select("idCard", "rsl_pos", F.inline(flagged))
