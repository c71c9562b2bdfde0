"""Find credentials in texts, scanning each distinct text once per rule version.

Texts are addressed by their SHA-256. A ledger holds what each rule version
found in each text, findings or none, so a new run scans only texts and rules
that the ledger lacks, and findings join back to every path that holds the text.
Everything is a column expression: texts never leave the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A pattern whose matches count when ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


#: A private key up to its END line. Where that is missing, header fields, long runs of base64 and the shorter run after them.
#: Possessive groups keep the matcher from recursing on long texts; a line break may be written as an escape.
_BREAK = r"(?:\s|\\[nrt])*+"
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[^-]*+(?:-(?!----)[^-]*+)*+-----END [A-Z ]*PRIVATE KEY-----"
    rf"|(?:{_BREAK}[A-Za-z]++-[A-Za-z]++:\x20*+[A-Za-z0-9,-]++)*+(?:(?:{_BREAK}[A-Za-z0-9+/]{{16,}}+={{0,2}}+)++(?:{_BREAK}[A-Za-z0-9+/]++={{0,2}}+)?+)?+)")

RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("pem", PRIVATE_KEY, version=2),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)
SPANS = "array<struct<start:bigint,end:bigint>>"
#: Matches handled together. Lists grow by copying, so those of a long text are built in parts and joined once.
TOGETHER = 256


def _in_parts(items: Column) -> Column:
    def parts(items: Column) -> Column:
        starts = F.when(F.size(items) > 0, F.sequence(F.lit(1), F.size(items), F.lit(TOGETHER))).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda at: F.slice(items, at, TOGETHER))

    return F.get(F.transform(F.array(items), parts), 0)  # bound to a lambda's argument, the items are found once


def find_spans(text: Column, rule: Rule) -> Column:
    """Leftmost matches that do not overlap, as code-point offsets with the end exclusive."""
    found = F.zip_with(
        F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)),
        F.zip_with(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)), F.split(text, rule.pattern, -1),
                   lambda value, gap: F.struct(F.char_length(value).alias("value"), F.char_length(gap).alias("gap"))),
        lambda match, x: F.struct(F.char_length(match).cast("long").alias("size"), x["value"].alias("value"), x["gap"].cast("long").alias("gap")))
    found = F.filter(found, lambda x: x["size"].isNotNull())  # the text after the last match has no match

    def spans_from(part: Column, at: Column) -> Column:
        return F.aggregate(
            part,
            F.struct(at.alias("at"), F.array().cast(SPANS).alias("spans")),
            lambda done, x: F.struct(
                (done["at"] + x["gap"] + x["size"]).alias("at"),
                F.when(x["value"] >= rule.least, F.concat(done["spans"], F.array(F.struct(
                    (done["at"] + x["gap"]).alias("start"), (done["at"] + x["gap"] + x["size"]).alias("end")))))
                .otherwise(done["spans"]).alias("spans")),
            lambda done: done["spans"])

    spans = F.aggregate(
        _in_parts(found),
        F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(f"array<{SPANS}>").alias("parts")),
        lambda done, part: F.struct(
            F.aggregate(part, done["at"], lambda at, x: at + x["gap"] + x["size"]).alias("at"),
            F.concat(done["parts"], F.array(spans_from(part, done["at"]))).alias("parts")),
        lambda done: F.flatten(done["parts"]))
    return F.when(text.rlike(rule.pattern), spans).otherwise(F.array().cast(SPANS))


def versions(docs: DataFrame, path: str = "doc_id") -> DataFrame:
    """Every version of every path with its text and the text's address; null is an empty text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(F.col(path).alias("path"), text.alias("text"), F.sha2(text, 256).alias("blob"))


def scan_unseen(held: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """New ledger rows for the pairs of text and rule version that the ledger lacks.

    held: versions(); ledger: rows that earlier calls returned. Returns blob,
    rule, rule_version and spans (empty where nothing was found), a row a pair.
    """
    blobs = held.select("blob", "text")
    if ledger is None:
        blobs = blobs.withColumn("seen", F.array().cast("array<string>"))
    else:
        seen = ledger.groupBy("blob").agg(F.collect_set(F.concat_ws("@", "rule", "rule_version")).alias("seen"))
        blobs = blobs.join(seen, "blob", "left").withColumn("seen", F.coalesce("seen", F.array().cast("array<string>")))
        blobs = blobs.where(F.size(F.array_except(F.array(*[F.lit(r.key) for r in rules]), "seen")) > 0)
    results = F.array(*[F.struct(
        F.lit(r.kind).alias("rule"), F.lit(r.version).alias("rule_version"),
        F.when(~F.array_contains("seen", r.key), find_spans(F.col("text"), r)).alias("spans")) for r in rules])
    return blobs.dropDuplicates(["blob"]).select("blob", F.inline(results)).where(F.col("spans").isNotNull())


def findings(held: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """What the current rules found, for every path.

    Returns path, blob and spans: start, place (the rule's place in the list),
    end and kind, sorted. A path without findings has an empty list.
    """
    place = F.create_map(*[F.lit(x) for i, r in enumerate(rules) for x in (r.key, i)])
    key = F.concat_ws("@", "rule", "rule_version")
    hits = ledger.where(key.isin(*[r.key for r in rules]) & (F.size("spans") > 0)).select(
        "blob", F.col("rule"), place[key].alias("place"), F.inline("spans"))
    kind = "array<struct<start:bigint,place:int,end:bigint,kind:string>>"
    by_blob = hits.groupBy("blob").agg(F.array_sort(F.collect_set(F.struct(
        "start", "place", "end", F.col("rule").alias("kind")))).cast(kind).alias("spans"))
    return held.join(by_blob, "blob", "left").withColumn("spans", F.coalesce("spans", F.array().cast(kind)))


def masked(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """The text with every span, overlapping ones together, replaced by the mask."""
    def cut(whole: Column, begin: Column, end: Column) -> Column:
        return F.substring(whole, (begin + 1).cast("int"), (end - begin).cast("int"))

    def last_end(part: Column, at: Column) -> Column:
        return F.greatest(at, F.array_max(F.transform(part, lambda s: s["end"])))

    def masked_part(part: Column, begin: Column) -> Column:
        """The text from ``begin`` to the part's last end; offsets are taken within it, so that a long text is not walked for each span."""
        own = F.struct(cut(text, begin, last_end(part, begin)).alias("text"))
        return F.get(F.transform(F.array(own), lambda own: F.aggregate(
            part,
            F.struct(F.lit("").alias("out"), begin.alias("at")),
            lambda done, s: F.when(s["end"] <= done["at"], done).otherwise(F.struct(
                F.when(s["start"] < done["at"], done["out"]).otherwise(
                    F.concat(done["out"], cut(own["text"], done["at"] - begin, s["start"] - begin), F.lit(mask))).alias("out"),
                s["end"].alias("at"))),
            lambda done: done["out"])), 0)

    rest = F.aggregate(
        _in_parts(spans),
        F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("parts")),
        lambda done, part: F.struct(last_end(part, done["at"]).alias("at"), F.concat(done["parts"], F.array(masked_part(part, done["at"]))).alias("parts")),
        lambda done: F.concat(F.array_join(done["parts"], ""), cut(text, done["at"], F.char_length(text))))
    return F.when(F.size(spans) > 0, rest).otherwise(text)
