"""Reports with names, identity numbers and phones replaced by stable pseudonyms.

A report's shape is not known beforehand: what the providers add tomorrow must
pass through too. So each line is read and written again as JSON, one at a time,
and sent on in small Arrow batches. The secret reaches the tasks in a broadcast variable and so stays out of
plans and logs.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator
from decimal import Decimal
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame

PERSONAL = {"realName", "name", "idCard", "idcard", "mobile", "phone_number"}
REMOVED = {"token"}
#: Levels that a report may be deep: what Spark's own JSON reader takes, several calls each.
CALLS = 10_000
#: Reports that are sent on together. A parsed report takes many times the memory of its line, so only one is held.
SENT_TOGETHER = 100


class Number(str):
    """A JSON number as it was spelled."""


def pseudonym(value: object, secret: str) -> str | None:
    """SHA-256 of the secret and the value as text; None for an object, a list or null."""
    if value is None or isinstance(value, dict | list):
        return None
    if isinstance(value, Number):
        text = format(Decimal(value), "f") if "e" in value.lower() else str(value)
    else:
        text = value if isinstance(value, str) else json.dumps(value)
    return sha256((secret + text).encode("utf-8", "surrogatepass")).hexdigest()


def rewritten(value: object, secret: str) -> str:
    """The value as JSON text, without personal data in keyed values at any depth."""
    if isinstance(value, dict):
        kept = ((k, pseudonym(v, secret) if k in PERSONAL else v) for k, v in value.items() if k not in REMOVED)
        return "{" + ",".join(json.dumps(k) + ":" + rewritten(v, secret) for k, v in kept) + "}"
    if isinstance(value, list):
        return "[" + ",".join([rewritten(v, secret) for v in value]) + "]"
    if isinstance(value, Number):
        return str(value)
    return json.dumps(value, ensure_ascii=isinstance(value, str) and any("\ud800" <= c <= "\udfff" for c in value))


def shared(line: str, secret: str) -> tuple[str | None, str]:
    """The pseudonym of a report's own idCard, and the report as it may be shared."""
    report = json.loads(line, parse_int=Number, parse_float=Number, strict=False)
    return pseudonym(report.get("idCard"), secret), rewritten(report, secret)


def shared_batches(batches: Iterator[pa.RecordBatch], secret: str) -> Iterator[pa.RecordBatch]:
    """feed, landed_at, person, report for batches of feed, landed_at, line."""
    for part in (whole.slice(at, SENT_TOGETHER) for whole in batches for at in range(0, len(whole), SENT_TOGETHER)):
        persons, texts = zip(*(shared(line.as_py(), secret) for line in part["line"]), strict=True)
        yield pa.RecordBatch.from_arrays([part["feed"], part["landed_at"], pa.array(persons, pa.string()), pa.array(texts, pa.string())],
                                         ["feed", "landed_at", "person", "report"])


def pseudonymise(reports: DataFrame, secret: str) -> DataFrame:
    """feed, landed_at, person, report for reports (feed, landed_at, line), each line one JSON object.

    person is the pseudonym of the report's own idCard. The same value gets the
    same pseudonym in every feed, so reports still join. Personal data inside
    text values is not looked for.
    """
    held = reports.sparkSession.sparkContext.broadcast(secret)

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sys.setrecursionlimit(max(CALLS, sys.getrecursionlimit()))
        yield from shared_batches(batches, held.value)

    landed = reports.schema["landed_at"].dataType.simpleString()
    return reports.select("feed", "landed_at", "line").mapInArrow(rewrite, f"feed STRING, landed_at {landed}, person STRING, report STRING")
