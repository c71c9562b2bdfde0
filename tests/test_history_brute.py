"""Jobs over time, identities and pseudonyms against row-by-row versions."""

import hashlib
import json
import math
import re
import tracemalloc
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from dossier.operators.identity import resolve_identities
from dossier.operators.pseudonyms import pseudonymise, shared_batches
from dossier.plans import batch_jobs as jobs

from . import brute as B
from .bags import assert_same_bag

TREND = ["d7", "d15", "m1", "m3", "m6", "m12"]


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def newest(lines):
    return max(lines, key=lambda x: (x[0]["landed_at"], x[0]["line"].encode()), default=None)


def ja_values(d):
    desc = B.obj(d["data"]["RSL"][0]["RS"]["desc"])
    return tuple(B._dec(B.getp(desc, "TJXX_90d", f"{a}times")) for a in ("reg", "app", "loan", "rej"))


def tz_values(d):
    ci = d["data"]["mb_infos"][0]["credit_info"]
    return (d["data"].get("score_l"), d["data"].get("score_s"), B._dec(B.last_match(ci.get("eveSums"), "m1", "loan_offer_sum")),
            B._dec(B.last_match(ci.get("platform_Infos"), "m6", "verif_count")))


def decision(d):
    return B.text((B.level(d.get("RiskStrategy")) or {}).get("final_decision"))


def lines_of(folder):
    """feed -> idCard -> [(row, document)] of usable lines."""
    out = {f: defaultdict(list) for f in ("ja", "tz", "br")}
    for feed, r, d in B.usable(folder):
        if d.get("idCard") is not None:
            out[feed][B.text(d["idCard"])].append((r, d))
    return out


def test_decisions_as_of(spark, folder):
    lines, expected, first = lines_of(folder), [], {}
    for i, own in lines["br"].items():
        for r, d in own:
            if r["line"] not in first or r["landed_at"] < first[r["line"]][1]:
                first[r["line"]] = (i, r["landed_at"], d)
    for i, at, d in first.values():
        ja, tz = (newest([x for x in lines[f][i] if x[0]["landed_at"] <= at]) for f in ("ja", "tz"))
        expected.append((i, B.text(d.get("swift_number")), at, ja and ja[0]["landed_at"], tz and tz[0]["landed_at"], *(ja_values(ja[1]) if ja else (None,) * 4),
                         *(tz_values(tz[1]) if tz else (None,) * 4), *[B._dec(v) for v in B.br_values(d)[0]], decision(d)))
    assert_same_bag(jobs.decision_features_as_of(spark, folder).collect(), expected)


def monthly(folder):
    lines, out = lines_of(folder), []
    for i in set().union(*lines.values()):
        for month in {f"{r['landed_at']:%Y-%m}" for own in lines.values() for r, _ in own.get(i, [])}:
            ja, tz, br = (newest([x for x in lines[f].get(i, []) if f"{x[0]['landed_at']:%Y-%m}" == month]) for f in ("ja", "tz", "br"))
            out.append((i, month, *(ja_values(ja[1]) if ja else (None,) * 4), *(tz_values(tz[1])[:2] if tz else (None,) * 2), decision(br[1]) if br else None))
    return out


def test_window_trend(spark, folder):
    expected, cells = [], defaultdict(dict)
    for i, own in lines_of(folder)["br"].items():
        for w, sides in (B.level(newest(own)[1].get("ApplyLoanStr")) or {}).items():
            for s, classes in (B.level(sides) or {}).items():
                for c, metrics in (B.level(classes) or {}).items():
                    for m, v in (B.level(metrics) or {}).items():
                        if w in TREND:
                            v = B.text(v)
                            cells[i, s, c, m][w] = int(v) if v and re.fullmatch("-?[0-9]+", v) and -(2**63) <= int(v) < 2**63 else None
    for key, found in cells.items():
        counts = [found.get(w) for w in TREND]
        known = [c for c in counts if c is not None]
        expected.append((*key, *counts, known != sorted(known) and not key[3].startswith(("avg_", "min_"))))
    assert_same_bag(jobs.br_window_trend(spark, folder).collect(), expected)


def resolved(rows):
    """(idCard, mobile) -> person and method, one by one."""
    def own(card):
        if card and re.fullmatch("[0-9]{17}[0-9X]", card):
            return card, "exact"
        card = re.sub("x$", "X", (card or "").strip())
        return (card, "cleaned") if re.fullmatch("[0-9]{17}[0-9X]", card) else (None, None)
    people = defaultdict(set)
    for card, mobile in rows:
        people[mobile].add(own(card)[0])
    out = []
    for card, mobile in rows:
        person, method = own(card)
        others = people[mobile] - {None}
        if not method:
            person, method = (*others, "mobile") if mobile is not None and len(others) == 1 else (None, "none")
        out.append((person, method))
    return out


def test_identities(spark, folder):
    rows = [(feed, r["file_name"], B.text(d.get("idCard")), B.text(d.get("mobile"))) for feed in ("ja", "tz", "br") for r, d in B.objects(folder, f"{feed}_feed")]
    expected = [(*r, *who) for r, who in zip(rows, resolved([r[2:] for r in rows]), strict=True)]
    assert_same_bag(jobs.applicant_identity_resolution(spark, folder).collect(), expected)


def test_odd_identity_numbers(spark):
    """Made-up numbers: damaged ones, and a mobile that most reports share is spread over tasks."""
    good, other = "11010119900101001X", "110101199001010028"
    rows = [(good, "1"), (f"　{good.lower()} ", "1"), ("bad", "1"), (None, "1"), (good, "2"), (other, "2"), (None, "2"), (None, None), (None, "3"),
            (good + "\n", "4"), ("１" * 18, "4")] + [(None, "1")] * 3000
    reports = spark.createDataFrame(rows, "idCard STRING, mobile STRING").repartition(3)
    found = resolve_identities(reports)
    assert Counter(map(tuple, found.collect())) == Counter((*r, *who) for r, who in zip(rows, resolved(rows), strict=True))


def without_secrets(value):
    """The JSON value with pseudonyms for 'pepper' (a made-up secret)."""
    if isinstance(value, list):
        return [without_secrets(v) for v in value]
    if not isinstance(value, dict):
        return value
    out = {}
    for k, v in value.items():
        if k in ("realName", "name", "idCard", "idcard", "mobile", "phone_number"):
            v = None if v is None or isinstance(v, dict | list) else hashlib.sha256(("pepper" + B.text(v)).encode()).hexdigest()
        if k != "token":
            out[k] = without_secrets(v)
    return out


def test_pseudonyms(spark, folder):
    expected = []
    for feed in ("ja", "tz", "br"):
        for r, d in B.objects(folder, f"{feed}_feed"):
            safe = without_secrets(d)
            expected.append((feed, r["landed_at"], safe.get("idCard"), json.dumps(safe, sort_keys=True)))
    found = [(r["feed"], r["landed_at"], r["person"], json.dumps(json.loads(r["report"]), sort_keys=True)) for r in jobs.pseudonymised_reports(spark, folder).collect()]
    assert_same_bag(found, expected)


def test_unknown_shapes_keep_all_else(spark):
    """A made-up report: numbers keep their spelling, unknown keys survive, and the secret is in no plan."""
    line = '{"new": [{"name": 1e3, "n": 1.50, "token": {"a": 1}}, 12345678901234567890.10], "mobile": [1], "idCard": 7, "t": "\\ud800 é", "idCard": 8}'
    reports = spark.createDataFrame([("ja", None, line)], "feed STRING, landed_at TIMESTAMP, line STRING")
    found = pseudonymise(reports, "s3cret-salt")
    digest = lambda v: hashlib.sha256(f"s3cret-salt{v}".encode()).hexdigest()
    row = found.first()
    assert row["person"] == digest(8)
    assert row["report"] == f'{{"new":[{{"name":"{digest(1000)}","n":1.50}},12345678901234567890.10],"mobile":null,"idCard":"{digest(8)}","t":"\\ud800 \\u00e9"}}'
    assert "s3cret" not in found._jdf.queryExecution().toString()


def test_reports_are_held_one_at_a_time():
    """Made-up reports of 4,000 characters: the memory taken is a small part of the batch, however many come at once."""
    line = json.dumps({"idCard": "1", "items": [{"n": i} for i in range(400)]})
    batch = pa.RecordBatch.from_pydict({"feed": ["tz"] * 800, "landed_at": [None] * 800, "line": [line] * 800})
    tracemalloc.start()
    n = sum(len(b) for b in shared_batches(iter([batch]), "s3cret-salt"))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n == 800 and most < batch.nbytes / 2


def test_profile_changes_of_all_applicants(spark, folder):
    found = jobs.profile_changes(spark, folder)
    old = {r["idCard"] for r in jobs.scan_profile_csv(spark, folder).collect()} - {None}
    new = {i for i in lines_of(folder)["ja"] if all(lines_of(folder)[f].get(i) for f in ("tz", "br"))} if folder.endswith("odd") else None
    status = {r["idCard"]: r["status"] for r in found.where(F.col("status").isNotNull()).collect()}
    assert {i for i, s in status.items() if s != "new"} == old
    assert new is None or {i for i, s in status.items() if s != "gone"} == new
