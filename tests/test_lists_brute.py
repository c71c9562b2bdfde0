"""Code lists, related phones, flat counters, conflicts and rates against row-by-row Python versions."""

from collections import Counter, defaultdict

import pytest

from dossier.plans import batch_jobs

from . import brute
from .bags import assert_same_bag
from .brute import getp, text

FEEDS = ("ja_feed", "tz_feed", "br_feed")


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_ja_result_codes(spark, folder):
    expected = []
    for _, d in brute.objects(folder, "ja_feed"):
        for name, path in (("RSL", ("RS", "code")), ("ECL", ("code",))):
            for i, e in enumerate(getp(d, "data", name) or []):
                expected.append((text(d.get("idCard")), name, i, text(getp(e, "IFT")), text(getp(e, *path))))
    assert_same_bag(batch_jobs.ja_result_codes(spark, folder).collect(), expected)


def test_tz_related_phones(spark, folder):
    fields = ("phone_number", "phone_number_location", "operator_type", "recent_time")
    expected = [
        (text(d.get("idCard")), text(getp(d, "data", "report_info", "report_no")), i, *[text(getp(e, f)) for f in fields])
        for _, d in brute.objects(folder, "tz_feed") for i, e in enumerate(getp(d, "data", "relationPhone_infos") or [])]
    assert_same_bag(batch_jobs.tz_related_phones(spark, folder).collect(), expected)


def test_br_flat_metric_long(spark, folder):
    expected = []
    for _, d in brute.objects(folder, "br_intent_feed"):
        for key, value in d.items():
            parts = key.split("_", 4)
            if parts[0] == "als" and len(parts) == 5:
                expected.append((text(d.get("swift_number")), *parts[1:], text(value)))
    assert_same_bag(batch_jobs.br_flat_metric_long(spark, folder).collect(), expected)


def test_identity_conflicts(spark, folder):
    names, mobiles, feeds = defaultdict(set), defaultdict(set), defaultdict(set)
    for feed in FEEDS:
        for _, d in brute.objects(folder, feed):
            i = text(d.get("idCard"))
            if i is not None:
                feeds[i].add(feed)
                names[i].update({text(d.get("realName"))} - {None})
                mobiles[i].update({text(d.get("mobile"))} - {None})
    expected = [(i, len(names[i]), len(mobiles[i]), len(feeds[i])) for i in feeds if len(names[i]) > 1 or len(mobiles[i]) > 1]
    assert_same_bag(batch_jobs.applicant_identity_conflicts(spark, folder).collect(), expected)


def test_special_list_rate(spark, folder):
    requests, flagged, unknown = Counter(), Counter(), Counter()
    for _, d in brute.objects(folder, "br_special_feed"):
        key, flag = (text(d.get("rs_product_name")), text(d.get("rs_strategy_id"))), text(d.get("flag_specialList_c"))
        requests[key] += 1
        flagged[key] += flag is not None and flag.strip(brute.WS) == "1"
        unknown[key] += flag is None
    got = {(r[0], r[1]): tuple(r)[2:] for r in batch_jobs.special_list_rate(spark, folder).collect()}
    assert got == {k: (n, flagged[k], unknown[k], pytest.approx(flagged[k] / n)) for k, n in requests.items()}


def test_intent_special_join(spark, folder):
    def distinct(name):
        return {r["line"]: d for r, d in brute.objects(folder, name)}.values()

    special = defaultdict(list)
    for d in distinct("br_special_feed"):
        special[text(d.get("swift_number"))].append([text(d.get(c)) for c in ("flag_specialList_c", "rs_strategy_id")])
    expected = []
    for d in distinct("br_intent_feed"):
        number = text(d.get("swift_number"))
        own = [text(d.get(c)) for c in ("rs_product_name", "rs_Rule_decision", "als_m12_cell_nbank_night_allnum")]
        expected += [(number, *own, *other) for other in special[number] if number is not None]
    assert_same_bag(batch_jobs.intent_special_join(spark, folder).collect(), expected)
