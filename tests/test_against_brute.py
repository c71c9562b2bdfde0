"""Spark jobs against row-by-row Python versions of the same rules, on real and on odd tables."""

import pytest

from dossier.plans import batch_jobs
from dossier.schemas import BR_INTENT_COLUMNS, BR_SPECIAL_COLUMNS

from . import brute
from .bags import assert_same_bag

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(params=FOLDERS)
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_monthly_activity(spark, folder):
    assert_same_bag(batch_jobs.monthly_applicant_activity(spark, folder).collect(), brute.monthly_activity(folder))


def test_latest_report(spark, folder):
    assert_same_bag(batch_jobs.latest_report_per_applicant(spark, folder).collect(), brute.latest_reports(folder))


def test_carrier_distribution(spark, folder):
    assert_same_bag(batch_jobs.carrier_distribution(spark, folder).collect(), brute.carrier_distribution(folder))


def test_duplicate_lines(spark, folder):
    expected = []
    for t in ["ja_feed", "tz_feed", "br_feed", "ja_stream_feed", "tz_stream_feed", "br_intent_feed", "br_special_feed", "profile_csv_lines"]:
        expected += brute.duplicate_lines(folder, t)
    assert_same_bag(batch_jobs.duplicate_lines_report(spark, folder).collect(), expected)


def test_idcard_format(spark, folder):
    expected = []
    for feed in ("ja", "tz", "br"):
        for r in brute.table(folder, brute.TABLES[feed]):
            d = None if brute.blank(r["line"]) else brute.obj(r["line"])
            if d is not None and d.get("idCard") is not None:
                p = brute.id_problem(brute.text(d["idCard"]))
                if p:
                    expected.append((feed, r["file_name"], brute.text(d["idCard"]), p))
    assert_same_bag(batch_jobs.idcard_format_check(spark, folder).collect(), expected)
