"""More jobs against row-by-row Python versions."""

import pytest

from dossier.plans import batch_jobs

from . import brute
from .bags import assert_same_bag


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_tz_credit_slices(spark, folder):
    assert_same_bag(batch_jobs.tz_credit_slices(spark, folder).collect(), brute.tz_credit_slices(folder))


def test_tz_report_header(spark, folder):
    assert_same_bag(batch_jobs.tz_report_header(spark, folder).collect(), brute.tz_header(folder))


def test_feed_quality_daily(spark, folder):
    assert_same_bag(batch_jobs.feed_quality_daily(spark, folder).collect(), brute.quality_daily(folder))


def test_top_applicants(spark, folder):
    assert_same_bag(batch_jobs.top_applicants_by_reports(spark, folder).collect(), brute.top_applicants(folder))


def test_profile_join_fanout(spark, folder):
    assert_same_bag(batch_jobs.profile_join_fanout(spark, folder).collect(), brute.fanout(folder))


def test_ja_window_consistency(spark, folder):
    assert_same_bag(batch_jobs.ja_window_consistency(spark, folder).collect(), brute.window_consistency(folder))


def test_tz_report_lateness(spark, folder):
    assert_same_bag(batch_jobs.tz_report_lateness(spark, folder).collect(), brute.lateness(folder))


def test_feature_matrix(spark, folder):
    assert_same_bag(batch_jobs.applicant_feature_matrix(spark, folder).collect(), brute.feature_matrix(folder))


def test_score_vs_decision(spark, folder):
    assert_same_bag(batch_jobs.tz_score_vs_decision(spark, folder).collect(), brute.score_vs_decision(folder))


def test_tz_score_bands(spark, folder):
    assert_same_bag(batch_jobs.tz_score_bands(spark, folder).collect(), brute.score_bands(folder))


def test_br_decision_summary(spark, folder):
    assert_same_bag(batch_jobs.br_decision_summary(spark, folder).collect(), brute.decision_summary(folder))


def test_br_rule_hit_rates(spark, folder):
    assert_same_bag(batch_jobs.br_rule_hit_rates(spark, folder).collect(), brute.rule_hit_rates(folder))


def test_feed_coverage(spark, folder):
    assert_same_bag(batch_jobs.feed_coverage(spark, folder).collect(), brute.feed_coverage(folder))
