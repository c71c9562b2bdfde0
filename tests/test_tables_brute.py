"""Long-form tables, phone graph and approximate summaries against row-by-row Python versions."""

from collections import Counter

import pytest

from dossier.plans import batch_jobs

from . import brute
from .bags import assert_same_bag


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_ja_window_stats(spark, folder):
    assert_same_bag(batch_jobs.ja_window_stats(spark, folder).collect(), brute.ja_window_stats(folder))


def test_br_apply_metrics(spark, folder):
    assert_same_bag(batch_jobs.br_apply_metrics(spark, folder).collect(), brute.br_apply_metrics(folder))


def test_br_decisions(spark, folder):
    assert_same_bag(batch_jobs.br_decisions(spark, folder).collect(), brute.br_decisions(folder))


def test_br_rule_hits(spark, folder):
    assert_same_bag(batch_jobs.br_rule_hits(spark, folder).collect(), brute.br_rule_hits(folder))


def test_phone_graph(spark, folder):
    links = brute.phone_links(folder)
    assert_same_bag(batch_jobs.applicant_phone_links(spark, folder).collect(), links)
    assert_same_bag(batch_jobs.phone_ring_components(spark, folder).collect(), brute.components(links))
    assert_same_bag(batch_jobs.shared_phone_pairs(spark, folder).collect(), brute.shared_pairs(links))


def _object_id_counts(folder):
    counts, totals = Counter(), Counter()
    for feed in ("ja", "tz", "br"):
        for r, d in brute.objects(folder, brute.TABLES[feed]):
            totals[feed] += 1
            if d.get("idCard") is not None:
                counts[(feed, brute.text(d["idCard"]))] += 1
    return counts, totals


def test_heavy_idcards_bounds(spark, folder):
    counts, totals = _object_id_counts(folder)
    got = {(r.feed, r.idCard): r.est_reports for r in batch_jobs.approx_heavy_idcards(spark, folder).collect()}
    for (feed, i), c in counts.items():
        n = totals[feed]
        if c >= 0.01 * n:
            assert (feed, i) in got
        if c < 0.005 * n:
            assert (feed, i) not in got
        if (feed, i) in got:
            assert abs(got[(feed, i)] - c) <= 0.005 * n


def test_approx_distinct_within_five_percent(spark, folder):
    exact = {(r[0], r[1]): r[3] for r in brute.monthly_activity(folder)}
    got = {(r.feed, r.month): r.approx_applicants for r in batch_jobs.approx_distinct_applicants(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_score_quantiles_rank_error(spark, folder):
    groups = {}
    for r, d in brute.objects(folder, "tz_feed"):
        s = brute.getp(d, "data", "score_l")
        if isinstance(s, int) and not isinstance(s, bool) and brute.is_int(s):
            op = brute.getp(d, "data", "basic_info", "operator_type")
            groups.setdefault(brute.text(op), []).append(s)
    got = {r.operator_type: r for r in batch_jobs.approx_score_quantiles(spark, folder).collect()}
    assert set(got) == set(groups)
    for op, vals in groups.items():
        vals.sort()
        n = len(vals)
        assert got[op].n == n
        for q, v in ((0.5, got[op].p50), (0.9, got[op].p90), (0.99, got[op].p99)):
            import math
            target = math.ceil(q * n)
            slack = max(1, int(0.01 * n))
            positions = [i + 1 for i, x in enumerate(vals) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= slack
