"""Laws of the seeded and grouped list jobs on the regular and dirty tables."""

import datetime as dt
import os

import pytest

from encore.operators import logs
from encore.sources.tables import Tables
from tests.conftest import data_root

D = dt.date(2026, 11, 30)


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


def test_review_sample_per_type(spark, folder):
    from encore.plans import post_jobs

    coded = post_jobs.post_type_codes(spark, folder).groupBy("event_type").count().collect()
    got = post_jobs.sample_posts_per_type(spark, folder)
    per_type = {r.event_type: r["count"] for r in got.groupBy("event_type").count().collect()}
    assert per_type == {r.event_type: min(10, r["count"]) for r in coded}
    assert got.select("eventid").distinct().count() == got.count()
    assert sorted(got.collect()) == sorted(post_jobs.sample_posts_per_type(spark, folder).repartition(3).collect())


def test_approximate_user_report_bounds(spark, folder):
    from encore.plans import log_reports
    from encore.operators import reports

    approx = {r.alg: r for r in log_reports.uv_ctr_report_approx(spark, folder).collect()}
    exact = {r.alg: r for r in reports.uv_ctr_report(
        logs.pair_click_counts(Tables(spark, folder).action_log)).collect()}
    assert approx.keys() == exact.keys()
    for alg, e in exact.items():
        a = approx[alg]
        for x, y in ((a.users, e.users), (a.click_users, e.click_users)):
            assert x == y if y < 1000 else abs(x - y) <= 0.02 * y
