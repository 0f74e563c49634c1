"""Every job with a SQL statement of its result matches that statement on DuckDB."""

import importlib

import pytest

import support
from martwright.plans import result_sql, result_sql_names

MODULES = ["onboarding", "adhoc", "web", "functions", "quality"]
APPROXIMATE = {"approx_daily_visitors"}


def _job(name):
    for m in MODULES:
        mod = importlib.import_module(f"martwright.plans.{m}")
        if hasattr(mod, name):
            return getattr(mod, name)
    raise LookupError(name)


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", [n for n in result_sql_names() if n not in APPROXIMATE])
def test_job_matches_sql(spark, data, name):
    base = support.data_dir(data)
    support.assert_same(_job(name)(spark, base), support.duck(base), result_sql(name))


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_approx_daily_visitors_within_five_percent(spark, data):
    base = support.data_dir(data)
    got = {r.day: (r.visitors_estimate, r.events) for r in _job("approx_daily_visitors")(spark, base).collect()}
    exact = support.duck(base).sql(result_sql("approx_daily_visitors")).fetchall()
    assert set(got) == {d for d, _, _ in exact}
    for day, visitors, events in exact:
        est, n = got[day]
        assert n == events
        assert abs(est - visitors) <= 0.05 * visitors
