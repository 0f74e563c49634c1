"""Physical plans: no nested-loop or Cartesian joins, no Python evaluation, no single-task windows over facts."""

from datetime import datetime

import pytest

import support
from martwright.operators.calendar import business_calendar, calendar_range_join
from martwright.plans import adhoc, functions, onboarding, web
from martwright.sources.catalog import source_schema

BAD_JOINS = ("BroadcastNestedLoopJoin", "CartesianProduct")
PYTHON = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [onboarding.application_durations, onboarding.application_country_resolution,
        onboarding.monthly_onboarding_report, onboarding.application_change_events, adhoc.mobile_session_share,
        adhoc.first_portfolio_interest, web.sessions, web.page_views, web.channels_daily, web.linear_attribution,
        web.custom_sessions, web.stitched_user_ids, functions.collection_functions]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_nested_loops_or_python(spark, job):
    plan = _plan(job(spark, support.data_dir("sf0.001")))
    assert not any(b in plan for b in BAD_JOINS), plan
    assert not any(p in plan for p in PYTHON), plan


@pytest.mark.parametrize("job", [onboarding.application_durations, web.page_views, web.sessions,
                                 web.event_gaps, adhoc.consecutive_event_types_by_sensor],
                         ids=lambda j: j.__name__)
def test_no_single_partition_exchange_over_facts(spark, job):
    plan = _plan(job(spark, support.data_dir("sf0.001")))
    assert "SinglePartition" not in plan, plan


def test_calendar_join_is_an_equi_join(spark):
    df = spark.createDataFrame([("2024-01-08 10:30:00", "2024-01-10 12:00:00")], "a string, b string") \
        .selectExpr("cast(a as timestamp_ntz) a", "cast(b as timestamp_ntz) b")
    joined = calendar_range_join(df, business_calendar(spark, "2024-01-01", "2024-02-01"), "a", "b")
    plan = _plan(joined)
    assert not any(b in plan for b in BAD_JOINS), plan
    # Monday 10:00-17:00 (8 slots), all of Tuesday (9), Wednesday 09:00-12:00 (4)
    assert joined.count() == 8 + 9 + 4


@pytest.mark.parametrize("job", [web.goal_attribution, web.markov_channel_attribution, web.linear_attribution,
                                 web.time_decay_attribution, web.conversion_paths, web.first_touch_attribution,
                                 web.last_touch_attribution, web.visitor_retention, web.campaigns_daily,
                                 web.stitched_page_views, web.page_flows, web.session_funnel, web.page_views,
                                 web.web_users],
                         ids=lambda j: j.__name__)
def test_events_carry_only_attributes_that_the_job_reads(spark, tmp_path, monkeypatch, job):
    event = {"event_id": "e", "event_name": "page_view", "collector_tstamp": datetime(2021, 1, 4), "domain_userid": "d",
             "domain_sessionid": "s", "page_url": "https://shop.example/a", "useragent": "Browser"}
    schema = spark.createDataFrame([], source_schema("web_events")).schema
    spark.createDataFrame([tuple(event.get(c) for c in schema.names)], schema).write.parquet(f"{tmp_path}/web_events.parquet")
    spark.createDataFrame([("e", "p")], "root_id string, page_view_id string") \
        .selectExpr("*", "timestamp_ntz'2021-01-04' as root_tstamp").write.parquet(f"{tmp_path}/web_page_context.parquet")
    moved, resolve = [], web.web.deduplicate_events
    monkeypatch.setattr(web.web, "deduplicate_events", lambda events, columns: moved.extend(columns) or resolve(events, columns))
    job(spark, str(tmp_path)).collect()
    assert moved and not {"useragent", "page_referrer", "refr_urlquery", "mkt_clickid"} & set(moved)
