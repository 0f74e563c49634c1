"""Small cases for operators, with rows built in the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from martwright.functions.web import default_engagement, flag_condition, is_bot
from martwright.operators import attribution as attr
from martwright.operators import identity as ident
from martwright.operators import onboarding as ob
from martwright.operators import quality as q
from martwright.operators import relational as rel
from martwright.operators.web import channel_mapping, conform_columns, session_channels

T = dt.datetime

LOG_SCHEMA = ("application_id bigint, status string, opportunity_id bigint, merchant_account_id bigint, "
              "line_of_business string, country string, final_reviewer_id bigint, created_at timestamp_ntz, "
              "modified_at timestamp_ntz, loaded_at timestamp_ntz")


def _log(spark, rows):
    return spark.createDataFrame(rows, LOG_SCHEMA)


def test_mart_small_case(spark):
    c = T(2024, 1, 8, 10, 30)  # Monday
    rows = [(1, "New", None, None, None, "France", None, c, None, c),
            (1, "Pending", None, None, None, "France", None, c, T(2024, 1, 8, 11), c),
            (1, "In Progress", None, None, None, "France", None, c, T(2024, 1, 8, 13, 10), c),
            (1, "Completed", None, 5, None, "France", 3, c, T(2024, 1, 10, 9, 5), c),
            (1, "Completed", None, 5, None, "France", 3, c, T(2024, 1, 10, 9, 5), c)]
    log = _log(spark, rows)
    m = ob.milestones(log, None, ob.DEFAULT_RULES)
    r = ob.application_durations(log, spark.createDataFrame([], "opportunity_id bigint, created_at timestamp_ntz"))
    d = r.first()
    assert (d.review_hours, d.review_biz_hours, d.days_to_complete, d.biz_days_to_complete) == (3, 4, 2, 3)
    second = ob.OnboardingRules(review="second_event")
    d2 = ob.application_durations(log, spark.createDataFrame([], "opportunity_id bigint, created_at timestamp_ntz"),
                                  second).first()
    assert (d2.review_hours, d2.review_biz_hours) == (1, 2)
    assert m.count() == 1
    assert ob.current_status(log).first().current_status == "Completed"


def test_country_resolution_exact(spark):
    countries = spark.createDataFrame([(20, "France", "FRA", "Europe", "low")],
                                      "country_key bigint, country_iso_name string, country_iso3_code string, "
                                      "region string, risk_level string")
    fact = spark.createDataFrame([("France",), ("FRA",), ("FR",), ("france",), (None,)], "country string")
    got = {r.country: r.country_key for r in ob.resolve_country(fact, countries).collect()}
    assert got == {"France": 20, "FRA": 20, "FR": None, "france": None, None: None}


def test_segment_share(spark):
    df = spark.createDataFrame([(1, 1, "mobile"), (1, 2, "desktop"), (1, 3, "desktop"), (1, 4, "tablet"),
                                (2, 5, "desktop"), (2, 6, None)], "customer_id long, session_id long, t string")
    got = {r.customer_id: r.share for r in rel.segment_share(df, "customer_id", "session_id",
                                                             F.col("t") == "mobile").collect()}
    assert got == {1: 0.25, 2: 0.0}


def test_first_interest(spark):
    contacts = spark.createDataFrame([("c1", "a@x.test", 1577836800000, T(2019, 1, 1))],
                                     "contact_id string, email string, portfolio_interest bigint, created_date timestamp_ntz")
    conv = spark.createDataFrame([(1, "a@x.test", T(2019, 12, 31), "chat"), (2, "a@x.test", T(2019, 1, 1), "chat")],
                                 "id bigint, email string, created_at timestamp_ntz, channel string")
    tags = spark.createDataFrame([(1, "portfolio-interest"), (2, "billing")], "conversation_id bigint, tag string")
    sig = rel.interest_signals(contacts, conv, tags, "portfolio-interest")
    got = rel.first_interest(sig).collect()
    assert [(r.email, r.expressed_interest_at) for r in got] == [("a@x.test", T(2019, 12, 31))]


def test_stitching(spark):
    ev = spark.createDataFrame([
        ("e1", "A", None, T(2024, 1, 1, 1)), ("e2", "A", "u1", T(2024, 1, 1, 2)),
        ("e3", "A", None, T(2024, 1, 1, 3)), ("e4", "A", "u2", T(2024, 1, 1, 4)),
        ("e5", "B", None, T(2024, 1, 1, 5))],
        "event_id string, domain_userid string, user_id string, derived_tstamp timestamp_ntz").withColumn(
        "collector_tstamp", F.col("derived_tstamp"))
    m = ident.identity_map(ev)
    got = {r.event_id: r.attributed_user_id for r in ident.stitch_users(ev, m).collect()}
    assert got == {"e1": "u2", "e2": "u2", "e3": "u2", "e4": "u2", "e5": "B"}


def test_identity_merge_keeps_later(spark):
    old = spark.createDataFrame([("A", "u1", T(2024, 1, 2))], "domain_userid string, user_id string, mapped_at timestamp_ntz")
    late = spark.createDataFrame([("A", "u0", T(2024, 1, 1))], "domain_userid string, user_id string, mapped_at timestamp_ntz")
    merged = ident.merge_identity_maps(old, late)
    assert [tuple(r) for r in merged.collect()] == [("A", "u1", T(2024, 1, 2))]
    again = ident.merge_identity_maps(merged, late)
    assert [tuple(r) for r in again.collect()] == [("A", "u1", T(2024, 1, 2))]


def test_engagement_condition(spark):
    df = spark.createDataFrame([(3, 60, 0), (3, 59, 0), (2, 600, 0), (1, 0, 1), (None, None, 0)],
                               "page_views long, time_engaged_in_s long, engaged_page_views long")
    got = [r.e for r in df.select(flag_condition(default_engagement()).alias("e")).collect()]
    assert got == [True, False, False, True, False]


def test_bot_tokens(spark):
    df = spark.createDataFrame([("Googlebot/2.1",), ("BOT",), ("Mozilla/5.0",), (None,), ("SurveyBot",),
                                ("GoogleBot-Image",), ("x a_archiver y",)], "ua string")
    got = [r.b for r in df.select(is_bot("ua").alias("b")).collect()]
    assert got == [True, False, False, False, False, False, True]


def test_time_decay_weights(spark):
    conv = spark.createDataFrame([("c1", "u", T(2024, 1, 15))], "conversion_id string, user string, converted_at timestamp_ntz")
    touches = spark.createDataFrame([("u", "s1", T(2024, 1, 1), "a"), ("u", "s2", T(2024, 1, 8), "b"),
                                     ("u", "s3", T(2024, 1, 15), "c")],
                                    "user string, touch_id string, touch_at timestamp_ntz, channel string")
    assigned = attr.assign_touches(touches, conv)
    decay = {r.touch_id: r.credit for r in attr.multi_touch(assigned, conv, "decay", 7.0).collect()}
    assert decay == pytest.approx({"s1": 1 / 7, "s2": 2 / 7, "s3": 4 / 7})
    linear = {r.touch_id: r.credit for r in attr.multi_touch(assigned, conv, "linear").collect()}
    assert linear == pytest.approx({"s1": 1 / 3, "s2": 1 / 3, "s3": 1 / 3})


def test_touch_assignment_and_direct(spark):
    conv = spark.createDataFrame([("c1", "u", T(2024, 1, 5)), ("c2", "u", T(2024, 1, 9)), ("c3", "v", T(2024, 1, 9))],
                                 "conversion_id string, user string, converted_at timestamp_ntz")
    touches = spark.createDataFrame([("u", "s1", T(2024, 1, 1), "a"), ("u", "s2", T(2024, 1, 5), "b"),
                                     ("u", "s3", T(2024, 1, 6), "c"), ("u", "s4", T(2024, 1, 10), "d")],
                                    "user string, touch_id string, touch_at timestamp_ntz, channel string")
    assigned = {r.touch_id: r.conversion_id for r in attr.assign_touches(touches, conv).collect()}
    assert assigned == {"s1": "c1", "s2": "c1", "s3": "c2", "s4": None}
    first = {r.conversion_id: (r.touch_id, r.channel) for r in
             attr.single_touch(attr.assign_touches(touches, conv), conv, "first").collect()}
    assert first == {"c1": ("s1", "a"), "c2": ("s3", "c"), "c3": (None, "direct")}


def test_key_checks(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "k int")
    got = {r.test: r.failing for r in q.key_tests(df, "t", "k").collect()}
    assert got == {"unique": 1, "not_null": 2}
    assert q.check_unique(df, ["k"]).count() == 1
    assert q.check_not_null(df, ["k"]).count() == 2
    with pytest.raises(ValueError):
        q.assert_key(df, "t", "k")


def test_freshness_threshold(spark):
    as_of = T(2021, 7, 1)
    exact = spark.createDataFrame([(T(2021, 6, 30, 18),)], "t timestamp_ntz")
    older = spark.createDataFrame([(T(2021, 6, 30, 17, 59, 59),)], "t timestamp_ntz")
    empty = spark.createDataFrame([], "t timestamp_ntz")
    res = {r.table_name: r.status for r in q.freshness({"a": (exact, "t"), "b": (older, "t"), "c": (empty, "t")},
                                                        as_of).collect()}
    assert res == {"a": "pass", "b": "warn", "c": "warn"}


def test_session_index_check(spark):
    ev = spark.createDataFrame([("d", "s1", 1), ("d", "s2", 2), ("d", "s4", 4)],
                               "domain_userid string, domain_sessionid string, domain_sessionidx int")
    got = [tuple(r) for r in q.session_index_check(ev).collect()]
    assert got == [("d", 3, 4)]


def test_conform_columns_collision(spark):
    df = spark.createDataFrame([(1, 2)], "userid int, user_id int")
    with pytest.raises(ValueError):
        conform_columns(df)
    ok = conform_columns(spark.createDataFrame([(1, 2, 3)], "tr_orderid int, domain_sessionidx int, ti_name int"))
    assert ok.columns == ["txn_order_id", "domain_sessionidx", "item_name"]


def test_connected_components_brute_force(spark):
    # made-up links, including a long chain and a hub
    edges = [(f"n{i}", f"n{i + 1}") for i in range(30)] + [("h", f"x{i}") for i in range(5)] + [("p", "q")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in ident.connected_components(df).collect()}
    parent = {}

    def find(a):
        parent.setdefault(a, a)
        while parent[a] != a:
            a = parent[a]
        return a
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    want = {n: min(g) for g in groups.values() for n in g}
    assert got == want


def test_session_channels_dict_equals_table(spark):
    sessions = spark.createDataFrame(
        [("s1", "search.example", "search"), ("s2", "other.example", "unknown"), ("s3", None, "direct"),
         ("s4", "mail.example", None), ("s5", "search.example", None)],
        "domain_sessionid string, referer_url_host string, referer_medium string")
    mapping = {"search.example": "Search", "mail.example": "Email"}
    # An empty dict maps nothing, like a table whose one host never occurs.
    for as_dict, as_table in ((mapping, mapping), ({}, {"absent.example": "None"})):
        by_dict = sorted(map(tuple, session_channels(sessions, as_dict).collect()))
        by_table = sorted(map(tuple, session_channels(sessions, channel_mapping(spark, as_table)).collect()))
        assert by_dict == by_table
    got = dict((r.domain_sessionid, r.channel) for r in session_channels(sessions, mapping).collect())
    assert got == {"s1": "Search", "s2": "unknown", "s3": "direct", "s4": "Email", "s5": "Search"}
