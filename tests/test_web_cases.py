"""Web steps on a few events, with results worked out by hand."""

from datetime import datetime as T

import pytest
from pyspark.sql import functions as F

from martwright.functions.web import json_field
from martwright.operators import identity, web
from martwright.operators.changelog import status_stays
from martwright.sources.tables import TableSet


def test_copies_that_differ_only_in_which_column_is_null_are_quarantined(spark):
    t = T(2021, 1, 4, 9)
    rows = [("a", t, "x", None), ("a", t, None, "x"), ("b", t, "x", None), ("b", t, "x", None),
            ("c", t, "x", "y"), ("c", T(2021, 1, 4, 10), "z", "y")]
    events = spark.createDataFrame(rows, "event_id string, collector_tstamp timestamp_ntz, p string, q string")
    dedup = web.deduplicate_events(events, ["event_id", "p"])
    assert {r.event_id: (r.copies, r.kept) for r in dedup.collect()} == {"a": (2, False), "b": (2, True), "c": (2, True)}
    assert sorted(tuple(r) for r in web.kept_events(dedup).collect()) == [("b", "x"), ("c", "x")]
    assert web.quarantined_events(events, dedup).count() == 2


def test_text_that_is_not_one_json_value_has_no_fields(spark):
    texts = ['{"data":{"f":"v"}}', '{"data":{"f":"v"}} more', '{"data":{"f":"v"}}, 1', "{", "", None]
    rows = spark.createDataFrame([(i, s) for i, s in enumerate(texts)], "i int, s string")
    got = rows.select("i", json_field("s", "$.data.f").alias("f")).orderBy("i").collect()
    assert [r.f for r in got] == ["v", None, None, None, None, None]


def test_identity_history_spans(spark):
    def event(i, day, hour, user):
        return (str(i), T(2021, 1, day, hour), None, "d", user)
    rows = [event(1, 4, 9, "u"), event(2, 4, 10, "v"), event(3, 6, 9, "v"), event(4, 7, 9, "u"), event(5, 7, 9, None)]
    events = spark.createDataFrame(rows, "event_id string, collector_tstamp timestamp_ntz, derived_tstamp timestamp_ntz,"
                                         " domain_userid string, user_id string")
    got = identity.identity_history(events).orderBy("valid_from").collect()
    assert [(r.valid_from.day, r.valid_to and r.valid_to.day, r.user_id) for r in got] == [(4, 6, "v"), (7, None, "u")]


def test_stays_join_equal_statuses_over_months(spark):
    c = T(2021, 1, 30)
    rows = [(1, "New", c, None), (1, "New", c, T(2021, 2, 2)), (1, "Done", c, T(2021, 3, 1)), (1, "Done", c, T(2021, 3, 1))]
    log = spark.createDataFrame(rows, "application_id int, status string, created_at timestamp_ntz, modified_at timestamp_ntz")
    got = sorted((r.since, r.status, r.next_status) for r in status_stays(log).collect())
    assert got == [(c, "New", "Done"), (T(2021, 3, 1), "Done", None)]


def test_tables_of_a_failed_run_stay_as_they_were(spark, tmp_path):
    tables = TableSet(spark, str(tmp_path))
    for name in "ab":
        tables.replace_keys(name, spark.range(1), "id", spark.range(1))
    tables.publish({"events": T(2021, 1, 1)})
    with pytest.raises(ZeroDivisionError):
        tables.replace_keys("a", spark.range(5), "id", spark.range(5))
        _ = 1 / 0
    again = TableSet(spark, str(tmp_path))
    assert again.read("a").count() == again.read("b").count() == 1
    again.replace_keys("b", spark.range(3), "id", spark.range(3))
    again.publish()
    assert (again.read("a").count(), again.read("b").count()) == (1, 3)
    assert again.state()["marks"] == {"events": T(2021, 1, 1)}


def test_a_small_batch_leaves_other_parts_of_a_table_as_they_are(spark, tmp_path):
    tables = TableSet(spark, str(tmp_path))
    tables.replace_keys("t", spark.range(500).selectExpr("id", "id as v"), "id", spark.range(500))
    tables.publish()
    before = tables.state()["folders"]
    # 7 gets a new value and 8 goes
    tables.replace_keys("t", spark.sql("select 7L as id, -1L as v"), "id", spark.range(7, 9))
    assert tables.read("t").filter("v = id").count() == 500
    tables.publish()
    after = tables.state()["folders"]
    changed = {before[key] for key in before if after.get(key) != before[key]}
    assert len(before) == tables.PARTS and 1 <= len(changed) <= 2
    tables.remove_superseded()
    assert not any((tmp_path / folder).exists() for folder in changed)
    assert all((tmp_path / folder).exists() for folder in after.values())
    assert {r.id: r.v for r in tables.read("t").collect()} == {i: -1 if i == 7 else i for i in range(500) if i != 8}


def _web_rows(spark):
    t = T(2021, 1, 4, 9)
    events = spark.createDataFrame([("a", t, "x", "page_view"), ("b", t, "x", "page_view"), ("b", t, "x", "page_view")],
                                   "event_id string, collector_tstamp timestamp_ntz, useragent string, event_name string")
    context = spark.createDataFrame([("a", "p"), ("a", "q"), ("b", "p"), ("b", "p"), ("b", None)],
                                    "root_id string, page_view_id string")
    return events, context


def test_events_are_shuffled_once_for_copies_and_page_views(spark):
    events, context = _web_rows(spark)
    linked = web.linked_events(web.kept_events(web.deduplicate_events(events)), context)
    assert sorted((r.event_id, r.page_view_id, r.is_bot) for r in linked.collect()) == [("a", None, False), ("b", "p", False)]
    planned = web.linked_events(web.kept_events(web.deduplicate_events(events)), context) \
        ._jdf.queryExecution().executedPlan().toString()
    assert planned.count("Exchange hashpartitioning") == 2, planned


def test_page_view_attributes_are_shuffled_once(spark):
    names = [*web.LANDING_COLUMNS, "event_id", "event_name", "page_view_id"]
    clean = spark.range(3).select(*[F.lit("x").alias(c) for c in names if c != "event_name"],
                                  F.when(F.col("id") > 0, "page_ping").otherwise("page_view").alias("event_name"),
                                  *[F.lit(1).alias(c) for c in ("pp_yoffset_max", "br_viewheight", "doc_height")],
                                  F.expr("timestamp_ntz'2021-01-04 09:00:00' + make_dt_interval(0, 0, 0, id * 10)").alias("event_time"))
    details = web.page_view_details(clean)
    planned = details._jdf.queryExecution().executedPlan().toString()
    assert planned.count("Exchange hashpartitioning") == 1, planned
    assert details.first().time_engaged_in_s == 20


def test_a_stored_digest_stands_for_the_columns_it_was_made_of(spark):
    events, _ = _web_rows(spark)
    stored = web.with_row_digest(events.withColumn("useragent", F.monotonically_increasing_id().cast("string")))
    narrow = web.with_row_digest(stored.select("event_id", "collector_tstamp", "row_digest"))
    assert {r.event_id: r.kept for r in web.deduplicate_events(narrow, ["event_id"]).collect()} == {"a": True, "b": False}


def test_a_refresh_without_keys_leaves_a_table_unwritten(spark, tmp_path):
    tables = TableSet(spark, str(tmp_path))
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    none = rows.filter("k is null")
    assert tables.replace_keys("t", none, "k", none.select("k")).columns == ["k", "v"]
    tables.replace_keys("t", rows, "k", rows.select("k"))
    tables.publish()
    folders = sorted(tmp_path.glob("t/*"))
    assert len(folders) == 1
    assert tables.replace_keys("t", none, "k", none.select("k")).count() == 2
    tables.publish()
    assert sorted(tmp_path.glob("t/*")) == folders and tables.read("t").count() == 2
