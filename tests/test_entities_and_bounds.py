"""Typed tables of custom entities, stored bounds of rules and exact freshness, on small made-up rows."""

import json
from datetime import datetime

from martwright.operators import entities, quality
from martwright.operators.quality import Rule, Stored


def entity(schema, **data):
    return {"schema": schema, "data": data}


def test_fields_and_tables_follow_the_records(spark):
    attached = {"data": [entity("shop/1", Price=3, sku="a", sale=True, big=2 ** 70), entity("shop/1", price=2.5, sku=None, Price=4, sale=None),
                         {"schema": 7, "data": {}}, {"schema": "none"}, "text", entity("shop/2", event_id="x", mixed=1)]}
    rows = [("e1", json.dumps(entity("click", target="/")), json.dumps(attached)),
            ("e2", '{"schema": "click", "data": {"target": 5}} trailing', "[]"),
            ("e3", None, json.dumps({"data": [entity("shop/2", mixed="one", list=[1])]}))]
    events = spark.createDataFrame(rows, "event_id string, unstruct_event string, contexts string")
    records = entities.custom_records(events)
    found = {(r["schema"], r["field"]): (r["type"], r["records"], r["filled"]) for r in entities.schema_fields(records).collect()}
    assert found == {
        ("click", "target"): ("string", 1, 1), ("shop/1", "Price"): ("bigint", 2, 2), ("shop/1", "price"): ("double", 2, 1),
        ("shop/1", "sku"): ("string", 2, 1), ("shop/1", "sale"): ("boolean", 2, 1), ("shop/1", "big"): ("double", 2, 1),
        ("shop/2", "event_id"): ("string", 2, 1), ("shop/2", "mixed"): ("string", 2, 2), ("shop/2", "list"): ("string", 2, 1)}
    table = entities.typed_table(records.filter("schema = 'shop/1'"), {"Price": "bigint", "price": "double", "sku": "string"})
    assert table.columns == ["event_id", "entity_index", "Price", "price_2", "sku"]
    assert sorted(map(tuple, table.collect())) == [("e1", 1, 3, None, "a"), ("e1", 2, 4, 2.5, None)]
    table = entities.typed_table(records.filter("schema = 'shop/2'"), {"event_id": "string", "mixed": "string", "list": "string"})
    assert sorted(map(tuple, table.collect()), key=str) == [("e1", 6, "x", "1", None), ("e3", 1, None, "one", "[1]")]


def test_any_rule_can_take_its_bounds_from_an_earlier_run(spark):
    metrics = spark.createDataFrame([(1, "row_count", 10.0), (2, "row_count", 4.0), (3, "row_count", 99.0), (1, "highest", 7.0)],
                                    "run int, metric string, value double")
    rules = [Rule("rows", "row_count_between", params={"lo": Stored("row_count", 0.5), "hi": Stored("row_count", 2)}),
             Rule("value", "between", "v", "warning", {"lo": 0, "hi": Stored("highest")}),
             Rule("open", "between", "v", params={"lo": Stored("never stored"), "hi": Stored("never stored")})]
    bound = quality.bind_stored_bounds(rules, metrics, "run", 3)
    assert [r.params for r in bound] == [{"lo": 2.0, "hi": 8.0}, {"lo": 0, "hi": 7.0}, {"lo": None, "hi": None}]
    batch = spark.createDataFrame([(v,) for v in (1, 7, 8, None, -1, 3, 3, 3, 3)], "v int")
    status = {r["rule"]: (r["status"], r["unexpected"]) for r in
              quality.validate_suite({"t": batch}, {"t": bound}, "r", datetime(2021, 1, 1)).collect()}
    assert status == {"rows": ("fail", 9), "value": ("warn", 2), "open": ("pass", 0)}


def test_freshness_counts_fractions_of_a_second(spark):
    tables = {name: (spark.sql(f"select timestamp_ntz'{at}' as t"), "t")
              for name, at in {"exact": "2021-06-30 18:00:00", "late": "2021-06-30 17:59:59.5"}.items()}
    found = {r["table_name"]: (r["age_seconds"], r["status"]) for r in quality.freshness(tables, datetime(2021, 7, 1)).collect()}
    assert found == {"exact": (21600, "pass"), "late": (21600, "warn")}
