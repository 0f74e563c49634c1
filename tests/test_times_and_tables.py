"""Wall-clock literals off UTC, damaged manifests, stored validation runs and empty laid-out tables."""

import os
import time
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from martwright.functions.times import wall_time
from martwright.operators import quality
from martwright.operators.identity import connected_components
from martwright.operators.quality import Rule
from martwright.sources.tables import VersionedTable, changed_since, materialize_table


@pytest.fixture
def new_york(monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    yield
    monkeypatch.undo()
    time.tzset()


def test_changes_since_a_mark_do_not_depend_on_the_machines_zone(spark, new_york):
    rows = spark.sql("select cast(t as timestamp_ntz) t from values ('2021-01-01 00:00:00'), ('2021-01-01 03:00:00'),"
                     " ('2020-12-31 23:59:59') as v(t)")
    mark = datetime(2021, 1, 1)
    assert changed_since(rows, "t", mark).count() == 2
    assert rows.filter(F.col("t") == wall_time(mark)).count() == 1
    fresh = quality.freshness({"rows": (rows, "t")}, datetime(2021, 1, 1, 9)).first()
    assert (fresh["age_seconds"], fresh["status"]) == (6 * 3600, "pass")


def test_a_damaged_manifest_is_an_error_and_a_missing_one_is_not(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    assert table.read() is None
    os.makedirs(table.manifest_path)
    with open(os.path.join(table.manifest_path, "part-0.parquet"), "w") as f:
        f.write("not a parquet file")
    with pytest.raises(Exception):
        table.read()


def test_validation_runs_are_kept_by_name_and_time(spark, tmp_path):
    rows = spark.createDataFrame([(1,), (None,)], "k int")
    suite = {"t": [Rule("k_present", "not_null", "k")]}
    for day in (1, 2, 2):
        results = quality.validate_suite({"t": rows}, suite, "daily", datetime(2021, 1, day))
        stored = quality.store_validation_results(results, str(tmp_path / "results"))
    report = quality.quality_report(stored).orderBy("run_time").collect()
    assert [(r["run_time"].day, r["rules"], r["failed"]) for r in report] == [(1, 1, 1), (2, 1, 1)]


def test_an_empty_laid_out_table_reads_back_empty(spark, tmp_path):
    empty = spark.createDataFrame([], "d date, n bigint")
    assert materialize_table(empty, str(tmp_path / "e"), ["d"]).collect() == []


def test_components_of_a_long_chain(spark):
    edges = spark.range(200).selectExpr("id + 1 as src", "id as dst").union(spark.sql("select 900L, 901L"))
    found = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert set(found) == {*range(201), 900, 901}
    assert all(found[n] == 0 for n in range(201)) and found[900] == found[901] == 900
