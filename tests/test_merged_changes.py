"""Merging stored summaries of change rows gives what a build over all rows gives."""

import pytest
import support
from pyspark.sql import functions as F
from martwright.session import new_run_dir
from martwright.sources.tables import TableSet


def test_few_changes_read_few_parts(spark):
    # made-up rows
    tables = TableSet(spark, new_run_dir(spark, "test_parts_read"))
    rows = spark.range(1000).withColumn("value", F.col("id") * 2)
    tables.replace_keys("doubles", rows, "id", rows.select("id"))
    tables.publish()
    found = tables.read_keys("doubles", "id", spark.createDataFrame([(7,), (7,), (5000,)], "id int"))
    assert [tuple(r) for r in found.collect()] == [(7, 14)]
    assert len(found.inputFiles()) <= 2 < len(tables.read("doubles").inputFiles())
    assert tables.read_keys("unknown", "id", rows.select("id")) is None
