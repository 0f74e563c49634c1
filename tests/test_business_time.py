"""Business-time closed forms against hand-worked cases and against an enumerated calendar."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from martwright.functions import business_time as bt
from martwright.operators.calendar import business_calendar, calendar_range_join

T = dt.datetime

# (start, end, business hours, business days, elapsed hours, elapsed days); 2024-01-08 is a Monday
CASES = [
    (T(2024, 1, 8, 10, 30), T(2024, 1, 8, 10, 45), 1, 1, 0, 0),
    (T(2024, 1, 8, 10, 30), T(2024, 1, 8, 13, 10), 4, 1, 3, 0),
    (T(2024, 1, 5, 17, 30), T(2024, 1, 8, 9, 10), 2, 2, 64, 3),
    (T(2024, 1, 5, 18, 0), T(2024, 1, 8, 11, 0), 3, 1, 65, 3),
    (T(2024, 1, 6, 12, 0), T(2024, 1, 7, 12, 0), 0, 0, 24, 1),
    (T(2024, 1, 8, 7, 0), T(2024, 1, 15, 8, 0), 45, 5, 169, 7),
    (T(2024, 1, 9, 12, 0), T(2024, 1, 8, 12, 0), 0, 0, -24, -1),
]


def test_duration_cases(spark):
    df = spark.createDataFrame([(a, b) for a, b, *_ in CASES], "a timestamp_ntz, b timestamp_ntz")
    got = df.select(bt.business_hours_between("a", "b").alias("h"), bt.business_days_between("a", "b").alias("d"),
                    bt.elapsed("hour", "a", "b").alias("eh"), bt.elapsed("day", "a", "b").alias("ed")).collect()
    assert [tuple(r) for r in got] == [tuple(c[2:]) for c in CASES]


def test_null_endpoint_gives_null(spark):
    df = spark.createDataFrame([(T(2024, 1, 8, 10), None)], "a timestamp_ntz, b timestamp_ntz")
    r = df.select(bt.business_hours_between("a", "b").alias("h"), bt.business_days_between("a", "b").alias("d")).first()
    assert r.h is None and r.d is None


def test_roll_to_business_start(spark):
    # Fri 18:00, Sat 12:00, Sun 23:00, Mon 07:15, Mon 18:30, Mon 10:45
    given = [T(2024, 1, 12, 18), T(2024, 1, 13, 12), T(2024, 1, 14, 23), T(2024, 1, 15, 7, 15),
             T(2024, 1, 15, 18, 30), T(2024, 1, 15, 10, 45)]
    want = [T(2024, 1, 15, 9)] * 4 + [T(2024, 1, 16, 9), T(2024, 1, 15, 10)]
    df = spark.createDataFrame([(g,) for g in given], "t timestamp_ntz")
    got = [r.s for r in df.select(bt.roll_to_business_start("t").alias("s")).collect()]
    assert got == want


def test_closed_form_equals_calendar_join(spark):
    rng = random.Random(7)
    base = T(2023, 12, 20)
    rows = []
    for i in range(300):
        a = base + dt.timedelta(minutes=rng.randrange(0, 60 * 24 * 40))
        b = a + dt.timedelta(minutes=rng.randrange(-60 * 24 * 3, 60 * 24 * 20))
        rows.append((i, a, b))
    df = spark.createDataFrame(rows, "i int, a timestamp_ntz, b timestamp_ntz")
    cal = business_calendar(spark, "2023-12-01", "2024-03-01")
    joined = calendar_range_join(df, cal, "a", "b")
    counted = joined.groupBy("i").agg(F.count("date_hour").alias("h"),
                                      F.count_distinct(F.to_date("date_hour")).alias("d"))
    closed = df.select("i", bt.business_hours_between("a", "b").alias("h2"),
                       bt.business_days_between("a", "b").alias("d2"))
    bad = counted.join(closed, "i").filter("h != h2 OR d != d2").collect()
    assert bad == []


@pytest.mark.parametrize("open_hour,close_hour", [(9, 18), (0, 24), (8, 12)])
def test_slot_start_inverts_slots_before(spark, open_hour, close_hour):
    df = spark.range(0, 2000).select(F.col("id").alias("i"))
    back = df.select("i", bt.slots_before(bt.slot_start("i", open_hour, close_hour), open_hour, close_hour).alias("j"))
    assert back.filter("i != j").count() == 0
