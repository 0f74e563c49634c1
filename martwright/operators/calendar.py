"""Calendars: time spines, the hourly business calendar and its range join.

The calendar's size depends on the date range, not on the data, so generating it
in a single small stage is fine at any scale.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.business_time import (
    DEFAULT_CLOSE, DEFAULT_OPEN, hour_floor,
)


def date_spine(spark: SparkSession, unit: str, start, end) -> DataFrame:
    """One row per ``unit`` ('hour' or 'day') in ``[start, end)``; bounds are literals."""
    bounds = spark.range(1).select(F.lit(start).cast("timestamp_ntz").alias("s"),
                                   F.lit(end).cast("timestamp_ntz").alias("e"))
    return spine_between(bounds, unit, F.col("s"), F.col("e"))


def spine_between(bounds: DataFrame, unit: str, start: Column, end: Column) -> DataFrame:
    """Spine for bounds held in a one-row frame (so they can come from an aggregate)."""
    step = {"hour": "INTERVAL 1 HOUR", "day": "INTERVAL 1 DAY"}[unit]
    last = F.expr(f"timestampadd({unit.upper()}, -1, e)")
    rows = bounds.select(start.alias("s"), end.alias("e")).filter(F.col("s") < F.col("e"))
    return rows.select(F.explode(F.sequence(F.col("s"), last.alias("l"), F.expr(step))).alias(
        "date_hour" if unit == "hour" else "date_day"))


def business_calendar_between(bounds: DataFrame, start: Column, end: Column,
                              open_hour: int = DEFAULT_OPEN, close_hour: int = DEFAULT_CLOSE) -> DataFrame:
    """Weekday opening hours in ``[start, end)``: date_hour, business_date, weekday, hour."""
    days = spine_between(bounds, "day", start.cast("timestamp_ntz"), end.cast("timestamp_ntz"))
    weekdays = days.filter(F.weekday("date_day") < 5)
    hours = weekdays.select("date_day", F.explode(F.sequence(F.lit(open_hour), F.lit(close_hour - 1))).alias("hour"))
    return hours.select(
        F.timestamp_add("HOUR", F.col("hour"), F.col("date_day")).alias("date_hour"),
        F.to_date("date_day").alias("business_date"),
        (F.weekday("date_day") + 1).alias("weekday"),
        F.col("hour").cast("int").alias("hour"))


def business_calendar(spark: SparkSession, start, end, open_hour: int = DEFAULT_OPEN,
                      close_hour: int = DEFAULT_CLOSE) -> DataFrame:
    bounds = spark.range(1).select(F.lit(start).alias("s"), F.lit(end).alias("e"))
    return business_calendar_between(bounds, F.col("s"), F.col("e"), open_hour, close_hour)


def calendar_range_join(df: DataFrame, calendar: DataFrame, start: str, end: str,
                        slot_col: str = "date_hour") -> DataFrame:
    """Left join of each interval to the calendar slots from the hour of start to the hour of end.

    Rather than a non-equi join (a nested loop in Spark), each interval is exploded
    into the dates it spans and joined to the calendar on date, keeping the hour
    bounds in the join condition. Reversed intervals produce no dates. This is the
    enumerating form of ``business_hours_between`` and is used to check it.
    """
    lo, hi = hour_floor(F.col(start)), hour_floor(F.col(end))
    spans = df.withColumn("__d", F.explode_outer(F.when(
        F.to_date(F.col(start)) <= F.to_date(F.col(end)),
        F.sequence(F.to_date(F.col(start)), F.to_date(F.col(end))))))
    spans = spans.withColumn("__lo", lo).withColumn("__hi", hi)
    cal = calendar.select(F.col(slot_col).alias("__slot"), F.to_date(slot_col).alias("__cd"))
    joined = spans.join(cal, (spans["__d"] == cal["__cd"]) & (cal["__slot"] >= spans["__lo"]) &
                        (cal["__slot"] <= spans["__hi"]), "left")
    return joined.drop("__d", "__cd", "__lo", "__hi").withColumnRenamed("__slot", slot_col)
