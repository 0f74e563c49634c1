"""Analyst questions over the operational sources: sensors, app sessions, CRM interest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators import relational as rel
from martwright.session import use_utc
from martwright.sources.catalog import read_source

PORTFOLIO_TAG = "portfolio-interest"


def sensor_event_type_counts(spark: SparkSession, base: str) -> DataFrame:
    """Distinct event types per sensor, ordered by sensor."""
    sensors = read_source(spark, base, "sensor_events")
    counts = rel.distinct_count_by(sensors, ["sensor_id"], "event_type", "num_of_event_types")
    return rel.sorted_report(counts, ["sensor_id"])


def mobile_session_share(spark: SparkSession, base: str) -> DataFrame:
    """Share of each customer's distinct sessions that are exactly 'mobile'."""
    sessions = read_source(spark, base, "app_sessions")
    share = rel.segment_share(sessions, "customer_id", "session_id", F.col("session_type") == "mobile")
    return share.select("customer_id", F.col("total").alias("total_sessions"),
                        F.col("matching").alias("mobile_sessions"), F.col("share").alias("mobile_share"))


def consecutive_event_types(spark: SparkSession, base: str) -> DataFrame:
    """Event types occurring three or more times in a row over all readings by reading id."""
    sensors = read_source(spark, base, "sensor_events")
    return rel.consecutive_runs(sensors, "event_type", "reading_id", n=3)


def consecutive_event_types_by_sensor(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor, event types occurring three or more times in a row in its own readings."""
    sensors = read_source(spark, base, "sensor_events")
    return rel.consecutive_runs(sensors, "event_type", "reading_id", n=3, partition=["sensor_id"])


def _signals(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return rel.interest_signals(read_source(spark, base, "crm_contacts"),
                                read_source(spark, base, "support_conversations"),
                                read_source(spark, base, "conversation_tags"), PORTFOLIO_TAG)


def interest_signals(spark: SparkSession, base: str) -> DataFrame:
    return _signals(spark, base)


def first_portfolio_interest(spark: SparkSession, base: str) -> DataFrame:
    return rel.first_interest(_signals(spark, base))


def tagged_conversations(spark: SparkSession, base: str) -> DataFrame:
    conv = read_source(spark, base, "support_conversations")
    tags = read_source(spark, base, "conversation_tags")
    return rel.tagged_records(conv, tags, PORTFOLIO_TAG).select("id", "email", "created_at")
