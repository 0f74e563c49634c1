"""Onboarding jobs: the per-application mart, its parts, checks and dimension snapshots."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators import onboarding as ob
from martwright.operators import quality as q
from martwright.operators.calendar import business_calendar_between
from martwright.operators.changelog import (
    change_at, change_conflicts, change_keys, conflicting_rows, status_daily, text_profile,
)
from martwright.session import new_run_dir, use_utc
from martwright.sources.catalog import read_source
from martwright.sources.tables import materialize_table

DIMENSIONS = ["dim_country", "dim_merchant", "dim_opportunity", "dim_user"]
DIMENSION_KEYS = {"dim_country": "country_key", "dim_merchant": "merchant_account_id",
                  "dim_opportunity": "opportunity_id", "dim_user": "user_id"}


def _log(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_source(spark, base, "onboarding_applications")


def _dims(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    return {d: read_source(spark, base, d) for d in DIMENSIONS}


def build_mart(log: DataFrame, dims: dict[str, DataFrame],
               rules: ob.OnboardingRules = ob.DEFAULT_RULES) -> DataFrame:
    return ob.onboarding_mart(log, dims["dim_opportunity"], dims["dim_merchant"],
                              dims["dim_country"], dims["dim_user"], rules)


def snapshot_dimensions(dims: dict[str, DataFrame], run_dir: str) -> dict[str, DataFrame]:
    """Write each dimension whole as a replaced table and return the tables as written."""
    return {d: materialize_table(df, f"{run_dir}/{d}") for d, df in dims.items()}


def onboarding_mart_build(spark: SparkSession, base: str) -> DataFrame:
    """Full build: snapshot the dimensions, build the mart, check its key, write it."""
    log = _log(spark, base)
    run = new_run_dir(spark, "onboarding_mart_build")
    dims = snapshot_dimensions(_dims(spark, base), run)
    mart = build_mart(log, dims).select(*ob.MART_COLUMNS)
    written = materialize_table(mart, f"{run}/onboarding_mart")
    q.assert_key(written, "onboarding_mart", "application_id")
    return written


def application_change_events(spark: SparkSession, base: str) -> DataFrame:
    return ob.application_change_events(_log(spark, base))


def application_durations(spark: SparkSession, base: str) -> DataFrame:
    return ob.application_durations(_log(spark, base), read_source(spark, base, "dim_opportunity"))


def application_current_status(spark: SparkSession, base: str) -> DataFrame:
    return ob.current_status(_log(spark, base))


def application_country_resolution(spark: SparkSession, base: str) -> DataFrame:
    return ob.country_resolution(_log(spark, base), read_source(spark, base, "dim_country"))


def application_merchant_names(spark: SparkSession, base: str) -> DataFrame:
    return ob.application_merchants(_log(spark, base), read_source(spark, base, "dim_merchant"))


def monthly_onboarded_merchants(spark: SparkSession, base: str) -> DataFrame:
    return ob.monthly_onboarded(_log(spark, base))


def monthly_onboarding_report(spark: SparkSession, base: str) -> DataFrame:
    log = _log(spark, base)
    return ob.monthly_report(build_mart(log, _dims(spark, base)))


REVIEW_HOURS = 18  # two working days


def onboarding_sla_breaches(spark: SparkSession, base: str) -> DataFrame:
    """Late first reviews by sales rep and region; the late applications are written as a table."""
    run = new_run_dir(spark, "onboarding_sla_breaches")
    mart = materialize_table(build_mart(_log(spark, base), _dims(spark, base)), f"{run}/onboarding_mart")
    materialize_table(ob.review_breaches(mart, REVIEW_HOURS), f"{run}/breaches")
    return ob.review_breach_report(mart, REVIEW_HOURS)


def onboarding_status_daily(spark: SparkSession, base: str) -> DataFrame:
    """How many applications stood in each status at the end of every day."""
    return status_daily(_log(spark, base))


def status_transitions(spark: SparkSession, base: str) -> DataFrame:
    """Moves between statuses and the business hours spent before them."""
    return ob.status_transitions(_log(spark, base))


def business_calendar_hours(spark: SparkSession, base: str) -> DataFrame:
    """Weekday opening hours from the month of the first application to two months past the last change."""
    log = _log(spark, base)
    bounds = log.agg(F.min("created_at").alias("lo"), F.max(change_at()).alias("hi")).select(
        F.trunc(F.to_date("lo"), "MM").alias("s"), F.add_months(F.trunc(F.to_date("hi"), "MM"), 2).alias("e"))
    return business_calendar_between(bounds, F.col("s"), F.col("e"))


def next_business_start(spark: SparkSession, base: str) -> DataFrame:
    return ob.next_business_start(_log(spark, base))


def change_log_keys(spark: SparkSession, base: str) -> DataFrame:
    return change_keys(_log(spark, base))


def change_log_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Conflicting changes; their rows are written to a quarantine table."""
    log = _log(spark, base)
    conflicts = change_conflicts(log)
    run = new_run_dir(spark, "change_log_conflicts")
    materialize_table(conflicting_rows(log, conflicts), f"{run}/quarantine")
    return conflicts


def distinct_change_rows(spark: SparkSession, base: str) -> DataFrame:
    return _log(spark, base).distinct()


def hours_to_second_change(spark: SparkSession, base: str) -> DataFrame:
    return ob.hours_to_second_change(_log(spark, base))


def key_tests(spark: SparkSession, base: str) -> DataFrame:
    """Unique and not-NULL tests on the dimension keys and the mart's key."""
    log = _log(spark, base)
    dims = _dims(spark, base)
    mart = build_mart(log, dims)
    parts = [q.key_tests(dims[d], d, DIMENSION_KEYS[d])
             for d in ["dim_opportunity", "dim_user", "dim_merchant", "dim_country"]]
    parts.append(q.key_tests(mart, "onboarding_mart", "application_id"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


FRESHNESS_AS_OF = datetime(2021, 7, 1)


def source_freshness(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    tables = {
        "onboarding_applications": (read_source(spark, base, "onboarding_applications"), "loaded_at"),
        "web_events": (read_source(spark, base, "web_events"), "collector_tstamp"),
        "web_page_context": (read_source(spark, base, "web_page_context"), "root_tstamp"),
    }
    return q.freshness(tables, FRESHNESS_AS_OF)


def column_profile(spark: SparkSession, base: str) -> DataFrame:
    return text_profile(_log(spark, base))


def dimension_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """Write the four dimensions, test their keys after writing, report rows written."""
    use_utc(spark)
    run = new_run_dir(spark, "dimension_snapshots")
    written = snapshot_dimensions(_dims(spark, base), run)
    for d, df in written.items():
        q.assert_key(df, d, DIMENSION_KEYS[d])
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(d).alias("table_name"), "row_count")
             for d, df in written.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def opportunity_funnel(spark: SparkSession, base: str) -> DataFrame:
    """How far the opportunities of each month and lead source get, those that never apply included."""
    log, dims = _log(spark, base), _dims(spark, base)
    return ob.opportunity_funnel(build_mart(log, dims), log, dims["dim_opportunity"])
