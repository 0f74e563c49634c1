"""Validation runs over the onboarding sources, stored by run, and the report read from them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators import quality as q
from martwright.operators.quality import Rule
from martwright.session import new_run_dir, use_utc
from martwright.sources.batch import load_batch
from martwright.sources.catalog import conform, read_source, source_path
from martwright.sources.tables import materialize_table

RUN_TIME = datetime(2021, 7, 1)
STATUSES = ["New", "Pending", "In Progress", "Completed", "Rejected", "Withdrawn"]
TRIMMED = r"^\S(.*\S)?$"

# Expectations per source: keys must hold (failure); dirty-but-usable values warn.
ONBOARDING_SUITE: dict[str, list[Rule]] = {
    "onboarding_applications": [
        Rule("application_id_not_null", "not_null", "application_id"),
        Rule("created_at_not_null", "not_null", "created_at"),
        Rule("loaded_at_not_null", "not_null", "loaded_at"),
        Rule("status_known", "in_set", "status", "warning", {"values": STATUSES}),
        Rule("country_present", "not_null", "country", "warning"),
        Rule("country_trimmed", "matches", "country", "warning", {"pattern": TRIMMED}),
        Rule("line_of_business_present", "not_null", "line_of_business", "warning"),
        Rule("has_rows", "row_count_between", None, "failure", {"lo": 1, "hi": 10 ** 15}),
    ],
    "dim_opportunity": [
        Rule("opportunity_id_unique", "unique", "opportunity_id"),
        Rule("opportunity_id_not_null", "not_null", "opportunity_id"),
        Rule("sales_rep_present", "not_null", "sales_rep", "warning"),
    ],
    "dim_merchant": [
        Rule("merchant_account_id_unique", "unique", "merchant_account_id"),
        Rule("merchant_account_id_not_null", "not_null", "merchant_account_id"),
        Rule("merchant_name_present", "not_null", "merchant_name", "warning"),
        Rule("merchant_name_trimmed", "matches", "merchant_name", "warning", {"pattern": TRIMMED}),
    ],
    "dim_country": [
        Rule("country_key_unique", "unique", "country_key"),
        Rule("country_key_not_null", "not_null", "country_key"),
        Rule("risk_level_known", "in_set", "risk_level", "warning", {"values": ["low", "medium", "high"]}),
        Rule("region_present", "not_null", "region", "warning"),
    ],
    "dim_user": [
        Rule("user_id_unique", "unique", "user_id"),
        Rule("user_id_not_null", "not_null", "user_id"),
        Rule("user_name_present", "not_null", "user_name", "warning"),
    ],
}


def validation_suite_run(spark: SparkSession, base: str) -> DataFrame:
    """Run the onboarding suite over the five sources; store and return one row per rule."""
    use_utc(spark)
    batches = {t: conform(load_batch(spark, path=source_path(base, t)), t) for t in ONBOARDING_SUITE}
    results = q.validate_suite(batches, ONBOARDING_SUITE, "onboarding_sources", RUN_TIME)
    run = new_run_dir(spark, "validation_suite_run")
    return q.store_validation_results(results, f"{run}/validation_results")


def quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Pass, warn and fail counts by run and table, read from stored results of two runs."""
    use_utc(spark)
    log = read_source(spark, base, "onboarding_applications")
    suite = {"onboarding_applications": ONBOARDING_SUITE["onboarding_applications"]}
    run = new_run_dir(spark, "quality_report")
    path = f"{run}/validation_results"
    strict = {"onboarding_applications": [Rule(r.name, r.kind, r.column, "failure", r.params)
                                          for r in suite["onboarding_applications"]]}
    q.store_validation_results(q.validate_suite({"onboarding_applications": log}, suite, "default_tiers", RUN_TIME),
                               path)
    stored = q.store_validation_results(
        q.validate_suite({"onboarding_applications": log}, strict, "strict_tiers", RUN_TIME), path)
    return q.quality_report(stored)


def validation_against_last_run(spark: SparkSession, base: str) -> DataFrame:
    """Validate each monthly load of the change log against the stored metrics of the load before."""
    use_utc(spark)
    path = new_run_dir(spark, "validation_against_last_run")
    loads = read_source(spark, base, "onboarding_applications") \
        .withColumn("run_month", F.trunc(F.to_date("loaded_at"), "month"))
    stored = q.store_load_metrics(q.load_metrics(loads, "run_month"), "run_month", f"{path}/load_metrics")
    results = q.compare_with_last_run(stored, "run_month")
    return materialize_table(results, f"{path}/results", ["run_month"]).select(*results.columns)


def event_volume_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Check each day's events of every type against the counts that earlier days' runs stored."""
    use_utc(spark)
    path = new_run_dir(spark, "event_volume_alerts")
    events = read_source(spark, base, "web_events").select("event_name", "collector_tstamp")
    counts = q.daily_counts(events, F.to_date("collector_tstamp"), "event_name")
    stored = q.store_load_metrics(counts.repartition("day"), "day", f"{path}/daily_counts")
    return q.volume_alerts(stored, "event_name")
