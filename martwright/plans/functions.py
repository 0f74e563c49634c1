"""The scalar and collection functions the models use, applied to the change log.

Each job shows one family on every distinct change row (or application) so the
expressions are exercised on real, dirty values: weekday numbering from Monday,
clock-hour arithmetic, boundary-counting differences, text forms, conditional
fallbacks, exact string tests and ordered collections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.business_time import elapsed, epoch_millis_to_ts, hour_floor, iso_weekday
from martwright.functions.keys import surrogate_key
from martwright.session import use_utc
from martwright.sources.catalog import read_source


def _log(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_source(spark, base, "onboarding_applications").distinct()


def date_functions(spark: SparkSession, base: str) -> DataFrame:
    """Weekday, hour, shifts, boundary differences, truncations, casts and epoch conversions."""
    log = _log(spark, base)
    at = F.coalesce("modified_at", "created_at")
    return log.select(
        "application_id", "created_at", "modified_at", "loaded_at",
        iso_weekday(at).alias("weekday"), F.hour(at).alias("hour"),
        F.timestamp_add("HOUR", F.lit(1), at).alias("plus_hour"),
        F.date_add(F.to_date(at), 1).alias("next_day"), F.add_months(F.to_date(at), 1).alias("next_month"),
        elapsed("day", "created_at", at).alias("days"), elapsed("hour", "created_at", at).alias("hours"),
        elapsed("second", "created_at", at).alias("seconds"),
        F.trunc(F.to_date(at), "MM").alias("month"), hour_floor(at).alias("hour_start"),
        F.to_date(at).alias("change_date"),
        F.to_date(F.date_format(at, "MM/dd/yyyy"), "MM/dd/yyyy").alias("parsed_date"),
        epoch_millis_to_ts(F.unix_millis(at.cast("timestamp"))).alias("from_millis"))


def conditional_functions(spark: SparkSession, base: str) -> DataFrame:
    """CASE, IN, NULL tests, null-safe equality, COALESCE, NULLIF, LEAST and safe division."""
    log = _log(spark, base)
    return log.select(
        "application_id", "status", "modified_at", "loaded_at",
        F.when(F.col("status") == "Completed", "done").when(F.col("status").isin("New", "Pending"), "waiting")
        .otherwise("other").alias("stage"),
        F.col("status").isin("Rejected", "Withdrawn").alias("closed"),
        F.col("modified_at").isNull().alias("creation_row"),
        F.col("merchant_account_id").eqNullSafe(F.col("opportunity_id")).alias("same_ids"),
        F.coalesce("modified_at", "created_at").alias("change_at"),
        F.nullif(F.col("final_reviewer_id") % 12, F.lit(0)).alias("reviewer_slot"),
        F.least("created_at", "loaded_at").alias("first_seen"),
        F.try_divide(F.col("final_reviewer_id"), F.col("final_reviewer_id") % 7).alias("ratio"))


def string_functions(spark: SparkSession, base: str) -> DataFrame:
    """Length, literal containment, regular expressions and hashing of each distinct country text."""
    countries = read_source(spark, base, "onboarding_applications").select("country").distinct()
    return countries.select(
        "country", F.length("country").alias("length"),
        F.col("country").contains("_").alias("has_underscore"),
        F.col("country").like("%an%").alias("like_an"),
        (~F.col("country").rlike("^[A-Z]{3}$")).alias("not_iso3_shape"),
        F.md5(F.coalesce("country", F.lit(""))).alias("md5"),
        F.concat_ws("-", F.lit("country"), F.col("country")).alias("labelled"),
        surrogate_key(F.col("country")).alias("country_key"))


def collection_functions(spark: SparkSession, base: str) -> DataFrame:
    """Per application: changes counted, and its distinct statuses as a sorted list and as text.

    The distinct statuses of one application are bounded by the status vocabulary, so
    collecting them per group stays small however many changes an application has.
    """
    log = _log(spark, base)
    return log.groupBy("application_id").agg(
        F.count(F.lit(1)).alias("changes"),
        F.array_sort(F.collect_set("status")).alias("statuses")).select(
        "application_id", "changes", "statuses", F.size("statuses").alias("distinct_statuses"),
        F.array_join("statuses", ",").alias("status_list"))
