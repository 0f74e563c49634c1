"""The onboarding mart: one row per merchant application from its change log.

The whole per-application roll-up is one grouped aggregation on ``application_id``
(current status, last non-NULL attributes, milestone times), followed by lookups of
the dimensions. Durations are closed-form Column expressions, so there is no calendar
range join and no array collection anywhere in the plan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.business_time import (
    business_days_between, business_hours_between, elapsed, roll_to_business_start,
)
from martwright.operators.changelog import (
    change_at, change_order, event_progress, first_time_with, latest_non_null, status_stays,
)

KEY = "application_id"


@dataclass(frozen=True)
class OnboardingRules:
    """Business rules of the mart.

    ``review`` is 'first_status' (first change with ``review_status``) or
    'second_event' (the second change of any status); ``complete`` is 'first_status'
    (first change with ``complete_status``) or 'merchant_created' (the merchant's
    creation time).
    """
    open_hour: int = 9
    close_hour: int = 18
    review_status: str = "In Progress"
    complete_status: str = "Completed"
    review: str = "first_status"
    complete: str = "first_status"


DEFAULT_RULES = OnboardingRules()

MART_COLUMNS = [
    "application_id", "application_created_month", "current_status", "risk_level",
    "merchant_account_id", "merchant_name", "country_full_name", "region", "sales_rep_name",
    "lead_source_bucket", "final_reviewer_name", "hours_to_initial_review", "days_to_onboard",
    "last_event_at",
]


def enrich(fact: DataFrame, dim: DataFrame, key: str, columns: dict[str, str]) -> DataFrame:
    """Left equi-join on a shared key, bringing ``columns`` (dim name -> output name)."""
    right = dim.select(F.col(key), *[F.col(c).alias(a) for c, a in columns.items()])
    return fact.join(right, on=key, how="left")


def lookup(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
           columns: dict[str, str]) -> DataFrame:
    """Left equi-join on differently named keys."""
    right = dim.select(F.col(dim_key).alias("__lk"), *[F.col(c).alias(a) for c, a in columns.items()])
    return fact.join(right, fact[fact_key] == right["__lk"], "left").drop("__lk")


def country_lookup(countries: DataFrame) -> DataFrame:
    """Countries unpivoted to one row per matchable text: full names and ISO-3 codes.

    A text matching several countries keeps the one with the least key.
    """
    names = countries.select(F.lit(True).alias("__by_name"), F.col("country_iso_name").alias("__text"),
                             "country_key", "country_iso_name", "region", "risk_level")
    codes = countries.select(F.lit(False).alias("__by_name"), F.col("country_iso3_code").alias("__text"),
                             "country_key", "country_iso_name", "region", "risk_level")
    both = names.unionByName(codes).filter(F.col("__text").isNotNull())
    best = F.min(F.struct("country_key", "country_iso_name", "region", "risk_level"))
    return both.groupBy("__by_name", "__text").agg(best.alias("c")).select("__by_name", "__text", "c.*")


def resolve_country(fact: DataFrame, countries: DataFrame, col: str = "country") -> DataFrame:
    """Match ``col`` to a full country name when longer than 3 characters, else to an ISO-3 code.

    The conditional key becomes an equi-join on ``(length > 3, text)``, so Spark can
    hash or broadcast it instead of a nested loop. Matching is exact.
    """
    lk = country_lookup(countries)
    keyed = fact.withColumn("__by_name", F.length(F.col(col)) > 3)
    joined = keyed.join(lk, (keyed["__by_name"] == lk["__by_name"]) & (keyed[col] == lk["__text"]), "left")
    return joined.drop(keyed["__by_name"]).drop(lk["__by_name"]).drop("__text")


#: Times of an application of which the first counts, and attributes of which the latest known value counts.
FIRST_TIMES = ["created", "first_review_at", "completed_at"]
LAST_KNOWN = ["merchant_account_id", "opportunity_id", "final_reviewer_id", "country", "line_of_business"]


def application_summary(log: DataFrame, rules: OnboardingRules = DEFAULT_RULES) -> DataFrame:
    """What the mart needs of each application's changes, in a form that merges with that of further changes.

    Times are minima or maxima; the current status and the latest known attributes keep their change's place in
    the order of changes (``at``) beside their ``value``.
    """
    place = F.struct(*[c.alias(f"by_{i}") for i, c in enumerate(change_order(log, key=KEY))]).alias("at")

    def placed(col: str) -> Column:
        return F.struct(place, F.col(col).alias("value"))

    return log.groupBy(KEY).agg(
        F.min("created_at").alias("created"),
        first_time_with("modified_at", rules.review_status).alias("first_review_at"),
        first_time_with("modified_at", rules.complete_status).alias("completed_at"),
        F.max(change_at()).alias("last_event_at"),
        F.max(placed("status")).alias("current_status"),
        *[F.max(F.when(F.col(c).isNotNull(), placed(c))).alias(c) for c in LAST_KNOWN])


def merge_summaries(one: DataFrame, other: DataFrame) -> DataFrame:
    """The summary of all changes behind two summaries; changes that both cover count once."""
    latest_columns = ["last_event_at", "current_status", *LAST_KNOWN]
    return one.unionByName(other).groupBy(KEY).agg(
        *[F.min(c).alias(c) for c in FIRST_TIMES], *[F.max(c).alias(c) for c in latest_columns])


def rollup_of(summary: DataFrame) -> DataFrame:
    """One row per application: creation, current status, latest attributes and milestones."""
    values = [F.col(f"{c}.value").alias(c) for c in ["current_status", *LAST_KNOWN]]
    return summary.select(KEY, *FIRST_TIMES, "last_event_at", *values)


def _second_change(log: DataFrame) -> DataFrame:
    numbered = event_progress(log)
    return numbered.filter(F.col("change_number") == 2).select(
        KEY, change_at().alias("second_change_at"))


def milestones(log: DataFrame, merchants: DataFrame | None, rules: OnboardingRules) -> DataFrame:
    """Roll-up plus the ``review_at`` and ``complete_at`` milestones chosen by the rules."""
    roll = rollup_of(application_summary(log, rules))
    if rules.review == "second_event":
        roll = roll.drop("first_review_at").join(
            _second_change(log).withColumnRenamed("second_change_at", "first_review_at"), KEY, "left")
    return with_milestones(roll, merchants, rules)


def with_milestones(roll: DataFrame, merchants: DataFrame | None, rules: OnboardingRules) -> DataFrame:
    """A roll-up, whose ``first_review_at`` follows the rules, with ``review_at`` and ``complete_at``."""
    roll = roll.withColumn("review_at", F.col("first_review_at"))
    if rules.complete == "merchant_created":
        if merchants is None:
            raise ValueError("complete='merchant_created' needs the merchant dimension")
        roll = lookup(roll, merchants, "merchant_account_id", "merchant_account_id",
                      {"merchant_created_at": "complete_at"})
    else:
        roll = roll.withColumn("complete_at", F.col("completed_at"))
    return roll


def onboarding_mart(log: DataFrame, opportunities: DataFrame, merchants: DataFrame,
                    countries: DataFrame, users: DataFrame,
                    rules: OnboardingRules = DEFAULT_RULES) -> DataFrame:
    """The per-application onboarding table (``MART_COLUMNS``)."""
    return mart_rows(milestones(log, merchants, rules), opportunities, merchants, countries, users, rules)


def mart_rows(m: DataFrame, opportunities: DataFrame, merchants: DataFrame, countries: DataFrame, users: DataFrame,
              rules: OnboardingRules = DEFAULT_RULES) -> DataFrame:
    """The onboarding table's rows for applications with their milestones."""
    m = resolve_country(m, countries, "country")
    m = enrich(m, merchants, "merchant_account_id", {"merchant_name": "merchant_name"})
    m = enrich(m, opportunities, "opportunity_id",
               {"sales_rep": "sales_rep_name", "lead_source_bucket": "lead_source_bucket"})
    m = lookup(m, users, "final_reviewer_id", "user_id", {"user_name": "final_reviewer_name"})
    o, c = rules.open_hour, rules.close_hour
    days = business_days_between("created", "complete_at", o, c)
    return m.select(
        KEY,
        F.trunc(F.to_date("created"), "MM").alias("application_created_month"),
        "current_status", "risk_level", "merchant_account_id", "merchant_name",
        F.col("country_iso_name").alias("country_full_name"), "region", "sales_rep_name",
        "lead_source_bucket", "final_reviewer_name",
        business_hours_between("created", "review_at", o, c).alias("hours_to_initial_review"),
        F.when(days != 0, days).alias("days_to_onboard"),
        "last_event_at",
    )


def refresh_merchant_names(mart: DataFrame, merchants: DataFrame) -> DataFrame:
    """Give every mart row its merchant's current name (names are overwritten in place)."""
    cols = mart.columns
    fresh = enrich(mart.drop("merchant_name"), merchants, "merchant_account_id",
                   {"merchant_name": "merchant_name"})
    return fresh.select(*cols)


def renamed_merchants(mart: DataFrame, merchants: DataFrame) -> DataFrame:
    """The mart rows whose merchant now has another name, with that name."""
    now = refresh_merchant_names(mart.withColumn("__before", F.col("merchant_name")), merchants)
    return now.filter(~F.col("merchant_name").eqNullSafe(F.col("__before"))).drop("__before")


def application_change_events(log: DataFrame, rules: OnboardingRules = DEFAULT_RULES) -> DataFrame:
    """One row per distinct change with its number and durations since creation."""
    numbered = event_progress(log)
    created = log.groupBy(KEY).agg(F.min("created_at").alias("created"))
    rows = numbered.join(created, KEY).withColumn("change_at", change_at())
    o, c = rules.open_hour, rules.close_hour
    return rows.select(
        KEY, "change_number", "status", "modified_at", "change_at",
        elapsed("hour", "created", "change_at").alias("hours_since_created"),
        elapsed("day", "created", "change_at").alias("days_since_created"),
        business_hours_between("created", "change_at", o, c).alias("biz_hours_since_created"),
        business_days_between("created", "change_at", o, c).alias("biz_days_since_created"),
    )


def application_durations(log: DataFrame, opportunities: DataFrame,
                          rules: OnboardingRules = DEFAULT_RULES,
                          merchants: DataFrame | None = None) -> DataFrame:
    """Elapsed and business durations: opportunity to application, to review, to completion."""
    m = milestones(log, merchants, rules)
    m = lookup(m, opportunities, "opportunity_id", "opportunity_id", {"created_at": "opportunity_at"})
    o, c = rules.open_hour, rules.close_hour
    m = m.withColumn("business_start", roll_to_business_start("created", o, c))
    opp_biz = business_hours_between("opportunity_at", "business_start", o, c)
    biz_days = business_days_between("created", "complete_at", o, c)
    return m.select(
        KEY,
        elapsed("hour", "opportunity_at", "created").alias("opp_to_app_hours"),
        F.when(opp_biz != 0, opp_biz).alias("opp_to_app_biz_hours"),
        elapsed("hour", "created", "review_at").alias("review_hours"),
        business_hours_between("created", "review_at", o, c).alias("review_biz_hours"),
        elapsed("day", "created", "complete_at").alias("days_to_complete"),
        F.when(biz_days != 0, biz_days).alias("biz_days_to_complete"),
    )


def current_status(log: DataFrame) -> DataFrame:
    """Status of each application's latest change and when it happened."""
    order = change_order(log, key=KEY)
    latest_change = F.max_by(F.struct(F.col("status"), change_at().alias("at")), F.struct(*order))
    return log.groupBy(KEY).agg(latest_change.alias("l")).select(
        KEY, F.col("l.status").alias("current_status"), F.col("l.at").alias("status_at"))


def hours_to_second_change(log: DataFrame, rules: OnboardingRules = DEFAULT_RULES) -> DataFrame:
    """Elapsed and business hours from creation to the second recorded change."""
    created = log.groupBy(KEY).agg(F.min("created_at").alias("created"))
    rows = _second_change(log).join(created, KEY)
    return rows.select(
        KEY, "second_change_at",
        elapsed("hour", "created", "second_change_at").alias("elapsed_hours"),
        business_hours_between("created", "second_change_at", rules.open_hour, rules.close_hour)
        .alias("biz_hours"))


def next_business_start(log: DataFrame, rules: OnboardingRules = DEFAULT_RULES) -> DataFrame:
    """Creation hour if open, else the next opening, and the whole hours waited."""
    created = log.groupBy(KEY).agg(F.min("created_at").alias("created_at"))
    start = roll_to_business_start("created_at", rules.open_hour, rules.close_hour)
    return created.select(KEY, "created_at", start.alias("business_start"),
                          elapsed("hour", "created_at", start).alias("waiting_hours"))


def application_merchants(log: DataFrame, merchants: DataFrame) -> DataFrame:
    """Onboarded applications with their latest merchant and its current name."""
    order = change_order(log, key=KEY)
    m = log.groupBy(KEY).agg(latest_non_null("merchant_account_id", order).alias("merchant_account_id")) \
        .filter(F.col("merchant_account_id").isNotNull())
    return enrich(m, merchants, "merchant_account_id", {"merchant_name": "merchant_name"}) \
        .select(KEY, "merchant_account_id", "merchant_name")


def monthly_onboarded(log: DataFrame) -> DataFrame:
    """Applications and distinct onboarded merchants per application-created month."""
    order = change_order(log, key=KEY)
    apps = log.groupBy(KEY).agg(F.min("created_at").alias("created"),
                                latest_non_null("merchant_account_id", order).alias("merchant_account_id"))
    return apps.groupBy(F.trunc(F.to_date("created"), "MM").alias("application_created_month")).agg(
        F.count(F.lit(1)).alias("applications"),
        F.count_distinct("merchant_account_id").alias("onboarded_merchants"))


def monthly_report(mart: DataFrame, complete_status: str = "Completed") -> DataFrame:
    """Monthly onboarding figures by region, read from the mart."""
    return mart.groupBy("application_created_month", "region").agg(
        F.count(F.lit(1)).alias("applications"),
        F.count_if(F.col("current_status") == complete_status).alias("completed"),
        F.count_distinct("merchant_account_id").alias("onboarded_merchants"),
        F.avg("hours_to_initial_review").alias("avg_hours_to_initial_review"),
        F.avg("days_to_onboard").alias("avg_days_to_onboard"))


def review_breaches(mart: DataFrame, threshold: int) -> DataFrame:
    """Applications whose first review took more than ``threshold`` business hours."""
    return mart.filter(F.col("hours_to_initial_review") > threshold) \
        .select(KEY, "sales_rep_name", "region", "hours_to_initial_review")


def review_breach_report(mart: DataFrame, threshold: int) -> DataFrame:
    """Reviewed and late applications by sales rep and region."""
    hours = F.col("hours_to_initial_review")
    return mart.groupBy("sales_rep_name", "region").agg(
        F.count(F.lit(1)).alias("applications"), F.count(hours).alias("reviewed"),
        F.count_if(hours > threshold).alias("breaches"),
        F.try_divide(F.count_if(hours > threshold), F.count(hours)).alias("breach_share"),
        F.max(hours).alias("longest_hours"))


def status_transitions(log: DataFrame, rules: OnboardingRules = DEFAULT_RULES) -> DataFrame:
    """Moves from each status to the next, with the business hours spent before moving on."""
    hours = business_hours_between("since", "until", rules.open_hour, rules.close_hour)
    return status_stays(log).withColumn("hours", hours).groupBy("status", "next_status").agg(
        F.count(F.lit(1)).alias("stays"), F.count_distinct(KEY).alias("applications"),
        F.avg("hours").alias("avg_biz_hours"), F.max("hours").alias("max_biz_hours"))


def country_resolution(log: DataFrame, countries: DataFrame) -> DataFrame:
    """Every distinct country text in the log with the country it resolves to."""
    values = log.groupBy("country").agg(F.count_distinct(KEY).alias("applications"))
    resolved = resolve_country(values, countries, "country")
    return resolved.select(
        "country", F.col("country_key").isNotNull().alias("matched"), "country_key",
        F.col("country_iso_name").alias("country_full_name"), "region", "risk_level", "applications")


def opportunity_funnel(mart: DataFrame, log: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Per month and lead source of opportunities: how many apply, are reviewed and are onboarded.

    An application belongs to its last known opportunity; several applications of one opportunity count once.
    """
    owner = log.groupBy(KEY).agg(latest_non_null("opportunity_id", change_order(log, key=KEY)).alias("opportunity_id"))
    stages = owner.join(mart, KEY).groupBy("opportunity_id").agg(
        F.max(F.col("hours_to_initial_review").isNotNull()).alias("reviewed"),
        F.max(F.col("merchant_account_id").isNotNull()).alias("onboarded"), F.lit(True).alias("applied"))
    onboarded = F.count_if("onboarded")
    return opportunities.join(stages, "opportunity_id", "left") \
        .groupBy(F.trunc(F.to_date("created_at"), "MM").alias("opportunity_month"), "lead_source_bucket").agg(
            F.count(F.lit(1)).alias("opportunities"), F.count_if("applied").alias("applied"), F.count_if("reviewed").alias("reviewed"),
            onboarded.alias("onboarded"), (onboarded / F.count(F.lit(1))).alias("onboarded_share"))
