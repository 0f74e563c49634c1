"""Data-quality checks: key tests, freshness, rule suites with stored results, profiles.

Every check is an aggregation that returns result rows; nothing is collected except
single summary rows. Stored results are parquet partitioned by run, so a re-run of
the same run name replaces only its own partition.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.times import wall_time

KEY_TEST_SCHEMA = "table_name string, column_name string, test string, failing bigint, passed boolean"


def check_unique(df: DataFrame, cols: list[str]) -> DataFrame:
    """Non-NULL keys that occur more than once, with how often."""
    keyed = df.filter(F.coalesce(*[F.col(c).isNotNull() for c in cols]) if len(cols) == 1
                      else F.greatest(*[F.col(c).isNotNull() for c in cols]))
    return keyed.groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences")).filter("occurrences > 1")


def check_not_null(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows with a NULL in any key column."""
    cond = None
    for c in cols:
        cond = F.col(c).isNull() if cond is None else cond | F.col(c).isNull()
    return df.filter(cond)


def key_tests(df: DataFrame, table_name: str, col: str) -> DataFrame:
    """The unique and not_null tests of one key column as two result rows."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    summary = counts.agg(
        F.coalesce(F.count_if(F.col(col).isNotNull() & (F.col("n") > 1)), F.lit(0)).cast("bigint").alias("u"),
        F.coalesce(F.sum(F.when(F.col(col).isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("nn"))
    rows = F.array(
        F.struct(F.lit("unique").alias("test"), F.col("u").alias("failing")),
        F.struct(F.lit("not_null").alias("test"), F.col("nn").alias("failing")))
    return summary.select(F.inline(rows)).select(
        F.lit(table_name).alias("table_name"), F.lit(col).alias("column_name"), "test", "failing",
        (F.col("failing") == 0).alias("passed"))


def assert_key(df: DataFrame, table_name: str, col: str) -> None:
    """Fail the run when ``col`` is NULL or repeated in ``df``."""
    bad = key_tests(df, table_name, col).filter(~F.col("passed")).collect()
    if bad:
        detail = ", ".join(f"{r.test}: {r.failing}" for r in bad)
        raise ValueError(f"key {table_name}.{col} failed ({detail})")


def freshness(tables: dict[str, tuple[DataFrame, str]], as_of: datetime,
              warn_after_seconds: int = 6 * 3600) -> DataFrame:
    """Per table: newest load time, its age at ``as_of`` in whole seconds, and pass or warn."""
    parts = []
    for name, (df, col) in tables.items():
        parts.append(df.agg(F.max(F.col(col)).alias("newest")).select(F.lit(name).alias("table_name"), "newest"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    as_of_col = wall_time(as_of)
    micros = F.unix_micros(as_of_col.cast("timestamp")) - F.unix_micros(F.col("newest").cast("timestamp"))
    age = F.floor(micros / F.lit(1_000_000)).cast("bigint")
    return out.select(
        "table_name", "newest", age.alias("age_seconds"),
        F.when(micros <= warn_after_seconds * 1_000_000, F.lit("pass"))
        .otherwise(F.lit("warn")).alias("status"))


def session_index_check(events: DataFrame, device="domain_userid", session="domain_sessionid",
                        index="domain_sessionidx") -> DataFrame:
    """Devices whose client session counter disagrees with the sessions seen."""
    per = events.filter(F.col(device).isNotNull()).groupBy(device).agg(
        F.count_distinct(session).alias("sessions"), F.max(index).alias("max_index"))
    return per.filter(F.col("max_index").isNull() | (F.col("sessions") != F.col("max_index")))


@dataclass(frozen=True)
class Rule:
    """One expectation on a batch.

    kind: 'not_null', 'unique', 'in_set' (params: values), 'between' (params: lo, hi),
    'matches' (params: pattern), 'row_count_between' (params: lo, hi).
    tier: 'warning' or 'failure'.
    """
    name: str
    kind: str
    column: str | None = None
    tier: str = "failure"
    params: dict = field(default_factory=dict)


def _outside(value: Column, rule: Rule) -> Column:
    """Whether a value is below ``lo`` or above ``hi``; a missing bound is open."""
    return F.coalesce((value < F.lit(rule.params.get("lo"))) | (value > F.lit(rule.params.get("hi"))),
                      value < F.lit(rule.params.get("lo")), value > F.lit(rule.params.get("hi")), F.lit(False))


def _violation(rule: Rule) -> Column:
    c = F.col(rule.column)
    if rule.kind == "not_null":
        return c.isNull()
    if rule.kind == "in_set":
        return c.isNotNull() & ~c.isin(list(rule.params["values"]))
    if rule.kind == "between":
        return c.isNotNull() & _outside(c, rule)
    if rule.kind == "matches":
        return c.isNotNull() & ~c.rlike(rule.params["pattern"])
    raise ValueError(f"not a row rule: {rule.kind}")


def validate_batch(df: DataFrame, table_name: str, rules: list[Rule]) -> DataFrame:
    """Evaluate rules over one batch: one aggregate for row rules, one per unique rule."""
    row_rules = [r for r in rules if r.kind not in ("unique", "row_count_between")]
    aggs = [F.count(F.lit(1)).alias("__n")] + [
        F.count_if(_violation(r)).alias(f"__v{i}") for i, r in enumerate(row_rules)]
    summary = df.agg(*aggs)
    structs = [F.struct(F.lit(r.name).alias("rule"), F.lit(r.kind).alias("kind"),
                        F.lit(r.column).cast("string").alias("column_name"), F.lit(r.tier).alias("tier"),
                        F.col("__n").alias("element_count"), F.col(f"__v{i}").alias("unexpected"))
               for i, r in enumerate(row_rules)]
    for r in rules:
        if r.kind == "row_count_between":
            bad = _outside(F.col("__n"), r)
            structs.append(F.struct(F.lit(r.name).alias("rule"), F.lit(r.kind).alias("kind"),
                                    F.lit(None).cast("string").alias("column_name"), F.lit(r.tier).alias("tier"),
                                    F.col("__n").alias("element_count"),
                                    F.when(bad, F.col("__n")).otherwise(F.lit(0)).cast("bigint").alias("unexpected")))
    parts = []
    if structs:
        parts.append(summary.select(F.inline(F.array(*structs))))
    for r in rules:
        if r.kind == "unique":
            dup = key_tests(df, table_name, r.column).filter(F.col("test") == "unique")
            n = df.agg(F.count(F.lit(1)).alias("element_count"))
            parts.append(dup.crossJoin(n).select(
                F.lit(r.name).alias("rule"), F.lit(r.kind).alias("kind"),
                F.lit(r.column).alias("column_name"), F.lit(r.tier).alias("tier"),
                "element_count", F.col("failing").alias("unexpected")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("table_name", F.lit(table_name))


def validate_suite(batches: dict[str, DataFrame], suite: dict[str, list[Rule]], run_name: str,
                   run_time: datetime) -> DataFrame:
    """Run each table's rules over its batch; one result row per rule and batch."""
    parts = [validate_batch(batches[t], t, rules) for t, rules in suite.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    success = F.col("unexpected") == 0
    return out.select(
        F.lit(run_name).alias("run_name"), wall_time(run_time).alias("run_time"),
        "table_name", "rule", "kind", "column_name", "tier", "element_count", "unexpected",
        success.alias("success"),
        F.when(success, "pass").when(F.col("tier") == "warning", "warn").otherwise("fail").alias("status"))


def store_validation_results(results: DataFrame, path: str) -> DataFrame:
    """Append results partitioned by run name and time; repeating one run replaces its own rows only."""
    (results.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_name", "run_time").parquet(path))
    return results.sparkSession.read.schema(results.schema).parquet(path)


def quality_report(results: DataFrame) -> DataFrame:
    """Pass, warn and fail counts by run and table."""
    return results.groupBy("run_name", "run_time", "table_name").agg(
        F.count(F.lit(1)).alias("rules"),
        F.count_if(F.col("status") == "pass").alias("passed"),
        F.count_if(F.col("status") == "warn").alias("warned"),
        F.count_if(F.col("status") == "fail").alias("failed"))


def load_metrics(batches: DataFrame, run: str) -> DataFrame:
    """Per run: its row count and each column's share of NULLs, as rows ``metric`` and ``value``."""
    cols = [c for c in batches.columns if c != run]
    rows = F.count(F.lit(1)).cast("double")
    wide = batches.groupBy(run).agg(rows.alias("row_count"),
                                    *[(F.count_if(F.col(c).isNull()) / rows).alias(f"null_share:{c}") for c in cols])
    return wide.unpivot([run], ["row_count", *[f"`null_share:{c}`" for c in cols]], "metric", "value")


def store_load_metrics(metrics: DataFrame, run: str, path: str) -> DataFrame:
    """Store metrics by run and return those of all runs; validating a run again replaces its own rows."""
    (metrics.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(run).parquet(path))
    return metrics.sparkSession.read.schema(metrics.schema).parquet(path)


def compare_with_last_run(stored: DataFrame, run: str) -> DataFrame:
    """Each stored metric with its value in the run before as ``threshold``, and the resulting ``status``.

    Fewer rows than before warn and fewer than half fail; a higher share of NULLs warns and more than
    twice the share fails. The first run passes.
    """
    value, threshold = F.col("value"), F.col("threshold")
    before = F.lag("value").over(Window.partitionBy("metric").orderBy(run))  # one row per run
    count = F.col("metric") == "row_count"
    fails = F.when(count, value < threshold / 2).otherwise(value > threshold * 2)
    warns = F.when(count, value < threshold).otherwise(value > threshold)
    return stored.withColumn("threshold", before).select(
        run, "metric", "value", "threshold", F.when(fails, "failure").when(warns, "warning").otherwise("pass").alias("status"))


def daily_counts(events: DataFrame, day: Column, name: str) -> DataFrame:
    """Rows for each ``day`` and value of ``name``, from the value's first day to the last day of all, 0 included."""
    counts = events.groupBy(day.alias("day"), name).agg(F.count(F.lit(1)).alias("events"))
    last = counts.agg(F.max("day").alias("last"))  # one row
    days = counts.groupBy(name).agg(F.min("day").alias("first")).crossJoin(F.broadcast(last)) \
        .select(name, F.explode(F.sequence("first", "last")).alias("day"))
    return days.join(counts, ["day", name], "left").select("day", name, F.coalesce("events", F.lit(0)).cast("bigint").alias("events"))


def volume_alerts(stored: DataFrame, name: str, weeks: int = 4) -> DataFrame:
    """Stored daily counts against the mean of those of the same weekday in the ``weeks`` before.

    None where some are expected is a failure; below half or above twice as many is a warning. A count
    without earlier ones passes.
    """
    before = stored.select(F.explode(F.array(*[F.date_add("day", 7 * w) for w in range(1, weeks + 1)])).alias("day"), name,
                           F.col("events").alias("earlier"))
    expected = before.groupBy("day", name).agg(F.avg("earlier").alias("expected"))
    n, usual = F.col("events"), F.col("expected")
    status = F.when((n == 0) & (usual > 0), "failure").when((n < usual / 2) | (n > usual * 2), "warning").otherwise("pass")
    return stored.join(expected, ["day", name], "left").select("day", name, "events", "expected", status.alias("status"))


@dataclass(frozen=True)
class Stored:
    """A rule's bound taken from a metric that an earlier run stored, times ``factor``."""

    metric: str
    factor: float = 1.0


def bind_stored_bounds(rules: list[Rule], metrics: DataFrame, run: str, before: object) -> list[Rule]:
    """The rules with each ``Stored`` parameter replaced by its metric's value in the last run before ``before``.

    ``metrics`` has the rows ``metric`` and ``value`` of each ``run``. A metric that no earlier run stored leaves its
    bound open. Only the values that rules name are collected.
    """
    named = {p.metric for r in rules for p in r.params.values() if isinstance(p, Stored)}
    last = metrics.filter(F.col("metric").isin(list(named)) & (F.col(run) < F.lit(before))) \
        .groupBy("metric").agg(F.max_by("value", run)).collect() if named else []
    values = dict(tuple(r) for r in last)

    def bound(p: object) -> object:
        if not isinstance(p, Stored):
            return p
        return values[p.metric] * p.factor if values.get(p.metric) is not None else None
    return [replace(r, params={k: bound(p) for k, p in r.params.items()}) for r in rules]
