"""Generic change-log operators: ordering, latest values, numbering, keys and conflicts.

A change log holds one row per change of an entity. Changes are ordered by
``coalesce(modified_at, created_at)``, the creation row (NULL ``modified_at``) first,
then ``status``; remaining columns break any further tie so results are deterministic.
"Latest" values are taken with ``max_by`` over that ordering inside one grouped
aggregation, which Spark combines map-side, so an entity with very many changes is
never gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.keys import as_text, surrogate_key
from martwright.operators.sequence import ordered_scan


def change_at(modified="modified_at", created="created_at") -> Column:
    return F.coalesce(F.col(modified), F.col(created))


def change_order(df: DataFrame, modified="modified_at", created="created_at",
                 status="status", key: str | None = None) -> list[Column]:
    """The change ordering as a list of ascending sort columns."""
    first = [change_at(modified, created), F.col(modified).isNotNull(), F.col(status)]
    named = {modified, created, status} | ({key} if key else set())
    rest = [F.col(c) for c in df.columns if c not in named] + [F.col(created)]
    return first + rest


def latest_non_null(col: str | Column, order: list[Column]) -> Column:
    """Value of ``col`` on the latest change where it is not NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.max_by(c, F.when(c.isNotNull(), F.struct(*order)))


def first_time_with(value_col: str, status_value: str, status="status") -> Column:
    """Earliest ``value_col`` among changes whose status equals ``status_value`` exactly."""
    return F.min(F.when(F.col(status) == F.lit(status_value), F.col(value_col)))


def event_progress(log: DataFrame, key: str = "application_id", modified="modified_at",
                   created="created_at", status="status", number_col="change_number") -> DataFrame:
    """Number each entity's distinct changes from 1 in change order.

    Uses the bucketed ordered scan with a monthly bucket of the change time, so a
    hot entity is numbered by many tasks.
    """
    rows = log.distinct()
    order = change_order(rows, modified, created, status, key)
    bucket = F.year(change_at(modified, created)) * 12 + F.month(change_at(modified, created))
    scanned = ordered_scan(rows.withColumn("__one", F.lit(1)), [key], order, bucket, total=["__one"])
    return scanned.withColumn(number_col, F.col("cum___one").cast("int")).drop("__one", "cum___one")


def _month(ts: Column) -> Column:
    return F.year(ts) * 12 + F.month(ts)


def status_stays(log: DataFrame, key: str = "application_id") -> DataFrame:
    """Each stretch of consecutive changes with one status: ``status``, ``since``, ``next_status``, ``until``.

    ``next_status`` and ``until`` are NULL for the stay an entity is still in.
    """
    changes = log.select(key, change_at().alias("since"), F.col("modified_at").isNotNull().alias("__changed"),
                         "status").distinct().withColumnRenamed("__changed", "changed")
    order = [F.col("since"), F.col("changed"), F.col("status")]
    starts = ordered_scan(changes, [key], order, _month(F.col("since")), lag=["status"]) \
        .filter(F.col("prev_status").isNull() | (F.col("prev_status") != F.col("status"))).drop("prev_status")
    moves = ordered_scan(starts, [key], order, _month(F.col("since")), lag=["status", "since"]) \
        .filter(F.col("prev_status").isNotNull()) \
        .select(key, F.col("prev_status").alias("status"), F.col("prev_since").alias("since"),
                F.col("status").alias("next_status"), F.col("since").alias("until"))
    still = starts.groupBy(key).agg(F.max_by(F.struct("status", "since"), F.struct(*order)).alias("l")) \
        .select(key, "l.*", F.lit(None).cast("string").alias("next_status"),
                F.lit(None).cast("timestamp_ntz").alias("until"))
    return moves.unionByName(still)


def status_daily(log: DataFrame, key: str = "application_id") -> DataFrame:
    """Entities in each status at the end of every day, and those that had another status the day before.

    A change of status adds one to its status from that day and takes one from the status before; the
    running sum of these per status is the count, so no entity is repeated for each day it waits.
    """
    order = F.struct(change_at(), F.col("modified_at").isNotNull(), F.col("status"))
    daily = log.groupBy(key, F.to_date(change_at()).alias("day")).agg(F.max_by("status", order).alias("status"))
    moved = ordered_scan(daily, [key], [F.col("day")], _month(F.col("day")), lag=["status"]) \
        .filter(F.col("prev_status").isNull() | (F.col("prev_status") != F.col("status")))
    one, none = F.lit(1), F.lit(0)
    steps = moved.select("day", F.explode(F.array(
        F.struct(F.col("status").alias("status"), one.alias("step"), one.alias("entered")),
        F.struct(F.col("prev_status").alias("status"), F.lit(-1).alias("step"), none.alias("entered")))).alias("s")) \
        .select("day", "s.*").filter(F.col("status").isNotNull()) \
        .groupBy("status", "day").agg(F.sum("step").alias("step"), F.sum("entered").alias("entered"))
    last_day = log.agg(F.max(F.to_date(change_at())).alias("d")).scalar()
    by_day = Window.partitionBy("status").orderBy("day")  # one row per status and day
    spans = steps.withColumn("applications", F.sum("step").over(by_day)) \
        .withColumn("until", F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), last_day)) \
        .filter("applications > 0")
    return spans.select(F.explode(F.sequence("day", "until")).alias("on"), "day", "status", "applications", "entered") \
        .select(F.col("on").alias("day"), "status", "applications",
                F.when(F.col("on") == F.col("day"), F.col("entered")).otherwise(0).cast("bigint").alias("entered"))


def change_keys(log: DataFrame, key: str = "application_id", modified="modified_at") -> DataFrame:
    """Surrogate key per (key, modified_at) with row and distinct-row counts."""
    types = dict((f.name, f.dataType) for f in log.schema.fields)
    whole = F.struct(*[F.col(c) for c in log.columns])
    return (log.groupBy(key, modified)
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(whole).alias("distinct_rows"))
            .select(key, modified,
                    surrogate_key(F.col(key), F.col(modified), types=[types[key], types[modified]])
                    .alias("change_key"),
                    "rows", "distinct_rows"))


def change_conflicts(log: DataFrame, key: str = "application_id", modified="modified_at",
                     status="status") -> DataFrame:
    """(key, modified_at) pairs recorded with two or more distinct rows."""
    whole = F.struct(*[F.col(c) for c in log.columns])
    return (log.groupBy(key, modified)
            .agg(F.count_distinct(whole).alias("distinct_rows"),
                 F.array_sort(F.collect_set(F.col(status))).alias("statuses"))
            .filter(F.col("distinct_rows") >= 2))


def conflicting_rows(log: DataFrame, conflicts: DataFrame, key: str = "application_id",
                     modified="modified_at") -> DataFrame:
    """The distinct log rows behind each conflict, for a quarantine table."""
    pairs = conflicts.select(key, modified)
    return log.distinct().join(pairs, on=[log[key].eqNullSafe(pairs[key]) &
                                          log[modified].eqNullSafe(pairs[modified])],
                               how="left_semi")


def text_profile(df: DataFrame) -> DataFrame:
    """Per column: rows, NULLs, distinct non-NULL values and the least and greatest value as text."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for f in df.schema.fields:
        c = F.col(f.name)
        aggs += [F.count(c).alias(f"n_{f.name}"), F.count_distinct(c).alias(f"d_{f.name}"),
                 F.min(c).alias(f"lo_{f.name}"), F.max(c).alias(f"hi_{f.name}")]
    one = df.agg(*aggs)
    stacked = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"),
                 F.col("__rows").alias("rows"),
                 (F.col("__rows") - F.col(f"n_{f.name}")).alias("nulls"),
                 F.col(f"d_{f.name}").alias("distinct_values"),
                 as_text(F.col(f"lo_{f.name}"), f.dataType).alias("min_value"),
                 as_text(F.col(f"hi_{f.name}"), f.dataType).alias("max_value"))
        for f in df.schema.fields])
    return one.select(F.inline(stacked))
