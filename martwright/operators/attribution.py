"""Marketing attribution of conversions to the sessions (touches) that led to them.

A touch belongs to its user's earliest conversion at or after the touch's start.
That is an as-of join, found here without a range join: touches and conversions are
unioned per user and scanned in descending time, carrying the most recent
conversion seen (a bucketed ordered scan, so a user with very many sessions is
split over many tasks). Credit models then weight each conversion's touches;
credit sums to 1 per conversion.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.business_time import hour_index
from martwright.operators.sequence import ordered_scan

DAY_MICROS = 86_400_000_000


def assign_touches(touches: DataFrame, conversions: DataFrame) -> DataFrame:
    """Touches ``(user, touch_id, touch_at, channel)`` with the conversion each belongs to.

    Conversions are ``(user, conversion_id, converted_at)``. Returns touches with
    ``conversion_id`` and ``converted_at`` (NULL when no later conversion exists).
    """
    t = touches.filter(F.col("user").isNotNull()).select(
        "user", F.col("touch_at").alias("at"), F.lit(1).alias("kind"), "touch_id", "channel",
        F.lit(None).cast("struct<conversion_id:string,converted_at:timestamp_ntz>").alias("conv"))
    c = conversions.filter(F.col("user").isNotNull()).select(
        "user", F.col("converted_at").alias("at"), F.lit(0).alias("kind"),
        F.lit(None).cast("string").alias("touch_id"), F.lit(None).cast("string").alias("channel"),
        F.struct("conversion_id", "converted_at").alias("conv"))
    both = t.unionByName(c)
    neg = -F.unix_micros(F.col("at").cast("timestamp"))
    # Descending time; at equal times conversions come before touches, so a touch at
    # the very time of a conversion belongs to it. Simultaneous conversions of one
    # user are taken in id order, so a touch gets the greatest of their ids.
    both = both.withColumn("__neg", neg).withColumn(
        "__conv_id", F.when(F.col("conv").isNotNull(), F.col("conv.conversion_id")))
    order = [F.col("__neg"), F.col("kind"), F.col("__conv_id")]
    hour = F.floor(F.col("__neg") / F.lit(3_600_000_000)).cast("bigint")
    scanned = ordered_scan(both, ["user"], order, hour, fill=["conv"])
    out = scanned.filter(F.col("kind") == 1)
    return out.select("user", "touch_id", F.col("at").alias("touch_at"), "channel",
                      F.col("fill_conv.conversion_id").alias("conversion_id"),
                      F.col("fill_conv.converted_at").alias("converted_at"))


def _with_direct(credited: DataFrame, conversions: DataFrame, cols: list[str]) -> DataFrame:
    """Add one 'direct' row with credit 1.0 for conversions without touches."""
    have = credited.select("conversion_id").distinct()
    none = conversions.join(have, "conversion_id", "left_anti").select(
        "conversion_id", "user", "converted_at", F.lit(None).cast("string").alias("touch_id"),
        F.lit("direct").alias("channel"), F.lit(1.0).alias("credit"))
    return credited.select(*none.columns).unionByName(none).select(*cols)


def single_touch(assigned: DataFrame, conversions: DataFrame, model: str) -> DataFrame:
    """First- or last-touch credit: the earliest or latest touch by (touch_at, touch_id)."""
    a = assigned.filter(F.col("conversion_id").isNotNull())
    key = F.struct(F.col("touch_at"), F.col("touch_id"))
    pick = F.min_by if model == "first" else F.max_by
    chosen = a.groupBy("conversion_id").agg(pick(F.struct("touch_id", "channel"), key).alias("p"))
    credited = chosen.join(conversions, "conversion_id").select(
        "conversion_id", "user", "converted_at", F.col("p.touch_id").alias("touch_id"),
        F.col("p.channel").alias("channel"), F.lit(1.0).alias("credit"))
    return _with_direct(credited, conversions,
                        ["conversion_id", "user", "converted_at", "touch_id", "channel", "credit"])


def multi_touch(assigned: DataFrame, conversions: DataFrame, model: str,
                half_life_days: float = 7.0) -> DataFrame:
    """Linear (1/n) or time-decay (2^(-age/half_life), normalised) credit per touch."""
    a = assigned.filter(F.col("conversion_id").isNotNull())
    if model == "linear":
        a = a.withColumn("w", F.lit(1.0))
    else:
        age = (F.unix_micros(F.col("converted_at").cast("timestamp")) -
               F.unix_micros(F.col("touch_at").cast("timestamp"))) / F.lit(float(DAY_MICROS))
        a = a.withColumn("w", F.pow(F.lit(2.0), -age / F.lit(float(half_life_days))))
    totals = a.groupBy("conversion_id").agg(F.sum("w").alias("__total"))
    credited = a.join(totals, "conversion_id").withColumn("credit", F.col("w") / F.col("__total"))
    credited = credited.select("conversion_id", "user", "converted_at", "touch_id", "channel", "credit")
    return _with_direct(credited, conversions,
                        ["conversion_id", "user", "converted_at", "touch_id", "channel", "credit"])


def channel_credits(assigned: DataFrame, conversions: DataFrame, half_life_days: float = 7.0) -> DataFrame:
    """Per channel: conversions it had a touch of, and its credit as first touch, last touch, linear and time decay.

    A conversion without touches counts for ``direct`` with credit 1 in each model, so each model's
    credit sums to the number of conversions.
    """
    micros = lambda c: F.unix_micros(F.col(c).cast("timestamp"))
    weight = F.pow(F.lit(2.0), -(micros("converted_at") - micros("touch_at")) / F.lit(DAY_MICROS * half_life_days))
    touches = assigned.filter("conversion_id is not null").withColumn("w", weight)
    place = F.struct("touch_at", "touch_id")
    totals = touches.groupBy("conversion_id").agg(F.count(F.lit(1)).alias("n"), F.sum("w").alias("total"),
                                                  F.min(place).alias("first"), F.max(place).alias("last"))
    shares = touches.join(totals, "conversion_id").groupBy("conversion_id", "channel").agg(
        F.max((place == F.col("first")).cast("double")).alias("first_touch"),
        F.max((place == F.col("last")).cast("double")).alias("last_touch"),
        F.sum(1 / F.col("n")).alias("linear"), F.sum(F.col("w") / F.col("total")).alias("time_decay"))
    models = ["first_touch", "last_touch", "linear", "time_decay"]
    alone = conversions.join(totals, "conversion_id", "left_anti").select(
        "conversion_id", F.lit("direct").alias("channel"), *(F.lit(1.0).alias(c) for c in models))
    return shares.unionByName(alone).groupBy("channel").agg(F.count(F.lit(1)).alias("conversions"),
                                                            *(F.sum(c).alias(c) for c in models))


def conversion_paths(assigned: DataFrame, conversions: DataFrame) -> DataFrame:
    """Per path of channels: its conversions, their touches and the mean days from first touch to conversion.

    A channel that follows itself is named once; those repeats are dropped before a conversion's path is
    put together, so a path is no longer than its text. A conversion without touches has the path ``direct``.
    """
    touches = assigned.filter("conversion_id is not null")
    order = [F.col("touch_at"), F.col("touch_id")]
    steps = ordered_scan(touches, ["conversion_id"], order, hour_index("touch_at"), lag=["channel"]) \
        .filter("prev_channel is null or prev_channel != channel")
    paths = steps.groupBy("conversion_id").agg(F.array_join(
        F.transform(F.array_sort(F.collect_list(F.struct(*order, "channel"))), lambda t: t["channel"]), " > ").alias("path"))
    spans = touches.groupBy("conversion_id").agg(F.count(F.lit(1)).alias("touches"), F.min("touch_at").alias("first"))
    days = (F.unix_micros(F.col("converted_at").cast("timestamp")) - F.unix_micros(F.col("first").cast("timestamp"))) / DAY_MICROS
    return conversions.join(spans, "conversion_id", "left").join(paths, "conversion_id", "left") \
        .groupBy(F.coalesce("path", F.lit("direct")).alias("path")).agg(
            F.count(F.lit(1)).alias("conversions"), F.coalesce(F.sum("touches"), F.lit(0)).cast("bigint").alias("touches"),
            F.avg(days).alias("avg_days_to_convert"))


def experiment_results(exposures: DataFrame, conversions: DataFrame) -> DataFrame:
    """Per experiment and variant: visitors, how many convert, and the z-score against the other variants together.

    A visitor belongs to the variant of their first exposure (``experiment``, ``variant``, ``visitor``, ``event_time``,
    ``event_id``, ``entity_index``) and converts by any conversion from then on.
    """
    at = F.struct("event_time", "event_id", "entity_index")
    visitors = exposures.groupBy("experiment", "visitor").agg(
        F.min_by("variant", at).alias("variant"), F.min("event_time").alias("since"),
        (F.min("variant") != F.max("variant")).alias("switched"))
    last = conversions.filter("user is not null").groupBy(F.col("user").alias("visitor")).agg(F.max("converted_at").alias("last"))
    counts = visitors.join(last, "visitor", "left").groupBy("experiment", "variant").agg(
        F.count(F.lit(1)).alias("visitors"), F.count_if("switched").alias("switched"),
        F.count_if(F.col("last") >= F.col("since")).alias("converted"))
    n, hits = F.col("visitors"), F.col("converted")
    totals = counts.groupBy("experiment").agg(F.sum("visitors").alias("all"), F.sum("converted").alias("all_converted"))
    others, rate = F.col("all") - n, F.col("all_converted") / F.col("all")
    spread = F.sqrt(rate * (1 - rate) * (1 / n + F.try_divide(F.lit(1.0), others)))
    score = F.try_divide(hits / n - F.try_divide(F.col("all_converted") - hits, others), spread)
    return counts.join(totals, "experiment").select(
        "experiment", "variant", "visitors", "switched", "converted", (hits / n).alias("conversion_rate"), score.alias("z_score"))


def markov_removal_effects(spark: SparkSession, assigned: DataFrame, conversions: DataFrame,
                           touches: DataFrame) -> DataFrame:
    """Channel credit from removal effects of a first-order Markov chain over channel paths.

    Paths: the touches of each conversion in time order end in 'conversion'; touches
    not followed by a conversion end in 'null'. Transition counts between states
    (start, channels, conversion, null) are aggregated on the cluster; the chain has
    one state per channel, so solving it (absorbing probabilities with and without each
    channel) happens on the driver over a matrix whose size is the number of channels
    squared, not the data. Credit shares sum to the number of conversions.
    """
    path_key = F.coalesce(F.col("conversion_id"), F.concat(F.lit("open:"), F.col("user")))
    steps = assigned.withColumn("__path", path_key)
    order = [F.col("touch_at"), F.col("touch_id")]
    scanned = ordered_scan(steps, ["__path"], order, hour_index("touch_at"), lag=["channel"])
    trans = scanned.select(F.coalesce(F.col("prev_channel"), F.lit("(start)")).alias("src"),
                           F.col("channel").alias("dst"))
    last = steps.groupBy("__path").agg(F.max_by("channel", F.struct(*order)).alias("src"),
                                       F.max(F.col("conversion_id").isNotNull()).alias("conv"))
    ends = last.select("src", F.when(F.col("conv"), "(conversion)").otherwise("(null)").alias("dst"))
    counts = trans.unionByName(ends).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    rows = [tuple(r) for r in counts.collect()]
    total_conv = conversions.count()
    # conversions without a touch came directly
    untouched = total_conv - steps.select("conversion_id").filter("conversion_id is not null").distinct().count()
    if untouched:
        rows += [("(start)", "direct", untouched), ("direct", "(conversion)", untouched)]
    special = {"(start)", "(conversion)", "(null)"}
    channels = sorted(({r[0] for r in rows} | {r[1] for r in rows}) - special)
    states = ["(start)"] + channels + ["(conversion)", "(null)"]
    idx = {s: i for i, s in enumerate(states)}
    m = np.zeros((len(states), len(states)))
    for src, dst, n in rows:
        m[idx[src], idx[dst]] += n
    sums = m.sum(axis=1, keepdims=True)
    p = np.divide(m, sums, out=np.zeros_like(m), where=sums > 0)

    def conversion_probability(removed: str | None) -> float:
        q = p.copy()
        if removed is not None:
            k = idx[removed]
            q[:, idx["(null)"]] += q[:, k]
            q[:, k] = 0.0
            q[k, :] = 0.0
        transient = [idx["(start)"]] + [idx[c] for c in channels if c != removed]
        qt = q[np.ix_(transient, transient)]
        r = q[np.ix_(transient, [idx["(conversion)"]])]
        b = np.linalg.solve(np.eye(len(transient)) - qt, r)
        return float(b[0, 0])

    base = conversion_probability(None) if channels else 0.0
    effects = {c: (1.0 - conversion_probability(c) / base) if base > 0 else 0.0 for c in channels}
    total_effect = sum(effects.values())
    out = [(c, float(effects[c]), float(effects[c] / total_effect) if total_effect > 0 else 0.0,
            float(total_conv * effects[c] / total_effect) if total_effect > 0 else 0.0)
           for c in channels]
    if not math.isfinite(base):
        raise ValueError("transition matrix is singular")
    return spark.createDataFrame(out, "channel string, removal_effect double, share double, conversions double")
