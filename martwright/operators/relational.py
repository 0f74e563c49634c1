"""General relational operators: distinct counts, shares, runs, tagged records, unions, top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.business_time import epoch_millis_to_ts
from martwright.operators.sequence import block_of, ordered_scan, width_for_rows


def distinct_count_by(df: DataFrame, keys: Sequence[str], col: str, name: str) -> DataFrame:
    """Distinct non-NULL values of ``col`` per key."""
    return df.groupBy(*keys).agg(F.count_distinct(col).alias(name))


def sorted_report(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The result ordered ascending by ``keys``."""
    return df.orderBy(*keys)


def segment_share(df: DataFrame, key: str, id_col: str, predicate: Column,
                  keep_zero: bool = True) -> DataFrame:
    """Per key: distinct ids, distinct ids with a row matching ``predicate``, and their ratio.

    One conditional aggregation; keys without matches get 0.0 unless ``keep_zero`` is False.
    """
    out = df.groupBy(key).agg(
        F.count_distinct(id_col).alias("total"),
        F.count_distinct(F.when(F.coalesce(predicate, F.lit(False)), F.col(id_col))).alias("matching"))
    out = out.withColumn("share", F.try_divide(F.col("matching").cast("double"), F.col("total")))
    if not keep_zero:
        out = out.filter(F.col("matching") > 0)
    return out


def consecutive_runs(df: DataFrame, value_col: str, order_col: str, n: int = 3,
                     partition: Sequence[str] = (), block_width: int | None = None) -> DataFrame:
    """Values occurring at least ``n`` times in a row along ``order_col`` (per partition).

    A run is a maximal stretch of consecutive rows with equal value; a NULL value breaks
    runs. Returns ``(partition..., value, longest_run, runs)`` where ``runs`` counts the
    runs of length ``n`` or more. Runs are found by two bucketed ordered scans (previous
    value, then a running count of run starts), so neither one global sequence nor a hot
    partition is ever processed by a single task. Without ``block_width`` the blocks are as
    wide as about a million rows need, so sparse ids don't make a block for every row.
    """
    keys = list(partition)
    order = [F.col(order_col)]
    bucket = block_of(order_col, block_width or width_for_rows(df, order_col))
    rows = df.select(*keys, order_col, value_col)
    with_prev = ordered_scan(rows, keys, order, bucket, lag=[value_col])
    v, prev = F.col(value_col), F.col(f"prev_{value_col}")
    starts = with_prev.withColumn(
        "__start", F.when(v.isNull() | prev.isNull() | (prev != v), F.lit(1)).otherwise(F.lit(0)))
    numbered = ordered_scan(starts.drop(f"prev_{value_col}"), keys, order, bucket, total=["__start"])
    runs = (numbered.filter(v.isNotNull())
            .groupBy(*keys, "cum___start")
            .agg(F.first(value_col).alias(value_col), F.count(F.lit(1)).alias("__len")))
    return (runs.filter(F.col("__len") >= n)
            .groupBy(*keys, value_col)
            .agg(F.max("__len").alias("longest_run"), F.count(F.lit(1)).alias("runs")))


def tagged_records(records: DataFrame, tags: DataFrame, tag: str, record_key: str = "id",
                   tag_key: str = "conversation_id", tag_col: str = "tag") -> DataFrame:
    """Records with at least one tag row equal to ``tag`` (exact), each once."""
    wanted = tags.filter(F.col(tag_col) == F.lit(tag)).select(F.col(tag_key).alias("__k"))
    return records.join(wanted, records[record_key] == wanted["__k"], "left_semi")


def union_sources(*frames: DataFrame) -> DataFrame:
    """Bag union of frames conformed to one schema (by column name)."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def interest_signals(contacts: DataFrame, conversations: DataFrame, tags: DataFrame, tag: str,
                     interest_col: str = "portfolio_interest") -> DataFrame:
    """Interest from a form field in epoch milliseconds and from tagged conversations, in one list."""
    form = contacts.filter(F.col(interest_col).isNotNull()).select(
        F.lit("form").alias("source"), F.col("email"),
        epoch_millis_to_ts(interest_col).alias("expressed_interest_at"))
    support = tagged_records(conversations, tags, tag).select(
        F.lit("support").alias("source"), F.col("email"), F.col("created_at").alias("expressed_interest_at"))
    return union_sources(form, support)


def first_interest(signals: DataFrame) -> DataFrame:
    """Earliest signal per email as stored (NULL is one group)."""
    return signals.groupBy("email").agg(F.min("expressed_interest_at").alias("expressed_interest_at"))


def top_k(df: DataFrame, keys: Sequence[str], measure: str, k: int) -> DataFrame:
    """The ``k`` rows with the largest ``measure``, ties broken by ``keys`` ascending, with rank 1..k.

    ``limit`` after a global sort becomes a per-partition top-k followed by a merge of
    at most ``k`` rows per partition, so no task sorts the whole input.
    """
    ordered = df.orderBy(F.col(measure).desc(), *[F.col(c).asc() for c in keys]).limit(k)
    from pyspark.sql import Window
    w = Window.orderBy(F.col(measure).desc(), *[F.col(c).asc() for c in keys])
    return ordered.withColumn("rank", F.row_number().over(w).cast("int"))
