"""Ordered scans that survive hot keys.

Per-key sequence logic (previous value, last non-NULL value, running counts) is
naturally a window ``partitionBy(key).orderBy(...)``, but such a window puts every row
of a key in one task: a shared device or a single global sequence would then be one
task over a large share of the data. ``ordered_scan`` instead partitions by
``(key, bucket)``, where the bucket is a coarse, order-preserving function of the
ordering (an hour of event time, a block of reading ids):

1. a window inside each ``(key, bucket)`` computes the local lag, fill, sum and max;
2. one aggregate row per ``(key, bucket)`` keeps the bucket's last row, last non-NULL
   values, total and maximum; a window over these small rows (one per bucket) carries
   them forward from earlier buckets;
3. the carries are joined back on ``(key, bucket)`` and combined with the local values.

The fact rows are shuffled once, on ``(key, bucket)``; the join back reuses that
partitioning and the per-bucket rows are small. The bucket column must never
decrease along the ordering.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_B = "__scan_bucket"


def _cols(xs) -> list[Column]:
    return [F.col(x) if isinstance(x, str) else x for x in xs]


def ordered_scan(df: DataFrame, keys: Sequence[str], order: Sequence, bucket: Column, *,
                 lag: Sequence[str] = (), fill: Sequence[str] = (),
                 total: Sequence[str] = (), peak: Sequence[str] = ()) -> DataFrame:
    """Add scan columns computed per key along ``order`` (ascending, a total order).

    * ``prev_<c>`` for ``c`` in ``lag``: the value on the previous row (NULL on the first);
    * ``fill_<c>`` for ``fill``: the last non-NULL value at or before the row;
    * ``cum_<c>`` for ``total``: the running sum including the row;
    * ``peak_<c>`` for ``peak``: the running maximum including the row.
    """
    keys = list(keys)
    order_cols = _cols(order)
    data = df.withColumn(_B, bucket)
    local = Window.partitionBy(*keys, _B).orderBy(*order_cols)
    upto = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    order_key = F.struct(*order_cols)

    scanned = data
    if lag:
        scanned = scanned.withColumn("__lag", F.lag(F.struct(*[F.col(c) for c in lag])).over(local))
    for c in fill:
        scanned = scanned.withColumn(f"__fill_{c}", F.last(F.col(c), ignorenulls=True).over(upto))
    for c in total:
        scanned = scanned.withColumn(f"__cum_{c}", F.sum(F.col(c)).over(upto))
    for c in peak:
        scanned = scanned.withColumn(f"__peak_{c}", F.max(F.col(c)).over(upto))

    aggs = []
    if lag:
        aggs.append(F.max_by(F.struct(*[F.col(c) for c in lag]), order_key).alias("__last"))
    for c in fill:
        aggs.append(F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order_key)).alias(f"__lastnn_{c}"))
    for c in total:
        aggs.append(F.sum(F.col(c)).alias(f"__sum_{c}"))
    for c in peak:
        aggs.append(F.max(F.col(c)).alias(f"__max_{c}"))
    summary = data.groupBy(*keys, _B).agg(*aggs)

    across = Window.partitionBy(*keys).orderBy(_B)
    before = across.rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = [*keys, _B]
    if lag:
        summary = summary.withColumn("__carry_last", F.lag("__last").over(across))
        carry_cols.append("__carry_last")
    for c in fill:
        summary = summary.withColumn(f"__carry_fill_{c}",
                                     F.last(f"__lastnn_{c}", ignorenulls=True).over(before))
        carry_cols.append(f"__carry_fill_{c}")
    for c in total:
        summary = summary.withColumn(f"__carry_sum_{c}", F.sum(f"__sum_{c}").over(before))
        carry_cols.append(f"__carry_sum_{c}")
    for c in peak:
        summary = summary.withColumn(f"__carry_max_{c}", F.max(f"__max_{c}").over(before))
        carry_cols.append(f"__carry_max_{c}")

    joined = scanned.join(summary.select(*carry_cols), on=[*keys, _B], how="left")
    out = joined
    if lag:
        prev = F.coalesce(F.col("__lag"), F.col("__carry_last"))
        for c in lag:
            out = out.withColumn(f"prev_{c}", prev[c])
    for c in fill:
        out = out.withColumn(f"fill_{c}", F.coalesce(F.col(f"__fill_{c}"), F.col(f"__carry_fill_{c}")))
    for c in total:
        local_sum, carry = F.col(f"__cum_{c}"), F.col(f"__carry_sum_{c}")
        zero = F.lit(0).cast("bigint")
        out = out.withColumn(f"cum_{c}", F.when(local_sum.isNull() & carry.isNull(), F.lit(None))
                             .otherwise(F.coalesce(local_sum, zero) + F.coalesce(carry, zero)))
    for c in peak:
        out = out.withColumn(f"peak_{c}", F.greatest(F.col(f"__peak_{c}"), F.col(f"__carry_max_{c}")))
    return out.drop(*[c for c in out.columns if c.startswith("__")])


def block_of(col, width: int) -> Column:
    """An order-preserving bucket for integer orderings: ``floor(col / width)``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.floor(c / F.lit(width)).cast("bigint")


def width_for_rows(df: DataFrame, col: str, rows: int = 1 << 20) -> int:
    """The block width at which blocks of an integer column hold ``rows`` rows on average."""
    low, high, n = df.agg(F.min(col), F.max(col), F.count(col)).first()
    return max(1, (high - low + 1) * rows // n) if n else 1
