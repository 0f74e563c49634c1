"""Bucketed ordered scans equal plain per-key windows; runs match a brute-force scan."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from martwright.operators.relational import consecutive_runs
from martwright.operators.sequence import block_of, ordered_scan, width_for_rows


def _rows(n=600, keys=4, seed=3):
    rng = random.Random(seed)
    # made-up readings: a hot key 0, values with NULLs
    out = []
    for i in range(n):
        k = 0 if rng.random() < 0.4 else rng.randrange(1, keys)
        v = None if rng.random() < 0.1 else rng.randrange(0, 3)
        out.append((k, i * 3 + rng.randrange(0, 3), v))
    return out


def test_scan_equals_window(spark):
    df = spark.createDataFrame(_rows(), "k int, o long, v int")
    got = ordered_scan(df, ["k"], [F.col("o")], block_of("o", 50), lag=["v"], fill=["v"], total=["v"], peak=["v"])
    w = Window.partitionBy("k").orderBy("o")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = df.select("k", "o", "v", F.lag("v").over(w).alias("prev_v"),
                     F.last("v", ignorenulls=True).over(upto).alias("fill_v"),
                     F.sum("v").over(upto).alias("cum_v"), F.max("v").over(upto).alias("peak_v"))
    cols = ["k", "o", "v", "prev_v", "fill_v", "cum_v", "peak_v"]
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, want.select(*cols).collect()))


def _brute_runs(values, n):
    runs = {}
    i = 0
    while i < len(values):
        j = i
        while j + 1 < len(values) and values[j + 1] == values[i] and values[i] is not None:
            j += 1
        length = j - i + 1
        if values[i] is not None and length >= n:
            best, count = runs.get(values[i], (0, 0))
            runs[values[i]] = (max(best, length), count + 1)
        i = j + 1
    return runs


def test_consecutive_runs_small_case(spark):
    vals = [7, 10, 10, 10, 2, 2, None, 2]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "o long, v int")
    got = {r.v: (r.longest_run, r.runs) for r in consecutive_runs(df, "v", "o", 3).collect()}
    assert got == {10: (3, 1)}


def test_consecutive_runs_brute_force(spark):
    rows = _rows(900)
    df = spark.createDataFrame(rows, "k int, o long, v int")
    got = {(r.k, r.v): (r.longest_run, r.runs)
           for r in consecutive_runs(df, "v", "o", 3, partition=["k"], block_width=64).collect()}
    want = {}
    for k in {r[0] for r in rows}:
        seq = [v for kk, _, v in sorted(rows, key=lambda r: r[1]) if kk == k]
        for v, res in _brute_runs(seq, 3).items():
            want[(k, v)] = res
    assert got == want


def test_blocks_of_sparse_ids_are_wide(spark):
    df = spark.range(1000).selectExpr("id * 1000003 as o", "'a' as v")
    assert width_for_rows(df, "o", rows=100) == (999 * 1000003 + 1) // 10
    assert width_for_rows(df.limit(0), "o") == 1
    assert [tuple(r) for r in consecutive_runs(df, "v", "o", 3).collect()] == [("a", 1000, 1)]
