"""Nearest neighbours by collision counting over single projections.

Every block of vectors is projected on some random directions, and each projection is kept as one sorted
array. A query opens a window around its own projection in every array and counts how often each vector
falls inside. All windows widen together (virtual rehashing: a wider window is what a coarser hash table
would hold) until enough vectors have collided in half of the arrays. Those above the collision
threshold that leaves just enough vectors are compared exactly.

The largest inner product is a nearest-neighbour problem once each vector gets one more component that
brings it to the length of the longest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROJECTIONS = 128
#: Share of the arrays in which enough vectors must collide before the windows stop widening.
THRESHOLD = 0.5
#: Share of a block's vectors that are compared exactly, those with the most collisions, and the fewest of them.
VERIFIED, LEAST = 0.12, 300
#: First half width of the windows and its growth, in lengths of the longest vector.
WIDTH, GROWTH = 1.6, 1.3
#: Vectors and queries in a block.
BLOCK_VECTORS, BLOCK_QUERIES = 16_384, 4096


class CollisionIndex:
    """Sorted projections of one block of vectors."""

    def __init__(self, vectors: np.ndarray, seed: int = 11):
        self.vectors = vectors.astype(np.float64)
        sizes = np.einsum("ij,ij->i", self.vectors, self.vectors)
        self.directions = np.random.default_rng(seed).standard_normal((vectors.shape[1] + 1, PROJECTIONS))
        filled = np.c_[self.vectors, np.sqrt(np.maximum(sizes.max() - sizes, 0))]
        projected = (filled @ self.directions).T.copy()
        order = np.argsort(projected, axis=1)
        self.sorted = np.take_along_axis(projected, order, axis=1)
        # each vector's place in each sorted array: a window holds it if the place is between the window's ends
        self.places = np.empty(order.shape, dtype=np.uint16)
        np.put_along_axis(self.places, order, np.arange(len(vectors), dtype=np.uint16)[None, :], axis=1)
        self.radius = float(np.sqrt(sizes.max()))

    def windows(self, centres: np.ndarray, width: float) -> tuple[np.ndarray, np.ndarray]:
        """First place and number of places of each query's window in each array: one row for each query."""
        low = np.stack([a.searchsorted(c) for a, c in zip(self.sorted, (centres - width).T, strict=True)], axis=1)
        high = np.stack([a.searchsorted(c, "right") for a, c in zip(self.sorted, (centres + width).T, strict=True)], axis=1)
        return low.astype(np.uint16), np.minimum(high - low, 65_535).astype(np.uint16)

    def collisions(self, low: np.ndarray, size: np.ndarray) -> np.ndarray:
        """In how many arrays each vector lies inside the window; some arrays at a time stay in the cache."""
        counts = np.zeros(len(self.vectors), dtype=np.uint8)
        for i in range(0, PROJECTIONS, 8):
            # places below the window's start wrap around to large numbers
            inside = (self.places[i:i + 8] - low[i:i + 8, None]) < size[i:i + 8, None]
            counts += np.add.reduce(inside.view(np.uint8), axis=0, dtype=np.uint8)
        return counts

    def candidates(self, queries: np.ndarray) -> Iterator[np.ndarray]:
        """For each query, the numbers of the vectors that collide most often with it."""
        n = len(self.vectors)
        need = max(LEAST, int(VERIFIED * n))
        if n <= need:
            yield from (np.arange(n) for _ in queries)
            return
        centres = (queries / np.linalg.norm(queries, axis=1)[:, None] * self.radius) @ self.directions[:-1]
        lows, sizes = self.windows(centres, WIDTH * self.radius)
        for row, (low, size) in enumerate(zip(lows, sizes, strict=True)):
            width = WIDTH * self.radius
            while True:
                counts = self.collisions(low, size)
                enough = np.bincount(counts, minlength=PROJECTIONS + 1)[::-1].cumsum()[::-1]
                if enough[int(THRESHOLD * PROJECTIONS)] >= need or size.min() >= n:
                    yield np.flatnonzero(counts >= np.flatnonzero(enough >= need)[-1])
                    break
                width *= GROWTH
                low, size = (x[0] for x in self.windows(centres[row:row + 1], width))

    def nearest(self, queries: np.ndarray, own: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query, numbers and inner products of its best k candidates of different ids, its own left out."""
        # vectors of one id could take all places among the candidates, so then all are compared
        repeated = len(np.unique(ids)) < len(ids)
        candidates = (np.arange(len(ids)) for _ in queries) if repeated else self.candidates(queries)
        for query, name, found in zip(queries, own, candidates, strict=True):
            products = self.vectors[found] @ query
            products[ids[found] == name] = -np.inf
            some = np.flatnonzero(products >= np.partition(products, -k)[-k]) if len(found) > k and not repeated \
                else np.arange(len(found))
            best = some[np.lexsort((ids[found[some]], -products[some]))]
            if repeated:
                best = best[np.sort(np.unique(ids[found[best]], return_index=True)[1])]
            best = best[:k]
            best = best[products[best] > -np.inf]
            yield found[best], products[best]


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, as far as the index finds them.

    Returns ``query_id``, ``rank`` from 1, the found id and ``score``, the inner product in double precision.
    Equal scores are ordered by id. A query is not compared with rows of its own id. Vectors that are null,
    empty or zero, or have a null or non-finite component, take no part, and vectors meet queries of their own
    number of components only. Rows that repeat an id are found once, with the best score. With fewer than
    ``k`` other vectors, all are returned. Other columns are not read.

    Vectors and queries are dealt into blocks, and every pair of blocks is searched by one task with bounded
    memory; the best of all blocks are merged for each query.
    """
    def usable(df: DataFrame) -> DataFrame:
        v = F.col("vector")
        good = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) \
            & F.exists(v, lambda x: x != 0)
        return df.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector")) \
            .filter(F.col("id").isNotNull() & v.isNotNull() & good).withColumn("vector_length", F.size("vector"))

    rows, asked = usable(vectors), usable(queries)
    n_rows, n_asked = (max(1, -(-df.count() // b)) for df, b in ((rows, BLOCK_VECTORS * 3 // 4), (asked, BLOCK_QUERIES)))

    def dealt(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n_own)).cast("int")) \
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))))

    left = dealt(rows, "row_block", n_rows, "query_block", n_asked).groupBy("vector_length", "row_block", "query_block")
    right = dealt(asked, "query_block", n_asked, "row_block", n_rows).groupBy("vector_length", "row_block", "query_block")

    def once(block: pd.DataFrame) -> pd.DataFrame:
        same = pd.DataFrame({"id": block["id"], "vector": [v.tobytes() for v in block["vector"]]}).duplicated()
        return block[~same].reset_index(drop=True)

    def search(block: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        block, wanted = once(block), once(wanted)
        found = {"query_id": [], "id": [], "score": []}
        for i in range(0, len(block) if len(wanted) else 0, 60_000):  # places are 16-bit numbers
            ids, index = block["id"].to_numpy()[i:i + 60_000], CollisionIndex(np.stack(block["vector"][i:i + 60_000]))
            names = wanted["id"].to_numpy()
            for name, (at, scores) in zip(names, index.nearest(np.stack(wanted["vector"]), names, ids, k), strict=True):
                found["query_id"].append(np.full(len(at), name))
                found["id"].append(ids[at])
                found["score"].append(scores)
        return pd.DataFrame({n: np.concatenate(v) if v else [] for n, v in found.items()})

    kind = vectors.schema[id_col].dataType.simpleString()
    near = left.cogroup(right).applyInPandas(search, f"query_id {kind}, id {kind}, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    best = near.repartition("query_id").groupBy("query_id", "id").agg(F.max("score").alias("score"))
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k) \
        .select("query_id", "rank", F.col("id").alias(id_col), "score")
