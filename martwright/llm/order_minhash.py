"""Near-duplicate documents by Order MinHash over five-word shingles.

A document's shingles are labelled with their occurrence number, so each is unique. A sketch takes the few
labelled shingles with the least hashes and keeps them in text order; two documents share it only if they
share those shingles and their order. Several sketches with own hashes make it all but sure that documents
of the required similarity share some. Short texts have too few shingles for that, so they get further sketches of
fewer shingles.

In each group of documents that share a sketch, all are compared with one of them, which joins a group of true copies. Texts made from one template can share a sketch and yet be too different, while
some of them are similar. So where a larger group is left with several classes, its documents are grouped anew
by fresh sketches that keep more shingles, which closer texts share, and so on until the groups agree or
the last round is done. Each round compares a document with at most four others for each of its sketches, and only
with those of other classes.

A compared pair is linked if a banded alignment of the shingles finds them similar: the shingles that both
have in the same order, at places that differ by no more than the band, over all shingles of the two.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.tables import flag_ids, staged, without_ids
from martwright.llm.words import mixed, word_hashes
from martwright.operators.identity import connected_components

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Sketches of a document, and the least shingles that each keeps. Documents of similarity 0.8 share a
#: sketch with a chance of 0.8 ** 8, so of 48 they share about eight and miss all of them once in 7000.
SKETCHES, KEPT = 48, 8
#: Texts of at most so many shingles get SHORT_SKETCHES more, which keep SHORT_KEPT.
SHORT, SHORT_SKETCHES, SHORT_KEPT = 64, 16, 3
#: Sketches and kept shingles of each further round.
ROUNDS = ((160, 16), (384, 20), (256, 24))
#: Least share of equal single minima for a pair to be aligned; it varies by about 0.06 around the similarity.
LIKELY = 0.5
ROWS = 100


def multipliers(seed: int, n: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(1, 1 << 63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


FIRST, BRIEF = multipliers(5, SKETCHES), multipliers(6, SHORT_SKETCHES)


def shingles(words: np.ndarray) -> np.ndarray:
    """Hashes of the runs of five words, each occurrence labelled; a shorter text is one shingle."""
    n = len(words)
    width = min(n, SHINGLE_WORDS)
    if not n:
        return words
    codes = np.zeros(n - width + 1, dtype=np.uint64)
    for i in range(width):
        codes = codes * np.uint64(0x100000001B3) + words[i:n - width + 1 + i]
    codes = mixed(codes)
    order = np.argsort(codes, kind="stable")
    ranked = codes[order]
    repeats = ranked[1:] == ranked[:-1]
    if repeats.any():
        place = np.arange(len(codes))
        first = np.concatenate([[True], ~repeats])
        codes = codes.copy()
        codes[order] += (place - np.maximum.accumulate(np.where(first, place, 0))).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return codes


def sketch(codes: np.ndarray, factors: np.ndarray, most: int) -> tuple[np.ndarray, bytes]:
    """A 64-bit key for each factor, of the ``most`` shingles with the least hashes, and one byte of each least hash."""
    keys, least = np.empty(len(factors), dtype=np.uint64), np.empty(len(factors), dtype=np.uint64)
    kept, step = min(most, len(codes)), max(1, 500_000 // len(codes))
    for j in range(0, len(factors), step):
        hashes = codes[None, :] * factors[j:j + step, None]
        hashes ^= hashes >> np.uint64(32)
        at = np.sort(np.argpartition(hashes, kept - 1, axis=1)[:, :kept], axis=1)  # in text order
        chosen, rows = codes[at], slice(j, min(j + step, len(factors)))
        key = factors[rows].copy()
        for i in range(kept):
            key = mixed(key * np.uint64(31) + chosen[:, i])
        keys[rows], least[rows] = key, hashes.min(axis=1)
    return keys, (least & np.uint64(255)).astype(np.uint8).tobytes()


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Shingles aligned in order within the band, over all shingles of both; 0 if it can't reach ``least``."""
    _, at, to = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    total = len(a) + len(b)
    if len(at) < least * (total - len(at)):
        return 0.0
    # more unmatched shingles than this on one side rule out the similarity
    band = total - 2 * int(least * total / (1 + least))
    order = np.argsort(at)
    at, to = at[order], to[order]
    to = to[np.abs(at - to) <= band]
    if (np.diff(to) < 0).any():
        tails: list[int] = []
        for x in to.tolist():
            i = bisect_left(tails, x)
            tails[i:i + 1] = [x]
        matched = len(tails)
    else:
        matched = len(to)
    return matched / max(total - matched, 1)


def text_sketches(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n`` shingles, ``same`` (equal for equal words), ``keys`` and ``least`` of texts with words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), ROWS):
                some = batch.slice(i, ROWS)
                words, bounds = word_hashes(some.column(1))
                full = np.flatnonzero(np.diff(bounds))
                out = {"n": [], "same": [], "keys": [], "least": []}
                for k in full.tolist():
                    own = words[bounds[k]:bounds[k + 1]]
                    codes = shingles(own)
                    keys, least = sketch(codes, FIRST, KEPT)
                    if len(codes) <= SHORT:
                        keys = np.concatenate([keys, sketch(codes, BRIEF, SHORT_KEPT)[0]])
                    out["n"].append(len(codes))
                    places = np.arange(len(own), dtype=np.uint64)
                    out["same"].append(np.array([mixed(own + places * np.uint64(c)).sum() for c in (3, 5)]).tobytes())
                    out["keys"].append(keys.view(np.int64))
                    out["least"].append(least)
                types = (pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.binary())
                yield pa.RecordBatch.from_arrays([some.column(0).take(pa.array(full)), *(
                    pa.array(v, t) for v, t in zip(out.values(), types, strict=True))], ["doc_id", *out])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n bigint, same binary, keys array<bigint>, least binary")


def sketch_groups(sketches: DataFrame) -> DataFrame:
    """``doc_id``, ``first`` and ``size`` of the documents that share a sketch with others, but for the first of each group."""
    rows = sketches.select("doc_id", F.explode("keys").alias("key"))
    # one order for all groups: those of the same documents mostly name the same first one
    groups = rows.groupBy("key").agg(F.min_by("doc_id", F.xxhash64("doc_id")).alias("first"), F.count(F.lit(1)).alias("size"))
    return rows.join(groups.filter("size > 1"), "key").filter("doc_id != first").select("doc_id", "first", "size")


def ordered_pairs(pairs: DataFrame) -> DataFrame:
    """Distinct pairs ``a`` < ``b`` of the two columns."""
    x, y = pairs.columns
    return pairs.filter(F.col(x) != F.col(y)).select(F.least(x, y).alias("a"), F.greatest(x, y).alias("b")).distinct()


def unsettled(compared: DataFrame, members: DataFrame, classes: DataFrame) -> DataFrame:
    """``id`` of the members whose class was compared with another (``a``, ``b``) that stays apart from it.

    Whole classes are taken, so no group's members need to be listed again for each sketch that they share.
    """
    def with_class(rows: DataFrame, own: str, name: str) -> DataFrame:
        return rows.join(classes, F.col(own) == F.col("node"), "left").withColumn(name, F.coalesce("component", own)) \
            .drop("node", "component")

    apart = with_class(with_class(compared, "a", "x"), "b", "y").filter("x != y")
    still_open = apart.select(F.explode(F.array("x", "y")).alias("open")).distinct()
    return with_class(members, "id", "class").join(still_open, F.col("class") == F.col("open"), "left_semi").select("id")


def regrouped(codes: DataFrame, classes: DataFrame, seed: int, sketches: int, kept: int) -> DataFrame:
    """``doc_id``, ``size`` and ``others`` of documents that share a fresh sketch with some of another class.

    The others are the first and last of the group by two hashes, where they are of another class. Documents
    without any have nothing to be compared with and are left out.
    """
    kind = codes.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = multipliers(seed, sketches)
        for batch in batches:
            for i in range(0, len(batch), ROWS):
                some = batch.slice(i, ROWS)
                keys = [sketch(np.frombuffer(raw, dtype="<u4").astype(np.uint64) + np.uint64(1), factors, kept)[0]
                        for raw in some.column(2).to_pylist()]
                owner = pa.array(np.repeat(np.arange(len(some)), sketches))
                yield pa.RecordBatch.from_arrays([some.column(0).take(owner), some.column(1).take(owner),
                                                  pa.array(np.concatenate(keys).view(np.int64))], ["doc_id", "class", "key"])

    known = codes.join(classes.withColumnRenamed("node", "id"), "id", "left").select("id", F.coalesce("component", "id").alias("class"), "codes")
    rows = staged(known.mapInArrow(run, f"doc_id {kind}, class {kind}, key bigint"), "fresh-sketches")
    own, hashes = F.struct("class", "doc_id"), [F.xxhash64("key", "doc_id", F.lit(i)) for i in range(2)]
    ends = F.array_distinct(F.array(*(pick(own, h) for h in hashes for pick in (F.min_by, F.max_by))))
    groups = rows.groupBy("key").agg(ends.alias("ends"), F.count(F.lit(1)).alias("size"),
                                     F.min("class").alias("low"), F.max("class").alias("high"))
    others = F.transform(F.filter("ends", lambda end: end["class"] != F.col("class")), lambda end: end["doc_id"])
    return rows.join(groups.filter("low != high"), "key").select("doc_id", "size", others.alias("others")).filter("size(others) > 0")


def _equal_bytes(a: pa.Array, b: pa.Array) -> np.ndarray:
    x, y = (np.frombuffer(b"".join(c.to_pylist()), dtype=np.uint8).reshape(-1, SKETCHES) for c in (a, b))
    return (x == y).mean(axis=1)


def shingle_codes(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``id`` and ``codes``, the shingles as 32-bit numbers in text order, of the texts with a wanted ``id``."""
    kind = wanted.schema["id"].dataType.simpleString()

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), ROWS):
                some = batch.slice(i, ROWS)
                words, bounds = word_hashes(some.column(1))
                # half of each hash is enough to tell the shingles of two texts apart
                raw = [(shingles(words[s:e]) >> np.uint64(32)).astype("<u4").tobytes()
                       for s, e in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([some.column(0), pa.array(raw, pa.binary())], ["id", "codes"])

    # an inner join: Spark would move a semi-join below the filter and shuffle all texts
    texts = flag_ids(docs.select("doc_id", "text"), wanted, "wanted").filter("wanted") \
        .join(wanted, F.col("doc_id") == F.col("id")).select("id", "text")
    return staged(texts.mapInArrow(code, f"id {kind}, codes binary"), "shingle-codes")


def likely_pairs(sketches: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of the pairs with enough equal minima."""
    kind = sketches.schema["doc_id"].dataType.simpleString()
    least = sketches.select(F.col("doc_id").alias("id"), "least")
    both = pairs.join(least.select(F.col("id").alias("a"), F.col("least").alias("x")), "a") \
        .join(least.select(F.col("id").alias("b"), F.col("least").alias("y")), "b").select("a", "b", "x", "y")

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                good = pa.array(_equal_bytes(batch.column(2), batch.column(3)) >= LIKELY)
                yield batch.select(["a", "b"]).filter(good)

    return staged(both.mapInArrow(likely, f"a {kind}, b {kind}"), "likely-pairs")


def aligned_pairs(codes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of the pairs whose texts align, by the shingles of both (``id``, ``codes``)."""
    kind = codes.schema["id"].dataType.simpleString()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = [aligned_similarity(np.frombuffer(x, dtype="<u4"), np.frombuffer(y, dtype="<u4")) >= SIMILARITY
                    for x, y in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    return pairs.join(codes.select(F.col("id").alias("b"), F.col("codes").alias("y")), "b") \
        .join(codes.select(F.col("id").alias("a"), F.col("codes").alias("x")), "a").select("a", "b", "x", "y") \
        .mapInArrow(align, f"a {kind}, b {kind}")


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """One row per document id: ``doc_id``, ``class_id`` (the least id of its class) and ``class_size``.

    Documents of one class are connected by links of at least 0.8 similarity or have the same words.
    Words are lower-cased (A-Z) runs without white space. A text of fewer than five words is alike only to the
    same words. Texts without words, null ones too, and rows without an id stay alone; each row of a repeated
    id belongs to one class. Other columns are not read.
    """
    sketches = staged(text_sketches(docs.filter(F.col("doc_id").isNotNull())), "order-sketches")
    same = sketches.groupBy("same", "n").agg(F.min("doc_id").alias("first"))
    members = sketches.select("doc_id", "same", "n").join(same, ["same", "n"])
    copies = members.filter("doc_id != first").select(F.col("first").alias("a"), F.col("doc_id").alias("b"))
    distinct = sketches.join(copies.select(F.col("b").alias("doc_id")), "doc_id", "left_anti")
    groups = staged(sketch_groups(distinct), "sketch-groups")
    likely = likely_pairs(distinct, ordered_pairs(groups.select("doc_id", "first")))
    wanted = likely.select(F.col("a").alias("id")).union(likely.select("b")).distinct()
    links = aligned_pairs(shingle_codes(docs, wanted), likely)
    save = lambda df: staged(df, "links")
    classes = connected_components(links.unionByName(copies).select(F.col("a").alias("src"), F.col("b").alias("dst")), save)
    codes = None
    larger = groups.filter("size > 2")
    compared, members = ordered_pairs(larger.select("doc_id", "first")), larger.select(F.explode(F.array("doc_id", "first")).alias("id")).distinct()
    for seed, (sketches_more, kept) in enumerate(ROUNDS, 7):
        unclear = staged(unsettled(compared, members, classes), "unsettled")
        if unclear.isEmpty():
            break
        codes = shingle_codes(docs, unclear) if codes is None else codes.join(unclear, "id", "left_semi")
        groups = staged(regrouped(codes, classes, seed, sketches_more, kept), "fresh-groups")
        pairs = groups.select("doc_id", F.explode("others").alias("other"), "size")
        more = aligned_pairs(codes, ordered_pairs(pairs.select("doc_id", "other")))
        compared, members = ordered_pairs(pairs.filter("size > 2").select("doc_id", "other")), unclear
        classes = connected_components(more.union(classes.select("node", "component")).toDF("src", "dst"), save)
    rows = docs.select("doc_id").join(classes, F.col("doc_id") == F.col("node"), "left") \
        .select("doc_id", F.coalesce("component", "doc_id").alias("class_id"))
    sizes = rows.groupBy(F.col("class_id").alias("of")).agg(F.count(F.lit(1)).alias("class_size"))
    return rows.join(sizes, F.col("class_id").eqNullSafe(F.col("of"))).select("doc_id", "class_id", "class_size")


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each class, that of the least id; columns are as they were."""
    classes = near_duplicate_classes(docs)
    return without_ids(docs, classes.filter("doc_id != class_id").select("doc_id"))
