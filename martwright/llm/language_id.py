"""Language of a text by its nearest centroid of character n-grams.

A text becomes a vector of the n-grams of 1 to 4 bytes in its letters, hashed to a fixed number of places, weighted by
the inverse document frequency over all training texts and scaled to length 1. Each language has several
centroids, found by clustering pages of its texts, because lists, headlines and prose of one language differ. A text
gets the language of the centroid with the greatest cosine.

Short texts are far from every centroid, so nearness is judged by length: pages cut to many lengths tell how near
texts of known language usually are, and how sure the choice between languages is. A text much farther away than
those is marked as being in no known language, though the nearest one is still named.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.llm.words import Block, blocks

PLACES = 1 << 13
LENGTHS = (1, 2, 3, 4)
#: Texts that are turned into vectors together.
ROWS = 64
#: Training pages that the clustering reads at most, of each language and in all, and their characters.
LANGUAGE_PAGES, FIT_PAGES, PAGE_LETTERS = 1000, 4000, 2000
CENTROIDS, ROUNDS = 4, 8
#: Least share of a language's pages for a centroid.
LEAST_SHARE = 0.05
#: Share of the training pages that may count as being in no known language.
REJECTED = 0.005
#: Characters to which pages are cut to learn how length changes distances.
CUTS = (4, 12, 40, 120, 400, PAGE_LETTERS)
#: Places for text lengths by powers of two, and the candidates for how fast chances grow with the cosine.
SIZES, GAINS = 16, np.geomspace(2, 500, 40)

FORM = np.full(256, 32, dtype=np.uint8)
FORM[97:123], FORM[128:] = np.arange(97, 123), np.arange(128, 256)
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")


class LanguageModel(NamedTuple):
    """Languages, the weights of the places, centroids with their language, and by text length the limit and gain."""

    names: list[str]
    weights: np.ndarray
    centroids: np.ndarray
    owner: np.ndarray
    limits: np.ndarray
    gains: np.ndarray


def grams(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashed places of all n-grams of a block's letters, and the number of the text of each."""
    data = FORM[block.data]
    kept = np.ones(len(data), dtype=bool)
    kept[1:] = (data[1:] != 32) | (data[:-1] != 32)
    owner = np.zeros(len(data), dtype=np.int32)
    np.add.at(owner, block.starts[1:][block.starts[1:] < len(data)], 1)
    data, owner = data[kept].astype(np.uint32), np.cumsum(owner, dtype=np.int32)[kept]
    places, owners, code = [], [], np.zeros(len(data), dtype=np.uint32)
    for n in LENGTHS:
        if len(data) < n:
            break
        code = code[:len(data) - n + 1] * np.uint32(257) + data[n - 1:] + np.uint32(n)
        places.append((code * np.uint32(0x9E3779B1)) >> np.uint32(32 - PLACES.bit_length() + 1))
        whole = owner[n - 1:] == owner[:len(owner) - n + 1]
        places[-1] = places[-1][whole]
        owners.append(owner[n - 1:][whole])
    return np.concatenate(places or [code]), np.concatenate(owners or [owner]) + block.first


def gram_counts(column: pa.Array) -> Iterator[tuple[slice, np.ndarray]]:
    """How often each place occurs in each text, for some texts at a time."""
    for at in range(0, len(column), ROWS):
        some = column.slice(at, ROWS)
        counts = np.zeros(len(some) * PLACES, dtype=np.int64)
        for block in blocks(some):
            place, owner = grams(block)
            counts += np.bincount(owner.astype(np.int64) * PLACES + place, minlength=len(counts))
        yield slice(at, at + len(some)), counts.reshape(len(some), PLACES)


def vectors(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Weighted vectors of length 1; a text without letters gives zeros."""
    out = np.sqrt(counts.astype(np.float32)) * weights
    return out / np.maximum(np.sqrt(np.einsum("ij,ij->i", out, out)), 1e-9)[:, None]


def size_class(counts: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(np.maximum(counts.sum(axis=1), 1)).astype(np.int64), SIZES - 1)


def clustered(points: np.ndarray) -> np.ndarray:
    """Up to ``CENTROIDS`` centroids of vectors of length 1, none of them for a few odd pages."""
    order = np.argsort(points @ points.mean(axis=0), kind="stable")
    k = min(CENTROIDS, len(points))
    centroids = points[order[(2 * np.arange(k) + 1) * len(points) // (2 * k)]]  # from usual to unusual pages
    for _ in range(ROUNDS):
        sizes = np.bincount((points @ centroids.T).argmax(axis=1), minlength=len(centroids))
        centroids = centroids[sizes >= min(LEAST_SHARE * len(points), sizes.max())]
        nearest = (points @ centroids.T).argmax(axis=1)
        centroids = np.vstack([points[nearest == i].mean(axis=0) for i in range(len(centroids))])
        centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-9)
    return centroids


def nearness(model: LanguageModel, points: np.ndarray) -> np.ndarray:
    """The greatest cosine with a centroid of each language."""
    cosines = points @ model.centroids.T
    return np.stack([cosines[:, model.owner == i].max(axis=1) for i in range(len(model.names))], axis=1)


def chances(near: np.ndarray, gain: np.ndarray) -> np.ndarray:
    grown = np.exp((near - near.max(axis=1, keepdims=True)) * gain[:, None])
    return grown / grown.sum(axis=1, keepdims=True)


def fit(pages: list[str], languages: list[str], weights: np.ndarray) -> LanguageModel:
    """Cluster half the pages of each language, then judge distances on the others, cut to many lengths."""
    names = sorted(set(languages))
    if not names:
        return LanguageModel([], weights, np.zeros((0, PLACES)), np.zeros(0), np.zeros(SIZES), np.zeros(SIZES))
    own = np.array([names.index(x) for x in languages])
    half = np.array([languages[:i].count(x) % 2 == 0 for i, x in enumerate(languages)])
    points = np.concatenate([vectors(c, weights) for _, c in gram_counts(pa.array(pages, pa.large_string()))])
    found = [clustered(points[half & (own == i)]) for i in range(len(names))]
    model = LanguageModel(names, weights, np.concatenate(found), np.repeat(np.arange(len(names)), [len(x) for x in found]),
                          np.zeros(SIZES), np.zeros(SIZES))
    judged = np.flatnonzero(~half) if not half.all() else np.arange(len(pages))
    sizes, near, right = [], [], np.tile(own[judged], len(CUTS))
    for letters in CUTS:
        for _, counts in gram_counts(pa.array([pages[i][:letters] for i in judged], pa.large_string())):
            sizes.append(size_class(counts))
            near.append(nearness(model, vectors(counts, weights)))
    sizes, near = np.concatenate(sizes), np.concatenate(near)
    for k in range(SIZES):
        # judged with the next lengths, or where no page has those, like the nearest that some have
        some = np.abs(sizes - k) <= max(1, np.abs(sizes - k).min())
        model.limits[k] = np.quantile(near[some].max(axis=1), REJECTED)
        rows = np.arange(int(some.sum()))
        loss = [-np.log(chances(near[some], np.full(len(rows), g))[rows, right[some]] + 1e-6).mean() for g in GAINS]
        model.gains[k] = GAINS[int(np.argmin(loss))]
    return model


def identify(model: LanguageModel, column: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Each text's language, the chance of it, and whether the text is near enough to be in a known language."""
    names, scores, known = [], np.zeros(len(column)), np.zeros(len(column), dtype=bool)
    for rows, counts in gram_counts(column):
        # hashed places can't tell letters from other signs beyond ASCII
        letters = np.array([t is not None and LETTER.search(t) is not None for t in column.slice(rows.start, len(counts)).to_pylist()])
        if not model.names or not letters.any():
            names += [UNKNOWN] * len(letters)
            continue
        near, size = nearness(model, vectors(counts, model.weights)), size_class(counts)
        best = near.argmax(axis=1)
        nearest = near.max(axis=1)
        chance = chances(near, model.gains[size])[np.arange(len(best)), best]
        known[rows] = letters & (nearest >= model.limits[size])
        scores[rows] = np.where(letters, chance * np.clip(nearest / np.maximum(model.limits[size], 1e-9), 0, 1), 0)
        names += [model.names[i] if some else UNKNOWN for i, some in zip(best.tolist(), letters.tolist(), strict=True)]
    return names, scores, known


def document_weights(docs: DataFrame) -> np.ndarray:
    """Inverse document frequencies of all places over all rows."""
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, rows = np.zeros(PLACES, dtype=np.int64), 0
        for batch in batches:
            rows += len(batch)
            for _, counts in gram_counts(batch.column(0)):
                found += (counts > 0).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array([*range(PLACES), -1]), pa.array([*found.tolist(), rows])], ["place", "n"])

    sums = dict(docs.select("text").mapInArrow(tally, "place bigint, n bigint").groupBy("place").agg(F.sum("n")).collect())
    rows = sums.pop(-1, 0)
    found = np.array([sums.get(i, 0) for i in range(PLACES)])
    return np.log((rows + 1) / (found + 1) + 0.1).astype(np.float32)


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of all rows that have a language.

    The weights count every row. The clusters are found from at most ``LANGUAGE_PAGES`` rows of each language and
    ``FIT_PAGES`` in all, in equal shares, picked by a hash of their ids; each gives a page of at most
    ``PAGE_LETTERS`` characters from anywhere in its text.
    """
    rows = docs.filter("lang is not null and text is not null")
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    ranked = rows.select("doc_id", "lang", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).alias("rank"))
    picked = [r[0] for r in ranked.filter(F.col("rank") <= LANGUAGE_PAGES).orderBy("rank", "lang").limit(FIT_PAGES).collect()]
    start = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.greatest(F.length("text") - PAGE_LETTERS, F.lit(0)) + 1) + 1
    pages = rows.filter(F.col("doc_id").isin(picked)).select("doc_id", "lang", F.substring("text", start, F.lit(PAGE_LETTERS))) \
        .collect() if picked else []
    pages = sorted((tuple(r) for r in pages), key=str)
    return fit([p[2] for p in pages], [p[1] for p in pages], document_weights(rows))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang``, ``score`` (0 to 1) and ``known`` of every row's whole text.

    ``lang`` is the nearest language learnt, or ``und`` with score 0 if the text is null or has no letter, or if
    nothing was learnt. ``known`` is false where the text is too far from all languages; that lowers its score.
    Of equally near languages the first by name is taken. Repeated rows each give a row, other columns are not
    read, and no rows give no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores, known = identify(LanguageModel(*shared.value), batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores), pa.array(known)],
                                             ["doc_id", "lang", "score", "known"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang string, score double, known boolean")
