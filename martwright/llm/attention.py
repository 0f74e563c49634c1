"""Text probabilities from a small causal self-attention model over subword ids, mixed with word counts.

The model predicts each subword from those before it. What usually follows the last subword comes from pair
counts; one attention layer looks back over the context and shifts the chances of groups of subwords that
occur alike, which tells languages and styles apart. Subwords and their pairs are counted over all training texts. The
attention layer learns from all of them too: in each round the tasks train it on a part of their texts, and the
mean of their tables starts the next round. Long texts are read in overlapping windows: each scores its second half and only looks at the first, so every subword is
scored once with at least half a window of context, many windows in one batched product.

A word's chance is a weighted mean of two: the product of its subwords' chances, and its share in the word counts of
the whole training corpus. The counts of frequent words, a bounded number, travel to the texts; the few
rare words of each text travel to the counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import cycle, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.subwords import word_encoder
from martwright.llm.tables import staged
from martwright.llm.words import word_hashes

#: Subwords with counts of their own; all others share one place, and so does the end of a text.
SUBWORDS = 2046
GROUPS, WIDTH = 64, 16
#: A window's scored half, and as many positions before it.
HALF = 16
#: Positions in a step of the training, least steps that each task takes, and most rounds.
BATCH, STEPS, ROUNDS = 4096, 500, 16
#: Weight of the subwords' chance against the word's share in the corpus.
SUBWORD_WEIGHT = 0.8
#: How far before each scored position each position of its window lies; negative ones are yet to come.
BACK = np.arange(HALF)[:, None] + HALF - np.arange(2 * HALF)[None, :]
#: Words whose counts are sent to every task at most.
FREQUENT_WORDS = 1 << 19
ROWS = 400
#: Tables of the model that the training changes.
LAYER = ("query", "key", "value", "distance", "out")


class AttentionModel(NamedTuple):
    """Subword places, their groups, pair statistics and the attention layer's tables."""

    place: np.ndarray
    group: np.ndarray
    within: np.ndarray
    follows: np.ndarray
    query: np.ndarray
    key: np.ndarray
    value: np.ndarray
    distance: np.ndarray
    out: np.ndarray


def attend(model: AttentionModel, last: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, ...]:
    """Attention of every position over its window: weights, what they gather, and the windows' ids."""
    n = len(last)
    full = -(-n // HALF) * HALF
    padded, owner = np.zeros(full + HALF, dtype=np.int64), np.full(full + HALF, -1)
    padded[HALF:HALF + n], owner[HALF:HALF + n] = last, text
    seen = np.lib.stride_tricks.sliding_window_view(padded, 2 * HALF)[::HALF]
    scores = model.query[padded[HALF:]].reshape(-1, HALF, WIDTH) @ model.key[seen].transpose(0, 2, 1)
    scores += np.where(BACK >= 0, model.distance[np.maximum(BACK, 0)], np.float32(-1e9))
    owners = np.lib.stride_tricks.sliding_window_view(owner, 2 * HALF)[::HALF]
    border = np.flatnonzero(owners[:, 0] != owners[:, -1])
    if len(border):
        same = owners[border][:, None, :] == owners[border][:, HALF:, None]
        scores[border] = np.where(same, scores[border], np.float32(-1e9))
    np.exp(scores, out=scores)
    total = scores.sum(axis=2, keepdims=True)
    return scores, total, ((scores @ model.value[seen]) / total).reshape(-1, WIDTH)[:n], seen, padded[HALF:]


def log_chances(model: AttentionModel, last: np.ndarray, following: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Natural log of each following subword's chance; ``text`` numbers the texts that positions belong to."""
    out = np.empty(len(last), dtype=np.float32)
    for i in range(0, len(last), 8192):
        # earlier positions are read again, not scored again
        start = max(0, i - HALF)
        gathered = attend(model, last[start:i + 8192], text[start:i + 8192])[2]
        own, goal = last[i:i + 8192], following[i:i + 8192]
        logits = model.follows[own] + gathered[i - start:] @ model.out
        group = model.group[goal]
        chosen = np.take_along_axis(logits, group[:, None], axis=1)[:, 0]
        out[i:i + 8192] = chosen - np.log(np.exp(logits, out=logits).sum(axis=1)) + model.within[own, goal]
    return out


def streams(place: np.ndarray, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of texts one after another: the subword before each position, the one there (an end last), the text's number."""
    end = SUBWORDS + 1
    following = np.insert(place[ids], bounds[1:], end)
    starts = bounds[:-1] + np.arange(len(bounds) - 1)
    last = np.concatenate([[end], following[:-1]])
    last[starts] = end
    return last, following, np.repeat(np.arange(len(bounds) - 1), np.diff(bounds) + 1)


def places(counts: np.ndarray) -> np.ndarray:
    """Each subword's place: the most frequent have their own."""
    place = np.full(len(counts), SUBWORDS, dtype=np.int64)
    place[np.argsort(-counts, kind="stable")[:SUBWORDS]] = np.arange(min(SUBWORDS, len(counts)))
    return place


def pair_counts(place: np.ndarray, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How often each place follows each other one, as one row of cells."""
    if len(bounds) < 2:
        return np.zeros((SUBWORDS + 2) ** 2, dtype=np.int64)
    last, following, _ = streams(place, ids, bounds)
    return np.bincount(last * (SUBWORDS + 2) + following, minlength=(SUBWORDS + 2) ** 2)


def joined(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids of a column of stored texts one after another, and the texts' bounds."""
    raw = column.to_pylist()
    return np.frombuffer(b"".join(raw), dtype="<u4"), np.cumsum([0, *(len(x) // 4 for x in raw)])


def summed(coded: DataFrame, count: Callable[[np.ndarray, np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The sum over all stored texts of ``count``, which gives ``size`` numbers for some of them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            for i in range(0, len(batch), ROWS):
                total += count(*joined(batch.column(0).slice(i, ROWS)))
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], ["cell", "n"])

    found = coded.mapInArrow(run, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(size, dtype=np.int64)
    out[found.column(0).to_numpy()] = found.column(1).to_numpy()
    return out


def learn(docs: DataFrame, tokenizer_path: str) -> AttentionModel:
    """The model of all texts of ``docs``."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path)
        for batch in batches:
            for i in range(0, len(batch), ROWS):
                ids, bounds = encoder.encode(batch.column(0).slice(i, ROWS))
                yield pa.RecordBatch.from_arrays([pa.array(
                    [ids[a:b].astype("<u4").tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary())], ["ids"])

    size = word_encoder(tokenizer_path).size
    coded = staged(docs.select("text").mapInArrow(encode, "ids binary"), "training-ids")
    place = places(summed(coded, lambda ids, _: np.bincount(ids, minlength=size), size))
    pairs = summed(coded, lambda ids, bounds: pair_counts(place, ids, bounds), (SUBWORDS + 2) ** 2)
    return learn_from_all(untrained(size, place, pairs), coded, int(pairs.sum()))


def learn_from_all(model: AttentionModel, coded: DataFrame, positions: int) -> AttentionModel:
    """The model with its attention layer trained on every stored text, each in one of the rounds.

    Only the layer's tables, whose size doesn't depend on the texts, travel between the tasks and the driver.
    """
    spark, batches = coded.sparkSession, positions // BATCH
    if not batches:
        return model
    rounds = max(1, min(ROUNDS, batches // STEPS))
    dealt = coded.coalesce(max(1, batches // STEPS))
    tasks = max(1, min(batches // STEPS, dealt.rdd.getNumPartitions()))
    expected = max(STEPS, batches // tasks) / rounds
    places_of = spark.sparkContext.broadcast(model.place)
    added = lambda a, b: (a[0] + b[0], a[1] + b[1])
    for number in range(rounds):
        shared = spark.sparkContext.broadcast(tuple(model._replace(place=None, within=None)))

        def run(found: Iterator[pa.RecordBatch], number=number, shared=shared) -> Iterator[pa.RecordBatch]:
            own = AttentionModel(*(None if t is None else t.copy() for t in shared.value))
            place = places_of.value
            parts = (part for batch in found for i in range(0, len(batch), ROWS)
                     for part in steps_of(*streams(place, *joined(batch.column(0).slice(i, ROWS)))))
            # texts for fewer steps than needed are few enough to keep, and are read several times
            if batches < STEPS:
                parts = list(parts)
                parts = islice(cycle(parts), max(STEPS, len(parts)))
            taken = train(own, parts, lambda step: 0.02 * (1 - (number + min(step / expected, 0.99)) / rounds))
            if taken:
                tables = np.concatenate([t.ravel() for t in layer(own)]).astype(np.float64) * taken
                yield pa.RecordBatch.from_arrays([pa.array([tables.tobytes()], pa.binary()), pa.array([taken])], ["tables", "steps"])

        part = dealt.filter(F.pmod(F.xxhash64("ids"), F.lit(rounds)) == number)
        sums = part.mapInArrow(run, "tables binary, steps bigint").rdd.map(lambda r: (np.frombuffer(r[0]), r[1])) \
            .treeAggregate((0.0, 0), added, added)
        if sums[1]:
            ends = np.cumsum([t.size for t in layer(model)])[:-1]
            mean = np.split((sums[0] / sums[1]).astype(np.float32), ends)
            model = model._replace(**{n: m.reshape(getattr(model, n).shape) for n, m in zip(LAYER, mean, strict=True)})
        shared.unpersist()
    return model


def untrained(size: int, place: np.ndarray, pairs: np.ndarray, seed: int = 3) -> AttentionModel:
    """The model of these places and pair counts before its attention layer has learnt anything."""
    rng = np.random.default_rng(seed)
    pairs = pairs.reshape(SUBWORDS + 2, SUBWORDS + 2).astype(np.float32)
    single = pairs.sum(axis=0) + 0.1
    single /= single.sum()
    kinds = (pairs > 0).sum(axis=1, keepdims=True)
    chances = (np.maximum(pairs - 0.6, 0) + (0.6 * kinds + 0.1) * single) / (pairs.sum(axis=1, keepdims=True) + 0.1)
    chances /= chances.sum(axis=1, keepdims=True)

    group = alike(pairs, rng)
    grouped = np.zeros((SUBWORDS + 2, GROUPS), dtype=np.float32)
    np.add.at(grouped.T, group, chances.T)
    follows = np.log(np.maximum(grouped, 1e-9)).astype(np.float32)
    within = np.log(chances) - follows[:, group]
    within[:, SUBWORDS] -= np.log(max(size - SUBWORDS, 1))  # one of all other subwords
    small = lambda *shape: (rng.standard_normal(shape) * 0.1).astype(np.float32)
    return AttentionModel(place, group, within.astype(np.float32), follows, small(SUBWORDS + 2, WIDTH), small(SUBWORDS + 2, WIDTH),
                          small(SUBWORDS + 2, WIDTH) * 5, np.zeros(2 * HALF, dtype=np.float32), small(WIDTH, GROUPS) * 0)


def fit(ids: np.ndarray, bounds: np.ndarray, size: int) -> AttentionModel:
    """Train on a few texts given as ids one after another; without texts all subwords are about equally likely."""
    place = places(np.bincount(ids, minlength=size))
    model = untrained(size, place, pair_counts(place, ids, bounds))
    if len(ids) + len(bounds) - 1 >= BATCH:
        parts = list(steps_of(*streams(place, ids, bounds)))
        steps = max(len(parts), STEPS)
        train(model, islice(cycle(parts), steps), lambda step: 0.02 * (1 - step / steps))
    return model


def alike(pairs: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Groups of subwords that follow and precede the same others, by k-means on their leading directions."""
    rows = np.sqrt(np.c_[pairs.T, pairs])
    rows /= np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-6)
    basis = rows.T @ rng.standard_normal((len(rows), 24)).astype(np.float32)
    for _ in range(3):
        basis = rows.T @ (rows @ np.linalg.qr(basis)[0])
    points = rows @ np.linalg.qr(basis)[0]
    centres = points[np.argsort(-pairs.sum(axis=0), kind="stable")[:GROUPS]]
    for _ in range(15):
        group = (points @ centres.T - 0.5 * (centres ** 2).sum(axis=1)).argmax(axis=1)
        for g in np.unique(group):
            centres[g] = points[group == g].mean(axis=0)
    return group


def layer(model: AttentionModel) -> list[np.ndarray]:
    """The tables that training changes."""
    return [getattr(model, name) for name in LAYER]


def steps_of(last: np.ndarray, following: np.ndarray, text: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """All positions in steps of ``BATCH``; the last step reaches back, or repeats what there is, to be full."""
    if len(last) < BATCH:
        last, following, text = (np.resize(x, BATCH) for x in (last, following, text))
    for i in range(0, len(last), BATCH):
        at = slice(min(i, len(last) - BATCH), min(i, len(last) - BATCH) + BATCH)
        yield last[at], following[at], text[at]


def gathered_by(places: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The sum of the rows of each place."""
    cells = (places.reshape(-1, 1) * WIDTH + np.arange(WIDTH)).ravel()
    return np.bincount(cells, rows.ravel(), minlength=(SUBWORDS + 2) * WIDTH).reshape(-1, WIDTH).astype(np.float32)


def train(model: AttentionModel, parts: Iterable[tuple[np.ndarray, ...]], rate_at: Callable[[int], float]) -> int:
    """Adam over the steps' positions, changing the attention layer's tables in place; returns the number of steps."""
    tables, batch, taken = layer(model), BATCH, 0
    moments = [(np.zeros_like(t), np.zeros_like(t)) for t in tables]
    for step, (last, following, text) in enumerate(parts):
        taken = step + 1
        own, group = last, model.group[following]
        weights, total, gathered, seen, asked = attend(model, own, text)
        weights /= total
        logits = model.follows[own] + gathered @ model.out
        error = np.exp(logits - logits.max(axis=1, keepdims=True))
        error /= error.sum(axis=1, keepdims=True)
        error[np.arange(batch), group] -= 1
        error /= batch
        slope = (error @ model.out.T).reshape(-1, HALF, WIDTH)
        by_weight = slope @ model.value[seen].transpose(0, 2, 1)
        by_score = weights * (by_weight - (weights * by_weight).sum(axis=2, keepdims=True))
        query, key = model.query[asked].reshape(-1, HALF, WIDTH), model.key[seen]
        distance = np.zeros_like(model.distance)
        np.add.at(distance, np.maximum(BACK, 0), by_score.sum(axis=0))
        slopes = [gathered_by(asked, by_score @ key), gathered_by(seen, by_score.transpose(0, 2, 1) @ query),
                  gathered_by(seen, weights.transpose(0, 2, 1) @ slope), distance, gathered.T @ error]
        rate = rate_at(step)
        for table, (first, second), slope_of in zip(tables, moments, slopes, strict=True):
            first += 0.1 * (slope_of - first)
            second += 0.01 * (slope_of ** 2 - second)
            table -= rate * (first / (1 - 0.9 ** (step + 1))) / (np.sqrt(second / (1 - 0.99 ** (step + 1))) + 1e-8)
    # scores stay small enough for their exponentials
    np.clip(model.query, -2, 2, out=model.query)
    np.clip(model.key, -2, 2, out=model.key)
    np.clip(model.distance, -20, 20, out=model.distance)
    return taken


def blend(share, chance):
    """A word's chance from its share in the corpus and the chance of its subwords; for numbers and columns."""
    return share * (1 - SUBWORD_WEIGHT) + chance * SUBWORD_WEIGHT


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` (a 64-bit hash) and ``n`` of all words of the texts, summed in each batch first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, n = np.unique(word_hashes(batch.column(0))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

    return docs.select("text").mapInArrow(run, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def score_documents(docs: DataFrame, held_out: Column, tokenizer_path: str) -> DataFrame:
    """Log10 probability of every row's whole text, learning only from rows that aren't held out.

    A text's tokens are its words, A-Z in lower case, and one end. ``n_known`` counts those seen in training
    and ``train_tokens`` all training tokens. ``base_score`` has word counts alone, with one added to each; ``score`` is
    the model's. The model doesn't predict white space. A null text is empty and so one end; repeated rows
    are scored and counted each. Other columns than ``doc_id`` and ``text`` are not read.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", "text", held_out.alias("held_out"))
    learnt = rows.filter(~F.col("held_out"))
    counts = staged(word_counts(learnt), "word-counts")
    ends = learnt.count()
    words, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    total, space = words + ends, words + ends + kinds + (ends > 0) + 1

    least, taken = 1, 0
    for n, of in counts.groupBy("n").count().orderBy(F.desc("n")).collect():
        taken += of
        if taken > FREQUENT_WORDS:
            least = n + 1
            break
    frequent = counts.filter(F.col("n") >= least).toArrow()
    hashes, amounts = (frequent.column(i).to_numpy() for i in (0, 1))
    order = np.argsort(hashes.view(np.uint64))
    model = learn(learnt, tokenizer_path)
    shared = spark.sparkContext.broadcast((tuple(model), hashes.view(np.uint64)[order], amounts[order]))
    known_to_all = least == 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, known, amount = shared.value
        scorer, number = AttentionModel(*tables), TaskContext.get().partitionId() << 36
        for batch in batches:
            for i in range(0, len(batch), ROWS):
                some = batch.slice(i, ROWS)
                found, bounds, chances, end = word_chances(scorer, some.column(1), tokenizer_path)
                at = np.minimum(np.searchsorted(known, found), max(len(known) - 1, 0))
                seen = known[at] == found if len(known) else np.zeros(len(found), dtype=bool)
                c = np.where(seen, amount[at], 0) if len(known) else np.zeros(len(found))
                rare = ~seen & (not known_to_all)
                share = (c + 1) / space
                owner = np.repeat(np.arange(len(some)), np.diff(bounds))
                base = np.where(rare, 0, np.log10(share))
                mixed = np.where(rare, 0, np.log10(blend(share * (c > 0), 10.0 ** chances)))
                sums = [np.bincount(owner, w, minlength=len(some)) for w in (c > 0, base, mixed)]
                last = (ends + 1) / space
                places = np.concatenate([[0], np.cumsum(np.bincount(owner[rare], minlength=len(some)))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    pa.array(number + np.arange(len(some))), some.column(0), some.column(2),
                    pa.array(np.diff(bounds) + 1), pa.array(sums[0].astype(np.int64) + (ends > 0)),
                    pa.array(sums[1] + np.log10(last)), pa.array(sums[2] + np.log10(blend(last * (ends > 0), 10.0 ** end))),
                    pa.ListArray.from_arrays(places, pa.array(found[rare].view(np.int64))),
                    pa.ListArray.from_arrays(places, pa.array(chances[rare].astype(np.float32)))], names)
                number += len(some)

    names = ["row", "doc_id", "held_out", "n_tokens", "n_known", "base", "mixed", "rare", "chances"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = staged(rows.select("doc_id", "text", "held_out").mapInArrow(
        run, f"row bigint, doc_id {kind}, held_out boolean, n_tokens bigint, n_known bigint, base double, mixed double, "
             "rare array<bigint>, chances array<float>"), "text-scores")
    c = F.coalesce(F.col("n"), F.lit(0))
    share = (c + 1) / F.lit(float(space))
    rest = scored.select("row", F.explode(F.arrays_zip("rare", "chances")).alias("r")) \
        .select("row", F.col("r.rare").alias("word"), F.col("r.chances").alias("chance")) \
        .join(counts.filter(F.col("n") < least), "word", "left") \
        .groupBy("row").agg(F.sum((c > 0).cast("long")).alias("more_known"), F.sum(F.log10(share)).alias("more_base"),
                            F.sum(F.log10(blend(F.when(c > 0, share).otherwise(0.0), F.pow(F.lit(10.0), "chance")))).alias("more"))
    add = lambda a, b: F.col(a) + F.coalesce(F.col(b), F.lit(0))
    return scored.drop("rare", "chances").join(rest, "row", "left").select(
        "doc_id", "held_out", "n_tokens", add("n_known", "more_known").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), add("base", "more_base").alias("base_score"),
        add("mixed", "more").alias("score"))


def word_chances(model: AttentionModel, column: pa.Array, tokenizer_path: str) -> tuple[np.ndarray, ...]:
    """Hash of every word, the texts' bounds in them, log10 of each word's chance, and that of each text's end."""
    encoder = word_encoder(tokenizer_path)
    words, bounds = word_hashes(column)
    ids, id_bounds, firsts = encoder.encode_words(column)
    last, following, text = streams(model.place, ids, id_bounds)
    logs = log_chances(model, last, following, text).astype(np.float64) / np.log(10)
    ends = id_bounds[1:] + np.arange(len(column))
    own = np.delete(logs, ends)
    running = np.concatenate([[0], np.cumsum(own)])
    return words, bounds, running[np.append(firsts[1:], len(own))[:len(firsts)]] - running[firsts], logs[ends]
