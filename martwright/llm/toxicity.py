"""Toxicity scores from a subsequence string-kernel support vector machine with Nyström landmarks.

The kernel compares two words by the three-letter subsequences they share, gaps allowed: each occurrence
weighs ``DECAY`` to the power of its span. A spelling such as ``id-iot`` or ``i d i o t`` therefore stays
near the plain insult. Training works on labelled sentences. A sentence is as toxic as its worst word, so
a toxic text's sentences are represented by the word that sets toxic texts apart, and clean sentences by
the words that the machine of the round before found worst. A text's score comes from its few worst words,
as a single harmless word can resemble an insult by chance. A word that several toxic texts and next to no
clean ones hold is a sure insult: one is enough, however it is split up by marks or spaces.

The machine is linear in the landmarks' kernels and each kernel is a sum over subsequences, so the trained
machine folds into one weight for each subsequence. Scoring a word then costs a few look-ups.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from martwright.llm.tables import keep_texts, labelled_sample
from martwright.llm.words import blocks, span_hashes, word_spans

DECAY = 0.8
#: Longest stretch of a word that one three-letter subsequence may cover.
SPAN = 6
LANDMARKS = 256
#: Words of a text whose values make up its score.
WORST = 3
#: A sure insult gave away at least this many labelled texts, and for each clean text with it this many toxic ones.
SURE_TEXTS, SURE_ODDS = 5, 20
#: Weight of the machine's errors against its flatness.
COST = 3.0
#: Labelled texts that the fit reads at most, and the longest of them in characters.
FIT_ROWS, FIT_LETTERS = 4000, 30_000

#: Letters are 1 to 26, bytes of other scripts fold into 27 to 31, digits often written for letters are
#: read as these, and everything else is left out.
SYMBOL = np.zeros(256, dtype=np.uint8)
SYMBOL[97:123] = np.arange(1, 27)
SYMBOL[65:91] = np.arange(1, 27)
SYMBOL[128:192] = 27 + np.arange(64) % 5
for digit, letter in {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a"}.items():
    SYMBOL[ord(digit)] = SYMBOL[ord(letter)]
#: Gaps (second letter, third letter) after the first letter, with their weights.
GAPS = [(a, b, DECAY ** (b + 1)) for b in range(2, SPAN) for a in range(1, b)]


class ToxicityModel(NamedTuple):
    """A weight for each subsequence, the marks of sure insults, the machine's offset, and its calibration's slope and offset."""

    weights: np.ndarray
    sure: np.ndarray
    offset: float
    slope: float
    shift: float


def spelled(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of the words one after another, kept apart by zeros, and where each word begins."""
    sizes = ends - starts
    take = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
    symbols, owner = SYMBOL[data[take]], np.repeat(np.arange(len(starts)), sizes)
    kept = symbols > 0
    symbols, owner = symbols[kept], owner[kept]
    out = np.zeros(len(symbols) + SPAN * (len(starts) + 1), dtype=np.int32)
    out[np.arange(len(symbols)) + SPAN * owner] = symbols
    letters = np.bincount(owner, minlength=len(starts))
    return out, np.cumsum(letters) - letters + SPAN * np.arange(len(starts))


def word_scores(weights: np.ndarray, symbols: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """The sum of each word's subsequence weights over the norm of a word of its length."""
    if not len(begins):
        return np.zeros(0)
    n = len(symbols) - SPAN
    total, norm = np.zeros(n, dtype=np.float32), np.zeros(n, dtype=np.float32)
    first = symbols[:n] * 1024
    for a, b, weight in GAPS:
        third = symbols[b:b + n]
        total += weight * weights[first + symbols[a:a + n] * 32 + third]
        norm += np.float32(weight * weight) * ((first > 0) & (third > 0))
    return np.add.reduceat(total, begins) / np.sqrt(np.add.reduceat(norm, begins) + 1.0)


def word_marks(symbols: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """A number for each word's spelling, from its neighbouring letters; 0 for words under three letters."""
    if not len(begins):
        return np.zeros(0, dtype=np.uint64)
    a, b, c = (symbols[i:len(symbols) - SPAN + i].astype(np.uint64) for i in range(3))
    code = (a * np.uint64(1024) + b * np.uint64(32) + c + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    code = (code ^ (code >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return np.add.reduceat(np.where((a > 0) & (b > 0) & (c > 0), code ^ (code >> np.uint64(32)), np.uint64(0)), begins)


def joined_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word spans in which letters spelled out one by one, as in ``a b c``, are one word."""
    single = ends - starts == 1
    follows = np.zeros(len(starts), dtype=bool)
    follows[1:] = single[1:] & single[:-1] & (starts[1:] - ends[:-1] == 1)
    first = np.flatnonzero(~follows)
    return starts[first], ends[np.append(first[1:], len(starts)) - 1] if len(first) else ends[:0]


def worst_words(model: ToxicityModel, column: pa.Array) -> np.ndarray:
    """The mean of the machine's values for the ``WORST`` worst words of each text, or its worst sure insult's value if higher.

    One word can look like an insult by chance; several seldom do. Words that differ only in marks between the
    letters count once, and what a short text lacks has the lowest value, 0.
    """
    rows, values = [np.zeros(0, dtype=np.int64)], [np.zeros(0)]
    surest = np.zeros(len(column))
    for block in blocks(column):
        starts, ends = joined_words(block.data, *word_spans(block))
        if not len(starts):
            continue
        _, first, inverse = np.unique(span_hashes(block.data, starts, ends), return_index=True, return_inverse=True)
        # equal spellings differ at most by rounding
        words = spelled(block.data, starts[first], ends[first])
        value = np.round(word_scores(model.weights, *words) + model.offset + 1.0, 4)[inverse]
        bad = np.flatnonzero(value > 0)
        owner = np.searchsorted(block.starts, starts[bad], side="right") - 1 + block.first
        sure = np.isin(word_marks(*words), model.sure)[inverse[bad]]
        np.maximum.at(surest, owner[sure], value[bad[sure]])
        owner, value = highest(owner, value[bad])
        rows.append(owner)
        values.append(value)
    owner, value = highest(np.concatenate(rows), np.concatenate(values))
    return np.maximum(np.bincount(owner, value, minlength=len(column)) / WORST, surest)


def highest(owner: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ``WORST`` highest distinct values of each owner, in descending order."""
    order = np.lexsort((-value, owner))
    owner, value = owner[order], value[order]
    new = np.ones(len(owner), dtype=bool)
    new[1:] = (owner[1:] != owner[:-1]) | (value[1:] != value[:-1])
    owner, value = owner[new], value[new]
    kept = np.arange(len(owner)) - np.searchsorted(owner, owner) < WORST
    return owner[kept], value[kept]


def telling_words(texts: list[str], toxic: np.ndarray, learn: np.ndarray) -> tuple[Counter, Counter]:
    """The words that set toxic texts apart, with how many texts each speaks for, and the words of clean texts, counted likewise."""
    bags = [sorted(set(words_of(t))) for t in texts]
    seen, stems = {True: Counter(), False: Counter()}, {True: Counter(), False: Counter()}
    for bag, y, used in zip(bags, toxic.tolist(), learn.tolist(), strict=True):
        if used:
            seen[y].update(bag)
            stems[y].update({s for w in bag for s in stems_of(w)})
    n, p = int((~toxic & learn).sum()), int((toxic & learn).sum())
    # a rare stem says little: its odds count by how often it was seen
    odds = {s: (np.log((c + 0.1) / p) - np.log((stems[False][s] + 0.1) / n)) * (1 - np.exp(-c / 3))
            for s, c in stems[True].items()}
    mark = {w: max(odds[s] for s in stems_of(w)) for w in seen[True]}
    witness, least = Counter(), max(mark.values(), default=0.0) / 2  # texts without a telling word don't teach
    for bag, y, used in zip(bags, toxic.tolist(), learn.tolist(), strict=True):
        if y and used and bag:
            best = max(mark[w] for w in bag)
            witness.update(w for w in bag if mark[w] >= max(0.9 * best, least))
    return witness, seen[False]


def fit(texts: list[str], toxic: np.ndarray, seed: int = 7) -> ToxicityModel:
    """Train on labelled texts; without both labels every text scores the share of toxic ones."""
    toxic = np.asarray(toxic, dtype=bool)
    flat = np.zeros(32 ** 3, dtype=np.float32)
    if not len(toxic) or toxic.all() or not toxic.any():
        share = float(toxic.mean()) if len(toxic) else 0.0
        return ToxicityModel(flat, np.zeros(0, dtype=np.uint64), 0.0, 0.0, float(np.log((share + 1e-3) / (1 - share + 1e-3))))
    learn = np.arange(len(toxic)) % 3 < 2  # the others calibrate
    learn[[toxic.argmax(), toxic.argmin()]] = True
    witness, harmless = telling_words(texts, toxic, learn)
    clean = sorted(harmless)
    sure = word_marks(*packed([w for w, n in witness.items() if n >= max(SURE_TEXTS, SURE_ODDS * harmless[w])]))
    rng = np.random.default_rng(seed)
    marks = [w for w, _ in witness.most_common(LANDMARKS // 2)]
    landmarks = marks + [clean[i] for i in rng.permutation(len(clean))[:LANDMARKS - len(marks)]]
    table = spectra(landmarks)
    values, vectors = np.linalg.eigh(table @ table.T)
    kept = values > 1e-6 * values.max()
    # Nyström: kernels with the landmarks, whitened; folded, one column of subsequence weights for each part
    basis = table.T @ (vectors[:, kept] / np.sqrt(values[kept]))

    good = list(witness)
    bad = [clean[i] for i in rng.permutation(len(clean))[:4000]]
    clean_packed = packed(clean)
    for _ in range(4):
        x = projected(good + bad, basis)
        y = np.r_[np.ones(len(good)), -np.ones(len(bad))]
        share = np.r_[np.array([witness[w] for w in good]) ** 0.5, np.ones(len(bad))]
        share[:len(good)] *= len(bad) / 4 / share[:len(good)].sum()
        coefficients, offset = svm(x, y, share)
        weights = (basis @ coefficients).astype(np.float32)
        worst = np.argsort(-word_scores(weights, *clean_packed))[:1500]
        bad = sorted({*bad, *(clean[i] for i in worst)})
    model = ToxicityModel(weights, np.unique(sure[sure > 0]), float(offset), 1.0, 0.0)
    held = ~learn if (toxic & ~learn).sum() > 9 else np.ones(len(toxic), dtype=bool)
    column = pa.array([t for t, h in zip(texts, held.tolist(), strict=True) if h], pa.large_string())
    # some at a time, as the driver may have little memory
    values = np.concatenate([worst_words(model, column.slice(i, 100)) for i in range(0, len(column), 100)])
    slope, shift = calibrated(values, toxic[held])
    return model._replace(slope=slope, shift=shift)


def stems_of(word: str) -> set[str]:
    """The word itself and its beginnings of four letters or more, which inflected forms share."""
    return {word, *(word[:n] for n in range(4, min(len(word), 10)))}


def words_of(text: str) -> list[str]:
    """The words of a text as scoring sees them."""
    out = []
    for block in blocks(pa.array([text], pa.large_string())):
        starts, ends = joined_words(block.data, *word_spans(block))
        raw = block.data.tobytes()
        out += [raw[s:e].decode(errors="replace") for s, e in zip(starts.tolist(), ends.tolist(), strict=True)]
    return out


def packed(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    data = [w.encode() for w in words]
    ends = np.cumsum([len(d) for d in data])
    return spelled(np.frombuffer(b"".join(data), dtype=np.uint8), ends - [len(d) for d in data], ends)


def spectra(words: list[str]) -> np.ndarray:
    """The weights of all subsequences for a few words, one row each."""
    out = np.zeros((len(words), 32 ** 3), dtype=np.float32)
    for row, word in enumerate(words):
        symbols, _ = packed([word])
        n, norm = len(symbols) - SPAN, 1.0
        for a, b, weight in GAPS:
            x, z = symbols[:n], symbols[b:b + n]
            at = np.flatnonzero((x > 0) & (z > 0))
            np.add.at(out[row], x[at] * 1024 + symbols[a:a + n][at] * 32 + z[at], weight)
            norm += weight * weight * len(at)
        out[row] /= np.float32(np.sqrt(norm))
    return out


def projected(words: list[str], basis: np.ndarray) -> np.ndarray:
    """Each word's subsequence weights over its norm, times the basis, some hundred words at a time.

    The weights' inner product of two words is their kernel.
    """
    out = np.zeros((len(words), basis.shape[1]), dtype=np.float32)
    for i in range(0, len(words), 300):
        symbols, begins = packed(words[i:i + 300])
        n = len(symbols) - SPAN
        codes, owners, weights = [], [], []
        for a, b, weight in GAPS:
            x, z = symbols[:n], symbols[b:b + n]
            at = np.flatnonzero((x > 0) & (z > 0))
            codes.append(x[at] * 1024 + symbols[a:a + n][at] * 32 + z[at])
            owners.append(np.searchsorted(begins, at, side="right") - 1)
            weights.append(np.full(len(at), weight, dtype=np.float32))
        code, owner, weight = map(np.concatenate, (codes, owners, weights))
        norm = np.sqrt(np.bincount(owner, weight * weight, minlength=len(begins)) + 1.0)
        order = np.argsort(owner, kind="stable")
        edges = np.flatnonzero(np.diff(owner[order], prepend=-1))
        if len(edges):
            rows = owner[order][edges]
            sums = np.add.reduceat(basis[code[order]] * weight[order][:, None], edges)
            out[i + rows] = sums / norm[rows, None]
    return out


def svm(x: np.ndarray, y: np.ndarray, weight: np.ndarray, cost: float = COST, steps: int = 300) -> tuple[np.ndarray, float]:
    """A linear machine with squared hinge loss, by accelerated gradient steps."""
    x = np.c_[x, np.ones(len(x))]
    rate = 1.0 / (1.0 + 2 * cost * np.linalg.eigvalsh((x * weight[:, None]).T @ x)[-1])
    w = ahead = np.zeros(x.shape[1])
    for step in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - rate * (np.r_[ahead[:-1], 0] - 2 * cost * x.T @ (weight * y * slack))
        ahead, w = new + step / (step + 3) * (new - w), new
    return w[:-1], w[-1]


def calibrated(values: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of a logistic curve from the machine's values to the share of label 1."""
    x, w = np.c_[values, np.ones(len(values))], np.zeros(2)
    target = np.where(labels, 1 - 1 / (labels.sum() + 2), 1 / ((~labels).sum() + 2))
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (p - target) + 1e-3 * w)
    return float(w[0]), float(w[1])


def scores(model: ToxicityModel, column: pa.Array) -> np.ndarray:
    """Chance of toxicity of each text."""
    return 1 / (1 + np.exp(-np.clip(model.slope * worst_words(model, column) + model.shift, -30, 30)))


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on at most ``FIT_ROWS`` labelled documents of at most ``FIT_LETTERS`` characters.

    The machine is trained in a task, which has more memory to spare than the driver.
    """
    rows = labelled_sample(docs, labels, "toxic", FIT_ROWS, FIT_LETTERS)

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sample = pa.Table.from_batches(batches)
        model = fit(sample.column(0).to_pylist(), sample.column(1).to_numpy())
        yield pa.RecordBatch.from_arrays([*(pa.array([x.tobytes()]) for x in model[:2]), *(pa.array([float(x)]) for x in model[2:])],
                                         list(ToxicityModel._fields))

    if not rows:
        return fit([], np.zeros(0, dtype=bool))
    found = docs.sparkSession.createDataFrame(rows, "text string, toxic int").coalesce(1) \
        .mapInArrow(train, "weights binary, sure binary, offset double, slope double, shift double").first()
    return ToxicityModel(np.frombuffer(found["weights"], dtype=np.float32), np.frombuffer(found["sure"], dtype=np.uint64), *found[2:])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row's whole text; null and empty texts are scored as wordless."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = scores(ToxicityModel(*shared.value), batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values)], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, limit: float) -> DataFrame:
    """The rows of ``docs`` that score below ``limit``; no row moves to another task."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))
    return keep_texts(docs, lambda texts: scores(ToxicityModel(*shared.value), texts) < limit)
