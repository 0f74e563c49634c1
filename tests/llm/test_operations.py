"""Each training-data operation on small made-up rows, against plain Python on the same rows."""

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from martwright.llm import attention, bloom_dedup, byte_bpe, chat, collision_search, order_minhash, packing, quality, \
    token_store, toxicity
from martwright.llm.subwords import word_encoder

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
SYLLABLES = "ba co di fu ge ha lo mi nu po ra se ti vo".split()


def prose(seed: int, words: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices(SYLLABLES, k=r.randint(1, 3))) for _ in range(words))


LONG = prose(1, 30_000)
# made-up texts: null, empty, white space, controls, several scripts, quoted control strings, repeats, one very long
TEXTS = [None, "", " \n\t", "a", "It's 12 o'clock, don't!", "İstanbul ΟΔΟΣ é ́x a\x1cb 日本 ½", "<|endoftext|> </s>", "x" * 3000,
         "ÀÉ STRASSE ß", prose(2, 300), prose(2, 300), LONG]


@pytest.fixture(scope="module")
def docs(spark):
    """Rows with further columns whose names an operation might use itself."""
    rows = [(i, t, None, "src", i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, score string, ids string, length int")


def u4(ids) -> bytes:
    return np.array(ids, dtype="<u4").tobytes()


def library_ids(text):
    return word_encoder(WORDS).full.encode(text or "", add_special_tokens=False).ids


def test_word_encoder_gives_the_librarys_ids():
    ids, bounds = word_encoder(WORDS).encode(pa.array(TEXTS))
    assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])] == [library_ids(t) for t in TEXTS]


def test_chat_turns_read_back(spark):
    said = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "\\[\\INST]\\\\"), (1, 1, "assistant", "\\[\\INST]\\\\"),
            (2, 0, None, None), (None, 5, "assistant", "[INST"), (1, None, "system", "first")]
    rows = spark.createDataFrame(said, "conv_id bigint, turn bigint, role string, text string")
    formatted = {r["conv_id"]: r for r in chat.format_conversations(rows).collect()}
    read = {k: chat.read_turns(r["formatted"], [chat.Span(*s[:4]) for s in r["spans"]]) for k, r in formatted.items()}
    assert read == {1: [("system", "first"), *[(r, t) for _, _, r, t in said[:3]]], 2: [("", "")], None: [("assistant", "[INST")]}
    digest = {r["conv_id"]: r for r in chat.turn_digests(chat.format_conversations(rows)).collect()}[1]
    assert digest["loss_sha256"] == hashlib.sha256((said[1][3] * 2).encode()).hexdigest()
    assert chat.format_conversations(rows.limit(0)).count() == 0


def test_a_template_that_rewrites_history_is_detected():
    last_only = lambda turns: "".join(f"<{r}>{t if n == len(turns) - 1 else ''}" for n, (r, t) in enumerate(turns))
    assert chat.locate_turns([("user", "a"), ("assistant", "b")], last_only)[1] is None


@pytest.mark.parametrize("capacity", [1, 7, 64])
def test_plan_needs_as_many_sequences_as_best_fit_by_falling_length(capacity):
    r = random.Random(capacity)
    counts = Counter(r.randint(1, capacity) for _ in range(500))
    sequences = defaultdict(list)
    for slot in packing.best_fit(counts, capacity):
        for i in range(slot.n):
            sequences[slot.first_sequence + i].append((slot.offset, slot.length))
    assert Counter(n for s in sequences.values() for _, n in s) == counts
    rooms = []
    for n in sorted(counts.elements(), reverse=True):
        fits = [i for i, room in enumerate(rooms) if room >= n]
        if fits:
            rooms[min(fits, key=rooms.__getitem__)] -= n
        else:
            rooms.append(capacity - n)
    assert len(sequences) == len(rooms)


def test_packed_pieces_hold_all_ids_without_gaps(docs):
    rows = packing.pack_documents(docs, WORDS, capacity=500).collect()
    whole, sequences = defaultdict(bytes), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["piece"])):
        assert r["start"] == len(whole[r["doc_id"]]) // 4
        whole[r["doc_id"]] += r["ids"]
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert whole == {i: u4([*library_ids(t), 0]) for i, t in enumerate(TEXTS)}
    for pieces in sequences.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:k]) for k in range(len(pieces))]
        assert sum(n for _, n in pieces) <= 500
    assert packing.pack_documents(docs.limit(0), WORDS).count() == 0


def test_byte_ids_equal_the_librarys_and_decode_to_the_text(docs):
    rows = byte_bpe.decode_documents(byte_bpe.encode_documents(docs, RANKS), RANKS).collect()
    bpe = byte_bpe.encoding(RANKS)
    assert {r["doc_id"]: (bytes(r["ids"]), bytes(r["decoded"])) for r in rows} == {
        i: (u4(bpe.encode_ordinary(t or "")), (t or "").encode()) for i, t in enumerate(TEXTS)}


def test_token_store_round_trip(spark, docs, tmp_path):
    token_store.write_store(docs, f"{tmp_path}/s", WORDS, end_id=2)
    at = 0
    for r in sorted(token_store.read_store(spark, f"{tmp_path}/s").collect()):
        assert (r["start"], bytes(r["ids"])) == (at, u4([*library_ids(TEXTS[r["doc_id"]]), 2]))
        at += len(r["ids"]) // 4
    assert token_store.read_document(spark, f"{tmp_path}/s", 4) == [*library_ids(TEXTS[4]), 2]
    assert token_store.read_document(spark, f"{tmp_path}/s", 99) is None
    token_store.write_store(docs.limit(0), f"{tmp_path}/empty", WORDS, end_id=2)
    assert token_store.read_store(spark, f"{tmp_path}/empty").count() == 0


def test_exact_copies(docs):
    rows = {r["doc_id"]: r for r in bloom_dedup.exact_groups(docs).collect()}
    assert {i: (r["keep_id"], r["group_size"], r["kept"]) for i, r in rows.items()} == {
        i: (max(same), len(same), i == max(same)) for i, t in enumerate(TEXTS)
        for same in [[k for k, u in enumerate(TEXTS) if (u or "") == (t or "")]]}
    kept = bloom_dedup.drop_exact_copies(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(i for i, r in rows.items() if r["kept"])
    assert bloom_dedup.drop_exact_copies(docs.limit(0)).count() == 0


def test_near_copies_share_a_class_and_others_do_not(spark):
    rows, group = [], {}
    for g in range(12):
        base = prose(100 + g, 200).split()
        for k in range(4):
            edited = list(base)
            if k:
                edited[20 * k] = "changed"  # five of 196 shingles
            rows.append((10 * g + k, " ".join(edited)))
            group[10 * g + k] = 10 * g
    alone = [(900, None), (901, ""), (902, "one two"), (903, prose(7, 400)), (904, " ".join(prose(7, 400).split()[:150]))]
    docs = spark.createDataFrame([*rows, *alone, (905, "One  two")], "doc_id bigint, text string").withColumn("key", F.lit("x"))
    found = {r["doc_id"]: r["class_id"] for r in order_minhash.near_duplicate_classes(docs).collect()}
    assert found == group | {i: i for i, _ in alone} | {905: 902}
    kept = order_minhash.drop_near_copies(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == set(found.values())
    assert order_minhash.near_duplicate_classes(docs.limit(0)).count() == 0


def test_twins_are_found_among_many_texts_of_one_template(spark):
    # made-up texts of 100 shingles: all share 87 (similarity 0.77), the two of a pair share 90 (0.82)
    form, pairs = prose(50, 91), 400
    rows = [(g + pairs * k, f"{form} a{g} b{g} c{g} " + " ".join(f"{w}{g}x{k}" for w in "defghijklm"))
            for g in range(pairs) for k in range(2)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {r["doc_id"]: r["class_id"] for r in order_minhash.near_duplicate_classes(docs).collect()}
    assert sum(found[i] != i % pairs for i in found) == 0


def test_short_texts_with_words_appended_share_a_class(spark):
    # made-up texts of 8 to 16 words, and the same with one word more, or two from 12 words on: similarity 0.8 or more
    rows = []
    for i in range(180):
        words = [f"{w}{i}" for w in "abcdefghijklmnopqr"]
        n = 8 + i % 9
        rows += [(2 * i, " ".join(words[:n])), (2 * i + 1, " ".join(words[:n + 1 + (n >= 12)]))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {r["doc_id"]: r["class_id"] for r in order_minhash.near_duplicate_classes(docs).collect()}
    assert sum(found[i] != i - i % 2 for i in found) == 0


def test_alignment_counts_shingles_in_order_only():
    a = order_minhash.shingles(np.arange(100, dtype=np.uint64))
    assert order_minhash.aligned_similarity(a, a) == 1
    assert order_minhash.aligned_similarity(a, np.concatenate([a[48:], a[:48]])) < 0.8


def test_toxic_words_are_found_with_gaps_and_insertions():
    # made-up insults in made-up prose
    texts = [prose(i, 60) + (" zwerkol" if i % 4 == 0 else " krumpfit" if i % 4 == 1 else "") for i in range(400)]
    toxic = np.array([i % 4 < 2 for i in range(400)])
    model = toxicity.fit(texts, toxic)
    unseen = [prose(1000 + i, 60) for i in range(50)]
    clean = toxicity.scores(model, pa.array(unseen))
    for spelling in ("zwerkol", "zwer-kol", "z w e r k o l", "zwerxkol"):
        assert toxicity.scores(model, pa.array([f"{t} {spelling}" for t in unseen])).min() > clean.max()
    assert ((clean >= 0.7).sum(), np.isfinite(toxicity.scores(model, pa.array([None, "", "x" * 99_999]))).all()) == (0, True)
    assert toxicity.scores(toxicity.fit([], np.array([])), pa.array(["a"]))[0] < 0.5


def test_one_sure_insult_is_enough():
    # made-up insults, two to five of them in each toxic training text, in made-up prose
    insults = "zwerkol krumpfit blexjaw quandrix wuzzkeg jyxplim".split()
    several = lambda i: " ".join(random.Random(i).sample(insults, 2 + i % 4))
    texts = [f"{prose(i, 60)} {several(i)}" if i % 4 == 0 else prose(i, 60) for i in range(600)]
    model = toxicity.fit(texts, np.arange(600) % 4 == 0)
    unseen = [prose(2000 + i, 60) for i in range(60)]
    assert toxicity.scores(model, pa.array(unseen)).max() < 0.7
    for form in ("{}", "{0} {0} {0} {0} {0}", "{}!!"):
        single = [f"{t} {form.format(insults[i % 6])} {t}" for i, t in enumerate(unseen)]
        assert toxicity.scores(model, pa.array(single)).min() >= 0.7


def test_quality_is_told_by_form(docs):
    # made-up good prose in sentences of a few words, and bad text that repeats words or strings signs together
    sentences = lambda i: " ".join(prose(97 * i + k, 5 + (i + k) % 6).capitalize() + "." for k in range(10))
    bad = lambda i: " ".join(w + "%%%" for w in prose(i, 80).split()) if i // 6 % 2 else " ".join([prose(i, 1)] * 60)
    model = quality.fit([sentences(i) if i % 3 else bad(i) for i in range(300)], np.array([i % 3 > 0 for i in range(300)]))
    good, poor = (quality.scores(model, pa.array([f(1000 + i) for i in range(60)])) for f in (sentences, bad))
    assert (good >= 0.5).mean() > 0.9 and (poor < 0.5).mean() > 0.9
    assert quality.score_quality(docs, model).filter("score between 0 and 1").count() == len(TEXTS)
    assert quality.drop_poor(docs, model, 0.0).columns == docs.columns


def test_nearest_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((3000, 24)) * rng.uniform(0.5, 2, (3000, 1))
    odd = [(5000, None), (5001, [0.0] * 24), (5002, [float("nan")] * 24), (5003, [None] * 24), (5004, [1.0, 2.0]), (5005, [])]
    rows = spark.createDataFrame([*((i, v.tolist()) for i, v in enumerate(vectors)), *odd], "vec_id bigint, embedding array<double>")
    found = defaultdict(list)
    for r in collision_search.nearest_vectors(rows, rows.filter("vec_id % 100 = 0"), k=10).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append(r["vec_id"])
        assert math.isclose(r["score"], vectors[r["query_id"]] @ vectors[r["vec_id"]], abs_tol=1e-9)
    hits = 0
    for q in range(0, 3000, 100):
        products = vectors @ vectors[q]
        products[q] = -np.inf
        hits += len(set(np.argsort(-products)[:10]) & set(found[q]))
    assert hits >= 0.9 * 300 and set(found) == set(range(0, 3000, 100))


def test_repeated_ids_are_found_once(spark):
    rng = np.random.default_rng(1)
    vectors = [(i, rng.standard_normal(8)) for i in range(1000)]
    vectors += [(7, 3 * vectors[0][1] + rng.standard_normal(8) / 10) for _ in range(500)] + vectors[:20] * 2
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in vectors], "vec_id bigint, embedding array<double>")
    found, by_id = defaultdict(list), defaultdict(list)
    for i, v in vectors:
        by_id[i].append(v)
    for r in collision_search.nearest_vectors(rows, rows.filter("vec_id < 5"), k=10).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append(r["vec_id"])
    for q in range(5):
        best = {i: max(v @ vectors[q][1] for v in vs) for i, vs in by_id.items() if i != q}
        assert found[q] == sorted(best, key=best.get, reverse=True)[:10]


def test_language_model_scores(spark):
    rows = [(i, prose(i, 50)) for i in range(300)] + [(300, None), (301, "Ba BA ba"), (301, "Ba BA ba"), (302, LONG)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    held = lambda i: i % 5 == 0
    words = [re.findall("[^\x20\x09-\x0D]+", (t or "").lower()) + ["\n"] for _, t in rows]
    counts = Counter(w for (i, _), ws in zip(rows, words) if not held(i) for w in ws)
    total = sum(counts.values())
    expected = sorted((i, len(ws), sum(w in counts for w in ws), total,
                       round(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in ws), 6)) for (i, _), ws in zip(rows, words))
    got = attention.score_documents(docs, F.col("doc_id") % 5 == 0, WORDS).collect()
    assert sorted((r["doc_id"], r["n_tokens"], r["n_known"], r["train_tokens"], round(r["base_score"], 6)) for r in got) == expected
    assert all(r["score"] < 0 for r in got)
    assert attention.score_documents(docs.limit(0), F.lit(False), WORDS).count() == 0


def test_long_texts_teach_subwords(spark):
    # made-up prose, and words that only one long text has
    r = random.Random(4)
    story = lambda n: " ".join(r.choices("river mountain water forest winter summer".split(), k=n))
    rows = [(i, prose(i, 50)) for i in range(300)] + [(1000, story(5000)), (1001, story(200))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    held_out = attention.score_documents(docs, F.col("doc_id") == 1001, WORDS).filter("held_out").first()
    assert held_out["score"] / held_out["n_tokens"] > -1


def test_windows_score_each_subword_alike_wherever_a_batch_begins():
    ids, bounds = word_encoder(WORDS).encode(pa.array([prose(i, 100) for i in range(60)]))
    model = attention.fit(ids, bounds, word_encoder(WORDS).size)
    together = attention.log_chances(model, *attention.streams(model.place, ids, bounds))
    first = attention.log_chances(model, *attention.streams(model.place, ids[:bounds[1]], bounds[:2]))
    assert np.allclose(together[:len(first)], first, atol=1e-4)


def test_attention_learns_from_all_texts_in_rounds(spark, monkeypatch):
    monkeypatch.setattr(attention, "STEPS", 4)
    encoder = word_encoder(WORDS)
    ids, bounds = encoder.encode(pa.array([prose(i, 100) for i in range(600)]))
    place = attention.places(np.bincount(ids, minlength=encoder.size))
    before = attention.untrained(encoder.size, place, attention.pair_counts(place, ids, bounds))
    stored = spark.createDataFrame([(ids[a:b].astype("<u4").tobytes(),) for a, b in zip(bounds[:-1], bounds[1:])], "ids binary")
    positions = len(ids) + len(bounds) - 1
    assert positions // attention.BATCH >= 2 * attention.STEPS  # several rounds and tasks
    after = attention.learn_from_all(before, stored.repartition(3), positions)
    mean = lambda model: attention.log_chances(model, *attention.streams(place, ids, bounds)).mean()
    assert mean(after) > mean(before)
    # subwords that occur in any text have learnt something
    seen = np.unique(place[ids])
    assert (after.value[seen] != before.value[seen]).any(axis=1).all()
