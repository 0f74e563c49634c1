"""Language identification on made-up languages, each with syllables of its own."""

import random

import numpy as np
import pyarrow as pa

from martwright.llm import language_id

SYLLABLES = {"aa": "ba co di fu ge".split(), "bb": "ski vra tlo pru".split(), "cc": "ωα βε λο".split()}


def said(lang: str, seed: int, words: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices(SYLLABLES[lang], k=r.randint(1, 3))) for _ in range(words))


def test_held_out_texts_and_odd_rows(spark):
    learnt = [(i, said(lang, i, 5 + i % 90), lang, None, "x") for i, lang in enumerate(sorted(SYLLABLES) * 60)]
    model = language_id.fit_languages(spark.createDataFrame(
        [*learnt, (None, None, "aa", None, None), (900, "no label", None, None, None)],
        "doc_id bigint, text string, lang string, score string, known string"))
    held = [(1000 + i, said(lang, 1000 + i, 1 + i % 70), lang) for i, lang in enumerate(sorted(SYLLABLES) * 30)]
    odd = [(1, None, "und"), (2, "", "und"), (3, "12 | 34 ½ —", "und"), (4, said("bb", 7, 400_000), "bb"), (4, said("bb", 7, 400_000), "bb")]
    rows = spark.createDataFrame(held + odd, "doc_id bigint, text string, lang string")
    wanted = {r[0]: r[2] for r in held + odd}
    found = language_id.identify_languages(rows, model).collect()
    assert len(found) == len(held) + len(odd)
    assert np.mean([r["lang"] == wanted[r["doc_id"]] for r in found]) >= 0.98
    assert all(r["lang"] == wanted[r["doc_id"]] and (r["score"] > 0) == (r["lang"] != "und") for r in found if r["doc_id"] < 9)
    assert language_id.identify_languages(rows.limit(0), model).count() == 0


def test_a_strange_text_is_in_no_known_language():
    langs = sorted(SYLLABLES) * 60
    model = language_id.fit([said(x, i, 60) for i, x in enumerate(langs)], langs, np.ones(language_id.PLACES, dtype=np.float32))
    names, scores, known = language_id.identify(model, pa.array([said("aa", 999, 50), "xyzzy qwx jjq " * 30]))
    assert known.tolist() == [True, False] and names[0] == "aa" and scores[0] > 2 * scores[1]


def test_without_training_rows_nothing_is_known(spark):
    rows = spark.createDataFrame([(1, "text", None)], "doc_id bigint, text string, lang string")
    found = language_id.identify_languages(rows, language_id.fit_languages(rows)).first()
    assert tuple(found) == (1, "und", 0.0, False)
