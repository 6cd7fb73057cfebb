import random

import numpy as np

from orderlens.llm import language_id
from orderlens.llm.language_id import codewords, identify_language, train_language_model

SYLLABLES = {"aa": "ka lo mi nu", "bb": "ßt öch ung ver", "cc": "éa oui ment tre", "dd": "ción ñor esa llo"}


def made_up_text(rng, lang, words):
    parts = SYLLABLES[lang].split() + ["re", "an"]
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(words))


def test_codewords_are_far_apart():
    for n in (2, 3, 4, 6, 7, 40):
        codes = codewords(n)
        distance = (codes[:, None] != codes[None]).sum(axis=2) + np.eye(n) * 99
        assert len(codes) == n and distance.min() >= (1 if n == 2 else 2 if n == 3 else 3)
    assert codewords(1).shape[0] == 1


def test_held_out_accuracy_and_odd_texts(spark):
    rng = random.Random(3)
    rows = [(i, made_up_text(rng, lang, rng.randint(15, 60)), lang, "old") for i, lang in enumerate(sorted(SYLLABLES) * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    model = train_language_model(docs.where("doc_id % 3 != 2"))
    odd = [(900, None), (901, ""), (902, "12 % 34"), (903, "ung " * 2_500_000), (904, "X"), (904, "X")]
    tested = docs.where("doc_id % 3 = 2").drop("lang").unionByName(spark.createDataFrame(odd, "doc_id long, text string"), True)
    got = identify_language(tested, model).select("doc_id", "lang_pred", "score").collect()
    assert len(got) == 80 + len(odd)
    found = {r["doc_id"]: r["lang_pred"] for r in got}
    assert [found[i] for i in (900, 901, 902, 903)] == ["und", "und", "und", "bb"]
    assert found[904] in SYLLABLES
    assert np.mean([found[i] == lang for i, _, lang, _ in rows if i % 3 == 2]) > 0.95
    assert all(0 <= r["score"] <= 1 for r in got)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "abc", None)], "doc_id long, text string, lang string")
    assert identify_language(docs, train_language_model(docs)).first()["lang_pred"] == "und"
    assert identify_language(docs.limit(0), train_language_model(docs)).collect() == []


def test_every_labelled_language_is_learned(spark, monkeypatch):
    rng = random.Random(5)
    rows = []
    for k in range(230):  # made-up languages, each of a few syllables of its own
        syllables = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=3)) for _ in range(6)]
        for _ in range(4 if k < 200 else 3):
            rows.append((len(rows), " ".join("".join(rng.choices(syllables, k=2)) for _ in range(40)), f"l{k:03}"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").coalesce(4)
    model = train_language_model(docs)
    assert model.languages == [f"l{k:03}" for k in range(230)]
    got = identify_language(docs, model).select("lang", "lang_pred").collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in got if r["lang"] >= "l200"]) > 0.95
    monkeypatch.setattr(language_id, "TRAINING_TEXTS", 50)
    assert train_language_model(docs).languages == model.languages
