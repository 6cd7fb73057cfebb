import random

from orderlens.llm.toxicity import score_toxicity, train_toxicity_chain

INSULTS = ["grobnik", "vleet"]  # invented words that stand for insults in these tests
PLAIN = [a + b for a in ("ba", "do", "ki", "lu") for b in ("ren", "tos", "mal")]


def made_up_documents(n, start):
    rng = random.Random(start)
    for i in range(start, start + n):
        toxic = i % 5 == 0
        words = rng.choices(PLAIN, k=rng.randint(5, 40)) + ([rng.choice(INSULTS).upper() + "!"] if toxic else [])
        rng.shuffle(words)
        yield i, " ".join(words), int(toxic), int(toxic and i % 2 == 0)


def test_held_out_documents_are_told_apart(spark):
    rows = list(made_up_documents(600, 0))
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2], r[3]) for r in rows], "doc_id long, toxic int, insult int")
    model = train_toxicity_chain(docs, labels, ("toxic", "insult"))
    assert set(INSULTS) <= set(model.words) and model.chain_weights[0].tolist() == [0, 0]
    new = list(made_up_documents(200, 1000))
    odd = [(1, None, None), (2, "", "x"), (3, "fine " * 200_000 + "vleet", None), (3, "fine", None)]
    tested = spark.createDataFrame([(i, t, None) for i, t, *_ in new] + odd, "doc_id long, text string, p_toxic string")
    got = score_toxicity(tested, model).collect()
    assert len(got) == 204
    found = {(r["doc_id"], r["text"]): r["p_toxic"] for r in got}
    assert all((found[i, t] >= 0.5) == bool(toxic) for i, t, toxic, _ in new)
    assert found[3, odd[2][1]] > 0.5 > max(found[1, None], found[2, ""], found[3, "fine"])
    assert score_toxicity(tested.limit(0), model).collect() == []


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    model = train_toxicity_chain(docs, spark.createDataFrame([], "doc_id long, toxic int, insult int"), ("toxic", "insult"))
    assert score_toxicity(docs, model).first()["p_toxic"] < 1e-6
