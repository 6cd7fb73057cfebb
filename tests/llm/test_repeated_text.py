import random
from collections import Counter

from orderlens.llm.repeated_text import remove_repeated_text


def cut_by_hand(texts, length):
    """Reference: count every string of the length, and cut what the repeated ones cover."""
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    result = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if counts[d[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        spans = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        result.append((bytes(b for b, g in zip(d, gone) if not g), len(d), sum(gone), spans))
    return result


def test_repeats_are_cut_as_by_hand(spark):
    rng = random.Random(8)

    def prose(n):
        return "".join(rng.choices("abcdé \n", k=n))

    passages = [prose(n) for n in (39, 40, 41, 90, 200)]
    texts = [prose(rng.randint(0, 80)).join(rng.choices(passages, k=rng.randint(1, 3))) + prose(30) for _ in range(40)]
    texts += [prose(300), None, "", "a" * 500, "xyz" * 100, passages[4], passages[4], prose(39)]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, n_spans string")
    got = sorted(remove_repeated_text(docs, 40).collect(), key=lambda r: r["doc_id"])
    assert [(bytes(r["kept_bytes"]), r["n_bytes"], r["n_removed"], r["n_spans"]) for r in got] == cut_by_hand(texts, 40)
    assert remove_repeated_text(docs.limit(0), 40).collect() == []


def test_extra_columns_stay(spark):
    docs = spark.createDataFrame([(1, "ab" * 30, 5, "x", 7)], "doc_id long, text string, count int, spans string, text_key int")
    (row,) = remove_repeated_text(docs, 40).collect()
    assert (row["count"], row["spans"], row["text_key"], row["n_removed"]) == (5, "x", 7, 60)
