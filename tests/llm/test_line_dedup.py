import random

from orderlens.llm.line_dedup import remove_repeated_lines


def cut_by_hand(rows, min_words):
    """Reference: cut every line of a run that has enough words and starts earlier elsewhere or in the same text."""
    texts = [(i, [s.strip() for s in t.split("\n")], t.split("\n")) for i, t in sorted(rows)]
    runs, result = {}, {}
    for number, (_, lines, _) in enumerate(texts):
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                run = tuple(s for s in lines[a:b] if s)
                if lines[a] and lines[b - 1]:
                    runs.setdefault(run, (number, a))
    for number, (i, lines, raw) in enumerate(texts):
        gone = set()
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                run = tuple(s for s in lines[a:b] if s)
                if lines[a] and lines[b - 1] and sum(len(s.split()) for s in run) >= min_words and runs[run] != (number, a):
                    gone |= set(range(a, b))
        result[i] = "\n".join(s for k, s in enumerate(raw) if k not in gone)
    return result


def test_repeated_runs_are_cut_as_by_hand(spark):
    rng = random.Random(5)
    pool = [" ".join(rng.choices("abcdef", k=rng.randint(1, 5))) for _ in range(12)] + ["", "  "]
    rows = [(i, "\n".join(rng.choices(pool, k=rng.randint(0, 9)))) for i in range(60)]
    got = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), min_words=6).collect()
    want = cut_by_hand(rows, 6)
    assert {r["doc_id"]: r["text"] for r in got} == want
    assert want != dict(rows)


def test_odd_rows(spark):
    line = "one two three four five six seven eight"
    rows = [(1, line, "x"), (1, line, "x"), (2, f" {line}\r\nnew", None), (3, None, None), (4, "", None), (None, "a b", None), (5, f"{line}\n" * 5000, None)]
    got = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, repeated_spans string"))
    found = sorted(((r["doc_id"] or 0, r["text"]) for r in got.collect()), key=lambda r: r[0])
    assert found == [(0, "a b"), (1, line), (1, line), (2, "new"), (3, None), (4, ""), (5, "")]
    assert remove_repeated_lines(got.limit(0)).collect() == []


def test_a_filter_on_the_text_does_not_cut_it_again(spark):
    docs = spark.createDataFrame([(1, "a b c\nd"), (2, "a b c"), (3, "a b c\ne")], "doc_id long, text string")
    left = remove_repeated_lines(docs, min_words=3).where("trim(text) != ''")
    assert sorted((r["doc_id"], r["text"]) for r in left.collect()) == [(1, "a b c\nd"), (3, "e")]
    assert left._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
