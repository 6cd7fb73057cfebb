import random
import re

import pyarrow as pa

from orderlens.llm.tokens import word_hashes


def test_words_of_odd_texts():
    rng = random.Random(4)
    texts = ["".join(rng.choices("abAB \t\n\v\x1fé ", k=rng.randint(0, 40))) for _ in range(300)]
    texts += [None, "", "  ", "ab" * 200_000 + " ab", *["word " * 60_000] * 2]
    for column in (pa.array(texts), pa.array(["x", *texts]).slice(1), pa.array(texts, pa.large_string())):
        hashes, bounds = word_hashes(column)
        expected = [[w.translate({65: 97, 66: 98}) for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")] for t in texts]
        assert [b - a for a, b in zip(bounds, bounds[1:])] == [len(e) for e in expected]
        pairs = set(zip(hashes.tolist(), (w for e in expected for w in e)))
        assert len(pairs) == len({h for h, _ in pairs}) == len({w for _, w in pairs})


def test_no_texts():
    hashes, bounds = word_hashes(pa.array([], pa.string()))
    assert (len(hashes), bounds.tolist()) == (0, [0])
