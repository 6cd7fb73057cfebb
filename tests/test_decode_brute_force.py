"""The JSON decoder against a plain-Python decoder on random messages.

Every message is made up for the test, including the deliberately broken ones.
"""

import json
import math
import random

from orderlens.functions.json_codec import decode_events
from orderlens.schemas import EVENT_FIELDS

TEXTS = ["", " ", "NaN", '"NaN"', "a: NaN, b", "ratio NaN}", "back\\slash", 'say "hi"', "咲桜 é", "tab\there", "x,y}", "null"]


def random_value(rng, type_name):
    kind = rng.choice(["missing", "null", "nan", "text", "int", "big", "float", "bool"])
    if kind == "missing":
        return kind, None
    return kind, {
        "null": None,
        "nan": float("nan"),
        "text": rng.choice(TEXTS),
        "int": rng.randint(-50, 50),
        "big": rng.choice([2**31, -(2**31) - 1, 3_000_000_000]),
        "float": rng.choice([2.0, 0.5, 32.27, -1.25]),
        "bool": rng.choice([True, False]),
    }[kind]


def expected_value(kind, value, type_name):
    if kind in ("missing", "null", "nan"):
        return None
    if type_name == "string":
        if kind == "bool":
            return "true" if value else "false"
        return value if kind == "text" else (str(value) if kind in ("int", "big") else None)
    if type_name == "int":
        return value if kind == "int" else None
    return float(value) if kind in ("int", "big", "float") else None


def random_message(rng):
    fields, expected = {}, {}
    for name, type_name in EVENT_FIELDS:
        kind, value = random_value(rng, type_name)
        if type_name == "string" and kind == "float":
            kind, value = "int", 7
        if kind != "missing":
            fields[name] = value
        expected[name] = expected_value(kind, value, type_name)
    if rng.random() < 0.1:
        fields["Order_Date"] = "2024-01-01"
    text = json.dumps(fields, ensure_ascii=rng.random() < 0.5)
    shape = rng.random()
    if shape < 0.05:
        return text[: len(text) // 2], {name: None for name, _ in EVENT_FIELDS}
    if shape < 0.08:
        return "[" + text + "]", {name: None for name, _ in EVENT_FIELDS}
    return text, expected


def same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return a == b or (math.isnan(a) and math.isnan(b))
    return a == b


def test_decoder_matches_plain_python(spark):
    rng = random.Random(20240105)
    cases = [random_message(rng) for _ in range(600)]
    df = spark.createDataFrame([(i, bytearray(t.encode("utf-8"))) for i, (t, _) in enumerate(cases)], "id int, value binary")
    decoded = {row.id: row.asDict() for row in decode_events(df, keep=["id"]).collect()}
    mismatches = []
    for i, (text, expected) in enumerate(cases):
        for name, _ in EVENT_FIELDS:
            if not same(decoded[i][name], expected[name]):
                mismatches.append((text, name, decoded[i][name], expected[name]))
    assert not mismatches, mismatches[:5]
    filled = sum(v is not None for _, expected in cases for v in expected.values())
    assert filled > 2000
