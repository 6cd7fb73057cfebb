"""Repair of conversations against a plain search over all edits. All turns are made up."""

import hashlib
import random
import re

from orderlens.llm import conversation_repair
from orderlens.llm.conversation_repair import digest_conversations, plan_repairs, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string"


def repair_by_hand(turns):
    """Reference: the least (cost, audit, repaired lines) by dynamic programming over the whole conversation."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] is not None, t[1] or "", t[2] is not None, t[2] or ""))
    seen, counts, best = set(), {"blank": 0, "duplicate": 0, "truncated": 0}, {"": (0, "", ())}

    def put(table, roles, found):
        # All that matters of the roles so far is the last one.
        if re.fullmatch("(s?(ua)*u?)?", roles):
            end = roles[-1:]
            table[end] = min(table.get(end, found), found)

    def insert(table):
        for _ in range(4):
            for end, (cost, audit, lines) in list(table.items()):
                for role in ("user", "assistant"):
                    put(table, {"a": "ua"}.get(end, end) + role[0] if end != "u" else "u" + role[0], (cost + 3, audit + "I", (*lines, f"{role}:")))

    for _, role, text in turns:
        insert(best)
        fault = "blank" if not re.search(r"[^\x20\x09-\x0D]", text or "") else "duplicate" if (role, text) in seen else None
        if not fault and text.rstrip(" \t\n\v\f\r")[-1] not in ".!?":
            fault = "truncated"
        counts[fault] = counts.get(fault, 0) + 1
        seen.add((role, text))
        after = {}
        for end, (cost, audit, lines) in best.items():
            before = {"a": "ua"}.get(end, end)
            put(after, before, (cost + 4, audit + "D", lines))
            if fault not in ("blank", "duplicate"):
                more = 3 if fault else 0
                if role:
                    put(after, before + role[0], (cost + more, audit + "K", (*lines, f"{role}:{text}")))
                for other in ("user", "assistant"):
                    put(after, before + other[0], (cost + more + 3, audit + "R", (*lines, f"{other}:{text}")))
        best = after
    insert(best)
    cost, audit, lines = min(found for end, found in best.items() if end in ("", "a"))
    initials = [(role or "-")[:1] or "-" for _, role, _ in turns]
    numbers = {number for number, _, _ in turns if number is not None}
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        "blank": counts["blank"],
        "duplicate": counts["duplicate"],
        "truncated": counts["truncated"],
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        "cost": cost,
        "audit": audit,
        "lines": "\n".join(lines),
    }


def check(spark, rows, extra=()):
    turns = spark.createDataFrame(rows, SCHEMA)
    every = spark.createDataFrame([(i,) for i in extra], "conv_id long") if extra else None
    plans = plan_repairs(turns, every)
    repaired = repair_conversations(turns, plans)
    digests = {r["conv_id"]: r["repaired_sha256"] for r in digest_conversations(repaired).collect()}
    lines = {}
    for r in sorted(repaired.collect(), key=lambda r: r["place"]):
        lines.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    by_id, found = {}, {r["conv_id"]: r.asDict() for r in plans.collect()}
    for conv, *turn in rows:
        by_id.setdefault(conv, []).append(turn)
    assert set(found) == set(by_id) | set(extra)
    for conv, plan in found.items():
        want = repair_by_hand(by_id.get(conv, []))
        text = want.pop("lines")
        assert {k: plan[k] for k in want} == want, (conv, by_id.get(conv), plan, want)
        assert "\n".join(lines.get(conv, [])) == text
        assert digests.get(conv, hashlib.sha256().hexdigest()) == hashlib.sha256(text.encode()).hexdigest()


def made_up(rng, length):
    texts = ["Hello.", "Why?", "No", "  ", "", None, "Yes! \n", *(f"Answer {i}." for i in range(length))]
    roles = ["system", "user", "assistant", "tool", None, ""]
    turns = []
    for i in range(length):
        role = rng.choice(roles) if rng.random() < 0.2 else ("user", "assistant")[i % 2]
        text = rng.choice(texts) if rng.random() < 0.3 else f"Turn {i}."
        turns.append((None if rng.random() < 0.05 else i - i % 7 % 2, role, text))
    return [turn for turn in turns if rng.random() < 0.9]


def test_repairs_are_the_cheapest_by_hand(spark):
    rng = random.Random(3)
    check(spark, [(conv, *turn) for conv in range(150) for turn in made_up(rng, rng.randint(1, 9))], extra=(900, 3))


def test_long_conversations_are_joined_from_pieces(spark):
    rng = random.Random(4)
    check(spark, [(conv, *turn) for conv in (None, 1, 2) for turn in made_up(rng, 200)])


def test_short_pieces_give_the_same_repair(spark, monkeypatch):
    monkeypatch.setattr(conversation_repair, "PIECE_TURNS", 3)
    rng = random.Random(5)
    check(spark, [(conv, *turn) for conv in range(40) for turn in made_up(rng, 14)])


def test_no_turns(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert plan_repairs(none).collect() == []
    (lost,) = plan_repairs(none, spark.createDataFrame([(7, "x")], "conv_id long, audit string")).collect()
    assert lost.asDict() == {"conv_id": 7, "gaps": 0, "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0, "cost": 0, "audit": ""}
