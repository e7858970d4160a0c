"""Conversation repair against every possible sequence of edits, on small invented conversations."""

from __future__ import annotations

import functools
import hashlib
import random
import re

import pytest

from backlogflow.llm import conversation_repair
from backlogflow.llm.conversation_repair import compress, conversation_digests, conversation_repairs, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, place string, audit string"
VALID = re.compile(r"(s?(ua)+)?")
WHITE = " \t\n\x0b\f\r"


def faults_of(turns):
    """Each turn's first fault; ``turns`` are (turn, role, text) in order."""
    seen, faults = set(), []
    for _, role, text in turns:
        end = text.rstrip(WHITE)[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else "")
        seen.add((role, text))
    return faults


def cheapest(turns, faults):
    """(cost, edits, repaired lines) by trying all edits with up to two insertions in one place."""

    @functools.cache
    def options(place):
        if place == len(turns):
            return [(5 * n, "I" * n, tuple((role, "") for role in roles)) for n in range(3) for roles in inserted(n)]
        _, role, text = turns[place]
        own = [(2, "D", ())]
        if faults[place] not in ("blank", "duplicate"):
            extra = 5 * (faults[place] == "truncated")
            own += [(extra, "K", ((role, text),)), *((1 + extra, "R", ((other, text),)) for other in ("user", "assistant"))]
        best = {}
        for n in range(3):
            for roles in inserted(n):
                for cost, edit, lines in own:
                    for later_cost, later, rest in options(place + 1):
                        whole = tuple((r, "") for r in roles) + lines + rest
                        value = (5 * n + cost + later_cost, "I" * n + edit + later, whole)
                        if re.fullmatch(r"a?(ua)*|s(ua)+|", initials(whole)) and value < best.get(initials(whole), (10**9,)):
                            best[initials(whole)] = value
        return list(best.values())

    def inserted(n):
        return [()] if n == 0 else [(r, *more) for r in ("user", "assistant") for more in inserted(n - 1)]

    return min(option for option in options(0) if VALID.fullmatch(initials(option[2])))


def initials(lines):
    return "".join(role[:1] or "-" for role, _ in lines)


def conversations():
    draw = random.Random(8)
    rows = []
    for conv in range(120):
        for turn in range(draw.randint(1, 6)):
            role = draw.choice(["system", "user", "assistant", "user", "assistant", "tool", None, ""])
            text = draw.choice(["Hello.", "What?", "Fine", "no end ", "", None, " \t", f"Words {turn}!\n", f"Unfinished {turn}"])
            rows.append((conv if conv else None, draw.choice([turn, turn, turn, turn + 2, None]), role, text, "clash", "clash"))
    return rows


def test_repairs_are_the_cheapest(spark):
    rows = conversations()
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    repairs = conversation_repairs(turns).cache()
    repaired = repaired_turns(turns, repairs)
    digests = {row["conv_id"]: row["repaired_sha256"] for row in conversation_digests(repaired).collect()}
    got = {row["conv_id"]: row for row in repairs.collect()}
    grouped = {}
    for conv, turn, role, text, *_ in rows:
        grouped.setdefault(conv, []).append((turn, " " if role is None else role, " " if text is None else text))
    assert got.keys() == grouped.keys()
    for conv, turns_of in grouped.items():
        turns_of.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1], hashlib.sha256(t[2].encode()).digest()))
        faults = faults_of(turns_of)
        cost, audit, lines = cheapest(tuple(turns_of), tuple(faults))
        row, numbers = got[conv], [t[0] for t in turns_of if t[0] is not None]
        assert (row["cost"], row["audit"]) == (cost, audit), turns_of
        assert [row[name] for name in ("blank", "duplicate", "truncated")] == [faults.count(name) for name in ("blank", "duplicate", "truncated")]
        assert row["gaps"] == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)
        pairs = [a[1][:1] + b[1][:1] for a, b in zip(turns_of, turns_of[1:])]
        assert row["illegal"] == sum(pair not in ("su", "ua", "au") for pair in pairs)
        text = "\n".join(f"{role}:{text}" for role, text in lines)
        assert digests.get(conv) == (hashlib.sha256(text.encode()).hexdigest() if lines else None)


def test_long_conversations_in_blocks(spark, monkeypatch):
    rows = [(conv, turn, "user" if turn % 3 else "assistant", f"Turn {turn // 2}.", "", "") for conv in (1, 2) for turn in range(200)]
    turns = spark.createDataFrame(rows, SCHEMA)
    whole = {row["conv_id"]: row.asDict() for row in conversation_repairs(turns).collect()}
    monkeypatch.setattr(conversation_repair, "BLOCK", 7)
    assert {row["conv_id"]: row.asDict() for row in conversation_repairs(turns).collect()} == whole
    assert whole[1] == {**whole[2], "conv_id": 1} and len(whole[1]["audit"]) >= 200


def test_no_turns_give_no_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    repairs = conversation_repairs(none)
    assert repairs.count() == 0 and conversation_digests(repaired_turns(none, repairs)).count() == 0


@pytest.mark.parametrize("sequences", [[], ["ua"], ["uaua", "suaua", "uuuuuuuuuuu", "uaua", "xUAx"], ["uaua" * 50, "u" * 33]])
def test_rules_spell_the_sequences(sequences):
    rules, written = compress(sequences)

    def spell(symbol):
        return conversation_repair.SYMBOLS[symbol] if symbol < 9 else "".join(map(spell, rules[symbol - 9]))

    assert ["".join(map(spell, sequence)) for sequence in written] == sequences
