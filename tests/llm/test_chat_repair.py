"""Conversation repair against a search through all edit scripts."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from citypulse.llm import chat_repair

SOUND = re.compile(r"(s?(ua)+)?")
TURNS = "conv_id long, turn long, role string, text string, cost string"


def faults_of(turns):
    """Fault of each (role, text), by plain rules."""
    seen, found = set(), []
    for role, text in turns:
        bare = text.strip(" \t\n\v\f\r")
        found.append("blank" if not bare else "duplicate" if (role, text) in seen else None if bare[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def cheapest(turns):
    """Least (cost, script) over all scripts, and the repaired lines."""
    faults, best = faults_of(turns), [(4 * len(turns), "D" * len(turns), [])]

    def search(i, roles, script, cost, lines):
        if cost > best[0][0] or len(roles) > len(turns) + 3:
            return
        if i == len(turns) and SOUND.fullmatch(roles):
            best[0] = min(best[0], (cost, script, lines))
        for name in ("user", "assistant"):
            search(i, roles + name[0], script + "I", cost + 3, [*lines, f"{name}:"])
        if i == len(turns):
            return
        (role, text), cut = turns[i], 3 * (faults[i] == "truncated")
        search(i + 1, roles, script + "D", cost + 4, lines)
        if faults[i] in (None, "truncated"):
            search(i + 1, roles + role[:1], script + "K", cost + cut, [*lines, f"{role}:{text}"])
            for name in ("user", "assistant"):
                search(i + 1, roles + name[0], script + "R", cost + 3 + cut, [*lines, f"{name}:{text}"])

    search(0, "", "", 0, [])
    return best[0]


def test_reports_equal_a_full_search(spark, monkeypatch):
    # Blocks of one, three, five turns and so on, so that short conversations have checkpoints.
    monkeypatch.setattr(chat_repair, "FIRST_BLOCK", 1)
    rng = random.Random(3)
    # Made-up turns: few different texts, so that some repeat.
    texts = ["Yes.", "No!", "and then", " ", "", "Why?", "Go on. \n"]
    made = {c: [(rng.choice(["system", "user", "user", "assistant", "assistant", "tool"]), rng.choice(texts)) for _ in range(c % 5)] for c in range(60)}
    rows = [(c, 10 + 2 * i, role, text, "x") for c, turns in made.items() for i, (role, text) in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in made], "conv_id long")
    report = {r["conv_id"]: r for r in chat_repair.repair_report(spark.createDataFrame(rows, TURNS), ids).collect()}
    assert set(report) == set(made)
    for c, turns in made.items():
        cost, script, lines = cheapest(turns)
        faults, initials = faults_of(turns), [role[0] for role, _ in turns]
        got = report[c]
        assert (got["cost"], got["audit"]) == (cost, script), turns
        assert got["repaired_sha256"] == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        assert [got[k] for k in ("blank", "duplicate", "truncated")] == [faults.count(k) for k in ("blank", "duplicate", "truncated")]
        assert got["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert got["gaps"] == max(0, len(turns) - 1)


def test_long_conversation_keeps_every_turn(spark):
    """A sound conversation of many blocks, one turn cut off in the middle."""
    role = F.when(F.col("id") % 2 == 0, "user").otherwise("assistant")
    end = F.when(F.col("id") == 3000, " and").otherwise(".")
    turns = spark.range(6000).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"), role.alias("role"), F.concat("id", end).alias("text"))
    report = chat_repair.repair_report(turns).collect()
    assert [(r["cost"], r["audit"], r["truncated"]) for r in report] == [(3, "K" * 6000, 1)]


def test_nulls_ties_and_no_rows(spark):
    # Made-up turns with nulls everywhere, equal turns and a repeated row.
    rows = [(None, None, None, None, None), (1, None, "user", "Hi.", None), (1, 4, "assistant", "Yes.", None)]
    rows += [(1, 4, "assistant", "Yes.", None), (2, 1, None, "No role.", None), (2, 1, "user", None, None)]
    turns = spark.createDataFrame(rows, TURNS)
    found = {r["conv_id"]: (r["gaps"], r["blank"], r["duplicate"], r["cost"], r["audit"]) for r in chat_repair.repair_report(turns).collect()}
    assert found == {None: (0, 1, 0, 4, "D"), 1: (0, 0, 1, 4, "KKD"), 2: (0, 1, 0, 8, "DD")}
    assert chat_repair.repair_report(turns.limit(0)).count() == 0
