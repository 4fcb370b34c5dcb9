"""Repairing damaged conversations with the fewest edits.

A sound conversation is an optional system turn and then user and assistant
turns by turns, ending with the assistant.  Turns may be kept, given another
role or deleted, and empty ones inserted, each at a cost.  The cheapest edits
follow from a dynamic program over the turns: what it costs to finish from each
of four states.  Of equally cheap scripts the least in ASCII order is taken.

Costs are kept only at checkpoints, whose distance grows with the square root of the
place in the conversation.  A block between two checkpoints first gives a four by four
table of costs, then its exits for each entry, and last its edits; inner
costs are computed again each time.  Blocks work on their own, so a conversation of any
length is spread over many tasks, and what joins its blocks is a few numbers for each.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citypulse.llm.common import stored
from citypulse.operators.ordering import with_running_number

#: Spaces between words.
BLANKS = " \t\n\x0b\x0c\r"
DELETE, INSERT, REROLE, CUT_OFF = 4, 3, 3, 3
#: States: nothing yet, after the system turn, after a user turn, after an assistant turn.
STATES = 4
#: State after a user or assistant turn that fits.
FOLLOWING = (2, 2, 3, 2)
NEVER = 1 << 40
#: Turns before the first checkpoint.
FIRST_BLOCK = 64
ROLES = "sua"


def _kept(state: int, role: int) -> int | None:
    """State after keeping a turn whose role starts with ``ROLES[role]``; none if it does not fit."""
    if role == 0:
        return 1 if state == 0 else None
    return FOLLOWING[state] if role == FOLLOWING[state] - 1 else None


def _row_costs(code: int) -> np.ndarray:
    """Least cost of getting past a turn, from each state to each, without insertions.  ``code`` is three times the
    role's place in :data:`ROLES` (3: another role) plus 0 for a sound turn, 1 for one cut off, 2 for one that has to go."""
    role, fault = divmod(code, 3)
    costs = np.full((STATES, STATES), NEVER)
    for state in range(STATES):
        if fault < 2:
            costs[state, FOLLOWING[state]] = REROLE + CUT_OFF * fault
            after = _kept(state, role)
            if after is not None:
                costs[state, after] = CUT_OFF * fault
        costs[state, state] = min(costs[state, state], DELETE)
    return costs


def _joined(first: np.ndarray, then: np.ndarray) -> np.ndarray:
    """Costs of two stretches in a row."""
    return (first[:, :, None] + then[None, :, :]).min(axis=1)


def _insertions() -> np.ndarray:
    costs = np.full((STATES, STATES), NEVER)
    for state in range(STATES):
        at, spent = state, 0
        for _ in range(STATES):
            costs[state, at] = min(costs[state, at], spent)
            at, spent = FOLLOWING[at], spent + INSERT
    return costs


INSERTIONS = _insertions()
#: Costs of a turn of each code, insertions before it included.
PASSING = np.stack([_joined(INSERTIONS, _row_costs(code)) for code in range(12)])
#: Cost of ending in each state: only an empty conversation or one that ends with the assistant is sound.
ENDING = np.minimum(INSERTIONS[:, 0], INSERTIONS[:, 3])


def block_costs(codes: np.ndarray) -> np.ndarray:
    """Least cost from each state before a block to each after it."""
    costs = np.where(np.eye(STATES, dtype=bool), 0, NEVER)
    for code in codes:
        costs = np.minimum(_joined(costs, PASSING[code]), NEVER)
    return costs


def block_edits(codes: np.ndarray, ahead: np.ndarray, state: int, last: bool) -> tuple[list[str], int]:
    """The edits of each turn of a block, entered in ``state``, and the state after it.

    ``ahead`` is the cost of finishing from each state after the block.  An edit is its initial and the
    initial of its turn's role; insertions stand before the turn they precede, or
    after the ``last`` one."""
    costs = [ahead]
    for code in codes[::-1]:
        costs.append((PASSING[code] + costs[-1]).min(axis=1))
    costs.reverse()
    script = []
    for i, code in enumerate(codes):
        edits, then, (role, fault) = "", costs[i + 1], divmod(int(code), 3)
        while True:
            here, following = costs[i][state], FOLLOWING[state]
            after = _kept(state, role)
            if DELETE + then[state] == here:
                edits += "D-"
                break
            if INSERT + costs[i][following] == here:
                edits, state = edits + "I" + ROLES[following - 1], following
            elif fault < 2 and after is not None and CUT_OFF * fault + then[after] == here:
                edits, state = edits + "K-", after
                break
            else:
                edits, state = edits + "R" + ROLES[following - 1], following
                break
        script.append(edits)
    while last and ENDING[state]:
        state = FOLLOWING[state]
        script[-1] += "I" + ROLES[state - 1]
    return script, state


def find_faults(turns: DataFrame) -> DataFrame:
    """``turns`` with ``number``, their place in the conversation (by turn, nulls first, then role and text), and ``fault``.

    The first that applies: ``blank`` (no word), ``duplicate`` (role and text occur earlier), ``truncated`` (the last
    character is no ``.``, ``!`` or ``?``), or null.  A null role or text counts as one space."""
    filled = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    ordered = filled.withColumns({"_start": F.left("text", F.lit(64)), "_hash": F.sha2("text", 256)})
    rows = stored(with_running_number(ordered, ["conv_id"], ["turn", "role", "_start", "_hash"]), "numbered-turns")
    first = rows.groupBy("conv_id", "role", "_hash").agg(F.min("number").alias("_first"))
    first = first.select(F.col("conv_id").alias("_conv"), "_first")
    end = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    fault = (
        F.when(end == "", "blank")
        .when(F.col("_first").isNull(), "duplicate")
        .when(~end.isin(".", "!", "?"), "truncated")
    )
    # Each turn meets at most one row, so long conversations stay spread.
    here = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("number") == F.col("_first"))
    found = rows.join(first, here, "left").withColumn("fault", fault)
    return found.select("conv_id", "turn", "number", "role", "text", "fault")


def _role_code(role: str) -> Column:
    at = F.instr(F.lit(ROLES), F.left(role, F.lit(1)))
    return F.when((F.length(role) == 0) | (at == 0), 3).otherwise(at - 1)


def _per_block(kind: str, work: Callable[..., object]) -> Callable[..., Column]:
    """A column function that applies ``work`` to the values of each row."""

    @F.pandas_udf(kind)
    def column(*values: pd.Series) -> pd.Series:
        return pd.Series([work(*row) for row in zip(*values, strict=True)], dtype=object)

    return column


def _costs_ahead(blocks: pd.DataFrame) -> pd.DataFrame:
    """Checkpoints of one conversation, from its end."""
    blocks = blocks.sort_values("block", ascending=False)
    ahead, after = [], ENDING
    for costs in blocks["costs"]:
        ahead.append(after)
        after = (np.array(costs).reshape(STATES, STATES) + after).min(axis=1)
    last = np.arange(len(blocks)) == 0
    return pd.DataFrame({"conv_id": blocks["conv_id"], "block": blocks["block"], "ahead": ahead, "last": last})


def _entries(blocks: pd.DataFrame) -> pd.DataFrame:
    """The state in which the chosen edits enter each block of one conversation."""
    blocks = blocks.sort_values("block")
    entries, state = [], 0
    for exits in blocks["exits"]:
        entries.append(state)
        state = int(exits[state])
    return pd.DataFrame({"conv_id": blocks["conv_id"], "block": blocks["block"], "entry": entries})


def repair_edits(faults: DataFrame) -> DataFrame:
    """The cheapest edits for the rows of :func:`find_faults`: ``(conv_id, number, step, edit, role, text, cost)``.

    One row per edit, in the order of ``number`` and ``step``.  ``edit`` is ``K`` (keep), ``R`` (another role), ``D`` (delete)
    or ``I`` (insert an empty turn next to turn ``number``).  ``role`` and ``text`` are what the edit leaves,
    or what it deletes.  Blank and duplicate turns are always deleted."""
    fault = F.when(F.col("fault").isNull(), 0).when(F.col("fault") == "truncated", 1).otherwise(2)
    coded = faults.select(
        "conv_id",
        F.floor(F.sqrt((F.col("number") - 1) / FIRST_BLOCK)).alias("block"),
        F.struct("number", (3 * _role_code("role") + fault).cast("int").alias("code")).alias("turn"),
    )
    listed = coded.groupBy("conv_id", "block").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    blocks = listed.select("conv_id", "block", F.col("turns.code").alias("codes"), F.col("turns")[0]["number"].alias("start"))
    blocks = stored(blocks, "turn-blocks")

    costs = _per_block("array<long>", lambda codes: block_costs(codes).ravel())
    exits = _per_block(
        "array<int>", lambda codes, ahead: [block_edits(codes, np.array(ahead), s, False)[1] for s in range(STATES)]
    )
    edits = _per_block(
        "array<string>", lambda codes, ahead, entry, last: block_edits(codes, np.array(ahead), int(entry), bool(last))[0]
    )
    kind = faults.schema["conv_id"].dataType.simpleString()
    # A first block that is not full is a whole conversation: most are, and need no checkpoints.
    whole = (F.col("block") == 0) & (F.size("codes") < FIRST_BLOCK)
    short, blocks = blocks.where(whole), blocks.where(~whole)
    ahead = blocks.select("conv_id", "block", costs("codes").alias("costs")).groupBy("conv_id").applyInPandas(
        _costs_ahead, f"conv_id {kind}, block long, ahead array<long>, last boolean"
    )
    with_costs = stored(_with(blocks, ahead), "turn-checkpoints")
    entries = with_costs.select("conv_id", "block", exits("codes", "ahead").alias("exits")).groupBy("conv_id").applyInPandas(
        _entries, f"conv_id {kind}, block long, entry int"
    )
    at_end = {"ahead": F.array(*[F.lit(int(c)) for c in ENDING]).cast("array<long>"), "last": F.lit(True), "entry": F.lit(0)}
    entered = _with(with_costs, entries).unionByName(short.withColumns(at_end))
    scripts = entered.select("conv_id", "start", edits("codes", "ahead", "entry", "last").alias("script"))
    each = scripts.select(F.col("conv_id").alias("_conv"), "start", F.posexplode("script").alias("at", "edits"))
    here = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("number") == F.col("start") + F.col("at"))
    steps = faults.join(each, here).select(
        "conv_id", "number", "role", "text", "fault", F.posexplode(F.regexp_extract_all("edits", F.lit("(..)"))).alias("step", "pair")
    )
    edit, given = F.left("pair", F.lit(1)), F.right("pair", F.lit(1))
    role = F.when(given == "u", "user").when(given == "a", "assistant").otherwise(F.col("role"))
    price = F.when(edit == "D", DELETE).when(edit == "I", INSERT).when(edit == "R", REROLE).otherwise(0)
    cut_off = F.when(edit.isin("K", "R") & F.col("fault").eqNullSafe("truncated"), CUT_OFF).otherwise(0)
    text = F.when(edit == "I", "").otherwise(F.col("text"))
    return steps.select(
        "conv_id", "number", "step", edit.alias("edit"), role.alias("role"), text.alias("text"), (price + cut_off).alias("cost")
    )


def _with(blocks: DataFrame, found: DataFrame) -> DataFrame:
    """``blocks`` with the further columns of ``found``, which has one row for each."""
    found = found.withColumnsRenamed({"conv_id": "_conv", "block": "_block"})
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("block") == F.col("_block"))
    return blocks.join(found, same).drop("_conv", "_block")


def _illegal_neighbours(faults: DataFrame) -> DataFrame:
    """Per conversation, how often the roles of two turns in a row do not fit."""
    initial = F.left("role", F.lit(1))
    sides = F.array(
        F.struct(F.col("number").alias("pair"), initial.alias("right"), F.lit(None).cast("string").alias("left")),
        F.struct((F.col("number") + 1).alias("pair"), F.lit(None).cast("string").alias("right"), initial.alias("left")),
    )
    pairs = faults.select("conv_id", F.inline(sides)).groupBy("conv_id", "pair").agg(F.max("left").alias("l"), F.max("right").alias("r"))
    wrong = ~F.concat("l", "r").isin("su", "ua", "au")
    return pairs.groupBy("conv_id").agg(F.count_if(wrong).alias("illegal"))


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: its faults, the edits that repair it and a digest of the result.

    ``(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256)``.  ``gaps`` counts the turn
    numbers missing between the least and the greatest; ``audit`` has one initial per edit.
    ``conversations(conv_id)`` names conversations that must appear even if all their turns are
    lost; those have zeros and empty results.  A null ``conv_id`` is a conversation of its own.
    ``audit`` and the digest are single values over all turns, so here each conversation comes together."""
    faults = stored(find_faults(turns), "turn-faults")
    spread = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    kinds = [F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")]
    counts = faults.groupBy("conv_id").agg(F.coalesce(spread, F.lit(0)).cast("long").alias("gaps"), *kinds)
    line = F.when(F.col("edit") != "D", F.concat_ws(":", "role", "text"))
    steps = F.sort_array(F.collect_list(F.struct("number", "step", "edit", line.alias("line"))))
    edits = repair_edits(faults).groupBy("conv_id").agg(F.sum("cost").alias("cost"), steps.alias("steps"))
    edits = edits.select(
        "conv_id",
        "cost",
        F.array_join("steps.edit", "").alias("audit"),
        F.sha2(F.array_join("steps.line", "\n"), 256).alias("repaired_sha256"),
    )
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    report = ids.distinct()
    for part in (counts, _illegal_neighbours(faults), edits):
        part = part.withColumnRenamed("conv_id", "_conv")
        report = report.join(part, F.col("conv_id").eqNullSafe(F.col("_conv")), "left").drop("_conv")
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return report.select(
        "conv_id",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in numbers],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
