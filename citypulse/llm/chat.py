"""Chat formatting that provably reads back.

A turn is written as ``<|role|>text</s>`` and a conversation as its turns in
a row.  The parser needs no lookahead: turns end at ``</s>``, a role ends at
the first ``|>``, and ``&lt;``, ``&gt;`` and ``&amp;`` stand for ``<``, ``>``
and ``&``.  Each turn is rendered as it is, parsed, and compared with its
source.  Where the two differ (the text holds a marker or an entity), its
control characters are escaped, after which they cannot differ.  Ordinary text, even
with a lone ``<`` or ``&``, stays as written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, ROLE_END, CLOSE = "<|", "|>", "</s>"
#: In the order of escaping; unescaping goes the other way.
ENTITIES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"))


def escape(text: Column) -> Column:
    for plain, entity in ENTITIES:
        text = F.replace(text, F.lit(plain), F.lit(entity))
    return text


def unescape(text: Column) -> Column:
    for plain, entity in reversed(ENTITIES):
        text = F.replace(text, F.lit(entity), F.lit(plain))
    return text


def _render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(OPEN), role, F.lit(ROLE_END), text, F.lit(CLOSE))


def parse(formatted: Column) -> Column:
    """The turns in a formatted conversation: ``array<struct<role, text>>``."""
    pieces = F.split(formatted, CLOSE)

    def turn(piece: Column) -> Column:
        body = F.substr(piece, F.lit(len(OPEN) + 1))
        role = F.substring_index(body, ROLE_END, 1)
        text = F.substr(body, F.length(role) + len(ROLE_END) + 1)
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    # What follows the last end marker is empty unless the input was cut.
    return F.transform(F.filter(pieces, lambda piece: piece.startswith(OPEN)), turn)


def format_chats(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """``turns(conv_id, turn, role, text)`` to one row per conversation:
    ``(conv_id, formatted, loss_spans)``.

    ``loss_spans`` lists ``struct<start, end>`` in characters (end exclusive) of
    ``formatted``: the texts, without markers, of all turns whose role is ``learn_from``.
    Turns go by ``turn``, nulls first, then by role and text; repeated rows
    are repeated turns.  Null roles and texts are empty; turns without a
    ``conv_id`` make up one conversation."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    source = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    plain = _render(F.col("role"), F.col("text"))
    same = parse(plain) == F.array(F.struct("role", "text"))
    written = source.withColumns(
        {
            "_role": F.when(same, F.col("role")).otherwise(escape(F.col("role"))),
            "_text": F.when(same, F.col("text")).otherwise(escape(F.col("text"))),
        }
    ).withColumn("_turn", _render(F.col("_role"), F.col("_text")))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    text_end = F.sum(F.length("_turn")).over(order.rowsBetween(Window.unboundedPreceding, 0)) - len(CLOSE)
    placed = written.withColumns({"_place": F.row_number().over(order), "_end": text_end})
    span = F.struct((F.col("_end") - F.length("_text")).alias("start"), F.col("_end").alias("end"))
    return placed.groupBy("conv_id").agg(
        F.array_join(F.sort_array(F.collect_list(F.struct("_place", "_turn")))["_turn"], "").alias("formatted"),
        F.sort_array(F.collect_list(F.when(F.col("role") == learn_from, span))).alias("loss_spans"),
    )


def read_back(chats: DataFrame) -> DataFrame:
    """What a reader of :func:`format_chats`'s output finds, as digests.

    Per conversation: ``n_turns``, ``turns_sha256`` over role, line feed, text, line feed of
    each turn, ``loss_chars`` and ``loss_sha256`` of the text under the loss
    mask, and ``formatted_chars``."""
    turns = F.transform(parse(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    under = F.transform(
        "loss_spans",
        lambda s: unescape(F.substr(F.col("formatted"), (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))),
    )
    found = chats.select("conv_id", F.length("formatted").cast("long").alias("formatted_chars"), turns.alias("_turns"), F.array_join(under, "").alias("_loss"))
    return found.select(
        "conv_id",
        F.size("_turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join("_turns", ""), 256).alias("turns_sha256"),
        F.length("_loss").cast("long").alias("loss_chars"),
        F.sha2("_loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
