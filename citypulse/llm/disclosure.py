"""Disclosure control: personal data, and words that give it away.

Four kinds of personal data are found by pattern: e-mail addresses, IPv4
addresses, payment card numbers and phone numbers.  Masking them is not enough
when the words around them point to the same person, so the corpus itself says
how much a word reveals.  If a word occurs ``n`` times, ``k`` of them near an
entity, then knowing the word leaves ``log(n / k)`` of the ``log(N / e)``
needed to single out the entity's surroundings (``e`` of ``N`` word places).
The share revealed is::

    1 - log(n / k) / log(N / e)

Words that reveal almost everything are removed from every text that holds the
entity, words that reveal much are cut to their initial.  A word needs
several different surroundings to count, and each of them counts once: copies of a text or of a
signature neither prove nor disprove anything.

Everything here is a DataFrame expression; nothing runs in Python workers.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citypulse.llm.common import stored

#: Kind, pattern, and a cheap test that every text with a match passes.  Possessive
#: repeats and the look-behinds (no start inside a run that has already failed)
#: keep the time linear on texts of any length.
LOCAL, LABEL = r"[A-Za-z0-9._%+-]", r"[A-Za-z0-9-]"
PATTERNS = {
    "email": (rf"(?:\G|(?<!{LOCAL})){LOCAL}++@{LABEL}++(?:\.{LABEL}++)++", "@"),
    "ip": (r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]"),
    "card": (r"[0-9](?:[\x20-]?[0-9])++", r"[0-9](?:[\x20-]?[0-9]){15}"),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]"),
}
SPANS = "array<struct<kind:string,start:int,end:int>>"
MENTIONS = "array<struct<entity:string,before:string,after:string>>"
ZIPPED = "array<struct<before:string,value:string>>"
#: Short words and numbers count too: the corpus tells which of them are common.
WORDS = r"[\p{L}\p{N}]++"
#: Not inside what stands for masked personal data.
NO_MASK = r"(?!(?<=\[)(?:EMAIL|IP|CARD|PHONE)\])"


@dataclass(frozen=True)
class Disclosure:
    """A word is removed from ``remove`` on and shortened from ``generalise`` on, if it
    was seen near the entity in ``contexts`` different surroundings.  ``reach`` is how
    many characters count as near."""

    remove: float = 0.9
    generalise: float = 0.8
    contexts: int = 3
    reach: int = 60


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the digits pass the card checksum: from the right, every second one counts double."""
    digits = F.transform(F.split(F.reverse(_digits(value)), ""), lambda d: F.coalesce(d.try_cast("int"), F.lit(0)))
    twice = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d).otherwise(d * 2 - F.when(d > 4, 9).otherwise(0)))
    return F.aggregate(twice, F.lit(0), lambda a, d: a + d) % 10 == 0


def _in_byte(number: Column) -> Column:
    short = F.length(F.ltrim(number, F.lit("0"))) <= 3
    return short & (F.coalesce(F.right(number, F.lit(3)).try_cast("int"), F.lit(0)) <= 255)


def _valid(kind: str, value: Column) -> Column:
    count = F.length(_digits(value))
    if kind == "ip":
        return F.forall(F.split(value, r"\."), _in_byte)
    if kind == "card":
        return count.between(16, 19) & _luhn(value)
    return count.between(8, 15) if kind == "phone" else F.lit(True)


def _zipped(text: Column, pattern: Column) -> Column:
    """Every match with the text before it (from the last match); the last entry has no match."""
    return F.arrays_zip(F.split(text, pattern), F.regexp_extract_all(text, pattern, F.lit(0))).cast(ZIPPED)


def _located(kind: str, text: Column, pattern: Column) -> Column:
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

    def step(done: Column, piece: Column) -> Column:
        begin = done["at"] + F.length(piece["before"])
        end = begin + F.coalesce(F.length(piece["value"]), F.lit(0))
        span = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"))
        keep = piece["value"].isNotNull() & _valid(kind, piece["value"])
        return F.struct(end.alias("at"), F.when(keep, F.array_append(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    return F.aggregate(_zipped(text, pattern), start, step, lambda done: done["spans"])


def personal_spans(text: Column) -> Column:
    """Personal data in ``text`` as ``array<struct<kind, start, end>>``, in characters with ``end``
    exclusive, by kind and then by start.  Matches of one kind do not overlap; a match that fails its
    check (number range, digit count, card checksum) is dropped."""
    found = [
        F.when(text.rlike(hint), _located(kind, text, F.lit(pattern))).otherwise(F.array().cast(SPANS))
        for kind, (pattern, hint) in PATTERNS.items()
    ]
    return F.concat(*found)


def _mentions(text: Column, reach: int) -> Column:
    """Personal data with up to ``reach`` characters of the text on either side.  A word that
    goes on beyond them is left out."""
    # One character more shows whether a word goes on.  Every match has a character at least,
    # so this many pieces always suffice, and the time stays linear.
    most = reach + 1

    def joined(pieces: Column, cut: Callable[[Column, Column], Column]) -> Column:
        short = F.transform(pieces, lambda p: F.concat(cut(p["before"], F.lit(most)), F.coalesce(cut(p["value"], F.lit(most)), F.lit(""))))
        return F.array_join(short, "")

    def whole(side: Column, broken: str) -> Column:
        return F.when(F.length(side) > reach, F.regexp_replace(side, broken, "")).otherwise(side)

    def of(kind: str, pattern: str, hint: str) -> Column:
        entity = {"email": F.lower, "ip": F.trim}.get(kind, _digits)

        def mention(pieces: Column, m: Column, i: Column) -> Column:
            earlier = F.slice(pieces, F.greatest(i - most, F.lit(0)) + 1, F.least(i, F.lit(most)))
            before = F.right(F.concat(joined(earlier, F.right), m["before"]), F.lit(most))
            after = F.left(joined(F.slice(pieces, i + 2, F.lit(most)), F.left), F.lit(most))
            return F.struct(
                F.concat(F.lit(f"{kind}:"), entity(m["value"])).alias("entity"),
                whole(before, r"^(?:[\p{L}\p{N}]+|.)").alias("before"),
                whole(after, r"(?:(?<![\p{L}\p{N}])[\p{L}\p{N}]+|.)$").alias("after"),
            )

        def near(pieces: Column) -> Column:
            valid = F.transform(
                pieces, lambda m, i: F.when(m["value"].isNotNull() & _valid(kind, m["value"]), mention(pieces, m, i))
            )
            return F.filter(valid, lambda m: m.isNotNull())

        # The outer array names the pieces, so that they are found once and not for every match.
        found = F.flatten(F.transform(F.array(_zipped(text, F.lit(pattern))), near))
        return F.when(text.rlike(hint), found).otherwise(F.array().cast(MENTIONS))

    return F.concat(*[of(kind, *rest) for kind, rest in PATTERNS.items()])


def revealing_words(docs: DataFrame, how: Disclosure) -> DataFrame:
    """``(doc_id, word, revealed)``: words that reveal at least ``how.generalise`` of some
    personal data in the document, whether they stand near it there, elsewhere or
    not at all.  Words count over all different texts."""
    text, found = F.col("text"), F.regexp_extract_all("around", F.lit(WORDS), F.lit(0))
    mentions = docs.select("doc_id", F.xxhash64(text).alias("copy"), F.posexplode(_mentions(text, how.reach)).alias("at", "m"))
    around = F.concat("m.before", F.lit(" | "), "m.after")
    near = stored(mentions.select("doc_id", "copy", "at", "m.entity", F.lower(around).alias("around")), "disclosure")
    joint = (
        near.select("copy", "at", "entity", "around")
        .distinct()
        .select("entity", F.xxhash64("around").alias("context"), F.explode(found).alias("word"))
        .groupBy("entity", "word", "context")
        .count()
        .groupBy("entity", "word")
        .agg(F.sum("count").alias("near"), F.count("*").alias("contexts"))
        .where(F.col("contexts") >= how.contexts)
    )
    places = near.select("entity", "around").distinct().groupBy("entity").agg(F.sum(F.size(F.array_distinct(found))).alias("places"))
    words = docs.select("text").distinct().select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit(WORDS), F.lit(0))).alias("word"))
    times = stored(words.groupBy("word").agg(F.count("*").alias("times")), "disclosure-words")
    total = times.agg(F.sum("times").alias("total"))
    # Near the entity, a surrounding counts once however often it is repeated.
    elsewhere = F.greatest(F.col("times") - F.col("near"), F.lit(0))
    left = F.log(1 + elsewhere / F.col("contexts"))
    needed = F.log(F.greatest(F.col("total") / F.col("places"), F.lit(1.0)))
    revealed = (
        joint.join(places, "entity")
        .join(times, "word")
        .join(F.broadcast(total))
        .withColumn("revealed", F.when(needed > 0, 1 - left / needed).otherwise(0.0))
        .where(F.col("revealed") >= how.generalise)
    )
    return (
        near.select("doc_id", "entity")
        .distinct()
        .join(revealed.select("entity", "word", "revealed"), "entity")
        .groupBy("doc_id", "word")
        .agg(F.max("revealed").alias("revealed"))
    )


def _any_of(words: Column) -> Column:
    """Pattern for the given words (letters and digits only) in any case; nothing for none."""
    return F.concat(F.lit(rf"(?iu)(?<![\p{{L}}\p{{N}}]){NO_MASK}(?:"), F.array_join(words, "|"), F.lit(r")(?![\p{L}\p{N}])"))


def _with_words(docs: DataFrame, how: Disclosure) -> DataFrame:
    found = revealing_words(docs, how).groupBy(F.col("doc_id").alias("_id")).agg(
        F.sort_array(F.collect_set(F.when(F.col("revealed") >= how.remove, F.col("word")))).alias("_removed"),
        F.sort_array(F.collect_set(F.when(F.col("revealed") < how.remove, F.col("word")))).alias("_shortened"),
    )
    joined = docs.join(found, F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    # Only words that the text holds go into its pattern.
    own = F.regexp_extract_all(F.lower("text"), F.lit(WORDS), F.lit(0))
    held = {name: F.when(F.size(name) > 0, F.array_intersect(name, own)) for name in ("_removed", "_shortened")}
    return joined.withColumns({name: F.coalesce(words, F.array().cast("array<string>")) for name, words in held.items()})


def find_disclosures(docs: DataFrame, how: Disclosure | None = None) -> DataFrame:
    """``(doc_id, spans)`` for every row of ``docs``: its personal data and, as kind ``word``, the words that
    give it away.  Null texts have no spans.  Rows that share a ``doc_id`` (null included) are
    taken for one document: a word found in one of them is marked in all."""
    joined = _with_words(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), how or Disclosure())
    words = F.concat("_removed", "_shortened")
    marked = F.when(F.size(words) > 0, _located("word", F.col("text"), _any_of(words))).otherwise(F.array().cast(SPANS))
    return joined.select("doc_id", F.concat(personal_spans(F.col("text")), F.coalesce(marked, F.array().cast(SPANS))).alias("spans"))


def sanitise(docs: DataFrame, how: Disclosure | None = None) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by ``[EMAIL]``, ``[IP]``, ``[CARD]`` and ``[PHONE]``, and revealing
    words by ``[...]`` or their initial.  Where kinds overlap, the first in this order masks.
    Texts without any of these, null and empty ones included, stay as they are."""
    joined = _with_words(docs, how or Disclosure())
    text = F.col("text")
    for kind, (pattern, hint) in PATTERNS.items():
        joined = joined.withColumn("text", F.when(text.rlike(hint), _masked(kind, text, F.lit(pattern))).otherwise(text))
    shorten = F.concat(F.lit("(?iu)(?="), _any_of(F.col("_shortened")), F.lit(r")([\p{L}\p{N}])[\p{L}\p{N}]*"))
    joined = joined.withColumn("text", F.when(F.size("_removed") > 0, F.regexp_replace(text, _any_of(F.col("_removed")), F.lit("[...]"))).otherwise(text))
    joined = joined.withColumn("text", F.when(F.size("_shortened") > 0, F.regexp_replace(text, shorten, F.lit("$1."))).otherwise(text))
    return joined.select(*docs.columns)


def _masked(kind: str, text: Column, pattern: Column) -> Column:
    def piece(p: Column) -> Column:
        value = F.when(_valid(kind, p["value"]), F.lit(f"[{kind.upper()}]")).otherwise(p["value"])
        return F.concat(p["before"], F.coalesce(F.when(p["value"].isNotNull(), value), F.lit("")))

    return F.array_join(F.transform(_zipped(text, pattern), piece), "")
