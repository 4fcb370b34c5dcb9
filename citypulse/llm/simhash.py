"""SimHash near-duplicates, found by multi-index hashing.

Each text gets a 64-bit fingerprint: a bit is set if it is set in over half of
the text's shingle hashes, repeats included.  Two fingerprints are linked if
they differ in few bits.

To find the links, a fingerprint is cut into segments.  If each segment ``i``
of two fingerprints differed in more than ``r_i`` bits, they would differ in at
least ``sum(r_i + 1)`` bits, so radii with ``sum(r_i + 1) = max_bits + 1`` miss
no link.  Every fingerprint looks up the values in the Hamming ball of radius
``r_i`` around its segment ``i`` in a table of all segments, and the full
distance of what it meets is verified.  Only distinct fingerprints take part,
so any number of exact copies costs no more than one of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citypulse.llm.common import stored

SEGMENTS = 3
BITS = 64
#: Shingle hashes whose bits are counted at once.
BLOCK = 1 << 14


def fingerprint(text: str | None, shingle: int) -> int:
    """Fingerprint of a text as a signed 64-bit number.  A-Z are lower-cased,
    shingles of ``shingle`` words are joined by one space and hashed by XXH64
    with seed 42; fewer words make one shingle, none give 0."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.r_[0, ends[:-1] + 1]
    width = min(shingle, len(words))
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist(), strict=True)
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans), np.uint64, len(words) - width + 1)
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), BLOCK):
        block = hashes[at : at + BLOCK].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def add_fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``docs`` with the column ``fingerprint`` (bigint)."""

    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return docs.withColumn("fingerprint", of("text"))


def _segments(max_bits: int) -> list[tuple[int, int, int]]:
    """``(shift, width, radius)`` of each segment."""
    count = min(SEGMENTS, max_bits + 1)
    cuts = [BITS * i // count for i in range(count + 1)]
    spare = max_bits + 1 - count
    return [(cuts[i], cuts[i + 1] - cuts[i], (spare + count - 1 - i) // count) for i in range(count)]


def _ball(width: int, radius: int) -> list[int]:
    """All numbers of ``width`` bits with ``radius`` of them set at most."""
    return [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(width), r)]


def fingerprint_links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``(src, dst)``, ``src < dst``, of the distinct values in the column ``fingerprint``
    that differ in ``max_bits`` bits at most."""
    entries, probes = [], []
    for number, (shift, width, radius) in enumerate(_segments(max_bits)):
        value = F.shiftrightunsigned("fingerprint", shift).bitwiseAND(F.lit((1 << width) - 1 if width < BITS else -1))
        segment = F.lit(number).cast("byte").alias("segment")
        entries.append(F.struct(segment, value.cast("long").alias("value")))
        probes += [
            F.struct(segment, value.cast("long").bitwiseXOR(F.lit(mask).cast("long")).alias("value"))
            for mask in _ball(width, radius)
        ]
    table = fingerprints.select(F.col("fingerprint").alias("dst"), F.inline(F.array(*entries)))
    looked_up = fingerprints.select(F.col("fingerprint").alias("src"), F.inline(F.array(*probes)))
    near = (F.col("src") < F.col("dst")) & (F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= max_bits)
    return looked_up.join(table, ["segment", "value"]).where(near).select("src", "dst").distinct()


def least_linked(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every end of a link ``(src, dst)``, ``src < dst``: the least id it reaches.

    Every id points to its least neighbour, if that is smaller, and follows the
    pointers to their end.  What they join becomes one id, links inside it go, and
    the rest is joined in the same way.  A dense group of ``n`` ids thus takes
    ``n`` pointers, however many links it has."""
    ids = links.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    labels = stored(ids.select("id", F.col("id").alias("component")), "labels")
    while not links.isEmpty():
        pointers = stored(links.groupBy(F.col("dst").alias("id")).agg(F.min("src").alias("to")), "pointers")
        while True:
            onward = pointers.select(F.col("id").alias("to"), F.col("to").alias("next"))
            pointers = stored(pointers.join(onward, "to", "left").select("id", F.coalesce("next", "to").alias("to"), "next"), "pointers")
            if pointers.where("next is not null").isEmpty():
                break
            pointers = pointers.drop("next")
        ends = pointers.select("id", "to")
        labels = stored(_relabelled(labels, ends, "component"), "labels")
        joined = _relabelled(_relabelled(links, ends, "src"), ends, "dst").where("src != dst")
        links = stored(joined.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct(), "links")
    return labels


def _relabelled(rows: DataFrame, ends: DataFrame, column: str) -> DataFrame:
    """``rows`` with each value of ``column`` that points somewhere replaced by the end of its pointers."""
    named = ends.select(F.col("id").alias(column), "to")
    return rows.join(named, column, "left").withColumn(column, F.coalesce("to", column)).select(*rows.columns)


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    ``component_id`` is the least ``doc_id`` reachable over links of at most
    ``max_bits`` differing bits, the row's own included; null ids are passed
    over, and a component without any other id has a null ``component_id``.
    Null and empty texts have fingerprint 0 and link like any other."""
    rows = stored(add_fingerprints(docs.select("doc_id", "text"), shingle).select("doc_id", "fingerprint"), "simhash")
    distinct = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "simhash-distinct")
    links = stored(fingerprint_links(distinct, max_bits), "simhash-links")
    labels = least_linked(links).withColumnRenamed("id", "fingerprint")
    classes = distinct.join(labels, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    least = classes.groupBy("component").agg(F.min("least").alias("component_id"))
    named = classes.join(least, "component").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` without the near-duplicates of a document with a smaller id.

    One document of each component stays, the one with the least ``doc_id``.
    Rows equal in every column count as one row.  Rows that share a ``doc_id``
    are one document and stay or go together; rows without one stay."""
    found = near_duplicates(docs, shingle, max_bits)
    copies = found.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    firsts = found.where(F.col("doc_id") == F.col("component_id")).select("doc_id")
    return docs.join(copies.join(firsts, "doc_id", "left_anti"), "doc_id", "left_anti").dropDuplicates()
