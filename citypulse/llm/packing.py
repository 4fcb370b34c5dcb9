"""Packing documents into training sequences: best fit under conflicts.

A sequence (bin) has room for a fixed number of words.  Documents go in by
decreasing size, each into the bin where it leaves least room, provided that
the bin may take it: it must not hold a copy of the document, nor too many of
its source.  Bins are kept by what room they have left and carry a bitmap of
their sources and one of their duplicate clusters.  The search starts at the tightest
bin the document fits into and goes on to the next roomier one until the
bitmaps allow it; only then is a new bin opened.

Documents are dealt by hash into shards of bounded size that are packed independently.
With thousands of documents each, what sharding wastes is a few bins' worth.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citypulse.llm.common import stored, word_count


@dataclass(frozen=True)
class Packing:
    capacity: int = 4096
    per_source: int = 8
    shard: int = 20_000


@dataclass
class _Bin:
    number: int
    room: int
    sources: int = 0
    clusters: int = 0


@dataclass
class _Bins:
    """Open bins by the room they have; ``rooms`` has bit ``r`` set if some bin has room ``r``."""

    how: Packing
    opened: int = 0
    rooms: int = 0
    by_room: dict[int, list[_Bin]] = field(default_factory=lambda: defaultdict(list))

    def _tightest(self, size: int, slots: int, cluster: int) -> _Bin | None:
        roomier = self.rooms >> size
        room = size - 1
        while roomier:
            step = (roomier & -roomier).bit_length()
            room += step
            roomier >>= step
            held = self.by_room[room]
            for i, one in enumerate(held):
                if not one.clusters & cluster and one.sources & slots != slots:
                    held[i] = held[-1]
                    held.pop()
                    if not held:
                        self.rooms ^= 1 << room
                    return one
        return None

    def put(self, size: int, source: int, cluster: int) -> int:
        """Number of the bin that takes a piece of ``size`` words.  A source has
        ``per_source`` bits in a bin's bitmap, one for each place; ``cluster`` is 0 or one bit."""
        slots = ((1 << self.how.per_source) - 1) << (source * self.how.per_source)
        found = self._tightest(size, slots, cluster)
        if found is None:
            found = _Bin(self.opened, self.how.capacity)
            self.opened += 1
        free = slots & ~found.sources
        found.sources |= free & -free
        found.clusters |= cluster
        found.room -= size
        if found.room:
            self.by_room[found.room].append(found)
            self.rooms |= 1 << found.room
        return found.number


def pack_shard(pieces: pd.DataFrame, how: Packing) -> pd.DataFrame:
    """``pieces(words, source, cluster, ...)`` with the column ``bin``."""
    pieces = pieces.sort_values(["words", "cluster", "doc_id", "start"], ascending=[False, True, True, True])
    sources = pd.factorize(pieces["source"], use_na_sentinel=False)[0]
    # Only clusters with several pieces here can conflict, so only they need bits.
    copies = pieces["cluster"].duplicated(keep=False).to_numpy()
    bits = {c: 1 << i for i, c in enumerate(pieces["cluster"][copies].unique())}
    bins = _Bins(how)
    rows = zip(pieces["words"].tolist(), sources.tolist(), pieces["cluster"].tolist(), strict=True)
    return pieces.assign(bin=[bins.put(words, source, bits.get(cluster, 0)) for words, source, cluster in rows])


def pack_documents(docs: DataFrame, cluster: Column | None = None, how: Packing | None = None) -> DataFrame:
    """``(bin_id, doc_id, source, start, words)``: which words of which document go into which bin.

    A document longer than a bin is cut into full bins and a rest.  ``cluster`` names
    documents that must not meet; by default these are equal texts.  The pieces of
    one document count as its copies.  Documents without words are left out, a
    null source is a source of its own, and repeated rows are packed as often as they occur."""
    how = how or Packing()
    same = F.xxhash64("text") if cluster is None else cluster
    sized = stored(
        docs.select("doc_id", "source", same.cast("long").alias("cluster"), word_count("text").alias("size")).where("size > 0"),
        "packing",
    )
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(how.capacity).cast("long")))
    pieces = sized.withColumn("start", starts).withColumn("words", F.least(F.col("size") - F.col("start"), F.lit(how.capacity)))
    shards = max(1, math.ceil(pieces.count() / how.shard))
    shard = F.pmod(F.xxhash64("doc_id", "cluster", "start"), F.lit(shards))
    schema = "shard long, doc_id long, source string, cluster long, start long, words long, bin long"
    names = [part.split()[0] for part in schema.split(", ")]
    packed = (
        pieces.select(shard.alias("shard"), "doc_id", "source", "cluster", "start", "words")
        .groupBy("shard")
        .applyInPandas(lambda rows: pack_shard(rows, how)[names], schema)
    )
    bin_id = F.shiftleft("shard", 32) + F.col("bin")
    return packed.select(bin_id.alias("bin_id"), "doc_id", "source", "start", "words")
