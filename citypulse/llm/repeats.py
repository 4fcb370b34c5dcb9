"""Removing passages that occur more than once: seed and extend.

A passage counts as repeated if ``length`` consecutive words of it also start
anywhere else.  Comparing all such windows would move the corpus many times
over, so matches start from anchors: of all short word sequences inside a
window, the one with the least hash.  Equal windows have equal anchors, so
only places that share an anchor can belong to a repeat.

Neighbouring windows mostly share their anchor.  Such a run of windows is one row:

1. Anchors found at one place only drop out, and with them most of the text.
2. Runs that are equal as a whole, which is the inside of every copied passage, are repeats.
3. Where different runs share an anchor, the match is extended word by word in
   both directions: the windows of one example of each such run are compared.

The union of all repeated windows is the set of maximal repeats of at least
``length`` words.  No pairs of places are ever listed, so a passage found in a
third of all documents costs a row per place.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citypulse.llm.common import stored, words

ANCHOR = 5
_ODD = np.uint64(0x9E3779B97F4A7C15)
RUNS = "array<struct<start:int,windows:int,seed:bigint,run:bigint>>"


@dataclass(frozen=True)
class Hashes:
    """Hashes of the sequences of ``n`` words that start at each word of a text."""

    of_words: np.ndarray

    @classmethod
    def of(cls, text: str | None) -> Hashes:
        tokens = words(text)
        return cls(np.fromiter((xxhash.xxh3_64_intdigest(t) for t in tokens), np.uint64, len(tokens)))

    def sequences(self, n: int) -> np.ndarray:
        count = max(0, len(self.of_words) - n + 1)
        rolled = np.zeros(count, dtype=np.uint64)
        for i in range(n):
            rolled = rolled * _ODD + self.of_words[i : i + count]
        rolled = (rolled ^ (rolled >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        return rolled ^ (rolled >> np.uint64(32))


def anchored_runs(text: str | None, length: int) -> tuple[np.ndarray, ...]:
    """First window, number of windows, anchor hash and hash of all windows of each run."""
    hashes = Hashes.of(text)
    windows = hashes.sequences(length)
    if not len(windows):
        return (np.empty(0, np.int64),) * 4
    anchors = hashes.sequences(min(ANCHOR, length))
    inside = np.lib.stride_tricks.sliding_window_view(anchors, len(anchors) - len(windows) + 1)
    chosen = inside.argmin(axis=1) + np.arange(len(windows))
    starts = np.flatnonzero(np.r_[True, chosen[1:] != chosen[:-1]])
    counts = np.diff(np.r_[starts, len(windows)])
    place = (np.arange(len(windows)) - np.repeat(starts, counts)).astype(np.uint64)
    runs = np.add.reduceat((windows ^ (place * _ODD)) * np.uint64(0xD6E8FEB86659FD93), starts) + counts.astype(np.uint64)
    return starts, counts, anchors[chosen[starts]].view(np.int64), runs.view(np.int64)


def _covered(count: int, spans: list, length: int) -> np.ndarray:
    """Which of ``count`` words lie in a window of the ``(start, windows)`` in ``spans``."""
    edges = np.zeros(count + 1, dtype=np.int64)
    for span in spans:
        edges[span["start"]] += 1
        edges[span["start"] + span["windows"] + length - 1] -= 1
    return np.cumsum(edges[:-1]) > 0


def _by_text(spans: DataFrame) -> DataFrame:
    return spans.groupBy("place").agg(F.collect_list(F.struct("start", "windows")).alias("spans"))


def repeated_spans(docs: DataFrame, place: Column, length: int) -> DataFrame:
    """``(place, start, windows)``: runs of repeated windows; ``place`` identifies a text."""

    @F.pandas_udf(RUNS)
    def runs_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        names = ("start", "windows", "seed", "run")
        for texts in batches:
            yield pd.Series(
                [[dict(zip(names, r, strict=True)) for r in zip(*(c.tolist() for c in anchored_runs(t, length)), strict=True)] for t in texts]
            )

    @F.pandas_udf("array<struct<start:int,window:bigint>>")
    def windows_of(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, wanted in batches:
            rows = []
            for text, spans in zip(texts, wanted, strict=True):
                hashes = Hashes.of(text).sequences(length).view(np.int64)
                starts = [at for span in spans for at in range(span["start"], span["start"] + span["windows"])]
                rows.append([{"start": at, "window": int(hashes[at])} for at in starts])
            yield pd.Series(rows)

    texts = docs.select(place.alias("place"), "text")
    runs = stored(texts.select("place", F.inline(runs_of("text"))), "runs")
    seeds = stored(runs.groupBy("seed").count().where("count > 1").select("seed"), "seeds")
    shared = stored(runs.join(seeds, "seed", "left_semi"), "shared-runs")
    example = F.min(F.struct("place", "start", "windows")).alias("example")
    distinct = stored(shared.groupBy("seed", "run").agg(F.count("*").alias("places"), example), "distinct-runs")
    copied = stored(distinct.where("places > 1").select("seed", "run"), "copied-runs")
    whole = shared.join(copied, ["seed", "run"], "left_semi").select("place", "start", "windows")

    several = stored(distinct.groupBy("seed").count().where("count > 1").select("seed"), "open-seeds")
    unsettled = distinct.join(several, "seed", "left_semi").select("example.*")
    extended = texts.join(_by_text(unsettled), "place").select("place", F.inline(windows_of("text", "spans")))
    extended = stored(extended, "windows")
    again = stored(extended.groupBy("window").count().where("count > 1").select("window"), "repeated-windows")
    parts = extended.join(again, "window", "left_semi").select("place", "start", F.lit(1).alias("windows"))
    return whole.unionByName(parts)


def remove_repeats(docs: DataFrame, length: int = 35) -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and ``kept_text``.

    Every word in a window of ``length`` words that also starts elsewhere, in
    the same text or another, is removed; all occurrences go, the first one
    included.  The kept words are joined by one space.  Windows are judged on
    the input.  Null counts as empty, and texts under ``length`` words stay
    whole.  Rows equal in id and text are copies of each other like any two
    texts.  Existing columns of these names are replaced."""

    @F.pandas_udf("n_words long, n_removed long, kept_text string")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, marked in batches:
            rows = []
            for text, spans in zip(texts, marked, strict=True):
                tokens = words(text)
                gone = _covered(len(tokens), spans if spans is not None else [], length)
                kept = b" ".join(t for t, g in zip(tokens, gone.tolist(), strict=True) if not g)
                rows.append((len(tokens), int(gone.sum()), kept.decode("utf-8", "surrogatepass")))
            yield pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_text"])

    place = F.xxhash64("doc_id", "text")
    spans = stored(_by_text(repeated_spans(docs, place, length)), "repeats")
    made = ["n_words", "n_removed", "kept_text"]
    joined = docs.drop(*made).withColumn("place", place).join(spans, "place", "left")
    result = joined.withColumn("_cut", cut("text", "spans"))
    return result.select(*[c for c in docs.columns if c not in made], *[F.col("_cut")[name].alias(name) for name in made])
