"""Toxicity: classifiers learnt from confirmed toxic texts and unlabelled ones.

Nobody marks harmless texts reliably, so training takes none.  It takes
confirmed toxic texts, unlabelled texts of the corpus, and the share of toxic
documents (the class prior).  The risk of calling harmless text toxic is what
unlabelled text costs as a negative, less the prior times what toxic text
costs as a negative.  An estimate of it below zero means overfitting, so such
steps are taken back (non-negative positive-unlabelled learning).

Features are hashed character n-grams inside words, in lower case, with marks
at word ends.  Most say nothing about toxicity.  The ones kept are those whose
share in toxic texts exceeds their share in harmless ones most clearly, where
the latter is again the unlabelled share corrected by the prior.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text whose features are held at once.
PIECE = 1 << 19
#: N-gram lengths in bytes, word-end marks included.
NGRAMS = (4, 6, 8)
#: Words added to every text's length, so that one word makes no short text toxic.
EXTRA_WORDS = 20
#: Occurrences per hundred words from which more of a feature changes nothing.
MOST = 5.0
#: ASCII characters that are neither letters nor digits end a word.
LETTERS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


@dataclass(frozen=True)
class Training:
    """``max_toxic`` confirmed and ``max_unlabelled`` other texts at most are used, none of more
    than ``max_chars`` characters; together they bound what the driver holds."""

    max_toxic: int = 2_000
    max_unlabelled: int = 6_000
    max_chars: int = 20_000
    buckets: int = 1 << 20
    features: int = 1_000
    least_clear: float = 3.0
    models: int = 3
    steps: int = 1_500
    rate: float = 0.3
    shrink: float = 1e-3
    seed: int = 5


@dataclass(frozen=True)
class Model:
    """``slot`` gives each hashed n-gram's place among the kept features, or one past the last."""

    slot: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, data: bytes) -> float:
        """Probability that a text (UTF-8) is toxic."""
        kept, counts, words = len(self.scale), np.zeros(len(self.scale) + 1), 0
        for rows, found in ngrams(data, len(self.slot)):
            counts += np.bincount(self.slot[rows], minlength=kept + 1)
            words += found
        return float(_sigmoid(_rates(counts[:kept], words) * self.scale @ self.weights + self.bias))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def _rates(counts: np.ndarray, words: int) -> np.ndarray:
    return np.minimum(100 * counts / (words + EXTRA_WORDS), MOST)


def ngrams(data: bytes, buckets: int) -> Iterator[tuple[np.ndarray, int]]:
    """Hashed n-grams, repeats included, and number of words, for one piece of text after another."""
    data = data.lower().translate(LETTERS)
    start = 0
    while start < len(data):
        end = start + PIECE
        if end < len(data):
            # A single longer word has to be cut somewhere.
            end = data.rfind(b" ", start, end) + 1 or end
        yield _piece_ngrams(data[start:end], buckets)
        start = end


def _piece_ngrams(data: bytes, buckets: int) -> tuple[np.ndarray, int]:
    joined = np.frombuffer(b" " + b" ".join(data.split()) + b" ", dtype=np.uint8)
    ends = np.cumsum(joined == 32, dtype=np.int32)
    prime, found = np.uint32(0x01000193), [np.empty(0, dtype=np.uint32)]
    codes = joined.astype(np.uint32) + np.uint32(1)
    rolled = codes * prime
    for n in range(2, min(max(NGRAMS), len(codes)) + 1):
        rolled = (rolled[:-1] ^ codes[n - 1 :]) * prime
        if n in NGRAMS:
            # An n-gram may begin or end with a word end but holds none inside.
            inside = ends[n - 2 : len(ends) - 1] == ends[: len(ends) - n + 1]
            found.append(rolled[inside] + np.uint32(n * 0x9E3779B1 & 0xFFFFFFFF))
    mixed = np.concatenate(found)
    mixed ^= mixed >> np.uint32(15)
    mixed *= np.uint32(0x2C1B3C6D)
    mixed ^= mixed >> np.uint32(12)
    return (mixed % np.uint32(buckets)).astype(np.int64), max(int(ends[-1]) - 1, 0) if len(data.split()) else 0


def _profile(text: str, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """A text's distinct n-grams and their occurrences per hundred words."""
    pieces = [(np.empty(0, dtype=np.int64), 0), *ngrams(text.encode("utf-8", "replace"), buckets)]
    rows, counts = np.unique(np.concatenate([rows for rows, _ in pieces]), return_counts=True)
    return rows, _rates(counts, sum(words for _, words in pieces))


def _moments(profiles: list[tuple[np.ndarray, np.ndarray]], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and mean square of every n-gram's rate."""
    rows, rates = (np.concatenate(part) for part in zip(*profiles, strict=True))
    return np.bincount(rows, rates, buckets) / len(profiles), np.bincount(rows, rates**2, buckets) / len(profiles)


def train(toxic: list[str], unlabelled: list[str], prior: float, how: Training) -> Model:
    """Fit ``how.models`` linear classifiers on different draws and average them."""
    positive, other = ([_profile(text, how.buckets) for text in texts] for texts in (toxic, unlabelled))
    (mean, square), (mean_other, square_other) = (_moments(part, how.buckets) for part in (positive, other))
    harmless = np.maximum(0, (mean_other - prior * mean) / (1 - prior))
    noise = np.sqrt((square - mean**2) / len(positive) + square_other / len(other) + 1e-6)
    clear = (mean - harmless) / noise
    kept = np.argsort(-clear, kind="stable")[: how.features]
    kept = kept[clear[kept] >= how.least_clear]
    slot = np.full(how.buckets, len(kept), dtype=np.int32)
    slot[kept] = np.arange(len(kept))
    scale = np.log((mean[kept] + 1e-3) / (harmless[kept] + 1e-3)) / 2

    def matrix(profiles: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        dense = np.zeros((len(profiles), len(kept) + 1), dtype=np.float32)
        for row, (rows, rates) in zip(dense, profiles, strict=True):
            row[slot[rows]] = rates
        return dense[:, :-1] * scale.astype(np.float32)

    sides = matrix(positive), matrix(other)
    fits = [_descend(*sides, prior, how, np.random.default_rng(how.seed + i)) for i in range(how.models)]
    weights = np.mean([w for w, _ in fits], axis=0)
    return Model(slot, scale, weights, -_border(*(side @ weights for side in sides), prior))


def _border(positive: np.ndarray, other: np.ndarray, prior: float) -> float:
    """The value from which on calling a text toxic has the least risk of error: missed toxic
    texts and, corrected by the prior, harmless ones called toxic."""
    at = np.unique(positive)
    found = 1 - np.searchsorted(np.sort(positive), at) / len(positive)
    called = 1 - np.searchsorted(np.sort(other), at) / len(other)
    risk = prior * (1 - found) + np.maximum(0, called - prior * found)
    best = at[np.flatnonzero(risk <= risk.min() + 1e-12)[-1]]
    # Between the last text called toxic and the next one that is not.
    below = other[other < best]
    return float((best + below.max()) / 2) if len(below) else float(best)


def _descend(
    positive: np.ndarray, other: np.ndarray, prior: float, how: Training, rng: np.random.Generator
) -> tuple[np.ndarray, float]:
    """Stochastic gradient descent on the non-negative risk, with steps scaled per weight."""
    weights, bias = np.zeros(positive.shape[1]), np.log(prior / (1 - prior))
    seen, seen_bias = np.full(len(weights), 1e-4), 1e-4
    for _ in range(how.steps):
        p, u = positive[rng.integers(0, len(positive), 64)], other[rng.integers(0, len(other), 256)]
        at_p, at_u = p @ weights + bias, u @ weights + bias
        if np.logaddexp(0, at_u).mean() >= prior * np.logaddexp(0, at_p).mean():
            # The two parts of toxic text's loss add up to a straight line.
            slope_p, slope_u = np.full(len(p), -prior), _sigmoid(at_u)
        else:
            slope_p, slope_u = prior * _sigmoid(at_p), -_sigmoid(at_u)
        slope_p, slope_u = slope_p / len(p), slope_u / len(u)
        step = slope_p @ p + slope_u @ u + how.shrink * weights
        seen += step**2
        weights -= how.rate * step / np.sqrt(seen)
        shift = slope_p.sum() + slope_u.sum()
        seen_bias += shift**2
        bias -= how.rate / 3 * shift / np.sqrt(seen_bias)
    return weights, bias


def _sampled(docs: DataFrame, ids: DataFrame, rows: int, how: Training) -> list[str]:
    """Texts of ``rows`` of the documents in ``ids``, drawn by hash: the same on every run.
    Only ids are compared on the cluster; the few chosen ones are broadcast."""
    chosen = ids.distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = docs.where(F.length("text").between(1, how.max_chars)).join(F.broadcast(chosen), "doc_id", "left_semi")
    # A doc_id repeated without end would break the bound, so it holds for rows too.
    return [r["text"] for r in texts.select("doc_id", "text").orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(rows).collect()]


def score_toxicity(
    docs: DataFrame, labels: DataFrame, label: str = "toxic", prior: float | None = None, how: Training | None = None
) -> DataFrame:
    """Add ``score``, the probability that a text is toxic, to ``docs``.

    Rows of ``labels(doc_id, <label>)`` with label 1 confirm toxic texts; ``docs`` gives the
    unlabelled ones.  ``prior`` is the share of toxic documents, by default that
    among the labelled.  Only the text enters a score.  Null and empty texts get the score of a
    text without telling features, and so does every text if no toxic one is known.  Repeated rows
    get equal scores, and an existing column ``score`` is replaced."""
    how = how or Training()
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1)).select("doc_id", label)
    if prior is None:
        share = known.agg(F.count("*").alias("n"), F.coalesce(F.sum(label), F.lit(0)).alias("toxic")).first()
        prior = (share["toxic"] + 1) / (share["n"] + 2)
    toxic = _sampled(docs, known.where(F.col(label) == 1).select("doc_id"), how.max_toxic, how)
    other = _sampled(docs, docs.where("doc_id is not null").select("doc_id"), how.max_unlabelled, how) if toxic else []
    if other:
        model = train(toxic, other, prior, how)
    else:
        model = Model(np.zeros(how.buckets, dtype=np.int32), np.empty(0), np.empty(0), float(np.log(prior / (1 - prior))))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        fitted = shared.value
        for texts in batches:
            yield pd.Series([fitted.score((text or "").encode("utf-8", "replace")) for text in texts], dtype="float64")

    return docs.withColumn("score", score("text"))
