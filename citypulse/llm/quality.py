"""Quality classifier: supervised subword embeddings.

Every word, every pair of neighbouring words and every character 3- to 5-gram
inside a word (with word-boundary marks) is hashed to a row of a learned
embedding table.  A pair's hash is the exclusive or of its words' hashes, so
any word that follows itself gives the same feature.  A document is the mean
of its feature vectors, and a softmax layer turns the mean into class
probabilities.  A few empty features join every mean, which keeps texts of two
or three words near the prior.
Embeddings and output layer are trained together by stochastic gradient descent in numpy on a
bounded sample of labelled documents.

The softmax layer is linear in the mean, so for scoring the two tables fold
into one number per feature: how far it moves the log odds.  Scoring a text is
then a lookup and a mean over its features, over whole texts of any length.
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
NGRAMS = (3, 4, 5)
#: Features without a vector that count in every document's mean.
EMPTY_FEATURES = 20


@dataclass(frozen=True)
class Training:
    """``max_rows`` labelled documents at most are used, none of more than
    ``max_chars`` characters; together they bound what the driver holds."""

    max_rows: int = 4_000
    max_chars: int = 20_000
    buckets: int = 1 << 18
    dim: int = 8
    epochs: int = 3
    rate: float = 0.5
    seed: int = 7


def _pieces(data: bytes) -> Iterator[bytes]:
    """``data`` in pieces of about :data:`PIECE` bytes, cut at a space, so that no word is
    split; a single longer word is cut, since it has to be cut somewhere."""
    start = 0
    while start < len(data):
        end = start + PIECE
        if end < len(data):
            end = max(data.rfind(b" ", start, end), data.rfind(b"\n", start, end)) + 1 or end
        yield data[start:end]
        start = end


def feature_rows(data: bytes, buckets: int) -> np.ndarray:
    """Table rows of all features in a piece of text, repeats included."""
    joined = np.frombuffer(b" " + b" ".join(data.split()) + b" ", dtype=np.uint8)
    if len(joined) <= 2:
        return np.empty(0, dtype=np.int64)
    codes = joined.astype(np.uint32) + np.uint32(1)
    spaces = joined == 32
    inner = np.cumsum(spaces, dtype=np.int32)
    found = []
    rolled = codes * np.uint32(0x01000193)
    for n in range(2, max(NGRAMS) + 1):
        if len(codes) < n:
            break
        rolled = (rolled[: len(codes) - n + 1] ^ codes[n - 1 :]) * np.uint32(0x01000193)
        if n in NGRAMS:
            # A gram may begin or end with a word boundary but not span one.
            whole = inner[n - 2 : len(inner) - 1] == inner[: len(inner) - n + 1]
            found.append(rolled[whole] + np.uint32(n * 0x9E3779B1 & 0xFFFFFFFF))
    starts = np.flatnonzero(spaces)[:-1] + 1
    place = np.arange(len(codes), dtype=np.uint32) - np.repeat(
        np.r_[0, starts], np.diff(np.r_[0, starts, len(codes)])
    ).astype(np.uint32)
    weighted = codes * ((place * np.uint32(0x9E3779B1)) ^ np.uint32(0x85EBCA6B) | np.uint32(1))
    whole_words = np.add.reduceat(np.where(spaces, np.uint32(0), weighted), starts)
    found += [whole_words, (whole_words[1:] ^ whole_words[:-1]) + np.uint32(0x27D4EB2F)]
    mixed = np.concatenate(found)
    mixed ^= mixed >> np.uint32(15)
    mixed *= np.uint32(0x2C1B3C6D)
    mixed ^= mixed >> np.uint32(12)
    return (mixed % np.uint32(buckets)).astype(np.int64)


def train(texts: list[str], labels: np.ndarray, how: Training) -> tuple[np.ndarray, float]:
    """Fit the two-class model; return each feature's shift of the log odds
    of label 1, and the log odds of a text without features."""
    docs = []
    for text in texts:
        rows = np.concatenate(
            [np.empty(0, np.int64), *(feature_rows(p, how.buckets) for p in _pieces(text.encode("utf-8", "replace")))]
        )
        row, times = np.unique(rows, return_counts=True)
        docs.append((row, (times / (EMPTY_FEATURES + times.sum())).astype(np.float32)))
    rng = np.random.default_rng(how.seed)
    table = rng.uniform(-1 / how.dim, 1 / how.dim, (how.buckets, how.dim)).astype(np.float32)
    out = np.zeros((how.dim, 2), dtype=np.float32)
    share = (labels.sum() + 1) / (len(labels) + 2)
    bias = np.log(np.array([1 - share, share], dtype=np.float32))
    steps, step = how.epochs * len(docs), 0
    for _ in range(how.epochs):
        for i in rng.permutation(len(docs)):
            row, weight = docs[i]
            rate = how.rate * (1 - step / steps)
            step += 1
            if not len(row):
                continue
            mean = weight @ table[row]
            logit = mean @ out + bias
            p = np.exp(logit - logit.max())
            error = p / p.sum()
            error[int(labels[i])] -= 1
            back = out @ error
            out -= rate * np.outer(mean, error)
            # Per-feature steps are scaled up: a feature has a small share of the mean.
            table[row] -= (rate * len(row) * weight)[:, None].clip(max=4 * rate) * back
    return (table @ (out[:, 1] - out[:, 0])).astype(np.float32), float(bias[1] - bias[0])


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, how: Training) -> pd.DataFrame:
    """``(text, label)`` of a hash sample of ``labels(doc_id, label)``, the
    same on every run.  Only ids are compared on the cluster; the few chosen
    ones are broadcast, at most ``max_rows``."""
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1)).groupBy("doc_id").agg(
        F.max(label).cast("int").alias("_label")
    )
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(how.max_rows)
    rows = (
        docs.where(F.length("text") <= how.max_chars)
        .join(F.broadcast(chosen), "doc_id")
        .select("doc_id", "text", "_label")
    )
    # A doc_id repeated without end would break the bound, so it holds for rows too.
    return rows.orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(how.max_rows).toPandas()


def score_quality(
    docs: DataFrame, labels: DataFrame, label: str = "quality", how: Training | None = None
) -> DataFrame:
    """Add ``score``, the probability that a text has label 1, to ``docs``.

    ``labels(doc_id, <label>)`` teaches; nothing but the text enters a score.
    A null or empty text has no features and gets the share of label 1 among
    the training rows; so does every text if no label is usable.  Repeated
    rows get equal scores, and an existing column ``score`` is replaced."""
    how = how or Training()
    sample = labelled_sample(docs, labels, label, how)
    shifts, bias = train(sample["text"].tolist(), sample["_label"].to_numpy(dtype=np.int64), how)
    shared = docs.sparkSession.sparkContext.broadcast(shifts)
    buckets = how.buckets

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = shared.value
        for texts in batches:
            odds = np.full(len(texts), bias)
            for i, text in enumerate(texts):
                total, count = 0.0, 0
                for piece in _pieces((text or "").encode("utf-8", "replace")):
                    rows = feature_rows(piece, buckets)
                    total += float(table[rows].sum(dtype=np.float64))
                    count += len(rows)
                odds[i] += total / (EMPTY_FEATURES + count)
            yield pd.Series(1 / (1 + np.exp(-odds.clip(-50, 50))))

    return docs.withColumn("score", score("text"))
