"""Token totals kept up to date by signed changes.

Totals by source, language and tokenizer are sums, so they never need to be
counted again: an inserted document adds its tokens, a deleted one subtracts
them, a revised one adds the difference.  Each batch of changes is summed and
appended to a store as one small set of rows.

A batch counts once, however often it is sent.  Every attempt writes its rows under an id of its own and
then a line in the commit log; totals take the rows of the first attempt that
the log names for each batch.  Rows of an attempt that died on the way are
never named and never count.
"""

from __future__ import annotations

import base64
import re
import uuid
from collections.abc import Iterator

import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.sources.files import exists

#: How the vocabulary's authors split text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A run of spaces, or of other characters, is cut after this many: splitting a longer one by
#: :data:`SPLIT` takes more stack than a task has.
LONGEST_RUN = 10_000
LONG_RUN = re.compile(rf"\s{{{LONGEST_RUN}}}|\S{{{LONGEST_RUN}}}")
KEYS = ["source", "lang", "tokenizer"]
DELTAS = "batch string, attempt string, source string, lang string, tokenizer string, documents long, tokens long"
COMMITS = "batch string, attempt string, committed_at timestamp"


def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})


def _pieces(text: str) -> Iterator[str]:
    start = 0
    for run in LONG_RUN.finditer(text):
        yield text[start : run.end()]
        start = run.end()
    yield text[start:]


def count_tokens(docs: DataFrame, ranks_file: str, version: str) -> DataFrame:
    """``docs`` with ``tokens`` and ``tokenizer`` (``version``).  ``ranks_file`` is a
    ``.tiktoken`` file on the machine that starts the job.  Null and empty texts have no tokens.
    Runs over :data:`LONGEST_RUN` characters with or without spaces are counted in pieces of that length."""
    with open(ranks_file, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = _encoding(ranks.value)
        for texts in batches:
            counts = [sum(len(encoding.encode_ordinary(piece)) for piece in _pieces(text or "")) for text in texts]
            yield pd.Series(counts, dtype="int64")

    return docs.withColumns({"tokens": tokens("text"), "tokenizer": F.lit(version)})


def document_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """What changed between two states of a corpus, each ``(doc_id, source, lang, tokenizer, tokens)``, as
    :func:`commit_batch` takes it: new, deleted and revised documents.

    A document that moved to another source, language or tokenizer is deleted there and new here.  Rows
    that share all of these and the id count as one document, with the most tokens; so do null ids."""
    nothing = F.lit(None).cast("long")
    old = before.select("doc_id", *KEYS, F.col("tokens").alias("old_tokens"), nothing.alias("new_tokens"))
    new = after.select("doc_id", *KEYS, nothing.alias("old_tokens"), F.col("tokens").alias("new_tokens"))
    both = old.unionByName(new).groupBy("doc_id", *KEYS).agg(F.max("old_tokens").alias("old_tokens"), F.max("new_tokens").alias("new_tokens"))
    return both.where(~F.col("old_tokens").eqNullSafe(F.col("new_tokens"))).drop("doc_id")


def commit_batch(changes: DataFrame, store: str, batch: str) -> None:
    """Add ``changes(source, lang, tokenizer, old_tokens, new_tokens)`` to ``store`` as ``batch``.

    ``old_tokens`` is null for an insert, ``new_tokens`` for a delete; a revision has both.
    Rows with neither change nothing.  A batch already in the log is skipped."""
    spark = changes.sparkSession
    if not _read(spark, store, "commits", COMMITS).where(F.col("batch") == batch).isEmpty():
        return
    attempt = uuid.uuid4().hex
    documents = F.col("new_tokens").isNotNull().cast("long") - F.col("old_tokens").isNotNull().cast("long")
    tokens = F.coalesce("new_tokens", F.lit(0)) - F.coalesce("old_tokens", F.lit(0))
    sums = changes.groupBy(KEYS).agg(F.sum(documents).alias("documents"), F.sum(tokens).alias("tokens"))
    named = sums.select(F.lit(batch).alias("batch"), F.lit(attempt).alias("attempt"), *KEYS, "documents", "tokens")
    named.write.mode("append").parquet(f"{store}/deltas")
    log = spark.range(1).select(
        F.lit(batch).alias("batch"), F.lit(attempt).alias("attempt"), F.current_timestamp().alias("committed_at")
    )
    log.write.mode("append").parquet(f"{store}/commits")


def _read(spark: SparkSession, store: str, table: str, schema: str) -> DataFrame:
    """A table of the store, empty before the first write."""
    if not exists(spark, f"{store}/{table}"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{store}/{table}")


def token_totals(spark: SparkSession, store: str) -> DataFrame:
    """``(source, lang, tokenizer, documents, tokens)`` over all committed batches, without empty groups."""
    commits = _read(spark, store, "commits", COMMITS)
    first = commits.groupBy("batch").agg(F.min(F.struct("committed_at", "attempt"))["attempt"].alias("attempt"))
    counted = _read(spark, store, "deltas", DELTAS).join(first, ["batch", "attempt"], "left_semi")
    totals = counted.groupBy(KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return totals.where("documents != 0 or tokens != 0")
