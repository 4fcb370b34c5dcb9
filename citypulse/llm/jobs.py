"""Corpus jobs over a folder of tables: ``job(spark, tables)``.

Each job applies one operator to a whole table and returns ids, counts and
digests that can be compared between runs without moving the texts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.llm import (
    chat,
    compression,
    disclosure,
    hilbert,
    mixing,
    packing,
    quality,
    repeats,
    simhash,
    toxicity,
    whitening,
)

#: Scores from here on count as good: dropping a good text costs more than keeping a poor one.
GOOD = 0.3


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed fifth of all documents whose labels never teach a model."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document for quality, with labels learnt from four fifths
    of them, so that the rest can measure the classifier."""
    labels = _table(spark, tables, "labels").where(~held_out())
    scored = quality.score_quality(_table(spark, tables, "documents"), labels)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def simhash_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate group of every document, named by its least id."""
    found = simhash.near_duplicates(_table(spark, tables, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document a mix to the target weights takes."""
    mixed = mixing.mix_sources(_table(spark, tables, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


#: Texts with fewer words are fragments.
LEAST_WORDS = 50


def compression_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Measures and verdict of every document: it needs fifty words, at most half
    of them in repeated three-word windows, and compression ratios in their bands."""
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    measured = compression.measure_texts(_table(spark, tables, "documents"))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured.select(
        "doc_id", *names, failed.alias("base_failed"), (~failed & F.col("in_bands")).alias("kept"), "ratio", "bad_chunks"
    )


def _is_kind(kind: str) -> Callable[[Column], Column]:
    return lambda span: span["kind"] == kind


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Where every document holds personal data, and words that give it away."""
    found = disclosure.find_disclosures(_table(spark, tables, "documents"))
    kinds = list(disclosure.PATTERNS)

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("spans", lambda s: s["kind"].isin(kinds))
    counts = [F.size(F.filter("spans", _is_kind(kind))).cast("long").alias(f"n_{kind}") for kind in kinds]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and report what reading them back gives."""
    return chat.read_back(chat.format_chats(turns))


def vector_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return hilbert.nearest_vectors(_table(spark, tables, "embeddings"), F.col("id") % 20 == 0)


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Which words of which document go into which training sequence."""
    return packing.pack_documents(_table(spark, tables, "documents"))


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without passages of 35 words or more that occur elsewhere."""
    cut = repeats.remove_repeats(_table(spark, tables, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document for toxicity, with labels learnt from four fifths of them."""
    labels = _table(spark, tables, "labels").where(~held_out())
    scored = toxicity.score_toxicity(_table(spark, tables, "documents"), labels)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def white_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The eight strongest whitened components of every embedding."""
    found = whitening.whiten(_table(spark, tables, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").cast("long"))
