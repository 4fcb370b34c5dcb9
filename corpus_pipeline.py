"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, tables)``, where ``tables`` is the folder
that also holds the labels, works on all that the step before it kept, and returns documents with
the columns they came with; the last returns the packing plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.llm import disclosure, jobs, mixing, packing, quality, simhash
from citypulse.llm.common import stored


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    return quality.score_quality(docs, labels).where(F.col("score") >= jobs.GOOD).select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


def mask_people(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Mask personal data and the words that give it away."""
    return disclosure.sanitise(docs)


def mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Take each source's documents to its target weight."""
    return mixing.take_mix(docs)


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Assign the documents' words to training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", drop_copies),
    ("personal data", mask_people),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents in ``tables``.  Every stage's result is written before
    the next one starts, so a failure costs one stage."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), f"corpus-{name.replace(' ', '-')}")
    return docs
