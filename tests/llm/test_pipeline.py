"""The corpus pipeline on a small corpus with planted copies, personal data and poor texts."""

import random

from pyspark.sql import functions as F

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def test_every_stage_keeps_what_it_should(spark, scratch):
    """All texts are made up: good ones of random words, poor ones of one word over and over."""
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randrange(3, 9))) for _ in range(900)]
    texts = {i: " ".join(rng.choices(words, k=120)) for i in range(240)}
    poor = {i: " ".join([rng.choice(words[:5])] * 100) for i in range(300, 360)}
    texts[7] += " Write to jo.doe@example.org today."
    copies = {400: texts[5], 401: texts[5], 402: texts[5]}
    every = {**texts, **poor, **copies}
    rows = [(i, text, "en", "ab"[i % 2], len(text)) for i, text in every.items()]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, int(i not in poor), 0) for i in every if i % 3]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")

    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, scratch), "stage")
        assert docs.columns == [part.split()[0] for part in DOCS.split(", ")]
        kept[name] = [(r["doc_id"], r["text"]) for r in docs.collect()]
    assert {i for i, _ in kept["quality classifier"]} == set(texts) | set(copies)
    single = {i for i, _ in kept["near-duplicates"]}
    assert len(single & {5, *copies}) == 1 and single - {5, *copies} == set(texts) - {5}
    masked = dict(kept["personal data"])
    assert set(masked) == single and "jo.doe@example.org" not in masked[7]
    assert masked[8] == texts[8]
    mixed = kept["source mix"]
    assert {i for i, _ in mixed} <= single and all(masked[i] == text for i, text in mixed)
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, scratch)
    assert packed.agg(F.sum("words")).first()[0] == sum(len(text.split()) for _, text in mixed)
