"""Toxicity classifier on held-out texts."""

import numpy as np
from pyspark.sql import functions as F

from citypulse.llm import toxicity

#: Fast enough for small tables.
SMALL = toxicity.Training(buckets=1 << 16, features=200, models=2, steps=400)
DOCS = "doc_id long, text string, lang string, source string, score string"


def test_few_confirmed_texts_find_the_others(spark):
    """Made-up texts of random letters; a sixth holds made-up insults, and only half of those are labelled."""
    rng = np.random.default_rng(0)
    texts = []
    for i in range(600):
        words = ["".join(rng.choice(list("abcdefgh"), 5)) for _ in range(60)]
        if i % 6 == 0:
            words[10], words[30], words[50] = rng.choice(["zorkwit", "Mugwump!", "plimsnod"], 3)
        texts.append(" ".join(words))
    docs = spark.createDataFrame([(i, t, "en", "s", "x") for i, t in enumerate(texts)], DOCS)
    labels = docs.where("doc_id % 12 = 0").select("doc_id", F.lit(1).alias("toxic"))
    scored = toxicity.score_toxicity(docs, labels, prior=1 / 6, how=SMALL)
    assert scored.columns == docs.columns
    found = {r["doc_id"] for r in scored.where("score >= 0.5").collect()}
    toxic = {i for i in range(600) if i % 6 == 0}
    assert len(found & toxic) >= 0.95 * len(toxic) and len(found - toxic) <= 3


def test_odd_rows_get_a_score(spark):
    rows = [(None, None, None, None, None), (1, "", "en", "s", None), (2, "same text", "en", None, None), (2, "same text", "en", None, None)]
    docs = spark.createDataFrame([*rows, (3, "word " * 300_000, "en", "s", None), (4, "x" * 700_000, "en", "s", None)], DOCS)
    labels = spark.createDataFrame([(2, 1), (1, 0), (None, 1), (3, None)], "doc_id long, toxic int")
    for known in (labels, labels.limit(0)):
        scores = [r["score"] for r in toxicity.score_toxicity(docs, known, how=SMALL).orderBy("doc_id").collect()]
        assert len(scores) == 6 and all(0 <= s <= 1 for s in scores)
        assert scores[0] == scores[1] and scores[2] == scores[3]
    assert toxicity.score_toxicity(docs.limit(0), labels, how=SMALL).count() == 0


def test_long_texts_score_as_in_one_piece():
    model = toxicity.train(["bad apple"] * 3, ["good pear", "fine plum"], 0.3, SMALL)
    text = b"some bad apple here " * 40_000
    rows = [rows for rows, _ in toxicity.ngrams(text, SMALL.buckets)]
    assert len(rows) > 1
    assert abs(model.score(text) - model.score(text[: 20 * 20_000])) < 1e-3
