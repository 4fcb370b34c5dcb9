"""Token totals after inserts, revisions and deletes, sent more than once."""

import base64

from citypulse.llm import rollup

CHANGES = "source string, lang string, tokenizer string, old_tokens long, new_tokens long"


def test_totals_follow_signed_changes_once(spark, scratch):
    store = f"{scratch}/totals"
    assert rollup.token_totals(spark, store).count() == 0
    inserts = spark.createDataFrame([("a", "en", "v1", None, 10), ("a", "en", "v1", None, 5), (None, "de", "v1", None, 7)], CHANGES)
    changes = spark.createDataFrame([("a", "en", "v1", 10, 4), (None, "de", "v1", 7, None), ("a", "en", "v1", None, None)], CHANGES)
    for batch, rows in (("1", inserts), ("1", inserts), ("2", changes), ("2", changes)):
        rollup.commit_batch(rows, store, batch)
    # An attempt that died before its line in the log.
    spark.createDataFrame([("3", "x", "a", "en", "v1", 1, 100)], rollup.DELTAS).write.mode("append").parquet(f"{store}/deltas")
    assert [tuple(r) for r in rollup.token_totals(spark, store).collect()] == [("a", "en", "v1", 2, 9)]


def test_changes_between_two_states_of_a_corpus(spark):
    counted = "doc_id long, source string, lang string, tokenizer string, tokens long"
    before = spark.createDataFrame([(1, "a", "en", "v1", 5), (2, "a", "en", "v1", 7), (3, None, None, "v1", 1), (4, "a", "en", "v1", 9)], counted)
    after = spark.createDataFrame([(1, "a", "en", "v1", 5), (2, "a", "en", "v1", 8), (3, "b", None, "v1", 1), (5, "b", "de", "v1", 0)], counted)
    changes = {(r["source"], r["old_tokens"], r["new_tokens"]) for r in rollup.document_changes(before, after).collect()}
    assert changes == {("a", 7, 8), (None, 1, None), ("b", None, 1), ("a", 9, None), ("b", None, 0)}


def test_tokens_of_plain_odd_and_very_long_texts(spark, scratch):
    """A made-up vocabulary of single bytes and two merges."""
    ranks = [bytes([i]) for i in range(256)] + [b"ab", b" a"]
    with open(f"{scratch}/ranks", "wb") as file:
        file.write(b"\n".join(base64.b64encode(token) + b" %d" % i for i, token in enumerate(ranks)))
    texts = {"abc": 2, "ab ab": 3, " a": 1, "": 0, None: 0, "é": 2, " " * 1_000_000 + "word": 1_000_004, "x" * 1_000_000: 1_000_000}
    docs = spark.createDataFrame([(t, 7, "x") for t in texts], "text string, tokens long, extra string")
    counted = rollup.count_tokens(docs, f"{scratch}/ranks", "v1")
    assert {r["text"]: r["tokens"] for r in counted.collect()} == texts
    assert counted.columns == ["text", "tokens", "extra", "tokenizer"]
    assert rollup.count_tokens(docs.limit(0), f"{scratch}/ranks", "v1").count() == 0
