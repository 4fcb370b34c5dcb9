"""Source targets against a plain computation, and how near the mix comes to them."""

import random

from citypulse.llm import mixing


def plain_targets(sizes, most=3, weights=(1, 2, 3)):
    """Share all words by weight; sources that would exceed their limit stop there and free the excess."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full = {}
    while True:
        left = sum(sizes.values()) - sum(full.values())
        free = [s for s in order if s not in full]
        total = sum(weight[s] for s in free)
        over = {s: most * sizes[s] for s in free if left * weight[s] / total > most * sizes[s]}
        if not over:
            return {**full, **{s: left * weight[s] / total for s in free}}
        full.update(over)


def test_sources_meet_their_targets(spark):
    rng = random.Random(4)
    sources = ["a", "b", "c", "d", "e", None, "tiny"]
    # Made-up documents; one source holds half of them, another is too small for its share.
    rows = [(i, " ".join(["w"] * int(rng.lognormvariate(4, 1))), "b" if i % 2 else sources[i % 14 // 2 % 6]) for i in range(900)]
    rows += [(9000, "one two three", "tiny"), (9001, None, "a"), (9002, "", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(docs).collect()
    assert len(mixed) == len(rows)
    sizes = {s: sum(len((t or "").split()) for _, t, source in rows if source == s) for s in sources}
    targets = plain_targets(sizes)
    for source in sources:
        mine = [r for r in mixed if r["source"] == source]
        assert {r["source_size"] for r in mine} == {sizes[source]}
        assert all(abs(r["target"] - targets[source]) < 1e-6 * targets[source] for r in mine)
        taken = sum(r["size"] * r["copies"] for r in mine)
        least = min(r["copies"] for r in mine if r["size"])
        unused = [r["size"] for r in mine if r["size"] and r["copies"] == least]
        missing = targets[source] - taken
        assert -1e-6 <= missing < max(1, min(unused)) or least == 3, source
        assert max(r["copies"] for r in mine) <= 3


def test_long_documents_are_drawn_less_often(spark):
    rows = [(i, "w " * (4000 if i % 2 else 100), "ab"[i % 4 // 2]) for i in range(800)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), weights=(1, 3), max_repeats=1 << 20)
    drawn = {}
    for r in mixed.where("source = 'a'").collect():
        drawn.setdefault(r["size"], []).append(r["copies"])
    assert sum(drawn[100]) > 1.5 * sum(drawn[4000]) > 0
