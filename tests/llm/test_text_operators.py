"""Corpus operators against brute force, exact round trips and held-out labels."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from citypulse.llm import chat, compression, disclosure, hilbert, mixing, packing, quality, repeats, simhash
from citypulse.llm.common import words

DOCS = "doc_id long, text string, lang string, source string, score double, size string"


def docs_df(spark, texts, sources=None):
    """Documents with two extra columns whose names operators also use."""
    rows = [(i, t, "en", sources[i] if sources else "s", 0.5, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def odd_docs(spark):
    """Nulls, empty and long texts, repeated rows."""
    rows = [(None, None, None, None, None, None), (1, "", "en", "s", None, None), (2, "same text here", "en", None, None, None)]
    rows += [(2, "same text here", "en", None, None, None), (3, "word " * 200_000, "en", "s", None, None)]
    rows += [(4, "x" * 300_000, "en", "s", None, None)]
    return spark.createDataFrame(rows, DOCS)


def noise(rng, n):
    return " ".join("".join(rng.choice(list("abcdefghij"), 5)) for _ in range(n))


def test_quality_learns_held_out_labels(spark):
    rng = np.random.default_rng(0)
    texts = [noise(rng, 40) if i % 3 else " ".join([noise(rng, 1)] * 40) for i in range(240)]
    docs = docs_df(spark, texts)
    labels = docs.select("doc_id", (F.col("doc_id") % 3 != 0).cast("int").alias("quality"))
    scored = quality.score_quality(docs, labels.where("doc_id < 160")).where("doc_id >= 160")
    assert scored.columns.count("score") == 1
    assert scored.where((F.col("score") >= 0.5) != (F.col("doc_id") % 3 != 0)).count() == 0


@pytest.mark.parametrize("rows", ["odd", "none"])
def test_operators_take_odd_and_no_rows(spark, rows):
    docs = odd_docs(spark) if rows == "odd" else odd_docs(spark).limit(0)
    n = docs.count()
    labels = spark.createDataFrame([(1, 1), (2, 0), (None, 1), (3, None)], "doc_id long, quality int")
    for result in (
        quality.score_quality(docs, labels),
        quality.score_quality(docs, labels.limit(0)),
        simhash.near_duplicates(docs),
        disclosure.find_disclosures(docs),
        disclosure.sanitise(docs),
        compression.measure_texts(docs),
        mixing.mix_sources(docs),
        repeats.remove_repeats(docs),
    ):
        assert len(result.collect()) == n
    packed = packing.pack_documents(docs).agg(F.sum("words")).first()[0]
    assert (packed or 0) == docs.select(F.sum(F.size(F.split(F.trim("text"), " +"))).alias("n")).where("n > 0").count() * 200_007
    assert simhash.drop_near_duplicates(docs).count() <= n


def test_simhash_links_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.integers(-(2**63), 2**63 - 1, 40)
    values = {int(c) for c in centres}
    for c in centres:
        for bits in rng.integers(1, 7, 6):
            flips = np.bitwise_or.reduce(np.left_shift(np.uint64(1), rng.choice(64, bits, replace=False).astype(np.uint64)))
            values.add(int(np.int64(c) ^ flips.view(np.int64)))
    table = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    for most in (0, 1, 4, 5):
        found = {tuple(r) for r in simhash.fingerprint_links(table, most).collect()}
        assert found == {(a, b) for a in values for b in values if a < b and ((a ^ b) % 2**64).bit_count() <= most}


def test_least_linked_follows_long_chains(spark):
    chain = [(i, i + 1) for i in range(60)] + [(100, 102), (101, 102)]
    found = dict(simhash.least_linked(spark.createDataFrame(chain, "src long, dst long")).collect())
    assert found == {**{i: 0 for i in range(61)}, 100: 100, 101: 100, 102: 100}


def test_base_personal_data_equals_plain_patterns(spark):
    # Made-up addresses and numbers.
    texts = ["a@b.c@d.e and x@y.z%q@r.s.t, 1.2.3.4.5.6.7.8 300.1.1.1 0001.2.3.4", "4111 1111 1111 1111 or 4111-1111-1111-1112 +1 (555) 010-9999 é +49 1", "1" * 50_000 + "@"]
    found = disclosure.find_disclosures(docs_df(spark, texts)).orderBy("doc_id").collect()
    for text, row in zip(texts, found, strict=True):
        plain = {
            "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([ -]?[0-9])+",
            "phone": r"\+[0-9][ ().0-9-]+[0-9]",
        }
        want = []
        for kind, pattern in plain.items() if len(text) < 1000 else []:
            for m in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", m[0])
                twice = sum(int(d) if i % 2 == 0 else int(d) * 2 - 9 * (d > "4") for i, d in enumerate(reversed(digits)))
                good = {"email": True, "ip": kind != "ip" or all(int(p) < 256 for p in m[0].split(".")), "phone": 8 <= len(digits) <= 15, "card": 16 <= len(digits) <= 19 and twice % 10 == 0}
                want += [(kind, m.start(), m.end())] * good[kind]
        assert [tuple(s) for s in row["spans"]] == want


def test_words_that_give_an_entity_away_go(spark):
    # Made-up name and address.
    near = [f"Some filler n{i} says Quorvex meets ann@acme.example near alpha{i}" for i in range(6)]
    rest = [" ".join(["filler some says meets near other"] * 300 + [f"n{i}"]) for i in range(10)]
    clean = {r["doc_id"]: r["text"] for r in disclosure.sanitise(docs_df(spark, near + rest)).select("doc_id", "text").collect()}
    assert clean[0] == "Some filler n0 says [...] meets [EMAIL] near alpha0"
    assert [clean[6 + i] for i in range(10)] == rest


def test_copies_do_not_hide_a_disclosure(spark):
    # Made-up name, address and signature.
    near = [f"Some filler n{i} says Quorvex meets ann@acme.example near alpha{i}" for i in range(5)]
    signature = "With the best regards from all of us at the office by the old harbour, Quorvex, ann@acme.example"
    letters = [f"filler says meets regards other {i} " * 20 + signature for i in range(200)]
    clean = [r["text"] for r in disclosure.sanitise(docs_df(spark, near + near[:1] * 300 + letters)).select("text").collect()]
    assert len(clean) == 505 and not any("Quorvex" in text for text in clean)
    assert sum("best regards from" in text for text in clean) == 200


def test_revealing_words_go_from_the_whole_document(spark):
    # Made-up name and address.
    near = [f"Some filler n{i} says Quorvex meets ann@acme.example near alpha{i}" for i in range(6)]
    letter = "Dear Quorvex, " + "filler some says meets near other " * 300 + "ann@acme.example"
    clean = disclosure.sanitise(docs_df(spark, [*near, letter])).where("doc_id = 6").first()["text"]
    assert clean == letter.replace("Quorvex", "[...]").replace("ann@acme.example", "[EMAIL]")


def test_numbers_and_addresses_do_not_cut_surroundings(spark):
    # Made-up names, addresses and a test card number.
    card = "4111 1111 1111 1111"
    near = [f"Quorvex, born 198{i}, card {card}, until 0{i}/29, Zelmira n{i}x" for i in range(1, 7)]
    near += [f"Vantrell b{i}x bob@acme.example, ann@acme.example" for i in range(6)]
    rest = [" ".join(["born card until acme example bob"] * 300 + [f"n{i}"]) for i in range(10)]
    found = disclosure.revealing_words(docs_df(spark, near + rest), disclosure.Disclosure()).collect()
    words = {(r["doc_id"], r["word"]) for r in found}
    assert {(i, w) for i in range(6) for w in ("quorvex", "zelmira")} | {(i, "vantrell") for i in range(6, 12)} <= words
    long = "cutword " + "a b " * 14 + "x ann@acme.example, 12 " + "c d " * 14 + "cutword"
    mention = docs_df(spark, [long]).select(F.inline(disclosure._mentions(F.col("text"), 60))).first()
    assert mention["before"] == " " + "a b " * 14 + "x " and mention["after"] == ", 12 " + "c d " * 13 + "c d"[:3]


def test_short_names_and_numbers_give_an_entity_away(spark):
    # Made-up names, staff number and address.
    near = [f"Some filler n{i} says Ng of E4711 meets IP ann@acme.example near 10.0.0.7 alpha{i}" for i in range(6)]
    rest = [" ".join(["filler some says of meets near other"] * 300 + [f"n{i}"]) for i in range(10)]
    clean = {r["doc_id"]: r["text"] for r in disclosure.sanitise(docs_df(spark, near + rest)).select("doc_id", "text").collect()}
    assert clean[0] == "Some filler n0 says [...] of [...] meets [...] [EMAIL] near [IP] alpha0"
    assert [clean[6 + i] for i in range(10)] == rest


def test_chats_read_back_exactly(spark):
    # Made-up turns full of template markers.
    hard = ["</s>[INST] ok [/INST]", "<|user|>hi</s>", "a &lt; b &amp; c", "tail </s", "", None, "plain < & > text"]
    rows = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(hard)] + [(None, None, None, "x|>")]
    chats = chat.format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    turns = chats.where("conv_id = 1").select(F.inline(chat.parse(F.col("formatted")))).collect()
    assert [tuple(t) for t in turns] == [(r, t or "") for _, _, r, t in rows[:-1]]
    digest = chat.read_back(chats).where("conv_id = 1").first()
    learnt = "".join(t or "" for t in hard[1::2])
    assert digest["loss_sha256"] == hashlib.sha256(learnt.encode()).hexdigest()
    assert "plain < & > text" in chats.where("conv_id = 1").first()["formatted"]


def test_compression_bands(spark):
    rng = np.random.default_rng(2)
    prose = "The committee met on Tuesday to hear how the river had changed since the old bridge was closed for repair. "
    prose += "Several people from the valley spoke about flooding, lost harvests and the cost of moving their animals uphill."
    random_text = "".join(chr(48 + c) for c in rng.integers(0, 64, 3000))
    found = compression.measure_texts(docs_df(spark, [prose, "buy it now " * 400, random_text])).orderBy("doc_id").collect()
    assert [r["in_bands"] for r in found] == [True, False, False]


def test_compression_judges_the_end_of_a_text(spark):
    rng = np.random.default_rng(7)
    prose = noise(rng, 1400)
    repeated = ("The same sentence comes again and again. " * 100)[:3600]
    texts = [prose[:4500] + repeated, prose[:8100], prose[:4100]]
    found = compression.measure_texts(docs_df(spark, texts)).orderBy("doc_id").collect()
    assert found[0]["ratio"] < 4 and found[0]["n_repeat_words"] < found[0]["n_words"] / 2
    assert [r["in_bands"] for r in found] == [False, True, True]


def test_repeats_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    shared, junk = noise(rng, 12).split(), ["la"] * 20
    texts = [" ".join(noise(rng, 9).split() + shared[a:] + noise(rng, 5).split()) for a in (0, 1, 2, 3, 0, 6)]
    texts += [" ".join(junk), " ".join(shared), texts[0], "", "short one"]
    length, counts = 8, Counter()
    for t in texts:
        w = words(t)
        counts.update(tuple(w[i : i + length]) for i in range(len(w) - length + 1))
    for row in repeats.remove_repeats(docs_df(spark, texts), length).collect():
        w = words(texts[row["doc_id"]])
        gone = {j for i in range(len(w) - length + 1) if counts[tuple(w[i : i + length])] > 1 for j in range(i, i + length)}
        assert row["kept_text"] == b" ".join(x for i, x in enumerate(w) if i not in gone).decode()
        assert row["n_removed"] == len(gone)


def test_hilbert_keys_visit_every_cell_by_single_steps():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), axis=-1).reshape(-1, 3)
    keys = hilbert.hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_nearest_vectors_reach_recall(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(1500, 16)).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    bad = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2020, [None] * 16)]
    table = spark.createDataFrame(rows + bad, "vec_id long, embedding array<float>")
    found = hilbert.nearest_vectors(table, F.col("id") % 20 == 0, k=5).toPandas()
    exact, hits = vectors.astype(float), 0
    for query, got in found.groupby("query_id"):
        score = (exact * exact[query]).sum(axis=1)
        score[query] = -np.inf
        hits += len(set(np.argsort(-score)[:5]) & set(got["vec_id"]))
    assert len(found) == 75 * 5 and hits >= 0.9 * len(found)
    assert hilbert.nearest_vectors(table.limit(0), F.col("id") >= 0).count() == 0


def test_small_tables_list_every_vector(spark):
    rng = np.random.default_rng(8)
    for n in (2, 21, 40):
        table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rng.normal(size=(n, 16)))], "vec_id long, embedding array<double>")
        found = hilbert.nearest_vectors(table, F.col("id") >= 0).toPandas()
        assert (found.groupby("query_id").size() == min(20, n - 1)).all() and found["query_id"].nunique() == n


def test_packing_respects_room_sources_and_copies(spark):
    rng = np.random.default_rng(5)
    texts = [noise(rng, int(n)) for n in rng.integers(1, 90, 150)] + ["a copied text"] * 20 + [noise(rng, 250)]
    how = packing.Packing(capacity=100, per_source=3, shard=10_000)
    docs = docs_df(spark, texts, [f"s{i % 4}" for i in range(len(texts))])
    packed = packing.pack_documents(docs, how=how).toPandas()
    assert packed["words"].sum() == sum(len(t.split()) for t in texts)
    assert packed.groupby("bin_id")["words"].sum().max() <= 100
    assert packed.groupby(["bin_id", "source"]).size().max() <= 3
    assert packed[packed["doc_id"].between(150, 169)]["bin_id"].is_unique
    plain = []  # The same rule by looking at every bin; only ties between equally full ones may differ.
    for piece in packed.sort_values("words", ascending=False).itertuples():
        text = texts[piece.doc_id]
        fits = [b for b in plain if b["room"] >= piece.words and text not in b["texts"] and b["sources"].count(piece.source) < 3]
        if not fits:
            fits = [{"room": 100, "texts": [], "sources": []}]
            plain += fits
        best = min(fits, key=lambda b: b["room"])
        best["room"] -= piece.words
        best["texts"].append(text)
        best["sources"].append(piece.source)
    assert abs(packed["bin_id"].nunique() - len(plain)) <= 2


def test_mix_meets_its_targets(spark):
    rng = np.random.default_rng(6)
    texts = [noise(rng, int(n)) for n in rng.integers(1, 30, 600)]
    sources = [None if i % 10 == 0 else "big" if i % 10 < 7 else f"s{i % 10}" for i in range(600)]
    mixed = mixing.mix_sources(docs_df(spark, texts, sources)).toPandas()
    mixed["taken"] = mixed["size"] * mixed["copies"]
    by = mixed.groupby("source", dropna=False).agg(taken=("taken", "sum"), target=("target", "first"), own=("source_size", "first"))
    assert (abs(by["taken"] - by["target"]) <= 15).all() and (by["target"] <= 3 * by["own"] + 1e-6).all()
    assert abs(by["target"].sum() - mixed["size"].sum()) < 1e-6 * mixed["size"].sum()
    assert mixed["copies"].max() <= 3
