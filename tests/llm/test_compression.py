"""Text measures against plain counts, and what the compression bands reject."""

import random
import re

import pytest

from citypulse.llm import compression

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_measures(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_measures_equal_plain_counts(spark):
    rng = random.Random(1)
    pieces = ["one", "two", "é\u00a0x", "#a*", " ", "  ", "\n", "\t", "\r\n", "one two three", "<b>", "\U0001f600"]
    texts = [None, "", " \n ", *["".join(rng.choice(pieces) + rng.choice(["", " "]) for _ in range(rng.randrange(60))) for _ in range(200)]]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    for r in compression.measure_texts(docs).collect():
        assert tuple(r[n] for n in names) == plain_measures(r["text"]), r["text"]


@pytest.mark.parametrize("size", [3_000, 6_000, 20_000, 60_000])
def test_bands_tell_prose_from_repetition_and_noise(spark, size):
    """Made-up prose draws syllables; the repetitive text comes back to one of a few sentences."""
    rng = random.Random(size)
    syllables = "th er on an re he in ed nd ha at en es of or nt ea ti to it st io le is ou ar as de rt ve".split()

    def sentence():
        return " ".join("".join(rng.choices(syllables, k=rng.randrange(1, 5))) for _ in range(12)) + ". "

    few = [sentence() for _ in range(6)]
    prose = "".join(sentence() for _ in range(size // 60))[:size]
    stuck = "".join(rng.choice(few) if rng.random() < 0.5 else sentence() for _ in range(size // 60))[:size]
    noise = "".join(chr(rng.randrange(33, 127)) for _ in range(size))
    docs = spark.createDataFrame([(1, prose), (2, stuck), (3, noise)], "doc_id long, text string")
    found = {r["doc_id"]: (r["in_bands"], r["ratio"]) for r in compression.measure_texts(docs).collect()}
    assert [found[i][0] for i in (1, 2, 3)] == [True, False, False], found
