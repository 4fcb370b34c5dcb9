"""Quality rules by compression bands.

Zstandard finds repetition of any kind and length, so one ratio (plain size to
compressed size) says whether a text repeats itself or is noise.  The ratio of ordinary
prose rises with length, so every length has a band of its own.  The whole
text must lie in its band, and so must most of it chunk by chunk: a long
text can hide bad stretches in a good average.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citypulse.llm.common import words


@dataclass(frozen=True)
class Bands:
    """``bands`` holds ``(bytes, lowest, highest)``: from that length on, until
    the next entry, a ratio has to lie between the two.

    The limits follow labelled prose in four languages, one band per doubling of
    length: under one good text in a hundred lies above them, and most of those of 2 KB and more that
    repeat themselves do.  Encoded or random characters stay under 1.35.  Other languages or other
    compression levels need limits of their own."""

    bands: tuple[tuple[int, float, float], ...] = (
        (0, 0.0, 3.0),
        (256, 0.0, 1.95),
        (512, 1.35, 2.06),
        (1024, 1.35, 2.18),
        (2048, 1.4, 2.23),
        (4096, 1.4, 2.36),
        (8192, 1.4, 2.46),
        (16384, 1.4, 2.56),
        (32768, 1.4, 2.64),
        (65536, 1.4, 2.75),
        (131072, 1.4, 2.9),
    )
    chunk: int = 4096
    bad_chunks: float = 0.3
    level: int = 3

    def holds(self, size: int, ratio: float) -> bool:
        low, high = next((low, high) for start, low, high in reversed(self.bands) if size >= start)
        return low <= ratio <= high


def compression(data: bytes, bands: Bands, packer: zstandard.ZstdCompressor) -> tuple[float, float, bool]:
    """Whole ratio, share of the text in chunks outside their band, and whether both pass.
    What is left after the full chunks is a chunk too, with the band of its length."""
    if not data:
        return 0.0, 0.0, True
    ratio = len(data) / len(packer.compress(data))
    view = memoryview(data)
    chunks = [view[at : at + bands.chunk] for at in range(0, len(data), bands.chunk)]
    bad = sum(len(part) for part in chunks if not bands.holds(len(part), len(part) / len(packer.compress(part))))
    share = bad / len(data)
    return ratio, share, bands.holds(len(data), ratio) and share <= bands.bad_chunks


def repeated_words(tokens: list[bytes]) -> int:
    """Words inside a three-word window that the text holds twice or more."""
    windows = list(zip(tokens, tokens[1:], tokens[2:], strict=False))
    times = Counter(windows)
    if len(times) == len(windows):
        return 0
    covered, end = 0, 0
    for at, window in enumerate(windows):
        if times[window] > 1:
            covered += at + 3 - max(at, end)
            end = at + 3
    return covered


MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, ratio double, bad_chunks double, in_bands boolean"


def measure_texts(docs: DataFrame, bands: Bands | None = None) -> DataFrame:
    """Add word, symbol, line and compression measures of each whole text.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (of
    ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier one),
    ``n_repeat_words``, ``ratio``, ``bad_chunks`` (share of the text in
    chunks outside their band) and ``in_bands``.  Null counts as empty; an empty text has
    zeros and lies in its band.  Existing columns of these names are replaced."""
    bands = bands or Bands()

    @F.pandas_udf(MEASURES)
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        packer = zstandard.ZstdCompressor(level=bands.level)
        for texts in batches:
            rows = []
            for text in texts:
                text = text or ""
                data = text.encode("utf-8", "surrogatepass")
                tokens = words(text)
                lines = [line for line in data.split(b"\n") if line.strip()]
                rows.append(
                    (
                        len(tokens),
                        len(text) - sum(text.count(c) for c in " \t\n\v\f\r"),
                        sum(text.count(c) for c in "#*$%&|<>"),
                        len(lines) - len(set(lines)),
                        repeated_words(tokens),
                        *compression(data, bands, packer),
                    )
                )
            yield pd.DataFrame(rows, columns=[part.split()[0] for part in MEASURES.split(", ")])

    names = [part.split()[0] for part in MEASURES.split(", ")]
    measured = docs.withColumn("_measures", of("text"))
    return measured.withColumns({name: F.col("_measures")[name] for name in names}).drop("_measures")
