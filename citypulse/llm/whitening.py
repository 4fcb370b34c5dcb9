"""Whitening embeddings: uncorrelated components of equal variance.

The eigenvectors of the covariance are found without ever forming it from raw
values.  Every partition keeps the spectrum of the rows it has seen and adds
each vector as a centred rank-one update: the new eigenvalues are the roots of
the secular equation, one between every two old ones, and directions that the
vector does not touch are left alone (deflation).  Spectra of partitions merge the
same way, a few at a time, as one rank-one update per eigenvector and one for
the distance between the means.

Rounding adds up over many updates.  So the merged eigenvectors only serve as a
basis: a second pass sums the exactly centred rows' products in that basis, and the
eigenvectors of this small matrix turn the basis into the final components
(Rayleigh-Ritz).

Vectors are rounded to fixed-point numbers first.  Their sums are whole and hence
the same in any order, so a recomputed task changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from citypulse.llm.common import stored

#: Spectra merged by one task.
FAN_IN = 16
SPECTRUM = "part long, n long, sums array<long>, mean array<double>, values array<double>, axes array<double>"
EPS = np.finfo(np.float64).eps


@dataclass(frozen=True)
class FixedPoint:
    """An entry ``c`` becomes the whole number ``floor(scale * c) + offset``."""

    scale: int = 1024
    offset: int = 100_000


class Spectrum:
    """Mean and spectral decomposition of the scatter matrix of the rows seen so far:
    ``axes @ diag(values) @ axes.T`` is the sum of centred outer products."""

    def __init__(self, n: int, sums: np.ndarray, mean: np.ndarray, values: np.ndarray, axes: np.ndarray):
        self.n, self.sums, self.mean, self.values, self.axes = n, sums, mean, values, axes

    @classmethod
    def empty(cls, length: int) -> Spectrum:
        return cls(0, np.zeros(length, np.int64), np.zeros(length), np.zeros(length), np.eye(length))

    @classmethod
    def of(cls, row: Row | pd.Series) -> Spectrum:
        length = len(row["values"])
        parts = (np.array(row[name], dtype=np.float64) for name in ("mean", "values", "axes"))
        mean, values, axes = parts
        return cls(int(row["n"]), np.array(row["sums"], dtype=np.int64), mean, values, axes.reshape(length, length))

    def row(self, part: int) -> pd.DataFrame:
        lists = {"sums": [self.sums], "mean": [self.mean], "values": [self.values], "axes": [self.axes.ravel()]}
        return pd.DataFrame({"part": [part], "n": [self.n], **lists})

    def add(self, vector: np.ndarray) -> None:
        """Take in one more row (whole numbers)."""
        away = vector - self.mean
        self.n += 1
        self.sums += vector
        self.mean = self.mean + away / self.n
        self._update(away * np.sqrt((self.n - 1) / self.n))

    def merge(self, other: Spectrum) -> None:
        """Take in all rows of ``other``."""
        total = self.n + other.n
        away = other.mean - self.mean
        for value, axis in zip(other.values, other.axes.T, strict=True):
            if value > 0:
                self._update(np.sqrt(value) * axis)
        self._update(away * np.sqrt(self.n * other.n / total))
        self.mean = self.mean + away * (other.n / total)
        self.sums, self.n = self.sums + other.sums, total

    def _update(self, vector: np.ndarray) -> None:
        """Add ``vector``'s outer product with itself."""
        z = self.axes.T @ vector
        size = np.sqrt(z @ z)
        if size == 0:
            return
        floor = 8 * EPS * max(self.values[-1], size * size)
        active = np.flatnonzero(np.abs(z) * size > floor)
        # Of two equal eigenvalues, a rotation frees one from the vector.
        for at in np.flatnonzero(np.diff(self.values[active]) <= floor):
            left, right = active[at], active[at + 1]
            radius = np.hypot(z[left], z[right])
            cos, sin = z[right] / radius, z[left] / radius
            self.axes[:, [left, right]] = self.axes[:, [left, right]] @ np.array([[cos, sin], [-sin, cos]])
            z[left], z[right] = 0.0, radius
        active = np.flatnonzero(np.abs(z) * size > floor)
        if len(active) == 0:
            return
        values, turn = secular_update(self.values[active], z[active])
        self.values[active] = values
        self.axes[:, active] = self.axes[:, active] @ turn
        order = np.argsort(self.values, kind="stable")
        self.values, self.axes = self.values[order], self.axes[:, order]


def secular_update(poles: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors (as columns) of ``diag(poles) + outer(z, z)``, for distinct
    ascending ``poles`` and ``z`` without zeros.

    Root ``i`` of ``1 + sum(z**2 / (poles - x)) = 0`` lies between pole ``i`` and the next.  It is kept as
    a distance from the nearer of the two, which keeps close roots apart.  Every step fits a function with these two poles to the sum and
    takes its root; one that leaves the bracket is replaced by halving it."""
    weight = z * z
    upper = np.append(poles[1:], poles[-1] + weight.sum())
    gap = upper - poles
    middle = 1 + (weight[:, None] / (poles[:, None] - (poles + gap / 2))).sum(axis=0)
    from_left = middle >= 0
    from_left[-1] = True
    origin = np.where(from_left, poles, upper)
    shifted = poles[:, None] - origin
    low = np.where(from_left, 0.0, -gap / 2)
    high = np.where(from_left, np.where(middle >= 0, gap / 2, gap), 0.0)
    low[-1] = 0.0 if middle[-1] >= 0 else gap[-1] / 2
    x = (low + high) / 2
    is_left = (np.arange(len(poles))[:, None] <= np.arange(len(poles))).astype(np.float64)
    for _ in range(80):
        inverse = 1 / (shifted - x)
        total = 1 + weight @ inverse
        low, high = np.where(total < 0, x, low), np.where(total < 0, high, x)
        open_roots = (np.abs(total) > EPS * len(poles) * (1 + weight @ np.abs(inverse))) & (high - low > EPS * np.abs(x))
        if not open_roots.any():
            break
        inverse *= inverse
        slope = weight @ inverse
        inverse *= is_left
        left_slope = weight @ inverse
        to_left, to_right = poles - origin - x, upper - origin - x
        c = total - to_left * left_slope - to_right * (slope - left_slope)
        a = (to_left + to_right) * total - to_left * to_right * slope
        b = to_left * to_right * total
        root = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
        with np.errstate(divide="ignore", invalid="ignore"):
            step = np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
        following = x + step
        inside = (following > low) & (following < high)
        x = np.where(open_roots, np.where(inside, following, (low + high) / 2), x)
    # Weights for which these roots are exact make the eigenvectors orthogonal.
    away = shifted - x
    between = poles[:, None] - poles
    np.fill_diagonal(between, 1.0)
    ratios = -away / np.where(np.eye(len(poles), dtype=bool), 1.0, -between)
    fitted = np.sqrt(np.abs(ratios.prod(axis=1))) * np.sign(z)
    turn = fitted[:, None] / away
    return origin + x, turn / np.sqrt((turn * turn).sum(axis=0))


def fixed_vectors(vectors: DataFrame, vector: str, how: FixedPoint) -> DataFrame:
    """``vectors`` with ``x``, the fixed-point form, without null vectors and those that hold
    null or non-finite entries."""
    entries = F.col(vector).cast("array<double>")
    finite = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    whole = F.transform(entries, lambda c: F.floor(c * how.scale).cast("long") + F.lit(how.offset).cast("long"))
    return vectors.where(F.size(entries) > 0).where(finite).withColumn("x", whole)


def _summarised(batches: Iterable[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    spectrum, part = Spectrum.empty(length), 0
    for batch in batches:
        for part, vector in zip(batch["part"], batch["x"], strict=True):
            spectrum.add(vector)
    if spectrum.n:
        yield spectrum.row(part)


def _merged(rows: pd.DataFrame) -> pd.DataFrame:
    spectra = [Spectrum.of(row) for _, row in rows.sort_values("part").iterrows()]
    for other in spectra[1:]:
        spectra[0].merge(other)
    return spectra[0].row(int(rows["part"].min()) // FAN_IN)


def fit_spectrum(fixed: DataFrame, length: int) -> Spectrum:
    """Spectrum of all rows of ``fixed(x)``: one per partition, merged :data:`FAN_IN` at a time."""
    numbered = fixed.select(F.spark_partition_id().cast("long").alias("part"), "x")
    spectra = stored(numbered.mapInPandas(lambda rows: _summarised(rows, length), SPECTRUM), "spectra")
    while spectra.count() > 1:
        near = F.floor(F.col("part") / FAN_IN)
        spectra = stored(spectra.groupBy(near).applyInPandas(_merged, SPECTRUM), "spectra")
    return Spectrum.of(spectra.first())


def _refined(fixed: DataFrame, found: Spectrum) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of the covariance, falling, and its unit eigenvectors as columns."""
    basis, _ = np.linalg.qr(found.axes)
    n, sums, length = found.n, found.sums, len(found.sums)

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((length, length))
        for batch in batches:
            if len(batch):
                inside = (np.stack(batch["x"]) * n - sums) / n @ basis
                total += inside.T @ inside
        yield pd.DataFrame({"at": np.arange(length * length), "part": total.ravel()})

    summed = fixed.select("x").mapInPandas(products, "at int, part double").groupBy("at").agg(F.sum("part").alias("total"))
    # As many rows as the matrix has entries.
    small = np.zeros(length * length)
    for row in summed.collect():
        small[row["at"]] = row["total"] / n
    small = small.reshape(length, length)
    values, turn = np.linalg.eigh((small + small.T) / 2)
    return values[::-1], (basis @ turn)[:, ::-1]


def _deviation(away: np.ndarray) -> list[Decimal]:
    """Exact sum of squares of each row of whole numbers."""
    high, low = away >> 24, away & 0xFFFFFF
    parts = ((high * high).sum(axis=1), (high * low).sum(axis=1), (low * low).sum(axis=1))
    return [Decimal((int(a) << 48) + (int(b) << 25) + int(c)) for a, b, c in zip(*parts, strict=True)]


def whiten(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 8, how: FixedPoint | None = None
) -> DataFrame:
    """``(<key>, component, n, deviation, whitened, explained, identity_error)`` for every vector and
    each of the ``components`` directions of greatest variance, numbered from 1.

    ``n`` is the number of vectors; ``deviation`` is the vector's squared distance from the mean times ``n**2``,
    an exact whole number; ``explained`` is the component's share of all variance; ``identity_error``
    is how far the components' covariance is from the identity at most.

    Null vectors, vectors with null or non-finite entries and vectors of another length than most
    take no part; without any others there are no rows.  Repeated rows count and come back as often
    as they occur.  A direction without variance cannot be scaled, so it is no component."""
    how = how or FixedPoint()
    fixed = fixed_vectors(vectors.select(F.col(key).alias("id"), F.col(vector).alias("v")), "v", how)
    fixed = stored(fixed.select("id", "x"), "fixed-vectors")
    shape = fixed.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if shape is None:
        return fixed.select("id", *_nothing()).withColumnRenamed("id", key)
    fixed = fixed.where(F.size("x") == shape["length"])
    found = fit_spectrum(fixed, shape["length"])
    values, axes = _refined(fixed, found)
    count = int((values[:components] > 1e-12 * max(values[0], 1e-9)).sum())
    scaled = axes[:, :count] / np.sqrt(values[:count])
    shares = [float(v) for v in values[:count] / values.sum()] if count else []
    n, sums = found.n, found.sums

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            away = np.stack(batch["x"]) * n - sums if len(batch) else np.empty((0, len(sums)), np.int64)
            yield pd.DataFrame({"id": batch["id"], "deviation": _deviation(away), "parts": list(away / n @ scaled)})

    kind = fixed.schema["id"].dataType.simpleString()
    white = stored(fixed.mapInPandas(project, f"id {kind}, deviation decimal(38,0), parts array<double>"), "whitened")
    if not count:
        return fixed.select("id", *_nothing()).limit(0).withColumnRenamed("id", key)
    pairs = [(i, j) for i in range(count) for j in range(i, count)]
    errors = [F.abs(F.covar_pop(F.col("parts")[i], F.col("parts")[j]) - float(i == j)) for i, j in pairs]
    error = white.agg(F.array_max(F.array(*errors)).alias("identity_error"))
    each = white.select("id", "deviation", F.posexplode("parts").alias("at", "whitened")).crossJoin(F.broadcast(error))
    columns = [
        (F.col("at") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.array(*[F.lit(s) for s in shares])[F.col("at")].alias("explained"),
        "identity_error",
    ]
    return each.select("id", *columns).withColumnRenamed("id", key)


def _nothing() -> list:
    types = {"component": "int", "n": "long", "deviation": "decimal(38,0)", "whitened": "double", "explained": "double"}
    return [F.lit(None).cast(kind).alias(name) for name, kind in {**types, "identity_error": "double"}.items()]
