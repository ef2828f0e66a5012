"""Whiten embeddings: rotate and scale them so that their covariance is the identity.

The vectors hold whole numbers (fixed-point embeddings), so sums and distances
from the mean are exact however far the mean is from zero.  The eigenvectors of
the covariance are found in three steps, none of which gathers the vectors:

1. Every partition adds its vectors to a spectrum one by one.  A vector changes
   the scatter matrix by a centred rank-one term, and the new eigenvalues are
   the roots of a secular equation.  Directions that the vector leaves alone,
   and all but one of those with equal eigenvalues, are set aside first
   (deflation).
2. Spectra are merged, eight at a time, by further rank-one updates.
3. The vectors are projected on the result, and the small matrix of the
   projections' covariance corrects it (Rayleigh-Ritz).  That removes the
   rounding errors that the updates have gathered.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Vectors that one task adds to a spectrum, unless the cluster is small for them.
VECTORS_PER_TASK = 4096
#: Spectra merged by one task.
MERGED_AT_ONCE = 8
#: Corrections of the eigenvectors; a last projection measures what is left.
REFINEMENTS = 2
_STATE = "part long, n long, sums array<decimal(38,0)>, mean array<double>, values array<double>, vectors array<double>"


def fixed_point(vector: Column, scale: int = 64) -> Column:
    """Every entry times ``scale``, rounded down to a whole number.

    A null vector and one with null or non-finite entries give null.
    """
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda c: F.floor(c.cast("double") * scale).cast("long")))


def secular_roots(d: np.ndarray, z2: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The roots of ``1 + sum(z2 / (d - x)) = 0``: for each the nearer pole's index and the distance from it.

    ``d`` ascends and ``z2`` is positive.  One root lies above each pole and
    below the next; the last is at most ``sum(z2)`` above its pole.  Distances
    from the poles keep their precision where differences of roots would not.
    """
    k = len(d)
    gap = np.append(np.diff(d), z2.sum() * (1 + 2**-50))
    inner = np.arange(k) < k - 1
    with np.errstate(divide="ignore"):
        middle = 1 + (z2 / (d - (d + gap / 2)[:, None])).sum(1)
    above = (middle < 0) & inner
    pole = np.arange(k) + above
    apart = d - d[pole][:, None]
    low, high = np.where(above, -gap / 2, 0), np.where(above, 0, np.where(inner, gap / 2, gap))
    x = (low + high) / 2
    left = np.tri(k, dtype=bool)
    lower, upper = apart[np.arange(k), np.arange(k)], apart[np.arange(k), np.arange(k)] + gap
    for _ in range(60):
        off = apart - x[:, None]
        terms = z2 / off
        f = 1 + terms.sum(1)
        low, high = np.where(f < 0, x, low), np.where(f < 0, high, x)
        slopes = terms / off
        slope = slopes.sum(1)
        # Fit a curve with the two neighbouring poles to the value and the slopes on either side.
        to_lower, to_upper = lower - x, upper - x
        on_left = (slopes * left).sum(1)
        c = f - to_lower * on_left - to_upper * (slope - on_left)
        a = (to_lower + to_upper) * f - to_lower * to_upper * slope
        b = to_lower * to_upper * f
        with np.errstate(all="ignore"):
            root = np.sqrt(np.abs(a * a - 4 * b * c))
            following = x + np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
        done = np.abs(following - x) <= 1e-14 * np.abs(x)
        inside = (following > low) & (following < high)
        x = np.where(inside | done, following, (low + high) / 2)
        if done.all():
            break
    return pole, x


def rank_one_update(d: np.ndarray, q: np.ndarray, v: np.ndarray, weight: float) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (ascending) and eigenvectors of ``q diag(d) q' + weight v v'``, weight >= 0."""
    z = np.sqrt(weight) * (v @ q)
    size = max(d[-1], z @ z)
    small = 8 * np.finfo(float).eps * size
    if size == 0:
        return d, q
    # Turn directions with equal eigenvalues so that the vector lies in one of them only.
    starts = np.flatnonzero(np.append(True, np.diff(d) > small))
    if len(starts) < len(d):
        q = q.copy()
        for i, j in zip(starts, np.append(starts[1:], len(d))):
            length = np.linalg.norm(z[i:j])
            if j - i > 1 and length > 0:
                u = z[i:j].copy()
                u[0] += np.copysign(length, u[0])
                u /= np.linalg.norm(u)
                q[:, i:j] -= 2 * np.outer(q[:, i:j] @ u, u)
                first = -np.copysign(length, z[i])
                z[i:j] = 0
                z[i] = first
    touched = np.abs(z) * np.sqrt(size) > small
    if not touched.any():
        return d, q
    e, w = d[touched], z[touched]
    pole, x = secular_roots(e, w * w)
    # apart[i, j]: eigenvalue i of before less root j.
    apart = (e[:, None] - e[pole]) - x
    # The vector for which these roots are exact gives eigenvectors that are orthogonal.
    between = e[:, None] - e
    np.fill_diagonal(between, 1)
    w = np.copysign(np.sqrt(np.abs(np.prod(apart / between, axis=1))), w)
    turned = w[:, None] / apart
    turned /= np.linalg.norm(turned, axis=0)
    d, q = d.copy(), q.copy()
    d[touched], q[:, touched] = e[pole] + x, q[:, touched] @ turned
    order = np.argsort(d, kind="stable")
    return d[order], q[:, order]


@dataclass
class Spectrum:
    """Number, exact sums, mean and scatter (eigenvalues, eigenvectors) of some vectors."""

    n: int
    sums: np.ndarray
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def none(cls, dims: int) -> Spectrum:
        return cls(0, np.zeros(dims, object), np.zeros(dims), np.zeros(dims), np.eye(dims))

    def add(self, rows: np.ndarray) -> None:
        """Take in whole-number vectors, one after the other."""
        self.sums = self.sums + rows.astype(object).sum(0)
        for x in rows:
            off = x - self.mean
            self.values, self.vectors = rank_one_update(self.values, self.vectors, off, self.n / (self.n + 1))
            self.n += 1
            self.mean = self.mean + off / self.n

    def merge(self, other: Spectrum) -> None:
        """Take in the vectors of another spectrum."""
        both = self.n + other.n
        off = other.mean - self.mean
        for value, vector in zip(other.values, other.vectors.T):
            if value > 0:
                self.values, self.vectors = rank_one_update(self.values, self.vectors, vector, value)
        self.values, self.vectors = rank_one_update(self.values, self.vectors, off, self.n * other.n / both)
        self.n, self.sums, self.mean = both, self.sums + other.sums, self.mean + off * (other.n / both)

    def row(self, part: int) -> pd.DataFrame:
        sums = [Decimal(int(s)) for s in self.sums]
        return pd.DataFrame(
            {"part": [part], "n": [self.n], "sums": [sums], "mean": [self.mean], "values": [self.values], "vectors": [self.vectors.ravel()]}
        )

    @classmethod
    def of_row(cls, r) -> Spectrum:
        sums = np.array([int(s) for s in r["sums"]], object)
        mean, values = np.array(r["mean"], float), np.array(r["values"], float)
        return cls(int(r["n"]), sums, mean, values, np.array(r["vectors"], float).reshape(len(values), -1))


def _from_mean(rows: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``n`` times each vector less ``sums``, exactly: as long numbers where they hold it, else as Python's."""
    reach = n * max(abs(int(rows.max())), abs(int(rows.min()))) + max(abs(int(s)) for s in sums)
    kind = "i8" if reach < 2**63 else object
    return rows.astype(kind) * n - sums.astype(kind)


def _stacked(column: pd.Series) -> np.ndarray:
    return np.stack([np.asarray(x, "i8") for x in column])


@dataclass
class Whitening:
    """What whitens a set of vectors.  ``components`` has a column per component, by falling eigenvalue."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    explained: np.ndarray
    #: Largest entry of the whitened vectors' covariance less the identity, as measured.
    identity_error: float

    def apply(self, vectors: DataFrame, id_column: str, column: str = "vector") -> DataFrame:
        """Each vector's id, ``deviation`` and ``whitened`` coordinates.

        ``deviation`` is the squared distance from the mean times ``n`` squared, a whole number.
        """
        n, sums, turn = self.n, self.sums, self.components / np.sqrt(self.eigenvalues)

        def whiten(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    off = _from_mean(_stacked(batch["vector"]), n, sums)
                    wide = off.dtype == object or float(np.abs(off).max()) ** 2 * off.shape[1] >= 2.0**62
                    exact = off.astype(object) if wide else off
                    deviation = [Decimal(int(x)) for x in (exact * exact).sum(1)]
                    whitened = list(off.astype(float) / n @ turn)
                    yield pd.DataFrame({"id": batch["id"], "deviation": deviation, "whitened": whitened})

        kind = vectors.schema[id_column].dataType.simpleString()
        rows = vectors.select(F.col(id_column).alias("id"), F.col(column).alias("vector"))
        rows = rows.where(F.size("vector") == len(sums))
        found = rows.mapInPandas(whiten, f"id {kind}, deviation decimal(38,0), whitened array<double>")
        return found.withColumnRenamed("id", id_column)


def _projected(rows: DataFrame, spectrum: Spectrum, basis: np.ndarray) -> np.ndarray:
    """Covariance of the vectors' projections on ``basis``; only sums leave the tasks."""
    n, sums, width = spectrum.n, spectrum.sums, basis.shape[1]

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for batch in batches:
            if len(batch):
                on = _from_mean(_stacked(batch["vector"]), n, sums).astype(float) / n @ basis
                total += on.T @ on
        yield pd.DataFrame({"cell": np.arange(width * width), "value": total.ravel()})

    cells = rows.mapInPandas(project, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value")).toPandas()
    out = np.zeros(width * width)
    out[cells["cell"]] = cells["value"]
    return out.reshape(width, width) / n


def fit_whitening(vectors: DataFrame, column: str = "vector", most: int = 16) -> Whitening | None:
    """Whitening by up to ``most`` components of the distinct whole-number vectors.

    Null vectors are left out, and so are those of another length than the most
    frequent one (the smallest of several).  Repeated vectors count once.
    Components without variance are left out, since nothing can scale them to
    one; without any other, and for an empty table, the result is None.

    Needs a checkpoint folder.  The driver holds matrices of the vectors'
    length squared, whatever the number of vectors.
    """
    given = vectors.select(F.col(column).cast("array<long>").alias("vector")).where(F.size("vector") > 0)
    dims = given.groupBy(F.size("vector").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    if dims is None:
        return None
    dims = dims["dims"]
    rows = given.where(F.size("vector") == dims).distinct().checkpoint()
    tasks = min(-(-rows.count() // VECTORS_PER_TASK), 4 * vectors.sparkSession.sparkContext.defaultParallelism)

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, part = Spectrum.none(dims), None
        for batch in batches:
            if len(batch):
                part = int(batch["part"].iloc[0])
                found.add(_stacked(batch["vector"]))
        if part is not None:
            yield found.row(part)

    def merge(some: pd.DataFrame) -> pd.DataFrame:
        found = [Spectrum.of_row(r) for _, r in some.sort_values("part").iterrows()]
        for other in found[1:]:
            found[0].merge(other)
        return found[0].row(int(some["part"].min()) // MERGED_AT_ONCE)

    # Dealt by content, so that a task that runs again gets the same vectors.
    spread = rows.repartition(tasks, F.xxhash64("vector")).withColumn("part", F.spark_partition_id().cast("long"))
    spectra = spread.mapInPandas(fit, _STATE).checkpoint()
    while tasks > 1:
        spectra = spectra.groupBy(F.floor(F.col("part") / MERGED_AT_ONCE)).applyInPandas(merge, _STATE)
        tasks = -(-tasks // MERGED_AT_ONCE)
    spectrum = Spectrum.of_row(spectra.toPandas().iloc[0])

    basis = spectrum.vectors
    for _ in range(REFINEMENTS):
        values, turn = np.linalg.eigh(_projected(rows, spectrum, basis))
        basis = np.linalg.qr(basis @ turn[:, ::-1])[0]
        values = values[::-1]
    k = int((values[:most] > 1e-13 * dims * max(values[0], 0)).sum())
    if k == 0:
        return None
    left = _projected(rows, spectrum, basis[:, :k] / np.sqrt(values[:k]))
    error = float(np.abs(left - np.eye(k)).max())
    return Whitening(spectrum.n, spectrum.sums, basis[:, :k], values[:k], values[:k] / values.sum(), error)
