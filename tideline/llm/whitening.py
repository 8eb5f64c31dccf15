"""Whitening of embeddings by an incremental eigendecomposition.

The covariance is never decomposed as a whole on one machine while it is built:

1.  every task keeps the spectrum of the rows it has read.  A block of rows is
    reduced to as many vectors as there are dimensions, and each of them changes
    the spectrum by a rank-one update: the new eigenvalues solve the secular
    equation, and directions that the update leaves alone are deflated;
2.  two spectra combine in the same way, with the scaled eigenvectors of one and
    the difference of the means as updates of the other;
3.  a Rayleigh-Ritz pass over all rows projects their covariance, centred before
    multiplying, on the basis found.  It removes what rounding has left, and a
    last pass measures how far the whitened rows are from unit covariance.

What reaches Spark's driver are matrices of dimensions by dimensions, at most 64
at a time, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline import workspace

_BLOCK_VALUES = 1 << 19  # numbers in a block of rows
_GROUPS = 64  # of spectra that are combined side by side
_NEGLIGIBLE = 1e-11  # share of the whole below which a part of an update is deflated


@dataclass
class Spectrum:
    """Number, mean and scatter matrix (by eigenvalues and eigenvectors, the
    columns of ``vectors``) of a set of rows."""

    n: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size), np.zeros(size), np.eye(size))


def _secular_roots(d: np.ndarray, z: np.ndarray) -> np.ndarray:
    """Differences ``d[i] - root[k]`` for the eigenvalues of diag(d) + z z'.

    ``d`` rises strictly and ``z`` has no zeros, so that one root lies behind
    each ``d``.  It is sought as a distance from the nearer end of its gap, which
    keeps small distances exact.
    """
    weight, total = z * z, z @ z
    gap = np.append(np.diff(d), total)
    apart = d[:, None] - d[None, :]
    middle = 1 + (weight[:, None] / (apart - gap / 2)).sum(0)
    near = np.arange(len(d)) + ((middle < 0) & (np.arange(len(d)) < len(d) - 1))
    apart = d[:, None] - d[near][None, :]
    last = np.arange(len(d)) == len(d) - 1
    right = near == np.arange(len(d))
    low = np.where(right, 0.0, -gap / 2)
    high = np.where(right, np.where(last, gap, gap / 2), 0.0)
    for _ in range(160):
        at = (low + high) / 2
        with np.errstate(divide="ignore"):
            below = 1 + (weight[:, None] / (apart - at)).sum(0) < 0
        low, high = np.where(below, at, low), np.where(below, high, at)
        if np.all(high - low <= 4e-16 * np.maximum(np.abs(low), np.abs(high))):
            break
    return apart - (low + high) / 2


def rank_one_update(values: np.ndarray, vectors: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors of ``V diag(values) V' + change change'``."""
    z = vectors.T @ change
    total = z @ z
    if not total > 0:
        return values, vectors
    order = np.argsort(values)
    d, z, vectors = values[order], z[order], vectors[:, order]
    scale = max(float(d[-1]), float(total))
    # Equal eigenvalues: turn their vectors so that only one of them is changed.
    for i in range(len(d) - 1):
        if d[i + 1] - d[i] <= _NEGLIGIBLE * scale and z[i]:
            r = np.hypot(z[i], z[i + 1])
            c, s = z[i + 1] / r, z[i] / r
            a, b = vectors[:, i].copy(), vectors[:, i + 1]
            vectors[:, i], vectors[:, i + 1] = c * a - s * b, s * a + c * b
            z[i], z[i + 1] = 0.0, r
    moved = np.flatnonzero(z * z > _NEGLIGIBLE**2 * total)
    if not len(moved):
        return d, vectors
    e, w = d[moved], z[moved]
    apart = _secular_roots(e, w)
    # The update for which these roots are exact; its vectors are orthogonal.
    ratio = -apart
    others = e[None, :] - e[:, None]
    np.fill_diagonal(others, 1.0)
    ratio = ratio / others
    exact = np.sqrt(np.abs(np.prod(ratio, axis=1))) * np.sign(w)
    turned = exact[:, None] / apart
    turned /= np.linalg.norm(turned, axis=0)
    d = d.copy()
    d[moved] = e - np.diag(apart)
    vectors[:, moved] = vectors[:, moved] @ turned
    return d, vectors


def merge(a: Spectrum, n: int, mean: np.ndarray, parts: np.ndarray) -> Spectrum:
    """``a`` with ``n`` more rows of that mean, whose scatter is ``parts' parts``."""
    if not n:
        return a
    values, vectors = a.values, a.vectors
    shift = np.sqrt(a.n * n / (a.n + n)) * (mean - a.mean)
    for change in [*parts, shift]:
        values, vectors = rank_one_update(values, vectors, change)
    return Spectrum(a.n + n, a.mean + (mean - a.mean) * (n / (a.n + n)), values, vectors)


def add_rows(spectrum: Spectrum, rows: np.ndarray) -> Spectrum:
    """``spectrum`` with a block of rows added."""
    mean = rows.mean(0)
    centred = rows - mean
    parts = np.linalg.qr(centred, mode="r") if len(rows) > rows.shape[1] else centred
    return merge(spectrum, len(rows), mean, parts)


def _blocks(batches: Iterable[pa.RecordBatch], column: str, size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of the batches with their vectors as a matrix."""
    step = max(_BLOCK_VALUES // size, size)
    for batch in batches:
        for at in range(0, batch.num_rows, step):
            part = batch.slice(at, step)
            yield part, part.column(column).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)


_SPECTRUM = "part int, n bigint, mean binary, of_values binary, of_vectors binary"


def _row(part: int, s: Spectrum) -> dict:
    return {"part": [part], "n": [s.n], "mean": [s.mean.tobytes()], "of_values": [s.values.tobytes()],
            "of_vectors": [np.ascontiguousarray(s.vectors).tobytes()]}


def _combined(rows: Iterable[dict], size: int) -> Spectrum:
    whole = Spectrum.empty(size)
    for row in rows:
        mean, values = np.frombuffer(row["mean"]), np.frombuffer(row["of_values"])
        vectors = np.frombuffer(row["of_vectors"]).reshape(size, size)
        if not whole.n:
            whole = Spectrum(row["n"], mean, values, vectors.copy())
            continue
        held = values > 0
        whole = merge(whole, row["n"], mean, np.sqrt(values[held])[:, None] * vectors[:, held].T)
    return whole


def spectrum_of(rows: DataFrame, column: str, size: int) -> Spectrum:
    """The spectrum of the vectors in ``column``, all of ``size`` numbers."""

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Spectrum.empty(size)
        for _, block in _blocks(batches, column, size):
            found = add_rows(found, block)
        if found.n:
            part = int(np.abs(found.mean).sum() * 1e6) % _GROUPS
            yield pa.RecordBatch.from_pydict(_row(part, found), pa.schema([
                ("part", pa.int32()), ("n", pa.int64()), ("mean", pa.binary()), ("of_values", pa.binary()), ("of_vectors", pa.binary())]))

    def combine(group: pa.Table) -> pa.Table:
        return pa.table(_row(0, _combined(group.to_pylist(), size)), group.schema)

    found = rows.select(column).mapInArrow(local, _SPECTRUM).groupBy("part").applyInArrow(combine, _SPECTRUM)
    return _combined((r.asDict() for r in found.collect()), size)


def _covariance(rows: DataFrame, column: str, mean: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Covariance of the rows' coordinates in ``basis``, centred before multiplying."""
    width = basis.shape[1]

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, first, second = 0, np.zeros(width), np.zeros((width, width))
        for _, block in _blocks(batches, column, len(mean)):
            at = (block - mean) @ basis
            n, first, second = n + len(at), first + at.sum(0), second + at.T @ at
        sums = np.concatenate([[n], first, second.ravel()])
        yield pa.RecordBatch.from_pydict({"at": np.arange(len(sums)), "sum": sums})

    found = rows.select(column).mapInArrow(local, "at bigint, sum double").groupBy("at").agg(F.sum("sum")).toPandas()
    sums = found.sort_values("at").iloc[:, 1].to_numpy()
    first = sums[1 : 1 + width] / sums[0]
    return sums[1 + width :].reshape(width, width) / sums[0] - np.outer(first, first)


@dataclass
class Whitening:
    """A fitted whitening: ``(row - mean) @ basis`` has unit covariance.

    ``explained`` holds each component's share of the whole variance and
    ``identity_error`` the largest entry by which the covariance of the whitened
    rows misses the identity.
    """

    n: int
    mean: np.ndarray
    basis: np.ndarray
    explained: np.ndarray
    identity_error: float


def fit(rows: DataFrame, column: str, size: int, components: int = 16) -> Whitening | None:
    """Fit a whitening on the vectors in ``column``; None without rows.

    Components without variance can't be whitened and are left out.
    """
    found = spectrum_of(rows, column, size)
    if not found.n:
        return None
    values, turn = np.linalg.eigh(_covariance(rows, column, found.mean, found.vectors))
    values, vectors = values[::-1], (found.vectors @ turn)[:, ::-1]
    kept = np.flatnonzero(values > 1e-12 * values[0])[:components] if values[0] > 0 else []
    basis = vectors[:, kept] / np.sqrt(values[kept])
    error = float(np.abs(_covariance(rows, column, found.mean, basis) - np.eye(len(kept))).max()) if len(kept) else 0.0
    return Whitening(found.n, found.mean, basis, values[kept] / values.sum(), error)


def whitened_components(vectors: DataFrame, key: str = "vec_id", column: str = "vector", components: int = 16) -> DataFrame:
    """Whiten whole-number vectors, such as embeddings kept as fixed-point numbers.

    Every different vector counts once for the fit, so copies don't bend it.
    Returns for each row and component: the key, ``component`` (from 1, by
    falling variance), ``n`` (vectors fitted on), ``deviation`` (squared distance
    from the mean times ``n`` squared, exact; null beyond a bigint), ``whitened``,
    ``explained`` (share of the variance) and ``identity_error``.

    Null vectors, those with a null entry and those of another length than most
    are left out.  Keys may be null or repeated.  An empty table, and one in which
    all vectors are equal, give no rows.
    """
    spark = vectors.sparkSession
    schema = f"{key} bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    rows = vectors.select(F.col(key).cast("bigint").alias("key"), F.col(column).cast("array<bigint>").alias("x"))
    rows = rows.filter(F.col("x").isNotNull() & ~F.exists("x", lambda v: v.isNull()) & (F.size("x") > 0))
    sizes = rows.groupBy(F.size("x").alias("size")).agg(F.count(F.lit(1)).alias("n")).agg(F.max(F.struct("n", "size")).alias("most")).first()
    if sizes.most is None:
        return spark.createDataFrame([], schema)
    size = sizes.most["size"]
    rows = rows.filter(F.size("x") == size)
    path = workspace.new_run_dir(spark, "whitening") + "/distinct"
    rows.select("x").distinct().write.parquet(path)
    distinct = spark.read.parquet(path)
    model = fit(distinct, "x", size, components)
    if not len(model.explained):
        return spark.createDataFrame([], schema)
    totals = np.array([int(v) for v in distinct.agg(*[F.sum(F.get("x", i)) for i in range(size)]).first()], np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, block in _blocks(batches, "x", size):
            x = part.column("x").flatten().to_numpy().reshape(-1, size)
            apart = model.n * x - totals
            deviation = (apart * apart).sum(1)
            fits = (apart.astype(float) ** 2).sum(1) < 2.0**63
            scores = (block - model.mean) @ model.basis
            width = scores.shape[1]
            at = np.repeat(np.arange(len(x)), width)
            yield pa.RecordBatch.from_pydict({
                key: part.column("key").take(pa.array(at)), "component": np.tile(np.arange(1, width + 1, dtype=np.int32), len(x)),
                "n": np.full(len(at), model.n), "deviation": pa.array(deviation[at], mask=~fits[at]), "whitened": scores.ravel(),
                "explained": np.tile(model.explained, len(x)), "identity_error": np.full(len(at), model.identity_error),
            })

    return rows.mapInArrow(run, schema)
