"""Whitens embeddings: centred, uncorrelated, unit variance, most varied directions first.

The directions are the right singular vectors of the centred rows.  QR decompositions of blocks of
rows, then of the stacked results, reduce any number of rows to one triangle.  That is made
bidiagonal by Householder reflections; its singular values come from the qd algorithm with shifts,
which keeps even the smallest ones accurate, and its vectors from twisted factorisations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMPONENTS = 32
SCALE, SHIFT = 64, 1_000_000
# Sums of larger entries might not fit a long.
LARGEST = 1e9
# So many tasks merge the triangles of all others before the last one does.
MERGERS = 32
EPS = np.finfo(float).eps
_ROWS = 4096


def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, superdiagonal and right factor of a square matrix after Householder reflections."""
    work, right = r.copy(), np.eye(len(r))

    def reflector(x: np.ndarray) -> np.ndarray:
        v = x.copy()
        v[0] += np.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(v)
        return v / size if size else v

    for k in range(len(r)):
        v = reflector(work[k:, k])
        work[k:, k:] -= 2 * np.outer(v, v @ work[k:, k:])
        if k + 1 < len(r):
            v = reflector(work[k, k + 1:])
            work[k:, k + 1:] -= 2 * np.outer(work[k:, k + 1:] @ v, v)
            right[:, k + 1:] -= 2 * np.outer(right[:, k + 1:] @ v, v)
    return np.diag(work).copy(), np.diag(work, 1).copy(), right


def qd_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], float]:
    """One differential qd transform with a shift, and the least of its d, negative if the shift was too large."""
    d = least = q[0] - shift
    q_next, e_next = [], []
    for i in range(len(e)):
        total = d + e[i]
        if not total > 0:
            return q, e, -1.0
        ratio = q[i + 1] / total
        q_next.append(total)
        e_next.append(e[i] * ratio)
        d = d * ratio - shift
        least = min(least, d)
    return [*q_next, d], e_next, least


def squared_singular_values(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared singular values, falling, of an upper bidiagonal matrix without zeros on its diagonal."""
    q, e, moved, found = (a * a).tolist(), (b * b).tolist(), 0.0, []
    while q:
        if not e or e[-1] <= EPS * EPS * (moved + q[-1]):
            found.append(moved + q.pop())
            e = e[:-1]
            continue
        # The smaller root of the last two rows guides the shift; a shift beyond the least value is tried smaller.
        half = (q[-2] + e[-1] + q[-1]) / 2
        shift = q[-2] * q[-1] / (half + max(half * half - q[-2] * q[-1], 0.0) ** 0.5)
        for attempt in (shift * (1 - 4 * EPS), shift * 0.75, shift * 0.25, 0.0):
            q_next, e_next, least = qd_step(q, e, attempt)
            if least >= 0:
                q, e, moved = q_next, e_next, moved + attempt
                break
        else:
            found += [moved] * len(q)
            break
    return np.sort(found)[::-1]


def twisted_vectors(a: np.ndarray, b: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Right singular vectors, one a column, of an upper bidiagonal matrix for the given squared values.

    Each is solved from the row where the factorisations from above and from below meet best.
    Vectors of values that nearly agree are made orthogonal to each other.
    """
    n, tiny = len(a), np.finfo(float).tiny / EPS
    safe = lambda x: np.where(np.abs(x) < tiny, tiny, x)
    d, low = a * a, b / a[:-1]
    above, s = np.zeros((n, len(values))), np.zeros((n, len(values)))
    below, p = np.zeros((n, len(values))), np.zeros((n, len(values)))
    s[0], p[-1] = -values, d[-1] - values
    for i in range(n - 1):
        plus = safe(s[i] + d[i])
        above[i] = d[i] * low[i] / plus
        s[i + 1] = above[i] * low[i] * s[i] - values
    for i in range(n - 2, -1, -1):
        minus = safe(d[i] * low[i] ** 2 + p[i + 1])
        below[i] = low[i] * d[i] / minus
        p[i] = p[i + 1] * (d[i] / minus) - values
    meeting = np.abs(s + p + values)
    vectors = np.zeros((n, len(values)))
    for k, value in enumerate(values):
        close = [j for j in range(k) if abs(values[j] - value) <= 1e-3 * value]
        for r in np.argsort(meeting[:, k], kind="stable"):
            z = np.zeros(n)
            z[r] = 1
            for i in range(r - 1, -1, -1):
                z[i] = -above[i, k] * z[i + 1]
            for i in range(r, n - 1):
                z[i + 1] = -below[i, k] * z[i]
            z /= np.linalg.norm(z)
            for _ in range(2):
                z -= vectors[:, close] @ (vectors[:, close].T @ z)
            size = np.linalg.norm(z)
            if size > 1e-3:
                break
        vectors[:, k] = z / size
    return vectors


def singular_pairs(r: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared singular values of a square matrix, falling, and its right singular vectors as columns."""
    a, b, right = bidiagonal(r)
    size = max(np.abs(a).max(initial=0), np.abs(b).max(initial=0))
    if not size:
        return np.zeros(len(a)), right
    a = np.where(np.abs(a) < EPS * EPS * size, EPS * EPS * size, a)
    # Where the superdiagonal vanishes, the parts on both sides are separate problems.
    cuts = [0, *(np.flatnonzero(np.abs(b) <= EPS * EPS * size) + 1), len(a)]
    values, vectors = [], np.zeros((len(a), len(a)))
    for lo, hi in zip(cuts, cuts[1:]):
        part = squared_singular_values(a[lo:hi], b[lo:hi - 1])
        vectors[lo:hi, lo:hi] = twisted_vectors(a[lo:hi], b[lo:hi - 1], part)
        values.append(part)
    values = np.concatenate(values)
    order = np.argsort(-values, kind="stable")
    return values[order], right @ vectors[:, order]


def _rows(column: pa.Array) -> np.ndarray:
    """The equally long vectors of an Arrow list column as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def triangle(rows: DataFrame, prepare=lambda rows: rows) -> np.ndarray:
    """The triangle R of a QR decomposition of all rows (column ``x``), each block first passed to ``prepare``."""
    def reduced(change):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            r = None
            for batch in batches:
                for lo in range(0, batch.num_rows, _ROWS):
                    block = change(_rows(batch.column(0).slice(lo, _ROWS)))
                    r = np.linalg.qr(block if r is None else np.vstack([r, block]), mode="r")
            if r is not None:
                yield pa.RecordBatch.from_arrays([pa.array(list(r), pa.list_(pa.float64()))], ["x"])
        return run

    same = lambda block: block
    merged = (rows.mapInArrow(reduced(prepare), "x array<double>").repartition(MERGERS).mapInArrow(reduced(same), "x array<double>")
              .coalesce(1).mapInArrow(reduced(same), "x array<double>").toArrow())
    r = _rows(merged.column(0).combine_chunks())
    # Fewer rows than dimensions leave a wide triangle.
    return np.vstack([r, np.zeros((r.shape[1] - r.shape[0], r.shape[1]))])


def whitened(vectors: DataFrame, limit: int = COMPONENTS) -> DataFrame:
    """Whitened coordinates of vectors (vec_id, embedding), a row for each vector and component.

    Entries are first rounded down to 1/64.  Returns vec_id, component (from 1), n (vectors used), deviation
    (n squared times the squared distance from the mean, in units of 1/64; null if beyond a long), whitened,
    explained (the component's share of all variance) and identity_error, the largest entry by which the
    covariance of the result departs from the identity.  Vectors that are null, empty or hold a null,
    non-finite or vast entry are dropped; the others must be equally long.  Repeated rows count each time.
    Directions without variance can't be scaled and are left out, so equal vectors give no rows.
    """
    usable = lambda c: F.abs(c) < LARGEST
    rows = vectors.where(F.forall("embedding", lambda c: F.coalesce(usable(c), F.lit(False))) & (F.size("embedding") > 0)).select(
        "vec_id", F.transform("embedding", lambda c: F.when(usable(c), F.floor(c.cast("double") * SCALE) + SHIFT)).alias("x"))
    empty = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    sums = rows.select(F.posexplode("x").alias("i", "v")).groupBy("i").agg(F.sum("v"), F.count("*")).orderBy("i").collect()
    if not sums:
        return vectors.sparkSession.createDataFrame([], empty)
    total, n = np.array([s[1] for s in sums], dtype=np.int64), sums[0][2]
    if len({s[2] for s in sums}) > 1:
        raise ValueError("the vectors differ in length")
    mean = total / n
    values, directions = singular_pairs(triangle(rows.select("x"), lambda x: x - mean))
    kept = min(limit, int((values > values[0] * len(mean) * EPS).sum())) if values[0] > 0 else 0
    if not kept:
        return vectors.sparkSession.createDataFrame([], empty)
    scaled = directions[:, :kept] / np.sqrt(values[:kept] / n)
    after = triangle(rows.select("x"), lambda x: (x - mean) @ scaled)
    error = float(np.abs(after.T @ after / n - np.eye(kept)).max())
    explained = values[:kept] / values.sum()

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, _ROWS):
                x = _rows(batch.column(1).slice(lo, _ROWS))
                apart = n * x - total
                fits = np.square(apart.astype(float)).sum(axis=1) < 2.0 ** 63
                each = lambda a: np.repeat(a, kept)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(lo, _ROWS).take(pa.array(each(np.arange(len(x))))),
                    pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(x))), pa.array(np.full(len(x) * kept, n)),
                    pa.array(each(np.square(apart).sum(axis=1)), mask=~each(fits)), pa.array(((x - mean) @ scaled).ravel()),
                    pa.array(np.tile(explained, len(x))), pa.array(np.full(len(x) * kept, error))],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(projected, empty)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Whitened embeddings, in which distances aren't ruled by a few dominant directions."""
    return whitened(spark.read.parquet(f"{folder}/embeddings.parquet"))
