"""Whitening embeddings: their leading principal components at unit variance.

Vectors are rounded to integers first, so the mean and every sum of products
are exact and do not depend on how Spark splits the work.  Each distinct vector
counts once, so copies do not bend the components.

The components come from spectrum slicing.  The signs of the pivots of
V - s I = L D L' tell how many eigenvalues of V lie above s (Sylvester's law of
inertia).  Such counts shut each leading eigenvalue into an interval of its own,
Rayleigh quotient iteration finds it there, and two more counts prove its number.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tickerlake.llm.common import stored

# Steps that a vector entry is rounded down to, for each unit.
STEPS = 256
COMPONENTS = 4
# Bunch and Parlett's bound, which keeps the pivots of L D L' from growing.
_PIVOT = (1 + 17 ** 0.5) / 8
# Eigenvalues closer than this share of the total variance count as equal, and
# below it as zero.
_EQUAL = 1e-12


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix are greater than ``shift``."""
    a, n = matrix - shift * np.eye(len(matrix)), 0
    while len(a):
        size = np.abs(a)
        i = int(np.argmax(np.diag(size)))
        largest = size[i, i]
        np.fill_diagonal(size, 0)
        j, k = np.unravel_index(np.argmax(size), size.shape)
        if largest >= _PIVOT * size[j, k]:
            if largest == 0:
                break
            pivot = [i]
            n += int(a[i, i] > 0)
        else:
            # A block of two whose eigenvalues have opposite signs.
            pivot = [j, k]
            n += 1
        rest = np.delete(np.arange(len(a)), pivot)
        side = a[np.ix_(rest, pivot)]
        a = a[np.ix_(rest, rest)] - side @ np.linalg.solve(a[np.ix_(pivot, pivot)], side.T)
    return n


def _iterated(matrix: np.ndarray, low: float, high: float, found: list[np.ndarray]) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from the middle of an interval, at right angles to ``found``."""
    scale = np.trace(matrix)
    shift, vector = (low + high) / 2, np.random.default_rng(len(found)).normal(size=len(matrix))
    for step in range(30):
        try:
            vector = np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            shift += 1e-15 * scale
            continue
        for _ in range(2):
            for other in found:
                vector = vector - (other @ vector) * other
            vector = vector / np.linalg.norm(vector)
        value = float(vector @ matrix @ vector)
        if np.linalg.norm(matrix @ vector - value * vector) < 1e-15 * scale:
            break
        # Two steps at the middle turn the vector; from then on it sets the shift.
        if step >= 2 and low <= value <= high:
            shift = value
    return value, vector


def leading_components(matrix: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``n`` greatest eigenvalues of a covariance matrix and their unit vectors (as rows).

    Fewer come back where the others are zero.  Equal eigenvalues get vectors
    at right angles.
    """
    scale = float(np.trace(matrix))
    values, vectors = [], []
    for k in range(1, min(n, eigenvalues_above(matrix, _EQUAL * scale) if scale > 0 else 0) + 1):
        low, high, above_low, above_high = 0.0, scale * 1.01, len(matrix), 0
        while True:
            alone = above_low == k and above_high == k - 1
            if alone or high - low < _EQUAL * scale:
                value, vector = _iterated(matrix, low, high, vectors)
                if (eigenvalues_above(matrix, value + _EQUAL * scale) < k
                        <= eigenvalues_above(matrix, value - _EQUAL * scale)):
                    break
                if high - low < _EQUAL * scale / 100:
                    raise ArithmeticError(f"eigenvalue {k} could not be told from its neighbours")
            middle = (low + high) / 2
            above = eigenvalues_above(matrix, middle)
            if above >= k:
                low, above_low = middle, above
            else:
                high, above_high = middle, above
        values.append(value)
        vectors.append(vector * np.sign(vector[np.argmax(np.abs(vector))]))
    return np.array(values), np.array(vectors).reshape(len(values), len(matrix))


def _rounded(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and integer vectors of the usable entries of a list column, by length."""
    sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    for size in np.unique(sizes[sizes > 0]):
        at = np.flatnonzero(sizes == size)
        entries = column.take(pa.array(at)).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        with np.errstate(over="ignore"):
            x = np.floor(STEPS * entries.reshape(-1, size))
        usable = (np.abs(x) < 2.0 ** 63).all(axis=1)
        yield at[usable], x[usable].astype(np.int64)


def _distinct_vectors(vectors: DataFrame) -> DataFrame:
    """Each distinct integer vector once: ``size``, ``width`` of an entry in bytes, ``packed``."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, x in _rounded(batch.column("vector")):
                narrow = (np.abs(x) < 2 ** 15).all(axis=1)
                for width, part in ((2, x[narrow].astype("<i2")), (8, x[~narrow].astype("<i8"))):
                    n = len(part)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(n, x.shape[1], np.int32)), pa.array(np.full(n, width, np.int32)),
                         pa.array([row.tobytes() for row in part], pa.binary())], ["size", "width", "packed"])

    return stored(vectors.select("vector").mapInArrow(pack, "size int, width int, packed binary").distinct(), "vectors")


def _unpacked(batch: pa.RecordBatch, size: int) -> np.ndarray:
    parts = [np.empty((0, size), np.int64)]
    for width in (2, 8):
        rows = batch.filter(pc.equal(batch.column("width"), width)).column("packed").to_pylist()
        parts.append(np.frombuffer(b"".join(rows), f"<i{width}").reshape(-1, size).astype(np.int64))
    return np.concatenate(parts)


def _summed_products(fit: DataFrame, size: int, columns) -> np.ndarray:
    """The matrix of sums of products of ``columns(x)``, over all vectors."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            values = columns(_unpacked(batch, size))
            total = total + values.T @ values
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(total))], ["i", "row"])

    sums = (fit.mapInArrow(products, "i int, row array<double>").select("i", F.posexplode("row").alias("j", "value"))
            .groupBy("i", "j").agg(F.sum("value").alias("value")).toPandas())
    found = np.zeros((sums["i"].max() + 1,) * 2)
    found[sums["i"], sums["j"]] = sums["value"]
    return found


def whiten(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
           n_components: int = COMPONENTS) -> DataFrame:
    """Each vector on the leading components, scaled to unit variance.

    An entry c counts as the integer x = floor(256 c).  Returns one row per
    vector row and component: ``id``, ``component`` (from 1, by falling
    variance), ``n`` (distinct vectors), ``deviation`` (decimal: squared
    distance of n x from the sum S of all distinct vectors; NULL beyond 38
    digits), ``whitened``, ``explained`` (share of the variance) and
    ``identity_error`` (how far the whitened covariance is from the identity).

    Rows without a usable vector are left out: NULL or empty ones, those with a
    NULL, infinite or NaN entry or one beyond 64-bit integers, and those of
    another length than most distinct vectors have (the greater length in a
    tie).  Repeated rows come back as often as they occur.  Components without
    variance, as with a single distinct vector, have NULL in ``whitened`` and
    no share.  An empty table gives no rows.
    """
    rows = embeddings.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    id_field = rows.schema["id"]
    distinct = _distinct_vectors(rows)
    lengths = distinct.groupBy("size").agg(F.count("*").alias("n")).orderBy(F.desc("n"), F.desc("size"))
    size, n = lengths.first() or Row(0, 0)
    fit = distinct.where(F.col("size") == size)
    schema = (f"id {id_field.dataType.simpleString()}, component int, n long, deviation decimal(38,0), "
              "whitened double, explained double, identity_error double")
    if not n:
        return rows.sparkSession.createDataFrame([], schema)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        high, low = np.zeros(size, np.int64), np.zeros(size, np.int64)
        for batch in batches:
            x = _unpacked(batch, size)
            high, low = high + (x >> 32).sum(axis=0), low + (x & 0xFFFFFFFF).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array(high), pa.array(low)], ["i", "high", "low"])

    halves = fit.mapInArrow(sums, "i int, high long, low long").groupBy("i").agg(F.sum("high"), F.sum("low")).collect()
    total = [(high << 32) + low for _, high, low in sorted(halves)]
    # The mean, as a whole number and the rest.
    centre = np.array([(2 * s + n) // (2 * n) for s in total], np.int64)
    rest = np.array([(s - n * int(m)) / n for s, m in zip(total, centre)])

    covariance = _summed_products(fit, size, lambda x: (x - centre).astype(np.float64)) / n - np.outer(rest, rest)
    variance, components = leading_components(covariance, n_components)
    shown = min(n_components, size)
    explained = np.zeros(shown)
    explained[:len(variance)] = variance / np.trace(covariance) if len(variance) else 0
    projection = components.T / np.sqrt(variance)
    whitened = lambda x: ((x - centre) - rest) @ projection
    identity_error = 0.0
    if len(variance):
        # The column of ones gives the means.
        products = _summed_products(fit, size, lambda x: np.column_stack([whitened(x), np.ones(len(x))])) / n
        spread = products[:-1, :-1] - np.outer(products[-1, :-1], products[-1, :-1])
        identity_error = float(np.abs(spread - np.eye(len(variance))).max())

    def deviations(x: np.ndarray) -> pa.Array:
        furthest = n * int(np.abs(x).max(initial=0)) + max(map(abs, total))
        if size * furthest ** 2 < 2 ** 63:
            return pa.array(((n * x - np.array(total, np.int64)) ** 2).sum(axis=1)).cast(pa.decimal128(38, 0))
        exact = ((n * x.astype(object) - np.array(total, object)) ** 2).sum(axis=1)
        return pa.array([Decimal(d) if d < 10 ** 38 else None for d in exact], pa.decimal128(38, 0))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, x in _rounded(batch.column("vector")):
                if x.shape[1] != size or not len(x):
                    continue
                each = pa.array(np.repeat(np.arange(len(x)), shown))
                values = np.full((len(x), shown), np.nan)
                values[:, :len(variance)] = whitened(x)
                repeated = lambda v: pa.array(np.tile(v, len(x)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(at)).take(each), repeated(np.arange(1, shown + 1, dtype=np.int32)),
                     pa.array(np.full(len(each), n)), deviations(x).take(each), pa.array(values.ravel(), from_pandas=True),
                     repeated(explained), pa.array(np.full(len(each), identity_error))],
                    ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, schema)
