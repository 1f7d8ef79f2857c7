"""Whitening of embeddings: uncorrelated components of unit variance, largest variance first.

Every task reduces its centred rows to a triangular matrix by blockwise QR, and those are folded
into one.  What is left has the size of a vector squared and is solved on the driver: Householder
reflections make it bidiagonal, the differential qd algorithm with shifts finds its singular values,
and twisted factorisations give their directions.  No covariance matrix is formed, so small
variances keep their digits.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EPS = np.finfo(float).eps
STEP, ORIGIN = 1024, 100_000  # an entry c counts as floor(STEP * c) + ORIGIN
LARGEST = 2.0 ** 40  # larger entries count as this
ROWS = 4096  # rows that one QR step takes in
FAN_IN = 16  # triangular matrices folded into one at a time


def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, upper diagonal and right-hand rotation of a square matrix after Householder reflections."""
    a, v = r.copy(), np.eye(len(r))

    def mirror(x: np.ndarray) -> np.ndarray:
        u = x.copy()
        u[0] += np.copysign(np.linalg.norm(x), x[0])
        length = np.linalg.norm(u)
        return u / length if length else u
    for i in range(len(a)):
        u = mirror(a[i:, i])
        a[i:, i:] -= 2 * np.outer(u, u @ a[i:, i:])
        if i < len(a) - 2:
            u = mirror(a[i, i + 1:])
            a[i:, i + 1:] -= 2 * np.outer(a[i:, i + 1:] @ u, u)
            v[:, i + 1:] -= 2 * np.outer(v[:, i + 1:] @ u, u)
    return np.diag(a).copy(), np.diag(a, 1).copy(), v


def _transform(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], int]:
    """One qd step with a shift; the last number tells how many pivots are positive."""
    d, new_q, new_e = q[0] - shift, [], []
    for i, x in enumerate(e):
        if d < 0:
            return new_q, new_e, i
        total = d + x
        ratio = q[i + 1] / total
        new_q.append(total)
        new_e.append(x * ratio)
        d = d * ratio - shift
    new_q.append(d)
    return new_q, new_e, len(q) - (d < 0)


def squared_singular_values(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squares of the singular values of the bidiagonal matrix with diagonals ``a`` and ``b``, falling.

    Each shift lies below the smallest value that is left; where a guess overshoots, its last pivot corrects it.
    """
    least = float((EPS * max(np.abs(a).max(), np.abs(b).max(initial=0))) ** 2) or np.finfo(float).tiny
    todo, found = [(np.maximum(a * a, least).tolist(), (b * b).tolist(), 0.0)], []
    while todo:
        q, e, base = todo.pop()
        if len(q) == 1:
            found.append(q[0] + base)
            continue
        cut = next((i for i in reversed(range(len(e))) if e[i] <= EPS ** 2 * (base + min(q[i], q[i + 1]))), None)
        if cut is not None:
            todo += [(q[:cut + 1], e[:cut], base), (q[cut + 1:], e[cut + 1:], base)]
            continue
        if 1.5 * q[0] < q[-1]:
            q, e = q[::-1], e[::-1]
        # The smaller value of the last two rows is never below the smallest of all.
        x, y, z = q[-2] + e[-1], q[-1], q[-2] * q[-1]
        guess = 2 * z / (x + y + np.sqrt(max((x + y) ** 2 - 4 * z, 0.0)))
        for _ in range(3):
            new_q, new_e, positive = _transform(q, e, guess)
            if positive == len(q):
                break
            guess = max(0.0, guess + new_q[-1]) * (1 - 2 * EPS) if positive == len(q) - 1 and len(new_q) == len(q) else guess / 4
        else:
            guess = 0.0
            new_q, new_e, _ = _transform(q, e, guess)
        todo.append((new_q, new_e, base + guess))
    return np.sort(found)[::-1]


def _twisted(a: np.ndarray, b: np.ndarray, value: float) -> np.ndarray:
    """Direction of one squared singular value, joined where the factorisations from both ends fit best."""
    d, l, n = a * a, b / a[:-1], len(a)
    safe = lambda x: x if x else EPS * value
    down, s = np.zeros(n - 1), np.full(n, -value)
    for i in range(n - 1):
        down[i] = d[i] * l[i] / safe(d[i] + s[i])
        s[i + 1] = down[i] * l[i] * s[i] - value
    up, p = np.zeros(n - 1), np.full(n, d[-1] - value)
    for i in reversed(range(n - 1)):
        ratio = d[i] / safe(d[i] * l[i] ** 2 + p[i + 1])
        up[i] = l[i] * ratio
        p[i] = p[i + 1] * ratio - value
    at = int(np.argmin(np.abs(s + p + value)))
    z = np.ones(n)
    z[:at] = np.cumprod(-down[:at][::-1])[::-1]
    z[at + 1:] = np.cumprod(-up[at:])
    return z / np.linalg.norm(z)


def directions(a: np.ndarray, b: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Right singular vectors of a bidiagonal matrix for its largest squared singular values, as columns."""
    a = np.where(np.abs(a) < EPS * np.sqrt(values[0]), EPS * np.sqrt(values[0]), a)
    found = np.zeros((len(a), 0))
    for value in values:
        z = _twisted(a, b, value)
        if np.abs(found.T @ z).max(initial=0) > 1e-8:
            # Values too close to tell apart: any direction of theirs across those already found will do.
            square = np.diag(a * a + np.r_[0, b * b]) + np.diag(a[:-1] * b, 1) + np.diag(a[:-1] * b, -1)
            z = np.random.default_rng(found.shape[1]).standard_normal(len(a))
            for _ in range(4):
                z = np.linalg.solve(square - value * (1 + 8 * EPS) * np.eye(len(a)), z)
                for _ in range(2):
                    z -= found @ (found.T @ z)
                z /= np.linalg.norm(z)
        found = np.c_[found, z]
    return found


def triangular(rows: DataFrame, centred, size: int) -> np.ndarray:
    """The triangular factor of all centred rows, folded from those of every task."""
    schema = "part long, row array<double>"

    def reduce(batches):
        r = np.zeros((0, size))
        for batch in batches:
            x = centred(batch)
            for a in range(0, len(x), ROWS):
                r = np.linalg.qr(np.vstack([r, x[a:a + ROWS]]), mode="r")
        yield pa.RecordBatch.from_pydict({"part": pa.array([TaskContext.get().partitionId()] * len(r), pa.int64()),
                                          "row": pa.array(list(r), pa.list_(pa.float64()))})

    def fold(key: tuple, f: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"part": key[0], "row": list(np.linalg.qr(np.stack(f["row"].tolist()), mode="r"))})
    parts, count = rows.mapInArrow(reduce, schema), rows.rdd.getNumPartitions()
    while count > 1:
        count = -(-count // FAN_IN)
        parts = parts.groupBy(F.expr(f"part div {FAN_IN}").alias("part")).applyInPandas(fold, schema)
    return np.linalg.qr(np.vstack([np.zeros((size, size)), *[r["row"] for r in parts.collect()]]), mode="r")


def whiten(vectors: DataFrame, most: int = 8, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``id, component, n, deviation, whitened, explained, identity_error`` for each vector and component.

    All vectors are fitted.  Null vectors and those with null or non-finite entries take no part, nor do vectors
    whose length is not the most common one.  ``deviation`` is null where it exceeds a long.  Components
    without variance are left out, so a table of equal vectors gives no rows.  Rows that share an id, or have
    none, each count.
    """
    v = F.col(vector_column).cast("array<double>")
    finite = F.forall(v, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    usable = vectors.select(F.col(id_column).alias("id"), v.alias("vector")).where(v.isNotNull() & finite)
    length = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    out = "component int, n long, deviation long, whitened double, explained double, identity_error double"
    schema = usable.select("id").schema
    nothing = vectors.sparkSession.createDataFrame([], f"id {schema[0].dataType.simpleString()}, {out}")
    if length is None or length["size"] == 0:
        return nothing
    size, n = length["size"], length["count"]
    rows = usable.where(F.size("vector") == size)

    def whole(batch: pa.RecordBatch) -> np.ndarray:
        c = batch.column("vector").flatten().to_numpy().reshape(-1, size)
        return np.floor(np.clip(c, -LARGEST, LARGEST) * STEP).astype(np.int64) + ORIGIN

    def sums(batches):
        total = sum((whole(b).sum(axis=0) for b in batches), np.zeros(size, np.int64))
        yield pa.RecordBatch.from_pydict({"place": pa.array(np.arange(size)), "total": pa.array(total)})
    totals = rows.mapInArrow(sums, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).orderBy("place").collect()
    total = np.array([r["total"] for r in totals], np.int64)
    offset = lambda batch: whole(batch) * n - total  # n times the centred rows, exactly

    r = triangular(rows, lambda batch: offset(batch) / n, size)
    a, b, v = bidiagonal(r)
    values = squared_singular_values(a, b)
    values = values[(values > 0) & (values > values[0] * 1e-24)][:most] if np.abs(r).max() > 0 else values[:0]
    if not len(values):
        return nothing
    to_unit = v @ directions(a, b, values) / np.sqrt(values / n)
    explained = values / (r * r).sum()

    def products(batches):
        both = np.zeros((len(values) + 1, len(values) + 1))
        for batch in batches:
            w = np.c_[offset(batch) / n @ to_unit, np.ones(batch.num_rows)]
            both += w.T @ w
        yield pa.RecordBatch.from_pydict({"place": pa.array(np.arange(both.size)), "total": pa.array(both.ravel())})
    sums_of = rows.mapInArrow(products, "place long, total double").groupBy("place").agg(F.sum("total").alias("total")).orderBy("place").collect()
    both = np.array([x["total"] for x in sums_of]).reshape(len(values) + 1, -1) / n
    error = float(np.abs(both[:-1, :-1] - np.outer(both[-1, :-1], both[-1, :-1]) - np.eye(len(values))).max())

    def project(batches):
        for batch in batches:
            away, k = offset(batch), len(values)
            fits = (away.astype(float) ** 2).sum(axis=1) < 2.0 ** 62
            deviation = pa.array((away * away).sum(axis=1), mask=~fits)
            of = np.repeat(np.arange(batch.num_rows), k)
            yield pa.RecordBatch.from_pydict({
                "id": batch.column("id").take(pa.array(of)), "component": pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), batch.num_rows)),
                "n": pa.array(np.full(len(of), n)), "deviation": deviation.take(pa.array(of)), "whitened": pa.array((away / n @ to_unit).ravel()),
                "explained": pa.array(np.tile(explained, batch.num_rows)), "identity_error": pa.array(np.full(len(of), error))})
    return rows.mapInArrow(project, nothing.schema)
