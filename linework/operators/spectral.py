"""Leading singular vector of a sparse matrix by block subspace iteration.

Each round multiplies a block of ``b`` column-space vectors by G = AᵀA as two distributed
join-and-aggregate steps (Y = A·W keyed by row, then Z = Aᵀ·Y keyed by column), never forming G.
The block lives on the driver between rounds: it has one entry per column and vector, and the
column count is bounded by the matrix's declared shape, not by the number of cells.  A Rayleigh-Ritz
step on the small ``b x b`` projection then gives the leading eigenpair; convergence goes as
(λ_{b+1}/λ_1)^t, far faster than single-vector power iteration when λ_2 is close to λ_1.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def _gram_times(cells: DataFrame, block: DataFrame) -> DataFrame:
    """(x, w0, w1, ...) = AᵀA·W for a block W given as rows (x, w0, w1, ...), one for each column x of A.

    With ``cells`` partitioned by row and a broadcast block, only one sum per task, column and vector is shuffled.
    """
    names = [c for c in block.columns if c != "x"]
    y = (cells.join(block, cells.j == block.x).groupBy("i")
         .agg(*[F.sum(F.col("v") * F.col(c)).alias(c) for c in names]))
    return (cells.join(y, "i").groupBy(F.col("j").alias("x"))
            .agg(*[F.sum(F.col("v") * F.col(c)).alias(c) for c in names]))


def leading_right_singular(cells: DataFrame, block_size: int = 16, max_iter: int = 200,
                           tol: float = 1e-13, seed: int = 17) -> DataFrame:
    """``(x, weight, sigma)`` for every column x with a cell.

    ``cells`` is ``(i, j, v)`` with null values already removed; repeated coordinates add.  The
    vector has unit length and its largest-magnitude component is positive (ties to smaller x).
    """
    spark = cells.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    a = cells.repartition(tasks, "i").groupBy("i", "j").agg(F.sum(F.col("v").cast("double")).alias("v")).cache()
    cols = np.array(sorted(r[0] for r in a.select("j").distinct().collect()), dtype=np.int64)
    n = len(cols)
    if n == 0:
        a.unpersist()
        return spark.createDataFrame([], "x bigint, weight double, sigma double")
    b = min(block_size, n)
    names = [f"w{k}" for k in range(b)]
    pos = {int(c): p for p, c in enumerate(cols)}
    rng = np.random.default_rng(seed)
    w, _ = np.linalg.qr(rng.standard_normal((n, b)))
    prev = None
    theta = vec = None
    for _ in range(max_iter):
        # The block travels as Arrow batches both ways (pandas in, pandas out), not as Python rows.
        block = spark.createDataFrame(pd.DataFrame({"x": cols} | {name: w[:, k] for k, name in enumerate(names)}))
        z = np.zeros((n, b))
        zdf = _gram_times(a, F.broadcast(block) if n * b <= 1_000_000 else block).toPandas()
        if len(zdf):
            z[[pos[int(x)] for x in zdf["x"]]] = zdf[names].to_numpy()
        h = w.T @ z
        h = (h + h.T) / 2
        evals, evecs = np.linalg.eigh(h)
        order = np.argsort(evals)[::-1]
        evals, evecs = evals[order], evecs[:, order]
        theta = evals[0]
        vec = w @ evecs[:, 0]
        if prev is not None and abs(theta - prev) <= tol * max(abs(theta), 1e-300):
            resid = np.linalg.norm(z @ evecs[:, 0] - theta * vec) / max(abs(theta), 1e-300)
            if resid < 1e-9:
                break
        prev = theta
        w, _ = np.linalg.qr(z @ evecs)
    else:
        raise ArithmeticError(f"no convergence within {max_iter} rounds")
    a.unpersist()
    vec = vec / np.linalg.norm(vec)
    top = int(np.argmax(np.abs(vec)))  # first index of the largest magnitude = smallest x
    if vec[top] < 0:
        vec = -vec
    sigma = float(np.sqrt(max(theta, 0.0)))
    out = [(int(cols[p]), float(vec[p]), sigma) for p in range(n)]
    return spark.createDataFrame(out, "x bigint, weight double, sigma double")
