"""Whitened vectors: principal components with unit variance, fitted on counted copies.

Equal vectors are grouped first. Their counts (or one each) weigh the fit, so that
the covariance and the projection are computed once per distinct vector; the results
are then joined back to every row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import table, work_dir

#: Tasks that add up partial sums before the driver adds theirs.
ADDING_TASKS = 16
#: The most repeated vectors, looked up without a shuffle; no other one has 1 % of the rows.
COMMON_VECTORS = 100
#: Components below this share of the greatest variance are rounding errors.
NO_VARIANCE = 1e-11


@dataclass
class Whitening:
    """Fit on vectors of one length: weight and sums (exact), components as columns, variances."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def apply(self, x: np.ndarray) -> np.ndarray:
        return _centred(x, self.n, self.sums) @ self.components / np.sqrt(self.variances)


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``x`` minus the mean; the difference is taken in integers, so nothing cancels."""
    return (n * x - sums) / n


def _by_length(batch: pd.DataFrame) -> Iterator[tuple[int, np.ndarray, pd.DataFrame]]:
    lengths = batch["x"].map(len).to_numpy()
    for size in np.unique(lengths):
        rows = batch[lengths == size]
        yield int(size), np.stack(rows["x"].to_list()).astype(np.int64), rows


def _added(rows: DataFrame, measure: Callable[[int, np.ndarray, pd.DataFrame], np.ndarray],
           kind: str) -> dict[int, np.ndarray]:
    """The sum of ``measure`` over all batches of ``rows``, for each length of ``x``.

    Each task adds up its own batches, a few tasks add up those sums, and the
    driver adds the arrays of these few.
    """
    schema = "size int, total binary"

    def packed(found: dict[int, np.ndarray]) -> pd.DataFrame:
        return pd.DataFrame({"size": list(found),
                             "total": [v.astype(kind).tobytes() for v in found.values()]})

    def measured(batches):
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            for size, x, part in _by_length(batch):
                found[size] = found.get(size, 0) + measure(size, x, part)
        yield packed(found)

    def added(batches):
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            for size, total in zip(batch["size"], batch["total"]):
                found[size] = found.get(size, 0) + np.frombuffer(total, kind)
        yield packed(found)

    parts = rows.mapInPandas(measured, schema).repartition(ADDING_TASKS).mapInPandas(added, schema)
    out: dict[int, np.ndarray] = {}
    for row in parts.collect():
        out[row["size"]] = out.get(row["size"], 0) + np.frombuffer(row["total"], kind)
    return out


def fit_whitening(distinct: DataFrame, components: int) -> dict[int, Whitening]:
    """Fit on ``distinct`` (x array<long>, weight long), separately for each vector length.

    Components are unit eigenvectors of the weighted covariance, by falling variance;
    those without variance are left out.
    """
    sums = _added(distinct, lambda size, x, part: np.concatenate(
        [[part["weight"].sum()], part["weight"].to_numpy() @ x]), "<i8")

    def products(size: int, x: np.ndarray, part: pd.DataFrame) -> np.ndarray:
        apart = _centred(x, int(sums[size][0]), sums[size][1:])
        return ((apart * part["weight"].to_numpy()[:, None]).T @ apart).ravel()

    fits = {}
    for size, total in _added(distinct, products, "<f8").items():
        n = int(sums[size][0])
        values, vectors = np.linalg.eigh(total.reshape(size, size) / n)
        order = [i for i in np.argsort(-values, kind="stable")[:components]
                 if values[i] > NO_VARIANCE * values.max()]
        fits[size] = Whitening(n, sums[size][1:], vectors[:, order], values[order],
                               values[order] / values.sum())
    return fits


def _deviations(x: np.ndarray, fit: Whitening) -> np.ndarray:
    """Sum over dimensions of (n * x - sums) ** 2, exact; null where a long can't hold it."""
    apart = fit.n * x - fit.sums
    exact = (apart * apart).sum(1).astype(object)
    exact[(apart.astype(float) ** 2).sum(1) >= 9.2233720368e18] = None
    return exact


def whiten(vectors: DataFrame, components: int = 8, weighted: bool = True) -> DataFrame:
    """Whiten ``vectors`` (vec_id, x array<long>) on up to ``components`` components.

    Returns a row per input row and component: vec_id, component (from 1), n (the fit's
    weight), deviation (squared distance from the mean times n squared, exact, null beyond
    a long), whitened, explained (share of the variance) and identity_error (how far the
    covariance of all whitened vectors is from the identity, at most).

    With ``weighted`` every row counts in the fit, otherwise every distinct vector. Null
    vectors and vectors with null entries are dropped; repeated rows and null ids are kept.
    Vectors of different lengths are fitted apart. Components without variance are left
    out, so a table of equal vectors returns no rows, and so does an empty one. Other
    columns are ignored.
    """
    spark = vectors.sparkSession
    rows = vectors.select("vec_id", "x").where(
        F.col("x").isNotNull() & ~F.exists("x", lambda e: e.isNull()))
    path = work_dir(spark, "distinct-vectors")
    rows.groupBy("x").agg(F.count("*").alias("copies")).withColumn(
        "weight", F.col("copies") if weighted else F.lit(1).cast("long")).write.parquet(path)
    distinct = spark.read.parquet(path)
    fits = fit_whitening(distinct, components)

    def projected(batches):
        for batch in batches:
            for size, x, part in _by_length(batch):
                yield part.assign(deviation=_deviations(x, fits[size]),
                                  whitened=list(fits[size].apply(x)))

    path = work_dir(spark, "whitened-vectors")
    distinct.mapInPandas(projected, "x array<long>, copies long, weight long, deviation long, "
                                    "whitened array<double>").write.parquet(path)
    done = spark.read.parquet(path)

    def spread(size: int, x: np.ndarray, part: pd.DataFrame) -> np.ndarray:
        z = np.stack(part["whitened"].to_list())
        return ((z * part["weight"].to_numpy()[:, None]).T @ z).ravel()

    summary = []
    for size, total in _added(done, spread, "<f8").items():
        fit = fits[size]
        identity = np.eye(len(fit.variances)).ravel()
        if len(identity):
            summary.append((size, fit.n, fit.explained.tolist(),
                            float(np.abs(total / fit.n - identity).max())))
    summary = spark.createDataFrame(
        summary, "size int, n long, explained array<double>, identity_error double")

    results = done.select("x", "copies", "deviation", "whitened")
    common = F.broadcast(results.where("copies > 1").orderBy(F.desc("copies"), "x")
                         .limit(COMMON_VECTORS))
    joined = rows.join(common, "x").unionByName(
        rows.join(common.select("x"), "x", "left_anti").join(results, "x"))
    return (joined.join(F.broadcast(summary), F.size("x") == F.col("size"))
            .select("vec_id", "n", "deviation", "identity_error",
                    F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "value"))
            .select("vec_id", (F.col("at") + 1).cast("int").alias("component"), "n", "deviation",
                    "value.whitened", "value.explained", "identity_error"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``embeddings`` whitened on their first eight components.

    Entries are scaled to integers, floor(1024 * entry) + 100000, before the fit.
    Vectors that are null or hold null or non-finite entries are dropped.
    """
    finite = F.forall("embedding", lambda e: e.isNotNull() & ~F.isnan(e)
                      & (F.abs(e) < float("inf")))
    scaled = F.transform("embedding", lambda e: F.floor(e.cast("double") * 1024) + 100_000)
    return whiten(table(spark, tables_dir, "embeddings").where(finite)
                  .select("vec_id", scaled.alias("x")))
