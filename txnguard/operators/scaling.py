"""Scalers and principal components over named numeric columns.

* ``ScalerStats.fit`` computes mean, population deviation, min and max of every
  column in ONE aggregate.
* ``Moments.fit`` also sums the products of all pairs of columns, so that one pass gives
  both scaling chains (standardise -> PCA and standardise -> min-max).
* Standardising and min-max mapping are column arithmetic inside one projection.
* PCA sums the Gram matrix ``Z'Z`` per partition with NumPy (``mapInArrow``),
  reduces the d x d partial sums on the executors (posexplode + groupBy) and
  solves the small eigenproblem on the driver.  Only d x d numbers ever reach the
  driver, whatever the row count.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.feature import PCAModel as MLPCAModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from .aggregate import GROUPS, VECTOR_SCHEMA, matrix_from_arrow, vector_batch, vector_of


@dataclass
class ScalerStats:
    columns: list[str]
    mean: list[float]
    sd: list[float]          # population deviation; 0 for a constant column
    min: list[float]
    max: list[float]
    count: int

    @classmethod
    def fit(cls, df: DataFrame, columns: list[str]) -> "ScalerStats":
        aggs = [F.count(F.lit(1)).alias("__n")]
        for i, c in enumerate(columns):
            x = F.col(c).cast("double")
            aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}"),
                     F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
        row = df.agg(*aggs).collect()[0]
        k = len(columns)
        # the mean of equal values is a rounded sum; their own value gives exact zeros
        constant = [row[f"lo{i}"] is not None and row[f"lo{i}"] == row[f"hi{i}"] for i in range(k)]
        return cls(
            columns=list(columns),
            mean=[row[f"lo{i}"] if constant[i] else row[f"m{i}"] for i in range(k)],
            sd=[0.0 if constant[i] else row[f"s{i}"] for i in range(k)],
            min=[row[f"lo{i}"] for i in range(k)],
            max=[row[f"hi{i}"] for i in range(k)],
            count=int(row["__n"]),
        )

    def divisor(self, i: int) -> float:
        s = self.sd[i]
        return 1.0 if (s is None or s == 0.0) else s

    # expressions -------------------------------------------------------------
    def standardised(self, source: list[Column] | None = None) -> list[Column]:
        src = source or [F.col(c) for c in self.columns]
        return [(x.cast("double") - F.lit(self.mean[i])) / F.lit(self.divisor(i)) for i, x in enumerate(src)]

    def minmax(self, source: list[Column] | None = None) -> list[Column]:
        """(x - min) / (max - min); 0 where the training range is empty; never clipped."""
        src = source or [F.col(c) for c in self.columns]
        out = []
        for i, x in enumerate(src):
            lo, hi = self.min[i], self.max[i]
            if hi is None or lo is None or hi == lo:
                out.append(F.lit(0.0))
            else:
                out.append((x.cast("double") - F.lit(lo)) / F.lit(hi - lo))
        return out

    def standardised_range(self) -> tuple[list[float], list[float]]:
        """min and max of each standardised column (a monotone map of the raw range)."""
        lo = [(self.min[i] - self.mean[i]) / self.divisor(i) for i in range(len(self.columns))]
        hi = [(self.max[i] - self.mean[i]) / self.divisor(i) for i in range(len(self.columns))]
        return lo, hi


def minmax_of_standardised(stats: ScalerStats, z: list[Column]) -> list[Column]:
    """Map standardised values by the standardised training range onto [0, 1]."""
    lo, hi = stats.standardised_range()
    out = []
    for i, x in enumerate(z):
        if hi[i] == lo[i]:
            out.append(F.lit(0.0))
        else:
            out.append((x - F.lit(lo[i])) / F.lit(hi[i] - lo[i]))
    return out


def array_of(cols: list[Column]) -> Column:
    return F.array(*[c.cast("double") for c in cols])


# --------------------------------------------------------------------------- PCA

def _gram_partials(array_col: str, d: int):
    def run(batches):
        g = np.zeros((d, d))
        s = np.zeros(d)
        n = 0
        for batch in batches:
            col = batch.column(array_col)
            if len(col) == 0:
                continue
            flat = col.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            x = flat.reshape(-1, d)
            g += x.T @ x
            s += x.sum(axis=0)
            n += x.shape[0]
        vals = np.concatenate([[float(n)], s, g.ravel()])
        yield pa.RecordBatch.from_pydict({"stats": [vals.tolist()]},
                                         schema=pa.schema([("stats", pa.list_(pa.float64()))]))
    return run


def sum_arrays(partials: DataFrame, col: str = "stats") -> np.ndarray:
    """Element-wise sum of equal-length array rows, reduced on the executors."""
    rows = (
        partials.select(F.posexplode(col).alias("i", "v"))
        .groupBy("i").agg(F.sum("v").alias("v"))
        .collect()
    )
    out = np.zeros(len(rows))
    for r in rows:
        out[r["i"]] = r["v"]
    return out


_PCA_IN = "_pca_in"
_PCA_OUT = "_pca_out"


@dataclass
class PCAModel:
    columns: list[str]
    components: np.ndarray    # k x d, rows are unit eigenvectors
    variances: np.ndarray     # k eigenvalues of Z'Z / (N - 1)
    mean: np.ndarray          # d, the mean of the input rows (subtracted before projecting)
    _ml: tuple[MLPCAModel, np.ndarray] | None = field(default=None, repr=False, compare=False)

    @property
    def k(self) -> int:
        return self.components.shape[0]

    def spark_model(self, spark: SparkSession) -> tuple[MLPCAModel, np.ndarray]:
        """The components as a Spark ML model (JVM matrix-vector products), and the sign of each.

        Spark ML takes no given components.  But the principal components of rows that lie on the
        components themselves, the earlier ones further out, are just these, up to their signs.
        """
        if self._ml is None:
            ends = self.components * np.sqrt(np.arange(self.k, 0, -1))[:, None]
            rows = spark.createDataFrame([(DenseVector(x),) for x in np.concatenate((ends, -ends)).tolist()], [_PCA_IN])
            model = PCA(k=self.k, inputCol=_PCA_IN, outputCol=_PCA_OUT).fit(rows)
            products = (model.pc.toArray().T * self.components).sum(axis=1)
            if not np.allclose(np.abs(products), 1.0, rtol=0, atol=1e-9):
                raise RuntimeError("the components are not orthonormal")
            self._ml = model, np.sign(products)
        return self._ml

    def transform(self, df: DataFrame, array_col: str, out_col: str) -> DataFrame:
        """Add ``out_col``: the centred rows of ``array_col`` projected on the components; no whitening."""
        model, signs = self.spark_model(df.sparkSession)
        d = self.components.shape[1]
        x = F.col(array_col)
        centred = F.array(*[x[j] - F.lit(float(self.mean[j])) if self.mean[j] != 0.0 else x[j] for j in range(d)])
        out = model.transform(df.withColumn(_PCA_IN, array_to_vector(centred)))
        signed = F.zip_with(vector_to_array(_PCA_OUT), F.array(*[F.lit(float(s)) for s in signs]), lambda y, s: y * s)
        return out.withColumn(out_col, signed).drop(_PCA_IN, _PCA_OUT)


def fit_pca(df: DataFrame, array_col: str, columns: list[str], k: int, centre: bool = True) -> PCAModel:
    """Top-k principal directions of the rows of an array<double> column.

    Components are unit eigenvectors of the (centred) scatter matrix divided by
    N - 1, in descending eigenvalue order, each signed so that its entry of largest
    absolute value is positive.
    """
    ship_package(df.sparkSession)
    d = len(columns)
    stats = sum_arrays(df.select(array_col).mapInArrow(_gram_partials(array_col, d), "stats array<double>"))
    n = stats[0]
    s = stats[1:1 + d]
    g = stats[1 + d:].reshape(d, d)
    mean = s / n if (centre and n > 0) else np.zeros(d)
    scatter = g - n * np.outer(mean, mean) if centre else g
    return principal_components(columns, scatter, mean, n, k)


def principal_components(columns: list[str], scatter: np.ndarray, mean: np.ndarray, n: float, k: int) -> PCAModel:
    """The top-k directions of ``n`` rows with the given scatter matrix."""
    d = len(columns)
    cov = scatter / max(n - 1.0, 1.0)
    cov = (cov + cov.T) / 2.0
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    k = int(min(k, d, max(n, 0)))
    vals = vals[order][:k]
    vecs = vecs[:, order][:, :k].T.copy()
    for i in range(k):
        j = int(np.argmax(np.abs(vecs[i])))
        if vecs[i, j] < 0:
            vecs[i] = -vecs[i]
    return PCAModel(columns=list(columns), components=vecs, variances=vals, mean=mean)


# --------------------------------------------------------------------------- all moments in one pass


@dataclass
class Moments:
    """Count, means, extremes and centred products of all pairs of columns.

    Parts are merged around their own means (Chan, Golub and LeVeque, 1979), which keeps the precision
    of columns that lie far from zero.
    """

    n: float
    mean: np.ndarray
    low: np.ndarray
    high: np.ndarray
    scatter: np.ndarray

    @classmethod
    def none(cls, d: int) -> "Moments":
        return cls(0.0, np.zeros(d), np.full(d, np.inf), np.full(d, -np.inf), np.zeros((d, d)))

    @classmethod
    def of(cls, x: np.ndarray) -> "Moments":
        mean = x.mean(axis=0)
        off = x - mean
        return cls(float(len(x)), mean, x.min(axis=0), x.max(axis=0), off.T @ off)

    def merged(self, other: "Moments") -> "Moments":
        if not self.n or not other.n:
            return other if other.n else self
        n, apart = self.n + other.n, other.mean - self.mean
        return Moments(n, self.mean + apart * (other.n / n), np.minimum(self.low, other.low),
                       np.maximum(self.high, other.high),
                       self.scatter + other.scatter + np.outer(apart, apart) * (self.n * other.n / n))

    def vector(self) -> np.ndarray:
        return np.concatenate([[self.n], self.mean, self.low, self.high, self.scatter.ravel()])

    @classmethod
    def from_vector(cls, vec: np.ndarray, d: int) -> "Moments":
        return cls(float(vec[0]), *vec[1:1 + 3 * d].reshape(3, d), vec[1 + 3 * d:].reshape(d, d))

    @classmethod
    def fit(cls, df: DataFrame, columns: list[str]) -> "Moments":
        """Moments of numeric columns without gaps; partial results are merged on the executors."""
        ship_package(df.sparkSession)
        d = len(columns)

        def measure(batches):
            total = cls.none(d)
            for batch in batches:
                if batch.num_rows:
                    total = total.merged(cls.of(matrix_from_arrow(batch.column(0), d)))
            yield vector_batch(total.vector())

        def merge(batches):
            total = cls.none(d)
            for batch in batches:
                for value in batch.column(0):
                    total = total.merged(cls.from_vector(vector_of(value.as_buffer()), d))
            yield vector_batch(total.vector())

        parts = df.select(array_of([F.col(c) for c in columns]).alias("x")).mapInArrow(measure, VECTOR_SCHEMA)
        total = cls.none(d)
        for row in parts.repartition(GROUPS).mapInArrow(merge, VECTOR_SCHEMA).collect():
            total = total.merged(cls.from_vector(vector_of(row["v"]), d))
        return total

    def scaler(self, columns: list[str]) -> ScalerStats:
        if not self.n:
            gaps = [None] * len(columns)
            return ScalerStats(list(columns), gaps, gaps, gaps, gaps, 0)
        # equal values have exactly their own value as mean, and no deviation
        constant = self.low == self.high
        mean = np.where(constant, self.low, self.mean)
        sd = np.where(constant, 0.0, np.sqrt(np.diag(self.scatter) / self.n))
        return ScalerStats(list(columns), mean.tolist(), sd.tolist(), self.low.tolist(), self.high.tolist(), int(self.n))

    def components(self, stats: ScalerStats, k: int) -> PCAModel:
        """Top-k principal directions of the standardised columns, whose means are 0."""
        d = len(stats.columns)
        divisor = np.array([stats.divisor(i) for i in range(d)])
        scatter = self.scatter / np.outer(divisor, divisor)
        constant = self.low == self.high
        scatter[constant] = 0.0
        scatter[:, constant] = 0.0
        return principal_components(stats.columns, scatter, np.zeros(d), self.n, k)
