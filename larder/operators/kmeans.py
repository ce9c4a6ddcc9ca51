"""k-means on array columns: fitting with MLlib or by rounds over packed vectors, scoring with
a plain SQL expression.

Centroid tables are small (k rows), so scoring embeds the centroids in the
expression itself: every task computes each row's nearest centroid with no join and
no shuffle, inside whole-stage code generation.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, cloudpickle
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions.hashing import tag_hash

# Centroid tables are collected to the driver and embedded in plans; this bounds them.
MAX_CENTROID_VALUES = 1_000_000

# Ship this module's code with its functions, so Python workers need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CENTROID_SCHEMA = T.StructType([T.StructField("label", T.IntegerType()),
                                T.StructField("centroid", T.ArrayType(T.DoubleType()))])


def default_centroids(k: int = 6, dim: int = 6, high: float = 0.75,
                      low: float = 0.25) -> list[list[float]]:
    """Fixed centroids: label j is ``high`` on axis j and ``low`` on the others."""
    return [[high if a == j else low for a in range(dim)] for j in range(k)]


def centroid_frame(spark: SparkSession, centroids: Sequence[Sequence[float]]) -> DataFrame:
    rows = [(j, [float(x) for x in c]) for j, c in enumerate(centroids)]
    return spark.createDataFrame(rows, CENTROID_SCHEMA)


def centroids_of(table: DataFrame) -> list[list[float]]:
    """Collect a (label, centroid) table, ordered by label; its size is checked."""
    rows = table.orderBy("label").limit(MAX_CENTROID_VALUES + 1).collect()
    if sum(len(r["centroid"]) for r in rows) > MAX_CENTROID_VALUES:
        raise ValueError("centroid table too large to embed in a scoring expression")
    labels = [r["label"] for r in rows]
    if labels != list(range(len(rows))):
        raise ValueError("centroid labels must be 0..k-1")
    return [list(r["centroid"]) for r in rows]


def squared_distance(features: Column, centroid: Sequence[float]) -> Column:
    """Squared Euclidean distance in double, summed over axes in order."""
    c = F.array(*[F.lit(float(x)) for x in centroid])
    diffs = F.zip_with(features, c, lambda a, b: (a.cast("double") - b) * (a.cast("double") - b))
    return F.aggregate(diffs, F.lit(0.0), lambda acc, x: acc + x)


def nearest_label(features: Column, centroids: Sequence[Sequence[float]],
                  places: int | None = 9) -> Column:
    """Label of the nearest centroid; distances rounded to ``places`` decimals first
    (none when ``places`` is None) and ties going to the lowest label."""
    def nearest(vector: Column) -> Column:
        cands = []
        for j, c in enumerate(centroids):
            d = squared_distance(vector, c)
            if places is not None:
                d = F.round(d, places)
            cands.append(F.struct(d.alias("d"), F.lit(j).alias("label")))
        return F.array_min(F.array(*cands))["label"]
    # As a lambda's argument, the features are worked out once, not once per centroid.
    return F.transform(F.array(features), nearest)[0]


def assign(features: DataFrame, centroids: Sequence[Sequence[float]], key: str = "index",
           column: str = "features", label: str = "label", places: int | None = 9) -> DataFrame:
    return features.select(key, nearest_label(F.col(column), centroids, places).alias(label))


def fit(features: DataFrame, k: int = 6, seed: int = 0, column: str = "features",
        max_iter: int = 3000, tolerance: float = 1e-6) -> KMeansModel:
    """Fit k-means (k-means|| start) until no centroid moves by more than ``tolerance``.

    Every centroid is then the mean of the points nearest to it, but for that much. A
    tolerance of zero might never be met: on a cluster, partial sums arrive in any order,
    and their last bits with them. A fit that is still moving after ``max_iter``
    iterations raises an error.
    """
    data = features.select(array_to_vector(F.col(column)).alias("_vec"))
    km = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tolerance, featuresCol="_vec",
                predictionCol="_pred")
    model = km.fit(data)
    if model.summary.numIter >= max_iter:
        raise RuntimeError(f"k-means did not converge in {max_iter} iterations; raise max_iter")
    return model


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of vectors as one row each: coordinates as doubles, and as decimals in 32-bit digits."""
    for batch in batches:
        half, n = batch.num_columns // 2, batch.num_rows
        vectors = np.stack([c.to_numpy() for c in batch.columns[:half]])
        digits = np.stack([np.frombuffer(c.buffers()[1], np.uint32)[4 * c.offset:4 * (c.offset + n)].reshape(n, 4).T
                           for c in batch.columns[half:]])
        if not digits[:, 2:].any():
            digits = digits[:, :2]
        yield pa.record_batch({"n": pa.array([n], pa.int32()), "vectors": [vectors.tobytes()], "digits": [digits.tobytes()]})


def pack_vectors(features: DataFrame, dim: int, column: str = "features") -> DataFrame:
    """The vectors of ``column`` in a form that ``round_of`` passes over quickly."""
    values = [F.col(column)[i].cast("double") for i in range(dim)]
    exact = [v.cast("decimal(28,18)").alias(f"d{i}") for i, v in enumerate(values)]
    tasks = features.sparkSession.sparkContext.defaultParallelism
    return (features.select(*[v.alias(f"x{i}") for i, v in enumerate(values)], *exact)
                    .mapInArrow(_pack, "n int, vectors binary, digits binary").coalesce(tasks))


def _nearest(vectors: np.ndarray, centroids: np.ndarray, places: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Label and squared distance of each vector's nearest centroid, as ``nearest_label`` finds it."""
    distance = np.zeros((len(centroids), vectors.shape[1]))
    for axis, values in enumerate(vectors):
        apart = values - centroids[:, axis, None]
        distance += apart * apart
    label, least = distance.argmin(axis=0), distance.min(axis=0)
    if places is not None:  # only distances this close to each other can be equal once rounded
        close = (distance > least) & (distance < least + 2 * 10.0 ** -places)
        for row in np.flatnonzero(close.any(axis=0)):
            rounded = [Decimal(repr(float(d))).quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP) for d in distance[:, row]]
            label[row] = rounded.index(min(rounded))
    return label, least


@dataclass
class Round:
    """What one pass found for a set of centroids: their members' number and mean, and the cost."""
    sizes: list[int]
    means: list[list[float]]  # a centroid without members stays
    cost: float


def round_of(packed: DataFrame, starts: Sequence[Sequence[Sequence[float]]], places: int | None = 9) -> list[Round]:
    """Label every vector with its nearest centroid, for each of several sets of centroids in one pass.

    Coordinates are added as decimals with 18 places, whose sum is the same in any order.
    A task returns a row per centroid.
    """
    sets, dim = [np.array(s, float) for s in starts], len(starts[0][0])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes, costs = [np.zeros(len(s), np.int64) for s in sets], [0.0] * len(sets)
        sums = [np.zeros((len(s), dim, 4), np.int64) for s in sets]
        for batch in batches:
            for n, values, digits in zip(*(c.to_pylist() for c in batch.columns)):
                vectors = np.frombuffer(values).reshape(dim, n)
                digits = np.frombuffer(digits, np.uint32).reshape(dim, -1, n)
                parts = digits.astype(float)
                if parts.shape[1] == 4:  # the highest digit has the sign
                    parts[:, 3] = digits[:, 3].view(np.int32)
                for i, centroids in enumerate(sets):
                    label, least = _nearest(vectors, centroids, places)
                    member = (label == np.arange(len(centroids))[:, None]).astype(float)
                    # Whole numbers under 2**53, so these sums of doubles are exact.
                    added = (member @ parts.reshape(-1, n).T).reshape(len(centroids), dim, -1)
                    sums[i][:, :, :added.shape[2]] += added.astype(np.int64)
                    sizes[i] += np.bincount(label, minlength=len(centroids))
                    costs[i] += float(least.sum())
        rows = [(i, j, int(sizes[i][j]), costs[i] if j == 0 else 0.0,
                 [str(sum(int(d) << 32 * w for w, d in enumerate(axis))) for axis in sums[i][j]])
                for i in range(len(sets)) for j in range(len(sets[i]))]
        yield pa.record_batch(dict(zip(("start", "label", "n", "cost", "sums"), map(list, zip(*rows)))))
    found = packed.mapInArrow(add_up, "start long, label long, n long, cost double, sums array<string>").collect()
    rounds = [Round([0] * len(s), [list(map(float, c)) for c in s], 0.0) for s in starts]
    totals = [[[0] * dim for _ in s] for s in starts]
    for r in found:
        rounds[r.start].sizes[r.label] += r.n
        rounds[r.start].cost += r.cost
        totals[r.start][r.label] = [a + int(b) for a, b in zip(totals[r.start][r.label], r.sums)]
    for one, sums in zip(rounds, totals):
        for j, n in enumerate(one.sizes):
            if n:
                one.means[j] = [float(Decimal(s).scaleb(-18) / n) for s in sums[j]]
    return rounds


def fit_many(features: DataFrame, ks: Sequence[int], seed: int = 0, column: str = "features",
             max_iter: int = 3000, tolerance: float = 1e-6) -> list[Round]:
    """Fit k-means for several ``k`` side by side; each result is as exact as that of ``fit``.

    MLlib draws every start (k-means||). From there on, one pass over the vectors serves
    all fits whose centroids still move, so the passes are those of the slowest fit, not
    the sum of all.
    """
    data = features.select(array_to_vector(F.col(column)).alias("_vec")).persist(StorageLevel.MEMORY_AND_DISK)
    starts = [model_centroids(KMeans(k=k, seed=seed, maxIter=1, featuresCol="_vec", predictionCol="_pred").fit(data)) for k in ks]
    data.unpersist()
    packed = pack_vectors(features, len(starts[0][0]), column).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        moving = list(range(len(starts)))
        for _ in range(max_iter):
            for i, found in zip(moving, round_of(packed, [starts[i] for i in moving], None)):
                if np.linalg.norm(np.subtract(found.means, starts[i]), axis=1).max() <= tolerance:
                    moving = [j for j in moving if j != i]
                starts[i] = found.means
            if not moving:
                return round_of(packed, starts, None)
    finally:
        packed.unpersist()
    raise RuntimeError(f"k-means did not converge in {max_iter} iterations; raise max_iter")


@dataclass
class SeededFit:
    """Centroids 0, 1, 2... and how many rows are nearest to each."""
    centroids: list[list[float]]
    sizes: list[int]


def seeded_start(features: DataFrame, k: int, seed: int, key: str = "index",
                 column: str = "features") -> list[list[float]]:
    """The first ``k`` different vectors when rows are ordered by a seeded hash of their key."""
    place = F.struct(tag_hash(str(seed), F.col(key)).alias("h"), F.col(key).alias("key"))
    firsts = features.groupBy(column).agg(F.min(place).alias("place")).orderBy("place").limit(k)
    return [[float(x) for x in r[column]] for r in firsts.collect()]


def fit_from_seed(features: DataFrame, k: int = 6, seed: int = 0, key: str = "index",
                  column: str = "features", max_rounds: int = 3000) -> SeededFit:
    """Fit k-means so that the result depends on the rows and the seed alone.

    The start is drawn by hash, and coordinates are added as decimals with 18 places, whose
    sum is the same in any order. So partitioning, retries and row order change nothing.
    Each round is one pass over packed vectors; it ends when no centroid changes, and so no
    row changes its cluster. A cluster without rows keeps its centroid. Fewer different vectors
    than ``k`` give fewer clusters, no rows give none. Coordinates must be under 10**10 in size.
    """
    centroids = seeded_start(features, k, seed, key, column)
    if not centroids:
        return SeededFit([], [])
    packed = pack_vectors(features, len(centroids[0]), column).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for _ in range(max_rounds):
            (found,) = round_of(packed, [centroids])
            if found.means == centroids:
                return SeededFit(centroids, found.sizes)
            centroids = found.means
    finally:
        packed.unpersist()
    raise RuntimeError(f"k-means did not converge in {max_rounds} rounds")


def model_centroids(model: KMeansModel) -> list[list[float]]:
    return [[float(x) for x in c] for c in model.clusterCenters()]


def model_labels(model: KMeansModel, features: DataFrame, key: str = "index",
                 column: str = "features", label: str = "label") -> DataFrame:
    """Score with the MLlib model itself (used to check a saved and reloaded model)."""
    data = features.select(key, array_to_vector(F.col(column)).alias("_vec"))
    model = model.copy().setFeaturesCol("_vec").setPredictionCol("_pred")
    return model.transform(data).select(key, F.col("_pred").cast("int").alias(label))


def cluster_sizes(assignments: DataFrame, k: int, label: str = "label") -> DataFrame:
    """(label, n) for every label 0..k-1, zero for an empty cluster."""
    spark = assignments.sparkSession
    counts = assignments.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    labels = spark.range(k).select(F.col("id").cast("int").alias(label))
    return (labels.join(F.broadcast(counts), label, "left")
                  .select(label, F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def member_means(features: DataFrame, assignments: DataFrame, key: str = "index",
                 column: str = "features", label: str = "label") -> DataFrame:
    """(label, n, mean array<double>) of the features of each cluster's members."""
    dim = len(features.select(column).first()[0])
    joined = features.join(assignments, key)
    aggs = [F.avg(F.col(column)[i].cast("double")).alias(f"m{i}") for i in range(dim)]
    return (joined.groupBy(label).agg(F.count(F.lit(1)).alias("n"), *aggs)
                  .select(label, "n", F.array(*[F.col(f"m{i}") for i in range(dim)]).alias("mean")))
