"""Nearest neighbours by cross-polytope hashing.

A vector is scaled to unit length and turned by three rounds of random signs and fast
Hadamard transforms, which act like a random rotation. Its hash is the signed axis it
then lies closest to; two rotations make a table's cell. Every table turns differently. A
query probes the cells closest to it in each table, and everything found there is ranked by
exact distance. Vectors and queries meet by the first axis as two small matrices, so no
candidate pair becomes a row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.staging import stage

#: With these, a query is compared with about a third as many vectors as there are, and finds over 90 % of the nearest.
TABLES, PROBES = 16, 300
#: Vectors that meet in one task, about.
BLOCK = 20_000


def turned(x: np.ndarray, table: int) -> np.ndarray:
    """Pseudo-rotation number ``table`` of the rows, padded to a power of two columns."""
    width = 1 << max(x.shape[1] - 1, 0).bit_length()
    out = np.zeros((len(x), width))
    out[:, :x.shape[1]] = x / np.linalg.norm(x, axis=1, keepdims=True)
    signs = np.random.default_rng(table).choice([-1.0, 1.0], (3, width))
    for sign in signs:
        out = out * sign
        half = 1
        while half < width:
            pairs = out.reshape(len(x), -1, 2, half)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), width)
            half *= 2
    return out


def _sides(x: np.ndarray, rotation: int) -> np.ndarray:
    """How close each row is to every signed axis (2 per dimension) after a rotation."""
    out = turned(x, rotation)
    return np.hstack([out, -out])


def cells(x: np.ndarray, table: int) -> tuple[np.ndarray, np.ndarray]:
    """The cell of each row in a table: its closest axis after each of two rotations."""
    return _sides(x, 2 * table).argmax(axis=1), _sides(x, 2 * table + 1).argmax(axis=1)


def probed_cells(x: np.ndarray, table: int, probes: int) -> list[dict[int, list[int]]]:
    """Per row the ``probes`` cells whose two axes are closest to it, as {first axis: second axes}."""
    first, second = _sides(x, 2 * table), _sides(x, 2 * table + 1)
    out = []
    for one, two in zip(first, second):
        # A cell among the closest ones has axes among the closest ones.
        a, b = np.argsort(-one, kind="stable")[:probes], np.argsort(-two, kind="stable")[:probes]
        best = np.argsort(-np.add.outer(one[a], two[b]).ravel(), kind="stable")[:probes]
        found: dict[int, list[int]] = {}
        for i, j in zip((best // len(b)).tolist(), (best % len(b)).tolist()):
            found.setdefault(int(a[i]), []).append(int(b[j]))
        out.append(found)
    return out


def _hashed(tables: int, probes: int | None = None):
    """One row per table and first axis, with the second axes: the cell of a vector, or the cells that a query probes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, len(batch), 1000):
                part = batch.slice(begin, 1000)
                vectors = np.array(part.column("vector").to_pylist(), float).reshape(len(part), -1)
                for table in range(tables):
                    if probes is None:
                        places = [{a: [b]} for a, b in zip(*(axes.tolist() for axes in cells(vectors, table)))]
                    else:
                        places = probed_cells(vectors, table, probes)
                    rows = part.take(pa.array(np.repeat(np.arange(len(part)), [len(p) for p in places])))
                    yield pa.record_batch([*rows.columns, pa.array([(table << 32) + a for p in places for a in p], pa.int64()),
                                           pa.array([b for p in places for b in p.values()], pa.list_(pa.int32()))],
                                          names=[*part.schema.names, "axis", "second"])
    return run


def _nearest(k: int):
    """The k nearest vectors to each query in the cells that it probes."""
    def run(queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(block):
            vectors, ids = np.array(block["vector"].tolist(), float), block["id"].to_numpy()
            cell = np.concatenate(block["second"].tolist())
            order = np.argsort(cell, kind="stable")
            vectors, ids, cell = vectors[order], ids[order], cell[order]
            for query, vector, seconds in zip(queries["id"], queries["vector"], queries["second"]):
                runs = zip(np.searchsorted(cell, seconds), np.searchsorted(cell, seconds, "right"))
                near = np.concatenate([np.arange(a, b) for a, b in runs])
                score = np.sqrt(((vectors[near] - np.asarray(vector, float)) ** 2).sum(axis=1))
                best = np.lexsort((ids[near], score))[:k + 1]
                found += [(query, ids[near[i]], score[i]) for i in best if ids[near[i]] != query]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])
    return run


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, tables: int = TABLES, probes: int = PROBES) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest rows found for every row for which ``is_query`` holds.

    ``vectors`` has vec_id and embedding, all of one length. score is the Euclidean
    distance of the original vectors in double precision; ties go to the smaller vec_id.
    Null, zero and empty vectors and those with null or non-finite components take no
    part, nor do rows without a vec_id. Repeated rows count once. A query that finds fewer
    than k is compared with all vectors, so small tables give exact results.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = stage(vectors.select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"), is_query.alias("asks"))
                          .where(F.col("id").isNotNull() & F.col("vector").isNotNull()).where(finite)
                          .where(F.exists("vector", lambda x: x != 0)).distinct(), "vectors")
    # Of equal vectors only the k + 1 smallest ids can be among anyone's k nearest.
    first = Window.partitionBy("vector").orderBy("id")
    index = (usable.withColumn("nth", F.row_number().over(first)).where(F.col("nth") <= k + 1).select("id", "vector"))
    blocks = usable.count() // BLOCK // 16 + 1
    kind = dict(usable.dtypes)["vector"]
    schema = f"id long, vector {kind}, axis long, second array<int>"
    placed = stage(index.mapInArrow(_hashed(tables), schema).withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))), "index")

    def search(queries: DataFrame, tables: int, probes: int) -> DataFrame:
        asked = (queries.select("id", "vector").mapInArrow(_hashed(tables, probes), schema)
                        .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))))
        return (asked.groupBy("axis", "block").cogroup(placed.groupBy("axis", "block"))
                     .applyInPandas(_nearest(k), "query_id long, vec_id long, score double").distinct())

    queries = usable.where("asks")
    found = stage(search(queries, tables, probes), "found")
    full = found.groupBy("query_id").count().where(F.col("count") >= k)
    short = stage(queries.join(full, queries["id"] == full["query_id"], "left_anti"), "short")
    found = found.union(search(short, 1, 1 << 30)).distinct()
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
                 .select("query_id", "rank", "vec_id", "score"))
