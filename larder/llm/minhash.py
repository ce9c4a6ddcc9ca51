"""Near-duplicate documents: MinHash banding, confirmed on full shingle sets.

1. Every text becomes its set of word shingles, 128 universal-hash minima and 32 band
   keys of four minima each. Texts with equal sets collapse to one node, so thousands
   of exact copies cost one row from here on.
2. Nodes that share a band key are linked to the smallest node under that key (a star,
   never all pairs), and the components of those stars are the candidate groups. Two
   sets with a similarity of 0.75 share no band key with a probability of 5e-6.
3. Inside a group, a breadth-first search finds the links: each node is compared with
   the nodes not reached yet, first by signature, then on the full sets. Groups over
   ``block_shingles`` are cut into blocks, each task sees at most two blocks, and only
   nodes outside the group's main component are compared across blocks.
4. The confirmed links' components are the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.components import components
from larder.llm.memory import release_unused
from larder.llm.staging import stage
from larder.llm.words import scramble, shingle_set

MINIMA, ROWS_PER_BAND = 128, 4
#: Signature agreement below which a pair of similarity 0.75 falls once in ten million.
SIGNATURE_MARGIN = 0.2
#: Members that every block of a large group is compared with first.
HUBS = 64

_RNG = np.random.default_rng(20250601)
_FACTORS = _RNG.integers(0, 2**63, MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _RNG.integers(0, 2**63, MINIMA, dtype=np.uint64)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each universal hash over a non-empty set."""
    out = np.full(MINIMA, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 512):
        out = np.minimum(out, (shingles[i:i + 512, None] * _FACTORS + _OFFSETS).min(axis=0))
    return out


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key per band; equal minima in different bands give different keys."""
    bands = signature.reshape(-1, ROWS_PER_BAND)
    keys = np.arange(len(bands), dtype=np.uint64)
    for k in range(ROWS_PER_BAND):
        keys = scramble(keys * _FACTORS[0] + bands[:, k])
    return keys.view(np.int64)


def _features(words: int):
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_key", pa.binary()),
                        ("bands", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, bands = [], [], []
            for text in batch.column(1):
                shingles = shingle_set(text.as_py() or b"", words)
                sizes.append(len(shingles))
                keys.append(xxhash.xxh3_128_digest(shingles) if len(shingles) else None)
                bands.append(band_keys(minima(shingles)) if len(shingles) else None)
            yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                                   pa.array(bands, pa.list_(pa.int64()))], schema=schema)
            release_unused()
    return run


def linked_sets(sets: list[np.ndarray], similarity: float) -> list[tuple[int, int]]:
    """Links that connect the sets just as all pairs at or over ``similarity`` would."""
    percent = round(similarity * 100)
    signatures = np.stack([minima(s).astype(np.uint8) for s in sets])
    sizes = np.array([len(s) for s in sets])
    _, ids = np.unique(np.concatenate(sets), return_inverse=True)
    parts = np.split(ids, np.cumsum(sizes)[:-1])
    mark = np.zeros(ids.max() + 1, bool)
    links, rest = [], np.arange(len(sets))
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            at = reached.pop()
            alike = (signatures[rest] == signatures[at]).mean(axis=1) >= similarity - SIGNATURE_MARGIN
            small, large = np.minimum(sizes[rest], sizes[at]), np.maximum(sizes[rest], sizes[at])
            near = np.flatnonzero(alike & (100 * small >= percent * large))
            mark[parts[at]] = True
            found = []
            for i in near:
                common = int(np.count_nonzero(mark[parts[rest[i]]]))
                if 100 * common >= percent * (sizes[at] + sizes[rest[i]] - common):
                    found.append(i)
                    links.append((at, rest[i]))
            mark[parts[at]] = False
            reached.extend(rest[found])
            rest = np.delete(rest, found)
    return links


def _links(similarity: float):
    def run(block: pd.DataFrame) -> pd.DataFrame:
        nodes = block["node"].to_numpy()
        links = linked_sets([np.frombuffer(s, np.uint64) for s in block["shingles"]], similarity)
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pd.DataFrame({"a": nodes[a], "b": nodes[b]})
    return run


def _sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t.as_py() or b"", words).tobytes() for t in batch.column("text")]
            yield pa.record_batch([batch.column("node"), batch.column("grp"), batch.column("blocks"),
                                   pa.array(sets, pa.binary())], names=["node", "grp", "blocks", "shingles"])
            release_unused()
    return run


def _confirmed(members: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) between the members of each group, confirmed on full sets.

    ``members``: node, grp, blocks (how many blocks the group is cut into), shingles.
    """
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    own = members.withColumn("block", block)
    search = _links(similarity)
    large = members.where("blocks > 1")
    if large.isEmpty():
        return stage(own.groupBy("grp", "block").applyInPandas(search, "a long, b long"), "set-links")
    hubs = (large.withColumn("nth", F.row_number().over(Window.partitionBy("grp").orderBy(F.xxhash64("node", F.lit(1)))))
                 .where(F.col("nth") <= HUBS).drop("nth")
                 .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
                 .where(F.col("block") != block))
    links = stage(own.union(hubs).groupBy("grp", "block").applyInPandas(search, "a long, b long"), "set-links")
    # Two nodes that are not connected yet can't both be in the main component, so only
    # the nodes outside it still have to meet the other blocks.
    found = (large.select("node", "grp", "blocks").join(components(links), "node", "left")
                  .withColumn("component", F.coalesce("component", "node")))
    sizes = found.groupBy("grp", "component").count()
    main = sizes.groupBy("grp").agg(F.max_by("component", F.struct("count", "component")).alias("main"))
    outside = stage(found.join(main, "grp").where("component <> main").select("node"), "outside")
    loose = large.join(outside.distinct(), "node").withColumn("block", block)
    every = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    pairs = (loose.withColumn("other", F.explode(every))
                  .union(large.withColumn("other", block).withColumn("block", F.explode(every))
                              .select(*loose.columns, "other")))
    met = pairs.groupBy("grp", "block", "other").applyInPandas(search, "a long, b long")
    return links.union(stage(met, "set-links"))


def near_duplicates(docs: DataFrame, similarity: float = 0.75, words: int = 5,
                    block_shingles: int = 2_000_000) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, component_id and kept.

    Documents are linked if their sets of ``words``-word shingles (ASCII letters in
    lower case) have a Jaccard similarity of ``similarity`` or more; component_id is
    the smallest doc_id reachable over links, and kept marks the document that has it.
    A text with fewer words is one shingle. Null, empty and blank texts have no
    shingles, link with nothing and stay. Rows that share a doc_id count as one
    document. A row without a doc_id joins the component of rows with the same shingles;
    if there are none, its component_id is null and it stays. Only doc_id and text are
    read, so any further columns may be present.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    rows = stage(texts.mapInArrow(_features(words), "doc_id long, n_shingles long, set_key binary, bands array<long>"),
                 "shingles")
    sets = stage(rows.where("set_key is not null and doc_id is not null").groupBy("set_key")
                     .agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands"),
                          F.first("n_shingles").alias("n_shingles")), "sets")
    banded = stage(sets.select("node", F.explode("bands").alias("band")), "bands")
    shared = stage(banded.groupBy("band").agg(F.min("node").alias("least"), F.max("node").alias("most"))
                         .where("least <> most").select("band", "least"), "shared-bands")
    stars = banded.join(shared, "band").select(F.col("node").alias("a"), F.col("least").alias("b"))
    groups = stage(components(stars).select("node", F.col("component").alias("grp")), "groups")
    sizes = (groups.join(sets, "node").groupBy("grp")
                   .agg(F.ceil(F.sum("n_shingles") / F.lit(block_shingles)).alias("blocks")))
    wanted = stage(groups.join(sizes, "grp").select("node", "grp", "blocks"), "wanted")
    keyed = texts.select(F.col("doc_id").alias("node"), "text")
    members = keyed.join(wanted, "node").select("node", "grp", "blocks", "text")
    members = stage(members.mapInArrow(_sets(words), "node long, grp long, blocks long, shingles binary")
                           .where("length(shingles) > 0").dropDuplicates(["node", "shingles"]), "members")
    found = components(_confirmed(members, similarity))
    named = stage(sets.join(found, "node", "left")
                      .select("set_key", F.coalesce("component", "node").alias("component_id")), "classes")
    out = rows.select("doc_id", "n_shingles", "set_key").join(named, "set_key", "left")
    component = F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id"),
                      F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept"))


def without_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each linked group, the smallest doc_id stays.

    Here every row is a document of its own, so of repeated rows one stays. Texts without
    words are never duplicates.
    """
    rows = stage(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-texts")
    found = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"), **options)
    linked = found.select(F.col("doc_id").alias("_row"), "component_id").join(rows.select("_row", "doc_id"), "_row")
    kept = linked.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"].alias("_row"))
    return rows.join(stage(kept.select("_row"), "kept-rows"), "_row").select(docs.columns)
