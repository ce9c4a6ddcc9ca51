"""Remove every byte covered by a long string that occurs more than once in the corpus.

Sorting all suffixes of a corpus would move every byte many times, and most suffixes
match nothing. So the suffixes are first dealt out by content:

1. Every 200-byte window names an anchor, the 64-byte string with the smallest hash
   inside it. Equal windows name equal anchors, so a window whose anchor occurs once is
   unique. That settles most of the text with one row per 70 bytes.
2. The windows around one anchor form a stretch of text. Stretches that occur more than
   once as a whole are repeats and need no further look.
3. What remains are stretches where a repeat begins, ends or was edited. They meet the
   other stretches of the same anchor in one bucket, whose suffix array is built by the
   difference-cover method; neighbours in it that agree in 200 bytes are repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.memory import release_unused
from larder.llm.staging import stage
from larder.llm.suffixes import repeated_starts
from larder.llm.words import scramble

LENGTH, GRAM = 200, 64
#: Bytes of stretches per bucket, and starts looked at together in one text.
BUCKET_BYTES, CHUNK = 400_000, 1 << 19
#: Different stretches of one anchor up to which its bucket is sorted as a whole.
MAX_STRETCHES = 5_000
#: An anchor with over a thousandth of all stretches is dealt to this many tasks.
SPREAD = 64

_PLACE = np.uint64(2 * CHUNK - 1)
_ODD = np.uint64(0x9E3779B97F4A7C15)


def stretches(data: bytes) -> Iterator[tuple[int, int, int]]:
    """(first window start, number of starts, anchor hash) for each run of windows with one anchor."""
    for begin in range(0, len(data) - LENGTH + 1, CHUNK):
        part = data[begin:begin + CHUNK + LENGTH - 1]
        hashes = np.ndarray(len(part) - 7, np.uint64, part, strides=(1,))
        for size in (8, 16, 32):
            hashes = scramble(hashes[:-size] * _ODD + hashes[size:])
        # The smallest hash of each window, with its place in the low bits.
        least = hashes & ~_PLACE | np.arange(len(hashes), dtype=np.uint64)
        width, span = LENGTH - GRAM + 1, 1
        while 2 * span <= width:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        if span < width:
            least = np.minimum(least[:span - width], least[width - span:])
        place = (least & _PLACE).astype(np.int64)
        first = np.flatnonzero(np.diff(place, prepend=-1))
        yield from zip((first + begin).tolist(), np.diff(first, append=len(place)).tolist(),
                       hashes[place[first]].view(np.int64).tolist())


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64())
    names = ("k1", "k2", "first", "starts", "anchor", "stretch")
    for batch in batches:
        columns: list[list[int]] = [[] for _ in names]
        for k1, k2, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
            for first, starts, anchor in stretches(text):
                row = (k1, k2, first, starts, anchor, _signed(xxhash.xxh3_64_intdigest(text[first:first + starts + LENGTH - 1])))
                for column, value in zip(columns, row):
                    column.append(value)
            if len(columns[0]) > 50_000:
                yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)
                columns = [[] for _ in names]
        yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)
        release_unused()


def _keys() -> tuple[Column, Column, Column]:
    """A text's two keys (equal texts share them) and its bytes."""
    data = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    return F.xxhash64(data).alias("k1"), (F.crc32(data) * 2**31 + F.octet_length(data)).alias("k2"), data.alias("data")


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of each wanted stretch."""
    for batch in batches:
        texts, wanted = batch.column("data"), batch.column("wanted")
        rows = [(k1, k2, w["first"], w["starts"], w["anchor"], w["copies"], data[w["first"]:w["first"] + w["starts"] + LENGTH - 1])
                for k1, k2, i in zip(batch.column("k1").to_pylist(), batch.column("k2").to_pylist(), range(len(batch)))
                for data in (texts[i].as_py(),) for w in wanted[i].as_py()]
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
        columns = list(zip(*rows)) or [()] * len(kinds)
        yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)],
                              names=["k1", "k2", "first", "starts", "anchor", "copies", "string"])
        del rows, columns
        release_unused()


_SPAN = "k1 long, k2 long, first long, last long"


def _sorted_bucket(bucket: pd.DataFrame) -> pd.DataFrame:
    """The repeated spans of a bucket's stretches."""
    out = []
    found = repeated_starts(bucket["string"].tolist(), LENGTH)
    for k1, k2, first, same in zip(bucket["k1"], bucket["k2"], bucket["first"], found):
        edges = np.flatnonzero(np.diff(same, prepend=False, append=False)).reshape(-1, 2)
        out += [(k1, k2, first + a, first + b - 1 + LENGTH) for a, b in edges]
    del found
    release_unused()
    return pd.DataFrame(out, columns=["k1", "k2", "first", "last"])


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per window of a stretch, with a 128-bit digest of its bytes."""
    for batch in batches:
        for i in range(len(batch)):
            string, first, starts = (batch.column(c)[i].as_py() for c in ("string", "first", "starts"))
            digests = [xxhash.xxh3_128_digest(string[j:j + LENGTH]) for j in range(starts)]
            yield pa.record_batch([pa.repeat(batch.column("k1")[i], starts), pa.repeat(batch.column("k2")[i], starts),
                                   pa.array(range(first, first + starts), pa.int64()), pa.array(digests, pa.binary())],
                                  names=["k1", "k2", "first", "window"])


def _of_shared_anchors(anchors: DataFrame) -> DataFrame:
    """The different rows of anchors that occur more than once, with their counts."""
    shared = stage(anchors.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "shared-anchors")
    frequent = F.col("n") > anchors.count() / 1000  # true of a thousand anchors at most, so their list can be broadcast
    parts = F.when(frequent, F.sequence(F.lit(0), F.lit(SPREAD - 1))).otherwise(F.array(F.lit(0)))
    spread = anchors.join(F.broadcast(shared.where(frequent).select("anchor", "n")), "anchor", "left")
    part = F.when(F.col("n").isNull(), 0).otherwise(F.pmod(F.xxhash64("k1", "first"), F.lit(SPREAD)).cast("int"))
    # Rows of equal texts are counted, not kept apart.
    return (spread.withColumn("part", part).drop("n").join(shared.select("anchor", F.explode(parts).alias("part")), ["anchor", "part"])
                  .groupBy(*anchors.columns, "part").count().drop("part"))


def _runs(spans: DataFrame) -> DataFrame:
    """(k1, k2, spans) per text: the maximal runs that its spans cover, in order.

    Spans are merged as a sorted stream, since a long run of one character has a span per byte.
    """
    in_order = Window.partitionBy("k1", "k2").orderBy("first", "last")
    reach = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = spans.withColumn("begins", F.when(F.col("first") <= reach, 0).otherwise(1))
    numbered = begins.withColumn("run", F.sum("begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return (numbered.groupBy("k1", "k2", "run").agg(F.min("first").alias("first"), F.max("last").alias("last"))
                    .groupBy("k1", "k2").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("spans")))


def repeated_spans(docs: DataFrame, max_stretches: int = MAX_STRETCHES) -> DataFrame:
    """(k1, k2, spans) per text with repeats: its keys and the maximal byte ranges (first, last) that repeat.

    ``docs`` has k1, k2 and data.
    """
    anchors = stage(docs.where(F.octet_length("data") >= LENGTH)
                        .mapInArrow(_anchors, "k1 long, k2 long, first long, starts int, anchor long, stretch long"), "anchors")
    rows = stage(_of_shared_anchors(anchors), "shared-stretches")
    kinds = stage(rows.groupBy("anchor", "stretch").agg(F.sum("count").alias("copies"),
                                                        F.min(F.struct("k1", "k2", "first", "starts")).alias("at")), "stretches")
    whole = (rows.join(kinds.where("copies > 1").select("anchor", "stretch"), ["anchor", "stretch"])
                 .select("k1", "k2", "first", (F.col("first") + F.col("starts") - 1 + LENGTH).alias("last")))
    open_ = stage(kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"), F.min("copies").alias("least"))
                       .where("kinds > 1 and least = 1").select("anchor", "kinds"), "open-anchors")
    wanted = (kinds.join(open_.select("anchor"), "anchor").select("at.*", "anchor", "copies").groupBy("k1", "k2")
                   .agg(F.collect_list(F.struct("first", "starts", "anchor", "copies")).alias("wanted")))
    texts = docs.join(stage(wanted, "wanted"), ["k1", "k2"])
    strings = stage(texts.mapInArrow(_cut_out, "k1 long, k2 long, first long, starts int, anchor long, copies long, string binary")
                         .dropDuplicates(["k1", "k2", "first"]).join(open_, "anchor"), "strings")
    size = strings.agg(F.coalesce(F.sum(F.octet_length("string")), F.lit(0))).first()[0]
    bucket = F.pmod(F.xxhash64("anchor"), F.lit(size // BUCKET_BYTES + 1))
    few = strings.where(F.col("kinds") <= max_stretches).withColumn("bucket", bucket)
    found = few.groupBy("bucket").applyInPandas(_sorted_bucket, _SPAN)
    # An anchor with very many stretches would fill one task; its windows are dealt out one by one.
    many = (strings.where(F.col("kinds") > max_stretches).select("k1", "k2", "first", "starts", "string")
                   .mapInArrow(_windows, "k1 long, k2 long, first long, window binary"))
    twice = many.groupBy("window").count().where("count > 1").select("window")
    dealt = many.join(twice, "window").select("k1", "k2", "first", (F.col("first") + LENGTH).alias("last"))
    return stage(_runs(whole.union(found).union(dealt)), "spans")


def without(data: bytes, runs: list[dict]) -> bytes:
    edges = [0, *(edge for run in runs for edge in (run["first"], run["last"])), len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))


def repeat_digests(docs: DataFrame, **options) -> DataFrame:
    """Per document: n_bytes, n_removed, n_spans (maximal removed runs) and the SHA-256 of what stays.

    Null and empty texts have no bytes and lose none. Equal texts of 200 bytes or more
    are repeats of each other and go as a whole.
    """
    keyed = docs.select("doc_id", *_keys())
    joined = keyed.join(repeated_spans(keyed.drop("doc_id"), **options), ["k1", "k2"], "left").select("doc_id", "data", "spans")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i in range(len(batch)):
                data, runs = batch.column(1)[i].as_py(), batch.column(2)[i].as_py() or []
                rows.append((len(data), sum(r["last"] - r["first"] for r in runs), len(runs), hashlib.sha256(without(data, runs)).hexdigest()))
            columns = list(zip(*rows)) or [()] * 4
            yield pa.record_batch([batch.column(0), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.string())],
                                  names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])
            release_unused()
    return joined.mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def without_repeats(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with the repeats cut from text; an n_chars column follows the new text.

    A cut inside a character drops that character. A text that is nothing but repeats
    becomes empty, a null one stays null.
    """
    keyed = docs.select(*_keys())
    k1, k2, _ = _keys()
    columns = docs.withColumns({"_k1": k1, "_k2": k2})
    spans = repeated_spans(keyed, **options).select(F.col("k1").alias("_k1"), F.col("k2").alias("_k2"), F.col("spans").alias("_spans"))
    joined = columns.join(spans, ["_k1", "_k2"], "left").select(*docs.columns, "_spans")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = [text if spans is None else without(text.encode(), spans).decode("utf-8", "ignore")
                     for text, spans in zip(batch.column(at).to_pylist(), batch.column("_spans").to_pylist())]
            yield batch.set_column(at, "text", pa.array(texts, pa.string())).drop_columns(["_spans"])
            del texts
            release_unused()
    out = joined.mapInArrow(run, docs.schema)
    return out.withColumn("n_chars", F.length("text").cast(dict(docs.dtypes)["n_chars"])) if "n_chars" in docs.columns else out
