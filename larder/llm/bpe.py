"""Byte-level BPE encoding and decoding with a bitmap-indexed rank queue.

A pre-token's mergeable pairs wait in one bucket per merge rank. A three-level bitmap
marks the buckets that hold anything, so finding the lowest rank takes three
find-first-set steps whatever the vocabulary size. Pairs point at positions of a linked
list of parts; an entry whose pair has changed since is skipped when it comes up. A
pre-token of n bytes thus takes O(n log n) steps, also when it is a whole document
without white space. Short pre-tokens share one queue, whose buckets then hold arrays.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, IntegerType, StructField, StructType

from larder.llm.memory import release_unused

#: How the rank files' texts are split before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPLIT = regex.compile(SPLIT_PATTERN)

#: Pre-tokens that a Python worker remembers, the longest (bytes) merged side by side, and
#: characters of text split at a time.
REMEMBERED, SHORT, GROUP = 250_000, 64, 4_000_000


class Merger:
    """Token ids of pre-tokens, remembered so that those seen before cost one lookup.

    A queue's buckets are found through ``words``, 256 bits each and one per rank, and
    ``top``, which has a bit per word that isn't 0. Every queue ends empty and is reused.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.known: dict[str, bytes] = {}
        self.size = max(ranks.values()) + 2
        self.buckets: list[list] = [[] for _ in range(self.size)]
        self.words = [0] * (self.size // 256 + 1)
        self.bits = [1 << i for i in range(max(256, len(self.words)))]
        self.single = np.array([ranks[bytes([i])] for i in range(256)] + [self.size - 1], np.int64)
        pairs = sorted((left * self.size + right, rank) for token, rank in ranks.items() for i in range(1, len(token))
                       if (left := ranks.get(token[:i])) is not None and (right := ranks.get(token[i:])) is not None)
        self.pairs, self.merged = np.array(pairs or [(-1, -1)], np.int64).T.copy()

    def learn(self, pieces: set[str]) -> None:
        """Remember the ids of all ``pieces`` (as int32 bytes)."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = [p for p in pieces if p not in self.known]
        data = [p.encode("utf-8") for p in new]
        short = []
        for i, piece in enumerate(data):
            whole = self.ranks.get(piece)
            if whole is None and len(piece) <= SHORT:
                short.append(i)
            else:
                self.known[new[i]] = np.array([whole] if whole is not None else self.merge(piece), np.int32).tobytes()
        for begin in range(0, len(short), 50_000):
            part = short[begin:begin + 50_000]
            self.known.update(zip([new[i] for i in part], self.merge_many([data[i] for i in part])))

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.merged[at], -1)

    def merge_many(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of many short pre-tokens, merged side by side through one queue.

        At every step each pre-token that has the lowest rank merges its leftmost such
        pair, so none is treated otherwise than alone.
        """
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        owner = np.repeat(np.arange(len(pieces)), sizes + 1)
        token = np.full(len(owner) + 1, self.size - 1)  # a slot that merges with nothing follows each
        ends = np.cumsum(sizes + 1) - 1
        inside = np.ones(len(owner), bool)
        inside[ends] = False
        token[:-1][inside] = self.single[np.frombuffer(b"".join(pieces), np.uint8)]
        after, before = np.arange(1, len(token) + 1), np.arange(-1, len(token) - 1)
        current = np.full(len(token), -1)
        buckets, words, bits, top = self.buckets, self.words, self.bits, 0
        offered = np.arange(len(owner))
        while True:
            found = self._pair_ranks(token[offered], token[after[offered]])
            current[offered] = found
            able = found >= 0
            offered, found = offered[able], found[able]
            order = np.argsort(found, kind="stable")
            offered, found = offered[order], found[order]
            cuts = np.flatnonzero(found[1:] != found[:-1]) + 1
            edges = [0, *cuts.tolist(), len(found)]
            for rank, a, b in zip(found[edges[:-1]].tolist() if len(found) else (), edges, edges[1:]):
                if not buckets[rank]:
                    words[rank >> 8] |= bits[rank & 255]
                    top |= bits[rank >> 8]
                buckets[rank].append(offered[a:b])
            if not top:
                break
            word = (top & -top).bit_length() - 1
            lowest = words[word]
            rank = word << 8 | (lowest & -lowest).bit_length() - 1
            at = buckets[rank][0] if len(buckets[rank]) == 1 else np.unique(np.concatenate(buckets[rank]))
            at = at[current[at] == rank]  # the others' pairs have changed since
            first = np.ones(len(at), bool)
            first[1:] = owner[at[1:]] != owner[at[:-1]]
            buckets[rank] = [] if first.all() else [at[~first]]
            if not buckets[rank]:
                words[word] = lowest & (lowest - 1)
                if not words[word]:
                    top &= top - 1
            at = at[first]
            right = after[at]
            token[at], token[right], current[right] = rank, -1, -1
            after[at] = after[right]
            before[after[at]] = at
            offered = np.concatenate([at, before[at][before[at] >= 0]])
        kept = np.flatnonzero(inside & (token[:-1] >= 0))
        ids = token[kept].astype(np.int32).tobytes()
        edges = (4 * np.searchsorted(kept, np.append(0, ends))).tolist()
        return [ids[a:b] for a, b in zip(edges, edges[1:])]

    def merge(self, piece: bytes) -> list[int]:
        """The ids of one pre-token: merge the lowest rank first, the leftmost pair within it."""
        rank_of, buckets, words, bits, top = self.ranks.get, self.buckets, self.words, self.bits, 0
        whole = rank_of(piece)
        if whole is not None:
            return [whole]
        n = len(piece)
        end = list(range(1, n + 1))  # the part that starts at i ends before end[i]
        before = list(range(-1, n - 1))
        current = [-1] * n  # the rank of the pair that starts at i; -1: none can merge
        ids = [rank_of(piece[i:i + 1]) for i in range(n)]
        offered = range(n - 1)
        while True:
            for i in offered:
                right = end[i]
                rank = rank_of(piece[i:end[right]]) if right < n else None
                if rank is None:
                    current[i] = -1
                    continue
                current[i] = rank
                bucket = buckets[rank]
                if bucket:
                    heappush(bucket, i)
                else:
                    bucket.append(i)
                    words[rank >> 8] |= bits[rank & 255]
                    top |= bits[rank >> 8]
            offered = ()
            while top:
                word = (top & -top).bit_length() - 1
                lowest = words[word]
                rank = word << 8 | (lowest & -lowest).bit_length() - 1
                bucket = buckets[rank]
                if len(bucket) > 1:
                    i = heappop(bucket)
                else:
                    i = bucket.pop()
                    words[word] = lowest = lowest & (lowest - 1)
                    if not lowest:
                        top &= top - 1
                if current[i] == rank:  # else the pair has changed since
                    right = end[i]
                    current[right] = -1
                    ids[right] = -1
                    ids[i] = rank
                    end[i] = after = end[right]
                    if after < n:
                        before[after] = i
                    offered = (i, before[i]) if i else (i,)
                    break
            if not offered:
                return [x for x in ids if x >= 0]


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes to rank, from a file of base64 tokens and ranks."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


def _rank_file(spark: SparkSession, path: str):
    """The rank file's content as a broadcast variable (under 1 MB for 50,000 tokens)."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


@lru_cache(maxsize=2)
def _vocabulary(content: bytes) -> tuple[Merger, pa.Array]:
    ranks = parse_ranks(content)
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return Merger(ranks), pa.array(tokens, pa.binary())


def encode_texts(texts: list[str | None], merger: Merger) -> list[np.ndarray]:
    """Token ids of whole texts; new pre-tokens of about GROUP characters are merged together."""
    out, group, size = [], [], 0
    for i, text in enumerate(texts):
        group.append(_SPLIT.findall(text or ""))
        size += len(text or "")
        if size >= GROUP or i == len(texts) - 1:
            merger.learn({piece for pieces in group for piece in pieces})
            out += [np.frombuffer(b"".join(map(merger.known.__getitem__, pieces)), np.int32) for pieces in group]
            group, size = [], 0
    return out


def _lists(lengths: np.ndarray, values: pa.Array) -> pa.ListArray:
    """``values`` cut into lists of the given lengths."""
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), values)


def _map_column(df: DataFrame, column: str, out: str, sql_kind: DataType, convert) -> DataFrame:
    """Add ``out``, made by ``convert`` from each batch of ``column``, replacing a column of that name."""
    kept = df.drop(out)
    source = kept.withColumn(out, df[column])
    schema = StructType([*kept.schema.fields, StructField(out, sql_kind)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                columns = part.columns
                yield pa.record_batch([*columns[:-1], convert(columns[-1])], names=part.schema.names)
            release_unused()
    return source.mapInArrow(run, schema)


def encode(docs: DataFrame, ranks_path: str, column: str = "text", out: str = "token_ids") -> DataFrame:
    """Add the token ids (array of int) of each text; a null text counts as empty.

    An existing column named ``out`` is replaced; all others stay.
    """
    content = _rank_file(docs.sparkSession, ranks_path)

    def convert(texts: pa.Array) -> pa.Array:
        merger, _ = _vocabulary(content.value)
        ids = encode_texts(texts.to_pylist(), merger)
        return _lists(np.fromiter(map(len, ids), np.int64, len(ids)), pa.array(np.concatenate(ids)))
    return _map_column(docs, column, out, ArrayType(IntegerType()), convert)


def decode(docs: DataFrame, ranks_path: str, column: str = "token_ids", out: str = "decoded") -> DataFrame:
    """Add the bytes that each row's token ids stand for; null ids decode to no bytes."""
    content = _rank_file(docs.sparkSession, ranks_path)

    def convert(ids: pa.Array) -> pa.Array:
        _, tokens = _vocabulary(content.value)
        lengths = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
        return pc.binary_join(_lists(lengths, tokens.take(ids.flatten())), pa.scalar(b"", pa.binary()))
    return _map_column(docs, column, out, BinaryType(), convert)


def token_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Per document: the number of tokens and SHA-256 digests of the ids and the decoded bytes."""
    coded = decode(encode(docs.select("doc_id", "text"), ranks_path).drop("text"), ranks_path)
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
