"""Fill-in-the-middle training texts: a document cut in three and put together anew.

A model learns to fill gaps from texts whose middle stands last: prefix, suffix, middle
('psm') or suffix, prefix, middle ('spm'), each behind its marker. Documents are cut into
pieces of whole tokens, keyed by document and place in the output. One shuffle brings a
document's pieces together in output order, and they stream through the task, so no text
is ever held whole after it has been cut. Sorted again by their old places, the same
pieces give the original back.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Tokens in one piece of text.
PIECE_TOKENS = 16_384

_KEY = ["doc_id", "text_hash", "n_chars"]
_PIECES = "doc_id long, text_hash long, n_chars long, n long, form string, prefix_chars long, middle_chars long, place int, piece string"


def token_starts(text: str) -> np.ndarray:
    """Where tokens start: a run of ASCII letters is one token, every other character its own."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    lower = points | 32
    letter = (lower >= 97) & (lower <= 122)
    return np.flatnonzero(~(letter & np.concatenate([[False], letter[:-1]])))


def cut(doc_id: int | None, text: str, seed: int = 1) -> tuple[int, str, list[int]]:
    """(number of tokens, form, places of all cuts between tokens, as [0, prefix end, middle end, length]).

    Everything random is drawn from the seed and the document's id, so reruns agree. One
    text in ten stays as it is, as do empty texts and those that hold a marker.
    """
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    edges = np.append(token_starts(text), len(text))
    n = len(edges) - 1
    if not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or h3 % 100 >= 90:
        return n, "plain", [0, len(text), len(text), len(text)]
    first, last = sorted((h1 % (n + 1), h2 % (n + 1)))
    return n, "spm" if h4 % 100 < 20 else "psm", [0, int(edges[first]), int(edges[last]), len(text)]


def output_pieces(text: str, form: str, cuts: list[int]) -> Iterator[str]:
    """The output in order, markers as pieces of their own. A plain text has at least one piece."""
    parts = dict(zip((PREFIX, MIDDLE, SUFFIX), zip(cuts, cuts[1:])))
    order = {"plain": (PREFIX,), "psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}[form]
    for mark in order:
        if form != "plain":
            yield mark
        first, last = parts[mark]
        part = text[first:last]
        inner = token_starts(part)[PIECE_TOKENS::PIECE_TOKENS].tolist() if len(part) > PIECE_TOKENS else []
        for a, b in zip([0, *inner], [*inner, len(part)]):
            if a < b or form == "plain":
                yield part[a:b]


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([pa.array(column, field.type) for column, field in zip(list(zip(*rows)) or [()] * len(schema), schema)], schema=schema)


_TYPES = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}


def _arrow(schema: str) -> pa.Schema:
    return pa.schema([(name, _TYPES[kind]) for name, kind in (field.split() for field in schema.split(", "))])


def _batched(rows: Iterator[tuple], schema: str, chars: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of a bounded number of characters."""
    kept, size, arrow = [], 0, _arrow(schema)
    for row in rows:
        kept.append(row)
        size += 100 + sum(len(v) for v in row if isinstance(v, str))
        if size > chars:
            yield _batch(kept, arrow)
            kept, size = [], 0
    yield _batch(kept, arrow)


def pieces(docs: DataFrame, seed: int = 1) -> DataFrame:
    """Every document's output in pieces, with the measures of its cut in each of them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                for i in range(len(batch)):
                    doc_id, text_hash, text = (column[i].as_py() for column in batch.columns)
                    n, form, cuts = cut(doc_id, text, seed)
                    sizes = (None, None) if form == "plain" else (cuts[1], cuts[2] - cuts[1])
                    for place, piece in enumerate(output_pieces(text, form, cuts)):
                        yield doc_id, text_hash, len(text), n, form, *sizes, place, piece
        yield from _batched(rows(), _PIECES)

    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long"), F.xxhash64(text).alias("text_hash"), text.alias("text")).mapInArrow(run, _PIECES)


def _marked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, bool, tuple]]:
    """Sorted pieces as (first of its document, equal to the one before, row).

    Repeated documents have equal keys, so their pieces stand side by side, one for each copy.
    """
    key, place = None, None
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            fresh = row[:3] != key
            repeated = not fresh and row[7] == place
            key, place = row[:3], row[7]
            yield fresh, repeated, row


_RESTORABLE = f"{_PIECES}, copies long, output_sha256 string"


def _hash_outputs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces in output order become pieces with their places in the restored text.

    The markers met on the way say which part a piece belongs to. A last row per document
    has the output's digest.
    """
    order = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}

    def rows() -> Iterator[tuple]:
        head, digest, copies, part = None, None, 0, 0
        for fresh, repeated, row in _marked(batches):
            form, place, piece = row[4], row[7], row[8]
            if fresh:
                if head:
                    yield *head, -1, None, copies, digest.hexdigest()
                head, digest, copies, part = row[:7], hashlib.sha256(), 0, 0
            copies += place == 0
            if repeated:
                continue
            digest.update(piece.encode("utf-8", "surrogatepass"))
            if form != "plain" and piece in order:
                part = order[piece]
            else:
                yield *head, (part << 29) + place, piece, None, None
        if head:
            yield *head, -1, None, copies, digest.hexdigest()
    yield from _batched(rows(), _RESTORABLE)


_DIGESTS = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string"


def _hash_restored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document and copy, from pieces in the order of the original text."""
    def rows() -> Iterator[tuple]:
        result, copies, digest = None, 0, None
        for fresh, _, row in _marked(batches):
            if fresh:  # the row with the output's digest stands first
                for _ in range(copies):
                    yield *result, digest.hexdigest()
                result, copies, digest = (row[0], *row[3:7], row[10]), row[9], hashlib.sha256()
            else:
                digest.update(row[8].encode("utf-8", "surrogatepass"))
        for _ in range(copies):
            yield *result, digest.hexdigest()
    yield from _batched(rows(), _DIGESTS)


def infilling_digests(docs: DataFrame, seed: int = 1) -> DataFrame:
    """Per document the form and measures of its cut, and the SHA-256 of its output and of the text restored from it.

    Null texts are empty; empty texts and those with a marker stay plain, with null
    prefix_chars and middle_chars. Repeated rows give a row each, and a null doc_id is one
    more id. An empty table gives no rows. Other columns are ignored.
    """
    dealt = pieces(docs, seed).repartition(*_KEY)
    written = dealt.sortWithinPartitions(*_KEY, "place").mapInArrow(_hash_outputs, _RESTORABLE)
    return written.sortWithinPartitions(*_KEY, "place").mapInArrow(_hash_restored, _DIGESTS)


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple]:
        head, parts, copies = None, [], 0
        for fresh, repeated, row in _marked(batches):
            if fresh:
                for _ in range(copies):
                    yield *head, "".join(parts)
                head, parts, copies = (row[0], row[4]), [], 0
            copies += row[7] == 0
            if not repeated:
                parts.append(row[8])
        for _ in range(copies):
            yield *head, "".join(parts)
    yield from _batched(rows(), "doc_id long, form string, output string")


def infilling_texts(docs: DataFrame, seed: int = 1) -> DataFrame:
    """(doc_id, form, output): the training texts themselves. Odd rows are treated as for the digests."""
    return (pieces(docs, seed).repartition(*_KEY).sortWithinPartitions(*_KEY, "place")
            .mapInArrow(_joined, "doc_id long, form string, output string"))
