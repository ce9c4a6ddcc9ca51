"""Set-containment matching: which recipes contain every term of a request.

Joining requests with recipes on a shared term makes a row for every recipe that has it; a
common term such as 'salt' pairs nearly every request with most of the catalog. This
operator makes rows for results only:

1. it solves every distinct term set once (many photos share a set);
2. it deals recipes into blocks. A block is one row that says, for each term, which of its
   recipes have it, best rated first;
3. it holds every set against every block. Within a task, totals and best recipes come from
   bit sets, one per term, for many sets at once, and lists of matches from looking up the
   recipes with a set's rarest term in arrays, so the total and the best recipes need no row
   per match;
4. blocks of recipes and batches of sets are of bounded size, so memory stays the same
   and a common term is spread over all tasks.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions.text import ingredient_terms, ingredient_tokens
from larder.operators.grouping import rating_order, top_k_per_group
from larder.session import materialize

# Recipes are dealt into this many blocks at least, and into more when a block would get too large.
DEFAULT_SALT = 16
BLOCK_RECIPES = 250_000

# Sets are held against a block in batches of about this many.
MAX_SETS_PER_BATCH = 100_000

# Sets that go to a task in one row, on average; handing over a row costs more than searching for a set.
SETS_PER_ROW = 100

# 64-bit words of recipes that are compared at once; so many fit a core's cache.
WORDS_AT_ONCE = 65_536

# Matches that a task returns at once.
MATCHES_AT_ONCE = 500_000

_BLOCK = "part int, indexes array<long>, ratings array<int>, terms array<string>, ends array<long>, places binary"
_FOUND = "array<struct<index: bigint, rating: int, matched: int>>"
_NOWHERE = np.empty(0, np.uint32)

# Ship this module's code with its functions, so Python workers need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def recipe_terms(recipes: DataFrame, mode: str = "token", column: str = "ingredient") -> DataFrame:
    """(index, rating, terms): the distinct match terms of every recipe.

    mode 'token': lower-cased runs of letters and digits of every ingredient;
    mode 'exact': whole lower-cased ingredients.
    """
    terms = terms_expr(mode, column)
    return recipes.select("index", "rating", F.coalesce(terms, F.array().cast("array<string>"))
                          .alias("terms"))


def set_key(terms_col) -> F.Column:
    """A canonical text key of a term set: sorted distinct terms joined by U+0001."""
    return F.array_join(F.array_sort(F.array_distinct(terms_col)), "\u0001")


def _pack(recipes: pa.Table) -> pa.Table:
    """One row for a block of recipes: the recipes, best rated first, and the places of each term among them."""
    recipes = recipes.sort_by([("rating", "descending"), ("index", "ascending")]).combine_chunks()
    lists = pa.concat_arrays(recipes["terms"].chunks)
    words = lists.flatten().dictionary_encode()
    codes = words.indices.to_numpy(zero_copy_only=False)
    places = np.repeat(np.arange(len(lists), dtype=np.uint32), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    ends = np.cumsum(np.bincount(codes, minlength=len(words.dictionary)))
    return pa.table({"part": recipes["part"][:1], "indexes": [recipes["index"].to_numpy()],
                     "ratings": pa.array([recipes["rating"].to_pylist()], pa.list_(pa.int32())),
                     "terms": pa.array([words.dictionary.to_pylist()], pa.list_(pa.string())),
                     "ends": pa.array([ends], pa.list_(pa.int64())),
                     "places": [places[np.argsort(codes, kind="stable")].tobytes()]})


def _first_bits(words: np.ndarray, counts: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and position of the first ``k`` bits that are set in each row; ``counts`` has those of each word."""
    row, word = np.nonzero((counts > 0) & (np.cumsum(counts, axis=1, dtype=np.int32) - counts < k))
    bits = np.unpackbits(words[row, word].view(np.uint8), bitorder="little").reshape(-1, 64)
    at, bit = np.nonzero(bits)
    row, place = row[at], word[at] * 64 + bit
    first = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[first], place[first]


def _packed(has: np.ndarray) -> np.ndarray:
    """A bit per value, in 64-bit words."""
    return np.packbits(np.pad(has, (0, -len(has) % 64)), bitorder="little").view(np.uint64)


def _common_bits(bits: np.ndarray, codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For many sets at once, how many bits all rows of a set share, and set and position of the first ``k``.

    Set i has the rows ``codes[starts[i]:starts[i] + sizes[i]]`` of ``bits``.
    """
    totals, owners, places = np.zeros(len(starts), np.int64), [_NOWHERE], [_NOWHERE]
    longest_first = np.argsort(-sizes, kind="stable")
    step = max(1, WORDS_AT_ONCE // bits.shape[1])
    for begin in range(0, len(starts), step):
        some = longest_first[begin:begin + step]
        shared = bits[codes[starts[some]]]
        for j in range(1, sizes[some[0]]):
            longer = some[:np.count_nonzero(sizes[some] > j)]
            shared[:len(longer)] &= bits[codes[starts[longer] + j]]
        counts = np.bitwise_count(shared)
        totals[some] = counts.sum(axis=1, dtype=np.int64)
        # Mostly the best recipes stand in the first words; only where they don't, all words are gone through.
        early = counts[:, :64].sum(axis=1, dtype=np.int64) >= np.minimum(k, totals[some])
        for rows, width in ((np.flatnonzero(early & (totals[some] > 0)), 64), (np.flatnonzero(~early), bits.shape[1])):
            row, place = _first_bits(shared[rows, :width], counts[rows, :width], k)
            owners.append(some[rows[row]]), places.append(place)
    return totals, np.concatenate(owners), np.concatenate(places)


class RecipeBlock:
    """Recipes by place, best rated first, and the ascending places of each term."""

    def __init__(self, row: pa.StructScalar) -> None:
        self.indexes, self.ratings = row["indexes"].values, row["ratings"].values
        places = np.frombuffer(row["places"].as_py(), np.uint32)
        self.places = dict(zip(row["terms"].values.to_pylist(), np.split(places, row["ends"].values.to_numpy()[:-1])))
        self._common: dict[str, np.ndarray] = {}
        self._bits: dict[str, np.ndarray] = {}

    def having(self, term: str) -> np.ndarray:
        return self.places.get(term, _NOWHERE)

    def _has(self, term: str, at: np.ndarray) -> np.ndarray:
        """Whether the recipes at these places have a term that the block knows."""
        places = self.places[term]
        if len(places) * 32 < len(self.indexes):
            return places[np.minimum(np.searchsorted(places, at), len(places) - 1)] == at
        if term not in self._common:
            self._common[term] = np.zeros(len(self.indexes), bool)
            self._common[term][places] = True
        return self._common[term][at]

    def with_all(self, terms: list[str]) -> np.ndarray:
        """Places of the recipes that have every term."""
        rarest, *others = sorted(terms, key=lambda t: len(self.having(t)))
        found = self.having(rarest)
        for term in others:
            if not len(found):
                break
            found = found[self._has(term, found)]
        return found

    def _bits_of(self, term: str) -> np.ndarray:
        """One bit per recipe, set where it has the term, in 64-bit words."""
        if term not in self._bits:
            has = np.zeros(len(self.indexes), bool)
            has[self.having(term)] = True
            self._bits[term] = _packed(has)
        return self._bits[term]

    def best(self, sets: pa.ListArray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each set of terms how many recipes have them all, and set and place of the first ``k`` recipes.

        Many sets are compared at once, and 64 recipes. Sets with a rare term are compared over
        the recipes with that term only. Rare terms get no bits, so the bits of a block take no
        more than 32 times the memory of its places.
        """
        encoded, sizes = sets.flatten().dictionary_encode(), pc.list_value_length(sets).to_numpy(zero_copy_only=False)
        terms, codes = encoded.dictionary.to_pylist(), encoded.indices.to_numpy(zero_copy_only=False)
        starts = np.cumsum(sizes) - sizes
        # Terms by number of recipes, so that the least code of a set is its rarest term.
        having = np.array([len(self.having(t)) for t in terms])
        order = np.argsort(having, kind="stable")
        terms, having, codes = [terms[i] for i in order], having[order], np.argsort(order)[codes]
        rarest = np.minimum.reduceat(codes, starts)
        unknown, rare = np.searchsorted(having, 1), np.searchsorted(having * 256, len(self.indexes))
        totals, owners, places = np.zeros(len(sets), np.int64), [_NOWHERE], [_NOWHERE]

        def compare(which: np.ndarray, bits: np.ndarray, rows: np.ndarray, at: np.ndarray | None = None) -> None:
            totals[which], owner, place = _common_bits(bits, rows, starts[which], sizes[which], k)
            owners.append(which[owner]), places.append(place if at is None else at[place])
        common = np.flatnonzero(rarest >= rare)
        if len(common):
            compare(common, np.stack([self._bits_of(t) for t in terms[rare:]]), codes - rare)
        for code in range(unknown, rare):
            which = np.flatnonzero(rarest == code)
            if len(which):
                at = self.places[terms[code]]
                used = np.unique(np.concatenate([codes[starts[i]:starts[i] + sizes[i]] for i in which]))
                compare(which, np.stack([_packed(self._has(terms[c], at)) for c in used]), np.searchsorted(used, codes), at)
        owner, place = np.concatenate(owners).astype(np.int64), np.concatenate(places).astype(np.int64)
        by_set = np.argsort(owner, kind="stable")
        return totals, owner[by_set], place[by_set]

    def closest(self, terms: list[str], k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places of the ``k`` recipes that have the most of the terms, one at least, and how many they have."""
        matched = np.zeros(len(self.indexes), np.min_scalar_type(len(terms)))
        for term in terms:
            matched[self.having(term)] += 1
        found, most = _NOWHERE, int(matched.max())
        while most and len(found) < k:
            found = np.concatenate([found, np.flatnonzero(matched == most)[:k - len(found)]])
            most -= 1
        found = found.astype(np.int64)
        return found, matched[found]


@dataclass
class Found:
    """Sets with recipes in a block: row and total of each, and its recipes' places, ``lengths`` of them."""
    rows: np.ndarray
    totals: np.ndarray
    lengths: np.ndarray
    places: np.ndarray
    matched: np.ndarray  # terms of the set that the recipe has


Finder = Callable[[RecipeBlock, pa.ListArray], Iterator[Found]]


def _one_by_one(find: Callable[[RecipeBlock, list[str]], tuple[np.ndarray, np.ndarray]]) -> Finder:
    """A finder that looks for the recipes of one set after the other."""
    def find_all(block: RecipeBlock, sets: pa.ListArray) -> Iterator[Found]:
        rows, places, matched, held = [], [], [], 0
        for row, terms in enumerate(sets.to_pylist()):
            at, have = find(block, terms)
            if len(at):
                rows.append(row), places.append(at), matched.append(have)
                held += len(at)
            if rows and (held >= MATCHES_AT_ONCE or row == len(sets) - 1):
                lengths = np.array([len(p) for p in places])
                yield Found(np.array(rows), lengths, lengths, np.concatenate(places), np.concatenate(matched))
                rows, places, matched, held = [], [], [], 0
    return find_all


def _found_rows(block: RecipeBlock, sets: pa.StructArray, find: Finder, kind: pa.DataType) -> Iterator[pa.RecordBatch]:
    """Rows (set, total, found) for the sets that have recipes in the block."""
    for found in find(block, sets.field("terms")):
        at = pa.array(found.places)
        recipes = pa.StructArray.from_arrays([block.indexes.take(at), block.ratings.take(at), pa.array(found.matched.astype(np.int32))],
                                             fields=list(kind.value_type))
        ends = np.cumsum([0, *found.lengths]).astype(np.int32)
        yield pa.record_batch({"set": sets.take(pa.array(found.rows)), "total": pa.array(found.totals, pa.int64()),
                               "found": pa.ListArray.from_arrays(pa.array(ends), recipes, type=kind)})


def _search_blocks(sets: DataFrame, rterms: DataFrame, find: Finder, salt: int, max_sets: int) -> DataFrame:
    """(set, total, found) for every row of ``sets`` and block of recipes in which ``find`` finds any.

    ``set`` holds all columns of ``sets``, which is read twice.
    """
    blocks = max(salt, 1 + rterms.count() // BLOCK_RECIPES)
    count = sets.count()
    batches = 1 + count // max(1, max_sets)
    rows_per_batch = 1 + count // (batches * SETS_PER_ROW)

    def dealt(columns: list[str], n: int) -> F.Column:
        return F.pmod(F.xxhash64(*columns), F.lit(n)).cast("int")

    def every(n: int) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    packed = (rterms.select(dealt(["index"], blocks).alias("part"), "index", F.col("rating").cast("int").alias("rating"), "terms")
                    .groupBy("part").applyInArrow(_pack, _BLOCK))
    recipes = packed.select(every(batches).alias("batch"), "part", F.struct(*packed.columns[1:]).alias("recipes"))
    gathered = (sets.groupBy(dealt(sets.columns, batches * rows_per_batch).alias("row"))
                    .agg(F.collect_list(F.struct(*sets.columns)).alias("sets")))
    asked = gathered.select(F.pmod("row", F.lit(batches)).alias("batch"), every(blocks).alias("part"), "sets")
    # One partition for each pair of a batch and a block, whose recipes come first.
    rows = (recipes.unionByName(asked, allowMissingColumns=True).withColumn("pair", F.col("batch") * blocks + F.col("part"))
                   .repartitionById(batches * blocks, "pair").sortWithinPartitions(F.col("sets").isNotNull())
                   .select("recipes", "sets"))

    def search(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, kind = None, pa.list_(pa.struct({"index": pa.int64(), "rating": pa.int32(), "matched": pa.int32()}))
        for part in parts:
            given, wanted = part.column("recipes"), part.column("sets")
            if given[0].is_valid:
                block, wanted = RecipeBlock(given[0]), wanted.slice(1)
            if block:
                for row in range(0, len(wanted), 50):
                    yield from _found_rows(block, wanted.slice(row, 50).flatten(), find, kind)
    schema = T.StructType([T.StructField("set", sets.schema), T.StructField("total", T.LongType()),
                           T.StructField("found", T.DataType.fromDDL(_FOUND))])
    return rows.mapInArrow(search, schema)


@_one_by_one
def _all_matches(block: RecipeBlock, terms: list[str]) -> tuple[np.ndarray, np.ndarray]:
    at = block.with_all(terms)
    return at, np.full(len(at), len(terms))


def match_sets(sets: DataFrame, rterms: DataFrame, salt: int = DEFAULT_SALT,
               max_broadcast: int = MAX_SETS_PER_BATCH) -> DataFrame:
    """Recipes containing every term of each set.

    sets: (set_key, terms) with distinct, non-empty term arrays.
    rterms: output of ``recipe_terms``.
    salt, max_broadcast: least number of blocks of recipes, most sets sent to each at once.
    Returns (set_key, index, rating).
    """
    found = _search_blocks(sets, rterms, _all_matches, salt, max_broadcast)
    return found.select("set.set_key", F.explode("found").alias("r")).select("set_key", "r.index", "r.rating")


def match_members(sets: DataFrame, rterms: DataFrame, members: str) -> DataFrame:
    """Recipes (index, rating) containing every term of a set, for each of its members.

    ``members`` names an array of structs in ``sets``, whose fields come first in the result.
    A set may have several rows. Pairs are
    made where matches are found and go straight to the result, so that their number,
    which grows with members times recipes, takes no memory or disk.
    """
    found = _search_blocks(sets, rterms, _all_matches, DEFAULT_SALT, MAX_SETS_PER_BATCH)
    each = found.select(F.explode(f"set.{members}").alias("member"), "found").select("member.*", "found")
    return each.select(*each.columns[:-1], F.explode("found").alias("r")).select(*each.columns[:-1], "r.index", "r.rating")


def summarize_sets(sets: DataFrame, rterms: DataFrame, k: int = 5) -> tuple[DataFrame, DataFrame]:
    """(set_key, total) and (set_key, rank, index, rating): how many recipes contain every term of
    each set, and the ``k`` best rated of them. Sets without any are left out."""
    def best(block: RecipeBlock, terms: pa.ListArray) -> Iterator[Found]:
        totals, owner, places = block.best(terms, k)
        rows = np.flatnonzero(totals)
        if len(rows):
            sizes = pc.list_value_length(terms).to_numpy(zero_copy_only=False)
            yield Found(rows, totals[rows], np.bincount(owner, minlength=len(totals))[rows], places, sizes[owner])
    found = materialize(_search_blocks(sets, rterms, best, DEFAULT_SALT, MAX_SETS_PER_BATCH)
                        .select("set.set_key", "total", "found"))
    hits = found.select("set_key", F.explode("found").alias("r")).select("set_key", "r.index", "r.rating")
    return (found.groupBy("set_key").agg(F.sum("total").alias("total")),
            top_k_per_group(hits, ["set_key"], rating_order(), k).select("set_key", "rank", "index", "rating"))


def closest_to_sets(sets: DataFrame, rterms: DataFrame, k: int = 5, salt: int = DEFAULT_SALT,
                    max_broadcast: int = MAX_SETS_PER_BATCH) -> DataFrame:
    """The ``k`` recipes that have the most terms of each set.

    sets: (set_key, terms) with distinct, non-empty term arrays. Returns (set_key, rank,
    index, matched, missing), ordered by matched, then rating (unrated last), then index;
    recipes without any term of the set are left out. Each block of recipes returns its own
    ``k`` closest, of which the best stay.
    """
    def near(block: RecipeBlock, terms: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return block.closest(terms, k)
    sets = materialize(sets)
    found = (_search_blocks(sets, rterms, _one_by_one(near), salt, max_broadcast)
             .select("set.set_key", F.col("set.terms").alias("want"), F.explode("found").alias("r"))
             .select("set_key", "want", "r.*"))
    best = top_k_per_group(found, ["set_key"], [F.col("matched").desc(), *rating_order()], k)
    return (best.join(rterms.select("index", "terms"), "index")
                .select("set_key", "rank", "index", "matched", F.array_except("want", "terms").alias("missing")))


def terms_expr(mode: str, column: str = "ingredient") -> F.Column:
    """The distinct match terms of a recipe's ingredient list for a match mode."""
    if mode == "token":
        return ingredient_tokens(F.col(column))
    if mode == "exact":
        return ingredient_terms(F.col(column))
    raise ValueError(f"unknown match mode {mode!r}")


def match_all_terms(recipes: DataFrame, terms: list[str], mode: str = "token") -> DataFrame:
    """Recipes whose terms include every given term (no terms keeps every recipe).

    The terms are a handful of literals, so this is a filter on the recipe scan.
    """
    have = terms_expr(mode)
    cond = F.lit(True)
    for t in sorted(set(terms)):
        cond = cond & F.coalesce(F.array_contains(have, t), F.lit(False))
    return recipes.where(cond)
