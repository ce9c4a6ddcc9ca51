"""The main text of web pages, by wrappers learnt from the pages of each host.

Pages of one host come from few templates. Their element trees are aligned by simple tree
matching into one tree per host, so that the same place in the layout is the same slot on
every page. Text that most pages of the host share in a slot belongs to the template; a
slot filled with links is a menu; what varies is content. Elements that say what they are,
such as nav, footer or a class 'comments', are left out from the start.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.dom import candidates, merge, read_page, slots, tree, written
from larder.llm.memory import release_unused
from larder.llm.staging import stage

#: Share of a host's different pages that have a text in its slot, for it to be template, and the least number of them.
TEMPLATE_SHARE, TEMPLATE_PAGES = 0.5, 5
#: Share of characters inside links from which a slot outside any article element is a menu.
MENU_SHARE = 0.8
#: Trees that one task merges at a time.
TREES = 64

_candidates = lru_cache(4096)(candidates)
_BLOCK = pa.struct([("node", pa.int32()), ("hash", pa.int64()), ("chars", pa.int32()), ("linked", pa.int32()), ("text", pa.string())])
_BLOCKS = "skeleton string, leading long, blocks array<struct<node int, hash long, chars int, linked int, text string>>"


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each page's skeleton and the blocks that may be content; leading is the hash of the longest one."""
    for batch in batches:
        for first in range(0, len(batch), 500):
            part = batch.slice(first, 500)
            columns: list[list] = [[], [], []]
            for text in part.column("html").to_pylist():
                skeleton, *found = read_page(text or "")
                may = _candidates(skeleton)
                blocks = [(node, xxhash.xxh3_64_intdigest(block.encode("utf-8", "surrogatepass")) - 2**63, len(block),
                           0 if may[node][1] else linked, block) for node, block, linked in zip(*found) if may[node][0]]
                for column, value in zip(columns, (skeleton, max(blocks, key=lambda b: b[2], default=(0, 0))[1],
                                                   [dict(zip(("node", "hash", "chars", "linked", "text"), b)) for b in blocks])):
                    column.append(value)
            yield pa.record_batch([part.column("page_id"), part.column("url"), part.column("host"), pa.array(columns[0], pa.string()),
                                   pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.list_(_BLOCK))],
                                  names=["page_id", "url", "host", "skeleton", "leading", "blocks"])
        release_unused()


def _merged(group: pd.DataFrame) -> pd.DataFrame:
    """One tree that holds all of the group's."""
    skeletons = sorted(group["tree"])
    template = tree(skeletons[0])
    for skeleton in skeletons[1:]:
        merge(template, tree(skeleton))
    return pd.DataFrame({"host": group["host"].iloc[:1], "tree": [written(template)]})


def host_templates(skeletons: DataFrame) -> DataFrame:
    """(host, tree): the aligned tree of each host's skeletons (host, skeleton).

    Trees are merged some at a time until each host has one, so a host with very many
    layouts is spread over tasks.
    """
    trees = stage(skeletons.select("host", F.col("skeleton").alias("tree")).distinct(), "page-trees")
    while True:
        counts = trees.groupBy("host").agg(F.count(F.lit(1)).alias("n"))
        most = counts.agg(F.max("n")).first()[0] or 0
        if most <= 1:
            return trees
        batch = F.pmod(F.xxhash64("tree"), F.ceil(F.col("n") / TREES)).alias("batch")
        trees = stage(trees.join(counts, "host").select("host", "tree", batch).groupBy("host", "batch")
                           .applyInPandas(_merged, "host string, tree string"), "page-trees")


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [list(slots(tree(whole), tree(skeleton)).items())
                 for whole, skeleton in zip(batch.column("tree").to_pylist(), batch.column("skeleton").to_pylist())]
        yield pa.record_batch([batch.column("host"), batch.column("skeleton"), pa.array(found, pa.map_(pa.int32(), pa.int32()))],
                              names=["host", "skeleton", "slots"])


def main_texts(pages: DataFrame) -> DataFrame:
    """Per page: page_id, url, text (the article's blocks in page order, joined by spaces) and n_chars.

    Null and empty pages, and those without an article, have an empty text. A host's
    template text is recognised once enough of its pages differ; copies and near copies,
    which share their longest block, count once. Pages without a url form a host of their
    own. Repeated rows give a row each, an empty table none. Other columns are ignored.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), "^[^/?#]*//([^/?#]*)", 1)).alias("host")
    parsed = stage(pages.select("page_id", "url", host, "html")
                        .mapInArrow(_read, f"page_id {dict(pages.dtypes)['page_id']}, url string, host string, {_BLOCKS}"), "page-blocks")
    skeletons = stage(parsed.select("host", "skeleton").distinct(), "page-skeletons")
    places = stage(skeletons.join(host_templates(skeletons), "host")
                            .mapInArrow(_places, "host string, skeleton string, slots map<int, int>"), "page-slots")

    # One page stands for all with its longest block.
    measures = F.transform("blocks", lambda b: F.struct(b["node"], b["hash"], b["chars"], b["linked"])).cast(
        "array<struct<node int, hash long, chars int, linked int>>")
    different = parsed.groupBy("host", "leading").agg(F.min(F.struct("skeleton", measures.alias("blocks"))).alias("page"))
    filled = (different.select("host", "page.*").join(places, ["host", "skeleton"])
                       .select("host", F.explode(F.array_distinct(F.transform("blocks", lambda b: F.struct(
                           F.element_at("slots", b["node"]).alias("slot"), b["hash"].alias("hash"), b["chars"].alias("chars"),
                           b["linked"].alias("linked"))))).alias("b")).select("host", "b.*"))
    texts = stage(filled.groupBy("host", "slot", "hash").agg(F.count(F.lit(1)).alias("n"), F.sum("chars").alias("chars"),
                                                             F.sum("linked").alias("linked")), "slot-texts")
    total = different.groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    shared = (texts.where(F.col("n") >= TEMPLATE_PAGES).join(total, "host")
                   .where(F.col("n") >= TEMPLATE_SHARE * F.col("pages")).select("host", "slot", "hash"))
    menus = (texts.groupBy("host", "slot").agg(F.sum("chars").alias("chars"), F.sum("linked").alias("linked"))
                  .where(F.col("linked") >= MENU_SHARE * F.col("chars")).select("host", "slot", F.lit(None).cast("long").alias("hash")))
    left_out = (places.select("host", "skeleton", F.explode("slots").alias("node", "slot")).join(shared.union(menus), ["host", "slot"])
                      .groupBy("host", "skeleton").agg(F.collect_set(F.when(F.col("hash").isNull(), F.col("node"))).alias("menus"),
                                                       F.collect_set(F.when(F.col("hash").isNotNull(), F.struct("node", "hash"))).alias("shared")))
    kept = F.filter("blocks", lambda b: ~F.coalesce(F.array_contains("menus", b["node"]), F.lit(False))
                    & ~F.coalesce(F.array_contains("shared", F.struct(b["node"].alias("node"), b["hash"].alias("hash"))), F.lit(False)))
    text = F.array_join(F.transform(kept, lambda b: b["text"]), " ")
    return (parsed.join(stage(left_out, "page-wrappers"), ["host", "skeleton"], "left")
                  .select("page_id", "url", text.alias("text"), F.length(text).cast("long").alias("n_chars")))
