"""The text and vector operators applied to whole tables: (spark, tables_dir) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import (article, bpe, filter_audit, infilling, language_model, minhash, mixing, neighbours, quality, repeats,
                        sharding, toxicity, warc)
from larder.tables import read_table


def default_ranks_path() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate component of every document, and whether it is the one to keep."""
    return minhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def document_token_digests(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Token counts and digests of every document; the rank file defaults to the one in TOKENIZER_DIR."""
    return bpe.token_digests(read_table(spark, tables_dir, "documents"), ranks_path or default_ranks_path())


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every document, with cutoffs proven on the labelled ones."""
    return quality.quality_verdicts(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixteen shards of equal row counts along source, language and size."""
    return sharding.document_shards(read_table(spark, tables_dir, "documents"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of 150 % of all words takes, by source weights."""
    return mixing.mixed_counts(read_table(spark, tables_dir, "documents"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from two thirds of the labelled ones."""
    return toxicity.toxicity_scores(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document without the 200-byte strings that occur more than once."""
    return repeats.repeat_digests(read_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return neighbours.nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to WARC archives, normalised and read back."""
    pages = read_table(spark, tables_dir, "pages")
    place = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    return warc.archived_pages(pages.select("page_id", "url", "html", place.alias("row")))


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document under a bigram model of four fifths of them."""
    return language_model.model_scores(read_table(spark, tables_dir, "documents"))


def filter_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five text filters removes per source, in every order they could run."""
    return filter_audit.document_audit(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return article.main_texts(read_table(spark, tables_dir, "pages"))


def document_infilling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document cut for fill-in-the-middle training, with digests of its output and of the text restored from it."""
    return infilling.infilling_digests(read_table(spark, tables_dir, "documents"))
