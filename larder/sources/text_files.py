"""Plain-text inputs: the ragged ingredient file, the comma-separated vocabulary
file, and listings of a data location.

All three are file scans: Spark splits the files across tasks, and nothing is read
through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.numbering import number_in_file_order
from larder.sources.tables import file_system

_NESTED = "mapreduce.input.fileinputformat.input.dir.recursive"


def read_ingredient_file(spark: SparkSession, path: str) -> DataFrame:
    """(row_no, line): every line of the ingredient text file(s) at ``path`` with its
    gap-free 0-based position in file order (files by name, then line order).

    The result has the shape of the ``ingredient_lines`` table, so the catalog plans
    take either. Positions are computed per file split, not in one task.
    """
    text = spark.read.option("recursiveFileLookup", True).text(path)
    numbered = number_in_file_order(text.withColumnRenamed("value", "line"), name="row_no")
    return numbered.select("row_no", "line")


def read_vocabulary_file(spark: SparkSession, path: str) -> DataFrame:
    """(piece): the vocabulary file split on commas only, pieces kept verbatim.

    A newline is not a separator, so a piece may hold one; the empty piece after a
    trailing comma is not produced by the reader.
    """
    return spark.read.option("lineSep", ",").text(path).select(F.col("value").alias("piece"))


def list_files(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """(path, length, modification_time): the objects under ``path``, recursively.

    Only file metadata is selected, so the binary-file source never opens the files.
    Zero-length objects hold no data and are not listed: Spark's file scan skips them.
    ``list_objects`` has them too.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path).select("path", "length",
                                    F.col("modificationTime").alias("modification_time"))


def list_objects(spark: SparkSession, path: str) -> DataFrame:
    """(key, size): every object under ``path``, empty and nested ones included.

    key is the path below the folder, with '/' between its parts. Names come from a
    whole-file scan that passes on paths without opening the files, so they are split over
    tasks and never gathered in one place; sizes come from the file metadata, which only
    lacks the empty files. Names that start with '_' or '.' are hidden from both scans.
    """
    fs, folder, _ = file_system(spark, path)
    root = fs.makeQualified(folder).toString().rstrip("/") + "/"
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    before = conf.get(_NESTED)
    conf.set(_NESTED, "true")
    try:  # the scan copies the settings
        names = spark.sparkContext._jsc.binaryFiles(path, spark.sparkContext.defaultParallelism).keys()
    finally:
        conf.set(_NESTED, before or "false")
    encoder = spark.sparkContext._jvm.org.apache.spark.sql.Encoders.STRING()
    found = DataFrame(spark._jsparkSession.createDataset(names.rdd(), encoder), spark).toDF("path")
    return (found.join(list_files(spark, path).select("path", "length"), "path", "left")
                 .select(F.substr("path", F.lit(len(root) + 1)).alias("key"), F.coalesce("length", F.lit(0)).alias("size")))
