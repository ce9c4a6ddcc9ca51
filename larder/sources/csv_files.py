"""CSV sources and sinks of the catalog, detail, feature-matrix and label files.

Every reader declares its schema: no inference pass over the data, and every cell
arrives as the text that was written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.operators.numbering import number_in_file_order
from larder.schemas import FLAT_CATALOG_COLUMNS

# Positions of the detail-file cells the catalog uses, and their names.
DETAIL_POSITIONS = {0: "ref", 1: "course_cuisine", 4: "flavor", 6: "small_image",
                    7: "rating", 12: "big_image", 13: "ingredient_amount"}


def _string_schema(names) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


def _fill_text(df: DataFrame, cols) -> DataFrame:
    return df.na.fill("", subset=list(cols))


def read_detail_csv(spark: SparkSession, path: str, width: int = 14) -> DataFrame:
    """Read headered detail CSV files as text and keep the catalog's seven cells.

    Quoted fields may hold commas, doubled quotes and line breaks. A missing or
    null cell reads as ''.
    """
    names = [f"c{i}" for i in range(width)]
    raw = (spark.read.schema(_string_schema(names))
                .option("header", True).option("multiLine", True)
                .option("quote", '"').option("escape", '"')
                .option("ignoreLeadingWhiteSpace", False)
                .option("ignoreTrailingWhiteSpace", False)
                .option("mode", "PERMISSIVE")
                .csv(path))
    out = raw.select(*[F.col(f"c{p}").alias(n) for p, n in DETAIL_POSITIONS.items()])
    return _fill_text(out, DETAIL_POSITIONS.values())


def write_catalog_csv(catalog: DataFrame, path: str) -> None:
    """Write the flat catalog as headerless CSV, files in name order holding rows in
    ascending index; ``ingredient`` is written as a JSON array (also a Python literal).

    Fails if ``path`` exists. Values are quoted when they hold a comma, quote,
    backslash or line break, with backslash escapes; surrounding spaces are kept.
    """
    flat = catalog.select(
        "index", "name", F.to_json("ingredient").alias("ingredient"),
        *FLAT_CATALOG_COLUMNS[3:])
    (flat.orderBy("index").write.mode("errorifexists")
         .option("header", False).option("quote", '"').option("escape", "\\")
         .option("escapeQuotes", True).option("quoteAll", True)
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .csv(path))


def read_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the headerless, backslash-escaped nine-column flat catalog.

    index is parsed as a long; every other cell stays text, and a null, missing or
    quoted-empty cell becomes ''.
    """
    schema = T.StructType([T.StructField("index", T.LongType())]
                          + [T.StructField(n, T.StringType()) for n in FLAT_CATALOG_COLUMNS[1:]])
    df = (spark.read.schema(schema).option("header", False)
               .option("quote", '"').option("escape", "\\").option("multiLine", True)
               .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
               .csv(path))
    return _fill_text(df, FLAT_CATALOG_COLUMNS[1:])


def read_catalog_export(spark: SparkSession, path: str) -> DataFrame:
    """Read back a catalog written by ``write_catalog_csv``, decoding ``ingredient``."""
    df = read_catalog_csv(spark, path)
    return df.withColumn("ingredient", F.from_json("ingredient", "array<string>"))


def write_feature_csv(features: DataFrame, path: str, order: str = "index",
                      column: str = "features") -> None:
    """Write a numeric matrix as headerless CSV in ``order``, no key column.

    Each number is written in Java's shortest round-trip form, so reading it back
    gives the same double.
    """
    width = features.select(F.max(F.size(column))).first()[0] or 0
    cols = [F.col(column)[i].cast("double").cast("string").alias(f"x{i}") for i in range(width)]
    (features.orderBy(order).select(*cols).write.mode("errorifexists")
             .option("header", False).csv(path))


def read_feature_csv(spark: SparkSession, path: str, dim: int) -> tuple[DataFrame, DataFrame]:
    """Read a headerless numeric matrix whose line position is its only identity.

    Returns (rows, rejects): rows are (position, features array<double>) for lines
    with exactly ``dim`` numbers; rejects are (position, line) for every other line.
    Positions are 0-based across files in name order.
    """
    lines = number_in_file_order(spark.read.text(path).withColumnRenamed("value", "line"))
    parsed = (lines.withColumn("_items", F.split(F.col("line"), ","))
                   .withColumn("features",
                               F.transform("_items", lambda s: F.trim(s).try_cast("double"))))
    good = ((F.size("_items") == dim)
            & F.forall("features", lambda x: x.isNotNull() & ~F.isnan(x)))
    rows = parsed.where(good).select("position", "features")
    rejects = parsed.where(~good).select("position", "line")
    return rows, rejects


def write_label_csv(assignments: DataFrame, path: str) -> None:
    """Write (index, label) as headerless lines ``index,label`` with the label printed
    as a float with one fractional digit ('3.0')."""
    (assignments.orderBy("index")
                .select("index", F.format_string("%.1f", F.col("label").cast("double"))
                        .alias("label_text"))
                .write.mode("errorifexists").option("header", False).csv(path))


def whole_number(text: Column) -> Column:
    """An int for text holding a whole number ('3.0' gives 3), else null."""
    value = F.trim(text).try_cast("double")
    whole = (value.isNotNull() & (F.abs(value) < 2147483648.0)
             & (value == F.floor(value)))
    return F.when(whole, value.cast("int"))


def read_label_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read ``index,label`` lines; label becomes an int when it is a whole number."""
    raw = (spark.read.schema("index long, label_text string").option("header", False)
                .csv(path))
    return raw.select("index", whole_number(F.col("label_text")).alias("label"))
