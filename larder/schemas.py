"""Types shared across the catalog, clustering and recommendation jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# The six flavor axes, in the order the clustering model uses them.
FLAVOR_AXES = ("sweet", "meaty", "salty", "bitter", "sour", "piquant")

FLAVOR_TYPE = T.StructType([T.StructField(a, T.DoubleType()) for a in FLAVOR_AXES])

# Columns of the flat catalog, in file order.
FLAT_CATALOG_COLUMNS = ("index", "name", "ingredient", "course_cuisine", "flavor",
                        "small_image", "rating", "big_image", "ingredient_amount")

# The typed recipe record, keyed by index.
RECIPE_SCHEMA = T.StructType([
    T.StructField("index", T.LongType()),
    T.StructField("source_index", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("ingredient", T.ArrayType(T.StringType())),
    T.StructField("course_cuisine", T.MapType(T.StringType(), T.ArrayType(T.StringType()))),
    T.StructField("flavor", FLAVOR_TYPE),
    T.StructField("small_image", T.StringType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("big_image", T.StringType()),
    T.StructField("ingredient_amount", T.ArrayType(T.StringType())),
])

RECIPE_COLUMNS = tuple(f.name for f in RECIPE_SCHEMA.fields)
