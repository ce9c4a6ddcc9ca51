import brute
from pyspark.sql import functions as F

from larder.functions.literals import decode_literal_columns

# Made-up cells covering the literal forms the detail file may hold.
LIST_CELLS = [
    "['2 cups flour', \"baker's yeast\"]",
    "['a', \"b\", 'c']",
    "[u'1 cup milk', 'salt']",
    "['1\\xa0cup rice']",
    "['it\\'s', None]",
    "[]",
    "['a', 'b',]",
    "('a', 'b')",
    "['a', 1]",
    "not a literal",
    "['tab\there']",
    "['slash\\/']",
    "['unicode \\u00e9']",
    "",
    None,
]

DICT_CELLS = [
    "{'course': ['Soups'], 'cuisine': ['Italian']}",
    "\"{'course': ['Soups']}\"",
    "{'course': ['Soups'], 'extra': ['x', 'y']}",
    "{'course': 'Soups'}",
    "{u'course': [u'Soups']}",
    "{}",
    "",
    None,
]

FLAVOR_CELLS = [
    "{'sweet': 0.5, 'meaty': 0.0, 'salty': 1.0, 'bitter': 0.5, 'sour': 0.0, 'piquant': 0.5}",
    "\"{'piquant': 1, 'sour': 0.25, 'bitter': 0, 'salty': 0.5, 'meaty': 1.0, 'sweet': 0.1}\"",
    "{'sweet': None, 'meaty': 0.5}",
    "{'sweet': 0.5, 'note': 'spicy'}",
    "{'sweet': 'high'}",
    "{'sweet': True}",
    "[0.5]",
    "",
]

IMAGE_CELLS = [
    "{'90': 'img/1-90.jpg'}",
    "{'120': 'img/1-120.jpg'}",
    "{u'90': u'img/2-90.jpg'}",
    "\"{'90': 'img/3-90.jpg', '360': 'img/3.jpg'}\"",
    "{'90': None}",
    "",
]


def _decode(spark, cells, kind):
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "i int, c string")
    out = decode_literal_columns(df, {"v": (F.col("c") if kind == "str_list" else
                                            F.expr("CASE WHEN length(c) >= 2 AND startswith(c, '\"')"
                                                   " AND endswith(c, '\"') THEN substr(c, 2, length(c) - 2)"
                                                   " ELSE c END"), kind)})
    return {r["i"]: r["v"] for r in out.collect()}


def test_lists_match_python(spark):
    got = _decode(spark, LIST_CELLS, "str_list")
    for i, cell in enumerate(LIST_CELLS):
        assert got[i] == brute.dec_str_list(cell), cell


def test_list_maps_match_python(spark):
    got = _decode(spark, DICT_CELLS, "list_map")
    for i, cell in enumerate(DICT_CELLS):
        assert got[i] == brute.dec_list_map(cell), cell


def test_string_maps_match_python(spark):
    got = _decode(spark, IMAGE_CELLS, "str_map")
    for i, cell in enumerate(IMAGE_CELLS):
        assert got[i] == brute.dec_str_map(cell), cell


def test_flavors_match_python(spark):
    got = _decode(spark, FLAVOR_CELLS, "flavor")
    for i, cell in enumerate(FLAVOR_CELLS):
        want = brute.dec_flavor(cell)
        have = None if got[i] is None else got[i].asDict()
        assert have == want, cell
