"""File readers: ragged ingredient text, the vocabulary file, object listings, and
the UTC reading of upload event times."""

import os
import tempfile

from larder.plans import search as se
from larder.plans.catalog import parse_ingredient_lines
from larder.sources.text_files import list_files, read_ingredient_file, read_vocabulary_file


def _write(folder, name, text):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(text)


def test_ingredient_file_positions_follow_file_order(spark):
    folder = tempfile.mkdtemp(prefix="larder-test-lines-")
    # two files whose names order them; rows are ragged and one is blank
    _write(folder, "part-0.txt", 'Soup,tomato,onion\n"Stew, beef",beef,,\n')
    _write(folder, "part-1.txt", "\nPie,egg\nName only\n")
    lines = read_ingredient_file(spark, folder)
    got = sorted(tuple(r) for r in lines.collect())
    assert got == [(0, "Soup,tomato,onion"), (1, '"Stew, beef",beef,,'), (2, ""), (3, "Pie,egg"),
                   (4, "Name only")]
    parsed = {r["row_no"]: (r["name"], r["ingredient"])
              for r in parse_ingredient_lines(lines).where("status = 'ok'").collect()}
    assert parsed[1] == ("Stew, beef", ["beef", "", ""])
    assert parsed[4] == ("Name only", [])


def test_vocabulary_file_round_trip(spark):
    terms = spark.createDataFrame([("tomato",), ("olive oil",), ("crème fraîche",), ("a,b",),
                                   ("",), ("line\nbreak",)], "term string")
    path = os.path.join(tempfile.mkdtemp(prefix="larder-test-vocab-"), "vocabulary")
    se.write_vocabulary(terms, path)
    back = se.clean_terms(read_vocabulary_file(spark, path))
    # the comma-holding and empty terms are left out; everything else comes back
    assert sorted(r["term"] for r in back.collect()) == ["crème fraîche", "line\nbreak",
                                                        "olive oil", "tomato"]


def test_vocabulary_file_splits_on_commas_only(spark):
    folder = tempfile.mkdtemp(prefix="larder-test-vocab-")
    _write(folder, "v.txt", "Tomato, onion\n,\tBasil ,,x")
    pieces = [r["piece"] for r in read_vocabulary_file(spark, folder).collect()]
    assert pieces == ["Tomato", " onion\n", "\tBasil ", "", "x"]
    assert sorted(r["term"] for r in se.clean_terms(read_vocabulary_file(spark, folder))
                  .collect()) == ["basil", "onion", "tomato", "x"]


def test_list_files(spark):
    folder = tempfile.mkdtemp(prefix="larder-test-list-")
    os.makedirs(os.path.join(folder, "u1"))
    _write(folder, "a.jpg", "12345")
    _write(os.path.join(folder, "u1"), "b.jpg", "1")
    _write(folder, "c.txt", "")
    got = {os.path.basename(r["path"]): r["length"] for r in list_files(spark, folder).collect()}
    # the empty file holds no data and is skipped by the scan
    assert got == {"a.jpg": 5, "b.jpg": 1}
    jpgs = {os.path.basename(r["path"]) for r in list_files(spark, folder, "*.jpg").collect()}
    assert jpgs == {"a.jpg", "b.jpg"}
