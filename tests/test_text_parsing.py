from pyspark.sql import functions as F

from larder.functions.text import strip_ws, tokens
from larder.plans.catalog import key_as_long, parse_ingredient_lines
from larder.plans.records import digits_as_int

# (line, expected status, expected name, expected ingredients)
CASES = [
    ("Soup,tomato,olive oil", "ok", "Soup", ["tomato", "olive oil"]),
    ("Name only", "ok", "Name only", []),
    ('"Soup, cold",tomato', "ok", "Soup, cold", ["tomato"]),
    ('"Big ""Red"" Stew",beef', "ok", 'Big "Red" Stew', ["beef"]),
    ("Stew,beef,,", "ok", "Stew", ["beef", "", ""]),
    ("Stew, beef , Salt,salt", "ok", "Stew", [" beef ", " Salt", "salt"]),
    ('Pie,5" pan,egg', "ok", "Pie", ['5" pan', "egg"]),
    ("Crème brûlée,crème,sugar", "ok", "Crème brûlée", ["crème", "sugar"]),
    ("", "blank", None, None),
    ("   \t ", "blank", None, None),
    ('"Open quote,tomato', "bad_quote", None, None),
    ('"Closed"x,tomato', "bad_quote", None, None),
    ('Soup,"a""b', "bad_quote", None, None),
    ('Soup,""', "ok", "Soup", [""]),
    (",tomato", "ok", "", ["tomato"]),
]


def test_parse_cases(spark):
    rows = [(i, c[0]) for i, c in enumerate(CASES)]
    wide = ",".join(["Wide"] + [f"item{i}" for i in range(90)])
    rows.append((len(rows), wide))
    df = spark.createDataFrame(rows, "row_no long, line string")
    got = {r["row_no"]: r for r in parse_ingredient_lines(df).collect()}
    for i, (line, status, name, ingredients) in enumerate(CASES):
        assert got[i]["status"] == status, line
        assert got[i]["name"] == name, line
        assert got[i]["ingredient"] == ingredients, line
    last = got[len(CASES)]
    assert last["status"] == "ok" and last["ingredient"] == [f"item{i}" for i in range(90)]


def test_strip_and_tokens(spark):
    df = spark.createDataFrame([("\t Olive Oil \n",), ("tomato-sauce (canned)",), ("  ",)], "s string")
    got = df.select(strip_ws(F.col("s")).alias("a"), tokens(F.col("s")).alias("t")).collect()
    assert got[0]["a"] == "Olive Oil" and got[0]["t"] == ["olive", "oil"]
    assert got[1]["t"] == ["tomato", "sauce", "canned"]
    assert got[2]["a"] == "" and got[2]["t"] == []


def test_keys_are_compared_exactly(spark):
    texts = ["7", "7\n", " 7", "07", "9223372036854775807", "9223372036854775808", "", None, "7.0"]
    refs = spark.createDataFrame([(t,) for t in texts], "ref string")
    got = refs.select(key_as_long(F.col("ref")), digits_as_int(F.col("ref"))).collect()
    assert [r[0] for r in got] == [7, None, None, None, 9223372036854775807, None, None, None, None]
    assert [r[1] for r in got] == [7, None, None, 7, None, None, None, None, None]
