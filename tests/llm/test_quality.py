"""Text measures against plain counting, and the guarantee of the proven cutoffs."""

import math
import random

from larder.llm.quality import at_most_probability, measure, quality_verdicts

DOCS = "doc_id long, text string, lang string, n_words string"
LABELS = "doc_id long, quality int, toxic int"


def counted(text):
    words = text.encode().split()
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    covered = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if x.encode().split()]
    return (len(words), sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in text), len(lines),
            len(lines) - len(set(lines)), len(covered))


def test_measures_equal_plain_counts():
    rng = random.Random(4)
    for _ in range(150):
        text = "".join(rng.choices(["a ", "b ", "é# ", "\n", "c\t", "a b c d e f g h "], k=rng.randint(0, 60)))
        assert measure(text) == counted(text)
    assert measure(None) == (0, 0, 0, 0, 0, 0)


def test_binomial_tail():
    direct = sum(math.comb(200, i) * 0.05**i * 0.95**(200 - i) for i in range(4))
    assert math.isclose(at_most_probability(3, 200, 0.05), direct, rel_tol=1e-9)
    assert at_most_probability(10, 200, 0.05) == 1.0 and at_most_probability(0, 0, 0.05) == 1.0


def test_rejects_only_where_proven(spark):
    rng = random.Random(5)
    rows, labels = [], []
    for i in range(9000):
        lang, bad = ("en", i % 4 == 0) if i < 8000 else ("xx" if i < 8700 else "yy", i % 2 == 0)
        words = ["".join(rng.choices("abcdef", k=5)) for _ in range(150)]
        rows.append((i, " ".join(w + "###" for w in words) if bad else " ".join(words), lang, None))
        labels.append((i, 0 if bad else 1, 0))
    rows += [(9001, None, None, None), (9002, "", "en", None), (9003, "one two", None, None), (None, "a " * 30, "en", None)]
    labels += [(1, 1, 0), (2, None, None), (None, 1, 0)]
    got = quality_verdicts(spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, LABELS)).collect()
    kept = {r.doc_id: r.kept for r in got}
    assert len(got) == len(rows)
    assert all(kept[i] == (i % 4 != 0) for i in range(8000))
    assert all(kept[i] == (i % 2 != 0) for i in range(8000, 8700))  # 350 good labels are enough
    assert all(kept[i] for i in range(8700, 9000))  # 150 prove nothing
    assert not any(kept[i] for i in (9001, 9002, 9003, None))


def test_all_rules_together_stay_within_the_bound(spark):
    """Symbols and long words each reject 1 % of the good texts, both 2 %: only the first is proven."""
    plain, symbols, long = (" ".join(form.format(i) for i in range(250)) for form in ("w{}", "{}###", "{:050}"))
    texts = [(symbols if i % 100 == 0 else long if i % 100 == 1 else plain, 1) for i in range(3000)]
    texts += [(symbols, 0)] * 50 + [(long, 0)] * 50
    docs = spark.createDataFrame([(i, t, "en", None) for i, (t, _) in enumerate(texts)], DOCS)
    labels = spark.createDataFrame([(i, good, 0) for i, (_, good) in enumerate(texts)], LABELS)
    kept = {texts[r.doc_id][0]: r.kept for r in quality_verdicts(docs, labels).collect()}
    assert kept == {plain: True, symbols: False, long: True}


def test_empty_tables(spark):
    docs, labels = spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS)
    assert quality_verdicts(docs, labels).collect() == []
    one = spark.createDataFrame([(1, "w " * 7 + " ".join(map(str, range(40))), None, None)], DOCS)
    assert [r.kept for r in quality_verdicts(one, labels).collect()] == [True]
