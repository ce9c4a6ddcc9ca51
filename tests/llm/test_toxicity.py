"""The string kernel, and held-out accuracy on texts made up for the test."""

import random

from larder.llm.toxicity import WordKernel, toxicity_scores

DOCS = "doc_id long, text string, lang string, score double"
LABELS = "doc_id long, toxic int, quality int"


def test_kernel_tolerates_gaps_and_insertions():
    kernel = WordKernel(["idiot", "harmless"])
    same, inserted, dotted, other = kernel(["idiot", "idixot", "i.d.i.o.t", "window"])[:, 0]
    assert same > 0.99 > inserted > dotted > other
    assert kernel(["", "x" * 10_000 + "idiot"]).shape == (2, 2)
    assert kernel([]).shape == (0, 2)


def test_kernel_tells_all_characters_apart():
    kernel = WordKernel(["stupor", "глупец"])
    assert kernel(["678325", "".join(chr(ord(c) + 61) for c in "stupor")]).max() == 0
    assert kernel(["глупец"])[0].argmax() == 1
    many = ["".join(map(chr, range(start, start + 5))) for start in range(0x4E00, 0x5200, 5)]  # too many characters for a table
    assert (kernel := WordKernel(many))(many).argmax(axis=1).tolist() == list(range(len(many))) and kernel(["stupor"]).max() == 0


def made_up_texts(seed=3, n=1500):
    """Random words; toxic texts hold invented insults, some with a character inserted."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abdefghlnorstu", k=rng.randint(2, 9))) for _ in range(3000)]
    rows, labels = [], []
    for i in range(n):
        words, toxic = rng.choices(vocabulary, k=rng.randint(20, 200)), i % 5 == 0
        for _ in range(3 * toxic):
            insult = rng.choice(["zumpik", "kravitz", "pwizzle"])
            at = rng.randint(1, len(insult) - 1)
            words[rng.randrange(len(words))] = insult if rng.random() < 0.6 else insult[:at] + rng.choice("x.*") + insult[at:]
        rows.append((i, " ".join(words), None, None))
        labels.append((i, int(toxic), None))
    return rows, labels


def test_held_out_accuracy_and_odd_rows(spark):
    rows, labels = made_up_texts()
    truth = {i: t for i, t, _ in labels}
    rows += [(5000, None, None, None), (5001, "", None, None), (None, "some words", None, None), (5002, "ab " * 200_000, None, None)]
    labels += [(3, None, None), (None, 1, None), (5000, 1, None), labels[7]]
    got = toxicity_scores(spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, LABELS)).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in got)
    held = [r for r in got if r.held_out and r.doc_id in truth]
    assert sum(r.predicted != truth[r.doc_id] for r in held) <= 0.03 * len(held)
    assert not any(r.predicted for r in got if r.doc_id is None or r.doc_id >= 5000)


def test_without_labels_or_rows(spark):
    labels = spark.createDataFrame([], LABELS)
    assert toxicity_scores(spark.createDataFrame([], DOCS), labels).collect() == []
    docs = spark.createDataFrame([(1, "a word", None, None)], DOCS)
    assert [r.predicted for r in toxicity_scores(docs, labels).collect()] == [0]
