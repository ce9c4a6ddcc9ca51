"""The whole pipeline on a small corpus made up for the test."""

import random

import corpus_pipeline


def test_pipeline(spark, scratch):
    rng = random.Random(9)
    vocabulary = ["".join(rng.choices("abdefghlnorstu", k=rng.randint(2, 9))) for _ in range(2000)]
    rows, labels = [], []
    passage = " ".join(rng.choices(vocabulary, k=60))
    for i in range(600):
        words = rng.choices(vocabulary, k=rng.randint(60, 150))
        if i % 5 == 0:  # invented insults
            words[3:3] = ["zumpik", "kravitz", "pwizzle"]
        if i % 50 == 1:
            words[10:10] = passage.split()
        rows.append((i, " ".join(words), "en", f"s{i % 4}", 0))
        labels.append((i, 1, int(i % 5 == 0)))
    rows += [(1000 + i, rows[i][1] + " end", "en", "s0", 0) for i in range(1, 40, 5)]
    rows += [(2000, None, None, None, None), (2001, "", "en", "s1", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    got = corpus_pipeline.run(spark, scratch).collect()
    assert all(r.round_trip and r.n_tokens == len(r.token_ids) for r in got)
    ids = {r.doc_id for r in got}
    assert ids and not any(i < 1000 and i % 5 == 0 for i in ids) and not any(1000 <= i < 2000 for i in ids)
