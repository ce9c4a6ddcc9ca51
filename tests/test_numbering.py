from pyspark.sql import functions as F

from larder.operators.numbering import dense_index, number_in_file_order


def test_dense_index_any_partitioning(spark):
    base = spark.range(0, 5000).select(
        (F.col("id") % 97 * 3).alias("k"), F.col("id").alias("tie"))
    expected = sorted(base.collect(), key=lambda r: (r["k"], r["tie"]))
    want = {(r["k"], r["tie"]): i for i, r in enumerate(expected)}
    for parts in (1, 7, 13):
        df = dense_index(base.repartition(parts), ["k", "tie"], num_partitions=parts + 2)
        got = {(r["k"], r["tie"]): r["index"] for r in df.collect()}
        assert got == want


def test_dense_index_within_groups(spark):
    # one group holds most rows, one is tiny
    base = spark.range(0, 3000).select(
        F.when(F.col("id") < 2500, 0).when(F.col("id") < 2997, 1).otherwise(2).alias("label"),
        (F.col("id") * 7 % 3001).alias("index"))
    got = dense_index(base, ["index"], name="pos", group_by=["label"]).collect()
    by_label = {}
    for r in got:
        by_label.setdefault(r["label"], []).append((r["index"], r["pos"]))
    for label, rows in by_label.items():
        rows.sort()
        assert [p for _, p in rows] == list(range(len(rows)))


def test_dense_index_empty(spark):
    empty = spark.createDataFrame([], "k long")
    assert dense_index(empty, ["k"]).count() == 0


def test_file_order_positions(spark, scratch):
    # three files of very different sizes whose names sort in line order
    sizes = [30, 150, 1200]
    start = 0
    for i, n in enumerate(sizes):
        with open(f"{scratch}/part{i}.txt", "w") as f:
            for j in range(start, start + n):
                f.write(("" if j % 50 == 0 else f"line {j}") + "\n")
        start += n
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        df = number_in_file_order(spark.read.text(scratch).withColumnRenamed("value", "line"))
        got = sorted((r["position"], r["line"]) for r in df.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == [(j, "" if j % 50 == 0 else f"line {j}") for j in range(sum(sizes))]
