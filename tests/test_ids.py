from pyspark.sql import functions as F

from marquee.operators.ids import assign_ids


def test_dense_ids_match_a_sort(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5000).alias("k"), (F.col("id") % 3).alias("g"))
    got = assign_ids(df, ["k"], id_col="rid", num_partitions=7).orderBy("rid").select("k", "rid").collect()
    assert [r.rid for r in got] == list(range(1, 5001))
    assert [r.k for r in got] == sorted(r.k for r in got)


def test_ids_restart_per_group_and_ignore_partition_count(spark):
    df = spark.range(0, 3000).select((F.col("id") % 3).alias("g"), ((F.col("id") * 31) % 3000).alias("k"))
    a = {(r.g, r.k): r.rid for r in assign_ids(df, ["k"], "rid", groups=["g"], num_partitions=2).collect()}
    b = {(r.g, r.k): r.rid for r in assign_ids(df, ["k"], "rid", groups=["g"], num_partitions=11).collect()}
    assert a == b
    for g in range(3):
        assert sorted(v for (gg, _), v in a.items() if gg == g) == list(range(1, 1001))


def test_ids_with_a_hot_group_a_null_group_and_a_start(spark):
    # Group "a" holds most rows and spans every range partition; null is a group of its own.
    rows = [("a", i) for i in range(900)] + [("b", i) for i in range(50)] + [(None, i) for i in range(50)]
    df = spark.createDataFrame(rows, "g string, k long")
    got = assign_ids(df, ["k"], "rid", groups=["g"], start=100, num_partitions=6).collect()
    by_group = {}
    for r in got:
        by_group.setdefault(r.g, []).append((r.k, r.rid))
    for g, n in (("a", 900), ("b", 50), (None, 50)):
        pairs = sorted(by_group[g])
        assert [rid for _, rid in pairs] == list(range(100, 100 + n))


def test_spread_keeps_every_row(spark):
    from marquee.operators.layout import spread

    df = spark.range(0, 1000).coalesce(1)
    out = spread(df)
    assert out.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
    assert sorted(r.id for r in out.collect()) == list(range(1000))
