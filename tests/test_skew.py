from pyspark.sql import functions as F

from marquee.operators.skew import hot_keys, salted_join


def test_salted_join_equals_a_plain_join_and_spreads_the_hot_key(spark):
    # Key "hot" holds most rows; "cold" keys one each; "lost" has no partner on the small side.
    big = spark.createDataFrame(
        [("hot", i) for i in range(2000)] + [(f"cold{i}", i) for i in range(40)] + [("lost", 0)], "k string, v long")
    small = spark.createDataFrame([("hot", 1)] + [(f"cold{i}", 2) for i in range(40)], "k string, m long")
    counts = big.groupBy("k").agg(F.count("*").alias("n"))
    hot = hot_keys(counts, ["k"], "n", partitions=8)
    assert [r.k for r in hot.collect()] == ["hot"]
    salted = salted_join(big, small, ["k"], hot, buckets=8, spread_by=["v"])
    plain = big.join(small, "k")
    assert sorted(map(tuple, salted.select("k", "v", "m").collect())) == sorted(map(tuple, plain.select("k", "v", "m").collect()))
    # With broadcasts and partition merging off, the join shuffles on (key, salt) as it does at size.
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        shuffled = salted_join(big, small, ["k"], hot, buckets=8, spread_by=["v"])
        tasks = shuffled.where("k = 'hot'").select(F.spark_partition_id().alias("p")).distinct().count()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert tasks > 1
