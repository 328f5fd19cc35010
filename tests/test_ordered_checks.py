"""Checks of ordered rows equal a plain window, wherever the order is cut. All rows are made up for the tests."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from quotemart.operators import quality as q
from quotemart.operators.windows import with_neighbour


def _rows(spark, n=900):
    """One group holds most rows, and one row of it is repeated a hundred times."""
    rng = random.Random(4)
    rows = [(rng.choice(["hot"] * 8 + ["a", None]), rng.choice([None, *range(60)]), rng.choice([None, *range(60)]), i) for i in range(n)]
    return spark.createDataFrame(rows + [("hot", 30, 31, -1)] * 100, "k string, lower int, upper int, i int").repartition(5)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_neighbours_equal_a_plain_window(spark):
    df = _rows(spark)
    for keys in ([], ["k"]):
        order = Window.partitionBy(*keys).orderBy("lower", "upper")
        for ahead, step in ((True, F.lead), (False, F.lag)):
            found = with_neighbour(df, "beside", ["lower", "upper"], keys, ahead)
            compared = ("k", "lower", "upper", "beside")  # rows with equal bounds may change places
            if not keys:
                compared = compared[1:]
            assert _same(found.select(*compared), df.withColumn("beside", step("lower").over(order)).select(*compared))
            assert found.count() == 1000


def test_no_range_holds_a_whole_group(spark):
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        one_row = spark.range(4000).select(F.lit(1).alias("v"))
        found = with_neighbour(one_row, "before", ["v"])
        sizes = [r["count"] for r in found.sparkSession.read.parquet(found.inputFiles()[0].rsplit("/", 1)[0]).groupBy("_range").count().collect()]
        assert len(sizes) == 8 and max(sizes) < 1000
        assert found.where("before IS NULL").count() == 1 and found.count() == 4000
        assert q.check_sequential_values(one_row, "v").count() == 3999
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)


def test_sequences_without_groups(spark):
    df = spark.range(1, 3001).where("id NOT IN (700, 701, 2500)").repartition(6)
    assert sorted((r.id, r.previous_id) for r in q.check_sequential_values(df, "id").collect()) == [(702, 699), (2501, 2499)]
    assert q.check_sequential_values(df.where("false"), "id").count() == 0


def test_exclusive_ranges_without_groups(spark):
    ranges = spark.range(2000).select((F.col("id") * 10).alias("lo"), (F.col("id") * 10 + F.when(F.col("id") == 999, 11).otherwise(10)).alias("hi"))
    assert [tuple(r) for r in q.check_exclusive_ranges(ranges.repartition(4), "lo", "hi").collect()] == [(9990, 10001, 10000)]
    twice = ranges.where("lo < 20").unionAll(ranges.where("lo = 10"))
    assert [tuple(r) for r in q.check_exclusive_ranges(twice, "lo", "hi").collect()] == [(10, 20, 10)]
