"""Joins on keys that many rows share."""

from pyspark.sql import functions as F

from edgemeter.operators.joins import join_uneven

SPLIT_SMALL = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
}


def test_a_crowded_key_is_split(spark):
    before = {k: spark.conf.get(k, None) for k in SPLIT_SMALL}
    try:
        for k, v in SPLIT_SMALL.items():
            spark.conf.set(k, v)
        # Half of the rows share one key; two have none.
        key = F.when(F.col("id") < 2, None).when(F.col("id") % 2 == 0, 7).otherwise(F.col("id"))
        rows = spark.range(0, 100_000, 1, 16).select(key.alias("key"), F.xxhash64("id").alias("value"))
        totals = rows.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
        joined = join_uneven(rows, totals, "key").groupBy("value").agg(F.max("n").alias("n"))
        found = {r["n"]: r["count"] for r in joined.groupBy("n").count().collect()}
        assert found == {50_000: 50_000, 1: 49_998}
        joined.collect()
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_columns_and_missing_keys(spark):
    rows = spark.createDataFrame([(1, "a", "x"), (1, None, "y"), (2, "b", "z")], "k long, l string, v string")
    totals = spark.createDataFrame([(1, "a", 5), (1, None, 6), (3, "b", 7)], "k long, l string, n long")
    joined = join_uneven(rows, totals, "k", "l")
    assert joined.columns == ["k", "l", "v", "n"]
    assert [tuple(r) for r in joined.collect()] == [(1, "a", "x", 5)]
