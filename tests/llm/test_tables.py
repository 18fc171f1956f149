"""Test joins that handle skewed keys."""

from pyspark.sql import functions as F

from pixelgrove.llm.tables import salted_lookup, with_group_minimum


def test_skewed_key_is_distributed_across_partitions(spark, with_setting):
    with_setting("spark.sql.adaptive.enabled", "false")
    with_setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = spark.range(4000).withColumn("key", F.least(F.col("id"), F.lit(10)))
    lookup_df = spark.range(5, 11).select(
        F.col("id").alias("key"), (-F.col("id")).alias("fact")
    )
    enriched_df = salted_lookup(skewed_df, lookup_df, "key", F.col("id"))
    for joined_df, column, expected in [
        (enriched_df, "fact", lambda key: -key if key >= 5 else None),
        (with_group_minimum(skewed_df, "key", "id", "first"), "first", lambda key: key),
    ]:
        result = joined_df.withColumn("task", F.spark_partition_id()).collect()
        assert len(result) == 4000 and all(
            row[column] == expected(row.key) for row in result
        )
        assert sum(row.task == result[0].task for row in result) < 1300
