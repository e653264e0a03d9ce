"""Left joins that keep every row."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleet_delay.operators.joins import left_join_on_keys


def test_rows_without_a_key_are_dealt_over_the_partitions(spark):
    left = spark.range(400).select("id", F.when(F.col("id") % 100 == 0, F.col("id")).alias("k"))
    right = spark.range(0, 400, 100).select(F.col("id").alias("k"), (F.col("id") + 1).alias("v"))
    settings = {"spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        joined = left_join_on_keys(left, right.hint("merge"), ["k"], spread_by=["id"])
        rows = joined.withColumn("partition", F.spark_partition_id()).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(rows) == 400
    assert {r["id"]: r["v"] for r in rows if r["v"] is not None} == {0: 1, 100: 101, 200: 201, 300: 301}
    sizes: dict[int, int] = {}
    for r in rows:
        sizes[r["partition"]] = sizes.get(r["partition"], 0) + 1
    assert max(sizes.values()) < 100
