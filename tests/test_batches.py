"""Upserting batches of pings into a store."""

from __future__ import annotations

from fleet_delay.streaming.batches import ID_BLOCK, apply_batch, merge_batches, read_store, stored_ids


def test_a_batch_reads_only_the_parts_it_touches(spark, tmp_path):
    store = str(tmp_path / "store")
    blocks = [spark.range(k * ID_BLOCK, k * ID_BLOCK + 50) for k in range(6)]
    assert merge_batches(spark, blocks, store).count() == 300
    again = spark.range(2 * ID_BLOCK + 40, 2 * ID_BLOCK + 60)
    read = stored_ids(spark, again, store, 6)
    assert {row["id"] for row in read.collect()} >= set(range(2 * ID_BLOCK, 2 * ID_BLOCK + 50))
    # Spark prunes the other folders by their names.
    plan = read._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(part" in plan or "PartitionFilters: [part" in plan
    for _ in range(2):
        apply_batch(spark, again, store, 6)
        assert sorted(row["id"] for row in read_store(spark, store).collect()) == sorted(
            {k * ID_BLOCK + i for k in range(6) for i in range(50)} | set(range(2 * ID_BLOCK + 40, 2 * ID_BLOCK + 60))
        )
