"""Pairs of texts that are compared in full."""

from __future__ import annotations

from fleet_delay.llm.order_minhash import _possible_pairs


def test_texts_that_share_only_a_few_rare_shingles_are_not_paired(spark, tmp_path):
    rare, first, second = [1, 2, 3], list(range(100, 160)), list(range(200, 260))
    rows = [(k, 0, first + rare * (k == 0)) for k in range(10)]
    rows += [(k, 10, second + rare * (k == 10)) for k in range(10, 20)]
    rows.append((20, 20, first[:-2]))
    texts = spark.createDataFrame(rows, "id bigint, group_id bigint, shingles array<int>")
    found = _possible_pairs(texts, str(tmp_path)).collect()
    assert sorted((row.a, row.b) for row in found) == [(k, 20) for k in range(10)]
