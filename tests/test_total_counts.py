"""Chunk counts of some sessions only."""

import pytest

from vodlake.operators import rollup


@pytest.mark.parametrize("slots", [1, 3, 1 << 22])
def test_counts_of_other_sessions_are_dropped_before_the_shuffle(spark, monkeypatch, slots):
    monkeypatch.setattr(rollup, "ID_SLOTS", slots)
    counts = spark.createDataFrame([(f"s{i % 50}", i) for i in range(200)] + [(None, 7)],
                                   "manifestid string, segments long")
    wanted = spark.createDataFrame([("s3",), ("s3",), ("s41",), ("absent",), (None,)],
                                   "manifestid string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        total = rollup.total_counts(counts, wanted)
        plan = total._jdf.queryExecution().sparkPlan().toString()
        rows = sorted(map(tuple, total.collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert rows == [("s3", 3 + 53 + 103 + 153), ("s41", 41 + 91 + 141 + 191)]
    assert "BroadcastHashJoin" in plan.split("HashAggregate", 1)[1]  # below the sums
