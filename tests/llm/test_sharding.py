"""Rendezvous shards: shares by weight, few moves, and whole round trips."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakerecon.llm.sharding import read_shards, shard_of, write_shards
from lakerecon.session import new_work_path


def placed(spark, weights):
    rows = spark.range(20_000).select("id", shard_of("id", weights).alias("shard")).collect()
    return [r.shard for r in sorted(rows)]


def test_shares_follow_weights(spark):
    found = Counter(placed(spark, [1, 2, 0, 5]))
    assert set(found) == {0, 1, 3}
    assert all(abs(found[k] / 20_000 - w / 8) < 0.015 for k, w in ((0, 1), (1, 2), (3, 5)))


def test_few_records_move(spark):
    four, five, heavier, gone = (placed(spark, w) for w in ([1] * 4, [1] * 5, [1, 1, 3, 1], [1, 0, 1, 1]))
    assert {new for old, new in zip(four, five) if old != new} == {4}
    assert abs(five.count(4) - 4000) < 300
    assert {new for old, new in zip(four, heavier) if old != new} == {2}
    assert {old for old, new in zip(four, gone) if old != new} == {1}


def test_keys_count_as_text(spark):
    key = F.col("id")
    kinds = [shard_of(key.cast(t), [1] * 9) for t in ("int", "long", "string", "decimal(20,0)")]
    assert spark.range(500).where(F.size(F.array_distinct(F.array(*kinds))) > 1).count() == 0


def test_no_shard_to_take_rows():
    with pytest.raises(ValueError):
        shard_of("id", [0, 0])


def test_round_trip(spark):
    rows = [(k, f"text {k}", "x", k) for k in range(300)] + [(None, None, None, 1), (None, "", None, 1), (5, "text 5", "x", 5), (5, "text 5", "x", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `shard` string, `record.slot` int").repartition(5)
    path = new_work_path(spark, "test-shards")
    write_shards(docs, path, [1] * 7)
    found = read_shards(spark, path, docs.schema).collect()
    assert sorted(map(repr, rows)) == sorted(repr(tuple(r.record)) for r in found)
    slots = {}
    for r in found:
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(slots) == 7 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len({r.shard for r in found if r.record.doc_id is None}) == 1
    empty = new_work_path(spark, "test-shards")
    write_shards(docs.limit(0), empty, [1, 1])
    assert read_shards(spark, empty, docs.schema).count() == 0
