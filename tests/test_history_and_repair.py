"""Histories give back any past state, and repair changes make the lake equal its source."""

import pytest
from pyspark.sql import functions as F

from lakerecon.operators import history, repair
from lakerecon.operators.replay import current_rows_as_of, replay_current_rows
from lakerecon.session import new_work_path
from lakerecon.sources.images import ReplicaStore
from tests.helpers import rows

TIMES = ["2017-12-31 00:00:00", "2018-03-01 06:00:00", "2019-01-01 00:00:00", "2020-01-15 11:59:59.999", "2021-01-01 00:00:00"]


@pytest.fixture(scope="module")
def img(spark, odd):
    return ReplicaStore(spark, odd).image("EPISODE_ACCOUNT")


def keyed(df, img):
    return df.where(F.col(img.key).isNotNull())


def test_past_states(img):
    versions = history.key_history(img.snapshot, img.changes, img.key, img.columns).cache()
    for t in TIMES:
        assert rows(history.rows_at(versions, t)) == rows(keyed(current_rows_as_of(img.snapshot, img.changes, img.key, img.columns, t), img))


def test_extended_history_equals_a_new_one(img):
    parts = [img.changes.where(c) for c in ("file_name < '20190601'", "file_name >= '20190601'")]
    older = history.key_history(img.snapshot, parts[0], img.key, img.columns)
    both = history.extend_history(older, parts[1], img.key, img.columns)
    assert rows(both) == rows(history.key_history(img.snapshot, img.changes, img.key, img.columns))


def test_frequent_key_meets_once_per_file(spark):
    changes = spark.range(30_000).selectExpr(
        "'A' schema_name", "concat('2018010', 1 + id % 3, '-060000000.csv') file_name", "id line_no", "'U' op", "7L ITEM_ID", "id NOTE"
    )
    loaded = spark.createDataFrame([("A", 7, 1), ("A", 7, 2), ("A", None, 3)], "schema_name string, ITEM_ID long, NOTE long")
    found = history.key_history(loaded, changes, "ITEM_ID", ["ITEM_ID", "NOTE"])
    days = [None, *(f"2018-01-0{d} 06:00:00" for d in (1, 2, 3)), None]
    text = found.select("NOTE", *[F.col(c).cast("string") for c in history.VALIDITY]).collect()
    want = [(1, *days[:2]), (2, *days[:2]), (29_997, *days[1:3]), (29_998, *days[2:4]), (29_999, *days[3:])]
    assert sorted(map(tuple, text)) == want


def test_repaired_lake_equals_source(spark, img):
    current = replay_current_rows(img.snapshot, img.changes, img.key, img.columns)
    changes = repair.repair_changes(img.source, current, img.key, img.columns)
    written = repair.write_repair_files(changes, img.changes, new_work_path(spark, "test-repair"), img.key)
    assert written.agg(F.min("file_name")).first()[0] > img.changes.agg(F.max("file_name")).first()[0]
    assert {r.op for r in written.select("op").distinct().collect()} == {"I", "U", "D"}
    repaired = replay_current_rows(img.snapshot, img.changes.unionByName(written), img.key, img.columns)
    repeated = repair.ambiguous_keys(img.source, img.key)
    assert repeated.count() > 0
    once = lambda df: keyed(df, img).join(repeated, ["schema_name", img.key], "left_anti").select("schema_name", *img.columns)
    assert rows(once(repaired)) == rows(once(img.source))
    assert repair.repair_changes(img.source, repaired, img.key, img.columns).count() == 0


def test_nothing_to_repair(spark, img):
    once = img.source.dropDuplicates(["schema_name", img.key])
    none = repair.repair_changes(once, once.select("schema_name", *img.columns), img.key, img.columns)
    assert repair.write_repair_files(none, img.changes.limit(0), new_work_path(spark, "test-repair"), img.key).count() == 0
