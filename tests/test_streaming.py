"""Streaming jobs reach the batch answers when changes arrive in pieces and out of order."""

import tempfile
from dataclasses import replace

from pyspark.sql import functions as F

from lakerecon.operators.ledger import lake_metrics
from lakerecon.operators.replay import replay_current_rows
from lakerecon.plans.reconcile import reconcile_pairs
from lakerecon.sources.images import ReplicaStore
from lakerecon.streaming.alerts import current_alerts, start_alert_stream
from lakerecon.streaming.change_ledger import start_ledger_stream, stream_lake_metrics
from lakerecon.streaming.current_rows import read_current_rows, start_current_rows_stream
from tests.helpers import rows


def arrivals(spark, changes):
    path = tempfile.mkdtemp(prefix="arrive-") + "/in"
    changes.repartition(5, F.pmod(F.xxhash64("file_name"), F.lit(5))).write.parquet(path)
    return spark.readStream.schema(changes.schema).option("maxFilesPerTrigger", 1).parquet(path)


def test_stream_ledger_equals_batch(spark, odd):
    img = ReplicaStore(spark, odd).image("EPISODE_ACCOUNT")
    out = tempfile.mkdtemp(prefix="stream-")
    stream = arrivals(spark, img.changes)
    start_ledger_stream(stream, img.key, out + "/log", out + "/ckpt").awaitTermination()
    got = stream_lake_metrics(spark, out + "/log", img.snapshot, img.key, True)
    want = lake_metrics(img.snapshot, img.changes, img.key, True)
    assert rows(got.select(*want.columns)) == rows(want)
    # A restart with nothing new changes nothing.
    start_ledger_stream(stream, img.key, out + "/log", out + "/ckpt").awaitTermination()
    again = stream_lake_metrics(spark, out + "/log", img.snapshot, img.key, True)
    assert rows(again.select(*want.columns)) == rows(want)


def test_alerts_follow_each_batch_and_resume(spark, odd):
    store = ReplicaStore(spark, odd)
    img, schemas = store.image("EPISODE_ACCOUNT"), store.schemas().select("schema_name")
    base = tempfile.mkdtemp(prefix="alerts-")
    late = F.col("file_name") >= "20190101"
    stream = spark.readStream.schema(img.changes.schema).option("recursiveFileLookup", "true")

    def expected(changes):
        report = reconcile_pairs(spark, schemas, [replace(img, changes=changes)])
        return rows(report.where(F.col("severity").isin("LOW", "MEDIUM", "HIGH")).select(*found.columns))

    for name, part, so_far in (("a", ~late, img.changes.where(~late)), ("b", late, img.changes)):
        img.changes.where(part).coalesce(1).write.parquet(f"{base}/in/{name}")
        start_alert_stream(stream.parquet(base + "/in"), schemas, img, base + "/out", base + "/ckpt").awaitTermination()
        found = current_alerts(spark, base + "/out")
        assert rows(found) == expected(so_far)
    assert spark.read.parquet(base + "/out/alerts").select("batch_id").distinct().count() >= 3


def test_stream_current_rows_equal_replay(spark, odd):
    img = ReplicaStore(spark, odd).image("EPISODE_ACCOUNT")
    out = tempfile.mkdtemp(prefix="stream-")
    for q in start_current_rows_stream(arrivals(spark, img.changes), img.key, img.columns, out + "/t", out + "/c"):
        q.awaitTermination()
    got = read_current_rows(spark, out + "/t", img.snapshot, img.key, img.columns)
    assert rows(got) == rows(replay_current_rows(img.snapshot, img.changes, img.key, img.columns))


def test_stream_ledger_resumes_after_stop(spark, odd):
    img = ReplicaStore(spark, odd).image("EPISODE_ACCOUNT")
    base = tempfile.mkdtemp(prefix="resume-")
    inbox, log, ckpt = base + "/in", base + "/log", base + "/ckpt"
    part = F.pmod(F.xxhash64("file_name"), F.lit(4))
    img.changes.where(part < 2).write.parquet(inbox + "/first")
    stream = spark.readStream.schema(img.changes.schema).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", 1)
    start_ledger_stream(stream.parquet(inbox), img.key, log, ckpt).awaitTermination()
    batches_before = spark.read.parquet(log).select("batch_id").distinct().count()
    img.changes.where(part >= 2).write.parquet(inbox + "/second")
    start_ledger_stream(stream.parquet(inbox), img.key, log, ckpt).awaitTermination()
    got = stream_lake_metrics(spark, log, img.snapshot, img.key, True)
    want = lake_metrics(img.snapshot, img.changes, img.key, True)
    assert rows(got.select(*want.columns)) == rows(want)
    assert spark.read.parquet(log).select("batch_id").distinct().count() > batches_before


def test_stream_current_rows_compaction(spark, odd):
    from lakerecon.streaming.current_rows import compact_current_rows

    img = ReplicaStore(spark, odd).image("EPISODE_ACCOUNT")
    base = tempfile.mkdtemp(prefix="compact-")
    inbox, out, ckpt = base + "/in", base + "/t", base + "/c"
    part = F.pmod(F.xxhash64("file_name"), F.lit(4))
    stream = spark.readStream.schema(img.changes.schema).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", 2)
    img.changes.where(part < 2).write.parquet(inbox + "/first")
    for q in start_current_rows_stream(stream.parquet(inbox), img.key, img.columns, out, ckpt):
        q.awaitTermination()
    assert compact_current_rows(spark, out, img.snapshot, img.key, img.columns) == 0
    assert compact_current_rows(spark, out, img.snapshot, img.key, img.columns) is None
    img.changes.where(part >= 2).write.parquet(inbox + "/second")
    for q in start_current_rows_stream(stream.parquet(inbox), img.key, img.columns, out, ckpt):
        q.awaitTermination()
    want = rows(replay_current_rows(img.snapshot, img.changes, img.key, img.columns))
    assert rows(read_current_rows(spark, out, img.snapshot, img.key, img.columns)) == want
    assert compact_current_rows(spark, out, img.snapshot, img.key, img.columns) == 1
    assert rows(read_current_rows(spark, out, img.snapshot, img.key, img.columns)) == want


def test_current_rows_read_their_inputs_once(spark):
    from lakerecon.streaming.current_rows import compact_current_rows

    base = tempfile.mkdtemp(prefix="once-")
    columns = ["ITEM_ID", "NOTE"]
    spark.createDataFrame(
        [("A", 1, "kept twice"), ("A", 1, "kept twice"), ("A", 2, "old"), ("A", 2, "older"), ("A", 3, "gone"), ("A", None, "x"), ("A", None, "x"), ("B", 2, None)],
        "schema_name string, ITEM_ID bigint, NOTE string",
    ).write.parquet(base + "/loaded")
    loaded = spark.read.parquet(base + "/loaded")
    changes = spark.createDataFrame(
        [("A", "2.csv", 1, "U", 2, "new"), ("A", "1.csv", 1, "U", 2, "late"), ("A", "2.csv", 2, "D", 3, None), ("A", "2.csv", 3, "I", None, "y"), ("B", "2.csv", 1, "x", 2, "no flag")],
        "schema_name string, file_name string, line_no bigint, op string, ITEM_ID bigint, NOTE string",
    )
    want = [("A", 1, "kept twice"), ("A", 1, "kept twice"), ("A", 2, "new"), ("A", None, "x"), ("A", None, "x"), ("A", None, "y"), ("B", 2, None)]
    for q in start_current_rows_stream(arrivals(spark, changes), "ITEM_ID", columns, base + "/t", base + "/c"):
        q.awaitTermination()

    def plan(df):
        return df._jdf.queryExecution().optimizedPlan().toString()

    current = read_current_rows(spark, base + "/t", loaded, "ITEM_ID", columns)
    assert rows(current) == sorted(want, key=repr)
    # The full load, the logged keys, their latest images and the NULL-key inserts.
    assert plan(current).count("Relation [") == 4
    compact_current_rows(spark, base + "/t", loaded, "ITEM_ID", columns)
    current = read_current_rows(spark, base + "/t", loaded, "ITEM_ID", columns)
    assert rows(current) == sorted(want, key=repr)
    assert plan(current).count("Relation [") == 1 and "Join" not in plan(current)
