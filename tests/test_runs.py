"""Report store: two runs append side by side, a restart finishes a run without repeats,
and a broken table turns into ERROR rows without stopping the others."""

import os
import shutil
import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from lakerecon.plans.reconcile import reconcile_all, reconcile_table
from lakerecon.plans.runs import run_reconcile
from lakerecon.sources.images import ReplicaStore
from lakerecon.sources.report_store import read_report, write_report
from tests.helpers import rows


def test_two_runs_append(spark, sf001):
    st = ReplicaStore(spark, sf001)
    path = tempfile.mkdtemp(prefix="store-") + "/report"
    a = run_reconcile(st, path)
    b = run_reconcile(st, path)
    back = read_report(spark, path)
    assert back.select("run_id").distinct().count() == 2
    want = rows(reconcile_all(st))
    for run in (a, b):
        assert rows(back.where(F.col("run_id") == run).drop("run_id", "run_started_at")) == want


def test_restart_redoes_partial_pairs_only(spark, sf001):
    st = ReplicaStore(spark, sf001)
    path = tempfile.mkdtemp(prefix="store-") + "/report"
    names = [r[0] for r in st.schemas().select("schema_name").collect()]
    run_reconcile(st, path, run_id="r1", schemas=names[:5])
    part = reconcile_table(st, names[5], "EPISODE_ACCOUNT").where(F.col("check_name") == "row_count")
    write_report(part, path, "r1", datetime(2020, 1, 1))
    before = rows(read_report(spark, path, "r1"))
    run_reconcile(st, path, run_id="r1")
    after = read_report(spark, path, "r1")
    assert rows(after.drop("run_id", "run_started_at")) == rows(reconcile_all(st))
    assert set(before) <= set(rows(after))
    files = sorted(os.listdir(path + "/run_id=r1"))
    run_reconcile(st, path, run_id="r1")
    assert sorted(os.listdir(path + "/run_id=r1")) == files


def test_broken_table_gives_error_rows(spark, sf001):
    root = tempfile.mkdtemp(prefix="replica-")
    for f in os.listdir(sf001):
        if f.startswith(("account_", "post_", "site_schemas")):
            os.symlink(os.path.join(sf001, f), os.path.join(root, f))
    cat = spark.read.parquet(f"{sf001}/table_catalog.parquet")
    broken = cat.withColumn(
        "source_data", F.when(F.col("table_name") == "GL_POST", F.lit("no_such_table")).otherwise(F.col("source_data"))
    )
    broken.write.parquet(f"{root}/table_catalog.parquet")
    st = ReplicaStore(spark, root)
    rep = reconcile_all(st)
    gl = rep.where(F.col("table_name") == "GL_POST").select("severity").distinct().collect()
    assert [r[0] for r in gl] == ["ERROR"]
    ea = rep.where((F.col("table_name") == "EPISODE_ACCOUNT") & (F.col("severity") != "ERROR")).count()
    assert ea == 14 * 3
    shutil.rmtree(root)


def test_table_failing_at_run_time_gives_error_rows(spark, sf001):
    from decimal import Decimal

    from lakerecon.sources.report_store import read_report

    root = tempfile.mkdtemp(prefix="replica-")
    for f in os.listdir(sf001):
        if f.startswith(("account_", "post_", "site_schemas")):
            os.symlink(os.path.join(sf001, f), os.path.join(root, f))
    # Made-up table whose 38-digit keys overflow any exact sum: it fails only when run.
    big = Decimal("9" * 38)
    key = "schema_name string, BIG_ID decimal(38,0)"
    spark.createDataFrame([("FINMAIN", big), ("FINMAIN", big)], key).write.parquet(f"{root}/big_source.parquet")
    spark.createDataFrame([("FINMAIN", big, "LOAD00000001.csv", 1)], key + ", file_name string, line_no bigint").write.parquet(
        f"{root}/big_snapshot.parquet"
    )
    cat = spark.read.parquet(f"{sf001}/table_catalog.parquet")
    extra = spark.createDataFrame(
        [("BIG_TABLE", "BIG_ID", True, "big_source", "big_snapshot", None)], cat.schema
    )
    cat.unionByName(extra).write.parquet(f"{root}/table_catalog.parquet")
    st = ReplicaStore(spark, root)
    path = tempfile.mkdtemp(prefix="store-") + "/report"
    run = run_reconcile(st, path)
    rep = read_report(spark, path, run)
    big_rows = rep.where(F.col("table_name") == "BIG_TABLE").collect()
    assert len(big_rows) == 14 * 3
    assert {r.severity for r in big_rows} == {"ERROR"}
    assert all(r.detail.startswith("failed:") for r in big_rows)
    others = rep.where(F.col("table_name") != "BIG_TABLE").drop("run_id", "run_started_at")
    assert rows(others) == rows(reconcile_all(ReplicaStore(spark, sf001)))
