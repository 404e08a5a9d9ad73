"""Stored versions and key counts: only what is new is read or written, and results equal a full run."""

import os
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from lakerecon.plans.reconcile import reconcile_all, severity_summary
from lakerecon.plans.runs import run_reconcile
from lakerecon.plans.stored_ledger import NEW, reconcile_incremental
from lakerecon.session import new_work_path
from lakerecon.sources.images import ReplicaStore
from lakerecon.sources.report_store import report_run_changes, write_report
from tests.helpers import rows


@pytest.fixture(scope="module")
def store(spark, odd):
    return ReplicaStore(spark, odd)


def test_report_from_stored_counts(spark, store):
    images = [store.image(r["table_name"]) for r in store.catalog_rows()]
    cut = lambda old: [i if i.changes is None else replace(i, changes=i.changes.where(F.col("file_name") < "20190601")) for i in images] if old else images
    path, reports = new_work_path(spark, "test-ledger"), []
    for old in (True, False, False):
        reports.append(reconcile_incremental(spark, store.schemas(), cut(old), path).cache())
        assert reports[-1].count() == 294
    full = rows(reconcile_all(store))
    assert rows(reports[1].drop(NEW)) == rows(reports[2].drop(NEW)) == full != rows(reports[0].drop(NEW))
    seen = [r.where("check_name = 'row_count' and table_name = 'EPISODE_ACCOUNT'").agg(F.sum(NEW)).first()[0] for r in reports]
    assert seen[2] == 0 < seen[1] and seen[0] + seen[1] == store.image("EPISODE_ACCOUNT").changes.count()


def test_later_runs_read_no_older_rows(spark, store, monkeypatch):
    img, path = store.image("GL_POST"), new_work_path(spark, "test-ledger")
    reconcile_incremental(spark, store.schemas(), [img], path).collect()
    unreadable = img.snapshot.withColumn("schema_name", F.raise_error(F.lit("the full load was read")).cast("string"))
    again = reconcile_incremental(spark, store.schemas(), [replace(img, snapshot=unreadable)], path)
    assert rows(severity_summary(again)) == rows(severity_summary(reconcile_all(store).where("table_name = 'GL_POST'")))


def test_compared_runs(spark, store):
    path, report = new_work_path(spark, "test-runs"), reconcile_all(store).where("table_name = 'EPISODE_ACCOUNT'").cache()
    worse = report.withColumn("diff", F.when(F.col("schema_name") == "FINBAY", F.col("diff") - 1000).otherwise(F.col("diff")))
    # The later run has the id that sorts first.
    write_report(report.where("schema_name <> 'FINMAIN'"), path, "b", datetime(2020, 1, 1))
    write_report(worse, path, "a", datetime(2020, 1, 2))
    found = report_run_changes(spark, path)
    assert {(r.schema_name, r.check_name) for r in found.collect()} == {
        (s, c) for s in ("FINBAY", "FINMAIN") for c in ("row_count", "distinct_keys", "key_sum")
    }
    alone = found.where("schema_name = 'FINMAIN'").collect()
    assert all(r.earlier_severity is None and r.later_severity and r.growth is None for r in alone)
    assert report_run_changes(spark, path, "a", "a").count() == 0
    swapped = report_run_changes(spark, path, "a", "b").select(
        "schema_name", "table_name", "check_name", "later_severity", "earlier_severity", "later_diff", "earlier_diff", (-F.col("growth")).alias("growth")
    )
    assert rows(swapped) == rows(found)


def test_text_report_of_a_run(spark, store):
    path, folder = new_work_path(spark, "test-runs"), new_work_path(spark, "test-text")
    run = run_reconcile(store, path, schemas="FINBAY", tables="EPISODE_ACCOUNT,GL_POST", text_reports=folder)
    run_reconcile(store, path, run_id=run, schemas="FINBAY", tables="EPISODE_ACCOUNT,GL_POST", text_reports=folder)
    assert [name.endswith(run) and name[:2] == "20" for name in os.listdir(folder)] == [True]
    lines = [r.value for r in spark.read.text(f"{folder}/*").collect()]
    assert len(lines) == 6 and sum(line.startswith("**RowCount**,FINBAY,") for line in lines) == 2
