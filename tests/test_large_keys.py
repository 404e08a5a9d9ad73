"""Key blocks and runs where rounding or a failing source would lose results."""

from pyspark.sql import functions as F

from lakerecon.operators.compare import key_bucket_drift
from lakerecon.plans.bisection import key_range_bisection
from lakerecon.plans.runs import run_reconcile
from lakerecon.session import new_work_path
from lakerecon.sources.images import ReplicaStore
from lakerecon.sources.report_store import read_report


def keyed(spark, keys):
    return spark.createDataFrame([("S", k) for k in keys], "schema_name string, k long")


def test_blocks_of_keys_beyond_doubles(spark):
    drift = key_bucket_drift(keyed(spark, [9100000000000999999]), keyed(spark, []), "k").collect()
    assert [r.bucket for r in drift] == [9100000000000]


def test_bisection_keeps_keys_near_block_ends(spark):
    source, lake = keyed(spark, [0, 2**40 - 500000, 2**50 - 1]), keyed(spark, [0, 2**50 - 1])
    found = key_range_bisection(source, lake, "k", new_work_path(spark, "test-bisection")).collect()
    assert [(r.k, r.source_rows, r.lake_rows) for r in found] == [(2**40 - 500000, 1, 0)]


def test_failing_source_gives_error_rows(spark, sf001):
    asked = []

    def metrics(img, schemas):
        asked.append(schemas)
        raise LookupError("no such table\nin the database")

    run = run_reconcile(ReplicaStore(spark, sf001), path := new_work_path(spark, "test-report"), source_metrics=metrics)
    failed = read_report(spark, path, run).where("severity = 'ERROR' and detail like '%LookupError%'")
    assert asked and all(asked)
    assert failed.where(F.col("detail").contains("in the database")).count() == failed.count() > 0
