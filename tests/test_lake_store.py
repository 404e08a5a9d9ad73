"""Reports from raw lake files, and keys typed as scaled decimals."""

import tempfile
from decimal import Decimal

from pyspark.sql import types as T

from lakerecon.operators.profile import approx_distinct_keys
from lakerecon.plans.runs import run_reconcile
from lakerecon.sources.images import ReplicaStore
from lakerecon.sources.report_store import read_report

CATALOG = "table_name string, key_column string, keyed boolean, source_data string, snapshot_data string, change_data string"


def replica(spark, schemas, catalog):
    root = tempfile.mkdtemp(prefix="replica-")
    spark.createDataFrame([(s,) for s in schemas], "schema_name string").write.parquet(f"{root}/site_schemas.parquet")
    spark.createDataFrame(catalog, CATALOG).write.parquet(f"{root}/table_catalog.parquet")
    return root


def report(spark, store, **kw):
    path = tempfile.mkdtemp(prefix="store-") + "/report"
    found = read_report(spark, path, run_reconcile(store, path, **kw)).collect()
    return {(r.table_name, r.schema_name, r.check_name): r for r in found}


def test_scaled_decimal_keys(spark):
    root = replica(spark, ["S1"], [(t, "ITEM_ID", None, f"{t}_source", f"{t}_load", None) for t in ("WHOLE", "PARTS")])
    key = T.StructType([T.StructField("schema_name", T.StringType()), T.StructField("ITEM_ID", T.DecimalType(38, 10))])
    for table, last in (("WHOLE", "9007199254740993"), ("PARTS", "1.5")):
        rows = spark.createDataFrame([("S1", Decimal(1)), ("S1", Decimal(last))], key)
        rows.write.parquet(f"{root}/{table}_source.parquet")
        rows.selectExpr("*", "'LOAD00000001.csv' file_name", "1L line_no").write.parquet(f"{root}/{table}_load.parquet")
    store = ReplicaStore(spark, root)
    got = report(spark, store)
    assert got["WHOLE", "S1", "key_sum"].lake_value == 9007199254740994
    assert {r.severity for k, r in got.items() if k[0] == "WHOLE"} == {"OK"}
    assert {r.severity for k, r in got.items() if k[0] == "PARTS"} == {"ERROR"}
    img = store.image("WHOLE")
    assert [tuple(r) for r in approx_distinct_keys(img.source, img.snapshot, img.changes, img.key).collect()] == [("S1", 2, 2)]
