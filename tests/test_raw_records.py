"""Damaged records are set aside with their faults, and sound ones go on typed; made-up files."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import types as T

from lakerecon.plans.reconcile import reconcile_all
from lakerecon.session import new_work_path
from lakerecon.sources.images import ReplicaStore
from lakerecon.sources.raw_records import check_records, split_records

COLUMNS = T.StructType().add("ID", "long").add("COST", T.DecimalType(6, 2)).add("SEEN", T.TimestampNTZType()).add("NOTE", "string")
RECORDS = [
    '1,10.50,2020-01-02 03:04:05.000006,"two\nlines, ""quoted"""',
    "2,,,",
    "x1,1.239,2020-13-01 00:00:00,plain",
    "4,12345.00,yesterday",
    '5,1,,"a,b",',
    '6,1.5000,2020-01-01 00:00:00,"unquoted "',
    " 7,+2,2020,7",
    "8",
]


@pytest.fixture(scope="module")
def parts(spark, tmp_path_factory):
    lake = tmp_path_factory.mktemp("lake")
    (lake / "FINBAY" / "ITEM").mkdir(parents=True)
    (lake / "FINBAY" / "ITEM" / "LOAD00000001.csv").write_text("\n".join(RECORDS) + "\n")
    checked = check_records(spark, str(lake), "ITEM", COLUMNS)
    return split_records(checked, COLUMNS, new_work_path(spark, "test-records"))


def test_sound_records_are_typed(parts):
    assert [f.dataType for f in parts[0].schema[2:]] == [f.dataType for f in COLUMNS]
    assert sorted(tuple(r)[2:] for r in parts[0].collect()) == [
        (1, Decimal("10.50"), datetime(2020, 1, 2, 3, 4, 5, 6), 'two\nlines, "quoted"'),
        (2, None, None, None),
        (6, Decimal("1.50"), datetime(2020, 1, 1), "unquoted "),
    ]


def test_faults(parts):
    faults = {r.ID: {(f.fault, f.column_name, f.raw_value) for f in r.faults} for r in parts[1].collect()}
    bad = "unreadable_value"
    assert faults == {
        "x1": {(bad, "ID", "x1"), (bad, "COST", "1.239"), (bad, "SEEN", "2020-13-01 00:00:00")},
        "4": {(bad, "COST", "12345.00"), (bad, "SEEN", "yesterday"), ("missing_field", None, None)},
        "5": {("extra_field", None, None)},
        " 7": {(bad, "ID", " 7"), (bad, "SEEN", "2020")},
        "8": {("missing_field", None, None)},
    }


def test_no_files(spark, tmp_path):
    sound, bad = split_records(check_records(spark, str(tmp_path), "ITEM", COLUMNS), COLUMNS, new_work_path(spark, "test-records"))
    assert sound.count() == bad.count() == 0


def test_broken_keys_fail_alone(spark):
    """Keys of a scaled type are whole numbers in one schema and fractions in another."""
    root, rows = new_work_path(spark, "test-keys"), [("A", "1"), ("A", "99999999999999999999"), ("B", "2"), ("B", "2.5"), ("C", None)]
    key = "cast(k as decimal(38,10)) ITEM_ID"
    spark.createDataFrame(rows, "schema_name string, k string").selectExpr("schema_name", key).write.parquet(f"{root}/source.parquet")
    changes = [("A", "f", 1, "I", "1"), ("A", "f", 2, "X", "0.5"), ("C", "f", 1, "D", "0.1")]
    frame = spark.createDataFrame(changes, "schema_name string, file_name string, line_no long, op string, k string")
    frame.selectExpr("schema_name", "file_name", "line_no", "op", key).write.parquet(f"{root}/changes.parquet")
    spark.createDataFrame([(s,) for s in "ABC"], "schema_name string").write.parquet(f"{root}/site_schemas.parquet")
    catalog = "table_name string, key_column string, keyed boolean, source_data string, snapshot_data string, change_data string"
    spark.createDataFrame([("ITEM", "ITEM_ID", None, "source", None, "changes")], catalog).write.parquet(f"{root}/table_catalog.parquet")
    report = {(r.schema_name, r.check_name): (r.severity, r.source_value) for r in reconcile_all(ReplicaStore(spark, root)).collect()}
    assert report["A", "key_sum"] == ("HIGH", 10**20) and report["A", "row_count"] == ("LOW", 2)
    assert {v for (s, _), v in report.items() if s != "A"} == {("ERROR", None)}
