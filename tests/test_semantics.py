"""Small hand-made histories: the counting (ledger) method against the replay method.

Keys only; the payload column is a constant. Changes are listed in file order.
"""

import pytest
from pyspark.sql import functions as F

from lakerecon.functions.columns import count_severity, sum_severity
from lakerecon.operators.ledger import table_metrics
from lakerecon.operators.replay import replay_current_rows

# name: source keys, snapshot keys, changes (flag + key, None = NULL key), ledger triple,
# severities (row, distinct, sum), graded sum severity, replay triple
CASES = {
    "clean": ([1, 3, 4], [1, 2, 3], ["I4", "U1", "D2"], (3, 3, 8), ("OK", "OK", "OK"), "OK", (3, 3, 8)),
    "snapshot_only": ([1, 2, 3], [1, 2, 3], [], (3, 3, 6), ("OK", "OK", "OK"), "OK", (3, 3, 6)),
    "repeat_update": ([1, 2], [1, 2], ["U2", "U2", "U2"], (2, 2, 3), ("OK", "OK", "OK"), "OK", (2, 2, 3)),
    "update_delete": ([1], [1, 2], ["U2", "D2"], (1, 1, 1), ("OK", "OK", "OK"), "OK", (1, 1, 1)),
    "lost_insert": ([1, 2, 3], [1, 2], ["U1"], (2, 2, 3), ("LOW", "LOW", "HIGH"), "LOW", (2, 2, 3)),
    "reinsert": ([1, 2], [1, 2], ["D2", "I2"], (2, 1, 3), ("OK", "LOW", "OK"), "OK", (2, 2, 3)),
    "reinsert_update": ([1, 2], [1, 2], ["D2", "I2", "U2"], (2, 1, 1), ("OK", "LOW", "HIGH"), "LOW", (2, 2, 3)),
    "overlap": ([1, 2], [1, 2], ["I2"], (3, 2, 5), ("LOW", "OK", "HIGH"), "LOW", (2, 2, 3)),
    "orphan_update": ([1, 5], [1], ["U5"], (1, 1, 6), ("LOW", "LOW", "OK"), "OK", (2, 2, 6)),
    "orphan_delete": ([1], [1], ["D5"], (0, 1, -4), ("LOW", "OK", "HIGH"), "LOW", (1, 1, 1)),
    "double_delete": ([1], [1, 2], ["D2", "D2"], (0, 1, -1), ("LOW", "OK", "HIGH"), "LOW", (1, 1, 1)),
    "null_key": ([1, None], [1, None], [], (1, 1, 1), ("LOW", "OK", "OK"), "OK", (2, 1, 1)),
    "dup_key_update": ([1, 1], [1, 1], ["U1"], (2, 1, 1), ("OK", "OK", "HIGH"), "HIGH", (1, 1, 1)),
    "swapped_key": ([1, 2], [1, 3], [], (2, 2, 4), ("OK", "OK", "HIGH"), "HIGH", (2, 2, 4)),
    "blind_spot": ([1, 4], [2, 3], [], (2, 2, 5), ("OK", "OK", "OK"), "OK", (2, 2, 5)),
    "unknown_flag": ([1], [1], ["X2", "i3"], (1, 1, 1), ("OK", "OK", "OK"), "OK", (1, 1, 1)),
    "changes_only": ([1], [], ["I1"], (1, 1, 1), ("OK", "OK", "OK"), "OK", (1, 1, 1)),
}

SRC = "schema_name string, ITEM_ID bigint, NOTE string"
SNAP = "schema_name string, ITEM_ID bigint, NOTE string, file_name string, line_no bigint"
CHG = "schema_name string, file_name string, line_no bigint, op string, ITEM_ID bigint, NOTE string"


def frames(spark, src, snap, changes):
    s = spark.createDataFrame([("S", k, "n") for k in src], SRC)
    b = spark.createDataFrame([("S", k, "n", "LOAD00000001.csv", i + 1) for i, k in enumerate(snap)], SNAP)
    c = spark.createDataFrame(
        [("S", f"2018010{i + 1}-000000000.csv", 1, ch[0], int(ch[1:]), "n") for i, ch in enumerate(changes)], CHG
    )
    return s, b, c


@pytest.mark.parametrize("case", sorted(CASES))
def test_ledger_and_replay(spark, case):
    src, snap, changes, led, sev, graded, rep = CASES[case]
    s, b, c = frames(spark, src, snap, changes)
    m = table_metrics(s, b, c, "ITEM_ID", True)
    rd = F.col("row_count") - F.col("source_rows")
    dd = F.col("distinct_keys") - F.col("source_distinct")
    kd = F.col("key_sum") - F.col("source_key_sum")
    r = m.select(
        "row_count", "distinct_keys", "key_sum",
        count_severity(rd).alias("a"), count_severity(dd).alias("b"), sum_severity(kd).alias("c"),
        sum_severity(kd, count_severity(rd), count_severity(dd), graded=True).alias("g"),
    ).first()
    assert (r.row_count, r.distinct_keys, int(r.key_sum)) == led
    assert (r.a, r.b, r.c) == sev
    assert r.g == graded
    cur = replay_current_rows(b, c, "ITEM_ID", ["ITEM_ID", "NOTE"])
    agg = cur.agg(F.count(F.lit(1)), F.count_distinct("ITEM_ID"), F.coalesce(F.sum("ITEM_ID"), F.lit(0))).first()
    assert tuple(int(x) for x in agg) == rep
