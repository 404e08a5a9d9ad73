"""Properties over generated change logs.

Each generated history becomes one schema of a single DataFrame, so one Spark job checks
many histories. The ledger must equal plain set algebra on any log (repeats, unknown flags,
NULL keys, orphans), and must equal the replay method on clean logs where keys are unique,
non-NULL and never reused.
"""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakerecon.operators.ledger import lake_metrics
from lakerecon.operators.replay import replay_current_rows

SNAP = "schema_name string, K bigint, V string, file_name string, line_no bigint"
CHG = "schema_name string, file_name string, line_no bigint, op string, K bigint, V string"

keys = st.one_of(st.none(), st.integers(min_value=1, max_value=8))
flags = st.sampled_from(["I", "U", "D", "X", "u", " D"])
history = st.tuples(st.lists(keys, max_size=6), st.lists(st.tuples(flags, keys), max_size=10))


def expected(snapshot, changes):
    ins = [k for f, k in changes if f == "I"]
    upd = {k for f, k in changes if f == "U" and k is not None}
    dels = [k for f, k in changes if f == "D"]
    added = [k for k in snapshot + ins if k is not None]
    rows = sum(k is not None for k in snapshot) + len(ins) - len(dels)
    distinct = len(set(added) - {k for k in dels if k is not None})
    ksum = sum(k for k in added if k not in upd) + sum(upd) - sum(k for k in dels if k is not None)
    return rows, distinct, ksum


def frames(spark, histories):
    snap, chg = [], []
    for n, (s, c) in enumerate(histories):
        name = f"S{n}"
        snap += [(name, k, "v", "LOAD00000001.csv", i + 1) for i, k in enumerate(s)]
        chg += [(name, f"201801{i // 3 + 1:02d}-000000000.csv", i % 3 + 1, f, k, f"v{i}") for i, (f, k) in enumerate(c)]
    return spark.createDataFrame(snap, SNAP), spark.createDataFrame(chg, CHG)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(history, min_size=1, max_size=12))
def test_ledger_equals_set_algebra(spark, histories):
    snap, chg = frames(spark, histories)
    got = {r.schema_name: (r.row_count, r.distinct_keys, int(r.key_sum)) for r in lake_metrics(snap, chg, "K", True).collect()}
    for n, (s, c) in enumerate(histories):
        if s or c:
            assert got[f"S{n}"] == expected(s, c), (s, c)


@st.composite
def clean_history(draw):
    """Unique keys: some loaded, some inserted later; each key updated or deleted at most
    after it exists, and never inserted again."""
    pool = draw(st.lists(st.integers(min_value=1, max_value=50), unique=True, max_size=10))
    cut = draw(st.integers(min_value=0, max_value=len(pool)))
    loaded, inserted = pool[:cut], pool[cut:]
    changes = [("I", k) for k in inserted]
    for k in pool:
        for _ in range(draw(st.integers(min_value=0, max_value=2))):
            changes.append(("U", k))
        if draw(st.booleans()):
            changes.append(("D", k))
    return loaded, changes


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(clean_history(), min_size=1, max_size=10))
def test_ledger_equals_replay_on_clean_logs(spark, histories):
    snap, chg = frames(spark, histories)
    led = {r.schema_name: (r.row_count, r.distinct_keys, int(r.key_sum)) for r in lake_metrics(snap, chg, "K", True).collect()}
    cur = replay_current_rows(snap, chg, "K", ["K", "V"])
    rep = cur.groupBy("schema_name").agg(F.count(F.lit(1)), F.count_distinct("K"), F.coalesce(F.sum("K"), F.lit(0))).collect()
    rep = {r[0]: (r[1], r[2], int(r[3])) for r in rep}
    for name, triple in led.items():
        assert rep.get(name, (0, 0, 0)) == triple
