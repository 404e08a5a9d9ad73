"""Jobs whose output is approximate or open, checked against brute force."""

import math
import tempfile

from pyspark.sql import functions as F

from lakerecon.jobs import profile
from lakerecon.operators.replay import replay_current_rows
from lakerecon.plans.bisection import key_range_bisection
from lakerecon.sources.images import ReplicaStore
from tests.helpers import duck


def test_approx_distinct_keys_within_bounds(spark, odd):
    got = {r.schema_name: r for r in profile.approx_distinct_keys(spark, odd).collect()}
    con = duck(odd)
    src = dict(con.execute("SELECT schema_name, count(DISTINCT episode_account_id) FROM account_source GROUP BY 1").fetchall())
    lake = dict(
        con.execute(
            "SELECT schema_name, count(DISTINCT k) FROM (SELECT schema_name, episode_account_id k FROM account_snapshot "
            "UNION ALL SELECT schema_name, episode_account_id FROM account_changes WHERE op = 'I') GROUP BY 1"
        ).fetchall()
    )
    for name, r in got.items():
        for est, exact in ((r.source_estimate, src.get(name, 0)), (r.lake_estimate, lake.get(name, 0))):
            assert est == exact if exact < 100 else abs(est - exact) <= 0.05 * exact


def test_lag_quantiles_within_rank_error(spark, sf001):
    got = profile.replication_lag_quantiles(spark, sf001).collect()
    con = duck(sf001)
    lags = con.execute(
        "SELECT 'EPISODE_ACCOUNT' t, schema_name, (epoch_us(strptime(replace(split_part(file_name, '.', 1), '-', ''), "
        "'%Y%m%d%H%M%S%g')) - epoch_us(last_modified)) / 1e6 lag FROM account_changes "
        "WHERE op IN ('I', 'U', 'D') AND last_modified IS NOT NULL"
    ).df()
    for r in got:
        if r.table_name != "EPISODE_ACCOUNT":
            continue
        v = sorted(lags[lags.schema_name == r.schema_name].lag)
        n = len(v)
        assert r.rows == n
        for q, val in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(v) if math.isclose(x, val, abs_tol=1e-6)]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_bisection_finds_exactly_the_differing_keys(spark, odd):
    st = ReplicaStore(spark, odd)
    img = st.image("EPISODE_ACCOUNT")
    cur = replay_current_rows(img.snapshot, img.changes, img.key, img.columns)
    got = {(r.schema_name, r.episode_account_id, r.source_rows, r.lake_rows) for r in key_range_bisection(img.source, cur, img.key, tempfile.mkdtemp(prefix="bisect-") + "/w").collect()}
    s = img.source.where(F.col(img.key).isNotNull()).groupBy("schema_name", img.key).agg(F.count(F.lit(1)).alias("s"))
    lk = cur.where(F.col(img.key).isNotNull()).groupBy("schema_name", img.key).agg(F.count(F.lit(1)).alias("l"))
    both = s.join(lk, ["schema_name", img.key], "full").fillna(0, ["s", "l"]).where("s <> l").collect()
    want = {(r.schema_name, r[img.key], r.s, r.l) for r in both}
    assert got == want and want


def test_bisection_sees_swapped_keys(spark):
    src = spark.createDataFrame([("S", 1), ("S", 4), ("S", 100)], "schema_name string, K bigint")
    lake = spark.createDataFrame([("S", 2), ("S", 3), ("S", 100)], "schema_name string, K bigint")
    got = sorted((r.K, r.source_rows, r.lake_rows) for r in key_range_bisection(src, lake, "K", tempfile.mkdtemp(prefix="bisect-") + "/w", fanout=4, leaf_width=2).collect())
    assert got == [(1, 1, 0), (2, 0, 1), (3, 0, 1), (4, 1, 0)]


def test_quarantine_spreads_a_large_group_of_copies(spark):
    from lakerecon.operators.profile import quarantine_reasons

    # Made-up change rows: one row re-delivered 250 times, plus one unknown flag twice.
    cols = "schema_name string, file_name string, line_no bigint, op string, K bigint"
    rows_ = [("S", "20180101-000000000.csv", 1, "U", 7)] * 250 + [("S", "20180101-000000000.csv", 2, "x", 8)] * 2
    df = spark.createDataFrame(rows_, cols)
    q = quarantine_reasons(df, "K", ["K"], chunk=7)
    got = {r.reason: r["count"] for r in q.groupBy("reason").count().collect()}
    assert got == {"repeated_row": 249, "unknown_flag": 2}
    assert q.rdd.glom().map(len).filter(lambda n: n > 0).count() > 1


def test_clean_changes_are_the_distinct_usable_rows(spark, odd):
    from lakerecon.operators.profile import clean_changes
    from tests.helpers import rows, sql_rows

    img = ReplicaStore(spark, odd).image("EPISODE_ACCOUNT")
    got = clean_changes(img.changes, img.key, img.columns)
    cols, want = sql_rows(
        duck(odd),
        "SELECT DISTINCT * FROM account_changes WHERE op IN ('I', 'U', 'D') AND episode_account_id IS NOT NULL",
    )
    assert got.columns == cols
    assert rows(got) == want
