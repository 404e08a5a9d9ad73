"""Plan shape: built-in expressions only, partial aggregation before shuffles, one scan per
table image, and no data-sized single-partition window."""

from lakerecon.jobs import profile, reconcile


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plan(spark, sf001):
    from lakerecon.plans.reconcile import reconcile_all
    from lakerecon.sources.images import ReplicaStore

    p = plan(reconcile_all(ReplicaStore(spark, sf001)))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p
    assert "partial_sum" in p
    for t in ("account_source", "account_snapshot", "account_changes", "post_source", "post_snapshot", "post_changes"):
        assert p.count(f"{t}.parquet") == 1, t


def test_top_keys_limit_before_shuffle(spark, sf001):
    p = plan(profile.most_changed_keys(spark, sf001))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_no_data_sized_single_partition(spark, sf001):
    from lakerecon.jobs import keys

    for df in (keys.change_sequence(spark, sf001), keys.key_file_sequence(spark, sf001), reconcile.reconcile_table(spark, sf001)):
        lines = plan(df).splitlines()
        for i, line in enumerate(lines):
            if "Exchange SinglePartition" in line:
                # Only the per-partition row counts (one row per sort partition) meet in one task.
                assert "keys=[_pid" in lines[i + 1], line


def test_restart_schema_filter_reaches_scan(spark, sf001):
    from lakerecon.plans.reconcile import restrict_schemas
    from lakerecon.sources.images import ReplicaStore

    img = restrict_schemas(ReplicaStore(spark, sf001).image("EPISODE_ACCOUNT"), ["FINMAIN", "FINBAY"])
    for df in (img.source, img.snapshot, img.changes):
        p = plan(df)
        assert "PushedFilters" in p and "In(schema_name" in p


def test_one_schema_is_filtered_in_every_scan(spark, sf001):
    assert plan(reconcile.reconcile_table(spark, sf001)).count("EqualTo(schema_name,FINBAY)") == 3
