"""Reconciliation jobs: work list, source side, verdicts and the full report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakerecon.functions.columns import count_severity, sum_severity
from lakerecon.functions.report_text import report_lines
from lakerecon.jobs.common import ACCOUNT_TABLE, MODIFIED_COLUMN, per_table, store
from lakerecon.operators import compare, ledger
from lakerecon.operators.replay import replay_current_rows
from lakerecon.plans import reconcile as rc
from lakerecon.plans.runs import run_reconcile
from lakerecon.plans.work_list import build_work_list as _build_work_list
from lakerecon.plans.work_list import classify_keys as _classify_keys
from lakerecon.session import new_work_path
from lakerecon.sources.database import source_schema as _source_schema
from lakerecon.sources.report_store import read_report


def build_work_list(spark: SparkSession, root: str, excluded=()) -> DataFrame:
    """Every site schema x catalog table with its key column, keyed flag and source presence."""
    st = store(spark, root)
    return _build_work_list(st.schemas(), st.catalog_rows(), excluded)


def classify_keys(spark: SparkSession, root: str, excluded=()) -> DataFrame:
    """Per catalog table: whether its key can be checked."""
    return _classify_keys(store(spark, root).catalog(), excluded)


def source_schema(spark: SparkSession, root: str) -> DataFrame:
    """Columns and types of each source table, in order, read from metadata only."""
    st = store(spark, root)
    tables = {i.table_name: i.source for i in st.images_with("source")}
    return _source_schema(spark, tables)


def source_key_metrics(spark: SparkSession, root: str, table: str = ACCOUNT_TABLE) -> DataFrame:
    """Source row count, distinct keys and key sum per schema of a keyed table."""
    img = store(spark, root).image(table)
    m = ledger.source_key_metrics(img.source, img.key)
    return m.select("schema_name", F.lit(table).alias("table_name"), "row_count", "distinct_keys", "key_sum")


def source_row_count(spark: SparkSession, root: str) -> DataFrame:
    """Source rows per table and schema, for every table with source data."""
    return per_table(store(spark, root).images_with("source"), lambda i: ledger.source_row_count(i.source), "schema_name")


def _pairs(spark, root) -> DataFrame:
    st = store(spark, root)
    images = [st.image(r["table_name"]) for r in st.catalog_rows()]
    return rc.pair_metrics(st.schemas().select("schema_name"), images)


def metric_diffs(spark: SparkSession, root: str) -> DataFrame:
    """Lake and source metrics of every schema x table, with lake - source differences."""
    return rc.metric_diffs(_pairs(spark, root))


def check_row_count(spark: SparkSession, root: str) -> DataFrame:
    """Row-count verdict for every schema x table with source data."""
    p = _pairs(spark, root).where(~F.col("source_missing"))
    diff = F.col("lake_rows") - F.col("source_rows")
    return p.select(
        "schema_name",
        "table_name",
        "snapshot_rows",
        "inserts",
        "deletes",
        F.col("lake_rows").alias("lake_value"),
        F.col("source_rows").alias("source_value"),
        diff.alias("diff"),
        count_severity(diff).alias("severity"),
    )


def _keyed_pairs(spark, root) -> DataFrame:
    return _pairs(spark, root).where(~F.col("source_missing") & F.col("keyed") & F.col("error").isNull())


def check_distinct_keys(spark: SparkSession, root: str) -> DataFrame:
    """Distinct-key verdict for keyed tables."""
    diff = F.col("lake_distinct") - F.col("source_distinct")
    return _keyed_pairs(spark, root).select(
        "schema_name",
        "table_name",
        F.col("lake_distinct").alias("lake_value"),
        F.col("source_distinct").alias("source_value"),
        diff.alias("diff"),
        count_severity(diff).alias("severity"),
    )


def check_key_sum(spark: SparkSession, root: str, graded: bool = False) -> DataFrame:
    """Key-sum verdict for keyed tables; ``graded`` grades it by the count checks."""
    diff = (F.col("lake_key_sum") - F.col("source_key_sum")).cast("decimal(38,0)")
    row_sev = count_severity(F.col("lake_rows") - F.col("source_rows"))
    dist_sev = count_severity(F.col("lake_distinct") - F.col("source_distinct"))
    return _keyed_pairs(spark, root).select(
        "schema_name",
        "table_name",
        F.col("lake_key_sum").alias("lake_value"),
        F.col("source_key_sum").alias("source_value"),
        diff.alias("diff"),
        sum_severity(diff, row_sev, dist_sev, graded=graded).alias("severity"),
    )


def check_unkeyed(spark: SparkSession, root: str, excluded=()) -> DataFrame:
    """NO_KEY rows in place of the key checks of unkeyed tables with source data."""
    st = store(spark, root)
    wl = _build_work_list(st.schemas(), st.catalog_rows(), excluded).where(~F.col("keyed") & F.col("has_source"))
    none = F.lit(None).cast("decimal(38,0)")
    checks = F.array(F.lit("distinct_keys"), F.lit("key_sum"))
    return wl.select(
        "schema_name", "table_name", "key_column", F.explode(checks).alias("check_name"),
        none.alias("lake_value"), none.alias("source_value"), none.alias("diff"), F.lit("NO_KEY").alias("severity"),
    )


def read_optional_sets(spark: SparkSession, root: str) -> DataFrame:
    """Per pair: which file sets exist, with their file and row counts (missing sets count 0)."""
    st = store(spark, root)
    wl = _build_work_list(st.schemas(), st.catalog_rows())
    parts = []
    for r in st.catalog_rows():
        img = st.image(r["table_name"])
        for part, df, present in (("snapshot", img.snapshot, r["snapshot_data"]), ("change", img.changes, r["change_data"])):
            if present is None or df is None:
                continue
            parts.append(
                df.groupBy("schema_name")
                .agg(F.count_distinct("file_name").alias("files"), F.count(F.lit(1)).alias("rows"))
                .select(F.lit(r["table_name"]).alias("table_name"), F.lit(part).alias("part"), "schema_name", "files", "rows")
            )
    z = F.lit(0).cast("long")
    if not parts:
        return wl.select("schema_name", "table_name", "has_source", *[z.alias(c) for c in ("snapshot_files", "snapshot_rows", "change_files", "change_rows")])
    from lakerecon.jobs.common import union_all

    sets = union_all(parts).groupBy("schema_name", "table_name").agg(
        F.sum(F.when(F.col("part") == "snapshot", F.col("files"))).alias("snapshot_files"),
        F.sum(F.when(F.col("part") == "snapshot", F.col("rows"))).alias("snapshot_rows"),
        F.sum(F.when(F.col("part") == "change", F.col("files"))).alias("change_files"),
        F.sum(F.when(F.col("part") == "change", F.col("rows"))).alias("change_rows"),
    )
    out = wl.join(sets, ["schema_name", "table_name"], "left")
    return out.select(
        "schema_name", "table_name", "has_source",
        *[F.coalesce(F.col(c), z).cast("long").alias(c) for c in ("snapshot_files", "snapshot_rows", "change_files", "change_rows")],
    )


def _run_and_read(spark: SparkSession, root: str, **kw) -> DataFrame:
    path = new_work_path(spark, "report-store")
    run_id = run_reconcile(store(spark, root), path, **kw)
    return read_report(spark, path, run_id).drop("run_id", "run_started_at")


def reconcile_all_tables(spark: SparkSession, root: str) -> DataFrame:
    """Batch run over every site schema x catalog table, appended to a report store under a
    new run id and read back."""
    return _run_and_read(spark, root)


def reconcile_graded(spark: SparkSession, root: str) -> DataFrame:
    """The full report with the key-sum check graded by the count checks."""
    return _run_and_read(spark, root, graded=True)


def reconcile_selected_tables(
    spark: SparkSession, root: str, schemas: str = "FINMAIN,FINBAY,FINHILL", tables: str = "EPISODE_ACCOUNT,GL_POST,RECEIPT"
) -> DataFrame:
    """Reconcile only the listed schemas x listed tables (comma-separated, as on a command line)."""
    return _run_and_read(spark, root, schemas=schemas, tables=tables)


def reconcile_table(spark: SparkSession, root: str, schema_name: str = "FINBAY", table_name: str = ACCOUNT_TABLE) -> DataFrame:
    """The three report rows of one schema and table, computed interactively (nothing stored)."""
    return rc.reconcile_table(store(spark, root), schema_name, table_name)


def report_text_lines(spark: SparkSession, root: str) -> DataFrame:
    """The full report rendered as comma-separated text report lines."""
    return report_lines(rc.reconcile_all(store(spark, root)))


def severity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Counts of report rows per schema, check and severity."""
    return rc.severity_summary(rc.reconcile_all(store(spark, root)))


def _side_metrics(df: DataFrame, key: str, prefix: str) -> DataFrame:
    return ledger.source_key_metrics(df, key).select(
        "schema_name",
        F.col("row_count").alias(f"{prefix}_rows"),
        F.col("distinct_keys").alias(f"{prefix}_distinct"),
        F.col("key_sum").alias(f"{prefix}_key_sum"),
    )


def replay_reconcile(spark: SparkSession, root: str, table: str = ACCOUNT_TABLE) -> DataFrame:
    """Grade source aggregates against the same aggregates over the replayed current rows."""
    st = store(spark, root)
    img = st.image(table)
    cur = replay_current_rows(img.snapshot, img.changes, img.key, [img.key])
    both = _side_metrics(cur, img.key, "lake").join(_side_metrics(img.source, img.key, "source"), "schema_name", "full")
    m = st.schemas().select("schema_name").join(both, "schema_name", "left")
    return m.select("schema_name", F.lit(table).alias("table_name"), F.inline(rc.side_checks()))


def reconcile_settled_keys(
    spark: SparkSession, root: str, cutoff: str = "2020-06-01 00:00:00", table: str = ACCOUNT_TABLE
) -> DataFrame:
    """Compare source and replayed rows of the keys that nothing has changed since ``cutoff``.

    Changes still on their way to the lake then don't count as drift.
    """
    st = store(spark, root)
    img = st.image(table)
    settled = compare.settled_metrics(img.source, img.snapshot, img.changes, img.key, MODIFIED_COLUMN[table], cutoff)
    m = st.schemas().select("schema_name").join(settled, "schema_name", "left")
    return m.select("schema_name", F.inline(rc.side_checks()), F.coalesce("unsettled_keys", F.lit(0).cast("long")).alias("unsettled_keys"))


def ledger_vs_replay_gap(spark: SparkSession, root: str, table: str = ACCOUNT_TABLE) -> DataFrame:
    """Where the counting method and the replay method disagree on the lake side."""
    img = store(spark, root).image(table)
    led = ledger.lake_metrics(img.snapshot, img.changes, img.key, True).select(
        "schema_name",
        F.col("row_count").alias("ledger_rows"),
        F.col("distinct_keys").alias("ledger_distinct"),
        F.col("key_sum").alias("ledger_key_sum"),
    )
    cur = replay_current_rows(img.snapshot, img.changes, img.key, [img.key])
    rep = _side_metrics(cur, img.key, "replay")
    z, zd = F.lit(0).cast("long"), F.lit(0).cast("decimal(38,0)")
    out = led.join(rep, "schema_name", "left")
    rr, rd, rs = (F.coalesce(F.col(c), zz) for c, zz in (("replay_rows", z), ("replay_distinct", z), ("replay_key_sum", zd)))
    return out.select(
        "schema_name",
        "ledger_rows", rr.alias("replay_rows"), (F.col("ledger_rows") - rr).alias("rows_gap"),
        "ledger_distinct", rd.alias("replay_distinct"), (F.col("ledger_distinct") - rd).alias("distinct_gap"),
        "ledger_key_sum", rs.alias("replay_key_sum"), (F.col("ledger_key_sum") - rs).cast("decimal(38,0)").alias("key_sum_gap"),
    )
