"""Profiling and data-quality jobs over change logs, full loads and sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakerecon.jobs.common import ACCOUNT_TABLE, MODIFIED_COLUMN, POSTING_TABLE, keyed_image, per_table, store, union_all
from lakerecon.operators import compare, profile
from lakerecon.session import new_work_path


def _changes(spark, root):
    return store(spark, root).images_with("changes")


def _modified(img) -> str:
    if img.table_name in MODIFIED_COLUMN:
        return MODIFIED_COLUMN[img.table_name]
    for c in ("last_modified", "modified_at", "updated_at"):
        if c in img.columns:
            return c
    raise ValueError(f"{img.table_name}: no change-time column")


def change_activity_daily(spark: SparkSession, root: str) -> DataFrame:
    return per_table(_changes(spark, root), lambda i: profile.change_activity_daily(i.changes))


def change_file_profile(spark: SparkSession, root: str) -> DataFrame:
    return per_table(_changes(spark, root), lambda i: profile.change_file_profile(i.changes, _modified(i)))


def late_arriving_changes(spark: SparkSession, root: str) -> DataFrame:
    return per_table(_changes(spark, root), lambda i: profile.late_arriving_changes(i.changes, _modified(i)))


def replication_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return per_table(_changes(spark, root), lambda i: profile.replication_lag_quantiles(i.changes, _modified(i)))


def files_outside_glob(spark: SparkSession, root: str, prefix: str = "201") -> DataFrame:
    return per_table(_changes(spark, root), lambda i: profile.files_outside_glob(i.changes, prefix))


def most_changed_keys(spark: SparkSession, root: str, table: str = ACCOUNT_TABLE, top: int = 10) -> DataFrame:
    img = keyed_image(spark, root, table)
    return profile.most_changed_keys(img.changes, img.key, top)


def update_count_histogram(spark: SparkSession, root: str, table: str = ACCOUNT_TABLE) -> DataFrame:
    img = keyed_image(spark, root, table)
    return profile.update_count_histogram(img.changes, img.key)


def approx_distinct_keys(spark: SparkSession, root: str, table: str = ACCOUNT_TABLE) -> DataFrame:
    img = keyed_image(spark, root, table)
    return profile.approx_distinct_keys(img.source, img.snapshot, img.changes, img.key)


def key_anomalies(spark: SparkSession, root: str, table: str = ACCOUNT_TABLE) -> DataFrame:
    img = keyed_image(spark, root, table)
    return profile.key_anomalies(img.snapshot, img.changes, img.key)


def duplicate_keys(spark: SparkSession, root: str, table: str = ACCOUNT_TABLE) -> DataFrame:
    img = keyed_image(spark, root, table)
    return compare.duplicate_keys(img.source, img.key, img.columns, "source").unionByName(
        compare.duplicate_keys(img.snapshot, img.key, img.columns, "snapshot")
    )


def null_key_rows(spark: SparkSession, root: str, table: str = ACCOUNT_TABLE) -> DataFrame:
    img = keyed_image(spark, root, table)
    return compare.null_key_rows(img.source, img.snapshot, img.changes, img.key)


def unkeyed_row_image_diff(spark: SparkSession, root: str, table: str = POSTING_TABLE) -> DataFrame:
    img = store(spark, root).image(table)
    return compare.unkeyed_row_image_diff(img.source, img.snapshot, img.changes, img.columns)


def posting_totals_by_period(spark: SparkSession, root: str, table: str = POSTING_TABLE) -> DataFrame:
    """Debit and credit totals per schema and period, source against full load + I - D."""
    img = store(spark, root).image(table)
    t = compare.amount_totals_by(img.source, img.snapshot, img.changes, ["acc_period"], ["debit_amount", "credit_amount"])
    d = "decimal(38,2)"
    return t.select(
        "schema_name",
        "acc_period",
        F.col("source_debit_amount").alias("source_debit"),
        F.col("lake_debit_amount").alias("lake_debit"),
        (F.col("lake_debit_amount") - F.col("source_debit_amount")).cast(d).alias("debit_diff"),
        F.col("source_credit_amount").alias("source_credit"),
        F.col("lake_credit_amount").alias("lake_credit"),
        (F.col("lake_credit_amount") - F.col("source_credit_amount")).cast(d).alias("credit_diff"),
    )


def replication_freshness(spark: SparkSession, root: str) -> DataFrame:
    imgs = [i for i in store(spark, root).images() if i.source is not None]
    return per_table(imgs, lambda i: profile.replication_freshness(i.source, i.changes, _modified(i)))


def quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined change rows of every table with their reason (not stored)."""
    parts = []
    for img in _changes(spark, root):
        key = img.key if img.keyed else None
        q = profile.quarantine_reasons(img.changes, key, img.columns)
        parts.append(q.select(F.lit(img.table_name).alias("table_name"), *q.columns))
    return union_all(parts)


def quarantine_bad_changes(spark: SparkSession, root: str) -> DataFrame:
    """Set aside unusable change rows in a side table (partitioned by table) and write the
    clean change sets beside it; return the side table.

    Identical rows are grouped once per table and written to shared storage; the rejected
    copies and the clean set are both read from that, so the change rows are shuffled once.
    """
    out = new_work_path(spark, "quarantine")
    rejected = []
    for img in _changes(spark, root):
        key = img.key if img.keyed else None
        gpath = f"{out}/groups/{img.table_name}"
        profile.copy_groups(img.changes, img.columns).write.mode("overwrite").parquet(gpath)
        groups = spark.read.parquet(gpath)
        profile.clean_from_groups(groups, key).write.mode("overwrite").parquet(f"{out}/clean/{img.table_name}")
        q = profile.quarantine_from_groups(groups, key)
        rejected.append(q.select(F.lit(img.table_name).alias("table_name"), *q.columns))
    union_all(rejected).write.mode("overwrite").partitionBy("table_name").parquet(f"{out}/rejected")
    cols = ["table_name", "schema_name", "file_name", "line_no", "op", "key_value", "reason"]
    return spark.read.parquet(f"{out}/rejected").select(*cols)


def reordered_keys(spark: SparkSession, root: str, table: str = ACCOUNT_TABLE) -> DataFrame:
    """Keys whose file-order history disagrees with their change-time order."""
    img = keyed_image(spark, root, table)
    return profile.reordered_keys(img.changes, img.key, _modified(img))
