"""Lake-side jobs: change counts, ledger metrics, key sets and change-order drill-downs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakerecon.jobs.common import ACCOUNT_TABLE, POSTING_TABLE, keyed_image, per_table, store
from lakerecon.operators import changes as ch
from lakerecon.operators import keysets, ledger


def change_counts(spark: SparkSession, root: str) -> DataFrame:
    """I, U, D and other-flag rows per table and schema."""
    return per_table(store(spark, root).images_with("changes"), lambda i: ledger.change_counts(i.changes), "schema_name")


def distinct_updated_keys(spark: SparkSession, root: str, table: str = ACCOUNT_TABLE) -> DataFrame:
    img = keyed_image(spark, root, table)
    return ledger.distinct_updated_keys(img.changes, img.key)


def deleted_key_sum(spark: SparkSession, root: str, table: str = ACCOUNT_TABLE) -> DataFrame:
    img = keyed_image(spark, root, table)
    return ledger.deleted_key_sum(img.changes, img.key)


def _lake(img):
    return ledger.lake_metrics(img.snapshot, img.changes, img.key, img.keyed and img.key is not None)


def _lake_images(spark, root):
    st = store(spark, root)
    return [i for i in st.images() if i.snapshot is not None]


def net_row_count(spark: SparkSession, root: str) -> DataFrame:
    """Lake row count (full load + I - D) per table and schema."""
    return per_table(_lake_images(spark, root), lambda i: _lake(i).select("schema_name", "row_count"), "schema_name")


def net_distinct_keys(spark: SparkSession, root: str, table: str = ACCOUNT_TABLE) -> DataFrame:
    return _lake(keyed_image(spark, root, table)).select("schema_name", "distinct_keys")


def net_key_sum(spark: SparkSession, root: str, table: str = ACCOUNT_TABLE) -> DataFrame:
    return _lake(keyed_image(spark, root, table)).select("schema_name", "key_sum")


def lake_key_metrics(spark: SparkSession, root: str) -> DataFrame:
    """All lake-side metric terms of every table per schema."""
    cols = ["schema_name", "snapshot_rows", "inserts", "deletes", "row_count", "distinct_keys", "key_sum"]
    return per_table(_lake_images(spark, root), lambda i: _lake(i).select(*cols), "schema_name")


def per_key_ledger(spark: SparkSession, root: str, table: str = ACCOUNT_TABLE) -> DataFrame:
    img = keyed_image(spark, root, table)
    return ledger.per_key_ledger(img.snapshot, img.changes, img.key)


def snapshot_key_metrics(spark: SparkSession, root: str, table: str = ACCOUNT_TABLE) -> DataFrame:
    img = keyed_image(spark, root, table)
    return ledger.snapshot_key_metrics(img.snapshot, img.key)


def snapshot_row_count(spark: SparkSession, root: str, table: str = POSTING_TABLE) -> DataFrame:
    return ledger.snapshot_row_count(store(spark, root).image(table).snapshot)


def project_key(spark: SparkSession, root: str, table: str = ACCOUNT_TABLE) -> DataFrame:
    img = keyed_image(spark, root, table)
    return ch.project_key(img.snapshot, img.key)


def filter_changes(spark: SparkSession, root: str, op: str = "U", table: str = ACCOUNT_TABLE) -> DataFrame:
    img = keyed_image(spark, root, table)
    return ch.filter_changes(img.changes, op).select("schema_name", "file_name", "line_no", "op", img.key)


def added_keys(spark: SparkSession, root: str, table: str = ACCOUNT_TABLE) -> DataFrame:
    img = keyed_image(spark, root, table)
    return keysets.added_keys(img.snapshot, img.changes, img.key)


def surviving_keys(spark: SparkSession, root: str, table: str = ACCOUNT_TABLE) -> DataFrame:
    img = keyed_image(spark, root, table)
    return keysets.surviving_keys(img.snapshot, img.changes, img.key)


def keys_not_updated(spark: SparkSession, root: str, table: str = ACCOUNT_TABLE) -> DataFrame:
    img = keyed_image(spark, root, table)
    return keysets.keys_not_updated(img.snapshot, img.changes, img.key)


def upserted_keys(spark: SparkSession, root: str, table: str = ACCOUNT_TABLE) -> DataFrame:
    img = keyed_image(spark, root, table)
    return keysets.upserted_keys(img.snapshot, img.changes, img.key)


def tagged_changes(spark: SparkSession, root: str, table: str = ACCOUNT_TABLE) -> DataFrame:
    img = keyed_image(spark, root, table)
    return ch.tagged_changes(img.changes, img.key)


def change_file_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Change files per table and schema with the time in their names and their apply order."""
    return per_table(store(spark, root).images_with("changes"), lambda i: ch.change_files(i.changes))


def change_sequence(spark: SparkSession, root: str, table: str = ACCOUNT_TABLE) -> DataFrame:
    img = keyed_image(spark, root, table)
    return ch.change_sequence(img.changes, ["file_name", "line_no", "op", img.key])


def latest_update(spark: SparkSession, root: str, table: str = ACCOUNT_TABLE) -> DataFrame:
    img = keyed_image(spark, root, table)
    return ch.latest_update(img.changes, img.key, ["account_status", "balance", "last_modified"])


def key_file_sequence(spark: SparkSession, root: str, table: str = ACCOUNT_TABLE) -> DataFrame:
    img = keyed_image(spark, root, table)
    return ch.key_file_sequence(img.changes, img.key)


def latest_change(spark: SparkSession, root: str, table: str = ACCOUNT_TABLE) -> DataFrame:
    img = keyed_image(spark, root, table)
    out = ch.latest_change(img.changes, img.key, ["last_modified"])
    return out.select("schema_name", img.key, "op", "file_name", "line_no", "last_modified", "total_changes")


