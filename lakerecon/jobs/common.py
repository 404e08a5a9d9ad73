"""Helpers shared by the jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakerecon.sources.images import ReplicaStore, TableImage

# The keyed account table and the unkeyed ledger table of the hospital billing replica.
ACCOUNT_TABLE = "EPISODE_ACCOUNT"
POSTING_TABLE = "GL_POST"

# The column holding each table's change time, for lag and freshness jobs.
MODIFIED_COLUMN = {ACCOUNT_TABLE: "last_modified", POSTING_TABLE: "modified_at"}


def store(spark: SparkSession, root: str) -> ReplicaStore:
    return ReplicaStore(spark, root)


def keyed_image(spark: SparkSession, root: str, table: str = ACCOUNT_TABLE) -> TableImage:
    img = store(spark, root).image(table)
    if img.key is None:
        raise ValueError(f"{table} has no usable key: {img.error}")
    return img


def union_all(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def per_table(images: list[TableImage], fn, first: str = "table_name") -> DataFrame:
    """Apply ``fn(image)`` to each table and union the results with a table_name column."""
    parts = []
    for img in images:
        df = fn(img)
        df = df.select(F.lit(img.table_name).alias("table_name"), *df.columns)
        parts.append(df)
    out = union_all(parts)
    if first == "schema_name":
        cols = out.columns
        cols.remove("table_name")
        cols.insert(1, "table_name")
        out = out.select(*cols)
    return out
