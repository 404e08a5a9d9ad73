"""Reports from counts per key that are kept between runs.

The lake metrics only need how many full-load, insert, update and delete rows each key has, and such counts
add up. They are stored with the last change file read for each schema, so the next run reads newer
change files only, and neither the full load nor older files. Source rows are read afresh each time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakerecon.operators.ledger import key_counts, ledger_rows, metrics_of_counts
from lakerecon.plans.incremental import applied_files, newer_changes, versions
from lakerecon.plans.reconcile import image_pair_metrics, report_from_metrics
from lakerecon.sources.images import TableImage

# Counts the change rows that a run was the first to read.
NEW = "new_change_rows"


def refresh_counts(spark: SparkSession, path: str, img: TableImage) -> DataFrame:
    """The stored counts per schema and key of one table, brought up to date with its change files.

    The first run counts the full load and all change files. A run writes a new version if it finds new
    files; one that fails before its record is complete leaves the earlier version in force.
    """
    key, known = img.key if img.keyed else None, versions(spark, path)
    if known:
        stored = spark.read.parquet(f"{path}/counts/version={known[-1]}").withColumn(NEW, F.lit(0).cast("long"))
        record = spark.read.parquet(f"{path}/record/version={known[-1]}")
        new = newer_changes(img.changes, record)
        files = record.unionByName(applied_files(new)).groupBy("schema_name").agg(F.max("last_file").alias("last_file"))
        if new.isEmpty():
            return stored
    else:
        stored = ledger_rows(img.snapshot, None, key).withColumn(NEW, F.lit(0).cast("long"))
        new, files = img.changes, applied_files(img.changes)
    counted = stored.unionByName(ledger_rows(None, new, key).withColumn(NEW, F.lit(1).cast("long")))
    version = known[-1] + 1 if known else 1
    key_counts(counted).write.mode("overwrite").parquet(f"{path}/counts/version={version}")
    files.write.mode("overwrite").parquet(f"{path}/record/version={version}")
    return spark.read.parquet(f"{path}/counts/version={version}")


def reconcile_incremental(
    spark: SparkSession, schemas: DataFrame, images: list[TableImage], path: str, graded: bool = False
) -> DataFrame:
    """The report of every schema x table from the counts stored below ``path``, which it brings up to date.

    Adds ``new_change_rows``: how many change rows of the pair were read for the first time.
    """
    pairs, new = [], [spark.createDataFrame([], f"schema_name string, table_name string, {NEW} long")]
    for img in images:
        metrics = None
        if img.error is None:
            counts = refresh_counts(spark, f"{path}/{img.table_name}", img)
            source = ledger_rows(None, None, img.key if img.keyed else None, img.source)
            metrics = metrics_of_counts(key_counts(source.unionByName(counts.drop(NEW))), img.keyed, with_source=True)
            new.append(counts.groupBy("schema_name").agg(F.sum(NEW).alias(NEW)).withColumn("table_name", F.lit(img.table_name)))
        pairs.append(image_pair_metrics(schemas.select("schema_name"), img, metrics))
    union = lambda parts: reduce(lambda a, b: a.unionByName(b), parts)
    report = report_from_metrics(union(pairs), graded=graded).join(union(new), ["schema_name", "table_name"], "left")
    return report.withColumn(NEW, F.coalesce(NEW, F.lit(0).cast("long")))
