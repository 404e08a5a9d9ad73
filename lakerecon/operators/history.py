"""The history of every key as versions with the time they were valid, kept as a table.

The lake changes at the times of its change files. Within a file the last row of a key decides, so
the log shrinks to one row per key and file before anything else happens (combined on the map
side), and a key that receives a large share of all changes has no more rows than there are files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakerecon.functions.columns import change_file_time, is_valid_flag

VALIDITY = ["valid_from", "valid_to"]


def _file_images(changes: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """What each change file left of each of its keys: ``valid_from``, ``op`` and the image."""
    payload = [c for c in columns if c != key]
    rows = changes.where(is_valid_flag("op") & F.col(key).isNotNull() & change_file_time("file_name").isNotNull())
    last = rows.groupBy("schema_name", key, "file_name").agg(F.max(F.struct("line_no", "op", *payload)).alias("last"))
    image = [F.col("last")[c].alias(c) for c in ["op", *payload]]
    return last.select("schema_name", key, change_file_time("file_name").alias("valid_from"), *image)


def _closed(versions: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """End each version at its key's next change, and drop what a delete left.

    Versions without ``valid_from`` came with the full load; several of one key all end at its first change.
    """
    own = Window.partitionBy("schema_name", key)
    following = F.lead("valid_from").over(own.orderBy("valid_from"))
    valid_to = F.when(F.col("valid_from").isNull(), F.min("valid_from").over(own)).otherwise(following)
    return versions.withColumn("valid_to", valid_to).where("op <> 'D'").select("schema_name", *columns, *VALIDITY)


def key_history(snapshot: DataFrame, changes: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """All versions of the non-NULL keys: ``schema_name``, ``columns``, ``valid_from`` and ``valid_to``.

    A version is valid from its change file's time (NULL for the full load) until just before the time of its key's
    next change file (NULL if none). Rows with another flag than I, U or D, and files whose names hold no time,
    don't count. An image that a change left as it was starts a version, too.
    """
    loaded = snapshot.where(F.col(key).isNotNull()).select(
        "schema_name", *columns, F.lit("I").alias("op"), F.lit(None).cast("timestamp_ntz").alias("valid_from")
    )
    return _closed(loaded.unionByName(_file_images(changes, key, columns)), key, columns)


def extend_history(history: DataFrame, changes: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """The history with change files added that are all newer than those in it.

    Only the open versions of changed keys meet the new changes; all others are passed on as they are.
    """
    new = _file_images(changes, key, columns)
    first = new.groupBy("schema_name", key).agg(F.min("valid_from").alias("_next"))
    ended = history.join(first, ["schema_name", key], "left").withColumn("valid_to", F.coalesce("valid_to", "_next")).drop("_next")
    return ended.select("schema_name", *columns, *VALIDITY).unionByName(_closed(new, key, columns))


def rows_at(history: DataFrame, as_of: str) -> DataFrame:
    """The rows that the lake held at a time such as '2019-01-01 00:00:00'."""
    t = F.lit(as_of).cast("timestamp_ntz")
    began = F.col("valid_from").isNull() | (F.col("valid_from") <= t)
    return history.where(began & (F.col("valid_to").isNull() | (F.col("valid_to") > t))).drop(*VALIDITY)
