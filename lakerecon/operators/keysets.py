"""Key sets behind the lake metrics, as drill-downs.

Their sizes and sums equal the ledger's numbers: the distinct-key count is the size of
``surviving_keys`` without NULL, and the key sum is the sum of ``upserted_keys`` minus the
sum of deleted keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakerecon.functions.columns import is_flag


def added_keys(snapshot: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Every full-load key and every inserted key, duplicates and NULLs kept, with origin."""
    load = snapshot.select("schema_name", key, F.lit("load").alias("origin"))
    ins = changes.where(is_flag("op", "I")).select("schema_name", key, F.lit("insert").alias("origin"))
    return load.unionByName(ins)


def _keys(df: DataFrame, key: str) -> DataFrame:
    return df.select("schema_name", key)


def surviving_keys(snapshot: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Distinct added keys minus distinct deleted keys (EXCEPT DISTINCT: NULL is a value).

    Both sides are made distinct first (combined on the map side), so repeated copies of a
    key never reach the anti join.
    """
    added = _keys(added_keys(snapshot, changes, key), key).distinct()
    deleted = _keys(changes.where(is_flag("op", "D")), key).distinct()
    return added.subtract(deleted)


def keys_not_updated(snapshot: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Added key occurrences whose key has no update row in the same schema.

    An equi anti join: NULL keys never match, so every NULL added key is kept. NULL-key rows
    bypass the join instead of all hashing to one shuffle partition.
    """
    added = _keys(added_keys(snapshot, changes, key), key)
    updated = _keys(changes.where(is_flag("op", "U") & F.col(key).isNotNull()), key).distinct()
    keyed = added.where(F.col(key).isNotNull()).join(updated, ["schema_name", key], "left_anti")
    return keyed.unionByName(added.where(F.col(key).isNull()))


def upserted_keys(snapshot: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Keys after upserting updates: keys never updated (with duplicates) plus each updated key once."""
    updated_once = _keys(changes.where(is_flag("op", "U")), key).distinct()
    return keys_not_updated(snapshot, changes, key).unionByName(updated_once)
