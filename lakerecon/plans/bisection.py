"""Locate differences by bisecting the key range, asking each side only for counts and sums.

This is how a difference is narrowed down when the source can only answer aggregate
questions cheaply. Keys are placed in blocks of width F^(D-L) above the schema's lowest
key at level L (F = ``fanout``), so blocks nest exactly. Level 0 compares whole schemas;
each further level compares only the sub-blocks of blocks that differed, until blocks are
at most ``leaf_width`` wide; then the keys inside the differing leaf blocks are listed.
Blocks are compared on row count, key sum and the sum of a 32-bit hash of the key, so
that key sets with equal counts and sums still differ. Each level is one grouped
aggregation over a narrow key table written once to shared storage, plus a join with the
table of blocks that differed one level up; each level's result is written too, which
cuts the lineage of the iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakerecon.functions.columns import whole_quotient

DEC = "decimal(38,0)"


def _big(n: int):
    """An exact whole-number literal of any size up to 38 digits."""
    return F.lit(str(n)).cast(DEC)


def _narrow(source: DataFrame, lake: DataFrame, key: str) -> DataFrame:
    k = F.col(key)

    def side(df, s):
        # h: a 32-bit hash of the key; block sums of h tell apart key sets with equal counts
        # and sums, such as {1, 4} and {2, 3}.
        return df.where(k.isNotNull()).select(
            "schema_name",
            k.cast(DEC).alias("k"),
            F.pmod(F.xxhash64(k), F.lit(1 << 32)).alias("h"),
            F.lit(s).alias("s"),
            F.lit(1 - s).alias("l"),
        )

    return side(source, 1).unionByName(side(lake, 0))


def _stash(df: DataFrame, path: str) -> DataFrame:
    """Write a frame to the shared work folder and read it back: computed once, lineage cut."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def key_range_bisection(
    source: DataFrame,
    lake: DataFrame,
    key: str,
    work_dir: str,
    fanout: int = 1024,
    leaf_width: int = 4096,
    first_blocks: int = 65536,
) -> DataFrame:
    """Keys whose source and lake row counts differ, found by range bisection.

    ``work_dir`` is a fresh folder in shared storage for the narrow key table and each
    level's differing blocks. The first level compared has at most ``first_blocks`` blocks
    per schema; each later level splits the blocks that differed into ``fanout`` parts. Columns: schema_name, level, range_start, range_end, key,
    source_rows, lake_rows.
    """
    keys = _stash(_narrow(source, lake, key), f"{work_dir}/keys")
    lo = keys.groupBy("schema_name").agg(F.min("k").alias("lo"), F.max("k").alias("hi"))
    span = lo.agg(F.max(F.col("hi") - F.col("lo") + 1)).first()[0]
    if span is None:
        return keys.select(
            "schema_name",
            F.lit(0).alias("level"),
            F.col("k").alias("range_start"),
            F.col("k").alias("range_end"),
            F.col("k").cast("long").alias(key),
            F.lit(0).cast("long").alias("source_rows"),
            F.lit(0).cast("long").alias("lake_rows"),
        ).where(F.lit(False))
    depth = 0
    while fanout**depth < int(span):
        depth += 1
    rel = keys.join(F.broadcast(lo.select("schema_name", "lo")), "schema_name").withColumn("off", F.col("k") - F.col("lo"))

    def block(level):
        return whole_quotient(F.col("off"), fanout ** (depth - level))

    # Levels with few blocks cost a full pass each but narrow little: start at the deepest
    # level whose blocks per schema stay within first_blocks.
    level = 0
    while level < depth and fanout ** (level + 1) <= first_blocks:
        level += 1
    differing = None
    while True:
        width = fanout ** (depth - level)
        rows = rel.withColumn("blk", block(level))
        if differing is not None:
            rows = rows.withColumn("parent", whole_quotient(F.col("blk"), fanout)).join(
                differing.select("schema_name", F.col("blk").alias("parent")), ["schema_name", "parent"], "left_semi"
            )
        agg = rows.groupBy("schema_name", "blk").agg(
            F.sum("s").alias("s"), F.sum("l").alias("l"),
            F.sum(F.col("k") * F.col("s")).alias("ks"), F.sum(F.col("k") * F.col("l")).alias("kl"),
            F.sum((F.col("h") * F.col("s")).cast(DEC)).alias("hs"), F.sum((F.col("h") * F.col("l")).cast(DEC)).alias("hl"),
        )
        same = (F.col("s") == F.col("l")) & F.col("ks").eqNullSafe(F.col("kl")) & (F.col("hs") == F.col("hl"))
        differing = _stash(agg.where(~same).select("schema_name", "blk"), f"{work_dir}/level={level}")
        if width <= leaf_width or differing.isEmpty():
            break
        level += 1

    leaf = rel.withColumn("blk", block(level)).join(differing, ["schema_name", "blk"], "left_semi")
    per_key = leaf.groupBy("schema_name", "blk", "lo", "k").agg(
        F.sum("s").cast("long").alias("source_rows"), F.sum("l").cast("long").alias("lake_rows")
    )
    w = _big(fanout ** (depth - level))
    start = (F.col("lo") + F.col("blk") * w).cast(DEC)
    return per_key.where(F.col("source_rows") != F.col("lake_rows")).select(
        "schema_name",
        F.lit(level).alias("level"),
        start.alias("range_start"),
        (start + w - 1).cast(DEC).alias("range_end"),
        F.col("k").cast("long").alias(key),
        "source_rows",
        "lake_rows",
    )
