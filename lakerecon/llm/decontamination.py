"""Documents that hold benchmark items, found with SQL functions only.

A document is compared with an item if it has one of the item's rarest shingles, of which so many are
looked up that any similar text has one. So phrases that many documents and items use link nothing.
A window is as long as an item and is placed by the runs of five-word shingles that both share, as a
window without a shared shingle can't be similar: it starts where a run says that the item would
start, starts with the run, or ends with it. So an item is found with its parts in another order, too. Windows and items get SimHash
fingerprints over their shingles. Fingerprints are split into blocks; two within ``RADIUS`` bits
agree in one block but for one bit at most, so looking up each block and its one-bit neighbours
returns every pair in the radius. Pairs found are then compared exactly, by weighted shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakerecon.session import store_rows

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BLOCKS = 12
# With one differing bit allowed in a block, 12 blocks cover 23 differing bits. Texts of similarity
# 0.8 differ in 10 of 64 bits on average, with a standard deviation of 3.
RADIUS = 2 * BLOCKS - 1
# A benchmark of up to this many different shingles is sent to all executors; a larger one is shuffled.
BROADCAST_ROWS = 500_000


def with_shingles(df: DataFrame, text: str) -> DataFrame:
    """Replace a text column by ``shingles``: hashes of all runs of five words, in order and with repeats."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[ \t\n\x0B\f\r]+"), lambda w: w != "")
    none = F.array().cast("array<bigint>")

    def runs(w: Column) -> Column:
        run = lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(SHINGLE_WORDS)])
        last = F.size(w) - SHINGLE_WORDS
        return F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), run)).otherwise(none)

    # As the argument of a function, the words are split once, wherever the optimizer puts them.
    return df.withColumn("shingles", F.transform(F.array(words), runs)[0]).drop(text)


def simhash(shingles: str) -> Column:
    """64-bit fingerprint of an array of hashes: the bits that over half of them have."""
    return F.expr(
        f"""aggregate(sequence(0, 63), 0L, (f, b) -> f | if(
            2 * aggregate({shingles}, 0, (n, h) -> n + cast(shiftrightunsigned(h, b) & 1 as int)) > size({shingles}),
            shiftleft(1L, b), 0L))"""
    )


def _blocks(fingerprint: str) -> Column:
    """The fingerprint's blocks as structs of number, width and value."""
    edges = [64 * k // BLOCKS for k in range(BLOCKS + 1)]
    return F.array(
        *[
            F.struct(
                F.lit(k).alias("block"),
                F.lit(b - a).alias("width"),
                F.shiftrightunsigned(fingerprint, a).bitwiseAND(F.lit((1 << (b - a)) - 1)).alias("value"),
            )
            for k, (a, b) in enumerate(zip(edges, edges[1:]))
        ]
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Pairs of a document and a benchmark item that a part of it repeats.

    Columns: ``id_col``, ``item_col``, ``start`` (the part's first word, from 0) and ``similarity``:
    common over all five-word shingles, each as often as it occurs, 0.8 or more. Of several such
    parts the most similar, then the first is named. Case is ignored. Texts of fewer than five words,
    empty and null ones have no shingle and match nothing. Repeated rows give one pair; null ids are
    ids like any other. Other columns are ignored.
    """
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("_text"))
    items = with_shingles(items, "_text").where("size(shingles) > 0").distinct()
    items = items.withColumn("key", F.xxhash64("item", "shingles")).withColumn("item_print", simhash("shingles"))
    probes = items.select("key", F.size("shingles").alias("m"), "shingles", F.posexplode("shingles").alias("q", "h"))
    beside = [F.get("shingles", F.col("q") - 1).alias("before"), F.get("shingles", F.col("q") + 1).alias("after")]
    probes = probes.select("key", "m", "q", "h", *beside)
    known = probes.select("h").distinct()
    if known.count() <= BROADCAST_ROWS:
        known = F.broadcast(known)

    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("_text"))
    texts = with_shingles(docs, "_text")
    around = lambda h, i: F.struct(h.alias("h"), F.get("shingles", i - 1).alias("last"), F.get("shingles", i + 1).alias("next"))
    both = F.transform("shingles", around)
    # The outer form keeps the optimizer from making all shingles twice, to look for empty arrays first.
    places = texts.select("id", F.posexplode_outer(both).alias("p", "s")).select("id", "p", "s.h", "s.last", "s.next")
    places = store_rows(places.join(known, "h", "left_semi"), "benchmark-shingles")
    # At most a fifth of an item's shingles are missing from a similar text.
    rare = Window.partitionBy("key").orderBy("texts", "h", "q")
    rarest = probes.join(places.groupBy("h").agg(F.count("*").alias("texts")), "h", "left").fillna(0, "texts")
    rarest = rarest.withColumn("rank", F.row_number().over(rare)).where(F.col("rank") <= F.floor(F.col("m") * (1 - SIMILARITY) + 1e-6) + 1)
    pairs = places.select("id", "h").join(rarest.where("texts > 0").select("key", "h").distinct(), "h").select("id", "key").distinct()
    expected = pairs.join(probes, "key").withColumnsRenamed({"id": "_id", "h": "_h"})

    begins, ends = (f"({a} is null or {b} is null or {a} <> {b})" for a, b in (("last", "before"), ("next", "after")))
    same = F.col("id").eqNullSafe(F.col("_id")) & (F.col("h") == F.col("_h"))
    runs = places.join(expected, same).where(f"{begins} or {ends}")
    firsts = f"array(if({begins}, p - q, null), if({begins}, p, null), if({ends}, p - m + 1, null))"
    runs = runs.select("id", "key", "m", F.explode(F.expr(firsts)).alias("first")).where("first is not null")
    starts = runs.select("id", F.struct("key", "m", F.greatest("first", F.lit(0)).alias("start")).alias("window"))
    # Only documents with a shared shingle are read again for their windows.
    starts = starts.groupBy("id").agg(F.collect_set("window").alias("windows")).withColumnRenamed("id", "_id")
    again = with_shingles(docs.join(starts, F.col("id").eqNullSafe(F.col("_id"))), "_text")
    windows = again.select("id", "shingles", F.explode("windows").alias("w")).select(
        "id", "w.*", F.expr("slice(shingles, w.start + 1, w.m)").alias("part")
    )
    windows = windows.where("size(part) > 0").distinct().withColumn("print", simhash("part"))

    near = F.expr("transform(sequence(0, b.width), i -> if(i = b.width, b.value, b.value ^ shiftleft(1L, i)))")
    index = items.select("key", "item_print", F.explode(_blocks("item_print")).alias("b"))
    index = index.select("key", "item_print", F.col("b.block").alias("block"), F.explode(near).alias("value"))
    looked = windows.select("*", F.explode(_blocks("print")).alias("b")).select("*", "b.block", "b.value").drop("b")
    found = looked.join(index, ["key", "block", "value"]).where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
    found = found.select("id", "key", "m", "start", "part").distinct()

    window = ["id", "key", "m", "start"]
    counted = found.select(*window, F.size("part").alias("k"), F.explode("part").alias("h"))
    counted = counted.groupBy(*window, "k", "h").agg(F.count("*").alias("n"))
    wanted = items.select("key", F.explode("shingles").alias("h")).groupBy("key", "h").agg(F.count("*").alias("of"))
    common = counted.join(wanted, ["key", "h"]).groupBy(*window, "k").agg(F.sum(F.least("n", "of")).alias("common"))
    similar = common.withColumn("similarity", F.col("common") / (F.col("k") + F.col("m") - F.col("common")))
    best = F.min(F.struct((-F.col("similarity")).alias("less"), "start")).alias("best")
    similar = similar.where(F.col("similarity") >= SIMILARITY).join(items.select("key", "item"), "key")
    leaks = similar.groupBy("id", "item").agg(best)
    return leaks.select(
        F.col("id").alias(id_col), F.col("item").alias(item_col), "best.start", (-F.col("best.less")).alias("similarity")
    )


def drop_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all columns."""
    leaks = find_leaks(docs, benchmark, id_col, text_col).select(F.col(id_col).alias("_leak")).distinct()
    return docs.join(leaks, docs[id_col].eqNullSafe(leaks["_leak"]), "left_anti")
