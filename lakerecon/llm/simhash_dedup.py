"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles.

Every document gets a 64-bit fingerprint. Distinct fingerprints are dealt into tiles by the
population counts of their four 16-bit words. Two fingerprints that differ in r bits have counts
that differ by r at most in sum, so only tile pairs within that distance are compared, each by
exclusive-or and bit counts over whole arrays. A tile has a bounded size, a group of identical
fingerprints is one entry, and a tile pair returns a spanning forest instead of all its links.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakerecon.llm.arrays import fields, map_batches, text_bytes
from lakerecon.llm.components import component_roots, spanning_forest
from lakerecon.session import store_rows

SHINGLE_WORDS = 3
MAX_BITS = 3
# Most fingerprints in a tile, on average; a pair of tiles is compared in blocks of rows.
TILE_ROWS = 4096
BLOCK_ROWS = 256
SEED = 42


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles, repeats included; 0 if it has no word.

    Words are runs of bytes without ASCII white space, with A-Z in lower case. A text of fewer
    words than a shingle counts as one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle_words + 1)
    ends = ends[len(words) - n :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts[:n].tolist(), ends)), np.uint64, n)
    votes = np.zeros(64, np.int64)
    for i in range(0, n, 1 << 14):
        octets = hashes[i : i + (1 << 14)].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > n, bitorder="little").view(np.uint64)[0])


def simhash_fingerprints(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Columns ``id`` and ``fp`` (the fingerprint's bits as a bigint) for every row; null texts count as empty."""

    def rows(batch: pa.RecordBatch) -> Iterator[dict]:
        prints = np.fromiter((fingerprint(t, shingle_words) for t in batch[1].to_pylist()), np.uint64, len(batch))
        yield {"id": batch[0], "fp": prints.view(np.int64)}

    narrow = docs.select(F.col(id_col).alias("id"), text_bytes(text_col).alias("text"))
    return map_batches(narrow, rows, fields(id=docs.schema[id_col].dataType, fp="long"))


def tile_links(left: np.ndarray, right: np.ndarray, max_bits: int, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of two tiles with ``max_bits`` or fewer differing bits."""
    nodes = left if same else np.concatenate((left, right))
    shift = 0 if same else len(left)
    i, j = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for at in range(0, len(left), BLOCK_ROWS):
        near = np.bitwise_count(left[at : at + BLOCK_ROWS, None] ^ right[None, :]) <= max_bits
        a, b = np.nonzero(near)
        if len(a):
            low = spanning_forest(len(nodes), np.concatenate((i, a + at)), np.concatenate((j, b + shift)))
            i = np.flatnonzero(low != np.arange(len(nodes)))
            j = low[i]
    return nodes[i], nodes[j]


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``-``b`` that join distinct fingerprints (column ``fp``) exactly as all pairs within ``max_bits`` do."""
    word = lambda k: F.bit_count(F.shiftrightunsigned("fp", 16 * k).bitwiseAND(F.lit(0xFFFF))).cast("int")
    cells = prints.select("fp", F.array(*[word(k) for k in range(4)]).alias("counts"))
    # One row per combination of four counts from 0 to 16, 83,521 at most.
    sizes = cells.groupBy("counts").agg(F.ceil(F.count("*") / TILE_ROWS).alias("n"))
    tiles = (
        cells.join(F.broadcast(sizes), "counts")
        .groupBy("counts", F.expr("pmod(xxhash64(fp), n)").alias("tile"))
        .agg(F.collect_list("fp").alias("fps"))
    )
    steps = [d for d in product(range(-max_bits, max_bits + 1), repeat=4) if sum(map(abs, d)) <= max_bits and d >= (0,) * 4]
    near = F.explode(F.array(*[F.array(*map(F.lit, d)) for d in steps]))
    left = tiles.select("counts", F.col("tile").alias("tile_a"), F.col("fps").alias("fps_a"), near.alias("step"))
    left = left.select(
        F.zip_with("counts", "step", lambda c, d: c + d).alias("counts"),
        F.expr("step = array(0, 0, 0, 0)").alias("same_cell"),
        "tile_a",
        "fps_a",
    )
    pairs = left.join(tiles, "counts").where("not same_cell or tile_a <= tile")
    pairs = pairs.select(F.expr("same_cell and tile_a = tile").alias("same"), "fps_a", "fps")

    def rows(batch: pa.RecordBatch) -> Iterator[dict]:
        same, a, b = batch
        for k in range(len(batch)):
            left, right = (x[k].values.to_numpy(zero_copy_only=False).view(np.uint64) for x in (a, b))
            i, j = tile_links(left, right, max_bits, same[k].as_py())
            if len(i):
                yield {"a": i.view(np.int64), "b": j.view(np.int64)}

    return map_batches(pairs, rows, fields(a="long", b="long"))


def simhash_components(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """Per row: ``id_col``, ``fingerprint`` (16 hex digits) and ``component_id``.

    Rows whose fingerprints differ in ``max_bits`` bits or fewer are linked; ``component_id`` is
    the smallest id reachable over links. Texts without a word have fingerprint zero and link like
    any other. A repeated row stays repeated. A null id never names a component, so a component of
    null ids only has a null ``component_id``. Other columns are ignored.
    """
    prints = store_rows(simhash_fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = prints.groupBy("fp").agg(F.min("id").alias("least"))
    roots = component_roots(near_links(distinct.select("fp"), max_bits))
    rooted = distinct.join(roots.withColumnRenamed("a", "fp"), "fp", "left").select(
        "fp", "least", F.coalesce("b", "fp").alias("root")
    )
    named = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    labels = rooted.join(named, "root").select("fp", "component_id")
    return prints.join(labels, "fp").select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings: int) -> DataFrame:
    """The rows of ``docs`` whose id is their component's smallest, one of each such id, with all columns.

    Rows with a null id can't be told apart and are all kept.
    """
    found = simhash_components(docs, id_col, text_col, **settings)
    first = found.where(F.col(id_col) == F.col("component_id")).select(F.col(id_col).alias("_id")).distinct()
    by_id = Window.partitionBy("_id").orderBy("_id")
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row")
    kept = (
        docs.select(F.col(id_col).alias("_id"), row)
        .join(first, "_id")
        .withColumn("_copy", F.row_number().over(by_id))
        .where("_copy = 1")
        .select(*[F.col("_row")[c].alias(c) for c in docs.columns])
    )
    return kept.unionByName(docs.where(F.col(id_col).isNull()))
