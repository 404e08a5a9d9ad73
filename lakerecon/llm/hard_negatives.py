"""Hard negatives: rows of other labels that score nearly as high for an anchor as its positives.

Scores are inner products of whole-number vectors, made for whole tiles of anchors and candidates by
Strassen multiplication. Every task keeps, for each anchor, a short sorted heap of the best positives, and
then, for each positive, one of the best negatives inside its score window. Heaps merge by taking
the best of both, so nothing but heaps leaves a task.

Anchors are a stated part of the rows. They go to the executors in blocks of bounded size, one block
after another, and each block meets all rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakerecon.llm.arrays import fields
from lakerecon.session import drop_stored, new_work_path, store_rows

SCALE = 256
POSITIVES, NEGATIVES = 5, 10
# A negative scores from 3 to 9 tenths of the positive's score.
WINDOW, WINDOW_OF = (3, 9), 10
# Memory for the anchors that executors hold at a time, and rows and anchors in a tile.
BLOCK_BYTES = 32 << 20
TILE_ROWS, TILE_ANCHORS = 4096, 512
# Products with a side up to this length are multiplied directly.
SMALL = 32
RESULT = fields(anchor_id="long", positive_id="long", rank="integer", negative_id="long", positive_score="long", negative_score="long")
LOWEST, HIGHEST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Product of two int64 matrices by Strassen's seven half-size products.

    Odd sides are filled up with zeros. Sums wrap around as 64-bit numbers do, so the product is exact
    whenever its own entries fit.
    """
    (n, k), m = a.shape, b.shape[1]
    if min(n, k, m) <= SMALL:
        return a @ b
    a, b = (np.pad(x, [(0, s % 2) for s in x.shape]) if any(s % 2 for s in x.shape) else x for x in (a, b))
    i, j, l = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :j], a[:i, j:], a[i:, :j], a[i:, j:]
    b11, b12, b21, b22 = b[:j, :l], b[:j, l:], b[j:, :l], b[j:, l:]
    p1, p2 = multiply(a11 + a22, b11 + b22), multiply(a21 + a22, b11)
    p3, p4 = multiply(a11, b12 - b22), multiply(a22, b21 - b11)
    p5, p6, p7 = multiply(a11 + a12, b22), multiply(a21 - a11, b11 + b12), multiply(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])[:n, :m]


class Heaps:
    """The ``size`` best entries of each slot: higher scores first, equal ones by smaller id."""

    def __init__(self, slots: int, size: int):
        self.size = size
        self.slot, self.score, self.id = (np.zeros(0, np.int64) for _ in range(3))
        # Lowest score that can still enter a slot.
        self.least = np.full(slots, LOWEST)

    def merge(self, slot: np.ndarray, score: np.ndarray, ident: np.ndarray) -> None:
        slot, score, ident = (np.concatenate(x) for x in ((self.slot, slot), (self.score, score), (self.id, ident)))
        # The complement puts high scores first and can't overflow.
        order = np.lexsort((ident, ~score, slot))
        slot = slot[order]
        place = np.arange(len(slot)) - np.searchsorted(slot, slot)
        kept = place < self.size
        self.slot, self.score, self.id = slot[kept], score[order][kept], ident[order][kept]
        last = place[kept] == self.size - 1
        self.least[self.slot[last]] = self.score[last]


def whole_vectors(rows: DataFrame, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding") -> DataFrame:
    """Columns ``id``, ``label`` and ``vector``, the components as floor(256 x).

    Rows with a null label or vector or with a null or non-finite component are left out.
    """
    usable = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    wide = F.transform(F.col(f"`{vector_col}`"), lambda x: x.cast("double"))
    rows = rows.select(*[F.col(f"`{c}`").cast("long").alias(n) for c, n in ((id_col, "id"), (label_col, "label"))], wide.alias("x"))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.forall("x", usable))
    return rows.select("id", "label", F.transform("x", lambda x: F.floor(x * SCALE)).alias("vector"))


def _matrix(vectors: pa.Array) -> np.ndarray:
    """List values as rows of an int64 matrix, shorter ones filled up with zeros."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), sizes.max(initial=0)), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def best_in_windows(rows: DataFrame, anchors: pa.Table, slots: np.ndarray, size: int, same_label: bool) -> DataFrame:
    """The ``size`` best rows of each slot, out of all ``rows``: columns ``slot``, ``rank`` from 1, ``score`` and ``id``.

    ``anchors`` holds id, label and vector. ``slots`` has an int64 row for each slot: the anchor's place in
    ``anchors``, in ascending order, and the least and the highest score wanted. With ``same_label``, rows of
    the anchor's label count, but for the anchor itself; otherwise those of all other labels do.
    """
    ids, labels = (anchors[c].to_numpy() for c in ("id", "label"))
    shared = rows.sparkSession.sparkContext.broadcast((ids, labels, _matrix(anchors["vector"].combine_chunks()), slots))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own_ids, own_labels, vectors, slots = shared.value
        edges = np.searchsorted(slots[:, 0], np.arange(0, len(own_ids) + TILE_ANCHORS, TILE_ANCHORS))
        heaps = [Heaps(b - a, size) for a, b in pairwise(edges)]

        def add(ids: np.ndarray, labels: np.ndarray, found: np.ndarray) -> None:
            width = min(found.shape[1], vectors.shape[1])
            for tile, heap in enumerate(heaps):
                at = tile * TILE_ANCHORS
                scores = multiply(found[:, :width], vectors[at : at + TILE_ANCHORS, :width].T)
                # A tile can have several slots for each anchor, so they are looked at some at a time.
                for first in range(0, len(heap.least), TILE_ANCHORS):
                    some = slice(first, first + TILE_ANCHORS)
                    anchor, low, high = slots[edges[tile] : edges[tile + 1]][some].T
                    score = scores[:, anchor - at]
                    fits = (score >= np.maximum(low, heap.least[some])) & (score <= high)
                    fits &= (labels[:, None] == own_labels[anchor]) == same_label
                    if same_label:
                        fits &= ids[:, None] != own_ids[anchor]
                    row, slot = np.nonzero(fits)
                    heap.merge(slot + first, score[row, slot], ids[row])

        for batch in batches:
            for start in range(0, len(batch), TILE_ROWS):
                part = batch.slice(start, TILE_ROWS)
                add(part[0].to_numpy(), part[1].to_numpy(), _matrix(part[2]))
        for first, heap in zip(edges, heaps):
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (heap.slot + first, heap.score, heap.id)], names=["slot", "score", "id"])

    best = rows.select("id", "label", "vector").mapInArrow(run, fields(slot="long", score="long", id="long"))
    rank = F.row_number().over(Window.partitionBy("slot").orderBy(F.desc("score"), "id"))
    return best.select("slot", rank.alias("rank"), "score", "id").where(F.col("rank") <= size)


def mine_hard_negatives(
    rows: DataFrame, is_anchor: str, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding"
) -> DataFrame:
    """Up to ten hard negatives for each anchor and each of its up to five best positives.

    ``is_anchor`` is an SQL condition on ``id`` and ``label``. Columns: ``anchor_id``, ``positive_id``, ``rank``
    (from 1), ``negative_id``, ``positive_score`` and ``negative_score``. Ids and labels are whole numbers. Rows with a
    null id or label, a null vector, or a null or non-finite component take no part. An id stands for one
    row: of several rows with it, the one with the least label, then the least vector counts. Missing components
    count as 0. Anchors without a positive, and positives without a row in their window, give no
    rows. Other columns are ignored.
    """
    vectors = whole_vectors(rows, id_col, label_col, vector_col)
    one = vectors.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    vectors = store_rows(one, "whole-vectors")
    chosen = vectors.where(is_anchor)
    count, width = chosen.agg(F.count("*"), F.max(F.size("vector"))).first()
    blocks = max(1, ceil(count * (width or 0) * 8 / BLOCK_BYTES))
    path = new_work_path(rows.sparkSession, "hard-negatives")
    for k in range(blocks):
        block = chosen.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == k)
        _mine_block(vectors, block.toArrow()).write.mode("append").parquet(path)
    drop_stored(vectors)
    return rows.sparkSession.read.schema(RESULT).parquet(path)


def _mine_block(vectors: DataFrame, anchors: pa.Table) -> DataFrame:
    """The hard negatives of a block of anchors."""
    every = np.arange(len(anchors))
    anywhere = np.stack((every, np.full_like(every, LOWEST), np.full_like(every, HIGHEST)), axis=1)
    positives = best_in_windows(vectors, anchors, anywhere, POSITIVES, same_label=True).toPandas().sort_values(["slot", "rank"])
    score = positives.score.to_numpy()
    # Shares of the score, rounded into the window without leaving 64 bits.
    tens, rest = np.divmod(score, WINDOW_OF)
    low, high = WINDOW[0] * tens - (-WINDOW[0] * rest // WINDOW_OF), WINDOW[1] * tens + WINDOW[1] * rest // WINDOW_OF
    windows = np.stack((positives.slot.to_numpy(), low, high), axis=1)
    negatives = best_in_windows(vectors, anchors, windows, NEGATIVES, same_label=False)
    named = positives.assign(anchor_id=anchors["id"].to_numpy()[positives.slot], slot=np.arange(len(positives)))
    named = vectors.sparkSession.createDataFrame(
        named[["slot", "anchor_id", "id", "score"]], "slot long, anchor_id long, positive_id long, positive_score long"
    )
    return negatives.join(F.broadcast(named), "slot").select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
