"""Connected components of a link table by alternating stars, for graphs of any size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakerecon.llm.arrays import fields
from lakerecon.session import drop_stored, store_rows

# Links that a task holds at a time.
TASK_LINKS = 1_000_000


def spanning_forest(size: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For nodes 0..size-1 and links i-j: each node's smallest connected node."""
    low = np.arange(size)
    while True:
        least = np.minimum(low[i], low[j])
        new = low.copy()
        np.minimum.at(new, i, least)
        np.minimum.at(new, j, least)
        new = new[new]
        if np.array_equal(new, low):
            return low
        low = new


def local_stars(links: DataFrame) -> DataFrame:
    """Replace the links of each partition by as few that connect the same nodes."""

    def reduce(links: list[np.ndarray]) -> np.ndarray:
        nodes, at = np.unique(np.concatenate(links, axis=1), return_inverse=True)
        low = spanning_forest(len(nodes), *at.reshape(2, -1))
        own = np.flatnonzero(low != np.arange(len(nodes)))
        return np.stack((nodes[own], nodes[low[own]]))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_of = lambda found: pa.RecordBatch.from_arrays([pa.array(x) for x in found], names=["a", "b"])
        held, size = [], 0
        for batch in batches:
            held.append(np.stack([x.to_numpy() for x in batch.columns]))
            size += len(batch)
            if size >= TASK_LINKS:
                held = [reduce(held)]
                size = held[0].shape[1]
                if 2 * size >= TASK_LINKS:
                    yield batch_of(held[0])
                    held, size = [], 0
        if held:
            yield batch_of(reduce(held))

    return links.select("a", "b").mapInArrow(rows, fields(a="long", b="long"))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.hash("b", "a"))).first())


def component_roots(links: DataFrame) -> DataFrame:
    """Star form of an undirected graph: ``a`` (a node) and ``b`` (its component's smallest node).

    ``links`` holds two bigint columns ``a`` and ``b``, in any direction, repeated or not. Nodes
    that are their component's smallest, links of a node to itself and links with a null end are
    left out, so an empty link table gives an empty result.

    Tasks first thin out the links they hold. Up to ``TASK_LINKS`` links are then finished by one
    task. Beyond that, every round ties each node's larger neighbours to its smallest one, then each
    node's smaller neighbours likewise, and the number of rounds grows with the logarithm of the
    longest chain. Minima combine before the shuffle, and each round's links are written to shared
    storage.
    """
    edges = store_rows(local_stars(links.where("a <> b")), "component-links")
    state = _state(edges)
    while state[0]:
        if state[0] < TASK_LINKS:
            return local_stars(edges.coalesce(1))
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        following = store_rows(small.union(low).distinct(), "component-links")
        before, state = state, _state(following)
        drop_stored(edges)
        edges = following
        if state == before:
            break
    return edges
