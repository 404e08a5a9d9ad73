"""Best-fit packing of documents into training sequences, with conflicts.

A sequence holds no two documents of one source and no two of one duplicate cluster. Documents are
dealt evenly into groups of bounded size, and each group is packed on its own, longest first: its
open bins are ordered by the room left and carry a bitmap of their sources and one of their
clusters. The search starts at the tightest bin with enough room and goes on to its successors
until one is compatible.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakerecon.llm.arrays import fields, map_batches, text_bytes
from lakerecon.llm.tokens import word_tokenizer
from lakerecon.session import store_rows

SEQUENCE_TOKENS = 4096
# Documents in a group, about. Only the last bins of a group stay open, so larger groups fit little better.
GROUP_ROWS = 10_000


def conflict_bits(values: list) -> dict:
    """A bit for every value found twice or more, the most common first; others can't conflict."""
    common = [v for v, n in Counter(v for v in values if v is not None).most_common() if n > 1]
    return {v: 1 << k for k, v in enumerate(common)}


def best_fit(sizes: list[int], sources: list, clusters: list, capacity: int) -> list[tuple[int, int]]:
    """Bin number and offset for each item. Items should come longest first."""
    source_bits, cluster_bits = conflict_bits(sources), conflict_bits(clusters)
    by_room: list[tuple[int, int]] = []
    held: list[tuple[int, int]] = []
    out = []
    for size, source, cluster in zip(sizes, sources, clusters):
        s, c = source_bits.get(source, 0), cluster_bits.get(cluster, 0)
        at = bisect_left(by_room, (size, -1))
        while at < len(by_room) and (held[by_room[at][1]][0] & s or held[by_room[at][1]][1] & c):
            at += 1
        if at < len(by_room):
            room, place = by_room.pop(at)
            held[place] = (held[place][0] | s, held[place][1] | c)
        else:
            room, place = capacity, len(held)
            held.append((s, c))
        out.append((place, capacity - room))
        if room > size:
            insort(by_room, (room - size, place))
    return out


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    sequence_tokens: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Where each document's tokens lie: ``id_col``, ``piece``, ``first_token``, ``n_tokens``, ``sequence_id``, ``offset``.

    A document has the tokens of its whole text and one that ends it. One longer than a sequence is
    cut into full sequences and a rest, which is packed like a short document. Texts that are equal
    but for white space form a duplicate cluster. Null texts count as empty, null sources conflict
    with nothing, repeated rows are packed each, and other columns are ignored.
    """

    def measure(batch: pa.RecordBatch) -> Iterator[dict]:
        for at in range(0, len(batch), 1000):
            rows = batch.slice(at, 1000)
            sizes = word_tokenizer(tokenizer_path).encode(rows[2].to_pylist())[1] + 1
            yield {"id": rows[0], "source": rows[1], "cluster": rows[3], "size": sizes}

    kinds = {"id": docs.schema[id_col].dataType, "source": docs.schema[source_col].dataType}
    text = text_bytes(text_col)
    words = F.regexp_replace(F.trim(text.cast("string")), r"\s+", " ")
    narrow = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), text, F.xxhash64(words))
    sizes = store_rows(map_batches(narrow, measure, fields(**kinds, cluster="long", size="long")), "token-counts")
    groups = sizes.count() // GROUP_ROWS + 1

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["rest", "id", "cluster"], ascending=[False, True, True], kind="stable")
        source = rows["source"].astype(object).where(rows["source"].notna(), None)
        places = best_fit(rows["rest"].tolist(), source.tolist(), rows["cluster"].tolist(), sequence_tokens)
        rows["bin"], rows["offset"] = zip(*places)
        return rows[["id", "piece", "first_token", "rest", "group", "bin", "offset"]]

    cut = sizes.select(
        "*",
        F.expr(f"size div {sequence_tokens}").alias("piece"),
        F.expr(f"size % {sequence_tokens}").alias("rest"),
        F.expr(f"pmod(xxhash64(id, cluster, size), {groups})").alias("group"),
    )
    schema = fields(id=kinds["id"], piece="long", first_token="long", rest="long", group="long", bin="long", offset="long")
    rests = cut.where("rest > 0").withColumn("first_token", F.col("piece") * sequence_tokens)
    packed = rests.groupBy("group").applyInPandas(pack, schema).select(
        F.col("id").alias(id_col),
        "piece",
        "first_token",
        F.col("rest").alias("n_tokens"),
        F.format_string("%d-%d", "group", "bin").alias("sequence_id"),
        "offset",
    )
    full = cut.where("piece > 0").select("id", "cluster", F.explode(F.expr("sequence(0, piece - 1)")).alias("piece"))
    return packed.unionByName(
        full.select(
            F.col("id").alias(id_col),
            "piece",
            (F.col("piece") * sequence_tokens).alias("first_token"),
            F.lit(sequence_tokens).cast("long").alias("n_tokens"),
            F.concat(F.lit("full-"), F.expr("uuid()")).alias("sequence_id"),
            F.lit(0).cast("long").alias("offset"),
        )
    )
