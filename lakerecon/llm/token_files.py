"""Token ids of a corpus as Parquet list columns, for selective reads of ids or of metadata.

The ids are dictionary encoded (a vocabulary of 2^16 ids takes two bytes an id at most), the
ascending numbers beside them are delta encoded. Row groups and pages have fixed sizes, and the
page indexes let a reader fetch a range of documents, or the metadata columns alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakerecon.llm.arrays import fields, map_batches, text_bytes
from lakerecon.llm.tokens import word_tokenizer

END_ID = 2
LAYOUT = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "true",
    "parquet.dictionary.page.size": str(1 << 20),
    "parquet.block.size": str(16 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
    "compression": "zstd",
}
# Documents encoded at a time.
ENCODE_ROWS = 1000


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int | None = END_ID,
) -> None:
    """Encode every whole text and write its ids below ``path``, in ascending order of ``id_col``.

    ``{path}/tokens`` has a row per document: ``id_col``, ``part`` (the file's place in the order),
    ``start`` (ids before it in the part), ``n_tokens`` and ``ids``. ``{path}/parts`` has the number
    of ids before each part. Null texts count as empty, ``end_id`` ends each document, null ids come
    first, and rows that share an id follow one another in any order. Other columns are ignored.
    """
    kind = docs.schema[id_col].dataType
    schema = fields(**{id_col: kind}, start="long", n_tokens="long", ids=T.ArrayType(T.IntegerType(), False))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, start = word_tokenizer(tokenizer_path), 0
        end = np.array([] if end_id is None else [end_id], np.uint32)
        for batch in batches:
            for at in range(0, len(batch), ENCODE_ROWS):
                rows = batch.slice(at, ENCODE_ROWS)
                ids, sizes = tokenizer.encode(rows[1].to_pylist())
                ids = np.insert(ids, np.cumsum(sizes), end[0]) if len(end) else ids
                ends = np.cumsum(sizes + len(end))
                starts = np.concatenate(([0], ends[:-1]))
                lists = pa.ListArray.from_arrays(
                    pa.array(np.append(starts, ends[-1]).astype(np.int32)), pa.array(ids.view(np.int32))
                )
                columns = [rows[0], pa.array(starts + start), pa.array(sizes + len(end)), lists]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)
                start += int(ends[-1])

    ordered = (
        docs.select(F.col(id_col), text_bytes(text_col).alias("text"))
        .repartitionByRange(F.col(id_col).asc_nulls_first())
        .sortWithinPartitions(F.col(id_col).asc_nulls_first())
    )
    tokens = ordered.mapInArrow(encode, schema).withColumn("part", F.spark_partition_id())
    tokens.select(id_col, "part", "start", "n_tokens", "ids").write.options(**LAYOUT).parquet(f"{path}/tokens")
    # One row per file.
    sizes = docs.sparkSession.read.parquet(f"{path}/tokens").groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")).write.parquet(f"{path}/parts")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents below ``path``: id column, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    Columns that are not selected are not read.
    """
    tokens, parts = spark.read.parquet(f"{path}/tokens"), spark.read.parquet(f"{path}/parts")
    return tokens.join(F.broadcast(parts), "part").select(
        tokens.columns[0], (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids"
    )


def token_checksums(tokens: DataFrame) -> DataFrame:
    """Replace ``ids`` by ``ids_crc32``: the CRC-32 of the ids as little-endian 32-bit integers."""

    def rows(batch: pa.RecordBatch) -> Iterator[dict]:
        flat, ends = batch[3].flatten().to_numpy(), np.cumsum(np.concatenate(([0], batch[3].value_lengths())))
        octets = memoryview(np.ascontiguousarray(flat, "<i4")).cast("B")
        sums = [zlib.crc32(octets[4 * a : 4 * b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
        yield {name: batch[k] for k, name in enumerate(kept)} | {"ids_crc32": sums}

    kept = tokens.columns[:3]
    schema = fields(**{n: tokens.schema[n].dataType for n in kept}, ids_crc32="long")
    return map_batches(tokens, rows, schema)
