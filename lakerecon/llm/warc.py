"""Web archives (WARC 1.1) without repeated payloads.

Headers of all pages are grouped by payload digest; of equal payloads the page with the smallest
id keeps the response and the others become revisit records that refer to it. Reading resolves
revisits by joining them to the responses they name. Payloads travel once, and only those of
responses; what is grouped by digest are narrow headers, combined before the shuffle.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakerecon.llm.arrays import fields, map_batches
from lakerecon.session import store_rows

# Bytes of payload in one archive, about: readers take a whole archive at a time.
ARCHIVE_BYTES = 32 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_URN = "urn:page:"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
END = "\r\n\r\n"


def payload_digest(payload: Column) -> Column:
    """Upper-case base32 of a string's SHA-1."""
    digest = F.sha1(payload.cast("binary"))
    # Twenty bits at a time: five hexadecimal digits are four digits of base 32.
    parts = [F.lpad(F.conv(F.substring(digest, 5 * k + 1, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(kind: str, date: str, *more: Column) -> Column:
    """A record without the line ends that close it. Needs columns id, url, digest, bytes and block."""
    head = F.concat(F.lit(HTTP_HEAD), F.col("bytes").cast("string"), F.lit(END))
    uri = F.regexp_replace("url", r"[\x00-\x20\x7f]", "%20")
    block = F.concat(head, F.coalesce("block", F.lit("")))
    lines = [
        F.lit(f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Date: {date}"),
        F.concat(F.lit(f"WARC-Record-ID: <{RECORD_URN}"), F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit(">")),
        F.concat(F.lit("WARC-Target-URI: "), uri),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        *more,
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
    ]
    # concat_ws leaves out the lines that are null, as that of a missing URL.
    return F.concat(F.concat_ws("\r\n", *lines), F.lit(END), block)


def write_archives(
    pages: DataFrame,
    path: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    revisit_bytes: int = 0,
) -> None:
    """Write a record per row to gzip-compressed archives below ``path``.

    Of equal payloads of ``revisit_bytes`` or more, the row with the smallest id is the response
    and rows with other ids revisit it; smaller payloads are all responses. Null payloads count as
    empty. Rows with a null id are responses, and so are rows that repeat a response's id. Other
    columns are ignored.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    text = F.coalesce(payload_col, F.lit(""))
    pages = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), text.alias("block"))
    pages = pages.withColumns({"digest": payload_digest(F.col("block")), "bytes": F.octet_length("block").cast("long")})
    heads = store_rows(pages.drop("block"), "archive-headers")
    first = heads.where(F.col("bytes") >= revisit_bytes).groupBy("digest", "bytes").agg(F.min("id").alias("first"))
    marks = heads.join(first, ["digest", "bytes"]).where("id > first").select("id", "digest", "first").distinct()
    total = heads.agg(F.sum(F.col("bytes") + 500)).first()[0] or 0
    # Pages and the marks of revisits meet where the archives are written, so payloads are shuffled once.
    together = pages.withColumn("page", F.lit(True)).unionByName(marks.withColumn("page", F.lit(False)), allowMissingColumns=True)
    together = together.repartition(total // ARCHIVE_BYTES + 1, "id", "digest")
    refers_to = F.max("first").over(Window.partitionBy("id", "digest"))
    rows = together.withColumn("first", refers_to).where("page")
    rows = rows.withColumn("block", F.when(F.col("first").isNull(), F.col("block")))
    refers = F.concat(F.lit(f"WARC-Refers-To: <{RECORD_URN}"), F.col("first").cast("string"), F.lit(">"))
    revisit = _record("revisit", date, F.lit(f"WARC-Profile: {PROFILE}"), refers)
    value = F.when(F.col("first").isNull(), _record("response", date)).otherwise(revisit).alias("value")
    # The text writer ends each row with the line ends that close a record.
    rows.select(value).write.text(path, compression="gzip", lineSep=END)


def records_of(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an archive, compressed or not."""
    data = gzip.decompress(archive) if archive[:2] == b"\x1f\x8b" else archive
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        head = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        at = end + 4 + int(head["content-length"])
        yield head, data[end + 4 : at]
        at += 4


def read_archives(spark: SparkSession, path: str, id_type: str = "bigint") -> DataFrame:
    """Every response and revisit record below ``path``, with revisits resolved.

    Columns: ``id``, ``url``, ``record_type``, ``refers_to``, ``payload_bytes`` and
    ``payload_digest``, the last two of the whole payload, which a revisit has from its response.
    """

    def rows(batch: pa.RecordBatch) -> Iterator[dict]:
        for archive in batch[0]:
            out = {name: [] for name in schema.names}
            for head, block in records_of(archive.as_py()):
                payload = block[block.index(b"\r\n\r\n") + 4 :]
                revisit = head["warc-type"] == "revisit"
                out["id"].append(head["warc-record-id"][1 + len(RECORD_URN) : -1] or None)
                out["url"].append(head.get("warc-target-uri"))
                out["record_type"].append(head["warc-type"])
                out["refers_to"].append(head["warc-refers-to"][1 + len(RECORD_URN) : -1] if revisit else None)
                out["payload_bytes"].append(None if revisit else len(payload))
                out["payload_digest"].append(
                    head["warc-payload-digest"].partition(":")[2]
                    if revisit
                    else base64.b32encode(hashlib.sha1(payload).digest()).decode()
                )
            yield out

    schema = fields(
        id="string", url="string", record_type="string", refers_to="string", payload_bytes="long", payload_digest="string"
    )
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("content")
    records = store_rows(map_batches(files, rows, schema), "archive-records")
    sizes = records.where("record_type = 'response' and id is not null").select(
        F.col("id").alias("refers_to"), "payload_digest", F.col("payload_bytes").alias("_bytes")
    )
    keys = ["refers_to", "payload_digest"]
    return records.join(sizes.distinct(), keys, "left").select(
        F.col("id").cast(id_type).alias("id"),
        "url",
        "record_type",
        F.col("refers_to").cast(id_type).alias("refers_to"),
        F.coalesce("payload_bytes", "_bytes").alias("payload_bytes"),
        "payload_digest",
    )
