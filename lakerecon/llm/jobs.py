"""Ready-made jobs ``(spark, root) -> DataFrame`` over a folder of Parquet tables.

``root`` holds ``documents``, ``pages``, ``benchmark`` and ``labels``. Each job runs its operator over
the whole table and returns one compact row per result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakerecon.llm.decontamination import find_leaks
from lakerecon.llm.disclosure import KINDS, mark_personal_data
from lakerecon.llm.html_text import extract_text
from lakerecon.llm.packing import pack_documents
from lakerecon.llm.phrase_dedup import remove_repeated_phrases
from lakerecon.llm.quality_rules import rate_documents
from lakerecon.llm.resampling import resample
from lakerecon.llm.sharding import read_shards, shard_of, write_shards
from lakerecon.llm.simhash_dedup import simhash_components
from lakerecon.llm.token_files import read_token_files, token_checksums, write_token_files
from lakerecon.llm.tokens import tokenizer_file
from lakerecon.llm.warc import read_archives, write_archives
from lakerecon.session import new_work_path

VOCABULARY = "word_bpe_49k.json"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def sample_by_importance(spark: SparkSession, root: str) -> DataFrame:
    """Documents drawn by their likeness to good ones, as many as the labels say are good."""
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    labels = table(spark, root, "labels").where("quality is not null")
    share = labels.agg(F.avg(good.cast("double"))).first()[0] or 0.0
    return resample(table(spark, root, "documents"), labels.where(good).select("doc_id"), share)


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest id it is linked to."""
    return simhash_components(table(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document in training sequences."""
    return pack_documents(table(spark, root, "documents"), tokenizer_file(VOCABULARY))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to web archives and read their records back."""
    path = new_work_path(spark, "archives")
    write_archives(table(spark, root, "pages"), path)
    records = read_archives(spark, path).withColumnRenamed("id", "page_id")
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def tokenized_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents' token ids and read their places and checksums back."""
    path = new_work_path(spark, "token-files")
    write_token_files(table(spark, root, "documents"), path, tokenizer_file(VOCABULARY))
    return token_checksums(read_token_files(spark, path))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of each document: counts by kind, a digest of its spans, and all spans."""
    names = F.array(*map(F.lit, [*KINDS, "term"]))
    line = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["first"], s["last"])), ",")
    base = F.filter("found", lambda s: s["kind"] < len(KINDS))
    of_kind = lambda k: F.filter("found", lambda s: s["kind"] == k)
    counts = [F.size(of_kind(k)).cast("long").alias(f"n_{n}") for k, n in enumerate(KINDS)]
    found = mark_personal_data(table(spark, root, "documents"))
    return found.select("doc_id", *counts, F.sha2(line(base), 256).alias("base_sha256"), line(F.col("found")).alias("spans"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """What the quality rules count in each document, and whether it is kept."""
    names = "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept clean".split()
    rated = rate_documents(table(spark, root, "documents").select("doc_id", "text"))
    return rated.select("doc_id", *[F.col("quality")[n].alias(n) for n in names])


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(table(spark, root, "pages"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and the place."""
    return find_leaks(table(spark, root, "documents"), table(spark, root, "benchmark"))


def repeated_phrases(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document lie in passages that occurred before, and a digest of the others."""
    return remove_repeated_phrases(table(spark, root, "documents"))


def sharded_documents(spark: SparkSession, root: str, shards: int = 40) -> DataFrame:
    """Write all documents to shards of equal weight and read their places back.

    ``grown_shard`` is where each document would be with one more shard.
    """
    docs, path = table(spark, root, "documents"), new_work_path(spark, "shards")
    write_shards(docs, path, [1] * shards)
    text = F.coalesce("record.text", F.lit(""))
    return read_shards(spark, path, docs.schema).select(
        "record.doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shard_of("record.doc_id", [1] * (shards + 1)).alias("grown_shard"),
    )
