"""Selection of documents by importance resampling with hashed n-gram models.

Two generative models of words and word pairs, hashed into buckets, are counted in one pass: one of
the whole corpus, one of a sample of documents known to be good. A document's weight is the ratio of its
likelihoods under both, over its whole text and brought to one length, as the ratio of a long text
would otherwise outweigh all others. Gumbel noise on the log weights and a top-k selection then draw
documents without replacement.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakerecon.llm.arrays import fields, text_bytes, window_hashes, word_hashes
from lakerecon.session import store_rows

BUCKETS = 1 << 17
# Most good documents that the target model is fitted on; the corpus model counts every document.
TARGET_SAMPLE = 20_000
# Number of n-grams that the ratio of every text is brought to.
TEXT_NGRAMS = 30
# Counts that a bucket's ratio is drawn towards one with.
SMOOTHING = 0.05
# The selection narrows down the k-th largest key by this many of its bits at a time.
DIGIT_BITS = 16


def ngram_buckets(text: bytes) -> np.ndarray:
    """Bucket of each word, then of each pair of neighbouring words, without regard to case."""
    hashes = word_hashes(text.lower().split())
    return np.concatenate((hashes, window_hashes(hashes, 2))).astype(np.uint64) % np.uint64(BUCKETS)


def bucket_counts(docs: DataFrame) -> pd.DataFrame:
    """N-grams in each bucket over all rows of ``good`` and ``text``, and over the good ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for good, text in zip(batch[0].to_pylist(), batch[1].to_pylist()):
                found = np.bincount(ngram_buckets(text).astype(np.int64), minlength=0)
                totals[0, : len(found)] += found
                if good:
                    totals[1, : len(found)] += found
        seen = np.flatnonzero(totals[0])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (seen, *totals[:, seen])], names=schema.names)

    schema = fields(bucket="long", corpus="long", target="long")
    counts = docs.select("good", "text").mapInArrow(count, schema)
    return counts.groupBy("bucket").agg(F.sum("corpus").alias("corpus"), F.sum("target").alias("target")).toPandas()


def count_arrays(counts: pd.DataFrame) -> np.ndarray:
    """N-grams in each bucket: of the corpus in the first row, of the good documents in the second."""
    out = np.zeros((2, BUCKETS))
    out[:, counts["bucket"]] = counts[["corpus", "target"]].to_numpy().T
    return out


def text_weight(text: bytes, good: bool, counts: np.ndarray, part: float) -> float:
    """Log ratio of a text's likelihoods as a good document and as any, for ``TEXT_NGRAMS`` n-grams like its own.

    The document's own n-grams are taken out of both models first. Otherwise those of the good
    documents that the target model was fitted on would outweigh others by their rare words.
    ``part`` is the good documents' share of all n-grams.
    """
    found = ngram_buckets(text).astype(np.int64)
    if not len(found) or not part:
        return 0.0
    buckets, own = np.unique(found, return_counts=True)
    target = counts[1, buckets] - (own if good else 0)
    expected = (counts[0, buckets] - own) * part
    ratios = np.log((target + SMOOTHING) / (expected + SMOOTHING))
    return float(ratios @ own) * TEXT_NGRAMS / len(found)


def kth_largest(keys: DataFrame, k: int) -> int:
    """The k-th largest value of the bigint column ``key``, by counting digits from the top.

    Every pass counts rows by one digit, so it returns 2^DIGIT_BITS numbers at most.
    """
    # With the sign bit turned, the keys' order is that of unsigned numbers.
    turned = F.col("key").bitwiseXOR(F.lit(-(1 << 63)))
    prefix = 0
    for bits in range(64 - DIGIT_BITS, -1, -DIGIT_BITS):
        top = F.shiftrightunsigned(turned, bits)
        inside = keys if bits == 64 - DIGIT_BITS else keys.where(F.shiftrightunsigned(turned, bits + DIGIT_BITS) == prefix)
        digit = top.bitwiseAND(F.lit((1 << DIGIT_BITS) - 1)).alias("digit")
        counts = inside.groupBy(digit).count().toPandas().sort_values("digit", ascending=False)
        upto = counts["count"].cumsum()
        at = int((upto >= k).argmax())
        k -= int(upto.iloc[at] - counts["count"].iloc[at])
        prefix = (prefix << DIGIT_BITS) + int(counts["digit"].iloc[at])
    return prefix - (1 << 63)


def resample(
    docs: DataFrame,
    good: DataFrame,
    share: float,
    id_col: str = "doc_id",
    text_col: str = "text",
    seed: int = 7,
) -> DataFrame:
    """Per row: ``id_col``, ``log_weight``, ``sample_key`` and ``kept`` for ``share`` of all rows.

    ``good`` holds ids of documents to resemble in its first column; ``TARGET_SAMPLE`` of them, by
    hash, are used. Rows with the largest keys are kept; rows that tie with the last one stay too,
    as repeated rows do. Null texts count as empty and weigh 0. Without any good document all weights
    are 0 and the draw is even. Other columns are ignored.
    """
    spark = docs.sparkSession
    sample = good.select(F.col(good.columns[0]).alias("id")).where("id is not null").distinct()
    sample = sample.orderBy(F.xxhash64("id", F.lit(seed)), "id").limit(TARGET_SAMPLE).withColumn("good", F.lit(True))
    texts = docs.select(F.col(id_col).alias("id"), text_bytes(text_col).alias("text"))
    # The sample has a fixed greatest size.
    texts = texts.join(F.broadcast(sample), "id", "left").withColumn("good", F.coalesce("good", F.lit(False)))
    counts = count_arrays(bucket_counts(texts))
    part = float(counts[1].sum() / max(counts[0].sum(), 1))
    model = spark.sparkContext.broadcast(counts)

    @F.pandas_udf("double")
    def weight(text: pd.Series, good: pd.Series) -> pd.Series:
        return pd.Series([text_weight(t, g, model.value, part) for t, g in zip(text, good)], dtype="float64")

    # An even number in (0, 1) that depends on the id alone.
    even = (F.pmod(F.xxhash64("id", F.lit(seed + 1)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    scored = texts.select("id", weight("text", "good").alias("log_weight"), (-F.log(-F.log(even))).alias("gumbel"))
    scored = scored.withColumn("sample_key", F.col("log_weight") + F.col("gumbel"))
    scored = store_rows(scored.withColumn("key", F.floor(F.col("sample_key") * (1 << 30)).cast("long")), "sample-keys")
    k = round(scored.count() * share)
    least = kth_largest(scored, k) if k else (1 << 63) - 1
    return scored.select(F.col("id").alias(id_col), "log_weight", "sample_key", (F.col("key") >= least).alias("kept"))
