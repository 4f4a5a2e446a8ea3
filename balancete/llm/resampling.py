"""Importance resampling towards a target distribution, by hashed n-grams found with overlapped regex matches."""

from __future__ import annotations

import math
import string
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from balancete.llm.text import bound_batches, stored, text_bytes

#: ASCII characters other than digits and letters separate words; all other characters belong to words.
_SEPARATORS = bytes(b for b in range(128) if chr(b) not in string.digits + string.ascii_letters)
_TO_SPACES = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))


def feature_buckets(words: int, buckets: int) -> Callable[[str | None], tuple[int, np.ndarray]]:
    """A function from a text to its number of words and the buckets of all runs of 1 to ``words`` consecutive words.

    Separators collapse to single spaces and ASCII capitals count as small letters. One pattern for each length then
    matches at every word: matches may overlap, and lookarounds hold them to whole words. The CRC-32 of a match modulo
    ``buckets`` is its bucket. Null and empty texts have no features.
    """
    patterns = [regex.compile(rb"(?<![^ ])[^ ]++(?: [^ ]++){%d}(?![^ ])" % more) for more in range(words)]

    def of(text: str | None) -> tuple[int, np.ndarray]:
        line = b" ".join(text_bytes(text).translate(_TO_SPACES).lower().split())
        spans = (match[0] for pattern in patterns for match in pattern.finditer(line, overlapped=True))
        return line.count(b" ") + bool(line), np.fromiter(map(crc32, spans), np.int64) % buckets
    return of


def bucket_counts(docs: DataFrame, words: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket; tasks count for themselves and Spark adds up."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, counts = feature_buckets(words, buckets), np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                np.add.at(counts, features(text)[1], 1)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    sums = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(buckets, np.int64)
    for row in sums.collect():  # one row for each bucket at most
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """How much likelier each bucket is in the target than in the corpus: thousandths of the logarithm, rounded down."""
    size, rest, wanted = len(corpus), float(corpus.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1.0) * (rest + size) / ((s + 1.0) * (wanted + size))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def seeded_noise(seed: int, doc_id: Column) -> Column:
    """Thousandths of a Gumbel variate that only the seed and the id decide; a null id counts as empty text."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share))).cast("long")


def numbered(rows: DataFrame, order: list[Column], name: str) -> DataFrame:
    """The rows with their position from 1 on in a global sort, without bringing them together in one task."""
    placed = stored(rows.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()), "sorted-rows")
    part = F.shiftright("_at", 33)  # the upper bits of these ids number the partitions, which are in order
    sizes = placed.groupBy(part.alias("_part")).count()
    before = F.sum("count").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("_part", F.coalesce(before, F.lit(0)).alias("_before"))
    return (placed.join(F.broadcast(starts), part == F.col("_part"))  # one row for each partition
            .withColumn(name, F.col("_before") + F.col("_at").bitwiseAND((1 << 33) - 1) + 1).drop("_at", "_part", "_before"))


def importance_ranks(docs: DataFrame, target: DataFrame, percent: int, words: int = 2, buckets: int = 10_000,
                     least_words: int = 20, seed: int = 0) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` of every document, drawn towards the texts of ``target``.

    A document's ``weight`` adds up the gains of its features' buckets. With seeded noise on top (``score``), taking the
    highest scores draws without replacement in proportion to the exponential of the weights. Of the documents with
    at least ``least_words`` words, ``percent`` percent are drawn, rounded down; ``rank`` is their order, ties going to
    the smaller id, and null for all others. Null texts have no features and weigh 0; null ids come last among
    ties; repeated rows each take a place. Empty tables on either side count as zero features. Other columns play no part.
    """
    gains = bucket_gains(bucket_counts(docs, words, buckets), bucket_counts(target, words, buckets))

    @F.pandas_udf("n_features long, n_words long, weight long")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        features = feature_buckets(words, buckets)
        rows = []
        for text in texts:
            n_words, found = features(text)
            rows.append((len(found), n_words, gains[found].sum()))
        return pd.DataFrame(rows, columns=["n_features", "n_words", "weight"])

    slim = docs.select("doc_id", weigh("text").alias("_weighed")).select("doc_id", "_weighed.*")
    slim = stored(slim.withColumn("score", F.col("weight") + seeded_noise(seed, F.col("doc_id"))), "importance-weights")
    eligible = F.col("n_words") >= least_words
    quota = slim.filter(eligible).count() * percent // 100
    ranks = numbered(slim, [eligible.desc(), F.desc("score"), F.asc_nulls_last("doc_id")], "rank")
    return ranks.select("doc_id", "n_features", "weight", "score", F.when(F.col("rank") <= quota, F.col("rank")).alias("rank"))


def resampled_documents(docs: DataFrame, target: DataFrame, percent: int, **options: int) -> DataFrame:
    """The documents that :func:`importance_ranks` draws, with all their columns; rows that share a drawn id all stay."""
    drawn = importance_ranks(docs, target, percent, **options).filter("rank is not null")
    return docs.join(drawn.select("doc_id"), "doc_id", "left_semi")


def resampling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight, score and rank of every document when a tenth is drawn towards the benchmark's words."""
    bound_batches(spark)
    docs, target = (spark.read.parquet(f"{data_dir}/{table}.parquet") for table in ("documents", "benchmark"))
    return importance_ranks(docs, target, 10, words=1, seed=2024)
