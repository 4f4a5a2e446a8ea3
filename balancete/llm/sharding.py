"""Reproducible global shuffle into shards by a Feistel permutation of row numbers."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.llm.text import bucket_bits, running_total

ROUNDS = 4


def _round(half: np.ndarray, key: int, bits: int) -> np.ndarray:
    h = (half + np.uint64(key)) * np.uint64(0x9E3779B97F4A7C15)
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return (h >> np.uint64(33)) & np.uint64((1 << bits) - 1)


def permute(numbers: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """Send each number of 0..size-1 to another one of them, one to one.

    A balanced Feistel network permutes the smallest even power of two that holds ``size``; results outside the range
    walk along their cycle until they are inside, which takes under four steps on average.
    """
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    out = np.asarray(numbers, np.uint64).copy()
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> np.uint64(half), out[todo] & np.uint64((1 << half) - 1)
        for r in range(ROUNDS):
            left, right = right, left ^ _round(right, (seed * ROUNDS + r + 1) * 0x632BE5AB % 2**63, half)
        out[todo] = (left << np.uint64(half)) | right
        todo = todo[out[todo] >= size]
    return out.astype(np.int64)


def shuffle_into_shards(docs: DataFrame, shards: int, seed: int = 0, by: tuple[str, ...] = ("text",)) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot``: the place of each row in a seeded global shuffle.

    Rows are numbered without gaps by a hash of ``doc_id`` and the columns ``by``, so numbers do not depend on partitions;
    identical rows may swap places with each other. The permuted number p gives shard p mod ``shards`` and slot
    p div ``shards``: shard sizes differ by one row at most, and any row's place can be computed from its number
    alone. Null ids and texts are hashed like other values; an empty table gives an empty result. Columns of the same
    names are replaced.
    """
    rows = docs.count()

    @F.pandas_udf("long")
    def place(numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), rows, seed))

    order = F.xxhash64(F.lit("shard order"), "doc_id", *by)
    numbered = running_total(docs, bucket_bits(rows), order, F.lit(1), "row_number", [], ["doc_id"])
    return (numbered.withColumn("row_number", F.col("row_number") - 1)
            .withColumn("_place", place("row_number"))
            .withColumns({"shard": (F.col("_place") % shards).cast("int"), "slot": F.floor(F.col("_place") / shards)})
            .drop("_place"))


def shard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and slot among 16 shards, with its size in bytes plus one and its checksum."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    text = F.coalesce("text", F.lit(""))
    slim = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"))
    return shuffle_into_shards(slim, 16, by=("text_crc32", "size")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
