"""Shared text helpers: the word rule, polynomial range hashes and evenly dealt row numbers."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from balancete.session import scratch_path

#: A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
#: ``bytes.split()`` and ``bytes.lower()`` follow the same rule and touch only ASCII.
WORD = r"[^\x20\x09-\x0D]+"

_TABLE = np.random.default_rng(7).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_powers["up"]) < n:
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            table = np.full(2 * n, base, np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table, dtype=np.uint64)
    return _powers["up"], _powers["down"]


class RangeHash:
    """Hash of any byte range of one text in constant time, from prefix sums modulo 2**64."""

    def __init__(self, raw: bytes):
        codes = np.frombuffer(raw, np.uint8)
        up, self._down = _power_tables(len(codes) + 1)
        self._sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(_TABLE[codes] * up[: len(codes)], out=self._sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the ranges [start, end); equal bytes give equal hashes at any position."""
        return mix((self._sums[end] - self._sums[start]) * self._down[start] + (end - start).astype(np.uint64))

    def windows(self, width: int) -> np.ndarray:
        """The hash of every range of ``width`` bytes, by start."""
        n = len(self._sums) - width
        return mix((self._sums[width:] - self._sums[:n]) * self._down[:n] + np.uint64(width))


def word_bounds(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word."""
    codes = np.frombuffer(raw, np.uint8)
    inside = np.zeros(len(codes) + 2, np.int8)
    inside[1:-1] = (codes != 32) & ((codes < 9) | (codes > 13))
    change = np.diff(inside)
    return np.flatnonzero(change == 1), np.flatnonzero(change == -1)


def text_bytes(text: str | None) -> bytes:
    """UTF-8 bytes; null counts as empty."""
    return (text or "").encode("utf-8")


def bound_batches(spark: SparkSession) -> None:
    """Let Python tasks take 500 texts or 8 MiB at a time, so that long ones don't add up in a worker's memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "500")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(8 << 20))


def stored(table: DataFrame, purpose: str) -> DataFrame:
    """The table, written to the shared checkpoint folder and read again.

    Spark knows the size of a written table when it plans, so it can broadcast a small one instead of shuffling what
    it is joined with.
    """
    path = scratch_path(table.sparkSession, purpose)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def marked(rows: DataFrame, hashed: Column, members: DataFrame, name: str) -> DataFrame:
    """Add the boolean ``name``: false only where no row of ``members``, a single column of hashes, has this hash.

    The members' hashes set bits of a map of fixed size (2**24 bits, broadcast as 2**18 words at most), so rows that
    surely have no partner needn't be shuffled for a join. True says nothing: bits are shared.
    """
    bit = lambda h: F.shiftrightunsigned(h, 40)
    flag = lambda h: F.call_function("shiftleft", F.lit(1).cast("long"), bit(h).bitwiseAND(63).cast("int"))
    member = F.col(members.columns[0])
    words = members.groupBy(F.shiftrightunsigned(bit(member), 6).alias("_word")).agg(F.bit_or(flag(member)).alias("_flags"))
    rows = rows.withColumn("_hashed", hashed)
    found = F.coalesce(F.col("_flags").bitwiseAND(flag(F.col("_hashed"))) != 0, F.lit(False))
    return (rows.join(F.broadcast(words), F.shiftrightunsigned(bit(F.col("_hashed")), 6) == F.col("_word"), "left")
            .withColumn(name, found).drop("_hashed", "_word", "_flags"))


def bucket_bits(rows: int) -> int:
    """Bits of a hash that deal ``rows`` into buckets, so that buckets and rows in each are near the square root."""
    return max(1, round(math.log2(max(rows, 1)) / 2))


def running_total(rows: DataFrame, bits: int, order: Column, value: Column, name: str, within: list[str],
                  ties: list[str]) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the group's rows up to and with this one, in ``order``.

    ``order`` is a well-mixed 64-bit hash; equal hashes are ordered by the columns ``ties``. Each group is cut into
    2**bits ranges of the hash. Sums of whole ranges come from one small aggregate and only rows of the same range are
    sorted together, so a group that holds most of the table is still spread over all tasks.
    """
    rows = rows.withColumns({"_order": order, "_value": value})
    rows = rows.withColumn("_range", F.shiftrightunsigned("_order", 64 - bits))
    sums = rows.groupBy(*within, "_range").agg(F.sum("_value").alias("_sum"))
    earlier = Window.partitionBy(*within).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(*[F.col(c).alias(f"_group{i}") for i, c in enumerate(within)], F.col("_range").alias("_of"),
                       F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    on = F.col("_range") == F.col("_of")
    for i, c in enumerate(within):
        on = on & F.col(c).eqNullSafe(F.col(f"_group{i}"))
    inside = (Window.partitionBy(*within, "_range").orderBy("_order", *ties)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (rows.withColumn("_inside", F.sum("_value").over(inside)).join(sums, on)
            .withColumn(name, F.col("_before") + F.col("_inside"))
            .drop("_order", "_value", "_range", "_inside", "_of", "_before", *[f"_group{i}" for i in range(len(within))]))
