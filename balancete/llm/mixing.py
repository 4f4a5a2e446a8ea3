"""Mix sources to target weights by weighted fair queueing."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from balancete.llm.text import WORD, bucket_bits, running_total, stored
from balancete.session import reliable_checkpoint

#: No document is taken more often than this.
MAX_PASSES = 3
#: Weights of the sources in order of their names, repeating.
WEIGHT_CYCLE = (1, 2, 3)


def word_count(text: str = "text"):
    """Number of words of the text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """``source, source_size, target`` for each source of (source, size) rows.

    The targets share the total size by weight. A source can give at most ``MAX_PASSES`` times its size; what it can't
    give is shared among the others by weight until no target is above its limit. With sources ordered by limit per
    weight, a source is at its limit exactly if the fair share of what earlier ones left is no less.
    """
    total = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weights = F.array(*[F.lit(float(w)) for w in WEIGHT_CYCLE])
    rows = total.withColumn("weight", F.element_at(weights, ((rank - 1) % len(WEIGHT_CYCLE) + 1).cast("int")))
    rows = rows.withColumn("limit", F.col("source_size") * float(MAX_PASSES))
    everything = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = everything.rowsBetween(Window.unboundedPreceding, -1)
    rest = everything.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = Window.partitionBy()
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    rows = rows.withColumns({"share": left / F.sum("weight").over(rest), "per_weight": F.col("limit") / F.col("weight")})
    level = F.min(F.when(F.col("per_weight") > F.col("share"), F.struct("per_weight", "share"))).over(whole)["share"]
    return rows.select("source", "source_size",
                       F.least("limit", F.coalesce(level * F.col("weight"), F.col("limit"))).alias("target"))


def _queue_order(key: str, size: str) -> Column:
    """A seeded random number that orders a source's documents in its queue, read as unsigned."""
    return F.xxhash64(F.lit("mixing order"), key, size)


def mix_sources(docs: DataFrame, size: str = "size", source: str = "source", key: str = "doc_id") -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies``: how often the mix takes each document (0 to ``MAX_PASSES``).

    Every source's documents queue in a seeded random order, up to ``MAX_PASSES`` times over. Each copy finishes at the
    source's running size divided by the source's target, and copies are taken in order of finish over all sources
    until the total size is reached. So each source comes within a document of its target, and a rerun over the same
    rows gives the same mix. Documents without words are never taken; a null source is a source of its own; an empty
    table gives an empty result. ``size`` must not be null. Other columns of the added names are replaced.
    """
    docs = docs.drop(*{"source_size", "target", "copies"} - {size, source, key})
    limits = reliable_checkpoint(source_targets(docs.select(F.col(source).alias("source"), F.col(size).alias("size"))))
    limits = limits.withColumnRenamed("source", "_source")
    rows = docs.count()
    queue = running_total(docs, bucket_bits(rows), _queue_order(key, size), F.col(size), "_queued", [source], [key])
    queue = queue.join(limits, F.col(source).eqNullSafe(F.col("_source"))).drop("_source")
    finish = [(F.col("_queued") + F.col("source_size") * p) / F.col("target") for p in range(MAX_PASSES)]
    queue = queue.withColumn("_finish", F.when((F.col(size) > 0) & (F.col("target") > 0), F.array(*finish)))
    cut = _finish_line(queue.select(F.col(size).alias("size"), F.explode("_finish").alias("finish")), rows)
    taken = F.coalesce(F.size(F.filter("_finish", lambda x: x <= F.lit(cut))), F.lit(0))
    return queue.withColumn("copies", F.when(F.col("_finish").isNull(), 0).otherwise(taken)).drop("_queued", "_finish")


def _finish_line(copies: DataFrame, rows: int) -> float:
    """The latest finish such that copies up to it stay within the total size of one pass over all documents.

    A histogram over equal ranges of the finish finds the range in which the budget ends; only that range is sorted.
    """
    ranges = 2 ** bucket_bits(rows)
    budget = copies.agg(F.sum("size") / MAX_PASSES).first()[0]
    if not budget:
        return 0.0
    spread = copies.withColumn("range", F.floor(F.col("finish") * ranges))
    histogram = spread.groupBy("range").agg(F.sum("size").alias("size"))
    upto = F.sum("size").over(Window.orderBy("range"))
    crossing = (histogram.withColumn("upto", upto).filter(F.col("upto") > budget).orderBy("range")
                .select("range", (F.col("upto") - F.col("size")).alias("before")).first())
    if crossing is None:
        return float("inf")
    inside = spread.filter(F.col("range") == crossing["range"]).groupBy("finish").agg(F.sum("size").alias("size"))
    inside = inside.withColumn("upto", F.sum("size").over(Window.orderBy("finish")) + crossing["before"])
    last = inside.filter(F.col("upto") <= budget).agg(F.max("finish")).first()[0]
    return last if last is not None else crossing["range"] / ranges * (1 - 1e-12)


def mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's size in words, its source's size and target, and the words the mix takes of it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    sizes = reliable_checkpoint(docs.select("doc_id", "source", word_count().alias("size")))
    return mix_sources(sizes).select("doc_id", "size", "source_size", "target",
                                     (F.col("size") * F.col("copies")).alias("taken"))


def _place() -> Column:
    """Where a row (doc_id, size) stands in its source's queue, as a value that sorts like it; null without words."""
    order = _queue_order("doc_id", "size").bitwiseXOR(F.lit(-2**63))
    return F.when(F.col("size") > 0, F.struct(order.alias("order"), F.col("doc_id").alias("id")))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: each document as often as it is taken, with the columns of ``docs``.

    The mix is worked out on rows without texts. Each pass takes a source's queue up to some place, so these few places
    tell how often a document is taken and the texts stay where they are. Only rows that share such a last place with
    rows left out are looked up one by one; there, rows that are alike in every column count as one document that is
    taken as often as all of them together.
    """
    row = F.xxhash64(*docs.columns).alias("row")
    sizes = reliable_checkpoint(docs.select("doc_id", "source", word_count().alias("size"), row))
    queue = reliable_checkpoint(mix_sources(sizes).select("doc_id", "source", "row", "copies", _place().alias("place")))
    passes = range(1, MAX_PASSES + 1)
    ends = stored(queue.groupBy(F.col("source").alias("of")).agg(
        *[F.max(F.when(F.col("copies") >= p, F.col("place"))).alias(f"last{p}") for p in passes],
        *[F.min(F.when(F.col("copies") < p, F.col("place"))).alias(f"next{p}") for p in passes]), "mix-ends")
    copies = sum((F.when(F.col("place") <= F.col(f"last{p}"), 1).otherwise(0) for p in passes), F.lit(0))
    torn = reduce(or_, [F.coalesce((F.col("place") == F.col(f"last{p}")) & (F.col("place") == F.col(f"next{p}")), F.lit(False))
                        for p in passes])
    whole = F.struct(*docs.columns).alias("whole")
    rows = docs.select("doc_id", "source", word_count().alias("size"), row, whole)
    rows = rows.select("doc_id", "source", "row", "whole", _place().alias("place"))
    placed = lambda table: table.join(ends, F.col("source").eqNullSafe(F.col("of")))
    taken = placed(rows).filter(~torn).select("whole", copies.alias("copies"))
    if not ends.filter(reduce(or_, [F.col(f"last{p}") == F.col(f"next{p}") for p in passes])).isEmpty():
        shared = placed(queue).filter(torn).groupBy(F.col("doc_id").alias("_id"), F.col("row").alias("_row")).agg(
            F.sum("copies").cast("int").alias("copies"))
        some = placed(rows).filter(torn).dropDuplicates(["doc_id", "row"]).join(
            shared, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("row") == F.col("_row")))
        taken = taken.union(some.select("whole", "copies"))
    return taken.select("whole", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("whole.*")
