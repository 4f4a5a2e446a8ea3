"""Near-duplicate documents by MinHash with tensored banding."""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from balancete.llm.graphs import components
from balancete.llm.text import RangeHash, marked, mix, stored, text_bytes, word_bounds
from balancete.session import reliable_checkpoint

#: MinHashes in each entry of a collection.
ROWS = 3
#: Largest chance that no entry of one collection agrees for a pair at the threshold.
MISS = 1e-4
#: 64-bit words of the parity map that bounds how far two sets differ.
PARITY_WORDS = 8
_MULTIPLIERS = np.random.default_rng(5).integers(0, 2**62, 4096, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted hashes of the text's distinct runs of ``width`` words in ASCII lower case; a shorter text is one run."""
    raw = text_bytes(text).lower()
    starts, ends = word_bounds(raw)
    if not len(starts):
        return np.zeros(0, np.uint64)
    words = RangeHash(raw).of(starts, ends)
    n = max(1, len(words) - width + 1)
    runs = np.zeros(n, np.uint64)
    for i in range(min(width, len(words))):
        runs = mix(runs * np.uint64(3) + words[i: i + n])
    return np.unique(runs)


def collection_size(threshold: int) -> int:
    """Entries of a collection such that a pair at ``threshold`` percent misses all of them with chance ``MISS`` at most."""
    return math.ceil(math.log(MISS) / math.log(1 - (threshold / 100) ** ROWS))


def _sketch(text: str | None, width: int, entries: int) -> tuple:
    """Set size, digest of the set, entries of both collections, and parities of the shingles in 512 groups."""
    runs = shingle_set(text, width)
    if not len(runs):
        return 0, None, None, None
    least = np.full(2 * entries * ROWS, 2**64 - 1, np.uint64)
    factors = _MULTIPLIERS[: len(least), None]
    for i in range(0, len(runs), 2048):
        np.minimum(least, (factors * runs[None, i: i + 2048]).min(axis=1), out=least)
    entry = np.zeros(2 * entries, np.uint64)
    for column in least.reshape(2 * entries, ROWS).T:
        entry = mix(entry * np.uint64(3) + column)
    parity = np.bincount((runs >> np.uint64(55)).astype(np.int64), minlength=64 * PARITY_WORDS) & 1
    digest = mix(mix(runs).sum(keepdims=True) ^ np.bitwise_xor.reduce(runs) + np.uint64(len(runs)))
    return len(runs), digest.view(np.int64)[0], entry.view(np.int64), np.packbits(parity.astype(np.uint8)).view(np.int64)


def _sketches(text: str, width: int, entries: int) -> Column:
    @F.pandas_udf("size long, node long, entries array<long>, parity array<long>")
    def sketched(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_sketch(t, width, entries) for t in texts], columns=["size", "node", "entries", "parity"]).astype(
            {"node": "Int64"})

    return sketched(text)


def _full_sets(met: DataFrame, nodes: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    """``node, runs``: the whole shingle set of each node in ``met``, from the text of its first document."""

    @F.pandas_udf("array<long>")
    def full_set(texts: pd.Series) -> pd.Series:
        return pd.Series([shingle_set(t, width).view(np.int64) for t in texts], dtype=object)

    wanted = nodes.join(met, "node").select("node", F.col("first.doc_id").alias("_id"), F.col("first.text_hash").alias("_hash"))
    wanted = stored(wanted, "shingled-documents")
    texts = marked(docs.select(F.col("doc_id").alias("_doc"), "text"), F.xxhash64("text"), wanted.select("_hash"), "_wanted")
    texts = texts.filter("_wanted").join(
        wanted, F.col("_doc").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash")))
    return reliable_checkpoint(texts.select("node", full_set("text").alias("runs")))


def _linked(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, width: int, threshold: int) -> DataFrame:
    """The pairs (a, b) of nodes whose full shingle sets are alike enough; only their sets are built and moved."""
    pairs = stored(pairs, "candidate-pairs")
    sets = _full_sets(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), nodes, docs, width)
    left = sets.select(F.col("node").alias("a"), F.col("runs").alias("left"))
    right = sets.join(pairs.select(F.col("b").alias("node")), "node", "left_semi").select(F.col("node").alias("b"), F.col("runs").alias("right"))
    both = pairs.join(left, "a").join(right, "b").withColumn("shared", F.size(F.array_intersect("left", "right")))
    union = F.size("left") + F.size("right") - F.col("shared")
    return reliable_checkpoint(both.filter(100 * F.col("shared") >= threshold * union).select("a", "b").distinct())


def _may_link(left: str, right: str, threshold: int) -> Column:
    """False only if the sets' sizes or parities prove that they are less alike than the threshold.

    The sets differ in at least as many shingles as their parity maps differ in bits.
    """
    n, m = F.col(f"{left}_size"), F.col(f"{right}_size")
    apart = sum((F.bit_count(F.col(f"{left}_parity")[i].bitwiseXOR(F.col(f"{right}_parity")[i])) for i in range(PARITY_WORDS)), F.lit(0))
    return ((100 * F.least(n, m) >= threshold * F.greatest(n, m)) & ((100 + threshold) * apart <= (100 - threshold) * (n + m)))


def _pairs_apart(crowd: DataFrame, nodes: DataFrame, roots: DataFrame, entries: int, threshold: int) -> DataFrame:
    """Pairs (a, b) of nodes in ``crowd`` that share a table key, are in different components so far and may yet be linked.

    Sharing a key means agreeing in an entry of each collection, so it is enough to meet on the first collection's
    entries; a pair is taken only at the first of these on which it agrees.
    """
    members = nodes.join(crowd, "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    members = members.select("node", "root", "size", "parity", "entries", F.posexplode(F.slice("entries", 1, entries)).alias("at", "entry"))
    side = lambda s: members.select(*[F.col(c).alias(f"{s}_{c}") for c in members.columns])
    agree = F.zip_with("a_entries", "b_entries", lambda x, y: x == y)
    pair = ((F.col("a_entry") == F.col("b_entry")) & (F.col("a_at") == F.col("b_at")) & (F.col("a_root") < F.col("b_root"))
            & _may_link("a", "b", threshold) & (F.array_position(agree, F.lit(True)) == F.col("a_at") + 1)
            & F.array_contains(F.slice(agree, entries + 1, entries), F.lit(True)))
    return side("a").join(side("b"), pair).select(F.col("a_node").alias("a"), F.col("b_node").alias("b"))


def near_duplicates(docs: DataFrame, width: int = 5, threshold: int = 80) -> DataFrame:
    """``doc_id, text_hash, n_shingles, root, component_id`` for each row of ``docs``.

    Documents are linked if their sets of ``width``-word shingles share ``threshold`` percent of their union, and a
    component's id is the least ``doc_id`` that links lead to; ``root`` tells components apart even if ids repeat. Two small collections of MinHash entries are combined
    pair by pair into table keys, so n entries make n * n / 4 tables. Documents with equal sets count as one node.
    Within each table key, nodes are first compared with the least one only. After that, only pairs that are still in
    different components are compared, so a large group of copies never expands into all its pairs; keys that only two
    nodes share, as unlike texts do by chance, are settled by then. Every link is
    confirmed on the full sets. Rows without words (null texts included) are linked with nothing; a null ``doc_id``
    never names a component unless all its rows have none; an empty table gives an empty result.
    """
    entries = collection_size(threshold)
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), _sketches("text", width, entries).alias("s"))
    rows = reliable_checkpoint(rows.select("doc_id", "text_hash", "s.*"))
    nodes = reliable_checkpoint(rows.filter("size > 0").groupBy("node").agg(
        F.min("doc_id").alias("least_id"), F.min(F.struct("doc_id", "text_hash")).alias("first"), F.first("size").alias("size"),
        F.first("entries").alias("entries"), F.first("parity").alias("parity")))
    tables = [F.xxhash64(F.lit(i * entries + j), F.col("entries")[i], F.col("entries")[entries + j])
              for i in range(entries) for j in range(entries)]
    keys = nodes.select("node", F.explode(F.array(*tables)).alias("key"))
    same_key = Window.partitionBy("key")
    hubs = keys.withColumns({"hub": F.min("node").over(same_key), "others": F.count("*").over(same_key) - 1}).filter("hub != node")
    hubs = reliable_checkpoint(hubs.groupBy(F.col("hub").alias("a"), F.col("node").alias("b")).agg(F.max("others").alias("others")))
    about = lambda side: nodes.select(F.col("node").alias(side), F.col("size").alias(f"{side}_size"), F.col("parity").alias(f"{side}_parity"))
    near = hubs.join(about("a"), "a").join(about("b"), "b").filter(_may_link("a", "b", threshold)).select("a", "b")
    links = _linked(near, nodes, docs, width, threshold)
    crowd = hubs.filter("others > 1").select(F.col("b").alias("node")).distinct()
    apart = _pairs_apart(crowd, nodes, components(links), entries, threshold)
    roots = components(links.union(_linked(apart, nodes, docs, width, threshold)))

    named = nodes.select("node", "least_id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = named.groupBy("root").agg(F.min("least_id").alias("component_id"))
    named = named.join(least, "root").select("node", "root", "component_id")
    return rows.join(named, "node", "left").select(
        "doc_id", "text_hash", F.col("size").alias("n_shingles"), "root",
        F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def without_near_duplicates(docs: DataFrame, width: int = 5, threshold: int = 80) -> DataFrame:
    """One document of each component, the one with the least ``doc_id``; rows without words all stay.

    Repeated rows of the document that stays are dropped too. Rows without a ``doc_id`` stay only where no row of
    their component has one.
    """
    found = near_duplicates(docs, width, threshold)
    worded = found.filter(F.col("root").isNotNull()).groupBy("root", "doc_id", "text_hash").agg(F.count("*").alias("rows"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash", "rows")).alias("first")
    worded = worded.groupBy("root").agg(first).select("first.doc_id", "first.text_hash", "first.rows")
    wordless = found.filter(F.col("root").isNull()).select("doc_id", "text_hash", F.lit(1).cast("long")).distinct()
    stay = stored(worded.union(wordless).toDF("_id", "_hash", "_rows"), "kept-documents")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
    # Only texts that may have to go, or of which some rows have to, are looked up; all others stay where they are.
    gone = found.select("doc_id", "text_hash").join(stay.filter("_rows = 1"), same, "left_anti").select("text_hash")
    checked = marked(docs, F.xxhash64("text"), stored(gone.distinct(), "doubtful-texts"), "_doubtful")
    kept = checked.filter("_doubtful").join(stay, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash")))
    repeated = kept.filter("_rows > 1").dropDuplicates(["_id", "_hash"])
    parts = [checked.filter("not _doubtful"), kept.filter("_rows = 1"), repeated]
    return reduce(DataFrame.unionByName, [part.select(*docs.columns) for part in parts])


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component of every document under links of 85 percent of three-word shingles, and whether it stands for it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return near_duplicates(docs, width=3, threshold=85).select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
