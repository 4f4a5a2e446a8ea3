"""Remove long repeated passages: suffixes meet by a hash sampled from their leading bytes and are compared by hash."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.llm.text import RangeHash, text_bytes
from balancete.session import reliable_checkpoint

#: Texts are read in pieces of this many suffixes, so that a position fits in the low bits of a 64-bit word.
_PIECE = 1 << 23
_POSITION = np.uint64((1 << 24) - 1)
#: Passages compared in one task; a splitter with more of them is compared suffix by suffix over all tasks.
TASK_PASSAGES = 20_000


def split_suffixes(raw: bytes, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Group the suffixes of ``length`` bytes or more into runs that share a splitter.

    Each suffix's splitter is the string of half its leading ``length`` bytes whose hash is least among all that lie in
    these bytes. So equal leads always have equal splitters, at equal distance. Yields the splitters' hashes, hashes of
    each run's whole passage (its first suffix up to the end of the last one's lead), and first and last suffix.
    """
    half = length // 2
    across = length - half + 1
    for base in range(0, len(raw) - length + 1, _PIECE):
        piece = raw[base: base + _PIECE + length - 1]
        ranges = RangeHash(piece)
        codes = ranges.windows(half)
        ranked = (codes & ~_POSITION) | np.arange(len(codes), dtype=np.uint64)
        blocks = np.concatenate([ranked, np.full(-len(ranked) % across, 2**64 - 1, np.uint64)]).reshape(-1, across)
        to_left = np.minimum.accumulate(blocks, axis=1).ravel()
        to_right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        n = len(piece) - length + 1
        at = (np.minimum(to_right[:n], to_left[across - 1: across - 1 + n]) & _POSITION).astype(np.int64)
        first = np.concatenate([[0], np.flatnonzero(at[1:] != at[:-1]) + 1])
        last = np.concatenate([first[1:] - 1, [n - 1]])
        yield codes[at[first]], ranges.of(first, last + length), first + base, last + base


def _runs(length: int):
    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts, docs = [], []
            for doc, text in zip(batch["doc"], batch["text"], strict=True):
                for part in split_suffixes(text_bytes(text), length):
                    parts.append(part)
                    docs.append(np.full(len(part[0]), doc, np.int64))
            if parts:
                lead, whole, first, last = (np.concatenate(x) for x in zip(*parts))
                yield pd.DataFrame({"doc": np.concatenate(docs), "lead": lead.view(np.int64), "whole": whole.view(np.int64),
                                    "first": first.astype(np.int32), "last": last.astype(np.int32)})
    return runs


def _repeated_in_bucket(length: int):
    def repeated(rows: pd.DataFrame) -> pd.DataFrame:
        """Sort the hashes of the leads of all suffixes in the bucket's passages; equal neighbours are repeated."""
        leads = [RangeHash(p).windows(length) for p in rows["passage"]]
        owner = np.repeat(np.arange(len(rows)), [len(x) for x in leads])
        order = np.argsort(codes := np.concatenate(leads), kind="stable")
        same = codes[order][1:] == codes[order][:-1]
        hit = (rows["copies"].to_numpy() > 1)[owner]
        hit[order[1:][same]] = True
        hit[order[:-1][same]] = True
        begin = np.concatenate([[0], np.cumsum([len(x) for x in leads])])[owner]
        start = hit & ~(np.concatenate([[False], hit[:-1]]) & np.concatenate([[False], owner[1:] == owner[:-1]]))
        stop = hit & ~(np.concatenate([hit[1:], [False]]) & np.concatenate([owner[1:] == owner[:-1], [False]]))
        at, end = np.flatnonzero(start), np.flatnonzero(stop)
        return pd.DataFrame({"lead": rows["lead"].to_numpy()[owner[at]], "whole": rows["whole"].to_numpy()[owner[at]],
                             "from": at - begin[at], "to": end - begin[at]})
    return repeated


def _repeated_over_tasks(passages: DataFrame, length: int) -> DataFrame:
    """The same for splitters with too many passages for one task: one row for each suffix, counted by its lead."""

    @F.pandas_udf("array<long>")
    def leads(texts: pd.Series) -> pd.Series:
        return pd.Series([RangeHash(t).windows(length).view(np.int64) for t in texts], dtype=object)

    rows = passages.select("lead", "whole", "copies", F.posexplode(leads("passage")).alias("from", "code"))
    often = rows.groupBy("code").agg(F.sum("copies").alias("n")).filter("n > 1").select("code")
    return rows.join(often, "code").select("lead", "whole", "from", F.col("from").alias("to"))


def repeated_passages(docs: DataFrame, length: int = 400, task_passages: int = TASK_PASSAGES) -> DataFrame:
    """``doc, spans``: for each text with one, the byte ranges covered by a string of ``length`` bytes that also starts
    elsewhere, in the same text or in another. ``doc`` is the hash of ``doc_id`` and ``text``; spans may overlap.

    Suffixes are dealt by splitters sampled from their leading bytes, so equal leads meet without moving every suffix.
    Runs of suffixes whose whole passage repeats are settled by counting. Only where one splitter stands in different
    passages does one copy of each go to a task, which sorts the hashes of the
    suffixes' leads and compares neighbours.
    """
    texts = docs.select(F.xxhash64("doc_id", "text").alias("doc"), "text")
    runs = texts.mapInPandas(_runs(length), "doc long, lead long, whole long, first int, last int")
    leads = runs.groupBy("lead").agg(F.count("*").alias("n"), F.min("whole").alias("low"), F.max("whole").alias("high"))
    leads = leads.filter("n > 1").select("lead", (F.col("low") != F.col("high")).alias("differs"))
    runs = reliable_checkpoint(runs.join(leads, "lead"))
    kinds = runs.filter("differs").groupBy("lead", "whole").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc", "first", "last")).alias("at"))
    kinds = reliable_checkpoint(kinds)
    many = kinds.groupBy("lead").count().filter(F.col("count") > task_passages).select("lead", F.lit(True).alias("many"))
    wanted = kinds.join(many, "lead", "left").groupBy(F.col("at.doc").alias("doc")).agg(
        F.collect_list(F.struct("lead", "whole", "copies", "many", "at.first", "at.last")).alias("runs"))
    found = texts.join(wanted, "doc").select(F.col("text").cast("binary").alias("raw"), F.explode("runs").alias("r"))
    passages = reliable_checkpoint(found.select("r.lead", "r.whole", "r.copies", "r.many", F.expr(
        f"substring(raw, r.first + 1, r.last - r.first + {length})").alias("passage")).dropDuplicates(["lead", "whole"]))
    buckets = max(1, math.ceil(passages.count() / TASK_PASSAGES))
    spans = passages.filter("many is null").groupBy(F.pmod("lead", F.lit(buckets)).alias("bucket")).applyInPandas(
        _repeated_in_bucket(length), "lead long, whole long, from int, to int")
    spans = spans.union(_repeated_over_tasks(passages.filter("many"), length))
    partly = runs.filter("differs").join(spans, ["lead", "whole"]).select(
        "doc", (F.col("first") + F.col("from")).alias("start"), (F.col("first") + F.col("to") + length).alias("end"))
    wholly = runs.filter("not differs").select("doc", F.col("first").alias("start"), (F.col("last") + length).alias("end"))
    return partly.union(wholly).groupBy("doc").agg(F.collect_set(F.struct("start", "end")).alias("spans"))


def _cut(text: str | None, spans) -> tuple[int, int, bytes]:
    """Removed bytes, maximal removed runs and the remaining bytes."""
    raw = text_bytes(text)
    if spans is None or not len(spans):
        return 0, 0, raw
    removed = runs = at = 0
    kept = []
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if start > at or not runs:
            kept.append(raw[at:start])
            runs += 1
            at = start
        if end > at:
            removed += end - at
            at = end
    return removed, runs, b"".join([*kept, raw[at:]])


def without_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Add ``n_removed``, ``n_spans`` and ``kept``: the bytes of each text that no repeated string covers.

    All copies of a repeated string go, the first one too, judged on the texts as they came. Null texts count as empty
    and texts shorter than ``length`` stay whole; rows that repeat each other remove each other; an empty table gives
    an empty result.
    """

    @F.pandas_udf("n_removed long, n_spans long, kept binary")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_cut(t, s) for t, s in zip(texts, spans)], columns=["n_removed", "n_spans", "kept"])

    spans = repeated_passages(docs, length).withColumnRenamed("doc", "_doc").withColumnRenamed("spans", "_spans")
    rows = docs.join(spans, F.xxhash64("doc_id", "text") == F.col("_doc"), "left").withColumn("_cut", cut("text", "_spans"))
    return rows.withColumns({c: F.col(f"_cut.{c}") for c in ("n_removed", "n_spans", "kept")}).drop("_cut", "_doc", "_spans")


def repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's size, what repeated strings of 400 bytes cover of it, and a digest of the rest."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return without_repeats(docs).select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                                        "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
