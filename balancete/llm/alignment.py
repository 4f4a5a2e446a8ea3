"""Alignment of two tokenisers' tokens over the same bytes, by skipping along diagonals."""

from __future__ import annotations

import base64
import math
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.llm.text import bound_batches, stored

#: How the byte-level vocabulary cuts a text before merging; published with the vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: At most so many token pairs, the most frequent ones, are broadcast with their counts; a join looks up all others.
BROADCAST_PAIRS = 1 << 18
#: Bins of frequency for each power of two, to find where the most frequent pairs begin.
BINS = 16
ALIGNED = ("struct<n_a: long, n_b: long, n_groups: long, groups: string, "
           "pairs: array<struct<a: int, b: int, links: int>>>")
_PAIR = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("links", pa.int32())])


@lru_cache(maxsize=2)
def _byte_level(path: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The tokeniser of a rank file, and the length in bytes of each of its tokens."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    lengths[list(ranks.values())] = [len(token) for token in ranks]
    return tiktoken.Encoding("byte level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}), lengths


@lru_cache(maxsize=2)
def _pieces(path: str) -> tuple[sentencepiece.SentencePieceProcessor, list[bytes], np.ndarray]:
    """The tokeniser of a model file, the bytes that each of its pieces stands for, and their lengths."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    pieces = [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
              else model.id_to_piece(i).replace("▁", " ").encode() for i in ids]
    return model, pieces, np.array([len(piece) for piece in pieces])


@lru_cache(maxsize=4)
def _labels(size: int, inner: str, last: str) -> np.ndarray:
    """Each id as text with the mark that follows it inside a group and at the group's end."""
    return np.array([[f"{i}{inner}", f"{i}{last}"] for i in range(size)], object)


def linked_tokens(ends_a: list[int], ends_b: list[int]) -> tuple[list[int], list[int]]:
    """Positions of all tokens of two sequences that share bytes, as two lists of equal length in text order.

    Takes the rising ends of both sides' tokens, equal in their last entry. While the lists agree at the current shift
    between their positions, tokens are linked one to one; such a stretch is probed with slices that double while they
    fit and halve after the first difference. The irregular group behind it is resolved by advancing the side that is
    behind until both end together, which sets the shift to go on with.
    """
    links_a: list[int] = []
    links_b: list[int] = []
    i = j = 0
    size = len(ends_a)
    while i < size:
        if ends_a[i] == ends_b[j]:
            a, b = i, j
            i, j, step = i + 1, j + 1, 2
            while (ends := ends_a[i: i + step]) == ends_b[j: j + step] and ends:
                i, j, step = i + len(ends), j + len(ends), 2 * step
            while step > 1:
                step >>= 1
                if (ends := ends_a[i: i + step]) == ends_b[j: j + step]:
                    i, j = i + len(ends), j + len(ends)
            links_a += range(a, i)
            links_b += range(b, j)
            if i == size:
                break
        x, y = ends_a[i], ends_b[j]
        while x != y:
            links_a.append(i)
            links_b.append(j)
            if x < y:
                i += 1
                x = ends_a[i]
            else:
                j += 1
                y = ends_b[j]
        links_a.append(i)
        links_b.append(j)
        i, j = i + 1, j + 1
    return links_a, links_b


def align(a: np.ndarray, b: np.ndarray, lengths_a: np.ndarray, lengths_b: np.ndarray) -> tuple[str, int, np.ndarray, np.ndarray]:
    """The groups of tokens that begin and end together, as text ``a1,a2|b1;a3|b2``, their number, and all links.

    ``a`` and ``b`` are the ids of two tokenisations of the same bytes, ``lengths_a`` and ``lengths_b`` the bytes of every
    id. Links are the ids on both sides of every two tokens that share bytes.
    """
    ends_a, ends_b = lengths_a[a].cumsum(), lengths_b[b].cumsum()
    links = linked_tokens(ends_a.tolist(), ends_b.tolist())
    links_a, links_b = np.array(links[0], np.int64), np.array(links[1], np.int64)
    closing = ends_a[links_a] == ends_b[links_b]
    last_a, last_b = links_a[closing], links_b[closing]
    out = np.empty(len(a) + len(b), object)
    before_a, before_b = np.concatenate(([0], last_b[:-1] + 1)), last_a + 1
    for ids, last, before, labels in ((a, last_a, before_a, _labels(len(lengths_a), ",", "|")),
                                      (b, last_b, before_b, _labels(len(lengths_b), ",", ";"))):
        ends = np.zeros(len(ids), np.int64)
        ends[last] = 1
        out[np.arange(len(ids)) + before[np.cumsum(ends) - ends]] = labels[ids, ends]
    return "".join(out.tolist())[:-1], len(last_a), a[links_a], b[links_b]


def aligned_tokens(docs: DataFrame, byte_ranks: str, piece_model: str) -> DataFrame:
    """Tokenise every whole ``text`` by both vocabularies and add which tokens belong together.

    ``byte_ranks`` is a rank file of a byte-level vocabulary (side a, which gets a space before the text), ``piece_model``
    a model file of pieces with byte fallback (side b, which adds that space itself). Added columns: ``n_a`` and ``n_b``
    tokens, ``n_groups`` groups that begin and end at the same byte on both sides, ``groups`` as text, and ``pairs``, how
    many ``links`` (two tokens that share bytes) each pair of ids has in the text. Columns of the same names are replaced,
    others kept; every row stays, repeated ones too. Null and empty texts have no tokens, and neither have texts whose
    pieces don't give back their bytes: zeros, an empty text and no pairs.
    """

    @F.arrow_udf(ALIGNED)
    def aligned(texts: pa.Array) -> pa.Array:
        first, lengths_a = _byte_level(byte_ranks)
        second, pieces, lengths_b = _pieces(piece_model)
        sizes, groups, links = [], [], []
        for text in texts.to_pylist():
            ids = second.encode(text or "", num_threads=1)
            if not ids or b"".join(map(pieces.__getitem__, ids)) != b" " + text.encode():
                sizes.append((0, 0, 0, 0))
                groups.append("")
                continue
            a, b = first.encode_to_numpy(" " + text).astype(np.int64), np.array(ids)
            found, n, links_a, links_b = align(a, b, lengths_a, lengths_b)
            pairs, times = np.unique(links_a * len(lengths_b) + links_b, return_counts=True)
            sizes.append((len(a), len(b), n, len(pairs)))
            groups.append(found)
            links.append((pairs, times))
        pairs, times = (np.concatenate([x[i] for x in links] or [np.zeros(0, np.int64)]) for i in (0, 1))
        table = np.array(sizes, np.int64).reshape(-1, 4)
        flat = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in (pairs // len(lengths_b), pairs % len(lengths_b), times)],
                                          fields=list(_PAIR))
        offsets = np.concatenate(([0], table[:, 3].cumsum())).astype(np.int32)
        return pa.StructArray.from_arrays(
            [pa.array(table[:, 0]), pa.array(table[:, 1]), pa.array(table[:, 2]), pa.array(groups, pa.string()),
             pa.ListArray.from_arrays(pa.array(offsets), flat)], ["n_a", "n_b", "n_groups", "groups", "pairs"])

    names = ("n_a", "n_b", "n_groups", "groups", "pairs")
    return (docs.withColumn("_aligned", aligned("text")).withColumns({n: F.col("_aligned")[n] for n in names}).drop("_aligned"))


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``a, b, count, best``: the links of every pair of ids in all texts, and whether no other a has more with this b."""
    counts = (aligned.select(F.explode("pairs").alias("pair")).groupBy("pair.a", "pair.b")
              .agg(F.sum("pair.links").alias("count")))
    counts = stored(counts, "pair-counts")
    most = counts.groupBy("b").agg(F.max("count").alias("most"))
    return counts.join(most, "b").select("a", "b", "count", (F.col("count") == F.col("most")).alias("best"))


def most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """The rows with the highest ``count``, from a frequency on that leaves at most ``limit`` of them."""
    level = F.floor(F.log2("count") * BINS)
    taken, least = 0, math.inf
    for row in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():  # 64 * BINS rows at most
        taken += row["count"]
        if taken > limit:
            break
        least = row["level"]
    return counts.filter(level >= F.lit(least))


def link_support(aligned: DataFrame, counts: DataFrame, broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """``row, n_links, n_best, count_sum`` for each ``row`` with links.

    ``n_best`` are the links whose pair is the best of its b, and ``count_sum`` adds up the pairs' counts over all links.
    The most frequent pairs, which make up nearly all links, are looked up in a broadcast table of bounded size; the
    others are too rare to make a key of the join hot.
    """
    pairs = aligned.select("row", F.inline("pairs"))
    frequent = most_frequent(counts, broadcast_pairs)
    common = pairs.join(F.broadcast(frequent), ["a", "b"])
    rare = pairs.join(F.broadcast(frequent.select("a", "b")), ["a", "b"], "left_anti").join(counts, ["a", "b"])
    return common.unionByName(rare).groupBy("row").agg(
        F.sum("links").alias("n_links"), F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"),
        F.sum(F.col("links") * F.col("count")).alias("count_sum"))


def alignment_report(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Both tokenisers' token, group and link counts of every document, and how usual its links are in all documents."""
    bound_batches(spark)
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    aligned = aligned_tokens(docs, os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = stored(aligned.select(F.monotonically_increasing_id().alias("row"), "doc_id", "n_a", "n_b", "n_groups",
                                    digest.alias("groups_sha256"), "pairs"), "aligned-tokens")
    counts = stored(pair_counts(aligned), "pair-counts")
    support = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_links", "n_best", "count_sum")]
    return aligned.drop("pairs").join(link_support(aligned, counts), "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", *support, "groups_sha256")
