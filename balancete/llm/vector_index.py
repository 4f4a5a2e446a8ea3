"""Nearest vectors by an inverted multi-index: each half of a vector is quantised by itself, pairs of centroids make cells."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

#: The codebooks and the depth of the search are fitted on about so many rows; every row is indexed.
SAMPLE_ROWS = 20_000
#: Vectors and queries that one task compares at a time.
ENTRY_BLOCK, QUERY_BLOCK = 20_000, 2_000
_PAIRS_AT_ONCE = 1 << 17


def _squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared distances between all rows of both."""
    return np.maximum((x * x).sum(1)[:, None] + (y * y).sum(1) - 2 * x @ y.T, 0)


def _centroids(x: np.ndarray, k: int, rounds: int = 15) -> np.ndarray:
    rng = np.random.default_rng(0)
    centroids = x[rng.choice(len(x), k, replace=False)]
    for _ in range(rounds):
        nearest = _squares(x, centroids).argmin(1)
        order = np.argsort(nearest, kind="stable")
        used, starts = np.unique(nearest[order], return_index=True)
        centroids[used] = np.add.reduceat(x[order], starts) / np.diff([*starts, len(x)])[:, None]
    return centroids


@dataclass(frozen=True)
class MultiIndex:
    """Centroids of the first and the second half, and the share of different vectors that a search looks at."""

    first: np.ndarray
    second: np.ndarray
    depth: float

    def distances(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Squared distances of both halves of each row to their centroids."""
        half = self.first.shape[1]
        return _squares(x[:, :half], self.first), _squares(x[:, half:], self.second)

    def cells(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of each half."""
        first, second = self.distances(x)
        return first.argmin(1), second.argmin(1)


def usable_vectors(table: DataFrame, vector: str) -> DataFrame:
    """The rows whose vector can be compared: neither null nor zero, every component finite, and of the usual length.

    The usual length is the most frequent one, the greater one of two as frequent; rows with a null ``vec_id`` go too.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    table = table.filter(F.col("vec_id").isNotNull() & finite & F.exists(vector, lambda x: x != 0))
    usual = table.groupBy(F.size(vector).alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return table.filter(F.size(vector) == (usual["n"] if usual else 0))


def fit_index(vectors: DataFrame, centroids: int = 128, recall: float = 0.98, k: int = 10) -> MultiIndex | None:
    """Codebooks of usable ``vector`` rows, and how deep a search must go to find the share ``recall`` of ``k`` neighbours.

    Both are fitted on a sample of about ``SAMPLE_ROWS`` rows. The depth comes from comparing up to 500 of them with all
    others; in the whole table neighbours are nearer than in the sample, so less depth would do there. None if there are
    no rows.
    """
    rows = vectors.count()
    sample = vectors.select("vector") if rows <= SAMPLE_ROWS else vectors.select("vector").sample(SAMPLE_ROWS / rows, seed=0)
    x = np.array(sample.toPandas()["vector"].tolist(), np.float64)
    if not len(x):
        return None
    x = np.unique(x, axis=0)
    half = x.shape[1] // 2
    k_fit = max(1, min(centroids, len(x) // 8))
    index = MultiIndex(_centroids(x[:, :half], k_fit), _centroids(x[:, half:], k_fit), 1.0)
    asked = np.random.default_rng(1).permutation(len(x))[:500]
    first, second = index.distances(x[asked])
    codes = index.cells(x)
    places = []
    for q, to_first, to_second in zip(asked, first, second):
        true = _squares(x[q: q + 1], x)[0]
        true[q] = np.inf
        visit = to_first[codes[0]] + to_second[codes[1]]
        nearest = np.argpartition(true, min(k, len(x)) - 1)[:k]
        places.append(np.searchsorted(np.sort(visit), visit[nearest], side="right") / len(x))
    return MultiIndex(index.first, index.second, float(np.quantile(np.concatenate(places), recall)))


def traverse(to_first: np.ndarray, to_second: np.ndarray, sizes: np.ndarray, wanted: float) -> np.ndarray:
    """How far to go: for each centroid of the first half, the largest distance to a second one that is still visited.

    Pairs of centroids come off a heap by rising sum of their distances until their cells hold ``wanted`` vectors. Each
    pair is pushed once, after its predecessor in one of both orders. Centroids that aren't visited get -1.
    """
    first, second = np.argsort(to_first), np.argsort(to_second)
    sums_first, sums_second = to_first[first].tolist(), to_second[second].tolist()
    sizes = sizes[np.ix_(first, second)].tolist()
    reach = np.full(len(first), -1.0)
    heap = [(sums_first[0] + sums_second[0], 0, 0)]
    found = 0
    while heap and found < wanted:
        _, i, j = heapq.heappop(heap)
        found += sizes[i][j]
        reach[first[i]] = sums_second[j]
        if j + 1 < len(second):
            heapq.heappush(heap, (sums_first[i] + sums_second[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(first):
            heapq.heappush(heap, (sums_first[i + 1] + sums_second[0], i + 1, 0))
    return reach


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _nearest_in_block(x: np.ndarray, ids: np.ndarray, asked: np.ndarray, own: np.ndarray, seen: np.ndarray, k: int) -> np.ndarray:
    """Rows (query, entry, distance) of each query's k nearest entries among those it has ``seen``."""
    square = _squares(asked, x)
    square[~seen | (own[:, None] == ids)] = np.inf
    last = np.partition(square, k - 1, axis=1)[:, k - 1] if len(x) > k else np.full(len(asked), np.inf)
    # rounding may swap entries at the border, so all that come near it are compared exactly
    query, entry = np.nonzero((square <= last[:, None] * (1 + 1e-9) + 1e-12 * (asked * asked).sum(1)[:, None]) & (square < np.inf))
    exact = np.concatenate([np.sqrt(((asked[query[s: s + _PAIRS_AT_ONCE]] - x[entry[s: s + _PAIRS_AT_ONCE]]) ** 2).sum(1))
                            for s in range(0, max(len(query), 1), _PAIRS_AT_ONCE)])
    order = np.lexsort((ids[entry], exact, query))
    query, entry, exact = query[order], entry[order], exact[order]
    starts = np.searchsorted(query, query)
    keep = np.arange(len(query)) - starts < k
    return query[keep], entry[keep], exact[keep]


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int, index: MultiIndex) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest found vectors of each query by Euclidean distance.

    Both tables have usable rows ``vec_id, vector``. A query looks at the cells that its traversal of the index reaches
    and never at rows with its own id; equal distances go to the smaller id. A repeated row takes a place each time; a
    repeated query id gets one list for all its vectors. Cells are compared in blocks, so neither a cell with most of the
    vectors nor many queries meet in one task.
    """

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, second = index.cells(_matrix(batch.column("vector")))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(first), pa.array(second)],
                                             ["vec_id", "vector", "first", "second"])

    kind = vectors.schema["vector"].dataType.simpleString()
    entries = vectors.select("vec_id", "vector").mapInArrow(cells, f"vec_id long, vector {kind}, first long, second long")
    sizes, rows = np.zeros((len(index.first), len(index.second)), np.int64), np.zeros(len(index.first), np.int64)
    counted = entries.groupBy("first", "second").agg(F.count("*").alias("rows"), F.count_distinct(F.xxhash64("vector")).alias("different"))
    for row in counted.collect():  # one row for each pair of centroids at most
        sizes[row["first"], row["second"]] = row["different"]
        rows[row["first"]] += row["rows"]
    blocks = np.maximum(1, -(-rows // ENTRY_BLOCK))
    query_blocks = max(1, -(-queries.count() // QUERY_BLOCK))

    def reached(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for q, (to_first, to_second) in enumerate(zip(*index.distances(_matrix(batch.column("vector"))))):
                reach = traverse(to_first, to_second, sizes, index.depth * sizes.sum())
                lists = np.flatnonzero((reach >= 0) & (rows > 0))
                at = np.repeat(lists, blocks[lists])
                block = np.arange(len(at)) - np.repeat(np.cumsum(blocks[lists]) - blocks[lists], blocks[lists])
                same = batch.take(pa.array(np.full(len(at), q)))
                yield pa.RecordBatch.from_arrays([*same.columns, pa.array(at), pa.array(block), pa.array(reach[at])],
                                                 ["query_id", "vector", "first", "block", "reach"])

    asked = queries.select("vec_id", "vector").mapInArrow(
        reached, f"query_id long, vector {kind}, first long, block long, reach double")
    asked = asked.withColumn("part", F.pmod(F.xxhash64("query_id"), F.lit(query_blocks)))
    per_list = F.element_at(F.array(*[F.lit(int(n)) for n in blocks]), (F.col("first") + 1).cast("int"))
    entries = (entries.withColumn("block", F.pmod(F.xxhash64("vec_id"), per_list.cast("long")))
               .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(query_blocks - 1).cast("long")))))

    def compare(block: pa.Table, wanted: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(block) and len(wanted):
            x, ids, second = _matrix(block["vector"]), block["vec_id"].to_numpy(), block["second"].to_numpy()
            order = np.argsort(ids, kind="stable")
            _, same = np.unique(x[order].view(f"V{8 * x.shape[1]}").ravel(), return_inverse=True)
            by_vector = np.argsort(same, kind="stable")
            copies = np.arange(len(same)) - np.searchsorted(same[by_vector], same[by_vector])
            kept = order[by_vector[copies <= k]]  # of equal vectors, only those with the least ids can be among k
            x, ids, second = x[kept], ids[kept], second[kept]
            asked, own, reach = _matrix(wanted["vector"]), wanted["query_id"].to_numpy(), wanted["reach"].to_numpy()
            for s in range(0, len(asked), 128):
                part = slice(s, s + 128)
                seen = index.distances(asked[part])[1][:, second] <= reach[part, None] * (1 + 1e-9)
                query, entry, exact = _nearest_in_block(x, ids, asked[part], own[part], seen, k)
                found.append((own[part][query], ids[entry], exact))
        return pa.table([np.concatenate([f[i] for f in found]) for i in range(3)], ["query_id", "vec_id", "score"])

    keys = ("first", "block", "part")
    found = entries.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(compare, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    table = spark.read.parquet(f"{data_dir}/embeddings.parquet").select(F.col("vec_id").cast("long"), F.col("embedding").alias("vector"))
    vectors = usable_vectors(table, "vector")
    index = fit_index(vectors)
    if index is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    return nearest_vectors(vectors, vectors.filter(F.col("vec_id") % 100 == 0), 10, index)
