"""Nearest vectors against all distances. All vectors are made up."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

SCHEMA = "vec_id long, vector array<float>"


def vectors(n: int = 900, hot: int = 300) -> list[tuple[int, list[float]]]:
    """Loose groups of vectors, a third of all rows being copies of one."""
    rng = np.random.default_rng(2)
    x = (rng.normal(size=(12, 16))[rng.integers(0, 12, n)] + 0.5 * rng.normal(size=(n, 16))).astype(np.float32)
    x[rng.permutation(n)[:hot]] = x[0]
    return list(enumerate(x.tolist()))


def nearest(rows, query: int, k: int) -> list[tuple[int, float]]:
    ids, x = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], np.float64)
    distance = np.sqrt(((x - x[ids == query][0]) ** 2).sum(1))
    order = [i for i in np.lexsort((ids, distance)) if ids[i] != query][:k]
    return [(int(ids[i]), distance[i]) for i in order]


@pytest.fixture(scope="module")
def found(spark):
    """A search of the whole depth, which is exact, and one as deep as the index asks for, with small blocks."""
    from balancete.llm import vector_index
    from balancete.llm.vector_index import MultiIndex, fit_index, nearest_vectors, usable_vectors

    rows = vectors()
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [1.0, None] * 8), (2004, [1.0] * 3), (None, [1.0] * 16)]
    table = usable_vectors(spark.createDataFrame(rows + odd, SCHEMA), "vector")
    assert table.count() == len(rows)
    index = fit_index(table, centroids=16)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(vector_index, "ENTRY_BLOCK", 50)
        patch.setattr(vector_index, "QUERY_BLOCK", 7)
        out = {}
        for name, depth in (("all", 2.0), ("fitted", index.depth)):
            asked = table.filter(F.col("vec_id") % 20 == 0)
            lists = {}
            for r in nearest_vectors(table, asked, 10, MultiIndex(index.first, index.second, depth)).orderBy("query_id", "rank").collect():
                lists.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
            out[name] = lists
    return rows, index, out


def test_full_depth_is_exact(found):
    rows, _, out = found
    assert sorted(out["all"]) == list(range(0, 900, 20))
    for query, got in out["all"].items():
        want = nearest(rows, query, 10)
        assert [r[:2] for r in got] == [(i, v) for i, (v, _) in enumerate(want, 1)]
        assert np.allclose([r[2] for r in got], [d for _, d in want], atol=1e-12)


def test_fitted_depth_finds_nearly_all(found):
    rows, index, out = found
    hits = [v in {x[1] for x in got} for query, got in out["fitted"].items() for v, _ in nearest(rows, query, 10)]
    assert np.mean(hits) >= 0.9
    assert index.depth < 0.9


def test_traversal_takes_pairs_by_summed_distance():
    from balancete.llm.vector_index import traverse

    rng = np.random.default_rng(4)
    first, second, sizes = rng.random(9), rng.random(7), rng.integers(0, 5, (9, 7))
    for wanted in (1, 20, 60, 10_000):
        sums = first[:, None] + second
        order = np.argsort(sums, axis=None)
        gathered = np.cumsum(sizes.ravel()[order])
        visited = order[: np.searchsorted(gathered, min(wanted, gathered[-1])) + 1] if wanted <= gathered[-1] else order
        want = np.zeros(sizes.shape, bool)
        want.ravel()[visited] = True
        assert (want == (second <= traverse(first, second, sizes, wanted)[:, None])).all()


def test_few_or_no_vectors(spark, tmp_path):
    from balancete.llm.vector_index import nearest_report

    for n, want in ((0, []), (1, []), (3, [(0, 1, 1), (0, 2, 2)])):
        path = str(tmp_path / str(n))
        rows = [(i, [float(i + 1), 0.0]) for i in range(n)]
        spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{path}/embeddings.parquet")
        assert [(r["query_id"], r["rank"], r["vec_id"]) for r in nearest_report(spark, path).orderBy("rank").collect()] == want
