"""Importance resampling against a plain version with Python's own patterns. All texts are made up."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
TARGET = ["Rivers carry stones; stones carry rivers.", None, "ÉTÉ été 42"]


def documents() -> list[tuple]:
    rng = random.Random(3)
    words = ["river", "Stones", "carry", "lamp", "paper", "été", "ÉTÉ", "日本", "42", "x_y", "it's"]
    rows = [(i, " ".join(rng.choices(words, k=rng.choice([3, 19, 20, 60]))), "x") for i in range(60)]
    return rows + [(100, None, "x"), (101, "", "x"), (102, "river " * 3000, "x"), (None, "paper " * 25, "x"), rows[5], (103, "\x00--", "x")]


def features(text: str | None, words: int, buckets: int) -> tuple[int, list[int]]:
    found = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return len(found), [crc32(" ".join(found[i: i + n]).encode()) % buckets for n in range(1, words + 1) for i in range(len(found) - n + 1)]


@pytest.mark.parametrize("words, buckets, percent", [(1, 10_000, 10), (3, 50, 40)])
def test_ranks_equal_a_plain_version(spark, words, buckets, percent):
    from balancete.llm.resampling import importance_ranks, resampled_documents

    rows = documents()
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(5)
    target = spark.createDataFrame([(t,) for t in TARGET], "text string")
    s, t = (Counter(b for text in texts for b in features(text, words, buckets)[1]) for texts in ([r[1] for r in rows], TARGET))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in range(buckets)]
    weighed = []
    for i, text, _ in rows:
        n, found = features(text, words, buckets)
        h = int(hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        weighed.append((n, (i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))))))
    eligible = sorted((r for n, r in weighed if n >= 20), key=lambda r: (-r[3], r[0] is None, r[0]))
    short = [(*r, None) for n, r in weighed if n < 20]
    want = short + [(*r, k if k <= percent * len(eligible) // 100 else None) for k, r in enumerate(eligible, 1)]
    options = {"words": words, "buckets": buckets, "seed": 7}
    got = [tuple(r) for r in importance_ranks(docs, target, percent, **options).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    drawn = {r[0] for r in want if r[4]}
    kept = resampled_documents(docs, target, percent, **options)
    assert set(kept.columns) == {"doc_id", "text", "score"}
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(r[0] for r in rows if r[0] in drawn and r[0] is not None)


def test_empty_tables(spark):
    from balancete.llm.resampling import importance_ranks

    docs = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    assert importance_ranks(docs.limit(0), docs, 10).count() == 0
    assert [tuple(r) for r in importance_ranks(docs, docs.limit(0), 100, least_words=1).select("n_features", "rank").collect()] == [(3, 1)]
