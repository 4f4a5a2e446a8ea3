"""The ledger's history against a plain loop over the refresh runs. The small tables are made up for the test."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from balancete.operators import catalog
from balancete.plans.catalog import ingest_ledger_history
from balancete.sources import tables


def loop(ledger: list[tuple], snapshots: list[tuple]) -> tuple[list[tuple], dict]:
    """(changes, ledger after each run), one run and one file at a time."""
    state: dict = {}
    for url, at in ledger:
        state[url] = max(at, state.get(url, at))
    changes, after = [], {}
    for run in sorted({s[0] for s in snapshots}):
        listed: dict = {}
        for seen_at, url, modified_at in snapshots:
            if seen_at == run:
                listed[url] = max((m for m in (listed.get(url), modified_at) if m is not None), default=None)
        found = []
        for url, modified_at in listed.items():
            old = state.get(url)
            if old is None or modified_at is None or old <= modified_at:
                found.append((url, "added" if old is None else "refetched", old))
                state[url] = run
        changes += [(run, *f, len(state)) for f in found or [(None, None, None)]]
        after[run] = dict(state)
    return changes, after


def generated() -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(8)
    hour = [dt.datetime(2020, 5, 1) + dt.timedelta(hours=h) for h in range(60)]
    urls = [f"https://files.example.test/{i}.zip" for i in range(40)]
    ledger = [(u, rng.choice(hour)) for u in urls[:15] for _ in range(rng.choice([1, 2]))]
    snapshots = [(run, u, rng.choice([None, *hour])) for run in hour[10::4] for u in rng.choices(urls, k=6)]
    return ledger, [*snapshots, (hour[1], urls[0], hour[0] - dt.timedelta(days=9))]


@pytest.mark.parametrize("which", ["generated", "sf_small", "odd_dir"])
def test_history_equals_a_loop_over_runs(spark, request, tmp_path, which):
    if which == "generated":
        rows = generated()
        ledger = spark.createDataFrame(rows[0], tables.INGEST_LEDGER)
        snapshots = spark.createDataFrame(rows[1], tables.CATALOG_SNAPSHOTS)
        ledger.write.parquet(f"{tmp_path}/ingest_ledger.parquet")
        snapshots.write.parquet(f"{tmp_path}/catalog_snapshots.parquet")
        data_dir = str(tmp_path)
    else:
        data_dir = request.getfixturevalue(which)
    rows = [[tuple(r) for r in t.collect()] for t in (tables.ingest_ledger(spark, data_dir), tables.catalog_snapshots(spark, data_dir))]
    want, after = loop(*rows)
    history = str(tmp_path / "history")
    got = [tuple(r) for r in ingest_ledger_history(spark, data_dir, history).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    stored = spark.read.parquet(history)
    for run in sorted(after)[::5]:
        assert {r.url: r.ingested_at for r in catalog.ledger_at(stored, F.lit(run)).collect()} == after[run]


def test_without_runs_or_entries(spark):
    ledger, snapshots = (spark.createDataFrame([], s) for s in (tables.INGEST_LEDGER, tables.CATALOG_SNAPSHOTS))
    assert catalog.ledger_history(ledger, snapshots).count() == 0
    assert catalog.ledger_changes(catalog.ledger_history(ledger, snapshots), snapshots).count() == 0
