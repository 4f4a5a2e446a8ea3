"""Panel sampling: exact count, no repeats, panel cells unchanged, reproducible per seed."""

from __future__ import annotations

from balancete.plans import statements


def _keyed(rows):
    return {(r.DT_REFER, r.CD_CVM): dict(r.cells) for r in rows}


def test_sample_is_exact_distinct_and_reproducible(spark, sf_small):
    panel = _keyed(statements.tidy_panel(spark, sf_small).collect())
    first = statements.sample_panel_rows(spark, sf_small, n=25, seed=7).collect()
    again = statements.sample_panel_rows(spark, sf_small, n=25, seed=7).collect()
    other = statements.sample_panel_rows(spark, sf_small, n=25, seed=8).collect()
    drawn = _keyed(first)
    assert len(first) == 25 and len(drawn) == 25
    assert all(panel[k] == v for k, v in drawn.items())
    assert drawn == _keyed(again)
    assert drawn.keys() != _keyed(other).keys()


def test_sample_larger_than_panel_returns_the_panel(spark, sf_small):
    panel = _keyed(statements.tidy_panel(spark, sf_small).collect())
    drawn = statements.sample_panel_rows(spark, sf_small, n=len(panel) + 10).collect()
    assert len(drawn) == len(panel) and _keyed(drawn) == panel
