"""Wide pivots and the CSV sink against the long forms they are built from."""

from __future__ import annotations

import math

from balancete.operators.statements import STANDARD_RATIOS
from balancete.plans import linking, statements


def test_pivot_by_account_unpivots_to_the_panel(spark, sf_small):
    wide = statements.pivot_by_account(spark, sf_small)
    codes = [c for c in wide.columns if c not in ("DT_REFER", "CD_CVM")]
    got = {(r.DT_REFER, r.CD_CVM, c): r[c] for r in wide.collect() for c in codes if r[c] is not None}
    want = {(r.DT_REFER, r.CD_CVM, c): v for r in statements.tidy_panel(spark, sf_small).collect()
            for c, v in r.cells.items()}
    assert got.keys() == want.keys()
    assert all(math.isclose(got[k], want[k], rel_tol=1e-12) for k in want)
    assert codes == sorted(codes)


def test_pivot_by_date_matches_company_history(spark, sf_small):
    wide = statements.pivot_by_date(spark, sf_small)
    dates = [c for c in wide.columns if c not in ("CD_CVM", "CD_CONTA", "DS_CONTA")]
    got = {(r.CD_CVM, r.CD_CONTA, r.DS_CONTA, d): r[d] for r in wide.collect() for d in dates if r[d] is not None}
    want = {(r.CD_CVM, r.CD_CONTA, r.DS_CONTA, r.DT_REFER.isoformat()): r.value
            for r in statements.company_history(spark, sf_small).collect()}
    assert got == want


def test_csv_sink_reads_back_the_linked_table(spark, sf_small):
    want = sorted(tuple(r) for r in linking.link_stocks_to_issuers(spark, sf_small).collect())
    got = sorted(tuple(r) for r in linking.csv_sink(spark, sf_small).collect())
    assert got == want and got


def test_ratio_panel_matches_the_panel_cells(spark, sf_small):
    panel = {(r.DT_REFER, r.CD_CVM): r.cells for r in statements.tidy_panel(spark, sf_small).collect()}
    rows = statements.ratio_panel(spark, sf_small).collect()
    assert {(r.DT_REFER, r.CD_CVM) for r in rows} == set(panel)
    for r in rows:
        cells = panel[(r.DT_REFER, r.CD_CVM)]
        for name, nums, den in STANDARD_RATIOS:
            parts = [cells.get(c) for c in nums]
            d = cells.get(den)
            want = None if None in parts or d in (None, 0.0) else sum(parts) / d
            got = r[name]
            assert (got is None and want is None) or math.isclose(got, want, rel_tol=1e-12), (name, got, want)
    current = {(r.DT_REFER, r.CD_CVM): r.current_ratio for r in statements.current_ratio(spark, sf_small).collect()}
    assert all(current[(r.DT_REFER, r.CD_CVM)] == r.current_ratio for r in rows)


def test_linked_csv_keeps_empty_text_nulls_and_line_ends(spark, tmp_path):
    from balancete.operators.linking import read_linked_table, write_linked_table

    rows = [("", 1), (None, None), ("two\nlines", 2), ('a "quoted", name', 3), (" padded ", 4)]
    table = spark.createDataFrame(rows, "trading_name string, CD_CVM long")
    write_linked_table(table, str(tmp_path / "linked"))
    back = read_linked_table(spark, str(tmp_path / "linked"), table.schema)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)
