"""Sector ratio statistics and approximate quartiles against plain-Python statistics."""

from __future__ import annotations

import datetime as dt
import math
import statistics
from collections import defaultdict
from balancete.plans import linking, statements


def test_sector_current_ratio(spark, sf_small):
    ratios = {(r.DT_REFER, r.CD_CVM): r.current_ratio for r in statements.current_ratio(spark, sf_small).collect()
              if r.current_ratio is not None}
    sectors = {(r.CD_CVM, r.Sectors) for r in linking.link_stocks_to_issuers(spark, sf_small).collect()}
    groups = defaultdict(list)
    for (date, code), ratio in ratios.items():
        for cd, sector in sectors:
            if cd == code:
                groups[(sector, date)].append(ratio)
    got = {(r.Sectors, r.DT_REFER): r for r in linking.sector_current_ratio(spark, sf_small).collect()}
    assert set(got) == set(groups) and got
    for key, values in groups.items():
        r = got[key]
        assert r.companies == len(values)
        assert math.isclose(r.mean_ratio, statistics.fmean(values), rel_tol=1e-9)
        assert math.isclose(r.median_ratio, statistics.median(values), rel_tol=1e-9)


def test_quartiles_are_within_one_percent_of_rank(spark, sf_small):
    by_date = defaultdict(list)
    for r in statements.current_ratio(spark, sf_small).collect():
        if r.current_ratio is not None:
            by_date[r.DT_REFER].append(r.current_ratio)
    rows = {r.DT_REFER: r for r in linking.current_ratio_quantiles(spark, sf_small).collect()}
    assert set(rows) == set(by_date)
    for date, values in by_date.items():
        values.sort()
        n = len(values)
        r = rows[date]
        assert r["count"] == n
        slack = math.ceil(0.01 * n)
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert q in values
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == q]
            assert any(abs(k - target) <= slack for k in ranks), (date, p, q)


def test_sector_ratio_panel(spark, sf_small):
    sectors = {(r.CD_CVM, r.Sectors) for r in linking.link_stocks_to_issuers(spark, sf_small).collect()}
    groups = defaultdict(list)
    for r in statements.ratio_panel(spark, sf_small).collect():
        for name, value in r.asDict().items():
            if name in ("DT_REFER", "CD_CVM") or value is None:
                continue
            for cd, sector in sectors:
                if cd == r.CD_CVM:
                    groups[(sector, r.DT_REFER, name)].append(value)
    got = {(r.Sectors, r.DT_REFER, r.ratio): r for r in linking.sector_ratio_panel(spark, sf_small).collect()}
    assert set(got) == set(groups) and got
    for key, values in groups.items():
        r = got[key]
        values.sort()
        n = len(values)
        assert r.companies == n
        assert math.isclose(r.mean_value, statistics.fmean(values), rel_tol=1e-9, abs_tol=1e-12)
        assert r.median_value in values
        target, slack = math.ceil(0.5 * n), math.ceil(n / 10000)
        ranks = [i + 1 for i, v in enumerate(values) if v == r.median_value]
        assert any(abs(k - target) <= slack for k in ranks), key


def test_peer_ratios_of_stored_companies(spark, sf_small):
    codes = {"liquidity": ("1.01", "2.01"), "leverage": ("1", "2.03"), "return": ("3.11", "2.03"),
             "margin": ("3.11", "3.01"), "turnover": ("3.01", "1")}
    pairs = {(r.CD_CVM, r.Sectors) for r in linking.link_stocks_to_issuers(spark, sf_small).collect()}
    groups = defaultdict(dict)
    for r in statements.tidy_panel(spark, sf_small).collect():
        for name, (a, b) in codes.items():
            for company, sector in pairs:
                if company == r.CD_CVM and a in r.cells and r.cells.get(b):
                    groups[sector, r.DT_REFER, name][company] = r.cells[a] / r.cells[b]
    want = {(*group, company): (value, statistics.median(values.values()), len(values), 1 + sum(v > value for v in values.values()))
            for group, values in groups.items() for company, value in values.items()}
    got = {(r.Sectors, r.DT_REFER, r.ratio, r.CD_CVM): (r.value, r.sector_median, r.peers, r["rank"])
           for r in linking.company_peer_ratios(spark, sf_small).collect()}
    assert got == want and got
