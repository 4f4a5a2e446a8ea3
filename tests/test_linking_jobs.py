"""Linking-layer jobs on the stored tables against plain-Python derivations from their tested inputs."""

from __future__ import annotations

from collections import Counter, defaultdict

from name_scoring import py_norm, py_score

from balancete.operators import pages
from balancete.plans import linking
from balancete.sources import tables


def test_registry_trading_names_take_the_latest_page(spark, sf_small):
    named = pages.page_trading_name(tables.issuer_pages(spark, sf_small)).collect()
    latest = {}
    for r in named:
        if r.CD_CVM is not None and (r.CD_CVM not in latest or r.fetched_at > latest[r.CD_CVM][0]):
            latest[r.CD_CVM] = (r.fetched_at, r.trading_name)
    want = Counter(tuple(r) + ((latest.get(r.CD_CVM) or (None, None))[1],)
                   for r in linking.active_issuers(spark, sf_small).collect())
    got = Counter(tuple(r) for r in linking.registry_trading_names(spark, sf_small).collect())
    assert got == want


def test_shared_names_and_similarity(spark, sf_small):
    rows = linking.registry_trading_names(spark, sf_small).collect()
    codes = defaultdict(set)
    for r in rows:
        if r.trading_name is not None:
            codes[r.trading_name].add(r.CD_CVM)
    want = {t: (len(c), sorted(c)) for t, c in codes.items() if len(c) >= 2}
    got = {r.trading_name: (r.n_codes, list(r.codes)) for r in linking.shared_trading_names(spark, sf_small).collect()}
    assert got == want
    for r in linking.name_similarity(spark, sf_small).collect():
        a, b = py_norm(r.DENOM_COMERC), py_norm(r.trading_name)
        assert r.score == (py_score(a, b) if a and b else None)


def test_unlinked_stocks_and_profiles(spark, sf_small):
    by_sector = linking.index_by_sector(spark, sf_small).collect()
    matches = {r.Companies: r for r in linking.fuzzy_name_join(spark, sf_small).collect()}
    linked = {r.y_ticker for r in linking.link_stocks_to_issuers(spark, sf_small).collect()}
    want = sorted((r.Code, r.y_ticker, r.Companies, getattr(matches.get(r.Companies), "trading_name", None),
                   getattr(matches.get(r.Companies), "match_score", None))
                  for r in by_sector if r.y_ticker not in linked)
    assert sorted(tuple(r) for r in linking.unlinked_index_stocks(spark, sf_small).collect()) == want
    latest = {}
    for r in linking.page_profile(spark, sf_small).collect():
        if r.y_ticker not in latest or r.fetched_at > latest[r.y_ticker][0]:
            latest[r.y_ticker] = (r.fetched_at, r.Business_name, r.website)
    got = {r.y_ticker: (r.Business_name, r.website) for r in linking.ticker_profiles(spark, sf_small).collect()}
    assert got == {t: v[1:] for t, v in latest.items()}
