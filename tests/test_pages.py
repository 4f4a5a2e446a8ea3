"""Page extraction on pages written in the test, including unclosed tags and markup inside scripts.

Every page, company, ticker and site here is made up for the test.
"""

from __future__ import annotations

import datetime as dt

from balancete.operators import pages
from balancete.plans import linking
from balancete.sources.html import extract_elements, page_elements

WHEN = dt.datetime(2020, 6, 1, 12, 0)
ISSUER = "https://exchange.example.test/empresas/Consulta.asp?CodCVM={code}&ViewDoc=1#a"


def _issuer_pages(spark, rows):
    return spark.createDataFrame(rows, "url string, fetched_at timestamp, http_status int, html string")


def _pages(spark, rows):
    return spark.createDataFrame(rows, "url string, fetched_at timestamp, html string")


def test_second_cell_text_follows_html5(spark):
    rows = [
        (ISSUER.format(code=1), WHEN, 200,
         "<script>var x='<td>not a cell</td>';</script><table><tr><td>Nome:<td> ALFA &amp; <b>FILHOS</b> S/A "
         "<!-- <td>no</td> --></table>"),
        (ISSUER.format(code=2), WHEN, 200, "<table><tr><td>only one</td></tr></table>"),
        (ISSUER.format(code=3), WHEN, 500, "<table><tr><td>a</td><td>b</td></tr></table>"),
        (ISSUER.format(code=4), WHEN, 200, None),
    ]
    got = {r.CD_CVM: r.trading_name for r in pages.page_trading_name(_issuer_pages(spark, rows)).collect()}
    assert got == {1: " ALFA & FILHOS S/A ", 2: None, 3: None, 4: None}


def test_failed_fetches_use_the_latest_fetch(spark):
    earlier = WHEN - dt.timedelta(days=30)
    rows = [
        (ISSUER.format(code=1), earlier, 200, "<table><td>x</td><td>OLD NAME</td></table>"),
        (ISSUER.format(code=1), WHEN, 200, "<table><td>x</td></table><td>stray</td>"),
        (ISSUER.format(code=2), WHEN, 404, None),
        (ISSUER.format(code=3), WHEN, 200, "<table><td>x</td><td>FINE</td></table>"),
    ]
    got = {r.CD_CVM: r.reason for r in pages.failed_page_fetches(_issuer_pages(spark, rows)).collect()}
    assert got == {1: "no_name", 2: "status"}


def test_profile_needs_heading_and_thirteen_anchors(spark):
    anchors = "".join(f"<a href='/l{i}'>link {i}</a>" for i in range(1, 13))
    full = f"<h3>Alfa Holding S.A.</h3>{anchors}<a>http://www.alfa.example</a>"
    short = f"<h3>Beta S.A.</h3>{anchors}"
    rows = [("https://quotes.example.test/quote/ALFA3.SA/profile", WHEN, full),
            ("https://quotes.example.test/quote/BETA3.SA/profile", WHEN, short)]
    got = {r.y_ticker: (r.Business_name, r.website) for r in pages.page_profile(_pages(spark, rows)).collect()}
    assert got == {"ALFA3.SA": ("Alfa Holding S.A.", "http://www.alfa.example"), "BETA3.SA": (None, None)}


def test_first_table_rows_by_header(spark):
    html = ("<table><thead><tr><th>Code</th><th>Stock</th><th>Type</th><th>Theoretical Qty</th>"
            "<th>Part. (%)</th></tr></thead><tbody>"
            "<tr><td>ALFA3</td><td> ALFA </td><td>ON NM</td><td>1,234,567</td><td>12.5</td></tr>"
            "<tr><td>BETA4</td><td>BETA</td><td></td><td>10</td><td>1.0</td></tr>"
            "<tr><td>Quantidade Teórica Total</td><td></td><td></td><td>1,234,577</td><td>100</td></tr>"
            "</tbody></table><table><tr><th>Code</th></tr><tr><td>LATER</td></tr></table>")
    df = _pages(spark, [("https://exchange.example.test/indices?Indice=IXYZ&lang=en", WHEN, html)])
    rows = {r.Code: r for r in pages.index_table_rows(df).collect()}
    assert set(rows) == {"ALFA3", "BETA4", "Quantidade Teórica Total"}
    assert (rows["ALFA3"].Stock, rows["ALFA3"].qty, rows["ALFA3"].weight_pct) == ("ALFA", 1234567, 12.5)
    assert rows["BETA4"].Type is None and rows["ALFA3"].index_name == "IXYZ"
    members = pages.index_members(df).collect()
    assert [(m.Code, m.Listing, m.y_ticker) for m in members] == [("ALFA3", "ALFA", "ALFA3.SA")]


def test_unclosed_cells_and_anchors_close_like_html5():
    el = page_elements("<table><tr><td>one<td>two<tr><td>three</table><a href='x'>first<a href='y'>second")
    assert el["td_texts"] == ["one", "two", "three"]
    assert el["a_texts"] == ["first", "second"] and el["a_hrefs"] == ["x", "y"]


def test_cells_ignore_a_closing_slash_and_close_their_anchors():
    el = page_elements("<table><tr><td/>Name<td><a href='x'>link<td>next</table>after")
    assert el["td_texts"] == ["Name", "link", "next"]
    assert el["a_texts"] == ["link"]


def test_nested_tables_leave_the_outer_cell_open():
    el = page_elements("<table><tr><th>Code<th>Name<tr><td>Out<table><tr><th>no<tr><td>in</table>er<td>last</table>"
                       "<table><tr><td>second</table>")
    assert el["td_texts"] == ["Outnoiner", "in", "last", "second"]
    assert el["table_header"] == ["Code", "Name"] and el["table_rows"] == [["Outnoiner", "last"]]


def test_cells_outside_tables_do_not_count():
    el = page_elements("<td>stray</td><tr><td>row</tr><table><td>in</td></td></tr></table></table><td class='indexcollastmod'>after")
    assert el["td_texts"] == ["in"] and el["lastmod_texts"] == [] and el["table_rows"] == [["in"]]


def test_anchor_around_a_table_outlives_the_anchors_in_its_cells():
    el = page_elements("<a href='x'>1<table><tr><td>c<a href='y'>2</table>3</a>4")
    assert el["a_texts"] == ["1c23", "2"] and el["td_texts"] == ["c2"]


def test_listing_times_may_stand_between_line_ends(spark):
    page = ("<a>Parent Directory</a><a href='a.zip'>a.zip</a><a>conjunto de dados</a><table><tr>"
            "<td class='indexcollastmod'>&nbsp;</td><td class='indexcollastmod'>\r\n 2020-05-06 07:08\t\n</td></tr></table>")
    entry = pages.listing_entries(_pages(spark, [("https://files.example.test/", WHEN, page)])).first()
    assert entry.link == "https://files.example.test/a.zip" and entry.modified_at == dt.datetime(2020, 5, 6, 7, 8)


def test_pages_to_fetch_look_at_the_latest_fetch_only(spark):
    later = WHEN + dt.timedelta(days=1)
    wanted = spark.createDataFrame([(1,), (2,), (3,), (4,), (4,), (None,)], "CD_CVM bigint")
    stored = spark.createDataFrame([(1, WHEN, "ALFA"), (2, WHEN, "BETA"), (2, later, None), (3, WHEN, None), (3, later, None),
                                    (3, later, "GAMA"), (9, WHEN, None)], "CD_CVM bigint, fetched_at timestamp, name string")
    got = sorted(tuple(r) for r in pages.pages_to_fetch(wanted, stored, "name", "issuer", "https://a.example.test/{id}/x").collect())
    assert got == [("issuer", "2", "https://a.example.test/2/x", "failed"), ("issuer", "4", "https://a.example.test/4/x", "never")]


def test_stored_pages_to_fetch(spark, odd_dir):
    def missing(ids, rows):
        found = {}
        for i, at, value in rows:
            found.setdefault(i, {}).setdefault(at, []).append(value)
        last = {i: any(v is not None for v in fetches[max(fetches)]) for i, fetches in found.items()}
        return {(str(i), "failed" if i in last else "never") for i in ids if i is not None and not last.get(i)}

    issuers = missing({r.CD_CVM for r in linking.active_issuers(spark, odd_dir).collect()},
                      [(r.CD_CVM, r.fetched_at, r.trading_name) for r in linking.page_trading_name(spark, odd_dir).collect()])
    tickers = missing({r.y_ticker for r in linking.index_members(spark, odd_dir).collect()},
                      [(r.y_ticker, r.fetched_at, r.Business_name) for r in linking.page_profile(spark, odd_dir).collect()])
    rows = linking.pages_to_fetch(spark, odd_dir, year=2021).collect()
    assert {(r.id, r.reason) for r in rows if r.page == "issuer"} == issuers and issuers
    assert {(r.id, r.reason) for r in rows if r.page == "profile"} == tickers
    assert all(f"CodCVM={r.id}&" in r.url and "AnoDoc=2021" in r.url for r in rows if r.page == "issuer")


def test_extraction_survives_messy_markup(spark, odd_dir, sf_small):
    for data_dir in (odd_dir, sf_small):
        pages_df = spark.read.parquet(f"{data_dir}/pages.parquet")
        out = extract_elements(pages_df.select("page_id", "url", "html"))
        rows = out.collect()
        assert len(rows) == pages_df.count()
        assert all(r.a_texts is not None or r.td_texts is None for r in rows)
        want = {r.page_id: len(page_elements(r.html)["a_texts"] or []) if r.html is not None else None
                for r in pages_df.collect()}
        assert {r.page_id: (len(r.a_texts) if r.a_texts is not None else None) for r in rows} == want
