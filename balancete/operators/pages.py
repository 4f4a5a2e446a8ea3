"""Fields of stored web pages: issuer trading names, quote-site profiles, index tables, listings.

Each function takes a page table (url, fetched_at, html, ...) and first runs
the shared element extraction; everything after that is built-in array and
string functions. "Latest fetch" choices are aggregates of a struct led by
the fetch time, so a page fetched many times never needs a sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balancete.sources.html import extract_elements

# Anchor texts that bound the entries of a directory listing page.
LISTING_START = "Parent Directory"
LISTING_END = "conjunto de dados"
LISTING_TIME_FORMAT = "yyyy-MM-dd HH:mm"
QUOTE_SUFFIX = ".SA"
# Where the pages of one issuer or ticker are fetched from; {id} stands for its code.
ISSUER_URL = "https://exchange.example.com/empresas/ConsultaInfoEmp.asp?CodCVM={id}&ViewDoc=1&AnoDoc={year}&VersaoDoc=1&NumSeqDoc=90583#a"
PROFILE_URL = "https://quotes.example.com/quote/{id}/profile"


def query_param(url: Column, name: str) -> Column:
    """Value of one query parameter of a URL, null when absent."""
    return F.nullif(F.regexp_extract(url, rf"[?&]{name}=([^&#]*)", 1), F.lit(""))


def nonempty_trimmed(c: Column) -> Column:
    """The text without white space around it, line ends and no-break spaces included; null if nothing is left."""
    return F.nullif(F.regexp_replace(c, r"^[\s\u00a0]+|[\s\u00a0]+$", ""), F.lit(""))


def page_trading_name(issuer_pages: DataFrame, position: int = 2) -> DataFrame:
    """Trading name of each issuer page: the text of its ``position``-th ``<td>``."""
    pages = extract_elements(issuer_pages.select("url", "fetched_at", "http_status", "html"))
    ok = (F.col("http_status") == 200) & F.col("td_texts").isNotNull()
    return pages.select(
        "url", "fetched_at",
        query_param(F.col("url"), "CodCVM").try_cast("bigint").alias("CD_CVM"),
        F.when(ok, F.get(F.col("td_texts"), position - 1)).alias("trading_name"),
        "http_status",
    )


def latest_per_key(df: DataFrame, keys: list[str], order: str, values: list[str]) -> DataFrame:
    """The ``values`` of the row with the greatest ``order`` per key, nulls kept.

    An aggregate of a struct led by ``order``: partial aggregation keeps one
    candidate per key and task, so hot keys cost nothing extra.
    """
    best = F.max(F.struct(F.col(order).alias("_order"), *[F.col(v) for v in values])).alias("_best")
    return df.groupBy(*keys).agg(best).select(
        *keys, F.col("_best._order").alias(order), *[F.col(f"_best.{v}").alias(v) for v in values])


def failed_page_fetches(issuer_pages: DataFrame) -> DataFrame:
    """Issuer pages whose latest fetch gives no trading name, with the reason."""
    named = page_trading_name(issuer_pages).join(
        issuer_pages.select("url", "fetched_at", F.col("html").isNull().alias("no_html")).distinct(),
        ["url", "fetched_at"], "inner")
    latest = latest_per_key(named, ["url"], "fetched_at", ["CD_CVM", "trading_name", "http_status", "no_html"])
    reason = F.when((F.col("http_status") != 200) | F.col("no_html"), F.lit("status")).otherwise(F.lit("no_name"))
    return latest.filter(F.col("trading_name").isNull()).select("url", "CD_CVM", "fetched_at", reason.alias("reason"))


def page_profile(profile_pages: DataFrame, heading: int = 1, anchor: int = 13) -> DataFrame:
    """Business name (first ``<h3>``) and website (text of the 13th ``<a>``) of each profile page.

    Both fields are null together when either element is missing.
    """
    pages = extract_elements(profile_pages.select("url", "fetched_at", "html"))
    name = F.get(F.col("h3_texts"), heading - 1)
    site = F.get(F.col("a_texts"), anchor - 1)
    both = name.isNotNull() & site.isNotNull()
    return pages.select(
        "url", "fetched_at",
        F.regexp_extract(F.col("url"), r"/quote/([^/]+)/profile", 1).alias("y_ticker"),
        F.when(both, name).alias("Business_name"),
        F.when(both, site).alias("website"),
    )


def ticker_profiles(profile_pages: DataFrame) -> DataFrame:
    """One business name and website per ticker, from its latest stored profile."""
    latest = latest_per_key(page_profile(profile_pages), ["y_ticker"], "fetched_at", ["Business_name", "website"])
    return latest.select("y_ticker", "Business_name", "website")


def _column_of(header: Column, rows_cell: Column, name: str) -> Column:
    pos = F.array_position(header, F.lit(name))
    return F.when(pos > 0, F.get(rows_cell, (pos - 1).cast("int")))


def index_table_rows(index_pages: DataFrame) -> DataFrame:
    """Rows of the first table of each index composition page, cells named by its header."""
    pages = extract_elements(index_pages.select("url", "fetched_at", "html"))
    rows = pages.select(
        query_param(F.col("url"), "Indice").alias("index_name"), "fetched_at", "table_header",
        F.explode(F.col("table_rows")).alias("cells"))
    header, cells = F.col("table_header"), F.col("cells")
    qty = nonempty_trimmed(F.regexp_replace(_column_of(header, cells, "Theoretical Qty"), ",", ""))
    weight = nonempty_trimmed(_column_of(header, cells, "Part. (%)"))
    number = F.nanvl(weight.try_cast("double"), F.lit(None).cast("double"))
    return rows.select(
        "index_name", "fetched_at",
        nonempty_trimmed(_column_of(header, cells, "Code")).alias("Code"),
        nonempty_trimmed(_column_of(header, cells, "Stock")).alias("Stock"),
        nonempty_trimmed(_column_of(header, cells, "Type")).alias("Type"),
        qty.try_cast("bigint").alias("qty"),
        F.when(F.abs(number) < float("inf"), number).alias("weight_pct"),
    )


def first_table_rows(pages: DataFrame) -> DataFrame:
    """Every row of each page's first table: its position, the header texts and the cell texts."""
    extracted = extract_elements(pages.select("url", "fetched_at", "html"))
    return extracted.select("url", "fetched_at", "table_header",
                            F.posexplode("table_rows").alias("row_no", "cells"))


def listing_root(code: Column) -> Column:
    """First four characters of a ticker: the listing code of the issuer."""
    return F.substring(code, 1, 4)


def quote_ticker(code: Column) -> Column:
    """Ticker as the quote site writes it."""
    return F.concat(code, F.lit(QUOTE_SUFFIX))


def index_members(index_pages: DataFrame) -> DataFrame:
    """Complete member rows of each index fetch with listing root and quote ticker."""
    rows = index_table_rows(index_pages)
    complete = rows.dropna(how="any", subset=["Code", "Stock", "Type", "qty", "weight_pct"])
    return complete.select("index_name", "fetched_at", "Code", "Type", "weight_pct",
                           listing_root(F.col("Code")).alias("Listing"),
                           quote_ticker(F.col("Code")).alias("y_ticker"))


def listing_entries(listing_pages: DataFrame) -> DataFrame:
    """Entries of each directory listing page with their modified times.

    Entries are the anchors strictly between the first ``Parent Directory``
    anchor and the first ``conjunto de dados`` anchor; the k-th entry pairs
    with the (k+1)-th modified-time cell, the first cell being the parent's.
    """
    pages = extract_elements(listing_pages.select("url", "fetched_at", "html"))
    start = F.array_position(F.col("a_texts"), F.lit(LISTING_START))
    end = F.array_position(F.col("a_texts"), F.lit(LISTING_END))
    count = F.when((start > 0) & (end > start + 1), end - start - 1).otherwise(F.lit(0))
    idx = F.sequence(F.lit(1), F.greatest(count, F.lit(1)))
    with_idx = pages.select(
        "url", "fetched_at", "a_texts", "a_hrefs", "lastmod_texts",
        (start.cast("int")).alias("_start"),
        F.explode(F.when(count > 0, idx).otherwise(F.array().cast("array<int>"))).alias("position"))
    pos = F.col("position")
    text = F.get(F.col("lastmod_texts"), pos)
    href = F.get(F.col("a_hrefs"), F.col("_start") + pos - 1)
    return with_idx.select(
        "url", "fetched_at", pos.cast("int").alias("position"),
        F.concat(F.col("url"), href).alias("link"),
        F.get(F.col("a_texts"), F.col("_start") + pos - 1).alias("name"),
        text.alias("modified_text"),
        F.try_to_timestamp(F.concat(nonempty_trimmed(text), F.lit(" Z")), F.lit(f"{LISTING_TIME_FORMAT} X")).alias("modified_at"),
    )


def pages_to_fetch(wanted: DataFrame, stored: DataFrame, content: str, page: str, url: str) -> DataFrame:
    """Which pages of the ids in ``wanted`` are missing: never stored, or without ``content`` at their latest fetch.

    Both tables have the id as their first column; repeated and null ids count once and not at all. ``url`` has ``{id}``
    where the id belongs. An earlier fetch with content doesn't help.
    """
    ids = wanted.select(F.col(wanted.columns[0]).cast("string").alias("id")).dropna().distinct()
    latest = stored.groupBy(F.col(stored.columns[0]).cast("string").alias("id")).agg(
        F.max(F.struct("fetched_at", F.col(content).isNotNull().alias("good")))["good"].alias("good"))
    before, after = url.split("{id}")
    return (ids.join(latest, "id", "left").filter(~F.coalesce("good", F.lit(False)))
            .select(F.lit(page).alias("page"), "id", F.concat(F.lit(before), "id", F.lit(after)).alias("url"),
                    F.when(F.col("good").isNull(), "never").otherwise("failed").alias("reason")))
