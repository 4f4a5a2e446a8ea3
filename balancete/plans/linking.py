"""Runnable jobs over the registry, stored pages and sector sheets.

``link_stocks_to_issuers`` is the headline job: index members are classified
by sector, their company names are matched to the exchange's trading names
of active issuers, and each stock receives its regulator company code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.operators import linking, pages, registry, sectors, statements
from balancete.session import reliable_checkpoint, scratch_path
from balancete.sources import tables

DEFAULT_INDEX = sectors.DEFAULT_INDEX
# The ratios that companies are ranked by: name, numerator codes (summed), denominator code.
PEER_RATIOS = [("liquidity", ["1.01"], "2.01"), ("leverage", ["1"], "2.03"), ("return", ["3.11"], "2.03"),
               ("margin", ["3.11"], "3.01"), ("turnover", ["3.01"], "1")]


def active_issuers(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.active_issuers(tables.filer_registry(spark, data_dir))


def registry_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active issuers with every registry column."""
    return registry.active_issuers(tables.filer_registry(spark, data_dir), short=False)


def html_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header and cell texts of every row of the first table of each stored index page."""
    return pages.first_table_rows(tables.index_pages(spark, data_dir))


def issuers_from_list(spark: SparkSession, data_dir: str, col: str = "DENOM_COMERC") -> DataFrame:
    names = registry.sheet_company_names(tables.sector_sheets(spark, data_dir))
    return registry.issuers_from_list(tables.filer_registry(spark, data_dir), names, col)


def page_trading_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.page_trading_name(tables.issuer_pages(spark, data_dir)).drop("http_status")


def registry_trading_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.registry_trading_names(tables.filer_registry(spark, data_dir),
                                           tables.issuer_pages(spark, data_dir))


def failed_page_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.failed_page_fetches(tables.issuer_pages(spark, data_dir))


def pages_to_fetch(spark: SparkSession, data_dir: str, year: int = 2020) -> DataFrame:
    """Exchange pages of active issuers and quote-site pages of index tickers that are still to be fetched."""
    issuers = pages.pages_to_fetch(
        active_issuers(spark, data_dir).select("CD_CVM"),
        page_trading_name(spark, data_dir).select("CD_CVM", "fetched_at", "trading_name"),
        "trading_name", "issuer", pages.ISSUER_URL.replace("{year}", str(year)))
    profiles = pages.pages_to_fetch(
        index_members(spark, data_dir).select("y_ticker"),
        page_profile(spark, data_dir).select("y_ticker", "fetched_at", "Business_name"),
        "Business_name", "profile", pages.PROFILE_URL)
    return issuers.unionByName(profiles)


def registry_multi_code_cnpj(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.registry_multi_code_cnpj(tables.filer_registry(spark, data_dir))


def shared_trading_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.shared_trading_names(registry_trading_names(spark, data_dir))


def page_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.page_profile(tables.profile_pages(spark, data_dir))


def ticker_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.ticker_profiles(tables.profile_pages(spark, data_dir))


def index_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.index_table_rows(tables.index_pages(spark, data_dir))


def index_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.index_members(tables.index_pages(spark, data_dir))


def sector_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    return sectors.sector_taxonomy(tables.sector_sheets(spark, data_dir))


def sector_sheet_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return sectors.sector_sheet_changes(sector_taxonomy(spark, data_dir))


def index_by_sector(spark: SparkSession, data_dir: str, index: str = DEFAULT_INDEX) -> DataFrame:
    return sectors.index_by_sector(index_members(spark, data_dir), sector_taxonomy(spark, data_dir),
                                   ticker_profiles(spark, data_dir), index)


def index_weight_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    return sectors.index_weight_by_sector(index_members(spark, data_dir), sector_taxonomy(spark, data_dir))


def index_membership_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return sectors.index_membership_changes(index_members(spark, data_dir))


def name_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    return linking.name_similarity(registry_trading_names(spark, data_dir))


def _link_inputs(spark: SparkSession, data_dir: str, index: str) -> tuple[DataFrame, DataFrame]:
    """Index members by sector and active issuers with trading names, each built once.

    Both come from parsed pages and feed several joins of the linking jobs,
    so they are written once to the checkpoint folder instead of re-parsing
    the pages for every consumer.
    """
    by_sector = reliable_checkpoint(index_by_sector(spark, data_dir, index))
    trading = reliable_checkpoint(registry_trading_names(spark, data_dir))
    return by_sector, trading


def _best(by_sector: DataFrame, trading: DataFrame, exact: bool) -> DataFrame:
    return linking.best_matches(by_sector.select("Companies"), trading.select("trading_name"),
                                "Companies", "trading_name", exact=exact)


def fuzzy_name_join(spark: SparkSession, data_dir: str, index: str = DEFAULT_INDEX) -> DataFrame:
    return _best(*_link_inputs(spark, data_dir, index), exact=True)


def fuzzy_name_join_blocked(spark: SparkSession, data_dir: str, index: str = DEFAULT_INDEX) -> DataFrame:
    return _best(*_link_inputs(spark, data_dir, index), exact=False)


def _linked(by_sector: DataFrame, trading: DataFrame) -> tuple[DataFrame, DataFrame]:
    matches = reliable_checkpoint(_best(by_sector, trading, exact=True))
    return linking.link_stocks(by_sector, matches, trading), matches


def link_stocks_to_issuers(spark: SparkSession, data_dir: str, index: str = DEFAULT_INDEX,
                           output_path: str | None = None) -> DataFrame:
    """Linked stocks, also written as CSV to ``output_path``: a new folder, by default under the checkpoint folder."""
    linked = reliable_checkpoint(_linked(*_link_inputs(spark, data_dir, index))[0])
    linking.write_linked_table(linked, output_path or scratch_path(spark, "linked-stocks"))
    return linked


def unlinked_index_stocks(spark: SparkSession, data_dir: str, index: str = DEFAULT_INDEX) -> DataFrame:
    by_sector, trading = _link_inputs(spark, data_dir, index)
    linked, matches = _linked(by_sector, trading)
    return linking.unlinked_stocks(by_sector, matches, linked)


def sector_current_ratio(spark: SparkSession, data_dir: str, index: str = DEFAULT_INDEX) -> DataFrame:
    """Count, mean and exact median of the current ratio per sector and date."""
    ratios = statements.current_ratio(tables.filing_lines(spark, data_dir)).filter(
        F.col("current_ratio").isNotNull())
    sectors_of = link_stocks_to_issuers(spark, data_dir, index).select("CD_CVM", "Sectors").distinct()
    return (ratios.join(sectors_of, "CD_CVM", "inner")
            .groupBy("Sectors", "DT_REFER")
            .agg(F.count(F.lit(1)).alias("companies"), F.avg("current_ratio").alias("mean_ratio"),
                 F.median("current_ratio").alias("median_ratio")))


def sector_ratio_panel(spark: SparkSession, data_dir: str, index: str = DEFAULT_INDEX,
                       accuracy: int = 10000) -> DataFrame:
    """Count, mean and approximate median of every standard ratio per sector, date and ratio.

    The ratio panel is turned long (one row per company, date and defined
    ratio) and aggregated with a bounded quantile sketch, so each task merges
    partial sketches rather than gathering a sector's values in one place.
    The median is a value of the group whose rank is within 1/accuracy of
    the group size from the middle.
    """
    ratios = statements.ratio_panel(tables.filing_lines(spark, data_dir))
    names = [name for name, _, _ in statements.STANDARD_RATIOS]
    sectors_of = link_stocks_to_issuers(spark, data_dir, index).select("CD_CVM", "Sectors").distinct()
    cells = F.explode(F.array(*[F.struct(F.lit(n).alias("ratio"), F.col(n).alias("value")) for n in names]))
    long = (ratios.select("DT_REFER", "CD_CVM", cells.alias("r"))
            .select("DT_REFER", "CD_CVM", "r.ratio", "r.value")
            .filter(F.col("value").isNotNull()))
    return (long.join(sectors_of, "CD_CVM", "inner")
            .groupBy("Sectors", "DT_REFER", "ratio")
            .agg(F.count(F.lit(1)).alias("companies"), F.avg("value").alias("mean_value"),
                 F.percentile_approx("value", 0.5, accuracy).alias("median_value")))


def company_peer_ratios(spark: SparkSession, data_dir: str, index: str = DEFAULT_INDEX) -> DataFrame:
    """Each linked company's ratios beside the median and its rank among all companies of its sector at the same date."""
    sectors_of = link_stocks_to_issuers(spark, data_dir, index).select("CD_CVM", "Sectors").distinct()
    return sectors.peer_ratios(statements.ratio_panel(tables.filing_lines(spark, data_dir), ratios=PEER_RATIOS), sectors_of)


def current_ratio_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of the current ratio per date (rank error at most 1/accuracy of the count)."""
    ratios = statements.current_ratio(tables.filing_lines(spark, data_dir)).filter(
        F.col("current_ratio").isNotNull())
    q = F.percentile_approx("current_ratio", [0.25, 0.5, 0.75], accuracy)
    return ratios.groupBy("DT_REFER").agg(F.count(F.lit(1)).alias("count"), q.alias("_q")).select(
        "DT_REFER", "count", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"))


def csv_sink(spark: SparkSession, data_dir: str, index: str = DEFAULT_INDEX) -> DataFrame:
    """The linked table written as CSV to a new folder under the checkpoint root, then read back."""
    folder = scratch_path(spark, "linked-csv")
    linked = link_stocks_to_issuers(spark, data_dir, index, folder)
    return linking.read_linked_table(spark, folder, linked.schema)
