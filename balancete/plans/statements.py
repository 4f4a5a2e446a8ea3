"""Runnable statement jobs: each reads the stored tables under ``data_dir``.

Every function takes ``(spark, data_dir)`` plus keyword parameters with the
defaults a user normally wants, and returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from balancete.operators import archives, quality, statements
from balancete.session import reliable_checkpoint
from balancete.sources import tables
from balancete.sources.archives import landed_files

# The instants at which a panel is asked for by default: 1 July of each year, when the year's filings are in.
MID_YEARS = [dt.datetime(year, 7, 1, tzinfo=dt.timezone.utc) for year in range(2011, 2021)]


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.filing_lines(spark, data_dir)


def tidy_panel(spark: SparkSession, data_dir: str, length: int = 4) -> DataFrame:
    return statements.tidy_panel(_lines(spark, data_dir), length)


def current_ratio(spark: SparkSession, data_dir: str, length: int = 4) -> DataFrame:
    return statements.current_ratio(_lines(spark, data_dir), length)


def account_ratio(spark: SparkSession, data_dir: str, numerator: str = "3.11",
                  denominator: str = "2.03", length: int = 4) -> DataFrame:
    return statements.account_ratio(_lines(spark, data_dir), numerator, denominator, length)


def company_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return statements.company_history(_lines(spark, data_dir))


def tidy_statement(spark: SparkSession, data_dir: str, kind: str = "bpa") -> DataFrame:
    panel, _layout = statements.tidy_statement(_lines(spark, data_dir), kind)
    return panel


def statement_layout(spark: SparkSession, data_dir: str, kind: str = "bpa") -> DataFrame:
    return statements.statement_layout(_lines(spark, data_dir), kind)


def company_latest_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    return statements.company_latest_layout(_lines(spark, data_dir))


def sample_panel_rows(spark: SparkSession, data_dir: str, n: int = 20, seed: int = 0) -> DataFrame:
    return statements.sample_panel_rows(_lines(spark, data_dir), n, seed)


def column_profile(spark: SparkSession, data_dir: str, length: int = 4) -> DataFrame:
    return statements.column_profile(_lines(spark, data_dir), length)


def account_dictionary(spark: SparkSession, data_dir: str, length: int = 4) -> DataFrame:
    return statements.account_dictionary(_lines(spark, data_dir), length)


def company_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return statements.company_dictionary(_lines(spark, data_dir))


def top_companies_by_account(spark: SparkSession, data_dir: str, account: str = "1", k: int = 10) -> DataFrame:
    return statements.top_companies_by_account(_lines(spark, data_dir), account, k)


def yoy_account_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return statements.yoy_account_change(_lines(spark, data_dir))


def balance_sheet_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return statements.balance_sheet_check(_lines(spark, data_dir))


def account_forecast(spark: SparkSession, data_dir: str, horizon_months: int = 12) -> DataFrame:
    return statements.account_forecast(_lines(spark, data_dir), horizon_months=horizon_months)


def company_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.company_name_history(_lines(spark, data_dir))


def account_label_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.account_label_history(_lines(spark, data_dir))


def shared_account_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.shared_account_labels(_lines(spark, data_dir))


def account_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.account_coverage(_lines(spark, data_dir))


def layout_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.layout_changes(_lines(spark, data_dir))


def filing_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.filing_coverage(_lines(spark, data_dir))


def stopped_filers(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.stopped_filers(_lines(spark, data_dir), tables.filer_registry(spark, data_dir))


def exact_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.exact_duplicate_lines(_lines(spark, data_dir))


def duplicate_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_cells(_lines(spark, data_dir))


def parent_child_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.parent_child_check(_lines(spark, data_dir))


def restatement_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.restatement_diff(_lines(spark, data_dir))


def latest_version_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.latest_version_lines(_lines(spark, data_dir))


def late_filings(spark: SparkSession, data_dir: str, days: int = 180) -> DataFrame:
    return quality.late_filings(_lines(spark, data_dir), days)


def current_period_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every statement line of the current year."""
    return statements.current_lines(_lines(spark, data_dir))


def account_depth_filter(spark: SparkSession, data_dir: str, length: int = 4) -> DataFrame:
    """Current-year lines whose account code has at most ``length`` characters."""
    return statements.depth_filter(statements.current_lines(_lines(spark, data_dir)), length)


def latest_layout(spark: SparkSession, data_dir: str, length: int = 4) -> DataFrame:
    """Account code and label pairs of the short current-year lines at their latest date, across all companies."""
    kept = statements.depth_filter(statements.current_lines(_lines(spark, data_dir)), length)
    return statements.latest_layout_pairs(kept)


def pivot_by_account(spark: SparkSession, data_dir: str, length: int = 4) -> DataFrame:
    """The tidy panel with one column per account code."""
    return statements.wide_panel(_lines(spark, data_dir), length)


def pivot_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each company's latest-layout accounts with one column per statement date."""
    return statements.date_pivot(_lines(spark, data_dir))


def ratio_panel(spark: SparkSession, data_dir: str, length: int = 4) -> DataFrame:
    """Liquidity, leverage, return and margin ratios for every company and date."""
    return statements.ratio_panel(_lines(spark, data_dir), length)


def company_statement_history(spark: SparkSession, data_dir: str, cd_cvm: int = 417, kind: str = "bpa") -> DataFrame:
    """One company's accounts of one statement kind over all its statement dates."""
    return statements.company_statement_history(_lines(spark, data_dir), cd_cvm, kind)


def point_in_time_panel(spark: SparkSession, data_dir: str, as_of: list[dt.datetime] | None = None) -> DataFrame:
    """The tidy panel as known at past instants, for tests that must not see later filings and corrections."""
    return statements.point_in_time_panel(_lines(spark, data_dir), MID_YEARS if as_of is None else as_of)


def folder_panel(spark: SparkSession, folder: str, pattern: str = "*.csv", length: int = 4) -> DataFrame:
    """From a folder of loose statement files of all kinds to the tidy panel.

    The files are parsed once: their short current lines go to the checkpoint folder, where both the layout and the cells
    are read from.
    """
    lines, _ = archives.file_load(landed_files(spark, folder, pattern, recursive=False))
    kept = statements.depth_filter(statements.current_lines(lines), length)
    kept = reliable_checkpoint(kept.select("DT_REFER", "CD_CVM", "ORDEM_EXERC", "CD_CONTA", "VL_CONTA"))
    return statements.tidy_panel(kept, length)


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The account forecast tested on the latest statement date."""
    return statements.forecast_backtest(_lines(spark, data_dir))
