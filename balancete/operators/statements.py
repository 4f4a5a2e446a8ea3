"""Statement lines: period filter, account layouts, averaged cells and panels.

The long table of statement lines is the canonical form. Wide views (the
date-by-company panel, per-company histories) are derived from "cells": the
mean amount per key and account code. Cells are computed with one hash
aggregate whose partial (map-side) phase collapses repeated lines before the
shuffle, so a company holding a large share of all lines only ever ships one
partial row per account and date out of each task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from balancete.session import reliable_checkpoint, scratch_path

# Period flag of current-year lines: "ÚLTIMO" spelled with a precomposed Ú
# (U+00DA). Prior-year comparatives are flagged "PENÚLTIMO".
CURRENT_PERIOD = "ÚLTIMO"
PRIOR_PERIOD = "PENÚLTIMO"


def current_lines(lines: DataFrame) -> DataFrame:
    """Lines of the current year: ORDEM_EXERC exactly "ÚLTIMO" (accent-sensitive)."""
    return lines.filter(F.col("ORDEM_EXERC") == F.lit(CURRENT_PERIOD))


def company_lines(lines: DataFrame, cd_cvm: int) -> DataFrame:
    """One company's current lines."""
    return current_lines(lines).filter(F.col("CD_CVM") == F.lit(cd_cvm))


def depth_filter(lines: DataFrame, length: int = 4) -> DataFrame:
    """Keep account codes of at most ``length`` characters (``1``, ``1.01``)."""
    return lines.filter(F.length("CD_CONTA") <= F.lit(length))


def kind_lines(lines: DataFrame, kind: str) -> DataFrame:
    """Lines whose source file name starts with the statement kind (``bpa``, ``dfc_md``)."""
    return lines.filter(F.col("source_file").startswith(kind))


def latest_date(lines: DataFrame) -> Column:
    """The greatest DT_REFER of ``lines``, as a scalar subquery."""
    return lines.agg(F.max("DT_REFER")).scalar()


def at_latest_date(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("DT_REFER") == latest_date(lines))


def latest_layout(lines: DataFrame) -> DataFrame:
    """Account codes present at the latest date across all companies, whatever the amount."""
    return _last_filed(lines, ["CD_CONTA"])


def _last_filed(lines: DataFrame, keys: list[str]) -> DataFrame:
    """The distinct ``keys`` of the lines at the latest date.

    Keys are at the latest date exactly when their own last date is the overall
    latest, so one aggregate per key (a chart of accounts, aggregated map-side)
    and a scalar subquery over that small result find them; the subquery reuses
    the aggregate's shuffle instead of scanning again.
    """
    per_key = lines.groupBy(*keys).agg(F.max("DT_REFER").alias("_last"))
    latest = per_key.agg(F.max("_last")).scalar()
    return per_key.filter(F.col("_last") == latest).select(*keys)


def latest_layout_pairs(lines: DataFrame) -> DataFrame:
    """Distinct (code, label) pairs at the latest date; a null label is a pair of its own."""
    return _last_filed(lines, ["CD_CONTA", "DS_CONTA"])


def restrict_to_codes(cells: DataFrame, codes: DataFrame) -> DataFrame:
    """Keep cells whose CD_CONTA is in ``codes``.

    Used on aggregated cells, not on lines: when their aggregation ends, the far smaller one of the codes has ended too, so
    adaptive execution knows the codes' size and broadcasts them, or shuffles the cells if there are too many.
    """
    return cells.join(codes, "CD_CONTA", "left_semi").select(*cells.columns)


def mean_amount(col: str = "VL_CONTA", counts: str | None = None) -> Column:
    """Mean of the non-null amounts as double; the decimal mean is exact before the cast.

    With ``counts``, ``col`` holds sums of amounts and ``counts`` how many went into each; the mean is the same.
    """
    mean = F.avg(col) if counts is None else F.sum(col).cast("decimal(38,14)") / F.sum(counts)
    return mean.cast("double")


def account_cells(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Mean amount per key and account code; keys without a non-null amount vanish."""
    return (lines.groupBy(*keys, "CD_CONTA")
            .agg(mean_amount().alias("value"))
            .filter(F.col("value").isNotNull()))


def panel_cells(lines: DataFrame, length: int = 4) -> DataFrame:
    """Long form of the tidy panel: DT_REFER, CD_CVM, CD_CONTA, value.

    Current lines with short codes, restricted to the layout at their latest
    date (found after both filters), averaged per date, company and code.
    Lines without a date or company form no cell.
    """
    kept = depth_filter(current_lines(lines), length).select("DT_REFER", "CD_CVM", "CD_CONTA", "VL_CONTA")
    keys = ["DT_REFER", "CD_CVM"]
    return restrict_to_codes(account_cells(kept.dropna(subset=keys), keys), latest_layout(kept))


def cells_to_map(cells: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key holding at least one cell; ``cells`` maps code to value."""
    entries = F.array_sort(F.collect_list(F.struct("CD_CONTA", "value")))
    return cells.groupBy(*keys).agg(F.map_from_entries(entries).alias("cells"))


def tidy_panel(lines: DataFrame, length: int = 4) -> DataFrame:
    """Date-by-company panel of current-year amounts, duplicate cells averaged."""
    return cells_to_map(panel_cells(lines, length), ["DT_REFER", "CD_CVM"])


def cell_pair(cells: DataFrame, first: str, second: str, keys: list[str] | None = None) -> DataFrame:
    """The values of two codes side by side for every panel row (null when absent)."""
    keys = keys or ["DT_REFER", "CD_CVM"]
    code = F.col("CD_CONTA")
    return cells.groupBy(*keys).agg(
        F.max(F.when(code == F.lit(first), F.col("value"))).alias("a"),
        F.max(F.when(code == F.lit(second), F.col("value"))).alias("b"),
    )


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, null when either is null or the denominator is 0."""
    return F.when(denominator != F.lit(0.0), numerator / denominator)


def account_ratio(lines: DataFrame, numerator: str = "3.11", denominator: str = "2.03",
                  length: int = 4, name: str = "ratio") -> DataFrame:
    """Ratio of two panel accounts for every panel row."""
    pair = cell_pair(panel_cells(lines, length), numerator, denominator)
    return pair.select("DT_REFER", "CD_CVM", safe_ratio(F.col("a"), F.col("b")).alias(name))


def current_ratio(lines: DataFrame, length: int = 4) -> DataFrame:
    """Current assets (1.01) over current liabilities (2.01) per date and company."""
    return account_ratio(lines, "1.01", "2.01", length, name="current_ratio")


def balance_sheet_check(lines: DataFrame, length: int = 4, abs_tol: float = 0.5,
                        rel_tol: float = 1e-6) -> DataFrame:
    """Panel rows with both total assets (1) and liabilities plus equity (2), and whether they balance."""
    pair = cell_pair(panel_cells(lines, length), "1", "2").filter(
        F.col("a").isNotNull() & F.col("b").isNotNull())
    diff = F.col("a") - F.col("b")
    return pair.select(
        "DT_REFER", "CD_CVM", F.col("a").alias("assets"), F.col("b").alias("liabilities"),
        diff.alias("difference"),
        (F.abs(diff) <= F.lit(abs_tol) + F.lit(rel_tol) * F.abs(F.col("a"))).alias("balanced"),
    )


def top_companies_by_account(lines: DataFrame, account: str = "1", k: int = 10, length: int = 4) -> DataFrame:
    """The k companies with the largest value of ``account`` at each date.

    Ranking runs over cells (one per company and date), and Spark applies the
    rank limit before the shuffle as well as after it.
    """
    cells = panel_cells(lines, length).filter(F.col("CD_CONTA") == F.lit(account))
    w = Window.partitionBy("DT_REFER").orderBy(F.col("value").desc(), F.col("CD_CVM").asc())
    return (cells.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= F.lit(k))
            .select("DT_REFER", F.col("rank").cast("int"), "CD_CVM", "value"))


def yoy_account_change(lines: DataFrame, length: int = 4) -> DataFrame:
    """Change of every panel cell against the same company and code twelve months earlier."""
    cells = panel_cells(lines, length)
    prev = cells.select(F.col("CD_CVM"), F.col("CD_CONTA"), F.col("DT_REFER").alias("prev_date"),
                        F.col("value").alias("previous"))
    cur = cells.withColumn("prev_date", F.add_months(F.col("DT_REFER"), -12))
    joined = cur.join(prev, ["CD_CVM", "CD_CONTA", "prev_date"], "inner")
    change = F.col("value") - F.col("previous")
    return joined.select(
        "DT_REFER", "CD_CVM", "CD_CONTA", "value", "previous", change.alias("change"),
        F.when(F.col("previous") != F.lit(0.0), change / F.abs(F.col("previous"))).alias("growth"),
    )


def column_profile(lines: DataFrame, length: int = 4) -> DataFrame:
    """Type and non-null count of every column of the wide panel, with its row count."""
    cells = panel_cells(lines, length)
    rows = cells.select("DT_REFER", "CD_CVM").distinct().agg(F.count(F.lit(1))).scalar()
    accounts = cells.groupBy("CD_CONTA").agg(F.count(F.lit(1)).alias("non_null")).select(
        F.col("CD_CONTA").alias("column"), F.lit("double").alias("data_type"), "non_null")
    spark = lines.sparkSession
    keys = spark.createDataFrame([("DT_REFER", "date"), ("CD_CVM", "bigint")],
                                 "column string, data_type string")
    keys = keys.select("column", "data_type", rows.alias("non_null"))
    return keys.unionByName(accounts).select("column", "data_type", F.col("non_null").cast("bigint"),
                                            rows.cast("bigint").alias("rows"))


def sample_panel_rows(lines: DataFrame, n: int = 20, seed: int = 0, length: int = 4) -> DataFrame:
    """Exactly min(n, rows) panel rows without replacement, reproducible from ``seed``.

    Rows are ranked by a seeded hash of their key; the top-n is taken with a
    per-partition top-k and a small merge, never a global sort.
    """
    panel = tidy_panel(lines, length)
    order = F.xxhash64(F.lit(seed), F.col("DT_REFER"), F.col("CD_CVM"))
    return (panel.withColumn("_draw", order)
            .orderBy("_draw", "DT_REFER", "CD_CVM").limit(n)
            .select("DT_REFER", "CD_CVM", "cells"))


def latest_non_null(value: str, order: str = "DT_REFER") -> Column:
    """The non-null ``value`` on the greatest ``order``, the greatest text breaking ties."""
    return F.max(F.when(F.col(value).isNotNull(), F.struct(F.col(order), F.col(value)))).getField(value)


def account_dictionary(lines: DataFrame, length: int = 4) -> DataFrame:
    """One label per short account code over all current lines, the latest label winning."""
    kept = depth_filter(current_lines(lines), length)
    return kept.groupBy("CD_CONTA").agg(latest_non_null("DS_CONTA").alias("DS_CONTA"))


def company_dictionary(lines: DataFrame) -> DataFrame:
    """One name per company code over all current lines, the latest name winning."""
    return current_lines(lines).groupBy("CD_CVM").agg(latest_non_null("DENOM_CIA").alias("DENOM_CIA"))


def statement_layout(lines: DataFrame, kind: str = "bpa") -> DataFrame:
    """Distinct code and label pairs of one statement kind at its latest date."""
    return latest_layout_pairs(current_lines(kind_lines(lines, kind)))


def tidy_statement(lines: DataFrame, kind: str = "bpa") -> tuple[DataFrame, DataFrame]:
    """Full-depth panel of one statement kind keyed by date, company name and code.

    Returns the panel and the kind's layout (code and label pairs). Lines without one of the keys form no cell.
    """
    kept = current_lines(kind_lines(lines, kind)).select(
        "DT_REFER", "DENOM_CIA", "CD_CVM", "CD_CONTA", "DS_CONTA", "VL_CONTA")
    layout = latest_layout_pairs(kept)
    keys = ["DT_REFER", "DENOM_CIA", "CD_CVM"]
    cells = restrict_to_codes(account_cells(kept.dropna(subset=keys), keys), layout.select("CD_CONTA"))
    return cells_to_map(cells, keys), layout


def company_statement_history(lines: DataFrame, cd_cvm: int, kind: str) -> DataFrame:
    """One company's accounts of one statement kind, with labels as of its latest such statement.

    ``by_date`` maps each statement date to the account's mean amount. Company and kind are pushed into the scan, so a
    table sorted by company is read only where its lines lie.
    """
    kept = kind_lines(company_lines(lines, cd_cvm), kind).select("DT_REFER", "CD_CONTA", "DS_CONTA", "VL_CONTA")
    by_date = F.array_sort(F.collect_list(F.struct(F.date_format("DT_REFER", "yyyy-MM-dd").alias("date"), "value")))
    histories = (account_cells(kept.dropna(subset=["DT_REFER"]), ["DT_REFER"]).groupBy("CD_CONTA")
                 .agg(F.map_from_entries(by_date).alias("by_date")))
    return latest_layout_pairs(kept).join(histories, "CD_CONTA").select("CD_CONTA", "DS_CONTA", "by_date")


def _in_order(instants: list[dt.datetime]) -> Column:
    return F.array(*[F.lit(at) for at in sorted(set(instants))]).cast("array<timestamp>")


def known_versions(lines: DataFrame, instants: list[dt.datetime]) -> DataFrame:
    """The lines that counted at any of ``instants``, with the array of those instants as ``as_of``.

    At an instant the lines received before it are known, and of those of one company, date and file only the ones of the
    greatest known version count. So a version counts from its own receipt until the first line of a greater version
    arrives. These ends are found once per filing version; only superseded versions have one, a small table beside the
    lines, which are then matched with all instants in a single pass. Without instants there are no rows.
    """
    filing = ["CD_CVM", "DT_REFER", "source_file"]
    versions = lines.groupBy(*filing, "VERSAO").agg(F.min("received_at").alias("first_at"))
    later = Window.partitionBy(*filing).orderBy(F.desc("VERSAO")).rowsBetween(Window.unboundedPreceding, -1)
    superseded = versions.withColumn("until", F.min("first_at").over(later)).drop("first_at").filter("until is not null")
    counts = F.filter(_in_order(instants), lambda at: (
        F.col("received_at") < at) & (F.col("until").isNull() | (F.col("until") >= at)))
    return (lines.join(superseded, [*filing, "VERSAO"], "left").withColumn("as_of", counts).filter(F.size("as_of") > 0)
            .select("as_of", *lines.columns))


def point_in_time_panel(lines: DataFrame, instants: list[dt.datetime], length: int = 4) -> DataFrame:
    """The tidy panel as it was known at each of ``instants``, in the account layout of that time.

    A line counts at all instants between a first and a last one. Lines are summed and shuffled once for such a span, per
    date, company and code, and repeated for each instant only where the panel's rows are built. The layout is read off the
    sums, empty ones included, since a code belongs to it whatever its amount.
    """
    kept = depth_filter(current_lines(known_versions(lines.select(
        "CD_CVM", "DT_REFER", "source_file", "VERSAO", "received_at", "ORDEM_EXERC", "CD_CONTA", "VL_CONTA"), instants)), length)
    span = [F.element_at("as_of", 1).alias("first"), F.element_at("as_of", -1).alias("last")]
    sums = reliable_checkpoint(kept.groupBy(*span, "DT_REFER", "CD_CVM", "CD_CONTA").agg(
        F.sum("VL_CONTA").alias("total"), F.count("VL_CONTA").alias("n")))
    in_span = lambda at: at.between(F.col("first"), F.col("last"))
    codes = (sums.withColumn("as_of", F.explode(F.filter(_in_order(instants), in_span)))
             .groupBy("as_of", "CD_CONTA").agg(F.max("DT_REFER").alias("filed")))
    layouts = (codes.withColumn("latest", F.max("filed").over(Window.partitionBy("as_of"))).filter("filed = latest")
               .groupBy("CD_CONTA").agg(F.collect_list("as_of").alias("in_layout")))
    # Spark knows the size of a written table when it plans, and broadcasts it only if it is small.
    spark = lines.sparkSession
    path = scratch_path(spark, "account-layouts")
    layouts.write.parquet(path)
    layouts = spark.read.schema(layouts.schema).parquet(path)
    # A given number of partitions keeps them from being merged by size, since the rows multiply afterwards.
    spread = sums.filter("n > 0").dropna(subset=["DT_REFER", "CD_CVM"]).repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "DT_REFER", "CD_CVM")
    keys = ["as_of", "DT_REFER", "CD_CVM"]
    cells = (spread.join(layouts, "CD_CONTA").withColumn("as_of", F.explode(F.filter("in_layout", in_span)))
             .groupBy(*keys, "CD_CONTA").agg(mean_amount("total", "n").alias("value")))
    return cells_to_map(cells, keys)


def company_latest_dates(cur: DataFrame) -> DataFrame:
    """Each company's greatest DT_REFER (partially aggregated before the shuffle)."""
    return cur.groupBy("CD_CVM").agg(F.max("DT_REFER").alias("DT_REFER"))


def company_latest_layout(lines: DataFrame) -> DataFrame:
    """Each company's latest date and the codes it filed then."""
    cur = current_lines(lines).select("CD_CVM", "DT_REFER", "CD_CONTA")
    at_latest = cur.join(company_latest_dates(cur), ["CD_CVM", "DT_REFER"], "left_semi")
    return at_latest.distinct().select("CD_CVM", F.col("DT_REFER").alias("latest_date"), "CD_CONTA")


def company_history(lines: DataFrame) -> DataFrame:
    """Each company's latest-layout accounts, with labels, and their mean amount at every date.

    The lines are read once, into sums per company, account, label and date; the latest dates, the layouts and the
    means over all labels all come from those.
    """
    sums = reliable_checkpoint(current_lines(lines).groupBy("CD_CVM", "DT_REFER", "CD_CONTA", "DS_CONTA").agg(
        F.sum("VL_CONTA").alias("total"), F.count("VL_CONTA").alias("n")))
    pairs = (sums.join(company_latest_dates(sums), ["CD_CVM", "DT_REFER"], "left_semi")
             .select("CD_CVM", "CD_CONTA", "DS_CONTA"))
    mean = (F.sum("total").cast("double") / F.sum("n")).alias("value")
    values = sums.filter("n > 0").groupBy("CD_CVM", "DT_REFER", "CD_CONTA").agg(mean)
    return values.join(pairs, ["CD_CVM", "CD_CONTA"], "inner").select(
        "CD_CVM", "CD_CONTA", "DS_CONTA", "DT_REFER", "value")


def account_forecast(lines: DataFrame, length: int = 4, horizon_months: int = 12) -> DataFrame:
    """Next-period forecast per company and panel account from its own history."""
    return forecast_cells(panel_cells(lines, length), horizon_months)


def forecast_backtest(lines: DataFrame, length: int = 4) -> DataFrame:
    """The forecast of each cell of the latest date from the cells before it, beside the cell and its value a year earlier.

    Only cells with a value exactly a year earlier are tested; that value is the plain guess to beat (``naive``).
    """
    cells = reliable_checkpoint(panel_cells(lines, length))
    test_date = cells.agg(F.max("DT_REFER")).scalar()
    key = ["CD_CVM", "CD_CONTA"]
    actual = cells.filter(F.col("DT_REFER") == test_date).withColumnRenamed("value", "actual")
    naive = cells.filter(F.col("DT_REFER") == F.add_months(test_date, -12)).select(*key, F.col("value").alias("naive"))
    forecast = forecast_cells(cells.filter(F.col("DT_REFER") < test_date), 12).select(*key, "forecast")
    return actual.join(naive, key).join(forecast, key).select(*key, "DT_REFER", "actual", "naive", "forecast")


def forecast_cells(cells: DataFrame, horizon_months: int) -> DataFrame:
    """Forecast per company and account from panel cells.

    A least-squares line of value on statement date (in days) per company and
    code, evaluated ``horizon_months`` after the last date. With one point the
    forecast is that value. Pure aggregates: no per-group Python and no group
    is ever gathered in one place beyond its running sums.
    """
    cells = cells.withColumn("x", F.unix_date("DT_REFER").cast("double"))
    stats = cells.groupBy("CD_CVM", "CD_CONTA").agg(
        F.count(F.lit(1)).alias("points"),
        F.max("DT_REFER").alias("last_date"),
        F.max_by("value", "DT_REFER").alias("last_value"),
        F.regr_slope("value", "x").alias("slope"),
        F.regr_intercept("value", "x").alias("intercept"),
    )
    next_date = F.add_months(F.col("last_date"), horizon_months)
    x_next = F.unix_date(next_date).cast("double")
    trend = F.col("intercept") + F.col("slope") * x_next
    return stats.select(
        "CD_CVM", "CD_CONTA", "points", "last_date", "last_value",
        next_date.alias("forecast_date"),
        F.when(F.col("points") >= 2, F.coalesce(trend, F.col("last_value")))
         .otherwise(F.col("last_value")).alias("forecast"),
        F.coalesce(F.col("slope") * F.lit(365.25), F.lit(0.0)).alias("slope_per_year"),
        F.when(F.col("points") >= 2, F.lit("linear_trend")).otherwise(F.lit("last_value")).alias("method"),
    )


def _pivot_values(df: DataFrame, col: str) -> list:
    """Sorted distinct values of a pivot column, which become the columns of the wide table."""
    return sorted(r[0] for r in df.select(col).distinct().collect() if r[0] is not None)


def wide_panel(lines: DataFrame, length: int = 4) -> DataFrame:
    """The tidy panel with one column per account code (codes without any value get no column).

    The cells are written once to the checkpoint folder, since both the list
    of codes and the pivot read them.
    """
    cells = reliable_checkpoint(panel_cells(lines, length))
    codes = _pivot_values(cells, "CD_CONTA")
    return cells.groupBy("DT_REFER", "CD_CVM").pivot("CD_CONTA", codes).agg(F.first("value"))


def date_pivot(lines: DataFrame) -> DataFrame:
    """Each company's latest-layout accounts as rows, with one column of averaged amounts per statement date.

    The history is needed twice, for its dates and for the pivot, so it is
    written once to the checkpoint folder; it holds averaged cells, far fewer
    rows than the lines it is built from.
    """
    history = reliable_checkpoint(company_history(lines))
    dates = _pivot_values(history, "DT_REFER")
    wide = history.groupBy("CD_CVM", "CD_CONTA", "DS_CONTA").pivot("DT_REFER", dates).agg(F.first("value"))
    return wide.withColumnsRenamed({str(d): d.isoformat() for d in dates})


# Standard ratios of the regulator's chart of accounts: name, numerator codes
# (summed), denominator code. 1 total assets, 1.01 current assets, 2.01
# current liabilities, 2.02 non-current liabilities, 2.03 equity, 3.01
# revenue, 3.11 net income.
STANDARD_RATIOS = [
    ("current_ratio", ["1.01"], "2.01"),
    ("debt_to_assets", ["2.01", "2.02"], "1"),
    ("equity_to_assets", ["2.03"], "1"),
    ("return_on_equity", ["3.11"], "2.03"),
    ("return_on_assets", ["3.11"], "1"),
    ("net_margin", ["3.11"], "3.01"),
    ("asset_turnover", ["3.01"], "1"),
]


def ratio_panel(lines: DataFrame, length: int = 4, ratios: list[tuple] | None = None) -> DataFrame:
    """Several account ratios for every panel row (null where undefined) in one aggregation.

    A numerator of several codes is their sum and is null when any of them is
    missing; a ratio is null when an operand is missing or the denominator is 0.
    """
    ratios = ratios or STANDARD_RATIOS
    codes = sorted({c for _, nums, den in ratios for c in [*nums, den]})
    cells = panel_cells(lines, length)
    code = F.col("CD_CONTA")
    values = cells.groupBy("DT_REFER", "CD_CVM").agg(
        *[F.max(F.when(code == F.lit(c), F.col("value"))).alias(c) for c in codes])
    out = []
    for name, nums, den in ratios:
        numerator = F.col(f"`{nums[0]}`")
        for c in nums[1:]:
            numerator = numerator + F.col(f"`{c}`")
        out.append(safe_ratio(numerator, F.col(f"`{den}`")).alias(name))
    return values.select("DT_REFER", "CD_CVM", *out)
