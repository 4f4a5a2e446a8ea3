"""Histories, coverage and consistency checks over statement lines.

Every check is an aggregate or a join of aggregates. Where a result needs
one value per group (a latest version, a company's last date) the value is
computed with a partially aggregated ``groupBy`` and joined back, rather than
with a window over the group, so that a company holding a large share of the
lines is never sorted inside a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from balancete.operators.statements import (
    CURRENT_PERIOD,
    PRIOR_PERIOD,
    account_cells,
    at_latest_date,
    current_lines,
    mean_amount,
)
from balancete.session import reliable_checkpoint

LINE_COLUMNS = ["CNPJ_CIA", "DT_REFER", "VERSAO", "DENOM_CIA", "CD_CVM", "ORDEM_EXERC",
                "DT_FIM_EXERC", "CD_CONTA", "DS_CONTA", "VL_CONTA", "source_file", "received_at"]


def company_name_history(lines: DataFrame) -> DataFrame:
    """Every non-null name of each company with its first and last statement date."""
    return (lines.filter(F.col("DENOM_CIA").isNotNull())
            .groupBy("CD_CVM", "DENOM_CIA")
            .agg(F.min("DT_REFER").alias("first_date"), F.max("DT_REFER").alias("last_date"),
                 F.count(F.lit(1)).alias("lines")))


def account_label_history(lines: DataFrame) -> DataFrame:
    """Every non-null label of each account code, its date span, companies and lines."""
    return (lines.filter(F.col("DS_CONTA").isNotNull())
            .groupBy("CD_CONTA", "DS_CONTA")
            .agg(F.min("DT_REFER").alias("first_date"), F.max("DT_REFER").alias("last_date"),
                 F.count_distinct("CD_CVM").alias("companies"), F.count(F.lit(1)).alias("lines")))


def shared_account_labels(lines: DataFrame) -> DataFrame:
    """Labels carried by two or more account codes at the latest current date."""
    latest = at_latest_date(current_lines(lines)).filter(F.col("DS_CONTA").isNotNull())
    return (latest.groupBy("DS_CONTA")
            .agg(F.array_sort(F.collect_set("CD_CONTA")).alias("codes"))
            .filter(F.size("codes") >= 2))


def account_coverage(lines: DataFrame) -> DataFrame:
    """Companies reporting a value per date and code, and their share of that date's filers."""
    cur = current_lines(lines)
    per_company = cur.groupBy("DT_REFER", "CD_CONTA", "CD_CVM").agg(
        F.max(F.col("VL_CONTA").isNotNull().cast("int")).alias("has_value"))
    coverage = per_company.groupBy("DT_REFER", "CD_CONTA").agg(
        F.sum("has_value").cast("bigint").alias("reporting"))
    # One row per statement date: a calendar-bounded table.
    filers = cur.groupBy("DT_REFER").agg(F.count_distinct("CD_CVM").alias("filers"))
    return coverage.join(filers, "DT_REFER", "inner").select(
        "DT_REFER", "CD_CONTA", "reporting", "filers",
        (F.col("reporting") / F.col("filers")).cast("double").alias("share"))


def statement_dates(cur: DataFrame) -> DataFrame:
    """Distinct statement dates with the date before each one.

    The input to the window is the set of distinct statement dates, which is
    bounded by the calendar (one per period), so ordering it in one partition
    is cheap at any data volume.
    """
    dates = cur.select("DT_REFER").distinct()
    w = Window.orderBy("DT_REFER")
    return dates.withColumn("previous_date", F.lag("DT_REFER").over(w))


def layout_changes(lines: DataFrame) -> DataFrame:
    """Codes entering or leaving the filed layout from one statement date to the next.

    The lines are read once, for the codes of every date; all comparisons are made on that small table.
    """
    layout = reliable_checkpoint(current_lines(lines).select("DT_REFER", "CD_CONTA").distinct())
    steps = statement_dates(layout).filter(F.col("previous_date").isNotNull())
    earlier = layout.select(F.col("DT_REFER").alias("previous_date"), "CD_CONTA")
    added = (layout.join(steps, "DT_REFER", "inner")
             .join(earlier, ["previous_date", "CD_CONTA"], "left_anti")
             .withColumn("change", F.lit("added")))
    removed = (earlier.join(steps, "previous_date", "inner")
               .join(layout, ["DT_REFER", "CD_CONTA"], "left_anti")
               .withColumn("change", F.lit("removed")))
    cols = ["DT_REFER", "previous_date", "CD_CONTA", "change"]
    return added.select(cols).unionByName(removed.select(cols))


def filing_coverage(lines: DataFrame) -> DataFrame:
    """Per company: span and number of current statement dates, skipped dates and lines."""
    cur = current_lines(lines)
    all_dates = cur.select("DT_REFER").distinct().agg(
        F.array_sort(F.collect_list("DT_REFER"))).scalar()
    per = cur.groupBy("CD_CVM").agg(
        F.min("DT_REFER").alias("first_date"), F.max("DT_REFER").alias("last_date"),
        F.collect_set("DT_REFER").alias("own"), F.count(F.lit(1)).alias("lines")
    ).withColumn("all_dates", all_dates)
    missing = F.filter(F.col("all_dates"), lambda d: (d > F.col("first_date")) & (d < F.col("last_date"))
                       & ~F.array_contains(F.col("own"), d))
    return per.select("CD_CVM", "first_date", "last_date", F.size("own").cast("bigint").alias("dates"),
                      missing.alias("missing"), "lines")


def stopped_filers(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Companies whose latest current date precedes the table's latest, with registry status."""
    cur = current_lines(lines)
    overall = cur.agg(F.max("DT_REFER")).scalar()
    last = cur.groupBy("CD_CVM").agg(F.max("DT_REFER").alias("last_date")).filter(
        F.col("last_date") < overall)
    status = registry.select("CD_CVM", "SIT").dropDuplicates(["CD_CVM"])
    return last.join(status, "CD_CVM", "left").select("CD_CVM", "last_date", "SIT")


def _possible_members(rows: DataFrame, hashes: DataFrame, hashed: Column, others: bool = False) -> DataFrame:
    """The rows whose 64-bit hash is in ``hashes``, a single column, and a few others; no row is shuffled.

    With ``others`` it gives the rest of the rows, whose hash surely isn't there. Each hash sets one of 2**26 bits, which
    are broadcast as at most 2**14 rows of 64 words, 8 MB however many hashes there are. Rows that share a bit with a hash
    count as possible members too, so the caller has to settle them.
    """
    of = F.col(hashes.columns[0])
    bit = lambda h: F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(h, 38).bitwiseAND(63).cast("int"))
    word = lambda h: F.shiftrightunsigned(h, 44).bitwiseAND(63).cast("int")
    words = hashes.groupBy(F.shiftrightunsigned(of, 50).alias("_block"), word(of).alias("_word")).agg(F.bit_or(bit(of)).alias("_bits"))
    blocks = (words.groupBy("_block").agg(F.map_from_entries(F.collect_list(F.struct("_word", "_bits"))).alias("_set"))
              .select("_block", F.transform(F.sequence(F.lit(0), F.lit(63)), lambda i: F.coalesce(
                  F.try_element_at("_set", i), F.lit(0).cast("long"))).alias("_words")))
    rows = rows.withColumn("_hash", hashed)
    found = rows.join(F.broadcast(blocks), F.shiftrightunsigned("_hash", 50) == F.col("_block"), "left" if others else "inner")
    is_set = F.get("_words", word(F.col("_hash"))).bitwiseAND(bit(F.col("_hash"))) != 0
    return found.filter(~F.coalesce(is_set, F.lit(False)) if others else is_set).drop("_hash", "_block", "_words")


def exact_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Groups of rows equal in all twelve columns (null equal to null) that occur twice or more.

    Rows are first counted by a 64-bit hash of all columns, which shuffles
    eight bytes per row; nearly all hashes are distinct, so they are counted
    only after the shuffle. Only rows whose hash may occur twice or more are
    shuffled whole and grouped by their full values, which also settles
    shared hashes.
    """
    row_hash = F.xxhash64(*LINE_COLUMNS)
    repeated = (lines.select(row_hash.alias("_h")).repartition("_h").groupBy("_h").agg(F.count(F.lit(1)).alias("_n"))
                .filter(F.col("_n") >= 2).select("_h"))
    return (_possible_members(lines, repeated, row_hash)
            .groupBy(*LINE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") >= 2))


def duplicate_cells(lines: DataFrame) -> DataFrame:
    """Current cells fed by two or more lines, with the spread of their amounts."""
    amount = F.col("VL_CONTA").cast("double")
    return (current_lines(lines).groupBy("DT_REFER", "CD_CVM", "CD_CONTA")
            .agg(F.count(F.lit(1)).alias("lines"), F.count("VL_CONTA").alias("valued"),
                 F.count_distinct("VL_CONTA").alias("distinct_values"),
                 F.min(amount).alias("min_value"), F.max(amount).alias("max_value"),
                 mean_amount().alias("mean_value"))
            .filter(F.col("lines") >= 2))


def parent_child_check(lines: DataFrame) -> DataFrame:
    """Each filed parent account against the sum of its filed direct children."""
    cells = account_cells(current_lines(lines), ["DT_REFER", "CD_CVM"])
    parent_of = F.regexp_extract(F.col("CD_CONTA"), r"^(.+)\.[^.]+$", 1)
    children = (cells.withColumn("parent", parent_of).filter(F.col("parent") != F.lit(""))
                .groupBy("DT_REFER", "CD_CVM", F.col("parent").alias("CD_CONTA"))
                .agg(F.sum("value").alias("children_sum"), F.count(F.lit(1)).alias("children")))
    return (cells.join(children, ["DT_REFER", "CD_CVM", "CD_CONTA"], "inner")
            .select("DT_REFER", "CD_CVM", "CD_CONTA", F.col("value").alias("parent_value"),
                    "children_sum", "children",
                    (F.col("value") - F.col("children_sum")).alias("difference")))


def restatement_diff(lines: DataFrame, tolerance: float = 0.5) -> DataFrame:
    """Year-end values whose later prior-year comparative differs from the value first filed."""
    period = F.col("ORDEM_EXERC")
    both = lines.groupBy("CD_CVM", "CD_CONTA", "DT_FIM_EXERC").agg(
        F.avg(F.when(period == F.lit(CURRENT_PERIOD), F.col("VL_CONTA"))).cast("double").alias("original"),
        F.avg(F.when(period == F.lit(PRIOR_PERIOD), F.col("VL_CONTA"))).cast("double").alias("comparative"))
    diff = F.col("comparative") - F.col("original")
    return (both.filter(F.col("original").isNotNull() & F.col("comparative").isNotNull()
                        & (F.abs(diff) > F.lit(tolerance)))
            .select("CD_CVM", "CD_CONTA", "DT_FIM_EXERC", "original", "comparative",
                    diff.alias("difference")))


def latest_version_lines(lines: DataFrame) -> DataFrame:
    """Lines of the latest filing version per company, date and source file.

    The versions of all filings are a small table beside the lines. Lines whose version surely isn't an older one are
    kept where they are, and those whose version surely isn't a latest one are dropped there. Only the few lines that
    these two tests leave open are shuffled and joined with the latest versions.
    """
    filing = ["CD_CVM", "DT_REFER", "source_file"]
    version = [*filing, "VERSAO"]
    lines = lines.select(*LINE_COLUMNS).filter(" and ".join(f"{c} is not null" for c in version))
    versions = lines.select(*version).distinct().withColumn("_latest", F.max("VERSAO").over(Window.partitionBy(*filing)))
    latest = versions.filter("VERSAO = _latest").select(*version)
    hashed = F.xxhash64(*version)
    older_hashes = versions.filter("VERSAO < _latest").select(hashed.alias("_h"))
    kept = _possible_members(lines, older_hashes, hashed, others=True)
    unsettled = _possible_members(_possible_members(lines, older_hashes, hashed), latest.select(hashed.alias("_h")), hashed)
    return kept.unionByName(unsettled.join(latest, version).select(*LINE_COLUMNS))


def late_filings(lines: DataFrame, days: int = 180) -> DataFrame:
    """Filings (company, date, file, version) first received more than ``days`` after their date."""
    filings = lines.groupBy("CD_CVM", "DT_REFER", "source_file", "VERSAO").agg(
        F.min("received_at").alias("received"), F.count(F.lit(1)).alias("lines"))
    seconds = F.unix_micros(F.col("received")) / F.lit(1_000_000) - F.unix_date(F.col("DT_REFER")).cast("bigint") * 86400
    return (filings.filter(seconds > F.lit(days * 86400))
            .select("CD_CVM", "DT_REFER", "source_file", "VERSAO", "received",
                    F.floor(seconds / F.lit(86400)).cast("int").alias("delay_days"), "lines"))
