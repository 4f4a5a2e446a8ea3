"""Account forecasts against a per-group least-squares fit in numpy over the tidy panel."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
from pyspark.sql import functions as F

from balancete.operators import statements
from balancete.plans import statements as jobs
from balancete.sources import tables


def _add_months(d: dt.date, months: int) -> dt.date:
    y, m = divmod(d.month - 1 + months, 12)
    year, month = d.year + y, m + 1
    last = [31, 29 if year % 4 == 0 and (year % 100 != 0 or year % 400 == 0) else 28,
            31, 30, 31, 30, 31, 31, 30, 31, 30, 31][month - 1]
    return dt.date(year, month, min(d.day, last))


def test_forecast_matches_numpy_fit(spark, sf_small):
    groups: dict[tuple, list] = {}
    for row in jobs.tidy_panel(spark, sf_small).collect():
        for code, value in row.cells.items():
            groups.setdefault((row.CD_CVM, code), []).append((row.DT_REFER, value))
    got = {(r.CD_CVM, r.CD_CONTA): r for r in jobs.account_forecast(spark, sf_small).collect()}
    assert set(got) == set(groups)
    epoch = dt.date(1970, 1, 1)
    for key, points in groups.items():
        r = got[key]
        last_date, last_value = max(points)
        target = _add_months(last_date, 12)
        assert (r.points, r.last_date, r.forecast_date) == (len(points), last_date, target)
        xs = np.array([(d - epoch).days for d, _ in points], dtype=float)
        ys = np.array([v for _, v in points], dtype=float)
        if len(set(xs)) >= 2:
            slope, intercept = np.polyfit(xs, ys, 1)
            want = intercept + slope * (target - epoch).days
        else:
            want = last_value
        assert math.isclose(r.forecast, want, rel_tol=1e-6, abs_tol=1e-3), (key, r.forecast, want)


def test_backtest_sees_nothing_of_the_test_date(spark, sf_small):
    lines = tables.filing_lines(spark, sf_small)
    latest = lines.agg(F.max("DT_REFER")).first()[0]
    changed = lines.withColumn("VL_CONTA", F.when(F.col("DT_REFER") == latest, F.col("VL_CONTA") * 7 + 1)
                               .otherwise(F.col("VL_CONTA")).cast("decimal(28,10)"))
    first, second = ({(r.CD_CVM, r.CD_CONTA): r for r in statements.forecast_backtest(x).collect()} for x in (lines, changed))
    panel = {(r.DT_REFER, r.CD_CVM): r.cells for r in jobs.tidy_panel(spark, sf_small).collect()}
    before = latest.replace(year=latest.year - 1)
    want = {(company, code): (value, panel[before, company][code]) for (date, company), cells in panel.items() if date == latest
            for code, value in cells.items() if code in panel.get((before, company), {})}
    assert want == {key: (r.actual, r.naive) for key, r in first.items()}
    assert {key: r.forecast for key, r in first.items()} == {key: r.forecast for key, r in second.items()}
    assert first != second
    errors, naive = ([abs(r[x] - r.actual) for r in first.values()] for x in ("forecast", "naive"))
    assert all(map(math.isfinite, errors)) and np.median(errors) <= 1.25 * np.median(naive)
