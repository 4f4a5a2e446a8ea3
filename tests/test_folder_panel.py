"""From files to panels: loose files with mixed headers, and archives. All companies and amounts are made up."""

from __future__ import annotations

import datetime as dt
import decimal

from archive_fixtures import HEADER, line
from pyspark.sql import functions as F
from balancete.operators import statements
from balancete.sources.tables import FILING_LINES

OTHER_HEADER = ["VL_CONTA", "ST_CONTA_FIXA", *(c for c in reversed(HEADER) if c not in ("VL_CONTA", "MOEDA"))]


def _filed(spark, rows):
    full = [("00.000.000/0001-00", date, version, "CIA", company, period, date, code, None,
             None if amount is None else decimal.Decimal(amount), file, at)
            for date, company, version, period, code, amount, file, at in rows]
    return spark.createDataFrame(full, FILING_LINES)


def test_later_filings_change_no_earlier_panel(spark):
    d17, d18 = dt.date(2017, 12, 31), dt.date(2018, 12, 31)
    t = [dt.datetime(2018, month, 1, tzinfo=dt.timezone.utc) for month in range(1, 13)]
    early = [(d17, 1, 1, "ÚLTIMO", "1", 10, "a", t[1]), (d17, 1, 1, "ÚLTIMO", "2", 20, "a", t[1]),
             (d17, 1, 1, "ÚLTIMO", "1", 30, "b", t[2])]
    late = [(d17, 1, 3, "PENÚLTIMO", "1", 99, "a", t[4]),  # hides both older versions of its file, though no current line
            (d17, 1, 2, "ÚLTIMO", "1", 77, "a", t[5]), (d18, 2, 1, "ÚLTIMO", "3", 5, "a", t[6])]
    asked = [t[0], t[1], t[2], t[3], t[5], t[7], t[3]]

    def panels(rows):
        found = {}
        for r in statements.point_in_time_panel(_filed(spark, rows), asked).collect():
            found.setdefault(r.as_of.month, []).append((r.DT_REFER, r.CD_CVM, dict(r.cells)))
        return found

    first, both = panels(early), panels(early + late)
    assert first[3] == both[3] == [(d17, 1, {"1": 10.0, "2": 20.0})]
    assert first[4] == both[4] == [(d17, 1, {"1": 20.0, "2": 20.0})]
    assert 1 not in both and 2 not in both
    assert both[6] == [(d17, 1, {"1": 30.0})]
    assert both[8] == [(d18, 2, {"3": 5.0})]
    assert statements.point_in_time_panel(_filed(spark, early), []).count() == 0
    assert first[4] == first[6] == first[8]


def test_panels_of_many_instants_on_odd_rows(spark):
    """Null keys and amounts, repeated lines and unnumbered versions; a line is one row however many instants know it."""
    d17, d18 = dt.date(2017, 12, 31), dt.date(2018, 12, 31)
    t = [dt.datetime(2019, 1, day, tzinfo=dt.timezone.utc) for day in range(1, 29)]
    now = "ÚLTIMO"
    rows = [(d18, 1, 1, now, "1", "0.1", "a", t[1]), (d18, 1, 1, now, "1", "0.1", "a", t[1]), (d18, 1, 1, now, "1", "0.2", "b", t[3]),
            (d18, 1, 2, now, "1", "7.0000000001", "b", t[9]), (d18, 1, 2, now, "2", None, "b", t[9]),
            (d17, 1, 1, now, "2", "5", "a", t[2]), (d17, 1, 1, now, "3", "6", "a", t[2]), (d17, 2, None, now, "1", "8", "a", t[4]),
            (d17, 2, 3, now, "1", "9", "a", t[5]), (d18, None, 1, now, "3", "1", "a", t[12]), (d18, None, 2, now, "4", "1", "a", t[13]),
            (None, 3, 1, now, "1", "2", "a", t[1]), (d17, 3, 1, now, "1", "3", None, t[6]), (d17, 3, 2, now, "1", "4", None, t[7]),
            (d17, 4, 1, now, "1", "1", "a", None), (d17, 4, 1, now, None, "1", "a", t[1]), (d17, 5, 1, now, "1.01.01", "1", "a", t[1])]
    expected = {}
    for at in t:
        known = [r for r in rows if r[7] is not None and r[7] < at]
        newest = {}
        for date, company, version, *_, file, _ in known:
            if None not in (date, company, version, file):
                newest[date, company, file] = max(version, newest.get((date, company, file), version))
        kept = [r for r in known if r[4] and len(r[4]) <= 4 and (r[2] is None or newest.get((r[0], r[1], r[6]), r[2]) == r[2])]
        latest = max((r[0] for r in kept if r[0]), default=None)
        layout = {r[4] for r in kept if r[0] == latest}
        for date, company, _, _, code, amount, *_ in kept:
            if None not in (date, company, amount) and code in layout:
                expected.setdefault((at, date, company), {}).setdefault(code, []).append(decimal.Decimal(amount))
    lines = _filed(spark, rows)
    assert statements.known_versions(lines, t).count() == len(rows) - 1
    found = statements.point_in_time_panel(lines, t).select(F.unix_timestamp("as_of"), "DT_REFER", "CD_CVM", "cells").collect()
    assert len(found) == len(expected)
    assert {(r[0], r[1], r[2]): dict(r[3]) for r in found} == {
        (int(at.timestamp()), date, company): {code: float(round(sum(v) / len(v), 14)) for code, v in cells.items()}
        for (at, date, company), cells in expected.items()}
