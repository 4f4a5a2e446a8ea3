"""Compare a Spark result with DuckDB SQL over the same stored tables.

Rows are compared as multisets after normalising values: amounts to nine
significant digits, timestamps to naive UTC, maps to sorted items.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = ["filing_lines", "filing_archives", "filer_registry", "issuer_pages", "index_pages",
          "profile_pages", "listing_pages", "ingest_ledger", "sector_sheets"]

SQL_DIR = Path(__file__).resolve().parents[1] / "balancete"


def sql_for(name: str) -> str:
    matches = list(SQL_DIR.rglob(f"{name}.sql"))
    assert len(matches) == 1, f"expected one {name}.sql, found {matches}"
    return matches[0].read_text()


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(data_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "NaN"
        return float(f"{f:.9g}")
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(sorted((norm(k), norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(spark_df, data_dir: str, sql: str, ordered: bool = False) -> int:
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(data_dir, sql)
    assert [c.lower() for c in s_cols] == [c.lower() for c in d_cols], (s_cols, d_cols)
    s_norm = [tuple(norm(v) for v in r) for r in s_rows]
    d_norm = [tuple(norm(v) for v in r) for r in d_rows]
    if ordered:
        assert s_norm == d_norm
    else:
        s_count, d_count = Counter(s_norm), Counter(d_norm)
        only_s = list((s_count - d_count).elements())[:5]
        only_d = list((d_count - s_count).elements())[:5]
        assert not only_s and not only_d, f"spark-only {only_s}\nduckdb-only {only_d}"
    return len(s_rows)
