"""Small landed-archive tables built in the tests, and a plain-Python loader to check against.

Every archive, company and amount here is made up for the tests.
"""

from __future__ import annotations

import csv
import datetime as dt
import decimal
import io
import re
import zipfile
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

HEADER = ["CNPJ_CIA", "DT_REFER", "VERSAO", "DENOM_CIA", "CD_CVM", "GRUPO_DFP", "MOEDA", "ESCALA_MOEDA",
          "ORDEM_EXERC", "DT_FIM_EXERC", "CD_CONTA", "DS_CONTA", "VL_CONTA"]


def csv_bytes(header: list[str], rows: list[list[str]]) -> bytes:
    """Latin-1, ';'-separated, CRLF text with '"' quoting where needed."""
    out = io.StringIO(newline="")
    writer = csv.writer(out, delimiter=";", quotechar='"', lineterminator="\r\n")
    writer.writerow(header)
    writer.writerows(rows)
    return out.getvalue().encode("latin-1")


def zip_bytes(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for name, data in members.items():
            z.writestr(name, data)
    return buf.getvalue()


def line(cd_cvm: int, name: str, code: str, label: str, amount: str, date: str = "2019-03-31",
         order: str = "ÚLTIMO") -> dict[str, str]:
    return {"CNPJ_CIA": f"00.000.{cd_cvm:03d}/0001-00", "DT_REFER": date, "VERSAO": "1", "DENOM_CIA": name,
            "CD_CVM": str(cd_cvm), "GRUPO_DFP": "DF Consolidado", "MOEDA": "REAL", "ESCALA_MOEDA": "MIL",
            "ORDEM_EXERC": order, "DT_FIM_EXERC": date, "CD_CONTA": code, "DS_CONTA": label, "VL_CONTA": amount}


def member(header: list[str], lines: list[dict[str, str]]) -> bytes:
    return csv_bytes(header, [[ln.get(h, "") for h in header] for ln in lines])


def archive_rows() -> list[list[dict]]:
    """Three files of archive rows, in landing order, covering the dirty cases."""
    t = dt.datetime
    p1, p2, p3 = ("file:/landing/itr/2019/itr_2019t1.zip", "file:/landing/itr/2019/itr_2019t2.zip",
                  "file:/landing/itr/2019/itr_2019t3.zip")
    reordered = ["DT_REFER", "CNPJ_CIA", "DENOM_CIA", "VERSAO", "CD_CVM", "GRUPO_DFP", "ST_CONTA_FIXA",
                 "ESCALA_MOEDA", "ORDEM_EXERC", "DT_FIM_EXERC", "CD_CONTA", "DS_CONTA", "VL_CONTA"]
    p1_v2 = zip_bytes({
        "bpa_cia_aberta_con_2019t1.csv": member(HEADER, [
            line(10, 'EMPRESA "ALFA" S.A.', "1", "Ativo Total", "1000.5"),
            line(10, 'EMPRESA "ALFA" S.A.', "1", "Ativo Total", "1000.5"),
            line(10, 'EMPRESA "ALFA" S.A.', "1.01", "Ativo Circulante", ""),
            line(10, 'EMPRESA "ALFA" S.A.', "1.02", "Ativo Não Circulante", "n/d"),
            line(10, 'EMPRESA "ALFA" S.A.', "3.10", "Resultado", "-12.25", order="PENÚLTIMO"),
            line(11, "BETA ÇÃO", "1", "Ativo Total", "77", date="31/03/2019"),
        ]),
        "bpp_cia_aberta_ind_2019t1.csv": member(reordered, [
            line(10, 'EMPRESA "ALFA" S.A.', "2", "Passivo Total", "1000.5") | {"ST_CONTA_FIXA": "S"},
            line(12, "GAMA", "2.01", "Passivo Circulante", "3e2"),
        ]),
        "dre_cia_aberta_con_2019t1.csv": csv_bytes(HEADER, []),
        "LEIAME.txt": b"leia-me",
        "../fora_da_pasta.csv": member(HEADER, [line(99, "FORA", "1", "Ativo Total", "1")]),
    })
    p1_v1 = zip_bytes({"bpa_cia_aberta_con_2019t1.csv": member(HEADER, [line(10, "ANTIGA", "1", "Ativo", "1")])})
    p2_good = zip_bytes({"dre_cia_aberta_con_2019t2.csv": csv_bytes(HEADER, [
        [line(13, "DELTA", "3.01", "Receita", "5")[h] for h in HEADER],
        ["só", "dois"],
    ])})
    # deliberately truncated, made up for the test: not readable as zip
    p2_corrupt = p2_good[: len(p2_good) // 2]
    p3_only = zip_bytes({"dfc_md_cia_aberta_con_2019t3.csv": member(HEADER, [
        line(14, "EPSILON", "6.01", "Caixa", "123456789012345678.0123456789", date="2019-09-30"),
        line(14, "EPSILON", "6.02", "Caixa", "9" * 19, date="2019-09-30"),
    ]), "bpa_cia_aberta_con_2019t3.csv": member(HEADER, [line(14, "EPSILON", "1", "Ativo", "10", date="2019-09-30")])})

    def row(path, when, content):
        return {"path": path, "modificationTime": when, "length": len(content), "content": content}

    return [
        [row(p1, t(2019, 5, 1), p1_v2), row(p3, t(2019, 10, 1), p3_only)],
        [row(p1, t(2019, 4, 1), p1_v1), row(p2, t(2019, 9, 1), p2_corrupt)],
        [row(p1, t(2019, 5, 1), p1_v2), row(p2, t(2019, 8, 1), p2_good)],
    ]


ARCHIVE_SCHEMA = pa.schema([("path", pa.string()), ("modificationTime", pa.timestamp("us", tz="UTC")),
                            ("length", pa.int64()), ("content", pa.binary())])


def write_files(folder: Path, files: list[list[dict]], first: int = 0) -> list[Path]:
    """Write each list of rows as one Parquet file of archive rows; return the paths in order."""
    folder.mkdir(parents=True, exist_ok=True)
    out = []
    for i, rows in enumerate(files, start=first):
        rows = [r | {"modificationTime": r["modificationTime"].replace(tzinfo=dt.timezone.utc)} for r in rows]
        path = folder / f"archives_{i:03d}.parquet"
        pq.write_table(pa.Table.from_pylist(rows, schema=ARCHIVE_SCHEMA), path)
        out.append(path)
    return out


_DATE = re.compile(r"^\d{4}-\d{2}-\d{2}$")
_INT = re.compile(r"^\s*[+-]?\d+\s*$")
_NUMBER = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")


def _date(v):
    if not _DATE.match(v):
        raise ValueError(v)
    return dt.date.fromisoformat(v)


def _bigint(v):
    if not _INT.match(v):
        raise ValueError(v)
    n = int(v)
    if not -(2 ** 63) <= n < 2 ** 63:
        raise ValueError(v)
    return n


def _amount(v):
    if not _NUMBER.match(v):
        raise ValueError(v)
    d = decimal.Decimal(v.strip())
    if not d.is_finite():
        raise ValueError(v)
    q = d.quantize(decimal.Decimal("1e-10"), rounding=decimal.ROUND_HALF_UP)
    if abs(q) >= decimal.Decimal(10) ** 18:
        raise ValueError(v)
    return q


READERS = {"DT_REFER": _date, "DT_FIM_EXERC": _date, "VERSAO": _bigint, "CD_CVM": _bigint, "VL_CONTA": _amount}
LOAD = ["CNPJ_CIA", "DT_REFER", "VERSAO", "DENOM_CIA", "CD_CVM", "ORDEM_EXERC", "DT_FIM_EXERC",
        "CD_CONTA", "DS_CONTA", "VL_CONTA"]


def brute_force_load(files: list[list[dict]]) -> tuple[list[tuple], int]:
    """(loaded rows, quarantined count) by the loading rules, one archive at a time."""
    latest: dict[str, tuple] = {}
    for rows in files:
        for r in rows:
            if r["path"] not in latest or r["modificationTime"] > latest[r["path"]][0]:
                latest[r["path"]] = (r["modificationTime"], r["content"])
    loaded, bad = [], 0
    for path, (_, content) in latest.items():
        try:
            z = zipfile.ZipFile(io.BytesIO(content))
        except zipfile.BadZipFile:
            continue
        for info in z.infolist():
            name = info.filename
            if not name.endswith(".csv") or name.startswith("/") or ".." in re.split(r"[/\\]", name):
                continue
            rows = list(csv.reader(io.StringIO(z.read(info).decode("latin-1"), newline=""), delimiter=";"))
            if not rows:
                continue
            header = rows[0]
            for raw in rows[1:]:
                if not raw:
                    continue
                if len(raw) != len(header):
                    bad += 1
                    continue
                fields = {h: (v if v != "" else None) for h, v in zip(header, raw)}
                try:
                    typed = [READERS[c](fields[c]) if c in READERS and fields.get(c) is not None
                             else fields.get(c) for c in LOAD]
                except (ValueError, decimal.InvalidOperation):
                    bad += 1
                    continue
                loaded.append((path, name, name.split("_cia_aberta")[0], *typed))
    return loaded, bad
