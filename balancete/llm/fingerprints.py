"""Invertible sketches of documents' paragraphs, from which the differing paragraphs can be read back."""

from __future__ import annotations

import base64

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from balancete.llm.text import RangeHash, bound_batches, mix, text_bytes, word_bounds

#: A line is cut after every word whose hash is a multiple of this, so an edit changes few digests of a long line.
CUT = 8
SMALLEST = 4


def paragraph_digests(text: str | None) -> np.ndarray:
    """Distinct 48-bit digests of the text's paragraphs, each with a 16-bit checksum below it."""
    raw = text_bytes(text)
    starts, ends = word_bounds(raw)
    if not len(starts):
        return np.zeros(0, np.uint64)
    ranges = RangeHash(raw)
    lines = np.searchsorted(np.flatnonzero(np.frombuffer(raw, np.uint8) == 10), starts)
    cut = (ranges.of(starts, ends) % np.uint64(CUT) == 0)[:-1] | (lines[1:] != lines[:-1])
    first = np.concatenate([[0], np.flatnonzero(cut) + 1])
    last = np.concatenate([first[1:] - 1, [len(starts) - 1]])
    return np.unique(_checked(ranges.of(starts[first], ends[last]) >> np.uint64(16)))


def _checked(digests: np.ndarray) -> np.ndarray:
    return digests << np.uint64(16) | mix(digests + np.uint64(1)) >> np.uint64(48)


def _cells(values: np.ndarray, base: np.ndarray, width: np.ndarray) -> list[np.ndarray]:
    """The cell of each value in each of the three regions of its sketch."""
    return [base + j * width + (mix(values + np.uint64(j * 0x51ED27)).astype(np.int64) & (width - 1)) for j in range(3)]


def _filled(values: np.ndarray, owner: np.ndarray, widths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cells of many sketches in a row, and where each sketch begins."""
    base = np.concatenate([[0], np.cumsum(3 * widths)])
    cells = np.zeros(base[-1], np.uint64)
    for at in _cells(values, base[owner], widths[owner]):
        np.bitwise_xor.at(cells, at, values)
    return cells, base


def peel(cells: np.ndarray, base: np.ndarray, widths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Read back what many sketches hold: values, their sketches, and which sketches came out whole.

    A cell with a single value shows it by its checksum. The value leaves its other cells too, which frees more cells,
    until a sketch is empty or stuck.
    """
    cells = cells.copy()
    owner_of = np.repeat(np.arange(len(widths)), 3 * widths)
    values, owners = [], []
    look = np.flatnonzero(cells)
    for _ in range(500):
        held = cells[look]
        single = (held != 0) & (_checked(held >> np.uint64(16)) == held)
        at, held = look[single], held[single]
        if not len(at):
            break
        owner = owner_of[at]
        places = _cells(held, base[owner], widths[owner])
        first = np.select([cells[p] == held for p in places], places, -1)
        new = first == at
        held, owner = held[new], owner[new]
        if not len(held):
            break
        values.append(held)
        owners.append(owner)
        look = np.unique(np.concatenate([p[new] for p in places]))
        for p in places:
            np.bitwise_xor.at(cells, p[new], held)
    stuck = np.zeros(len(widths), bool)
    stuck[owner_of[np.flatnonzero(cells)]] = True
    empty = [np.zeros(0, np.uint64)]
    return np.concatenate(values or empty), np.concatenate(owners or [np.zeros(0, np.int64)]), ~stuck


def sketches(texts: pd.Series) -> list[str]:
    """Fingerprints: the number of paragraphs, a colon and the cells in base 64.

    A sketch has about one and a half cells for each paragraph and is built again at twice the size until it can be
    read back in full, so equal texts always have equal fingerprints.
    """
    digests = [paragraph_digests(t) for t in texts]
    counts = np.array([len(d) for d in digests], np.int64)
    widths = np.array([max(SMALLEST, 1 << int(n // 2 + 1).bit_length()) for n in counts], np.int64)
    out: list[str] = [""] * len(digests)
    todo = np.arange(len(digests))
    while len(todo):
        owner = np.repeat(np.arange(len(todo)), counts[todo])
        values = np.concatenate([digests[i] for i in todo])
        cells, base = _filled(values, owner, widths[todo])
        whole = peel(cells, base, widths[todo])[2]
        for k in np.flatnonzero(whole):
            out[todo[k]] = f"{counts[todo[k]]}:" + base64.b64encode(cells[base[k]: base[k + 1]].tobytes()).decode()
        todo = todo[~whole]
        widths[todo] *= 2
    return out


def _read(print_: str) -> tuple[int, np.ndarray]:
    count, cells = print_.split(":")
    return int(count), np.frombuffer(base64.b64decode(cells), np.uint64).reshape(3, -1)


def differing(left: pd.Series, right: pd.Series) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Paragraph counts of both sides and the digests that only one side has, for each pair of fingerprints.

    The larger sketch is folded to the smaller one's size and the two are subtracted; a small difference peels out at
    once. If that fails, the full sketches are read back and compared.
    """
    a, b = [_read(x) for x in left], [_read(x) for x in right]
    widths = np.array([min(x[1].shape[1], y[1].shape[1]) for x, y in zip(a, b)], np.int64)
    fold = lambda cells, w: np.bitwise_xor.reduce(cells.reshape(3, -1, w), axis=1)
    cells = np.concatenate([(fold(x[1], w) ^ fold(y[1], w)).ravel() for x, y, w in zip(a, b, widths)] or [np.zeros(0, np.uint64)])
    values, owner, whole = peel(cells, np.concatenate([[0], np.cumsum(3 * widths)]), widths)
    order = np.argsort(owner, kind="stable")
    found = np.split(values[order], np.searchsorted(owner[order], np.arange(1, len(a)))) if len(a) else []
    if len(hard := np.flatnonzero(~whole)):
        sides = []
        for side in (a, b):
            full = [side[i][1] for i in hard]
            w = np.array([x.shape[1] for x in full], np.int64)
            v, o, _ = peel(np.concatenate([x.ravel() for x in full]), np.concatenate([[0], np.cumsum(3 * w)]), w)
            s = np.argsort(o, kind="stable")
            sides.append(np.split(v[s], np.searchsorted(o[s], np.arange(1, len(full)))))
        for i, x, y in zip(hard, *sides):
            found[i] = np.setxor1d(x, y)
    return np.array([x[0] for x in a]), np.array([x[0] for x in b]), found


def _likenesses(left: pd.Series, right: pd.Series) -> pd.Series:
    n, m, found = differing(left, right)
    d = np.array([len(x) for x in found])
    return pd.Series(np.where(n + m == 0, 1.0, (n + m - d) / np.maximum(n + m + d, 1)))


def fingerprint(text: str | Column) -> Column:
    """Fingerprint of each text; a null text counts as empty."""

    @F.pandas_udf("string")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series(sketches(texts), dtype=object)

    # Spark would otherwise build the sketches again for every use of a fingerprint.
    return prints.asNondeterministic()(text)


def likeness(left: str | Column, right: str | Column) -> Column:
    """Share of all paragraphs of two fingerprints that both have: 1 for equal sets, two empty ones included."""

    @F.pandas_udf("double")
    def shares(left: pd.Series, right: pd.Series) -> pd.Series:
        return _likenesses(left, right)

    return shares(left, right)


def with_next_text(docs: DataFrame) -> DataFrame:
    """Add ``next_text``: the text of the next row by descending ``doc_id`` (null last; ties by text), after the last the first.

    Rows are cut into ranges of ``doc_id`` at approximate quantiles. The first row of each range is also sent to the
    range before it, so each range finds its rows' successors alone and texts move once.
    """
    ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)], 10 * ranges)).first()[0] or []
    cuts = F.array(*[F.lit(c).cast("long") for c in sorted(set(cuts))]) if cuts else F.array().cast("array<long>")
    docs = docs.withColumn("_range", F.when(F.col("doc_id").isNull(), -1).otherwise(
        F.size(F.filter(cuts, lambda c: c < F.col("doc_id")))))
    heads = sorted(docs.groupBy("_range").agg(F.max("doc_id").alias("top")).collect(), reverse=True)
    places = range(-1, max((h["_range"] for h in heads), default=-1) + 1)
    top = {h["_range"]: h["top"] for h in heads}
    before = {h["_range"]: heads[i - 1]["_range"] for i, h in enumerate(heads)}
    at = F.col("_range") + 1
    first = F.col("doc_id").eqNullSafe(F.get(F.array(*[F.lit(top.get(p)).cast("long") for p in places]), at))
    lend = F.when(first, F.get(F.array(*[F.lit(before.get(p)).cast("int") for p in places]), at))
    own = F.struct(F.col("_range").alias("range"), F.lit(False).alias("lent"))
    copies = F.when(lend.isNull(), F.array(own)).otherwise(F.array(own, F.struct(lend.alias("range"), F.lit(True).alias("lent"))))
    rows = docs.withColumn("_at", F.explode(copies))
    order = Window.partitionBy("_at.range").orderBy("_at.lent", F.col("doc_id").desc_nulls_last(), "text")
    return rows.withColumn("next_text", F.lead("text").over(order)).filter(~F.col("_at.lent")).drop("_at", "_range")


def fingerprint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint beside that of an edited copy, and how alike it is to the copy and to the next text.

    The copy's last third is replaced by the beginning of the next document.
    """
    bound_batches(spark)
    docs = with_next_text(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    text, after = F.coalesce("text", F.lit("")), F.coalesce("next_text", F.lit(""))
    third = F.floor(F.length(text) / 3).cast("int")
    docs = docs.select("doc_id", text.alias("text"), after.alias("after"), F.length(text).cast("long").alias("n_chars"),
                       F.concat(F.substring(text, F.lit(1), F.length(text) - third), F.substring(after, F.lit(1), third)).alias("edited"))
    prints = docs.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                         fingerprint("text").alias("fingerprint"), fingerprint("edited").alias("edited_fingerprint"),
                         fingerprint("after").alias("_next"))
    return prints.withColumns({"near_edited": likeness("fingerprint", "edited_fingerprint"),
                               "near_next": likeness("fingerprint", "_next")}).drop("_next")
