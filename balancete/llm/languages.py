"""Language identification by error-correcting output codes over byte n-grams."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.llm.text import text_bytes

#: Hashed trigram features of a text.
FEATURES = 1 << 13
#: With up to this many languages every two-way split of them is a code bit; with more, CODE_BITS random splits.
ALL_SPLITS_UP_TO = 6
CODE_BITS = 63
#: Documents whose score is below this are flagged as ambiguous.
AMBIGUOUS = 0.1
#: Letters in lower case, everything else in ASCII as a space; bytes of other characters stay.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def trigrams(text: str) -> np.ndarray:
    """Hashed byte trigrams of the folded text with a space at each end."""
    codes = np.frombuffer(b" " + text_bytes(text).translate(_FOLD) + b" ", np.uint8).astype(np.uint32)
    h = (codes[:-2] * np.uint32(0x1000193) ^ codes[1:-1]) * np.uint32(0x1000193) ^ codes[2:]
    h = h[(codes[:-2] != 32) | (codes[1:-1] != 32)] * np.uint32(0x9E3779B1)
    return (h >> np.uint32(32 - FEATURES.bit_length() + 1)).astype(np.int64)


def _profiles(docs: DataFrame) -> dict[str, np.ndarray]:
    """Mean trigram distribution of each ``lang`` over all rows: tasks add up their rows, then one sum per feature."""

    def add_up(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"], strict=True):
                if len(grams := trigrams(text)):
                    total = sums.setdefault(lang, np.zeros(FEATURES))
                    total += np.bincount(grams, minlength=FEATURES) / len(grams)
        for lang, total in sums.items():
            used = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "feature": used, "weight": total[used]})

    parts = docs.select("text", "lang").mapInPandas(add_up, "lang string, feature int, weight double")
    sums = parts.groupBy("lang", "feature").agg(F.sum("weight").alias("weight")).toPandas()
    out = {}
    for lang, rows in sums.groupby("lang"):
        profile = np.zeros(FEATURES)
        profile[rows["feature"]] = rows["weight"]
        out[lang] = profile / profile.sum()
    return out


def codewords(languages: int) -> np.ndarray:
    """One row of +1 and -1 per language; every column splits the languages in two."""
    if languages < 2:
        return np.ones((languages, 0), np.int8)
    if languages <= ALL_SPLITS_UP_TO:
        splits = np.arange(1, 2 ** (languages - 1))
    else:
        return np.random.default_rng(11).permuted(
            np.tile(np.where(np.arange(languages) % 2, 1, -1)[:, None], (1, CODE_BITS)), axis=0)
    return np.where(splits[None, :] >> np.arange(languages)[:, None] & 1, 1, -1)


def fit(docs: DataFrame) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Languages, their codewords and the weights of each bit's classifier, from all rows with ``text`` and ``lang``.

    A bit's classifier is a linear model on trigrams: the log-odds of each trigram between the languages on the two
    sides of the split, smoothed by a share of the overall distribution. Only one number per language and feature
    reaches the driver.
    """
    profiles = _profiles(docs.filter(F.col("text").isNotNull() & F.col("lang").isNotNull()))
    names = sorted(profiles)
    code = codewords(len(names))
    if not names:
        return names, code, np.zeros((FEATURES, 0))
    table = np.array([profiles[x] for x in names])
    smooth = 0.02 * table.mean(0) + 1e-7
    weights = [np.log((table[bit > 0].mean(0) + smooth) / (table[bit < 0].mean(0) + smooth)) for bit in code.T]
    return names, code, np.array(weights).reshape(-1, FEATURES).T.copy()


def decode(margins: np.ndarray, code: np.ndarray) -> tuple[int, float]:
    """The codeword of least loss, and how far the next one is: 0 for a tie, towards 1 for a clear case.

    Each bit adds the logistic loss of its margin, so a sure classifier counts more than an unsure one.
    """
    if len(code) == 1:
        return 0, 1.0
    loss = np.log1p(np.exp(-np.clip(2 * margins * code, -50, 50))).sum(1)
    first, second = np.argsort(loss, kind="stable")[:2]
    return int(first), float((loss[second] - loss[first]) / (loss[second] + loss[first] + 1e-12))


def language_of(text: str | Column, model: tuple[list[str], np.ndarray, np.ndarray]) -> Column:
    """Struct (lang, score, ambiguous) for each text; ``und`` and 0 if it is null, has no letter or nothing was learned."""
    names, code, weights = model

    def one(text: str | None) -> tuple[str, float, bool]:
        if not text or not names or not any(map(str.isalpha, text)) or not len(grams := trigrams(text)):
            return "und", 0.0, True
        counts = np.bincount(grams, minlength=FEATURES)
        best, score = decode(counts @ weights / len(grams), code)
        return names[best], score, score < AMBIGUOUS

    @F.pandas_udf("lang string, score double, ambiguous boolean")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([one(t) for t in texts], columns=["lang", "score", "ambiguous"])

    return predicted(text)


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them; the others are marked as held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = fit(docs.filter(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language_of("text", model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.ambiguous")
