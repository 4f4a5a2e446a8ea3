"""Find secrets: known credential patterns, and random strings by their low tokeniser efficiency."""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")
SPANS = "array<struct<start:int,rank:int,end:int>>"

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.ASCII | re.IGNORECASE)
_ASSIGN_HINT = re.compile("passw|secret|token|api", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: Strings long enough to judge; shorter ones have too few tokens for a stable ratio.
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
_UUID = re.compile(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")
_DIGEST = re.compile(r"[0-9a-fA-F]+")
#: Hex lengths of MD5, SHA-1, SHA-224, SHA-256, SHA-384 and SHA-512.
DIGEST_LENGTHS = frozenset({32, 40, 56, 64, 96, 128})
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def _encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as ranks:
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks)}
    return tiktoken.Encoding("secrets", pat_str=_SPLIT, mergeable_ranks=table, special_tokens={})


def _is_known(value: str) -> bool:
    """Digests and identifiers that are random by design but no secrets."""
    return bool(len(value) in DIGEST_LENGTHS and _DIGEST.fullmatch(value) or _UUID.fullmatch(value))


def secret_spans(text: str | None, vocabulary: str, max_efficiency: float) -> list[tuple[int, int, int]]:
    """(start, kind's rank, end) of each secret in code points, in order of start and kind."""
    text = text or ""
    found = []
    if _ASSIGN_HINT.search(text):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    for m in _CANDIDATE.finditer(text):
        if not _is_known(m[0]) and len(m[0]) < max_efficiency * len(_encoding(vocabulary).encode_ordinary(m[0])):
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def secrets_in(text: str | Column, vocabulary: str | None = None, max_efficiency: float = 1.75) -> Column:
    """Spans of secrets in each text, as an array of (start, rank of the kind in ``KINDS``, end), empty for null.

    Besides the patterns, a run of 20 or more letters, digits and ``+/_=-`` is a random string if it has fewer than
    ``max_efficiency`` characters per token of the byte-pair ``vocabulary`` (a rank file): prose and names compress
    into longer tokens. Plain digests and UUIDs are not reported as random strings. ``vocabulary`` defaults to
    ``byte_bpe_50k.tiktoken`` in the folder TOKENIZER_DIR.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"start": s, "rank": k, "end": e} for s, k, e in secret_spans(t, path, max_efficiency)]
                          for t in texts], dtype=object)

    return spans(text)


def redact_secrets(docs: DataFrame, vocabulary: str | None = None, mark: str = "[secret]") -> DataFrame:
    """The documents with every secret in ``text`` replaced by ``mark``; overlapping spans become one mark."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    def clean(text: str | None) -> str | None:
        out, at = [], 0
        for start, _, end in secret_spans(text, path, 1.75):
            if start >= at:
                out += [text[at:start], mark]
            at = max(at, end)
        return "".join([*out, text[at:]]) if out else text

    @F.pandas_udf("string")
    def redacted(texts: pd.Series) -> pd.Series:
        return texts.map(clean, na_action="ignore")

    return docs.withColumn("text", redacted("text"))


def _listed(spans: Column) -> Column:
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(
        ":", F.element_at(kinds, x["rank"] + 1), x["start"].cast("string"), x["end"].cast("string"))), ",")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's count of secrets by pattern, a digest of the pattern matches, and all spans as text."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", secrets_in("text").alias("found"))
    count = lambda rank: F.size(F.filter("found", lambda x: x["rank"] == rank)).cast("long")
    base = F.filter("found", lambda x: x["rank"] < 3)
    return docs.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                       F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))
