"""Quality rules from tokeniser fertility: how well a public vocabulary covers a text."""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.llm.text import text_bytes

#: Accepted ranges by script: least and most characters per token, largest share of byte-fallback tokens, least
#: entropy of the text's tokens in bits, and largest share of sign tokens. Scripts outside Latin have fewer pieces of
#: their own in the vocabulary.
#: Entropy and signs of Latin texts were fitted on 1,832 labelled documents in German, English, French and Spanish: each
#: limit lies between the clean texts (entropy from 4.93, signs up to 0.028) and the junk (entropy from 4.09, signs from
#: 0.051 where there are any). The clean ones have 1.30 characters per token or more. No text in another script was
#: labelled, so only the limit on signs, which are the same in all scripts, is taken over there.
BANDS = {
    "latin": (1.2, 6.5, 0.10, 4.5, 0.04),
    "other": (0.3, 6.5, 0.80, 3.0, 0.04),
}
#: Texts below this many tokens say too little about their distribution to be judged by entropy.
MIN_ENTROPY_TOKENS = 64
REPORT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, script string, "
          "chars_per_token double, byte_share double, token_entropy double, n_tokens long, sign_share double")
_SYMBOLS = "#*$%&|<>"
#: Signs that belong to sentences; tokens with one of them don't count as sign tokens.
_SENTENCE_MARKS = frozenset(".,;:!?'\"()-–—…“”‘’«»¿¡、。，．！？：；・।॥؟،؛「」『』（）")
_SPACE = " \t\n\v\f\r"
#: Texts are tokenised together until they have this many characters: enough for words to recur, yet soon let go again.
_BLOCK_CHARS = 1_000_000


@lru_cache(maxsize=2)
def _pieces(path: str) -> tuple[sentencepiece.SentencePieceProcessor, np.ndarray, np.ndarray]:
    """The tokeniser, which of its pieces stand for single bytes, and which are signs."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    return (model, np.array([model.is_byte(i) for i in ids]),
            np.array([not (model.is_byte(i) or model.is_control(i)) and _is_sign(model.id_to_piece(i)) for i in ids]))


def _is_sign(piece: str) -> bool:
    """Whether the piece is made of punctuation and symbols alone, none of them a mark that sentences need."""
    signs = piece.replace("▁", "")
    return bool(signs) and _SENTENCE_MARKS.isdisjoint(signs) and all(unicodedata.category(c)[0] in "PS" for c in signs)


def _tokenised(words: Iterable[bytes], path: str) -> tuple[np.ndarray, np.ndarray]:
    """The piece ids of all words in a row, and how many each word has; each is tokenised by itself."""
    pieces = _pieces(path)[0].encode([w.decode("utf-8") for w in words], num_threads=1)
    lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
    return np.fromiter(chain.from_iterable(pieces), np.int32, lengths.sum()), lengths


def _word_pieces(texts: list[list[bytes]], path: str) -> Iterator[np.ndarray]:
    """For each text, given as its words, their piece ids in order; a word is tokenised once for all texts."""
    ends = np.cumsum([len(words) for words in texts])
    codes, distinct = pd.factorize(np.fromiter(chain.from_iterable(texts), object, ends[-1]))
    ids, lengths = _tokenised(distinct, path)
    starts = np.cumsum(lengths) - lengths
    for words in np.split(codes, ends[:-1]):
        n = lengths[words]
        yield ids[np.repeat(starts[words] - np.cumsum(n) + n, n) + np.arange(n.sum())]


def repeated_window_words(words: list[bytes], width: int = 5) -> int:
    """Words inside any run of ``width`` words that occurs twice or more in the text, the first one included."""
    n = len(words) - width + 1
    if n < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    runs = np.zeros(n, np.uint64)
    for i in range(width):
        runs = (runs ^ codes[i: i + n]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(29)
    order = np.argsort(runs, kind="stable")
    same = runs[order][1:] == runs[order][:-1]
    repeated = np.zeros(n, bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:n] += repeated
    edges[width: width + n] -= repeated
    return int((np.cumsum(edges) > 0).sum())


def _duplicate_lines(text: str) -> int:
    lines = text.split("\n")
    if len(lines) == len(set(lines)):
        return 0
    full = [x for x in lines if x.strip(_SPACE)]
    return len(full) - len(set(full))


def _blocks(texts: Iterable[str | None]) -> Iterator[list[str | None]]:
    """Neighbouring texts, cut after the one that brings a block to ``_BLOCK_CHARS``."""
    block, size = [], 0
    for text in texts:
        block.append(text)
        size += len(text or "")
        if size >= _BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def measure(texts: Iterable[str | None], path: str) -> Iterator[tuple]:
    """The figures of ``REPORT`` for each text."""
    for block in _blocks(texts):
        words = [text_bytes(text).split() for text in block]
        for text, own, ids in zip(block, words, _word_pieces(words, path), strict=True):
            yield _figures(text or "", own, ids, path)


def _figures(text: str, words: list[bytes], ids: np.ndarray, path: str) -> tuple:
    spaces = sum(map(text.count, _SPACE))
    word_chars = len(text) - spaces
    counts = (len(words), word_chars, sum(map(text.count, _SYMBOLS)), _duplicate_lines(text), repeated_window_words(words))
    if not words:
        return (*counts, "latin", None, None, None, 0, None)
    _, is_byte, is_sign = _pieces(path)
    share = np.unique(ids, return_counts=True)[1] / len(ids)
    ascii_or_latin = len(text_bytes(text)) - word_chars < 0.6 * len(text) + spaces
    return (*counts, "latin" if ascii_or_latin else "other", word_chars / len(ids), float(is_byte[ids].mean()),
            float(-(share * np.log2(share)).sum()), len(ids), float(is_sign[ids].mean()))


def quality_figures(text: str | Column, model: str | None = None) -> Column:
    """The struct ``REPORT`` for each text: word, symbol and repetition counts and the tokeniser's figures.

    ``model`` is a sentencepiece file with byte fallback, by default ``piece_bpe_32k.model`` in TOKENIZER_DIR. A null
    text counts as empty; texts without words have null tokeniser figures.
    """
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    @F.pandas_udf(REPORT)
    def figures(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(list(measure(texts, path)), columns=[c.split()[0] for c in REPORT.split(", ")])

    return figures(text)


def base_failed(figures: Column) -> Column:
    """Under ten words, or over a fifth of the words in repeated five-word runs."""
    return (figures["n_words"] < 10) | (100 * figures["n_repeat_words"] > 20 * figures["n_words"])


def within_bands(figures: Column, bands: dict[str, tuple[float, float, float, float, float]] | None = None) -> Column:
    """Whether the tokeniser's figures lie in the accepted ranges of the text's script."""
    kept = F.lit(False)
    for script, (low, high, most_bytes, least_entropy, most_signs) in (bands or BANDS).items():
        kept = kept | ((figures["script"] == script) & figures["chars_per_token"].between(low, high)
                       & (figures["byte_share"] <= most_bytes) & (figures["sign_share"] <= most_signs)
                       & ((figures["n_tokens"] < MIN_ENTROPY_TOKENS) | (figures["token_entropy"] >= least_entropy)))
    return F.coalesce(kept, F.lit(False))


def good_documents(docs: DataFrame, model: str | None = None) -> DataFrame:
    """The documents that pass all rules, with their own columns."""
    judged = docs.withColumn("_figures", quality_figures("text", model))
    return judged.filter(~base_failed(F.col("_figures")) & within_bands(F.col("_figures"))).drop("_figures")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's counts, tokeniser figures and verdict."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", quality_figures("text").alias("f"))
    f = F.col("f")
    return docs.select(
        "doc_id", "f.n_words", "f.word_chars", "f.n_symbols", "f.n_dup_lines", "f.n_repeat_words",
        base_failed(f).alias("base_failed"), (~base_failed(f) & within_bands(f)).alias("kept"),
        "f.chars_per_token", "f.byte_share", "f.token_entropy", "f.n_tokens", "f.script", "f.sign_share")
