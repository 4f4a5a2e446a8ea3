"""Byte-pair encoding as a streaming transducer, and incremental decoding."""

from __future__ import annotations

import codecs
import json
import os
import re
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.llm.text import bound_batches

_LONGEST_CACHED = 64
_CACHED_WORDS = 300_000
#: Code points from here on stand for a word's last byte.
_LAST = 0x10000


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class Transducer:
    """Encode words by a ranked merge list, emitting each token as soon as no continuation can change it.

    A token sequence is the encoding of its text exactly if each pair of neighbours encodes to itself. So every prefix
    of a word has one last token, found from the tokens that end there and the last token of what is before. The token
    that covers the next symbol starts within the last ``lookahead`` symbols (the longest token's length); once the
    chains of last tokens from all those places agree, the tokens up to their meeting point are final and leave memory.
    """

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], suffix: str):
        coded = {}
        for token in vocabulary:
            bare = token.removesuffix(suffix)
            if len(token) == 1:
                coded[token] = token
            elif len(bare) == 1:
                coded[token] = chr(_LAST + ord(bare))
        self.ranks: dict[tuple[str, str], int] = {}
        # How each token came about: the rank of its merge and the two parts; single symbols have rank -1.
        self.made = {code: (-1, "", "") for code in coded.values()}
        for rank, (left, right) in enumerate(merges):
            pair = coded[left], coded[right]
            self.ranks.setdefault(pair, rank)
            coded.setdefault(left + right, "".join(pair))
            self.made.setdefault("".join(pair), (rank, *pair))
        self.ids = {code: vocabulary[token] for token, code in coded.items() if token in vocabulary}
        # For every beginning of a token, the length of the longest token that it starts with.
        self.covers = {"": 0}
        for code in self.ids:
            for i in range(1, len(code) + 1):
                self.covers[code[:i]] = i if code[:i] in self.ids else self.covers[code[:i - 1]]
        self.endings = {code[i:] for code in self.ids for i in range(len(code))}
        self.lookahead = max(map(len, self.ids))
        self.fits = lru_cache(1 << 18)(self._fits)

    def _fits(self, left: str, right: str) -> bool:
        """Whether the two tokens side by side encode to themselves.

        Merges are undone from the latest back. If the parts that touch at the border would have merged before the
        undone merge came, the border would not have lasted. Of equal merges the leftmost comes first.
        """
        ranks, made = self.ranks, self.made
        before = len(ranks) + 1
        while True:
            if ranks.get((left, right), before) < before:
                return False
            one, other = made[left], made[right]
            if one[0] > other[0]:
                before, left = one[0], one[2]
            elif other[0] >= 0:
                before, right = other[0] + 1, other[1]
            else:
                return True

    def encode(self, word: str) -> Iterator[int]:
        """Token ids of one word, given as symbols of which the last is marked as such."""
        if len(word) <= 2 * self.lookahead:
            yield from map(self.ids.__getitem__, self._short(word))
            return
        ids, endings, fits = self.ids, self.endings, self.fits
        last, done, check = [""], 0, 2 * self.lookahead
        for end in range(1, len(word) + 1):
            for start in range(end - 1, done - 1, -1):
                token = word[start:end]
                if token in ids:
                    if start == 0 or (last[start - done] and fits(last[start - done], token)):
                        last.append(token)
                        break
                elif token not in endings:
                    break
            if len(last) <= end - done:
                last.append("")
            if end - done >= check:
                settled = self._meeting(last, end, done)
                yield from self._trace(last, settled, done)
                last, done = last[settled - done:], settled
                check = max(2 * self.lookahead, 2 * (end - done))
        yield from self._trace(last, len(word), done)

    def _short(self, word: str) -> list[str]:
        """Tokens of a word that fits into the window: the longest next token first, backing up from dead ends.

        Neighbours that all fit are the one encoding of what they cover, so a place that failed once fails for good.
        """
        covers, fits, size = self.covers, self.fits, len(word)
        out: list[str] = []
        dead: set[int] = set()
        at, end, forward = 0, 0, True
        while at < size:
            if forward:
                while end < size and word[at:end + 1] in covers:
                    end += 1
            while end > at:
                end = at + covers[word[at:end]]
                token = word[at:end]
                if end not in dead and (not out or fits(out[-1], token)):
                    break
                end -= 1
            if end > at:
                out.append(token)
                at, forward = end, True
            else:
                dead.add(at)
                end = at - 1
                at -= len(out.pop())
                forward = False
        return out

    def _meeting(self, last: list[str], end: int, done: int) -> int:
        """The latest place that the chains from all possible starts of the next token run through."""
        live = {i for i in range(max(done, end - self.lookahead + 1), end + 1) if i == done or last[i - done]}
        while len(live) > 1:
            far = max(live)
            live.remove(far)
            live.add(max(done, far - len(last[far - done])))
        return live.pop()

    def _trace(self, last: list[str], end: int, start: int) -> list[int]:
        out, at = [], end
        while at > start:
            out.append(self.ids[last[at - start]])
            at -= len(last[at - start])
        return out[::-1]


class WordTokenizer(dict):
    """Encoder and decoder of a lower-casing byte-level tokeniser file with word ends, such as ``word_bpe_49k.json``.

    As a dictionary it holds the token ids of the words seen lately.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self.suffix = model["end_of_word_suffix"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.transducer = Transducer(model["vocab"], merges, self.suffix)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        steps = spec["pre_tokenizer"]["pretokenizers"]
        self._pieces = regex.compile(next(s["pattern"]["Regex"] for s in steps if s["type"] == "Split"))
        self._symbols = byte_characters()
        names = {i: t for t, i in model["vocab"].items()} | {i: t for t, i in self.special.items()}
        self._names = [f" {names.get(i, '')}".encode() for i in range(max(names) + 1)]
        codes = {c: b for b, c in self._symbols.items()}
        specials = set(self.special.values())
        self._bytes = [names.get(i, "").encode() if i in specials else bytes(
            codes[c] for c in names.get(i, "").removesuffix(self.suffix)) + b" " * names.get(i, "").endswith(self.suffix)
            for i in range(max(names) + 1)]

    def __missing__(self, piece: str) -> bytes:
        """Ids of one piece as 32-bit numbers; those of short pieces are kept, since words repeat."""
        raw = piece.encode("utf-8")
        symbols = raw.decode("latin-1").translate(self._symbols)
        ids = array("i", self.transducer.encode(symbols[:-1] + chr(_LAST + ord(symbols[-1])))).tobytes()
        if len(piece) <= _LONGEST_CACHED:
            if len(self) >= _CACHED_WORDS:
                self.clear()
            self[piece] = ids
        return ids

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of a text; null counts as empty."""
        found = []
        for part in self._special.split(text or ""):
            if part in self.special:
                found.append(array("i", [self.special[part]]).tobytes())
                continue
            # Lower-casing goes character by character, so a capital sigma never takes its word-final form.
            part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            found.append(b"".join(map(self.__getitem__, self._pieces.findall(part))))
        return np.frombuffer(b"".join(found), np.int32)

    def decode(self, ids: np.ndarray, names: bool = False, block: int = 1 << 16) -> str:
        """Text of the ids, or with ``names`` the tokens' names joined by spaces.

        Bytes pass through an incremental UTF-8 decoder block by block, so characters split between tokens come out
        whole and broken ones as replacement characters.
        """
        table = self._names if names else self._bytes
        state = codecs.getincrementaldecoder("utf-8")("replace")
        out = [state.decode(b"".join(map(table.__getitem__, ids[i: i + block].tolist()))) for i in range(0, len(ids), block)]
        text = "".join([*out, state.decode(b"", True)])
        return text[1:] if names else text.removesuffix(" ")


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def _path(tokenizer: str | None) -> str:
    return tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_ids(text: str | Column, tokenizer: str | None = None) -> Column:
    """Token ids of each text as array<int>; a null text counts as empty. By default of ``word_bpe_49k.json``."""
    path = _path(tokenizer)

    @F.pandas_udf("array<int>")
    def encoded(texts: pd.Series) -> pd.Series:
        encode = _tokenizer(path).encode
        return pd.Series([encode(t) for t in texts], dtype=object)

    # Spark would otherwise encode again for every use of the ids.
    return encoded.asNondeterministic()(text)


def token_text(ids: str | Column, tokenizer: str | None = None, names: bool = False) -> Column:
    """Text of each array of ids: lower-cased words and signs with single spaces, or the tokens' names; null for null."""
    path = _path(tokenizer)

    @F.pandas_udf("string")
    def decoded(arrays: pd.Series) -> pd.Series:
        decode = _tokenizer(path).decode
        return pd.Series([None if a is None else decode(a, names) for a in arrays], dtype=object)

    return decoded(ids)


def round_trip(text: str | Column, tokenizer: str | None = None, names: bool = False) -> Column:
    """Struct of ``ids``, as by ``token_ids``, and their ``decoded`` text, as by ``token_text``.

    Both come from one call, so a task keeps one tokeniser in memory and the ids don't travel to Python again.
    """
    path = _path(tokenizer)

    @F.pandas_udf("ids array<int>, decoded string")
    def both(texts: pd.Series) -> pd.DataFrame:
        model = _tokenizer(path)
        ids = [model.encode(t) for t in texts]
        return pd.DataFrame({"ids": pd.Series(ids, dtype=object),
                             "decoded": pd.Series([model.decode(i, names) for i in ids], dtype=object)})

    return both.asNondeterministic()(text)


def tokenized_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """The documents with ``token_ids`` and ``decoded_text``, the lower-cased text that the ids stand for."""
    coded = docs.withColumn("token_ids", round_trip("text", tokenizer))
    return coded.withColumns({"token_ids": F.col("token_ids.ids"), "decoded_text": F.col("token_ids.decoded")})


def token_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of tokens and digests of its token ids and of the decoded tokens."""
    bound_batches(spark)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", round_trip("text", names=True).alias("t"))
    return docs.select("doc_id", F.size("t.ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("t.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                       F.sha2("t.decoded", 256).alias("decoded_sha256"))
