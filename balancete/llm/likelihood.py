"""Score documents by a subword lattice and by smoothed word frequencies of a training part."""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.llm.text import text_bytes
from balancete.session import reliable_checkpoint

#: Stands for the end of a document in the table of words; no word is empty.
END = b""
#: Text bytes that are scored together; their distinct words fit in a task's memory many times over.
GROUP_BYTES = 16 << 20
#: Distinct words that a counting task holds before it passes them on.
_HELD_WORDS = 400_000
#: Training tokens that the rank prior weighs as much as.
PRIOR_TOKENS = 10_000
#: Expected counts are summed in whole parts of a token, so that their order doesn't matter.
_TOKEN = 1 << 20
_BYTES = [f"<0x{b:02X}>" for b in range(256)]
_LOG10 = math.log(10)


class Lattice:
    """Marginal probability of a word over all its segmentations into pieces of an existing vocabulary.

    Before it has learned, the scores of the vocabulary rank its pieces; rank r has a probability in proportion to
    1 / (r + 3), the usual shape of token frequencies. A character without a piece is spelled in bytes; these and the
    end start as rare as the rarest piece.
    """

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        ranked = {model.id_to_piece(i): -model.get_score(i) for i in range(size)
                  if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i)) and -model.get_score(i) < size}
        rarest = max(ranked.values()) + 3
        total = sum(1 / (r + 3) for r in ranked.values()) + 257 / rarest
        self._set({p: -math.log((r + 3) * total) for p, r in ranked.items()},
                  dict.fromkeys([*_BYTES, ""], -math.log(rarest * total)))

    def _set(self, pieces: dict[str, float], others: dict[str, float]) -> None:
        self.pieces, self._others = pieces, others
        self.bytes, self.end = [others[b] for b in _BYTES], others[""]
        #: Every beginning of a piece; pieces have their logarithm, which is below 0.
        self._known = dict.fromkeys((p[:n] for p in pieces for n in range(1, len(p))), None) | pieces

    def learned(self, counts: dict[str, int]) -> Lattice:
        """A lattice with the probabilities of ``expected_counts`` added up over a corpus, smoothed by those of this one."""
        total = sum(counts.values()) / _TOKEN + PRIOR_TOKENS
        new = object.__new__(Lattice)
        new._set(*({p: math.log((counts.get(p, 0) / _TOKEN + PRIOR_TOKENS * math.exp(log)) / total) for p, log in old.items()}
                   for old in (self.pieces, self._others)))
        return new

    def _spelled(self, character: str) -> float:
        return sum(self.bytes[b] for b in character.encode("utf-8"))

    def _forward(self, text: str) -> tuple[list[float], list[list[tuple[int, float]]]]:
        """Natural logarithm of the probability of every beginning of the text, and what ends at each position.

        The latter are pairs of a start and the logarithm of the piece (or spelled character) from there. From each start
        the text is followed only as far as some piece of the vocabulary begins like that.
        """
        follow, forward, ways, size = self._known.get, [0.0], [[] for _ in range(len(text) + 1)], len(text)
        for start in range(size):
            if start:
                forward.append(_log_sum(forward, ways[start]))
            end = start + 1
            while end <= size and (log := follow(text[start:end], 0)) != 0:
                if log is not None:
                    ways[end].append((start, log))
                end += 1
            if text[start] not in self.pieces:
                ways[start + 1].append((start, self._spelled(text[start])))
        if text:
            forward.append(_log_sum(forward, ways[-1]))
        return forward, ways

    def log_probability(self, word: bytes) -> float:
        """Natural logarithm of the word's probability by the forward recursion over end positions."""
        return self.end if word == END else self._forward("▁" + word.decode("utf-8"))[0][-1]

    def expected_counts(self, word: bytes, count: int, into: Counter) -> None:
        """Add how often each piece is expected in ``count`` occurrences of the word, in parts of a token.

        All occurrences start at the word's end and flow back to its start, dealt at each position among the pieces that
        end there by their share of its probability. Bytes count under their names, the end under the empty string.
        """
        if word == END:
            into[""] += count * _TOKEN
            return
        text = "▁" + word.decode("utf-8")
        forward, ways = self._forward(text)
        flow = [0.0] * len(text) + [float(count * _TOKEN)]
        for end in range(len(text), 0, -1):
            here, log_here = flow[end], forward[end]
            if here < 0.5:
                continue
            alone = len(ways[end]) == 1
            for start, log in ways[end]:
                share = here if alone else here * math.exp(forward[start] + log - log_here)
                flow[start] += share
                if share <= 0.5:  # rounds to nothing
                    continue
                piece = text[start:end]
                if piece in self.pieces:
                    into[piece] += round(share)
                else:
                    for b in piece.encode("utf-8"):
                        into[_BYTES[b]] += round(share)


def _log_sum(forward: list[float], ways: list[tuple[int, float]]) -> float:
    """Logarithm of the summed probability of all ways to a position."""
    if len(ways) == 1:
        return forward[ways[0][0]] + ways[0][1]
    if len(ways) == 2:
        (i, x), (j, y) = ways
        x, y = forward[i] + x, forward[j] + y
        return x + math.log1p(math.exp(y - x)) if x > y else y + math.log1p(math.exp(x - y))
    logs = [forward[start] + log for start, log in ways]
    best = max(logs)
    return best + math.log(sum([math.exp(x - best) for x in logs]))


@lru_cache(maxsize=2)
def _lattice(path: str) -> Lattice:
    return Lattice(path)


def _words(text: str | None) -> list[bytes]:
    return [*text_bytes(text).lower().split(), END]


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every word with its number in training documents, 0 included, added up over as much of the task as memory allows."""
    counts: Counter = Counter()
    for batch in batches:
        for text, training in zip(batch["text"], batch["training"], strict=True):
            words = _words(text)
            counts.update(words if training else dict.fromkeys(words, 0))
        if len(counts) > _HELD_WORDS:
            yield pd.DataFrame({"word": list(counts), "count": list(counts.values())})
            counts.clear()
    yield pd.DataFrame({"word": list(counts), "count": list(counts.values())})


def _group_words(group: pd.DataFrame) -> pd.DataFrame:
    found = {END}
    for text in group["text"]:
        found.update(_words(text))
    return pd.DataFrame({"part": group["part"].iloc[0], "word": list(found)})


def _score_group(docs: pd.DataFrame, words: pd.DataFrame) -> pd.DataFrame:
    place = {w: i for i, w in enumerate(words["word"])}
    count, lattice = words["count"].to_numpy(), words["lattice"].to_numpy()
    logs = np.log10(count + 1.0)
    out = []
    for doc_id, training, text in zip(docs["doc_id"], docs["training"], docs["text"], strict=True):
        at = np.fromiter(map(place.__getitem__, _words(text)), np.int64)
        out.append((doc_id, not training, len(at), int((count[at] > 0).sum()), float(logs[at].sum()), float(lattice[at].sum() / _LOG10)))
    return pd.DataFrame(out, columns=["doc_id", "held_out", "n_tokens", "n_known", "base", "score"]).astype({"doc_id": "Int64"})


def score_documents(docs: DataFrame, training: Column, model: str | None = None) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` for each row of ``docs``.

    Tokens are the words in ASCII lower case and one end. ``base_score`` is the log10 probability under add-one
    smoothed frequencies of the rows where ``training`` holds. ``score`` is the log10 probability under a subword
    lattice, which weights every segmentation of every word by piece probabilities learned from the same rows: one step
    of expectation maximisation from the vocabulary's ranks. Each distinct word is counted, learned from and scored once
    in the whole corpus; only one number per piece of the vocabulary reaches the driver. Documents are dealt into groups by hash, and each group fetches only its own words, so
    no task or driver holds the whole table of words. A null text is an end alone; an empty table gives an empty
    result. ``model`` is a sentencepiece file, by default ``piece_bpe_32k.model`` in TOKENIZER_DIR.
    """
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def count_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter = Counter()
        for batch in batches:
            for word, count in zip(batch["word"], batch["count"].tolist(), strict=True):
                _lattice(path).expected_counts(word, count, found)
        yield pd.DataFrame({"piece": list(found), "parts": list(found.values())}).astype({"piece": object, "parts": "int64"})

    def score_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lattice = _lattice(path).learned(pieces)
        for batch in batches:
            yield batch.assign(lattice=batch["word"].map(lattice.log_probability).astype(float))

    groups = max(1, math.ceil((docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / GROUP_BYTES))
    docs = docs.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("training"),
                       F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups)).cast("int").alias("part"))
    counted = docs.select("text", "training").mapInPandas(_count_words, "word binary, count long")
    counted = counted.groupBy("word").agg(F.sum("count").alias("count"))
    counted = reliable_checkpoint(counted)
    parts = counted.filter("count > 0").mapInPandas(count_pieces, "piece string, parts long")
    pieces = {r["piece"]: r["parts"] for r in parts.groupBy("piece").agg(F.sum("parts").alias("parts")).collect()}
    tokens, distinct = counted.agg(F.coalesce(F.sum("count"), F.lit(0)), F.sum(F.expr("if(count > 0, 1, 0)"))).first()
    used = docs.groupBy("part").applyInPandas(_group_words, "part int, word binary")
    heard = used.join(counted.mapInPandas(score_words, "word binary, count long, lattice double"), "word")
    scored = docs.groupBy("part").cogroup(heard.groupBy("part")).applyInPandas(
        _score_group, "doc_id long, held_out boolean, n_tokens long, n_known long, base double, score double")
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
                         (F.col("base") - F.col("n_tokens") * math.log10(tokens + (distinct or 0) + 1)).alias("base_score"), "score")


def likelihood_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every document, learned from six sevenths of them; the others are marked as held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return score_documents(docs, ~F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False)))
