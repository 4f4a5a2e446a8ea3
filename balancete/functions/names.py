"""Company-name normalisation and similarity, as built-in column expressions.

Normalising a name folds accents, lower-cases, turns every run of characters
outside ``a-z0-9`` into one blank and trims. The score of two normalised
names, from 0 to 100, is the greatest of:

* ``sim(a, b, 100)`` on the names,
* ``sim(ta, tb, 95)`` on their token strings (distinct words, sorted, joined
  by one blank),
* ``floor(90 * shared tokens / smaller token count)``,
* 90 when one name contains the other,

where ``sim(a, b, w) = floor(w * (m - levenshtein(a, b)) / m)`` and ``m`` is
the longer length. Everything runs inside whole-stage code generation.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


# The greatest score that each component can give: names, token strings, shared words and containment.
NAME_WEIGHT, TOKENS_WEIGHT, WORDS_WEIGHT = 100, 95, 90


def _accent_table() -> tuple[str, str]:
    """Characters whose canonical decomposition is one base letter plus marks.

    Built from the Unicode database by rule over the Latin blocks, so that
    translate() folds them the way decomposition and mark removal would.
    """
    src, dst = [], []
    for cp in list(range(0x00C0, 0x0250)) + list(range(0x1E00, 0x1F00)):
        ch = chr(cp)
        base = "".join(c for c in unicodedata.normalize("NFD", ch) if not unicodedata.combining(c))
        if base != ch and len(base) == 1:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


_ACCENTED, _BASES = _accent_table()


def normalise_name(c: Column) -> Column:
    folded = F.regexp_replace(F.translate(c, _ACCENTED, _BASES), r"\p{M}+", "")
    return F.trim(F.regexp_replace(F.lower(folded), "[^a-z0-9]+", " "))


def name_tokens(norm: Column) -> Column:
    """Distinct words of a normalised name, sorted."""
    return F.array_sort(F.array_distinct(F.split(norm, " ")))


def token_string(norm: Column) -> Column:
    return F.array_join(name_tokens(norm), " ")


def _sim(a: Column, b: Column, weight: int) -> Column:
    m = F.greatest(F.length(a), F.length(b))
    return F.floor(F.lit(weight) * (m - F.levenshtein(a, b)) / m)


def similarity(a_norm: Column, b_norm: Column) -> Column:
    """Score from 0 to 100 of two normalised names; null when either is null or empty."""
    ta, tb = name_tokens(a_norm), name_tokens(b_norm)
    shared = F.size(F.array_intersect(ta, tb))
    smaller = F.least(F.size(ta), F.size(tb))
    contains = F.when(F.contains(a_norm, b_norm) | F.contains(b_norm, a_norm), F.lit(WORDS_WEIGHT)).otherwise(F.lit(0))
    score = F.greatest(
        _sim(a_norm, b_norm, NAME_WEIGHT),
        _sim(F.array_join(ta, " "), F.array_join(tb, " "), TOKENS_WEIGHT),
        F.floor(F.lit(WORDS_WEIGHT) * shared / smaller),
        contains,
    )
    empty = a_norm.isNull() | b_norm.isNull() | (a_norm == F.lit("")) | (b_norm == F.lit(""))
    return F.when(~empty, score.cast("int"))


def name_score(a: Column, b: Column) -> Column:
    """Similarity of two raw names."""
    return similarity(normalise_name(a), normalise_name(b))


def trigrams(s: Column) -> Column:
    """All character trigrams of a string (empty for strings shorter than three)."""
    n = F.length(s) - 2
    return F.when(n > 0, F.transform(F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
                                     lambda i: F.substring(s, i, 3))).otherwise(F.array().cast("array<string>"))


def short_substrings(s: Column) -> Column:
    """All substrings of one and two characters."""
    n = F.length(s)
    ones = F.transform(F.sequence(F.lit(1), F.greatest(n, F.lit(1))), lambda i: F.substring(s, i, 1))
    twos = F.transform(F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))), lambda i: F.substring(s, i, 2))
    return F.when(n > 0, F.array_distinct(F.concat(ones, twos))).otherwise(F.array().cast("array<string>"))
