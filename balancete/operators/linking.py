"""Linking index stocks to registered issuers by fuzzy name matching.

``best_matches`` finds each name's best candidate without comparing all pairs, and without scoring every pair of names
that share a common word:

1. The shortest candidate that holds a word or trigram stands for all that do. A name is scored against those that stand
   for its own parts, which gives it a score to reach.
2. Only candidates that can still reach that score are looked up, by the rarest parts that they must share with the name.
   Which parts these are follows from the score's components:

   * edit distance: the score allows at most ``d`` edits. One edit breaks at most one of several trigrams that don't
     overlap, so one of any ``d + 1`` such trigrams of the name is in the candidate. The same holds for token strings.
   * shared words: if ``t`` of the ``k`` words of the name with fewer words are shared, one of its ``k - t + 1`` rarest
     words is.
   * containment: the longer name holds the rarest trigram of the shorter one, or all of a name of one or two characters.

A name that is too short or too badly matched to have ``d + 1`` such trigrams may share no part with its best candidate.
With ``exact=True`` it is compared with all candidates whose length allows the score, so the result is always the true
best. With ``exact=False`` it is compared with those that share a trigram, and may get a weaker candidate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balancete.functions.names import (
    NAME_WEIGHT,
    TOKENS_WEIGHT,
    WORDS_WEIGHT,
    name_tokens,
    normalise_name,
    short_substrings,
    similarity,
    token_string,
    trigrams,
)

_KEYS = "array<struct<key:string,reach:int>>"


def _normalised(df: DataFrame, col: str, alias: str) -> DataFrame:
    named = df.select(F.col(col).alias(alias)).filter(F.col(alias).isNotNull()).distinct()
    return named.withColumn(alias + "_norm", normalise_name(F.col(alias))).filter(F.col(alias + "_norm") != "")


def _parts(norm: Column) -> Column:
    """Trigrams of a name and of its token string, and its words, each with its position."""
    kinds = {"name": trigrams(norm), "tokens": trigrams(token_string(norm)), "word": name_tokens(norm)}

    def labelled(kind: str, parts: Column) -> Column:
        return F.transform(parts, lambda part, i: F.struct(
            F.lit(kind).alias("kind"), i.alias("pos"), part.alias("part")))

    return F.concat(*(labelled(kind, parts) for kind, parts in kinds.items()))


def _ranked(norms: DataFrame, norm: str, holders: DataFrame) -> DataFrame:
    """One row per normalised name: its parts by kind, rarest among the candidates first, and who stands for them (``near``)."""
    parts = norms.select(norm, F.inline(_parts(F.col(norm)))).join(holders, ["kind", "part"], "left")
    part = F.struct(F.coalesce("n_holders", F.lit(0)).alias("n_holders"), "part", "pos")
    return parts.groupBy(norm).agg(
        *(F.sort_array(F.collect_list(F.when(F.col("kind") == kind, part))).alias(kind) for kind in ("name", "tokens", "word")),
        F.collect_set("shortest.text").alias("near"))


def _keys(prefix: str, values: Column, reach=lambda i: F.lit(NAME_WEIGHT)) -> Column:
    """Join keys, each with the greatest score that it has to find; ``reach`` gets the value's rank, from 0."""
    return F.transform(values, lambda value, i: F.struct(
        F.concat(F.lit(prefix + ":"), value.cast("string")).alias("key"), reach(i).cast("int").alias("reach"))
    ).cast(_KEYS)


def _word_keys(prefix: str) -> Column:
    """A word of rank ``i`` among ``k`` is needed while ``k - i`` shared words, the rest of them, reach the score."""
    words = F.col("word.part")
    return _keys(prefix, words, lambda i: F.floor(F.lit(WORDS_WEIGHT) * (F.size(words) - i) / F.size(words)))


def _own_if_short(norm: Column) -> Column:
    return F.when(F.length(norm) <= 2, F.array(norm)).otherwise(F.array().cast("array<string>"))


def _edit_keys(kind: str, length: Column, weight: int, exact: bool) -> Column:
    """Keys that find every candidate whose edit distance allows ``goal``: trigrams, or lengths if there are too few."""
    goal, parts = F.least("goal", F.lit(weight)), F.col(kind)
    longest = F.floor(F.lit(weight) * length / goal)
    edits = F.floor(longest * (F.lit(weight) - goal) / F.lit(weight)).cast("int")

    def apart(start: int) -> Column:
        rarest = F.slice(F.filter(parts, lambda p: p.pos % 3 == start), F.lit(1), edits + 1)
        return F.struct(F.aggregate(rarest, F.lit(0).cast("long"), lambda total, p: total + p.n_holders).alias("cost"),
                        rarest.part.alias("texts"))

    enough = F.filter(F.array(*map(apart, range(3))), lambda choice: F.size(choice.texts) > edits)
    shortest = F.ceil(goal * length / F.lit(weight))
    lengths = F.sequence(shortest, F.greatest(shortest, F.least(longest, F.col("max_length"))))
    rest = _keys(kind + "_length", lengths) if exact else _keys(kind, parts.part)
    return F.when(F.col("goal") > weight, F.array().cast(_KEYS)).otherwise(
        F.coalesce(_keys(kind, F.array_min(enough).texts), rest))


def _name_keys(norm: Column, exact: bool) -> Column:
    shared = F.concat(
        _word_keys("word"), _keys("rare_word", F.col("word.part")),
        _keys("name", F.slice(F.col("name.part"), 1, 1)), _keys("rare_name", F.col("name.part")),
        _keys("short_name", _own_if_short(norm)), _keys("short_candidate", short_substrings(norm)))
    return F.concat(
        _edit_keys("name", F.length(norm), NAME_WEIGHT, exact),
        _edit_keys("tokens", F.length(token_string(norm)), TOKENS_WEIGHT, exact),
        F.when(F.col("goal") <= WORDS_WEIGHT, F.filter(shared, lambda k: k.reach >= F.col("goal"))
               ).otherwise(F.array().cast(_KEYS)))


def _candidate_keys(norm: Column) -> Column:
    return F.concat(
        _keys("name", F.col("name.part")), _keys("tokens", F.col("tokens.part")),
        _keys("word", F.col("word.part")), _word_keys("rare_word"),
        _keys("rare_name", F.slice(F.col("name.part"), 1, 1)),
        _keys("short_candidate", _own_if_short(norm)), _keys("short_name", short_substrings(norm)),
        _keys("name_length", F.array(F.length(norm))), _keys("tokens_length", F.array(F.length(token_string(norm)))))


def pairs_to_score(names: DataFrame, candidates: DataFrame, exact: bool = True) -> DataFrame:
    """Pairs (``name_norm``, ``cand_norm``) that may score at least as much as the name's best so far, ``found``.

    ``found`` holds the score, negated, and the candidate. A name without such pairs has one row without ``cand_norm``.
    """
    n, c = names.select("name_norm").distinct(), candidates.select("cand_norm").distinct()
    length = F.length("cand_norm")
    holders = c.select("cand_norm", F.inline(_parts(F.col("cand_norm")))).groupBy("kind", "part").agg(
        F.count(F.lit(1)).alias("n_holders"),
        F.min(F.struct(length.alias("length"), F.col("cand_norm").alias("text"))).alias("shortest"))
    name = F.col("name_norm")
    ranked = (_ranked(n, "name_norm", holders)
              .withColumn("max_length", c.agg(F.max(length)).scalar())
              .withColumn("near", F.array_append("near", c.agg(F.min("cand_norm")).scalar())))
    found = F.array_min(F.transform("near", lambda near: F.struct(
        (-similarity(name, near)).alias("neg"), near.alias("cand_norm"))))
    wanted = (ranked.withColumn("found", found)
              .withColumn("goal", F.greatest(-F.col("found.neg"), F.lit(1)))
              .select("name_norm", "found", "goal", F.explode(_name_keys(name, exact).key).alias("key")))
    offered = _ranked(c, "cand_norm", holders).select("cand_norm", F.inline(_candidate_keys(F.col("cand_norm"))))
    reaches = (wanted.key == offered.key) & (wanted.goal <= offered.reach)
    return wanted.join(offered, reaches, "left").select("name_norm", "found", "cand_norm").distinct()


def best_matches(names: DataFrame, candidates: DataFrame, name_col: str, cand_col: str,
                 exact: bool = True) -> DataFrame:
    """Best candidate and score for every name with a non-empty normalised form.

    Returns columns ``name_col``, ``cand_col`` and ``match_score``. Ties go to the smaller normalised candidate, then to
    the smaller raw text. Without candidates there are no rows.
    """
    n = _normalised(names, name_col, "name")
    c = _normalised(candidates, cand_col, "cand")
    scored = F.when(F.col("cand_norm").isNotNull(), F.struct(
        (-similarity(F.col("name_norm"), F.col("cand_norm"))).alias("neg"), F.col("cand_norm")))
    best = pairs_to_score(n, c, exact).groupBy("name_norm").agg(
        F.least(F.min(scored), F.min("found")).alias("best")).select(
        "name_norm", "best.cand_norm", (-F.col("best.neg")).alias("match_score"))
    return (n.join(best, "name_norm").join(c.groupBy("cand_norm").agg(F.min("cand").alias("cand")), "cand_norm")
            .select(F.col("name").alias(name_col), F.col("cand").alias(cand_col), "match_score"))


def name_similarity(linked_registry: DataFrame) -> DataFrame:
    """Score of each active issuer's registry trade name against its exchange trading name."""
    pairs = linked_registry.select("CD_CVM", "DENOM_COMERC", "trading_name").distinct()
    return pairs.withColumn("score", similarity(normalise_name(F.col("DENOM_COMERC")),
                                                normalise_name(F.col("trading_name"))))


def link_stocks(by_sector: DataFrame, matches: DataFrame, linked_registry: DataFrame) -> DataFrame:
    """Each index stock with the regulator code of its matched trading name (distinct rows)."""
    codes = linked_registry.select("trading_name", "CD_CVM").filter(F.col("trading_name").isNotNull())
    return (by_sector.join(matches, "Companies", "inner")
            .join(codes, "trading_name", "inner")
            .select("Sectors", "Subsectors", "Segments", "y_ticker", "Companies", "trading_name",
                    "match_score", "CD_CVM")
            .distinct())


def unlinked_stocks(by_sector: DataFrame, matches: DataFrame, linked: DataFrame) -> DataFrame:
    """Index stocks with no linked issuer code, with their best match if any."""
    missing = by_sector.join(linked.select("y_ticker").distinct(), "y_ticker", "left_anti")
    return missing.join(matches, "Companies", "left").select(
        "Code", "y_ticker", "Companies", F.col("trading_name").alias("match"), "match_score")


def write_linked_table(linked: DataFrame, path: str) -> None:
    """Write the linked table as a new folder of comma-separated UTF-8 text with a header."""
    (linked.write
     .option("header", True).option("encoding", "UTF-8").option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_linked_table(spark, path: str, schema) -> DataFrame:
    """Read a linked table written by ``write_linked_table`` with its declared schema.

    A field without any text is null and a quoted empty one is empty text; by default Spark reads both as null.
    """
    return (spark.read.schema(schema).option("nullValue", "\0").option("header", True).option("encoding", "UTF-8").option("escape", '"')
            .option("multiLine", True).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
