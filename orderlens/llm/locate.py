"""Finding all matches of patterns in whole texts with their positions, and counting words, by built-in functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CONTEXT_CHARS = 40


def _matches(text: Column, pattern: str) -> Column:
    """Each match with the length and the end of the text between it and the one before."""
    gaps = F.transform(F.split(text, pattern, -1), lambda g: F.struct(F.length(g).alias("length"), F.right(g, F.lit(CONTEXT_CHARS)).alias("context")))
    return F.arrays_zip(gaps.alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))


def located(docs: DataFrame, patterns: dict[str, str], needed: dict[str, str]) -> DataFrame:
    """doc_id, kind, start, end, match, context (up to 40 characters in front) of all matches, by kind of pattern.

    Matches of a kind don't overlap. Positions are code points, ends exclusive. A text without a match
    of `needed`, a simpler pattern, isn't searched for that kind. Null texts have no matches.
    """
    text = F.col("text")
    kinds = [F.struct(F.lit(k).alias("kind"), F.when(text.rlike(needed[k]), _matches(text, p)).alias("found")) for k, p in patterns.items()]
    rows = docs.select("doc_id", F.explode(F.array(*kinds)).alias("of")).select("doc_id", "of.kind", F.posexplode("of.found").alias("place", "found"))
    rows = rows.select("doc_id", "kind", "place", "found.gap", "found.match").where("match is not null")
    so_far = Window.partitionBy("doc_id", "kind").orderBy("place")
    end = F.sum(F.col("gap.length") + F.length("match")).over(so_far)
    return rows.select("doc_id", "kind", (end - F.length("match")).alias("start"), end.alias("end"), "match", "gap.context")


def word_counts(docs: DataFrame) -> DataFrame:
    """word, times: how often each word between white space occurs, in lower case."""
    words = docs.select(F.explode(F.split("text", r"[\x20\x09-\x0D]+")).alias("word"))
    return words.groupBy(F.lower("word").alias("word")).agg(F.count(F.lit(1)).alias("times"))
