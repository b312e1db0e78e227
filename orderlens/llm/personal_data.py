"""Finding personal data: fixed patterns as seeds, and identifiers that stand in the same contexts.

E-mail addresses, IP addresses, card and phone numbers are found by their form. These seeds show which
words announce personal data, such as a label in a form. A word that nearly always stands before a
seed is a pattern; other words with digits that follow it are taken for identifiers of the same kind
in their turn. Patterns and identifiers score each other for a few rounds, and only what reaches a high
score is reported.

Everything runs as built-in functions over whole texts. Positions are code points, ends exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.locate import located, word_counts
from orderlens.llm.store import stored

#: By kind, in the order in which spans of one place are listed. The possessive quantifiers and the
#: look-behinds change no match; they keep the search linear in texts with very long words.
SEEDS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: What may be an identifier besides the seeds: words with a digit, here from their first digit on.
CANDIDATE = r"[0-9][^\x20\x09-\x0D]*+"
#: Texts without this have no match.
NEEDED = {"email": "@", "phone": r"\+", "ip": "[0-9]", "card": "[0-9]", "candidate": "[0-9]"}
ROUNDS = 3
#: A pattern needs so many different seeds, and patterns and identifiers need this score.
LEAST_SEEDS = 5
LEAST_SCORE = 0.8


def _passes_luhn(digits: Column) -> Column:
    """Whether the sum of the digits, every second from the right doubled, ends in 0."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(F.element_at(F.array(*[F.lit(n) for n in (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)]), d.cast("int") + 1)))
    return F.aggregate(values, F.lit(0), lambda a, b: a + b) % 10 == 0


def _is_valid(kind: Column, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    small = lambda part: F.length(F.ltrim(part, F.lit("0"))) <= 3
    in_range = F.forall(F.split(match, r"\."), lambda p: F.when(small(p), p.cast("decimal(38,0)") <= 255).otherwise(F.length(F.ltrim(p, F.lit("0"))) == 0))
    card = F.when(F.length(digits).between(12, 19), _passes_luhn(digits)).otherwise(False)
    return F.when(kind == "ip", in_range).when(kind == "card", card).when(kind == "phone", F.length(digits).between(9, 15)).otherwise(True)


def _whole_words(found: DataFrame) -> DataFrame:
    """Add the word in front of each match, A-Z in lower case, and begin candidates where their word begins."""
    before = F.lower(F.regexp_extract("context", r"([^\x20\x09-\x0D]+)[\x20\x09-\x0D]+[^\x20\x09-\x0D]*\z", 1))
    head = F.when(F.col("kind") == "candidate", F.regexp_extract("context", r"[^\x20\x09-\x0D]*\z", 0)).otherwise("")
    return found.select("doc_id", "kind", (F.col("start") - F.length(head)).alias("start"), "end", F.concat(head, "match").alias("match"), before.alias("before"))


def discovered(docs: DataFrame, seeds: DataFrame, candidates: DataFrame) -> DataFrame:
    """The candidates (from `located`, apart from seeds) that contexts show to be personal data, with the kind of their patterns.

    A pattern is a word in front. Its score for a kind is the share of its occurrences that are followed
    by an identifier of the kind, each weighted by its own score; an identifier's is the chance that at
    least one of its patterns is right. Seeds count in full.
    """
    enough = seeds.where("before <> ''").groupBy("kind", "before").agg(F.count_distinct("match").alias("seeds"), F.count(F.lit(1)).alias("seed_times")).where(F.col("seeds") >= LEAST_SEEDS)
    patterns = stored(enough.join(word_counts(docs).withColumnRenamed("word", "before"), "before").select("kind", "before", "seed_times", "times"), "context-patterns")
    links = candidates.join(patterns.select("kind", "before"), "before").groupBy("kind", "before", "match").agg(F.count(F.lit(1)).alias("together"))
    links = stored(links, "pattern-links")
    scores = patterns.select("kind", "before", (F.col("seed_times") / F.col("times")).alias("score"))
    for _ in range(ROUNDS):
        wrong = F.sum(F.log1p(-F.least("score", F.lit(1 - 1e-9))))
        found = links.join(scores, ["kind", "before"]).groupBy("kind", "match").agg((1 - F.exp(wrong)).alias("trust"))
        more = links.join(found, ["kind", "match"]).groupBy("kind", "before").agg(F.sum(F.col("together") * F.col("trust")).alias("more"))
        score = (F.col("seed_times") + F.coalesce("more", F.lit(0.0))) / F.col("times")
        scores = patterns.join(more, ["kind", "before"], "left").select("kind", "before", F.least(score, F.lit(1.0)).alias("score"))
    sure = scores.where(F.col("score") >= LEAST_SCORE).select("kind", "before")
    return candidates.join(found.where(F.col("trust") >= LEAST_SCORE).select("kind", "match"), "match").join(sure, ["kind", "before"]).select("doc_id", "kind", "start", "end")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id, kind, start, end, seed: every span of personal data, by form (seed) or by context.

    Spans found by context don't overlap seeds. Null and empty texts have no spans. Rows that repeat a
    doc_id must not differ. Further columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    found = stored(_whole_words(located(docs, SEEDS | {"candidate": CANDIDATE}, NEEDED)), "located-matches")
    seeds = found.where((F.col("kind") != "candidate") & _is_valid(F.col("kind"), F.col("match")))
    taken = seeds.select(F.col("doc_id").alias("in"), F.col("start").alias("from"), F.col("end").alias("to"))
    apart = (F.col("doc_id") == F.col("in")) & (F.col("start") < F.col("to")) & (F.col("from") < F.col("end"))
    more = discovered(docs, seeds, found.where("kind = 'candidate'").drop("kind").join(taken, apart, "left_anti"))
    spans = seeds.select("doc_id", "kind", "start", "end", F.lit(True).alias("seed"))
    return spans.unionByName(more.distinct().withColumn("seed", F.lit(False)))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """The personal data in each document of the `documents` table, as counts and lists of spans."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    rank = F.array_position(F.array(*[F.lit(k) for k in SEEDS]), F.col("kind"))
    span = F.struct("start", rank.alias("rank"), "end", "kind", "seed")
    counts = [F.count_if(F.col("seed") & (F.col("kind") == kind)).alias(f"n_{kind}") for kind in SEEDS]
    found = find_personal_data(docs).groupBy("doc_id").agg(*counts, F.array_sort(F.collect_list(span)).alias("found"))
    every = docs.select("doc_id").join(found, "doc_id", "left")
    base = F.coalesce(_listed(F.filter("found", lambda s: s["seed"])), F.lit(""))
    return every.select("doc_id", *[F.coalesce(f"n_{kind}", F.lit(0)).cast("long").alias(f"n_{kind}") for kind in SEEDS], F.sha2(base, 256).alias("base_sha256"), F.coalesce(_listed(F.col("found")), F.lit("")).alias("spans"))
