"""Finding secrets in texts: long strings as findings, and a random forest that removes false ones.

Keys and tokens have no fixed form, so that every long run of key characters is a finding at first. A
forest trained on labelled findings then judges each by its length, the changes between kinds of
characters, how much of it consists of words that the corpus uses, the path of the document, and the
words in front of it.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.locate import located, word_counts
from orderlens.llm.store import stored

FINDING = r"[A-Za-z0-9+/_=-]{16,}+"
#: A part of a finding is a word if the corpus has it so often.
WORD_TIMES = 20
#: The forest is trained on about so many labelled findings at most, chosen by a hash.
TRAINING_FINDINGS = 50_000
TREES, DEPTH, SEED = 20, 6, 7

FEATURES = ["length", "changes", "digits", "worded", "assigned", "named", "test_path"]


def findings(docs: DataFrame) -> DataFrame:
    """doc_id, start, end, match and the features of every finding in `docs` (doc_id, text, path).

    Null texts have none; a null path counts as empty. Rows that repeat a doc_id must not differ.
    """
    found = stored(located(docs, {"finding": FINDING}, {"finding": FINDING}).drop("kind"), "findings")
    parts = found.select("match").distinct().select("match", F.explode(F.split(F.lower("match"), "[^a-z]+")).alias("word")).where("length(word) > 2")
    known = parts.join(word_counts(docs).where(F.col("times") >= WORD_TIMES), "word").groupBy("match").agg(F.sum(F.length("word")).alias("worded"))
    paths = docs.select("doc_id", F.lower(F.coalesce("path", F.lit(""))).alias("path")).distinct()
    match, length = F.col("match"), F.length("match")
    changes = F.regexp_count(match, F.lit("[0-9](?=[^0-9])|[^0-9](?=[0-9])|[a-z](?=[A-Z])"))
    return found.join(known, "match", "left").join(paths, "doc_id").select(
        "doc_id", "start", "end", "match",
        length.cast("double").alias("length"),
        (changes / length).alias("changes"),
        (F.regexp_count(match, F.lit("[0-9]")) / length).alias("digits"),
        (F.coalesce("worded", F.lit(0)) / length).alias("worded"),
        F.col("context").rlike(r"[=:][ ]*[\"\']?\z").cast("double").alias("assigned"),
        F.lower("context").rlike("key|token|secret|passw|auth|credential").cast("double").alias("named"),
        F.col("path").rlike("test|example|sample|fixture|mock").cast("double").alias("test_path"),
    )


def train(labelled: DataFrame) -> RandomForestClassificationModel | None:
    """Fit the forest on findings with a boolean `secret`; None if they don't include both true and false ones."""
    labelled = labelled.where("secret is not null")
    times = {r["secret"]: r["count"] for r in labelled.groupBy("secret").count().collect()}
    if len(times) < 2:
        return None
    share = min(1.0, TRAINING_FINDINGS / sum(times.values()))
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id", "start"), F.lit(1 << 20)) < share * (1 << 20))
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(chosen.withColumn("label", F.col("secret").cast("double")))
    return RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=SEED).fit(rows.select("features", "label"))


def judge(found: DataFrame, forest: RandomForestClassificationModel | None) -> DataFrame:
    """doc_id, start, end, match, score of all findings; without a forest none is cleared, and each has score 1."""
    if forest is None:
        return found.select("doc_id", "start", "end", "match", F.lit(1.0).alias("score"))
    judged = forest.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(found))
    return judged.select("doc_id", "start", "end", "match", vector_to_array("probability")[1].alias("score"))
