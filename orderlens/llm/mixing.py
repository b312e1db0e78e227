"""Mixing sources to target weights by taking each document a whole number of times.

A source that shall give r times its own size takes every document r times on average. The whole
part of r is certain; the fraction is rounded by the pivotal method: two documents exchange expected
words until one of them is decided, so that the words of both together stay the same. What a task
can't decide is one document; those of several tasks are paired again, level by level, until one is
left in each source. A source therefore misses its target by less than one document, and every
document keeps its own expected number of copies. Long documents are paired first, so that short
ones settle what is left of them.

The random numbers follow from the documents' ids and a seed, so that reruns agree.
"""

from __future__ import annotations

import math
import random
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.store import stored

#: Documents paired in one task on the first level, and undecided ones on each further level.
TASK_DOCUMENTS = 20_000
FAN_IN = 1_000


def source_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Give the sources, by name in code point order and null last, the weights in turn."""
    turn = F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(len(weights)))
    return sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))


def source_targets(sources: DataFrame, most: float) -> DataFrame:
    """Add the `target` of each source: its share by weight of all sizes, at most `most` times its size.

    What a full source can't take goes to the others by weight. In the order in which sources fill
    up, one is full if the share per weight that is left at its turn reaches its limit; the share of
    the first that isn't holds for all that follow. The table has one row per source.
    """
    everything = Window.partitionBy()
    order = everything.orderBy("fills_at", "source").rowsBetween(Window.unboundedPreceding, -1)
    ahead = lambda c: F.coalesce(F.sum(c).over(order), F.lit(0.0))
    limit = most * F.col("source_size")
    table = sources.withColumn("fills_at", limit / F.col("weight"))
    share = (F.sum("source_size").over(everything) - ahead(limit)) / (F.sum("weight").over(everything) - ahead("weight"))
    table = table.withColumn("share", share)
    level = F.min_by("share", F.struct("fills_at", F.col("source").isNotNull(), "source"))
    open_ones = table.where("fills_at > share").agg(level.alias("level"))
    return table.crossJoin(F.broadcast(open_ones)).withColumn("target", F.coalesce(F.least(limit, F.col("level") * F.col("weight")), limit)).select(*sources.columns, "target")


def _shift(giver: float, giver_size: int, taker: float, taker_size: int) -> tuple[float, float]:
    """Move expected words from one document to another until the first has none or the second is full."""
    given, room = giver_size * giver, taker_size * (1 - taker)
    if given <= room:
        return 0.0, min(1.0, taker + given / taker_size)
    return giver - room / giver_size, 1.0


def pair_off(parts: list[float], sizes: list[int], random_numbers: random.Random) -> int | None:
    """Decide the fractions `parts` in place, each to 0 or 1; at most one stays open, whose index is returned."""
    left = None
    for i, part in enumerate(parts):
        if not 0 < part < 1:
            continue
        if left is None:
            left = i
            continue
        a, b, size_a, size_b = parts[left], part, sizes[left], sizes[i]
        give, take = min(size_a * a, size_b * (1 - b)), min(size_b * b, size_a * (1 - a))
        if random_numbers.random() * (give + take) < take:
            parts[left], parts[i] = _shift(a, size_a, b, size_b)
        else:
            parts[i], parts[left] = _shift(b, size_b, a, size_a)
        left = next((k for k in (left, i) if 0 < parts[k] < 1), None)
    return left


def _pair_task(seed: int, level: int, last: bool):
    def pair(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by([("size", "descending"), ("doc_id", "ascending")])
        parts, numbers = table["part"].to_pylist(), random.Random(f"{seed} {level} {key[0].as_py()!r} {key[1].as_py()}")
        left = pair_off(parts, table["size"].to_pylist(), numbers)
        if last and left is not None:
            parts[left] = float(numbers.random() < parts[left])
        return table.set_column(table.column_names.index("part"), "part", pa.array(parts, pa.float64()))

    return pair


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3, seed: int = 7) -> DataFrame:
    """Per document: doc_id, source, size, source_size, target, copies, taken.

    `size` counts words between white space, `target` holds for the document's source, and `taken` is
    the number of words the mix takes from the document, repeats included. No document is taken more
    than `most` times, rounded up. Null texts and texts without words have size 0 and no copies. Rows
    that repeat a `doc_id` are documents of their own. An empty table gives an empty result.
    """
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    sizes = stored(docs.select("doc_id", "source", size.alias("size")), "document-sizes")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    sources = stored(source_targets(source_weights(sources, weights), most), "source-targets")
    blocks = F.ceil(F.col("documents") / TASK_DOCUMENTS).cast("long")
    of_source = sources.select(F.col("source").alias("of"), "source_size", "target", blocks.alias("blocks"))
    rate = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    rows = sizes.join(of_source, F.col("source").eqNullSafe(F.col("of"))).select("doc_id", "source", "size", "source_size", "target", F.floor(rate).alias("whole"), (rate - F.floor(rate)).alias("part"), F.pmod(F.xxhash64("doc_id"), F.col("blocks")).alias("block"))

    widest = sources.agg(F.max(blocks)).first()[0] or 1
    levels = 1 + math.ceil(math.log(widest, FAN_IN) - 1e-9) if widest > 1 else 1
    decided = []
    for level in range(levels):
        last = level == levels - 1
        rows = stored(rows.groupBy("source", "block").applyInArrow(_pair_task(seed, level, last), rows.schema), "rounded-copies")
        whole = F.col("part").isin(0.0, 1.0)
        decided.append(rows if last else rows.where(whole))
        rows = rows.where(~whole).withColumn("block", F.floor(F.col("block") / FAN_IN))
    result = decided[0]
    for more in decided[1:]:
        result = result.unionByName(more)
    copies = (F.col("whole") + F.col("part")).cast("long")
    return result.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3) -> DataFrame:
    """The documents that the mix takes, with `copies`, the number of times to train on each.

    A column of that name in `docs` is replaced. Rows that repeat a `doc_id` all get its highest number.
    """
    taken = mix(docs, weights, most).where("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("__copies"))
    return docs.join(taken, "doc_id").select(*[docs[c] for c in docs.columns if c.lower() != "copies"], F.col("__copies").alias("copies"))


def mixed_sources(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document of the `documents` table a mix by source weights 5, 2, 1 takes."""
    return mix(spark.read.parquet(f"{tables}/documents.parquet"))
