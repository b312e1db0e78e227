"""Exact deduplication against an index of known text digests.

The index is a minimal perfect hash: for n distinct digests it maps each to its own slot out of n,
with about three bits per digest besides the slots. A slot holds the full digest and the document
that stays for it. Any other digest also falls into some slot, so that every hit is checked byte by
byte. The digests are dealt over buckets, each with an index of its own that one task builds.

Texts are equal when they are identical after deleting white space (`[\\x20\\x09-\\x0D]`). Of equal
texts the one with the most characters in its original form stays, then the smallest `doc_id`. Null
counts as the empty text. Rows that repeat a `doc_id` with the same text share its result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.store import stored
from orderlens.llm.words import mix

#: Distinct digests that a bucket's index holds on average, and documents looked up in it by one task.
BUCKET_DIGESTS = 20_000
TASK_DOCUMENTS = 50_000
#: Beyond so many buckets they grow instead, which keeps the table of buckets small enough to broadcast.
MAX_BUCKETS = 1 << 16
#: Bits per remaining digest on each level of the hash; more bits need fewer levels.
LEVEL_BITS = 2


def text_digest(text: Column) -> Column:
    """SHA-256 in hex of a text without its white space."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", ""), 256)


def document_digests(docs: DataFrame) -> DataFrame:
    """doc_id, text_sha256, n_chars of every document."""
    return docs.select("doc_id", text_digest(F.col("text")).alias("text_sha256"), F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"))


def winners(digests: DataFrame) -> DataFrame:
    """Per distinct digest the document that stays and the number of documents."""
    best = F.min(F.struct((-F.col("n_chars")).alias("fewer"), "doc_id"))
    return digests.groupBy("text_sha256").agg(best.alias("best"), F.count(F.lit(1)).alias("group_size")).select("text_sha256", F.col("best.doc_id").alias("keep_id"), "group_size")


def _level_positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys[:, 0] + np.uint64(level) * (keys[:, 1] | np.uint64(1))) % np.uint64(size)).astype(np.int64)


def build_slots(keys: np.ndarray) -> tuple[list[int], np.ndarray, np.ndarray]:
    """A minimal perfect hash of distinct keys (rows of four uint64).

    On each level the remaining keys are hashed into a bit field; those that are alone at their bit
    are placed there, the others go on to the next level. A key's slot is the number of set bits
    before its own. Returns the sizes of the levels, all bits, and the slot of each key.
    """
    sizes, fields, at = [], [], np.full(len(keys), -1, dtype=np.int64)
    rest, before = np.arange(len(keys)), 0
    while len(rest):
        size = LEVEL_BITS * len(rest) + 1
        positions = _level_positions(keys[rest], len(sizes), size)
        alone = np.bincount(positions, minlength=size) == 1
        placed = alone[positions]
        at[rest[placed]] = before + positions[placed]
        sizes.append(size)
        fields.append(alone)
        rest, before = rest[~placed], before + size
    bits = np.concatenate(fields) if fields else np.zeros(0, dtype=bool)
    return sizes, bits, (np.cumsum(bits) - 1)[at]


def find_slots(keys: np.ndarray, sizes: list[int], bits: np.ndarray) -> np.ndarray:
    """The slot that each key falls into, -1 for none. Keys that were never placed may get a slot too."""
    ranks, slots = np.cumsum(bits) - 1, np.full(len(keys), -1, dtype=np.int64)
    rest, before = np.arange(len(keys)), 0
    for level, size in enumerate(sizes):
        positions = before + _level_positions(keys[rest], level, size)
        hit = bits[positions]
        slots[rest[hit]] = ranks[positions[hit]]
        rest, before = rest[~hit], before + size
    return slots


def _keys(digests: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(bytes.fromhex("".join(digests.to_pylist())), dtype=np.uint64).reshape(-1, 4)


INDEX_SCHEMA = "bucket int, levels array<long>, bits binary, digests binary, keep_ids array<long>, group_sizes array<long>"


def _build_bucket(table: pa.Table) -> pa.Table:
    keys = _keys(table["text_sha256"])
    sizes, bits, slots = build_slots(keys)
    order = np.argsort(slots)
    row = {
        "bucket": [table["bucket"][0].as_py()],
        "levels": [sizes],
        "bits": [np.packbits(bits).tobytes()],
        "digests": [keys[order].tobytes()],
        "keep_ids": [table["keep_id"].take(order).to_pylist()],
        "group_sizes": [table["group_size"].take(order).to_pylist()],
    }
    types = [pa.int32(), pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64())]
    return pa.table(row, schema=pa.schema(list(zip(row, types, strict=True))))


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("text_sha256"), F.lit(buckets)).cast("int").alias("bucket")


def build_index(known: DataFrame, buckets: int) -> DataFrame:
    """One row per bucket with the index of its digests; `known` is a table from `winners`."""
    return known.select("*", _bucket(buckets)).groupBy("bucket").applyInArrow(_build_bucket, INDEX_SCHEMA)


FOUND_SCHEMA = "doc_id long, text_sha256 string, n_chars long, keep_id long, group_size long, known boolean"


def _look_up(docs: pa.Table, index: pa.Table) -> pa.Table:
    found = np.full(docs.num_rows, -1, dtype=np.int64)
    keep_ids = group_sizes = pa.array([], pa.int64())
    if index.num_rows and docs.num_rows:
        keys, (sizes, packed, digests) = _keys(docs["text_sha256"]), (index[c][0].as_py() for c in ("levels", "bits", "digests"))
        slots = find_slots(keys, sizes, np.unpackbits(np.frombuffer(packed, np.uint8), count=sum(sizes)).astype(bool))
        stored_keys = np.frombuffer(digests, dtype=np.uint64).reshape(-1, 4)
        found = np.where((slots >= 0) & (stored_keys[slots] == keys).all(axis=1), slots, -1)
        keep_ids, group_sizes = index["keep_ids"][0].values, index["group_sizes"][0].values
    at = pa.array(found, mask=found < 0)
    columns = [docs["doc_id"], docs["text_sha256"], docs["n_chars"], keep_ids.take(at), group_sizes.take(at), pa.array(found >= 0)]
    return pa.table(columns, names=["doc_id", "text_sha256", "n_chars", "keep_id", "group_size", "known"])


def look_up(digests: DataFrame, index: DataFrame, buckets: int) -> DataFrame:
    """Find each document's digest in the index; keep_id and group_size are null where it isn't there.

    A bucket that many documents ask for, such as one with a text that a third of them share, is
    sent to several tasks, each of which answers a part of the documents.
    """
    asked = digests.select("*", _bucket(buckets))
    tasks = F.broadcast(asked.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / TASK_DOCUMENTS).cast("int").alias("tasks")))
    asked = asked.join(tasks, "bucket").withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("tasks")).cast("int")).drop("tasks")
    answering = index.join(tasks, "bucket").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("tasks") - 1))).drop("tasks")
    return asked.groupBy("bucket", "part").cogroup(answering.groupBy("bucket", "part")).applyInArrow(_look_up, FOUND_SCHEMA)


def deduplicate(docs: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """doc_id, keep_id, group_size, kept, text_sha256, known for every document.

    Without `history` the index covers `docs` itself, and one document of each group of equal texts
    is kept. With it, texts that `history` already holds are repeats (known, keep_id in `history`,
    group_size counts its documents) and none is kept; the new texts are grouped among themselves.
    An empty table gives an empty result; further columns of either table are ignored.
    """
    own = stored(document_digests(docs), "text-digests")
    groups = stored(winners(own if history is None else document_digests(history)), "digest-winners")
    buckets = min(MAX_BUCKETS, 1 + groups.count() // BUCKET_DIGESTS)
    found = look_up(own, build_index(groups, buckets), buckets)
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    if history is not None:
        found = stored(found, "digests-found")
        fresh = found.where(~F.col("known")).drop("keep_id", "group_size")
        fresh = fresh.join(winners(fresh), "text_sha256").select(found.columns)
        found, kept = found.where("known").unionByName(fresh), kept & ~F.col("known")
    return found.select("doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256", "known")


def without_repeats(docs: DataFrame) -> DataFrame:
    """The rows of `docs` without exact repeats, one per group of equal texts, columns unchanged."""
    key = F.struct(F.coalesce("doc_id", F.lit(0)).alias("id"), F.col("doc_id").isNull().alias("none"), text_digest(F.col("text")).alias("text"))
    kept = deduplicate(docs).where("kept").select(F.struct(F.coalesce("doc_id", F.lit(0)).alias("id"), F.col("doc_id").isNull().alias("none"), F.col("text_sha256").alias("text")).alias("__key")).distinct()
    return docs.withColumn("__key", key).join(kept, "__key", "left_semi").dropDuplicates(["__key"]).select(docs.columns)


def exact_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """The group of equal texts that each document of the `documents` table belongs to."""
    return deduplicate(spark.read.parquet(f"{tables}/documents.parquet"))
