"""Joining documents whose word shingles overlap by at least 80 %, exactly and without comparing all pairs.

A document with n distinct shingles can miss at most a fifth of them in a partner. Whatever the
order of all shingles, one of its first n/5 + 1 is therefore also among the partner's first ones.
This prefix filter is applied under several orders, and a pair must pass all of them:

1. From rare to frequent. Shingles that one document alone has drop out, and with them every document
   that has too many such. Passages that many documents quote come last, where they bring no
   documents together. Documents that may be linked meet in one group by their shared prefixes.
2. Orders by independent hashes, inside a group, for each pair that isn't connected yet.
3. The pairs that are left are verified on all their shingles.

Documents with the same shingles are compared as one. Results are components, so links between
documents that are already connected needn't be looked for, which keeps large groups of copies cheap.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.components import connected_components
from orderlens.llm.store import stored
from orderlens.llm.words import arrow_texts, mix, shingle_sets

#: Linked if PERCENT * size of the union <= 100 * size of the intersection.
PERCENT = 80
#: Characters of text that one task shingles at a time, and shingles that one task verifies.
CHUNK_CHARS = 8_000_000
GROUP_SHINGLES = 2_000_000
#: Ranges of shingle hashes that are counted separately; more would make their messages too small.
MAX_RANGES = 1 << 14
HASH_ORDERS = 2
MOST_COUNTED = (1 << 16) - 1


def prefix_length(size: np.ndarray | int) -> np.ndarray | int:
    """So many first shingles, in any order, include one that a linked document has among its first."""
    return size - -(-PERCENT * size // 100) + 1


def _flat_sets(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of all texts one after the other, and the size of each set."""
    sets = list(shingle_sets(arrow_texts(table["text"])))
    return np.concatenate([np.zeros(0, dtype=np.uint64), *sets]), np.fromiter(map(len, sets), dtype=np.int64, count=len(sets))


def _range_edges(shingles: np.ndarray, ranges: int) -> np.ndarray:
    """Where each range of hashes begins in sorted shingles."""
    starts = np.array([(k << 64) // ranges for k in range(ranges)], dtype=np.uint64)
    return np.append(np.searchsorted(shingles, starts), len(shingles))


def _count_here(ranges: int) -> Callable[[pa.Table], pa.Table]:
    def count(table: pa.Table) -> pa.Table:
        shingles, counts = np.unique(_flat_sets(table)[0], return_counts=True)
        short, counts = shingles.astype(np.uint32), np.minimum(counts, MOST_COUNTED).astype(np.uint16)
        edges = _range_edges(shingles, ranges)
        rows = [(k, short[a:b].tobytes(), counts[a:b].tobytes()) for k, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)) if b > a]
        numbers, shingle_bytes, count_bytes = zip(*rows, strict=True) if rows else ((), (), ())
        chunk = pa.array([table["chunk"][0].as_py()] * len(rows), pa.int32())
        return pa.table([chunk, pa.array(numbers, pa.int32()), pa.array(shingle_bytes, pa.binary()), pa.array(count_bytes, pa.binary())], names=["chunk", "range", "shingles", "counts"])

    return count


def _count_everywhere(table: pa.Table) -> pa.Table:
    """Answer each message about a range with the number of documents that have its shingles.

    Hashes are told apart by their range and 32 more bits. The rare mix-up makes a shingle look more
    frequent than it is, for all documents alike, which loses no link.
    """
    messages = table["shingles"].to_pylist()
    shingles = np.frombuffer(b"".join(messages), dtype=np.uint32)
    order = np.argsort(shingles, kind="stable")
    starts = np.flatnonzero(np.concatenate([[True], np.diff(shingles[order]) != 0]))
    totals = np.add.reduceat(np.frombuffer(b"".join(table["counts"].to_pylist()), dtype=np.uint16)[order].astype(np.int64), starts)
    everywhere = np.empty(len(shingles), dtype=np.uint16)
    everywhere[order] = np.repeat(np.minimum(totals, MOST_COUNTED), np.diff(np.append(starts, len(shingles)))).astype(np.uint16)
    parts = np.split(everywhere, np.cumsum([len(m) // 4 for m in messages])[:-1])
    return pa.table([table["chunk"], table["range"], pa.array([p.tobytes() for p in parts], pa.binary())], names=["chunk", "range", "counts"])


FEATURE_SCHEMA = "doc_id long, n_shingles long, signature binary, shingles binary, prefix array<long>"


def _choose(docs: pa.Table, answers: pa.Table) -> pa.Table:
    """Each document's set size and, where a linked document is possible, its shingles and shared prefix."""
    flat, sizes = _flat_sets(docs)
    shingles, which = np.unique(flat, return_inverse=True)
    counts = np.frombuffer(b"".join(answers.sort_by("range")["counts"].to_pylist()), dtype=np.uint16)[which]
    ends, rows = np.cumsum(sizes), []
    for first, last in zip(ends - sizes, ends, strict=True):
        size, own, common = last - first, flat[first:last], counts[first:last]
        if not size or 100 * np.count_nonzero(common > 1) < PERCENT * size:
            rows.append((None, None, None))
            continue
        prefix = np.lexsort((own, common))[: prefix_length(size)]
        signature = np.array([np.bitwise_xor.reduce(mix(own)), own.sum(), size], dtype=np.uint64)
        rows.append((signature.tobytes(), own.tobytes(), own[prefix[common[prefix] > 1]].view(np.int64)))
    columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [pa.binary(), pa.binary(), pa.list_(pa.int64())], strict=True)]
    return pa.table([docs["doc_id"], pa.array(sizes), *columns], names=["doc_id", "n_shingles", "signature", "shingles", "prefix"])


def document_features(docs: DataFrame) -> DataFrame:
    """n_shingles of every document; signature, shingles and prefix of those that may have a partner."""
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    chunks = 1 + chars // CHUNK_CHARS
    docs = docs.withColumn("chunk", F.pmod(F.xxhash64("doc_id"), F.lit(chunks)).cast("int"))
    asked = docs.groupBy("chunk").applyInArrow(_count_here(min(chunks, MAX_RANGES)), "chunk int, range int, shingles binary, counts binary")
    answers = asked.groupBy("range").applyInArrow(_count_everywhere, "chunk int, range int, counts binary")
    return docs.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(_choose, FEATURE_SCHEMA)


class _Postings:
    """Which documents have a token among their given ones."""

    def __init__(self, lists: list[np.ndarray]) -> None:
        tokens = np.concatenate(lists)
        order = np.argsort(tokens, kind="stable")
        self.tokens, self.owners = tokens[order], np.repeat(np.arange(len(lists)), [len(x) for x in lists])[order]

    def sharing(self, tokens: np.ndarray, documents: int) -> np.ndarray:
        """For each document whether it has one of the tokens."""
        found = np.zeros(documents, dtype=bool)
        for a, b in zip(np.searchsorted(self.tokens, tokens), np.searchsorted(self.tokens, tokens, side="right"), strict=True):
            found[self.owners[a:b]] = True
        return found


def linked(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sorted sets of shingles are similar enough."""
    shared = np.count_nonzero(b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a)
    return 100 * shared >= PERCENT * (len(a) + len(b) - shared)


def group_links(sets: list[np.ndarray], rare: list[np.ndarray]) -> np.ndarray:
    """The component of each document in a group, as the index of one of its members.

    `rare` has the prefixes from rare to frequent. The documents linked to the first are connected
    through it, so only the others have to look for partners.
    """
    count = len(sets)
    prefixes = [rare]
    for k in range(HASH_ORDERS):
        ranks = [mix(s + np.uint64(k + 1)) for s in sets]
        prefixes.append([np.partition(r, p - 1)[:p] if (p := prefix_length(len(r))) < len(r) else r for r in ranks])
    postings = [_Postings(lists) for lists in prefixes]
    component, sizes = np.arange(count), np.array([len(s) for s in sets])
    done = np.zeros(count, dtype=bool)
    for i in range(count):
        if done[i]:
            continue
        possible = (component != component[i]) & (100 * np.minimum(sizes, sizes[i]) >= PERCENT * np.maximum(sizes, sizes[i]))
        for order, lists in zip(postings, prefixes, strict=True):
            if possible.any():
                possible &= order.sharing(lists[i], count)
        for j in np.flatnonzero(possible):
            if component[j] != component[i] and linked(sets[i], sets[j]):
                component[component == component[j]] = component[i]
                done[j] |= i == 0
    return component


def _verify(table: pa.Table) -> pa.Table:
    table = table.sort_by("doc_id")
    ids = table["doc_id"].to_numpy()
    sets = [np.frombuffer(s, dtype=np.uint64) for s in table["shingles"].to_pylist()]
    component = group_links(sets, [np.array(p, dtype=np.int64) for p in table["prefix"].to_pylist()])
    _, first, which = np.unique(component, return_index=True, return_inverse=True)
    return pa.table([pa.array(ids), pa.array(ids[first[which]])], names=["node", "other"])


def similar_documents(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id for every document.

    Shingles are five words in lower case (A-Z); a document with fewer has its whole sequence as one,
    and one without words, or with null text, has none and is linked with nothing. component_id is the
    smallest doc_id that can be reached by links. Rows without a doc_id are left out; rows that
    repeat one are the same document. An empty table gives an empty result.
    """
    features = stored(document_features(docs), "shingle-features")
    possible = features.where("signature is not null")
    same = stored(possible.groupBy("signature").agg(F.min("doc_id").alias("node")), "equal-sets")
    members = possible.select("doc_id", "signature").join(same, "signature").select("doc_id", "node")
    compared = possible.join(same.select(F.col("node").alias("doc_id"), "signature"), ["doc_id", "signature"], "left_semi").dropDuplicates(["doc_id", "signature"])
    compared = stored(compared.select("doc_id", "n_shingles", "shingles", "prefix"), "compared-sets")

    tokens = compared.select(F.col("doc_id").alias("node"), F.explode("prefix").alias("token"))
    smallest = tokens.groupBy("token").agg(F.min("node").alias("other"))
    groups = connected_components(tokens.join(smallest, "token").select("node", "other"))
    grouped = compared.join(groups.withColumnRenamed("node", "doc_id"), "doc_id")
    # A group that is too large for one task is cut into parts, and every two parts meet in some task.
    parts = grouped.groupBy("component").agg(F.ceil(F.sum("n_shingles") / GROUP_SHINGLES).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    meetings = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda k: F.struct(F.least(k, own).alias("a"), F.greatest(k, own).alias("b")))
    tasks = grouped.join(parts, "component").withColumn("task", F.explode(meetings))
    links = tasks.groupBy("component", "task").applyInArrow(_verify, "node long, other long")
    components = connected_components(links)

    alone = F.coalesce("component", "node", "doc_id")
    found = members.join(components, "node", "left").groupBy("doc_id").agg(F.min(alone).alias("component_id"))
    return features.select("doc_id", "n_shingles").join(found, "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The rows of `docs` without near copies: of linked documents the smallest doc_id stays, columns unchanged."""
    kept = similar_documents(docs).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near copies that each document of the `documents` table belongs to."""
    return similar_documents(spark.read.parquet(f"{tables}/documents.parquet"))
