"""A trie of conversations: which of them begin with the same turns, and what sharing those turns saves.

A node stands for the turns that some conversations begin with. What lies below a node comes from a
tour around the tree: every node has an arc that enters it and one that leaves it, each linked to the
next. Ranking this list puts the arcs in order; the difference of running totals between a node's two
arcs is then the total of its subtree.

The list is ranked in two steps. Arcs are numbered so that neighbours in the tree mostly stand in the
same block, and each block shortens its stretches of the list to one link. Pointer jumping ranks the
links between blocks, and arcs add their distance to the next of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.store import stored
from orderlens.llm.sweep import MODULUS, with_running_totals

#: A block has 2 ** BLOCK arcs.
BLOCK = 17
#: So many ids are joined to one text before they are hashed.
PIECE = 4096

_KEY = ("depth", "high", "low")


def _number(digest: Column, start: int) -> Column:
    """60 bits of a hexadecimal digest."""
    return F.conv(F.substring(digest, start, 15), 16, 10).cast("long")


def _beginnings(turns: DataFrame) -> DataFrame:
    """conv_id, depth, chars, and keys of each beginning of a conversation and of the one a turn shorter.

    A beginning's key adds up digests of its turns and their positions, so that its parts can be summed
    in separate tasks.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    rows = turns.where("conv_id is not null").select("conv_id", "turn", said.alias("said"), F.length(text).cast("long").alias("chars"), F.lit(1).cast("long").alias("one"))
    rows = with_running_totals(stored(rows, "turns"), ["turn", "said"], {"depth": "one"}, group="conv_id")
    placed = F.sha2(F.concat(F.col("depth").cast("string"), F.lit(":"), "said"), 256)
    rows = rows.select("conv_id", "depth", "chars", placed.alias("placed"))
    rows = stored(rows.select("conv_id", "depth", "chars", _number(F.col("placed"), 1).alias("h"), _number(F.col("placed"), 16).alias("l")), "placed-turns")
    rows = with_running_totals(rows, ["depth"], {"high": "h", "low": "l"}, group="conv_id")
    without = lambda total, last: (F.col(total) - F.col(last)).bitwiseAND(F.lit(MODULUS - 1))
    return stored(rows.select("conv_id", *_KEY, "chars", without("high", "h").alias("parent_high"), without("low", "l").alias("parent_low")), "beginnings")


def _digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each key's pieces, which come one after another; no more than one batch is held."""
    key, digest, done = None, sha256(), []
    for batch in batches:
        for next_key, piece, ids in zip(*(batch.column(c).to_pylist() for c in ("key", "piece", "ids"))):
            if next_key != key:
                done.append((key, digest.hexdigest()))
                key, digest = next_key, sha256()
            digest.update((("," if piece else "") + ids).encode())
        if len(done) > PIECE:
            yield _digests(done)
            done = []
    yield _digests([*done, (key, digest.hexdigest())])


def _digests(done: list[tuple[str | None, str]]) -> pa.RecordBatch:
    done = [d for d in done if d[0] is not None]
    return pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], pa.string()), pa.array([d for _, d in done], pa.string())], names=["key", "ends_sha256"])


def _key_text() -> Column:
    return F.concat_ws(":", *_KEY)


def _end_digests(beginnings: DataFrame, conversations: DataFrame) -> DataFrame:
    """key, ends_sha256: the ids of the conversations without further turns, ascending and joined by commas.

    Ids are sorted and joined in pieces by many tasks, as most conversations may end at one node.
    """
    last = beginnings.groupBy("conv_id").agg(F.max(F.struct(*_KEY)).alias("last"))
    nothing = F.struct(*[F.lit(0).cast("long").alias(c) for c in _KEY])
    ends = conversations.join(last, "conv_id", "left").select("conv_id", F.coalesce("last", nothing).alias("last"), F.lit(1).cast("long").alias("one"))
    ends = stored(ends.select("conv_id", "one", "last.*").withColumn("key", _key_text()), "ends")
    ends = with_running_totals(ends, ["conv_id"], {"number": "one"}, group="key")
    pieces = ends.groupBy("key", F.floor((F.col("number") - 1) / PIECE).alias("piece")).agg(F.array_sort(F.collect_list("conv_id")).alias("ids"))
    pieces = pieces.select("key", "piece", F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))
    return pieces.repartition("key").sortWithinPartitions("key", "piece").mapInArrow(_digest_ids, "key string, ends_sha256 string")


def _shorten(links: pd.DataFrame) -> pd.DataFrame:
    """Link each arc of a block to the first arc of another block that follows it, or to -1 at the end."""
    links = links.sort_values("arc")
    arc, after = links["arc"].to_numpy(), links["after"].to_numpy()
    place = np.minimum(np.searchsorted(arc, after), len(arc) - 1)
    inside = arc[place] == after
    target, steps = np.where(inside, place, np.arange(len(arc))), inside.astype(np.int64)
    while (target[target] != target).any():
        steps, target = steps + steps[target], target[target]
    after = after[target]
    return links.assign(after=after, steps=steps + (after >= 0))


def ranked(links: DataFrame) -> DataFrame:
    """`links` with `left`, the number of links from each arc to the end of the list.

    `links` has arc (0, 1, 2 and so on), after (the next arc, -1 at the end) and any further columns.
    """
    blocks = links.groupBy(F.shiftright("arc", BLOCK))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in links.schema)
    short = stored(blocks.applyInPandas(_shorten, f"{schema}, steps long"), "blocks")
    entered = short.where("after >= 0").select(F.col("after").alias("arc")).distinct()
    jumps = stored(short.join(entered, "arc", "left_semi").select("arc", "after", "steps"), "jumps")
    for _ in range(jumps.count().bit_length()):
        further = jumps.select(F.col("arc").alias("after"), F.col("after").alias("then"), F.col("steps").alias("more"))
        joined = jumps.join(further, "after", "left")
        jumps = stored(joined.select("arc", F.coalesce("then", F.lit(-1)).alias("after"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps")), "jumps")
    rest = jumps.select(F.col("arc").alias("after"), F.col("steps").alias("more"))
    return short.join(rest, "after", "left").withColumn("left", F.col("steps") + F.coalesce("more", F.lit(0))).drop("after", "steps", "more")


def _tour(nodes: DataFrame) -> DataFrame:
    """The arcs around the tree, linked; entering arcs have their node's leaf and saved values.

    `nodes` has id, first and last (children), previous (sibling), leaf and saved. Node i is entered by
    arc 2i and left by arc 2i + 1.
    """
    enter, leave = lambda c: F.col(c) * 2, lambda c: F.col(c) * 2 + 1
    zero = F.lit(0).cast("long")

    def link(arc: Column, after: Column, leaf: Column = zero, saved: Column = zero) -> Column:
        return F.struct(arc.alias("arc"), after.cast("long").alias("after"), leaf.alias("leaf"), saved.alias("saved"))

    links = F.array(
        link(enter("id"), F.coalesce(enter("first"), leave("id")), F.col("leaf"), F.col("saved")),
        F.when(F.col("previous").isNotNull(), link(leave("previous"), enter("id"))),
        F.when(F.col("last").isNotNull(), link(leave("last"), leave("id"))),
        F.when(F.col("id") == 0, link(leave("id"), F.lit(-1))),
    )
    return nodes.select(F.inline(F.filter(links, lambda l: l.isNotNull())))


def shared_beginnings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of turns that a conversation begins with, the empty one included.

    `turns` has conv_id, turn, role and text. Turns are taken in the order of `turn`, nulls first and equal
    ones by content; null roles and texts count as empty, and turns without conv_id are left out.
    `conversations` (conv_id) adds conversations without turns. Without any conversation the result is empty.

    Returns conv_id (the smallest of the node's conversations), depth (number of turns), parent_conv_id,
    n_convs, n_children, n_leaves (childless nodes in the subtree), saved_tokens (characters that the
    subtree stores once instead of once for each conversation), and ends_sha256 (digest of the ids of the
    conversations that end here).
    """
    members = turns.select("conv_id")
    members = stored((members if conversations is None else members.unionByName(conversations.select("conv_id"))).where("conv_id is not null").distinct(), "conversations")
    beginnings = _beginnings(turns)
    whole = members.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    zeros = {c: F.lit(0).cast("long") for c in (*_KEY, "chars")}
    nodes = beginnings.groupBy(*_KEY).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), *[F.first(c).alias(c) for c in ("chars", "parent_high", "parent_low")])
    nodes = nodes.unionByName(whole.withColumns(zeros), allowMissingColumns=True).withColumn("one", F.lit(1).cast("long"))
    nodes = with_running_totals(stored(nodes, "nodes"), ["conv_id", "depth"], {"number": "one"}).drop("one")
    nodes = stored(nodes.withColumn("id", F.col("number") - 1), "numbered-nodes")

    above = (F.col("depth") - 1).alias("depth"), F.col("parent_high").alias("high"), F.col("parent_low").alias("low")
    children = nodes.where("depth > 0").groupBy(*above).agg(F.count("*").alias("n_children"), F.min("id").alias("first"), F.max("id").alias("last"))
    parents = nodes.select(*[F.col(c).alias(f"_{c}") for c in _KEY], F.col("id").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    is_parent = (F.col("_depth") == F.col("depth") - 1) & (F.col("_high") == F.col("parent_high")) & (F.col("_low") == F.col("parent_low"))
    nodes = nodes.join(children, list(_KEY), "left").join(parents, is_parent, "left").select(
        "id", *_KEY, "conv_id", "parent", "parent_conv_id", "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children"), "first", "last",
        F.col("first").isNull().cast("long").alias("leaf"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"),
    )
    nodes = stored(with_running_totals(stored(nodes, "linked-nodes"), ["id"], {}, group="parent", before={"previous": "id"}), "siblings")

    arcs = ranked(_tour(nodes)).select("arc", (-F.col("left")).alias("place"), "leaf", "saved")
    passed = with_running_totals(stored(arcs, "arcs"), ["place"], {"leaves_passed": "leaf", "saved_passed": "saved"})
    below = lambda c, own: F.max(c) - F.min(c) + F.sum(own)
    totals = passed.groupBy(F.shiftright("arc", 1).alias("id")).agg(below("leaves_passed", "leaf").alias("n_leaves"), below("saved_passed", "saved").alias("saved_tokens"))
    ends = _end_digests(beginnings, members)
    return nodes.join(totals, "id").withColumn("key", _key_text()).join(ends, "key", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
