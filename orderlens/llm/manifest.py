"""A Merkle tree over a dataset, with a proof for every row.

Rows become leaves. Those of one language form a tree in the order of their ids, and the roots of the
languages form another one on top, so that a single digest stands for the dataset. A row's proof is the
list of the digests that, folded with its own, give that root: whoever knows the root can check a row
without the others.

Proofs are found by pointer jumping. Every node first points to its parent and holds its own sibling. A
join of the nodes with themselves doubles the distance and appends the siblings of the node pointed to,
until the leaves point past the root. Only nodes that a leaf can land on are kept, so these tables
shrink fast.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.store import stored
from orderlens.llm.sweep import with_running_totals

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: So many levels are built in one step, from groups of 2 ** LEVELS nodes.
LEVELS = 10
#: Number of the tree over the languages' roots; the others count from 0.
TOP = -1

_NODE = "tree long, level int, place long, height int, digest binary, sibling binary"


def row_digest(**changed: Column) -> Column:
    """SHA-256 of a row's FIELDS in hexadecimal: `-` for null, else the bytes' number, a colon and the value.

    `changed` replaces fields by other values.
    """
    texts = [changed.get(f, F.col(f)).cast("string") for f in FIELDS]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _height(leaves: str) -> Column:
    """Levels above the leaves until one node remains."""
    return F.when(F.col(leaves) > 1, F.length(F.bin(F.col(leaves) - 1))).otherwise(0).cast("int")


def _build_levels(nodes: pd.DataFrame) -> pd.DataFrame:
    """All nodes of up to LEVELS levels above neighbouring nodes, with their siblings (empty: none; null: not yet known)."""
    nodes = nodes.sort_values("place")
    tree, level, place, height = (int(nodes[c].iloc[0]) for c in ("tree", "level", "place", "height"))
    digests, rows = [bytes(d) for d in nodes["digest"]], []
    for level in range(level, min(level + LEVELS, height)):
        siblings = [digests[i ^ 1] if i ^ 1 < len(digests) else b"" for i in range(len(digests))]
        rows += [(tree, level, place + i, height, d, s) for i, (d, s) in enumerate(zip(digests, siblings))]
        digests = [sha256("".join(d.hex() for d in digests[i : i + 2]).encode()).digest() for i in range(0, len(digests), 2)]
        place >>= 1
    top = int(nodes["level"].iloc[0]) + LEVELS
    rows.append((tree, min(top, height), place, height, digests[0], None))
    return pd.DataFrame(rows, columns=["tree", "level", "place", "height", "digest", "sibling"])


def _nodes(leaves: DataFrame) -> DataFrame:
    """All nodes of the trees whose leaves (tree, place, height, digest) are given; only roots have no sibling at all."""
    tallest = leaves.agg(F.max("height")).first()[0] or 0
    todo, made = leaves.withColumn("level", F.lit(0)), None
    for level in range(0, tallest + 1, LEVELS):
        groups = todo.groupBy("tree", F.shiftright("place", LEVELS))
        built = stored(groups.applyInPandas(_build_levels, _NODE), "tree-nodes")
        complete = built.where("sibling is not null or level = height")
        made = complete if made is None else made.unionByName(complete)
        todo = built.where((F.col("level") == level + LEVELS) & (F.col("height") > F.col("level")))
    return made


def _node(tree, level, place) -> Column:
    return F.struct(tree.cast("long").alias("tree"), level.cast("int").alias("level"), place.cast("long").alias("place"))


def _pointers(nodes: DataFrame) -> DataFrame:
    """node, up, siblings: each node with its parent, null for roots, and its sibling."""
    tree, level, place = F.col("tree"), F.col("level"), F.col("place")
    up = F.when(level < F.col("height"), _node(tree, level + 1, F.shiftright(place, 1)))
    return nodes.select(_node(tree, level, place).alias("node"), up.alias("up"), F.when(up.isNotNull(), F.array("sibling")).otherwise(F.array().cast("array<binary>")).alias("siblings"))


def _jumped(rows: DataFrame, pointers: DataFrame) -> DataFrame:
    """`rows` pointing to where the nodes they point to point, with the siblings passed on the way."""
    further = pointers.select(F.col("node").alias("_node"), F.col("up").alias("_up"), F.col("siblings").alias("_siblings"))
    joined = rows.join(further, F.col("up") == F.col("_node"), "left")
    siblings = F.concat("siblings", F.coalesce("_siblings", F.array().cast("array<binary>")))
    return joined.withColumns({"up": F.col("_up"), "siblings": siblings}).drop("_node", "_up", "_siblings")


def with_proofs(leaves: DataFrame) -> DataFrame:
    """`leaves` with subroot, root, place and siblings.

    `leaves` has lang, doc_id, leaf (a digest in hexadecimal) and any further columns; columns named like
    the added ones are replaced. Null languages form
    a tree of their own, ordered first, and null ids come first in their tree. Rows that repeat an id are
    leaves of their own, ordered by digest. `siblings` are the digests next to the way to the root, empty
    where there is none; the bits of `place`, lowest first, say whether the way is on their right. An
    empty table stays empty.
    """
    columns = [f"_given.{c}" for c in leaves.columns if c not in ("subroot", "root", "place", "siblings")]
    rows = leaves.select(F.struct("*").alias("_given"), "lang", "doc_id", "leaf", F.lit(1).cast("long").alias("_one"))
    rows = stored(rows, "leaves")
    rows = with_running_totals(rows, ["doc_id", "leaf"], {"_place": "_one"}, group="lang")
    langs = stored(rows.groupBy("lang").agg(F.max("_place").alias("_leaves")).select("lang", _height("_leaves").alias("height"), F.lit(1).cast("long").alias("one")), "languages")
    langs = with_running_totals(langs, ["lang"], {"tree": "one"}).select(F.col("lang").alias("_lang"), (F.col("tree") - 1).alias("tree"), "height")
    rows = rows.join(langs, F.col("lang").eqNullSafe(F.col("_lang"))).withColumn("_place", F.col("_place") - 1)
    trees = _nodes(rows.select("tree", F.col("_place").alias("place"), "height", F.unhex("leaf").alias("digest")))

    subroots = trees.where("level = height").select("tree", F.col("level").alias("_level"), "digest")
    height = langs.agg(F.count("*").alias("n")).select(_height("n")).first()[0]
    top = _nodes(subroots.select(F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("place"), F.lit(height).alias("height"), "digest"))
    # A language's root is a leaf of the top tree, and goes on from there.
    joints = _pointers(top.where("level = 0")).join(subroots, F.col("node.place") == F.col("tree")).select(_node(F.col("tree"), F.col("_level"), F.lit(0)).alias("node"), "up", "siblings")
    inner = _pointers(trees.where("level < height")).unionByName(joints)
    pointers = inner.where("node.level > 0").unionByName(_pointers(top.where("level > 0")))

    first = inner.where("node.level = 0").withColumnsRenamed({"node": "_leaf"})
    rows = rows.join(first, (F.col("_leaf.tree") == F.col("tree")) & (F.col("_leaf.place") == F.col("_place"))).drop("_leaf")
    way, distance = (trees.agg(F.max("height")).first()[0] or 0) + height, 1
    while distance < way:
        pointers = stored(pointers, "pointers")
        rows = _jumped(rows, pointers)
        distance *= 2
        landing = pointers.where((F.col("node.tree") == TOP) | (F.col("node.level") % distance == 0))
        pointers = _jumped(landing, pointers)

    root = top.where("level = height").first()
    root = F.lit(root and root["digest"].hex()).cast("string")
    roots = subroots.select(F.col("tree").alias("_tree"), F.lower(F.hex("digest")).alias("subroot"))
    place = F.col("_place") + F.expr("shiftleft(tree, height)")
    return rows.join(roots, F.col("tree") == F.col("_tree")).select(*columns, "subroot", root.alias("root"), place.alias("place"), "siblings")


def _hex(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def folded(leaf: Column, siblings: Column, place: Column) -> Column:
    """The root that a leaf (hexadecimal) and the proof of its place give."""

    def fold(state: Column, sibling: Column) -> Column:
        other = _hex(sibling)
        pair = F.when(state["place"] % 2 == 1, F.concat(other, state["digest"])).otherwise(F.concat(state["digest"], other))
        return F.struct(F.sha2(pair, 256).alias("digest"), F.shiftright(state["place"], 1).alias("place"))

    return F.aggregate(siblings, F.struct(leaf.alias("digest"), place.alias("place")), fold, lambda state: state["digest"])


def proof_digest(siblings: Column) -> Column:
    """SHA-256 of the siblings' hexadecimal digests, one after another."""
    return F.sha2(F.array_join(F.transform(siblings, _hex), ""), 256)
