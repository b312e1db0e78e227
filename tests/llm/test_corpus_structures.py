"""Manifest proofs, conversation tries and quality rules on small rows made up for the tests, odd ones included."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from orderlens.llm import manifest, mixing, prefix_trie, sweep

DOCUMENTS = "doc_id long, source string, lang string, n_chars long, text string, place string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def proofs(digests: list[str]) -> tuple[str, list[list[tuple[str, bool]]]]:
    """Root of a tree, and each leaf's siblings with whether they stand on the left."""
    ways, below = [[] for _ in digests], [[i] for i in range(len(digests))]
    while len(digests) > 1:
        for i in range(len(digests)):
            if i ^ 1 < len(digests):
                for leaf in below[i]:
                    ways[leaf].append((digests[i ^ 1], i % 2 == 1))
        digests = [sha("".join(digests[i : i + 2])) for i in range(0, len(digests), 2)]
        below = [sum(below[i : i + 2], []) for i in range(0, len(below), 2)]
    return digests[0], ways


def test_running_totals_cross_partitions(spark):
    rows = [(("a", None, "b")[min(i % 7, 2)], i, (None, i)[i % 5 > 0]) for i in range(400)]
    df = spark.createDataFrame(rows, "g string, i long, v long").repartition(3)
    got = {r.i: (r.total, r.last) for r in sweep.with_running_totals(df, ["i"], {"total": "v"}, group="g", before={"last": "v"}).collect()}
    expected, total, last = {}, defaultdict(int), {}
    for g, i, v in rows:
        total[g] += v or 0
        expected[i] = total[g], last.get(g)
        last[g] = v
    assert got == expected


@pytest.mark.parametrize("langs", [["en", None, "de", "é"], ["en"]])
def test_proofs_of_all_rows(spark, langs):
    # 1,500 rows of one language need more levels than one step builds.
    rows = [(i, None if i % 3 else "s", langs[min(i % 50, len(langs) - 1)], None if i % 11 == 0 else i, ("", None, "ä" * i)[i % 3], "clash") for i in range(1500)]
    rows += [rows[7], rows[7], (None, None, None, None, None, None)]
    df = spark.createDataFrame(rows, DOCUMENTS)
    leaves = df.select("doc_id", "lang", "place", manifest.row_digest().alias("leaf"))
    made = manifest.with_proofs(leaves).select("doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("siblings")), manifest.folded(F.col("leaf"), F.col("siblings"), F.col("place")))

    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    by_lang = defaultdict(list)
    for r in rows:
        by_lang[r[2]].append(((r[0] is not None, r[0] or 0), sha("".join(map(field, r[:5])))))
    order = sorted(by_lang, key=lambda l: (l is not None, (l or "").encode()))
    trees = {l: proofs([d for _, d in sorted(by_lang[l])]) for l in order}
    root, above = proofs([trees[l][0] for l in order])
    expected = []
    for l, on in zip(order, above):
        for ((known, i), leaf), way in zip(sorted(by_lang[l]), trees[l][1]):
            expected.append((i if known else None, leaf, trees[l][0], root, sha("".join(d for d, _ in way + on)), root))
    key = lambda r: (r[0] is not None, r[0], r[4])
    assert sorted((tuple(r) for r in made.collect()), key=key) == sorted(expected, key=key)


def test_changed_row_and_empty_table(spark):
    df = spark.createDataFrame([(i, "s", "en", 1, "t", "") for i in range(9)], DOCUMENTS)
    leaves = df.select("doc_id", "lang", manifest.row_digest().alias("leaf"), manifest.row_digest(text=F.lit("u")).alias("other"))
    proven = manifest.with_proofs(leaves).withColumn("folded", manifest.folded(F.col("other"), F.col("siblings"), F.col("place")))
    assert proven.where("folded = root").count() == 0 and proven.count() == 9
    assert manifest.with_proofs(leaves.limit(0)).count() == 0


def random_turns(seed: int) -> list[tuple]:
    """Conversations over few texts, so that many share their first turns; ids out of order, one very long thread."""
    draw = random.Random(seed)
    rows = []
    for conversation in draw.sample(range(10_000), 150):
        rows += [(conversation, turn, ("user", None)[turn % 2], draw.choice(["a", "bb", "", None])) for turn in range(draw.choice([1, 2, 3, 6]))]
    return rows + [(10_001, t, "user", "a") for t in range(300)] + [(10_002, None, "user", "bb"), (10_002, 0, "user", "a"), (None, 1, "user", "lost")]


def expected_trie(rows: list[tuple], silent: list[int]) -> list[tuple]:
    turns = {c: [] for c in silent}
    for c, turn, role, text in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0)):
        if c is not None:
            turns.setdefault(c, []).append((role or "", text or ""))
    members, children = defaultdict(list), defaultdict(set)
    for c, said in turns.items():
        for d in range(len(said) + 1):
            members[tuple(said[:d])].append(c)
            if d:
                children[tuple(said[: d - 1])].add(tuple(said[:d]))
    leaves, saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        below, own = children[node], members[node]
        leaves[node] = sum(leaves[b] for b in below) or 1
        saved[node] = sum(saved[b] for b in below) + (len(own) - 1) * (len(node[-1][1]) if node else 0)
        ends = ",".join(str(c) for c in sorted(own) if len(turns[c]) == len(node))
        rows.append((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(below), leaves[node], saved[node], sha(ends)))
    return sorted(rows)


@pytest.mark.parametrize("block", [prefix_trie.BLOCK, 3])
def test_trie_of_conversations(spark, monkeypatch, block):
    # Blocks of eight arcs leave most of the ranking to the joins between blocks.
    monkeypatch.setattr(prefix_trie, "BLOCK", block)
    rows = random_turns(block)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    silent = spark.createDataFrame([(20_000,), (20_001,)], "conv_id long")
    got = prefix_trie.shared_beginnings(turns, silent)
    assert sorted(tuple(r) for r in got.collect()) == expected_trie(rows, [20_000, 20_001])


def test_trie_without_turns(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie.shared_beginnings(turns).count() == 0
    alone = prefix_trie.shared_beginnings(turns, spark.createDataFrame([(5,), (3,)], "conv_id long")).collect()
    assert [tuple(r) for r in alone] == [(3, 0, None, 2, 0, 1, 0, sha("3,5"))]


def test_mix_of_documents_that_had_copies_before(spark):
    rows = [(i, "one two three", ("a", None)[i % 2], 9) for i in range(20)]
    docs = spark.createDataFrame([*rows, rows[0], (20, None, "a", 9)], "doc_id long, text string, source string, copies int")
    mixed = mixing.mixed_documents(docs)
    copies = {r.doc_id: r["copies"] for r in mixing.mix(docs).where("copies > 0").orderBy("copies").collect()}
    assert mixed.columns == ["doc_id", "text", "source", "copies"]
    assert {r.doc_id: r["copies"] for r in mixed.collect()} == copies and 20 not in copies
