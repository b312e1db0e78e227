"""Finding benchmark passages in a corpus by SimHash fingerprints of windows as long as the passage.

For each benchmark item, windows of a document with as many words as the item are compared with it,
in three steps that each leave fewer:

1. A window can only resemble an item if they share a shingle. The places where a document has a
   shingle of the benchmark fix the windows worth a look: those in which it stands where the item has it.
2. These windows get a SimHash fingerprint. If two fingerprints of `BLOCKS` blocks differ in at most
   `RADIUS` bits, they differ in at most RADIUS // BLOCKS bits within some block. Looking up all values
   that near in each block therefore finds every item within the radius.
3. The exact similarity of the items found decides: shared over all shingles, each counted as often
   as it occurs.

Items of fewer than five words have no shingle. They are found where all their words stand in a row.

Texts are compared as words in lower case (A-Z), without punctuation.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.words import SHINGLE_WORDS, Words, arrow_texts, as_bytes, distinct, hashed_words, mix, pieces, separator_table, sequence_hashes

SIMILARITY = 0.8
#: Fingerprints of 128 bits. Windows with a similarity of 0.8 differ in 19 bits on average, and in over 31 once in 500.
BLOCKS, BLOCK_BITS, RADIUS = 8, 16, 31
#: Items that are searched for in one pass over the corpus; their index takes about a kilobyte each.
ITEMS_PER_PASS = 50_000

_SEPARATORS = separator_table(bytes(b for b in range(128) if not chr(b).isalnum()))
_FLIPS = np.array([sum(1 << b for b in bits) for n in range(RADIUS // BLOCKS + 1) for bits in combinations(range(BLOCK_BITS), n)], dtype=np.uint16)


def fingerprints(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """SimHash of runs of shingle hashes, each from its start to the next one's: rows of `BLOCKS` 16-bit blocks."""
    both = np.stack([mix(shingles), mix(~shingles)], axis=1)
    bits = np.unpackbits(both.view(np.uint8), axis=1).astype(np.int32) * 2 - 1
    return np.packbits(np.add.reduceat(bits, starts, axis=0) > 0, axis=1).view(np.uint16)


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Shared over all shingles of two lists, repeats included."""
    values, which = np.unique(np.concatenate([a, b]), return_inverse=True)
    counts_a, counts_b = np.bincount(which[: len(a)], minlength=len(values)), np.bincount(which[len(a) :], minlength=len(values))
    return float(np.minimum(counts_a, counts_b).sum() / np.maximum(counts_a, counts_b).sum())


@dataclass
class Benchmark:
    """The shingles of benchmark items, indexed by shingle and by fingerprint block.

    `short` has the items without shingles by their number of words: the sorted hashes of their word
    sequences, and their indexes in `item_ids`, where they follow the others.
    """

    item_ids: list
    shingles: list[np.ndarray]
    short: dict[int, tuple[np.ndarray, np.ndarray]]

    @staticmethod
    def of(item_ids: list, texts: list[str | None]) -> Benchmark:
        """Items without words are left out."""
        words = [hashed_words([t], _SEPARATORS).hashes for t in as_bytes(texts)]
        order = [i for i, w in enumerate(words) if len(w) >= SHINGLE_WORDS]
        shingles, short = [sequence_hashes(words[i], SHINGLE_WORDS) for i in order], {}
        for length in range(1, SHINGLE_WORDS):
            if own := [i for i, w in enumerate(words) if len(w) == length]:
                hashes = np.concatenate([sequence_hashes(words[i], length) for i in own])
                short[length] = np.sort(hashes), len(order) + np.argsort(hashes, kind="stable")
                order += own
        return Benchmark([item_ids[i] for i in order], shingles, short)

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.array([len(s) for s in self.shingles])

    @cached_property
    def places(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All shingles, sorted, with their item and their place in it."""
        flat = np.concatenate(self.shingles)
        order = np.argsort(flat, kind="stable")
        items = np.repeat(np.arange(len(self.shingles)), self.lengths)
        offsets = np.arange(len(flat)) - np.repeat(np.cumsum(self.lengths) - self.lengths, self.lengths)
        return flat[order], items[order], offsets[order]

    @cached_property
    def maybe(self) -> np.ndarray:
        """For the low bits of a shingle, whether any item has one with these bits."""
        table = np.zeros(1 << 20, dtype=bool)
        table[self.places[0] & np.uint64(len(table) - 1)] = True
        return table

    @cached_property
    def prints(self) -> np.ndarray:
        return fingerprints(np.concatenate(self.shingles), np.cumsum(self.lengths) - self.lengths)

    @cached_property
    def blocks(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each block: where the items with a value begin, and the items by value."""
        values = np.arange((1 << BLOCK_BITS) + 1)
        return [(np.searchsorted(np.sort(column), values), np.argsort(column, kind="stable")) for column in self.prints.T]

    def near(self, fingerprint: np.ndarray) -> np.ndarray:
        """The items whose fingerprint is within `RADIUS` bits."""
        found = []
        for (begin, items), value in zip(self.blocks, fingerprint, strict=True):
            wanted = (_FLIPS ^ value).astype(np.int64)
            wanted = wanted[begin[wanted + 1] > begin[wanted]]
            found += [items[begin[v] : begin[v + 1]] for v in wanted]
        near = distinct(np.concatenate(found)) if found else np.zeros(0, dtype=np.int64)
        return near[np.bitwise_count(self.prints[near] ^ fingerprint).sum(axis=1) <= RADIUS]

    def windows(self, shingles: np.ndarray, firsts: np.ndarray, lasts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and lengths of the distinct windows worth a look.

        `firsts` and `lasts` bound, for each place in `shingles`, the shingles of its document.
        """
        hits = np.flatnonzero(self.maybe[shingles & np.uint64(len(self.maybe) - 1)])
        known, items, offsets = self.places
        begin, end = np.searchsorted(known, shingles[hits]), np.searchsorted(known, shingles[hits], side="right")
        times = end - begin
        places = np.repeat(begin, times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        hits = np.repeat(hits, times)
        lengths = np.minimum(self.lengths[items[places]], lasts[hits] - firsts[hits])
        starts = np.clip(hits - offsets[places], firsts[hits], lasts[hits] - lengths)
        windows = np.unique(np.stack([starts, lengths], axis=1), axis=0)
        return windows[:, 0], windows[:, 1]


    def short_matches(self, words: Words) -> Iterator[tuple[int, int, int, int, float]]:
        """As `_search`, for the items without shingles."""
        for length, (hashes, items) in self.short.items():
            runs = sequence_hashes(words.hashes, length)
            runs_inside = np.flatnonzero(words.owners[: len(runs)] == words.owners[length - 1 :]) if len(runs) else np.zeros(0, dtype=np.int64)
            begin, end = (np.searchsorted(hashes, runs[runs_inside], side) for side in ("left", "right"))
            for at in np.flatnonzero(end > begin):
                first = runs_inside[at]
                owner = words.owners[first]
                for item in items[begin[at] : end[at]]:
                    yield owner, item, first - np.searchsorted(words.owners, owner), length, 1.0


MATCH_SCHEMA = "doc_id long, item_id long, first_word long, words long, similarity double"


def _search(benchmark: Benchmark, similarity: float, texts: list[bytes]) -> Iterator[tuple[int, int, int, int, float]]:
    """Index of the text and of the item, first word, number of words and similarity of each match."""
    words = hashed_words(texts, _SEPARATORS)
    yield from benchmark.short_matches(words)
    if not benchmark.shingles:
        return
    shingles, bounds = sequence_hashes(words.hashes, SHINGLE_WORDS), words.bounds()
    owners = words.owners[: len(shingles)]
    inside = owners == words.owners[SHINGLE_WORDS - 1 :]  # others run over the end of a text
    shingles = np.where(inside, shingles, np.uint64(0))
    starts, lengths = benchmark.windows(shingles, bounds[owners], np.maximum(bounds[owners + 1] - SHINGLE_WORDS + 1, bounds[owners] + 1))
    if not len(starts):
        return
    ends = np.cumsum(lengths)
    flat = shingles[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1])]
    prints, same = np.unique(fingerprints(flat, ends - lengths), axis=0, return_inverse=True)
    near = [benchmark.near(p) for p in prints]
    for start, length, which in zip(starts, lengths, same.reshape(-1), strict=True):
        for item in near[which]:
            alike = weighted_similarity(shingles[start : start + length], benchmark.shingles[item])
            if alike >= similarity:
                yield owners[start], item, start - bounds[owners[start]], length + SHINGLE_WORDS - 1, alike


def _matches(benchmark: Benchmark, similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(first + r[0], *r[1:]) for first, group in pieces(arrow_texts(batch["text"])) for r in _search(benchmark, similarity, group)]
            owners, items, *rest = zip(*rows, strict=True) if rows else [()] * 5
            columns = [batch["doc_id"].take(pa.array(owners, pa.int64())), pa.array([benchmark.item_ids[i] for i in items], pa.int64())]
            columns += [pa.array(c, t) for c, t in zip(rest, [pa.int64(), pa.int64(), pa.float64()], strict=True)]
            yield pa.record_batch(columns, names=["doc_id", "item_id", "first_word", "words", "similarity"])

    return run


def _clean(benchmark: Benchmark, similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean = np.ones(batch.num_rows, dtype=bool)
            for first, group in pieces(arrow_texts(batch["text"])):
                clean[[first + r[0] for r in _search(benchmark, similarity, group)]] = False
            yield batch.filter(pa.array(clean))

    return run


def benchmark_indexes(benchmark: DataFrame) -> Iterator[Benchmark]:
    """The items of a benchmark in parts of about `ITEMS_PER_PASS`, so that what every task holds stays bounded."""
    items = benchmark.select("item_id", "text").where("text is not null")
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))
    for part in range(passes):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == part).collect()
        index = Benchmark.of([r["item_id"] for r in rows], [r["text"] for r in rows])
        if index.item_ids:
            yield index


def find_passages(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The benchmark items that stand in each document: doc_id, item_id, first_word, words, similarity.

    One row per document and item, for the most similar place and the first of equals. Documents
    without a match, with null or empty text have no row; null items and those without words are not
    searched for. Items under five words match only where all their words follow each other. Repeated items are all reported. `docs` needs doc_id and text, `benchmark`
    item_id and text; further columns are ignored. A benchmark beyond `ITEMS_PER_PASS` items takes
    several passes over the corpus.
    """
    found = docs.sparkSession.createDataFrame([], MATCH_SCHEMA)
    for index in benchmark_indexes(benchmark):
        found = found.unionByName(docs.select("doc_id", "text").mapInArrow(_matches(index, similarity), MATCH_SCHEMA))
    best = Window.partitionBy("doc_id", "item_id").orderBy(F.desc("similarity"), "first_word", "words")
    return found.withColumn("place", F.row_number().over(best)).where("place = 1").drop("place")


def without_passages(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The rows of `docs` in which no benchmark item stands, columns unchanged; null texts stay."""
    for index in benchmark_indexes(benchmark):
        docs = docs.mapInArrow(_clean(index, similarity), docs.schema)
    return docs


def benchmark_passages(spark: SparkSession, tables: str) -> DataFrame:
    """The items of the `benchmark` table that stand in the `documents` table."""
    return find_passages(*(spark.read.parquet(f"{tables}/{t}.parquet") for t in ("documents", "benchmark")))
