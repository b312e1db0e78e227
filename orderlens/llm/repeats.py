"""Removing long byte strings that a corpus repeats, with suffix arrays.

Every byte goes that is covered by a string of `LENGTH` bytes which also starts elsewhere, in the same
document or another. Strings are judged on the input, not on what is left of it.

A suffix array of the whole corpus is neither possible nor needed. Each window of `LENGTH` bytes is
named after the smallest hash among its substrings of `GRAM` bytes. Equal windows have the same name,
so that neighbouring windows of one name form a segment, and only segments of one name have to be
compared. Names that occur once drop out, and equal segments are compared as one. The rest is dealt
into shards by name. Each shard is sorted by Larsson-Sadakane refinement and its common prefixes are
found as in Kasai's algorithm. The parts of a shard that is too large for one task are merged in pairs,
by binary search for the strings of one part in the suffix array of the other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.store import stored
from orderlens.llm.words import arrow_texts, byte_codes, mix, pieces, range_hashes, rolling_sums

LENGTH = 400
GRAM = 256
GRAMS = LENGTH - GRAM + 1
#: Bytes of segments that a shard holds on average, and at most in one part of it.
SHARD_BYTES = 1_000_000
PART_BYTES = 4_000_000

_CODES = byte_codes(lower=False)


def _window_names(grams: np.ndarray) -> np.ndarray:
    """The minimum of every `GRAMS` consecutive values, from running minima within blocks of that length."""
    count = len(grams) - GRAMS + 1
    blocks = np.full(-(-len(grams) // GRAMS) * GRAMS, np.iinfo(np.uint64).max, dtype=np.uint64)
    blocks[: len(grams)] = grams
    blocks = blocks.reshape(-1, GRAMS)
    ahead = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(behind[:count], ahead[GRAMS - 1 : GRAMS - 1 + count])


def segments(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """The segments of texts: text index, first window, number of windows (up to `LENGTH`), name, hash of
    the bytes, and whether the gram that gave the name occurs twice, so that windows may repeat inside."""
    data = np.frombuffer(b" ".join(texts) + b" ", dtype=np.uint8)
    lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    offsets = np.cumsum(lengths + 1) - lengths - 1
    long_enough = np.flatnonzero(lengths >= LENGTH)
    if not len(long_enough):
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(6))
    sums, at = rolling_sums(data, _CODES), np.arange(len(data) - GRAM + 1)
    grams = mix(range_hashes(sums, at, at + GRAM))
    names = _window_names(grams)
    change = np.zeros(len(names) + 1, dtype=bool)
    change[1 : len(names)] = names[1:] != names[:-1]
    change[offsets[long_enough]] = change[offsets[long_enough] + lengths[long_enough] - LENGTH + 1] = True
    edges = np.flatnonzero(change)
    starts, ends = edges[:-1], edges[1:]
    owners = np.searchsorted(offsets, starts, side="right") - 1
    inside = starts + LENGTH <= offsets[owners] + lengths[owners]
    starts, ends, owners = starts[inside], ends[inside], owners[inside]
    cuts = -(-(ends - starts) // LENGTH)
    row = np.repeat(np.arange(len(starts)), cuts)
    first = starts[row] + LENGTH * (np.arange(len(row)) - np.repeat(np.cumsum(cuts) - cuts, cuts))
    windows, owners, name = np.minimum(ends[row] - first, LENGTH), owners[row], names[first]
    span = np.arange(GRAMS)
    leftmost = first + (grams[first[:, None] + span] == name[:, None]).argmax(axis=1)
    last = first + windows - 1
    rightmost = last + GRAMS - 1 - (grams[last[:, None] + span[::-1]] == name[:, None]).argmax(axis=1)
    return owners, first - offsets[owners], windows, name.view(np.int64), mix(range_hashes(sums, first, last + LENGTH)).view(np.int64), leftmost != rightmost


SEGMENT_SCHEMA = "doc_id long, start int, windows int, name long, content long, twice boolean"


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, group in pieces(arrow_texts(batch["text"])):
            owners, start, windows, name, content, twice = segments(group)
            ids = batch["doc_id"].take(pa.array(owners + first))
            columns = [ids, pa.array(start, pa.int32()), pa.array(windows, pa.int32()), pa.array(name), pa.array(content), pa.array(twice.astype(bool))]
            yield pa.record_batch(columns, names=["doc_id", "start", "windows", "name", "content", "twice"])


def _eight_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number that sorts like them."""
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    value = np.zeros(len(data), dtype=np.uint64)
    for k in range(8):
        value = (value << np.uint64(8)) | padded[k : k + len(data)]
    return value


def suffix_array(data: np.ndarray, depth: int = LENGTH) -> np.ndarray:
    """All positions, sorted by at least `depth` bytes from there on.

    Positions are first sorted by eight bytes. Each round doubles the length: positions that are still
    tied are sorted by the rank of the position as many bytes further on.
    """
    count, known = len(data), 8
    value = _eight_bytes(data)
    order = np.argsort(value, kind="stable")
    first = np.concatenate([[True], np.diff(value[order]) != 0])
    rank = np.empty(count, dtype=np.int64)
    rank[order] = np.maximum.accumulate(np.where(first, np.arange(count), 0))
    while known < depth:
        tied = np.flatnonzero(~(first & np.append(first[1:], True)))
        if not len(tied):
            break
        own = order[tied]
        further = np.where(own + known < count, rank[np.minimum(own + known, count - 1)] + 1, 0)
        both = rank[own] * (count + 1) + further
        sort = np.argsort(both)
        order[tied], both = own[sort], both[sort]
        first[tied] = np.concatenate([[True], both[1:] != both[:-1]])
        rank[order[tied]] = np.maximum.accumulate(np.where(first[tied], tied, 0))
        known *= 2
    return order


def common_lengths(a: np.ndarray, at_a: np.ndarray, b: np.ndarray, at_b: np.ndarray, most: int) -> np.ndarray:
    """How many bytes, up to `most`, are equal from positions of `a` and of `b` on."""
    most_each = np.minimum(most, np.minimum(len(a) - at_a, len(b) - at_b))
    words_a, words_b = _eight_bytes(a), _eight_bytes(b)
    length, open_ones = np.zeros(len(at_a), dtype=np.int64), np.arange(len(at_a))
    while len(open_ones):
        reached = length[open_ones]
        differ = words_a[np.minimum(at_a[open_ones] + reached, len(a) - 1)] ^ words_b[np.minimum(at_b[open_ones] + reached, len(b) - 1)]
        equal = sum((differ < np.uint64(1 << (64 - 8 * k))).astype(np.int64) for k in range(1, 8)) + (differ == 0)
        length[open_ones] = reached + equal
        open_ones = open_ones[(equal == 8) & (reached + 8 < most_each[open_ones])]
    return np.minimum(length, most_each)


def repeated_inside(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Of the positions in `order`, a suffix array or a part of one, those whose string occurs again in it.

    As in Kasai's algorithm, a position's common prefix with the one sorted before it is one byte
    shorter than that of the position to its left, if the two before them are neighbours as well. Only
    the first of each such run is compared byte by byte.
    """
    before = np.full(len(data) + 1, -2, dtype=np.int64)
    before[order[1:]] = order[:-1]
    has = before[:-1] >= 0
    follows = has.copy()
    follows[1:] &= has[:-1] & (before[1:-1] == before[:-2] + 1)
    follows[:1] = False
    heads = np.flatnonzero(has & ~follows)
    length = np.zeros(len(data), dtype=np.int64)
    length[heads] = common_lengths(data, heads, data, before[heads], 2 * LENGTH)
    head = np.maximum.accumulate(np.where(has & ~follows, np.arange(len(data)), 0))
    length = np.where(has, length[head] - (np.arange(len(data)) - head), 0)
    again = np.zeros(len(data), dtype=bool)
    same = np.flatnonzero(length >= LENGTH)
    again[same] = again[before[same]] = True
    return again


def repeated_in(data: np.ndarray, starts: np.ndarray, other: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Which strings of `data` at `starts` also stand in `other` at a position of its suffix array `order`."""
    low, high = np.zeros(len(starts), dtype=np.int64), np.full(len(starts), len(order), dtype=np.int64)
    found = np.zeros(len(starts), dtype=bool)
    while len(open_ones := np.flatnonzero((low < high) & ~found)):
        middle = (low[open_ones] + high[open_ones]) // 2
        own, its = starts[open_ones], order[middle]
        length = common_lengths(data, own, other, its, LENGTH)
        found[open_ones] = length == LENGTH
        step = np.minimum(length, LENGTH - 1)
        after = data[own + step] > other[its + step]
        low[open_ones], high[open_ones] = np.where(after, middle + 1, low[open_ones]), np.where(after, high[open_ones], middle)
    return found


def _windows_of(lengths: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Whether a window starts at each byte of segments that stand one after the other."""
    starts = np.cumsum(lengths) - lengths
    return np.arange(lengths.sum()) - np.repeat(starts, lengths) < np.repeat(windows, lengths)


def _compare_shard(table: pa.Table) -> pa.Table:
    """Repeated windows of a shard's part, or of two parts against each other, as ranges within segments."""
    parts = []
    for part in sorted(set(table["part"].to_pylist())):
        own = table.filter(pa.compute.equal(table["part"], part))
        contents = own["bytes"].to_pylist()
        lengths = np.fromiter(map(len, contents), dtype=np.int64, count=len(contents))
        data = np.frombuffer(b"".join(contents), dtype=np.uint8)
        is_window = _windows_of(lengths, own["windows"].to_numpy())
        order = suffix_array(data)
        parts.append((own, lengths, data, is_window, order[is_window[order]]))
    rows = []
    for i, (own, lengths, data, is_window, order) in enumerate(parts):
        if len(parts) == 1:
            again = repeated_inside(data, order)
        else:
            again, starts = np.zeros(len(data), dtype=bool), np.flatnonzero(is_window)
            again[starts] = repeated_in(data, starts, parts[1 - i][2], parts[1 - i][4])
        offsets = np.cumsum(lengths) - lengths
        edges = np.diff(np.concatenate([[False], again, [False]]).astype(np.int8))
        begin, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        segment = np.searchsorted(offsets, begin, side="right") - 1
        rows.append(pa.table([own["name"].take(segment), own["content"].take(segment), pa.array(begin - offsets[segment]), pa.array(end - offsets[segment])], names=["name", "content", "from", "to"]))
    return pa.concat_tables(rows)


def _contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(w["name"], w["content"], w["windows"], text[w["start"] : w["start"] + w["windows"] + LENGTH - 1]) for text, wanted in zip(arrow_texts(batch["text"]), batch["wanted"].to_pylist(), strict=True) for w in wanted]
        columns = zip(*rows, strict=True) if rows else [()] * 4
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, [pa.int64(), pa.int64(), pa.int32(), pa.binary()], strict=True)], names=["name", "content", "windows", "bytes"])


def repeated_windows(docs: DataFrame) -> DataFrame:
    """doc_id, from, to: ranges of positions at which a string of `LENGTH` bytes starts that also starts elsewhere."""
    found = docs.mapInArrow(_segments, SEGMENT_SCHEMA)
    names = found.groupBy("name").agg(F.sum(F.when(F.col("twice"), 2).otherwise(1)).alias("times")).where("times > 1").select("name")
    found = stored(found.join(names, "name"), "named-segments")
    distinct = found.groupBy("name", "content").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("doc_id", "start", "windows")).alias("first"), F.max("twice").alias("twice"))
    distinct = stored(distinct, "distinct-segments")
    unsettled = distinct.groupBy("name").agg(F.count(F.lit(1)).alias("contents"), F.max("twice").alias("any_twice")).where("contents > 1 or any_twice").select("name")

    wanted = distinct.join(unsettled, "name").select("first.doc_id", F.struct("name", "content", "first.start", "first.windows").alias("wanted"))
    wanted = wanted.groupBy("doc_id").agg(F.collect_list("wanted").alias("wanted"))
    texts = docs.join(wanted, "doc_id").dropDuplicates(["doc_id"]).select("text", "wanted")
    contents = stored(texts.mapInArrow(_contents, "name long, content long, windows int, bytes binary"), "segment-contents")
    size = F.sum(F.length("bytes"))
    shards = 1 + (contents.agg(size).first()[0] or 0) // SHARD_BYTES
    contents = contents.withColumn("shard", F.pmod(F.xxhash64("name"), F.lit(shards)))
    parts = contents.groupBy("shard").agg(F.ceil(size / PART_BYTES).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("content"), F.col("parts")).cast("int")
    meetings = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda k: F.struct(F.least(k, F.col("part")).alias("a"), F.greatest(k, F.col("part")).alias("b")))
    tasks = contents.join(parts, "shard").withColumn("part", part).withColumn("task", F.explode(meetings))
    inside = tasks.groupBy("shard", "task").applyInArrow(_compare_shard, "name long, content long, from long, to long")

    copies = distinct.where("copies > 1").select("name", "content", F.lit(0).cast("long").alias("from"), F.col("first.windows").cast("long").alias("to"))
    single = distinct.where("copies = 1").select("name", "content")
    repeated = copies.unionByName(inside.join(single, ["name", "content"]))
    return found.join(repeated, ["name", "content"]).select("doc_id", (F.col("start") + F.col("from")).alias("from"), (F.col("start") + F.col("to")).alias("to"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, found in zip(arrow_texts(batch["text"]), batch["found"].to_pylist(), strict=True):
            edges = np.zeros(len(text) + 1, dtype=np.int64)
            for span in found or ():
                edges[span["from"]] += 1
                edges[min(span["to"] + LENGTH - 1, len(text))] -= 1
            gone = np.concatenate([[False], np.cumsum(edges)[:-1] > 0, [False]])
            begin, end = np.flatnonzero(~gone[:-1] & gone[1:]), np.flatnonzero(gone[:-1] & ~gone[1:])
            kept = np.frombuffer(text, dtype=np.uint8)[~gone[1:-1]].tobytes() if len(begin) else text
            rows.append((len(text), kept, [{"from": int(a), "to": int(b)} for a, b in zip(begin, end, strict=True)]))
        sizes, kept, spans = zip(*rows, strict=True) if rows else ((), (), ())
        span = pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())]))
        yield pa.record_batch([batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(kept, pa.binary()), pa.array(spans, span)], names=["doc_id", "n_bytes", "kept", "removed"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, kept (the bytes that are left) and removed (ranges of bytes) for every document.

    Texts are taken as UTF-8, and a cut may fall inside a character; null counts as empty. Rows that
    repeat a doc_id must have the same text, all of which then stands elsewhere. Rows without a doc_id
    are left out. An empty table gives an empty result; further columns are ignored.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    found = repeated_windows(docs).groupBy("doc_id").agg(F.collect_list(F.struct("from", "to")).alias("found"))
    return docs.join(found, "doc_id", "left").select("doc_id", "text", "found").mapInArrow(_cut, "doc_id long, n_bytes long, kept binary, removed array<struct<from: long, to: long>>")


def document_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document of the `documents` table without strings that stand elsewhere too.

    `text` is that text; where a cut fell inside a character, the rest of it is a replacement character.
    The digest is of the bytes as they are left.
    """
    cut = without_repeats(spark.read.parquet(f"{tables}/documents.parquet"))
    removed = F.col("n_bytes") - F.length("kept")
    return cut.select("doc_id", "n_bytes", removed.cast("long").alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"), F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))
