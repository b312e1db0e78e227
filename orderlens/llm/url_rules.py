"""Filtering URLs by a list of host and path rules that may have many millions of entries.

The list is one file with the rules' sorted 64-bit xxhash keys, followed by the rules themselves.
Spark hands the file to every executor, where tasks map it into memory: its pages are shared between
them and are read only where a search touches them. A batch of URLs is looked up by one vectorised
binary search, and every hit is confirmed on the stored text, since different texts can have the same
key.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.session import fresh_folder

#: A rule is a verdict, a host and a path, such as ("block", "example.com", "/de/").
DEFAULT_RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]


def rule_file(rules: Iterable[tuple[str, str, str]]) -> bytes:
    """The contents of the rule file. Of rules with the same host and path the last counts."""
    verdicts = {f"{host}{path}".encode(): verdict for verdict, host, path in rules}
    names = sorted(verdicts, key=lambda name: (xxhash.xxh64_intdigest(name), name))
    keys = np.array([xxhash.xxh64_intdigest(name) for name in names], dtype=np.uint64)
    ends = np.cumsum([0, *map(len, names)], dtype=np.int64)
    blocked = np.array([verdicts[name] == "block" for name in names], dtype=np.uint8)
    return b"".join([np.int64(len(names)).tobytes(), keys.tobytes(), ends.tobytes(), blocked.tobytes(), *names])


@dataclass
class RuleIndex:
    """A rule file in memory or mapped into it."""

    keys: np.ndarray
    ends: np.ndarray
    blocked: np.ndarray
    names: np.ndarray

    @staticmethod
    def of(data: np.ndarray) -> RuleIndex:
        count = int(data[:8].view(np.int64)[0])
        keys, ends, blocked, names = np.split(data[8:], np.cumsum([8 * count, 8 * count + 8, count]))
        return RuleIndex(keys.view(np.uint64), ends.view(np.int64), blocked, names)

    def name(self, at: int) -> bytes:
        return self.names[self.ends[at] : self.ends[at + 1]].tobytes()

    def find(self, names: list[bytes]) -> np.ndarray:
        """The place of each name in the index, -1 for those that aren't in it."""
        wanted = np.fromiter(map(xxhash.xxh64_intdigest, names), dtype=np.uint64, count=len(names))
        at, found = np.searchsorted(self.keys, wanted), np.full(len(names), -1, dtype=np.int64)
        for i in np.flatnonzero(self.keys[np.minimum(at, len(self.keys) - 1)] == wanted) if len(self.keys) else ():
            place = at[i]
            while place < len(self.keys) and self.keys[place] == wanted[i]:
                if self.name(place) == names[i]:
                    found[i] = place
                place += 1
        return found


def candidates(host: str, path: str, path_lengths: list[int]) -> list[bytes]:
    """All rules that would fit a URL: its host and the domains above it, with the beginnings of its path."""
    labels = host.split(".")
    starts = [path[:n] for n in path_lengths if n <= len(path)]
    return [f"{'.'.join(labels[k:])}{start}".encode() for k in range(len(labels)) for start in starts]


def _judge(file_name: str, path_lengths: list[int]):
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = RuleIndex.of(np.memmap(SparkFiles.get(file_name), dtype=np.uint8, mode="r"))
        for batch in batches:
            asked = [candidates(h, p, path_lengths) for h, p in zip(batch["host"].to_pylist(), batch["path"].to_pylist(), strict=True)]
            found = iter(index.find([name for names in asked for name in names]))
            best = []
            for names in asked:
                places = [(len(name), next(found)) for name in names]
                best.append(max((p for p in places if p[1] >= 0), default=(0, None))[1])
            rules = [None if at is None else index.name(at).decode() for at in best]
            blocked = [None if at is None else bool(index.blocked[at]) for at in best]
            yield pa.record_batch([*batch.columns, pa.array(rules, pa.string()), pa.array(blocked, pa.bool_())], names=["page_id", "host", "path", "rule", "blocked"])

    return judge


def _url_part(group: int) -> Column:
    return F.coalesce(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))


def share_file(spark: SparkSession, contents: bytes, name: str) -> str:
    """Write a file to the cluster's shared folder and hand it to all executors; returns its name there."""
    folder = fresh_folder(spark, name)
    file_name = f"{folder.rsplit('/', 1)[1]}.bin"
    java = spark.sparkContext._jvm
    path = java.org.apache.hadoop.fs.Path(f"{folder}/{file_name}")
    out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    out.write(bytearray(contents))
    out.close()
    spark.sparkContext.addFile(f"{folder}/{file_name}")
    return file_name


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str, str]], otherwise: str = "allow") -> DataFrame:
    """page_id, host, path, rule, verdict for every row of `pages` (page_id, url).

    A rule fits its host and all subdomains, if the URL's path starts with the rule's; the longest
    counts. URLs that no rule fits have a null rule and the verdict `otherwise`. Null URLs and those
    without `://` have an empty host and path. Repeated rows are judged alike.
    """
    rules = list(rules)
    file_name = share_file(pages.sparkSession, rule_file(rules), "url-rules")
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    parts = pages.select("page_id", F.translate(_url_part(1), letters, letters.lower()).alias("host"), _url_part(2).alias("path"))
    judged = parts.mapInArrow(_judge(file_name, sorted({len(path) for _, _, path in rules})), "page_id long, host string, path string, rule string, blocked boolean")
    verdict = F.when(F.col("blocked"), "block").when(~F.col("blocked"), "allow").otherwise(otherwise)
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"))


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Which URLs of the `pages` table the default rules allow."""
    return judge_urls(spark.read.parquet(f"{tables}/pages.parquet"), DEFAULT_RULES)
