"""The live order table: loads that appear as a whole, and day folders that can be swapped.

    <table>/order_date=<day>/load=<name>/   the orders of one day that one load brought
    <table>/_loads/                         a small file for every load, written last

A load's file says which folders it adds, which ones of earlier loads it replaces, and which message
positions it covers. Readers use the folders that were added and not replaced. So a load that was
interrupted leaves nothing behind that anyone reads, and a day can be rewritten while a stream goes on
adding to it. Replaced folders stay until someone deletes them; see `replaced_folders`.

Several streams and loads may add at the same time. Only one job at a time may replace folders.
"""

from __future__ import annotations

import datetime
import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import broadcast_if_few

POSITION = ("partition_id", "msg_offset")

#: What readers of curated.live_orders use; the table also has the position of each order's message.
LIVE_COLUMNS = ("order_id", "customer_id", "order_lines", "amount", "timestamp", "order_date")
_FILE_SCHEMA = (
    "order_id string, customer_id string, order_lines array<struct<product_id:string,volume:bigint,price:double>>, "
    "amount double, timestamp timestamp, partition_id int, msg_offset bigint"
)
_TABLE_SCHEMA = f"{_FILE_SCHEMA}, order_date date, load string"
_RANGE_SCHEMA = "partition_id int, block bigint, first_offset bigint, last_offset bigint"
_LOADS_SCHEMA = f"order_date date, load string, replaced string, {_RANGE_SCHEMA}"

#: Loads that hold one row per order, also across their days, begin with this.
_COMPACT = "compact-"
#: Positions are recorded as ranges within blocks of 2 ** _BLOCK offsets.
_BLOCK = 20


def _ranges(positions: DataFrame) -> DataFrame:
    """The unbroken ranges of message offsets, none across the border of a block."""
    # Each 64 neighbouring offsets become the bits of one number, so that few rows are left to sort.
    first_of_word = F.shiftleft(F.shiftright("msg_offset", 6), 6).alias("word")
    bit = F.expr("shiftleft(1L, cast(msg_offset & 63 as int))")
    words = positions.where("msg_offset is not null").groupBy("partition_id", first_of_word).agg(F.bit_or(bit).alias("bits"))

    def places(bits: Column) -> Column:
        return F.filter(F.sequence(F.lit(0), F.lit(63)), lambda place: F.getbit(bits, place) == 1)

    bits = F.col("bits")
    begins = places(bits.bitwiseAND(F.bitwise_not(F.shiftleft(bits, 1)))).alias("begin")
    ends = places(bits.bitwiseAND(F.bitwise_not(F.shiftrightunsigned(bits, 1)))).alias("end")
    runs = words.select("partition_id", "word", F.explode(F.arrays_zip(begins, ends)).alias("run"))
    return _joined_ranges(
        runs.select(
            "partition_id",
            F.shiftright("word", _BLOCK).alias("block"),
            (F.col("word") + F.col("run.begin")).alias("first_offset"),
            (F.col("word") + F.col("run.end")).alias("last_offset"),
        )
    )


def _joined_ranges(ranges: DataFrame) -> DataFrame:
    """Ranges with those that touch or overlap made one."""
    order = Window.partitionBy("partition_id", "block").orderBy("first_offset")
    reached = F.max("last_offset").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce((F.col("first_offset") > reached + 1).cast("int"), F.lit(1))
    numbered = ranges.withColumn("begins", begins).withColumn("run", F.sum("begins").over(order))
    joined = numbered.groupBy("partition_id", "block", "run")
    return joined.agg(F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset")).drop("run")


@dataclass(frozen=True)
class LiveOrders:
    """The live orders at one moment: the folders (day, load) that make up the table. Later loads don't show."""

    spark: SparkSession
    path: str
    folders: list[tuple[datetime.date, str]]

    def _where(self, keep: Callable[[datetime.date, str], bool]) -> LiveOrders:
        return replace(self, folders=[f for f in self.folders if keep(*f)])

    def days(self, first: datetime.date | None = None, last: datetime.date | None = None) -> LiveOrders:
        """The orders of the days from `first` to `last`."""
        return self._where(lambda day, load: (first is None or first <= day) and (last is None or day <= last))

    def compacted(self, yes: bool = True) -> LiveOrders:
        """The folders that a compaction wrote, or the others."""
        return self._where(lambda day, load: load.startswith(_COMPACT) == yes)

    def is_compact(self) -> bool:
        """Whether every order has one row."""
        return not self.compacted(False).folders

    def latest_day(self) -> datetime.date | None:
        return max((day for day, _ in self.folders), default=None)

    def rows(self) -> DataFrame:
        """The orders with the position of their message, copies included."""
        if not self.folders:
            return self.spark.createDataFrame([], _TABLE_SCHEMA)
        paths = [f"{self.path}/order_date={day}/load={load}" for day, load in sorted(self.folders)]
        return self.spark.read.schema(_TABLE_SCHEMA).option("basePath", self.path).parquet(*paths)

    def read(self) -> DataFrame:
        """LIVE_COLUMNS of the orders, copies included."""
        return self.rows().select(*LIVE_COLUMNS)


@dataclass(frozen=True)
class LiveTable:
    """The live order table in the folder `path`."""

    spark: SparkSession
    path: str

    def _existing(self, pattern: str) -> list[str]:
        """Paths below the table that match `pattern`."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{pattern}")
        found = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
        return [f.getPath().toString() for f in found or []]

    def _loads(self) -> DataFrame:
        if not self._existing("_loads"):
            return self.spark.createDataFrame([], _LOADS_SCHEMA)
        return self.spark.read.schema(_LOADS_SCHEMA).parquet(f"{self.path}/_loads")

    def now(self) -> LiveOrders:
        """The orders stored by now."""
        loads = self._loads().where("order_date is not null")
        named = loads.select("order_date", F.coalesce("load", "replaced").alias("load"), F.col("replaced").isNotNull().alias("gone"))
        # A few names per day, unless the table hasn't been compacted for very many loads.
        rows = named.groupBy("order_date", "load").agg(F.max("gone").alias("gone")).where("not gone").collect()
        return LiveOrders(self.spark, self.path, [(r["order_date"], r["load"]) for r in rows])

    def replaced_folders(self) -> list[str]:
        """Folders that later loads have replaced; they can be deleted once no running query reads them."""
        rows = self._loads().where("replaced is not null").select("order_date", "replaced").distinct().collect()
        return [f"{self.path}/order_date={r['order_date']}/load={r['replaced']}" for r in rows]

    def not_loaded(self, messages: DataFrame) -> DataFrame:
        """The messages at positions that no load covers."""
        if not self._existing("_loads"):
            return messages
        covered = _joined_ranges(self._loads().where("partition_id is not null")).alias("covered")
        block = F.shiftright("msg_offset", _BLOCK)
        inside = F.col("msg_offset").between(F.col("covered.first_offset"), F.col("covered.last_offset"))
        same = (messages["partition_id"] == F.col("covered.partition_id")) & (block == F.col("covered.block"))
        return messages.join(covered, same & inside, "left_anti")

    def add(self, orders: DataFrame, positions: DataFrame | None = None, replaced: LiveOrders | None = None, compact: bool = False) -> None:
        """Write `orders` as one load, in place of the folders of `replaced`.

        `orders` has LIVE_COLUMNS and, if known, the position of each order's message. `positions` has those
        that the load covers, so that `not_loaded` leaves them out. `compact` says that they have one row per
        order, also counting the other compact loads. Each day gets few files, a large one several.
        """
        load = f"{_COMPACT if compact else 'load-'}{uuid.uuid4().hex[:16]}"
        missing = {c: F.lit(None).cast(t) for c, t in zip(POSITION, ("int", "bigint")) if c not in orders.columns}
        rows = orders.withColumns(missing | {"load": F.lit(load)})
        rows.hint("rebalance", "order_date").write.mode("append").partitionBy("order_date", "load").parquet(self.path)
        days = [path.split("order_date=")[1].split("/")[0] for path in self._existing(f"order_date=*/load={load}")]
        changed = [(datetime.date.fromisoformat(day), load, None) for day in days]
        changed += [(day, None, old) for day, old in (replaced.folders if replaced else [])]
        entries = self.spark.createDataFrame(changed, "order_date date, load string, replaced string")
        ranges = self.spark.createDataFrame([], _RANGE_SCHEMA) if positions is None else _ranges(positions)
        # One file, so that all of the load shows at once. Its task gets the finished ranges only.
        entries.unionByName(ranges, allowMissingColumns=True).repartition(1).write.mode("append").parquet(f"{self.path}/_loads")

    def replace_days(self, orders: DataFrame, first: datetime.date | None = None, last: datetime.date | None = None, positions: DataFrame | None = None) -> None:
        """Replace the orders of the days from `first` to `last`; a day without new ones has none then."""
        day, wanted = F.col("order_date"), F.lit(True)
        if first is not None:
            wanted &= day >= F.lit(first)
        if last is not None:
            wanted &= day <= F.lit(last)
        new = orders.where(wanted)
        self.add(new, new if positions is None else positions, self.now().days(first, last))

    def compact(self) -> None:
        """Leave one row per order, with the smallest (timestamp, customer_id, amount), in few files per day.

        Only days with new loads, or with other copies of the orders in them, are rewritten. Loads that
        others add meanwhile are left for the next time.
        """
        now = self.now()
        new, settled = now.compacted(False), now.compacted()
        if not new.folders:
            return
        days = {day for day, _ in new.folders}
        # Hashes are shorter than ids. Two ids with the same hash only mean that more orders are looked at.
        id_hash = F.xxhash64("order_id").alias("id_hash")
        if settled.folders:
            moved = settled.rows().select(id_hash, "order_date").join(new.rows().select(id_hash), "id_hash", "left_semi")
            days |= {r["order_date"] for r in moved.select("order_date").distinct().collect()}
        touched = replace(now, folders=[f for f in now.folders if f[0] in days])
        rows = touched.rows().drop("load")
        # Few orders have copies; the others' lines needn't be sorted or compared.
        counted = rows.groupBy(id_hash).agg(F.count(F.lit(1)).alias("copies"))
        repeated = broadcast_if_few(counted.where("copies > 1").select("id_hash"))
        same = F.xxhash64("order_id") == F.col("id_hash")
        first = F.min(F.struct("timestamp", "customer_id", "amount", *POSITION, "order_lines", "order_date")).alias("kept")
        kept = rows.join(repeated, same, "left_semi").groupBy("order_id").agg(first).select("order_id", "kept.*")
        self.add(rows.join(repeated, same, "left_anti").unionByName(kept), replaced=touched, compact=True)

    def register(self, table: str, create: Callable[[str, str, str], None]) -> None:
        """Make the catalog table `table` show the folders of now.

        `create(table, path, columns)` registers it if it is missing. New folders are added before replaced
        ones are dropped, so that a query in between can see an order twice, but never miss one.
        """
        create(table, self.path, f"({_TABLE_SCHEMA}) USING parquet PARTITIONED BY (order_date, load)")
        now = {(str(day), load) for day, load in self.now().folders}
        shown = {tuple(p.split("=")[1] for p in r[0].split("/")) for r in self.spark.sql(f"SHOW PARTITIONS {table}").collect()}
        spec = lambda f: f"PARTITION (order_date = '{f[0]}', load = '{f[1]}')"
        if now - shown:
            self.spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(map(spec, sorted(now - shown)))}")
        if shown - now:
            self.spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {', '.join(map(spec, sorted(shown - now)))}")
        self.spark.catalog.refreshTable(table)
