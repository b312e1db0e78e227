"""Storage zones and the idempotent writes into them.

A zone root holds:
  raw/<name>             landed records as Parquet, no row stored twice
  cleansed (database)    cleansed.customer, a catalog table, insert-only
  curated/live_orders    accepted live orders, partitioned by order_date
  curated/order_history  curated order history, partitioned by order_date
  quarantine/<name>      rejected records with a reason

Parquet tables have no MERGE, so inserts are anti-joins against what is stored
followed by an append: running a load again adds nothing. The history load also replaces
the order_date partitions in which a stored copy gives way to an earlier one (dynamic
partition overwrite). For live orders see `live_table`.
"""

from __future__ import annotations

import datetime
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..operators.customers import cleanse_customers
from ..operators.history import history_candidates, history_rejects, keep_first_copy
from .live_table import LiveTable
from .tables import broadcast_if_few

CUSTOMER_TABLE_SCHEMA = "customer_id string, company_name string, specialized_industries array<string>"

HISTORY_TABLE_SCHEMA = (
    "order_id string, customer_id string, order_lines array<struct<product_id:string,volume:bigint,price:double>>, "
    "amount double, timestamp timestamp, source_file string, source_line bigint, order_date date"
)

#: Marks catalog tables over a folder that one run of a job made for itself.
_OF_ONE_RUN = "orderlens.one_run"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def _null_safe_keys(left: DataFrame, right: DataFrame) -> list:
    return [left[c].eqNullSafe(right[c]) for c in left.columns]


def land_raw(spark: SparkSession, incoming: DataFrame, path: str, file_column: str = "source_file") -> DataFrame:
    """Append to the raw zone at `path` the rows not stored yet, as landed; return them.

    A row equal in all columns (nulls equal to nulls) to a stored row or to an
    earlier row of the same batch is not written again, so landing the same or
    overlapping rows twice adds nothing. The zone is partitioned by the landed
    file name: a row can only equal stored rows of its own file, so a landing
    reads back just the partitions of the files it brings.
    """
    columns = incoming.columns
    distinct = incoming.dropDuplicates()
    if path_exists(spark, path):
        files = [r[0] for r in distinct.select(file_column).distinct().collect()]
        stored = spark.read.schema(incoming.schema).parquet(path).where(F.col(file_column).isin(files))
        new = distinct.join(stored.select(*columns), _null_safe_keys(distinct, stored), "left_anti")
    else:
        new = distinct
    new = new.checkpoint()
    new.write.mode("append").partitionBy(file_column).parquet(path)
    return new.select(*columns)


def read_raw(spark: SparkSession, path: str, columns: list[str], file_column: str = "source_file") -> DataFrame:
    """The raw zone at `path` with its columns in landed order."""
    stored = spark.read.parquet(path).schema
    # A partition column's type is guessed from its values, and file names may look like dates.
    fields = [StructField(f.name, StringType() if f.name == file_column else f.dataType) for f in stored]
    return spark.read.schema(StructType(fields)).parquet(path).select(*columns)


@dataclass
class Zones:
    """Locations of the storage zones under one root folder.

    `one_run` says that the folder was made for a single run of a job. The catalog
    names of such tables may be taken over later; those of lasting tables may not.
    """

    spark: SparkSession
    root: str
    database: str = "cleansed"
    one_run: bool = False

    def raw(self, name: str) -> str:
        return f"{self.root}/raw/{name}"

    def curated(self, name: str) -> str:
        return f"{self.root}/curated/{name}"

    def quarantine(self, name: str) -> str:
        return f"{self.root}/quarantine/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"

    @property
    def customer_table(self) -> str:
        return f"{self.database}.customer"

    def _create(self, table: str, path: str, columns: str = "") -> None:
        """Register the external table at `path` unless it is; a name that lasting data elsewhere has is an error."""
        if self.spark.catalog.tableExists(table):
            about = {r["col_name"]: r["data_type"] for r in self.spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
            location = about.get("Location", "")
            if location.rstrip("/").endswith(path.split("://")[-1].rstrip("/")):
                return
            if _OF_ONE_RUN not in about.get("Table Properties", ""):
                raise ValueError(f"{table} is registered at {location}, not at {path}")
            self.spark.sql(f"DROP TABLE {table}")
        marks = f"TBLPROPERTIES ('{_OF_ONE_RUN}' = 'true')" if self.one_run else ""
        self.spark.sql(f"CREATE TABLE {table} {columns} LOCATION '{path}' {marks}")

    def create_tables(self) -> None:
        """Create the cleansed database and cleansed.customer at this root; safe to repeat."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}")
        self._create(self.customer_table, f"{self.root}/{self.database}.db/customer", f"({CUSTOMER_TABLE_SCHEMA}) USING parquet")

    def register(self, name: str, schema: str) -> str:
        """Make a curated table, partitioned by order_date, readable as curated.<name>; safe to repeat.

        The table is external, so dropping it removes no files. Days written since the last call are added.
        """
        table = f"curated.{name}"
        self.spark.sql("CREATE DATABASE IF NOT EXISTS curated")
        self._create(table, self.curated(name), f"({schema}) USING parquet PARTITIONED BY (order_date)")
        self.spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
        self.spark.catalog.refreshTable(table)
        return table

    @property
    def live(self) -> LiveTable:
        return LiveTable(self.spark, self.curated("live_orders"))

    def live_orders(self) -> DataFrame:
        """The live order table, copies included."""
        return self.live.now().read()

    def register_live_orders(self) -> str:
        """Make the live orders stored by now readable as curated.live_orders."""
        self.spark.sql("CREATE DATABASE IF NOT EXISTS curated")
        self.live.register("curated.live_orders", self._create)
        return "curated.live_orders"

    def load_customers(self, raw_rows: DataFrame) -> DataFrame:
        """Insert into cleansed.customer the cleansed customers not stored yet; return them.

        Insert-only: a stored customer keeps its row. Loading files one at a time
        in landed_at order gives the same table as one load of all of them.
        """
        self.create_tables()
        stored = self.spark.table(self.customer_table).select("customer_id")
        new = cleanse_customers(raw_rows).join(stored, "customer_id", "left_anti").checkpoint()
        new.select("customer_id", "company_name", "specialized_industries").write.insertInto(self.customer_table)
        self.spark.catalog.refreshTable(self.customer_table)
        return new

    def append_customers(self, customers: DataFrame) -> DataFrame:
        """Append cleansed customers whose id is not stored yet; return the appended rows."""
        self.create_tables()
        stored = self.spark.table(self.customer_table).select("customer_id")
        new = customers.join(stored, "customer_id", "left_anti").checkpoint()
        new.select("customer_id", "company_name", "specialized_industries").write.insertInto(self.customer_table)
        self.spark.catalog.refreshTable(self.customer_table)
        return new

    def write_quarantine(self, name: str, rejects: DataFrame, key: list[str] | None = None) -> DataFrame:
        """Store `rejects` in quarantine table `name` and return the table.

        With a `key`, rows whose key is stored already are skipped, so a rerun
        adds nothing. Without one (rejects that may repeat), the table must not
        exist yet. Nothing stored is ever deleted.
        """
        path = self.quarantine(name)
        if key and path_exists(self.spark, path):
            stored = self.spark.read.parquet(path).select(*key)
            rejects = rejects.join(stored, key, "left_anti").checkpoint()
        rejects.write.mode("append" if key else "errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    def append_orders(self, orders: DataFrame) -> DataFrame:
        """Append to the live orders those whose order_id is not stored; return them.

        Stored orders are never changed, even by a corrected resend, and a second
        run appends nothing.
        """
        new = orders.join(self.live_orders().select("order_id"), "order_id", "left_anti").checkpoint()
        self.live.add(new)
        return new

    def load_history(self, classified_lines: DataFrame, name: str = "order_history") -> None:
        """Merge classified history lines into the curated history table `name`.

        The table keeps one row per order_id (partitioned by order_date) plus the
        file position of the kept copy, so merging again takes the minimum over
        stored and new copies: the same files loaded again change nothing and
        files may arrive in any order. New orders are appended. Only days with a stored
        copy that has to give way are rewritten. Rejected lines are appended to the
        quarantine unless their (file_name, line_no) is stored already.
        """
        path = self.curated(name)
        new = keep_first_copy(history_candidates(classified_lines))
        if path_exists(self.spark, path):
            self._merge_history(path, new)
        else:
            new.write.mode("errorifexists").partitionBy("order_date").parquet(path)
        rejects = history_rejects(classified_lines)
        qpath = self.quarantine("history_lines")
        if path_exists(self.spark, qpath):
            stored_rejects = self.spark.read.parquet(qpath).select("file_name", "line_no")
            rejects = rejects.join(stored_rejects, ["file_name", "line_no"], "left_anti")
        rejects.dropDuplicates(["file_name", "line_no"]).checkpoint().write.mode("append").parquet(qpath)

    def _merge_history(self, path: str, new: DataFrame) -> None:
        """Merge orders, one row each, into the history table at `path`.

        If this stops halfway, an order can have two rows until the same orders are merged again.
        """
        new = new.checkpoint()
        stored = self.spark.read.parquet(path)
        rank = F.struct("timestamp", "customer_id", "amount", "source_file", "source_line")
        hashes = broadcast_if_few(new.select(F.xxhash64("order_id").alias("id_hash")))
        copies = stored.select("order_id", "order_date", rank.alias("stored_rank")).join(
            hashes, F.xxhash64("order_id") == F.col("id_hash"), "left_semi"
        )
        gives_way = (F.col("new_rank") < F.col("stored_rank")).alias("gives_way")
        known = broadcast_if_few(
            copies.join(new.select("order_id", rank.alias("new_rank")), "order_id").select("order_id", "order_date", gives_way)
        )
        added = new.join(known.where("not gives_way"), "order_id", "left_anti")
        days = [r["order_date"] for r in known.where("gives_way").select("order_date").distinct().collect()]
        in_days = F.col("order_date").isin(days)
        self._write_days(added.where(~in_days), path, "append")
        if days:
            stay = stored.where(in_days).join(known.where("gives_way"), ["order_id", "order_date"], "left_anti")
            rewrite = stay.unionByName(added.where(in_days)).checkpoint()
            left = {r["order_date"] for r in rewrite.select("order_date").distinct().collect()}
            self._write_days(rewrite, path, "overwrite")
            self._empty_days(path, [day for day in days if day not in left])

    def _write_days(self, orders: DataFrame, path: str, mode: str) -> None:
        """Write few files per day; overwriting replaces only the days that `orders` has."""
        writer = orders.hint("rebalance", "order_date").write.mode(mode).partitionBy("order_date")
        writer.option("partitionOverwriteMode", "dynamic").parquet(path)

    def _empty_days(self, path: str, days: list[datetime.date]) -> None:
        """Leave no rows in the given order_date partitions of the table at `path`."""
        if not days:
            return
        nothing = self.spark.read.parquet(path).drop("order_date").limit(0)
        for day in days:
            nothing.write.mode("overwrite").parquet(f"{path}/order_date={day}")


def local_path(path: str) -> str:
    """The local file system path of a 'file:' URI or plain path."""
    return path[len("file:"):] if path.startswith("file:") else path
