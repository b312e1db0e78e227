"""Running totals over a whole sorted table, whatever the size of its groups.

The table is sorted over many partitions and each task adds up its own rows. What a group has in the
partitions before is added afterwards; for that, one row per partition goes through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StructField, StructType

from orderlens.llm.store import stored

#: Totals count modulo this power of two, so that sums of hashes can't overflow.
MODULUS = 1 << 62


def with_running_totals(df: DataFrame, order: list[str], totals: dict[str, str], group: str | None = None, before: dict[str, str] | None = None) -> DataFrame:
    """`df` with running totals, and values of the row before, in the order of the columns `order`.

    `totals` maps new columns to the long columns that they add up, the row itself included; nulls count
    as 0. `before` maps new columns to the ones whose value in the row before they take. With `group`,
    both begin anew for each of its values, nulls being one. Rows equal in `order` come in any order.
    `df` is read twice, so it should be a written table.
    """
    before = before or {}
    keyed = df.withColumn("_group", F.col(group) if group else F.lit(0))
    by = ["_group", *order]
    added = [StructField(n, LongType()) for n in totals] + [StructField(n, df.schema[c].dataType) for n, c in before.items()]
    places = [StructField("_part", IntegerType()), StructField("_row", LongType()), StructField("_first_group", BooleanType())]
    schema = StructType([*keyed.schema.fields, *added, *places])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, row, groups, last_key = TaskContext.get().partitionId(), 0, 0, None
        sums, values = dict.fromkeys(totals, 0), dict.fromkeys(before)
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            keys = batch.column("_group")
            codes = keys.dictionary_encode(null_encoding="encode").indices.to_numpy(zero_copy_only=False)
            begins = np.append(row == 0 or keys[0].as_py() != last_key, codes[1:] != codes[:-1])
            start = np.maximum.accumulate(np.where(begins, np.arange(n), -1))
            columns = list(batch.columns)
            for name, column in totals.items():
                value = pc.fill_null(batch.column(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
                total = np.cumsum(value)
                total = (total - np.where(start < 0, -sums[name], (total - value)[start])) & (MODULUS - 1)
                sums[name] = int(total[-1])
                columns.append(pa.array(total))
            for name, column in before.items():
                value = batch.column(column)
                shifted = pa.concat_arrays([pa.array([values[name]], value.type), value.slice(0, n - 1)])
                columns.append(pc.if_else(pa.array(begins), pa.scalar(None, value.type), shifted))
                values[name] = value[-1].as_py()
            seen = groups + np.cumsum(begins)
            columns += [pa.array(np.full(n, part, np.int32)), pa.array(np.arange(row, row + n)), pa.array(seen == 1)]
            row, groups, last_key = row + n, int(seen[-1]), keys[-1].as_py()
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    swept = stored(keyed.repartitionByRange(*by).sortWithinPartitions(*by).mapInArrow(add_up, schema), "sweep")
    last = F.struct("_group", *totals, *[F.col(c).alias(f"_last_{n}") for n, c in before.items()])
    ends = swept.groupBy("_part").agg(F.min_by(F.struct("_group"), "_row").alias("first"), F.max_by(last, "_row").alias("last")).orderBy("_part").collect()
    carried, previous = [], None
    for end in ends:
        sums = dict.fromkeys(totals, 0)
        if previous and previous["_group"] == end["first"]["_group"]:
            sums = {n: previous[n] for n in totals}
            carried.append((end["_part"], *sums.values(), *[previous[f"_last_{n}"] for n in before]))
        previous = end["last"].asDict()
        if previous["_group"] == end["first"]["_group"]:
            previous |= {n: (previous[n] + sums[n]) % MODULUS for n in totals}
    if carried:
        schema = StructType([StructField("_part", IntegerType()), *[StructField(f"_carried_{f.name}", f.dataType) for f in added]])
        # One row per partition at most.
        swept = swept.join(F.broadcast(swept.sparkSession.createDataFrame(carried, schema)), "_part", "left")
        summed = lambda n: (F.col(n) + F.coalesce(f"_carried_{n}", F.lit(0))).bitwiseAND(F.lit(MODULUS - 1))
        swept = swept.withColumns(
            {n: F.when(F.col("_first_group"), summed(n)).otherwise(F.col(n)) for n in totals}
            | {n: F.when(F.col("_row") == 0, F.col(f"_carried_{n}")).otherwise(F.col(n)) for n in before}
        )
    return swept.select(*df.columns, *totals, *before)
