"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderlens.session import fresh_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` as Parquet below the shared folder and return the written table.

    This cuts the lineage, so that lost executors cost no more than the tasks they ran, and so that
    a table which several steps read is computed once.
    """
    spark = df.sparkSession
    path = f"{fresh_folder(spark, name)}/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
