"""CSV files with a header, as customers and products are landed."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CUSTOMER_CSV_COLUMNS = ("customer_id", "company_name", "specialized_industries")
PRODUCT_CSV_COLUMNS = ("product_id", "product_name", "price")


def read_landed_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read CSV files with a header, binding `columns` by header name, all as text.

    Quoted fields may hold commas, doubled quotes and line breaks; leading and
    trailing spaces are kept; an empty field reads as null. Extra columns in the
    files are ignored, and each file's own header counts, so that files may have
    their columns in different orders.
    """
    reader = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
        .option("encoding", "UTF-8")
    )
    by_header = defaultdict(list)
    for file in reader.csv(path).inputFiles():
        by_header[tuple(reader.csv(file).columns)].append(file)
    texts = [F.when(F.col(c) != F.lit(""), F.col(c)).alias(c) for c in columns]
    return reduce(DataFrame.unionByName, [reader.csv(files).select(*texts) for files in by_header.values()])
