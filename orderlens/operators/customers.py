"""Customer records: typing, cleansing to one row per customer, and checks.

Landed customer rows carry customer_id, company_name, specialized_industries
(text joined by ';'), source_file and landed_at. Keyed work uses aggregations,
which combine on the map side, so a customer landed many times never lands in
one task as a whole.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..functions import clean_industries, split_industries, strip_spaces

RAW_COLUMNS = ("customer_id", "company_name", "specialized_industries", "source_file", "landed_at")


def parse_customers(rows: DataFrame) -> DataFrame:
    """Typed customers, industries split exactly as written ('A;;B;' gives ['A', '', 'B', ''])."""
    return rows.select(
        "customer_id",
        "company_name",
        split_industries(F.col("specialized_industries")).alias("specialized_industries"),
    )


def _trimmed(rows: DataFrame) -> DataFrame:
    return rows.select(
        strip_spaces(F.col("customer_id")).alias("customer_id"),
        strip_spaces(F.col("company_name")).alias("company_name"),
        F.col("specialized_industries").alias("raw_industries"),
        clean_industries(F.col("specialized_industries")).alias("specialized_industries"),
        "landed_at",
    ).where(F.col("customer_id") != F.lit(""))


def cleanse_customers(rows: DataFrame) -> DataFrame:
    """One row per trimmed, non-blank customer_id with trimmed text and clean industries.

    The earliest landed record wins and later changes are ignored; on equal
    landed_at the smallest trimmed name (nulls first), then the smallest raw
    industry text (nulls first). Industries are trimmed, blanks and repeats
    dropped, first occurrence order kept; case and Unicode form are kept.
    """
    ranked = F.struct(
        F.col("landed_at"),
        F.col("company_name").isNotNull(),
        F.col("company_name"),
        F.col("raw_industries").isNotNull(),
        F.col("raw_industries"),
        F.col("specialized_industries"),
    ).alias("kept")
    kept = _trimmed(rows).groupBy("customer_id").agg(F.min(ranked).alias("kept"))
    return kept.select(
        "customer_id",
        F.col("kept.company_name").alias("company_name"),
        F.col("kept.specialized_industries").alias("specialized_industries"),
    )


def customer_rejects(rows: DataFrame) -> DataFrame:
    """Landed records without a usable id (blank after trimming), unchanged, reason 'blank_id'."""
    return rows.where(strip_spaces(F.col("customer_id")) == F.lit("")).select(
        *RAW_COLUMNS, F.lit("blank_id").alias("reason")
    )


def explode_industries(customers: DataFrame) -> DataFrame:
    """One row per cleansed customer and industry; customers without industries give none."""
    return customers.select("customer_id", F.explode("specialized_industries").alias("industry"))


def industry_customer_counts(customers: DataFrame) -> DataFrame:
    """Number of cleansed customers naming each industry (names compare exactly)."""
    return explode_industries(customers).groupBy("industry").agg(F.count(F.lit(1)).alias("customers"))


def customers_without_industry(customers: DataFrame) -> DataFrame:
    """Cleansed customers whose industry list is empty."""
    return customers.where(F.size("specialized_industries") == 0).select("customer_id", "company_name")


def conflicting_customers(rows: DataFrame) -> DataFrame:
    """Customers landed with two or more differing versions (trimmed name, clean industries).

    Differences only in surrounding spaces or in blank or repeated industries do
    not make a new version. first/last_landed_at span all the customer's records.
    """
    trimmed = _trimmed(rows)
    versions = trimmed.groupBy("customer_id", "company_name", "specialized_industries").agg(
        F.min("landed_at").alias("first_landed_at"), F.max("landed_at").alias("last_landed_at")
    )
    return (
        versions.groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min("first_landed_at").alias("first_landed_at"),
            F.max("last_landed_at").alias("last_landed_at"),
        )
        .where(F.col("versions") >= 2)
    )


def new_customers(rows: DataFrame, cutoff) -> DataFrame:
    """Cleansed customers landed at or after `cutoff` whose id was not stored before it.

    Stored customers are those cleansed from the records landed before `cutoff`;
    changed records of stored customers are not returned.
    """
    cut = F.lit(cutoff) if not hasattr(cutoff, "_jc") else cutoff
    stored = cleanse_customers(rows.where(F.col("landed_at") < cut)).select("customer_id")
    incoming = cleanse_customers(rows.where(F.col("landed_at") >= cut))
    return incoming.join(stored, "customer_id", "left_anti")


def customer_versions(rows: DataFrame) -> DataFrame:
    """Every version of a customer with its period of validity; valid_to is null for the current one.

    A version is the trimmed name and clean industries. Of a customer's records landed at the same time,
    the smallest name, then the smallest industry text counts, nulls first. A version begins with the
    first record that differs from the one landed before, also if the customer had it earlier. The first
    versions are `cleanse_customers`.
    """
    ranked = F.struct(
        F.col("company_name").isNotNull(),
        F.col("company_name"),
        F.col("raw_industries").isNotNull(),
        F.col("raw_industries"),
        F.col("specialized_industries"),
    )
    # One row per customer and landing before the window, however often a record was repeated.
    landed = _trimmed(rows).groupBy("customer_id", "landed_at").agg(F.min(ranked).alias("kept"))
    landed = landed.select("customer_id", "landed_at", F.struct("kept.company_name", "kept.specialized_industries").alias("version"))
    by_time = Window.partitionBy("customer_id").orderBy("landed_at")
    changed = landed.withColumn("before", F.lag("version").over(by_time)).where(~F.col("version").eqNullSafe(F.col("before")))
    return changed.select("customer_id", "version.*", F.col("landed_at").alias("valid_from"), F.lead("landed_at").over(by_time).alias("valid_to"))


def _composed(name: Column) -> Column:
    """A name in composed Unicode form (NFC)."""

    # Defined here so that workers get it by value, without this package.
    @F.pandas_udf(StringType())
    def compose(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC")

    return compose(name)


def common_industry_names(customers: DataFrame) -> DataFrame:
    """industry, common: for each spelling the one that most customers use among those that mean the same.

    Spellings mean the same if they are equal in lower case and composed Unicode form. Of spellings used
    equally often, the smallest counts.
    """
    used = industry_customer_counts(customers)
    # Spark can't compose Unicode, so this takes Python, for one row per spelling.
    keyed = used.withColumn("name", _composed(F.lower("industry"))).checkpoint()
    common = keyed.groupBy("name").agg(F.min(F.struct(-F.col("customers"), F.col("industry").alias("common"))).alias("first"))
    return keyed.join(common, "name").select("industry", "first.common")


def unify_industry_names(customers: DataFrame) -> DataFrame:
    """Customers with the common name for each of their industries, repeats removed, in the same order."""
    listed = customers.select("customer_id", "company_name", F.posexplode_outer("specialized_industries").alias("place", "industry"))
    named = listed.join(common_industry_names(customers), "industry", "left")
    item = F.when(F.col("common").isNotNull(), F.struct("place", "common"))
    together = named.groupBy("customer_id").agg(F.first("company_name").alias("company_name"), F.array_sort(F.collect_list(item)).alias("items"))
    return together.select("customer_id", "company_name", F.array_distinct("items.common").alias("specialized_industries"))
