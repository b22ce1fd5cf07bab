"""Dimension attributes as they were on any day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.staging import UNKNOWN_DISTRIBUTOR_ID, UNKNOWN_REGION


def new_history(sheet: DataFrame) -> DataFrame:
    """An empty history for the columns of ``sheet``."""
    dates = [F.lit(None).cast("date").alias(c) for c in ("valid_from", "valid_to")]
    return sheet.limit(0).select("*", *dates, F.lit(True).alias("is_current"))


def update_history(history: DataFrame, sheet: DataFrame, key: str, day: dt.date) -> DataFrame:
    """The history of a dimension after its ``sheet`` of ``day``.

    ``sheet`` has one row per key.  A new key, or a change in any column, opens
    a version that is valid from ``day``; a changed or missing key ends its open
    version on ``day``, exclusive.  Unchanged keys keep theirs, so loading a
    sheet again changes nothing.  A version that began on ``day`` itself is
    replaced, as another sheet of the same day corrects the first.
    """
    attributes, today = [c for c in sheet.columns if c != key], F.lit(day)
    row = F.struct(*attributes)
    open_versions = history.where("is_current").select(key, row.alias("old"), F.col("valid_from").alias("since"))
    both = open_versions.join(sheet.select(key, row.alias("new")), key, "full")
    same = F.col("old").eqNullSafe(F.col("new"))

    def version(values: Column, start: Column, end: Column) -> Column:
        return F.struct(values.alias("row"), start.alias("valid_from"), end.cast("date").alias("valid_to"))

    kept = F.when(same, version(F.col("old"), F.col("since"), F.lit(None)))
    ended = F.when(~same & F.col("old").isNotNull() & (F.col("since") < today), version(F.col("old"), F.col("since"), today))
    opened = F.when(~same & F.col("new").isNotNull(), version(F.col("new"), today, F.lit(None)))
    versions = both.select(key, F.explode(F.array_compact(F.array(kept, ended, opened))).alias("v"))
    current = versions.select(key, "v.row.*", "v.valid_from", "v.valid_to", F.col("v.valid_to").isNull().alias("is_current"))
    return history.where("NOT is_current").unionByName(current.select(history.columns))


def sales_region_as_of(transactions: DataFrame, history: DataFrame) -> DataFrame:
    """Every sale with its distributor's region on the day of the sale, and its region now.

    ``history`` has at most one version of a distributor for any day.  A region
    is NULL if no version was valid.  The versions of a distributor, one per
    change, are gathered first, so the sales are joined once and on the id
    alone.
    """
    versions = history.groupBy(F.col("distributor_id").alias("known_id")).agg(
        F.collect_list(F.struct("valid_from", "valid_to", "region")).alias("versions"),
        F.max(F.when(F.col("is_current"), F.struct("region"))).alias("open"),
    )
    day = F.col("transaction_date")
    valid = F.filter("versions", lambda v: (v["valid_from"] <= day) & (v["valid_to"].isNull() | (v["valid_to"] > day)))
    unknown = F.col("distributor_id") == UNKNOWN_DISTRIBUTOR_ID
    return transactions.join(versions, F.col("distributor_id") == F.col("known_id"), "left").select(
        "transaction_id",
        "transaction_date",
        "distributor_id",
        F.when(unknown, UNKNOWN_REGION).otherwise(F.try_element_at(valid, F.lit(1))["region"]).alias("region_then"),
        F.when(unknown, UNKNOWN_REGION).otherwise(F.col("open")["region"]).alias("region_now"),
        "revenue_ngn",
    )
