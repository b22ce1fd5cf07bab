"""Data tests and data-quality reports.

A data test returns its offending rows and passes when there are none.  The
suite evaluates all five declared tests in one Spark job (their failure
counts are unioned into a single result) and reports every test, even when an
earlier one fails.  The reports profile the raw sheets: repeated ids, orphan
keys, inconsistent amounts, text variants and NULLs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.columns import TOTAL, exact_sum, rounded_ratio, trim_spaces
from ledgerlake.operators.joins import join_dimension

# --- the five declared data tests ------------------------------------------


def check_not_null(df: DataFrame, column: str, report: list[str]) -> DataFrame:
    """Rows whose ``column`` is NULL, with the ``report`` columns."""
    return df.where(F.col(column).isNull()).select(*report)


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """One row per non-NULL value of ``column`` carried by two or more rows."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def check_relationships(child: DataFrame, column: str, parent: DataFrame, field: str, report: list[str]) -> DataFrame:
    """Child rows whose non-NULL key matches no parent key exactly.

    The parent keys are reduced to distinct values first.
    """
    keys = parent.where(F.col(field).isNotNull()).select(F.col(field).alias("__parent_key")).distinct()
    orphans = join_dimension(child.where(F.col(column).isNotNull()), keys, column, "__parent_key", "left_anti")
    return orphans.select(*report)


def check_transaction_id_not_null(transactions: DataFrame) -> DataFrame:
    """Data test: staged transactions without a transaction id (staging drops them, so it passes)."""
    return check_not_null(transactions, "transaction_id", ["transaction_id", "distributor_id"])


def check_distributor_id_not_null(transactions: DataFrame) -> DataFrame:
    """Data test: staged transactions without a distributor id (staging fills them, so it passes)."""
    return check_not_null(transactions, "distributor_id", ["transaction_id", "distributor_id"])


def check_distributor_relationship(transactions: DataFrame, distributors: DataFrame) -> DataFrame:
    """Data test: staged transactions whose distributor id matches no staged distributor."""
    return check_relationships(
        transactions, "distributor_id", distributors, "distributor_id", ["transaction_id", "distributor_id"]
    )


def check_product_id_unique(products: DataFrame) -> DataFrame:
    """Data test: product ids carried by more than one staged product row."""
    return check_unique(products, "product_id")


def check_product_id_not_null(products: DataFrame) -> DataFrame:
    """Data test: staged products without a product id."""
    return check_not_null(products, "product_id", ["product_id", "product_name", "category"])


def check_suite(transactions: DataFrame, products: DataFrame, distributors: DataFrame) -> DataFrame:
    """The five declared tests with their failure counts and pass flags, in one job."""
    tests = [
        ("stg_transactions", "transaction_id", "not_null", check_transaction_id_not_null(transactions)),
        ("stg_transactions", "distributor_id", "not_null", check_distributor_id_not_null(transactions)),
        ("stg_transactions", "distributor_id", "relationships", check_distributor_relationship(transactions, distributors)),
        ("stg_products", "product_id", "unique", check_product_id_unique(products)),
        ("stg_products", "product_id", "not_null", check_product_id_not_null(products)),
    ]
    counted = [
        failures.agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(model).alias("model"),
            F.lit(column).alias("column_name"),
            F.lit(name).alias("check_name"),
            F.col("failures"),
        )
        for model, column, name, failures in tests
    ]
    return reduce(DataFrame.unionByName, counted).withColumn("passed", F.col("failures") == 0)


# --- data-quality reports ---------------------------------------------------


def amount_consistency_check(transactions: DataFrame, tolerance: str = "0.01") -> DataFrame:
    """One row per staged transaction and broken amount rule, in a single pass over the fact.

    Rules: ``revenue`` when quantity * unit price - discount differs from the
    revenue by more than the tolerance (only when quantity and price exist),
    ``profit`` when revenue - cost differs from the gross profit, and
    ``negative`` when revenue or cost is below zero.
    """
    tol = F.lit(tolerance).cast("decimal(10,4)")
    expected_revenue = (F.col("quantity") * F.col("unit_price_ngn") - F.col("discount_amount_ngn")).cast("decimal(38,4)")
    expected_profit = (F.col("revenue_ngn") - F.col("cogs_ngn")).cast("decimal(38,4)")
    rules = F.array(
        F.when(
            F.col("quantity").isNotNull()
            & F.col("unit_price_ngn").isNotNull()
            & (F.abs(F.col("revenue_ngn") - expected_revenue) > tol),
            F.struct(F.lit("revenue").alias("rule"), expected_revenue.alias("expected_ngn")),
        ),
        F.when(
            F.abs(F.col("gross_profit_ngn") - expected_profit) > tol,
            F.struct(F.lit("profit").alias("rule"), expected_profit.alias("expected_ngn")),
        ),
        F.when(
            (F.col("revenue_ngn") < 0) | (F.col("cogs_ngn") < 0),
            F.struct(F.lit("negative").alias("rule"), F.col("revenue_ngn").cast("decimal(38,4)").alias("expected_ngn")),
        ),
    )
    broken = transactions.select(
        "transaction_id", "revenue_ngn", F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("r")
    )
    return broken.select("transaction_id", F.col("r.rule").alias("rule"), "revenue_ngn", F.col("r.expected_ngn").alias("expected_ngn"))


def _rows_of_repeated_keys(raw: DataFrame, key: str) -> DataFrame:
    """Rows whose non-NULL ``key`` occurs two or more times.

    Only the key column is shuffled to find the repeated keys (with partial
    counting); whole rows are then kept for those keys alone, so the
    version counting below shuffles a small fraction of the table.
    """
    repeated = (
        raw.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("__n"))
        .where(F.col("__n") >= 2)
        .select(F.col(key).alias("__repeated"))
    )
    return raw.join(repeated, F.col(key) == F.col("__repeated"), "left_semi")


def duplicate_transaction_report(raw: DataFrame) -> DataFrame:
    """Transaction ids on two or more raw rows, telling exact copies from conflicting versions.

    Identical rows collapse first (NULLs compare equal in grouping), then
    versions are counted per id; both steps run only over repeated ids.
    """
    repeated = _rows_of_repeated_keys(raw, "transaction_id")
    versions = repeated.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("__copies"))
    return (
        versions.groupBy("transaction_id")
        .agg(F.sum("__copies").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
        .withColumn("exact_copies_only", F.col("n_versions") == 1)
    )


def distributor_conflicting_duplicates(raw: DataFrame) -> DataFrame:
    """Distributor ids listed more than once, with their versions and trimmed regions."""
    repeated = _rows_of_repeated_keys(raw, "distributor_id")
    versions = repeated.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("__copies"))
    return versions.groupBy("distributor_id").agg(
        F.sum("__copies").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_versions"),
        F.array_sort(F.collect_set(trim_spaces("region"))).alias("regions"),
    )


def orphan_key_report(
    transactions: DataFrame, products: DataFrame, distributors: DataFrame, salespersons: DataFrame
) -> DataFrame:
    """Rows, distinct ids and revenue of staged transactions whose key matches no dimension row.

    The fact is read once: each row is unpivoted into its three keys, which are
    counted together with the dimension ids.  One grouping then tells which keys
    no dimension has, and rows that share a key are combined before any of them
    moves.
    """
    keys = F.array(
        F.struct(F.lit("product_id").alias("key_name"), F.col("product_id").alias("key_value")),
        F.struct(F.lit("distributor_id").alias("key_name"), F.col("distributor_id").alias("key_value")),
        F.struct(F.lit("salesperson_id").alias("key_name"), F.col("salesperson_id").alias("key_value")),
    )
    used = transactions.select(F.explode(keys).alias("k"), "revenue_ngn").select(
        "k.key_name", "k.key_value", "revenue_ngn", F.lit(1).alias("sold"), F.lit(0).alias("known")
    )
    known = [
        dim.select(
            F.lit(name).alias("key_name"),
            F.col(name).alias("key_value"),
            F.lit(None).cast(transactions.schema["revenue_ngn"].dataType).alias("revenue_ngn"),
            F.lit(0).alias("sold"),
            F.lit(1).alias("known"),
        )
        for name, dim in (("product_id", products), ("distributor_id", distributors), ("salesperson_id", salespersons))
    ]
    orphans = (
        reduce(DataFrame.unionByName, known, used)
        .where(F.col("key_value").isNotNull())
        .groupBy("key_name", "key_value")
        .agg(F.sum("sold").alias("rows"), F.sum("revenue_ngn").alias("revenue"), F.max("known").alias("known"))
        .where("known = 0")
    )
    names = transactions.sparkSession.range(1).select(
        F.explode(F.array(F.lit("product_id"), F.lit("distributor_id"), F.lit("salesperson_id"))).alias("key_name")
    )
    counted = orphans.groupBy("key_name").agg(
        F.sum("rows").cast("long").alias("orphan_rows"),
        F.count(F.lit(1)).alias("orphan_ids"),
        F.sum("revenue").cast(TOTAL).alias("orphan_revenue"),
    )
    return names.join(counted, "key_name", "left").select(
        "key_name",
        F.coalesce("orphan_rows", F.lit(0)).cast("long").alias("orphan_rows"),
        F.coalesce("orphan_ids", F.lit(0)).cast("long").alias("orphan_ids"),
        F.coalesce("orphan_revenue", F.lit(0).cast(TOTAL)).alias("orphan_revenue"),
    )


def status_value_profile(raw: DataFrame, column: str = "transaction_status") -> DataFrame:
    """Each distinct raw text of a status column with its trimmed and folded forms and row count."""
    folded = F.lower(F.regexp_replace(F.col("raw_value"), r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))
    return (
        raw.groupBy(F.col(column).alias("raw_value"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select("raw_value", trim_spaces("raw_value").alias("trimmed_value"), folded.alias("folded_value"), "n_rows")
    )


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and NULLs of every column of every table; one aggregation pass per table.

    NaN is a value, not a NULL.
    """
    profiles = []
    for table_name, df in tables.items():
        counts = df.agg(
            F.count(F.lit(1)).alias("__rows"),
            *[F.count_if(F.col(c).isNull()).alias(f"__null_{i}") for i, c in enumerate(df.columns)],
        )
        pairs = F.array(
            *[F.struct(F.lit(c).alias("column_name"), F.col(f"__null_{i}").alias("n_null")) for i, c in enumerate(df.columns)]
        )
        profiles.append(
            counts.select(F.lit(table_name).alias("table_name"), F.col("__rows").alias("n_rows"), F.posexplode(pairs).alias("pos", "p")).select(
                "table_name", F.col("p.column_name").alias("column_name"), "n_rows", F.col("p.n_null").alias("n_null")
            )
        )
    result = reduce(DataFrame.unionByName, profiles)
    return result.withColumn("null_percent", rounded_ratio("n_null", "n_rows"))


def calendar_coverage_gaps(transactions: DataFrame, calendar: DataFrame) -> DataFrame:
    """Sale days missing from the calendar, with their staged rows and revenue."""
    daily = transactions.groupBy("transaction_date").agg(
        F.count(F.lit(1)).alias("transactions"), exact_sum("revenue_ngn").alias("revenue")
    )
    days = calendar.select(F.col("date").alias("__day")).where(F.col("__day").isNotNull()).distinct()
    return daily.join(days, F.col("transaction_date") == F.col("__day"), "left_anti")


def namesake_products(products: DataFrame) -> DataFrame:
    """Trimmed product names carried by two or more distinct product ids."""
    return (
        products.where(F.col("product_id").isNotNull())
        .groupBy("product_name")
        .agg(
            F.count_distinct("product_id").alias("n_ids"),
            F.array_sort(F.collect_set("product_id")).alias("product_ids"),
        )
        .where(F.col("n_ids") >= 2)
    )


def quarantine_reasons(
    raw: DataFrame, calendar: DataFrame, products: DataFrame, distributors: DataFrame, salespersons: DataFrame
) -> DataFrame:
    """Raw transactions with the first reason that rejects them, or a NULL reason.

    Each lookup is a left join to the distinct ids of a staged dimension,
    so no raw row is multiplied.
    """

    def flag(df: DataFrame, dim: DataFrame, key: str, dim_key: str, name: str) -> DataFrame:
        ids = dim.where(F.col(dim_key).isNotNull()).select(F.col(dim_key).alias(name)).distinct()
        return join_dimension(df, ids, key, name, "left", spread_by="transaction_id")

    flagged = raw.withColumn("__day", F.to_date(F.col("transaction_date")))
    flagged = flag(flagged, calendar, "__day", "date", "__cal")
    flagged = flag(flagged, products, "product_id", "product_id", "__prod")
    flagged = flag(flagged, distributors, "distributor_id", "distributor_id", "__dist")
    flagged = flag(flagged, salespersons, "salesperson_id", "salesperson_id", "__sp")
    reason = (
        F.when(F.col("transaction_id").isNull(), "missing_id")
        .when(F.col("__cal").isNull(), "outside_calendar")
        .when(F.col("__prod").isNull(), "unknown_product")
        .when(F.col("distributor_id").isNotNull() & F.col("__dist").isNull(), "unknown_distributor")
        .when(F.col("__sp").isNull(), "unknown_salesperson")
        .when(F.col("revenue_ngn").isNull(), "missing_amounts")
    )
    return flagged.select(*[F.col(c) for c in raw.columns], reason.cast(T.StringType()).alias("reason"))
