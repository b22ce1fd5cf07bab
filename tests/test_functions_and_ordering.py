"""Exact rounding, trimming, and parallel positions checked against brute force."""

from __future__ import annotations

import random
from decimal import Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlake.functions.columns import money, rounded_ratio, trim_spaces
from ledgerlake.operators.ordering import equal_size_bucket, running_totals


def _expected(n: int, d: int, factor: int) -> Decimal | None:
    if d == 0:
        return None
    exact = Fraction(n, 100) * factor / Fraction(d, 100)
    sign = -1 if exact < 0 else 1
    hundredths = (abs(exact) * 100 + Fraction(1, 2)).__floor__()
    return (Decimal(sign * hundredths) / 100).quantize(Decimal("0.01"))


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(-10**9, 10**9)), min_size=50, max_size=50))
def test_rounded_ratio_is_exact(spark, pairs):
    pairs = pairs + [(2300, 16000), (14375, 100000), (-14375, 100000), (1, 3), (2, 3), (5, 0), (0, 7)]
    df = spark.createDataFrame([(Decimal(n) / 100, Decimal(d) / 100) for n, d in pairs], "n decimal(18,2), d decimal(18,2)")
    got = [r[0] for r in df.select(rounded_ratio("n", "d")).collect()]
    assert got == [_expected(n, d, 100) for n, d in pairs]
    got_mean = [r[0] for r in df.select(rounded_ratio("n", "d", factor=1)).collect()]
    assert got_mean == [_expected(n, d, 1) for n, d in pairs]


def test_trim_strips_spaces_only(spark):
    # Made-up status texts with a tab and a no-break space around them.
    df = spark.createDataFrame([(" Returned ",), ("\tReturned",), (" Returned ",), (None,)], "s string")
    assert [r[0] for r in df.select(trim_spaces("s")).collect()] == ["Returned", "\tReturned", " Returned", None]


def test_money_rounds_half_away_from_zero_and_drops_nan(spark):
    df = spark.createDataFrame([(2.675,), (-2.675,), (1.005,), (float("nan"),), (None,)], "x double")
    assert [r[0] for r in df.select(money("x")).collect()] == [
        Decimal("2.68"), Decimal("-2.68"), Decimal("1.01"), None, None
    ]


def test_running_totals_match_a_window(spark):
    rng = random.Random(5)
    data = [(rng.choice(["a", "b", None]), rng.randint(0, 40), i, rng.randint(1, 9)) for i in range(3000)]
    df = spark.createDataFrame(data, "g string, v int, id int, w int")
    got = running_totals(df, order=[F.desc("v"), F.asc("id")], group=["g"], weight="w", before="before")
    brute = df.withColumn(
        "position", F.row_number().over(Window.partitionBy("g").orderBy(F.desc("v"), F.asc("id"))) - 1
    ).withColumn(
        "before",
        F.coalesce(
            F.sum("w").over(Window.partitionBy("g").orderBy(F.desc("v"), F.asc("id")).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    )
    cols = ["g", "v", "id", "w", "position", "before"]
    assert sorted(map(tuple, got.select(cols).collect()), key=repr) == sorted(map(tuple, brute.select(cols).collect()), key=repr)


def test_equal_size_buckets_match_ntile(spark):
    for total in (1, 4, 5, 7, 23, 101):
        df = spark.range(total).withColumnRenamed("id", "p")
        got = df.select("p", equal_size_bucket(F.col("p"), F.lit(total), 5).alias("b"))
        expected = df.select("p", F.ntile(5).over(Window.orderBy("p")).alias("b"))
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_running_totals_on_empty_and_single_row_inputs(spark):
    empty = spark.createDataFrame([], "g string, v int, w int")
    assert running_totals(empty, order=[F.asc("v")], group=["g"], weight="w", before="b").count() == 0
    one = spark.createDataFrame([(None, 3, 7)], "g string, v int, w int")
    row = running_totals(one, order=[F.asc("v")], group=["g"], weight="w", before="b").first()
    assert (row["position"], row["b"]) == (0, 0)


def test_rank_reports_on_a_year_without_sales(spark, sf_small):
    from ledgerlake.operators import reports
    from ledgerlake.sources.tables import SheetFolder

    transactions = SheetFolder(spark, sf_small).transactions()
    assert reports.product_abc_classes(transactions, year=1999).count() == 0
    assert reports.distributor_rfm_scores(transactions, as_of="1999-01-01").count() == 0
