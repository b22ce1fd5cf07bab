"""Models: the trend forecast against numpy's least squares, and the k-means segments' invariants."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from ledgerlake.operators.models import distributor_kmeans_segments, trend_forecast
from ledgerlake.sources.tables import SheetFolder


def test_trend_forecast_matches_least_squares(spark):
    # Made-up monthly series with a known trend and noise.
    rng = np.random.default_rng(3)
    rows, expected, known = [], {}, {}
    for series in ("a", "b", "c"):
        months = sorted(rng.choice(np.arange(24), size=14, replace=False))
        values = [float(100 + 7 * m + rng.normal(0, 5)) for m in months]
        for m, v in zip(months, values):
            rows.append((series, 2024 + int(m) // 12, int(m) % 12 + 1, v))
        known[series] = dict(zip(months, values))
    last = max(max(months) for months in known.values())
    for series, values in known.items():
        # Months without sales count as zero up to the last month of all series.
        span = range(min(values), last + 1)
        slope, intercept = np.polyfit(list(span), [values.get(m, 0.0) for m in span], 1)
        expected[series] = [max(0.0, intercept + slope * (last + h)) for h in (1, 2, 3)]
    history = spark.createDataFrame(rows, "series string, year long, month long, revenue double")
    got = trend_forecast(history, ["series"], "revenue", horizon=3, seasonal=False).orderBy("series", "year", "month").collect()
    for series, values in expected.items():
        mine = [r["forecast_revenue"] for r in got if r["series"] == series]
        assert np.allclose(mine, values, rtol=1e-6)
        first = next(r for r in got if r["series"] == series)
        assert first["year"] * 12 + first["month"] - 1 == 2024 * 12 + last + 1


def test_kmeans_assigns_every_selling_distributor_once(spark, sf_small):
    f = SheetFolder(spark, sf_small)
    segments = distributor_kmeans_segments(f.transactions(), f.distributors(), k=4)
    sellers = f.transactions().select("distributor_id").distinct().count()
    assert segments.count() == sellers
    assert segments.select("distributor_id").distinct().count() == sellers
    assert segments.where((F.col("segment") < 0) | (F.col("segment") >= 4)).count() == 0
    assert segments.select("segment").distinct().count() > 1


def test_seasonal_index_beats_plain_trend_on_held_out_months(spark):
    # Made-up seasonal series: a trend times a yearly cycle, with noise.
    rng = np.random.default_rng(11)
    rows, actual = [], {}
    for series in range(12):
        base, growth = 1000 + 100 * series, 5 + series
        for m in range(27):
            value = (base + growth * m) * (1 + 0.4 * np.sin(2 * np.pi * m / 12)) * (1 + rng.normal(0, 0.03))
            if m < 24:
                rows.append((str(series), 2024 + m // 12, m % 12 + 1, float(value)))
            else:
                actual[(str(series), 2024 + m // 12, m % 12 + 1)] = value
    history = spark.createDataFrame(rows, "series string, year long, month long, revenue double")

    def error(seasonal):
        got = trend_forecast(history, ["series"], "revenue", horizon=3, seasonal=seasonal).collect()
        return np.mean([abs(r["forecast_revenue"] - actual[(r["series"], r["year"], r["month"])]) / actual[(r["series"], r["year"], r["month"])] for r in got])

    assert error(True) < 0.75 * error(False)


def test_kmeans_picks_k_by_silhouette(spark, sf_small):
    f = SheetFolder(spark, sf_small)
    segments = distributor_kmeans_segments(f.transactions(), f.distributors())
    k = segments.select("segment").distinct().count()
    assert 2 <= k <= 6
    assert segments.count() == f.transactions().select("distributor_id").distinct().count()
