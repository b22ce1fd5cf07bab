"""Models over the sales data: distributor segments, trend forecasts and return risk.

Features are built with DataFrame aggregations; the models are Spark ML
estimators (k-means, logistic regression), or closed-form least squares
computed from grouped sums, so training is distributed like any other job.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator, ClusteringEvaluator
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import reliable_checkpoint

RETURNED = "Returned"


def distributor_features(transactions: DataFrame) -> DataFrame:
    """Revenue, frequency, mean basket (cartons per line) and return rate per distributor id."""
    return transactions.groupBy("distributor_id").agg(
        F.sum("revenue_ngn").cast("double").alias("revenue"),
        F.count(F.lit(1)).alias("transactions"),
        F.avg("quantity").cast("double").alias("basket_size"),
        (F.count_if(F.col("transaction_status") == RETURNED) / F.count(F.lit(1))).alias("return_rate"),
    )


def distributor_kmeans_segments(
    transactions: DataFrame,
    distributors: DataFrame,
    k: int | None = None,
    candidates: tuple[int, ...] = (3, 4, 5, 6),
    seed: int = 7,
) -> DataFrame:
    """k-means segment of each selling distributor on scaled revenue, frequency, basket and returns.

    Without ``k``, each of ``candidates`` is fitted and the one with the best
    silhouette score (Spark ML's ``ClusteringEvaluator``) is kept.
    """
    features = distributor_features(transactions).na.fill({"basket_size": 0.0})
    prepared = features.select(
        "*",
        F.log1p(F.greatest(F.col("revenue"), F.lit(0.0))).alias("log_revenue"),
        F.log1p("transactions").alias("log_transactions"),
    )
    assembler = VectorAssembler(
        inputCols=["log_revenue", "log_transactions", "basket_size", "return_rate"], outputCol="raw_features"
    )
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    scaled = reliable_checkpoint(Pipeline(stages=[assembler, scaler]).fit(prepared).transform(prepared))
    evaluator = ClusteringEvaluator(featuresCol="features", predictionCol="segment")
    best = None
    for candidate in ([k] if k is not None else list(candidates)):
        model = KMeans(k=candidate, seed=seed, featuresCol="features", predictionCol="segment").fit(scaled)
        assigned = model.transform(scaled)
        score = evaluator.evaluate(assigned) if k is None else 0.0
        if best is None or score > best[0]:
            best = (score, assigned)
    names = distributors.where(F.col("distributor_id").isNotNull()).groupBy("distributor_id").agg(
        F.min("distributor_name").alias("distributor_name")
    )
    scored = best[1].select(
        "distributor_id", "revenue", "transactions", "basket_size", "return_rate", F.col("segment").cast("int")
    )
    return scored.join(names, "distributor_id", "left").select(
        "distributor_id", "distributor_name", "revenue", "transactions", "basket_size", "return_rate", "segment"
    )


def _sum_of_squares(last: Column) -> Column:
    """1 + 4 + 9 + ... + last * last."""
    return last * (last + 1) * (2 * last + 1) / 6


def trend_forecast(history: DataFrame, keys: list[str], value: str, horizon: int = 3, seasonal: bool = False) -> DataFrame:
    """Least-squares linear trend per group of a monthly series, projected ``horizon`` months ahead.

    ``history`` has ``keys``, ``year``, ``month`` and ``value``.  All forecasts
    start after the last month of the whole history, and from a series' first
    month on, a month without a row counts as zero.  The slope and intercept
    come from grouped sums, so any number of series is fitted in one aggregation.  With ``seasonal``, a forecast month whose month a
    year earlier has a value is scaled by that value over the trend's value
    then (a seasonal index); forecasts are floored at zero.

    On held-out months of the sales sheets (trained to September 2025,
    scored on October to December) the plain trend had the lower error for
    both revenue by category and region and quantity by product and region,
    so the seasonal index is off by default; it helps for strongly seasonal
    series.
    """
    t = F.col("year") * 12 + F.col("month") - 1
    points = reliable_checkpoint(history).select(*keys, t.cast("double").alias("t"), F.col(value).cast("double").alias("y"))
    last = points.agg(F.max("t")).first()[0]
    sums = points.groupBy(*keys).agg(
        F.min("t").alias("first_t"), F.sum("y").alias("sy"), F.sum(F.col("t") * F.col("y")).alias("sty")
    )
    # Months without a row add nothing to sy and sty, but count in n, st and stt.
    sums = (
        sums.withColumn("last_t", F.lit(last).cast("double"))
        .withColumn("n", F.col("last_t") - F.col("first_t") + 1)
        .withColumn("st", F.col("n") * (F.col("first_t") + F.col("last_t")) / 2)
        .withColumn("stt", _sum_of_squares(F.col("last_t")) - _sum_of_squares(F.col("first_t") - 1))
    )
    denominator = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(denominator != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / denominator).otherwise(0.0)
    fitted = sums.withColumn("slope", slope).withColumn("intercept", (F.col("sy") - F.col("slope") * F.col("st")) / F.col("n"))
    ahead = fitted.withColumn("h", F.explode(F.sequence(F.lit(1), F.lit(horizon)))).withColumn(
        "future_t", F.col("last_t") + F.col("h")
    )
    trend = F.col("intercept") + F.col("slope") * F.col("future_t")
    forecast = trend
    if seasonal:
        year_before = points.select(
            *[F.col(k).alias(f"__ly_{i}") for i, k in enumerate(keys)],
            (F.col("t") + 12).alias("__ly_t"),
            F.col("y").alias("__ly_y"),
        )
        condition = F.col("future_t") == F.col("__ly_t")
        for i, k in enumerate(keys):
            condition = condition & F.col(k).eqNullSafe(F.col(f"__ly_{i}"))
        ahead = ahead.join(year_before, condition, "left")
        trend_then = F.col("intercept") + F.col("slope") * (F.col("future_t") - 12)
        index = F.when(F.col("__ly_y").isNotNull() & (trend_then > 0), F.col("__ly_y") / trend_then).otherwise(1.0)
        forecast = trend * index
    return ahead.select(
        *keys,
        F.floor(F.col("future_t") / 12).cast("long").alias("year"),
        (F.col("future_t") % 12 + 1).cast("long").alias("month"),
        F.greatest(forecast, F.lit(0.0)).alias(f"forecast_{value}"),
        F.col("n").cast("bigint").alias("history_months"),
    )


def monthly_revenue_forecast(sales: DataFrame, horizon: int = 3) -> DataFrame:
    """Revenue forecast for the next ``horizon`` months per category and region."""
    history = (
        sales.where(F.col("year").isNotNull() & F.col("month").isNotNull())
        .groupBy(F.initcap("category").alias("category"), F.initcap("region").alias("region"), "year", "month")
        .agg(F.sum("revenue_ngn").alias("revenue"))
    )
    return trend_forecast(history, ["category", "region"], "revenue", horizon)


def product_demand_forecast(sales: DataFrame, horizon: int = 3) -> DataFrame:
    """Quantity forecast for the next ``horizon`` months per product name and region."""
    history = (
        sales.where(F.col("year").isNotNull() & F.col("month").isNotNull())
        .groupBy("product_name", F.initcap("region").alias("region"), "year", "month")
        .agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("quantity"))
    )
    return trend_forecast(history, ["product_name", "region"], "quantity", horizon)


CATEGORICAL = ["category", "region", "team", "payment_method", "month_name", "weekday"]
NUMERIC = ["quantity", "unit_price", "discount_amount"]


def return_features(sales: DataFrame) -> DataFrame:
    """Model inputs per mart row: product, distributor, salesperson, payment and timing."""
    return sales.where(F.col("transaction_id").isNotNull()).select(
        "transaction_id",
        *[F.coalesce(F.col(c), F.lit("(none)")).alias(c) for c in ["category", "region", "team", "payment_method", "month_name"]],
        F.coalesce(F.date_format("transaction_date", "E"), F.lit("(none)")).alias("weekday"),
        F.coalesce(F.col("quantity").cast("double"), F.lit(0.0)).alias("quantity"),
        F.coalesce(F.col("unit_price_ngn").cast("double"), F.lit(0.0)).alias("unit_price"),
        F.coalesce(F.col("discount_amount_ngn").cast("double"), F.lit(0.0)).alias("discount_amount"),
        (F.col("transaction_status") == RETURNED).cast("double").alias("label"),
        # A stable hash of the id decides the held-out fifth of the rows.
        (F.abs(F.xxhash64("transaction_id")) % 5 == 0).alias("held_out"),
    ).na.fill({"label": 0.0})


def return_risk_pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL], outputCols=[f"{c}_vec" for c in CATEGORICAL])
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + NUMERIC, outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[*indexers, encoder, assembler, scaler, model])


def return_risk_classifier(sales: DataFrame) -> DataFrame:
    """Train on four fifths of the transactions and score every transaction's chance of a return.

    ``held_out`` marks the fifth the model never saw; accuracy is measured
    on those rows only.
    """
    data = reliable_checkpoint(return_features(sales))
    model = return_risk_pipeline().fit(data.where(~F.col("held_out")))
    return model.transform(data).select(
        "transaction_id",
        F.col("label").cast("int").alias("returned"),
        vector_to_array("probability")[1].alias("return_probability"),
        "held_out",
    )


def area_under_roc(scored: DataFrame) -> float:
    """Area under the ROC curve of ``return_probability`` against ``returned`` on the held-out rows."""
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="return_probability", labelCol="label", metricName="areaUnderROC"
    )
    held_out = scored.where(F.col("held_out")) if "held_out" in scored.columns else scored
    return evaluator.evaluate(held_out.withColumn("label", F.col("returned").cast("double")))
