"""Models over store lines: customer segments, return risk and a sales forecast.

Features are built with Spark aggregations; the segment and risk models are
Spark ML estimators trained on the cluster. The forecast fits Spark's regression
functions to one row per region and month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.operators.returns import order_key
from tillpoint.session import checkpoint_dir

SCORING_FROM = dt.date(2025, 1, 1)
FORECAST_MONTHS = 6


def customer_features(store: DataFrame) -> DataFrame:
    as_of = store.agg(F.max("order_date")).scalar()
    return store.groupBy("customer_id").agg(
        F.datediff(as_of, F.max("order_date")).alias("recency_days"),
        F.count_distinct("order_id").alias("frequency"),
        F.sum(F.col("sales").cast("double")).alias("monetary"),
    )


def customer_segments_kmeans(store: DataFrame, k: int = 4, seed: int = 11) -> DataFrame:
    """Cluster customers on standardised recency, frequency and log spend."""
    checkpoint_dir(store.sparkSession)
    # Training passes over the features many times: materialise them once.
    feats = (
        customer_features(store)
        .withColumn("_log_monetary", F.signum("monetary") * F.log1p(F.abs("monetary")))
        .checkpoint()
    )
    assembler = VectorAssembler(inputCols=["recency_days", "frequency", "_log_monetary"], outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True)
    kmeans = KMeans(k=k, seed=seed, featuresCol="_features", predictionCol="segment")
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(feats)
    return model.transform(feats).select(
        "customer_id", F.col("segment").cast("int").alias("segment"), "recency_days", "frequency", "monetary"
    )


def order_features(store: DataFrame) -> DataFrame:
    """One row per order with line and order attributes only."""
    delay = F.datediff("ship_date", "order_date")
    return store.groupBy("order_id").agg(
        F.min("order_date").alias("order_date"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("double").alias("units"),
        F.sum(F.col("sales").cast("double")).alias("sales"),
        F.sum(F.col("profit").cast("double")).alias("profit"),
        F.avg(F.col("discount").cast("double")).alias("avg_discount"),
        F.max(F.col("discount").cast("double")).alias("max_discount"),
        F.avg(delay.cast("double")).alias("avg_delay"),
        F.count_distinct("product_id").alias("products"),
        F.count_distinct("category").alias("categories"),
        F.min("segment").alias("segment"),
        F.min("region").alias("region"),
        F.min("ship_mode").alias("ship_mode"),
        F.min("country").alias("country"),
        F.min("category").alias("category"),
    )


def return_risk_model(store: DataFrame, status: DataFrame, seed: int = 5):
    """Train on orders before 2025 whether an order is returned; score the later ones.

    Returns (scores, auc): one row per scored order with its return
    probability, and the area under the ROC curve on the scored orders.
    """
    labels = status.select(F.col("order_id").alias("_key"), F.col("returned").cast("double").alias("_l"))
    orders = order_features(store)
    orders = orders.join(labels, order_key("order_id") == F.col("_key"), "left").withColumn(
        "label", F.coalesce("_l", F.lit(0.0))
    ).drop("_key", "_l")
    orders = orders.withColumn("margin", F.try_divide("profit", "sales")).fillna(
        0.0, ["avg_delay", "profit", "margin", "avg_discount", "max_discount"]
    )
    checkpoint_dir(store.sparkSession)
    orders = orders.checkpoint()
    cats = ["segment", "region", "ship_mode", "country", "category"]
    indexers = [StringIndexer(inputCol=c, outputCol=f"_{c}_i", handleInvalid="keep") for c in cats]
    encoder = OneHotEncoder(inputCols=[f"_{c}_i" for c in cats], outputCols=[f"_{c}_v" for c in cats])
    numeric = ["lines", "units", "sales", "profit", "margin", "avg_discount", "max_discount", "avg_delay",
               "products", "categories"]
    assembler = VectorAssembler(inputCols=numeric + [f"_{c}_v" for c in cats], outputCol="_features",
                                handleInvalid="keep")
    gbt = GBTClassifier(featuresCol="_features", labelCol="label", maxIter=40, maxDepth=4, seed=seed)
    train = orders.where(F.col("order_date") < F.lit(SCORING_FROM))
    score = orders.where(F.col("order_date") >= F.lit(SCORING_FROM))
    model = Pipeline(stages=[*indexers, encoder, assembler, gbt]).fit(train)
    scored = model.transform(score).withColumn("return_probability", vector_to_array("probability")[1])
    auc = BinaryClassificationEvaluator(rawPredictionCol="return_probability", labelCol="label").evaluate(scored)
    return scored.select("order_id", "return_probability"), auc


def monthly_history(store: DataFrame) -> DataFrame:
    return store.groupBy("region", F.year("order_date").alias("year"), F.month("order_date").alias("month")).agg(
        F.sum(F.col("sales").cast("double")).alias("sales")
    )


def monthly_sales_forecast(store: DataFrame, horizon: int = FORECAST_MONTHS) -> DataFrame:
    """Sales forecast per region for the `horizon` months after the last month of any region.

    A linear trend plus a month-of-year effect, fitted on every month from the
    region's first sale on. Months without sales count as zero.
    """
    number = F.col("year") * 12 + F.col("month") - 1
    history = monthly_history(store).where(F.col("year").isNotNull()).withColumn("at", number)
    last = history.agg(F.max("at")).scalar()
    spans = history.groupBy("region").agg(F.min("at").alias("start")).withColumn("last", last)
    months = spans.select(F.col("region").alias("r"), F.explode(F.sequence("start", "last")).alias("t"))
    sold = F.coalesce("sales", F.lit(0.0))
    filled = months.join(history, F.col("r").eqNullSafe(F.col("region")) & (F.col("t") == F.col("at")), "left").select(
        F.col("r").alias("region"), "t", sold.alias("sales")
    )
    in_region = Window.partitionBy("region")
    slope = F.coalesce(F.regr_slope("sales", "t").over(in_region), F.lit(0.0))
    fitted = filled.withColumns(
        {"slope": slope, "mean_t": F.avg("t").over(in_region), "mean_sales": F.avg("sales").over(in_region)}
    )
    trend = F.col("mean_sales") + F.col("slope") * (F.col("t") - F.col("mean_t"))
    seasons = fitted.groupBy("region", (F.col("t") % 12).alias("season")).agg(
        F.avg(F.col("sales") - trend).alias("effect"),
        *[F.first(name).alias(name) for name in ("slope", "mean_t", "mean_sales")],
    )
    # A region's trend is the same in all its seasons; a season never seen has no effect.
    trends = seasons.groupBy("region").agg(
        *[F.first(name).alias(name) for name in ("slope", "mean_t", "mean_sales")],
        F.map_from_entries(F.collect_list(F.struct("season", "effect"))).alias("effects"),
    )
    ahead = trends.withColumn("last", last).withColumn("horizon", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    future = ahead.withColumn("t", F.col("last") + F.col("horizon"))
    value = trend + F.coalesce(F.try_element_at("effects", F.col("t") % 12), F.lit(0.0))
    return future.select(
        "region",
        F.floor(F.col("t") / 12).cast("int").alias("year"),
        (F.col("t") % 12 + 1).cast("int").alias("month"),
        "horizon",
        F.greatest(value, F.lit(0.0)).alias("forecast_sales"),
    )
