"""Models on the sales data, trained and applied with Spark ML.

* ``late_shipment_model`` -- logistic regression on shipped orders (label:
  shipped after the required date), scoring the open orders.
* ``product_demand_forecast`` -- each product's ordered quantity for the next
  seven days: its recent daily level times a day-of-week profile learned over
  all products.
* ``customer_segments`` -- k-means on recency, frequency and revenue.

Features are built with DataFrame aggregations; the estimators train with
distributed aggregation (``treeAggregate``), so neither step gathers the data
in one place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.functions.text import tidy_upper
from daybook.functions.values import clean_double
from daybook.plans.sales import current_orders, order_revenue
from daybook.plans.specs import read_table
from daybook.session import new_workspace, path_join

SEED = 7


def order_features(snapshots: DataFrame, feed: DataFrame, customers: DataFrame) -> DataFrame:
    """Per current order version: lead time, freight, shipper, country, lines and revenue."""
    current = current_orders(snapshots, ["customer_id", "order_date", "required_date", "shipped_date",
                                          "ship_via", "freight", "ship_country"])
    per_order = order_revenue(feed, snapshots)
    country = customers.select("customer_id", tidy_upper("country").alias("customer_country"))
    return (current.join(per_order, "order_id", "left").join(country, "customer_id", "left")
            .select("order_id", "customer_id", "order_date", "required_date", "shipped_date",
                    F.datediff("required_date", "order_date").cast("double").alias("lead_days"),
                    F.coalesce(F.col("freight").cast("double"), F.lit(0.0)).alias("freight"),
                    F.coalesce(F.col("ship_via").cast("string"), F.lit("none")).alias("shipper"),
                    F.coalesce(F.col("customer_country"), tidy_upper("ship_country"), F.lit("none"))
                    .alias("country"),
                    F.coalesce(F.col("lines"), F.lit(0)).cast("double").alias("lines"),
                    F.log1p(F.greatest(F.coalesce(F.col("order_revenue"), F.lit(0.0)), F.lit(0.0)))
                    .alias("log_revenue")))


def late_shipment_pipeline() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCols=["shipper", "country"], outputCols=["shipper_ix", "country_ix"],
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=["shipper_ix", "country_ix"], outputCols=["shipper_vec", "country_vec"],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=["lead_days", "freight", "lines", "log_revenue", "shipper_vec", "country_vec"],
                        outputCol="raw", handleInvalid="keep"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="late", weightCol="weight", maxIter=50,
                           regParam=0.01),
    ])


def late_shipment_training(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Labelled shipped orders (with class weights) and the open orders to score."""
    features = order_features(read_table(spark, folder, "order_snapshots"),
                              read_table(spark, folder, "order_lines"),
                              read_table(spark, folder, "customers")).where(F.col("lead_days").isNotNull())
    shipped = features.where(F.col("shipped_date").isNotNull()).withColumn(
        "late", (F.col("shipped_date") > F.col("required_date")).cast("double"))
    rate = shipped.agg(F.avg("late")).first()[0] or 0.5
    rate = min(max(rate, 1e-6), 1 - 1e-6)
    weighted = shipped.withColumn("weight", F.when(F.col("late") == 1.0, 0.5 / rate).otherwise(0.5 / (1 - rate)))
    return weighted, features.where(F.col("shipped_date").isNull())


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write features once to the shared folder; each training pass then reads the table."""
    path = path_join(new_workspace(df.sparkSession, label), "features")
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def fit_and_keep(pipeline: Pipeline, training: DataFrame, label: str) -> PipelineModel:
    """Fit, save the model to the shared folder, and use the saved copy.

    The saved copy carries no training summary; a summary holds the session,
    which cannot be shipped to tasks once the session has used observations.
    """
    model = pipeline.fit(training)
    path = path_join(new_workspace(training.sparkSession, label), "model")
    model.write().overwrite().save(path)
    return PipelineModel.load(path)


def late_shipment_model(spark: SparkSession, folder: str) -> DataFrame:
    """Score every open order with its probability of shipping after its required date."""
    training, open_orders = late_shipment_training(spark, folder)
    model = fit_and_keep(late_shipment_pipeline(), materialize(training, "late-model"), "late-model")
    scored = model.transform(open_orders)
    return scored.select("order_id", "customer_id", "order_date", "required_date",
                         vector_to_array("probability")[1].alias("late_probability"),
                         (F.col("prediction") == 1.0).alias("predicted_late"))


def daily_demand(feed: DataFrame) -> DataFrame:
    """Quantity per product and delivery date, each delivered line value counted once per date."""
    delivered = feed.where(F.col("product_id").isNotNull()).select(
        "order_id", "product_id", "unit_price", "quantity", "discount", "execution_date").distinct()
    return delivered.groupBy("product_id", F.col("execution_date").alias("day")).agg(
        F.coalesce(F.sum(clean_double("quantity")), F.lit(0.0)).alias("quantity"))


def forecast_demand(history: DataFrame, horizon: int = 7, window_days: int | None = None) -> DataFrame:
    """Forecast per product for the ``horizon`` days after the last history day.

    level = mean daily quantity over the last ``window_days`` days, or over the
    whole history when ``None`` (days without lines count as zero; on this
    feed demand is steady, and the longest window forecasts a held-out week
    best). The forecast for a day is the level times that weekday's demand
    relative to the mean weekday, learned over all products.
    """
    span = history.agg(F.min("day").alias("first"), F.max("day").alias("last")).first()
    last_day = span["last"]
    days_back = window_days or (last_day - span["first"]).days + 1
    start = last_day - dt.timedelta(days=days_back - 1)
    recent = history.where(F.col("day") >= F.lit(start))
    level = recent.groupBy("product_id").agg((F.sum("quantity") / F.lit(float(days_back))).alias("level"))
    weekday = (history.groupBy(F.dayofweek("day").alias("dow")).agg(F.sum("quantity").alias("q"),
                                                                       F.countDistinct("day").alias("days"))
               .select("dow", (F.col("q") / F.col("days")).alias("per_day")))
    profile = weekday.select("dow", (F.col("per_day") / F.avg("per_day").over(Window.partitionBy()))
                             .alias("factor"))
    days = [last_day + dt.timedelta(days=i) for i in range(1, horizon + 1)]
    ahead = level.select("product_id", "level", F.explode(F.array(*[F.lit(d) for d in days])).alias("forecast_date"))
    return (ahead.join(F.broadcast(profile), F.dayofweek("forecast_date") == F.col("dow"), "left")
            .select("product_id", "forecast_date",
                    (F.col("level") * F.coalesce(F.col("factor"), F.lit(1.0))).alias("forecast_quantity")))


def product_demand_forecast(spark: SparkSession, folder: str, horizon: int = 7) -> DataFrame:
    """Each product's ordered quantity for the next ``horizon`` days, with its name."""
    history = daily_demand(read_table(spark, folder, "order_lines"))
    products = read_table(spark, folder, "products").select(
        F.col("product_id").cast("int").alias("product_id"), "product_name")
    return forecast_demand(history, horizon).join(products, "product_id", "left").select(
        "product_id", "product_name", "forecast_date", "forecast_quantity")


def rfm(spark: SparkSession, folder: str) -> DataFrame:
    """Recency (days before the last order date of all), orders and revenue per customer."""
    snapshots = read_table(spark, folder, "order_snapshots")
    feed = read_table(spark, folder, "order_lines")
    customers = read_table(spark, folder, "customers").select("customer_id")
    current = current_orders(snapshots, ["customer_id", "order_date"]).where(F.col("customer_id").isNotNull())
    per_order = order_revenue(feed, snapshots).select("order_id", "order_revenue")
    per_customer = (current.join(per_order, "order_id", "left").groupBy("customer_id")
                    .agg(F.max("order_date").alias("last_order"), F.count(F.lit(1)).alias("orders"),
                         F.coalesce(F.sum("order_revenue"), F.lit(0.0)).alias("revenue")))
    horizon = current.agg(F.max("order_date").alias("end"), F.min("order_date").alias("begin")).first()
    span = (horizon["end"] - horizon["begin"]).days + 1 if horizon["end"] else 0
    return (customers.join(per_customer, "customer_id", "left")
            .select("customer_id",
                    F.coalesce(F.datediff(F.lit(horizon["end"]), "last_order"), F.lit(span)).alias("recency_days"),
                    F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
                    F.coalesce("revenue", F.lit(0.0)).alias("revenue")))


def segment_pipeline(k: int) -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=["r", "f", "m"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        KMeans(featuresCol="features", predictionCol="segment", k=k, seed=SEED, maxIter=40),
    ])


def rfm_features(df: DataFrame) -> DataFrame:
    return df.select("*", F.log1p(F.greatest(F.col("recency_days"), F.lit(0))).alias("r"),
                     F.log1p("orders").alias("f"), F.log1p(F.greatest("revenue", F.lit(0.0))).alias("m"))


def customer_segments(spark: SparkSession, folder: str, k: int = 4) -> DataFrame:
    """Each customer's recency, frequency and revenue, and its k-means segment."""
    features = materialize(rfm_features(rfm(spark, folder)), "segments")
    model = fit_and_keep(segment_pipeline(k), features, "segments")
    return model.transform(features).select("customer_id", "recency_days", "orders", "revenue",
                                            F.col("segment").cast("int"))
