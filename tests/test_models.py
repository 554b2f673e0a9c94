"""Models checked on held-out data."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from daybook.plans import models
from daybook.plans.specs import read_table
from tests.conftest import data_dir


def test_late_shipment_model_ranks_held_out_orders(spark):
    training, open_orders = models.late_shipment_training(spark, data_dir("sf0.01"))
    training = models.materialize(training, "test-late")
    # A fixed fifth of the orders, chosen by a hash of the order id, is held out.
    held = F.pmod(F.xxhash64("order_id"), F.lit(5)) == 0
    fit_part, held_out = training.where(~held), training.where(held)
    model = models.fit_and_keep(models.late_shipment_pipeline(), fit_part, "test-late")
    auc = BinaryClassificationEvaluator(labelCol="late").evaluate(model.transform(held_out))
    assert auc > 0.6
    scored = models.late_shipment_model(spark, data_dir("sf0.01"))
    assert scored.count() == open_orders.count()
    assert scored.where((F.col("late_probability") < 0) | (F.col("late_probability") > 1)).count() == 0


def test_demand_forecast_of_the_held_out_week(spark):
    """Per product, the forecast total of the last week is closer to what was ordered than a
    forecast of no demand, and closer than repeating the week before."""
    history = models.daily_demand(read_table(spark, data_dir("sf0.01"), "order_lines"))
    last = history.agg(F.max("day")).first()[0]
    cut = last - dt.timedelta(days=7)
    past = history.where(F.col("day") <= F.lit(cut))
    forecast = (models.forecast_demand(past, horizon=7).groupBy("product_id")
                .agg(F.sum("forecast_quantity").alias("forecast")))
    week_before = (past.where(F.col("day") > F.lit(cut - dt.timedelta(days=7))).groupBy("product_id")
                   .agg(F.sum("quantity").alias("repeat")))
    actual = (history.where(F.col("day") > F.lit(cut)).groupBy("product_id")
              .agg(F.sum("quantity").alias("actual")))
    both = (forecast.join(actual, "product_id", "full").join(week_before, "product_id", "full")
            .fillna(0.0, ["forecast", "actual", "repeat"]))
    errors = both.agg(F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("model"),
                      F.avg(F.abs(F.col("repeat") - F.col("actual"))).alias("repeat"),
                      F.avg(F.abs(F.col("actual"))).alias("zero")).first()
    assert errors["model"] < errors["zero"]
    assert errors["model"] < errors["repeat"]


def test_segments_cover_every_customer(spark):
    segments = models.customer_segments(spark, data_dir("sf0.01"), k=4)
    customers = read_table(spark, data_dir("sf0.01"), "customers")
    assert segments.count() == customers.count()
    assert {r[0] for r in segments.select("segment").distinct().collect()} == {0, 1, 2, 3}
    spread = segments.groupBy("segment").agg(F.avg("orders").alias("o")).collect()
    assert max(r["o"] for r in spread) > min(r["o"] for r in spread)
