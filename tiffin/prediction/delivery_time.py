"""Delivery time prediction."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    greatest,
    hour,
    lit,
    log1p,
    regexp_replace,
    when,
    xxhash64,
)

from tiffin.functions.times import at
from tiffin.prediction.features import (
    TRAINING_END,
    delivery_examples,
    with_target_encoding,
)
from tiffin.storage.folders import materialize

_FACTORS = ("restaurant_id", "area", "address", "order_hour")
_REFIT_ITERATIONS = 4


def _fit_huber(train_df: DataFrame, usual_error: float) -> LinearRegressionModel:
    """Fit a Huber regression of ``minutes`` using iteratively reweighted least squares."""
    estimator = LinearRegression(
        labelCol="minutes", weightCol="weight", regParam=1e-3, solver="normal"
    )
    abs_residual = F.abs(col("minutes") - col("prediction"))
    weight = usual_error / greatest(abs_residual, lit(usual_error))
    model = estimator.fit(train_df.withColumn("weight", lit(1.0)))
    for _ in range(_REFIT_ITERATIONS):
        model = estimator.fit(
            model.transform(train_df).withColumn("weight", weight).drop("prediction")
        )
    return model


def delivery_time_model(
    spark: SparkSession,
    source: str,
    training_end: datetime = TRAINING_END,
    usual_error: float = 10.0,
) -> DataFrame:
    """Predict order-to-delivery minutes for orders placed at or after ``training_end``.

    The linear regression uses features known at order time: order size and target encodings of the
    restaurant, address, area and hour. The area is the address with its digits removed. Encodings
    use log duration, and residuals above ``usual_error`` minutes are penalized linearly (Huber
    loss), so that a few outliers do not inflate a whole restaurant's predictions.
    """
    deliveries = delivery_examples(spark, source).filter("delivery_ts >= order_ts")
    examples = materialize(
        deliveries.select(
            "delivery_id",
            "restaurant_id",
            xxhash64(regexp_replace("address", r"\d+", "")).alias("area"),
            xxhash64("address").alias("address"),
            hour("order_ts").alias("order_hour"),
            log1p("item_count").alias("size"),
            "minutes",
            when(col("order_ts") < at(training_end), log1p("minutes")).alias("label"),
        )
    )
    label_mean = examples.agg(avg("label")).first()[0]
    if label_mean is None:
        scored = examples.withColumn("prediction", lit(0.0))
    else:
        encoded = with_target_encoding(examples, _FACTORS, label_mean, 3.0)
        feature_array = array("size", *(f"{factor}_effect" for factor in _FACTORS))
        features_df = materialize(encoded).withColumn(
            "features", array_to_vector(feature_array)
        )
        model = _fit_huber(features_df.filter("label IS NOT NULL"), usual_error)
        scored = model.transform(features_df.filter("label IS NULL"))
    return scored.select(
        "delivery_id",
        col("minutes").alias("actual_minutes"),
        greatest("prediction", lit(0.0)).alias("predicted_minutes"),
    )
