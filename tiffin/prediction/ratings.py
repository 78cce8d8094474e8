"""Models of customer ratings."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, expr, lit, log1p, tanh, when

from tiffin.functions.times import at
from tiffin.model.deliveries import IS_LOW_RATING
from tiffin.operators.joins import lookup
from tiffin.prediction.features import (
    TRAINING_END,
    delivery_examples,
    with_target_encoding,
)
from tiffin.storage.folders import materialize

# Approximate wait time at which the effect on the rating starts to saturate.
_LONG_WAIT_MINUTES = 120.0


def courier_rating_adjusted(
    spark: SparkSession, source: str, sweeps: int = 10, prior_rows: float = 5.0
) -> DataFrame:
    """Adjust courier ratings for restaurant effects, since ratings determine courier pay.

    A rating is modeled as the global mean plus a courier effect and a restaurant effect. Each
    backfitting sweep fits the courier effects and then the restaurant effects to the other's
    residuals. It reads one aggregated row per courier-restaurant pair, not every delivery.
    """
    pair_stats = materialize(
        delivery_examples(spark, source)
        .groupBy("courier_id", "restaurant_id")
        .agg(count("*").alias("deliveries"), F.sum("rate").alias("points"))
    )
    mean = pair_stats.agg(F.sum("points") / F.sum("deliveries")).first()[0] or 0.0

    def fit_effects(group_key: str, other_effects: DataFrame | None) -> DataFrame:
        if other_effects is None:
            df = pair_stats.withColumn("effect", lit(0.0))
        else:
            join_key = other_effects.columns[0]
            df = lookup(pair_stats, other_effects.select(join_key, "effect"), join_key)
        residual = col("points") - col("deliveries") * (mean + col("effect"))
        return df.groupBy(group_key).agg(
            (F.sum(residual) / (F.sum("deliveries") + prior_rows)).alias("effect"),
            F.sum("deliveries").alias("deliveries"),
            (F.sum("points") / F.sum("deliveries")).alias("rate_avg"),
        )

    couriers = fit_effects("courier_id", None)
    for _ in range(sweeps - 1):
        couriers = fit_effects(
            "courier_id", materialize(fit_effects("restaurant_id", couriers))
        )
    return couriers.select(
        "courier_id",
        "deliveries",
        "rate_avg",
        (mean + col("effect")).alias("adjusted_rate"),
    )


def low_rating_model(
    spark: SparkSession, source: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Predict the probability of a low rating for deliveries at or after ``training_end``.

    Trains a logistic regression on earlier deliveries, using the customer's wait time and the
    historical low-rating rates of the courier and the restaurant as features.
    """
    is_low = expr(IS_LOW_RATING)
    examples = materialize(
        delivery_examples(spark, source).select(
            "delivery_id",
            "courier_id",
            "restaurant_id",
            "minutes",
            is_low.alias("is_low"),
            when(col("delivery_ts") < at(training_end), is_low.cast("double")).alias(
                "label"
            ),
        )
    )
    base_rate = examples.agg(avg("label")).first()[0] or 0.0
    if base_rate in (0.0, 1.0):
        scored = examples.filter("label IS NULL")
        probability = lit(base_rate)
    else:
        encoded = with_target_encoding(
            examples, ["courier_id", "restaurant_id"], base_rate, 10.0
        )
        # A delivery dated before its order has an unknown wait, captured by an indicator feature.
        has_valid_wait = (col("minutes") >= 0).cast("double")
        wait = has_valid_wait * col("minutes")
        wait_features = (has_valid_wait, log1p(wait), tanh(wait / _LONG_WAIT_MINUTES))
        features = array("courier_id_effect", "restaurant_id_effect", *wait_features)
        dataset = materialize(encoded).withColumn("features", array_to_vector(features))
        model = LogisticRegression(
            regParam=1e-4, maxIter=30, tol=1e-4, family="binomial"
        ).fit(dataset.filter("label IS NOT NULL"))
        scored = model.transform(dataset.filter("label IS NULL"))
        probability = vector_to_array(col("probability"))[1]
    return scored.select("delivery_id", "is_low", probability.alias("low_probability"))
