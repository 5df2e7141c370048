"""Repeat-purchase propensity scores for identifying customers at risk of churn."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.nulls import not_null
from starmart.sources.scratch import materialise

_LOOK_BACK_DAYS = (30, 90, 180, 365)


def score_repeat_purchases(
    orders: DataFrame, start: date, horizon_days: int
) -> DataFrame:
    """Predict the ``probability`` of a repeat order within ``horizon_days`` of ``start``.

    Scores every customer who ordered before ``start``. A logistic regression is trained on the
    previous period, whose labels are known by ``start``. The returned ``ordered_again`` column is
    the actual outcome and is not used by the model.
    """
    valid_orders = orders.filter(not_null("customer_id", "order_date"))
    order_dates = materialise(
        valid_orders.select("customer_id", "order_date").distinct()
    )
    training_df = materialise(
        _build_customer_features(
            order_dates, start - timedelta(horizon_days), horizon_days
        )
    )
    scoring_df = _build_customer_features(order_dates, start, horizon_days)
    num_examples, num_positives = training_df.agg(
        F.count("*"), F.count_if("ordered_again")
    ).first()
    if 0 < num_positives < num_examples:
        estimator = LogisticRegression(
            regParam=1e-3, maxIter=30, tol=1e-5, probabilityCol="chances"
        )
        model = estimator.fit(
            training_df.withColumn("label", F.col("ordered_again").cast("double"))
        )
        scoring_df = model.transform(scoring_df)
        probability = vector_to_array(F.col("chances"))[1]
    else:
        # With fewer than two classes to train on, fall back to the Laplace-smoothed base rate.
        probability = F.lit((num_positives + 1) / (num_examples + 2))
    return scoring_df.select(
        "customer_id", probability.alias("probability"), "ordered_again"
    )


def _build_customer_features(
    order_dates: DataFrame, start: date, horizon_days: int
) -> DataFrame:
    """Build customer ``features`` from before ``start`` and labels from the next ``horizon_days``."""
    age_days = F.datediff(F.lit(start), "order_date")
    past_age_days = F.when(age_days > 0, age_days)
    recency = F.min(past_age_days)
    tenure = F.max(past_age_days)
    frequency = F.count(past_age_days)
    # Time since the last order, as a multiple of the customer's average order interval.
    recency_ratio = recency * frequency / tenure
    recent_counts = (
        F.count_if(past_age_days <= lookback) for lookback in _LOOK_BACK_DAYS
    )
    features = F.array(
        *map(F.log1p, (recency, tenure, frequency, recency_ratio, *recent_counts))
    )
    return (
        order_dates.filter(age_days > -horizon_days)
        .groupBy("customer_id")
        .agg(
            frequency.alias("frequency"),
            features.alias("features"),
            F.bool_or(age_days <= 0).alias("ordered_again"),
        )
        .filter(F.col("frequency") > 0)
        .withColumn("features", array_to_vector(F.col("features")))
        .drop("frequency")
    )
