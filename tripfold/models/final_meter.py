"""Predict a finished ride's final meter from its summary, to impute or validate readings.

Wrong tariffs and meter rollbacks are outliers that would bias a least-squares fit. The model
therefore uses iteratively reweighted least squares, with weights that shrink as a row's residual
grows, which approximates least absolute deviations regression.
"""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripfold.functions.numbers import finite_or_null
from tripfold.functions.times import HOUR, utc_day
from tripfold.operators.duplicates import deduplicate_sessions
from tripfold.schemas import REASON_TERMINAL
from tripfold.storage.scratch import cached

_FEATURES = ["seconds", "events", "is_lone"]
_NUM_FIT_ITERATIONS = 4
# Residuals below this many meter units get equal weight, which keeps the weights bounded.
_MIN_RESIDUAL = 0.5
# A one-hour ride reports about this many points at most; higher counts indicate merged rides.
_MAX_EVENTS = 180
_TEST_DAY_INTERVAL = 5


def predict_final_meters(history: DataFrame) -> DataFrame:
    """Return each finished session with its ``split``, its reading and the ``predicted_meter``.

    Every fifth day of the month is held out as ``test``. Predicts 0 if the training set is empty.
    """
    examples = _build_examples(history)
    train_df = examples.filter(F.col("split") == "train").select(
        *_FEATURES, "total_meter_reading"
    )
    with cached(train_df):
        prediction = F.lit(0.0) if train_df.isEmpty() else _fit_regression(train_df)
    return examples.select(
        "session_id",
        "split",
        "total_meter_reading",
        prediction.alias("predicted_meter"),
    )


def _build_examples(history: DataFrame) -> DataFrame:
    seconds = finite_or_null("journey_length_seconds")
    event_count = F.col("number_of_ride_events")
    split = (
        F.when(finite_or_null("total_meter_reading").isNull(), "unlabelled")
        .when(
            F.dayofmonth(utc_day("session_end_time")) % _TEST_DAY_INTERVAL == 0, "test"
        )
        .otherwise("train")
    )
    return deduplicate_sessions(
        history.filter(
            (F.col("session_reason") == REASON_TERMINAL) & seconds.isNotNull()
        ),
        "total_meter_reading",
        split.alias("split"),
        _clamp(seconds, HOUR).alias("seconds"),
        _clamp(event_count, _MAX_EVENTS).alias("events"),
        # A dropoff-only session has zero duration, but carries the fare of a whole ride.
        (event_count == 1).cast("double").alias("is_lone"),
    )


def _clamp(value: Column, upper_bound: int) -> Column:
    return F.least(F.greatest(value, F.lit(0)), F.lit(upper_bound)).cast("double")


def _fit_regression(train_df: DataFrame) -> Column:
    """Fit the model and return it as a column expression, so scoring needs no model object."""
    train_df = VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(
        train_df
    )
    regression = LinearRegression(
        labelCol="total_meter_reading", weightCol="weight", solver="normal"
    )
    weight = F.lit(1.0)
    for _ in range(_NUM_FIT_ITERATIONS):
        model = regression.fit(train_df.withColumn("weight", weight))
        # Round for reproducibility: the last digits depend on task completion order.
        intercept, *coefficients = (
            float(f"{x:.9g}") for x in (model.intercept, *model.coefficients)
        )
        prediction = sum(
            (F.col(name) * coef for name, coef in zip(_FEATURES, coefficients)),
            intercept,
        )
        weight = 1 / F.greatest(
            F.abs(F.col("total_meter_reading") - prediction), F.lit(_MIN_RESIDUAL)
        )
    return prediction
