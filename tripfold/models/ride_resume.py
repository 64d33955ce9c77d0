"""Predict whether a timed-out ride will resume sending events, making its summary provisional."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripfold.analytics.arrivals import lateness_seconds
from tripfold.analytics.tuning import resembles_dropoff
from tripfold.functions.numbers import finite_or_null
from tripfold.functions.times import utc_minute_of_hour
from tripfold.operators.running import next_row, with_running_aggregates
from tripfold.operators.sessions import SessionAggregate, at_latest
from tripfold.operators.summaries import RideSessions, has_dropoff
from tripfold.schemas import ENROUTE, PICKUP
from tripfold.storage.scratch import materialise

_TEST_MINUTE_INTERVAL = 3
_MISSING_VALUE = -1.0


def predict_resumption(events: DataFrame) -> DataFrame:
    """Return each timed-out session with its ``split``, ``resumed`` label and ``probability``.

    Features use only the session's own events. Sessions that opened in every third minute are
    held out as ``test``. A random forest regressor on the 0/1 label minimises the squared error of
    the probability. Predicts 0.5 if the training set is empty.
    """
    examples = materialise(_build_examples(events))
    assembler = VectorAssembler(
        inputCols=list(_feature_aggregates()), outputCol="features"
    )
    features_df = assembler.transform(examples).withColumn(
        "label", F.col("resumed").cast("double")
    )
    train_df = features_df.filter(F.col("split") == "train")
    if train_df.isEmpty():
        predictions = features_df.withColumn("probability", F.lit(0.5))
    else:
        forest = RandomForestRegressor(
            predictionCol="probability",
            numTrees=30,
            maxDepth=6,
            maxBins=64,
            minInstancesPerNode=5,
            featureSubsetStrategy="0.5",
            seed=1,
        )
        predictions = forest.fit(train_df).transform(features_df)
    return predictions.select(
        "first_arrival_seq", "ride_id", "split", "resumed", "probability"
    )


def _feature_aggregates() -> dict[str, SessionAggregate]:
    status = F.col("ride_status")
    return {
        "events": SessionAggregate(F.sum, F.lit(1)),
        "last_lateness": SessionAggregate(at_latest, lateness_seconds()),
        "first_point": SessionAggregate(F.min, F.col("point_idx")),
        "last_point": SessionAggregate(F.max, F.col("point_idx")),
        "last_meter": SessionAggregate(at_latest, finite_or_null("meter_reading")),
        "last_increment": SessionAggregate(
            at_latest, finite_or_null("meter_increment")
        ),
        "ends_oddly": SessionAggregate(
            at_latest, ~F.coalesce(status.isin(PICKUP, ENROUTE), F.lit(False))
        ),
        "has_misspelt_dropoff": SessionAggregate(F.bool_or, resembles_dropoff()),
    }


def _build_examples(events: DataFrame) -> DataFrame:
    sessions = RideSessions(events)
    features = _feature_aggregates()
    is_test = utc_minute_of_hour("opened_at") % _TEST_MINUTE_INTERVAL == 0
    summaries = sessions.summaries(**features)
    return (
        with_running_aggregates(
            summaries, sessions.opening_order, next=next_row("opened_at")
        )
        .filter(~has_dropoff())
        .select(
            "first_arrival_seq",
            "ride_id",
            F.when(is_test, "test").otherwise("train").alias("split"),
            F.col("next").isNotNull().alias("resumed"),
            *(F.col(name).cast("double") for name in features),
        )
        .fillna(_MISSING_VALUE, subset=list(features))
    )
