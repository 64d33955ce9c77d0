"""Queries that fit a model and return its output."""

from pyspark.sql import DataFrame, SparkSession

from tripfold.models.final_meter import predict_final_meters
from tripfold.models.pickup_clusters import cluster_pickups
from tripfold.models.ride_resume import predict_resumption
from tripfold.sources.dataset import read_table


def final_meter_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the final meter reading of each completed session in the summary table."""
    return predict_final_meters(read_table(spark, data_dir, "session_history"))


def ride_resume_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that the ride resumes after each timed-out session."""
    return predict_resumption(read_table(spark, data_dir, "ride_events"))


def pickup_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster archived pickup locations to suggest twelve taxi stands."""
    return cluster_pickups(read_table(spark, data_dir, "ride_archive"))
