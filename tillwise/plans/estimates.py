"""Approximate aggregations over the transaction history, using bounded memory."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.jobs.extracts import write_client_sketches
from tillwise.operators import sketches
from tillwise.sources.scratch import new_scratch_path
from tillwise.sources.tables import read_history


def approx_distinct_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct clients by month and country by rolling up stored sketches."""
    client_sketches = write_client_sketches(
        read_history(spark, data_dir), new_scratch_path(spark, "sketches")
    )
    return sketches.roll_up_client_sketches(client_sketches)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and upper percentiles of transaction amounts per category and segment."""
    return sketches.estimate_amount_quantiles(read_history(spark, data_dir))


def approx_category_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of clients shared by each pair of categories."""
    return sketches.estimate_category_overlap(read_history(spark, data_dir))
