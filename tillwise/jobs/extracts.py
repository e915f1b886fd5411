"""Derived tables that let downstream analyses avoid a full scan of the history."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators.clients import sample_client_panel
from tillwise.operators.cube import build_sales_cube
from tillwise.operators.names import standardize_names
from tillwise.operators.sketches import build_client_sketches
from tillwise.operators.synthetic import synthesize_transactions
from tillwise.sources.csv import write_transactions
from tillwise.sources.parquet import write_table
from tillwise.sources.sample_shop import build_sample_catalog, build_sample_profiles
from tillwise.sources.tables import read_table


def write_sales_cube(tx: DataFrame, output: str) -> DataFrame:
    """Precompute the dashboard measures for every filter combination, overwriting the existing cube."""
    return write_table(build_sales_cube(tx), output, replace=True)


def write_client_sketches(
    tx: DataFrame, output: str, replace: bool = False
) -> DataFrame:
    """Write compact client sketches per month and country."""
    return write_table(build_client_sketches(tx), output, replace)


def write_client_panel(
    tx: DataFrame,
    output: str,
    fraction: float = 0.1,
    seed: int = 0,
    replace: bool = False,
) -> DataFrame:
    """Write all transactions for a reproducible random sample of clients."""
    return write_table(sample_client_panel(tx, fraction, seed), output, replace)


def write_standardized_history(
    tx: DataFrame, catalog: DataFrame, output: str, replace: bool = False
) -> DataFrame:
    """Write a copy of the history with each name in its canonical spelling."""
    return write_table(standardize_names(tx, catalog), output, replace)


def write_synthetic_csv(
    spark: SparkSession,
    output: str,
    rows: int = 1_000_000,
    seed: int = 0,
    data_dir: str | None = None,
) -> None:
    """Write synthetic transactions as CSV for load testing, overwriting existing output.

    Products and clients come from the tables in ``data_dir`` if given, otherwise from the built-in sample data.
    """
    write_transactions(generate_synthetic_sales(spark, rows, seed, data_dir), output)


def generate_synthetic_sales(
    spark: SparkSession, rows: int, seed: int = 0, data_dir: str | None = None
) -> DataFrame:
    if data_dir is None:
        catalog = build_sample_catalog(spark)
        profiles = build_sample_profiles(spark, seed)
    else:
        catalog, profiles = (
            read_table(spark, data_dir, name)
            for name in ("product_catalog", "client_profiles")
        )
    return synthesize_transactions(catalog, profiles, rows, seed)
