"""Plain Parquet tables."""

from pyspark.sql import DataFrame

from tillwise.sources.filesystem import resolve_save_mode


def write_table(df: DataFrame, path: str, replace: bool = False) -> DataFrame:
    """Write ``df`` as Parquet and read it back. Fails if the table exists, unless ``replace`` is set."""
    df.write.parquet(path, resolve_save_mode(df.sparkSession, path, replace))
    return df.sparkSession.read.schema(df.schema).parquet(path)
