"""Helpers for building small tables and comparing results."""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwise.session import temporary_settings
from tillwise.sources.tables import TABLE_SCHEMAS

# Force large-data query plans by disabling partition coalescing and automatic broadcast joins.
LARGE_DATA_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@contextmanager
def tiny_size_limits() -> Iterator[None]:
    """Lower the library's size thresholds to disable broadcasts and force splitting of keys, baskets and files."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("tillwise.sources.scratch.BROADCAST_LIMIT_BYTES", -1)
        patch.setattr("tillwise.operators.skew.MIN_HOT_ROWS", 0)
        patch.setattr("tillwise.operators.baskets.WIDE_BASKET", 4)
        patch.setattr("tillwise.models.recommend.ITEMS_PER_BLOCK", 7)
        patch.setattr("tillwise.streaming.gaps.IDS_PER_PART", 10)
        patch.setattr("tillwise.streaming.replay.ROWS_PER_PART", 50)
        yield


def parse_utc(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def create_arrow_table(schema: str, rows: Iterable[tuple | dict]) -> pa.Table:
    """Build an Arrow table from tuples in schema order or from dicts, where missing columns become null."""
    spark_schema = StructType.fromDDL(schema)
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(spark_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def table(spark: SparkSession, schema: str, rows: Iterable[tuple | dict]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows))


def history(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Build a transaction history DataFrame, defaulting `transaction_id` to the 1-based row number."""
    return table(
        spark,
        TABLE_SCHEMAS["tx_history"],
        ({"transaction_id": i} | row for i, row in enumerate(rows, 1)),
    )


def create_export_lines_df(
    spark: SparkSession, files: dict[str, Iterable[str]]
) -> DataFrame:
    rows = (
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    )
    return table(spark, TABLE_SCHEMAS["tx_export_lines"], rows)


def write_file(path: Path, lines: Iterable[str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def read_output_lines(output_dir: Path) -> list[str]:
    """Read all lines from a directory's part files, in order."""
    return [
        line
        for part in sorted(output_dir.glob("part-*"))
        for line in part.read_text("utf-8").split("\n")[:-1]
    ]


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time of every file under a directory, for detecting writes."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving order and normalizing timestamps to UTC."""
    arrow_table = result if isinstance(result, pa.Table) else result.toArrow()
    columns = [
        (
            [
                value and value.replace(tzinfo=UTC)
                for value in column.cast(pa.timestamp("us")).to_pylist()
            ]
            if pa.types.is_timestamp(column.type)
            else [
                tuple(value) if isinstance(value, list) else value
                for value in column.to_pylist()
            ]
        )
        for column in arrow_table.columns
    ]
    return list(zip(*columns))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls last."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def assert_rows(actual_df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the DataFrame contains exactly the expected rows, ignoring order."""
    assert sort_rows(collect_rows(actual_df)) == sort_rows(expected)


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(actual: pa.Table, data_dir: str | Path, sql: str) -> None:
    """Assert that columns, types and rows match the SQL result. Doubles use a tolerance far below one cent."""
    expected = run_sql(data_dir, sql)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        sort_rows(collect_rows(actual)), sort_rows(collect_rows(expected))
    ):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _get_column_types(arrow_table: pa.Table) -> list[tuple[str, int]]:
    return [(field.name, field.type.id) for field in arrow_table.schema]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-10)
    return got == wanted


def get_bytes_read(spark: SparkSession) -> int:
    """Return the cumulative number of bytes a local session has read from files."""
    file_system = getattr(spark._jvm, "org.apache.hadoop.fs.FileSystem")
    return sum(
        statistics.getBytesRead() for statistics in file_system.getAllStatistics()
    )


def count_shuffled_rows(df: DataFrame) -> int:
    """Run a query with automatic broadcast joins disabled and return the total shuffle records written."""

    def sum_shuffle_records(node) -> int:
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        node_records = metric.get().value() if metric.isDefined() else 0
        return node_records + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    with temporary_settings(
        df.sparkSession, LARGE_DATA_SETTINGS | {"spark.sql.adaptive.enabled": False}
    ):
        query_df = df.select("*")
        query_df.collect()
        return sum_shuffle_records(query_df._jdf.queryExecution().executedPlan())
