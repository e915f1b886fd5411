"""Command-line interface: ``python -m tillwise COMMAND ...``.

Each command is a function that takes a SparkSession and scalar values. Parameters without a default
become positional arguments, the others become options, and the docstring is the help text.
"""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.jobs import analysis, documents, extracts, history, loading, reports
from tillwise.models.churn import churn_scores
from tillwise.models.forecast import forecast_demand
from tillwise.models.recommend import recommend_products
from tillwise.operators.reports import REPORTS, compute_result_kpis
from tillwise.plans import discover_queries
from tillwise.session import build_session
from tillwise.sources.csv import write_transactions
from tillwise.sources.filesystem import validate_output_path
from tillwise.sources.parquet import write_table
from tillwise.sources.tables import read_history, read_table, table_path
from tillwise.sources.text import read_numbered_lines
from tillwise.streaming import monitor
from tillwise.streaming.catalog import STREAMING_JOBS
from tillwise.streaming.feed import read_transaction_stream
from tillwise.streaming.refresh import read_monthly_totals, refresh_monthly_totals
from tillwise.streaming.runner import (
    SinkConfig,
    run_csv_stream_job,
    run_queries,
    start_sink,
)
from tillwise.streaming.windows import aggregate_sliding_product_sales, with_event_time

MODELS = {
    "demand": forecast_demand,
    "churn": churn_scores,
    "recommendations": recommend_products,
}

logger = logging.getLogger("tillwise")


def analyse(
    spark: SparkSession,
    input_path: str,
    schema: str | None = None,
    top: int = 20,
    output: str | None = None,
) -> None:
    """Show the top rows of the four core reports for CSV transactions. --output writes the full reports."""
    ranked_df = analysis.analyse_csv(spark, input_path, schema)
    if output:
        ranked_df = write_table(ranked_df, output)
    _show(
        ranked_df.filter(F.col("position") <= top).orderBy("report", "position"),
        top * len(REPORTS),
    )


def explore(
    spark: SparkSession,
    input_path: str,
    search_text: str = analysis.DEFAULT_SEARCH_TEXT,
) -> None:
    """Profile raw, unvalidated CSV files."""
    _show(analysis.explore_files(spark, input_path, search_text))


def results_kpis(spark: SparkSession, reports_path: str) -> None:
    """Show four KPIs computed from the stored reports."""
    _show(compute_result_kpis(reports.read_reports(spark, reports_path)))


def best_sellers(spark: SparkSession, report_folder: str, top: int = 20) -> None:
    """Show the best-selling products from a stored units-per-product report."""
    _show(reports.best_sellers(spark, report_folder, top), top)


def ingest(
    spark: SparkSession, input_path: str, output: str, replace: bool = False
) -> None:
    """Load the valid lines of raw CSV files into a typed table."""
    validate_output_path(spark, input_path, output)
    loading.load_clean_lines(read_numbered_lines(spark, input_path), output, replace)


def quarantine(
    spark: SparkSession, input_path: str, output: str, replace: bool = False
) -> None:
    """Write the invalid lines of raw CSV files with their rejection reasons."""
    validate_output_path(spark, input_path, output)
    loading.quarantine_lines(read_numbered_lines(spark, input_path), output, replace)


def conform_exports(
    spark: SparkSession, input_path: str, output: str, replace: bool = False
) -> None:
    """Load CSV files with different headers into a single twelve-column table."""
    validate_output_path(spark, input_path, output)
    loading.load_mixed_exports(read_numbered_lines(spark, input_path), output, replace)


def export_csv(spark: SparkSession, data_dir: str, output: str) -> None:
    """Export the history as CSV files with headers, overwriting existing output."""
    validate_output_path(spark, table_path(data_dir, "tx_history"), output)
    write_transactions(read_history(spark, data_dir), output)


def store_by_month(
    spark: SparkSession, data_dir: str, output: str, month: str | None = None
) -> None:
    """Write the history partitioned by month, or reload a single partition with --month yyyy-MM."""
    validate_output_path(spark, table_path(data_dir, "tx_history"), output)
    history.store_by_month(read_history(spark, data_dir), output, month)


def merge_staged(spark: SparkSession, data_dir: str, ledger: str) -> None:
    """Upsert the staged export into a ledger, creating the ledger from the history if it does not exist."""
    if not history.ledger(spark, ledger).exists():
        history.create_ledger(read_history(spark, data_dir), ledger)
    _show(
        history.merge_into_ledger(read_table(spark, data_dir, "tx_staging"), ledger)
        .groupBy("action")
        .count()
    )


def standardize_names(
    spark: SparkSession, data_dir: str, output: str, replace: bool = False
) -> None:
    """Write a copy of the history with standardized product, category, segment, city and country names."""
    validate_output_path(spark, table_path(data_dir, "tx_history"), output)
    catalog = read_table(spark, data_dir, "product_catalog")
    extracts.write_standardized_history(
        read_history(spark, data_dir), catalog, output, replace
    )


def cube(spark: SparkSession, data_dir: str, output: str) -> None:
    """Precompute the dashboard measures for every filter combination, overwriting the existing cube."""
    validate_output_path(spark, table_path(data_dir, "tx_history"), output)
    extracts.write_sales_cube(read_history(spark, data_dir), output)


def panel(
    spark: SparkSession,
    data_dir: str,
    output: str,
    fraction: float = 0.1,
    seed: int = 0,
    replace: bool = False,
) -> None:
    """Write all transactions for a reproducible random sample of clients."""
    validate_output_path(spark, table_path(data_dir, "tx_history"), output)
    extracts.write_client_panel(
        read_history(spark, data_dir), output, fraction, seed, replace
    )


def refresh(spark: SparkSession, input_path: str, output: str, checkpoint: str) -> None:
    """Incrementally update monthly product totals from export files added since the last run."""
    refresh_monthly_totals(
        spark, input_path, SinkConfig(output, checkpoint, available_now=True)
    )
    _show(
        read_monthly_totals(spark, output).orderBy(F.desc("month"), F.desc("revenue"))
    )


def stream(
    spark: SparkSession,
    job: str,
    input_path: str,
    output: str,
    checkpoint: str,
    once: bool = False,
    files_per_batch: int | None = None,
    data_dir: str | None = None,
) -> None:
    """Run a streaming job on a directory of CSV files. With --once, stop after processing the available files."""
    spec = STREAMING_JOBS[job]
    if spec.table and not data_dir:
        raise ValueError(
            f"{job} reads the table {spec.table}; name its folder with --data-dir"
        )
    tables = [read_table(spark, data_dir, spec.table)] if spec.table else []
    run_csv_stream_job(
        spark,
        lambda stream_df, sink: spec.start(stream_df, sink, *tables),
        input_path,
        SinkConfig(output, checkpoint, available_now=once),
        files_per_batch or spec.files_per_batch,
    )


def watch(
    spark: SparkSession,
    input_path: str,
    checkpoint: str,
    totals: bool = False,
    once: bool = False,
) -> None:
    """Monitor a directory and print metrics for incoming files without persisting results.

    Shows per-file rankings, spike alerts and sliding-window aggregates (running totals instead with --totals).
    """
    stream_df = read_transaction_stream(spark, input_path, max_files_per_trigger=None)
    metrics_df = (
        monitor.compute_running_product_totals(stream_df)
        if totals
        else aggregate_sliding_product_sales(with_event_time(stream_df))
    )
    output_mode = "complete" if totals else "update"

    def log_batch_rankings(batch_df: DataFrame, _batch_id: int) -> None:
        monitor.log_rankings(monitor.rank_products_per_batch(batch_df))

    run_queries(
        spark,
        lambda: [
            start_sink(
                metrics_df,
                "console",
                output_mode,
                f"{checkpoint}/figures",
                once,
                truncate="false",
            ),
            start_sink(
                stream_df, log_batch_rankings, "append", f"{checkpoint}/rankings", once
            ),
        ],
    )


def stream_results(spark: SparkSession, job: str, output: str, top: int = 20) -> None:
    """Show the output a streaming job has written so far."""
    _show(STREAMING_JOBS[job].read(spark, output), top)


def predict(
    spark: SparkSession, model: str, data_dir: str, output: str, replace: bool = False
) -> None:
    """Fit a model on the full history, with no holdout set, and write its predictions."""
    validate_output_path(spark, table_path(data_dir, "tx_history"), output)
    _show(write_table(MODELS[model](read_history(spark, data_dir)), output, replace))


def query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    top: int = 20,
    output: str | None = None,
) -> None:
    """Run a predefined query on the shop's tables and preview the result. --output writes all rows as Parquet."""
    result_df = discover_queries()[name](spark, data_dir)
    _show(write_table(result_df, output) if output else result_df, top)


COMMANDS: dict[str, Callable[..., object]] = {
    "batch-report": reports.run_batch_report,
    "report": reports.run_single_report,
    "word-count": reports.run_word_count,
    "analyse": analyse,
    "explore": explore,
    "dashboard": documents.publish_dashboard,
    "results-document": documents.publish_results,
    "results-kpis": results_kpis,
    "best-sellers": best_sellers,
    "ingest": ingest,
    "quarantine": quarantine,
    "conform-exports": conform_exports,
    "export-csv": export_csv,
    "synthesize": extracts.write_synthetic_csv,
    "store-by-month": store_by_month,
    "merge-staged": merge_staged,
    "standardize-names": standardize_names,
    "cube": cube,
    "panel": panel,
    "refresh": refresh,
    "monitor": monitor.run_sales_monitor,
    "running-totals": monitor.run_running_totals,
    "stream": stream,
    "watch": watch,
    "stream-results": stream_results,
    "predict": predict,
    "query": query,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit code: 0 on success, 1 if the job failed."""
    arguments = vars(_build_parser().parse_args(argv))
    name = arguments.pop("command")
    logging.basicConfig(format="%(message)s")
    logger.setLevel(logging.INFO)
    try:
        COMMANDS[name](
            SparkSession.getActiveSession() or build_session(f"tillwise {name}"),
            **arguments,
        )
    except (PySparkException, Py4JJavaError, OSError, ValueError) as error:
        logger.error("%s failed: %s", name, error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    choices = {
        "report": {name: report.title for name, report in REPORTS.items()},
        "job": {
            name: _get_docstring_summary(job.start)
            for name, job in STREAMING_JOBS.items()
        },
        "model": {
            name: _get_docstring_summary(model) for name, model in MODELS.items()
        },
        "name": {
            name: _get_docstring_summary(query_func)
            for name, query_func in sorted(discover_queries().items())
        },
    }
    parser = argparse.ArgumentParser(
        prog="tillwise", description="Analytics for shop transactions."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, func in COMMANDS.items():
        command = subparsers.add_parser(
            name, help=_get_docstring_summary(func), description=inspect.getdoc(func)
        )
        command.formatter_class = argparse.RawDescriptionHelpFormatter
        for parameter in list(inspect.signature(func).parameters.values())[1:]:
            value_type = (
                typing.get_args(parameter.annotation) or [parameter.annotation]
            )[0]
            option = f"--{parameter.name.replace('_', '-')}"
            if allowed := choices.get(parameter.name):
                command.add_argument(
                    parameter.name,
                    choices=allowed,
                    metavar=parameter.name,
                    help="one of those below",
                )
                command.epilog = "\n".join(
                    f"{choice:30} {description}"
                    for choice, description in allowed.items()
                )
            elif parameter.default is parameter.empty:
                command.add_argument(parameter.name, type=value_type)
            elif value_type is bool:
                command.add_argument(option, action="store_true")
            else:
                command.add_argument(option, type=value_type, default=parameter.default)
    return parser


def _get_docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0].replace("``", "")


def _show(df: DataFrame, num_rows: int = 20) -> None:
    df.show(num_rows, truncate=False)
