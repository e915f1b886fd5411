"""End-to-end tests for the CLI."""

import json
import re

import pytest

from tests.samples import CLEAN_EXPORT, MALFORMED_EXPORT
from tests.support import write_file
from tillwise.cli import COMMANDS, main


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args, status=0):
        assert main([str(arg) for arg in args]) == status
        return capsys.readouterr().out

    return run_cli


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert f"tillwise {command}" in capsys.readouterr().out


def test_publishes_reports_from_raw_export(run, tmp_path):
    input_path = write_file(tmp_path / "in.csv", CLEAN_EXPORT)
    reports_dir = tmp_path / "reports"
    run("batch-report", input_path, reports_dir)
    run("batch-report", input_path, reports_dir, status=1)
    run("report", "top-products", input_path, reports_dir / "top-products", "--replace")
    assert "14840.5" in run("results-kpis", reports_dir)
    output = run("best-sellers", reports_dir / "top-products", "--top", 1)
    assert "Pen Set" in output and "Laptop" not in output


def test_missing_input_exits_with_error(run, tmp_path):
    run("word-count", tmp_path / "absent", tmp_path / "out", status=1)


def test_explore_and_analyse_commands(run, tmp_path, caplog):
    assert "top_product" in run(
        "explore", write_file(tmp_path / "damaged.csv", MALFORMED_EXPORT)
    )
    assert "'client_id', '1', '2025-01-01 00:00:00', 'Phone']" in caplog.text
    output = run("analyse", write_file(tmp_path / "clean.csv", CLEAN_EXPORT))
    assert output.index("Laptop") < output.index("Phone") < output.index("Jeans")


def test_ingestion_commands(spark, run, tmp_path):
    input_path = write_file(tmp_path / "in.csv", MALFORMED_EXPORT)
    for command, subdir, expected_count in [
        ("ingest", "", 5),
        ("quarantine", "", 8),
        ("conform-exports", "transactions", 7),
    ]:
        run(command, input_path, tmp_path / command)
        assert (
            spark.read.parquet(str(tmp_path / command / subdir)).count()
            == expected_count
        )


def test_builds_dashboard_from_synthetic_data(run, tmp_path):
    run("synthesize", tmp_path / "csv", "--rows", 500, "--seed", 3)
    run("dashboard", tmp_path / "csv", tmp_path / "dashboard", "--strict")
    assert (
        json.loads((tmp_path / "dashboard" / "document.json").read_text())[
            "transactions_count"
        ]
        == 500
    )


def test_streaming_commands(run, tmp_path, caplog):
    write_file(tmp_path / "inbox" / "sales_1.csv", CLEAN_EXPORT)
    stream_dirs = [tmp_path / name for name in ("inbox", "output", "checkpoint")]
    run("stream", "market-sales", *stream_dirs, "--once", status=1)
    run("stream", "spike-log", *stream_dirs, "--once")
    assert "sales_1.csv" in run("stream-results", "spike-log", tmp_path / "output")
    assert "2026-12" in run("refresh", *stream_dirs)
    run("monitor", *stream_dirs, "--once", "--threshold", 40)
    assert re.search(r"sales spike in \S+: 41 units", caplog.text)
    caplog.clear()
    run("watch", tmp_path / "inbox", tmp_path / "windows", "--once")
    assert "1. Pen Set, 20 units" in caplog.text
    run("watch", tmp_path / "inbox", tmp_path / "totals", "--once", "--totals")


@pytest.mark.parametrize(
    "command", ["export-csv", "store-by-month", "merge-staged", "cube", "panel"]
)
def test_table_commands_write_output(run, data_root, tmp_path, command):
    run(command, data_root / "sf0.001", tmp_path / "out")
    assert list((tmp_path / "out").rglob("part-*"))


def test_predict_command(run, data_root, tmp_path):
    assert "forecast_units" in run(
        "predict", "demand", data_root / "sf0.001", tmp_path / "out"
    )


def test_query_command(spark, run, data_root, tmp_path):
    assert "net_sales" in run(
        "query", "top_cities", data_root / "sf0.001", "--output", tmp_path / "out"
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 10
