"""Test the physical plan properties that determine whether a query scales to a large cluster."""

import re

import pytest

from tillwise.operators.conform import conform_transactions
from tillwise.operators.cube import build_sales_cube
from tillwise.operators.dashboard import (
    DASHBOARD_LAYOUT,
    compute_dashboard_entries,
    build_sales_report,
)
from tillwise.operators.documents import to_json_lines
from tillwise.operators.lines import ingest_transactions
from tillwise.plans import loading, products, sales
from tillwise.sources.tables import read_history, read_table


@pytest.fixture
def data_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture
def plan_of(capsys):
    def get_executed_plan(df):
        df.collect()
        df.explain()
        # Strip the initial AQE plans and keep the final ones, including those of subqueries.
        return re.sub(
            r"(?m)^([ :]*)\+- == Initial Plan ==\n(?:\1 .*\n)*",
            "",
            capsys.readouterr().out,
        )

    return get_executed_plan


@pytest.mark.parametrize(
    "query", [sales.headline_kpis, sales.product_revenue_share, sales.segment_summary]
)
def test_history_is_scanned_once(spark, data_dir, plan_of, query):
    plan = plan_of(query(spark, data_dir))
    assert plan.count("FileScan") == 1 and "Join" not in plan


def test_merged_ledger_is_read_in_single_scan_without_shuffle(spark, data_dir, plan_of):
    plan = plan_of(loading.upsert_staged_transactions(spark, data_dir))
    assert plan.count("FileScan") == 1 and "Exchange" not in plan


def test_dashboard_uses_single_scan_without_python_udfs(spark, data_dir, plan_of):
    plan = plan_of(
        compute_dashboard_entries(
            conform_transactions(read_table(spark, data_dir, "tx_staging"))
        )
    )
    assert (
        plan.count("FileScan") == 1
        and "Python" not in plan
        and "SinglePartition" not in plan
    )


def test_document_entries_are_not_collected_into_single_partition(
    spark, data_dir, plan_of, as_if_large
):
    plan = plan_of(
        to_json_lines(
            build_sales_report(read_history(spark, data_dir)), DASHBOARD_LAYOUT
        )
    )
    assert "collect_list" not in plan and "SinglePartition" not in plan


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, data_dir, plan_of):
    plan = plan_of(products.product_moving_demand(spark, data_dir))
    assert "GreaterThan(quantity,0)" in plan
    assert "ReadSchema: struct<date:timestamp,product:string,quantity:int>" in plan


def test_top_k_per_group_applies_partial_limit_before_shuffle(spark, data_dir, plan_of):
    assert re.search(
        r"WindowGroupLimit .* 5, Partial",
        plan_of(sales.top_products_by_market(spark, data_dir)),
    )


def test_ingestion_splits_each_line_once(spark, data_dir, plan_of):
    assert (
        plan_of(
            ingest_transactions(read_table(spark, data_dir, "tx_export_lines"))
        ).count("split(")
        == 1
    )


def test_cube_does_not_shuffle_by_client_id_after_explode(spark, data_dir, plan_of):
    plan_after_explode = plan_of(
        build_sales_cube(read_history(spark, data_dir))
    ).partition("Generate explode")[0]
    assert not re.search(r"Exchange .*client_id", plan_after_explode)
