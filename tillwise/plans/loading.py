"""Query plans for ingesting, validating, cleaning and exporting transactions."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.jobs import extracts, history, loading
from tillwise.operators import conform
from tillwise.operators.names import NAME_COLUMNS
from tillwise.plans.inputs import stage_csv_files, round_trip_named_files
from tillwise.plans.sql_parts import (
    CONFORMED_CTE,
    CSV_CELLS,
    EXPORT_LINES_CTE,
    HISTORY_CTE,
    NET_SALES,
    REVENUE,
    UNITS,
    integer,
    number,
    time,
    trim,
)
from tillwise.schema import CORE_COLUMNS, EXTENDED_COLUMNS
from tillwise.sources import csv
from tillwise.sources.scratch import new_scratch_path, write_scratch_table
from tillwise.sources.tables import read_history, read_table
from tillwise.streaming.refresh import read_monthly_totals, refresh_monthly_totals
from tillwise.streaming.replay import Replay

SYNTHETIC_ROWS_PER_CLIENT = 10


def ingest_transaction_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the export files and write a table with the seven core columns."""
    lines = round_trip_named_files(read_table(spark, data_dir, "tx_export_lines"))
    return loading.load_clean_lines(lines, new_scratch_path(spark, "clean"))


INGEST_TRANSACTION_LINES_SQL = f"WITH {EXPORT_LINES_CTE} SELECT * FROM accepted"


def quarantine_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine each export line excluded from the reports, with its rejection reason."""
    return loading.quarantine_lines(
        read_table(spark, data_dir, "tx_export_lines"),
        new_scratch_path(spark, "quarantine"),
    )


QUARANTINE_REJECTED_LINES_SQL = f"""
WITH {EXPORT_LINES_CTE}
SELECT file_name, line_no,
       CASE WHEN line = '' THEN 'empty' WHEN starts_with(line, 'transaction_id') THEN 'header'
            WHEN len(f) < 7 THEN 'short' WHEN price IS NULL THEN 'bad_price' ELSE 'bad_quantity' END AS reason,
       line
FROM split ANTI JOIN accepted USING (file_name, line_no)"""


def conform_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast staged string columns to the transaction schema, dropping rows with invalid numeric values."""
    return conform.conform_transactions(read_table(spark, data_dir, "tx_staging"))


CONFORM_TRANSACTIONS_SQL = f"WITH {CONFORMED_CTE} SELECT * FROM conformed"


def conform_mixed_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load export files with different headers into one table with the twelve-column schema."""
    return loading.load_mixed_exports(
        read_table(spark, data_dir, "tx_export_lines"),
        new_scratch_path(spark, "exports"),
    )


def _cell_or_default_sql(name: str, default: str = "NULL") -> str:
    column_index = f"list_position(names, '{name}')"
    return f"if({column_index} IS NULL, {default}, coalesce(cells[{column_index}], ''))"


CONFORM_MIXED_EXPORTS_SQL = f"""
WITH parsed AS (
    SELECT file_name, line_no, [{trim("cell")} FOR cell IN {CSV_CELLS}] AS cells FROM tx_export_lines
), named AS (
    SELECT *, first(cells) OVER file AS names FROM parsed
    WINDOW file AS (PARTITION BY file_name ORDER BY line_no)
    QUALIFY row_number() OVER file > 1
), typed AS (
    SELECT file_name, line_no, {_cell_or_default_sql("transaction_id")} AS transaction_id, {time(_cell_or_default_sql("date"))} AS date,
           {_cell_or_default_sql("product")} AS product, {_cell_or_default_sql("category")} AS category, {number(_cell_or_default_sql("price"))} AS price,
           {integer(_cell_or_default_sql("quantity"))} AS quantity, {_cell_or_default_sql("client_id")} AS client_id,
           {_cell_or_default_sql("client_segment", "'standard'")} AS client_segment,
           {number(_cell_or_default_sql("discount_pct", "'0'"))} AS discount_pct,
           if('total_amount' IN names, {number(_cell_or_default_sql("total_amount"))}, price * quantity) AS total_amount,
           {_cell_or_default_sql("city", "'Unknown'")} AS city, {_cell_or_default_sql("country", "'Unknown'")} AS country
    FROM named
    WHERE list_has_all(names, {list(CORE_COLUMNS)})
)
SELECT * FROM typed WHERE COLUMNS(['price', 'quantity', 'discount_pct', 'total_amount']) IS NOT NULL"""


def export_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export file's header columns and any missing core columns."""
    return conform.parse_export_headers(read_table(spark, data_dir, "tx_export_lines"))


EXPORT_HEADERS_SQL = f"""
SELECT file_name, line_no AS header_line_no, [{trim("cell")} FOR cell IN {CSV_CELLS}] AS names,
       [name FOR name IN {list(CORE_COLUMNS)} IF name NOT IN names] AS missing
FROM tx_export_lines QUALIFY line_no = min(line_no) OVER (PARTITION BY file_name)"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, empty, whitespace-padded, distinct and unparseable values in each staging column."""
    return conform.profile_columns(
        read_table(spark, data_dir, "tx_staging").drop("row_no")
    )


_SQL_PARSERS = {
    "date": time,
    "price": number,
    "quantity": integer,
    "discount_pct": number,
    "total_amount": number,
}

COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""
SELECT '{name}' AS column_name, count(*) FILTER (cell IS NULL) AS null_cells,
       count(*) FILTER (value = '') AS empty_cells, count(*) FILTER (cell <> value) AS padded_cells,
       count(DISTINCT nullif(value, '')) AS distinct_values,
       count(*) FILTER (value <> '' AND {_SQL_PARSERS.get(name, str)("value")} IS NULL) AS unreadable_cells
FROM (SELECT {name} AS cell, {trim(name)} AS value FROM tx_staging)"""
    for name in EXTENDED_COLUMNS
)


def export_transactions_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the transaction history to CSV files with headers and read them back."""
    tx = read_history(spark, data_dir)
    return csv.read_transactions(spark, stage_csv_files(tx), tx.schema)


EXPORT_TRANSACTIONS_CSV_SQL = f"""
WITH {HISTORY_CTE}
SELECT * EXCLUDE (day, month) REPLACE (
    date_trunc('second', date) AS date, nullif(product, '') AS product, nullif(category, '') AS category,
    nullif(client_segment, '') AS client_segment, nullif(city, '') AS city, nullif(country, '') AS country)
FROM history"""


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged CSV export without an explicit schema. All rows are kept; unparseable values become null."""
    return csv.read_transactions(
        spark, stage_csv_files(read_table(spark, data_dir, "tx_staging"))
    )


def _typed_cell_sql(name: str) -> str:
    return (
        _SQL_PARSERS[name](trim(name))
        if name in _SQL_PARSERS
        else f"nullif({name}, '')"
    )


READ_TRANSACTIONS_SQL = f"""
SELECT {", ".join(f"{_typed_cell_sql(name)} AS {name}" for name in EXTENDED_COLUMNS)} FROM tx_staging"""


def synthesize_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate ten deterministic transactions per registered client from the catalog and write them as CSV."""
    num_rows = (
        SYNTHETIC_ROWS_PER_CLIENT
        * read_table(spark, data_dir, "client_profiles").count()
    )
    tx = write_scratch_table(
        extracts.generate_synthetic_sales(spark, num_rows, data_dir=data_dir)
    )
    csv.write_transactions(tx, new_scratch_path(spark, "synthetic"))
    return tx


def load_history_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history partitioned by month, reload the latest partition, and reconcile source and target."""
    tx = read_history(spark, data_dir)
    output_path = new_scratch_path(spark, "history")
    history.store_by_month(tx, output_path)
    if latest_month := history.get_latest_month(tx):
        history.store_by_month(tx, output_path, month=latest_month)
    return history.reconcile_months(
        tx, history.read_partitioned_history(spark, output_path)
    )


LOAD_HISTORY_BY_MONTH_SQL = f"""
WITH {HISTORY_CTE}
SELECT month, sum(copies)::BIGINT AS rows_read, count(*) AS rows_stored, coalesce({NET_SALES}, 0) AS net_sales
FROM (SELECT transaction_id, month, total_amount, count(*) AS copies FROM history GROUP BY ALL)
GROUP BY month"""


def standardize_history_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history with canonical product, category, segment, city and country names."""
    catalog = read_table(spark, data_dir, "product_catalog")
    return extracts.write_standardized_history(
        read_history(spark, data_dir), catalog, new_scratch_path(spark, "standardized")
    )


def _trimmed_spelling_sql(name: str) -> str:
    return rf"nullif(regexp_replace({name}, '^[\x00-\x20\xA0]+|[\x00-\x20\xA0]+$', '', 'g'), '')"


def _canonical_spelling_sql(name: str) -> str:
    catalog_sort_key = (
        f"{_trimmed_spelling_sql(name)} IN (SELECT product FROM product_catalog) DESC, "
        if name == "product"
        else ""
    )
    return f"""first_value({_trimmed_spelling_sql(name)}) OVER (
        PARTITION BY upper(replace({_trimmed_spelling_sql(name)}, 'ß', 'ss'))
        ORDER BY {catalog_sort_key}{name}_uses DESC, {_trimmed_spelling_sql(name)}) AS best_{name}"""


STANDARDIZE_HISTORY_NAMES_SQL = f"""
WITH {HISTORY_CTE}, counted AS (
    SELECT *, {", ".join(f"count(*) OVER (PARTITION BY {_trimmed_spelling_sql(name)}) AS {name}_uses" for name in NAME_COLUMNS)}
    FROM (SELECT DISTINCT * FROM history)
)
SELECT {", ".join(f"best_{name} AS {name}" if name in NAME_COLUMNS else name for name in EXTENDED_COLUMNS)},
       {" OR ".join(f"best_{name} IS DISTINCT FROM booked.{name}" for name in NAME_COLUMNS)} AS changed
FROM (SELECT *, {", ".join(map(_canonical_spelling_sql, NAME_COLUMNS))} FROM counted) booked"""


def upsert_staged_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert staged transactions into the stored history, labeling each row with its merge action."""
    ledger_path = new_scratch_path(spark, "ledger")
    history.create_ledger(read_history(spark, data_dir), ledger_path)
    return history.merge_into_ledger(
        read_table(spark, data_dir, "tx_staging"), ledger_path
    )


UPSERT_STAGED_TRANSACTIONS_SQL = f"""
WITH {HISTORY_CTE}, {CONFORMED_CTE}, staged AS (
    SELECT * EXCLUDE (row_no)
    FROM (
        SELECT * REPLACE (
            {integer("transaction_id", "BIGINT")} AS transaction_id, {integer("client_id", "BIGINT")} AS client_id)
        FROM conformed)
    WHERE transaction_id IS NOT NULL
    QUALIFY row_no = max(row_no) OVER (PARTITION BY transaction_id)
)
SELECT *, if(transaction_id IN (SELECT transaction_id FROM history), 'replaced', 'inserted') AS action FROM staged
UNION ALL SELECT DISTINCT * EXCLUDE (day, month), 'kept' FROM history ANTI JOIN staged USING (transaction_id)"""


def incremental_report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the stored monthly totals per product from each batch of export files."""
    replay = Replay(spark).stage_text_files(
        read_table(spark, data_dir, "tx_export_lines"), headed=False
    )
    return read_monthly_totals(
        spark,
        replay.run(
            lambda input_dir, target: refresh_monthly_totals(spark, input_dir, target)
        ),
    )


INCREMENTAL_REPORT_REFRESH_SQL = f"""
WITH {EXPORT_LINES_CTE}
SELECT strftime(date, '%Y-%m') AS month, product, {REVENUE} AS revenue, {UNITS} AS units, count(*) AS transactions
FROM accepted GROUP BY 1, 2"""
