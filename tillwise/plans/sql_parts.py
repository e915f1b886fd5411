"""Shared DuckDB SQL fragments. Monetary amounts are summed as decimals."""

from tillwise.schema import EXTENDED_COLUMNS


def trim(text: str) -> str:
    return rf"regexp_replace({text}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def number(text: str) -> str:
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    parsed = f"TRY_CAST({text} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') AND isfinite({parsed}) THEN {parsed} END"


def integer(text: str, sql_type: str = "INTEGER") -> str:
    return rf"CASE WHEN regexp_full_match({text}, '[+-]?\d+') THEN TRY_CAST({text} AS {sql_type}) END"


def time(text: str) -> str:
    parsed = f"try_strptime({text}, '%Y-%m-%d %H:%M:%S')"
    return rf"CASE WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d') THEN {parsed} END"


def money(amount: str) -> str:
    return f"round({amount}, 2)::DOUBLE"


GROSS = "price::DECIMAL(24, 8) * quantity"
NET = "total_amount::DECIMAL(28, 8)"
REVENUE = money(f"sum({GROSS})")
NET_SALES = money(f"sum({NET})")
UNITS = "sum(quantity)::BIGINT"

# Transaction history with timezone-naive UTC timestamps and derived day and month columns.
HISTORY_CTE = """
history AS (
    SELECT *, date::DATE AS day, strftime(date, '%Y-%m') AS month
    FROM (SELECT * REPLACE (make_timestamp(epoch_us(date)) AS date) FROM tx_history)
)"""

# Export lines split on every comma (`split`), and the subset that passes strict parsing (`accepted`).
EXPORT_LINES_CTE = f"""
split AS (
    SELECT *, {number(trim("f[5]"))} AS price, {integer(trim("f[6]"))} AS quantity
    FROM (SELECT *, string_split(line, ',') AS f FROM tx_export_lines)
), accepted AS (
    SELECT file_name, line_no, {trim("f[1]")} AS transaction_id, {time(trim("f[2]"))} AS date,
           {trim("f[3]")} AS product, {trim("f[4]")} AS category, price, quantity, {trim("f[7]")} AS client_id
    FROM split
    WHERE NOT starts_with(line, 'transaction_id') AND len(f) >= 7 AND price IS NOT NULL AND quantity IS NOT NULL
)"""

# Split a CSV line into fields, respecting quotes.
CSV_CELLS = """[
    if(starts_with(raw, '"'), replace(raw[2:-2], '""', '"'), raw)
    FOR raw IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)]"""

FIRST_EXPORT_LINE = (
    "(SELECT line FROM tx_export_lines ORDER BY file_name, line_no LIMIT 1)"
)

_TRIMMED_CELLS = ", ".join(
    trim(f"coalesce({name}, '')") + f" AS {name}" for name in EXTENDED_COLUMNS
)

# Staged rows cast to the transaction schema, excluding rows with invalid numeric values.
CONFORMED_CTE = f"""
conformed AS (
    SELECT * FROM (
        SELECT * REPLACE (
            {time("date")} AS date, {number("price")} AS price, {integer("quantity")} AS quantity,
            {number("discount_pct")} AS discount_pct, {number("total_amount")} AS total_amount)
        FROM (SELECT row_no, {_TRIMMED_CELLS} FROM tx_staging))
    WHERE price IS NOT NULL AND quantity IS NOT NULL AND discount_pct IS NOT NULL AND total_amount IS NOT NULL
)"""

# The recorded stream with typed columns (`feed`), and each timestamped row in its two sliding windows (`windowed`).
FEED_CTE = f"""
feed AS (
    SELECT * REPLACE ({time("date")} AS date, nullif(product, '') AS product, nullif(category, '') AS category,
                      make_timestamp(epoch_us(arrived_at)) AS arrived_at),
           nullif(tx_live.date, '') AS date_text
    FROM tx_live
), windowed AS (
    SELECT *, window_start + INTERVAL 1 MINUTE AS window_end
    FROM (
        SELECT *, time_bucket(INTERVAL 30 SECOND, date) - to_seconds(unnest([0, 30])) AS window_start
        FROM feed WHERE date IS NOT NULL)
)"""
