"""UTC date and time expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwise.functions.columns import ColumnOrName

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 60 * SECONDS_PER_MINUTE
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def epoch_period(timestamp: ColumnOrName, period_seconds: int) -> Column:
    """Return the number of complete periods between the Unix epoch and ``timestamp``."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def minute_start(timestamp: ColumnOrName) -> Column:
    return F.timestamp_seconds(
        epoch_period(timestamp, SECONDS_PER_MINUTE) * SECONDS_PER_MINUTE
    )


def epoch_day(timestamp: ColumnOrName) -> Column:
    return epoch_period(timestamp, SECONDS_PER_DAY).cast("int")


def day(timestamp: ColumnOrName) -> Column:
    return F.date_from_unix_date(epoch_day(timestamp))


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of the month. Formatting is slow, so group by this and format after aggregating."""
    return F.trunc(day(timestamp), "month")


def format_month(date: ColumnOrName) -> Column:
    """Format a date (not a timestamp) as ``yyyy-MM``."""
    return F.date_format(date, "yyyy-MM")


def format_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    since_epoch = F.make_dt_interval(
        epoch_day(timestamp), secs=F.pmod(F.unix_seconds(timestamp), SECONDS_PER_DAY)
    )
    return (F.lit("1970-01-01").cast("timestamp_ntz") + since_epoch).cast("string")
