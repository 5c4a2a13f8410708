"""UTC calendar buckets that do not depend on the session's time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from signyard.functions import ColumnOrName

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS


def utc_day(moment: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(moment) / DAY_SECONDS).cast("int")
    )


def utc_hour(moment: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(
        F.floor(F.unix_seconds(moment) / HOUR_SECONDS) * HOUR_SECONDS
    )


def audit_timestamp(as_of: datetime | None) -> Column:
    """Return a constant audit timestamp for a job: ``as_of`` if given, else the current time."""
    return F.lit(as_of or datetime.now(UTC))
