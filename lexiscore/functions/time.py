"""Calendar expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_date(timestamp: Column) -> Column:
    """The UTC calendar day of an instant, whatever ``spark.sql.session.timeZone`` says."""
    return F.date_from_unix_date(F.floor(F.unix_micros(timestamp) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_month(timestamp: Column) -> Column:
    """First day of the UTC calendar month of an instant."""
    return F.trunc(utc_date(timestamp), "month")
