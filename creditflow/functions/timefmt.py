"""Day-first timestamps of the decision service and the intake time rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Timestamp layout used by the decision service and the hourly files.
SERVICE_TS_FORMAT = "dd/MM/yyyy HH:mm:ss.SSS"
# Hour-stamp layout in the names of the hourly proposal files.
FILE_HOUR_FORMAT = "yyyyMMdd_HH"
# Operating hours of the intake job: 07:00:00.000 to 22:59:59.999.
FIRST_HOUR, LAST_HOUR = 7, 22


def parse_service_ts(c) -> Column:
    """Day-first text with milliseconds -> timestamp; non-matching text -> null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.try_to_timestamp(c, F.lit(SERVICE_TS_FORMAT))


def format_service_ts(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.date_format(c, SERVICE_TS_FORMAT)


def in_operating_hours(ts) -> Column:
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.hour(ts).between(FIRST_HOUR, LAST_HOUR)


def event_hour(ts) -> Column:
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_trunc("hour", ts)
