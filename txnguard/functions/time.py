"""Calendar features from a seconds offset.

Transactions carry ``txn_dt``: whole seconds after a fixed epoch.  The timestamp is
built as ``TIMESTAMP_NTZ`` so neither the session time zone nor daylight saving
shifts play any part.
"""

from __future__ import annotations

import datetime as _dt
import math

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_EPOCH = _dt.datetime(2017, 11, 30, 0, 0, 0)


def offset_timestamp(seconds: Column | str, epoch: _dt.datetime = DEFAULT_EPOCH) -> Column:
    """epoch + seconds, as a time-zone-free timestamp; nothing is subtracted from the offset."""
    secs = F.col(seconds) if isinstance(seconds, str) else seconds
    base = F.lit(epoch.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    return F.timestamp_add("SECOND", secs.cast("long"), base)


def day_of_week(ts: Column) -> Column:
    """Monday = 0 ... Sunday = 6."""
    return F.weekday(ts).cast("tinyint")


def hour_of_day(ts: Column) -> Column:
    return F.hour(ts).cast("tinyint")


def month_of_year(ts: Column) -> Column:
    return F.month(ts).cast("tinyint")


def hour_sin(hour: Column) -> Column:
    """sin(2 pi hour / 24) on the whole hour."""
    return F.sin(F.lit(2 * math.pi) * hour.cast("double") / F.lit(24.0))


def hour_cos(hour: Column) -> Column:
    return F.cos(F.lit(2 * math.pi) * hour.cast("double") / F.lit(24.0))


TIME_FEATURES = ("dow", "hour", "month", "hour_sin", "hour_cos")


def time_feature_columns(seconds: Column | str, epoch: _dt.datetime = DEFAULT_EPOCH) -> list[Column]:
    """dow, hour, month (tinyint) and hour_sin, hour_cos (double), in that order."""
    ts = offset_timestamp(seconds, epoch)
    hour = hour_of_day(ts)
    return [
        day_of_week(ts).alias("dow"),
        hour.alias("hour"),
        month_of_year(ts).alias("month"),
        hour_sin(hour).alias("hour_sin"),
        hour_cos(hour).alias("hour_cos"),
    ]
