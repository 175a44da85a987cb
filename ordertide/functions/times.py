"""Time helpers that do not depend on the session time zone.

Local days and formatted times are computed from epoch arithmetic with a fixed
UTC offset, so a job gives the same answer whatever
``spark.sql.session.timeZone`` the caller's session uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MILLIS_PER_DAY = 86_400_000

# Text times in the shop database are written in this local time.
ORDER_TEXT_TIME_OFFSET = "+08:00"
LOCAL_OFFSET_HOURS = 8


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_day(ts, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """Calendar date of an instant in the zone ``UTC+offset_hours``."""
    micros = F.unix_micros(_col(ts)) + F.lit(offset_hours * 3_600_000_000)
    return F.date_from_unix_date(F.floor(micros / MICROS_PER_DAY).cast("int"))


def utc_day_of_millis(ms) -> Column:
    """UTC calendar date of an epoch-millisecond value."""
    return F.date_from_unix_date(F.floor(_col(ms) / MILLIS_PER_DAY).cast("int"))


def utc_day_end_millis(ms) -> Column:
    """Epoch milliseconds of the next UTC midnight after ``ms``."""
    return (F.floor(_col(ms) / MILLIS_PER_DAY) + 1) * MILLIS_PER_DAY


def local_day_end_seconds(day, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """Epoch second at which local ``day`` ends (next local midnight)."""
    return (F.unix_date(_col(day)).cast("long") + 1) * 86_400 - offset_hours * 3_600


def format_local_seconds(epoch_seconds, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of an epoch second in ``UTC+offset_hours``."""
    shifted = _col(epoch_seconds) + F.lit(offset_hours * 3600)
    wall = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'") + F.make_dt_interval(
        secs=shifted.cast("decimal(18,6)")
    )
    return F.date_format(wall, "yyyy-MM-dd HH:mm:ss")


def parse_order_time(text, offset: str = ORDER_TEXT_TIME_OFFSET) -> Column:
    """An order time carried either as epoch milliseconds or as
    ``yyyy-MM-dd HH:mm:ss`` local text; both become an instant."""
    t = F.trim(_col(text))
    as_millis = F.timestamp_millis(t.try_cast("bigint"))
    as_text = F.try_to_timestamp(F.concat(t, F.lit(" " + offset)), F.lit("yyyy-MM-dd HH:mm:ss XXX"))
    return F.when(t.rlike(r"^-?[0-9]+$"), as_millis).otherwise(as_text)
