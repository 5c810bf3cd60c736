"""Date and time helpers.

All calendar arithmetic is done on epoch milliseconds with integer operations, so the
results are the same whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodstream.functions.json import long_text

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000
FIVE_MINUTES_MS = 300_000

# Post dates look like "Sun Mar 08 08:18:01 +0000 2026": English weekday and month
# abbreviations, a day of one or two digits and a numeric UTC offset.
_POST_DATE = (
    r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) "
    r"[0-9]{1,2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}\z"
)

# The last millisecond that a timestamp, kept as 64-bit microseconds, can hold.
_MAX_MS = (2**63 - 1) // 1000


def parse_post_date_ms(s: Column) -> Column:
    """Epoch ms of a post date string, or NULL when it is not a real date in that form.

    The weekday is only checked for spelling, not against the date.  Spark's datetime
    parser resolves strictly, so impossible days such as 30 February or 32 March fail.
    """
    ts = F.try_to_timestamp(F.substring(s, 5, 64), F.lit("MMM d HH:mm:ss Z yyyy"))
    return F.when(s.rlike(_POST_DATE), F.unix_millis(ts))


def created_ms(s: Column) -> Column:
    """Creation time as the stored table keeps it: the parsed date, else integer text, else 0."""
    return F.coalesce(parse_post_date_ms(s), long_text(s), F.lit(0).cast("bigint"))


def floor_to(ms: Column, width_ms: int) -> Column:
    """Greatest multiple of ``width_ms`` not above ``ms``, exactly in 64-bit integers; NULL if that is below them."""
    return F.try_subtract(ms, F.pmod(ms, F.lit(width_ms).cast("bigint")))


def ms_to_timestamp(ms: Column) -> Column:
    """TIMESTAMP of epoch ms; NULL when outside the range a timestamp can hold."""
    return F.when(ms.between(-_MAX_MS, _MAX_MS), F.timestamp_millis(ms))


def bucket_start(ms: Column, width_ms: int = FIVE_MINUTES_MS) -> Column:
    """Start of the ``width_ms`` window holding ``ms`` (windows are aligned to the epoch)."""
    return ms_to_timestamp(floor_to(ms, width_ms))


def utc_day(ms: Column) -> Column:
    """UTC calendar date of epoch ms."""
    days = floor_to(ms, MS_PER_DAY) / F.lit(MS_PER_DAY)
    return F.when(ms.between(-_MAX_MS, _MAX_MS), F.date_from_unix_date(days.try_cast("int")))


def utc_hour(ms: Column) -> Column:
    """Hour of day (0-23) in UTC of epoch ms."""
    return (F.pmod(ms, F.lit(MS_PER_DAY).cast("bigint")) / F.lit(MS_PER_HOUR)).cast("int")


def utc_wall_clock(ts: Column) -> Column:
    """TIMESTAMP_NTZ holding the UTC wall-clock time of the instant ``ts``."""
    ms = F.unix_millis(ts)
    day_start = F.date_from_unix_date((floor_to(ms, MS_PER_DAY) / F.lit(MS_PER_DAY)).cast("int"))
    seconds = F.pmod(ms, F.lit(MS_PER_DAY).cast("bigint")) / F.lit(1000)
    return F.to_timestamp_ntz(day_start) + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))
