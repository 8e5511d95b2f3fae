"""Sale and promotion times.

Feed times are local wall-clock text. They are parsed with an explicit zone
(default ``Asia/Shanghai``) rather than the session or JVM zone, so results do
not depend on where the job runs. Parsing is strict: impossible dates such as
30 February give null instead of rolling over.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwright.functions.text import trim_sql

DEFAULT_ZONE = "Asia/Shanghai"

# A sale time: date, time, then ':' or '.' and one to three millisecond digits.
_TRADE_TIME = r"'^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[:.][0-9]{1,3}\\z'"
_ISO_DATE = r"'^[0-9]{4}-[0-9]{2}-[0-9]{2}\\z'"
_HHMM_DIGITS = r"'^[0-9]{0,4}\\z'"


def _zone_literal(zone: str) -> str:
    if not all(ch.isalnum() or ch in "/_+-:" for ch in zone):
        raise ValueError(f"unexpected time zone id {zone!r}")
    return zone


def epoch_millis_sql(text: str, zone: str = DEFAULT_ZONE) -> str:
    """Epoch milliseconds of ``yyyy-MM-dd HH:mm:ss`` local text; null if not a real time."""
    z = _zone_literal(zone)
    return f"unix_millis(try_to_timestamp(concat({text}, ' {z}'), 'yyyy-MM-dd HH:mm:ss VV'))"


def trade_seconds_sql(raw: str) -> str:
    """Whole-second sale time ``yyyy-MM-dd HH:mm:ss``, or null when the form is wrong.

    ``/`` is read as ``-``. Only the shape is checked here; whether the text is
    a real time is decided by :func:`epoch_millis_sql`.
    """
    dashed = f"translate({raw}, '/', '-')"
    return f"CASE WHEN {dashed} RLIKE {_TRADE_TIME} THEN substring({dashed}, 1, 19) END"


def promotion_date_sql(raw: str) -> str:
    """Date of a promotion date field: the text before its first space, ``/`` read as ``-``."""
    text = f"translate(substring_index({raw}, ' ', 1), '/', '-')"
    return f"CASE WHEN {text} RLIKE {_ISO_DATE} THEN try_to_date({text}, 'yyyy-MM-dd') END"


def promotion_minutes_sql(raw: str) -> str:
    """Minutes after midnight of an ``HHmm`` promotion time field.

    Blank and ``0`` mean midnight; one to four digits are read as ``HHmm``
    left-padded with zeros (``800`` is 08:00); ``2400`` means the next
    midnight (1440). Anything else, such as ``08:00`` or ``2460``, is null.
    """
    text = trim_sql(raw)
    value = f"coalesce(try_cast({text} AS int), 0)"
    return (
        f"CASE WHEN {text} RLIKE {_HHMM_DIGITS} THEN "
        f"CASE WHEN {value} = 2400 THEN 1440 "
        f"WHEN {value} div 100 <= 23 AND {value} % 100 <= 59 THEN ({value} div 100) * 60 + {value} % 100 END "
        f"END"
    )


def promotion_instant_sql(date: str, minutes: str, zone: str = DEFAULT_ZONE) -> str:
    """Epoch milliseconds of ``date`` plus ``minutes`` of local wall-clock time."""
    local = f"timestampadd(MINUTE, {minutes}, cast({date} AS timestamp_ntz))"
    return epoch_millis_sql(f"date_format({local}, 'yyyy-MM-dd HH:mm:ss')", zone)


def local_text_to_epoch_millis(text: str, zone: str = DEFAULT_ZONE) -> Column:
    """Column of :func:`epoch_millis_sql` over SQL expression ``text``."""
    return F.expr(epoch_millis_sql(text, zone))
