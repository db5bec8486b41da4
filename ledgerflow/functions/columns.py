"""Column expressions shared by the analytics.

Every function returns a native Spark expression, so plans stay inside
whole-stage code generation and never cross into a Python worker.  Time
arithmetic is done on epoch numbers, so results do not depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch milliseconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59.999 UTC:
# numbers outside this range are not treated as times.
_MIN_EPOCH_MILLIS = -62_135_596_800_000
_MAX_EPOCH_MILLIS = 253_402_300_799_999

# Lower edges of the customer age bands, in years; the first band holds
# everything below the second edge, the last everything from its edge up.
AGE_BAND_EDGES = (18, 25, 35, 45, 55, 65, 75)
# Band labels: below 18, then [lower, upper) ranges, then 75 and above.
AGE_BAND_LABELS = ("< 18", "18-25", "25-35", "35-45", "45-55", "55-65", "65-75", "75+")

# Day-first, 12-hour text of an alert's event time, such as 06/05/2024 06:05:07 PM.
ALERT_TIME_FORMAT = "dd/MM/yyyy hh:mm:ss a"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _in_range(ms: Column) -> Column:
    return ms.between(F.lit(_MIN_EPOCH_MILLIS), F.lit(_MAX_EPOCH_MILLIS))


def is_valid_key(c: Column | str) -> Column:
    """A key is usable when it is neither NULL nor exactly the text 'null'."""
    c = _col(c)
    return c.isNotNull() & (c != F.lit("null"))


def event_time_from_millis(text: Column | str) -> Column:
    """Event time from clusterTime text: integer epoch ms cut to whole seconds.

    Digits of a JSON number and digit text both parse; anything else
    (``n/a``, decimals, spaces, an absent field) gives NULL instead of an error.
    """
    text = _col(text)
    ms = F.when(text.rlike(r"^-?[0-9]+$"), text.try_cast("bigint"))
    floored = ms - F.pmod(ms, F.lit(1000))
    return F.when(_in_range(ms), F.timestamp_millis(floored))


def date_from_millis(ms: Column | str) -> Column:
    """UTC calendar date of epoch milliseconds (negative before 1970)."""
    ms = _col(ms)
    days = ((ms - F.pmod(ms, F.lit(86_400_000))) / F.lit(86_400_000)).cast("int")
    return F.when(_in_range(ms), F.date_from_unix_date(days))


def doc_id_from_key(document_key_id: Column | str) -> Column:
    """The 24-hex object id inside a documentKey ``_id`` text."""
    hexid = F.regexp_extract(_col(document_key_id), r"[0-9a-fA-F]{24}", 0)
    return F.when(hexid != F.lit(""), hexid)


def signed_total(code: Column | str, total: Column | str) -> Column:
    """Cash flow of a trade: buys (code exactly 'buy') are negated.

    Any other code, including 'BUY', ' buy' and NULL, keeps its sign.
    """
    total = _col(total)
    return F.when(_col(code) == F.lit("buy"), -total).otherwise(total)


def age_years(birth_date: Column | str, today: Column) -> Column:
    """Whole years from birth date to today: floor(days / 365.25)."""
    days = F.datediff(today, _col(birth_date))
    return F.floor(days / F.lit(365.25)).cast("int")


def age_band(age: Column | str, unknown_label: str | None = None) -> Column:
    """Age band label; unknown (NULL) ages go to ``unknown_label``, or '< 18'."""
    age = _col(age)
    expr = F.when(age.isNull(), F.lit(unknown_label or AGE_BAND_LABELS[0]))
    expr = expr.when(age < F.lit(AGE_BAND_EDGES[0]), F.lit(AGE_BAND_LABELS[0]))
    for upper, label in zip(AGE_BAND_EDGES[1:], AGE_BAND_LABELS[1:-1]):
        expr = expr.when(age < F.lit(upper), F.lit(label))
    return expr.otherwise(F.lit(AGE_BAND_LABELS[-1]))


def z_score(total: Column | str, mean: Column | str, stddev: Column | str) -> Column:
    """(total - mean) / stddev; NULL instead of an error for a zero deviation."""
    return F.try_divide(_col(total) - _col(mean), _col(stddev))


def format_alert_time(ts: Column | str) -> Column:
    """Alert time text in the session time zone (the library runs in UTC)."""
    return F.date_format(_col(ts), ALERT_TIME_FORMAT)


def window_start(ts: Column | str, seconds: int) -> Column:
    """Start of the epoch-aligned window of ``seconds`` that holds ``ts``."""
    s = F.unix_seconds(_col(ts))
    return F.timestamp_seconds(s - F.pmod(s, F.lit(seconds)))


def hour_start(ts: Column | str) -> Column:
    """Start of the UTC hour that holds ``ts``."""
    return window_start(ts, 3600)
