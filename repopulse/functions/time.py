"""Time helpers: parsing API timestamps, elapsed hours, Sunday-based weeks.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation.  They assume the session time zone is UTC
(``repopulse.session.ensure_utc``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text form of the times in an API payload, e.g. 2023-09-30T14:47:12Z, with or
# without a fraction of a second.
API_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"
# Text form of ``extracted_at``: the landing time with six fraction digits.
EXTRACTED_AT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def parse_api_time(text: Column) -> Column:
    """API time text to a UTC instant; NULL, empty or malformed text gives NULL
    (``operators.flatten.unreadable_times`` reports the malformed ones)."""
    return F.try_to_timestamp(F.nullif(text, F.lit("")), F.lit(API_TIME_FORMAT))


def format_extracted_at(ts: Column) -> Column:
    """Landing instant as ``yyyy-MM-ddTHH:mm:ss.SSSSSS`` in UTC."""
    return F.date_format(ts, EXTRACTED_AT_FORMAT)


def idiv(a: Column, b: Column) -> Column:
    """Integer division truncating toward zero (SQL ``div``)."""
    return F.call_function("div", a, b)


# round(s / 3600, 2) on the quotient's exact binary value, halves to even, for
# whole seconds s: the true quotient in hundredths is s / 36 and lies on a
# half only when s % 36 = 18; then the sign of the division's own rounding
# error, found exactly with a Dekker split of x = |s| / 3600, decides.
_ROUND_HOURS_SQL = """
CASE WHEN {s} IS NULL THEN NULL ELSE
  signum({s}) * CAST(
    (abs({s}) div 36) +
    CASE
      WHEN abs({s}) % 36 > 18 THEN 1
      WHEN abs({s}) % 36 < 18 THEN 0
      ELSE (
        WITH_SPLIT
      )
    END AS DOUBLE) / 100.0
END"""

_TIE_SQL = """
CASE
  WHEN (({hi}) * 3600.0 - CAST(abs({s}) AS DOUBLE)) + ({x} - ({hi})) * 3600.0 > 0 THEN 1
  WHEN (({hi}) * 3600.0 - CAST(abs({s}) AS DOUBLE)) + ({x} - ({hi})) * 3600.0 < 0 THEN 0
  ELSE (abs({s}) div 36) % 2
END"""


def round_hours_sql(seconds: str) -> str:
    """SQL text of :func:`round_hours` over the column or expression
    ``seconds``."""
    s = f"({seconds})"
    x = f"(CAST(abs({s}) AS DOUBLE) / 3600.0)"
    hi = f"({x} * 134217729.0 - ({x} * 134217729.0 - {x}))"
    tie = _TIE_SQL.format(s=s, x=x, hi=hi)
    return _ROUND_HOURS_SQL.replace("WITH_SPLIT", tie).format(s=s)


def round_hours(seconds: Column | str) -> Column:
    """``seconds / 3600`` as a double, rounded to 2 places on that double's
    exact binary value with exact halves to even.

    This is what rounding the quotient with a correctly rounded decimal
    conversion gives (450 s -> 0.12, 54 s -> 0.01, -54 s -> -0.01).  Pass a
    column name to get one compact SQL expression; a Column is expanded
    with the same arithmetic.
    """
    if isinstance(seconds, str):
        return F.expr(round_hours_sql(f"`{seconds}`"))
    s = F.abs(seconds).cast("long")
    sd = s.cast("double")
    x = sd / F.lit(3600.0)
    p = x * F.lit(134217729.0)
    hi = p - (p - x)
    err = (hi * F.lit(3600.0) - sd) + (x - hi) * F.lit(3600.0)
    rem = s % F.lit(36)
    q = idiv(s, F.lit(36))
    up = (
        F.when(rem > 18, F.lit(1))
        .when(rem < 18, F.lit(0))
        .when(err > 0, F.lit(1))
        .when(err < 0, F.lit(0))
        .otherwise(q % 2)
    )
    return F.signum(seconds) * (q + up).cast("double") / F.lit(100.0)


def seconds_between(start_text: Column, end_text: Column) -> Column:
    """Whole seconds from one API time text to another; NULL unless both
    parse."""
    return F.unix_seconds(parse_api_time(end_text)) - F.unix_seconds(parse_api_time(start_text))


def whole_hours(start: Column, end: Column) -> Column:
    """Elapsed whole hours between two instants, truncated toward zero, so
    24:59:59 gives 24."""
    return F.timestamp_diff("HOUR", start, end)


def sunday_week(ts: Column) -> Column:
    """Week of the year with weeks starting on Sunday.

    Days before the year's first Sunday are week 0, so values run 0 to 53
    (2023-12-31 is week 53 of 2023, 2024-01-01 week 0 of 2024, 2024-01-07
    week 1).  This is not the ISO week.
    """
    d = F.to_date(ts)
    return idiv(F.dayofyear(d) + 7 - F.dayofweek(d), F.lit(7)).cast("long")


def calendar_year(ts: Column) -> Column:
    """UTC calendar year as BIGINT."""
    return F.year(ts).cast("long")
