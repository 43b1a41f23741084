"""Column expressions shared by the panel and earnings operators.

Every function returns a ``Column`` built from Spark's built-in functions, so
the expressions stay inside whole-stage code generation and behave the same
with ANSI mode on or off: divisions go through ``try_divide`` and impossible
calendar dates become NULL instead of raising.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_double(c: Column | str) -> Column:
    return _col(c).cast("double")


def growth_rate(value: Column | str, previous: Column | str) -> Column:
    """``(value - previous) / previous``; NULL for a zero or NULL divisor.

    The divisor keeps its sign, so going from -1 to 1 gives -2.  Both sides are
    widened to double first so that bigint operands cannot overflow.
    """
    v, p = as_double(value), as_double(previous)
    # Adding 0.0 turns a negative zero (0 / -x) into 0.0.
    return F.try_divide(v - p, p) + F.lit(0.0)


def surprise(actual: Column | str, estimate: Column | str) -> Column:
    """Relative distance of the actual from the estimate; NULL when the estimate is 0 or NULL."""
    return growth_rate(actual, estimate)


def ratio_or_zero(value: Column | str, base: Column | str) -> Column:
    """The scoring form of :func:`growth_rate`: a NULL ratio becomes 0.0, NaN stays NaN."""
    return F.coalesce(growth_rate(value, base), F.lit(0.0))


def epoch_seconds(date: Column | str) -> Column:
    """Seconds from 1970-01-01T00:00Z to the date's midnight in UTC, as a double.

    Computed from the day number, so the session time zone never shifts it.
    """
    return (F.unix_date(_col(date)).cast("long") * SECONDS_PER_DAY).cast("double")


def build_date(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """Date from parts, NULL when the parts name no real date (29 February in a common year)."""
    ts = F.try_make_timestamp_ntz(
        years=_col(year), months=_col(month), days=_col(day),
        hours=F.lit(0), mins=F.lit(0), secs=F.lit(0),
    )
    return ts.cast("date")


def round_half_up(c: Column | str, scale: int = 2) -> Column:
    """Round half away from zero, as Spark's ``round`` does."""
    return F.round(_col(c), scale)


def prediction_error(predicted: Column | str, actual: Column | str) -> Column:
    """Rounded prediction minus the unfilled label, rounded again; NULL without a label."""
    return F.round(_col(predicted) - _col(actual), 2)


def absolute_error(diff: Column | str) -> Column:
    return F.abs(_col(diff))


def quarter_label(date: Column | str) -> Column:
    """Calendar-quarter label such as ``2024Q1``."""
    d = _col(date)
    return F.concat(F.year(d).cast("string"), F.lit("Q"), F.quarter(d).cast("string"))


def iso_date(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd`` text to a date; text that is not a date gives NULL."""
    return F.try_to_date(_col(text), "yyyy-MM-dd")


def truncate_to_long(c: Column | str) -> Column:
    """Truncate a decimal number toward zero to a whole number (bigint)."""
    # Casting a double to bigint truncates toward zero; NaN and out-of-range
    # values become NULL through try_cast.
    x = as_double(c)
    return F.when(F.isnan(x), F.lit(None).cast("long")).otherwise(x.try_cast("long"))


def future_dates(anchor: Column | str, step: Column | str, months: int = 3) -> Column:
    """``anchor + months * step`` months; days clamp to a shorter month and never stick to month end."""
    return F.add_months(_col(anchor), _col(step) * months)


def is_nan_safe(c: Column | str) -> Column:
    """``isnan`` that is false for NULL (rather than NULL)."""
    return F.coalesce(F.isnan(_col(c)), F.lit(False))


def missing(c: Column | str) -> Column:
    """NULL or NaN."""
    cc = _col(c)
    return cc.isNull() | is_nan_safe(cc)
