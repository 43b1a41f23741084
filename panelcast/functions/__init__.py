"""Column expressions: ratios, calendar parts, rounding and parsing."""

from panelcast.functions.expressions import (
    absolute_error,
    as_double,
    build_date,
    epoch_seconds,
    future_dates,
    growth_rate,
    is_nan_safe,
    iso_date,
    missing,
    prediction_error,
    quarter_label,
    ratio_or_zero,
    round_half_up,
    surprise,
    truncate_to_long,
)

__all__ = [
    "absolute_error", "as_double", "build_date", "epoch_seconds", "future_dates",
    "growth_rate", "is_nan_safe", "iso_date", "missing", "prediction_error",
    "quarter_label", "ratio_or_zero", "round_half_up", "surprise", "truncate_to_long",
]
