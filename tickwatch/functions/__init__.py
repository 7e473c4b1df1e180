"""Column expressions: rounding, safe arithmetic, date and symbol rules."""

from tickwatch.functions.dates import date_to_timestamp, epoch_to_date, timestamp_to_date
from tickwatch.functions.numeric import (
    is_finite,
    nan_to_null,
    round_half_away,
    safe_divide,
    to_hundredths,
)
from tickwatch.functions.symbols import (
    clean_symbol,
    column_name_to_symbol,
    symbol_column_key,
)

__all__ = [
    "clean_symbol",
    "column_name_to_symbol",
    "date_to_timestamp",
    "epoch_to_date",
    "is_finite",
    "nan_to_null",
    "round_half_away",
    "safe_divide",
    "symbol_column_key",
    "timestamp_to_date",
    "to_hundredths",
]
