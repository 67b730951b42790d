"""Column expressions shared by the operators."""

from marketfold.functions.dates import (
    EXCHANGE_TZ,
    exchange_date,
    exchange_local,
    format_date,
    hhmm_to_seconds,
    parse_date,
    seconds_of_day,
)
from marketfold.functions.numeric import (
    clean_weight,
    finite_or_null,
    text_to_double,
    text_to_long,
)
from marketfold.functions.symbols import clean_symbol

__all__ = [
    "EXCHANGE_TZ",
    "exchange_date",
    "exchange_local",
    "format_date",
    "hhmm_to_seconds",
    "parse_date",
    "seconds_of_day",
    "clean_weight",
    "finite_or_null",
    "text_to_double",
    "text_to_long",
    "clean_symbol",
]
