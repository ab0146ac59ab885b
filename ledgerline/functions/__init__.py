"""Column-level helpers: exact money arithmetic and zoneless calendar functions."""

from ledgerline.functions.numeric import MONEY, RATE, dec, mean, money, ratio, sum_or_zero
from ledgerline.functions.temporal import (
    as_date,
    date_lit,
    days_between,
    hour_start,
    midnight,
    month_start,
    quarter_label,
    quarter_start_date,
)

__all__ = [
    "MONEY",
    "RATE",
    "as_date",
    "date_lit",
    "days_between",
    "dec",
    "hour_start",
    "mean",
    "midnight",
    "money",
    "month_start",
    "quarter_label",
    "quarter_start_date",
    "ratio",
    "sum_or_zero",
]
