"""Column expressions: JVM-side building blocks used by every job."""

from growthlens.functions.dates import (
    LENIENT_DATE_FORMATS,
    day_first_date,
    epoch_to_timestamp,
    lenient_date,
    month_name,
)
from growthlens.functions.numeric import (
    exact,
    exact_ratio,
    nan_to_null,
    round_half_away_int,
    round_money,
    safe_ratio,
    zero_if_null,
)
from growthlens.functions.text import missing_to_null

__all__ = [
    "LENIENT_DATE_FORMATS",
    "day_first_date",
    "epoch_to_timestamp",
    "exact",
    "exact_ratio",
    "lenient_date",
    "missing_to_null",
    "month_name",
    "nan_to_null",
    "round_half_away_int",
    "round_money",
    "safe_ratio",
    "zero_if_null",
]
