"""Text cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that exports use for a missing value.
MISSING_TOKENS: tuple[str, ...] = ("", "NaN")


def missing_to_null(col: Column | str, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """Exact missing-value markers become null; anything else (``NA`` too) is kept byte for byte."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~c.isin(*tokens), c)
