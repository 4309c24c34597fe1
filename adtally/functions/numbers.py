"""Price parsing: JSON numbers or numeric strings to doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal numerals as Python's float() reads them, with optional surrounding white space.
NUMERIC_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
# Prices of this magnitude or more cannot be booked as exact decimal money.
PRICE_LIMIT = 1e15


def is_numeric_text(text: Column) -> Column:
    return F.coalesce(text.rlike(NUMERIC_TEXT), F.lit(False))


def price_value(text: Column) -> Column:
    """Price as a double: absent, null or '' is 0.0; NULL when not a usable number."""
    value = F.trim(text).try_cast("double")
    usable = is_numeric_text(text) & (F.abs(value) < F.lit(PRICE_LIMIT))
    return F.when(text.isNull() | (text == F.lit("")), F.lit(0.0)).when(usable, value)
