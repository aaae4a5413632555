"""Money expressions: parsing text amounts and formatting amounts for print and files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def parse_money(text: Column) -> Column:
    """``' $1,234.50'`` to 1234.50; NULL when the rest is not a number."""
    cleaned = F.regexp_replace(F.trim(text), r"[$,\s]", "")
    return F.when(cleaned != "", cleaned).try_cast(MONEY)


def grouped_text(amount: Column) -> Column:
    """Comma-grouped text with exactly two decimals and a leading ``-`` when negative.

    ``format_number`` keeps the sign and rounds half up, so 1234.5 gives
    ``1,234.50``; NULL stays NULL.
    """
    return F.format_number(amount, 2)


def implied_cents(amount: Column, width: int = 9) -> Column:
    """The absolute amount in cents, zero-padded to ``width`` digits.

    NULL when the amount is NULL or needs more than ``width`` digits.
    """
    cents = (F.abs(amount) * 100).cast("decimal(38,0)").cast("string")
    return F.when(F.length(cents) <= width, F.lpad(cents, width, "0"))


def round_half_away(value: Column, scale: int) -> Column:
    """Round half away from zero (decimal ``round`` already does this)."""
    return F.round(value, scale)
