"""Text expressions used to clean names, codes and free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def blank_to_null(text: Column) -> Column:
    """Right-trim spaces; an empty result becomes NULL."""
    t = F.rtrim(text)
    return F.when(t != "", t)


def zero_padded(number: Column, digits: int) -> Column:
    """A number with leading zeros; one of more digits fails the job instead of being cut."""
    text = number.cast("string")
    return F.when(F.length(text) > digits, F.raise_error(F.concat(F.lit(f"more than {digits} digits: "), text))) \
        .otherwise(F.lpad(text, digits, "0"))


def squeeze_upper(text: Column) -> Column:
    """Trim white space, reduce inner runs to one space and upper-case (accents kept)."""
    return F.upper(F.trim(F.regexp_replace(text, r"\s+", " ")))


def ascii_digits(text: Column) -> Column:
    """Only the ASCII digits of the text, in order."""
    return F.regexp_replace(text, "[^0-9]", "")


def has_ascii_digit(text: Column) -> Column:
    """True when the text holds an ASCII digit; NULL for NULL text."""
    return text.rlike("[0-9]")


def nvl_space(text: Column) -> Column:
    """NULL as a single space, for comparisons that treat NULL as blank."""
    return F.coalesce(text, F.lit(" "))
