"""Fixed-width records: a layout is data; parsing and encoding are single selects.

Positions are 1-based and inclusive, counted in characters.  Parsing yields
typed columns plus the list of fields that failed validation; encoding is the
inverse (text left-aligned and space-padded, dates ``yyyyMMdd``, amounts as
zero-padded digits of cents, NULL as spaces).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.functions.dates import parse_yyyymmdd, yyyymmdd
from tideline.functions.text import blank_to_null

TEXT, DATE, CENTS, DECIMAL_TEXT = "text", "date", "cents", "decimal_text"

# An optional sign, digits with at most one decimal point, at least one digit.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


@dataclass(frozen=True)
class Field:
    name: str
    start: int
    end: int
    kind: str = TEXT
    type_name: str | None = None

    @property
    def width(self) -> int:
        return self.end - self.start + 1


@dataclass(frozen=True)
class Layout:
    fields: tuple[Field, ...]
    min_length: int
    record_type: str | None = None

    def field(self, name: str) -> Field:
        return next(f for f in self.fields if f.name == name)

    @property
    def length(self) -> int:
        return max(f.end for f in self.fields)


# The landed daily policy file, one record per line.
POLICY_LAYOUT = Layout(
    fields=(
        Field("record_type", 1, 2),
        Field("policy_number", 3, 14),
        Field("agency_number", 15, 21),
        Field("state", 22, 23),
        Field("line", 24, 25),
        Field("company", 26, 27),
        Field("status", 28, 28),
        Field("effective", 29, 36, DATE),
        Field("expiration", 37, 44, DATE),
        Field("total_prem", 45, 55, CENTS, "decimal(18,2)"),
        Field("pay_option", 56, 56),
        Field("bill_to", 57, 57),
        Field("inflation_percent", 58, 62, DECIMAL_TEXT, "decimal(5,2)"),
        Field("run_date", 63, 70, DATE),
        Field("insured_name", 71, 100),
        Field("companion_flag", 101, 101),
    ),
    min_length=70,
    record_type="01",
)

RECORD_LENGTH_FAILURE = "record_length"


def raw_field(record: Column, f: Field) -> Column:
    """The field's characters; NULL when the record ends before the field starts."""
    return F.when(F.length(record) >= f.start, F.substring(record, f.start, f.width))


def is_blank(raw: Column) -> Column:
    """True for a missing field or one of spaces only."""
    return raw.isNull() | (F.rtrim(raw) == "")


def field_value(raw: Column, f: Field) -> Column:
    """The typed value of a field (NULL when blank or invalid)."""
    if f.kind == TEXT:
        return blank_to_null(raw)
    if f.kind == DATE:
        return F.when(~is_blank(raw) & (raw != F.lit("0" * f.width)), parse_yyyymmdd(raw))
    if f.kind == CENTS:
        return F.when(raw.rlike(f"^[0-9]{{{f.width}}}$"),
                      (raw.cast("decimal(38,0)") / 100).cast(f.type_name))
    if f.kind == DECIMAL_TEXT:
        t = F.trim(raw)
        return F.when(t.rlike(NUMBER_PATTERN), t.try_cast(f.type_name))
    raise ValueError(f.kind)


def field_failed(raw: Column, f: Field) -> Column:
    """True when a non-blank field does not hold a value of its kind."""
    if f.kind == TEXT:
        return F.lit(False)
    if f.kind == DATE:
        return ~is_blank(raw) & (raw != F.lit("0" * f.width)) & parse_yyyymmdd(raw).isNull()
    if f.kind == CENTS:
        return ~is_blank(raw) & ~raw.rlike(f"^[0-9]{{{f.width}}}$")
    if f.kind == DECIMAL_TEXT:
        return ~is_blank(raw) & ~F.trim(raw).rlike(NUMBER_PATTERN)
    raise ValueError(f.kind)


def parse_records(lines: DataFrame, layout: Layout = POLICY_LAYOUT, record_col: str = "record") -> DataFrame:
    """Add every layout field, ``failed_fields`` and ``is_valid`` to ``lines``.

    A record shorter than the layout's minimum fails as ``record_length``
    alone; otherwise the failing fields are listed in layout order.
    """
    rec = F.col(record_col)
    raws = {f.name: raw_field(rec, f) for f in layout.fields}
    checked = [F.when(field_failed(raws[f.name], f), F.lit(f.name)) for f in layout.fields if f.kind != TEXT]
    short = F.length(rec) < layout.min_length
    failed = F.when(short, F.array(F.lit(RECORD_LENGTH_FAILURE))).otherwise(F.array_compact(F.array(*checked)))
    out = lines.select("*", *[field_value(raws[f.name], f).alias(f.name) for f in layout.fields],
                       failed.alias("failed_fields"))
    return out.withColumn("is_valid", F.size("failed_fields") == 0)


def _encode_field(f: Field) -> Column:
    c = F.col(f.name)
    if f.kind == TEXT:
        return F.rpad(F.coalesce(c.cast("string"), F.lit("")), f.width, " ")
    if f.kind == DATE:
        return F.coalesce(yyyymmdd(c), F.lit(" " * f.width))
    if f.kind == CENTS:
        digits = (c * 100).cast("decimal(38,0)").cast("string")
        text = F.lpad(digits, f.width, "0")
    elif f.kind == DECIMAL_TEXT:
        text = digits = F.format_string(f"%0{f.width}.2f", c)
    else:
        raise ValueError(f.kind)
    # A value that the field can't hold must not pass for a missing one.
    return (F.when(c.isNull(), F.lit(" " * f.width)).when((c >= 0) & (F.length(digits) <= f.width), text)
            .otherwise(F.raise_error(F.concat(F.lit(f"{f.name} does not fit its field: "), c.cast("string")))))


def encode_records(df: DataFrame, layout: Layout = POLICY_LAYOUT) -> Column:
    """The fixed-width record of each row; missing layout columns encode as spaces.

    Fields are written in position order; a gap between fields is spaces.
    """
    parts, pos = [], 1
    for f in sorted(layout.fields, key=lambda x: x.start):
        if f.start > pos:
            parts.append(F.lit(" " * (f.start - pos)))
        if f.name in df.columns:
            parts.append(_encode_field(f))
        else:
            parts.append(F.lit(" " * f.width))
        pos = f.end + 1
    return F.concat(*parts)
