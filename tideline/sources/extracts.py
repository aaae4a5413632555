"""Text extracts: one delimited line per row, written as a new dated folder.

The row count is observed during the write itself, so logging it costs no
second pass over the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def as_lines(df: DataFrame, sep: str = "|") -> DataFrame:
    """One ``value`` text column: the row's fields joined by ``sep``; NULL as empty."""
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns]
    return df.select(F.concat_ws(sep, *fields).alias("value"))


def write_extract(df: DataFrame, path: str, sep: str = "|") -> int:
    """Write ``df`` as text lines to a new folder ``path``; returns the line count."""
    obs = Observation("extract")
    as_lines(df, sep).observe(obs, F.count(F.lit(1)).alias("lines")) \
        .write.mode("errorifexists").text(path)
    return obs.get["lines"]


def write_dated_extract(df: DataFrame, out_dir: str, name: str, day: dt.date, sep: str = "|") -> str:
    """Write ``df`` to ``<out_dir>/<name>_<yyyyMMdd>``; returns that path."""
    path = f"{out_dir.rstrip('/')}/{name}_{day:%Y%m%d}"
    write_extract(df, path, sep)
    return path
