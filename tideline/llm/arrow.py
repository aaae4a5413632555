"""Small helpers for functions that run over Arrow record batches."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def text_bytes(column: str = "text") -> Column:
    """The UTF-8 bytes of a text column; NULL counts as an empty text."""
    return F.coalesce(F.col(column).cast("binary"), F.lit("").cast("binary"))


def slices(batches: Iterable[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, which bounds what a step holds at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def batch_of(columns: dict[str, object], types: dict[str, pa.DataType]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(columns[name], kind) for name, kind in types.items()], names=list(types))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file, by default in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def with_row(docs: DataFrame, *columns: Column) -> DataFrame:
    """``columns`` next to a struct ``row`` of all of ``docs``, so that no column name can clash."""
    return docs.select(F.struct("*").alias("row"), *columns)
