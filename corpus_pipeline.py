"""A training corpus from raw documents, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and works on all documents that
the stage before it kept.  All but the last return the columns of the
documents; the last returns packed token sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.arrow import read_table, tokenizer_file
from tideline.llm.decontamination import without_contaminated
from tideline.llm.packing import pack
from tideline.llm.simhash import one_per_group
from tideline.llm.substring_dedup import repeats_removed
from tideline.llm.toxicity import without_toxic
from tideline.session import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    return without_toxic(docs, read_table(spark, tables_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    return one_per_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; ``n_chars`` follows the text."""
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return repeats_removed(docs).withColumn("n_chars", F.coalesce(length, "n_chars"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that benchmark items contaminate."""
    return without_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 4096."""
    return pack(docs, tokenizer_file("word_bpe_49k.json"), end_id=2)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of ``tables_dir``; each one's result is written down before the next."""
    docs, folder = read_table(spark, tables_dir, "documents"), scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
