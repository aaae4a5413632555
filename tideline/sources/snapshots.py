"""Versioned snapshots with an atomic switch for readers.

A refresh writes the full result to a new version folder ``<base>/v=<n>``;
readers follow the pointer file ``<base>/_CURRENT``, which is replaced by a
single overwriting rename only after the new version is committed.  A reader therefore sees the
previous snapshot or the new one, never a mix, and a failed refresh leaves
the pointer untouched.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POINTER = "_CURRENT"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def current_version(spark: SparkSession, base: str) -> int | None:
    """The published version number, or None before the first publication."""
    fs, p = _fs(spark, f"{base.rstrip('/')}/{POINTER}")
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream))
        return int(reader.readLine().strip())
    finally:
        stream.close()


def _switch(spark: SparkSession, base: str, version: int) -> None:
    """Point readers at ``version``: write the pointer aside, then rename it over the old one.

    The rename replaces the old pointer in one step (Hadoop ``FileContext``
    rename with overwrite), so a reader finds either the old version or the
    new one, never no pointer.
    """
    jvm = spark.sparkContext._jvm
    fs, tmp = _fs(spark, f"{base.rstrip('/')}/_CURRENT.{version}.tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(f"{version}\n", "utf-8"))
    finally:
        out.close()
    _, target = _fs(spark, f"{base.rstrip('/')}/{POINTER}")
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        target.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    overwrite = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    overwrite[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    context.rename(tmp, target, overwrite)


def last_attempt(spark: SparkSession, base: str) -> int:
    """The highest version number that was ever begun under ``base``, published or not."""
    fs, folder = _fs(spark, base)
    names = [status.getPath().getName() for status in fs.listStatus(folder)] if fs.exists(folder) else []
    return max((int(name[2:]) for name in names if name.startswith("v=")), default=0)


def finished_folders(spark: SparkSession, parent: str) -> list[str]:
    """The names of the folders in ``parent`` whose tables were written to the end."""
    fs, done = _fs(spark, f"{parent.rstrip('/')}/*/_SUCCESS")
    return [status.getPath().getParent().getName() for status in fs.globStatus(done) or []]


def duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Key values held by more than one row (NULL counts as a value)."""
    return df.groupBy(*key).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


def require_unique(df: DataFrame, key: Sequence[str], name: str = "snapshot") -> None:
    """Raise if a value of ``key`` is held by more than one row of ``df``."""
    repeated = duplicate_keys(df, key).limit(1).collect()
    if repeated:
        raise ValueError(f"{name} key {list(key)} is not unique: {repeated[0].asDict()}")


def publish_snapshot(spark: SparkSession, df: DataFrame, base: str, key: Sequence[str] | None) -> int:
    """Write ``df`` as a new version, check that ``key`` is unique in it and switch readers to it.

    A repeated key raises and leaves readers on the version before
    (``key=None`` skips the check).  Each attempt writes to a folder of its own,
    so one that was interrupted doesn't stand in the way of the next.  Returns
    the new version number.
    """
    version = last_attempt(spark, base) + 1
    path = f"{base.rstrip('/')}/v={version}"
    df.write.mode("errorifexists").parquet(path)
    if key:
        require_unique(spark.read.parquet(path), key)
    _switch(spark, base, version)
    return version


def read_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """The published snapshot under ``base``."""
    version = current_version(spark, base)
    if version is None:
        raise FileNotFoundError(f"no snapshot published under {base}")
    return spark.read.parquet(f"{base.rstrip('/')}/v={version}")


def publish_tables(spark: SparkSession, tables: Mapping[str, DataFrame], base: str,
                   keys: Mapping[str, Sequence[str]]) -> int:
    """Write ``tables`` as one new version set, check their ``keys`` and switch readers to all of them at once.

    If a table can't be written or a key repeats, the call raises and readers
    stay on the set before.  Returns the new version number, which is higher
    than that of any earlier attempt.
    """
    version = last_attempt(spark, base) + 1
    path = f"{base.rstrip('/')}/v={version}"
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{path}/{name}")
    for name, key in keys.items():
        require_unique(spark.read.parquet(f"{path}/{name}"), key, name)
    _switch(spark, base, version)
    return version


def read_published(spark: SparkSession, base: str, names: Sequence[str]) -> dict[str, DataFrame]:
    """The published tables of the given names, all of one version set."""
    version = current_version(spark, base)
    if version is None:
        raise FileNotFoundError(f"no tables published under {base}")
    return {name: spark.read.parquet(f"{base.rstrip('/')}/v={version}/{name}") for name in names}
