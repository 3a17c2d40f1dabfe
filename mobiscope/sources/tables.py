"""Parquet sinks and the SQL catalog.

* ``write_table`` replaces a table (overwrite) with Parquet row groups of a set
  size; the number of files follows the data unless the caller fixes it.
* ``register_tables`` exposes stored folders as catalog tables, idempotently.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

ROW_GROUP_BYTES = 16 * 1024 * 1024


def write_table(
    df: DataFrame,
    path: str,
    *,
    mode: str = "overwrite",
    partition_by: Iterable[str] = (),
    files: int | None = None,
    row_group_bytes: int = ROW_GROUP_BYTES,
    dynamic_partitions: bool = False,
) -> None:
    """Write ``df`` as Parquet at ``path``.

    ``files`` coalesces to that many output files when given (a small
    dimension); by default every task writes its own file in parallel.
    ``dynamic_partitions`` replaces only the partitions present in ``df``.
    """
    if files is not None:
        df = df.coalesce(files)
    writer = df.write.mode(mode).option("parquet.block.size", row_group_bytes)
    parts = list(partition_by)
    if parts:
        writer = writer.partitionBy(*parts)
    if dynamic_partitions:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when something is stored at ``path`` (any Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def quote_ident(name: str) -> str:
    """Back-quote a SQL identifier; slot columns like 2-01 need it."""
    return "`" + name.replace("`", "``") + "`"


def register_tables(spark: SparkSession, database: str, tables: dict[str, str]) -> None:
    """Create ``database`` if missing and (re)register each table over its folder.

    Re-running drops and recreates the unmanaged table definitions only; the
    stored data is never touched.
    """
    db = quote_ident(database)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    for name, path in tables.items():
        ident = f"{db}.{quote_ident(name)}"
        spark.sql(f"DROP TABLE IF EXISTS {ident}")
        location = path.replace("'", "\\'")
        spark.sql(f"CREATE TABLE {ident} USING parquet LOCATION '{location}'")
