"""Intermediate tables in the folder that the cluster shares."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from mobiscope.session import new_run_root


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a fresh shared folder and read back.

    Later steps read the table instead of recomputing it, also after executors
    are lost, and Spark plans them from the table's measured size.
    """
    spark = df.sparkSession
    path = new_run_root(spark, name)
    # One text can be megabytes long, so batches for Python are limited by size, not only by rows.
    with _setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", "8m"):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def _setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Use ``value`` for ``key`` for a while; the session's own setting returns afterwards."""
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def early_filters(spark: SparkSession) -> AbstractContextManager[None]:
    """Let Spark drop rows by a Bloom filter of the join keys before it shuffles them, whatever the table's size.

    Meant for joins that keep few of many wide rows.
    """
    return _setting(spark, "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold", "0")
