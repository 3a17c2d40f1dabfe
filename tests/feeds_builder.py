"""Small feed tables built in the tests, in the layout of the landed feeds."""
from __future__ import annotations

import os
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from mobiscope.sources import feeds

MANIFEST_SCHEMA = "file_name string, feed string, landed_at timestamp_ntz, zone string"


def feed_frame(spark: SparkSession, feed: feeds.Feed, rows: list[tuple]) -> DataFrame:
    """rows: (field values..., src_file, line_no)."""
    cols = ", ".join(f"{f} string" for f in feed.fields)
    return spark.createDataFrame(rows, f"{cols}, src_file string, line_no int")


def write_folder(spark: SparkSession, folder: str, tables: dict[str, DataFrame]) -> str:
    """Store tables as <folder>/<name>.parquet, as the feed readers expect."""
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def land_local(folder: str, feed: feeds.Feed, rows: list[tuple], landed: dict[str, datetime]) -> None:
    """Write one Parquet file per source file under src_file=<name>, with its
    modification time set to the file's landing time."""
    frame = pd.DataFrame(rows, columns=[*feed.fields, "src_file", "line_no"])
    for name, group in frame.groupby("src_file", sort=False):
        d = os.path.join(folder, f"src_file={name}")
        os.makedirs(d, exist_ok=True)
        path = os.path.join(d, "part-0.parquet")
        out = group.drop(columns=["src_file"]).astype({"line_no": "int32"})
        out.to_parquet(path, index=False)
        t = landed[name].replace(tzinfo=timezone.utc).timestamp()
        os.utime(path, (t, t))
