"""Readers of the landed provider files.

Each landed input is one Parquet dataset ``<base>/<name>.parquet``. Reads use
the declared schemas, so Catalyst prunes columns and pushes filters into the
scan; nothing is inferred at run time.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from equitylake.sources.schemas import LANDED


#: Size of the files that one micro-batch takes at most, unless a single file is larger.
BATCH_BYTES = 256 * 1024 * 1024


def landed_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_landed(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Batch read of one landed input against its declared schema."""
    return spark.read.schema(LANDED[name]).parquet(landed_path(base, name))


def stream_landed(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one landed input folder in the order in which its files landed. A micro-batch takes the
    deliveries (one file each) that wait, up to ``BATCH_BYTES``, or ``max_files_per_trigger`` of them."""
    reader = spark.readStream.schema(LANDED[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    return reader.parquet(landed_path(base, name))
