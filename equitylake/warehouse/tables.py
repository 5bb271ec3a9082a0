"""Parquet tables of the warehouse and their write policies.

Storage enforces no keys, so the loaders do: every append goes through a left
anti join against the stored keys, which makes loads idempotent and lets a
stopped job simply run again (keys that made it are skipped, the rest are added).
Rewrites never overwrite the folder they read from: they write a new version
folder and readers take the newest committed version.
"""

from __future__ import annotations

import os
import re

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_VERSION = re.compile(r"^_v(\d{6})$")
#: Folder column of tables stored by year, such as ``stored_year=2024``.
YEAR = "stored_year"


def _year(date_col: str) -> Column:
    return F.year(date_col).cast("string")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def has_data(spark: SparkSession, path: str) -> bool:
    """Whether the folder holds data files or partitions, even of a write that was cut off before its end."""
    p, fs = _fs(spark, path)
    return fs.exists(p) and any(s.getPath().getName()[0] not in "_." for s in fs.listStatus(p))


def counted(df: DataFrame, name: str = "rows") -> tuple[DataFrame, Observation]:
    """The frame with a row-count observation attached; read it after the action."""
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("n")), obs


class ParquetTable:
    """A keyed Parquet table at ``path``, optionally stored as versions.

    With ``by_year``, a date column of the key, rows are stored in one folder a year, and
    appends look for stored keys only in the years and between the dates of the new rows."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, keys: list[str], by_year: str | None = None):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = keys
        self.by_year = by_year

    # ------------------------------------------------------------ reading

    def _current(self) -> str | None:
        versions = sorted(d for d in list_dirs(self.spark, self.path) if _VERSION.match(d))
        for v in reversed(versions):
            full = os.path.join(self.path, v)
            if path_exists(self.spark, os.path.join(full, "_SUCCESS")):
                return full
        return self.path if has_data(self.spark, self.path) else None

    def exists(self) -> bool:
        return self._current() is not None

    def read(self) -> DataFrame:
        """The stored rows, or an empty frame of the table's schema if nothing is stored."""
        return self._stored().select(self.schema.names)

    def _stored(self) -> DataFrame:
        """The stored rows, with their year if they are stored by year."""
        current, schema = self._current(), StructType(list(self.schema.fields))
        if self.by_year:
            schema = schema.add(YEAR, "string")
        if current is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(current)

    def stored_keys(self, rows: DataFrame) -> DataFrame:
        """Stored keys that ``rows`` can share: all of them, or those of the same years and dates."""
        stored = self._stored()
        if self.by_year:
            date = F.col(self.by_year)
            years, first, last = rows.agg(F.collect_set(_year(self.by_year)), F.min(date), F.max(date)).first()
            stored = stored.where(F.col(YEAR).isin(years) & date.between(first, last))
        return stored.select(*self.keys)

    # ------------------------------------------------------------ writing

    def _write(self, rows: DataFrame, path: str, mode: str) -> int:
        """Write ``rows`` and return their number."""
        rows = rows.select(*self.schema.names)
        if self.by_year:
            # one shuffle by year keeps the number of files small; adaptive execution splits large years
            rows = rows.withColumn(YEAR, _year(self.by_year)).hint("rebalance", F.col(YEAR))
        rows, obs = counted(rows)
        writer = rows.write.mode(mode)
        (writer.partitionBy(YEAR) if self.by_year else writer).parquet(path)
        return int(obs.get.get("n", 0))

    def append_new(self, rows: DataFrame) -> int:
        """Append rows whose key is not stored yet; returns the number appended.
        ``rows`` must hold one row per key."""
        if self._current() not in (None, self.path):
            raise ValueError("append_new works on unversioned tables")
        if not self.exists():
            return self._write(rows, self.path, "append")
        if not self.by_year:
            return self._write(rows.join(self.stored_keys(rows), self.keys, "left_anti"), self.path, "append")
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)  # read for its dates, then for the join
        try:
            return self._write(rows.join(self.stored_keys(rows), self.keys, "left_anti"), self.path, "append")
        finally:
            rows.unpersist()

    def overwrite(self, rows: DataFrame) -> int:
        """Replace the whole table with ``rows`` (which must not read this table)."""
        return self._write(rows, self.path, "overwrite")

    def write_version(self, rows: DataFrame) -> int:
        """Commit ``rows`` as the table's next version; readers switch when the
        version's ``_SUCCESS`` marker appears. Safe when ``rows`` reads this table."""
        versions = [int(_VERSION.match(d).group(1)) for d in list_dirs(self.spark, self.path) if _VERSION.match(d)]
        target = os.path.join(self.path, f"_v{(max(versions) + 1) if versions else 1:06d}")
        return self._write(rows, target, "overwrite")
