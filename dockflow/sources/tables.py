"""Landed input tables.

Trip exports arrive already landed as Parquet text tables, one per layout,
with their file lineage (``source_file``, ``line_no``), plus a listing of every
file in the download folders and an older exported station-day panel.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TRIP_FILES = "trip_files"
TRIP_RECORDS = "trip_records"
LEGACY_TRIP_RECORDS = "legacy_trip_records"
DAILY_COUNTS_ARCHIVE = "daily_counts_archive"


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet") if "://" not in folder else f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def trip_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TRIP_FILES)


def trip_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TRIP_RECORDS)


def legacy_trip_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LEGACY_TRIP_RECORDS)


def daily_counts_archive(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, DAILY_COUNTS_ARCHIVE)


def is_file(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isFile())


def input_bytes(df: DataFrame) -> int:
    """Total size of the files behind a file-based DataFrame (driver-side listing only)."""
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for f in df.inputFiles():
        p = jvm.org.apache.hadoop.fs.Path(f)
        total += p.getFileSystem(conf).getFileStatus(p).getLen()
    return total


def spread_small_input(df: DataFrame) -> DataFrame:
    """Spread an input smaller than one wave of scan splits over all cores.

    A small table stored as one Parquet row group is read by a single task,
    and every narrow step after the scan (parsing, cleaning) then runs in
    that task.  When the whole input is below ``maxPartitionBytes`` times the
    default parallelism, a round-robin repartition is cheap and restores
    parallelism.  Larger inputs already split into many tasks and are left
    as they are.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    split = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get("spark.sql.files.maxPartitionBytes"))
    if input_bytes(df) < split * cores and df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
