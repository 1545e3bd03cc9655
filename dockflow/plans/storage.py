"""Writing and reusing tables under a folder, through Spark's file system layer."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Overwrite a Parquet table; Spark commits it atomically with a _SUCCESS marker."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def is_complete(spark: SparkSession, path: str) -> bool:
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def versions(spark: SparkSession, folder: str, marker: str = "_SUCCESS") -> dict[int, str]:
    """Folders ``v=<number>-<any>`` under ``folder`` that hold ``marker``, by number.

    The marker is written last, so a version whose writer stopped half way is
    never seen, and nothing has to be overwritten to publish a new one.
    """
    fs, p = _fs_path(spark, f"{folder.rstrip('/')}/v=*/{marker}")
    found = [str(f.getPath())[: -len(marker) - 1] for f in fs.globStatus(p) or []]
    return {int(x.rsplit("/v=", 1)[1].split("-")[0]): x for x in sorted(found)}


def new_version(folder: str, number: int) -> str:
    return f"{folder.rstrip('/')}/v={number}-{uuid.uuid4().hex[:8]}"


def partition_values(spark: SparkSession, path: str, levels: str, name: str) -> set[str]:
    """Values of partition column ``name`` below ``path``; only for values that need no escaping."""
    fs, p = _fs_path(spark, f"{path}/{levels}{name}=*")
    return {f.getPath().getName().split("=", 1)[1] for f in fs.globStatus(p) or []}
