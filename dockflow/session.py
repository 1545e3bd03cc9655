"""Spark session settings and the shared storage folder for written tables."""

from __future__ import annotations

import os
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are planned for: adaptive execution re-plans joins and
# coalesces shuffle partitions at runtime, and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "dockflow", **conf: str) -> SparkSession:
    """Create (or reuse) a session with RECOMMENDED_CONF plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def storage_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    This is the cluster's ``spark.checkpoint.dir``.  Only a local-mode session
    without one gets a fresh private folder, created here and used for this
    session alone; on a cluster a missing setting is an error, because a
    machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
                raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
            root = tempfile.mkdtemp(prefix="dockflow-")
        sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def materialize(df: DataFrame, label: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table in a fresh folder under the storage root; read it back.

    Like ``checkpoint`` this cuts the lineage, and the table lies in the
    shared folder, so losing an executor loses nothing.  The columnar copy is
    smaller and quicker to write and re-read than a checkpointed RDD, and its
    readers get column pruning and filter pushdown.  ``compression`` names
    another Parquet codec than the session's.
    """
    spark = df.sparkSession
    path = f"{storage_root(spark)}/tables/{label}-{uuid.uuid4().hex}"
    _MADE.setdefault(spark.sparkContext.applicationId, []).append(path)
    # The table stands in for the query's shuffles, so their files go at once.
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        df.select("*").write.parquet(path, compression=compression)  # a query anew, since each takes the setting when it is made
    finally:
        spark.conf.set(_CLEANUP, before)
    return spark.read.parquet(path)


_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Tables written by ``materialize``, per Spark application.
_MADE: dict[str, list[str]] = {}


def release_tables(spark: SparkSession) -> int:
    """Delete the tables ``materialize`` wrote in this application; returns how many.

    DataFrames read from them stop working, so call this once their results
    are written or collected.  Nothing else under the storage root is touched.
    """
    paths = _MADE.pop(spark.sparkContext.applicationId, [])
    for path in paths:
        _delete(spark, path)
    return len(paths)


def discard(table: DataFrame) -> None:
    """Delete one table that ``materialize`` wrote, once later tables hold what was needed of it."""
    spark = table.sparkSession
    made = _MADE.get(spark.sparkContext.applicationId, [])
    files = table.inputFiles()
    for path in [p for p in made if files and f"/{os.path.basename(p)}/" in files[0]]:
        made.remove(path)
        _delete(spark, path)


def _delete(spark: SparkSession, path: str) -> None:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def job_folder(spark: SparkSession, name: str, shared: bool = False) -> str:
    """Where one run of a job writes its tables, in the session's warehouse.

    Each run gets a new folder, so it never overwrites what an earlier one
    left; ``latest_run`` finds the newest.  With ``shared`` all runs and
    sessions use the same folder, for tables that are reused by fingerprint.
    """
    base = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/dockflow/{name}"
    return f"{base}/shared" if shared else f"{base}/run-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def latest_run(spark: SparkSession, name: str, table: str) -> str | None:
    """Path of ``table`` in the newest run of a job that wrote it in full."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/dockflow/{name}/run-*/{table}/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return max((str(f.getPath().getParent()) for f in found or []), default=None)


_SHIPPED_KEY = "dockflow.python.shipped"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per session.

    Operators that run NumPy inside tasks pickle functions that import this
    package.  When the package is not installed on the executors, a zip of it
    is written to the storage root and added with ``addPyFile``.
    """
    if spark.conf.get(_SHIPPED_KEY, "false") == "true":
        return
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = storage_root(spark)
    local_root = root[len("file:"):] if root.startswith("file:") else root
    if "://" in local_root:
        staging = tempfile.mkdtemp(prefix="dockflow-pkg-")
    else:
        staging = tempfile.mkdtemp(prefix="pkg-", dir=local_root)
    archive = os.path.join(staging, "dockflow.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.join("dockflow", os.path.relpath(full, pkg_dir)))
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(_SHIPPED_KEY, "true")
