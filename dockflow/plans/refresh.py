"""Incremental refresh of a stored station-day panel from newly listed files.

The store keeps, per source month, the month's partial counts and start
coordinate value counts, each written once under the month's file-set
fingerprint (``month=<m>/fp=<f>``).  A refresh to time t1 fingerprints every
month over the files listed by t1, recounts only months whose fingerprint
changed (a month that gains a full file after its parts becomes flagged and
is recounted whole), and merges the station-days those months touch into a
new panel version.  Flags, rejections and parse batches are properties of a
file or a month, so recounting whole months gives exactly the counts of a
full build over the t1 file set; coordinate medians are recomputed from the
stored value counts of all live months.

Commit order makes a stopped run resumable: month tables are immutable and
reused when complete, and a version counts once its last table, ``months``
with the high mark, is written in full.  Running the same refresh twice yields
the same panel.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import panel as pnl
from ..operators.joins import join_small
from ..sources import manifest as man
from . import storage
from .ingest_run import run_ingest


class PanelStore:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def current(self) -> tuple[int, str] | None:
        """Number of the newest complete version and its high mark."""
        written = self._written()
        if not written:
            return None
        mark = self.spark.read.parquet(f"{written[max(written)]}/months").agg(F.max("mark")).first()[0]
        return max(written), mark

    def _written(self) -> dict[int, str]:
        return storage.versions(self.spark, f"{self.folder}/versions", "months/_SUCCESS")

    def table(self, name: str) -> DataFrame:
        written = self._written()
        if not written:
            raise ValueError("the panel store holds no version yet")
        return self.spark.read.parquet(f"{written[max(written)]}/{name}")

    def panel(self) -> DataFrame:
        return self.table("panel")


def month_fingerprints(files: DataFrame) -> DataFrame:
    """Per month key: a fingerprint of its csv, non-hidden files (path and size)."""
    m = man.trip_file_manifest(files).join(files.select("file_path", "size_bytes"), "file_path")
    return (m.where(F.col("is_csv") & ~F.col("hidden"))
            .groupBy("month")
            .agg(F.sha2(F.array_join(F.sort_array(F.collect_list(
                F.concat_ws("#", "file_path", F.col("size_bytes").cast("string")))), "\n"), 256).alias("fp")))


_MONTH_TABLES = {
    "partials": "station string, day date, departures bigint, arrivals bigint",
    "coords": "station string, axis string, value double, freq bigint",
}


def refresh_panel(files: DataFrame, trip_records: DataFrame, legacy_trip_records: DataFrame,
                  store: PanelStore, t1: dt.datetime) -> DataFrame:
    """Bring the store up to the files listed by ``t1``; returns the new panel."""
    spark = files.sparkSession
    listed = files.where(F.col("listed_at") <= F.lit(t1))
    live = month_fingerprints(listed)
    live_rows = {r.month: r.fp for r in live.collect()}  # one row per month key
    cur = store.current()
    old_rows: dict[str, str] = {}
    if cur is not None:
        old_rows = {r.month: r.fp for r in store.table("months").where("month is not null").collect()}
    changed = sorted(m for m, fp in live_rows.items() if old_rows.get(m) != fp)
    gone = sorted(m for m in old_rows if m not in live_rows)

    # Recount changed months (whole months), unless a previous run already wrote them.
    # A month with no kept trip leaves no table and is counted again.
    done = {k: storage.partition_values(spark, f"{store.folder}/{k}", "*/", "fp") for k in _MONTH_TABLES}
    todo = [m for m in changed if not all(live_rows[m] in d for d in done.values())]
    if todo:
        month_files = man.trip_file_manifest(listed).where(F.col("month").isin(*todo)).select("file_path")
        subset = join_small(listed, month_files, "file_path", "left_semi")
        # The range of file names reaches the scan, which skips the row groups of other months.
        names = F.col("source_file").between(*month_files.agg(F.min("file_path"), F.max("file_path")).first())
        stages = run_ingest(subset, trip_records.where(names), legacy_trip_records.where(names), checkpoint_clean=True)
        # One row per changed month, built from the driver's list: its size is known.
        fps = spark.createDataFrame([(m, live_rows[m]) for m in todo], "month string, fp string")
        parts = pnl.monthly_partial_counts(stages.clean).join(F.broadcast(fps), "month")
        coords = pnl.coordinate_counts(stages.clean, "month").join(F.broadcast(fps), "month")
        # One partitioned write per table; dynamic overwrite replaces only the
        # (month, fp) partitions written here, so a rerun rewrites them whole.
        # Range partitioning on the table's unique key keeps each month's rows
        # in few files without sending a whole month (or a busy station of a
        # month) to one task.
        order = {"partials": ["month", "station", "day"], "coords": ["month", "station", "axis", "value"]}
        for name, table in (("partials", parts), ("coords", coords)):
            (table.repartitionByRange(*order[name]).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic")
             .partitionBy("month", "fp").parquet(f"{store.folder}/{name}"))

    def month_tables(kind: str, months: dict[str, str]) -> DataFrame | None:
        wanted = storage.partition_values(spark, f"{store.folder}/{kind}", "*/", "fp") & set(months.values())
        if not wanted:
            return None
        # Only the folders of these fingerprints are read: fp is a partition column.
        schema = f"{_MONTH_TABLES[kind]}, month string, fp string"
        return spark.read.schema(schema).parquet(f"{store.folder}/{kind}").where(F.col("fp").isin(*wanted)).drop("month", "fp")

    live_parts = month_tables("partials", live_rows)
    live_coords = month_tables("coords", live_rows)
    touched_months = {m: live_rows[m] for m in changed}
    old_touched = {m: old_rows[m] for m in changed + gone if m in old_rows}

    if live_parts is None:
        raise ValueError("no usable trip file listed by the refresh time")
    counts_all = live_parts.groupBy("station", "day").agg(
        F.sum("departures").cast("bigint").alias("departures"), F.sum("arrivals").cast("bigint").alias("arrivals"))
    coords_all = pnl.station_coordinates_from_counts(live_coords) if live_coords is not None else \
        spark.createDataFrame([], "station string, lat double, lon double")

    if cur is None:
        panel = pnl.assemble_panel(counts_all, coords_all)
    else:
        old_panel = store.panel()
        key_frames = [t.select("station", "day") for t in
                      (month_tables("partials", touched_months), month_tables("partials", old_touched)) if t is not None]
        station_frames = [t.select("station") for t in
                          (month_tables("coords", touched_months), month_tables("coords", old_touched)) if t is not None]
        keys = key_frames[0] if key_frames else None
        for k in key_frames[1:]:
            keys = keys.unionByName(k)
        kept = old_panel.select("station", "day", "departures", "arrivals")
        if keys is not None:
            keys = keys.distinct()
            kept = kept.join(keys, ["station", "day"], "left_anti").unionByName(
                counts_all.join(keys, ["station", "day"], "left_semi"))
        stations = None
        for s in station_frames:
            stations = s if stations is None else stations.unionByName(s)
        old_coords = old_panel.select("station", "lat", "lon").distinct()
        if stations is not None:
            stations = stations.distinct()
            coords_new = old_coords.join(stations, "station", "left_anti").unionByName(
                coords_all.join(stations, "station", "left_semi"))
        else:
            coords_new = old_coords
        panel = pnl.assemble_panel(kept, coords_new.where(F.col("lat").isNotNull() | F.col("lon").isNotNull()))

    version = storage.new_version(f"{store.folder}/versions", 0 if cur is None else cur[0] + 1)
    storage.write_table(panel.orderBy("station", "day"), f"{version}/panel")
    rows = [(m, fp, t1.isoformat()) for m, fp in sorted(live_rows.items())]
    storage.write_table(spark.createDataFrame(rows, "month string, fp string, mark string"), f"{version}/months")
    return store.panel()
