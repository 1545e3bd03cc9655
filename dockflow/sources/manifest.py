"""The file listing: month keys, split parts, rejected files and flagged months.

A month is exported as one full file ``YYYYMM-tripdata.csv``, as numbered
split files ``..._1.csv``, ``..._2.csv``, or as both after a repeated download.
Only months holding both are de-duplicated; every other month's files are
disjoint and are counted as they are.  All of this is decided on the listing,
which is small (one row per file), so no trip row is touched here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Header names (after normalisation) that supply each required field.
REQUIRED_HEADERS = {
    "start_time": ("started_at", "starttime", "start_time"),
    "end_time": ("ended_at", "stoptime", "end_time", "stop_time"),
    "start_station_id": ("start_station_id",),
    "end_station_id": ("end_station_id",),
}


def file_name(path: Column) -> Column:
    """Text after the last ``/``."""
    return F.substring_index(path, "/", -1)


def month_key(name: Column) -> Column:
    """First run of six ASCII digits in the file name, else the name itself."""
    return F.coalesce(F.nullif(F.regexp_extract(name, "([0-9]{6})", 1), F.lit("")), name)


def is_part(name: Column) -> Column:
    """The name without its last extension ends in ``_`` and digits."""
    stem = F.regexp_replace(name, r"[.][^.]*$", "")
    return stem.rlike("_[0-9]+$")


def normalized_header(header: Column) -> Column:
    """Header fields trimmed, unquoted, lower-cased, blanks replaced by ``_``."""
    return F.transform(
        F.split(header, ","),
        lambda f: F.replace(
            F.lower(F.regexp_replace(F.regexp_replace(f, r"(?U)^\s+|\s+$", ""), '^"+|"+$', "")),
            F.lit(" "), F.lit("_"),
        ),
    )


def rejected_files(trip_files: DataFrame) -> DataFrame:
    """CSV files whose header lacks a time or station column, with the missing names.

    Columns: file_path, month, missing (absent required names joined by ``,``).
    """
    name = file_name(F.col("file_path"))
    fields = normalized_header(F.col("header"))
    absent = [
        F.when(
            F.col("header").isNull() | ~F.arrays_overlap(fields, F.array(*[F.lit(n) for n in names])),
            F.lit(field),
        )
        for field, names in REQUIRED_HEADERS.items()
    ]
    return (
        trip_files
        .where(name.endswith(".csv") & ~name.startswith("."))
        .select("file_path", month_key(name).alias("month"),
                F.array_join(F.array_compact(F.array(*absent)), ",").alias("missing"))
        .where(F.col("missing") != "")
    )


def trip_file_manifest(trip_files: DataFrame) -> DataFrame:
    """Every listed file with its month key, part flag and whether it is read.

    Columns: file_path, file_name, month, is_part, is_csv, hidden, usable.
    """
    rejected = rejected_files(trip_files).select("file_path", F.lit(True).alias("rejected"))
    named = trip_files.select("file_path", file_name(F.col("file_path")).alias("file_name"))
    is_csv = F.col("file_name").endswith(".csv")
    hidden = F.col("file_name").startswith(".")
    return (
        named.join(rejected, "file_path", "left")
        .select(
            "file_path", "file_name",
            month_key(F.col("file_name")).alias("month"),
            is_part(F.col("file_name")).alias("is_part"),
            is_csv.alias("is_csv"),
            hidden.alias("hidden"),
            (is_csv & ~hidden & F.col("rejected").isNull()).alias("usable"),
        )
    )


def overlapping_months(trip_files: DataFrame) -> DataFrame:
    """Months holding both a full-month file and numbered parts.

    Counts every csv, non-hidden file, rejected ones included.
    Columns: month, n_files, has_full, has_parts, flagged.
    """
    m = trip_file_manifest(trip_files).where(F.col("is_csv") & ~F.col("hidden"))
    return (
        m.groupBy("month")
        .agg(F.count("*").alias("n_files"),
             F.bool_or(~F.col("is_part")).alias("has_full"),
             F.bool_or(F.col("is_part")).alias("has_parts"))
        .withColumn("flagged", F.col("has_full") & F.col("has_parts"))
    )


def usable_files(trip_files: DataFrame) -> DataFrame:
    """Files the build reads, with their month, month flag and parse batch.

    The batch is the file itself in an unflagged month and the whole month in
    a flagged one, because a flagged month's rows are pooled to de-duplicate.
    ``file_no`` numbers the files by path (one row per file, so one task can).
    Columns: file_path, month, flagged, batch, file_no.
    """
    flags = overlapping_months(trip_files).select("month", "flagged")
    return (
        trip_file_manifest(trip_files)
        .where("usable")
        .join(flags, "month", "left")
        .select("file_path", "month", F.coalesce("flagged", F.lit(False)).alias("flagged"))
        .withColumn("batch", F.when(F.col("flagged"), F.col("month")).otherwise(F.col("file_path")))
        .withColumn("file_no", F.row_number().over(Window.orderBy("file_path")).cast("bigint"))
    )
