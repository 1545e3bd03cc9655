"""From landed trip rows to clean trips.

harmonize -> de-duplicate flagged months -> parse times per batch -> clean.
Rows keep their lineage (``source_file``, ``line_no``) throughout, so every
stage can be audited row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ids import DECIMAL_NUMBER, canonical_station_id, is_missing, null_if_missing, strip_space
from ..functions.times import iso_timestamp, lenient_timestamp
from ..sources import manifest
from .joins import fits_broadcast, join_bounded

# Share of a batch's values that must fail the ISO parse before the whole
# batch column is re-parsed leniently.
FALLBACK_THRESHOLD = 0.3

HARMONIZED_COLUMNS = [
    "source_file", "line_no", "layout", "month", "ride_id", "start_time", "end_time",
    "start_station_id", "end_station_id", "start_lat", "start_lng", "end_lat", "end_lng", "bike_id",
]

# Lines of one file that a row's place has room for.
_LINE_BITS = 40

# Fields keying a trip without a ride id when its month must be de-duplicated.
LEGACY_TRIP_KEY = ("start_time", "end_time", "start_station_id", "end_station_id", "bike_id")


def _modern(trip_records: DataFrame) -> DataFrame:
    return trip_records.select(
        "source_file", "line_no", F.lit("modern").alias("layout"), "ride_id",
        F.col("started_at").alias("start_time"), F.col("ended_at").alias("end_time"),
        "start_station_id", "end_station_id", "start_lat", "start_lng", "end_lat", "end_lng",
        F.lit(None).cast("string").alias("bike_id"),
    )


def _legacy(legacy_trip_records: DataFrame) -> DataFrame:
    return legacy_trip_records.select(
        "source_file", "line_no", F.lit("legacy").alias("layout"),
        F.lit(None).cast("string").alias("ride_id"),
        F.col("starttime").alias("start_time"), F.col("stoptime").alias("end_time"),
        "start_station_id", "end_station_id",
        F.col("start_station_latitude").alias("start_lat"),
        F.col("start_station_longitude").alias("start_lng"),
        F.col("end_station_latitude").alias("end_lat"),
        F.col("end_station_longitude").alias("end_lng"),
        F.col("bikeid").alias("bike_id"),
    )


def harmonized_trips(trip_files: DataFrame, trip_records: DataFrame, legacy_trip_records: DataFrame,
                     usable: DataFrame | None = None, small_listing: bool | None = None) -> DataFrame:
    """Both layouts under canonical names, restricted to usable files.

    Values stay raw text.  Besides HARMONIZED_COLUMNS the result carries
    ``flagged``, ``batch`` and ``file_no`` from the file listing for the later
    stages; ``usable`` may carry ``manifest.usable_files`` already computed, and
    ``small_listing`` whether it passed the broadcast size check.
    """
    rows = _modern(trip_records).unionByName(_legacy(legacy_trip_records))
    if usable is None:
        usable = manifest.usable_files(trip_files)
    files = usable.withColumnRenamed("file_path", "source_file")
    small = fits_broadcast(files) if small_listing is None else small_listing
    return join_bounded(rows, files, "source_file", small).select(*HARMONIZED_COLUMNS, "flagged", "batch", "file_no")


def flagged_firsts(harmonized: DataFrame) -> DataFrame:
    """The surviving (first) copy of each trip in flagged months.

    A trip is known by its ride id, or by its own fields where it has none;
    missing values compare equal.  "First" is the smallest file number, then
    line, packed into one number: its minimum combines map-side in a hash
    aggregation, so a hot key never gathers its rows in one task, and the rows
    themselves are picked by it afterwards.
    """
    flagged = harmonized.where("flagged").withColumn("_place", F.shiftleft(F.col("file_no"), _LINE_BITS) + F.col("line_no"))
    has_ride = ~is_missing(F.col("ride_id"))
    fields = [F.when(~has_ride, null_if_missing(F.col(c))).alias(f"_k{i}") for i, c in enumerate(LEGACY_TRIP_KEY)]
    first = flagged.groupBy("month", F.when(has_ride, F.col("ride_id")).alias("_ride"), *fields).agg(F.min("_place").alias("_place"))
    return flagged.join(first.select("_place"), "_place", "left_semi").select(*harmonized.columns)


def deduplicated_trips(harmonized: DataFrame, firsts: DataFrame | None = None) -> DataFrame:
    """Drop repeated trips of flagged months, keeping the first copy in file order.

    Unflagged months pass through untouched (exact repeated lines included),
    so only flagged rows are shuffled.  ``firsts`` may carry an already
    computed (for example written) ``flagged_firsts`` result.
    """
    if firsts is None:
        firsts = flagged_firsts(harmonized)
    return harmonized.where(~F.col("flagged")).unionByName(firsts.select(*harmonized.columns))


def _batch_fallbacks(trips: DataFrame, threshold: float) -> DataFrame:
    """Per parse batch: value count, non-ISO counts and the fallback decision."""
    stats = trips.groupBy("batch").agg(
        F.count("*").alias("n_values"),
        F.count_if(iso_timestamp(F.col("start_time")).isNull()).alias("n_not_iso_start"),
        F.count_if(iso_timestamp(F.col("end_time")).isNull()).alias("n_not_iso_end"),
    )
    return stats.select(
        "*",
        (F.col("n_not_iso_start") > F.lit(threshold) * F.col("n_values")).alias("fallback_start"),
        (F.col("n_not_iso_end") > F.lit(threshold) * F.col("n_values")).alias("fallback_end"),
    )


def batch_decisions(deduplicated: DataFrame, threshold: float = FALLBACK_THRESHOLD) -> DataFrame:
    """Per parse batch: whether each time column falls back to the lenient parse."""
    return _batch_fallbacks(deduplicated, threshold).select("batch", "fallback_start", "fallback_end")


def parse_trip_times(deduplicated: DataFrame, threshold: float = FALLBACK_THRESHOLD,
                     small_listing: bool = True, decisions: DataFrame | None = None) -> DataFrame:
    """Add ``start_ts`` and ``end_ts`` (timestamp_ntz).

    Per batch and column, when more than ``threshold`` of the values are not
    ISO the column is parsed leniently (ISO or month-first); otherwise non-ISO
    values become null.  The decision is a small per-batch aggregate joined
    back by broadcast, so no trip row is shuffled for it; ``decisions`` may
    carry them precomputed (one row per batch).
    """
    if decisions is None:
        decisions = batch_decisions(deduplicated, threshold)
    joined = join_bounded(deduplicated, decisions, "batch", small_listing)

    def parsed(raw: str, fallback: str):
        return F.when(F.col(fallback), lenient_timestamp(F.col(raw))).otherwise(iso_timestamp(F.col(raw)))

    return joined.withColumns({
        "start_ts": parsed("start_time", "fallback_start"),
        "end_ts": parsed("end_time", "fallback_end"),
    }).drop("fallback_start", "fallback_end")


def time_parse_audit(deduplicated: DataFrame, threshold: float = FALLBACK_THRESHOLD,
                     small_listing: bool = True) -> DataFrame:
    """Per batch and time column: values, non-ISO values, fallback used, nulls left."""
    parsed = parse_trip_times(deduplicated, threshold, small_listing)
    per_batch = parsed.groupBy("batch").agg(
        F.count("*").alias("n_values"),
        F.count_if(iso_timestamp(F.col("start_time")).isNull()).alias("n_not_iso_start"),
        F.count_if(iso_timestamp(F.col("end_time")).isNull()).alias("n_not_iso_end"),
        F.count_if(F.col("start_ts").isNull()).alias("n_null_start"),
        F.count_if(F.col("end_ts").isNull()).alias("n_null_end"),
    )
    sides = []
    for name, suffix in (("start_time", "start"), ("end_time", "end")):
        sides.append(per_batch.select(
            "batch", F.lit(name).alias("column_name"), "n_values",
            F.col(f"n_not_iso_{suffix}").alias("n_not_iso"),
            (F.col(f"n_not_iso_{suffix}") > F.lit(threshold) * F.col("n_values")).alias("fallback"),
            F.col(f"n_null_{suffix}").alias("n_null"),
        ))
    return sides[0].unionByName(sides[1])


def _coordinate(raw: str):
    """Decimal text as a number; Spark's own cast would also take ``40.7f``, ``12D`` and ``Infinity``."""
    text = strip_space(F.col(raw))
    return F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))


def clean_trips(parsed: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Complete trips with canonical station ids, trip days and start coordinates.

    A trip needs both times and both station ids (a missing token counts as
    absent).  Round trips, multi-day trips and ends before starts stay.
    Coordinates are null as a pair when either is missing or not a number.
    Columns: source_file, line_no, month, start_station, end_station, start_ts,
    end_ts, start_day, end_day, lat, lon, and the parsed trips' columns ``also``.
    """
    complete = parsed.where(
        F.col("start_ts").isNotNull() & F.col("end_ts").isNotNull()
        & ~is_missing(F.col("start_station_id")) & ~is_missing(F.col("end_station_id"))
    )
    lat, lon = _coordinate("start_lat"), _coordinate("start_lng")
    both = lat.isNotNull() & lon.isNotNull()
    return complete.select(
        "source_file", "line_no", "month",
        canonical_station_id(F.col("start_station_id")).alias("start_station"),
        canonical_station_id(F.col("end_station_id")).alias("end_station"),
        "start_ts", "end_ts",
        F.to_date("start_ts").alias("start_day"),
        F.to_date("end_ts").alias("end_day"),
        F.when(both, lat).alias("lat"),
        F.when(both, lon).alias("lon"),
        *also,
    )


def canonical_station_ids(id_columns: list[DataFrame]) -> DataFrame:
    """Every distinct raw id spelling with its canonical id and appearance count.

    ``id_columns`` are single-column frames of raw ids (column ``raw_id``);
    missing values are skipped.  Counting combines map-side, so a hot station
    costs no more than any other.
    """
    ids = id_columns[0]
    for more in id_columns[1:]:
        ids = ids.unionByName(more)
    return (
        ids.where(~is_missing(F.col("raw_id")))
        .groupBy("raw_id").agg(F.count("*").alias("n_rows"))
        .select("raw_id", canonical_station_id(F.col("raw_id")).alias("canonical"), "n_rows")
    )


def trip_id_columns(trip_records: DataFrame, legacy_trip_records: DataFrame) -> list[DataFrame]:
    """Start and end id columns of both trip layouts, as ``raw_id`` frames."""
    return [t.select(F.col(c).alias("raw_id"))
            for t in (trip_records, legacy_trip_records)
            for c in ("start_station_id", "end_station_id")]


def ingest_report(trip_files: DataFrame, harmonized: DataFrame, deduplicated: DataFrame,
                  clean: DataFrame, firsts: DataFrame | None = None) -> DataFrame:
    """Per month: files found, rejected, rows read, rows after de-duplication, kept trips.

    One extra row with null month and flag sums each count.  Given the
    flagged months' first copies (``firsts``), rows after de-duplication are
    counted as unflagged rows plus first copies, so the raw rows are scanned
    once for both counts.
    """
    months = manifest.overlapping_months(trip_files).select("month", "flagged", "n_files")
    rejected = manifest.rejected_files(trip_files).groupBy("month").agg(F.count("*").alias("n_rejected"))
    kept = clean.groupBy("month").agg(F.count("*").alias("kept_trips"))
    if firsts is None:
        raw = harmonized.groupBy("month").agg(F.count("*").alias("raw_rows"))
        dedup = deduplicated.groupBy("month").agg(F.count("*").alias("dedup_rows"))
        parts = (rejected, raw, dedup, kept)
    else:
        raw = harmonized.groupBy("month").agg(F.count("*").alias("raw_rows"),
                                              F.count_if(~F.col("flagged")).alias("_unflagged"))
        first_rows = firsts.groupBy("month").agg(F.count("*").alias("_firsts"))
        dedup = raw.join(first_rows, "month", "left").select(
            "month", "raw_rows",
            (F.col("_unflagged") + F.coalesce(F.col("_firsts"), F.lit(0))).alias("dedup_rows"))
        parts = (rejected, dedup, kept)
    per_month = months
    for part in parts:
        per_month = per_month.join(part, "month", "left")
    counts = ["n_files", "n_rejected", "raw_rows", "dedup_rows", "kept_trips"]
    per_month = per_month.select("month", "flagged", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])
    total = per_month.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in counts]).select(
        F.lit(None).cast("string").alias("month"), F.lit(None).cast("boolean").alias("flagged"), *counts)
    return per_month.unionByName(total)
