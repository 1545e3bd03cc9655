"""Station-day departure and arrival counts kept current from a stream of trip rows.

Each trip counts once, through its complete row with the smallest
(source_file, line_no), whatever order rows arrive in.  Spark's streaming
aggregation keeps that row for every trip in the checkpointed state store.
Each micro-batch adds the trips whose row is new to the counts table.  Where a
row replaces one of an earlier batch, the old one is looked up in the state as
that batch left it, and taken back.  A batch id already committed is skipped,
so a restart replays nothing twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions.ids import canonical_station_id, null_if_missing
from ..functions.times import lenient_timestamp
from ..operators.joins import join_small
from ..plans import storage
from ..session import discard, materialize

COUNT_COLUMNS = ["station", "day", "departures", "arrivals"]
_COUNTED = ["start_station", "start_day", "end_station", "end_day"]


def complete_rides(rows: DataFrame, usable_files: DataFrame) -> DataFrame:
    """Complete rows of usable files, each parsed on its own, with canonical ids and days."""
    usable = usable_files.select(F.col("file_path").alias("source_file"))
    day = lambda c: F.to_date(lenient_timestamp(F.col(c)))
    station = lambda c: canonical_station_id(null_if_missing(F.col(c)))
    counted = [station("start_station_id"), day("started_at"), station("end_station_id"), day("ended_at")]
    # Fields made by a generator are filtered as they are; those of a plain select would be parsed once more for the filter.
    parsed = F.inline(F.array(F.struct(*(c.alias(name) for c, name in zip(counted, _COUNTED, strict=True)))))
    return join_small(rows, usable, "source_file", "left_semi").select("ride_id", "source_file", "line_no", parsed).dropna(subset=_COUNTED)


def station_day_counts_batch(complete: DataFrame) -> DataFrame:
    """The same counts computed in one batch: the first complete row per ride, counted."""
    first = complete.groupBy("ride_id").agg(
        F.min(F.struct("source_file", "line_no", "start_station", "start_day", "end_station", "end_day")).alias("f"))
    events = F.explode(F.array(
        F.struct(F.col("f.start_station").alias("station"), F.col("f.start_day").alias("day"),
                 F.lit(1).alias("dep"), F.lit(0).alias("arr")),
        F.struct(F.col("f.end_station").alias("station"), F.col("f.end_day").alias("day"),
                 F.lit(0).alias("dep"), F.lit(1).alias("arr"))))
    return (first.select(events.alias("e")).select("e.*").groupBy("station", "day")
            .agg(F.sum("dep").cast("bigint").alias("departures"), F.sum("arr").cast("bigint").alias("arrivals")))


def first_rows(complete: DataFrame) -> DataFrame:
    """The ``row`` by which each ``trip`` counts, whenever it is found or replaced.

    ``late`` tells that the trip counted by another row before.  The time of a
    micro-batch tells its rows from earlier ones; copies of a row keep the first.
    """
    now = F.unix_millis(F.current_timestamp())
    row = F.struct("source_file", "line_no", "arrived", *_COUNTED)
    return complete.withColumn("arrived", now).groupBy("trip").agg(F.min(row).alias("row"), F.min("arrived").alias("since")) \
        .withColumn("now", now).where("row.arrived = now").select("trip", "row", (F.col("since") < F.col("now")).alias("late"))


def _changes(row: str, sign: int) -> Column:
    """What adding (1) or taking back (-1) a trip's row changes, one row for each station and day."""
    change = lambda side, departures, arrivals: F.struct(F.col(f"{row}.{side}_station").alias("station"), F.col(f"{row}.{side}_day").alias("day"),
                                                         F.lit(departures).cast("long").alias("departures"), F.lit(arrivals).cast("long").alias("arrivals"))
    return F.inline(F.array(change("start", sign, 0), change("end", 0, sign)))


# So many micro-batches of changes are kept apart before they are summed into one table.
CHANGES_KEPT = 20


class CountsTable:
    """A station-day counts table under ``folder``.

    Each micro-batch adds only its changes.  Every ``CHANGES_KEPT`` batches the
    counts are written in full, and readers add the later changes to them.
    """

    def __init__(self, spark: SparkSession, folder: str, checkpoint: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.checkpoint = checkpoint
        self.changes = f"{self.folder}/changes"

    def latest(self) -> int | None:
        """The last micro-batch whose changes were written in full."""
        return max(storage.versions(self.spark, self.changes), default=None)

    def read(self) -> DataFrame:
        full, changes = storage.versions(self.spark, self.folder), storage.versions(self.spark, self.changes)
        start = max(full, default=-1)
        paths = [full[start]] if full else []
        paths += [path for batch, path in changes.items() if batch > start]
        if not paths:
            return self.spark.createDataFrame([], "station string, day date, departures bigint, arrivals bigint")
        return (self.spark.read.parquet(*paths).groupBy("station", "day")
                .agg(F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"))
                .where((F.col("departures") != 0) | (F.col("arrivals") != 0)))

    def merge(self, rows: DataFrame, batch_id: int) -> None:
        """Count one micro-batch of ``first_rows``; a batch id at or below the committed one is skipped."""
        latest = self.latest()
        if latest is not None and batch_id <= latest:
            return
        # One pass over the batch, as each pass would update the state again; only late trips keep their name.
        late = F.when(F.col("late"), F.struct("trip")).alias("late")
        counts = [F.sum(c).alias(c) for c in ("departures", "arrivals")]
        added = materialize(rows.select(late, _changes("row", 1)).groupBy("late", "station", "day").agg(*counts), "trip-changes")
        changes = added.drop("late")
        replaced = added.where("late is not null").select("late.trip").distinct()
        if not replaced.isEmpty():
            changes = changes.unionByName(self._state(batch_id - 1).join(replaced, F.col("known").eqNullSafe(F.col("trip"))).select(_changes("row", -1)))
        storage.write_table(changes.groupBy("station", "day").agg(*counts), storage.new_version(self.changes, batch_id))
        discard(added)
        if batch_id % CHANGES_KEPT == CHANGES_KEPT - 1:
            storage.write_table(self.read(), storage.new_version(self.folder, batch_id))

    def _state(self, batch_id: int) -> DataFrame:
        """The row by which each ``known`` trip counted after a micro-batch."""
        state = self.spark.read.format("statestore").option("batchId", batch_id).load(self.checkpoint)
        # The state names its values by their functions, which are alike.
        value = T.StructType().add("row", state.schema["value"].dataType[0].dataType).add("since", "long")
        return state.select(F.col("key.trip").alias("known"), F.col("value").cast(value)["row"].alias("row"))


def trip_stream(spark: SparkSession, folder: str, schema, max_files_per_trigger: int | None = None, file_glob: str | None = None) -> DataFrame:
    """Parquet trip rows as they land in ``folder``; ``file_glob`` restricts which file names are read."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(folder)


def keep_counts(trips: DataFrame, folder: str, available_now: bool = True) -> tuple[StreamingQuery, CountsTable]:
    """Start counting a stream of complete rows with a ``trip`` key into the table under ``folder``, which also holds the stream's checkpoint.

    With ``available_now`` the query processes what is there and stops;
    otherwise it runs every minute.
    """
    use_disk_state(trips.sparkSession)
    table = CountsTable(trips.sparkSession, f"{folder.rstrip('/')}/counts", f"{folder.rstrip('/')}/checkpoint")
    writer = first_rows(trips).writeStream.outputMode("update").option("checkpointLocation", table.checkpoint).foreachBatch(table.merge)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(), table


# Each batch saves what it changed, not whole database files, and no row is looked up once more only to count the rows kept.
_DISK_STATE = {
    "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "rocksdb.changelogCheckpointing.enabled": "true",
    "rocksdb.trackTotalNumberOfRows": "false",
}


def use_disk_state(spark: SparkSession) -> None:
    """Keep the state of streams on local disk, backed by the checkpoint, unless the session says otherwise."""
    for name, value in _DISK_STATE.items():
        key = f"spark.sql.streaming.stateStore.{name}"
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def start_station_day_counts(spark: SparkSession, trip_rows_dir: str, schema, usable_files: DataFrame,
                             folder: str, available_now: bool = True, max_files_per_trigger: int | None = None,
                             file_glob: str | None = None) -> tuple[StreamingQuery, CountsTable]:
    """Start the stream over Parquet trip rows landing in ``trip_rows_dir``; see ``trip_stream`` and ``keep_counts``."""
    rows = trip_stream(spark, trip_rows_dir, schema, max_files_per_trigger, file_glob)
    return keep_counts(complete_rides(rows, usable_files).withColumnRenamed("ride_id", "trip"), folder, available_now)
