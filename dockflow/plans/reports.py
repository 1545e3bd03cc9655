"""Whole-analysis jobs that write their tables and return one summary row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import archive as arc
from ..operators import conjugate as conj
from ..operators import draws as drw
from ..operators import ingest as ing
from ..operators import panel as pnl
from ..operators.ranking import ranked
from ..session import materialize, storage_root
from ..sources import manifest as man
from .ingest_run import require_usable, run_ingest
from . import storage


def relocation_report(archive: DataFrame, folder: str, year: int = 2023, min_days: int = 30,
                      n_draws: int = drw.N_DRAWS, seed: int = drw.SEED, k: int = 5) -> DataFrame:
    """The conjugate analysis of an exported panel, end to end.

    Writes under ``folder``: station_flow_summary, top_sinks, top_sources,
    net_flow_map, rate_density, predictive_check, imbalance_concentration and
    spread_sample.  Returns merged_ids, frame size, relocation volume and the
    two extreme stations.
    """
    spark = archive.sparkSession
    base = folder.rstrip("/")
    repaired = arc.repaired_archive_panel(archive)
    storage_root(spark)
    frame = arc.archive_analysis_frame(repaired, year, min_days).checkpoint(eager=True)
    stats = conj.station_statistics(frame)
    post = conj.rate_posterior(stats)
    net = conj.net_flow_mean(post)
    storage.write_table(drw.station_flow_summary(stats, net, drw.draw_summaries(post, n_draws, seed)),
                        f"{base}/station_flow_summary")
    summary = spark.read.parquet(f"{base}/station_flow_summary")
    storage.write_table(conj.top_sinks(summary, k), f"{base}/top_sinks")
    storage.write_table(conj.top_sources(summary, k), f"{base}/top_sources")
    storage.write_table(conj.net_flow_map(summary), f"{base}/net_flow_map")
    storage.write_table(conj.imbalance_concentration(summary), f"{base}/imbalance_concentration")
    storage.write_table(conj.spread_sample(summary), f"{base}/spread_sample")
    extremes = {r.which: r.station for r in conj.extreme_stations(summary).collect()}
    if extremes:
        post_x = post.where(F.col("station").isin(*extremes.values()))
        storage.write_table(drw.rate_density(post_x, drw.draw_summaries(post_x, n_draws, seed), [extremes["sink"]]),
                            f"{base}/rate_density")
        storage.write_table(drw.predictive_check(post_x, frame, list(extremes.values()), n_draws, seed),
                            f"{base}/predictive_check")
    volume = conj.relocation_volume(summary)
    sizes = frame.agg(F.count_distinct("station").alias("n_stations"), F.count("*").alias("n_rows"))
    row_m = arc.merged_id_count(archive).first()
    row_s = sizes.first()
    row_v = volume.first()
    schema = ("merged_ids bigint, n_stations bigint, n_rows bigint, bikes_per_day double, abs_total double, "
              "top_sink string, top_source string")
    return spark.createDataFrame([(row_m["merged_ids"], row_s["n_stations"], row_s["n_rows"],
                                   row_v["bikes_per_day"], row_v["abs_total"],
                                   extremes.get("sink"), extremes.get("source"))], schema)


def build_panel(files: DataFrame, trip_records: DataFrame, legacy_trip_records: DataFrame,
                folder: str) -> DataFrame:
    """Build the station-day panel from raw trips and write its tables.

    Clean trips are written once and every output is derived from that
    table: panel (ordered by station, day), station coordinates, monthly
    partial counts, the per-month ingest report and the rejected files.
    Returns the written panel.
    """
    spark = files.sparkSession
    base = folder.rstrip("/")
    stages = run_ingest(files, trip_records, legacy_trip_records)
    require_usable(stages.files, stages.n_usable)
    h, d = stages.harmonized, stages.deduplicated
    storage.write_table(stages.clean, f"{base}/clean_trips")
    clean = spark.read.parquet(f"{base}/clean_trips")
    # One aggregation over the clean trips gives both the monthly partial
    # counts and the coordinate value counts.
    agg = materialize(pnl.panel_aggregates(clean, "month"), "panel_aggregates")
    value_counts = agg.where(F.col("kind") == 1).select("station", "axis", "value", "freq")
    storage.write_table(pnl.station_coordinates_from_counts(value_counts), f"{base}/stations")
    coords = spark.read.parquet(f"{base}/stations")
    storage.write_table(agg.where(F.col("kind") == 0).select("month", "station", "day", "departures", "arrivals"),
                        f"{base}/monthly_partial_counts")
    partials = spark.read.parquet(f"{base}/monthly_partial_counts")
    counts = partials.groupBy("station", "day").agg(F.sum("departures").cast("bigint").alias("departures"),
                                                   F.sum("arrivals").cast("bigint").alias("arrivals"))
    storage.write_table(pnl.assemble_panel(counts, coords).orderBy("station", "day"), f"{base}/panel")
    report = ing.ingest_report(stages.files, h, d, clean, stages.firsts)
    storage.write_table(report, f"{base}/ingest_report")
    storage.write_table(man.rejected_files(files), f"{base}/rejected_files")
    return spark.read.parquet(f"{base}/panel")


def trip_relocation_report(files: DataFrame, trip_records: DataFrame, legacy_trip_records: DataFrame,
                           folder: str, year: int = 2023, min_days: int = 30) -> DataFrame:
    """Raw trips -> panel -> station roles -> daily relocation volume, with tables written."""
    spark = files.sparkSession
    base = folder.rstrip("/")
    panel = build_panel(files, trip_records, legacy_trip_records, base)
    stats = conj.station_statistics(pnl.analysis_frame(panel, year, min_days))
    net = ((F.col("s_arr") - F.col("s_dep")) / (F.lit(conj.PRIOR_RATE) + F.col("n_days"))).alias("net_mean")
    roles = stats.select("station", "n_days", "s_arr", "s_dep", net).withColumn("role", conj.role("net_mean"))
    storage.write_table(roles, f"{base}/station_roles")
    roles = spark.read.parquet(f"{base}/station_roles")
    totals = panel.agg(F.coalesce(F.sum("departures"), F.lit(0)).cast("bigint").alias("total_departures"),
                       F.coalesce(F.sum("arrivals"), F.lit(0)).cast("bigint").alias("total_arrivals"))
    summary = roles.agg(
        F.count("*").alias("n_stations"),
        F.count_if(F.col("role") == "sink").alias("n_sinks"),
        F.count_if(F.col("role") == "source").alias("n_sources"),
        F.coalesce(F.sum(F.greatest(F.col("net_mean"), F.lit(0.0))), F.lit(0.0)).alias("bikes_per_day"),
        F.coalesce(F.sum(F.abs("net_mean")), F.lit(0.0)).alias("abs_total"),
    )
    t = totals.first()
    return summary.select("*", F.lit(t["total_departures"]).cast("bigint").alias("total_departures"),
                          F.lit(t["total_arrivals"]).cast("bigint").alias("total_arrivals"))


def panel_csv_export(panel: DataFrame, coordinates: DataFrame, folder: str) -> DataFrame:
    """Write the panel as one headed CSV in station, day order (and the station table).

    The panel has one row per station and day, so its size follows the
    calendar and the station count, not the trip volume; one writer task is
    what a single file needs.  Returns the rows with their 1-based ``ord``.
    """
    spark = panel.sparkSession
    base = folder.rstrip("/")
    cols = ["station", "day", "departures", "arrivals", "is_weekend", "lat", "lon"]
    (panel.select(*cols).repartition(1).sortWithinPartitions("station", "day")
     .write.mode("overwrite").option("header", True).option("dateFormat", "yyyy-MM-dd")
     .option("nullValue", "").option("emptyValue", "").csv(f"{base}/panel_csv"))
    located = coordinates.where(F.col("lat").isNotNull() | F.col("lon").isNotNull())
    if located.limit(1).count() > 0:
        (coordinates.repartition(1).sortWithinPartitions("station").write.mode("overwrite")
         .option("header", True).csv(f"{base}/stations_csv"))
    return ranked(panel.select(*cols), [F.col("station"), F.col("day")], name="ord", start=1) \
        .select(F.col("ord").cast("bigint"), *cols)


def read_panel_csv(spark, path: str) -> DataFrame:
    """Read an exported panel CSV with station as text and typed columns; every row has a station, if a blank one."""
    schema = "station string, day date, departures bigint, arrivals bigint, is_weekend int, lat double, lon double"
    rows = spark.read.option("header", True).option("dateFormat", "yyyy-MM-dd").schema(schema).csv(path)
    return rows.fillna({"station": ""})


def panel_reconciliation(archive_merged: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Station-day comparison of the exported panel with a rebuild, over their common span."""
    a = archive_merged.select("station", "day", F.col("departures").alias("archive_departures"),
                              F.col("arrivals").alias("archive_arrivals"))
    r = rebuilt.select("station", "day", F.col("departures").alias("rebuilt_departures"),
                       F.col("arrivals").alias("rebuilt_arrivals"))
    a_lo, a_hi = a.agg(F.min("day"), F.max("day")).first()
    r_lo, r_hi = r.agg(F.min("day"), F.max("day")).first()
    lo = F.greatest(F.lit(a_lo), F.lit(r_lo))
    hi = F.least(F.lit(a_hi), F.lit(r_hi))
    j = a.where(F.col("day").between(lo, hi)).join(r.where(F.col("day").between(lo, hi)), ["station", "day"], "full")
    status = (F.when(F.col("rebuilt_departures").isNull(), F.lit("archive_only"))
              .when(F.col("archive_departures").isNull(), F.lit("rebuilt_only"))
              .when((F.col("archive_departures") == F.col("rebuilt_departures"))
                    & (F.col("archive_arrivals") == F.col("rebuilt_arrivals")), F.lit("match"))
              .otherwise(F.lit("differs")))
    return j.select("station", "day", "archive_departures", "archive_arrivals",
                    "rebuilt_departures", "rebuilt_arrivals", status.alias("status"))
