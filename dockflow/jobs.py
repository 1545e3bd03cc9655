"""Ready-to-run jobs over a folder of landed tables, one per published table.

Each job takes ``(spark, folder)``, reads the landed Parquet tables it needs
from ``folder`` and returns a DataFrame with default parameters.  The
operator modules hold the logic; these functions only wire them together.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession

from .operators import archive as arc
from .operators import conjugate as conj
from .operators import draws as drw
from .operators import ingest as ing
from .operators import panel as pnl
from .plans.ingest_run import TripStages, require_usable, run_ingest
from .sources import manifest as man
from .sources import tables as tbl


# ---------------------------------------------------------------- trips -> panel

def trip_stages(spark: SparkSession, folder: str, checkpoint_clean: bool = False) -> TripStages:
    """The ingest run over one folder (see ``plans.ingest_run``)."""
    return run_ingest(tbl.trip_files(spark, folder), tbl.trip_records(spark, folder),
                      tbl.legacy_trip_records(spark, folder), checkpoint_clean)


def trip_file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return man.trip_file_manifest(tbl.trip_files(spark, folder))


def rejected_files(spark: SparkSession, folder: str) -> DataFrame:
    return man.rejected_files(tbl.trip_files(spark, folder))


def overlapping_months(spark: SparkSession, folder: str) -> DataFrame:
    return man.overlapping_months(tbl.trip_files(spark, folder))


def harmonized_trips(spark: SparkSession, folder: str) -> DataFrame:
    return ing.harmonized_trips(tbl.trip_files(spark, folder), tbl.trip_records(spark, folder),
                                tbl.legacy_trip_records(spark, folder)).select(*ing.HARMONIZED_COLUMNS)


def deduplicated_trips(spark: SparkSession, folder: str) -> DataFrame:
    return trip_stages(spark, folder).deduplicated.select("source_file", "line_no", "month", "ride_id")


def parse_trip_times(spark: SparkSession, folder: str) -> DataFrame:
    return trip_stages(spark, folder).parsed.select("source_file", "line_no", "start_ts", "end_ts")


def time_parse_audit(spark: SparkSession, folder: str) -> DataFrame:
    s = trip_stages(spark, folder)
    return ing.time_parse_audit(s.deduplicated, small_listing=s.small_listing)


def clean_trips(spark: SparkSession, folder: str) -> DataFrame:
    return trip_stages(spark, folder).clean.drop("month")


def canonical_station_ids(spark: SparkSession, folder: str) -> DataFrame:
    cols = ing.trip_id_columns(tbl.trip_records(spark, folder), tbl.legacy_trip_records(spark, folder))
    cols.append(tbl.daily_counts_archive(spark, folder).select(tbl_col("station", "raw_id")))
    return ing.canonical_station_ids(cols)


def tbl_col(name: str, alias: str):
    from pyspark.sql import functions as F
    return F.col(name).alias(alias)


def ingest_report(spark: SparkSession, folder: str) -> DataFrame:
    s = trip_stages(spark, folder, checkpoint_clean=True)
    return ing.ingest_report(s.files, s.harmonized, s.deduplicated, s.clean, s.firsts)


def monthly_partial_counts(spark: SparkSession, folder: str) -> DataFrame:
    return pnl.monthly_partial_counts(trip_stages(spark, folder).clean)


def station_day_panel(spark: SparkSession, folder: str) -> DataFrame:
    """The whole build: writes the panel, stations, reports and rejected files, and returns the panel."""
    from .plans.reports import build_panel
    from .session import job_folder
    return build_panel(tbl.trip_files(spark, folder), tbl.trip_records(spark, folder),
                       tbl.legacy_trip_records(spark, folder), job_folder(spark, "station_day_panel"))


def _panel(spark: SparkSession, folder: str) -> DataFrame:
    """The same panel for jobs that only read it."""
    s = trip_stages(spark, folder)
    require_usable(s.files, s.n_usable)
    return pnl.station_day_panel(s.clean)


def station_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    return pnl.station_coordinates(trip_stages(spark, folder).clean)


def panel_summary(spark: SparkSession, folder: str) -> DataFrame:
    return pnl.panel_summary(_panel(spark, folder))


def analysis_frame(spark: SparkSession, folder: str) -> DataFrame:
    return pnl.analysis_frame(_panel(spark, folder))


def frame_summary(spark: SparkSession, folder: str) -> DataFrame:
    return pnl.frame_summary(analysis_frame(spark, folder))


def trip_station_roles(spark: SparkSession, folder: str) -> DataFrame:
    from pyspark.sql import functions as F
    stats = conj.station_statistics(analysis_frame(spark, folder))
    net = ((F.col("s_arr") - F.col("s_dep")) / (F.lit(conj.PRIOR_RATE) + F.col("n_days"))).alias("net_mean")
    return stats.select("station", "n_days", "s_arr", "s_dep", net).withColumn("role", conj.role("net_mean"))


# ---------------------------------------------------------- exported panel analysis

def repaired_archive_panel(spark: SparkSession, folder: str) -> DataFrame:
    return arc.repaired_archive_panel(tbl.daily_counts_archive(spark, folder))


def archive_analysis_frame(spark: SparkSession, folder: str) -> DataFrame:
    return arc.archive_analysis_frame(repaired_archive_panel(spark, folder))


def split_id_audit(spark: SparkSession, folder: str) -> DataFrame:
    return arc.split_id_audit(repaired_archive_panel(spark, folder))


def merged_archive_panel(spark: SparkSession, folder: str) -> DataFrame:
    return arc.merged_archive_panel(repaired_archive_panel(spark, folder))


def daily_net_flow(spark: SparkSession, folder: str) -> DataFrame:
    return arc.daily_net_flow(archive_analysis_frame(spark, folder))


def station_traffic(spark: SparkSession, folder: str) -> DataFrame:
    return arc.station_traffic(archive_analysis_frame(spark, folder))


def busiest_stations(spark: SparkSession, folder: str) -> DataFrame:
    return arc.busiest_stations(archive_analysis_frame(spark, folder))


def station_statistics(spark: SparkSession, folder: str) -> DataFrame:
    return conj.station_statistics(archive_analysis_frame(spark, folder))


def rate_posterior(spark: SparkSession, folder: str) -> DataFrame:
    return conj.rate_posterior(station_statistics(spark, folder))


def net_flow_mean(spark: SparkSession, folder: str) -> DataFrame:
    return conj.net_flow_mean(rate_posterior(spark, folder))


def classify_stations(spark: SparkSession, folder: str) -> DataFrame:
    return conj.classify_stations(net_flow_mean(spark, folder))


def relocation_volume(spark: SparkSession, folder: str) -> DataFrame:
    return conj.relocation_volume(net_flow_mean(spark, folder))


def extreme_stations(spark: SparkSession, folder: str) -> DataFrame:
    return conj.extreme_stations(net_flow_mean(spark, folder))


def imbalance_concentration(spark: SparkSession, folder: str) -> DataFrame:
    return conj.imbalance_concentration(net_flow_mean(spark, folder))


def net_mean_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return conj.net_mean_histogram(net_flow_mean(spark, folder))


def draw_summaries(spark: SparkSession, folder: str) -> DataFrame:
    return drw.draw_summaries(rate_posterior(spark, folder))


def station_flow_summary(spark: SparkSession, folder: str) -> DataFrame:
    stats = station_statistics(spark, folder)
    post = conj.rate_posterior(stats)
    return drw.station_flow_summary(stats, conj.net_flow_mean(post), drw.draw_summaries(post))


def _summary_of(stats: DataFrame, chosen: DataFrame) -> DataFrame:
    """The flow summary of a few stations, so that nothing is drawn for the others."""
    stats = stats.join(chosen.select("station"), "station", "left_semi")
    post = conj.rate_posterior(stats)
    return drw.station_flow_summary(stats, conj.net_flow_mean(post), drw.draw_summaries(post))


def top_sinks(spark: SparkSession, folder: str) -> DataFrame:
    stats = station_statistics(spark, folder)
    return conj.top_sinks(_summary_of(stats, conj.top_of(conj.net_flow_mean(conj.rate_posterior(stats)), "sink")))


def top_sources(spark: SparkSession, folder: str) -> DataFrame:
    stats = station_statistics(spark, folder)
    return conj.top_sources(_summary_of(stats, conj.top_of(conj.net_flow_mean(conj.rate_posterior(stats)), "source")))


def spread_sample(spark: SparkSession, folder: str) -> DataFrame:
    stats = station_statistics(spark, folder)
    chosen = conj.spread_stations(conj.net_flow_mean(conj.rate_posterior(stats)))
    return chosen.join(_summary_of(stats, chosen), "station").select("i", "station", "net_mean", "net_lo", "net_hi", "obs_net_mean")


def net_flow_map(spark: SparkSession, folder: str) -> DataFrame:
    stats = station_statistics(spark, folder)
    return conj.net_flow_map(stats.join(conj.net_flow_mean(conj.rate_posterior(stats)), "station"))


def rate_draws(spark: SparkSession, folder: str) -> DataFrame:
    return drw.rate_draws(rate_posterior(spark, folder))


def rate_interval(spark: SparkSession, folder: str) -> DataFrame:
    post = rate_posterior(spark, folder)
    return drw.rate_interval(post, drw.draw_summaries(post))


def predictive_interval(spark: SparkSession, folder: str) -> DataFrame:
    post = rate_posterior(spark, folder)
    return drw.predictive_interval(post, conj.net_flow_mean(post), drw.draw_summaries(post))


def _extremes(net: DataFrame, which: tuple[str, ...]) -> list[str]:
    """Ids of the extreme stations (at most two short strings reach the driver)."""
    rows = conj.extreme_stations(net).collect()
    return [r.station for r in rows if r.which in which]


def rate_density(spark: SparkSession, folder: str) -> DataFrame:
    post = rate_posterior(spark, folder)
    chosen = _extremes(conj.net_flow_mean(post), ("sink",))
    return drw.rate_density(post, drw.draw_summaries(post.where(post.station.isin(*chosen))), chosen)


def predictive_check(spark: SparkSession, folder: str) -> DataFrame:
    frame = archive_analysis_frame(spark, folder)
    post = conj.rate_posterior(conj.station_statistics(frame))
    chosen = _extremes(conj.net_flow_mean(post), ("source", "sink"))
    return drw.predictive_check(post, frame, chosen)


# ------------------------------------------------------------- hierarchical model

def model_frame(spark: SparkSession, folder: str) -> DataFrame:
    from .operators import hierarchical as hi
    return hi.model_frame(archive_analysis_frame(spark, folder))


def model_log_density(spark: SparkSession, folder: str) -> DataFrame:
    from .operators import hierarchical as hi
    return hi.model_log_density(model_frame(spark, folder))


def _trace(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The model frame and its posterior trace, reusing a stored fit of the same frame."""
    from .plans.hierarchical_job import stored_fit
    from .session import job_folder, storage_root
    storage_root(spark)
    frame = model_frame(spark, folder).checkpoint(eager=True)
    trace, _acc, _reused, error = stored_fit(frame, job_folder(spark, "posteriors", shared=True))
    if error:
        warnings.warn(f"the posterior could not be stored: {error}", stacklevel=2)
    return frame, trace


def fit_hierarchical(spark: SparkSession, folder: str) -> DataFrame:
    return _trace(spark, folder)[1]


def fitted_rates(spark: SparkSession, folder: str) -> DataFrame:
    from .operators import diagnostics as dg
    frame, trace = _trace(spark, folder)
    return dg.fitted_rates(frame, trace)


def replicate_counts(spark: SparkSession, folder: str) -> DataFrame:
    from .operators import replicates as rp
    frame, trace = _trace(spark, folder)
    return rp.replicate_counts(frame, trace)


def pooled_net_predictive(spark: SparkSession, folder: str) -> DataFrame:
    from .operators import replicates as rp
    frame, trace = _trace(spark, folder)
    return rp.pooled_net_predictive(frame, trace)


def predicted_sink_histogram(spark: SparkSession, folder: str) -> DataFrame:
    from .operators import replicates as rp
    from .session import materialize
    return rp.predicted_sink_histogram(materialize(pooled_net_predictive(spark, folder), "pooled-net"))


def posterior_summary(spark: SparkSession, folder: str) -> DataFrame:
    from .operators import diagnostics as dg
    return dg.posterior_summary(_trace(spark, folder)[1])


def convergence_diagnostics(spark: SparkSession, folder: str) -> DataFrame:
    from .operators import diagnostics as dg
    return dg.convergence_diagnostics(_trace(spark, folder)[1])


def convergence_report(spark: SparkSession, folder: str) -> DataFrame:
    from .operators import diagnostics as dg
    return dg.convergence_report(convergence_diagnostics(spark, folder))


def weekend_effect(spark: SparkSession, folder: str) -> DataFrame:
    from .operators import diagnostics as dg
    return dg.weekend_effect(_trace(spark, folder)[1])


def coefficient_histogram(spark: SparkSession, folder: str) -> DataFrame:
    from .operators import diagnostics as dg
    return dg.coefficient_histogram(_trace(spark, folder)[1])


def model_agreement(spark: SparkSession, folder: str) -> DataFrame:
    from .operators import diagnostics as dg
    frame, trace = _trace(spark, folder)
    return dg.model_agreement(classify_stations(spark, folder), dg.fitted_rates(frame, trace))


def hierarchical_weekend_analysis(spark: SparkSession, folder: str) -> DataFrame:
    from .plans.hierarchical_job import hierarchical_weekend_analysis as job
    from .session import job_folder
    return job(tbl.daily_counts_archive(spark, folder), job_folder(spark, "weekend_analysis"),
               posterior_folder=job_folder(spark, "posteriors", shared=True))


def weather_adjusted_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's daily rates in average weather, beside the effects of temperature and rain; writes the shared parameters with their diagnostics."""
    from .operators import hierarchical as hi
    from .operators import weather
    from .plans import storage
    from .session import job_folder, materialize
    frame = materialize(hi.model_frame(archive_analysis_frame(spark, folder), None), "weather-frame")
    fit = weather.fit_weather(frame, tbl.read_table(spark, folder, "weather_readings"))
    storage.write_table(fit.parameters, f"{job_folder(spark, 'weather_adjusted_rates')}/parameters")
    return fit.rates


def held_out_model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Which of the two rate models better predicts station-days it has not seen."""
    from .operators import model_comparison
    return model_comparison.held_out_model_comparison(model_frame(spark, folder))


def station_level_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Periods of constant rates of each station, cut where its arrivals or departures moved to another level."""
    from .operators import shifts
    return shifts.station_level_shifts(_panel(spark, folder))


def station_id_history(spark: SparkSession, folder: str) -> DataFrame:
    """The latest id of each station that went by several ids one after the other."""
    from .operators import id_history
    return id_history.station_id_history(id_history.ids_in_use(_panel(spark, folder)))


# -------------------------------------------------------------- end-to-end jobs

def relocation_report(spark: SparkSession, folder: str) -> DataFrame:
    from .plans.reports import relocation_report as job
    from .session import job_folder
    return job(tbl.daily_counts_archive(spark, folder), job_folder(spark, "relocation_report"))


def trip_relocation_report(spark: SparkSession, folder: str) -> DataFrame:
    from .plans.reports import trip_relocation_report as job
    from .session import job_folder
    files = tbl.trip_files(spark, folder)
    return job(files, tbl.trip_records(spark, folder), tbl.legacy_trip_records(spark, folder),
               job_folder(spark, "trip_relocation_report"))


def panel_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    from .plans.reports import build_panel, panel_csv_export as job
    from .session import job_folder
    files = tbl.trip_files(spark, folder)
    out = job_folder(spark, "panel_export")
    panel = build_panel(files, tbl.trip_records(spark, folder), tbl.legacy_trip_records(spark, folder), out)
    return job(panel, spark.read.parquet(f"{out}/stations"), out)


def panel_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    from .plans.reports import panel_reconciliation as job
    return job(merged_archive_panel(spark, folder), _panel(spark, folder))


def overnight_stock_range(spark: SparkSession, folder: str) -> DataFrame:
    """How many bikes each station had to hold at midnight to get through each day."""
    from .operators import stock
    return stock.overnight_stock_range(trip_stages(spark, folder).clean, tbl.read_table(spark, folder, "station_capacity"))


def midnight_stock_targets(spark: SparkSession, folder: str) -> DataFrame:
    """The stock at midnight with which the fewest trip starts and ends fail at each station."""
    from .operators import stock
    return stock.midnight_stock_targets(trip_stages(spark, folder).clean, tbl.read_table(spark, folder, "station_capacity"))


def observed_relocations(spark: SparkSession, folder: str) -> DataFrame:
    """Moves of bikes between trips that the trips of the legacy layout reveal, since only they name the bike."""
    from .functions.ids import is_missing
    from .operators import relocations
    named = trip_stages(spark, folder).parsed.where((tbl_col("layout", "layout") == "legacy") & ~is_missing(tbl_col("bike_id", "bike_id")))
    return relocations.observed_relocations(ing.clean_trips(named, also=("bike_id",)))


def net_flow_clustering(spark: SparkSession, folder: str) -> DataFrame:
    """Whether stations that fill up or drain lie near others that do the same; writes the mean over all stations too."""
    from pyspark.sql import functions as F

    from .operators import clustering
    from .plans import storage
    from .session import job_folder, materialize
    stats = conj.station_statistics(analysis_frame(spark, folder)).where("lat is not null and lon is not null")
    net = ((F.col("s_arr") - F.col("s_dep")) / (F.lit(conj.PRIOR_RATE) + F.col("n_days"))).alias("net_mean")
    found = materialize(clustering.net_flow_clustering(stats.select("station", net, "lat", "lon")), "net_flow_clustering")
    overall = found.agg(F.count("*").alias("n_stations"), F.avg("local_i").alias("mean_local_i"))
    storage.write_table(overall, f"{job_folder(spark, 'net_flow_clustering')}/overall")
    return found


def overnight_rebalancing_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Which stations hand how many bikes to which others each night; writes each station's amount before and after the bound by its docks."""
    from pyspark.sql import functions as F

    from .operators import rebalancing
    from .plans import storage
    from .session import job_folder
    stats = conj.station_statistics(analysis_frame(spark, folder))
    net = ((F.col("s_arr") - F.col("s_dep")) / (F.lit(conj.PRIOR_RATE) + F.col("n_days"))).alias("net_mean")
    roles = stats.select("station", net, "lat", "lon").withColumn("role", conj.role("net_mean"))
    path = f"{job_folder(spark, 'overnight_rebalancing_plan')}/amounts"
    storage.write_table(rebalancing.station_amounts(roles, tbl.read_table(spark, folder, "station_capacity")), path)
    return rebalancing.rebalancing_plan(spark.read.parquet(path))


def trip_flow_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """A few typical flows that the trips between all pairs of stations break down into."""
    from pyspark.sql import functions as F

    from .operators import flow_patterns
    pairs = trip_stages(spark, folder).clean.groupBy("start_station", "end_station").agg(F.count("*").alias("trips"))
    return flow_patterns.trip_flow_patterns(pairs)


def net_flow_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """How well each month's daily net flows were forecast from earlier days, by the model and by simple baselines."""
    from .operators import backtest
    return backtest.net_flow_backtest(merged_archive_panel(spark, folder))


# --------------------------------------------------------------------- streaming

def streaming_station_day_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Run the counting stream over the modern trip rows until caught up; return the counts."""
    from .session import job_folder
    from .streaming.station_counts import start_station_day_counts

    usable = man.trip_file_manifest(tbl.trip_files(spark, folder)).where("usable").select("file_path")
    path, file_glob = _stream_folder(spark, folder, tbl.TRIP_RECORDS)
    query, table = start_station_day_counts(spark, path, tbl.trip_records(spark, folder).schema, usable,
                                            job_folder(spark, "station_day_stream"), file_glob=file_glob)
    query.awaitTermination()
    return table.read()


def _stream_folder(spark: SparkSession, folder: str, name: str) -> tuple[str, str | None]:
    """Folder and file names of a landed table for a stream, which reads folders only: the table is one file or a folder of part files."""
    path = tbl.table_path(folder, name)
    return (folder, f"{name}.parquet") if tbl.is_file(spark, path) else (path, None)


def station_day_panel_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the stream over the trip rows of both layouts until caught up; return the panel's counts."""
    from .functions.calendar import weekend_flag
    from .session import job_folder
    from .streaming.panel_stream import start_panel_stream
    from .streaming.station_counts import trip_stream

    usable = man.trip_file_manifest(tbl.trip_files(spark, folder)).where("usable").select("file_path")
    streams = []
    for name in (tbl.TRIP_RECORDS, tbl.LEGACY_TRIP_RECORDS):
        path, file_glob = _stream_folder(spark, folder, name)
        streams.append(trip_stream(spark, path, tbl.read_table(spark, folder, name).schema, file_glob=file_glob))
    query, table = start_panel_stream(*streams, usable, job_folder(spark, "station_day_panel_stream"))
    query.awaitTermination()
    return table.read().withColumn("is_weekend", weekend_flag(tbl_col("day", "day")))


def incremental_panel_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build a stored panel from files listed by the median listing time, then refresh it
    with the files listed up to the latest one."""
    from pyspark.sql import functions as F
    from .plans.refresh import PanelStore, refresh_panel
    from .session import job_folder

    files = tbl.trip_files(spark, folder)
    bounds = files.agg(F.percentile_approx("listed_at", 0.5).alias("t0"), F.max("listed_at").alias("t1")).first()
    store = PanelStore(spark, job_folder(spark, "panel_store"))
    trips, legacy = tbl.trip_records(spark, folder), tbl.legacy_trip_records(spark, folder)
    refresh_panel(files, trips, legacy, store, bounds["t0"])
    return refresh_panel(files, trips, legacy, store, bounds["t1"])
