"""The hierarchical job: exported panel -> stored posterior -> diagnostics and read-outs."""

from __future__ import annotations

import hashlib
import traceback

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import archive as arc
from ..operators import diagnostics as dg
from ..operators import hierarchical as hi
from ..operators import replicates as rp
from ..session import storage_root
from . import storage


def frame_fingerprint(frame: DataFrame, **settings) -> str:
    """Order-free fingerprint of the model frame's content plus the settings."""
    row = frame.agg(
        F.count("*").alias("n"),
        F.sum(F.xxhash64(*frame.columns).cast("decimal(38,0)")).alias("h"),
    ).first()
    text = f"{row['n']}|{row['h']}|" + "|".join(f"{k}={settings[k]}" for k in sorted(settings))
    return hashlib.sha256(text.encode()).hexdigest()[:24]


def stored_fit(frame: DataFrame, folder: str, draws: int = 1000, tune: int = 1000,
               chains: int = 4, seed: int = 42):
    """Reuse the stored posterior whose fingerprint matches, or fit and store one.

    Returns (trace, acceptance or None, reused, save_error).  The chains'
    acceptance rates are stored beside the posterior under the same
    fingerprint.  A failed save is reported, not raised: the in-memory fit is
    still returned.
    """
    spark = frame.sparkSession
    fp = frame_fingerprint(frame, draws=draws, tune=tune, chains=chains, seed=seed)
    path = f"{folder.rstrip('/')}/posterior/{fp}"
    acc_path = f"{folder.rstrip('/')}/acceptance/{fp}"
    if storage.is_complete(spark, path):
        trace = spark.read.parquet(path).select("param", "station", "chain", "draw", "value")
        acceptance = spark.read.parquet(acc_path) if storage.is_complete(spark, acc_path) else None
        return trace, acceptance, True, None
    fit = hi.fit_hierarchical(frame, draws, tune, chains, seed)
    try:
        storage.write_table(fit.acceptance, acc_path)
        storage.write_table(fit.trace, path, ["param"])
        trace = spark.read.parquet(path).select("param", "station", "chain", "draw", "value")
        return trace, spark.read.parquet(acc_path), False, None
    except Exception as exc:  # a failed save must not fail the fit
        return fit.trace, fit.acceptance, False, f"{type(exc).__name__}: {exc}"


def hierarchical_weekend_analysis(archive: DataFrame, folder: str, year: int = 2023, min_days: int = 30,
                                  top_stations: int | None = 150, draws: int = 1000, tune: int = 1000,
                                  chains: int = 4, seed: int = 42, posterior_folder: str | None = None) -> DataFrame:
    """Fit (or reuse), write the posterior and its read-outs, and return one summary row.

    Each read-out is written on its own; one that fails is recorded in
    ``<folder>/hierarchical/errors`` and leaves its summary column null.
    ``posterior_folder`` names a posterior store shared with other jobs
    (default: this job's folder); a stored fit is reused only when the
    fingerprint of the model frame and sampler settings matches.
    """
    spark = archive.sparkSession
    base = f"{folder.rstrip('/')}/hierarchical"
    frame = hi.model_frame(arc.archive_analysis_frame(arc.repaired_archive_panel(archive), year, min_days),
                           top_stations)
    storage_root(spark)
    frame = frame.checkpoint(eager=True)
    counts = frame.agg(F.count_distinct("station").alias("n_stations"), F.count("*").alias("n_rows")).first()
    trace, acceptance, _reused, save_error = stored_fit(frame, posterior_folder or base, draws, tune, chains, seed)
    errors = [] if save_error is None else [("posterior", save_error)]
    out = {"n_stations": counts["n_stations"], "n_rows": counts["n_rows"], "max_r_hat": None,
           "min_ess_bulk": None, "pct_fewer": None, "strongest_sink": None}

    def step(name, fn):
        try:
            return fn()
        except Exception:
            errors.append((name, traceback.format_exc(limit=3)))
            return None

    if acceptance is not None:
        step("acceptance", lambda: storage.write_table(acceptance, f"{base}/acceptance"))
    diag = step("diagnostics", lambda: _write_read(dg._diagnostics_all(trace), f"{base}/diagnostics"))
    if diag is not None:
        report = step("convergence_report", lambda: _write_read(dg.convergence_report(diag), f"{base}/convergence_report"))
        if report is not None:
            r = report.first()
            out["max_r_hat"], out["min_ess_bulk"] = r["max_r_hat"], r["min_ess_bulk"]
        step("posterior_summary", lambda: storage.write_table(
            dg.posterior_summary(trace, diagnostics=diag), f"{base}/posterior_summary"))
        step("global_summary", lambda: storage.write_table(
            dg.posterior_summary(trace, params=list(hi.GLOBAL_PARAMS), diagnostics=diag), f"{base}/global_summary"))
    effect = step("weekend_effect", lambda: _write_read(dg.weekend_effect(trace), f"{base}/weekend_effect"))
    if effect is not None:
        out["pct_fewer"] = effect.first()["pct_fewer"]
    step("coefficient_histogram", lambda: storage.write_table(dg.coefficient_histogram(trace), f"{base}/coefficient_histogram"))
    pooled = step("pooled_net_predictive", lambda: _write_read(rp.pooled_net_predictive(frame, trace, seed), f"{base}/pooled_net_predictive"))
    if pooled is not None:
        hist = step("predicted_sink_histogram", lambda: _write_read(rp.predicted_sink_histogram(pooled), f"{base}/predicted_sink_histogram"))
        if hist is not None:
            first = hist.select("station").limit(1).collect()
            out["strongest_sink"] = first[0]["station"] if first else None
    if errors:
        step("errors", lambda: storage.write_table(spark.createDataFrame(errors, "step string, error string"), f"{base}/errors"))
    schema = "n_stations bigint, n_rows bigint, max_r_hat double, min_ess_bulk double, pct_fewer double, strongest_sink string"
    return spark.createDataFrame([tuple(out[k] for k in ("n_stations", "n_rows", "max_r_hat", "min_ess_bulk", "pct_fewer", "strongest_sink"))], schema)


def _write_read(df: DataFrame, path: str) -> DataFrame:
    storage.write_table(df, path)
    return df.sparkSession.read.parquet(path)
