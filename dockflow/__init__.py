"""dockflow: station-flow analytics for shared-vehicle networks on Apache Spark.

Trip exports of differing layouts are cleaned, de-duplicated and counted into a
station-day panel of departures and arrivals; a conjugate Gamma-Poisson model and
a hierarchical Poisson regression then estimate which stations fill up or drain
and how many vehicles must be moved each day.  Every step is a DataFrame
transformation, so Catalyst plans it and the cluster runs it.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
