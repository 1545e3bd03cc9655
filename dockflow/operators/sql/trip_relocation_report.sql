-- trip_relocation_report: DuckDB statement of what the job returns, over the landed tables.
-- steps: clean_trips_steps
, roles AS (
  SELECT station, (sum(arrivals) - sum(departures)) / (CAST(0.001 AS DOUBLE) + count(*)) AS net_mean FROM frame GROUP BY station
)
SELECT count(*) AS n_stations, count(*) FILTER (WHERE net_mean > 0) AS n_sinks, count(*) FILTER (WHERE net_mean < 0) AS n_sources,
       coalesce(sum(greatest(net_mean, 0)), 0) AS bikes_per_day, coalesce(sum(abs(net_mean)), 0) AS abs_total,
       (SELECT CAST(coalesce(sum(departures), 0) AS BIGINT) FROM panel) AS total_departures,
       (SELECT CAST(coalesce(sum(arrivals), 0) AS BIGINT) FROM panel) AS total_arrivals
FROM roles
