-- trip_station_roles: DuckDB statement of what the job returns, over the landed tables.
-- steps: clean_trips_steps
SELECT station, n_days, s_arr, s_dep, net_mean,
       CASE WHEN net_mean > 0 THEN 'sink' WHEN net_mean < 0 THEN 'source' ELSE 'balanced' END AS role
FROM (SELECT station, count(*) AS n_days, CAST(sum(arrivals) AS BIGINT) AS s_arr, CAST(sum(departures) AS BIGINT) AS s_dep,
             (sum(arrivals) - sum(departures)) / (CAST(0.001 AS DOUBLE) + count(*)) AS net_mean FROM frame GROUP BY station)
