-- classify_stations: DuckDB statement of what the job returns, over the landed tables.
-- steps: net_flow_steps
SELECT station, net_mean, CASE WHEN net_mean > 0 THEN 'sink' WHEN net_mean < 0 THEN 'source' ELSE 'balanced' END AS role FROM net
