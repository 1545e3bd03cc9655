-- extreme_stations: DuckDB statement of what the job returns, over the landed tables.
-- steps: net_flow_steps
SELECT * FROM (
  SELECT 'source' AS which, station, net_mean FROM net ORDER BY net_mean ASC, station ASC LIMIT 1)
UNION ALL SELECT * FROM (
  SELECT 'sink' AS which, station, net_mean FROM net ORDER BY net_mean DESC, station ASC LIMIT 1)
