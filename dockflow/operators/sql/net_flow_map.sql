-- net_flow_map: DuckDB statement of what the job returns, over the landed tables.
-- steps: net_flow_steps
, scale AS (SELECT quantile_cont(abs(net_mean), 0.98) AS scale FROM net)
SELECT n.station, s.lat, s.lon, n.net_mean,
       CASE WHEN scale.scale <> 0 THEN least(1.0, greatest(0.0, 0.5 + n.net_mean / (2.0 * scale.scale))) END AS colour,
       6.0 + 1.6 * sqrt(abs(n.net_mean)) AS size, scale.scale AS scale
FROM net n JOIN stats s USING (station), scale
