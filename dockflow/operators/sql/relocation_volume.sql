-- relocation_volume: DuckDB statement of what the job returns, over the landed tables.
-- steps: net_flow_steps
SELECT count(*) AS n_stations, coalesce(sum(greatest(net_mean, 0)), 0) AS bikes_per_day,
       coalesce(sum(abs(net_mean)), 0) AS abs_total,
       count(*) FILTER (WHERE net_mean > 0) AS n_sinks, count(*) FILTER (WHERE net_mean < 0) AS n_sources
FROM net
