-- relocation_report: DuckDB statement of what the job returns, over the landed tables.
-- steps: net_flow_steps
, raw_ids AS (SELECT count(DISTINCT station) - count(DISTINCT (CASE WHEN regexp_full_match(trim(station, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN coalesce(CAST(TRY_CAST(trim(station, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS DECIMAL(38,2)) AS VARCHAR), trim(station, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) ELSE trim(station, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) END)) AS merged_ids FROM daily_counts_archive)
SELECT (SELECT merged_ids FROM raw_ids) AS merged_ids,
       (SELECT count(DISTINCT station) FROM frame) AS n_stations, (SELECT count(*) FROM frame) AS n_rows,
       (SELECT coalesce(sum(greatest(net_mean, 0)), 0) FROM net) AS bikes_per_day,
       (SELECT coalesce(sum(abs(net_mean)), 0) FROM net) AS abs_total,
       (SELECT station FROM net ORDER BY net_mean DESC, station ASC LIMIT 1) AS top_sink,
       (SELECT station FROM net ORDER BY net_mean ASC, station ASC LIMIT 1) AS top_source
