-- time_parse_audit: DuckDB statement of what the job returns, over the landed tables.
-- steps: clean_trips_steps
SELECT s.batch, c.column_name, s.n_values,
       CASE WHEN c.column_name = 'start_time' THEN s.n_not_iso_start ELSE s.n_not_iso_end END AS n_not_iso,
       (CASE WHEN c.column_name = 'start_time' THEN s.n_not_iso_start ELSE s.n_not_iso_end END) > 0.3 * s.n_values AS fallback,
       (SELECT count(*) FROM parsed p WHERE p.batch = s.batch
          AND (CASE WHEN c.column_name = 'start_time' THEN p.start_ts ELSE p.end_ts END) IS NULL) AS n_null
FROM batch_stats s, (VALUES ('start_time'), ('end_time')) c(column_name)
