-- frame_summary: DuckDB statement of what the job returns, over the landed tables.
-- steps: clean_trips_steps
SELECT count(DISTINCT station) AS n_stations, count(*) AS n_rows FROM frame
