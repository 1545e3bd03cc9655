-- clean_trips: DuckDB statement of what the job returns, over the landed tables.
-- steps: clean_trips_steps
SELECT source_file, line_no, start_station, end_station, start_ts, end_ts, start_day, end_day, lat, lon FROM clean
