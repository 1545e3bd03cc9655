-- analysis_frame: DuckDB statement of what the job returns, over the landed tables.
-- steps: clean_trips_steps
SELECT * FROM frame
