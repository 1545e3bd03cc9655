-- harmonized_trips: DuckDB statement of what the job returns, over the landed tables.
-- steps: clean_trips_steps
SELECT source_file, line_no, layout, month, ride_id, start_time, end_time, start_station_id, end_station_id, start_lat, start_lng, end_lat, end_lng, bike_id FROM harmonized
