-- monthly_partial_counts: DuckDB statement of what the job returns, over the landed tables.
-- steps: clean_trips_steps
SELECT month, station, day, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals FROM events GROUP BY month, station, day
