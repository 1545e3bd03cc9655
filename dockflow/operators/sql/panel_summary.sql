-- panel_summary: DuckDB statement of what the job returns, over the landed tables.
-- steps: clean_trips_steps
SELECT count(DISTINCT station) AS n_stations, count(*) AS n_rows, min(day) AS first_day, max(day) AS last_day,
       CAST(coalesce(sum(departures), 0) AS BIGINT) AS total_departures, CAST(coalesce(sum(arrivals), 0) AS BIGINT) AS total_arrivals,
       coalesce(sum(departures), 0) = coalesce(sum(arrivals), 0) AS balanced FROM panel
