-- merged_archive_panel: DuckDB statement of what the job returns, over the landed tables.
WITH repaired AS (
  SELECT station AS raw_station,
         CASE WHEN regexp_full_match(regexp_replace(station, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN coalesce(CAST(TRY_CAST(regexp_replace(station, '^\s+|\s+$', '', 'g') AS DECIMAL(38,2)) AS VARCHAR), regexp_replace(station, '^\s+|\s+$', '', 'g')) ELSE regexp_replace(station, '^\s+|\s+$', '', 'g') END AS station,
         CAST(try_strptime(day, '%Y-%m-%d') AS DATE) AS day,
         departures, arrivals,
         CAST(COALESCE(is_weekend, CASE WHEN isodow(CAST(try_strptime(day, '%Y-%m-%d') AS DATE)) >= 6 THEN 1 ELSE 0 END) AS INTEGER) AS is_weekend,
         lat, lon
  FROM daily_counts_archive
)
SELECT station, day, CAST(sum(departures) AS BIGINT) AS departures, CAST(sum(arrivals) AS BIGINT) AS arrivals,
       CASE WHEN isodow(day) >= 6 THEN 1 ELSE 0 END AS is_weekend,
       arg_min(lat, raw_station) FILTER (WHERE lat IS NOT NULL AND lon IS NOT NULL) AS lat,
       arg_min(lon, raw_station) FILTER (WHERE lat IS NOT NULL AND lon IS NOT NULL) AS lon
FROM repaired GROUP BY station, day
