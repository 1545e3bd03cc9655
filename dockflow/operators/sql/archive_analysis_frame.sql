-- archive_analysis_frame: DuckDB statement of what the job returns, over the landed tables.
WITH repaired AS (
  SELECT station AS raw_station,
         CASE WHEN regexp_full_match(regexp_replace(station, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN coalesce(CAST(TRY_CAST(regexp_replace(station, '^\s+|\s+$', '', 'g') AS DECIMAL(38,2)) AS VARCHAR), regexp_replace(station, '^\s+|\s+$', '', 'g')) ELSE regexp_replace(station, '^\s+|\s+$', '', 'g') END AS station,
         CAST(try_strptime(day, '%Y-%m-%d') AS DATE) AS day,
         departures, arrivals,
         CAST(COALESCE(is_weekend, CASE WHEN isodow(CAST(try_strptime(day, '%Y-%m-%d') AS DATE)) >= 6 THEN 1 ELSE 0 END) AS INTEGER) AS is_weekend,
         lat, lon
  FROM daily_counts_archive
),
frame AS (
  SELECT * EXCLUDE (n) FROM (
    SELECT *, count(*) OVER (PARTITION BY station) AS n FROM repaired
    WHERE day >= DATE '2023-01-01' AND day < DATE '2024-01-01')
  WHERE n >= 30
)
SELECT raw_station, station, day, departures, arrivals, is_weekend, lat, lon FROM frame
