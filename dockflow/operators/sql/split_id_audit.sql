-- split_id_audit: DuckDB statement of what the job returns, over the landed tables.
WITH repaired AS (
  SELECT station AS raw_station,
         CASE WHEN regexp_full_match(regexp_replace(station, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN coalesce(CAST(TRY_CAST(regexp_replace(station, '^\s+|\s+$', '', 'g') AS DECIMAL(38,2)) AS VARCHAR), regexp_replace(station, '^\s+|\s+$', '', 'g')) ELSE regexp_replace(station, '^\s+|\s+$', '', 'g') END AS station,
         CAST(try_strptime(day, '%Y-%m-%d') AS DATE) AS day,
         departures, arrivals,
         CAST(COALESCE(is_weekend, CASE WHEN isodow(CAST(try_strptime(day, '%Y-%m-%d') AS DATE)) >= 6 THEN 1 ELSE 0 END) AS INTEGER) AS is_weekend,
         lat, lon
  FROM daily_counts_archive
),
per AS (SELECT station, count(DISTINCT raw_station) AS n_spellings, count(*) AS n_rows FROM repaired GROUP BY station),
col AS (SELECT station, count(*) FILTER (WHERE k > 1) AS n_colliding_days FROM (
          SELECT station, day, count(*) AS k FROM repaired GROUP BY station, day) GROUP BY station)
SELECT per.station, n_spellings, n_rows, coalesce(n_colliding_days, 0) AS n_colliding_days
FROM per LEFT JOIN col USING (station) WHERE n_spellings > 1
