-- panel_reconciliation: DuckDB statement of what the job returns, over the landed tables.
-- steps: clean_trips_steps
, repaired AS (
  SELECT station AS raw_station,
         CASE WHEN regexp_full_match(regexp_replace(station, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN coalesce(CAST(TRY_CAST(regexp_replace(station, '^\s+|\s+$', '', 'g') AS DECIMAL(38,2)) AS VARCHAR), regexp_replace(station, '^\s+|\s+$', '', 'g')) ELSE regexp_replace(station, '^\s+|\s+$', '', 'g') END AS station,
         CAST(try_strptime(day, '%Y-%m-%d') AS DATE) AS day,
         departures, arrivals,
         CAST(COALESCE(is_weekend, CASE WHEN isodow(CAST(try_strptime(day, '%Y-%m-%d') AS DATE)) >= 6 THEN 1 ELSE 0 END) AS INTEGER) AS is_weekend,
         lat, lon
  FROM daily_counts_archive
),
archive_merged AS (
  SELECT station, day, CAST(sum(departures) AS BIGINT) AS departures, CAST(sum(arrivals) AS BIGINT) AS arrivals
  FROM repaired GROUP BY station, day
),
span AS (
  SELECT greatest((SELECT min(day) FROM archive_merged), (SELECT min(day) FROM panel)) AS lo,
         least((SELECT max(day) FROM archive_merged), (SELECT max(day) FROM panel)) AS hi
),
a AS (SELECT * FROM archive_merged, span WHERE day BETWEEN lo AND hi),
r AS (SELECT * FROM panel, span WHERE day BETWEEN lo AND hi)
SELECT coalesce(a.station, r.station) AS station, coalesce(a.day, r.day) AS day,
       a.departures AS archive_departures, a.arrivals AS archive_arrivals,
       r.departures AS rebuilt_departures, r.arrivals AS rebuilt_arrivals,
       CASE WHEN r.departures IS NULL THEN 'archive_only' WHEN a.departures IS NULL THEN 'rebuilt_only'
            WHEN a.departures = r.departures AND a.arrivals = r.arrivals THEN 'match' ELSE 'differs' END AS status
FROM a FULL OUTER JOIN r ON a.station = r.station AND a.day = r.day
