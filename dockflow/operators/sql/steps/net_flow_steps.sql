-- Common first steps: from the exported panel to each station's posterior and net flow.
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
),
stats AS (
  SELECT station, count(*) AS n_days, CAST(sum(arrivals) AS BIGINT) AS s_arr, CAST(sum(departures) AS BIGINT) AS s_dep,
         arg_min(lat, (day, raw_station)) FILTER (WHERE lat IS NOT NULL) AS lat,
         arg_min(lon, (day, raw_station)) FILTER (WHERE lon IS NOT NULL) AS lon,
         avg(arrivals - departures) AS obs_net_mean
  FROM frame GROUP BY station
),
post AS (
  SELECT station, CAST(0.001 AS DOUBLE) + s_arr AS shape_arr, CAST(0.001 AS DOUBLE) + s_dep AS shape_dep, CAST(0.001 AS DOUBLE) + n_days AS rate FROM stats
),
net AS (
  SELECT station, round(shape_arr - shape_dep) / rate AS net_mean, sqrt(shape_arr + shape_dep) / rate AS net_sd FROM post
)
