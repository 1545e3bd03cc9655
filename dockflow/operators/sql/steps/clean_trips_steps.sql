-- Common first steps: from the listing and the raw trips of both layouts to clean trips.
WITH named AS (
  SELECT file_path, header, regexp_extract(file_path, '([^/]*)$', 1) AS file_name FROM trip_files
),
norm AS (
  SELECT file_path, file_name, header,
         list_transform(string_split(header, ','),
           lambda f: replace(lower(regexp_replace(regexp_replace(f, '^\s+|\s+$', '', 'g'), '^"+|"+$', '', 'g')), ' ', '_')) AS fields
  FROM named WHERE file_name LIKE '%.csv' AND NOT starts_with(file_name, '.')
),
rejected AS (
  SELECT file_path, coalesce(nullif(regexp_extract(file_name, '([0-9]{6})', 1), ''), file_name) AS month,
         concat_ws(',',
           CASE WHEN header IS NULL OR NOT list_has_any(fields, ['started_at', 'starttime', 'start_time']) THEN 'start_time' END,
           CASE WHEN header IS NULL OR NOT list_has_any(fields, ['ended_at', 'stoptime', 'end_time', 'stop_time']) THEN 'end_time' END,
           CASE WHEN header IS NULL OR NOT list_has_any(fields, ['start_station_id']) THEN 'start_station_id' END,
           CASE WHEN header IS NULL OR NOT list_has_any(fields, ['end_station_id']) THEN 'end_station_id' END) AS missing
  FROM norm
),
manifest AS (
  SELECT n.file_path, n.file_name,
         coalesce(nullif(regexp_extract(n.file_name, '([0-9]{6})', 1), ''), n.file_name) AS month,
         regexp_matches(regexp_replace(n.file_name, '[.][^.]*$', ''), '_[0-9]+$') AS is_part,
         n.file_name LIKE '%.csv' AS is_csv,
         starts_with(n.file_name, '.') AS hidden,
         (n.file_name LIKE '%.csv' AND NOT starts_with(n.file_name, '.') AND r.file_path IS NULL) AS usable
  FROM named n LEFT JOIN (SELECT file_path FROM rejected WHERE missing <> '') r USING (file_path)
),
flags AS (
  SELECT month, bool_or(NOT is_part) AND bool_or(is_part) AS flagged FROM manifest WHERE is_csv AND NOT hidden GROUP BY month
),
usable AS (
  SELECT m.file_path, m.month, coalesce(f.flagged, false) AS flagged,
         CASE WHEN coalesce(f.flagged, false) THEN m.month ELSE m.file_path END AS batch
  FROM manifest m LEFT JOIN flags f USING (month) WHERE m.usable
),
rows AS (
  SELECT source_file, line_no, 'modern' AS layout, ride_id, started_at AS start_time, ended_at AS end_time,
         start_station_id, end_station_id, start_lat, start_lng, end_lat, end_lng, CAST(NULL AS VARCHAR) AS bike_id
  FROM trip_records
  UNION ALL
  SELECT source_file, line_no, 'legacy', CAST(NULL AS VARCHAR), starttime, stoptime, start_station_id, end_station_id,
         start_station_latitude, start_station_longitude, end_station_latitude, end_station_longitude, bikeid
  FROM legacy_trip_records
),
harmonized AS (
  SELECT r.source_file, r.line_no, r.layout, u.month, r.ride_id, r.start_time, r.end_time, r.start_station_id,
         r.end_station_id, r.start_lat, r.start_lng, r.end_lat, r.end_lng, r.bike_id, u.flagged, u.batch
  FROM rows r JOIN usable u ON r.source_file = u.file_path
),
by_ride AS (
  SELECT month, bool_or(layout = 'modern') AS by_ride FROM harmonized WHERE flagged GROUP BY month
),
ranked AS (
  SELECT h.*, row_number() OVER (
      PARTITION BY h.month,
        CASE WHEN b.by_ride THEN (CASE WHEN (h.ride_id IS NULL OR h.ride_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN NULL ELSE h.ride_id END) END,
        CASE WHEN NOT b.by_ride THEN (CASE WHEN (h.start_time IS NULL OR h.start_time IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN NULL ELSE h.start_time END) END,
        CASE WHEN NOT b.by_ride THEN (CASE WHEN (h.end_time IS NULL OR h.end_time IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN NULL ELSE h.end_time END) END,
        CASE WHEN NOT b.by_ride THEN (CASE WHEN (h.start_station_id IS NULL OR h.start_station_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN NULL ELSE h.start_station_id END) END,
        CASE WHEN NOT b.by_ride THEN (CASE WHEN (h.end_station_id IS NULL OR h.end_station_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN NULL ELSE h.end_station_id END) END,
        CASE WHEN NOT b.by_ride THEN (CASE WHEN (h.bike_id IS NULL OR h.bike_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN NULL ELSE h.bike_id END) END
      ORDER BY h.source_file, h.line_no) AS k
  FROM harmonized h JOIN by_ride b USING (month) WHERE h.flagged
),
dedup AS (
  SELECT * FROM harmonized WHERE NOT flagged
  UNION ALL
  SELECT * EXCLUDE (k) FROM ranked WHERE k = 1
),
batch_stats AS (
  SELECT batch, count(*) AS n_values,
         count(*) FILTER (WHERE (CASE WHEN regexp_full_match(start_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?') THEN TRY_CAST(start_time AS TIMESTAMP) END) IS NULL) AS n_not_iso_start,
         count(*) FILTER (WHERE (CASE WHEN regexp_full_match(end_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?') THEN TRY_CAST(end_time AS TIMESTAMP) END) IS NULL) AS n_not_iso_end
  FROM dedup GROUP BY batch
),
parsed AS (
  SELECT d.*,
         CASE WHEN s.n_not_iso_start > 0.3 * s.n_values THEN coalesce((CASE WHEN regexp_full_match(d.start_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?') THEN TRY_CAST(d.start_time AS TIMESTAMP) END), (CASE WHEN regexp_full_match(d.start_time, '([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})(:([0-9]{2})([.][0-9]+)?)?') THEN TRY_CAST(regexp_extract(d.start_time, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})(:([0-9]{2})([.][0-9]+)?)?$', 3) || '-' || lpad(regexp_extract(d.start_time, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})(:([0-9]{2})([.][0-9]+)?)?$', 1), 2, '0') || '-' || lpad(regexp_extract(d.start_time, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})(:([0-9]{2})([.][0-9]+)?)?$', 2), 2, '0') || ' ' || lpad(regexp_extract(d.start_time, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})(:([0-9]{2})([.][0-9]+)?)?$', 4), 2, '0') || ':' || regexp_extract(d.start_time, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})(:([0-9]{2})([.][0-9]+)?)?$', 5) || ':' || (CASE WHEN regexp_extract(d.start_time, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})(:([0-9]{2})([.][0-9]+)?)?$', 7) = '' THEN '00' ELSE regexp_extract(d.start_time, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})(:([0-9]{2})([.][0-9]+)?)?$', 7) END) || regexp_extract(d.start_time, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})(:([0-9]{2})([.][0-9]+)?)?$', 8) AS TIMESTAMP) END)) ELSE (CASE WHEN regexp_full_match(d.start_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?') THEN TRY_CAST(d.start_time AS TIMESTAMP) END) END AS start_ts,
         CASE WHEN s.n_not_iso_end > 0.3 * s.n_values THEN coalesce((CASE WHEN regexp_full_match(d.end_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?') THEN TRY_CAST(d.end_time AS TIMESTAMP) END), (CASE WHEN regexp_full_match(d.end_time, '([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})(:([0-9]{2})([.][0-9]+)?)?') THEN TRY_CAST(regexp_extract(d.end_time, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})(:([0-9]{2})([.][0-9]+)?)?$', 3) || '-' || lpad(regexp_extract(d.end_time, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})(:([0-9]{2})([.][0-9]+)?)?$', 1), 2, '0') || '-' || lpad(regexp_extract(d.end_time, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})(:([0-9]{2})([.][0-9]+)?)?$', 2), 2, '0') || ' ' || lpad(regexp_extract(d.end_time, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})(:([0-9]{2})([.][0-9]+)?)?$', 4), 2, '0') || ':' || regexp_extract(d.end_time, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})(:([0-9]{2})([.][0-9]+)?)?$', 5) || ':' || (CASE WHEN regexp_extract(d.end_time, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})(:([0-9]{2})([.][0-9]+)?)?$', 7) = '' THEN '00' ELSE regexp_extract(d.end_time, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})(:([0-9]{2})([.][0-9]+)?)?$', 7) END) || regexp_extract(d.end_time, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})(:([0-9]{2})([.][0-9]+)?)?$', 8) AS TIMESTAMP) END)) ELSE (CASE WHEN regexp_full_match(d.end_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?') THEN TRY_CAST(d.end_time AS TIMESTAMP) END) END AS end_ts
  FROM dedup d JOIN batch_stats s USING (batch)
),
coords AS (
  SELECT *,
         CASE WHEN (start_lat IS NULL OR start_lat IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN NULL ELSE TRY_CAST(start_lat AS DOUBLE) END AS lat0,
         CASE WHEN (start_lng IS NULL OR start_lng IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN NULL ELSE TRY_CAST(start_lng AS DOUBLE) END AS lon0
  FROM parsed
  WHERE start_ts IS NOT NULL AND end_ts IS NOT NULL AND NOT (start_station_id IS NULL OR start_station_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AND NOT (end_station_id IS NULL OR end_station_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))
),
clean AS (
  SELECT source_file, line_no, month,
         (CASE WHEN regexp_full_match(trim(start_station_id, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN coalesce(CAST(TRY_CAST(trim(start_station_id, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS DECIMAL(38,2)) AS VARCHAR), trim(start_station_id, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) ELSE trim(start_station_id, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) END) AS start_station, (CASE WHEN regexp_full_match(trim(end_station_id, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN coalesce(CAST(TRY_CAST(trim(end_station_id, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS DECIMAL(38,2)) AS VARCHAR), trim(end_station_id, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) ELSE trim(end_station_id, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) END) AS end_station,
         start_ts, end_ts, CAST(start_ts AS DATE) AS start_day, CAST(end_ts AS DATE) AS end_day,
         CASE WHEN lat0 IS NOT NULL AND NOT isnan(lat0) AND lon0 IS NOT NULL AND NOT isnan(lon0) THEN lat0 END AS lat,
         CASE WHEN lat0 IS NOT NULL AND NOT isnan(lat0) AND lon0 IS NOT NULL AND NOT isnan(lon0) THEN lon0 END AS lon
  FROM coords
),
events AS (
  SELECT month, start_station AS station, start_day AS day, 1 AS dep, 0 AS arr FROM clean
  UNION ALL SELECT month, end_station, end_day, 0, 1 FROM clean
),
station_coords AS (
  SELECT start_station AS station, quantile_cont(lat, 0.5) AS lat, quantile_cont(lon, 0.5) AS lon
  FROM clean WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY start_station
),
panel AS (
  SELECT e.station, e.day, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals,
         CASE WHEN isodow(e.day) >= 6 THEN 1 ELSE 0 END AS is_weekend, any_value(c.lat) AS lat, any_value(c.lon) AS lon
  FROM events e LEFT JOIN station_coords c USING (station) GROUP BY e.station, e.day
),
frame AS (
  SELECT * EXCLUDE (n) FROM (
    SELECT *, count(*) OVER (PARTITION BY station) AS n FROM panel
    WHERE day >= DATE '2023-01-01' AND day < DATE '2024-01-01')
  WHERE n >= 30
)
