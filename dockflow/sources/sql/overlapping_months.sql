-- overlapping_months: DuckDB statement of what the job returns, over the landed tables.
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
)
SELECT month, count(*) AS n_files, bool_or(NOT is_part) AS has_full, bool_or(is_part) AS has_parts,
       bool_or(NOT is_part) AND bool_or(is_part) AS flagged
FROM manifest WHERE is_csv AND NOT hidden GROUP BY month
