-- ingest_report: DuckDB statement of what the job returns, over the landed tables.
-- steps: clean_trips_steps
, per_month AS (
  SELECT o.month, o.flagged, o.n_files,
         coalesce((SELECT count(*) FROM rejected r WHERE r.month = o.month AND r.missing <> ''), 0) AS n_rejected,
         coalesce((SELECT count(*) FROM harmonized h WHERE h.month = o.month), 0) AS raw_rows,
         coalesce((SELECT count(*) FROM dedup d WHERE d.month = o.month), 0) AS dedup_rows,
         coalesce((SELECT count(*) FROM clean c WHERE c.month = o.month), 0) AS kept_trips
  FROM (SELECT month, count(*) AS n_files, bool_or(NOT is_part) AND bool_or(is_part) AS flagged
        FROM manifest WHERE is_csv AND NOT hidden GROUP BY month) o
)
SELECT month, flagged, CAST(n_files AS BIGINT) AS n_files, CAST(n_rejected AS BIGINT) AS n_rejected, CAST(raw_rows AS BIGINT) AS raw_rows,
       CAST(dedup_rows AS BIGINT) AS dedup_rows, CAST(kept_trips AS BIGINT) AS kept_trips FROM per_month
UNION ALL
SELECT NULL, NULL, CAST(sum(n_files) AS BIGINT), CAST(sum(n_rejected) AS BIGINT), CAST(sum(raw_rows) AS BIGINT),
       CAST(sum(dedup_rows) AS BIGINT), CAST(sum(kept_trips) AS BIGINT) FROM per_month
