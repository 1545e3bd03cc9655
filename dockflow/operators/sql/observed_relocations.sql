-- observed_relocations: DuckDB statement of what the job returns, over the landed tables.
-- steps: clean_trips_steps
, bike_trips AS (
  SELECT h.bike_id, c.start_ts, c.end_ts, c.start_station, c.end_station, min(struct_pack(f := c.source_file, l := c.line_no)) AS r
  FROM clean c JOIN harmonized h ON h.source_file = c.source_file AND h.line_no = c.line_no AND h.layout = 'legacy'
  WHERE h.bike_id IS NOT NULL AND h.bike_id NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
  GROUP BY ALL
),
following AS (
  SELECT *, lag(end_station) OVER w AS from_station, lag(end_ts) OVER w AS left_after
  FROM bike_trips WINDOW w AS (PARTITION BY bike_id ORDER BY start_ts, end_ts, r.f, r.l)
)
SELECT r.f AS source_file, r.l AS line_no, bike_id, from_station, start_station AS to_station, left_after, start_ts AS back_by
FROM following WHERE from_station <> start_station
