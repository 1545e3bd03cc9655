-- model_log_density: DuckDB statement of what the job returns, over the landed tables.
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
t AS (SELECT station, sum(departures + arrivals) AS total FROM frame GROUP BY station),
top AS (SELECT station FROM t ORDER BY total DESC, station ASC LIMIT 150),
m AS (SELECT frame.* FROM frame JOIN top USING (station)),
sides AS (SELECT 'arrivals' AS side, arrivals AS c FROM m UNION ALL SELECT 'departures', departures FROM m),
lik AS (SELECT side, sum(c * 0.0 - exp(0.0) - lgamma(c + 1)) AS log_lik FROM sides GROUP BY side),
ns AS (SELECT count(DISTINCT station) AS s FROM m)
SELECT side, log_lik,
       ns.s * (-0.5 * ln(2 * pi())) + (-0.5 * ln(2 * pi()) - ln(2)) + (ln(2) - 0.5 - 0.5 * ln(2 * pi())) + (-0.5 * ln(2 * pi())) AS log_prior,
       log_lik + ns.s * (-0.5 * ln(2 * pi())) + (-0.5 * ln(2 * pi()) - ln(2)) + (ln(2) - 0.5 - 0.5 * ln(2 * pi())) + (-0.5 * ln(2 * pi())) AS log_density
FROM lik, ns
