-- net_mean_histogram: DuckDB statement of what the job returns, over the landed tables.
-- steps: net_flow_steps
, rng AS (SELECT min(net_mean) AS lo, max(net_mean) AS hi, (max(net_mean) - min(net_mean)) / 40.0 AS width FROM net),
bins AS (SELECT CAST(b AS INTEGER) AS bin FROM rng, range(1, CASE WHEN width > 0 THEN 41 ELSE 2 END) t(b) WHERE lo IS NOT NULL),
edges AS (SELECT bin, lo + (bin - 1) * width AS bin_lo, lo + (bin - 1) * width + width AS bin_hi, bin = CASE WHEN width > 0 THEN 40 ELSE 1 END AS last FROM bins, rng)
SELECT bin, bin_lo, bin_hi,
       (SELECT count(*) FROM net WHERE net_mean >= bin_lo AND (net_mean < bin_hi OR last)) AS n
FROM edges
