-- rate_posterior: DuckDB statement of what the job returns, over the landed tables.
-- steps: net_flow_steps
SELECT station, shape_arr, shape_dep, rate, shape_arr / rate AS mean_arr, shape_dep / rate AS mean_dep FROM post
