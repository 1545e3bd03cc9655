-- net_flow_mean: DuckDB statement of what the job returns, over the landed tables.
-- steps: net_flow_steps
SELECT * FROM net
