-- imbalance_concentration: DuckDB statement of what the job returns, over the landed tables.
-- steps: net_flow_steps
, r AS (SELECT station, abs(net_mean) AS abs_net,
             row_number() OVER (ORDER BY abs(net_mean) DESC, station ASC) - 1 AS rank FROM net)
SELECT CAST(rank AS BIGINT) AS rank, station, abs_net,
       sum(abs_net) OVER (ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         / nullif((SELECT sum(abs_net) FROM r), 0) AS cum_share
FROM r
