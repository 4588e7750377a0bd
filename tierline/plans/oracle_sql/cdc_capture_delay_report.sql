-- Changes per commit month, those captured over a day late, and the greatest delay in seconds.
WITH c AS (SELECT DISTINCT * FROM customer_cdc),
d AS (SELECT strftime(CommitTime, '%Y-%m') AS month,
             CAST(floor((epoch_us(CommitTime) - epoch_us(ModifiedDate)) / 1000000.0) AS BIGINT) AS delay
      FROM c)
SELECT month, count(*) AS changes, count(*) FILTER (WHERE delay > 86400) AS late_changes, max(delay) AS max_delay_seconds
FROM d GROUP BY month
