-- Rows that arrived after every 10-minute sliding window holding them had closed (2 minutes grace).
WITH s AS (
  SELECT *, max("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset" RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_time
  FROM bank_transactions
)
SELECT transaction_id, user_id, "timestamp", "partition", "offset", "timestamp" + 600000 AS last_window_end, stream_time
FROM s WHERE stream_time IS NOT NULL AND stream_time - "timestamp" > 720000
