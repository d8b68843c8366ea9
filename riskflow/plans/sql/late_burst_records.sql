-- Rows whose 5-minute window had closed when they arrived: stream time (max payload time of
-- strictly earlier offsets in the partition) reached the window end.
WITH s AS (
  SELECT *, "timestamp" - ((("timestamp" % 300000) + 300000) % 300000) AS window_start,
         max("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset" RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_time
  FROM bank_transactions
)
SELECT transaction_id, user_id, "timestamp", "partition", "offset", window_start, stream_time
FROM s WHERE stream_time IS NOT NULL AND window_start + 300000 <= stream_time
